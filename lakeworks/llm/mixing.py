"""Mixing of sources to target weights.

A token budget is handed down a tree of domains, languages and sources by
weight. A branch that cannot use its share, even by repeating its documents,
leaves the rest to its siblings and only then to its parent's. Each leaf fills
its budget from shuffled passes over its documents, and takes the beginning of
the last one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.session import cut_lineage
from lakeworks.sources.tables import read_table

LEVELS = ("domain", "lang", "source")
#: Sources of each domain; others belong to "other".
DOMAINS = {"reference": ("src0", "src1", "src2", "src3"), "news": ("src4", "src5", "src6", "src7", "src8", "src9")}
#: Weight of a branch by its path; branches that are not listed weigh 1.
WEIGHTS = {("reference",): 2.0, ("news",): 3.0, ("other",): 5.0,
           **{(d, "en"): 3.0 for d in ("reference", "news", "other")}}
#: Times that a document may be used.
MAX_EPOCHS = 2
SEED = 20
#: Slices of a leaf's shuffled order; only the slice in which the budget ends is sorted.
SLICES = 4096


def share_budget(capacity: Mapping[tuple, int], weights: Mapping[tuple, float], budget: float) -> dict[tuple, float]:
    """Split ``budget`` over the leaves of a tree, none beyond its capacity.

    Leaves are paths of equal length. At each node children get shares by weight;
    what a full child cannot use goes to its siblings, again by weight. Only what
    all of them together cannot use is left to the node's own siblings.
    """
    if () in capacity:
        return {(): min(budget, capacity[()])}
    children: dict = {}
    for path, tokens in capacity.items():
        children.setdefault(path[0], {})[path[1:]] = tokens
    room = {child: sum(leaves.values()) for child, leaves in children.items()}
    weight = {child: max(0.0, weights.get((child,), 1.0)) for child in children}
    given, left, open_children = dict.fromkeys(children, 0.0), budget, {c for c in children if weight[c] > 0}
    while open_children:
        total = sum(weight[c] for c in open_children)
        full = {c for c in open_children if left * weight[c] >= room[c] * total}
        for child in full or open_children:
            given[child] = room[child] if full else left * weight[child] / total
        if not full:
            break
        left -= sum(room[c] for c in full)
        open_children -= full
    return {(child, *path): tokens for child, leaves in children.items()
            for path, tokens in share_budget(leaves, {p[1:]: w for p, w in weights.items() if p[:1] == (child,) and p[1:]},
                                             given[child]).items()}


def count_tokens(text: Column) -> Column:
    """Words of a text, the measure of the budget; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def select_mix(docs: DataFrame, levels: Sequence[str] = LEVELS, weights: Mapping[tuple, float] = WEIGHTS,
               budget: int | None = None, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """``(doc_id, *levels, n_tokens, epoch)``: the documents to use, once for each epoch that they are used in.

    ``docs`` holds ``doc_id``, ``n_tokens`` and the levels; a null level is a branch
    of its own. ``budget`` defaults to all tokens there are. A leaf's last document
    may exceed its budget by part of its length. Documents without tokens are
    taken with the first pass. The number of leaves is that of sources times
    languages, which is what reaches the driver.
    """
    order = F.xxhash64(F.lit(seed), F.col("epoch"), F.col("doc_id"), F.col("n_tokens"))
    docs = cut_lineage(docs.select("doc_id", *levels, "n_tokens"))
    leaves = {tuple(row[level] for level in levels): row["tokens"]
              for row in docs.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens")).collect()}
    budget = sum(leaves.values()) if budget is None else budget
    shares = share_budget({leaf: tokens * max_epochs for leaf, tokens in leaves.items()}, weights, budget)
    schema = docs.select(*levels).schema.add("share", "double")
    plan = docs.sparkSession.createDataFrame([(*leaf, float(share)) for leaf, share in shares.items()], schema)
    totals = docs.sparkSession.createDataFrame(
        [(*leaf, int(tokens)) for leaf, tokens in leaves.items()], docs.select(*levels).schema.add("total", "long"))
    same = lambda other: [F.col(f"d.{level}").eqNullSafe(F.col(f"o.{level}")) for level in levels]
    plan = plan.alias("d").join(totals.alias("o"), same("o")).select("d.*", "o.total")
    used = (docs.alias("d").join(F.broadcast(plan.alias("o")), same("o")).select("d.*", "o.share", "o.total")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
            .withColumn("quota", F.col("share") - F.col("epoch") * F.col("total"))
            .where("quota > 0 or epoch = 0 and n_tokens = 0")
            .withColumn("place", order).withColumn("slice", F.pmod("place", F.lit(SLICES))))
    branch = [*levels, "epoch"]
    before = Window.partitionBy(*branch).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (used.groupBy(*branch, "slice").agg(F.sum("n_tokens").alias("tokens"), F.first("quota").alias("quota"))
              .withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0))))
    # the slice in which the budget ends, one for each leaf and epoch: a broadcast as small as the tree
    last = (slices.where(F.col("before") + F.col("tokens") > F.col("quota")).groupBy(*branch)
            .agg(F.min(F.struct("slice", "before")).alias("last"))
            .select(*branch, F.col("last.slice").alias("last_slice"), F.col("last.before").alias("last_before")))
    joined = used.alias("d").join(
        F.broadcast(last.alias("o")), [*same("o"), F.col("d.epoch") == F.col("o.epoch")], "left").select(
        "d.*", "o.last_slice", "o.last_before")
    inner = Window.partitionBy(*branch, "slice").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    cut = (joined.where("slice = last_slice")
           .withColumn("ahead", F.col("last_before") + F.coalesce(F.sum("n_tokens").over(inner), F.lit(0)))
           .where("ahead < quota or epoch = 0 and n_tokens = 0"))
    columns = ["doc_id", *levels, "n_tokens", "epoch"]
    return (joined.where("last_slice is null or slice < last_slice or slice > last_slice and epoch = 0 and n_tokens = 0")
            .select(*columns).unionByName(cut.select(*columns)))


def mixed_rows(docs: DataFrame) -> DataFrame:
    """The rows of ``docs(doc_id, text, lang, source, ...)`` that make up the mixture, once for each epoch.

    Rows that share an id are used together.
    """
    chosen = select_mix(measured(docs)).select(F.col("doc_id").alias("chosen_id"), "epoch").distinct()
    return docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen_id"))).select(*(docs[c] for c in docs.columns))


def source_domain(source: Column) -> Column:
    domain = F.lit("other")
    for name, sources in DOMAINS.items():
        domain = F.when(source.isin(*sources), name).otherwise(domain)
    return domain


def measured(docs: DataFrame) -> DataFrame:
    """The columns that ``select_mix`` needs, from ``docs(doc_id, text, lang, source)``."""
    return docs.select("doc_id", source_domain(F.col("source")).alias("domain"), "lang", "source",
                       count_tokens(F.col("text")).alias("n_tokens"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that make up the target mixture, with the epoch that each use belongs to."""
    return select_mix(measured(read_table(spark, root, "documents")))
