"""Near copies by the Jaccard similarity of their word shingles, joined through signature trees.

The shingles of each text form a set. Two sets can only be similar if they share some of
their rarest shingles, so those deal the sets out to groups. In each group a signature
tree holds bitmaps of shingles, combined by OR towards the root, with the range of set
sizes below. Two branches are followed together only if their bitmaps leave room for
the overlap that a link needs, and if they are not linked already. What is left is
compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.llm.graph import components
from lakeworks.session import broadcast_if_small, cut_lineage
from lakeworks.sources.tables import read_table

SHINGLE_WORDS, PERCENT = 5, 80
#: Common shingles are counted in about this many documents; so many of them rank behind all others.
#: They decide how sets are dealt out, not which ones are linked.
SAMPLE_DOCUMENTS, COMMON_SHINGLES = 1 << 13, 1 << 17
#: Shingles that one task compares at a time; larger groups are cut into blocks.
TASK_SHINGLES = 1 << 21
#: Texts that a Python worker holds as sets at a time.
TEXTS_AT_ONCE = 1 << 10
#: Similar sets share one of their rarest shingles and one more for so many shingles of the smaller set.
ONE_SHARED_IN = 16
FANOUT = 16
MAX_SIGNATURE_BITS = 1 << 15
_FACTOR = 0x9E3779B97F4A7C15


def shingle_set(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a UTF-8 text, A to Z in lower case."""
    words = np.fromiter(map(xxhash.xxh64_intdigest, (text or b"").lower().split()), np.uint64)
    width = min(shingle_words, len(words))
    shingles = np.zeros(len(words) - width + 1 if width else 0, np.uint64)
    for i in range(width):
        shingles = shingles * np.uint64(_FACTOR) + words[i:len(words) - width + 1 + i]
    shingles = np.sort(shingles)
    return shingles[np.diff(shingles, prepend=~shingles[:1]) > 0]


class SignatureTree:
    """Sets in the order of their smallest shingle, under nodes that sum up ``FANOUT`` sets or nodes each."""

    def __init__(self, sets: list[np.ndarray], percent: int = PERCENT) -> None:
        self.sets, self.percent = sets, percent
        sizes = np.array([len(s) for s in sets])
        bits = min(MAX_SIGNATURE_BITS, 64 * (1 + 4 * int(np.median(sizes)) // 64))
        marks = np.zeros((len(sets), bits), bool)
        for row, members in zip(marks, sets):
            row[members % np.uint64(bits)] = True
        signatures = np.packbits(marks, axis=1).view(np.uint64)
        hidden = sizes - marks.sum(axis=1)  # shingles whose bit another one has set as well
        self.levels = [(signatures, sizes, sizes, hidden)]
        while len(self.levels[-1][0]) > 1:
            signatures, least, most, hidden = self.levels[-1]
            at = np.arange(0, len(signatures), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(signatures, at), np.minimum.reduceat(least, at),
                                np.maximum.reduceat(most, at), np.maximum.reduceat(hidden, at)))
        self.linked = np.arange(len(sets))  # equal for sets that are linked, also over others

    def possible(self, level: int, a: range, b: range) -> np.ndarray:
        """Pairs of nodes whose sets can overlap enough for a link."""
        (signs_a, least_a, most_a, hidden_a), (signs_b, least_b, most_b, hidden_b) = (
            tuple(x[part.start:part.stop] for x in self.levels[level]) for part in (a, b))
        common = np.bitwise_count(signs_a[:, None] & signs_b).sum(axis=2, dtype=np.int64)
        overlap = np.minimum(np.minimum(common + hidden_a[:, None], common + hidden_b),
                             np.minimum(most_a[:, None], most_b))
        return np.argwhere((100 + self.percent) * overlap >= self.percent * (least_a[:, None] + least_b))

    def similar(self, a: int, b: int) -> bool:
        both = len(self.sets[a]) + len(self.sets[b])
        merged = np.sort(np.concatenate([self.sets[a], self.sets[b]]), kind="stable")
        overlap = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * overlap >= self.percent * (both - overlap)

    def links(self) -> Iterator[tuple[int, int]]:
        """Links that connect all similar sets; none closes a ring."""
        waiting = [(len(self.levels) - 1, 0, 0)]
        while waiting:
            level, a, b = waiting.pop()
            if level == 0:
                if self.linked[a] != self.linked[b] and self.similar(a, b):
                    self.linked[self.linked == self.linked[b]] = self.linked[a]
                    yield a, b
                continue
            reach = FANOUT ** level
            below = np.concatenate([self.linked[i * reach:(i + 1) * reach] for i in {a, b}])
            if (below == below[0]).all():
                continue
            n = len(self.levels[level - 1][0])
            left, right = (range(i * FANOUT, min(n, (i + 1) * FANOUT)) for i in (a, b))
            pairs = self.possible(level - 1, left, right) + (left.start, right.start)
            # neighbours come last and are taken first, since they are most often linked
            pairs = pairs[np.argsort(pairs[:, 0] - pairs[:, 1], kind="stable")]
            waiting += [(level - 1, i, j) for i, j in pairs.tolist() if i < j or i == j and level > 1]


def common_shingles(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """Sorted hashes of shingles that several documents of a sample share."""
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))

    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_py(), shingle_words).view(np.int64) for t in texts.cast(pa.binary())],
                        pa.list_(pa.int64()))

    found = (docs.sample(share, seed=5).select(F.explode(shingles("text")).alias("shingle")).groupBy("shingle").count()
             .where("count > 2").orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES).toPandas())
    return np.sort(found["shingle"].to_numpy(np.int64).view(np.uint64))


def sets_of_texts(batches: Iterator[pa.RecordBatch],
                  shingle_words: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and shingle sets of ``(doc_id, text)``, some rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            yield part.column(0), [shingle_set(t.as_py(), shingle_words) for t in part.column(1).cast(pa.binary())]


def is_in(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values a sorted table holds."""
    return np.searchsorted(table, values, "right") > np.searchsorted(table, values)


def named_sets(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``(doc_id, name, n_shingles, rare)`` for each document: a hash of its set and the shingles that deal it out.

    Those are more than a similar set can lack, see ``ONE_SHARED_IN``. ``name`` is null for texts without words.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, shingle_words))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in sets_of_texts(batches, shingle_words):
            names, sizes, rarest = [], [], []
            for members in found:
                n = len(members)
                rare = min(n, n - -(-percent * n // 100) + 1 + n // ONE_SHARED_IN)
                last = is_in(members, common.value)
                names.append(set_name(members) if n else None)
                sizes.append(n)
                rarest.append(np.concatenate([members[~last][:rare], members[last]])[:rare].view(np.int64))
            yield pa.record_batch([ids, pa.array(names, pa.int64()), pa.array(sizes, pa.int64()),
                                   pa.array(rarest, pa.list_(pa.int64()))], ["doc_id", "name", "n_shingles", "rare"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, name long, n_shingles long, rare array<long>")


def groups_to_compare(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``(leader, name)``: groups in which all similar sets meet.

    The sets with a rare shingle form a group under the smallest name among them, and
    groups with one leader are one. A set leaves the groups with which it shares least, as
    long as that takes less than half of what it has to share with a similar set: two
    sets that both do so still meet in one of the others.
    """
    rare = sets.select("name", "n_shingles", F.explode("rare").alias("shingle"))
    leaders = cut_lineage(rare.groupBy("shingle").agg(F.min("name").alias("leader"), F.max("name").alias("last"))
                          .where("leader != last").drop("last"))
    shared = rare.join(leaders, "shingle").groupBy("name", "leader").agg(
        F.count("*").alias("n_shared"), F.first("n_shingles").alias("n_shingles"))
    needed = 1 + F.floor(F.col("n_shingles") * percent / (100 * ONE_SHARED_IN))
    so_far = F.sum("n_shared").over(Window.partitionBy("name").orderBy("n_shared", "leader"))
    in_all = F.sum("n_shared").over(Window.partitionBy("name"))
    members = cut_lineage(shared.withColumns({"so_far": so_far, "in_all": in_all})
                          .where((F.col("in_all") >= needed) & (2 * F.col("so_far") >= needed)).select("leader", "name"))
    firsts = members.groupBy("leader").agg(F.min("name").alias("first"), F.max("name").alias("last"))
    return cut_lineage(members.join(firsts.where("first != last"), "leader")
                       .select(F.col("first").alias("leader"), "name").distinct())


def set_name(members: np.ndarray) -> int:
    """A signed hash of a set."""
    return np.uint64(xxhash.xxh64_intdigest(members.tobytes())).view(np.int64)


def whole_sets(docs: DataFrame, sets: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``(name, members)`` for the names in ``wanted(name)``, from one document each."""

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in sets_of_texts(batches, shingle_words):
            yield pa.record_batch([pa.array(map(set_name, found), pa.int64()),
                                   pa.array([s.tobytes() for s in found], pa.binary())], ["name", "members"])

    holders = sets.join(wanted, "name", "left_semi").groupBy("name").agg(F.min(F.struct("doc_id")).alias("holder"))
    ids = broadcast_if_small(holders.select(F.col("holder.doc_id").alias("id")).distinct(), 1_000_000)
    # ids can repeat with other texts, so names are compared as well
    return (docs.join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").select("doc_id", "text")
            .mapInArrow(rebuild, "name long, members binary").join(holders.select("name"), "name", "left_semi").dropDuplicates(["name"]))


def links_in_groups(groups: DataFrame, members: DataFrame, percent: int, n_tasks: int) -> DataFrame:
    """Links ``(a, b)`` between names that connect the similar sets of each of ``groups(leader, block, name)``."""

    def link(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("leader", "ascending"), ("block", "ascending")])
        names, leaders, blocks = (rows[c].to_numpy() for c in ("name", "leader", "block"))
        starts = np.flatnonzero(np.r_[True, (leaders[1:] != leaders[:-1]) | (blocks[1:] != blocks[:-1])])
        found = []
        for start, end in zip(starts, np.r_[starts[1:], len(names)]):
            sets = [np.frombuffer(s.as_py(), np.uint64) for s in rows["members"][start:end]]
            order = sorted(range(len(sets)), key=lambda i: (sets[i][0], len(sets[i])))
            found += [(names[start + order[a]], names[start + order[b]]) for a, b in
                      SignatureTree([sets[i] for i in order], percent).links()]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return (groups.select("leader", "block", "name").join(members, "name")
            .withColumn("task", F.pmod(F.xxhash64("leader", "block"), F.lit(n_tasks)))
            .groupBy("task").applyInArrow(link, "a long, b long"))


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
                     task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    Two documents are linked if their shingle sets share at least ``percent`` per cent
    of all their shingles. ``component_id`` is the smallest ``doc_id`` that links reach.
    A text with fewer words than a shingle has one shingle. Null, empty and blank texts have none
    and are linked with nothing. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    sets = cut_lineage(named_sets(docs, shingle_words, percent))
    groups = groups_to_compare(sets, percent)
    sizes = sets.select("name", "n_shingles").distinct()
    loads = cut_lineage(groups.join(sizes, "name").groupBy("leader").agg(F.sum("n_shingles").alias("load")))
    n_tasks = 1 + (loads.agg(F.sum("load")).first()[0] or 0) // task_shingles
    large = loads.where(F.col("load") > task_shingles).select(
        "leader", F.ceil(F.col("load") / task_shingles).alias("n_blocks"))
    # every block of a large group has its leader, over which most of the group is linked
    blocks = cut_lineage(groups.join(large, "leader", "left").withColumn("n_blocks", F.coalesce("n_blocks", F.lit(1)))
                         .withColumn("own", F.pmod(F.xxhash64("name"), F.col("n_blocks")))
                         .withColumn("all", F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
    dealt = blocks.withColumn("block", F.explode(F.when(F.col("name") == F.col("leader"), F.col("all"))
                                                 .otherwise(F.array("own"))))
    members = whole_sets(docs, sets, groups, shingle_words)
    links = cut_lineage(links_in_groups(dealt, members, percent, n_tasks))
    roots = cut_lineage(components(links).distinct())
    # the others of a large group visit all of its blocks
    apart = (blocks.where("n_blocks > 1").join(roots.withColumnRenamed("node", "name"), "name", "left")
             .join(roots.select(F.col("node").alias("leader"), F.col("root").alias("leader_root")), "leader", "left")
             .withColumn("apart", ~F.coalesce("root", "name").eqNullSafe(F.coalesce("leader_root", "leader"))))
    if not apart.where("apart").isEmpty():
        visits = apart.withColumn("block", F.explode(F.when(F.col("apart"), F.col("all")).otherwise(F.array("own"))))
        links = links.unionByName(cut_lineage(links_in_groups(visits, members, percent, n_tasks)))
        roots = components(links)
    rooted = sets.join(roots.withColumnRenamed("node", "name"), "name", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "name").alias("root"))
    firsts = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(firsts, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
        .alias("component_id"))


def shingle_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy group of every document by its five-word shingles."""
    return near_copy_groups(read_table(spark, root, "documents"))
