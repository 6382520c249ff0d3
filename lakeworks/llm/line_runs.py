"""Removal of runs of lines that repeat earlier ones, within and across documents.

Positions are named by the lines that follow them, twice as many at each step of
prefix doubling; equal names mean equal lines. Only positions whose name occurs
again stay in play. A run goes when it has ``min_lines`` lines or more than
``max_words`` words. Names of up to ``min_lines`` lines suffice, since every longer
run is a chain of them: sorted by name, the positions are the part of the suffix
array whose neighbours share a prefix of that length, and each group of equal
names is one of its longest-common-prefix intervals.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.session import cut_lineage
from lakeworks.sources.tables import read_table

#: Repeated runs of fewer lines stay, unless they have more than ``MAX_WORDS`` words.
MIN_LINES = 3
MAX_WORDS = 50


def _name(*parts: Column) -> Column:
    """128-bit name of a value, as two independent hashes."""
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))


def _text_key() -> Column:
    """Rows are told apart by id and text, since ids may repeat."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def _lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def line_names(docs: DataFrame, min_lines: int = MIN_LINES, max_words: int = MAX_WORDS) -> DataFrame:
    """``(doc, at, name, enough)``: each line that is not blank, numbered among those.

    A run that starts there goes if it repeats and has at least ``enough`` lines.
    """
    lines = F.filter(F.transform(_lines(), lambda line: F.struct(
        F.when(line.rlike(r"\S"), _name(line)).alias("name"), F.regexp_count(line, F.lit(r"\S+")).alias("n_words"))),
        lambda x: x["name"].isNotNull())

    def enough(i: Column) -> Column:
        found, n_words = F.lit(min_lines), [F.get("lines", i + k)["n_words"] for k in range(min_lines - 1)]
        for n in range(min_lines - 1, 0, -1):
            found = F.when(reduce(add, n_words[:n]) > max_words, n).otherwise(found)
        return found

    return (docs.select(_text_key().alias("doc"), lines.alias("lines"))
            .select("doc", F.posexplode(F.transform("lines", lambda line, i: F.struct(
                line["name"].alias("name"), enough(i).alias("enough")))).alias("at", "line"))
            .select("doc", "at", "line.name", "line.enough"))


def _repeated_only(positions: DataFrame) -> DataFrame:
    # names are written first: a join with an aggregate of its own other side could not split a very common name
    names = cut_lineage(positions.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name"))
    return cut_lineage(positions.join(names, "name", "left_semi"))


def repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES, max_words: int = MAX_WORDS) -> DataFrame:
    """Maximal runs of at least ``min_lines`` lines or more than ``max_words`` words that repeat an earlier run.

    Returns ``(doc, at, n_lines, source, source_at)``; ``source`` is the document of
    the earliest copy, by id and line. Blank lines do not count and do not break a run.
    """
    positions, known = _repeated_only(line_names(docs, min_lines, max_words)), 1
    named = [positions.withColumn("size", F.lit(1))]
    while known < min_lines:
        # two names of ``known`` lines, which may overlap, name every length up to twice as many
        for size in range(known + 1, min(2 * known, min_lines) + 1):
            further = Window.partitionBy("doc").orderBy("at").rangeBetween(size - known, size - known)
            longer = _repeated_only(
                positions.withColumn("next", F.first("name").over(further)).where("next is not null")
                .withColumn("name", _name("name", "next")).drop("next"))
            named.append(longer.withColumn("size", F.lit(size)))
        positions, known = longer, size
    # equal lines have equal word counts, so all copies of a run stay or go here together
    runs = reduce(DataFrame.unionByName, [x.where("size >= enough") for x in named])
    first = cut_lineage(runs.groupBy("name").agg(F.min(F.struct("doc", "at")).alias("first")))
    shift = F.col("at") - F.col("source_at")
    later = (runs.join(first, "name").where(F.struct("doc", "at") > F.col("first"))
             .select("doc", "at", "size", F.col("first.doc").alias("source"), F.col("first.at").alias("source_at"))
             # a run may overlap its own first copy, which stays whole
             .withColumn("start", F.when(F.col("doc") == F.col("source"), F.greatest(
                 "at", F.col("source_at") + F.col("size"))).otherwise(F.col("at")))
             .select("doc", "source", "source_at", shift.alias("shift"), "start",
                     (F.col("at") + F.col("size")).alias("end")))
    same_pair = Window.partitionBy("doc", "source", "shift").orderBy("start", "end")
    return (later.withColumn("reached", F.max("end").over(same_pair.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("chain", F.count(F.when(F.col("start") > F.col("reached"), 1)).over(
                same_pair.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc", "source", "shift", "chain")
            .agg(F.min("start").alias("at"), F.max("end").alias("end"), F.min("source_at").alias("source_at"))
            .select("doc", "at", (F.col("end") - F.col("at")).alias("n_lines"), "source", "source_at"))


def without_repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES, max_words: int = MAX_WORDS) -> DataFrame:
    """``(doc_id, text, n_lines, n_removed)`` for every row: the text without later copies of repeated runs.

    The earliest copy of every line stays. Null texts count as empty; rows that
    repeat both id and text are one document and get the same text.
    """
    runs = repeated_runs(docs, min_lines, max_words)
    removed = (runs.select("doc", F.explode(F.sequence("at", F.col("at") + F.col("n_lines") - 1)).alias("at"))
               .groupBy("doc").agg(F.collect_set("at").alias("removed")))
    lines = F.col("lines")
    full = F.filter(F.transform(lines, lambda line, i: F.when(line.rlike(r"\S"), i)), lambda i: i.isNotNull())
    gone = F.transform("removed", lambda at: F.get(F.col("full"), at))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    return (docs.select(_text_key().alias("doc"), _lines().alias("lines"))
            .join(removed, "doc", "left").withColumn("full", full)
            .select("doc.doc_id",
                    F.when(F.col("removed").isNull(), F.array_join(lines, "\n"))
                    .otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")).alias("text"),
                    F.size("full").cast("long").alias("n_lines"),
                    F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed")))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the runs of lines that repeat earlier ones."""
    return without_repeated_runs(read_table(spark, root, "documents").select("doc_id", "text"))
