"""Quality rules for texts, applied as a short-circuit cascade.

A document goes as soon as one rule rejects it. The rules' cost and rejection
rate are estimated on a sample, and the one that rejects most per unit of cost
comes first, so most bad documents never meet the expensive rules. The order
changes the time taken, not the verdict.
"""

from __future__ import annotations

import math
import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import cut_lineage
from lakeworks.sources.tables import read_table

BLANKS = r"[ \t-\r]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Rows on which the rules' cost and rejection rate are estimated.
SAMPLE_ROWS = 2000
#: Times that a rule runs on each row of the sample, and the least time that then tells rules apart.
REPEATS, LEAST_SECONDS = 10, 0.03


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add the word and line counts that the rules use to ``docs(doc_id, text)``.

    ``n_repeat_words`` counts the words in three-word windows that occur twice or
    more. Each window becomes a pair of its hash and its position. In the sorted
    pairs equal windows are neighbours, and the gaps between their positions tell
    how many words they cover.
    """
    words, starts = F.col("_words"), F.col("_starts")
    n_windows = F.greatest(F.size(words) - 2, F.lit(0))
    window = lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"),
                                i.cast("int").alias("at"))
    hash_at = lambda i: F.get(F.col("_windows"), i)["hash"]
    repeated = F.filter("_windows", lambda one, i: (F.coalesce(hash_at(i - 1) == one["hash"], F.lit(False))
                                                    | F.coalesce(hash_at(i + 1) == one["hash"], F.lit(False))))
    covered = F.transform(starts, lambda start, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - start, F.lit(3))))
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    joined = F.array_join(words, "")
    return (docs
            .withColumn("_words", F.array_remove(F.split(F.coalesce("text", F.lit("")), BLANKS), ""))
            .withColumn("_windows", F.when(n_windows > 0, F.sort_array(F.transform(
                F.sequence(F.lit(0), F.greatest(n_windows - 1, F.lit(0))), window)))
                .otherwise(F.array().cast("array<struct<hash: bigint, at: int>>")))
            .withColumn("_starts", F.sort_array(F.transform(repeated, lambda one: one["at"])))
            .withColumn("_lines", lines)
            .withColumns({
                "n_words": F.size(words).cast("long"),
                "word_chars": F.length(joined).cast("long"),
                "n_symbols": F.length(F.regexp_replace(joined, r"[^#*$%&|<>]+", "")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)})
            .drop("_words", "_windows", "_starts", "_lines"))


def base_failed() -> Column:
    """Too short, or mostly made of repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def rejections() -> dict[str, Column]:
    """The cascade's rules over text and counts; true rejects. Rules on text are lazy and cost most."""
    text = F.coalesce("text", F.lit(""))
    return {
        "symbols": F.col("n_symbols") > 0.1 * F.col("n_words"),
        "repeated_lines": F.col("n_dup_lines") > 0.5 * F.col("n_lines"),
        "word_length": ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words")),
        "capitals": F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 0.3 * F.col("word_chars"),
        "shouting": F.regexp_count(text, F.lit(r"[!?]{2,}")) > 0.1 * F.col("n_words"),
        "few_letters": F.length(F.regexp_replace(text, r"[^\p{L}]+", "")) < 0.6 * F.col("word_chars"),
    }


def ordered_rules(docs: DataFrame, rules: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules by falling rejections per cost, measured on a random sample of ``docs``.

    A rule runs many times on each row, and the time of an empty rule is taken off. Costs
    count to the nearest power of four, so that chance in the timing does not change the order.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))
    repeats = F.explode(F.sequence(F.lit(1), F.lit(REPEATS))).alias("repeat")
    sample = cut_lineage(with_text_counts(docs.select("doc_id", "text").sample(share, seed=11)))

    def measured(rule: Column) -> tuple[float, float]:
        times = []
        for _ in range(2):
            began = time.perf_counter()
            rejected = sample.select("*", repeats).agg(F.avg(F.coalesce(rule, F.lit(False)).cast("double"))).first()[0]
            times.append(time.perf_counter() - began)
        return rejected or 0.0, min(times)

    _, empty = measured(F.col("repeat") < 0)
    worth = {}
    for name, rule in rules.items():
        rejected, seconds = measured(rule)
        worth[name] = rejected / 4 ** round(math.log(max(seconds - empty, LEAST_SECONDS), 4))
    return sorted(rules, key=lambda name: (-worth[name], name))


def judge(docs: DataFrame) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for every row of ``docs(doc_id, text)``; null texts count as empty."""
    rules = rejections()
    order = ordered_rules(docs, rules)
    rejected = reduce(Column.__or__, (rules[name] for name in order))
    return (with_text_counts(docs.select("doc_id", "text")).withColumn("base_failed", base_failed())
            .withColumn("kept", ~(F.col("base_failed") | rejected)))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text counts and verdict of every document."""
    return judge(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
