"""Exact and approximate quantiles per group.

Exact quantiles need each value's rank inside its group. Values are first counted,
so equal ones cost one row, and ranks are running totals of these counts. A window
partitioned by group could put a whole group (possibly a third of the table) in one
task, so totals come from ranges of the sorted order instead: every task sums one
range, and a tiny (group, partition) table gives each range's offset.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.session import cut_lineage


_PART_SHIFT = 1 << 33  # monotonically_increasing_id puts the partition index above bit 33


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                carry: Sequence[str] = ()) -> DataFrame:
    """Rows with ``rank``: 0-based position within each key group by ``order`` (ascending).

    Ranks come from a range-partitioned sort plus a per-(group, partition)
    offset table, so no group is ever gathered into one task.
    """
    keys, order = list(keys), list(order)
    cols = list(dict.fromkeys(keys + order + list(carry)))
    base = df.select(*cols)
    by = keys + order
    # An explicit partition count keeps adaptive execution from re-cutting the
    # ranges differently for the two readers of this exchange.
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = base.repartitionByRange(n_parts, *by).sortWithinPartitions(*by)
    with_pos = sorted_rows.withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_local", F.monotonically_increasing_id() - F.col("_pid").cast("long") * _PART_SHIFT)
    # Positions and partition ids are read twice below (per-partition counts and
    # the final join). Column pruning gives the two reads different plans, each
    # with its own range exchange and sampled bounds, so the rows are fixed once
    # in the shared checkpoint folder and both reads see the same positions.
    with_pos = cut_lineage(with_pos)
    spans = with_pos.groupBy(*keys, "_pid").agg(F.count(F.lit(1)).alias("_c"),
                                                F.min("_local").alias("_first"))
    w = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    # spans holds one row per (group, partition); adaptive execution broadcasts it by its measured size
    spans = spans.select(*keys, "_pid", "_offset", "_first")
    out = with_pos.join(spans, keys + ["_pid"])
    return out.select(*cols, (F.col("_offset") + F.col("_local") - F.col("_first")).alias("rank"))


def running_totals(rows: DataFrame, keys: Sequence[str], order: Sequence[str], weight: str) -> DataFrame:
    """``rows`` with ``before``, the sum of ``weight`` over earlier rows of the group, and its ``total``.

    ``order`` must be unique within each group of ``keys``.
    """
    keys, order = list(keys), list(order)
    n_parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # both readers below must see the same ranges
    fixed = cut_lineage(rows.repartitionByRange(n_parts, *keys, *order).withColumn("_part", F.spark_partition_id()))
    group, earlier = Window.partitionBy(*keys), (Window.unboundedPreceding, -1)
    spans = fixed.groupBy(*keys, "_part").agg(F.sum(weight).alias("_sum")).select(
        *keys, "_part", F.sum("_sum").over(group).alias("total"),
        F.coalesce(F.sum("_sum").over(group.orderBy("_part").rowsBetween(*earlier)), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(*earlier)
    return (fixed.withColumn("before", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
            .join(spans, [*keys, "_part"]).withColumn("before", F.col("before") + F.col("_offset"))
            .drop("_part", "_offset"))


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``(*keys, value, n)``: how often each non-null value occurs in its group."""
    return df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))


def counted_quantiles(counts: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Per key group of value counts: ``n`` and each named quantile, interpolated linearly between
    the sorted values at 0-based positions floor((n - 1) p) and ceil((n - 1) p)."""
    cells = running_totals(counts, keys, [value], "n")
    place = lambda p: (F.col("total") - 1) * F.lit(float(p))
    value_at = lambda rank: F.max(F.when((F.col("before") <= rank) & (rank < F.col("before") + F.col("n")), F.col(value)))
    found = cells.groupBy(*keys).agg(F.max("total").alias("total"), *(
        column for name, p in probs.items() for column in (
            value_at(F.floor(place(p))).alias(f"{name}_lo"), value_at(F.ceil(place(p))).alias(f"{name}_hi"))))
    return found.select(*keys, F.col("total").alias("n"), *(
        (F.col(f"{name}_lo") + (place(p) - F.floor(place(p))) * (F.col(f"{name}_hi") - F.col(f"{name}_lo"))).alias(name)
        for name, p in probs.items()))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float]) -> DataFrame:
    """``counted_quantiles`` of the non-null values of ``df``."""
    return counted_quantiles(value_counts(df, keys, value), keys, value, probs)


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float],
                     rank_error: float = 0.001) -> DataFrame:
    """Per key group quantiles from a mergeable sketch whose rank error is ``rank_error``·n."""
    accuracy = int(math.ceil(1.0 / rank_error))
    arr = F.percentile_approx(F.col(value), [float(p) for p in probs.values()], accuracy)
    agg = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(arr.alias("_q"))
    return agg.select(*keys, *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])
