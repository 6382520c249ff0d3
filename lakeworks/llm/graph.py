"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it can reach.

    Returns ``(node, root)``; nodes without a link do not appear. Each pass
    hangs a node's neighbours under their smallest one, first the larger
    neighbours and then the smaller, which never adds links and ends with one
    star per component. Passes are checkpointed, so a lost executor costs at
    most one of them.
    """
    pairs = (links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .where("high != low").distinct())
    pairs, before = cut_lineage(pairs), None
    while (now := _signature(pairs)) != before:
        pairs, before = cut_lineage(_hang_smaller(_hang_larger(pairs))), now
    return (pairs.select(F.col("high").alias("node"), F.col("low").alias("root"))
            .unionByName(pairs.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()))


def _signature(pairs: DataFrame) -> tuple:
    """Row count and order-free checksum, equal for equal link sets."""
    code = F.xxhash64("high", "low").cast("decimal(20,0)")
    return tuple(pairs.agg(F.count("*"), F.sum(code)).first())


def _hang_larger(pairs: DataFrame) -> DataFrame:
    both = (pairs.select(F.col("low").alias("node"), F.col("high").alias("near"))
            .unionByName(pairs.select(F.col("high").alias("node"), F.col("low").alias("near"))))
    smallest = both.groupBy("node").agg(F.min("near").alias("least"))
    return (both.where("near > node").join(smallest, "node")
            .select(F.col("near").alias("high"), F.least("node", "least").alias("low")).distinct())


def _hang_smaller(pairs: DataFrame) -> DataFrame:
    smallest = pairs.groupBy("high").agg(F.min("low").alias("least"))
    moved = (pairs.join(smallest, "high").where("low != least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.unionByName(smallest.select("high", F.col("least").alias("low"))).distinct()
