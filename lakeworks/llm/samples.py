"""Training rows for the text classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.session import broadcast_if_small, cut_lineage


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id written as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each label, picked by a hash of ``key``; rarer labels keep all rows.

    The choice depends only on the keys, so it is the same on every run and does
    not follow the order in which rows are stored.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    chosen = [F.col(label).eqNullSafe(F.lit(value)) & (F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(
        min(1.0, per_label / n) * (1 << 30))) for value, n in counts]
    return rows.where(reduce(Column.__or__, chosen, F.lit(False)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """``(doc_id, text, label, weight)`` of about ``per_label`` documents of each label.

    ``weight`` is the number of labelled documents that each picked one stands for.

    ``labels`` may repeat a ``doc_id``, whose largest label then counts. They are
    sampled before they meet the texts, so no text of ``docs(doc_id, text)`` is moved
    except those that are picked.
    """
    one_each = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias(label))
    chosen = cut_lineage(bounded_sample(one_each, label, per_label))
    totals, picked = (dict(map(tuple, rows.groupBy(label).count().collect())) for rows in (one_each, chosen))
    weights = [F.when(F.col(label) == value, F.lit(totals[value] / n)) for value, n in picked.items()]
    chosen = broadcast_if_small(chosen.withColumn("weight", F.coalesce(*weights, F.lit(1.0))))
    return docs.select("doc_id", "text").join(chosen, "doc_id")
