"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is reduced to
one row per digest, compared with the index by a sort-merge anti-join that
never moves the index, and what is new is appended. The number of buckets is
chosen when the index is created and kept beside it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import cut_lineage, fresh_path
from lakeworks.sources.tables import read_table

#: A new index has a bucket for this many digests of its first batch, and at least ``MIN_BUCKETS``.
DIGESTS_PER_BUCKET = 2_000_000
MIN_BUCKETS = 64


def text_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes, as binary; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def index_buckets(spark: SparkSession, path: str, wanted: int) -> int:
    """Number of buckets of the index in folder ``path``; a new index gets the ``wanted`` number."""
    layout = f"{path}/layout"
    try:
        return spark.read.parquet(layout).first()["buckets"]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    spark.range(1).select(F.lit(wanted).alias("buckets")).write.parquet(layout)
    return wanted


@contextmanager
def open_index(spark: SparkSession, path: str, buckets: int) -> Iterator[str]:
    """Name of a catalogue table over the index in folder ``path``, which leaves the catalogue afterwards."""
    table = f"text_digests_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {table} (digest BINARY, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}/digests'")
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE {table}")  # the files of a table with a location stay


def index_batch(digests: DataFrame, path: str, buckets: int | None = None) -> DataFrame:
    """Add a batch ``(doc_id, digest)`` to the index; return ``(digest, keep_id, group_size)``.

    Of equal texts in the batch the largest ``doc_id`` stays; a text that the index
    already holds keeps the document it came with, so running a batch again changes
    nothing. ``group_size`` counts the batch's rows with that text. ``buckets`` is for
    a new index that will grow far beyond its first batch.
    """
    spark = digests.sparkSession
    buckets = index_buckets(spark, path, buckets or max(MIN_BUCKETS, digests.count() // DIGESTS_PER_BUCKET))
    with open_index(spark, path, buckets) as table:
        groups = cut_lineage(digests.groupBy("digest")
                             .agg(F.max("doc_id").alias("batch_id"), F.count("*").alias("group_size"))
                             .repartition(buckets, "digest"))
        new = groups.join(spark.table(table).hint("merge"), "digest", "left_anti")
        (new.select("digest", F.col("batch_id").cast("long").alias("keep_id")).repartition(buckets, "digest")
         .write.format("parquet").mode("append").bucketBy(buckets, "digest").sortBy("digest").saveAsTable(table))
        return cut_lineage(groups.join(spark.table(table).hint("merge"), "digest")
                           .select("digest", "keep_id", "group_size"))


def duplicate_groups(docs: DataFrame, index_path: str) -> DataFrame:
    """``(doc_id, digest, keep_id, group_size, kept)`` for every row of ``docs(doc_id, text)``.

    Texts are equal only when every byte is. Rows that repeat both id and text are
    one document and are all marked as kept. An empty table gives an empty result.
    """
    digests = cut_lineage(docs.select("doc_id", text_digest(F.col("text")).alias("digest")))
    groups = index_batch(digests, index_path)
    return (digests.join(groups, "digest")
            .select("doc_id", "digest", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")))


def unique_texts(docs: DataFrame, index_path: str) -> DataFrame:
    """The rows of ``docs(doc_id, text, ...)`` that stay, one for each text that the index did not hold before."""
    digests = cut_lineage(docs.select("doc_id", text_digest(F.col("text")).alias("digest")))
    stay = index_batch(digests, index_path).select("digest", F.col("keep_id"))
    rows = docs.withColumn("own_digest", text_digest(F.col("text")))
    return (rows.join(stay, (F.col("own_digest") == F.col("digest")) & F.col("doc_id").eqNullSafe(F.col("keep_id")),
                      "left_semi")
            .dropDuplicates(["own_digest"]).select(*docs.columns))


def exact_duplicates(spark: SparkSession, root: str, index_path: str | None = None) -> DataFrame:
    """Duplicate group of every document; without ``index_path`` the index starts empty."""
    groups = duplicate_groups(read_table(spark, root, "documents"),
                              index_path or fresh_path(spark, "text-digests"))
    return groups.select("doc_id", "keep_id", "group_size", "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))
