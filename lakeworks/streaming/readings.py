"""Incremental and streaming ingestion of the pollutant feed.

Per (station, parameter, time) the latest ``loaded_at`` wins, then the larger
value. Each batch is merged by that rule into the stored months that it touches,
so the stored table always has one row per key and applying a batch again
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators.io import is_folder, path_exists, write_parquet
from lakeworks.plans.air_quality import classify_readings, index_frame, pick_winners
from lakeworks.session import fresh_path
from lakeworks.sources.tables import SCHEMAS, read_table, table_path

CLEAN_SCHEMA = T.StructType([SCHEMAS["readings"][c] for c in (
    "measured_at", "station_code", "parameter", "unit", "value", "loaded_at")])
INDEX_SCHEMA = T.StructType([*(SCHEMAS["readings"][c] for c in ("measured_at", "station_code", "parameter", "value")),
                             T.StructField("imeca", T.LongType()), T.StructField("band", T.StringType())])


#: How stored tables are divided.
MONTH = T.StructField("month", T.StringType())
#: The key of a reading, time first.
BY_TIME = ["measured_at", "station_code", "parameter"]


def stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path`` with its months; empty before the first batch."""
    schema = T.StructType([*schema, MONTH])
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def clean_table(spark: SparkSession, out: str) -> DataFrame:
    """The clean readings under ``out``."""
    return stored(spark, f"{out}/clean", CLEAN_SCHEMA).select(*CLEAN_SCHEMA.names)


def index_table(spark: SparkSession, out: str) -> DataFrame:
    """The index and band of the readings under ``out``."""
    return stored(spark, f"{out}/index", INDEX_SCHEMA).select(*INDEX_SCHEMA.names)


def replace_parts(rows: DataFrame, path: str, by: str) -> None:
    """Replace the folders of ``path`` for the values of ``by`` that ``rows`` has; others stay."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def merge_batch(batch: DataFrame, stations: DataFrame, out: str, quarantine: Column | None = None,
                with_index: bool = False) -> None:
    """Merge one batch of feed rows into the clean table, and on request into the index table.

    Each key keeps its latest row, so a batch that runs again changes nothing. Bad
    rows go to quarantine, by date of arrival or by the value of ``quarantine``; a later run
    replaces what an earlier one left under the same value.
    """
    spark = batch.sparkSession
    # all that follows reads this copy, of which Parquet hands out only the columns that it needs
    classified = write_parquet(classify_readings(batch, stations), fresh_path(spark, "classified"))
    named = F.to_date("loaded_at") if quarantine is None else quarantine
    # a day has few bad rows but a file of its own: all cores share the days, and a heavy day is split
    bad = classified.where("reason is not null").withColumn("batch", named).repartitionByRange(
        spark.sparkContext.defaultParallelism, "batch", "loaded_at", *BY_TIME)
    replace_parts(bad, f"{out}/quarantine", "batch")
    month = F.date_format("measured_at", "yyyy-MM")
    good = classified.where("reason is null").select(*CLEAN_SCHEMA.names)
    months = [r.month for r in good.select(F.trunc("measured_at", "month").alias("first")).distinct()
              .select(F.date_format("first", "yyyy-MM").alias("month")).collect()]
    touched = lambda path, schema: stored(spark, path, schema).where(F.col("month").isin(months)).select(*schema.names)
    # ranges of the key, time first, split a heavy month and give each task few months to write
    rows = touched(f"{out}/clean", CLEAN_SCHEMA).unionByName(good).repartitionByRange(*BY_TIME)
    # the months that this reads are replaced only once all new files are written
    replace_parts(pick_winners(rows).select(*CLEAN_SCHEMA.names, month.alias("month")), f"{out}/clean", "month")
    if with_index:
        index = index_frame(touched(f"{out}/clean", CLEAN_SCHEMA))
        replace_parts(index.select(*INDEX_SCHEMA.names, month.alias("month")), f"{out}/index", "month")


# --------------------------------------------------------------------------- arrival batches

def readings_incremental_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the feed in batches by date of arrival into the clean table and return it.

    A first load takes a year of arrival days at a time, in order; the result does
    not depend on where batches begin. Daily loads call ``merge_batch`` with a day. Bad rows
    are kept by their day in either case.
    """
    out = out or fresh_path(spark, "readings_incremental_merge")
    readings, stations = read_table(spark, root, "readings"), read_table(spark, root, "stations")
    # files arrive in the course of time, so a year lies in few of them; the others are not opened for it
    file = F.col("_metadata.file_path")
    years = readings.select(F.year("loaded_at").alias("year"), file.alias("file")).groupBy("year") \
        .agg(F.collect_set("file").alias("files")).orderBy("year").collect()
    for year, files in years:
        merge_batch(readings.where(file.isin(files) & F.year("loaded_at").eqNullSafe(F.lit(year))), stations, out)
    return clean_table(spark, out)


# --------------------------------------------------------------------------- structured streaming

def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 200) -> DataFrame:
    """The feed at ``path``, one file or a folder of part files, as a stream with a declared schema."""
    stream = spark.readStream.schema(SCHEMAS["readings"]).option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return stream.parquet(path)
    folder, _, name = path.rpartition("/")
    return stream.option("pathGlobFilter", name).parquet(folder)


def run_stream_ingest(spark: SparkSession, path: str, stations: DataFrame, out: str, available_now: bool = True,
                      max_batches: int | None = None, max_files_per_trigger: int = 200, with_index: bool = False):
    """Run (or resume) the streaming ingest from its checkpoint under ``out``.

    With ``available_now`` the query drains what has arrived and stops;
    ``max_batches`` stops it earlier, as an interruption would.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, stations, out, F.lit(batch_id), with_index)

    writer = feed_stream(spark, path, max_files_per_trigger).writeStream.foreachBatch(each_batch) \
        .option("checkpointLocation", f"{out}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if max_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and (query.lastProgress is None or
                                  query.lastProgress.get("batchId", -1) + 1 < max_batches):
            query.awaitTermination(0.2)
        query.stop()
    return query


def readings_stream_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the feed through the cleaning rules into the clean table and return it."""
    out = out or fresh_path(spark, "readings_stream_ingest")
    run_stream_ingest(spark, table_path(root, "readings"), read_table(spark, root, "stations"), out)
    return clean_table(spark, out)


def air_quality_index_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep a stored table of index and band current as the feed streams in, and return it.

    A correction replaces the row of its key.
    """
    out = out or fresh_path(spark, "air_quality_index_stream")
    run_stream_ingest(spark, table_path(root, "readings"), read_table(spark, root, "stations"), out, with_index=True)
    return index_table(spark, out)
