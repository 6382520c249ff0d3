"""Column profiles of whole tables: type, nulls, completeness and distinct values.

Each row is unpivoted into one cell per column. The exact profile counts the cells of
each (column, value) first, so only that count is shuffled, never a row. The
approximate one groups hashed cells by column: each task ships one small HyperLogLog++
sketch per column. NaN counts as missing in floating columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.sources.tables import SCHEMAS, read_table

PROFILED_TABLES = ["facilities", "readings", "reviews"]



def _table_profile_sql(table: str) -> str:
    """Plain-SQL profile of one declared table, one SELECT per column."""
    parts = []
    for f in SCHEMAS[table].fields:
        c = f'"{f.name}"'
        v = f"CASE WHEN NOT isnan({c}) THEN {c} END" if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
            f"count(*) AS n_rows, count(*) - count({v}) AS n_nulls, "
            f"round(100.0 * count({v}) / count(*), 2) AS completeness, "
            f"count(DISTINCT {v}) + CASE WHEN count(*) > count({v}) THEN 1 ELSE 0 END AS n_distinct FROM {table}")
    return "\nUNION ALL\n".join(parts)


# The exact profile of the three profiled tables in plain SQL, used to check table_profile.
TABLE_PROFILE_SQL = "\nUNION ALL\n".join(_table_profile_sql(t) for t in PROFILED_TABLES)

# Non-null counts of the scan columns per modality in plain SQL, used to check the job.
SCAN_NON_NULL_COUNTS_SQL = """
SELECT modality, column_name, n_non_null FROM (
    SELECT modality, count(scan_id) AS scan_id, count(path) AS path, count(modality) AS modality_n,
           count(finding) AS finding, count("view") AS "view", count(height) AS height, count(width) AS width,
           count(channels) AS channels, count(pixels) AS pixels, count(mask) AS mask,
           count(volume_id) AS volume_id, count(slice_no) AS slice_no
    FROM scans GROUP BY modality
) UNPIVOT (n_non_null FOR column_name IN (scan_id, path, modality_n AS 'modality', finding, "view", height, width,
                                           channels, pixels, mask, volume_id, slice_no))
"""


def _present(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def _cells(df: DataFrame, value: Callable[[Column], Column]) -> DataFrame:
    """``(i, v)``: for each row and column its number and ``value``, null where missing. Both zeros are one value."""
    cells = []
    for i, field in enumerate(df.schema.fields):
        v = _present(df, field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            v = F.when(v == 0, F.lit(0.0).cast(field.dataType)).otherwise(v)
        cells.append(F.struct(F.lit(i).alias("i"), F.when(v.isNotNull(), value(v)).alias("v")))
    return df.select(F.inline(F.array(*cells)))


def profile_frame(df: DataFrame, table_name: str, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    if exact:
        values = _cells(df, lambda v: v.cast("string").cast("binary")).groupBy("i", "v").agg(F.count("*").alias("n"))
        stats = values.groupBy("i").agg(
            F.sum("n").alias("n_rows"), F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("n_nulls"),
            F.count("v").alias("d"))
    else:
        stats = _cells(df, F.xxhash64).groupBy("i").agg(
            F.count("*").alias("n_rows"), (F.count("*") - F.count("v")).alias("n_nulls"),
            F.approx_count_distinct("v", rsd).alias("d"))
    # One row per column even for an empty table; the column list is the schema.
    columns = df.sparkSession.range(len(df.columns)).select(F.col("id").cast("int").alias("i"))
    out = columns.join(F.broadcast(stats), "i", "left").fillna(0, ["n_rows", "n_nulls", "d"])
    return _finish(df, table_name, out)


def _finish(df: DataFrame, table_name: str, out: DataFrame) -> DataFrame:
    """Name the column of each (n_rows, i, n_nulls, d) row; a null counts as one distinct value."""
    names = F.array(*[F.lit(n) for n in df.columns])
    types = F.array(*[F.lit(f.dataType.simpleString()) for f in df.schema.fields])
    completeness = F.round(F.try_divide((F.col("n_rows") - F.col("n_nulls")) * 100.0, F.col("n_rows")), 2)
    return out.select(F.lit(table_name).alias("table_name"),
                      F.element_at(names, F.col("i") + 1).alias("column_name"),
                      F.element_at(types, F.col("i") + 1).alias("data_type"),
                      F.col("n_rows").cast("long").alias("n_rows"),
                      F.col("n_nulls").cast("long").alias("n_nulls"), completeness.alias("completeness"),
                      (F.col("d") + F.when(F.col("n_nulls") > 0, 1).otherwise(0)).cast("long").alias("n_distinct"))


def _profile_tables(spark: SparkSession, root: str, tables: Sequence[str], exact: bool) -> DataFrame:
    frames = [profile_frame(read_table(spark, root, t), t, exact) for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_profile(spark: SparkSession, root: str, tables: Sequence[str] = PROFILED_TABLES) -> DataFrame:
    """Exact column profile of each table, repeated rows included."""
    return _profile_tables(spark, root, tables, exact=True)


def approx_table_profile(spark: SparkSession, root: str,
                         tables: Sequence[str] = PROFILED_TABLES) -> DataFrame:
    """Column profile with sketched distinct counts (1% relative standard deviation)."""
    return _profile_tables(spark, root, tables, exact=False)


def non_null_counts_frame(df: DataFrame, by: str) -> DataFrame:
    """Per value of ``by`` (null forms its own group): non-null count of every column."""
    aggs = [F.count(F.col(f"`{c}`")).alias(f"_c{i}") for i, c in enumerate(df.columns)]
    agg = df.groupBy(by).agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("n_non_null"))
                        for i, c in enumerate(df.columns)])
    return agg.select(by, F.inline(entries))


def scan_non_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Non-null count of every scan column per imaging modality."""
    return non_null_counts_frame(read_table(spark, root, "scans"), "modality")


def complete_columns(df: DataFrame) -> DataFrame:
    """``df`` without the columns that miss a value in any row; an empty table keeps all.

    Which columns stay depends on the data, so one aggregate runs before the result is planned.
    """
    missing = df.agg(*(F.count_if(_present(df, c).isNull()).alias(c) for c in df.columns)).first()
    return df.select(*(F.col(f"`{c}`") for c, n in zip(df.columns, missing) if n == 0))


def drop_null_columns(spark: SparkSession, root: str) -> DataFrame:
    """The scans' metadata without the columns that have a missing value."""
    return complete_columns(read_table(spark, root, "scans").drop("pixels", "mask"))
