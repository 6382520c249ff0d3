"""Benchmark timing analysis: per-series moments and fits, speed-up tables, trace summary.

A series is one experiment of ``timing_runs`` (x = processors, y = seconds).
Everything aggregates per experiment; windows partition by experiment over
already-aggregated settings, never over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.operators.quantiles import counted_quantiles
from lakeworks.operators.stats import pearson
from lakeworks.session import broadcast_if_small
from lakeworks.sources.tables import read_table

# Series moments and the speed-up table in plain SQL over `timing_runs`: a
# statement of what the jobs return, used to check them.
SERIES_MOMENTS_SQL = """
SELECT experiment, count(*) AS n, avg(processors) AS mean_x, var_pop(processors) AS var_x,
       avg(seconds) AS mean_y, var_pop(seconds) AS var_y
FROM timing_runs WHERE seconds IS NOT NULL GROUP BY experiment
"""

SCALING_METRICS_SQL = """
WITH settings AS (
    SELECT experiment, processors, avg(seconds) AS seconds
    FROM timing_runs WHERE seconds IS NOT NULL GROUP BY experiment, processors
), base AS (
    SELECT experiment, arg_min(processors, processors) AS base_processors,
           arg_min(seconds, processors) AS tb
    FROM settings GROUP BY experiment
)
SELECT s.experiment, s.processors, s.seconds, b.base_processors, b.tb / s.seconds AS speed_up,
       b.tb / s.seconds / s.processors AS efficiency, s.processors * s.seconds AS cost
FROM settings s JOIN base b USING (experiment)
"""

RELATIVE_SCALING_SQL = """
WITH settings AS (
    SELECT experiment, processors, avg(seconds) AS seconds
    FROM timing_runs WHERE seconds IS NOT NULL GROUP BY experiment, processors
), base AS (
    SELECT experiment, max(seconds) FILTER (WHERE processors = 16) AS tb FROM settings GROUP BY experiment
)
SELECT s.experiment, s.processors, b.tb / s.seconds AS speed_up,
       16 * (b.tb / s.seconds) / s.processors AS efficiency, s.processors / 16 AS ceiling
FROM settings s JOIN base b USING (experiment)
"""

SERIES_REGRESSION_SQL = """
WITH fits AS (
    SELECT experiment, regr_slope(seconds, processors) AS slope, regr_intercept(seconds, processors) AS intercept,
           CASE WHEN var_pop(seconds) > 0 THEN corr(seconds, processors) END AS r
    FROM timing_runs WHERE seconds IS NOT NULL GROUP BY experiment HAVING count(DISTINCT processors) >= 2
)
SELECT experiment, CAST(x AS INTEGER) AS x, intercept + slope * x AS y_hat, slope, intercept, r
FROM fits, range(0, 21) t(x)
"""

TRACE_SUMMARY_SQL = """
WITH ordered AS (
    SELECT value AS energy, row_number() OVER (ORDER BY ts NULLS FIRST, event_id NULLS FIRST, value NULLS FIRST) AS pos
    FROM events
)
SELECT count(energy) AS n, avg(energy) AS mean, quantile_cont(energy, 0.5) AS median,
       quantile_cont(energy, 0.025) AS lo, quantile_cont(energy, 0.975) AS hi
FROM ordered WHERE pos > 100
"""


def _points(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("seconds").isNotNull()).select(
        "experiment", F.col("processors").cast("double").alias("x"), F.col("seconds").alias("y"))


def series_moments_frame(runs: DataFrame) -> DataFrame:
    return _points(runs).groupBy("experiment").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean_x"), F.var_pop("x").alias("var_x"),
        F.avg("y").alias("mean_y"), F.var_pop("y").alias("var_y"))


def series_moments(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population variance of processors and time per experiment."""
    return series_moments_frame(read_table(spark, root, "timing_runs"))


def series_regression_frame(runs: DataFrame, grid: Sequence[int] = range(0, 21)) -> DataFrame:
    fits = _points(runs).groupBy("experiment").agg(
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
        pearson(F.col("y"), F.col("x")).alias("r"), F.regr_sxx("y", "x").alias("_sxx"))
    fits = fits.filter(F.col("_sxx") > 0).drop("_sxx")
    xs = F.explode(F.array(*[F.lit(int(v)) for v in grid])).alias("x")
    out = fits.select("experiment", xs, "slope", "intercept", "r")
    return out.select("experiment", "x", (F.col("intercept") + F.col("slope") * F.col("x")).alias("y_hat"),
                      "slope", "intercept", "r")


def series_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of time on processors per experiment, evaluated at x = 0..20."""
    return series_regression_frame(read_table(spark, root, "timing_runs"))


def setting_times(runs: DataFrame) -> DataFrame:
    """Tp: mean of non-null seconds per experiment and processor count."""
    return runs.filter(F.col("seconds").isNotNull()).groupBy("experiment", "processors") \
        .agg(F.avg("seconds").alias("seconds"))


def scaling_frame(runs: DataFrame) -> DataFrame:
    tp = setting_times(runs)
    w = Window.partitionBy("experiment")
    tp = tp.withColumn("base_processors", F.min("processors").over(w)) \
        .withColumn("_tb", F.min_by("seconds", "processors").over(w))
    speed = F.try_divide(F.col("_tb"), F.col("seconds"))
    return tp.select("experiment", "processors", "seconds", "base_processors",
                     speed.alias("speed_up"),
                     F.try_divide(speed, F.col("processors").cast("double")).alias("efficiency"),
                     (F.col("processors") * F.col("seconds")).alias("cost"))


def scaling_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Speed-up, efficiency and cost against each experiment's smallest processor count."""
    return scaling_frame(read_table(spark, root, "timing_runs"))


def relative_scaling_frame(runs: DataFrame, base: int = 16) -> DataFrame:
    tp = setting_times(runs)
    w = Window.partitionBy("experiment")
    tp = tp.withColumn("_tb", F.max(F.when(F.col("processors") == base, F.col("seconds"))).over(w))
    speed = F.try_divide(F.col("_tb"), F.col("seconds"))
    p = F.col("processors").cast("double")
    return tp.select("experiment", "processors", speed.alias("speed_up"),
                     F.try_divide(F.lit(float(base)) * speed, p).alias("efficiency"),
                     (p / F.lit(float(base))).alias("ceiling"))


def relative_scaling(spark: SparkSession, root: str, base: int = 16) -> DataFrame:
    """Speed-up, efficiency and ideal ceiling against a ``base``-processor run."""
    return relative_scaling_frame(read_table(spark, root, "timing_runs"), base)


def apply_patches(runs: DataFrame, patches: Sequence[tuple[str, int, float]]) -> DataFrame:
    """Replace seconds of every run whose (experiment, processors) has a patch."""
    if not patches:
        return runs
    spark = runs.sparkSession
    fix = spark.createDataFrame([(e, int(p), float(s)) for e, p, s in patches],
                                "experiment string, processors long, _patched double")
    fix = broadcast_if_small(fix.dropDuplicates(["experiment", "processors"]))
    joined = runs.join(fix, ["experiment", "processors"], "left")
    return joined.withColumn("seconds", F.coalesce("_patched", "seconds")).drop("_patched")


def corrected_scaling_metrics(spark: SparkSession, root: str,
                              patches: Sequence[tuple[str, int, float]] = ()) -> DataFrame:
    """Scaling metrics after overriding chosen (experiment, processors) times."""
    return scaling_frame(apply_patches(read_table(spark, root, "timing_runs"), patches))


# --------------------------------------------------------------------------- trace summary

TRACE_QUANTILES = {"median": 0.5, "lo": 0.025, "hi": 0.975}


def _literal(v, data_type):
    return F.lit(v.isoformat(sep=" ") if hasattr(v, "isoformat") else v).cast(data_type)


def trace_summary_frame(trace: DataFrame, order: Sequence[str], value: str, burn_in: int = 100) -> DataFrame:
    """Mean, median and central 95% interval of ``value`` after the first ``burn_in`` rows.

    Rows are ordered by ``order`` then by ``value``, ascending with nulls first.
    The burn-in boundary is the ``burn_in``-th row of that order, found with a
    top-k (bounded by ``burn_in`` rows per task); the sample is every row after
    it, plus the copies of the boundary row itself that lie past the burn-in.
    A null or NaN value is missing: its row has a place in the order, first among
    equals, but does not enter the figures.
    """
    trace = trace.withColumn(value, F.when(~F.isnan(value), F.col(value)))
    keys = list(order) + [value]
    head = trace.select(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in keys]) \
        .limit(burn_in).collect() if burn_in > 0 else []
    sample, in_burn_in = trace, F.lit(0)
    if burn_in > 0 and len(head) < burn_in:
        sample = trace.limit(0)
    elif burn_in > 0:
        last = head[-1]
        after, equal = None, None
        for c in reversed(keys):
            col, v = F.col(c), last[c]
            if v is None:
                gt, eq = col.isNotNull(), col.isNull()
            else:
                lit = _literal(v, trace.schema[c].dataType)
                gt, eq = F.coalesce(col > lit, F.lit(False)), F.coalesce(col == lit, F.lit(False))
            after = gt if after is None else gt | (eq & after)
            equal = eq if equal is None else eq & equal
        in_head = sum(1 for r in head if all(r[c] == last[c] for c in keys))
        sample = trace.filter(after | equal)
        in_burn_in = F.when(F.col(value).eqNullSafe(F.lit(last[value])), in_head).otherwise(0)
    counts = (sample.groupBy(value).agg((F.count(F.lit(1)) - in_burn_in).alias("n"))
              .filter(F.col(value).isNotNull() & (F.col("n") > 0)).select(F.col(value).alias("v"), "n"))
    q = counted_quantiles(counts, [], "v", TRACE_QUANTILES).drop("n").withColumn("_k", F.lit(1))
    m = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), (F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("mean")) \
        .withColumn("_k", F.lit(1))
    return m.join(q, "_k", "left").select("n", "mean", "median", "lo", "hi")


def trace_summary(spark: SparkSession, root: str, burn_in: int = 100) -> DataFrame:
    """Summary of a sampler trace after burn-in; the events table stands in for the trace
    (ordered by ts, then event_id, nulls first)."""
    events = read_table(spark, root, "events").select("ts", "event_id", F.col("value").alias("energy"))
    return trace_summary_frame(events, ["ts", "event_id"], "energy", burn_in)
