"""Air-quality study: from the raw pollutant feed to a labelled borough profile.

Stages, each a function over DataFrames plus a job over a folder of tables:

* ``clean_readings`` quarantines bad rows and keeps one winning reading per
  (station, parameter, time): the latest delivery, the larger value on ties.
* ``station_zone_frame`` maps stations to boroughs by a normalised name key.
* ``borough_profile_frame`` counts facilities, flags stations and averages
  pollutants per borough (aggregating before every join).
* ``enriched_frame``, ``monthly_zone_grid_frame``, ``index_frame``,
  ``compliance_frame`` and the logistic models build on those.

The feed is the largest table: it is shuffled once, by its reading key, to pick
winners; every dimension (stations, boroughs) joins as a size-checked
broadcast, and every aggregate runs partial-then-final.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.air_index import INDEXED_PARAMETERS, imeca, index_band, meets_norm
from lakeworks.functions.air_index import linear_sub_index, pm10_sub_index, sub_index
from lakeworks.functions.names import extract_after_marker, match_key
from lakeworks.operators.io import write_csv, write_parquet
from lakeworks.session import broadcast_if_small, cut_lineage, fresh_path
from lakeworks.sources.tables import read_table

# Measured parameters and the profile column that holds each one's mean.
POLLUTANTS = [("SO2", "so2"), ("NO2", "no2"), ("CO", "co"), ("O3", "o3"),
              ("PM10", "pm10"), ("PM2.5", "pm25"), ("NO", "no")]

# Facility kinds counted per borough, in profile column order.
FACILITY_KINDS = ["parking_meter", "school_public", "school_private", "market",
                  "dump_site", "green_area", "weather_station"]

# The seven borough attributes attached to readings and used as model features.
BOROUGH_ATTRIBUTES = ["population", "area_km2", "households", "altitude_m",
                      "green_space_ha", "median_age", "vehicles"]

PROFILE_FEATURES = [f"n_{k}" for k in FACILITY_KINDS] + ["has_station"]

READING_KEY = ["station_code", "parameter", "measured_at"]
CLEAN_COLUMNS = ["measured_at", "station_code", "parameter", "unit", "value", "loaded_at"]

# The clean readings as plain SQL over the tables `readings` and `stations`,
# a statement of what the ingest keeps, used to check it.
CLEAN_READINGS_SQL = """
WITH known AS (
    SELECT DISTINCT upper(trim(station_code)) AS station_code FROM stations
), good AS (
    SELECT r.measured_at, upper(trim(r.station_code)) AS station_code, r.parameter, r.unit,
           r.value, r.loaded_at
    FROM readings r
    JOIN known k ON upper(trim(r.station_code)) = k.station_code
    WHERE r.value IS NOT NULL AND NOT isnan(r.value) AND r.value >= 0
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY station_code, parameter, measured_at
        ORDER BY loaded_at DESC NULLS LAST, value DESC, unit DESC NULLS LAST) AS pick
    FROM good
)
SELECT measured_at, station_code, parameter, unit, value, loaded_at FROM ranked WHERE pick = 1
"""

# The match key of a borough name in SQL: trim, collapse blanks, lower-case,
# fold accented vowels, then resolve the four known aliases.
def _sql_name_key(x: str) -> str:
    folded = f"translate(lower(regexp_replace(trim({x}), '\\s+', ' ', 'g')), 'áéíóúü', 'aeiouu')"
    return (f"coalesce(CASE {folded} WHEN 'b. ocotlan' THEN 'bosque ocotlan' "
            f"WHEN 'la magdalena tepic' THEN 'magdalena tepic' "
            f"WHEN 'sta. ursula ñuu' THEN 'santa ursula ñuu' "
            f"WHEN 'cuautli' THEN 'cuautli del rio' END, {folded})")


# Station-to-borough map and the borough profile in plain SQL over `stations`,
# `boroughs`, `facilities` and `readings`.
STATION_ZONE_MAP_SQL = f"""
WITH bk AS (SELECT borough_id, borough_name, {_sql_name_key("borough_name")} AS k FROM boroughs)
SELECT s.station_code, b.borough_id, b.borough_name,
       CASE WHEN b.borough_id IS NULL THEN 0 ELSE 1 END AS in_area
FROM stations s LEFT JOIN bk b ON {_sql_name_key("s.borough")} = b.k
"""

_MARKER_SQL = "regexp_extract(address, '(?i)DELEGACION ([^,]*)', 1)"

BOROUGH_PROFILE_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
bk AS (SELECT borough_id, borough_name, {_sql_name_key("borough_name")} AS k FROM boroughs),
zm AS (
    SELECT DISTINCT upper(trim(s.station_code)) AS station_code, b.borough_id
    FROM stations s JOIN bk b ON {_sql_name_key("s.borough")} = b.k
),
fac AS (
    SELECT f.facility_id, f.kind, b.borough_id
    FROM (SELECT DISTINCT facility_id, kind,
                 coalesce(borough, CASE WHEN trim({_MARKER_SQL}) <> '' THEN {_MARKER_SQL} END) AS named
          FROM facilities) f
    JOIN bk b ON {_sql_name_key("f.named")} = b.k
),
counts AS (
    SELECT borough_id,
           count(DISTINCT facility_id) FILTER (WHERE kind = 'parking_meter') AS n_parking_meter,
           count(DISTINCT facility_id) FILTER (WHERE kind = 'school_public') AS n_school_public,
           count(DISTINCT facility_id) FILTER (WHERE kind = 'school_private') AS n_school_private,
           count(DISTINCT facility_id) FILTER (WHERE kind = 'market') AS n_market,
           count(DISTINCT facility_id) FILTER (WHERE kind = 'dump_site') AS n_dump_site,
           count(DISTINCT facility_id) FILTER (WHERE kind = 'green_area') AS n_green_area,
           count(DISTINCT facility_id) FILTER (WHERE kind = 'weather_station') AS n_weather_station
    FROM fac GROUP BY borough_id
),
means AS (
    SELECT zm.borough_id,
           avg(value) FILTER (WHERE parameter = 'SO2') AS so2, avg(value) FILTER (WHERE parameter = 'NO2') AS no2,
           avg(value) FILTER (WHERE parameter = 'CO') AS co, avg(value) FILTER (WHERE parameter = 'O3') AS o3,
           avg(value) FILTER (WHERE parameter = 'PM10') AS pm10,
           avg(value) FILTER (WHERE parameter = 'PM2.5') AS pm25, avg(value) FILTER (WHERE parameter = 'NO') AS no
    FROM clean JOIN zm USING (station_code) GROUP BY zm.borough_id
)
SELECT b.borough_id, b.borough_name,
       coalesce(c.n_parking_meter, 0) AS n_parking_meter, coalesce(c.n_school_public, 0) AS n_school_public,
       coalesce(c.n_school_private, 0) AS n_school_private, coalesce(c.n_market, 0) AS n_market,
       coalesce(c.n_dump_site, 0) AS n_dump_site, coalesce(c.n_green_area, 0) AS n_green_area,
       coalesce(c.n_weather_station, 0) AS n_weather_station,
       CAST(CASE WHEN b.borough_id IN (SELECT borough_id FROM zm) THEN 1 ELSE 0 END AS INTEGER) AS has_station,
       m.so2, m.no2, m.co, m.o3, m.pm10, m.pm25, m.no
FROM boroughs b LEFT JOIN counts c USING (borough_id) LEFT JOIN means m USING (borough_id)
"""

COMPLIANCE_LABELS_SQL = f"""
WITH profile AS ({BOROUGH_PROFILE_SQL}),
flags AS (
    SELECT borough_id,
           CASE WHEN o3 * 100 / 0.11 < 100 THEN 1 ELSE 0 END AS ok_o3,
           CASE WHEN co * 100 / 11 < 100 THEN 1 ELSE 0 END AS ok_co,
           CASE WHEN so2 * 100 / 0.13 < 100 THEN 1 ELSE 0 END AS ok_so2,
           CASE WHEN no2 * 100 / 0.21 < 100 THEN 1 ELSE 0 END AS ok_no2,
           CASE WHEN (CASE WHEN pm10 <= 120 THEN pm10 * 0.833 WHEN pm10 <= 320 THEN pm10 * 0.5 + 40
                           ELSE pm10 * 0.625 END) < 100 THEN 1 ELSE 0 END AS ok_pm10
    FROM profile
)
SELECT *, CASE WHEN (ok_o3 + ok_co + ok_so2 + ok_no2 + ok_pm10) / 5 >= 0.5 THEN 1 ELSE 0 END AS clean_air
FROM flags
"""

ENRICHED_READINGS_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
bk AS (SELECT borough_id, {_sql_name_key("borough_name")} AS k FROM boroughs),
zm AS (
    SELECT DISTINCT upper(trim(s.station_code)) AS station_code, b.borough_id
    FROM stations s JOIN bk b ON {_sql_name_key("s.borough")} = b.k
)
SELECT c.measured_at, CAST(year(c.measured_at) AS INTEGER) AS year, CAST(month(c.measured_at) AS INTEGER) AS month,
       CAST(day(c.measured_at) AS INTEGER) AS day, CAST(hour(c.measured_at) AS INTEGER) AS hour,
       c.station_code, c.parameter, c.value, b.borough_id, b.borough_name, b.population, b.area_km2,
       b.households, b.altitude_m, b.green_space_ha, b.median_age, b.vehicles
FROM clean c JOIN zm USING (station_code) JOIN boroughs b ON b.borough_id = zm.borough_id
"""

MONTHLY_ZONE_GRID_SQL = f"""
WITH e AS ({ENRICHED_READINGS_SQL}),
means AS (SELECT year, month, parameter, borough_id, avg(value) AS m FROM e GROUP BY year, month, parameter, borough_id),
b AS (SELECT min(year * 12 + month - 1) AS lo, max(year * 12 + month - 1) AS hi FROM means),
months AS (SELECT unnest(range(lo, hi + 1)) AS mi FROM b WHERE lo IS NOT NULL),
params AS (SELECT p FROM (VALUES ('SO2'), ('NO2'), ('CO'), ('O3'), ('PM10'), ('PM2.5'), ('NO')) t(p)),
grid AS (
    SELECT CAST(mi // 12 AS INTEGER) AS year, CAST(mi % 12 + 1 AS INTEGER) AS month, p AS parameter, bo.borough_id
    FROM months, params, boroughs bo
)
SELECT g.year, g.month, g.parameter, g.borough_id, coalesce(m.m, 0.0) AS mean_value
FROM grid g LEFT JOIN means m USING (year, month, parameter, borough_id)
"""

AIR_QUALITY_STUDY_SQL = f"""
WITH profile AS ({BOROUGH_PROFILE_SQL}), labels AS ({COMPLIANCE_LABELS_SQL})
SELECT p.*, l.ok_o3, l.ok_co, l.ok_so2, l.ok_no2, l.ok_pm10, l.clean_air
FROM profile p JOIN labels l USING (borough_id)
"""


# The index and band of every clean reading of the five indexed pollutants in plain SQL.
AIR_QUALITY_INDEX_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
scored AS (
    SELECT measured_at, station_code, parameter, value,
           CAST(trunc(CASE parameter
               WHEN 'O3' THEN value * 100 / 0.11
               WHEN 'CO' THEN value * 100 / 11
               WHEN 'SO2' THEN value * 100 / 0.13
               WHEN 'NO2' THEN value * 100 / 0.21
               WHEN 'PM10' THEN CASE WHEN value <= 120 THEN value * 0.833
                                     WHEN value <= 320 THEN value * 0.5 + 40
                                     ELSE value * 0.625 END
           END) AS BIGINT) AS imeca
    FROM clean WHERE parameter IN ('O3', 'CO', 'SO2', 'NO2', 'PM10')
)
SELECT *, CASE WHEN imeca < 100 THEN 'Satisfactorio' WHEN imeca <= 200 THEN 'No Satisfactorio'
               WHEN imeca <= 300 THEN 'Mala' ELSE 'Muy mala' END AS band
FROM scored
"""


# --------------------------------------------------------------------------- ingest

def _known_codes(stations: DataFrame) -> DataFrame:
    codes = stations.select(F.upper(F.trim("station_code")).alias("station_code")).distinct()
    return broadcast_if_small(codes.withColumn("known", F.lit(True)))


def classify_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Feed rows with an upper-cased station code and a quarantine ``reason`` (null when good)."""
    rows = readings.withColumn("station_code", F.upper(F.trim("station_code")))
    rows = rows.join(_known_codes(stations), "station_code", "left")
    v = F.col("value")
    reason = (F.when(v.isNull(), "null_value")
              .when(F.isnan(v), "nan_value")
              .when(v < 0, "negative_value")
              .when(F.col("known").isNull(), "unknown_station"))
    return rows.withColumn("reason", reason).drop("known")


def pick_winners(good: DataFrame) -> DataFrame:
    """One row per reading key: latest ``loaded_at`` wins, a larger value breaks ties.

    ``max`` over a struct orders by its fields left to right; it aggregates
    partially before the shuffle, so repeated deliveries collapse map-side.
    """
    best = F.max(F.struct("loaded_at", "value", "unit")).alias("w")
    return (good.groupBy(*READING_KEY).agg(best)
            .select("measured_at", "station_code", "parameter",
                    F.col("w.unit").alias("unit"), F.col("w.value").alias("value"),
                    F.col("w.loaded_at").alias("loaded_at")))


def clean_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    classified = classify_readings(readings, stations)
    return pick_winners(classified.filter(F.col("reason").isNull()))


def quarantine(readings: DataFrame, stations: DataFrame) -> DataFrame:
    return classify_readings(readings, stations).filter(F.col("reason").isNotNull())


def _with_year_month(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("measured_at")).withColumn("month", F.month("measured_at"))


def ingest(readings: DataFrame, stations: DataFrame, out: str) -> DataFrame:
    """Write quarantine and the clean table (partitioned by year and month); return the clean table."""
    classified = classify_readings(readings, stations)
    bad = classified.filter(F.col("reason").isNotNull())
    write_parquet(bad, f"{out}/quarantine")
    # Range-partitioning on the reading key, time first, satisfies the grouping
    # (no second shuffle) and gives each task a contiguous stretch of time, so a
    # task writes into few month folders and files stay few and large.
    good = classified.filter(F.col("reason").isNull()).repartitionByRange(
        "measured_at", "station_code", "parameter")
    clean = pick_winners(good)
    written = write_parquet(_with_year_month(clean), f"{out}/clean", partition_by=["year", "month"])
    return written.select(*CLEAN_COLUMNS)


def readings_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the raw feed into one reading per station, parameter and time."""
    out = out or fresh_path(spark, "readings_ingest")
    return ingest(read_table(spark, root, "readings"), read_table(spark, root, "stations"), out)


# --------------------------------------------------------------------------- zones

def _borough_keys(boroughs: DataFrame) -> DataFrame:
    keys = boroughs.select("borough_id", "borough_name",
                           match_key(F.col("borough_name")).alias("name_key"))
    return broadcast_if_small(keys)


def station_zone_frame(stations: DataFrame, boroughs: DataFrame) -> DataFrame:
    st = stations.select("station_code", match_key(F.col("borough")).alias("name_key"))
    joined = st.join(_borough_keys(boroughs), "name_key", "left")
    return joined.select("station_code", "borough_id", "borough_name",
                         F.when(F.col("borough_id").isNotNull(), 1).otherwise(0).alias("in_area"))


def station_zone_map(spark: SparkSession, root: str) -> DataFrame:
    """Each station's borough; ``in_area`` marks stations inside the study area."""
    return station_zone_frame(read_table(spark, root, "stations"), read_table(spark, root, "boroughs"))


def mapped_stations(zone_map: DataFrame) -> DataFrame:
    """In-area stations by the station code the clean readings carry (trimmed, upper-case)."""
    codes = zone_map.filter("in_area = 1").select(F.upper(F.trim("station_code")).alias("station_code"),
                                                  "borough_id").distinct()
    return broadcast_if_small(codes)


def facility_boroughs(facilities: DataFrame, boroughs: DataFrame) -> DataFrame:
    """One row per facility with a matched borough: facility_id, kind, borough_id.

    The borough is the borough column, else the address text after the
    marker word; both are matched by the same name key as stations.
    """
    one_each = facilities.dropDuplicates(["facility_id"])
    named = one_each.select(
        "facility_id", "kind",
        match_key(F.coalesce(F.col("borough"), extract_after_marker(F.col("address")))).alias("name_key"))
    return named.join(_borough_keys(boroughs).drop("borough_name"), "name_key").drop("name_key")


# --------------------------------------------------------------------------- profile

def pollutant_means(clean: DataFrame, zone_map: DataFrame) -> DataFrame:
    located = clean.join(mapped_stations(zone_map), "station_code")
    means = [F.avg(F.when(F.col("parameter") == p, F.col("value"))).alias(c) for p, c in POLLUTANTS]
    return located.groupBy("borough_id").agg(*means)


def borough_profile_frame(clean: DataFrame, zone_map: DataFrame, facilities: DataFrame,
                          boroughs: DataFrame) -> DataFrame:
    counts = facility_boroughs(facilities, boroughs).groupBy("borough_id").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{k}") for k in FACILITY_KINDS])
    flags = zone_map.filter("in_area = 1").select("borough_id").distinct() \
        .withColumn("has_station", F.lit(1))
    means = pollutant_means(clean, zone_map)
    base = boroughs.select("borough_id", "borough_name")
    prof = base.join(counts, "borough_id", "left").join(flags, "borough_id", "left") \
        .join(means, "borough_id", "left")
    fill = {f"n_{k}": 0 for k in FACILITY_KINDS}
    fill["has_station"] = 0
    prof = prof.na.fill(fill)
    return prof.select("borough_id", "borough_name",
                       *[F.col(f"n_{k}").cast("long").alias(f"n_{k}") for k in FACILITY_KINDS],
                       F.col("has_station").cast("int").alias("has_station"),
                       *[c for _, c in POLLUTANTS])


def _profile_inputs(spark: SparkSession, root: str):
    stations = read_table(spark, root, "stations")
    boroughs = read_table(spark, root, "boroughs")
    clean = clean_readings(read_table(spark, root, "readings"), stations)
    zone = station_zone_frame(stations, boroughs)
    return clean, zone, read_table(spark, root, "facilities"), boroughs


def write_profile(profile: DataFrame, out: str) -> DataFrame:
    """Write the profile as Parquet and as CSV with a header; return the Parquet copy."""
    written = write_parquet(profile, f"{out}/parquet")
    write_csv(written, f"{out}/csv")
    return written


def borough_profile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per borough: facility counts by kind, station flag and pollutant means."""
    out = out or fresh_path(spark, "borough_profile")
    return write_profile(borough_profile_frame(*_profile_inputs(spark, root)), out)


# --------------------------------------------------------------------------- enriched facts

def calendar_parts(ts: str = "measured_at") -> list:
    c = F.col(ts)
    return [F.year(c).alias("year"), F.month(c).alias("month"),
            F.dayofmonth(c).alias("day"), F.hour(c).alias("hour")]


def enriched_frame(clean: DataFrame, zone_map: DataFrame, boroughs: DataFrame) -> DataFrame:
    dims = broadcast_if_small(boroughs.select("borough_id", "borough_name", *BOROUGH_ATTRIBUTES))
    facts = clean.join(mapped_stations(zone_map), "station_code").join(dims, "borough_id")
    return facts.select("measured_at", *calendar_parts(), "station_code", "parameter", "value",
                        "borough_id", "borough_name", *BOROUGH_ATTRIBUTES)


def _enriched_inputs(spark: SparkSession, root: str) -> DataFrame:
    stations = read_table(spark, root, "stations")
    boroughs = read_table(spark, root, "boroughs")
    clean = clean_readings(read_table(spark, root, "readings"), stations)
    return enriched_frame(clean, station_zone_frame(stations, boroughs), boroughs)


def enriched_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean readings inside the study area with calendar parts and borough attributes."""
    out = out or fresh_path(spark, "enriched_readings")
    rows = _enriched_inputs(spark, root).repartitionByRange("measured_at", "station_code")
    return write_parquet(rows, out, partition_by=["year", "month"])


# --------------------------------------------------------------------------- dense monthly grid

def monthly_zone_grid_frame(enriched: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Mean per month, parameter and borough over every month in range; empty cells are 0.

    The readings are aggregated once, to one row per cell. The first and last
    month are scalar subqueries over that small table, so nothing returns to
    the driver; the grid explodes the month range and the literal parameter
    list against the borough table and left-joins the means.
    """
    means = enriched.groupBy("year", "month", "parameter", "borough_id").agg(
        F.avg("value").alias("mean_value"))
    month_index = F.col("year") * 12 + F.col("month") - 1
    lo = means.select(F.min(month_index)).scalar()
    hi = means.select(F.max(month_index)).scalar()
    grid = boroughs.select("borough_id",
                           F.explode(F.array(*[F.lit(p) for p, _ in POLLUTANTS])).alias("parameter"))
    grid = grid.select("borough_id", "parameter", F.explode(F.sequence(lo, hi)).alias("m"))
    grid = grid.select((F.floor(F.col("m") / 12)).cast("int").alias("year"),
                       (F.col("m") % 12 + 1).cast("int").alias("month"), "parameter", "borough_id")
    joined = grid.join(means, ["year", "month", "parameter", "borough_id"], "left")
    return joined.select("year", "month", "parameter", "borough_id",
                         F.coalesce(F.col("mean_value"), F.lit(0.0)).alias("mean_value"))


def monthly_zone_grid(spark: SparkSession, root: str) -> DataFrame:
    """Dense month x parameter x borough grid of mean clean readings."""
    return monthly_zone_grid_frame(_enriched_inputs(spark, root), read_table(spark, root, "boroughs"))


# --------------------------------------------------------------------------- index

def index_frame(clean: DataFrame) -> DataFrame:
    rows = clean.filter(F.col("parameter").isin(*INDEXED_PARAMETERS))
    idx = imeca(F.col("parameter"), F.col("value"))
    return rows.select("measured_at", "station_code", "parameter", "value",
                       idx.alias("imeca")).withColumn("band", index_band(F.col("imeca")))


def air_quality_index(spark: SparkSession, root: str) -> DataFrame:
    """Integer air-quality index and band of every clean reading of the five indexed pollutants."""
    stations = read_table(spark, root, "stations")
    return index_frame(clean_readings(read_table(spark, root, "readings"), stations))


UNSATISFACTORY = 100


def episodes_frame(index: DataFrame, limit: int = UNSATISFACTORY) -> DataFrame:
    """Longest runs of neighbouring readings with an index of ``limit`` or more, per station and parameter.

    Readings of one run have the same number of lower readings before them. That
    number comes from a window over each month plus the counts of earlier months, so
    no station's whole history meets in one task.
    """
    series, month = ["station_code", "parameter"], F.date_trunc("month", "measured_at")
    low = F.when(F.col("imeca") >= limit, 0).otherwise(1)
    rows = index.select(*series, month.alias("month"), "measured_at", "imeca", low.alias("low"))
    earlier = Window.partitionBy(*series).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*series, "month").agg(F.sum("low").alias("n")).select(
        *series, "month", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    so_far = F.sum("low").over(Window.partitionBy(*series, "month").orderBy("measured_at"))
    in_month = (rows.withColumn("so_far", so_far).filter("low = 0").groupBy(*series, "month", "so_far").agg(
        F.min("measured_at").alias("started_at"), F.max("measured_at").alias("ended_at"),
        F.count(F.lit(1)).alias("n_readings"), F.min(F.struct((-F.col("imeca")).alias("less"), "measured_at")).alias("peak")))
    return (in_month.join(before, [*series, "month"]).groupBy(*series, (F.col("before") + F.col("so_far")).alias("run"))
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum("n_readings").alias("n_readings"), F.min("peak").alias("peak"))
            .select(*series, "started_at", "ended_at", "n_readings", (-F.col("peak.less")).alias("peak_imeca"),
                    F.col("peak.measured_at").alias("peak_at")))


def pollution_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every unbroken spell of unsatisfactory air per station and pollutant, with its peak."""
    return episodes_frame(air_quality_index(spark, root))


def pollution_ranking_frame(enriched: DataFrame) -> DataFrame:
    """Per month the boroughs by their worst sub-index of monthly means, with the pollutant behind it."""
    month = ["year", "month"]
    means = (enriched.filter(F.col("parameter").isin(*INDEXED_PARAMETERS))
             .groupBy(*month, "borough_id", "borough_name", "parameter").agg(F.avg("value").alias("mean")))
    worst = F.min(F.struct((-sub_index(F.col("parameter"), F.col("mean"))).alias("less"), "parameter"))
    # a month has at most one row for each borough
    order = Window.partitionBy(*month).orderBy("worst.less", "borough_id")
    return (means.groupBy(*month, "borough_id", "borough_name").agg(worst.alias("worst"))
            .withColumn("imeca", (-F.col("worst.less")).cast("long"))
            .select(*month, "borough_id", "borough_name", F.col("worst.parameter").alias("worst_parameter"), "imeca",
                    index_band(F.col("imeca")).alias("band"), F.row_number().over(order).alias("rank")))


def borough_pollution_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The most polluted boroughs of every month, by their worst air-quality index."""
    return pollution_ranking_frame(_enriched_inputs(spark, root))


# --------------------------------------------------------------------------- compliance

def compliance_frame(profile: DataFrame, scale: float = 100.0) -> DataFrame:
    flags = {
        "ok_o3": meets_norm(linear_sub_index("O3", F.col("o3"), scale)),
        "ok_co": meets_norm(linear_sub_index("CO", F.col("co"), scale)),
        "ok_so2": meets_norm(linear_sub_index("SO2", F.col("so2"), scale)),
        "ok_no2": meets_norm(linear_sub_index("NO2", F.col("no2"), scale)),
        "ok_pm10": meets_norm(pm10_sub_index(F.col("pm10"))),
    }
    out = profile.select("borough_id", *[e.alias(n) for n, e in flags.items()])
    vote = sum(F.col(n) for n in flags) / F.lit(len(flags))
    return out.withColumn("clean_air", F.when(vote >= 0.5, 1).otherwise(0))


def compliance_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per borough: whether each pollutant mean meets the norm, and a majority clean-air label."""
    return compliance_frame(borough_profile_frame(*_profile_inputs(spark, root)))


# Borough features that the logistic score weighs.
SCORE_FEATURES = ["n_school_public", "n_school_private", "n_green_area", "so2", "no2", "co", "o3", "pm10"]
# A choice of weights (missing names weigh 0) and the score they give in plain SQL, used to check logistic_score.
EXAMPLE_WEIGHTS = {"n_green_area": 0.05, "n_school_public": -0.02, "o3": -9.5, "pm10": 0.01}
EXAMPLE_INTERCEPT = -0.25
_EXAMPLE_Z_SQL = " + ".join([repr(EXAMPLE_INTERCEPT)] + [f"{w!r} * coalesce({n}, 0)" for n, w in EXAMPLE_WEIGHTS.items()])
LOGISTIC_SCORE_SQL = f"""
WITH p AS ({BOROUGH_PROFILE_SQL})
SELECT borough_id, 1 / (1 + exp(-({_EXAMPLE_Z_SQL}))) AS probability,
       CASE WHEN 1 / (1 + exp(-({_EXAMPLE_Z_SQL}))) > 0.5 THEN 1 ELSE 0 END AS predicted
FROM p
"""


def logistic_score_frame(profile: DataFrame, weights: dict[str, float], intercept: float) -> DataFrame:
    z = F.lit(float(intercept))
    for name in SCORE_FEATURES:
        z = z + F.lit(float(weights.get(name, 0.0))) * F.coalesce(F.col(name).cast("double"), F.lit(0.0))
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    return profile.select("borough_id", prob.alias("probability")) \
        .withColumn("predicted", F.when(F.col("probability") > 0.5, 1).otherwise(0))


def fit_score_weights(profile: DataFrame) -> tuple[dict[str, float], float]:
    """Weights and intercept that minimise the summed log-loss of the clean-air label plus half their squares.

    The profile has one row for each borough, which Newton's method fits on the driver.
    """
    rows = profile.join(compliance_frame(profile).select("borough_id", "clean_air"), "borough_id").select(
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in SCORE_FEATURES], "clean_air").collect()
    data = np.array(rows, dtype=float).reshape(len(rows), len(SCORE_FEATURES) + 1)
    x, y = np.hstack([data[:, :-1], np.ones((len(data), 1))]), data[:, -1]
    loss = lambda w: np.logaddexp(0, x @ w).sum() - y @ x @ w + w @ w / 2
    w = np.zeros(x.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        slope = x.T @ (p - y) + w
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(len(w)), slope)
        size = 1.0
        while size > 1e-12 and loss(w - size * step) > loss(w) - 1e-4 * size * (slope @ step):
            size /= 2
        if slope @ step < 1e-20 or size <= 1e-12:
            break
        w = w - size * step
    return dict(zip(SCORE_FEATURES, map(float, w))), float(w[-1])


def logistic_score(spark: SparkSession, root: str, weights: dict[str, float] | None = None,
                   intercept: float | None = None) -> DataFrame:
    """Score boroughs with logistic weights; positive above one half. What is not given is fitted to the clean-air label."""
    profile = cut_lineage(borough_profile_frame(*_profile_inputs(spark, root)))
    if weights is None or intercept is None:
        fitted, constant = fit_score_weights(profile)
        weights, intercept = fitted if weights is None else weights, constant if intercept is None else intercept
    return logistic_score_frame(profile, weights, intercept)


def fit_compliance_model(labelled: DataFrame):
    """Penalised logistic regression: summed log-loss + 0.5 * ||w||^2 (C = 1, intercept free).

    Spark minimises mean log-loss + regParam * 0.5 * ||w||^2, so regParam = 1 / n.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    n = labelled.count()
    vec = VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="features")
    data = vec.transform(labelled.select("borough_id", "clean_air",
                                         *[F.col(c).cast("double") for c in PROFILE_FEATURES]))
    data = data.withColumn("label", F.col("clean_air").cast("double"))
    lr = LogisticRegression(regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=200, tol=1e-10)
    return lr.fit(data), data


def compliance_classifier_frames(profile: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(scores per borough, coefficient table) for the clean-air logistic model."""
    spark = profile.sparkSession
    labels = compliance_frame(profile).select("borough_id", "clean_air")
    labelled = profile.join(labels, "borough_id")
    model, data = fit_compliance_model(labelled)
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(data).select(
        "borough_id", "clean_air",
        vector_to_array("probability")[1].alias("probability"))
    scored = scored.withColumn("predicted", F.when(F.col("probability") > 0.5, 1).otherwise(0))
    coefs = [("intercept", float(model.intercept))] + \
        [(name, float(w)) for name, w in zip(PROFILE_FEATURES, model.coefficients.toArray())]
    coef_df = spark.createDataFrame(coefs, "feature string, coefficient double")
    return scored, coef_df


def compliance_classifier(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit the clean-air logistic model on the borough profile and score every borough."""
    out = out or fresh_path(spark, "compliance_classifier")
    profile = write_parquet(borough_profile_frame(*_profile_inputs(spark, root)), f"{out}/profile")
    scored, coefs = compliance_classifier_frames(profile)
    write_parquet(coefs, f"{out}/coefficients")
    return scored


# --------------------------------------------------------------------------- whole study

def air_quality_study(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the feed, build the profile, label compliance, write the labelled profile."""
    out = out or fresh_path(spark, "air_quality_study")
    stations = read_table(spark, root, "stations")
    boroughs = read_table(spark, root, "boroughs")
    clean = ingest(read_table(spark, root, "readings"), stations, f"{out}/readings")
    zone = station_zone_frame(stations, boroughs)
    profile = write_profile(
        borough_profile_frame(clean, zone, read_table(spark, root, "facilities"), boroughs),
        f"{out}/profile")
    labelled = profile.join(compliance_frame(profile), "borough_id")
    return write_parquet(labelled, f"{out}/labelled_profile")
