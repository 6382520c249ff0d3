"""Public-facility open data: locations, centroids, hexagon density, green areas, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions.geo import great_circle_km, hex_axial, local_xy, parse_lat_lon
from lakeworks.plans.air_quality import (UNSATISFACTORY, _MARKER_SQL, _sql_name_key, air_quality_index,
                                         facility_boroughs)
from lakeworks.sources.tables import read_table

# Facility counts per kind in plain SQL over `facilities`, used to check the job.
FACILITY_KIND_COUNTS_SQL = """
WITH counts AS (
    SELECT kind, count(DISTINCT facility_id) AS n FROM facilities WHERE kind IS NOT NULL GROUP BY kind
)
SELECT kind, n, CAST(row_number() OVER (ORDER BY n DESC, kind) AS INTEGER) AS rank FROM counts
"""

# Located facilities, centroids per borough and kind, and hexagon counts in plain SQL.
FACILITY_GEO_POINTS_SQL = r"""
WITH parts AS (
    SELECT DISTINCT facility_id,
        TRY_CAST(regexp_extract(geo_point, '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*,\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$', 1)
                 AS DOUBLE) AS latitude,
        TRY_CAST(regexp_extract(geo_point, '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*,\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$', 2)
                 AS DOUBLE) AS longitude
    FROM facilities
)
SELECT facility_id, latitude, longitude FROM parts
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
"""

BOROUGH_CENTROIDS_SQL = f"""
WITH points AS ({FACILITY_GEO_POINTS_SQL}),
bk AS (SELECT borough_id, {_sql_name_key("borough_name")} AS k FROM boroughs),
fac AS (
    SELECT DISTINCT f.facility_id, f.kind, b.borough_id
    FROM (SELECT facility_id, kind,
                 coalesce(borough, CASE WHEN trim({_MARKER_SQL}) <> '' THEN {_MARKER_SQL} END) AS named
          FROM facilities) f
    JOIN bk b ON {_sql_name_key("f.named")} = b.k
)
SELECT borough_id, kind, count(*) AS n_points, avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude
FROM fac JOIN points USING (facility_id) GROUP BY borough_id, kind
"""

HEX_DENSITY_SQL = f"""
WITH points AS ({FACILITY_GEO_POINTS_SQL}),
xy AS (
    SELECT (longitude + 99.1) * (111320.0 * cos(radians(19.4))) AS x, (latitude - 19.4) * 110574.0 AS y
    FROM points
),
frac AS (SELECT (sqrt(3.0) / 3.0 * x - y / 3.0) / 200.0 AS q, (2.0 / 3.0 * y) / 200.0 AS r FROM xy),
rounded AS (
    SELECT q, r, -q - r AS s, round(q) AS rq, round(r) AS rr, round(-q - r) AS rs FROM frac
),
fixed AS (
    SELECT CASE WHEN abs(rq - q) > abs(rr - r) AND abs(rq - q) > abs(rs - s) THEN -rr - rs ELSE rq END AS hq,
           CASE WHEN NOT (abs(rq - q) > abs(rr - r) AND abs(rq - q) > abs(rs - s)) AND abs(rr - r) > abs(rs - s)
                THEN -rq - rs ELSE rr END AS hr
    FROM rounded
)
SELECT CAST(hq AS BIGINT) AS hex_q, CAST(hr AS BIGINT) AS hex_r, count(*) AS n FROM fixed GROUP BY 1, 2
"""


def geo_points_frame(facilities: DataFrame) -> DataFrame:
    pts = facilities.select("facility_id", parse_lat_lon(F.col("geo_point")).alias("p")) \
        .filter(F.col("p").isNotNull())
    return pts.select("facility_id", "p.latitude", "p.longitude").dropDuplicates(["facility_id"])


def facility_geo_points(spark: SparkSession, root: str) -> DataFrame:
    """Latitude and longitude of every facility whose text location parses."""
    return geo_points_frame(read_table(spark, root, "facilities"))


def centroids_frame(facilities: DataFrame, boroughs: DataFrame) -> DataFrame:
    located = facility_boroughs(facilities, boroughs).join(geo_points_frame(facilities), "facility_id")
    return located.groupBy("borough_id", "kind").agg(
        F.count(F.lit(1)).alias("n_points"), F.avg("latitude").alias("mean_latitude"),
        F.avg("longitude").alias("mean_longitude"))


def borough_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Mean position of located facilities per borough and kind."""
    return centroids_frame(read_table(spark, root, "facilities"), read_table(spark, root, "boroughs"))


def hex_density_frame(points: DataFrame, radius: float = 200.0) -> DataFrame:
    x, y = local_xy(F.col("latitude"), F.col("longitude"))
    q, r = hex_axial(x, y, radius)
    return points.select(q.alias("hex_q"), r.alias("hex_r")).groupBy("hex_q", "hex_r") \
        .agg(F.count(F.lit(1)).alias("n"))


def hex_density(spark: SparkSession, root: str, radius: float = 200.0) -> DataFrame:
    """Located facilities per pointy-top hexagon of ``radius`` metres on a local grid."""
    return hex_density_frame(geo_points_frame(read_table(spark, root, "facilities")), radius)


_POLYGON = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
])


def green_area_frame(facilities: DataFrame) -> DataFrame:
    g = facilities.filter(F.col("kind") == "green_area").dropDuplicates(["facility_id"]) \
        .select("facility_id", F.from_json("geometry", _POLYGON, {"mode": "PERMISSIVE"}).alias("g"))
    ring = F.try_element_at(F.col("g.coordinates"), F.lit(1))
    g = g.filter((F.col("g.type") == "Polygon") & ring.isNotNull() & (F.size(ring) > 0)) \
        .select("facility_id", ring.alias("ring"))
    lon = F.transform("ring", lambda p: F.try_element_at(p, F.lit(1)))
    lat = F.transform("ring", lambda p: F.try_element_at(p, F.lit(2)))
    return g.select("facility_id", F.size("ring").alias("n_vertices"),
                    F.array_min(lon).alias("min_lon"), F.array_min(lat).alias("min_lat"),
                    F.array_max(lon).alias("max_lon"), F.array_max(lat).alias("max_lat"))


def green_area_extents(spark: SparkSession, root: str) -> DataFrame:
    """Vertex count and bounding box of each green-area polygon."""
    return green_area_frame(read_table(spark, root, "facilities"))


SCHOOLS = ["school_public", "school_private"]


def school_exposure_frame(facilities: DataFrame, stations: DataFrame, index: DataFrame) -> DataFrame:
    """Each located school with its nearest measuring station and the share of unsatisfactory readings there.

    The stations of a city fit in one array, a scalar subquery that each school is compared with.
    """
    air = index.groupBy("station_code").agg(
        F.count(F.lit(1)).alias("n_readings"), F.avg((F.col("imeca") >= UNSATISFACTORY).cast("double")).alias("share"))
    places = stations.groupBy(F.upper(F.trim("station_code")).alias("station_code")).agg(
        F.min_by(F.struct("latitude", "longitude"), "station_id").alias("p"))
    measuring = places.join(air, "station_code").filter("p.latitude is not null and p.longitude is not null")
    every = measuring.agg(F.collect_list(F.struct("station_code", "p", "n_readings", "share"))).scalar()
    near = F.array_min(F.transform(
        "stations", lambda s: F.struct(great_circle_km(F.col("at"), s["p"]).alias("km"), s["station_code"].alias("station_code"),
                           s["n_readings"].alias("n_readings"), s["share"].alias("share"))))
    schools = (facilities.filter(F.col("kind").isin(*SCHOOLS))
               .select("facility_id", "kind", parse_lat_lon(F.col("geo_point")).alias("at"))
               .filter("at is not null").dropDuplicates(["facility_id"]))
    return schools.withColumn("stations", every).withColumn("near", near).filter("near is not null").select(
        "facility_id", "kind", "near.station_code", F.col("near.km").alias("distance_km"), "near.n_readings",
        F.col("near.share").alias("unsatisfactory_share"))


def school_air_exposure(spark: SparkSession, root: str) -> DataFrame:
    """The nearest station of every school that measures air quality, and how often its air is unsatisfactory."""
    return school_exposure_frame(read_table(spark, root, "facilities"), read_table(spark, root, "stations"),
                                 air_quality_index(spark, root))


def kind_counts_frame(facilities: DataFrame) -> DataFrame:
    counts = facilities.filter(F.col("kind").isNotNull()) \
        .groupBy("kind").agg(F.count_distinct("facility_id").alias("n"))
    # One row per kind after the aggregate: a global order over a handful of rows.
    w = Window.orderBy(F.desc("n"), "kind")
    return counts.withColumn("rank", F.row_number().over(w))


def facility_kind_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct facilities of each kind, largest first."""
    return kind_counts_frame(read_table(spark, root, "facilities"))
