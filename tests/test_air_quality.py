import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from lakeworks.functions.air_index import imeca, index_band
from lakeworks.plans import air_quality as aq
from lakeworks.sources.tables import SCHEMAS


def _ts(day, hour=0):
    return dt.datetime(2023, 1, day, hour)


def _readings(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["readings"])


def _stations(spark):
    return spark.createDataFrame(
        [(1, "AAA", "Uno", " bosque ocotlan ", 19.4, -99.1, None, dt.date(2000, 1, 1)),
         (2, "BBB", "Dos", "B. Ocotlán", 19.4, -99.1, None, dt.date(2000, 1, 1)),
         (3, "CCC", "Tres", "Fuera", 19.4, -99.1, None, dt.date(2000, 1, 1)),
         (4, "DDD", "Cuatro", None, 19.4, -99.1, None, dt.date(2000, 1, 1))],
        SCHEMAS["stations"])


def _boroughs(spark):
    return spark.createDataFrame(
        [(1, "Bosque Ocotlán", 10, 1.0, 5, 2000.0, 1.0, 30.0, 3),
         (2, "Santa Úrsula Ñuu", 20, 2.0, 6, 2100.0, 2.0, 31.0, 4)],
        SCHEMAS["boroughs"])


def test_winner_rules_and_quarantine(spark):
    rows = [
        (_ts(1), "aaa ", "x", "O3", "Ozono", "ppm", 0.05, _ts(1, 1)),
        (_ts(1), "AAA", "X", "O3", "Ozono", "ppm", 0.07, _ts(1, 5)),   # later delivery wins
        (_ts(1), "AAA", "X", "O3", "Ozono", "ppm", 0.07, _ts(1, 5)),   # re-delivery
        (_ts(2), "AAA", "X", "O3", "Ozono", "ppm", 0.01, _ts(2, 3)),
        (_ts(2), "AAA", "X", "O3", "Ozono", "ppm", 0.02, _ts(2, 3)),   # tie: larger value
        (_ts(3), "AAA", "X", "O3", "Ozono", "ppm", None, _ts(3, 1)),
        (_ts(3), "AAA", "X", "CO", "CO", "ppm", float("nan"), _ts(3, 1)),
        (_ts(3), "AAA", "X", "SO2", "SO2", "ppm", -99.0, _ts(3, 1)),
        (_ts(3), "ZZZ", "X", "SO2", "SO2", "ppm", 1.0, _ts(3, 1)),
    ]
    readings = _readings(spark, rows)
    clean = aq.clean_readings(readings, _stations(spark)).orderBy("measured_at").collect()
    assert [(r.station_code, r.value) for r in clean] == [("AAA", 0.07), ("AAA", 0.02)]
    bad = {r.reason for r in aq.quarantine(readings, _stations(spark)).collect()}
    assert bad == {"null_value", "nan_value", "negative_value", "unknown_station"}


def test_station_zone_map_normalises_and_aliases(spark):
    zone = {r.station_code: r for r in aq.station_zone_frame(_stations(spark), _boroughs(spark)).collect()}
    assert zone["AAA"].borough_id == 1 and zone["AAA"].in_area == 1
    assert zone["BBB"].borough_name == "Bosque Ocotlán"
    assert zone["CCC"].in_area == 0 and zone["CCC"].borough_id is None
    assert zone["DDD"].in_area == 0


def test_known_index_values(spark):
    df = spark.createDataFrame([("O3", 0.5), ("CO", 10.0), ("PM10", 120.0), ("SO2", 0.5), ("NO2", 0.5),
                                ("PM10", 200.0), ("PM10", 400.0)], "parameter string, value double")
    out = df.select(imeca(F.col("parameter"), F.col("value")).alias("i")) \
        .withColumn("b", index_band(F.col("i"))).collect()
    assert [r.i for r in out] == [454, 90, 99, 384, 238, 140, 250]
    assert [r.b for r in out][:5] == ["Muy mala", "Satisfactorio", "Satisfactorio", "Muy mala", "Mala"]


def test_profile_keeps_boroughs_without_data(spark):
    readings = _readings(spark, [(_ts(1), "AAA", "x", "O3", "Ozono", "ppm", 0.05, _ts(1, 1)),
                                 (_ts(2), "BBB", "x", "O3", "Ozono", "ppm", 0.07, _ts(2, 1))])
    stations, boroughs = _stations(spark), _boroughs(spark)
    facilities = spark.createDataFrame(
        [(1, "market", "m", None, "Calle 1, DELEGACION B. OCOTLAN, C.P. 1", None, None),
         (1, "market", "m", None, "Calle 1, DELEGACION B. OCOTLAN, C.P. 1", None, None),
         (2, "green_area", "g", "Sta. Úrsula Ñuu", None, None, None),
         (3, "school_public", "s", "Nowhere", None, None, None)], SCHEMAS["facilities"])
    clean = aq.clean_readings(readings, stations)
    prof = aq.borough_profile_frame(clean, aq.station_zone_frame(stations, boroughs), facilities, boroughs)
    rows = {r.borough_id: r for r in prof.collect()}
    assert rows[1].n_market == 1 and rows[1].has_station == 1
    assert abs(rows[1].o3 - 0.06) < 1e-12
    assert rows[2].n_green_area == 1 and rows[2].has_station == 0 and rows[2].o3 is None
    labels = {r.borough_id: r for r in aq.compliance_frame(prof).collect()}
    assert labels[2].clean_air == 0 and labels[1].ok_o3 == 1


def test_flagship_on_tables(spark, small):
    prof = aq.borough_profile_frame(*aq._profile_inputs(spark, small))
    rows = prof.collect()
    assert len(rows) == 16
    assert all(r.n_parking_meter >= 0 for r in rows)
