"""Jobs on the feed's deliveries, the boroughs' ranking and scores, and basket rules."""

import itertools
from datetime import datetime, timedelta

import numpy as np

from lakeworks.plans import air_quality, baskets, facilities

FEED = ("measured_at timestamp_ntz, station_code string, station_name string, parameter string, unit string, "
        "value double, loaded_at timestamp_ntz")
NOON = datetime(2021, 4, 4, 12)


def feed(spark, rows):
    return spark.createDataFrame([(NOON + timedelta(hours=h), code, "x", "O3", "ppm", value,
                                   NOON + timedelta(hours=h, seconds=late)) for h, code, value, late in rows], FEED)


def test_ranking_names_the_worst_pollutant(spark):
    rows = [(2021, 1, 1, "A", "O3", 0.11), (2021, 1, 1, "A", "CO", 5.5), (2021, 1, 2, "B", "O3", 0.11),
            (2021, 1, 3, "C", "CO", 22.0), (2021, 1, 3, "C", "NO", 900.0), (2021, 2, 2, "B", "PM10", 100.0)]
    enriched = spark.createDataFrame(rows, ["year", "month", "borough_id", "borough_name", "parameter", "value"])
    found = sorted((r.month, r["rank"], r.borough_id, r.worst_parameter, r.imeca)
                   for r in air_quality.pollution_ranking_frame(enriched).collect())
    assert found == [(1, 1, 3, "CO", 200), (1, 2, 1, "O3", 100), (1, 3, 2, "O3", 100), (2, 1, 2, "PM10", 83)]


def test_default_score_weights_are_the_optimum(spark, small):
    profile = air_quality.borough_profile(spark, small)
    weights, intercept = air_quality.fit_score_weights(profile)
    labels = air_quality.compliance_frame(profile).select("borough_id", "clean_air")
    rows = profile.join(labels, "borough_id").join(air_quality.logistic_score(spark, small), "borough_id").collect()
    x = np.array([[float(r[f] or 0) for f in air_quality.SCORE_FEATURES] + [1.0] for r in rows])
    w = np.array([*(weights[f] for f in air_quality.SCORE_FEATURES), intercept])
    p = np.array([r.probability for r in rows])
    assert np.allclose(p, 1 / (1 + np.exp(-x @ w)))
    assert np.all(np.abs(x.T @ (p - [r.clean_air for r in rows]) + w) < 1e-6 * (1 + np.abs(x).sum(axis=0)))


def test_rules_match_direct_counts(spark):
    bought = [{"a", "b", "c"}, {"a", "b"}, {"a", "b", "c"}, {"b"}, {"a"}, {"c", "b"}]
    frame = spark.createDataFrame([(sorted(b),) for b in bought], ["items"])
    found = baskets.association_rules_frame(baskets.frequent_itemsets_frame(frame, 0.3)).collect()
    share = lambda items: sum(set(items) <= b for b in bought) / len(bought)
    sets = [s for n in (2, 3) for s in itertools.combinations("abc", n) if share(s) >= 0.3]
    assert {(tuple(r.antecedent), r.consequent) for r in found} == {
        (tuple(i for i in s if i != c), c) for s in sets for c in s} and len(found) == sum(map(len, sets))
    for r in found:
        whole = share([*r.antecedent, r.consequent])
        confidence = whole / share(r.antecedent)
        assert np.allclose([r.support, r.confidence, r.lift], [whole, confidence, confidence / share([r.consequent])])


def test_episodes_match_a_walk_over_the_readings(spark):
    """Made-up index values on many months, with spells across month ends and a gap of months."""
    random = np.random.default_rng(4)
    rows = [(code, "O3", NOON + timedelta(hours=15 * i + 5000 * (i > 200)), int(random.choice([40, 99, 100, 130, 180], p=share)))
            for code, share in (("A", [.2, .2, .2, .2, .2]), ("B", [.01, .01, .4, .3, .28])) for i in range(400)]
    want = []
    for (code, high), run in itertools.groupby(rows, lambda r: (r[0], r[3] >= 100)):
        if high:
            run = list(run)
            peak = max(r[3] for r in run)
            want.append((code, "O3", run[0][2], run[-1][2], len(run), peak, next(r[2] for r in run if r[3] == peak)))
    index = spark.createDataFrame(rows, "station_code string, parameter string, measured_at timestamp_ntz, imeca long")
    assert sorted(map(tuple, air_quality.episodes_frame(index.repartition(5)).collect())) == sorted(want)


def test_schools_take_the_nearest_measuring_station(spark):
    schools = spark.createDataFrame([(1, "school_public", "19.0,-99.0"), (1, "school_public", "19.0,-99.0"), (2, "market", "19.0,-99.0"),
                                     (3, "school_private", "20.0,-99.0"), (4, "school_public", "N/D")], ["facility_id", "kind", "geo_point"])
    stations = spark.createDataFrame([(1, "near", 19.0, -99.0), (2, "AAA", 19.1, -99.0), (3, "BBB", 19.1, -99.0), (4, "BBB", 20.0, -99.0),
                                      (5, "CCC", None, -99.0)], ["station_id", "station_code", "latitude", "longitude"])
    index = spark.createDataFrame([("AAA", 100), ("AAA", 40), ("BBB", 5), ("CCC", 5)], ["station_code", "imeca"])
    found = {r.facility_id: r for r in facilities.school_exposure_frame(schools, stations, index).collect()}
    assert set(found) == {1, 3} and tuple(found[1])[2::2] == ("AAA", 2) and found[1].unsatisfactory_share == 0.5
    assert np.allclose([found[1].distance_km, found[3].distance_km], [6371 * np.radians(0.1), 6371 * np.radians(0.9)])
    assert facilities.school_exposure_frame(schools, stations, index.limit(0)).count() == 0
