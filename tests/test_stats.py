import random

import numpy as np
from pyspark.sql import functions as F

from lakeworks.operators.quantiles import exact_quantiles, rank_within, running_totals
from lakeworks.plans import scaling as sc
from lakeworks.plans.profiling import profile_frame
from lakeworks.sources.tables import SCHEMAS

# Anscombe's quartet (public data set)
ANSCOMBE_X = [10, 8, 13, 9, 11, 14, 6, 4, 12, 7, 5]
ANSCOMBE_Y1 = [8.04, 6.95, 7.58, 8.81, 8.33, 9.96, 7.24, 4.26, 10.84, 4.82, 5.68]


def _runs(spark, rows):
    return spark.createDataFrame([(i, e, p, s, 1) for i, (e, p, s) in enumerate(rows)], SCHEMAS["timing_runs"])


def test_scaling_known_answers(spark):
    runs = _runs(spark, [("e", 1, 29278.0), ("e", 16, 178.0), ("e", 64, 16.0), ("e", 16, None)])
    m = {r.processors: r for r in sc.scaling_frame(runs).collect()}
    assert round(m[16].speed_up, 4) == 164.4831 and round(m[16].efficiency, 4) == 10.2802
    assert round(m[16].cost) == 2848 and m[16].base_processors == 1
    rel = {r.processors: r for r in sc.relative_scaling_frame(runs).collect()}
    assert (rel[64].speed_up, rel[64].efficiency, rel[64].ceiling) == (11.125, 2.78125, 4.0)
    patched = sc.apply_patches(runs, [("e", 1, 430.0), ("zzz", 2, 1.0)])
    p = {r.processors: r for r in sc.scaling_frame(patched).collect()}
    assert round(p[16].speed_up, 4) == 2.4157 and round(p[16].efficiency, 4) == 0.1510


def test_relative_scaling_without_base(spark):
    runs = _runs(spark, [("e", 1, 10.0), ("e", 4, 5.0)])
    rows = sc.relative_scaling_frame(runs).collect()
    assert all(r.speed_up is None and r.efficiency is None and r.ceiling is not None for r in rows)


def test_anscombe_moments_and_regression(spark):
    runs = _runs(spark, [("a", x, y) for x, y in zip(ANSCOMBE_X, ANSCOMBE_Y1)])
    m = sc.series_moments_frame(runs).first()
    assert round(m.mean_x, 2) == 9 and round(m.var_x, 2) == 10 and round(m.mean_y, 2) == 7.50
    assert round(m.var_y, 2) == 3.75
    reg = sc.series_regression_frame(runs).filter("x = 0").first()
    assert round(reg.slope, 2) == 0.50 and round(reg.intercept, 2) == 3.00 and round(reg.r, 2) == 0.82
    assert sc.series_regression_frame(runs).count() == 21


def test_exact_quantiles_match_numpy_on_skewed_groups(spark):
    rng = random.Random(11)
    rows = [("hot", rng.random()) for _ in range(3000)] + [("cold", rng.random()) for _ in range(7)] + \
           [("one", 5.0)] + [("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.975}).collect()}
    for g in ("hot", "cold", "one"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for name, p in (("q1", 0.25), ("med", 0.5), ("q3", 0.975)):
            assert abs(getattr(got[g], name) - np.quantile(vals, p)) < 1e-12
        assert got[g].n == len(vals)


def test_rank_within_is_dense_and_ordered(spark):
    rows = [(k, i, j) for k in ("a", "b") for i in range(30) for j in range(3)]
    df = spark.createDataFrame(rows, "k string, i int, j int").repartition(7)
    out = rank_within(df, ["k"], ["i", "j"]).collect()
    for k in ("a", "b"):
        ranks = sorted((r.rank, r.i, r.j) for r in out if r.k == k)
        assert [r[0] for r in ranks] == list(range(90))
        assert [(r[1], r[2]) for r in ranks] == sorted((r[1], r[2]) for r in ranks)


def test_trace_summary_skips_burn_in(spark):
    import datetime as dt
    rows = [(i, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i // 2), float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, energy double")
    r = sc.trace_summary_frame(df, ["ts", "event_id"], "energy", 100).first()
    vals = np.arange(100, 300, dtype=float)
    assert r.n == 200 and abs(r.mean - vals.mean()) < 1e-9
    assert abs(r.lo - np.quantile(vals, 0.025)) < 1e-9 and abs(r.hi - np.quantile(vals, 0.975)) < 1e-9


def test_profile_counts_nan_as_null(spark):
    rows = [(i, None if i % 2 else float(i % 7), None if i < 50 else "x") for i in range(100)]
    rows[2] = (2, float("nan"), None)
    df = spark.createDataFrame(rows, "id long, v double, s string")
    out = {r.column_name: r for r in profile_frame(df, "t").collect()}
    assert out["s"].completeness == 50.0 and out["s"].n_distinct == 2
    assert out["v"].n_nulls == 51 and out["id"].n_distinct == 100 and out["id"].data_type == "bigint"
    approx = {r.column_name: r for r in profile_frame(df, "t", exact=False).collect()}
    assert abs(approx["id"].n_distinct - 100) <= 5
    assert F is not None


def test_approx_profile_matches_exact_within_five_percent(spark, data_root):
    import os

    from lakeworks.plans import profiling

    for sub in ("sf0.01", "odd"):
        root = os.path.join(data_root, sub)
        if not os.path.isdir(root):
            continue
        exact = {(r.table_name, r.column_name): r for r in profiling.table_profile(spark, root).collect()}
        approx = {(r.table_name, r.column_name): r for r in profiling.approx_table_profile(spark, root).collect()}
        assert exact.keys() == approx.keys()
        for k, e in exact.items():
            a = approx[k]
            assert (a.data_type, a.n_rows, a.n_nulls, a.completeness) == (e.data_type, e.n_rows, e.n_nulls,
                                                                          e.completeness)
            assert abs(a.n_distinct - e.n_distinct) <= 0.05 * e.n_distinct
            assert a.n_distinct >= 1 or e.n_rows == 0


def test_approx_profile_of_built_rows_with_nulls_and_nan(spark):
    rows = [(1, 0.0, "a"), (2, -0.0, "a"), (3, float("nan"), None), (3, float("nan"), None), (4, None, "b")]
    df = spark.createDataFrame(rows, "k long, x double, s string")
    got = {r.column_name: r for r in profile_frame(df, "t", exact=False).collect()}
    want = {r.column_name: r for r in profile_frame(df, "t", exact=True).collect()}
    for c in ("k", "x", "s"):
        assert (got[c].n_rows, got[c].n_nulls, got[c].n_distinct) == (want[c].n_rows, want[c].n_nulls,
                                                                      want[c].n_distinct)


def test_running_totals_of_a_group_over_many_ranges(spark):
    rows = [("hot", i, i % 7) for i in range(500)] + [("small", 3, 5)]
    found = running_totals(spark.createDataFrame(rows, ["g", "i", "w"]), ["g"], ["i"], "w").collect()
    assert len(found) == 501
    for r in found:
        same = [(i, w) for g, i, w in rows if g == r.g]
        assert (r.before, r.total) == (sum(w for i, w in same if i < r.i), sum(w for _, w in same))


def test_trace_summary_of_missing_and_repeated_rows(spark):
    """NaN and null come first among equals, and copies of the boundary row lie on both sides of it."""
    rows = [(1, 1, float("nan")), (1, 1, None), (1, 1, -5.0)] + [(2, 2, 7.0)] * 4 + [(3, 3, float("nan")), (4, 4, 1.0)]
    frame = spark.createDataFrame(rows, "ts int, event_id int, energy double")
    r = sc.trace_summary_frame(frame, ["ts", "event_id"], "energy", 5).first()
    kept = [7.0, 7.0, 1.0]
    assert (r.n, r.median) == (3, 7.0) and abs(r.mean - np.mean(kept)) < 1e-12
    assert abs(r.lo - np.quantile(kept, 0.025)) < 1e-12
    none = sc.trace_summary_frame(frame, ["ts", "event_id"], "energy", 50).first()
    assert tuple(none) == (0, None, None, None, None)
