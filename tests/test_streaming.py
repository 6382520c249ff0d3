import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq

from lakeworks.plans import air_quality as aq
from lakeworks.sources.tables import SCHEMAS
from lakeworks.streaming import readings as rs


def _feed():
    """Made-up feed rows in arrival order: repeats, a correction, late and bad rows."""
    t0 = dt.datetime(2023, 3, 1)
    rows = []
    for i in range(40):
        m = t0 + dt.timedelta(hours=i)
        rows.append((m, "AAA" if i % 3 else "aaa ", "Uno", "O3", "Ozono", "ppm", 0.01 * (i % 7), m + dt.timedelta(minutes=5)))
    rows.append((t0, "AAA", "UNO", "O3", "Ozono", "ppm", 0.09, t0 + dt.timedelta(days=3)))    # correction
    rows.append((t0, "AAA", "Uno", "O3", "Ozono", "ppm", 0.05, t0 + dt.timedelta(days=1)))    # older, stale
    rows.append((t0 + dt.timedelta(hours=5), "BBB", "Dos", "CO", "CO", "ppm", None, t0 + dt.timedelta(days=2)))
    rows.append((t0 + dt.timedelta(hours=6), "ZZZ", "X", "CO", "CO", "ppm", 1.0, t0 + dt.timedelta(days=2)))
    rows.append((t0 - dt.timedelta(days=50), "BBB", "Dos", "CO", "CO", "ppm", 2.5, t0 + dt.timedelta(days=2)))
    rows.sort(key=lambda r: r[7])
    return rows


def _stations(spark):
    return spark.createDataFrame([(1, "AAA", "Uno", "x", 1.0, 1.0, None, dt.date(2000, 1, 1)),
                                  (2, "BBB", "Dos", "y", 1.0, 1.0, None, dt.date(2000, 1, 1))],
                                 SCHEMAS["stations"])


def _write_chunks(rows, folder, n_chunks):
    names = [f.name for f in SCHEMAS["readings"].fields]
    size = (len(rows) + n_chunks - 1) // n_chunks
    for i in range(n_chunks):
        chunk = rows[i * size:(i + 1) * size]
        table = pa.table({n: [r[j] for r in chunk] for j, n in enumerate(names)},
                         schema=pa.schema([("measured_at", pa.timestamp("us")), ("station_code", pa.string()),
                                           ("station_name", pa.string()), ("parameter", pa.string()),
                                           ("parameter_name", pa.string()), ("unit", pa.string()),
                                           ("value", pa.float64()), ("loaded_at", pa.timestamp("us"))]))
        path = os.path.join(folder, f"feed_{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (time.time() + i, time.time() + i))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_survives_stop_and_restart(spark):
    rows = _feed()
    feed_dir, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="stream-out-")
    _write_chunks(rows, feed_dir, 5)
    stations = _stations(spark)
    run = lambda **how: rs.run_stream_ingest(spark, feed_dir, stations, out, max_files_per_trigger=1, with_index=True, **how)
    run(max_batches=2)
    run()
    run()
    stored = rs.clean_table(spark, out)
    batch = aq.clean_readings(spark.createDataFrame(rows, SCHEMAS["readings"]), stations)
    assert stored.count() == batch.count() == 41
    assert _same(stored, batch)
    assert stored.filter("measured_at = '2023-03-01 00:00:00'").first().value == 0.09
    reasons = {r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert reasons == {"null_value", "unknown_station"}
    index = rs.index_table(spark, out)
    assert index.count() == aq.index_frame(batch).count() and _same(index, aq.index_frame(batch))


def test_stream_reads_one_file_or_a_folder_of_parts(spark):
    rows, stations = _feed(), _stations(spark)
    for n_files in (1, 3):
        root = tempfile.mkdtemp(prefix="tables-")
        os.mkdir(f"{root}/parts")
        _write_chunks(rows, f"{root}/parts", n_files)
        os.rename(f"{root}/parts/feed_000.parquet" if n_files == 1 else f"{root}/parts", f"{root}/readings.parquet")
        stations.write.parquet(f"{root}/stations.parquet")
        assert _same(rs.readings_stream_ingest(spark, root), aq.readings_ingest(spark, root))


def test_merging_batches_again_changes_nothing(spark):
    readings, stations = spark.createDataFrame(_feed(), SCHEMAS["readings"]), _stations(spark)
    out = tempfile.mkdtemp(prefix="merge-out-")
    days = [r[0] for r in readings.selectExpr("to_date(loaded_at) d").distinct().orderBy("d").collect()]
    for day in [*days, days[1]]:
        rs.merge_batch(readings.where(f"to_date(loaded_at) = date'{day}'"), stations, out)
    stored = rs.clean_table(spark, out)
    assert stored.count() == 41 and _same(stored, aq.clean_readings(readings, stations))
    bad = spark.read.parquet(f"{out}/quarantine")
    assert bad.count() == 2 and bad.where("batch != to_date(loaded_at)").count() == 0


def test_a_feed_of_bad_rows_gives_empty_tables(spark):
    bad = spark.createDataFrame([(*r[:6], None, r[7]) for r in _feed()], SCHEMAS["readings"])
    clean = aq.ingest(bad, _stations(spark), out := tempfile.mkdtemp(prefix="bad-"))
    assert clean.count() == 0 and clean.columns == aq.CLEAN_COLUMNS
    assert spark.read.parquet(f"{out}/quarantine").count() == len(_feed())
    rs.merge_batch(bad, _stations(spark), out + "/merge")
    assert rs.clean_table(spark, out + "/merge").count() == 0


def test_bad_rows_of_a_day_share_a_file(spark):
    """A day of a batch that many tasks read must not get a file from each of them."""
    t0, days = dt.datetime(2023, 3, 1), 20
    bad = [(t0, "AAA", "Uno", "O3", "Ozono", "ppm", None, t0 + dt.timedelta(days=i % days, seconds=i)) for i in range(16 * days)]
    out = tempfile.mkdtemp(prefix="days-")
    rs.merge_batch(spark.createDataFrame(bad, SCHEMAS["readings"]).repartition(16), _stations(spark), out)
    stored = spark.read.parquet(f"{out}/quarantine")
    assert stored.count() == len(bad) and len(stored.inputFiles()) <= days + spark.sparkContext.defaultParallelism


def test_a_year_of_arrivals_opens_only_its_files(spark, monkeypatch, tmp_path):
    """A feed in many files must not be read in full for each of its years."""
    row = lambda year, value: (dt.datetime(2019, 1, 1), "AAA", "Uno", "O3", "Ozono", "ppm", value, year and dt.datetime(year, 5, 1))
    for years in ((2019,), (2020,), (2020, 2021), (2021, None)):
        rows = [row(year, float(i)) for i, year in enumerate(years)]
        spark.createDataFrame(rows, SCHEMAS["readings"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/readings.parquet")
    _stations(spark).write.parquet(f"{tmp_path}/stations.parquet")
    seen = []

    def note(batch, *_):
        rows, scan = batch.collect(), batch._jdf.queryExecution().executedPlan()
        while scan.children().size():
            scan = scan.children().apply(0)
        seen.append((rows[0].loaded_at and rows[0].loaded_at.year, len(rows), scan.metrics().get("numFiles").get().value()))

    monkeypatch.setattr(rs, "merge_batch", note)
    rs.readings_incremental_merge(spark, str(tmp_path))
    assert seen == [(None, 1, 1), (2019, 1, 1), (2020, 2, 2), (2021, 2, 2)]
