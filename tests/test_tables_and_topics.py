import numpy as np
import pytest

from lakeworks.operators.io import write_csv
from lakeworks.plans import profiling, reviews


def test_complete_columns(spark):
    rows = spark.createDataFrame([(1, None, 1.0, float("nan")), (2, "b", 2.0, 3.0)], "a long, b string, `c.d` double, e double")
    assert profiling.complete_columns(rows).columns == ["a", "c.d"]
    assert profiling.complete_columns(rows.where("a = 2")).columns == ["a", "b", "c.d", "e"]
    assert profiling.complete_columns(rows.where("a > 2")).columns == ["a", "b", "c.d", "e"]


def test_indicators_of_null_and_unseen_classes(spark):
    rows = spark.createDataFrame([("Tops ",), (None,), ("tops",), ("Knits",)], "class_name string")
    found = [r[0] for r in rows.select(reviews.indicators("class_name", ["Knits", "Tops"])).collect()]
    assert found == [[0, 1], [0, 0], [0, 0], [1, 0]]
    assert rows.select(reviews.indicators("class_name", [])).first()[0] == []


def test_profile_counts_values_exactly(spark):
    rows = spark.createDataFrame([(0.0, "a"), (-0.0, "A"), (float("nan"), None), (0.1, "a ")], "x double, y string")
    found = {r.column_name: (r.n_rows, r.n_nulls, r.completeness, r.n_distinct)
             for r in profiling.profile_frame(rows, "t").collect()}
    assert found == {"x": (4, 1, 75.0, 3), "y": (4, 1, 75.0, 4)}
    assert [r.n_rows for r in profiling.profile_frame(rows.limit(0), "t").collect()] == [0, 0]


def test_leading_values_equal_those_of_the_whole_matrix(spark):
    rng = np.random.default_rng(0)
    n, d, k = 3000, 1000, 21
    columns = [np.unique((d * rng.random(30) ** 3).astype(int)) for _ in range(n)]
    weights = [w / np.linalg.norm(w) for w in (rng.random(len(c)) + 0.1 for c in columns)]
    dense = np.zeros((n, d))
    for line, c, w in zip(dense, columns, weights):
        line[c] = w
    rows = spark.createDataFrame([(c.tolist(), w.tolist()) for c, w in zip(columns, weights)],
                                 "j array<int>, weight array<double>")
    values, vectors = reviews.leading_eigen(rows, d, k)
    assert np.sqrt(values) == pytest.approx(np.linalg.svd(dense, compute_uv=False)[:k], abs=1e-6)
    assert np.linalg.norm(dense @ vectors, axis=0) == pytest.approx(np.sqrt(values), abs=1e-5)


def test_csv_reads_back(spark, tmp_path):
    rows = spark.createDataFrame([(1, 'a "quoted", text'), (2, "two\nlines"), (3, None)], "id long, text string")
    write_csv(rows, str(tmp_path / "csv"))
    back = spark.read.option("header", True).option("escape", '"').option("multiLine", True).schema(rows.schema).csv(
        str(tmp_path / "csv"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_topics_of_a_large_vocabulary(spark, small, monkeypatch):
    whole = [tuple(r) for r in reviews.lsa_topics(spark, small, k=5, max_terms=600).collect()]
    monkeypatch.setattr(reviews, "GRAM_TERMS", 100)
    assert [tuple(r) for r in reviews.lsa_topics(spark, small, k=5, max_terms=600).collect()] == [
        (topic, pytest.approx(value, abs=1e-6)) for topic, value in whole]
