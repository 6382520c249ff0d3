import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeworks.functions.pixels import slic
from lakeworks.plans import air_quality, audio, facilities, images, reviews


@pytest.mark.parametrize("values, weights", [
    (np.arange(256.0), np.where(np.isin(np.arange(256), [0, 128]), 1e6, 1.0)),
    (np.arange(256.0), np.where(np.arange(256) == 7, 1e9, 1.0)),
    (np.array([3.0, 4.0]), np.array([1.0, 1.0]))])
def test_clusters_of_dominated_histograms_are_stable(values, weights):
    centres = images.kmeans_1d(values, weights, 4)
    assert len(centres) == min(4, len(values)) == len(set(centres))
    nearest = np.abs(values[:, None] - centres[None, :]).argmin(axis=1)
    for i, centre in enumerate(centres):
        assert np.isclose(np.average(values[nearest == i], weights=weights[nearest == i]), centre)


def test_approximate_neighbours_agree_with_exact_ones(spark, data_root):
    root = f"{data_root}/sf0.1"
    exact = images.knn_classify(spark, root).select("scan_id", "label", F.col("predicted").alias("exact"))
    both = images.approx_knn_classify(spark, root).drop("label").join(exact, "scan_id").collect()
    assert sum(r.predicted != r.exact for r in both) <= 0.05 * len(both)
    right = lambda column: sum(r[column] == r.label for r in both) / len(both)
    assert right("predicted") >= right("exact") - 0.02


def test_neighbours_are_exact_when_all_cells_are_searched(spark, monkeypatch):
    """Every row of a searched cell is ranked by its full distance, also where large cells are divided."""
    monkeypatch.setattr(images, "CELL_ROWS", 7, raising=False)
    made_up = np.random.default_rng(3).random((300, images.SIDE ** 2))
    rows = spark.createDataFrame([(i, "ab"[i % 2], v.tolist()) for i, v in enumerate(made_up)],
                                 "scan_id long, label string, features array<double>")
    train, test = rows.where("scan_id >= 20"), rows.where("scan_id < 20")
    near = lambda found: {r.query_id: [n.scan_id for n in r.nn] for r in found.collect()}
    assert near(images.approx_knn_frame(train, test, probes=17)) == near(images.knn_frame(train, test))


def test_every_model_scores_every_held_out_image(spark, small):
    rows = images.batch_predict(spark, small).collect()
    models, scans = {r.model for r in rows}, {r.scan_id for r in rows}
    assert models == {"gaussian_nb", "multinomial_nb", "bernoulli_nb", "knn", "mlp", "svm_two_class", "svm_multi_class"}
    assert {(r.model, r.scan_id) for r in rows} == set(itertools.product(models, scans)) and len(rows) == len(models) * len(scans)


def test_compliance_model_is_the_optimum_of_its_loss(spark, small):
    profile = air_quality.borough_profile(spark, small)
    scored, coefficients = air_quality.compliance_classifier_frames(profile)
    weights = {r.feature: r.coefficient for r in coefficients.collect()}
    rows = profile.join(scored, "borough_id").collect()
    x = np.array([[float(r[f]) for f in air_quality.PROFILE_FEATURES] for r in rows])
    w = np.array([weights[f] for f in air_quality.PROFILE_FEATURES])
    error = np.array([r.probability - r.clean_air for r in rows])
    assert np.allclose([r.probability for r in rows], 1 / (1 + np.exp(-(x @ w + weights["intercept"]))))
    assert abs(error.sum()) < 1e-4
    assert np.all(np.abs(x.T @ error + w) <= 1e-4 * (1 + np.abs(x).sum(axis=0)))


def test_green_area_extents_of_built_polygons(spark):
    polygon = '{"type": "Polygon", "coordinates": [[[-99.2, 19.1], [-99.0, 19.4], [-99.1, 19.3], [-99.2, 19.1]]]}'
    rows = [(1, "green_area", polygon), (1, "green_area", polygon), (2, "green_area", None), (3, "market", polygon),
            (4, "green_area", '{"type": "Point", "coordinates": [1.0, 2.0]}'), (5, "green_area", "{")]
    found = facilities.green_area_frame(spark.createDataFrame(rows, ["facility_id", "kind", "geometry"])).collect()
    assert [tuple(r) for r in found] == [(1, 4, -99.2, 19.1, -99.0, 19.4)]


def test_superpixels_keep_colours_apart():
    """Red and green of the same grey value, parted off the grid."""
    image = np.zeros((64, 64, 3))
    image[:, :30, 0], image[:, 30:, 1] = 0.7154, 0.2125
    labels = slic(image).reshape(64, 64)
    assert not set(labels[:, :30].ravel()) & set(labels[:, 30:].ravel())
    assert 300 <= labels.max() + 1 <= 400 and np.bincount(labels.ravel()).max() <= 4 * 64 * 64 / 400
    assert slic(np.zeros((1, 1, 1))).tolist() == [0]


def test_speaker_network_tells_made_up_tones_apart(spark):
    random, time = np.random.default_rng(2), np.arange(16000) / 16000
    clips = [(i, ("train", "test")[i % 4 == 3], i // 4 % 2, (np.sin(2 * np.pi * (500, 3000)[i // 4 % 2] * time)
              + 0.1 * random.normal(size=16000)).tolist()) for i in range(32)]
    clips.append((99, "test", 1, None))
    frame = spark.createDataFrame(clips, "clip_id long, split string, speakers long, samples array<float>")
    found = {r.split: r for r in audio.speaker_count_frame(frame, hidden=8, max_iter=40).collect()}
    assert {k: (r.n_clips, r.accuracy) for k, r in found.items()} == {"train": (24, 1.0), "test": (8, 1.0)}


def test_gramian_sums_all_rows(spark):
    rows = [([0, 2], [1.0, 2.0]), ([1], [3.0]), ([], []), ([2, 1], [0.5, 4.0])]
    dense = np.array([[1, 0, 2], [0, 3, 0], [0, 0, 0], [0, 4, 0.5]])
    frame = spark.createDataFrame(rows, "j array<int>, weight array<double>")
    assert np.allclose(reviews.gramian(frame.repartition(3), 3), dense.T @ dense)
    assert not reviews.gramian(frame.limit(0), 3).any()
