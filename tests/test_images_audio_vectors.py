import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakeworks.functions import pixels as px
from lakeworks.plans import audio, embeddings, images
from lakeworks.plans import training_logs as tl
from lakeworks.sources.tables import SCHEMAS


def test_filters_keep_constant_images():
    img = np.full((9, 7), 0.25)
    assert np.allclose(px.gaussian_blur(img), img) and np.allclose(px.box_blur(img), img)
    assert np.allclose(px.resize_bilinear(img, 64, 64), 0.25)


def test_gaussian_kernel_and_box_edges():
    k = px.gaussian_kernel(3.0)
    assert len(k) == 25 and abs(k.sum() - 1) < 1e-12
    row = np.arange(6, dtype=float)[None, :].repeat(5, axis=0)
    out = px.box_blur(row)
    # first column averages reflected values 2 1 0 1 2 without repeating the edge
    assert abs(out[2, 0] - (2 + 1 + 0 + 1 + 2) / 5) < 1e-12


def test_grey_and_block_means():
    rgb = bytes([255, 0, 0, 0, 255, 0, 0, 0, 255, 10, 20, 30])
    g = px.to_grey(rgb, 2, 2, 3)
    assert np.allclose(g.ravel()[:3], [0.2125, 0.7154, 0.0721])
    blocks = px.block_means(bytes(range(16)), 4, 4, 1, block=2)
    assert blocks.tolist()[:4] == [2, 2, 4, 4]


def _scans(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["scans"])


def test_image_validation_and_labels(spark):
    good = bytes([100] * 12)
    rows = [(1, "xray/covid/a.png", "xray", "covid", "pa", 2, 2, 3, good, None, None, None),
            (2, "xray/normal/b.png", "xray", None, "pa", 2, 2, 3, good[:-1], None, None, None),
            (3, "ct/vol_1/slice_1.png", "ct", "covid", None, 2, 2, 1, bytes([0, 90, 140, 250]),
             bytes([0, 1, 2, 3]), 1, 1)]
    feats = {r.scan_id: r for r in images.features_frame(_scans(spark, rows)).collect()}
    assert set(feats) == {1, 3} and feats[1].label == "covid" and len(feats[1].features) == 4096
    pix = images.pixel_frame(_scans(spark, rows)).orderBy("y", "x").collect()
    assert [(r.y, r.x, r.value, r.label) for r in pix] == [(0, 0, 0, 0), (0, 1, 90, 1), (1, 0, 140, 2), (1, 1, 250, 3)]
    masks = {r.cls: r.mask for r in images.class_masks_frame(_scans(spark, rows)).collect()}
    assert masks == {1: [0, 1, 0, 0], 2: [0, 0, 1, 0], 3: [0, 0, 0, 1]}


def test_large_images_leave_the_grey_conversion_one_at_a_time():
    side = 1024
    pixels = [bytes([v]) * (side * side) for v in (0, 51, 255)] + [bytes([102])] * 70
    sides = pd.Series([side] * 3 + [1] * 70)
    parts = list(images.grey_udf.func(iter([(pd.Series(pixels), sides, sides, pd.Series([1] * 73))])))
    assert [len(p) for p in parts] == [1, 1, 1, 64, 6]
    assert [float(g.mean()) for p in parts for g in p] == pytest.approx([0, 0.2, 1] + [0.4] * 70)


def _vectors(spark, n, d, seed, labels=("a", "b", "c")):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        lab = labels[i % len(labels)]
        centre = labels.index(lab)
        rows.append((i, lab, [float(v) for v in np.abs(rng.normal(centre, 1.0, d))]))
    return spark.createDataFrame(rows, "scan_id long, label string, features array<double>"), rows


def test_knn_matches_brute_force(spark):
    train, tr_rows = _vectors(spark, 60, 5, 1)
    test, te_rows = _vectors(spark, 20, 5, 2)
    got = {r.scan_id: r.predicted for r in images.knn_predictions(train, test, k=6).collect()}
    X = np.array([r[2] for r in tr_rows])
    for sid, _, v in te_rows:
        d2 = ((X - np.array(v)) ** 2).sum(axis=1)
        order = np.lexsort((np.array([r[0] for r in tr_rows]), d2))[:6]
        labs = [tr_rows[j][1] for j in order]
        best = min(set(labs), key=lambda lab: (-labs.count(lab), lab))
        assert got[sid] == best


def test_knn_blocks_do_not_change_answers(spark):
    train, _ = _vectors(spark, 50, 4, 3)
    test, _ = _vectors(spark, 15, 4, 4)
    one = {r.query_id: [x.scan_id for x in r.nn] for r in images.knn_frame(train, test, 6, block_rows=1000).collect()}
    many = {r.query_id: [x.scan_id for x in r.nn] for r in images.knn_frame(train, test, 6, block_rows=7).collect()}
    assert one == many


def test_gaussian_nb_matches_numpy(spark):
    train, tr_rows = _vectors(spark, 45, 4, 5)
    test, te_rows = _vectors(spark, 12, 4, 6)
    got = {r.scan_id: r.predicted for r in images.nb_predictions(train, test, "gaussian").collect()}
    X = np.array([r[2] for r in tr_rows])
    y = np.array([r[1] for r in tr_rows])
    labels = sorted(set(y))
    eps = 1e-9 * X.var(axis=0).max()
    for sid, _, v in te_rows:
        scores = []
        for c in labels:
            Xc = X[y == c]
            mu, var = Xc.mean(axis=0), Xc.var(axis=0) + eps
            ll = -0.5 * np.sum(np.log(2 * np.pi * var) + (np.array(v) - mu) ** 2 / var)
            scores.append(np.log(len(Xc) / len(X)) + ll)
        assert got[sid] == labels[int(np.argmax(scores))]


@pytest.mark.parametrize("kind", ["gaussian", "bernoulli"])
def test_naive_bayes_scores_a_few_images_at_a_time(spark, monkeypatch, kind):
    rows, _ = _vectors(spark, 300, 4, 12)
    scorer = images.nb_scorer

    def watched(*fitted):
        score = scorer(*fitted)

        def few(X):
            if len(X) > 64:
                raise ValueError(f"{len(X)} images at once")
            return score(X)
        return few

    monkeypatch.setattr(images, "nb_scorer", watched)
    found = images.nb_predictions(rows, rows.coalesce(1), kind).collect()
    assert len(found) == 300 and all(r.predicted for r in found)


def test_multinomial_and_bernoulli_nb_match_numpy(spark):
    train, tr_rows = _vectors(spark, 45, 4, 7)
    test, te_rows = _vectors(spark, 12, 4, 8)
    X = np.array([r[2] for r in tr_rows])
    X[::5, 1] = 0.0
    tr_rows = [(r[0], r[1], [float(v) for v in x]) for r, x in zip(tr_rows, X)]
    train = spark.createDataFrame(tr_rows, "scan_id long, label string, features array<double>")
    y = np.array([r[1] for r in tr_rows])
    labels = sorted(set(y))
    multi = {r.scan_id: r.predicted for r in images.nb_predictions(train, test, "multinomial").collect()}
    bern = {r.scan_id: r.predicted for r in images.nb_predictions(train, test, "bernoulli").collect()}
    for sid, _, v in te_rows:
        v = np.array(v)
        ms, bs = [], []
        for c in labels:
            Xc = X[y == c]
            prior = np.log(len(Xc) / len(X))
            theta = (Xc.sum(axis=0) + 1) / (Xc.sum() + X.shape[1])
            ms.append(prior + v @ np.log(theta))
            tb = ((Xc > 0).sum(axis=0) + 1) / (len(Xc) + 2)
            b = (v > 0).astype(float)
            bs.append(prior + b @ np.log(tb) + (1 - b) @ np.log(1 - tb))
        assert multi[sid] == labels[int(np.argmax(ms))]
        assert bern[sid] == labels[int(np.argmax(bs))]


def test_kmeans_is_stable(spark):
    rng = np.random.default_rng(9)
    vals = np.concatenate([rng.integers(10, 40, 300), rng.integers(80, 100, 200), rng.integers(130, 150, 100),
                           rng.integers(200, 240, 50)])
    rows = [(1, i // 40, i % 40, int(v), int(i % 4)) for i, v in enumerate(vals)]
    pixels = spark.createDataFrame(rows, "scan_id long, y int, x int, value int, label int")
    out = images.kmeans_frame(pixels, 4).orderBy("cluster").collect()
    centres = np.array([r.centre for r in out])
    assign = np.argmin(np.abs(vals[:, None] - centres[None, :]), axis=1)
    for j in range(4):
        assert abs(vals[assign == j].mean() - centres[j]) < 1e-6
        assert out[j].n_pixels == int((assign == j).sum())


def test_balance_keeps_first_pixels_per_label(spark):
    rows = [(s, y, x, 0, lab) for s in (1, 2) for y in range(3) for x in range(3)
            for lab in [(s + y + x) % 3 if (y, x) != (0, 0) else 0]]
    pixels = spark.createDataFrame(rows, "scan_id long, y int, x int, value int, label int")
    out = images.balance_frame(pixels).collect()
    counts = {}
    for r in out:
        counts[r.label] = counts.get(r.label, 0) + 1
    n = min(sum(1 for r in rows if r[4] == lab) for lab in (0, 1, 2))
    assert set(counts.values()) == {n}
    for lab in (0, 1, 2):
        want = sorted((r[0], r[1], r[2]) for r in rows if r[4] == lab)[:n]
        assert sorted((r.scan_id, r.y, r.x) for r in out if r.label == lab) == want


def test_spectrogram_shape_and_floor():
    rng = np.random.default_rng(1)
    db = audio.db_spectrogram(rng.uniform(-1, 1, 12000).astype(np.float32))
    assert db.shape == (81, 201)
    assert db.max() - db.min() <= 80.0 + 1e-9
    silent = audio.db_spectrogram(np.zeros(16000))
    assert np.all(np.isfinite(silent))


def test_spectrogram_matches_direct_dft():
    rng = np.random.default_rng(2)
    x = rng.uniform(-1, 1, 16000)
    db = audio.db_spectrogram(x, top_db=1000.0)
    padded = np.pad(x, (200, 200), mode="reflect")
    frame = padded[200 * 5: 200 * 5 + 400] * (0.5 - 0.5 * np.cos(2 * np.pi * np.arange(400) / 400))
    k = 7
    X = np.sum(frame * np.exp(-2j * np.pi * k * np.arange(400) / 400))
    assert abs(db[5, k] - 10 * np.log10(abs(X) ** 2)) < 1e-9


def test_gram_and_sums_match_numpy(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(v) for v in rng.normal(size=64)], int(i % 3) if i % 7 else None) for i in range(50)]
    rows.append((99, [1.0, 2.0], 1))
    emb = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    A = np.array([np.float32(r[1]) for r in rows[:-1]], dtype=np.float64)
    G = {(r.i, r.j): r.value for r in embeddings.gram_frame(emb).collect()}
    want = A.T @ A
    assert len(G) == 64 * 64 and all(abs(G[(i, j)] - want[i, j]) < 1e-9 for i in range(64) for j in range(64))
    sums = {r.label: r for r in embeddings.vector_sums_frame(emb).collect()}
    labels = np.array([r[2] if r[2] is not None else -1 for r in rows[:-1]])
    assert np.allclose(sums[None].total, A[labels == -1].sum(axis=0)) and sums[None].n == int((labels == -1).sum())


def test_descent_matches_direct_loop(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [float(v) for v in rng.normal(size=3)], int(rng.integers(0, 9))) for i in range(40)]
    emb = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    out = embeddings.descent_frame(emb, steps=30).filter("start = 'ones'").orderBy("step").collect()
    X = np.array([np.float32(r[1][:2]) for r in rows], dtype=np.float64)
    y = np.array([r[2] for r in rows], dtype=float)
    w, b = np.ones(2), 1.0
    for t, r in enumerate(out, start=1):
        res = X @ w + b - y
        loss = (res ** 2).sum() / (2 * len(y))
        w, b = w - 0.01 * X.T @ res / len(y), b - 0.01 * res.mean()
        assert abs(r.loss - loss) < 1e-9 * max(1, loss) and abs(r.w1 - w[0]) < 1e-12 and abs(r.b - b) < 1e-12


def test_logit_metrics_and_report(spark):
    rows = [("m", 1, "validation", 1, 0, [2.0, 1.0, 0.0]), ("m", 1, "validation", 2, 1, [0.0, 3.0, 3.0]),
            ("m", 2, "validation", 3, 2, [0.0, 3.0, 3.0]), ("m", 2, "validation", 4, 2, [0.0, 0.0, 1.0]),
            ("m", 2, "train", 5, 0, [1.0, 1.0, 1.0])]
    logs = spark.createDataFrame(rows, SCHEMAS["epoch_logits"])
    met = {(r.epoch, r.split): r for r in tl.logit_metrics_frame(logs).collect()}
    ce = [np.log(np.exp([2, 1, 0]).sum()) - 2, np.log(np.exp([0, 3, 3]).sum()) - 3]
    assert abs(met[(1, "validation")].loss - 100 * np.mean(ce)) < 1e-9 and met[(1, "validation")].accuracy == 100.0
    assert met[(2, "train")].accuracy == 100.0
    rep = {r.row: r for r in tl.classification_report_frame(logs).collect()}
    # final validation epoch 2: truth [2, 2], predicted [1, 2]
    assert rep["2"].precision == 1.0 and rep["2"].recall == 0.5 and rep["2"].support == 2
    assert rep["1"].precision == 0.0 and rep["1"].support == 0
    assert rep["accuracy"].precision == 0.5 and rep["accuracy"].support == 2
    assert abs(rep["macro avg"].f1 - (2 / 3) / 2) < 1e-12 and abs(rep["weighted avg"].recall - 0.5) < 1e-12
    curves = {r.epoch: r for r in tl.learning_curves_frame(tl.logit_metrics_frame(logs)).collect()}
    assert curves[1].train_loss is None and curves[2].train_acc == 100.0
    assert F is not None


@pytest.mark.parametrize("kernel, arguments", [
    (images.box_udf, [np.zeros(36), 6, 6]), (images.gaussian_udf, [np.zeros(36), 6, 6]),
    (images.grey_udf, [bytes(36), 6, 6, 1]), (images.resized_grey_udf, [bytes(36), 6, 6, 1]),
    (images.block_means_udf, [bytes(36), 6, 6, 1]), (images.slic_udf, [bytes(36), 6, 6, 1]),
    (images.bytes_udf, [bytes(36)]), (audio.spectrogram_udf, [np.ones(400)])])
def test_kernels_return_a_few_rows_at_a_time(kernel, arguments):
    """A batch holds thousands of small images, whose results together would not fit in memory."""
    columns = tuple(pd.Series([a] * 150) for a in arguments)
    parts = [len(part) for part in kernel.func(iter([columns if len(columns) > 1 else columns[0]]))]
    assert sum(parts) == 150 and max(parts) <= 64


def test_query_parts_do_not_change_neighbours(spark):
    train, _ = _vectors(spark, 50, 4, 3)
    test, _ = _vectors(spark, 15, 4, 4)
    one, many = ({r.query_id: [x.scan_id for x in r.nn] for r in images.knn_frame(train, test, 6, block_rows=20, query_rows=n).collect()}
                 for n in (1000, 4))
    assert len(one) == 15 and one == many
