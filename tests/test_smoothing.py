import numpy as np
import pytest

from lakeworks.functions import pixels as px
from lakeworks.plans import images


def flood(labels, start):
    """Pixels that a walk over equal labels reaches from ``start``."""
    seen, waiting = {start}, [start]
    while waiting:
        y, x = waiting.pop()
        for at in ((y + 1, x), (y - 1, x), (y, x + 1), (y, x - 1)):
            if at not in seen and 0 <= at[0] < labels.shape[0] and 0 <= at[1] < labels.shape[1] \
                    and labels[at] == labels[y, x]:
                seen.add(at)
                waiting.append(at)
    return seen


@pytest.mark.parametrize("shape", [(64, 48, 1), (50, 60, 3), (1, 7, 1), (1, 1, 3)])
def test_every_segment_is_one_piece(shape):
    image = px.gaussian_blur(np.random.default_rng(1).random(shape), 1.0) if min(shape[:2]) > 1 else np.zeros(shape)
    labels = px.slic(image).reshape(shape[:2])
    sizes = np.bincount(labels.ravel())
    assert (sizes > 0).all()
    for label in range(len(sizes)):
        first = tuple(map(int, np.argwhere(labels == label)[0]))
        assert len(flood(labels, first)) == sizes[label]
    if labels.size > 1000:
        assert 200 <= len(sizes) <= 600 and sizes.min() >= labels.size / 400 / 2


def test_flat_image_stays_as_it_is():
    flat = bytes([9, 100, 255]) * 40 * 44
    assert px.smooth_segments(flat, 40, 44, 3) == flat


def striped_scans(spark, n=120):
    """Images made up for the test: findings differ in the direction of their stripes."""
    rng, rows = np.random.default_rng(3), []
    for i in range(n):
        image = np.full((48, 48), 60) + rng.integers(0, 20, (48, 48))
        (image if i % 2 else image.T)[:, 12:30] += 150
        rows.append((i, f"xray/{'normal' if i % 2 else 'covid'}/{i}.png", "xray", None, None, 48, 48, 1,
                     bytearray(image.astype(np.uint8).tobytes()), None, None, None))
    from lakeworks.sources.tables import SCHEMAS
    return spark.createDataFrame(rows, SCHEMAS["scans"])


def test_models_tell_clear_images_apart(spark):
    train, test = images.split_labelled(images.features_frame(striped_scans(spark)))
    for rows in (images.svm_frame(train, test), images.mlp_frame(train, test, hidden=8, max_iter=40)):
        found = rows.select("label", "predicted").toPandas()
        found["predicted"] = found["predicted"].replace("abnormal", "covid")
        found["label"] = found["label"].replace("abnormal", "covid")
        assert len(found) >= 20 and (found["label"] == found["predicted"]).mean() > 0.95


def test_study_agrees_with_single_models(spark, small):
    report = images.smoothing_study(spark, small).toPandas()
    assert len(report) == 10 * report["label"].nunique()
    assert (report.groupby("label")["support"].nunique() == 1).all()
    single = images.multinomial_nb(spark, small).toPandas()
    plain = report[(report["variant"] == "plain") & (report["model"] == "multinomial_nb")].set_index("label")
    for label, rows in single.groupby("label"):
        hits = (rows["predicted"] == label).sum()
        assert plain.loc[label, "recall"] == pytest.approx(hits / len(rows))
        assert plain.loc[label, "support"] == len(rows)
        assert plain.loc[label, "precision"] == pytest.approx(hits / max(1, (single["predicted"] == label).sum()))
