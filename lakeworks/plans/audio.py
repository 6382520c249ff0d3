"""Speech clips: decibel spectrograms and a speaker-count classifier.

Framing and FFTs run per clip in NumPy inside Arrow batches; one clip is at
most 16,000 samples, so no clip ever spans tasks. The spectrogram table is
exploded to one row per frame only after the per-clip transform.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators.io import write_parquet
from lakeworks.plans.images import column_kernel
from lakeworks.session import fresh_path
from lakeworks.sources.tables import read_table

CLIP_SAMPLES = 16000
N_FFT = 400
HOP = 200
TOP_DB = 80.0


def db_spectrogram(samples: np.ndarray, length: int = CLIP_SAMPLES, n_fft: int = N_FFT, hop: int = HOP,
                   top_db: float = TOP_DB) -> np.ndarray:
    """frames x bins decibel power spectrogram (periodic Hann window, reflected centre padding)."""
    x = np.zeros(length, dtype=np.float64)
    s = np.asarray(samples, dtype=np.float64)[:length]
    x[:len(s)] = s
    pad = n_fft // 2
    x = np.pad(x, (pad, pad), mode="reflect")
    n_frames = 1 + (len(x) - n_fft) // hop
    idx = np.arange(n_fft)[None, :] + hop * np.arange(n_frames)[:, None]
    window = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(n_fft) / n_fft)
    power = np.abs(np.fft.rfft(x[idx] * window, axis=1)) ** 2
    with np.errstate(divide="ignore"):
        db = 10.0 * np.log10(power)
    peak = np.max(db[np.isfinite(db)]) if np.isfinite(db).any() else 0.0
    return np.maximum(np.where(np.isfinite(db), db, -np.inf), peak - top_db)


@column_kernel(T.ArrayType(T.ArrayType(T.DoubleType())))
def spectrogram_udf(samples: pd.Series) -> pd.Series:
    return pd.Series([list(db_spectrogram(s)) for s in samples])


def spectrogram_frame(clips: DataFrame) -> DataFrame:
    ok = clips.filter(F.col("samples").isNotNull())
    spec = ok.select("clip_id", "speakers", spectrogram_udf("samples").alias("s"))
    return spec.select("clip_id", F.posexplode("s").alias("frame", "db"), "speakers") \
        .select("clip_id", "frame", "speakers", "db")


def clip_spectrograms(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Labelled decibel spectrogram per clip (81 frames x 201 bins); missing audio is reported."""
    out = out or fresh_path(spark, "clip_spectrograms")
    clips = read_table(spark, root, "clips")
    missing = clips.filter(F.col("samples").isNull()).select("clip_id", "path", F.lit("missing_audio").alias("reason"))
    write_parquet(missing, f"{out}/missing")
    return write_parquet(spectrogram_frame(clips), f"{out}/spectrograms")


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def pooled_spectrogram_udf(samples: pd.Series) -> pd.Series:
    """Per-bin mean and standard deviation over frames: a fixed 402-value clip summary."""
    out = []
    for s in samples:
        db = db_spectrogram(s)
        out.append(np.concatenate([db.mean(axis=0), db.std(axis=0)]))
    return pd.Series(out)


def speaker_count_frame(clips: DataFrame, hidden: int = 64, max_iter: int = 200, seed: int = 42) -> DataFrame:
    """Train a dense network on pooled spectrograms; accuracy on each split.

    The network sees per-bin mean and deviation of the decibel spectrogram
    (standardised with training statistics); it is trained on the 'train'
    split and scored on every split.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.feature import StandardScaler
    from pyspark.ml.functions import array_to_vector

    ok = clips.filter(F.col("samples").isNotNull())
    feats = ok.select("clip_id", "split", F.col("speakers").cast("double").alias("label"),
                      array_to_vector(pooled_spectrogram_udf("samples")).alias("raw"))
    train = feats.filter(F.col("split") == "train")
    n_classes = int((clips.agg(F.max("speakers")).first()[0] or 0) + 1)
    dims = 2 * (N_FFT // 2 + 1)
    pipe = Pipeline(stages=[
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        MultilayerPerceptronClassifier(layers=[dims, hidden, max(n_classes, 2)], maxIter=max_iter, seed=seed)])
    model = pipe.fit(train)
    pred = model.transform(feats)
    return pred.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_clips"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


def speaker_count_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of a dense speaker-count network on spectrogram summaries."""
    return speaker_count_frame(read_table(spark, root, "clips"))
