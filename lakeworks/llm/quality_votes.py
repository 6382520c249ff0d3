"""Text quality by a vote of the most similar labelled documents.

Texts become latent-semantic vectors of the way they are written: pairs of
neighbouring character classes and repeated words and lines. Every document is
compared with all labelled vectors, and the nearest vote in proportion to their
similarity and to the number of labelled documents that each stands for.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.samples import fold, labelled_sample
from lakeworks.sources.tables import read_table

HELD_OUT_FOLD, FOLDS = 2, 4
#: Labelled documents per label that the classifier compares with; this bounds what is broadcast.
LABELLED_PER_LABEL = 1500
LATENT_DIMENSIONS = 48
NEIGHBOURS = 15
HIGH_QUALITY = 0.7
BLOCK_ROWS = 1024

#: Classes of bytes: lower and upper case, digit, blank, line end, beyond ASCII, and each punctuation mark.
CHARACTER_CLASSES = [string.ascii_lowercase, string.ascii_uppercase, string.digits, " \t\r\f\v", "\n",
                     "".join(map(chr, range(128, 256))), *string.punctuation]
REPETITIONS = 3
N_TERMS = (len(CHARACTER_CLASSES) + 1) ** 2 + REPETITIONS


def _class_table() -> np.ndarray:
    table = np.full(256, len(CHARACTER_CLASSES), np.uint16)
    for i, chars in enumerate(CHARACTER_CLASSES):
        table[[ord(c) for c in chars]] = i
    return table


CLASS_OF_BYTE = _class_table()


def text_terms(text: bytes | None) -> np.ndarray:
    """Square roots of the relative frequencies of a text's terms; null and empty texts have none."""
    text = text or b""
    counts, classes = np.zeros(N_TERMS), CLASS_OF_BYTE[np.frombuffer(text, np.uint8)]
    if len(classes) > 1:
        counts[:-REPETITIONS] = np.bincount(classes[:-1] * (len(CHARACTER_CLASSES) + 1) + classes[1:],
                                            minlength=N_TERMS - REPETITIONS)
    words, lines = text.split(), text.split(b"\n")
    windows = max(0, len(words) - 2)
    counts[-REPETITIONS:] = (windows - len(set(zip(words, words[1:], words[2:]))), sum(map(eq, words, words[1:])),
                             len(lines) - len(set(lines)))
    return np.sqrt(counts / max(1, len(text))).astype(np.float32)


def term_vector(text: Column) -> Column:
    @F.arrow_udf("binary")
    def terms(texts: pa.Array) -> pa.Array:
        return pa.array([text_terms(t.as_py()).tobytes() for t in texts.cast(pa.binary())], pa.binary())

    return terms(text)


@dataclass
class LabelledVectors:
    projection: np.ndarray  # terms x latent dimensions, scaled by the terms' weights
    vectors: np.ndarray  # labelled documents x latent dimensions, of unit length
    labels: np.ndarray
    weights: np.ndarray  # labelled documents that each one stands for


def to_latent(terms: np.ndarray, projection: np.ndarray) -> np.ndarray:
    vectors = terms @ projection
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def learn_quality(docs: DataFrame, labels: DataFrame, per_label: int = LABELLED_PER_LABEL) -> LabelledVectors:
    """Latent vectors of about ``per_label`` documents of each label in ``labels(doc_id, quality)``."""
    rows = (labelled_sample(docs, labels, "quality", per_label)
            .select("doc_id", "quality", "weight", term_vector(F.col("text")).alias("terms")).orderBy("doc_id").collect())
    terms = np.array([np.frombuffer(r.terms, np.float32) for r in rows]).reshape(len(rows), N_TERMS)
    weights = np.log((1 + len(rows)) / (1 + (terms > 0).sum(axis=0))) + 1
    weighted = terms * weights
    _, directions = np.linalg.eigh(weighted.T @ weighted)
    projection = (weights[:, None] * directions[:, :-LATENT_DIMENSIONS - 1:-1]).astype(np.float32)
    return LabelledVectors(projection, to_latent(terms, projection), np.array([r.quality for r in rows], np.float32),
                           np.array([r.weight for r in rows], np.float32))


def vote(terms: np.ndarray, model: LabelledVectors, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Share of label 1 among each row's nearest labelled vectors, weighted by cosine similarity and sampling."""
    if not len(model.labels):
        return np.full(len(terms), 0.5)
    similar = to_latent(terms, model.projection) @ model.vectors.T
    k = min(neighbours, similar.shape[1])
    nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
    weights = np.maximum(np.take_along_axis(similar, nearest, axis=1), 1e-6) * model.weights[nearest]
    return np.clip((weights * model.labels[nearest]).sum(axis=1) / weights.sum(axis=1), 0, 1)


def quality_score(text: Column, model: LabelledVectors, spark: SparkSession) -> Column:
    """Score from 0 to 1 of a text column; higher is better. Without any labels it is 0.5."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.binary())
        blocks = [vote(np.array([text_terms(t.as_py()) for t in texts[i:i + BLOCK_ROWS]]), shared.value)
                  for i in range(0, len(texts), BLOCK_ROWS)]
        return pa.array(np.concatenate([np.empty(0), *blocks]), pa.float64())

    return score(text)


def neighbour_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; one fold of the labels is held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD
    model = learn_quality(docs, read_table(spark, root, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model, spark).alias("score"))
            .withColumn("predicted", (F.col("score") >= HIGH_QUALITY).cast("int")))
