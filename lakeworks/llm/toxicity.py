"""Toxicity by a factorization machine over hashed terms.

Beside a weight for each term, the machine learns a short factor vector whose
products weigh pairs of terms, so an insult next to a mention of a group can
count for more than both alone.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.samples import fold, labelled_sample
from lakeworks.sources.tables import read_table

HELD_OUT_FOLD, FOLDS = 2, 4
#: Labelled documents per label that the machine learns from.
LABELLED_PER_LABEL = 3000
#: Terms in fewer training documents get no weight.
MIN_DOCUMENTS = 4
#: Nor do terms whose association with the label has a smaller chi-squared statistic, as chance alone gives,
MIN_ASSOCIATION = 20.0
#: unless they form a pair that tells more than its two terms do. As there are many more pairs, chance gives more.
MIN_PAIR_ASSOCIATION, MIN_PAIR_DOCUMENTS = 50.0, 20
PAIR_BLOCK = 1024
FACTORS = 4
EPOCHS, BATCH_ROWS, LEARNING_RATE, DECAY = 12, 64, 0.05, 1e-4
TOXIC = 0.3
#: Bytes of the word beginnings that count as terms beside whole words; they catch inflected forms.
BEGINNINGS = (4, 6)
SEPARATORS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def term_hashes(text: bytes | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct words and word beginnings, without case (ASCII) and punctuation."""
    words = set((text or b"").lower().translate(SEPARATORS).split())
    terms = words.union(*({word[:n] + b"*" for word in words if len(word) > n} for n in BEGINNINGS))
    return np.sort(np.fromiter(map(xxhash.xxh64_intdigest, terms), np.uint64, len(terms)))


@dataclass
class FactorizationMachine:
    terms: np.ndarray  # sorted hashes of the terms that have weights
    bias: float
    weights: np.ndarray
    factors: np.ndarray  # terms x FACTORS

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for each row of term hashes."""
        at, row = self.known(rows)
        return sigmoid(self.raw(at, row, len(rows))[0])

    def known(self, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the rows' known terms, and the row that each belongs to."""
        if not len(self.terms):
            return np.empty(0, int), np.empty(0, int)
        hashes = np.concatenate([np.empty(0, np.uint64), *rows])
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        hit = self.terms[at] == hashes
        return at[hit], row[hit]

    def raw(self, at: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Linear part plus all pairwise products, and the sums of factors that these come from."""
        sums = np.stack([np.bincount(row, f, n) for f in self.factors[at].T], axis=1)
        squares = np.bincount(row, (self.factors[at] ** 2).sum(axis=1), n)
        return self.bias + np.bincount(row, self.weights[at], n) + ((sums ** 2).sum(axis=1) - squares) / 2, sums


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def in_telling_pairs(at: np.ndarray, row: np.ndarray, labels: np.ndarray, n_terms: int) -> np.ndarray:
    """Which terms form a pair whose documents have other labels than the odds of its two terms alone suggest.

    ``at`` and ``row`` are the term and the document of each occurrence.
    """
    documents = np.bincount(at, minlength=n_terms)
    often = np.flatnonzero(documents >= MIN_PAIR_DOCUMENTS)
    place = np.full(n_terms, -1)
    place[often] = np.arange(len(often))
    hit = place[at] >= 0
    has = np.zeros((len(labels), len(often)), bool)
    has[row[hit], place[at[hit]]] = True
    toxic = labels > 0
    log_odds = lambda positive, n: np.log((positive + 0.5) / (n - positive + 0.5))
    base = log_odds(toxic.sum(), len(labels))
    shift = log_odds(np.bincount(at[toxic[row]], minlength=n_terms)[often], documents[often]) - base
    telling = np.zeros(n_terms, bool)
    blocks = [slice(i, i + PAIR_BLOCK) for i in range(0, len(often), PAIR_BLOCK)]
    for i, left in enumerate(blocks):
        has_left = has[:, left].astype(np.float32)
        for right in blocks[i:]:
            has_right = has[:, right].astype(np.float32)
            both, positive = has_left.T @ has_right, has_left[toxic].T @ has_right[toxic]
            expected = sigmoid(base + shift[left, None] + shift[None, right]).astype(np.float32)
            found = (both >= MIN_PAIR_DOCUMENTS) & ((positive - expected * both) ** 2 >= (
                MIN_PAIR_ASSOCIATION * np.maximum(expected * (1 - expected) * both, 1)))
            if left == right:
                np.fill_diagonal(found, False)
            telling[often[left][found.any(axis=1)]] = True
            telling[often[right][found.any(axis=0)]] = True
    return telling


def fit_machine(rows: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> FactorizationMachine:
    """Fit by stochastic gradient descent with per-weight step sizes on the logistic loss."""
    random = np.random.default_rng(seed)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3) if len(labels) else 0.5
    terms, own = np.unique(np.concatenate([np.empty(0, np.uint64), *rows]), return_inverse=True)
    documents, positive = np.bincount(own), np.bincount(own, np.repeat(labels, [len(r) for r in rows]))
    association = (positive - share * documents) ** 2 / (share * (1 - share) * np.maximum(documents, 1))
    telling = in_telling_pairs(own, np.repeat(np.arange(len(rows)), [len(r) for r in rows]), labels, len(terms))
    terms = terms[(documents >= MIN_DOCUMENTS) & (association >= MIN_ASSOCIATION) | telling]
    machine = FactorizationMachine(terms, float(np.log(share / (1 - share))), np.zeros(len(terms)),
                                   random.normal(0, 0.01, (len(terms), FACTORS)))
    known = [machine.known([r])[0] for r in rows]
    steps_w, steps_f, step_b = np.full(len(terms), 1e-6), np.full((len(terms), FACTORS), 1e-6), 1e-6
    for _ in range(EPOCHS if len(terms) else 0):
        order = random.permutation(len(rows))
        for start in range(0, len(rows), BATCH_ROWS):
            batch = order[start:start + BATCH_ROWS]
            at = np.concatenate([known[i] for i in batch])
            row = np.repeat(np.arange(len(batch)), [len(known[i]) for i in batch])
            raw, sums = machine.raw(at, row, len(batch))
            error = (sigmoid(raw) - labels[batch]) / len(batch)
            used, own = np.unique(at, return_inverse=True)
            grad_w = np.bincount(own, error[row]) + DECAY * machine.weights[used]
            pull = error[row][:, None] * (sums[row] - machine.factors[at])
            grad_f = np.stack([np.bincount(own, p) for p in pull.T], axis=1) + DECAY * machine.factors[used]
            steps_w[used] += grad_w ** 2
            steps_f[used] += grad_f ** 2
            step_b += error.sum() ** 2
            machine.weights[used] -= LEARNING_RATE * grad_w / np.sqrt(steps_w[used])
            machine.factors[used] -= LEARNING_RATE * grad_f / np.sqrt(steps_f[used])
            machine.bias -= LEARNING_RATE * error.sum() / np.sqrt(step_b)
    return machine


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = LABELLED_PER_LABEL) -> FactorizationMachine:
    """Fit the machine to about ``per_label`` documents of each label in ``labels(doc_id, toxic)``."""

    @F.arrow_udf("binary")
    def hashes(texts: pa.Array) -> pa.Array:
        return pa.array([term_hashes(t.as_py()).tobytes() for t in texts.cast(pa.binary())], pa.binary())

    rows = (labelled_sample(docs, labels, "toxic", per_label)
            .select("doc_id", "toxic", "weight", hashes("text").alias("terms")).orderBy("doc_id").collect())
    machine = fit_machine([np.frombuffer(r.terms, np.uint64) for r in rows], np.array([r.toxic for r in rows], float))
    weight = {r.toxic: r.weight for r in rows}
    if len(weight) == 2:  # a sample with other label shares shifts the log-odds of every text by the same amount
        machine.bias += float(np.log(weight[1] / weight[0]))
    return machine


def toxicity_score(text: Column, machine: FactorizationMachine, spark: SparkSession) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts get the machine's bias."""
    shared = spark.sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores([term_hashes(t.as_py()) for t in texts.cast(pa.binary())]), pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; one fold of the labels is held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD
    machine = learn_toxicity(docs, read_table(spark, root, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        toxicity_score(F.col("text"), machine, spark).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))
