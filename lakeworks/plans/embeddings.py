"""Dense vector jobs over the embeddings table: Gram matrix, per-label sums, gradient descent.

Each job makes one pass over the vectors. The Gram matrix is summed per Arrow
batch with NumPy inside the tasks and merged by a (i, j) aggregate; sums per
label are 64 JVM-side aggregates; gradient descent needs only ten moments, so
every start and step after that is arithmetic on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.sources.tables import read_table

DIM = 64

# Gram matrix and per-label sums in plain SQL over `embeddings`, used to check the jobs.
GRAM_MATRIX_SQL = """
WITH a AS (
    SELECT vec_id, row_number() OVER () AS rid, embedding FROM embeddings
    WHERE embedding IS NOT NULL AND len(embedding) = 64
),
cells AS (SELECT rid, generate_subscripts(embedding, 1) - 1 AS k, CAST(unnest(embedding) AS DOUBLE) AS v FROM a)
SELECT CAST(x.k AS INTEGER) AS i, CAST(y.k AS INTEGER) AS j, sum(x.v * y.v) AS value
FROM cells x JOIN cells y USING (rid) GROUP BY x.k, y.k
"""

VECTOR_SUM_BY_LABEL_SQL = """
WITH a AS (
    SELECT row_number() OVER () AS rid, label, embedding FROM embeddings
    WHERE embedding IS NOT NULL AND len(embedding) = 64
),
cells AS (
    SELECT rid, label, generate_subscripts(embedding, 1) AS k, CAST(unnest(embedding) AS DOUBLE) AS v FROM a
),
sums AS (SELECT label, k, sum(v) AS s FROM cells GROUP BY label, k),
counts AS (SELECT label, count(*) AS n FROM a GROUP BY label)
SELECT c.label, c.n, list(s.s ORDER BY s.k) AS total
FROM counts c JOIN sums s ON c.label IS NOT DISTINCT FROM s.label GROUP BY c.label, c.n
"""


def full_vectors(emb: DataFrame, dim: int = DIM) -> DataFrame:
    return emb.filter(F.col("embedding").isNotNull() & (F.size("embedding") == dim)) \
        .select("vec_id", "label", F.transform("embedding", lambda v: v.cast("double")).alias("v"))


def gram_frame(emb: DataFrame, dim: int = DIM) -> DataFrame:
    vecs = full_vectors(emb, dim).select("v")

    def partial_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((dim, dim))
        seen = False
        for b in batches:
            if len(b):
                X = np.vstack(b["v"].to_numpy())
                acc += X.T @ X
                seen = True
        if seen:
            i, j = np.meshgrid(np.arange(dim), np.arange(dim), indexing="ij")
            yield pd.DataFrame({"i": i.ravel().astype("int32"), "j": j.ravel().astype("int32"),
                                "value": acc.ravel()})

    parts = vecs.mapInPandas(partial_gram, "i int, j int, value double")
    return parts.groupBy("i", "j").agg(F.sum("value").alias("value"))


def gram_matrix(spark: SparkSession, root: str) -> DataFrame:
    """AᵀA of the 64-component embedding matrix."""
    return gram_frame(read_table(spark, root, "embeddings"))


def vector_sums_frame(emb: DataFrame, dim: int = DIM) -> DataFrame:
    vecs = full_vectors(emb, dim)
    sums = [F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(dim)]
    agg = vecs.groupBy("label").agg(F.count(F.lit(1)).alias("n"), *sums)
    return agg.select("label", "n", F.array(*[F.col(f"s{i}") for i in range(dim)]).alias("total"))


def vector_sum_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Component-wise sum of embedding vectors per label (null label is its own group)."""
    return vector_sums_frame(read_table(spark, root, "embeddings"))


# Named starting points of the sweep: every weight and the bias start at this value.
STARTS = {"zeros": 0.0, "ones": 1.0, "large": 99999.0}


def descent_moments(emb: DataFrame) -> dict[str, float]:
    rows = emb.filter(F.col("label").isNotNull() & F.col("embedding").isNotNull() &
                      (F.size("embedding") >= 2))
    x1 = F.col("embedding")[0].cast("double")
    x2 = F.col("embedding")[1].cast("double")
    y = F.col("label").cast("double")
    r = rows.agg(F.count(F.lit(1)).alias("m"), F.sum(x1).alias("s1"), F.sum(x2).alias("s2"),
                 F.sum(y).alias("sy"), F.sum(x1 * x1).alias("s11"), F.sum(x2 * x2).alias("s22"),
                 F.sum(x1 * x2).alias("s12"), F.sum(x1 * y).alias("s1y"), F.sum(x2 * y).alias("s2y"),
                 F.sum(y * y).alias("syy")).first()
    return {k: float(r[k] or 0.0) for k in r.asDict()}


def descent_path(mo: dict[str, float], start: float, steps: int, alpha: float):
    """(step, loss before the update, w1, w2, b after it) for full-batch descent on SSE / 2m."""
    m = mo["m"]
    w1 = w2 = b = start
    out = []
    for t in range(1, steps + 1):
        # sums of residual products from the moments: r = w1 x1 + w2 x2 + b - y
        sr = w1 * mo["s1"] + w2 * mo["s2"] + b * m - mo["sy"]
        sr1 = w1 * mo["s11"] + w2 * mo["s12"] + b * mo["s1"] - mo["s1y"]
        sr2 = w1 * mo["s12"] + w2 * mo["s22"] + b * mo["s2"] - mo["s2y"]
        srr = (w1 * w1 * mo["s11"] + w2 * w2 * mo["s22"] + b * b * m + mo["syy"]
               + 2 * w1 * w2 * mo["s12"] + 2 * w1 * b * mo["s1"] + 2 * w2 * b * mo["s2"]
               - 2 * w1 * mo["s1y"] - 2 * w2 * mo["s2y"] - 2 * b * mo["sy"])
        loss = srr / (2 * m)
        w1, w2, b = w1 - alpha * sr1 / m, w2 - alpha * sr2 / m, b - alpha * sr / m
        out.append((t, float(loss), float(w1), float(w2), float(b)))
    return out


def descent_frame(emb: DataFrame, steps: int = 30, alpha: float = 0.01) -> DataFrame:
    spark = emb.sparkSession
    mo = descent_moments(emb)
    rows = []
    if mo["m"] > 0:
        for name, start in STARTS.items():
            rows += [(name, *r) for r in descent_path(mo, start, steps, alpha)]
    return spark.createDataFrame(rows, "start string, step int, loss double, w1 double, w2 double, b double")


def gradient_descent_sweep(spark: SparkSession, root: str, steps: int = 30) -> DataFrame:
    """Full-batch gradient descent of a two-feature linear fit from several starts."""
    return descent_frame(read_table(spark, root, "embeddings"), steps)
