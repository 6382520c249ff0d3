"""Medical image jobs: validation, grey conversion, resizing, filters, pixel tables,
hold-out splits and classifiers.

Images stay one row each (at most a few thousand pixels); pixel kernels run
in NumPy inside Arrow-batched pandas UDFs while Spark partitions the corpus.
Whole-corpus steps are Spark aggregates: class statistics for naive Bayes, a
256-bin intensity histogram for k-means, distributed ranks for balancing and
stratified splits, and blocked co-grouped distance search for neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions import pixels as px
from lakeworks.functions.hashing import unit_hash
from lakeworks.operators.io import write_parquet
from lakeworks.operators.quantiles import rank_within, running_totals
from lakeworks.session import cut_lineage, fresh_path
from lakeworks.sources.tables import read_table

SIDE = 64
_DOUBLES = T.ArrayType(T.DoubleType())
_INTS = T.ArrayType(T.IntegerType())

# The smallest valid image shape in plain SQL over `scans`, used to check the job.
MIN_IMAGE_SHAPE_SQL = """
SELECT min(height) AS min_height, min(width) AS min_width, count(*) AS n_images
FROM scans WHERE octet_length(pixels) = height * width * channels
"""

# Seeded splits of the valid scans in plain SQL: u is the first eight hexadecimal
# digits of MD5('42:<scan_id>') over 2^32.
_SPLIT_ROWS_SQL = """
valid AS (
    SELECT scan_id,
           CASE WHEN modality = 'xray' THEN nullif(regexp_extract(path, '^xray/([^/]+)/', 1), '') ELSE finding END
               AS label,
           ('0x' || substr(md5('42:' || CAST(scan_id AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0 AS u
    FROM scans WHERE octet_length(pixels) = height * width * channels
)"""

HOLDOUT_SPLIT_SQL = f"""
WITH {_SPLIT_ROWS_SQL}
SELECT scan_id, CASE WHEN u < 0.3 THEN 'test' ELSE 'train' END AS split FROM valid
"""

STRATIFIED_SPLIT_SQL = f"""
WITH {_SPLIT_ROWS_SQL},
ranked AS (
    SELECT scan_id, label, row_number() OVER (PARTITION BY label ORDER BY u, scan_id) - 1 AS rk,
           count(*) OVER (PARTITION BY label) AS n
    FROM valid WHERE label IS NOT NULL
)
SELECT scan_id, label, CASE WHEN rk < floor(n * 0.3 + 0.5) THEN 'test' ELSE 'train' END AS split FROM ranked
"""

# CT pixels with their mask bytes, per-label statistics and the balanced sample in
# plain SQL; bytes are read as pairs of hexadecimal digits of the blob.
PIXEL_TABLE_SQL = """
WITH ct AS (
    SELECT scan_id, height, width, hex(pixels) AS ph, hex(mask) AS mh FROM scans
    WHERE modality = 'ct' AND octet_length(pixels) = height * width AND octet_length(mask) = height * width
),
px AS (SELECT scan_id, width, ph, mh, unnest(range(0, height * width)) AS k FROM ct)
SELECT scan_id, CAST(k // width AS INTEGER) AS y, CAST(k % width AS INTEGER) AS x,
       CAST(('0x' || substr(ph, 2 * k + 1, 2))::UBIGINT AS INTEGER) AS value,
       CAST(('0x' || substr(mh, 2 * k + 1, 2))::UBIGINT AS INTEGER) AS label
FROM px
"""

MASK_STATISTICS_SQL = f"""
WITH p AS ({PIXEL_TABLE_SQL}),
per_slice AS (SELECT scan_id, count(DISTINCT label) AS k FROM p GROUP BY scan_id)
SELECT label, count(*) AS n_pixels, CAST((SELECT max(k) FROM per_slice) AS INTEGER) AS max_classes
FROM p GROUP BY label
"""

BALANCE_PIXEL_CLASSES_SQL = f"""
WITH p AS ({PIXEL_TABLE_SQL})
SELECT scan_id, y, x, value, label FROM (
    SELECT p.*, row_number() OVER (PARTITION BY label ORDER BY scan_id, y, x) AS rk,
           (SELECT min(c) FROM (SELECT count(*) AS c FROM p GROUP BY label)) AS n
    FROM p
) WHERE rk <= n
"""


# --------------------------------------------------------------------------- pandas UDFs

#: Rows, and values in them, that a kernel turns into arrays at a time. Images grow eightfold and more as lists of numbers.
KERNEL_ROWS = 64
KERNEL_VALUES = 1 << 20


def few_rows(column: pd.Series) -> Iterator[slice]:
    """Cut a column of images or vectors at ``KERNEL_ROWS`` rows or ``KERNEL_VALUES`` values; a larger row stands alone."""
    start = held = 0
    for i, values in enumerate(column):
        size = 0 if values is None else len(values)
        if i > start and (i - start == KERNEL_ROWS or held + size > KERNEL_VALUES):
            yield slice(start, i)
            start, held = i, 0
        held += size
    if len(column):
        yield slice(start, len(column))


def column_kernel(return_type: T.DataType | str):
    """Make a UDF of a function on pandas columns, images or vectors first, that hands back its result a few rows at a time.

    Spark fills a batch by the size of its input. The result of a whole batch would be many times as large.
    """
    def wrap(kernel: Callable[..., pd.Series]):
        def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for batch in batches:
                columns = batch if isinstance(batch, tuple) else (batch,)
                for rows in few_rows(columns[0]):
                    yield kernel(*(c.iloc[rows] for c in columns))
        return F.pandas_udf(run, return_type)
    return wrap


@column_kernel(_DOUBLES)
def grey_udf(pixels: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
    return pd.Series([px.to_grey(p, a, b, d).ravel() for p, a, b, d in zip(pixels, h, w, c)])


@column_kernel(_DOUBLES)
def resized_grey_udf(pixels: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
    return pd.Series([px.resize_bilinear(px.to_grey(p, a, b, d), SIDE, SIDE).ravel()
                      for p, a, b, d in zip(pixels, h, w, c)])


@column_kernel(_DOUBLES)
def gaussian_udf(grey: pd.Series, h: pd.Series, w: pd.Series) -> pd.Series:
    return pd.Series([px.gaussian_blur(np.asarray(g, dtype=float).reshape(a, b), 3.0).ravel()
                      for g, a, b in zip(grey, h, w)])


@column_kernel(_DOUBLES)
def box_udf(grey: pd.Series, h: pd.Series, w: pd.Series) -> pd.Series:
    return pd.Series([px.box_blur(np.asarray(g, dtype=float).reshape(a, b), 5).ravel()
                      for g, a, b in zip(grey, h, w)])


@column_kernel(_INTS)
def block_means_udf(pixels: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
    return pd.Series([px.block_means(p, a, b, d) for p, a, b, d in zip(pixels, h, w, c)])


@column_kernel(_INTS)
def bytes_udf(data: pd.Series) -> pd.Series:
    return pd.Series([np.frombuffer(b, dtype=np.uint8).astype(np.int32) for b in data])


@column_kernel(_INTS)
def slic_udf(pixels: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
    return pd.Series([px.slic(np.frombuffer(p, np.uint8).reshape(a, b, d) / 255.0)
                      for p, a, b, d in zip(pixels, h, w, c)])


@column_kernel(T.BinaryType())
def smooth_segments_udf(pixels: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
    return pd.Series([px.smooth_segments(p, a, b, d) for p, a, b, d in zip(pixels, h, w, c)])


# --------------------------------------------------------------------------- validation and features

def _expected_bytes() -> F.Column:
    return F.col("height") * F.col("width") * F.col("channels")


def valid_scans(scans: DataFrame) -> DataFrame:
    return scans.filter(F.length("pixels") == _expected_bytes())


def scan_label() -> F.Column:
    folder = F.regexp_extract("path", r"^xray/([^/]+)/", 1)
    return F.when(F.col("modality") == "xray", F.when(folder != "", folder)).otherwise(F.col("finding"))


def features_frame(scans: DataFrame) -> DataFrame:
    return valid_features(valid_scans(scans))


def valid_features(ok: DataFrame) -> DataFrame:
    return ok.select("scan_id", "modality", scan_label().alias("label"),
                     resized_grey_udf("pixels", "height", "width", "channels").alias("features"))


def image_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate scans, label them, convert to grey, resize to 64 x 64 and write feature vectors."""
    out = out or fresh_path(spark, "image_features")
    scans = read_table(spark, root, "scans")
    bad = scans.filter(F.length("pixels") != _expected_bytes()) \
        .select("scan_id", "path", F.length("pixels").alias("n_bytes"), _expected_bytes().alias("expected"),
                F.lit("pixel_bytes_mismatch").alias("reason"))
    write_parquet(bad, f"{out}/quarantine")
    return write_parquet(features_frame(scans), f"{out}/features")


def grey_frame(scans: DataFrame) -> DataFrame:
    return valid_scans(scans).select("scan_id", "height", "width",
                                     grey_udf("pixels", "height", "width", "channels").alias("grey"))


def greyscale_images(spark: SparkSession, root: str) -> DataFrame:
    """Every valid scan as a grey image with values in [0, 1]."""
    return grey_frame(read_table(spark, root, "scans"))


def min_image_shape(spark: SparkSession, root: str) -> DataFrame:
    """Smallest height and smallest width over valid images, taken independently."""
    ok = valid_scans(read_table(spark, root, "scans"))
    return ok.agg(F.min("height").alias("min_height"), F.min("width").alias("min_width"),
                  F.count(F.lit(1)).alias("n_images"))


def gaussian_blur(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian smoothing (sigma 3) of every grey image over both spatial axes."""
    g = grey_frame(read_table(spark, root, "scans"))
    return g.select("scan_id", gaussian_udf("grey", "height", "width").alias("blurred"))


def box_blur(spark: SparkSession, root: str) -> DataFrame:
    """Five by five mean filter of every grey image."""
    g = grey_frame(read_table(spark, root, "scans"))
    return g.select("scan_id", box_udf("grey", "height", "width").alias("blurred"))


def superpixels(spark: SparkSession, root: str) -> DataFrame:
    """About 400 compact superpixels of similar colour per image: a segment label per pixel."""
    seg = valid_scans(read_table(spark, root, "scans")).select(
        "scan_id", "height", "width", slic_udf("pixels", "height", "width", "channels").alias("segments"))
    return seg.withColumn("n_segments", F.array_max("segments") + 1)


def segment_means(spark: SparkSession, root: str) -> DataFrame:
    """Each byte replaced by the floor of its channel's mean over its 8 x 8 block."""
    ok = valid_scans(read_table(spark, root, "scans"))
    return ok.select("scan_id", block_means_udf("pixels", "height", "width", "channels").alias("pixels"))


# --------------------------------------------------------------------------- pixel tables

def ct_slices(scans: DataFrame) -> DataFrame:
    n = F.col("height") * F.col("width")
    return scans.filter((F.col("modality") == "ct") & (F.length("pixels") == n) & (F.length("mask") == n))


def pixel_frame(scans: DataFrame) -> DataFrame:
    ct = ct_slices(scans).select("scan_id", "width", bytes_udf("pixels").alias("v"), bytes_udf("mask").alias("m"))
    z = ct.select("scan_id", "width", F.posexplode(F.arrays_zip("v", "m")).alias("pos", "p"))
    return z.select("scan_id", (F.col("pos") / F.col("width")).cast("int").alias("y"),
                    (F.col("pos") % F.col("width")).cast("int").alias("x"),
                    F.col("p.v").alias("value"), F.col("p.m").alias("label"))


def pixel_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per CT pixel with its intensity and mask class."""
    return pixel_frame(read_table(spark, root, "scans"))


def mask_statistics_frame(scans: DataFrame) -> DataFrame:
    ct = ct_slices(scans).select("scan_id", bytes_udf("mask").alias("m"))
    per_label = ct.select(F.explode("m").alias("label")).groupBy("label").agg(F.count(F.lit(1)).alias("n_pixels"))
    most = ct.agg(F.max(F.size(F.array_distinct("m"))).alias("max_classes")).withColumn("_k", F.lit(1))
    return per_label.withColumn("_k", F.lit(1)).join(most, "_k").drop("_k") \
        .select("label", "n_pixels", F.col("max_classes").cast("int"))


def mask_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Pixels per mask class and the most classes in any single slice."""
    return mask_statistics_frame(read_table(spark, root, "scans"))


def balance_frame(pixels: DataFrame) -> DataFrame:
    """The first n pixels (by scan_id, y, x) of every label, n the smallest label's size.

    Counts per scan tell in which scan a label's n-th pixel lies. Earlier scans are
    taken whole, so only that one scan's pixels are ranked.
    """
    counts = cut_lineage(pixels.groupBy("label", "scan_id").agg(F.count(F.lit(1)).alias("n")))
    size = counts.groupBy("label").agg(F.sum("n").alias("n")).agg(F.min("n")).first()[0] or 0
    ends = (running_totals(counts, ["label"], ["scan_id"], "n")
            .filter((F.col("before") < size) & (F.col("before") + F.col("n") >= size))
            .select("label", F.struct("scan_id").alias("end"), (F.lit(size) - F.col("before")).alias("left")))
    # one row for each label, of which a mask byte has at most 256
    near = pixels.join(F.broadcast(ends), "label").withColumn("scan", F.struct("scan_id"))
    last = (near.filter("scan = end")
            .withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy("y", "x"))).filter("rank <= left"))
    columns = ["scan_id", "y", "x", "value", "label"]
    return near.filter("scan < end").select(*columns).unionByName(last.select(*columns))


def balance_pixel_classes(spark: SparkSession, root: str) -> DataFrame:
    """Equal numbers of pixels per mask class, keeping each class's first pixels."""
    return balance_frame(pixel_frame(read_table(spark, root, "scans")))


# Intensity centres of the CT classes, in class order.
CLASS_CENTRES = [30.0, 90.0, 140.0, 200.0]


def nearest_centre(value: F.Column, centres: Sequence[float]) -> F.Column:
    """Index of the nearest centre; ties go to the lower index."""
    best = F.lit(0)
    best_d = F.abs(value - F.lit(float(centres[0])))
    for i, c in enumerate(centres[1:], start=1):
        d = F.abs(value - F.lit(float(c)))
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def class_masks_frame(scans: DataFrame, centres: Sequence[float] = CLASS_CENTRES,
                      chosen: Sequence[int] = (1, 2, 3)) -> DataFrame:
    ct = ct_slices(scans).select("scan_id", bytes_udf("pixels").alias("v"))
    classes = ct.select("scan_id", F.transform("v", lambda v: nearest_centre(v, centres)).alias("cls_of"))
    out = classes.select("scan_id", "cls_of", F.explode(F.array(*[F.lit(int(c)) for c in chosen])).alias("cls"))
    return out.select("scan_id", "cls",
                      F.transform("cls_of", lambda k: F.when(k == F.col("cls"), 1).otherwise(0)).alias("mask"))


def class_masks(spark: SparkSession, root: str) -> DataFrame:
    """Per CT slice and chosen class, a 0/1 mask from the nearest intensity centre."""
    return class_masks_frame(read_table(spark, root, "scans"))


def kmeans_1d(values: np.ndarray, weights: np.ndarray, k: int, max_iter: int = 1000) -> np.ndarray:
    """Lloyd iterations on weighted scalar points until the assignment is stable."""
    order = np.argsort(values)
    values, weights = values[order], weights[order]
    cum = np.cumsum(weights) / weights.sum()
    centres = np.array([values[min(np.searchsorted(cum, (i + 0.5) / k), len(values) - 1)] for i in range(k)],
                       dtype=float)
    centres = np.unique(centres)
    farthest = lambda: values[np.abs(values[:, None] - centres[None, :]).min(axis=1).argmax()]
    while len(centres) < min(k, len(values)):
        centres = np.sort(np.append(centres, farthest()))
    for _ in range(max_iter):
        assign = np.argmin(np.abs(values[:, None] - centres[None, :]), axis=1)
        mass = np.bincount(assign, weights, len(centres))
        new = np.bincount(assign, weights * values, len(centres)) / np.where(mass > 0, mass, 1)
        if (mass == 0).any():
            new[np.argmin(mass)] = farthest()
            new = np.where((mass == 0) & (np.arange(len(new)) != np.argmin(mass)), centres, new)
        if np.allclose(new, centres, atol=1e-12, rtol=0):
            break
        centres = np.sort(new)
    return centres


def kmeans_frame(pixels: DataFrame, k: int = 4) -> DataFrame:
    """k intensity clusters fitted on the (value, label) histogram; every pixel counts.

    Intensities are bytes, so the whole table compresses to at most 256 x
    labels cells on Spark before the scalar k-means runs on the driver.
    """
    spark = pixels.sparkSession
    hist = pixels.groupBy("value", "label").agg(F.count(F.lit(1)).alias("c")).collect()
    if not hist:
        return spark.createDataFrame([], "cluster int, centre double, n_pixels bigint, majority_label int")
    by_value: dict[int, int] = {}
    for r in hist:
        by_value[r["value"]] = by_value.get(r["value"], 0) + r["c"]
    vals = np.array(sorted(by_value), dtype=float)
    wts = np.array([by_value[int(v)] for v in vals], dtype=float)
    centres = kmeans_1d(vals, wts, k)
    rows = []
    for j, c in enumerate(centres):
        members = [r for r in hist
                   if int(np.argmin(np.abs(float(r["value"]) - centres))) == j]
        n = sum(r["c"] for r in members)
        per_label: dict[int, int] = {}
        for r in members:
            per_label[r["label"]] = per_label.get(r["label"], 0) + r["c"]
        major = min(per_label, key=lambda lab: (-per_label[lab], lab)) if per_label else None
        rows.append((j + 1, float(c), int(n), major))
    return spark.createDataFrame(rows, "cluster int, centre double, n_pixels bigint, majority_label int")


def kmeans_pixel_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Four intensity clusters of CT pixels, each named by its majority mask class."""
    return kmeans_frame(pixel_frame(read_table(spark, root, "scans")), k)


# --------------------------------------------------------------------------- splits

def split_frame(features: DataFrame, seed: int = 42, fraction: float = 0.3) -> DataFrame:
    u = unit_hash(F.col("scan_id"), seed)
    return features.select("scan_id", F.when(u < fraction, "test").otherwise("train").alias("split"))


def holdout_split(spark: SparkSession, root: str, seed: int = 42, fraction: float = 0.3) -> DataFrame:
    """Seeded train/test assignment: test when the MD5 unit hash of '<seed>:<scan_id>' < fraction."""
    return split_frame(features_frame(read_table(spark, root, "scans")), seed, fraction)


def stratified_frame(features: DataFrame, seed: int = 42, fraction: float = 0.3) -> DataFrame:
    rows = features.filter(F.col("label").isNotNull()).select("scan_id", "label", unit_hash(F.col("scan_id"), seed).alias("u"))
    sizes = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    quota = sizes.select("label", F.floor(F.col("n") * fraction + 0.5).cast("long").alias("quota"))
    ranked = rank_within(rows, ["label"], ["u", "scan_id"]).join(quota, "label")
    return ranked.select("scan_id", "label",
                         F.when(F.col("rank") < F.col("quota"), "test").otherwise("train").alias("split"))


def stratified_split(spark: SparkSession, root: str, seed: int = 42, fraction: float = 0.3) -> DataFrame:
    """Hold-out keeping each label's share: the first round(fraction n) of each label by hash."""
    return stratified_frame(features_frame(read_table(spark, root, "scans")), seed, fraction)


def labelled_split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) image features with non-null labels, split by the seeded hold-out."""
    return split_labelled(features_frame(read_table(spark, root, "scans")))


def split_labelled(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write the labelled rows of ``features`` and split them into (train, test)."""
    rows = write_parquet(features.filter(F.col("label").isNotNull()),
                         fresh_path(features.sparkSession, "labelled-features"))
    in_test = unit_hash(F.col("scan_id"), 42) < 0.3
    return rows.filter(~in_test), rows.filter(in_test)


# --------------------------------------------------------------------------- neighbours

NEIGHBOUR_SCHEMA = "query_id long, scan_id long, label string, d2 double"


def knn_frame(train: DataFrame, test: DataFrame, k: int = 6, block_rows: int = 4096,
              vector: str = "features", query_rows: int = 16384) -> DataFrame:
    """Exact k nearest training rows per test row.

    Training rows are dealt into blocks of about ``block_rows`` and test rows into parts of about
    ``query_rows``. Each part meets each block in a task of its own, in batches. A task keeps only the
    k best for each test row (distance, then smaller scan_id), which are merged per test row.
    """
    n_blocks, n_parts = (max(1, math.ceil(df.count() / n)) for df, n in ((train, block_rows), (test, query_rows)))
    own = lambda n: F.pmod(F.xxhash64("scan_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = reduce(DataFrame.unionByName, (
        df.select(block.alias("block"), part.alias("part"), F.lit(is_query).alias("is_query"), "scan_id", "label", F.col(vector).alias("v"))
        for df, block, part, is_query in ((train, own(n_blocks), every(n_parts), False), (test, every(n_blocks), own(n_parts), True))))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for batch in batches:
            for is_query, rows in batch.groupby("is_query"):
                if not is_query:
                    found.append(rows)
                elif found:
                    found = [pd.concat(found)] if len(found) > 1 else found
                    yield nearest_rows(rows.rename(columns={"scan_id": "query_id"}), found[0], k)

    # by number instead of by hash, which would put several blocks into one task
    placed = rows.repartitionById(n_blocks * n_parts, F.col("block") * n_parts + F.col("part"))
    return merge_nearest(placed.sortWithinPartitions("is_query").mapInPandas(visit, NEIGHBOUR_SCHEMA), k)


def nearest_rows(q: pd.DataFrame, t: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest of the rows ``t`` for each row of ``q``."""
    if q.empty or t.empty:
        return pd.DataFrame({"query_id": [], "scan_id": [], "label": [], "d2": []})
    X, Q = (np.vstack(side["v"].to_numpy()).astype(float) for side in (t, q))
    ids, labels = t["scan_id"].to_numpy(), t["label"].to_numpy()
    squares = (X ** 2).sum(axis=1)
    # less the query's own square, which does not change the order
    rough = squares - 2 * Q @ X.T
    kth = np.partition(rough, min(k, len(X)) - 1, axis=1)[:, min(k, len(X)) - 1]
    # all that rounding could have kept from the k best; these are measured exactly
    slack = 1e-9 * (squares.max() + (Q ** 2).sum(axis=1))
    found = []
    for i, qid in enumerate(q["query_id"].to_numpy()):
        close = np.flatnonzero(rough[i] <= kth[i] + slack[i])
        d2 = ((X[close] - Q[i]) ** 2).sum(axis=1)
        best = np.lexsort((ids[close], d2))[:k]
        found.append((np.full(len(best), qid), ids[close[best]], labels[close[best]], d2[best]))
    return pd.DataFrame(dict(zip(("query_id", "scan_id", "label", "d2"), map(np.concatenate, zip(*found)))))


def merge_nearest(found: DataFrame, k: int) -> DataFrame:
    return found.groupBy("query_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("d2", "scan_id", "label"))), 1, k).alias("nn"))


def nearest_in_groups(te: DataFrame, tr: DataFrame, k: int) -> DataFrame:
    """The k nearest rows of ``tr`` for each row of ``te`` among those that share a group ``(qb, tb)``."""
    return merge_nearest(te.groupBy("qb", "tb").cogroup(tr.groupBy("qb", "tb")).applyInPandas(
        lambda q, t: nearest_rows(q, t, k), NEIGHBOUR_SCHEMA), k)


def vote(neighbours: DataFrame) -> DataFrame:
    """Most frequent neighbour label per query; ties go to the smallest label."""
    votes = neighbours.select("query_id", F.explode("nn.label").alias("label")) \
        .groupBy("query_id", "label").agg(F.count(F.lit(1)).alias("c"))
    best = votes.groupBy("query_id").agg(F.min(F.struct((-F.col("c")).alias("nc"), "label")).alias("b"))
    return best.select(F.col("query_id").alias("scan_id"), F.col("b.label").alias("predicted"))


def knn_predictions(train: DataFrame, test: DataFrame, k: int = 6, vector: str = "features") -> DataFrame:
    pred = vote(knn_frame(train, test, k, vector=vector))
    return test.select("scan_id", "label").join(pred, "scan_id", "left")


def knn_classify(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """Majority vote of the k nearest training images (Euclidean) for every test image."""
    train, test = labelled_split(spark, root)
    return knn_predictions(train, test, k)


def random_projection(df: DataFrame, dims: int, out_dims: int = 256, seed: int = 7,
                      vector: str = "features") -> DataFrame:
    """Gaussian random projection (Johnson-Lindenstrauss) of a vector column, scaled to keep distances."""
    R = np.random.default_rng(seed).standard_normal((dims, out_dims)) / math.sqrt(out_dims)

    @column_kernel(_DOUBLES)
    def project(v: pd.Series) -> pd.Series:
        return pd.Series(list(np.vstack(v.to_numpy()).astype(float) @ R))

    return df.withColumn("projected", project(F.col(vector)))


#: Rows of either side that meet in one group of a cell.
CELL_ROWS = 2048


def approx_knn_frame(train: DataFrame, test: DataFrame, k: int = 6, probes: int = 8, max_cells: int = 4096) -> DataFrame:
    """About the k nearest training rows per test row, found through an index of coarse cells.

    Cells are centred on about sqrt(n) training rows, at most ``max_cells``, picked by
    hash. A test row goes to its ``probes`` nearest cells in a random projection and is
    compared there with all training rows by full distance, so features travel once for
    each cell and not for each pair. Large cells are divided into groups.
    """
    spark, n_cells = train.sparkSession, min(max_cells, max(1, math.isqrt(train.count())))
    picked = train.select("scan_id").orderBy(F.xxhash64("scan_id"), "scan_id").limit(n_cells)
    centres = [r[0] for r in random_projection(train.join(F.broadcast(picked), "scan_id", "left_semi"), SIDE * SIDE)
               .select("projected").collect()]
    if not centres:
        return spark.createDataFrame([], "query_id long, nn array<struct<d2: double, scan_id: long, label: string>>")
    shared = spark.sparkContext.broadcast(np.array(centres))

    def in_cells(df: DataFrame, n: int) -> DataFrame:
        @column_kernel("array<long>")
        def nearest_cells(v: pd.Series) -> pd.Series:
            X, C = np.vstack(v.to_numpy()), shared.value
            d2 = (C ** 2).sum(axis=1) - 2 * X @ C.T
            return pd.Series(list(np.argsort(d2, axis=1, kind="stable")[:, :n]))
        placed = random_projection(df, SIDE * SIDE).withColumn("cells", nearest_cells("projected"))
        return placed.select("scan_id", "label", F.col("features").alias("v"), F.explode("cells").alias("cell"))

    tr, te = in_cells(train, 1), in_cells(test, probes)
    parts = lambda df, name: df.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).cast("int").alias(name))
    # one row for each cell
    sizes = F.broadcast(cut_lineage(parts(tr, "blocks").join(parts(te, "shares"), "cell")))
    own = lambda n: F.pmod(F.xxhash64("scan_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    group = F.struct("cell", "block").alias("tb")
    tr = tr.join(sizes, "cell").withColumn("block", own("blocks")).select(
        "scan_id", "label", "v", every("shares").alias("qb"), group)
    te = te.join(sizes, "cell").withColumn("block", every("blocks")).select(
        F.col("scan_id").alias("query_id"), "v", own("shares").alias("qb"), group)
    return nearest_in_groups(te, tr, k)


def approx_knn_classify(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """k-NN vote with neighbours found through an index of coarse cells."""
    train, test = labelled_split(spark, root)
    return test.select("scan_id", "label").join(vote(approx_knn_frame(train, test, k)), "scan_id", "left")


# --------------------------------------------------------------------------- naive Bayes

def class_statistics(train: DataFrame) -> tuple[list, dict]:
    """Per label: row count, feature sums, population variances and positive counts (driver-sized)."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    vec = train.select("label", array_to_vector("features").alias("f"))
    summ = Summarizer.metrics("count", "sum", "variance", "numNonZeros")
    rows = vec.groupBy("label").agg(summ.summary(F.col("f")).alias("s")).collect()
    overall = vec.agg(Summarizer.metrics("count", "variance").summary(F.col("f")).alias("s")).first()["s"]
    labels = sorted(r["label"] for r in rows)
    stats = {}
    for r in rows:
        s = r["s"]
        n = float(s["count"])
        var = s["variance"].toArray() * ((n - 1) / n if n > 1 else 0.0)
        stats[r["label"]] = {"n": n, "sum": s["sum"].toArray(), "var": var,
                             "nnz": s["numNonZeros"].toArray()}
    n_all = float(overall["count"])
    stats["_max_var"] = float(np.max(overall["variance"].toArray() * ((n_all - 1) / n_all if n_all > 1 else 0.0)))
    return labels, stats


def nb_scorer(kind: str, labels: list, stats: dict):
    total = sum(stats[c]["n"] for c in labels)
    log_prior = np.array([math.log(stats[c]["n"] / total) for c in labels])
    if kind == "gaussian":
        eps = 1e-9 * stats["_max_var"]
        mu = np.vstack([stats[c]["sum"] / stats[c]["n"] for c in labels])
        var = np.vstack([stats[c]["var"] for c in labels]) + eps
        const = -0.5 * np.log(2 * np.pi * var).sum(axis=1)

        def score(X):
            return log_prior + const - 0.5 * np.stack([((X - m) ** 2 / v).sum(axis=1) for m, v in zip(mu, var)], axis=1)
    elif kind == "multinomial":
        N = np.vstack([stats[c]["sum"] for c in labels])
        d = N.shape[1]
        log_theta = np.log((N + 1.0) / (N.sum(axis=1, keepdims=True) + d))

        def score(X):
            return log_prior + X @ log_theta.T
    else:
        theta = np.vstack([(stats[c]["nnz"] + 1.0) / (stats[c]["n"] + 2.0) for c in labels])
        lt, l1t = np.log(theta), np.log(1.0 - theta)

        def score(X):
            B = (X > 0).astype(float)
            return log_prior + B @ lt.T + (1.0 - B) @ l1t.T
    return score


def nb_predictions(train: DataFrame, test: DataFrame, kind: str) -> DataFrame:
    """Fit class statistics on Spark, then score test rows in Arrow batches (labels sorted, ties low)."""
    labels, stats = class_statistics(train)
    score = nb_scorer(kind, labels, stats)
    names = np.array(labels, dtype=object)

    @column_kernel(T.StringType())
    def predict(v: pd.Series) -> pd.Series:
        X = np.vstack(v.to_numpy()).astype(float)
        return pd.Series(names[np.argmax(score(X), axis=1)])

    return test.select("scan_id", "label", predict("features").alias("predicted"))


def gaussian_nb(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian naive Bayes on the training images, predicting the held-out labels."""
    return nb_predictions(*labelled_split(spark, root), "gaussian")


def multinomial_nb(spark: SparkSession, root: str) -> DataFrame:
    """Multinomial naive Bayes on grey pixel values (add-one smoothing)."""
    return nb_predictions(*labelled_split(spark, root), "multinomial")


def bernoulli_nb(spark: SparkSession, root: str) -> DataFrame:
    """Bernoulli naive Bayes on pixels binarised at zero."""
    return nb_predictions(*labelled_split(spark, root), "bernoulli")


# --------------------------------------------------------------------------- MLlib classifiers

def _indexed(train: DataFrame, test: DataFrame, label: str = "label"):
    labels = sorted(r[0] for r in train.select(label).distinct().collect())
    index = {lab: float(i) for i, lab in enumerate(labels)}
    lookup = F.create_map(*[F.lit(x) for kv in index.items() for x in kv])
    from pyspark.ml.functions import array_to_vector
    tr = train.select("scan_id", label, array_to_vector("features").alias("fv"),
                      F.try_element_at(lookup, F.col(label)).alias("y"))
    te = test.select("scan_id", label, array_to_vector("features").alias("fv"))
    return tr, te, labels


def _named(pred: DataFrame, labels: list, col: str = "prediction") -> F.Column:
    names = F.array(*[F.lit(x) for x in labels])
    return F.try_element_at(names, (F.col(col) + 1).cast("int"))


def mlp_frame(train: DataFrame, test: DataFrame, hidden: int = 128, max_iter: int = 100, seed: int = 42) -> DataFrame:
    from pyspark.ml.classification import MultilayerPerceptronClassifier

    tr, te, labels = _indexed(train, test)
    if len(labels) < 2:
        return test.select("scan_id", "label", F.lit(labels[0] if labels else None).cast("string").alias("predicted"))
    mlp = MultilayerPerceptronClassifier(layers=[SIDE * SIDE, hidden, len(labels)], featuresCol="fv",
                                         labelCol="y", maxIter=max_iter, seed=seed)
    model = mlp.fit(tr)
    out = model.transform(te)
    return out.select("scan_id", "label", _named(out, labels).alias("predicted"))


def mlp_classify(spark: SparkSession, root: str) -> DataFrame:
    """Dense network with one sigmoid hidden layer of 128 units on image feature vectors."""
    return mlp_frame(*labelled_split(spark, root))


def fourier_features(df: DataFrame, W: np.ndarray, b: np.ndarray) -> DataFrame:
    """Random Fourier features sqrt(2/D) cos(xW + b), approximating an RBF kernel."""
    scale = math.sqrt(2.0 / W.shape[1])

    @column_kernel(_DOUBLES)
    def rff(v: pd.Series) -> pd.Series:
        X = np.vstack(v.to_numpy()).astype(float)
        return pd.Series(list(scale * np.cos(X @ W + b)))

    return df.withColumn("features", rff(F.col("features")))


def svm_frame(train: DataFrame, test: DataFrame, components: int = 512, seed: int = 42,
              tasks: Sequence[str] = ("two_class", "multi_class")) -> DataFrame:
    """Two-class (normal against the rest) and multi-class RBF-kernel SVMs via random Fourier features.

    gamma follows the usual 'scale' rule, 1 / (d * variance of all training values).
    """
    from pyspark.ml.classification import LinearSVC, OneVsRest

    labels, stats = class_statistics(train)
    n = sum(stats[c]["n"] for c in labels)
    total = sum(stats[c]["sum"] for c in labels)
    mean_all = total / n
    within = sum(stats[c]["var"] * stats[c]["n"] + stats[c]["n"] * (stats[c]["sum"] / stats[c]["n"] - mean_all) ** 2
                 for c in labels) / n
    d = len(mean_all)
    overall_var = float(within.mean() + (mean_all ** 2).mean() - mean_all.mean() ** 2)
    gamma = 1.0 / (d * overall_var) if overall_var > 0 else 1.0
    rng = np.random.default_rng(seed)
    W = rng.standard_normal((d, components)) * math.sqrt(2.0 * gamma)
    b = rng.uniform(0, 2 * math.pi, components)
    tr_f, te_f = (cut_lineage(fourier_features(df, W, b)) for df in (train, test))
    results = []
    two = tr_f.withColumn("label", F.when(F.col("label") == "normal", "normal").otherwise("abnormal"))
    two_te = te_f.withColumn("label", F.when(F.col("label") == "normal", "normal").otherwise("abnormal"))
    for task, tr_df, te_df in [("two_class", two, two_te), ("multi_class", tr_f, te_f)]:
        if task not in tasks:
            continue
        tr, te, labs = _indexed(tr_df, te_df)
        if len(labs) < 2:
            pred = te_df.select("scan_id", "label", F.lit(labs[0] if labs else None).cast("string").alias("predicted"))
        else:
            ovr = OneVsRest(classifier=LinearSVC(maxIter=50, regParam=0.01), featuresCol="fv", labelCol="y")
            out = ovr.fit(tr).transform(te)
            pred = out.select("scan_id", "label", _named(out, labs).alias("predicted"))
        results.append(pred.withColumn("task", F.lit(task)))
    return reduce(DataFrame.unionByName, results).select("task", "scan_id", "label", "predicted")


def svm_classify(spark: SparkSession, root: str) -> DataFrame:
    """Two- and multi-class kernel SVM predictions for the held-out images."""
    return svm_frame(*labelled_split(spark, root))


def batch_predict(spark: SparkSession, root: str) -> DataFrame:
    """Score the held-out images with every trained image model and name each predicted class."""
    train, test = labelled_split(spark, root)
    frames = [nb_predictions(train, test, kind).withColumn("model", F.lit(f"{kind}_nb"))
              for kind in ("gaussian", "multinomial", "bernoulli")]
    frames.append(knn_predictions(train, test).withColumn("model", F.lit("knn")))
    frames.append(mlp_frame(train, test).withColumn("model", F.lit("mlp")))
    frames.append(svm_frame(train, test).withColumn("model", F.concat(F.lit("svm_"), "task")).drop("task"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("model", "scan_id", "label", "predicted")


def study_predictions(train: DataFrame, test: DataFrame) -> DataFrame:
    """``(model, label, predicted)`` of the held-out images under the neighbour, Bayes and support-vector models."""
    models = {"knn": knn_predictions(train, test),
              "svm": svm_frame(train, test, tasks=["multi_class"])}
    models |= {f"{kind}_nb": nb_predictions(train, test, kind) for kind in ("gaussian", "multinomial", "bernoulli")}
    return reduce(DataFrame.unionByName, (
        rows.select(F.lit(name).alias("model"), "label", "predicted") for name, rows in models.items()))


def report_by(predictions: DataFrame, *keys: str) -> DataFrame:
    """Precision, recall, F1 and support of every true label within ``keys``; 0 where a denominator is empty."""
    cells = cut_lineage(predictions.groupBy(*keys, "label", "predicted").agg(F.count("*").alias("n")))
    actual = cells.groupBy(*keys, "label").agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("label") == F.col("predicted"), F.col("n")).otherwise(0)).alias("hits"))
    called = cells.groupBy(*keys, F.col("predicted").alias("label")).agg(F.sum("n").alias("called"))
    share = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    return actual.join(called, [*keys, "label"], "left").select(
        *keys, "label", share(F.col("hits"), F.col("called")).alias("precision"),
        share(F.col("hits"), F.col("support")).alias("recall"),
        share(2 * F.col("hits"), F.coalesce("called", F.lit(0)) + F.col("support")).alias("f1"), "support")


def smoothing_study(spark: SparkSession, root: str) -> DataFrame:
    """Held-out reports of five classifiers, trained on plain images and on images smoothed over superpixels."""
    ok = valid_scans(read_table(spark, root, "scans"))
    smoothed = ok.withColumn("pixels", smooth_segments_udf("pixels", "height", "width", "channels"))
    variants = {"plain": ok, "smoothed": smoothed}
    predictions = reduce(DataFrame.unionByName, (
        study_predictions(*split_labelled(valid_features(scans))).withColumn("variant", F.lit(name))
        for name, scans in variants.items()))
    return report_by(predictions, "variant", "model")
