"""Review text: word tokens, counts, cleaning, vocabulary, TF-IDF and latent topics.

Per-review work is array expressions on one row. Corpus statistics (document
frequency, term counts) aggregate partially before their shuffle. TF-IDF
repartitions documents by id once, so term counts and per-document norms
reuse that partitioning. Topics come from the SVD of the TF-IDF matrix, via
its Gramian, summed from Arrow batches of sparse rows in one pass; only the
vocabulary-sized Gramian reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.text import (ENGLISH_STOP_WORDS, clean_text, clean_words, vocabulary_terms,
                                      without_words, word_tokens)
from lakeworks.session import cut_lineage
from lakeworks.sources.tables import read_table

# Cleaning, stop-word removal, vocabulary and TF-IDF in plain SQL over `reviews`:
# a statement of what the text jobs return, used to check them.
# Word tokens: split on runs of Unicode white space, delete the token punctuation,
# drop empty pieces, capitalise.
REVIEW_TOKENS_SQL = r"""
WITH pieces AS (
    SELECT review_id,
           list_filter(list_transform(
               regexp_split_to_array(review_text, '[\t\n\x{0B}\f\r\x{85}\p{Z}]+'),
               lambda p: translate(p, '!¡?¿.,;:"''“”', '')), lambda p: length(p) > 0) AS toks
    FROM reviews WHERE review_text IS NOT NULL
),
words AS (
    SELECT review_id, list_transform(toks, lambda p: upper(substring(p, 1, 1)) || lower(substring(p, 2))) AS toks
    FROM pieces
)
SELECT review_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, unnest(toks) AS token FROM words
"""

REVIEW_TOKEN_REPORT_SQL = f"""
WITH t AS ({REVIEW_TOKENS_SQL})
SELECT r.review_id, count(t.token) AS n_tokens, count(DISTINCT t.token) AS n_types
FROM reviews r LEFT JOIN t USING (review_id) WHERE r.review_text IS NOT NULL GROUP BY r.review_id
"""

REVIEW_WORD_FREQUENCIES_SQL = f"""
WITH t AS ({REVIEW_TOKENS_SQL})
SELECT review_id, token, count(*) AS n FROM t GROUP BY review_id, token
"""

REVIEW_CLEAN_TEXT_SQL = """
SELECT review_id,
       array_to_string(list_transform(list_filter(string_split(regexp_replace(review_text, '[^a-zA-Z#]', ' ', 'g'),
                                                               ' '), lambda w: length(w) >= 4),
                                      lambda w: lower(w)), ' ') AS clean_text
FROM reviews WHERE review_text IS NOT NULL
"""

_STOP_LIST_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"

REMOVE_STOPWORDS_SQL = f"""
SELECT review_id,
       array_to_string(list_filter(list_transform(list_filter(
           string_split(regexp_replace(review_text, '[^a-zA-Z#]', ' ', 'g'), ' '), lambda w: length(w) >= 4),
           lambda w: lower(w)), lambda w: NOT list_contains({_STOP_LIST_SQL}, w)), ' ') AS clean_text
FROM reviews WHERE review_text IS NOT NULL
"""

_TERM_COUNTS_SQL = f"""
docs AS ({REMOVE_STOPWORDS_SQL}),
terms AS (
    SELECT review_id, unnest(list_filter(string_split_regex(clean_text, '[ #]'), lambda t: length(t) >= 2)) AS term
    FROM docs
),
tf AS (SELECT review_id, term, count(*) AS tf FROM terms GROUP BY review_id, term),
stats AS (SELECT term, count(*) AS df, sum(tf) AS n FROM tf GROUP BY term),
vocab AS (
    SELECT term, df, n, CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank
    FROM stats WHERE df <= 0.5 * (SELECT count(*) FROM docs)
    ORDER BY n DESC, term LIMIT 1000
)"""

REVIEW_VOCABULARY_SQL = f"""
WITH {_TERM_COUNTS_SQL}
SELECT term, df, n, rank FROM vocab
"""

REVIEW_TFIDF_SQL = f"""
WITH {_TERM_COUNTS_SQL},
raw AS (
    SELECT tf.review_id, tf.term, tf.tf * (ln((1 + (SELECT count(*) FROM docs)) / (1 + v.df)) + 1) AS x
    FROM tf JOIN vocab v USING (term)
)
SELECT review_id, term, x / sqrt(sum(x * x) OVER (PARTITION BY review_id)) AS weight FROM raw
"""

# The class dictionary in plain SQL over `reviews`, used to check class_codes.
CLASS_CODES_SQL = """
WITH names AS (SELECT DISTINCT trim(class_name) AS class_name FROM reviews WHERE class_name IS NOT NULL)
SELECT class_name, CAST(row_number() OVER (ORDER BY class_name) - 1 AS INTEGER) AS code FROM names
"""


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reviews").select("review_id", "review_text", "class_name")


def tokens_frame(reviews: DataFrame) -> DataFrame:
    rows = reviews.filter(F.col("review_text").isNotNull())
    return rows.select("review_id", F.posexplode(word_tokens(F.col("review_text"))).alias("position", "token"))


def review_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Capitalised word tokens of every review, with their position."""
    return tokens_frame(_reviews(spark, root))


def token_report_frame(reviews: DataFrame) -> DataFrame:
    toks = word_tokens(F.col("review_text"))
    return reviews.filter(F.col("review_text").isNotNull()).select(
        "review_id", F.size(toks).cast("long").alias("n_tokens"),
        F.size(F.array_distinct(toks)).cast("long").alias("n_types"))


def review_token_report(spark: SparkSession, root: str) -> DataFrame:
    """Tokens and distinct tokens per review."""
    return token_report_frame(_reviews(spark, root))


def word_frequencies_frame(reviews: DataFrame) -> DataFrame:
    return tokens_frame(reviews).groupBy("review_id", "token").agg(F.count(F.lit(1)).alias("n"))


def review_word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word in each review."""
    return word_frequencies_frame(_reviews(spark, root))


def clean_text_frame(reviews: DataFrame) -> DataFrame:
    return reviews.filter(F.col("review_text").isNotNull()).select(
        "review_id", clean_text(F.col("review_text")).alias("clean_text"))


def review_clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Review text reduced to lower-case words of four or more ASCII letters or '#'."""
    return clean_text_frame(_reviews(spark, root))


def stopwords_frame(reviews: DataFrame, stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    words = clean_words(F.col("review_text"))
    return reviews.filter(F.col("review_text").isNotNull()).select(
        "review_id", F.array_join(without_words(words, list(stop_words)), " ").alias("clean_text"))


def remove_stopwords(spark: SparkSession, root: str,
                     stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Cleaned review text without English stop words."""
    return stopwords_frame(_reviews(spark, root), stop_words)


# --------------------------------------------------------------------------- vocabulary and TF-IDF

def term_counts(docs: DataFrame) -> DataFrame:
    """(review_id, term, tf), with documents partitioned by id once for all per-document steps."""
    by_doc = docs.repartition("review_id")
    terms = by_doc.select("review_id", F.explode(vocabulary_terms(F.col("clean_text"))).alias("term"))
    return terms.groupBy("review_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def vocabulary_frame(docs: DataFrame, tf: DataFrame, max_terms: int = 1000, max_df: float = 0.5,
                     n_docs: int | None = None) -> DataFrame:
    if n_docs is None:
        n_docs = docs.count()
    stats = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("n"))
    kept = stats.filter(F.col("df") <= F.lit(max_df * n_docs))
    top = kept.orderBy(F.desc("n"), "term").limit(max_terms)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), "term")))


def review_vocabulary(spark: SparkSession, root: str, max_terms: int = 1000) -> DataFrame:
    """Most frequent terms across reviews, ignoring terms found in over half of them."""
    docs = stopwords_frame(_reviews(spark, root))
    return vocabulary_frame(docs, term_counts(docs), max_terms).select("term", "df", "n", "rank")


def weights_frame(tf: DataFrame, vocab: DataFrame, n_docs: int) -> DataFrame:
    """Unit-length TF-IDF weights of the terms in ``vocab`` (columns term, df; at most the
    vocabulary cap, so it is broadcast). Any further vocabulary columns are carried along."""
    idf = F.log((F.lit(1.0 + n_docs)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    extra = [c for c in vocab.columns if c not in ("term", "df")]
    raw = tf.join(F.broadcast(vocab), "term").select("review_id", "term", *extra, (F.col("tf") * idf).alias("x"))
    norm = F.sqrt(F.sum(F.col("x") * F.col("x")).over(Window.partitionBy("review_id")))
    return raw.select("review_id", "term", *extra, (F.col("x") / norm).alias("weight"))


def tfidf_frame(docs: DataFrame, max_terms: int = 1000) -> DataFrame:
    tf = term_counts(docs)
    n_docs = docs.count()
    vocab = vocabulary_frame(docs, tf, max_terms, n_docs=n_docs).select("term", "df")
    return weights_frame(tf, vocab, n_docs)


def review_tfidf(spark: SparkSession, root: str, max_terms: int = 1000) -> DataFrame:
    """Unit-length TF-IDF weights of vocabulary terms per review (vocabulary capped at max_terms)."""
    return tfidf_frame(stopwords_frame(_reviews(spark, root)), max_terms)


# --------------------------------------------------------------------------- topics

#: Documents whose dense weight rows are multiplied at once.
GRAM_ROWS = 1024


def gramian(rows: DataFrame, d: int) -> np.ndarray:
    """AᵀA of the matrix whose sparse rows are ``(j, weight)``, arrays of columns and values."""

    def partial_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d))
        for batch in batches:
            for start in range(0, len(batch), GRAM_ROWS):
                columns, weights = (batch[name][start:start + GRAM_ROWS] for name in ("j", "weight"))
                dense = np.zeros((len(columns), d))
                row = np.repeat(np.arange(len(columns)), columns.value_lengths().to_numpy())
                dense[row, columns.flatten().to_numpy()] = weights.flatten().to_numpy()
                total += dense.T @ dense
        lines = pa.ListArray.from_arrays(pa.array(np.arange(d + 1) * d, pa.int32()), pa.array(total.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(d), pa.int32()), lines], names=["i", "line"])

    parts = rows.select("j", "weight").mapInArrow(partial_gram, "i int, line array<double>")
    sums = parts.groupBy("i").agg(Summarizer.sum(array_to_vector("line")).alias("line")).orderBy("i").collect()
    return np.array([r["line"].toArray() for r in sums]) if sums else np.zeros((d, d))


#: Larger vocabularies are handled without a matrix of all pairs of terms.
GRAM_TERMS = 4096
#: Vectors that are multiplied at once, beyond the topics asked for, and how often.
SPARE_VECTORS, PASSES = 11, 10


def gram_times(rows: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """AᵀA times ``vectors`` in one pass over the sparse rows ``(j, weight)`` of A."""
    shared = rows.sparkSession.sparkContext.broadcast(vectors)
    d, width = vectors.shape

    def partial_product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, d))
        for batch in batches:
            for start in range(0, len(batch), GRAM_ROWS):
                columns, weights = (batch[name][start:start + GRAM_ROWS] for name in ("j", "weight"))
                row = np.repeat(np.arange(len(columns)), columns.value_lengths().to_numpy())
                column, weight = columns.flatten().to_numpy(), weights.flatten().to_numpy()
                for i, vector in enumerate(shared.value.T):
                    product = np.bincount(row, weight * vector[column], len(columns))
                    total[i] += np.bincount(column, weight * product[row], d)
        seen = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(list(total.T[seen]), pa.list_(
            pa.float64()))], names=["i", "line"])

    parts = rows.select("j", "weight").mapInArrow(partial_product, "i int, line array<double>")
    product = np.zeros((d, width))
    for r in parts.groupBy("i").agg(Summarizer.sum(array_to_vector("line")).alias("line")).toLocalIterator():
        product[r["i"]] = r["line"].toArray()
    return product


def leading_eigen(rows: DataFrame, d: int, k: int, passes: int = PASSES, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of AᵀA with their vectors, from a random start and a few passes over A.

    The start and its products with AᵀA span a space that holds the leading vectors
    ever more closely; the small matrix within that space gives the values.
    """
    width = min(d, k + SPARE_VECTORS)
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((d, width)))[0]
    basis, products = np.empty((d, 0)), np.empty((d, 0))
    for _ in range(passes):
        product = gram_times(rows, block)
        basis, products = np.hstack([basis, block]), np.hstack([products, product])
        if basis.shape[1] + width > d:
            break
        for _ in range(3):  # again, for what rounding left; it is all there is once the space holds every row
            product = np.linalg.qr(product - basis @ (basis.T @ product))[0]
        block = product
    values, vectors = np.linalg.eigh((inner := basis.T @ products) / 2 + inner.T / 2)
    return values[::-1][:k], basis @ vectors[:, ::-1][:, :k]


def svd_topics(tfidf: DataFrame, k: int = 21, terms: Sequence[str] | None = None):
    """(singular values, terms, V) of the uncentred document-by-term matrix, top ``k``.

    ``terms`` lists the matrix columns when the caller already holds the vocabulary;
    otherwise it is read from ``tfidf`` (one extra pass).
    """
    if terms is None:
        terms = [r["term"] for r in tfidf.select("term").distinct().orderBy("term").collect()]
    terms = sorted(terms)
    if not terms:
        return [], terms, None
    spark = tfidf.sparkSession
    idx = spark.createDataFrame(list(enumerate(terms)), "j int, term string")
    rows = tfidf.join(F.broadcast(idx), "term").groupBy("review_id").agg(
        F.collect_list("j").alias("j"), F.collect_list("weight").alias("weight"))
    if len(terms) > GRAM_TERMS:
        values, vectors = leading_eigen(cut_lineage(rows), len(terms), k)
    else:
        # the Gramian comes from one pass and is decomposed on the driver
        values, vectors = np.linalg.eigh(gramian(rows, len(terms)))
        values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    return [math.sqrt(max(v, 0.0)) for v in values.tolist()], terms, vectors


def _topic_svd(spark: SparkSession, root: str, k: int, max_terms: int = 1000):
    """SVD of the review TF-IDF matrix; the vocabulary (at most ``max_terms`` rows) is
    computed once and reused for the weights and the matrix columns."""
    docs = stopwords_frame(_reviews(spark, root))
    tf = term_counts(docs)
    n_docs = docs.count()
    vocab_rows = vocabulary_frame(docs, tf, max_terms, n_docs=n_docs).select("term", "df").collect()
    if not vocab_rows:
        return [], [], None
    vocab = spark.createDataFrame([(r["term"], r["df"]) for r in vocab_rows], "term string, df long")
    return svd_topics(weights_frame(tf, vocab, n_docs), k, [r["term"] for r in vocab_rows])


def lsa_topics(spark: SparkSession, root: str, k: int = 21, max_terms: int = 1000) -> DataFrame:
    """The ``k`` largest singular values of the review TF-IDF matrix."""
    s, _, _ = _topic_svd(spark, root, k, max_terms)
    rows = [(i + 1, v) for i, v in enumerate(s) if v > 1e-9 * (s[0] if s else 1)]
    return spark.createDataFrame(rows, "topic int, singular_value double")


def topic_term_rows(s, terms, V, n: int = 7):
    out = []
    if V is None:
        return out
    for t in range(len(s)):
        col = V[:, t]
        sign = 1.0 if col[abs(col).argmax()] >= 0 else -1.0
        loads = sorted(((float(sign * col[j]), terms[j]) for j in range(len(terms))), key=lambda p: (-p[0], p[1]))
        for r, (load, term) in enumerate(loads[:n]):
            out.append((t + 1, float(s[t]), r + 1, term, load))
    return out


def topic_terms(spark: SparkSession, root: str, k: int = 21, n: int = 7) -> DataFrame:
    """The ``n`` terms with the largest signed loading per topic (each topic's sign fixed
    so its largest-magnitude loading is positive)."""
    s, terms, V = _topic_svd(spark, root, k)
    rows = [(t, r, term, load) for t, _, r, term, load in topic_term_rows(s, terms, V, n)]
    return spark.createDataFrame(rows, "topic int, rank int, term string, loading double")


def review_topics(spark: SparkSession, root: str, k: int = 21, n: int = 7) -> DataFrame:
    """Whole text job: clean, vocabulary, TF-IDF, topics and their top terms."""
    s, terms, V = _topic_svd(spark, root, k)
    return spark.createDataFrame(topic_term_rows(s, terms, V, n),
                                 "topic int, singular_value double, rank int, term string, loading double")


def class_codes_frame(reviews: DataFrame) -> DataFrame:
    names = reviews.select(F.trim("class_name").alias("class_name")).filter(F.col("class_name").isNotNull()) \
        .distinct()
    # one row per class name after the distinct
    return names.withColumn("code", (F.row_number().over(Window.orderBy("class_name")) - 1).cast("int"))


def class_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code-to-name dictionary of review classes (0-based, ascending by name)."""
    return class_codes_frame(_reviews(spark, root))


ONE_HOT_SQL = """
WITH classes AS (SELECT list(DISTINCT trim(class_name) ORDER BY trim(class_name)) AS names FROM reviews
                 WHERE class_name IS NOT NULL)
SELECT review_id, list_transform(names, lambda name: CAST(coalesce(name = trim(class_name), false) AS INTEGER)) AS encoded
FROM reviews CROSS JOIN classes
"""


def indicators(column: str, values: Sequence[str]) -> Column:
    """An array with a 1 where the trimmed ``column`` equals the entry of ``values``; all 0 for null and unknown ones."""
    if not values:
        return F.array().cast("array<int>")
    return F.transform(F.array(*map(F.lit, values)), lambda value: F.trim(column).eqNullSafe(value).cast("int"))


def one_hot(spark: SparkSession, root: str, values: Sequence[str] | None = None) -> DataFrame:
    """The class of every review as 0/1 indicators, one for each of ``values`` or of the classes in the table."""
    reviews = _reviews(spark, root)
    if values is None:
        values = [r.class_name for r in class_codes_frame(reviews).orderBy("code").collect()]
    return reviews.select("review_id", indicators("class_name", values).alias("encoded"))
