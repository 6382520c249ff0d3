"""Groups of spelling variants: words one edit apart, led by the one that is written most often.

A word is a point whose coordinates count its letters. One inserted or deleted letter
moves it by one step, a replaced one by a step up and a step down, so near words lie
in a small box around each other. For every pair of lengths that one edit can join,
k-d trees search these boxes, and the order of the letters is checked for what they
find. The upper part of the trees deals the words out to tasks, the lower part grows
inside them.

Counts are kept in unary: a bit for each letter that occurs and one for each that occurs
again. Bits in which two points differ then give their distance, and a box is
bounded by the bits that all of its points have and by those that any has.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.session import cut_lineage

#: Letters of words: basic Latin and the accented ones of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS, MIN_COUNT = 7, 2
#: A form is written at least this many times as often as its variant.
FORM_RATIO = 10
#: Letters are counted by code point modulo this, which keeps a to z apart.
AXES = 32
#: A task compares with about so many words, or fewer long ones.
TASK_WORDS, TASK_LETTERS = 1 << 15, 1 << 22
#: The upper part of the trees is fitted to about this many words. It decides where words go, not what is found.
SAMPLE_WORDS = 1 << 17
#: Points below which a tree is not split further, and pairs of points that are compared at once.
BUCKET, PAIRS_AT_ONCE = 64, 1 << 22
ALL_BITS = np.uint64((1 << 64) - 1)


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: runs of letters in ``docs(text)``, with A to Z in lower case, that are long and frequent enough."""
    run = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0).cast(pa.binary()):
                # bytes change the case of A to Z alone
                found.update(run.findall((text.as_py() or b"").lower().decode()))
            yield pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                  ["word", "n"])

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def letter_codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def letter_points(codes: np.ndarray) -> np.ndarray:
    """Letter counts in unary: the first bits tell which letters occur, the others which occur again."""
    cells = np.arange(len(codes))[:, None] * AXES + codes % AXES
    counts = np.bincount(cells.ravel(), minlength=len(codes) * AXES).reshape(-1, AXES)
    return np.packbits(np.hstack([counts >= 1, counts >= 2]), axis=1, bitorder="little").view("<u8").ravel()


def in_reach(points: np.ndarray, low: np.uint64, high: np.uint64, longer: int) -> np.ndarray:
    """Which words one edit can bring into the box from ``low`` to ``high``, whose words have ``longer`` more letters."""
    return ((np.bitwise_count(low & ~points) <= (longer >= 0)) & (np.bitwise_count(points & ~high) <= (longer <= 0)))


def even_cut(points: np.ndarray) -> np.uint64:
    """The bit that splits the points most evenly."""
    n_set = np.unpackbits(points.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=int)
    return np.uint64(1 << int(np.argmin(np.abs(2 * n_set - len(points)))))


@dataclass
class Branch:
    """A cut of the upper tree, or a leaf whose words go to ``parts`` tasks from ``first`` on."""
    first: int
    parts: int = 1
    cut: np.uint64 = np.uint64(0)
    below: Branch | None = None
    above: Branch | None = None

    @classmethod
    def grow(cls, points: np.ndarray, n_words: float, task_words: int, first: int = 0) -> Branch:
        """Split a sample that stands for ``n_words`` words until each leaf fits a task."""
        if n_words <= task_words or (points == points[0]).all():
            # words with the same letters cannot be told apart by counts and are spread over several tasks
            return cls(first, max(1, -int(-n_words // task_words)))
        cut = even_cut(points)
        high = points & cut > 0
        below = cls.grow(points[~high], n_words * (1 - high.mean()), task_words, first)
        above = cls.grow(points[high], n_words * high.mean(), task_words, first + below.parts)
        return cls(first, below.parts + above.parts, cut, below, above)

    def homes(self, points: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The one task that holds each word."""
        if not self.below:
            return self.first + hashes % self.parts
        high = points & self.cut > 0
        found = np.empty(len(points), np.int64)
        found[~high] = self.below.homes(points[~high], hashes[~high])
        found[high] = self.above.homes(points[high], hashes[high])
        return found

    def visits(self, points: np.ndarray, rows: np.ndarray, longer: int, low: np.uint64 = np.uint64(0),
               high: np.uint64 = ALL_BITS) -> Iterator[tuple[np.ndarray, int]]:
        """Rows of words and a task that can hold words near them."""
        rows = rows[in_reach(points[rows], low, high, longer)]
        if not len(rows):
            return
        if not self.below:
            yield from ((rows, self.first + part) for part in range(self.parts))
            return
        yield from self.below.visits(points, rows, longer, low, high & ~self.cut)
        yield from self.above.visits(points, rows, longer, low | self.cut, high)


def upper_trees(words: DataFrame, task_words: int, sample_words: int) -> dict[int, Branch]:
    """For each length of ``words(word)`` the tree that deals them out."""
    sizes = dict(words.groupBy(F.length("word")).count().collect())
    share = sample_words / max(1, sum(sizes.values()))
    large = [length for length, n in sizes.items() if n > min(task_words, TASK_LETTERS // length)]
    picked = words.where(F.length("word").isin(large) & (F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(
        min(1.0, share) * (1 << 30)))).select("word").toPandas()["word"]
    samples = {length: letter_points(letter_codes(list(part))) for length, part in picked.groupby(picked.str.len())}
    return {length: Branch.grow(samples.get(length, np.zeros(1, np.uint64)), n,
                                max(1, min(task_words, TASK_LETTERS // length))) for length, n in sizes.items()}


def deal_out(words: DataFrame, trees: dict[int, Branch]) -> DataFrame:
    """Each of ``words(word, n)`` where it lives (``longer`` null), and as a query wherever near words can live."""
    shared = words.sparkSession.sparkContext.broadcast(trees)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby(batch["word"].str.len()):
                points = letter_points(letter_codes(list(part["word"])))
                hashes = pd.util.hash_array(part["word"].to_numpy(object)) >> np.uint64(1)
                yield part.assign(length=length, task=shared.value[length].homes(points, hashes.astype(int)), longer=None)
                for longer in (-1, 0, 1):
                    if tree := shared.value.get(length + longer):
                        for rows, task in tree.visits(points, np.arange(len(part)), longer):
                            yield part.iloc[rows].assign(length=length + longer, task=task, longer=longer)

    return words.select("word", "n").mapInPandas(deal, "word string, n long, length int, task long, longer int")


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in the same rows differ by exactly one letter, which only one of them can have."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    short, long = (a, b) if a.shape[1] < b.shape[1] else (b, a)
    from_start = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    from_end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return from_start + from_end >= short.shape[1]


def near_pairs(queries: np.ndarray, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``queries`` and ``points`` (letter codes) that are one edit apart."""
    query_points, own_points = letter_points(queries), letter_points(points)
    longer = points.shape[1] - queries.shape[1]
    waiting = [(np.arange(len(queries)), np.arange(len(points)))]
    while waiting:
        q, p = waiting.pop()
        inside = own_points[p]
        low, high = np.bitwise_and.reduce(inside), np.bitwise_or.reduce(inside)
        q = q[in_reach(query_points[q], low, high, longer)]
        if len(q) and len(p) > BUCKET and low != high:
            above = inside & even_cut(inside) > 0
            waiting += [(q, p[~above]), (q, p[above])]
            continue
        for start in range(0, len(q), max(1, PAIRS_AT_ONCE // len(p))):
            some = q[start:start + max(1, PAIRS_AT_ONCE // len(p))]
            a, b = np.nonzero(np.bitwise_count(query_points[some][:, None] ^ inside) <= 2)
            for first in range(0, len(a), at_once := max(1, TASK_LETTERS // points.shape[1])):
                near_q, near_p = some[a[first:first + at_once]], p[b[first:first + at_once]]
                same = one_edit_apart(queries[near_q], points[near_p])
                yield near_q[same], near_p[same]


def nearest_in_task(rows: pd.DataFrame) -> pd.DataFrame:
    """For each query of one task, how many near words live there and which of them is written most often."""
    points = rows[rows["longer"].isna()].sort_values(["n", "word"], ascending=[False, True])
    found = []
    for _, queries in rows[rows["longer"].notna()].groupby("longer"):
        if not len(points):
            break
        n_near, best = np.zeros(len(queries), int), np.full(len(queries), len(points))
        for q, p in near_pairs(letter_codes(list(queries["word"])), letter_codes(list(points["word"]))):
            n_near += np.bincount(q, minlength=len(queries))
            np.minimum.at(best, q, p)
        near = n_near > 0
        top = points.iloc[best[near]]
        found.append(pd.DataFrame({"word": queries["word"].to_numpy()[near], "n_near": n_near[near],
                                   "near_n": top["n"].to_numpy(), "near": top["word"].to_numpy()}))
    return pd.concat(found) if found else pd.DataFrame({"word": [], "n_near": [], "near_n": [], "near": []})


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the end of the chain that starts with each of ``forms(word, form)``.

    Every pass doubles the steps taken. Forms are ten times as frequent as their
    variants, so chains are short.
    """
    ends, moved = cut_lineage(forms.select("word", F.col("form").alias("root"))), True
    while moved:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = cut_lineage(ends.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        moved = not ends.where("moved").isEmpty()
        ends = ends.drop("moved")
    return ends


def variant_groups(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                   task_words: int = TASK_WORDS, sample_words: int = SAMPLE_WORDS) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every frequent word of ``docs(text)``.

    ``form`` is the near word that is written most often, the first in code-point order of
    several, if it is at least ten times as frequent as ``word``; else it is null.
    ``root`` is where the forms lead to, or the word itself. ``n_near`` counts the
    near words. Null and empty texts have no words; an empty table gives an empty result.
    """
    words = cut_lineage(word_counts(docs, min_letters, min_count))
    near = (deal_out(words, upper_trees(words, task_words, sample_words)).groupBy("length", "task")
            .applyInPandas(nearest_in_task, "word string, n_near long, near_n long, near string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")))
    frequent = -F.col("best.minus_n") >= FORM_RATIO * F.col("n")
    found = cut_lineage(words.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, -F.col("best.minus_n")).alias("form_n")))
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
