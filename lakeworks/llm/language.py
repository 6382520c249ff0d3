"""Language identification of whole and mixed-language texts.

The scripts of a word narrow the candidate languages, character trigrams score
the word under each, and a Viterbi pass with a penalty for switching languages
labels spans. A document takes the language that covers most of its letters, the first
in alphabetical order of several.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.samples import bounded_sample, fold
from lakeworks.sources.tables import read_table

HELD_OUT_FOLD, FOLDS = 1, 3
#: The classifier learns from about this many documents of each language.
TRAINING_DOCUMENTS = 1000
UNKNOWN = "und"
#: First code points of the Unicode ranges that a script occupies; a range ends where the next begins.
SCRIPT_RANGES = ((0x0, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "armenian"), (0x590, "hebrew"),
                 (0x600, "arabic"), (0x900, "indic"), (0xE00, "thai"), (0xE80, "other"), (0x10A0, "georgian"),
                 (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
                 (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"),
                 (0xFB00, "latin"), (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFF00, "latin"), (0xFF66, "kana"),
                 (0xFFA0, "hangul"), (0xFFE0, "other"), (0x20000, "han"))
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
#: A language uses a script that holds at least this share of its training letters.
SCRIPT_SHARE = 0.02
TRIGRAM_SLOTS = 1 << 16
#: Log-probability that a language must gain to be worth a switch.
SWITCH_PENALTY = 12.0
#: Log-probability of a word in a language that does not use its script.
FOREIGN_SCRIPT = -1e4
CHARS_AT_ONCE = 1 << 20


@dataclass
class LanguageModel:
    languages: list[str]
    trigrams: np.ndarray  # float32, one row of log-probabilities per language
    scripts: np.ndarray  # bool, languages x SCRIPTS


@lru_cache(maxsize=1)
def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """For every code point its lower case, or 0 where it is no letter, and its script."""
    lower, script = np.zeros(0x110000, np.uint32), np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            small = char.lower()
            lower[code] = ord(small) if len(small) == 1 else code
    for start, name in SCRIPT_RANGES:
        script[start:] = SCRIPTS.index(name)
    return lower, script


def word_trigrams(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Trigram slots of a text's words, where each word's begin, and the words' first and end positions.

    A word is a run of letters. It has one trigram for each letter and one for the
    gap after it.
    """
    lower, _ = character_tables()
    codes = np.zeros(len(text) + 3, np.uint32)
    codes[2:-1] = lower[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
    letter = codes > 0
    first, end = (np.flatnonzero(letter[1:] & ~letter[:-1]) + 1, np.flatnonzero(letter[:-1] & ~letter[1:]) + 1)
    inside = letter.copy()
    inside[end] = True
    at = np.flatnonzero(inside)
    # letters before a word's first belong to another word and count as a gap
    before = np.where(letter[at - 1], codes[at - 2], 0)
    mixed = codes[at] * np.uint32(0x9E3779B1) + codes[at - 1] * np.uint32(0x85EBCA77) + before * np.uint32(0xC2B2AE3D)
    slots = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
    return slots, np.searchsorted(at, first), first - 2, end - 2


def segments(text: str) -> Iterator[tuple[int, str]]:
    """Parts of a long text with their offsets, cut at blanks where there are any."""
    start = 0
    while len(text) - start > CHARS_AT_ONCE:
        cut = text.rfind(" ", start + 1, start + CHARS_AT_ONCE)
        cut = cut if cut > 0 else start + CHARS_AT_ONCE
        yield start, text[start:cut]
        start = cut
    yield start, text[start:]


def count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trigrams and letters by script in training texts: ``(lang, slot, n)``, scripts after the last trigram slot."""
    lower, script = character_tables()
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            counts = np.zeros(TRIGRAM_SLOTS + len(SCRIPTS), np.int64)
            for text in rows["text"]:
                for _, part in segments(text):
                    counts[:TRIGRAM_SLOTS] += np.bincount(word_trigrams(part)[0], minlength=TRIGRAM_SLOTS)
                    codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4")
                    counts[TRIGRAM_SLOTS:] += np.bincount(script[codes[lower[codes] > 0]], minlength=len(SCRIPTS))
            slots = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "slot": slots, "n": counts[slots]})
            if not len(slots):
                yield pd.DataFrame({"lang": [lang], "slot": [0], "n": [0]})


def learn_languages(labelled: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit the model to ``labelled(doc_id, text, lang)``: about ``per_language`` documents of each language.

    Rows without text or language are left out.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    found = (bounded_sample(rows, "lang", per_language).select("lang", "text")
             .mapInPandas(count_trigrams, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
             .groupBy("lang").agg(F.collect_list("slot").alias("slots"), F.collect_list("n").alias("n"))
             .orderBy("lang").collect())
    all_counts = np.zeros((len(found), TRIGRAM_SLOTS + len(SCRIPTS)))
    for line, r in zip(all_counts, found):
        line[r.slots] = r.n
    counts, scripts = all_counts[:, :TRIGRAM_SLOTS] + 0.5, all_counts[:, TRIGRAM_SLOTS:]
    return LanguageModel([r.lang for r in found],
                         np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32),
                         scripts > SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True))


def word_scores(text: str, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-probability of each word under each language, and the words' first and end positions."""
    _, script = character_tables()
    scores, firsts, ends = [], [], []
    for offset, part in segments(text):
        slots, starts, first, end = word_trigrams(part)
        if len(first):
            of_script = script[np.frombuffer("".join(map(part.__getitem__, first)).encode("utf-32-le"), "<u4")]
            fits = model.scripts[:, of_script]
            scores.append(np.where(fits | ~fits.any(axis=0), np.add.reduceat(model.trigrams[:, slots], starts, axis=1),
                                   np.float32(FOREIGN_SCRIPT)).T)
            firsts.append(first + offset)
            ends.append(end + offset)
    if not scores:
        return np.empty((0, len(model.languages)), np.float32), np.empty(0, int), np.empty(0, int)
    return np.concatenate(scores), np.concatenate(firsts), np.concatenate(ends)


def best_paths(scores: list[np.ndarray], penalty: float = SWITCH_PENALTY) -> list[np.ndarray]:
    """Viterbi: for each text the languages of its words that score best, less a penalty for each switch.

    ``scores`` are sorted by descending length, so the texts still running at any
    step are the first ones and all advance together.
    """
    lengths = np.array([len(x) for x in scores])
    steps, n_languages = lengths.max(), scores[0].shape[1]
    number = np.min_scalar_type(n_languages)
    running = np.searchsorted(-lengths, -np.arange(steps), side="left")
    begins = np.concatenate([[0], np.cumsum(running)])
    by_step = np.empty((begins[-1], n_languages), np.float32)
    for i, x in enumerate(scores):
        by_step[begins[:len(x)] + i] = x
    total, stays, best = by_step[:running[0]].copy(), np.ones(by_step.shape, bool), np.zeros(begins[-1], number)
    for t in range(1, steps):
        n, here = running[t], slice(begins[t], begins[t + 1])
        top = total[:n].argmax(axis=1)
        switched = total[np.arange(n), top][:, None] - penalty
        best[here], stays[here] = top, total[:n] >= switched
        total[:n] = by_step[here] + np.maximum(total[:n], switched)
    paths = [np.empty(n, number) for n in lengths]
    label = total.argmax(axis=1)
    flat = np.empty(begins[-1], number)
    for t in range(steps - 1, -1, -1):
        n, here = running[t], slice(begins[t], begins[t + 1])
        flat[here] = label[:n]
        label[:n] = np.where(stays[here][np.arange(n), label[:n]], label[:n], best[here])
    for i, path in enumerate(paths):
        path[:] = flat[begins[:len(path)] + i]
    return paths


def identify(texts: list[str | None], model: LanguageModel) -> list[tuple[str, float, list[dict]]]:
    """Language, how sure it is, and the labelled spans of each text.

    A prediction is as sure as the share of letters in words that fit the language best by themselves.
    """
    found: list = [(UNKNOWN, 0.0, [])] * len(texts)
    if not model.languages:
        return found
    order = sorted((i for i, t in enumerate(texts) if t), key=lambda i: -len(texts[i]))
    while order:
        taken, chars = [], 0
        while order and (not taken or chars + len(texts[order[0]]) <= 4 * CHARS_AT_ONCE):
            taken.append(order.pop(0))
            chars += len(texts[taken[-1]])
        scored = [(i, *word_scores(texts[i], model)) for i in taken]
        scored = sorted((x for x in scored if len(x[1])), key=lambda x: -len(x[1]))
        for (i, alone, first, end), path in zip(scored, best_paths([x[1] for x in scored]) if scored else []):
            letters = np.bincount(path, end - first, len(model.languages))
            turns = np.concatenate([[0], np.flatnonzero(np.diff(path)) + 1])
            lasts = np.concatenate([turns[1:], [len(path)]]) - 1
            spans = [{"start": int(first[a]), "end": int(end[b]), "lang": model.languages[path[a]]}
                     for a, b in zip(turns, lasts)]
            fits = alone[:, letters.argmax()] >= alone.max(axis=1)
            found[i] = (model.languages[letters.argmax()], float((end - first)[fits].sum() / letters.sum()), spans)
    return found


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language``: struct of ``lang``, ``score`` and ``spans`` (start, end, lang) to ``docs(text, ...)``.

    ``score`` is the share of letters in words that fit that language best by themselves. Null texts and
    texts without a letter are ``und`` with score 0 and no spans. A column of that
    name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(
        pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))])

    @F.arrow_udf("lang string, score double, spans array<struct<start: int, end: int, lang: string>>")
    def detect(texts: pa.Array) -> pa.Array:
        rows = identify(texts.to_pylist(), shared.value)
        return pa.array([{"lang": lang, "score": score, "spans": spans} for lang, score, spans in rows], fields)

    # a filter on the result must not be moved below it, where it would need a second run of the function
    return docs.withColumn("language", detect.asNondeterministic()(F.col("text")))


def in_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs(doc_id, text, lang, ...)`` in an identified language, which ``lang`` then holds.

    Only texts without letters go. Mixed texts stay, under the language of most of their letters.
    Where no row has a language to learn from, texts with letters stay as they are.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = label_languages(docs, model)
    return (found.where(F.col("language.lang") != UNKNOWN)
            .withColumn("lang", F.col("language.lang")).select(*docs.columns))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; one fold of the labels is held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD
    found = label_languages(docs.select("doc_id", "text"), learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"))
