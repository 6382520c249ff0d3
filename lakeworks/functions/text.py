"""Tokenisers and text normalisers as column expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation deleted from word tokens: ! ¡ ? ¿ . , ; : " ' “ ”
TOKEN_PUNCTUATION = "!¡?¿.,;:\"'“”"

# The common 179-word English stop list (NLTK's list), in its usual order.
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "you're", "you've",
    "you'll", "you'd", "your", "yours", "yourself", "yourselves", "he", "him", "his", "himself",
    "she", "she's", "her", "hers", "herself", "it", "it's", "its", "itself", "they", "them",
    "their", "theirs", "themselves", "what", "which", "who", "whom", "this", "that", "that'll",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being", "have", "has",
    "had", "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or",
    "because", "as", "until", "while", "of", "at", "by", "for", "with", "about", "against",
    "between", "into", "through", "during", "before", "after", "above", "below", "to", "from",
    "up", "down", "in", "out", "on", "off", "over", "under", "again", "further", "then", "once",
    "here", "there", "when", "where", "why", "how", "all", "any", "both", "each", "few", "more",
    "most", "other", "some", "such", "no", "nor", "not", "only", "own", "same", "so", "than",
    "too", "very", "s", "t", "can", "will", "just", "don", "don't", "should", "should've", "now",
    "d", "ll", "m", "o", "re", "ve", "y", "ain", "aren", "aren't", "couldn", "couldn't", "didn",
    "didn't", "doesn", "doesn't", "hadn", "hadn't", "hasn", "hasn't", "haven", "haven't", "isn",
    "isn't", "ma", "mightn", "mightn't", "mustn", "mustn't", "needn", "needn't", "shan", "shan't",
    "shouldn", "shouldn't", "wasn", "wasn't", "weren", "weren't", "won", "won't", "wouldn",
    "wouldn't",
]


def word_tokens(text: Column, keep_empty: bool = False) -> Column:
    """Split on runs of Unicode white space, delete punctuation, capitalise; accents kept."""
    pieces = F.split(text, r"(?U)\s+")
    stripped = F.transform(pieces, lambda p: F.translate(p, TOKEN_PUNCTUATION, ""))
    if not keep_empty:
        stripped = F.filter(stripped, lambda p: F.length(p) > 0)
    return F.transform(stripped, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                                    F.lower(F.substring(p, 2, 1 << 30))))


def clean_text(text: Column, min_length: int = 4) -> Column:
    """Words of ``min_length`` or more ASCII letters or '#' (every other character
    separates words), lower-cased and joined by single spaces.

    The words are the maximal runs the pattern matches, so no per-word
    function runs; the kept text is ASCII, so lower-casing it whole is exact.
    """
    runs = F.regexp_extract_all(text, F.lit(f"[a-zA-Z#]{{{min_length},}}"), 0)
    return F.lower(F.array_join(runs, " "))


def clean_words(text: Column, min_length: int = 4) -> Column:
    """The words of ``clean_text`` as an array (empty when there are none)."""
    joined = clean_text(text, min_length)
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, " "))


def without_words(words: Column, stop_words: list[str]) -> Column:
    """Drop every occurrence of the stop words, keeping order and other repeats."""
    stop = F.array(*[F.lit(w) for w in sorted(set(stop_words))])
    return F.filter(words, lambda w: ~F.array_contains(stop, w))


def vocabulary_terms(text: Column, min_length: int = 2) -> Column:
    """Pieces of ``text`` split on spaces and '#', of ``min_length`` or more characters."""
    return F.filter(F.split(text, "[ #]"), lambda t: F.length(t) >= min_length)
