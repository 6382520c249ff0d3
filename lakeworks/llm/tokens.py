"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Split pattern that the rank file was made for: each match is encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are encoded in parts of about this many characters.
PART_CHARS = 1 << 16
#: White space as the split pattern understands it.
BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: A match of the split pattern never spans a blank that follows a visible character.
SAFE_BOUNDARY = re.compile(f"(?<!{BLANK}){BLANK}")
#: Runs of blanks so long that the tokenizer's look-ahead would run out of stack.
LONG_BLANK = re.compile(BLANK + "{10000,}")


@lru_cache(maxsize=8)
def encoding(rank_lines: bytes, split_pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, built once per process."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
    return tiktoken.Encoding("local", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={})


def parts(text: str, size: int = PART_CHARS) -> Iterator[tuple[str, bool]]:
    """Cut a long text only where the split pattern cuts it, so that its parts encode as the whole does.

    Yields each part and whether it is one match of the pattern by itself. That
    holds for a long run of blanks, less its last one where a visible character
    follows.
    """
    start = 0
    for run in LONG_BLANK.finditer(text) if len(text) >= 10000 else ():
        yield from ((part, False) for part in _short_parts(text[start:run.start()], size))
        start = run.end() - (run.end() < len(text))
        yield text[run.start():start], True
    yield from ((part, False) for part in _short_parts(text[start:], size))


def _short_parts(text: str, size: int) -> Iterator[str]:
    start = 0
    while len(text) - start > size and (cut := SAFE_BOUNDARY.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def token_ids(text: str, rank_lines: bytes) -> np.ndarray:
    """Token ids of one text, without special tokens."""
    split, whole = encoding(rank_lines), encoding(rank_lines, r"[\s\S]+")
    return np.concatenate([np.array((whole if alone else split).encode_ordinary(part), np.uint32)
                           for part, alone in parts(text)])


def share_ranks(spark: SparkSession, tokenizer_dir: str | None = None) -> Broadcast:
    """Send the rank file (under 1 MB) to the executors; the folder defaults to $TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column, ranks: Broadcast) -> Column:
    """Token ids (array of int) of a text column, without special tokens; null counts as empty."""

    @F.arrow_udf(T.ArrayType(T.IntegerType(), False))
    def bpe_encode(texts: pa.Array) -> pa.Array:
        found = [token_ids(text.as_py() or "", ranks.value) for text in texts]
        ends = np.cumsum([0, *map(len, found)])
        values = np.concatenate([np.empty(0, np.uint32), *found])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.astype(np.int32)))

    return bpe_encode(text)


def decode(ids: Column, ranks: Broadcast) -> Column:
    """Raw bytes of a column of token ids; null counts as no ids."""

    @F.arrow_udf(T.BinaryType())
    def bpe_decode(lists: pa.Array) -> pa.Array:
        return pa.array([decoded(x, ranks.value) for x in id_arrays(lists)], pa.binary())

    return bpe_decode(ids)


def id_arrays(lists: pa.Array) -> Iterator[np.ndarray]:
    for ids in lists:
        yield ids.values.to_numpy() if ids.is_valid else np.empty(0, np.int32)


def decoded(ids: np.ndarray, rank_lines: bytes) -> bytes:
    return encoding(rank_lines).decode_bytes(ids.tolist())


def summary(ids: Column, ranks: Broadcast) -> Column:
    """Struct of a token list's length, the digest of its ids and that of the decoded bytes.

    Ids are hashed as little-endian unsigned 32-bit integers. Both digests are
    SHA-256 in lower-case hexadecimal.
    """
    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string"

    @F.arrow_udf(fields)
    def summarise(lists: pa.Array) -> pa.Array:
        rows = [(len(x), hashlib.sha256(x.astype("<u4").tobytes()).hexdigest(),
                 hashlib.sha256(decoded(x, ranks.value)).hexdigest()) for x in id_arrays(lists)]
        counts, id_digests, text_digests = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()), pa.array(text_digests, pa.string())],
            names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return summarise(ids)


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``(doc_id, ids)`` of every row of ``docs(doc_id, text)``."""
    return docs.select("doc_id", encode(F.col("text"), share_ranks(docs.sparkSession, tokenizer_dir)).alias("ids"))


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text of ``docs(doc_id, text)``; return its token count and both digests.

    Null texts count as empty and have no tokens. The ids pass from one function to
    the next inside the Python worker.
    """
    ranks = share_ranks(docs.sparkSession, tokenizer_dir)
    return (docs.select("doc_id", summary(encode(F.col("text"), ranks), ranks).alias("found"))
            .select("doc_id", "found.*"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token digests of all documents, with the rank file in $TOKENIZER_DIR."""
    return token_digests(read_table(spark, root, "documents"))
