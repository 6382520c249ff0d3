"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up a text's word shingles in 64 bits; texts whose
fingerprints differ in few bits are near copies. Fingerprints that agree on some
of their bits meet in groups. Each group picks reference fingerprints among its
members and computes every member's distances to them once. By the triangle
inequality two fingerprints can only be close if all these distances are, so the
table discards most pairs before any are formed, and only survivors are compared.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.llm.graph import components
from lakeworks.session import broadcast_if_small, cut_lineage
from lakeworks.sources.tables import read_table

HASH_SEED = 42
#: References in the distance table that fingerprints are compared by, beside the nearest one.
REFERENCES = 16
#: Fingerprints that are compared at once; larger groups are split, and their parts meet in pairs.
GROUP_PART = 2048
#: Shingles whose bits are counted at once, which bounds memory for long texts.
SHINGLES_AT_ONCE = 1 << 16


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of a UTF-8 text: each bit is the majority over its shingles' hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) \
        if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[start:start + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint column (a signed long) of a text column; null and wordless texts give 0."""

    @F.arrow_udf(T.LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), shingle_words) for t in texts.cast(pa.binary())], pa.int64())

    return simhash(text)


def nearest_references(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Position of each fingerprint's reference, at most ``max_bits`` away.

    Whatever no earlier reference covers becomes one itself.
    """
    reference = np.full(len(prints), -1)
    for i in range(len(prints)):
        if reference[i] < 0:
            reference[(reference < 0) & (np.bitwise_count(prints ^ prints[i]) <= max_bits)] = i
    return reference


def links_between(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs of close fingerprints that connect whatever close pairs connect.

    Compares ``a`` with itself if ``b`` is empty, else only across the two. Fingerprints
    under one reference are linked to it alone, and those that are already connected
    are not compared again, so there are fewer links than fingerprints.
    """
    prints, across = np.concatenate([a, b]), len(b) > 0
    reference = np.concatenate([nearest_references(a, max_bits), len(a) + nearest_references(b, max_bits)])
    group, places = reference.copy(), np.arange(len(prints))
    covered = np.flatnonzero(reference != places)
    links = [] if across else [np.stack([prints[covered], prints[reference[covered]]], axis=1)]
    references = np.unique(reference[:len(a)])
    table = np.bitwise_count(prints[:, None] ^ prints[references[:REFERENCES]]).astype(np.int8)
    for at in references:
        distance = np.bitwise_count(prints ^ prints[at])
        own = np.flatnonzero(reference == at)
        others = np.flatnonzero((distance <= distance[own].max() + max_bits) & (group != group[at])
                                & (places >= len(a) if across else reference > at))
        if len(others):
            low, high = table[own].min(axis=0) - max_bits, table[own].max(axis=0) + max_bits
            others = others[((table[others] >= low) & (table[others] <= high)).all(axis=1)]
        close = np.bitwise_count(prints[own][:, None] ^ prints[others]) <= max_bits
        hit = np.flatnonzero(close.any(axis=0))
        joined, first = np.unique(group[others[hit]], return_index=True)
        if len(joined):
            partner = own[close[:, hit[first]].argmax(axis=0)]
            links.append(np.stack([prints[partner], prints[others[hit[first]]]], axis=1))
            group[np.isin(group, joined)] = group[at]
    return np.concatenate([np.empty((0, 2), prints.dtype), *links])


def groups_to_compare(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """``(a, b)``: lists of fingerprints such that each close pair meets within an ``a`` or across ``a`` and ``b``.

    Cut into ``max_bits + 2`` blocks, two close fingerprints agree on at least two
    whole blocks, so they share a group. Groups of over ``GROUP_PART`` are dealt into
    parts by hash, and each pair of parts is a row of its own.
    """
    fp, n_blocks = F.col("fingerprint"), max_bits + 2
    edges = [64 * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [F.shiftrightunsigned(fp, low).bitwiseAND((1 << high - low) - 1)
              for low, high in zip(edges, edges[1:])]
    keys = F.array(*(F.struct(F.lit(i * n_blocks + j).alias("pair"), blocks[i].alias("x"), blocks[j].alias("y"))
                     for i, j in combinations(range(n_blocks), 2)))
    keyed = fingerprints.select("fingerprint", F.explode(keys).alias("blocks"))
    large = cut_lineage(keyed.groupBy("blocks").agg(F.ceil(F.count("*") / GROUP_PART).cast("int").alias("parts"))
                        .where("parts > 1"))
    parts = cut_lineage(
        keyed.join(broadcast_if_small(large), "blocks", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int"))
        .repartition("blocks", "part")
        .groupBy("blocks", "parts", "part").agg(F.sort_array(F.collect_list("fingerprint")).alias("a"))
        .where("parts > 1 or size(a) > 1"))
    none = F.array().cast("array<bigint>")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    pairs = (parts.where("parts > 1").select("blocks", "part", "a", other)
             .groupBy("blocks", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
             .agg(F.sort_array(F.collect_list(F.struct("part", "a"))).alias("lists"))
             .where("i = j or size(lists) = 2")
             .select(F.col("lists")[0]["a"].alias("a"), F.coalesce(F.get("lists", F.lit(1))["a"], none).alias("b")))
    return parts.where("parts = 1").select("a", none.alias("b")).unionByName(pairs)


def close_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``max_bits`` apart.

    Every link is such a pair, but not every pair is listed: each comparison of lists gives fewer
    links than they have members.
    """

    @F.arrow_udf("array<struct<a: bigint, b: bigint>>")
    def links(a: pa.Array, b: pa.Array) -> pa.Array:
        unsigned = lambda prints: prints.values.to_numpy().view(np.uint64)
        found = [links_between(unsigned(x), unsigned(y), max_bits) for x, y in zip(a, b)]
        pairs = np.concatenate([np.empty((0, 2), np.uint64), *found]).view(np.int64)
        offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
            [pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"]))

    return groups_to_compare(fingerprints, max_bits).select(F.explode(links("a", "b")).alias("link")).select("link.*")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links between close
    fingerprints. Null and wordless texts share fingerprint 0 and are linked like
    any other; null ids never name a group unless it has no other. An empty table
    gives an empty result.
    """
    prints = cut_lineage(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = components(close_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = cut_lineage(distinct.join(roots, "fingerprint", "left")
                         .withColumn("root", F.coalesce("root", "fingerprint")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs(doc_id, text, ...)`` without near copies: of each group the smallest id stays.

    Rows that share an id stay or go together.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    stay = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id"))
    return docs.join(stay, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")
