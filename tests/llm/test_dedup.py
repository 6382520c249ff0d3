import hashlib
import random

import pytest
from pyspark.sql import functions as F

from lakeworks.llm import exact_dedup, line_runs, simhash
from lakeworks.llm.graph import components
from lakeworks.session import fresh_path


def closest_roots(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_reach_the_smallest_node(spark):
    random.seed(3)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, x) for x in range(10, 40)] + [
        (random.randrange(200, 300), random.randrange(200, 300)) for _ in range(60)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert found == {n: r for n, r in closest_roots(linked, links).items()}


def test_close_fingerprints_are_all_connected(spark):
    random.seed(5)
    values = set()
    for _ in range(40):
        base = random.getrandbits(64)
        for _ in range(random.choice((1, 3, 30))):
            for bit in random.sample(range(64), random.randint(0, 4)):
                base ^= 1 << bit
            values.add(base)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.close_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    rows = {(r.a, r.b) for r in links.collect()}
    distance = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert all(distance(a, b) <= 3 for a, b in rows)
    brute = [(a, b) for a in signed for b in signed if a < b and distance(a, b) <= 3]
    assert closest_roots(signed, rows) == closest_roots(signed, brute)


def test_a_group_of_near_copies_is_not_listed_pair_by_pair(spark):
    values = [0, *(1 << i for i in range(60))]
    links = {(min(r), max(r)) for r in simhash.close_links(
        spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()}
    assert closest_roots(values, links) == dict.fromkeys(values, 0)
    assert len(links) < 61 * 60 / 2 / 2


def near_copies(n, seed):
    """``n`` made-up fingerprints a few bits from one another, and ten unrelated smaller ones that share blocks."""
    rng, base, found = random.Random(seed), 0x5DEECE66D1234567, set()
    while len(found) < n:
        found.add(base ^ sum(1 << bit for bit in rng.sample(range(26, 62), rng.randint(0, 4))))
    return sorted(found | {rng.getrandbits(36) << 26 & (1 << 60) - 1 | base & (1 << 26) - 1 for _ in range(10)})


def test_links_grow_with_the_number_of_near_copies(spark):
    counts = [simhash.close_links(spark.createDataFrame([(v,) for v in near_copies(n, 1)], "fingerprint long"))
              .distinct().count() for n in (500, 1000)]
    assert counts[1] < 2.5 * counts[0] and counts[1] < 10 * 1010


def test_parts_of_large_groups_meet(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_PART", 16)
    values = near_copies(300, 2)
    rows = {(r.a, r.b) for r in simhash.close_links(
        spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()}
    assert all((a ^ b).bit_count() <= 3 for a, b in rows)
    brute = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3]
    assert closest_roots(values, rows) == closest_roots(values, brute)


def test_fingerprints_of_long_texts(monkeypatch):
    """Every bit is the majority over all shingles, also when they are counted in several parts."""
    import xxhash
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 100)
    rng = random.Random(4)
    for n in (4, 5, 99, 1234):
        words = [rng.choice("ab cd EF gé 12".split()) for _ in range(n)]
        lower = [w.lower() for w in words]
        hashes = [xxhash.xxh64_intdigest(" ".join(lower[i:i + 3]), 42) for i in range(n - 2)]
        bits = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.text_fingerprint(" \n".join(words).encode(), 3) & (1 << 64) - 1 == bits


def test_near_duplicate_groups_of_odd_texts(odd_documents):
    rows = simhash.near_duplicate_groups(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    by_id = {r.doc_id: r for r in rows}
    assert [by_id[i].fingerprint for i in (0, 1, 2)] == [0, 0, 0]
    assert by_id[1].component_id == 0 and by_id[5].component_id == 4
    one = simhash.text_fingerprint(b"one two", 3)
    import xxhash
    assert one & (1 << 64) - 1 == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.one_of_each_group(odd_documents.where("doc_id < 6")).columns == odd_documents.columns


def test_exact_groups_keep_the_largest_id(spark, odd_documents):
    path = fresh_path(spark, "digests")
    rows = exact_dedup.duplicate_groups(odd_documents, path).collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == odd_documents.count()
    assert (by_id[0].keep_id, by_id[0].kept, by_id[1].kept, by_id[0].group_size) == (1, False, True, 2)
    assert (by_id[4].keep_id, by_id[4].group_size) == (5, 3)
    assert bytes(by_id[3].digest) == hashlib.sha256(b"a").digest()
    again = exact_dedup.duplicate_groups(odd_documents, path).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, rows), key=repr)


def test_later_batches_lose_to_the_index(spark, documents):
    path = fresh_path(spark, "digests")
    first = exact_dedup.unique_texts(documents(["a", "b", "a"]), path)
    assert sorted(r.doc_id for r in first.collect()) == [1, 2]
    second = documents(["a", "c", "c"]).withColumn("doc_id", F.col("doc_id") + 10)
    groups = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.duplicate_groups(second, path).collect()}
    assert groups == {10: (2, False), 11: (12, False), 12: (12, True)}


def test_an_index_keeps_its_buckets_and_leaves_no_table(spark, documents):
    path, before = fresh_path(spark, "digests"), len(spark.catalog.listTables())
    digests = documents([f"text {i}" for i in range(50)]).select("doc_id", exact_dedup.text_digest(F.col("text")).alias("digest"))
    assert exact_dedup.index_batch(digests, path, buckets=3).count() == 50
    assert exact_dedup.index_buckets(spark, path, 64) == 3
    again = exact_dedup.index_batch(digests.withColumn("doc_id", F.col("doc_id") + 100), path)
    assert again.agg(F.max("keep_id")).first()[0] == 49
    assert spark.read.parquet(f"{path}/digests").count() == 50
    assert len(spark.catalog.listTables()) == before


def test_identical_rows_leave_one(spark, documents):
    docs = documents(["a"]).union(documents(["a"]))
    assert exact_dedup.unique_texts(docs, fresh_path(spark, "digests")).count() == 1


def removed_lines(texts, size):
    """Brute force: lines in a later copy of ``size`` lines, less those of an overlapping first copy."""
    first, gone = {}, set()
    for d, text in enumerate(texts):
        full = [(i, x) for i, x in enumerate((text or "").split("\n")) if x.strip()]
        for at in range(len(full) - size + 1):
            run = tuple(x for _, x in full[at:at + size])
            source = first.setdefault(run, (d, at))
            if source != (d, at):
                start = max(at, source[1] + size) if source[0] == d else at
                gone |= {(d, full[i][0]) for i in range(start, at + size)}
    return ["\n".join(x for i, x in enumerate((t or "").split("\n")) if (d, i) not in gone)
            for d, t in enumerate(texts)]


@pytest.mark.parametrize("size", [1, 2, 3, 5])
def test_repeated_line_runs_match_brute_force(documents, size):
    random.seed(size)
    texts = ["\n".join(random.choice(["a", "b", "c", "", "only %d" % i]) for _ in range(random.randint(0, 14)))
             for i in range(40)] + [None, "a\na\na\na\na\na", "long\n" * 3000 + "end"]
    found = {r.doc_id: r.text for r in line_runs.without_repeated_runs(documents(texts), size).collect()}
    assert [found[i] for i in range(len(texts))] == removed_lines(texts, size)


def removed_passages(texts, min_lines, max_words):
    """Brute force: lines of every run, of any length, that occurs earlier and has enough lines or words."""
    full = [[(i, x) for i, x in enumerate(t.split("\n")) if x.strip()] for t in texts]
    spans = [(d, at, tuple(x for _, x in lines[at:end])) for d, lines in enumerate(full)
             for at in range(len(lines)) for end in range(at + 1, len(lines) + 1)]
    first, gone = {}, set()
    for d, at, run in sorted(spans, key=lambda s: s[:2]):
        source = first.setdefault(run, (d, at))
        if source != (d, at) and (len(run) >= min_lines or len(" ".join(run).split()) > max_words):
            start = max(at, source[1] + len(run)) if source[0] == d else at
            gone |= {(d, full[d][i][0]) for i in range(start, at + len(run))}
    return ["\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in gone) for d, t in enumerate(texts)]


@pytest.mark.parametrize("min_lines", [3, 5])
def test_long_passages_of_few_lines_go_too(documents, min_lines):
    random.seed(min_lines)
    lines = ["a", "b b", "c c c", "d d d d d", "e " * 9, ""]
    texts = ["\n".join(random.choice([*lines, f"only {i}", f"once {i}"]) for _ in range(random.randint(0, 9)))
             for i in range(60)]
    docs = documents(texts)
    found = {r.doc_id: r.text for r in line_runs.without_repeated_runs(docs.union(docs), min_lines, 6).collect()}
    assert [found[i] for i in range(len(texts))] == removed_passages(texts, min_lines, 6)
    passage = "word " * 51
    found = line_runs.without_repeated_runs(documents([passage + "\nx", "y\n" + passage, "word " * 50, "word " * 50]))
    assert {r.doc_id: r.n_removed for r in found.collect()} == {0: 0, 1: 1, 2: 0, 3: 0}


def test_line_runs_of_odd_texts(odd_documents):
    assert line_runs.without_repeated_runs(odd_documents).count() == odd_documents.count()


def test_empty_tables(spark, documents):
    none = documents([])
    assert simhash.near_duplicate_groups(none).count() == 0
    assert exact_dedup.duplicate_groups(none, fresh_path(spark, "digests")).count() == 0
    assert line_runs.without_repeated_runs(none).count() == 0
