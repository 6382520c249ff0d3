import random

import pytest

from lakeworks.llm.shingle_join import near_copy_groups


def shingles(text):
    words = (text or "").lower().split()
    return {" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    """Number of shingles and smallest reachable id, from all pairs."""
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


@pytest.mark.parametrize("task_shingles", [1 << 22, 3000])
def test_groups_equal_brute_force(spark, documents, task_shingles):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = rng.choices(vocabulary, k=60)
    texts = []
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.choice([1, 4, 5, 8, 60, 200]))
        if rng.random() < 0.4:
            words += passage
        for _ in range(rng.choice([1, 2, 12])):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    rng.shuffle(texts)
    found = {tuple(r) for r in near_copy_groups(documents(texts), task_shingles=task_shingles).collect()}
    expected = brute_force(texts)
    assert found == expected
    assert 20 < len({r[2] for r in expected}) < len(texts)


def test_odd_texts(odd_documents):
    rows = [tuple(r) for r in near_copy_groups(odd_documents).collect()]
    assert len(rows) == 12 and rows.count((4, 1, 4)) == 2
    assert {(0, 0, 0), (1, 0, 1), (2, 0, 2), (5, 1, 4), (7, 1, 7), (8, 1, 8)} <= set(rows)


def test_empty_table(documents):
    assert near_copy_groups(documents([])).count() == 0
