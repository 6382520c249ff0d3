import random
from collections import Counter

import pytest

from lakeworks.llm.spelling import variant_groups


def near(a, b):
    """Exactly one inserted, deleted or replaced letter, tried out one by one."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(counts):
    forms, rows = {}, {}
    for word, n in counts.items():
        around = sorted((-counts[w], w) for w in counts if near(word, w))
        if around and -around[0][0] >= 10 * n:
            forms[word] = around[0][1]
        rows[word] = (forms.get(word), n, len(around), counts[forms[word]] if word in forms else None)
    for word, row in rows.items():
        end = word
        while end in forms:
            end = forms[end]
        rows[word] = (row[0], end, *row[1:])
    return rows


@pytest.mark.parametrize("task_words", [8192, 20])
def test_groups_equal_brute_force(spark, documents, task_words):
    rng = random.Random(1)
    texts, letters = [], "abcdeéß"
    for _ in range(60):
        word = "".join(rng.choices(letters, k=rng.randrange(7, 11)))
        texts += [word] * rng.choice([3, 30, 300])
        for _ in range(6):
            at, kind = rng.randrange(len(word)), rng.randrange(3)
            word = word[:at] + rng.choice(letters) * (kind > 0) + word[at + (kind < 2):]
            texts += [word] * rng.choice([1, 2, 5, 25])
    texts += ["".join(rng.sample("abcdefgh", 8)) for _ in range(80)] * 2  # equal letters in another order
    rng.shuffle(texts)
    counts = {w: n for w, n in Counter(texts).items() if len(w) >= 7 and n >= 2}
    docs = documents([" ".join(texts[i::50]).replace("a", "A") for i in range(50)])
    found = {r.word: tuple(r)[1:] for r in variant_groups(docs, task_words=task_words).collect()}
    assert found == brute_force(counts)
    assert len({row[1] for row in found.values()}) < len(found)


def test_odd_texts(odd_documents, documents):
    # "repeated" is written ten times as often as the form that lacks a letter
    docs = odd_documents.select("text", "name").unionByName(
        documents(["repeated, " * 20 + "repeted repeted É-ÉCOLIERS ÉCOLIERS"]).selectExpr("text", "'clash' AS name"))
    found = {r.word: (r.form, r.root, r.n) for r in variant_groups(docs).collect()}
    assert found["repeted"] == ("repeated", "repeated", 2)
    assert found["repeated"] == (None, "repeated", 20)
    assert found["Écoliers"] == (None, "Écoliers", 2)  # only A to Z change case


def test_empty_table(documents):
    assert variant_groups(documents([])).count() == 0
