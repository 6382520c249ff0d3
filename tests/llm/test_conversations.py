import heapq
import random
from itertools import product

from lakeworks.llm.conversations import cheapest_edits, moves, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(codes):
    """Cheapest edits by listing whole paths in order of cost and letters."""
    heap, seen = [(0, "", 0, 0)], set()
    while heap:
        cost, edits, at, state = heapq.heappop(heap)
        if at == len(codes) and state in (0, 3):
            return cost, edits
        if (at, state) not in seen:
            seen.add((at, state))
            for edit, price, next_at, next_state in moves(codes, at, state):
                heapq.heappush(heap, (cost + price, edits + edit, next_at, next_state))


def test_edits_equal_brute_force():
    short = ["".join(c) for n in range(5) for c in product("suaoUA-", repeat=n)]
    rng = random.Random(3)
    longer = ["".join(rng.choices("suaUAoS-", [1, 8, 8, 1, 1, 1, 1, 2], k=rng.randrange(5, 30))) for _ in range(500)]
    for codes in short + longer:
        assert cheapest_edits(codes) == brute_force(codes), codes


def test_long_conversation_ends():
    rng = random.Random(5)
    codes = "".join("ua"[i % 2] if rng.random() > 0.1 else rng.choice("-Uau") for i in range(2000))
    cost, edits = cheapest_edits(codes)
    assert cost > 0 and len(edits) - edits.count("I") == 2000


def test_known_repairs(spark):
    # turns made up for the test
    good = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello.")]
    doubled = [(2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "assistant", "Yes, I")]
    odd = [(None, None, None, None), (None, 4, "user", "Why?"), (None, 5, "tool", "Because."), (3, 1, "user", " \n")]
    turns = spark.createDataFrame(good + doubled + odd, SCHEMA).selectExpr("*", "'clash' AS edits", "'clash' AS found")
    ids = spark.createDataFrame([(1,), (2,), (None,), (3,), (9,), (9,)], "conv_id long")
    found = {r.conv_id: r for r in repair_conversations(turns, ids).collect()}
    assert found.keys() == {1, 2, 3, 9, None}
    assert (found[1].cost, found[1].edits, found[1].illegal) == (0, "KKK", 0)
    assert [t.role for t in found[1].turns] == ["system", "user", "assistant"]
    # a cut-off answer costs as much as a new empty one and two more deletions
    assert (found[2].gaps, found[2].duplicate, found[2].truncated, found[2].illegal) == (2, 1, 1, 1)
    assert (found[2].cost, found[2].edits, found[2].turns) == (6, "DDD", [])
    assert (found[None].blank, found[None].edits, found[None].cost) == (1, "DKR", 3)
    assert [tuple(t) for t in found[None].turns] == [("user", "Why?"), ("assistant", "Because.")]
    assert (found[3].blank, found[3].edits) == (1, "D")
    assert (found[9].cost, found[9].edits, found[9].turns, found[9].gaps) == (0, "", [], 0)


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
