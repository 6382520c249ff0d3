import datetime as dt
from itertools import combinations

from lakeworks.plans import baskets as bk
from lakeworks.sources.tables import SCHEMAS


def _baskets(spark, lists):
    rows = [(i, dt.date(2020, 1, 1), sorted(set(b)), len(set(b))) for i, b in enumerate(lists)]
    return spark.createDataFrame(rows, "member_number long, basket_date date, items array<string>, n_items int")


def test_frequent_item_baskets_known_answer(spark):
    b = _baskets(spark, [["a", "b"], ["c", "a"], ["a"], ["d", "b"], ["e", "f"]])
    out = bk.frequent_baskets_frame(b, 0.4).orderBy("member_number").collect()
    assert [r.items for r in out] == [["a", "b"], ["a"], ["a"], ["b"]]


def test_basket_build_dates_and_items(spark):
    rows = [(1, "1-2-2020", " Milk "), (1, "01-02-2020", "milk"), (1, "1-2-2020", "BREAD"),
            (2, "31-02-2020", "milk"), (2, "2020-01-01", "milk"), (3, "5-6-2021", None)]
    p = spark.createDataFrame(rows, SCHEMAS["purchases"])
    out = bk.baskets_frame(p).collect()
    assert len(out) == 1 and out[0].items == ["bread", "milk"] and out[0].n_items == 2
    assert bk.invalid_date_lines(p).first()[0] == 2


def test_frequent_itemsets_match_brute_force(spark):
    lists = [["a", "b", "c"], ["a", "b"], ["a", "c"], ["b", "c"], ["a", "b", "c", "d"], ["d"], ["a"]]
    got = {tuple(r.items): r.n_baskets for r in bk.frequent_itemsets_frame(_baskets(spark, lists), 0.25).collect()}
    items = sorted({x for b in lists for x in b})
    want = {}
    for k in range(1, len(items) + 1):
        for c in combinations(items, k):
            n = sum(1 for b in lists if set(c) <= set(b))
            if n / len(lists) >= 0.25:
                want[c] = n
    assert got == want


def test_support_sweep_matches_rewrites(spark):
    lists = [["a", "b"], ["c", "a"], ["a"], ["d", "b"], ["e", "f"]]
    b = _baskets(spark, lists)
    rows = {r.min_support: r for r in bk.support_sweep_frame(b, [0.4, 0.9]).collect()}
    assert (rows[0.4].n_items, rows[0.4].n_baskets, rows[0.4].max_len) == (2, 4, 2)
    assert (rows[0.9].n_items, rows[0.9].n_baskets, rows[0.9].max_len) == (0, 0, 0)


def _bags(spark, lines):
    return spark.createDataFrame([(i, f"img_{i}.jpg", line) for i, line in lines], SCHEMAS["feature_bags"])


def _positional(a, b):
    """Both scores of two id lists, the shorter one filled with zeros."""
    n = max(len(a), len(b))
    pairs = list(zip(a + [0] * (n - len(a)), b + [0] * (n - len(b))))
    norms = (sum(x * x for x in a) * sum(y * y for y in b)) ** 0.5
    most = sum(max(p) for p in pairs)
    return (sum(x * y for x, y in pairs) / norms if norms else None, sum(min(p) for p in pairs) / most if most else None)
