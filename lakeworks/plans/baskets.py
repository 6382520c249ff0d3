"""Market-basket mining over grocery purchase lines.

A basket is one member on one valid date. Item counts aggregate partially
before their shuffle, so a hot item (a tenth of all lines) costs no more than
any other; baskets themselves are bounded by one member's lines on one day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.operators.io import write_parquet
from lakeworks.session import cut_lineage, fresh_path
from lakeworks.sources.tables import read_table

DATE_PATTERN = r"^(\d{1,2})-(\d{1,2})-(\d{4})$"
SWEEP_THRESHOLDS = [0.1, 0.01, 0.05, 0.08]

# Baskets and their summaries in plain SQL over the table `purchases`: a
# statement of what the basket jobs return, used to check them.
BASKETS_SQL = """
WITH parts AS (
    SELECT member_number, lower(trim(item_description)) AS item,
           regexp_extract(date, '^(\\d{1,2})-(\\d{1,2})-(\\d{4})$', 1) AS d,
           regexp_extract(date, '^(\\d{1,2})-(\\d{1,2})-(\\d{4})$', 2) AS m,
           regexp_extract(date, '^(\\d{1,2})-(\\d{1,2})-(\\d{4})$', 3) AS y
    FROM purchases
), dated AS (
    SELECT member_number, item,
           CASE WHEN y <> '' THEN try_cast(y || '-' || lpad(m, 2, '0') || '-' || lpad(d, 2, '0') AS DATE)
           END AS basket_date
    FROM parts
)
SELECT member_number, basket_date, list_sort(list(DISTINCT item)) AS items,
       CAST(count(DISTINCT item) AS INTEGER) AS n_items
FROM dated WHERE basket_date IS NOT NULL AND item IS NOT NULL
GROUP BY member_number, basket_date
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH baskets AS ({BASKETS_SQL})
SELECT n_items, count(*) AS n_baskets FROM baskets GROUP BY n_items
"""

ITEM_SUPPORT_SQL = f"""
WITH baskets AS ({BASKETS_SQL}),
counts AS (
    SELECT item, count(*) AS n_baskets, count(*) / (SELECT count(*) FROM baskets) AS support
    FROM (SELECT unnest(items) AS item FROM baskets) GROUP BY item
)
SELECT item, n_baskets, support,
       CAST(row_number() OVER (ORDER BY support DESC, item) AS INTEGER) AS rank
FROM counts WHERE support >= 0.01
"""

TOP_ITEMS_SQL = """
WITH counts AS (
    SELECT lower(trim(item_description)) AS item, count(*) AS n_lines
    FROM purchases WHERE item_description IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n_lines DESC, item) AS INTEGER) AS rank, item, n_lines
FROM counts ORDER BY n_lines DESC, item LIMIT 10
"""

LONGEST_BASKET_SQL = f"""
WITH baskets AS ({BASKETS_SQL})
SELECT member_number, basket_date, items, n_items FROM baskets
ORDER BY n_items DESC, member_number, basket_date LIMIT 1
"""

_SUPPORT_SQL = f"""
baskets AS ({BASKETS_SQL}),
lines AS (SELECT member_number, basket_date, unnest(items) AS item FROM baskets),
sup AS (SELECT item, count(*) / (SELECT count(*) FROM baskets) AS support FROM lines GROUP BY item)"""

FREQUENT_ITEM_BASKETS_SQL = f"""
WITH {_SUPPORT_SQL}
SELECT l.member_number, l.basket_date, list(l.item ORDER BY s.support DESC, l.item) AS items
FROM lines l JOIN sup s USING (item) WHERE s.support >= 0.01
GROUP BY l.member_number, l.basket_date
"""

SUPPORT_SWEEP_SQL = f"""
WITH {_SUPPORT_SQL},
t AS (SELECT CAST(v AS DOUBLE) AS min_support FROM (VALUES (0.1), (0.01), (0.05), (0.08)) v(v)),
per AS (
    SELECT t.min_support, l.member_number, l.basket_date, count(*) AS k
    FROM t JOIN sup s ON s.support >= t.min_support JOIN lines l ON l.item = s.item
    GROUP BY t.min_support, l.member_number, l.basket_date
)
SELECT t.min_support, (SELECT count(*) FROM sup WHERE support >= t.min_support) AS n_items,
       count(p.k) AS n_baskets, CAST(coalesce(max(p.k), 0) AS INTEGER) AS max_len
FROM t LEFT JOIN per p ON p.min_support = t.min_support GROUP BY t.min_support
"""


def parse_day_month_year(text) -> "F.Column":
    """A real calendar date from 'd-m-yyyy' text (1-2 digit day and month), else null."""
    d = F.regexp_extract(text, DATE_PATTERN, 1)
    m = F.regexp_extract(text, DATE_PATTERN, 2)
    y = F.regexp_extract(text, DATE_PATTERN, 3)
    iso = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))


def normalise_item(c) -> "F.Column":
    return F.lower(F.trim(c))


def dated_lines(purchases: DataFrame) -> DataFrame:
    return purchases.select("member_number", parse_day_month_year(F.col("date")).alias("basket_date"),
                            normalise_item(F.col("item_description")).alias("item"))


def baskets_frame(purchases: DataFrame) -> DataFrame:
    lines = dated_lines(purchases).filter(F.col("basket_date").isNotNull() & F.col("item").isNotNull())
    return lines.groupBy("member_number", "basket_date").agg(
        F.array_sort(F.collect_set("item")).alias("items")) \
        .withColumn("n_items", F.size("items"))


def invalid_date_lines(purchases: DataFrame) -> DataFrame:
    return dated_lines(purchases).agg(F.count_if(F.col("basket_date").isNull()).alias("invalid_date_lines"))


def basket_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct items per member and date, written as a table with a dropped-lines report."""
    out = out or fresh_path(spark, "basket_build")
    purchases = read_table(spark, root, "purchases")
    write_parquet(invalid_date_lines(purchases), f"{out}/report")
    return write_parquet(baskets_frame(purchases), f"{out}/baskets")


def _baskets(spark: SparkSession, root: str) -> DataFrame:
    return baskets_frame(read_table(spark, root, "purchases"))


def size_distribution_frame(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy("n_items").agg(F.count(F.lit(1)).alias("n_baskets"))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Number of baskets of each size."""
    return size_distribution_frame(_baskets(spark, root))


def item_counts(baskets: DataFrame) -> DataFrame:
    return baskets.select(F.explode("items").alias("item")).groupBy("item") \
        .agg(F.count(F.lit(1)).alias("n_baskets"))


def support_frame(baskets: DataFrame, min_support: float) -> DataFrame:
    total = baskets.count()
    counts = item_counts(baskets).withColumn("support", F.col("n_baskets") / F.lit(float(max(total, 1))))
    kept = counts.filter(F.col("support") >= F.lit(float(min_support)))
    # the window orders the per-item aggregate, one row per frequent item
    return kept.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("support"), "item")))


def item_support(spark: SparkSession, root: str, min_support: float = 0.01) -> DataFrame:
    """Share of baskets holding each item, kept at or above ``min_support``, ranked."""
    return support_frame(_baskets(spark, root), min_support).select("item", "n_baskets", "support", "rank")


def frequent_baskets_frame(baskets: DataFrame, min_support: float) -> DataFrame:
    frequent = support_frame(baskets, min_support).select("item", "n_baskets")
    lines = baskets.select("member_number", "basket_date", F.explode("items").alias("item"))
    kept = lines.join(frequent, "item")
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("n_baskets")).alias("k"), F.col("item"))))
    return kept.groupBy("member_number", "basket_date").agg(ordered.alias("_s")) \
        .select("member_number", "basket_date", F.transform("_s", lambda s: s["item"]).alias("items"))


def frequent_item_baskets(spark: SparkSession, root: str, min_support: float = 0.01) -> DataFrame:
    """Each basket reduced to its frequent items, by support then item; empty baskets dropped."""
    return frequent_baskets_frame(_baskets(spark, root), min_support)


def support_sweep_frame(baskets: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS) -> DataFrame:
    """Items, surviving baskets and longest surviving basket for every threshold, in one pass."""
    spark = baskets.sparkSession
    total = float(max(baskets.count(), 1))
    counts = item_counts(baskets)
    lines = baskets.select("member_number", "basket_date", F.explode("items").alias("item")) \
        .join(counts, "item")
    per_basket = lines.groupBy("member_number", "basket_date").agg(
        *[F.count_if(F.col("n_baskets") / F.lit(total) >= F.lit(float(t))).alias(f"k{i}")
          for i, t in enumerate(thresholds)])
    basket_stats = per_basket.agg(
        *[F.count_if(F.col(f"k{i}") > 0).alias(f"b{i}") for i in range(len(thresholds))],
        *[F.max(f"k{i}").alias(f"m{i}") for i in range(len(thresholds))]).first()
    item_stats = counts.agg(
        *[F.count_if(F.col("n_baskets") / F.lit(total) >= F.lit(float(t))).alias(f"i{i}")
          for i, t in enumerate(thresholds)]).first()
    rows = [(float(t), int(item_stats[f"i{i}"] or 0), int(basket_stats[f"b{i}"] or 0),
             int(basket_stats[f"m{i}"] or 0)) for i, t in enumerate(thresholds)]
    return spark.createDataFrame(rows, "min_support double, n_items bigint, n_baskets bigint, max_len int")


def support_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Surviving items and baskets, and the longest basket, at supports 0.1, 0.01, 0.05, 0.08."""
    return support_sweep_frame(_baskets(spark, root))


def frequent_itemsets_frame(baskets: DataFrame, min_support: float) -> DataFrame:
    """All itemsets with support >= ``min_support``, mined by parallel FP-growth.

    FP-growth rounds its count threshold up from a product in floating point,
    so it runs a hair below the threshold and the exact ratio filters after.
    """
    from pyspark.ml.fpm import FPGrowth

    total = baskets.count()
    if total == 0:
        return baskets.sparkSession.createDataFrame(
            [], "items array<string>, size int, n_baskets bigint, support double")
    fp = FPGrowth(itemsCol="items", minSupport=float(min_support) * (1 - 1e-9), minConfidence=1.0)
    sets = fp.fit(baskets.select("items")).freqItemsets
    out = sets.select(F.array_sort("items").alias("items"), F.size("items").alias("size"),
                      F.col("freq").cast("long").alias("n_baskets"))
    out = out.withColumn("support", F.col("n_baskets") / F.lit(float(total)))
    return out.filter(F.col("support") >= F.lit(float(min_support)))


def frequent_itemsets(spark: SparkSession, root: str, min_support: float = 0.01) -> DataFrame:
    """Every itemset whose support reaches ``min_support``."""
    return frequent_itemsets_frame(_baskets(spark, root), min_support)


def association_rules_frame(sets: DataFrame) -> DataFrame:
    """Every rule "the rest of an itemset predicts this item" of the frequent ``sets``.

    All parts of a frequent itemset are frequent too, so their counts are in ``sets``.
    """
    part = sets.select("items", F.col("n_baskets").alias("n_part"), F.col("support").alias("part_support"))
    rules = (sets.filter("size > 1").select("items", "n_baskets", "support", F.explode("items").alias("consequent"))
             .withColumn("antecedent", F.array_remove("items", F.col("consequent"))).drop("items"))
    return (rules.join(part.select(F.col("items").alias("antecedent"), "n_part"), "antecedent")
            .join(part.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), "part_support"), "consequent")
            .withColumn("confidence", F.col("n_baskets") / F.col("n_part"))
            .select("antecedent", "consequent", "n_baskets", "support", "confidence",
                    (F.col("confidence") / F.col("part_support")).alias("lift")))


def association_rules(spark: SparkSession, root: str, min_support: float = 0.01) -> DataFrame:
    """Which products predict another in the same basket, with confidence and lift."""
    return association_rules_frame(cut_lineage(frequent_itemsets(spark, root, min_support)))


def top_items_frame(purchases: DataFrame, k: int = 10) -> DataFrame:
    items = purchases.select(normalise_item(F.col("item_description")).alias("item")) \
        .filter(F.col("item").isNotNull())
    top = items.groupBy("item").agg(F.count(F.lit(1)).alias("n_lines")) \
        .orderBy(F.desc("n_lines"), "item").limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_lines"), "item"))) \
        .select("rank", "item", "n_lines")


def top_items(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent items over raw purchase lines."""
    return top_items_frame(read_table(spark, root, "purchases"), k)


def longest_basket_frame(baskets: DataFrame) -> DataFrame:
    return baskets.orderBy(F.desc("n_items"), "member_number", "basket_date").limit(1) \
        .select("member_number", "basket_date", "items", "n_items")


def longest_basket(spark: SparkSession, root: str) -> DataFrame:
    """The basket with the most distinct items (smallest member, then earliest date on ties)."""
    return longest_basket_frame(_baskets(spark, root))
