"""Network training logs: per-epoch metrics from logged logits, learning curves, reports.

Per-row cross-entropy and arg-max are array expressions; everything else is
a grouped aggregate over (model, epoch, split) with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.sources.tables import read_table

# Per-epoch metrics and clip balance in plain SQL over `epoch_logits` and
# `clips`: a statement of what the jobs return, used to check them.
LOGIT_METRICS_SQL = """
WITH scored AS (
    SELECT model, epoch, split, label, logits, list_max(logits) AS m FROM epoch_logits
), rows AS (
    SELECT model, epoch, split,
           m + ln(list_sum(list_transform(logits, lambda v: exp(v - m)))) - logits[label + 1] AS ce,
           CASE WHEN list_position(logits, m) - 1 = label THEN 1.0 ELSE 0.0 END AS correct
    FROM scored
)
SELECT model, epoch, split, count(*) AS n_rows, 100 * avg(ce) AS loss, 100 * avg(correct) AS accuracy
FROM rows GROUP BY model, epoch, split
"""

SPEAKER_CLASS_BALANCE_SQL = """
SELECT split, speakers, count(*) AS n_clips,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM clips GROUP BY split, speakers
"""

LEARNING_CURVES_SQL = f"""
WITH m AS ({LOGIT_METRICS_SQL})
SELECT model, epoch,
       max(loss) FILTER (WHERE split = 'train') AS train_loss,
       max(accuracy) FILTER (WHERE split = 'train') AS train_acc,
       max(loss) FILTER (WHERE split = 'validation') AS val_loss,
       max(accuracy) FILTER (WHERE split = 'validation') AS val_acc
FROM m GROUP BY model, epoch
"""

CLASSIFICATION_REPORT_SQL = """
WITH last AS (SELECT model, max(epoch) AS epoch FROM epoch_logits WHERE split = 'validation' GROUP BY model),
rows AS (
    SELECT e.model, e.label, list_position(e.logits, list_max(e.logits)) - 1 AS pred
    FROM epoch_logits e JOIN last l ON e.model = l.model AND e.epoch = l.epoch WHERE e.split = 'validation'
),
classes AS (SELECT model, label AS c FROM rows UNION SELECT model, pred FROM rows),
per AS (
    SELECT k.model, k.c,
           count(*) FILTER (WHERE r.label = k.c AND r.pred = k.c) AS tp,
           count(*) FILTER (WHERE r.pred = k.c) AS npred,
           count(*) FILTER (WHERE r.label = k.c) AS support
    FROM classes k JOIN rows r ON r.model = k.model GROUP BY k.model, k.c
),
pr AS (
    SELECT model, c, support, CASE WHEN npred > 0 THEN tp / npred ELSE 0.0 END AS p,
           CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS r
    FROM per
),
metrics AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f1 FROM pr),
totals AS (
    SELECT model, count(*) AS n, avg(CASE WHEN label = pred THEN 1.0 ELSE 0.0 END) AS acc
    FROM rows GROUP BY model
)
SELECT model, CAST(c AS VARCHAR) AS row, p AS precision, r AS recall, f1, support FROM metrics
UNION ALL SELECT model, 'accuracy', acc, acc, acc, n FROM totals
UNION ALL SELECT m.model, 'macro avg', avg(p), avg(r), avg(f1), t.n
    FROM metrics m JOIN totals t ON m.model = t.model GROUP BY m.model, t.n
UNION ALL SELECT m.model, 'weighted avg', sum(p * support) / t.n, sum(r * support) / t.n, sum(f1 * support) / t.n, t.n
    FROM metrics m JOIN totals t ON m.model = t.model GROUP BY m.model, t.n
"""


def log_sum_exp(logits: Column) -> Column:
    m = F.array_max(logits)
    return m + F.log(F.aggregate(logits, F.lit(0.0), lambda acc, v: acc + F.exp(v - m)))


def arg_max(logits: Column) -> Column:
    """0-based index of the first largest value."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("long")


def scored_rows(logs: DataFrame) -> DataFrame:
    picked = F.try_element_at(F.col("logits"), (F.col("label") + 1).cast("int"))
    return logs.select("model", "epoch", "split", "label",
                       (log_sum_exp(F.col("logits")) - picked).alias("ce"),
                       arg_max(F.col("logits")).alias("predicted"))


def logit_metrics_frame(logs: DataFrame) -> DataFrame:
    rows = scored_rows(logs)
    return rows.groupBy("model", "epoch", "split").agg(
        F.count(F.lit(1)).alias("n_rows"), (F.avg("ce") * 100.0).alias("loss"),
        (F.avg((F.col("predicted") == F.col("label")).cast("double")) * 100.0).alias("accuracy"))


def logit_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Cross-entropy and accuracy (both x100) per model, epoch and split."""
    return logit_metrics_frame(read_table(spark, root, "epoch_logits"))


def learning_curves_frame(metrics: DataFrame) -> DataFrame:
    def pick(split: str, col: str) -> Column:
        return F.max(F.when(F.col("split") == split, F.col(col)))
    return metrics.groupBy("model", "epoch").agg(
        pick("train", "loss").alias("train_loss"), pick("train", "accuracy").alias("train_acc"),
        pick("validation", "loss").alias("val_loss"), pick("validation", "accuracy").alias("val_acc"))


def learning_curves(spark: SparkSession, root: str) -> DataFrame:
    """Training and validation loss and accuracy per model and epoch, side by side."""
    return learning_curves_frame(logit_metrics_frame(read_table(spark, root, "epoch_logits")))


def report_frame(pairs: DataFrame, by: str = "model") -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy and macro/weighted means.

    ``pairs`` holds (by, label, predicted). Empty denominators give 0.
    """
    cells = pairs.groupBy(by, "label", "predicted").agg(F.count(F.lit(1)).alias("c"))
    truth = cells.groupBy(by, F.col("label").alias("cls")).agg(F.sum("c").alias("support"))
    guess = cells.groupBy(by, F.col("predicted").alias("cls")).agg(F.sum("c").alias("n_pred"))
    hits = cells.filter(F.col("label") == F.col("predicted")) \
        .select(by, F.col("label").alias("cls"), F.col("c").alias("tp"))
    per = truth.join(guess, [by, "cls"], "full").join(hits, [by, "cls"], "left").na.fill(0, ["support", "n_pred", "tp"])
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("n_pred")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    per = per.select(by, "cls", "tp", p.alias("precision"), r.alias("recall"),
                     F.col("support").cast("long").alias("support"))
    per = per.withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                       F.col("precision") + F.col("recall")), F.lit(0.0)))
    totals = per.groupBy(by).agg(F.sum("support").alias("rows"), F.sum("tp").alias("tp"),
                                 F.avg("precision").alias("mp"), F.avg("recall").alias("mr"),
                                 F.avg("f1").alias("mf"),
                                 F.sum(F.col("precision") * F.col("support")).alias("wp"),
                                 F.sum(F.col("recall") * F.col("support")).alias("wr"),
                                 F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("rows")), F.lit(0.0))

    def wdiv(c: str) -> Column:
        return F.coalesce(F.try_divide(F.col(c), F.col("rows")), F.lit(0.0))

    rows = F.col("rows").cast("long")
    summary = totals.select(by, F.inline(F.array(
        F.struct(F.lit("accuracy").alias("row"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), rows.alias("support")),
        F.struct(F.lit("macro avg").alias("row"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), rows.alias("support")),
        F.struct(F.lit("weighted avg").alias("row"), wdiv("wp").alias("precision"), wdiv("wr").alias("recall"),
                 wdiv("wf").alias("f1"), rows.alias("support")))))
    classes = per.select(by, F.col("cls").cast("string").alias("row"), "precision", "recall", "f1", "support")
    return classes.unionByName(summary)


def classification_report_frame(logs: DataFrame) -> DataFrame:
    val = logs.filter(F.col("split") == "validation")
    last = val.groupBy("model").agg(F.max("epoch").alias("epoch"))
    final = val.join(last, ["model", "epoch"])
    pairs = final.select("model", "label", arg_max(F.col("logits")).alias("predicted"))
    return report_frame(pairs, "model")


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class report for each model's final validation epoch."""
    return classification_report_frame(read_table(spark, root, "epoch_logits"))


def class_balance_frame(clips: DataFrame) -> DataFrame:
    counts = clips.groupBy("split", "speakers").agg(F.count(F.lit(1)).alias("n_clips"))
    total = F.sum("n_clips").over(Window.partitionBy("split"))
    return counts.withColumn("share", F.col("n_clips") / total)


def speaker_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Each speaker count's share of the clips in each split."""
    return class_balance_frame(read_table(spark, root, "clips").select("split", "speakers"))
