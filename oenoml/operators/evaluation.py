"""Classification metrics as DataFrame aggregates.

All metrics come from one pass: the confusion counts per (group, label,
prediction), aggregated map-side before the shuffle.  Per-class support
``n``, predicted count ``p`` and hits ``t`` follow from those counts, and

* accuracy     = sum(t) / sum(n)
* weighted F1  = sum(n * 2t / (n + p)) / sum(n)

which is the weighted F1 of Spark's MulticlassClassificationEvaluator:
classes never true weigh nothing and classes never predicted score 0.
Only the confusion table (groups x classes^2 rows) is shuffled after the
first aggregation, so the cost is one scan of the scored rows.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion(scored: DataFrame, group: list[str], label: str = "quality",
              prediction: str = "prediction", weight: str | None = None) -> DataFrame:
    """Counts of each (label, prediction) pair per group; unlabelled rows are
    left out.  With ``weight`` a row counts that many times."""
    size = F.sum(weight).cast("bigint") if weight else F.count("*")
    return (scored.where(F.col(label).isNotNull())
            .groupBy(*group, label, prediction).agg(size.alias("rows")))


def class_counts(conf: DataFrame, group: list[str], label: str = "quality",
                 prediction: str = "prediction") -> DataFrame:
    """Per group and class (as a double): support n, predicted p and hits t.

    Each confusion cell feeds two classes (its label and its prediction);
    one ``explode`` of a two-element array does that in a single pass over
    the confusion table."""
    lab = F.col(label).cast("double")
    rows = F.col("rows").cast("bigint")
    zero = F.lit(0).cast("bigint")
    hit = F.when(lab == F.col(prediction), rows).otherwise(zero)
    sides = F.array(
        F.struct(lab.alias("cls"), rows.alias("n"), zero.alias("p"), hit.alias("t")),
        F.struct(F.col(prediction).cast("double").alias("cls"), zero.alias("n"), rows.alias("p"),
                 zero.alias("t")))
    cells = conf.select(*group, F.inline(sides))
    return (cells.groupBy(*group, "cls")
            .agg(F.sum("n").alias("n"), F.sum("p").alias("p"), F.sum("t").alias("t")))


def metrics_from_counts(counts: DataFrame, group: list[str]) -> DataFrame:
    """rows, accuracy and weighted_f1 per group from per-class counts."""
    f1_term = F.col("n") * F.try_divide(2.0 * F.col("t"), F.col("n") + F.col("p"))
    return counts.groupBy(*group).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.try_divide(F.sum("t").cast("double"), F.sum("n")).alias("accuracy"),
        F.try_divide(F.sum(F.coalesce(f1_term, F.lit(0.0))), F.sum("n")).alias("weighted_f1"))


def evaluate(scored: DataFrame, group: list[str] | None = None, label: str = "quality",
             prediction: str = "prediction", weight: str | None = None) -> DataFrame:
    """rows, accuracy and weighted F1 of labelled scored rows, per group."""
    group = list(group or [])
    conf = confusion(scored, group, label, prediction, weight)
    return metrics_from_counts(class_counts(conf, group, label, prediction), group)


def evaluate_one(scored: DataFrame, label: str = "quality", prediction: str = "prediction",
                 weight: str | None = None) -> DataFrame:
    """Exactly one row (rows, accuracy, weighted_f1); rows is 0 and both
    metrics are null when nothing is labelled."""
    m = evaluate(scored.withColumn("_all", F.lit(1)), ["_all"], label, prediction, weight)
    one = scored.sparkSession.range(1).select(F.lit(1).alias("_all"))
    return one.join(m, "_all", "left").select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "accuracy", "weighted_f1")


def summarize(scored: DataFrame, label: str = "quality", prediction: str = "prediction",
              weight: str | None = None) -> dict:
    """rows, accuracy and weighted F1 of one scored table as numbers: a single
    aggregation, whose few confusion counts are summed up here."""
    true, predicted, hits = Counter(), Counter(), Counter()
    for actual, found, rows in confusion(scored, [], label, prediction, weight).collect():
        true[float(actual)] += rows
        predicted[float(found)] += rows
        hits[float(actual)] += rows * (actual == found)
    total = sum(true.values())
    if not total:
        return {"rows": 0, "accuracy": None, "weighted_f1": None}
    f1 = sum(n * 2 * hits[c] / (n + predicted[c]) for c, n in true.items())
    return {"rows": total, "accuracy": sum(hits.values()) / total, "weighted_f1": f1 / total}


def per_class(scored: DataFrame, group: list[str], label: str = "quality",
              prediction: str = "prediction") -> DataFrame:
    """Support, predicted, hits, precision, recall and F1 per group and class."""
    counts = class_counts(confusion(scored, group, label, prediction), group, label, prediction)
    return counts.select(
        *group, F.col("cls").cast("int").alias("class"),
        F.col("n").cast("bigint").alias("support"), F.col("p").cast("bigint").alias("predicted"),
        F.col("t").cast("bigint").alias("hits"),
        F.try_divide(F.col("t").cast("double"), F.col("p")).alias("precision"),
        F.try_divide(F.col("t").cast("double"), F.col("n")).alias("recall"),
        F.try_divide(2.0 * F.col("t"), F.col("n") + F.col("p")).alias("f1"))
