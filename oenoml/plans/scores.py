"""Queries over scored output (``model_scores``) and saved-model metadata.

Every metric starts from the counted score of each (model, sample): the
latest one, via a row-number window that Spark limits per map task before
the shuffle.  Metrics then come from confusion counts, which are tiny
(models x classes^2), so a model that scores most rows costs no more than
its share of one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oenoml.functions.columns import norm_color, utc_month
from oenoml.functions.current import current_samples, latest_scores
from oenoml.operators import evaluation
from oenoml.sources import model_store
from oenoml.sources.tables import output_path, publish, read_table

LOADABLE = tuple(model_store.LOADERS)


def counted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_scores(read_table(spark, data_dir, "model_scores"))


def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return counted_scores(spark, data_dir).where(F.col("quality").isNotNull())


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """rows, accuracy and weighted F1 of every model over its labelled scores."""
    return evaluation.evaluate(labelled_scores(spark, data_dir), ["model_id"])


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-model metrics, written as a report table (replaced on re-run)."""
    return publish(model_metrics(spark, data_dir), output_path(spark, data_dir, "model_report"))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled scores equal to the label, per model."""
    return model_metrics(spark, data_dir).select("model_id", "accuracy")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted mean of per-class F1, per model."""
    return model_metrics(spark, data_dir).select("model_id", "weighted_f1")


def evaluate(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Accuracy and weighted F1 of one model (by default the one with the
    smallest id); rows is 0 and the metrics null when nothing is labelled."""
    scores = counted_scores(spark, data_dir)
    if model_id is None:
        first = read_table(spark, data_dir, "model_scores").agg(F.min("model_id")).first()[0]
        model_id = first if first is not None else -1
    one = scores.where(F.col("model_id") == F.lit(model_id))
    return evaluation.evaluate_one(one).select(
        F.lit(model_id).cast("bigint").alias("model_id"), "rows", "accuracy", "weighted_f1")


def model_accuracy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of every model per UTC month of scoring, to
    see a model's quality change over time."""
    scores = labelled_scores(spark, data_dir).withColumn("month", utc_month(F.col("scored_at")))
    return evaluation.evaluate(scores, ["model_id", "month"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each (quality, prediction) pair per model."""
    return evaluation.confusion(labelled_scores(spark, data_dir), ["model_id"])


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, predicted, hits, precision, recall and F1 per model and class."""
    return evaluation.per_class(labelled_scores(spark, data_dir), ["model_id"])


def prediction_preview(spark: SparkSession, data_dir: str, model_id: int | None = None,
                       rows: int = 20) -> DataFrame:
    """The ``rows`` counted scores of one model with the smallest sample ids."""
    scores = counted_scores(spark, data_dir)
    if model_id is None:
        model_id = read_table(spark, data_dir, "model_scores").agg(F.min("model_id")).first()[0]
    return (scores.where(F.col("model_id") == F.lit(model_id))
            .select("sample_id", "prediction").orderBy("sample_id").limit(rows))


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each model predicts each class, labelled or not."""
    counts = counted_scores(spark, data_dir).groupBy("model_id", "prediction").agg(
        F.count("*").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("model_id"))
    return counts.withColumn("share", F.col("rows") / total)


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and confidence band (tenths of the top probability), the
    mean confidence against the observed accuracy."""
    scores = labelled_scores(spark, data_dir).where(
        F.col("probability").isNotNull() & (F.size("probability") > 0))
    conf = F.array_max("probability")
    band = F.least(F.floor(conf * 10), F.lit(9)).cast("int")
    hit = F.when(F.col("quality").cast("double") == F.col("prediction"), 1.0).otherwise(0.0)
    return scores.groupBy("model_id", band.alias("band")).agg(
        F.count("*").alias("rows"), F.avg(conf).alias("mean_confidence"), F.avg(hit).alias("accuracy"))


def high_quality_ranking(spark: SparkSession, data_dir: str, high_from: int = 7) -> DataFrame:
    """How well each model ranks wines of quality ``high_from`` or more ahead of the rest:
    the share of pairs of a high and another wine in which the high one has the greater
    probability of being high, equal ones counting half (``auc``).

    Pairs are counted from the number of wines at each probability.  With six decimals
    a model has at most a million of these, however many wines it scored."""
    scores = labelled_scores(spark, data_dir).where(F.size("probability") > 0)
    chance = F.aggregate(F.slice("probability", high_from + 1, F.size("probability")), F.lit(0.0), lambda total, p: total + F.coalesce(p, F.lit(0.0)))
    is_high = F.col("quality") >= high_from
    counts = scores.groupBy("model_id", F.round(chance, 6).alias("chance")).agg(F.count_if(is_high).alias("high"), F.count_if(~is_high).alias("other"))
    lower = Window.partitionBy("model_id").orderBy("chance").rowsBetween(Window.unboundedPreceding, -1)
    halves = F.col("high").cast("decimal(18,0)") * (2 * F.coalesce(F.sum("other").over(lower), F.lit(0)) + F.col("other")).cast("decimal(19,0)")
    totals = counts.withColumn("halves", halves).groupBy("model_id").agg(F.sum("high").alias("high"), F.sum("other").alias("other"), F.sum("halves").cast("double").alias("halves"))
    pairs = F.col("high").cast("double") * F.col("other")
    return totals.select("model_id", "high", "other", F.when(pairs > 0, F.col("halves") / (2 * pairs)).alias("auc"))


def _current_sample_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_samples(read_table(spark, data_dir, "wine_samples")).select(
        "sample_id", "color", "winery_id")


def metrics_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of every model per normalised wine colour."""
    scores = labelled_scores(spark, data_dir)
    ctx = _current_sample_context(spark, data_dir).select(
        "sample_id", norm_color(F.col("color")).alias("color"))
    joined = scores.join(ctx, "sample_id", "left")
    return evaluation.evaluate(joined, ["model_id", "color"])


def metrics_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of every model per region of the sample's winery."""
    scores = labelled_scores(spark, data_dir)
    wineries = read_table(spark, data_dir, "wineries").select("winery_id", "region")
    ctx = _current_sample_context(spark, data_dir).join(wineries, "winery_id", "left") \
        .select("sample_id", "region")
    joined = scores.join(ctx, "sample_id", "left")
    return evaluation.evaluate(joined, ["model_id", "region"])


def unscored_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current test samples that no model has scored."""
    cur = current_samples(read_table(spark, data_dir, "wine_samples")).where(
        F.col("dataset") == "test")
    scored = read_table(spark, data_dir, "model_scores").select("sample_id")
    return cur.join(scored, "sample_id", "left_anti").select("sample_id", "quality", "received_at")


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of models that scored common samples: shared samples,
    differing predictions and their rate.

    Samples that the same models scored alike are counted together first, so
    many of them expand once.  The pairs are built inside each such list.
    """
    scores = counted_scores(spark, data_dir).select("sample_id", "model_id", "prediction")
    pattern = (scores.groupBy("sample_id")
               .agg(F.array_sort(F.collect_list(F.struct("model_id", "prediction"))).alias("p"))
               .groupBy("p").agg(F.count("*").alias("samples")))
    pairs = pattern.select("samples", F.explode(F.expr(
        "flatten(transform(p, (x, i) -> transform(slice(p, i + 2, size(p)), y -> struct(x as a, y as b))))")).alias("pair"))
    pairs = pairs.select("samples", "pair.a", "pair.b")
    return pairs.groupBy(F.col("a.model_id").alias("model_a"), F.col("b.model_id").alias("model_b")).agg(
        F.sum("samples").cast("bigint").alias("shared"),
        F.sum(F.when(F.col("a.prediction") != F.col("b.prediction"), F.col("samples"))
              .otherwise(0)).cast("bigint").alias("differ")) \
        .withColumn("rate", F.col("differ") / F.col("shared"))


def model_leaderboard(spark: SparkSession, data_dir: str, min_rows: int = 30) -> DataFrame:
    """Models with at least ``min_rows`` labelled scores, ranked by accuracy,
    then weighted F1, then id, with the type from their metadata."""
    metrics = model_metrics(spark, data_dir).where(F.col("rows") >= min_rows)
    meta = model_store.parse_metadata(read_table(spark, data_dir, "saved_models")) \
        .select("model_id", "model_type")
    rank = F.row_number().over(Window.orderBy(
        F.col("accuracy").desc(), F.col("weighted_f1").desc(), F.col("model_id")))
    return metrics.join(meta, "model_id", "left").select(
        rank.cast("int").alias("rank"), "model_id", "model_type", "rows", "accuracy", "weighted_f1")


# --------------------------------------------------------- saved-model catalog


def _models(spark: SparkSession, data_dir: str) -> DataFrame:
    saved = read_table(spark, data_dir, "saved_models")
    return model_store.parse_metadata(saved).withColumn(
        "directory", model_store.directory(F.col("model_path")))


def model_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model type and forest size of every saved model."""
    return _models(spark, data_dir).select("model_id", "model_path", "model_type", "num_trees")


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every save of every directory, numbered in order, marking the current one."""
    m = _models(spark, data_dir)
    w = Window.partitionBy("directory").orderBy("saved_at", "model_id")
    latest = Window.partitionBy("directory")
    return (m.withColumn("version", F.row_number().over(w).cast("int"))
            .withColumn("current", F.col("version") == F.max("version").over(latest).cast("int"))
            .select("model_id", F.col("directory").alias("model_path"), "saved_at", "version",
                    "current"))


def current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest saved model of every directory, with its type."""
    m = _models(spark, data_dir)
    w = Window.partitionBy("directory").orderBy(F.col("saved_at").desc(), F.col("model_id").desc())
    return (m.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1)
            .select(F.col("directory").alias("model_path"), "model_id", "saved_at", "model_type"))


def unsupported_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current models the scoring job cannot load, with the reason."""
    cur = current_models(spark, data_dir).where(
        F.col("model_type").isNull() | ~F.col("model_type").isin(*LOADABLE))
    reason = F.when(F.col("model_type").isNull(), F.lit("unreadable")).otherwise(
        F.lit("unsupported_type"))
    return cur.select("model_path", "model_id", "model_type", reason.alias("reason"))


def current_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the current model in every directory; replaced models never count."""
    cur = current_models(spark, data_dir)
    metrics = model_metrics(spark, data_dir)
    return cur.join(metrics, "model_id", "left").select(
        "model_path", "model_id", "model_type",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"), "accuracy", "weighted_f1")


def model_param_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean accuracy of saved forests grouped by tree count, depth and bins."""
    forests = _models(spark, data_dir).where(
        F.col("model_class").endswith(".RandomForestClassificationModel")
        & F.col("num_trees").isNotNull() & F.col("max_depth").isNotNull()
        & F.col("max_bins").isNotNull()).select("model_id", "num_trees", "max_depth", "max_bins")
    metrics = model_metrics(spark, data_dir).select("model_id", "rows", "accuracy")
    return forests.join(metrics, "model_id").groupBy("num_trees", "max_depth", "max_bins").agg(
        F.count("*").alias("models"), F.sum("rows").cast("bigint").alias("rows"),
        F.avg("accuracy").alias("mean_accuracy"))
