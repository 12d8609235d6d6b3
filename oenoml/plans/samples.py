"""Queries over the lab table ``wine_samples``.

Most start from the current row of each sample (the latest delivery; see
``current_samples``).  Aggregates use built-in functions only, so they run
as map-side partial aggregation followed by one small shuffle.  Group keys
that can be hot (a winery holding a tenth of all rows, a dominant class)
are only ever aggregated, never collected, so partial aggregation absorbs
the skew.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oenoml.functions.columns import (
    FEATURES, LABEL, all_features_valid, bad_feature_names, before_epoch_2000, feature_valid,
    hours_between, norm_color, norm_lab, utc_date, utc_month,
)
from oenoml.functions.current import current_samples
from oenoml.operators import profile, sampling
from oenoml.sources.tables import output_path, publish, read_table

TRAINING_SETS = ("training", "validation")


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wine_samples")


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of every sample."""
    return current_samples(samples(spark, data_dir))


def training_pool(spark: SparkSession, data_dir: str, labelled: bool = True) -> DataFrame:
    """Current rows of the training and validation sets (labelled ones only by default)."""
    pool = current(spark, data_dir).where(F.col("dataset").isin(*TRAINING_SETS))
    return pool.where(F.col(LABEL).isNotNull()) if labelled else pool


# ---------------------------------------------------------------- counts


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows and distinct samples of the lab table."""
    return samples(spark, data_dir).agg(
        F.count("*").alias("rows"), F.countDistinct("sample_id").alias("samples"))


def class_filter(spark: SparkSession, data_dir: str, value: int = 3) -> DataFrame:
    """Current samples of one quality class."""
    return (current(spark, data_dir).where(F.col(LABEL) == F.lit(value))
            .select("sample_id", "dataset", LABEL))


def numeric_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score used unchanged as the class label."""
    return current(spark, data_dir).select("sample_id", F.col(LABEL).alias("label"))


def label_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grade with its frequency and class id: rank by falling frequency,
    ties by grade in binary order.  The mapping has one row per distinct
    grade, so ranking it in one partition is cheap."""
    counts = (current(spark, data_dir).where(F.col("grade").isNotNull())
              .groupBy("grade").agg(F.count("*").alias("rows")))
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("grade").asc()))
    return counts.select("grade", "rows", (rank - 1).cast("double").alias("label"))


def index_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current sample's grade mapped to its class id.  The mapping is
    the per-grade table above, saved so that scoring reuses it unchanged;
    adaptive execution broadcasts it once its measured size is known to be
    small."""
    cur = current(spark, data_dir).where(F.col("grade").isNotNull())
    mapping = publish(label_mapping(spark, data_dir),
                      output_path(spark, data_dir, "grade_label_mapping"))
    return cur.join(mapping.select("grade", "label"), "grade").select("sample_id", "grade", "label")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven measurements of each usable current sample as one array;
    samples with a null or NaN measurement go to the feature quarantine."""
    cur = current(spark, data_dir)
    feature_validation(spark, data_dir)
    return cur.where(all_features_valid()).select(
        "sample_id", F.array(*[F.col(c) for c in FEATURES]).alias("features"))


def feature_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current samples with a null or NaN measurement, naming the bad ones,
    written to the sample quarantine table."""
    cur = current(spark, data_dir).where(~all_features_valid())
    bad = cur.select("sample_id", "dataset", bad_feature_names().alias("bad_features"))
    return publish(bad, output_path(spark, data_dir, "feature_quarantine"))


# ---------------------------------------------------------- class profiles


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each quality class in the training pool, null included."""
    return profile.class_distribution(training_pool(spark, data_dir, labelled=False), LABEL) \
        .select(F.col("label").cast("int").alias("label"), "cls_count", "percentage")


def balance_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest class size and the extra fraction each class needs to reach it."""
    return profile.balance_plan(training_pool(spark, data_dir), LABEL)


def class_distribution_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality class counts and shares within each data set."""
    out = profile.distribution_by(current(spark, data_dir), ["dataset"], LABEL)
    return out.select("dataset", LABEL, "rows", "percentage")


def class_distribution_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality class counts and shares per normalised wine colour."""
    cur = (current(spark, data_dir).where(F.col(LABEL).isNotNull())
           .withColumn("color", norm_color(F.col("color"))))
    return profile.distribution_by(cur, ["color"], LABEL).select(
        "color", LABEL, "rows", "percentage")


def oversample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Copy count of every pool row after balancing; the class distribution
    before and after is written next to it."""
    pool = training_pool(spark, data_dir).select("sample_id", LABEL).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        copies = publish(sampling.balance_copies(pool, LABEL, "sample_id", seed).select(
            "sample_id", LABEL, "copies"), output_path(spark, data_dir, "oversample"))
    finally:
        pool.unpersist()
    report = output_path(spark, data_dir, "oversample_report")
    profile.class_distribution(copies, LABEL).write.mode("overwrite").parquet(report + "/before")
    profile.class_distribution(copies, LABEL, weight="copies").write.mode("overwrite").parquet(
        report + "/after")
    return copies


def balance_report(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Class sizes and shares before and after balancing, with the share of
    the pre-balancing total too.  The pool is scanned once (persisted for
    the class plan and the copy counts); only one row per class reaches the
    driver."""
    pool = training_pool(spark, data_dir).select("sample_id", LABEL).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        copies = sampling.balance_copies(pool, LABEL, "sample_id", seed)
        per = copies.groupBy(F.col(LABEL).alias("label")).agg(
            F.count("*").alias("before_count"),
            F.sum("copies").cast("bigint").alias("after_count")).collect()
    finally:
        pool.unpersist()
    per_class = spark.createDataFrame(
        [(r["label"], r["before_count"], r["after_count"]) for r in per],
        "label int, before_count bigint, after_count bigint")
    everything = Window.partitionBy()
    before_total = F.sum("before_count").over(everything)
    after_total = F.sum("after_count").over(everything)
    return per_class.select(
        "label", "before_count", "after_count",
        (F.col("before_count") * 100.0 / before_total).alias("before_pct"),
        (F.col("after_count") * 100.0 / after_total).alias("after_pct"),
        (F.col("after_count") * 100.0 / before_total).alias("reference_pct"))


def train_test_split(spark: SparkSession, data_dir: str, ratio: float = 0.8,
                     seed: int = 42) -> DataFrame:
    """Side of every pool row in the keyed 80/20 split."""
    pool = training_pool(spark, data_dir, labelled=False)
    return pool.select("sample_id", sampling.split_side(F.col("sample_id"), ratio, seed).alias("side"))


def sample_with_replacement(spark: SparkSession, data_dir: str, fraction: float = 1.5,
                            seed: int = 42) -> DataFrame:
    """Keyed Poisson sample with replacement of the current samples."""
    cur = current(spark, data_dir).select("sample_id")
    return sampling.poisson_sample(cur, "sample_id", fraction, seed).select(
        "sample_id", F.col("copies").cast("int").alias("copies"))


# ------------------------------------------------------- measurement profiles


def _unpivot_features(row_df: DataFrame, stats: list[str]) -> DataFrame:
    """Turn one wide row of per-feature statistics (columns '<feature>__<stat>')
    into one row per feature."""
    entries = [F.struct(F.lit(f).alias("feature"),
                        *[F.col(f"{f}__{s}").alias(s) for s in stats]) for f in FEATURES]
    return row_df.select(F.inline(F.array(*entries)))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, NaNs, min, max, mean and sample stddev of every measurement."""
    cur = current(spark, data_dir)
    aggs = [F.count("*").alias("_rows")]
    for f in FEATURES:
        ok = F.when(feature_valid(f), F.col(f))
        aggs += [F.count(F.when(F.col(f).isNull(), 1)).alias(f"{f}__nulls"),
                 F.count(F.when(F.isnan(F.col(f)), 1)).alias(f"{f}__nans"),
                 F.min(ok).alias(f"{f}__min"), F.max(ok).alias(f"{f}__max"),
                 F.avg(ok).alias(f"{f}__mean"), F.stddev_samp(ok).alias(f"{f}__stddev")]
    wide = cur.agg(*aggs)
    for f in FEATURES:
        wide = wide.withColumn(f"{f}__rows", F.col("_rows"))
    return _unpivot_features(wide, ["rows", "nulls", "nans", "min", "max", "mean", "stddev"])


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each measurement with quality, null where either
    doesn't vary."""
    cur = current(spark, data_dir).where(F.col(LABEL).isNotNull())
    q = F.col(LABEL).cast("double")
    aggs = []
    for f in FEATURES:
        x = F.when(feature_valid(f), F.col(f))
        y = F.when(feature_valid(f), q)
        aggs += [F.count(x).alias(f"{f}__pairs"), 
                 F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias(f"{f}__r")]
    out = _unpivot_features(cur.agg(*aggs), ["pairs", "r"])
    return out.withColumn("r", F.when(~F.isnan("r"), F.col("r")))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set mean shift of each measurement in training standard deviations."""
    cur = current(spark, data_dir)
    in_train = F.col("dataset").isin(*TRAINING_SETS)
    in_test = F.col("dataset") == "test"
    aggs = []
    for f in FEATURES:
        ok = feature_valid(f)
        aggs += [F.avg(F.when(ok & in_train, F.col(f))).alias(f"{f}__train_mean"),
                 F.stddev_samp(F.when(ok & in_train, F.col(f))).alias(f"{f}__train_stddev"),
                 F.avg(F.when(ok & in_test, F.col(f))).alias(f"{f}__test_mean")]
    out = _unpivot_features(cur.agg(*aggs), ["train_mean", "train_stddev", "test_mean"])
    shift = F.try_divide(F.col("test_mean") - F.col("train_mean"), F.col("train_stddev"))
    return out.withColumn("shift", F.when(F.col("train_stddev") != 0, shift))


def feature_quantiles_approx(spark: SparkSession, data_dir: str,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of each
    measurement.  One aggregate with mergeable sketches: each task builds a
    partial sketch, so the cost is a single scan whatever the skew."""
    cur = current(spark, data_dir)
    levels = [0.01, 0.25, 0.5, 0.75, 0.99]
    aggs = []
    for f in FEATURES:
        ok = F.when(feature_valid(f), F.col(f))
        aggs += [F.count(ok).alias(f"{f}__n"),
                 F.percentile_approx(ok, levels, accuracy).alias(f"{f}__q")]
    out = _unpivot_features(cur.agg(*aggs), ["n", "q"])
    names = ["p01", "p25", "p50", "p75", "p99"]
    return out.select("feature", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


# ---------------------------------------------------------- delivery audits


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples delivered more than once: deliveries, distinct full rows and
    first and last arrival.  Rows are dealt out by sample once, which both
    groupings use (NaN groups with NaN, null with null)."""
    raw = samples(spark, data_dir).repartition("sample_id")
    full = raw.groupBy(*raw.columns).agg(F.count("*").alias("_n"))
    return (full.groupBy("sample_id").agg(
        F.sum("_n").cast("bigint").alias("deliveries"),
        F.count("*").alias("distinct_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
        .where(F.col("deliveries") > 1))


def _late(max_delay_hours: float):
    delay = hours_between(F.col("received_at"), F.col("measured_at"))
    return (~before_epoch_2000(F.col("measured_at"))) & (delay > F.lit(float(max_delay_hours)))


def late_samples(spark: SparkSession, data_dir: str, max_delay_hours: float = 48) -> DataFrame:
    """Deliveries that arrived more than ``max_delay_hours`` after measurement."""
    raw = samples(spark, data_dir).select("sample_id", "measured_at", "received_at")
    return (raw.where(_late(max_delay_hours)).distinct()
            .withColumn("delay_hours", hours_between(F.col("received_at"), F.col("measured_at"))))


def daily_intake(spark: SparkSession, data_dir: str, max_delay_hours: float = 48) -> DataFrame:
    """Deliveries, distinct samples and late deliveries per UTC arrival day and data set."""
    raw = samples(spark, data_dir)
    return raw.groupBy(utc_date(F.col("received_at")).alias("day"), "dataset").agg(
        F.count("*").alias("deliveries"), F.countDistinct("sample_id").alias("samples"),
        F.count(F.when(_late(max_delay_hours), 1)).alias("late"))


def distinct_samples_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct samples per data set (HyperLogLog++), with exact delivery counts."""
    return samples(spark, data_dir).groupBy("dataset").agg(
        F.count("*").alias("deliveries"),
        F.approx_count_distinct("sample_id", rsd).cast("double").alias("samples"))


# ----------------------------------------------------------- quality reports


def monthly_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean quality and share of quality >= 7 per UTC measurement month and colour."""
    cur = current(spark, data_dir).where(
        F.col(LABEL).isNotNull() & ~before_epoch_2000(F.col("measured_at")))
    return cur.groupBy(utc_month(F.col("measured_at")).alias("month"),
                       norm_color(F.col("color")).alias("color")).agg(
        F.count("*").alias("samples"), F.avg(LABEL).alias("mean_quality"),
        F.avg(F.when(F.col(LABEL) >= 7, 1.0).otherwise(0.0)).alias("high_share"))


def lab_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised lab code: samples, labelled, mean quality and incomplete rows."""
    cur = current(spark, data_dir)
    return cur.groupBy(norm_lab(F.col("lab_code")).alias("lab_code")).agg(
        F.count("*").alias("samples"), F.count(LABEL).alias("labelled"),
        F.avg(LABEL).alias("mean_quality"),
        F.count(F.when(~all_features_valid(), 1)).alias("incomplete"))


def _winery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current(spark, data_dir)
    return cur.groupBy("winery_id").agg(
        F.count("*").alias("samples"), F.count(LABEL).alias("labelled"),
        F.avg(LABEL).alias("mean_quality"),
        F.try_divide(F.count(F.when(F.col(LABEL) >= 7, 1)).cast("double"),
                     F.count(LABEL)).alias("high_share"))


def winery_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per winery (null its own group): samples, labelled, mean quality and
    high-quality share, with name and region.  Samples are aggregated per
    winery before the join, so the hot winery is one row by then."""
    stats = _winery_stats(spark, data_dir)
    wineries = read_table(spark, data_dir, "wineries").select(
        "winery_id", F.trim(F.col("winery_name")).alias("winery_name"), "region")
    return stats.join(wineries, "winery_id", "left").select(
        "winery_id", "winery_name", "region", "samples", "labelled", "mean_quality", "high_share")


def top_wineries(spark: SparkSession, data_dir: str, min_labelled: int = 30,
                 top: int = 10) -> DataFrame:
    """The ``top`` wineries by mean quality among those with enough labelled samples."""
    cur = current(spark, data_dir).where(
        F.col("winery_id").isNotNull() & F.col(LABEL).isNotNull())
    stats = (cur.groupBy("winery_id").agg(F.count("*").alias("labelled"),
                                          F.avg(LABEL).alias("mean_quality"))
             .where(F.col("labelled") >= min_labelled))
    order = [F.col("mean_quality").desc(), F.col("labelled").desc(), F.col("winery_id")]
    best = stats.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    names = read_table(spark, data_dir, "wineries").select(
        "winery_id", F.trim(F.col("winery_name")).alias("winery_name"))
    return ranked.join(names, "winery_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "winery_id", "winery_name", "labelled",
        "mean_quality")
