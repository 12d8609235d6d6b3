"""Training, tuning, saving and scoring quality classifiers.

Rows are keyed (``sample_id`` for the lab table, ``file_name:line_no`` for
uploads), so every split and balancing draw is a pure function of the key
and the run is reproducible on any cluster.  Balancing copies travel as
instance weights: the forest and the logistic model see each row with its
copy count, and holdout metrics count a row as many times as it was copied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenoml.functions.columns import FEATURES, LABEL, all_features_valid, unit_hash
from oenoml.functions.current import current_samples
from oenoml.operators import evaluation, profile, sampling, training
from oenoml.session import work_path
from oenoml.sources import model_store
from oenoml.sources.tables import output_path, publish, read_table

SEED = 42
TRAIN_RATIO = 0.8
# Rows that each tuning candidate is fitted on, at most about this many.  The
# time that 120 forests take grows with their nodes, and so with these rows.
MAX_FIT_ROWS = 200
ROWS_PER_TASK = 100_000


def eligible_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current training and validation rows a model can be fitted on."""
    cur = current_samples(read_table(spark, data_dir, "wine_samples"))
    return cur.where(F.col("dataset").isin("training", "validation")
                     & F.col(LABEL).isNotNull() & all_features_valid())


def _sides(df: DataFrame, key: str, prefix: str = "split") -> tuple[DataFrame, DataFrame]:
    return sampling.split(df, key, TRAIN_RATIO, SEED, prefix)


def _prepared(df: DataFrame, keep: list[str], label: str = LABEL, features: list[str] = FEATURES) -> DataFrame:
    return training.prepare(df.select(*keep, *features), label, features)


def _cached_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Prepared training and holdout sides over a persisted pool: MLlib
    passes over its input several times, and the current-row selection
    should run once for all of them.  Callers unpersist the pool once the
    fitting is done."""
    pool = _prepared(eligible_pool(spark, data_dir), ["sample_id", LABEL]).persist(
        StorageLevel.MEMORY_AND_DISK)
    train, holdout = _sides(pool, "sample_id")
    return train, holdout, pool


# ------------------------------------------------------------ single models


def forest_classify(spark: SparkSession, data_dir: str, num_trees: int = 20, max_depth: int = 5,
                    max_bins: int = 32) -> DataFrame:
    """Fit a forest on the training side of the keyed split and predict the holdout."""
    train, holdout, pool = _cached_sides(spark, data_dir)
    try:
        model = training.fit(training.forest(num_trees, max_depth, max_bins, SEED), train)
    finally:
        pool.unpersist()
    return training.score(model, holdout, ["sample_id", LABEL])


def logistic_classify(spark: SparkSession, data_dir: str, max_iter: int = 20) -> DataFrame:
    """Fit a multinomial logistic model on the training side and predict the holdout."""
    train, holdout, pool = _cached_sides(spark, data_dir)
    try:
        model = training.fit(training.logistic(max_iter), train)
    finally:
        pool.unpersist()
    return training.score(model, holdout, ["sample_id", LABEL])


def compare_models(spark: SparkSession, data_dir: str, estimators=None) -> DataFrame:
    """Fit each named estimator (default: a forest and a logistic model, both
    with default settings) on one training side and report holdout
    accuracy and weighted F1 in input order."""
    if estimators is None:
        estimators = [("random_forest", training.forest(num_trees=20, max_depth=5, max_bins=32)),
                      ("logistic_regression", training.logistic())]
    train, holdout, pool = _cached_sides(spark, data_dir)
    try:
        rows = training.compare(estimators, train, holdout, LABEL)
    finally:
        pool.unpersist()
    return spark.createDataFrame(
        [(r["name"], r["position"], r["rows"], r["accuracy"], r["weighted_f1"]) for r in rows],
        "name string, position int, rows bigint, accuracy double, weighted_f1 double")


def model_save(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit a forest on the whole training pool, save it (replacing any model
    at the path) and describe what the directory holds."""
    path = model_path or work_path(spark, "models", "model_save")
    pool = _prepared(eligible_pool(spark, data_dir), ["sample_id", LABEL]).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        model = training.fit(training.forest(20, 5, 32, SEED), pool)
    finally:
        pool.unpersist()
    model_store.save(model, path, FEATURES)
    return model_store.describe(spark, path)


def model_load(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score the holdout before saving and after loading back by metadata
    type; both predictions side by side."""
    path = model_path or work_path(spark, "models", "model_load")
    train, holdout, pool = _cached_sides(spark, data_dir)
    try:
        model = training.fit(training.forest(20, 5, 32, SEED), train)
    finally:
        pool.unpersist()
    model_store.save(model, path, FEATURES)
    loaded = model_store.load(spark, path)
    before = model.transform(holdout).select(
        "sample_id", LABEL, training.VECTOR, F.col("prediction").alias("prediction_before"))
    after = loaded.transform(before)
    return after.select("sample_id", LABEL, "prediction_before",
                        F.col("prediction").alias("prediction_after"))


# ------------------------------------------------------------------ tuning


@dataclass
class TuningResult:
    candidates: DataFrame
    best: dict
    model: object


def tune_forest(spark: SparkSession, rows: DataFrame, key: str, grid: list[dict],
                weight: str = "copies", parallelism: int = 8,
                max_fit_rows: int | None = MAX_FIT_ROWS) -> TuningResult:
    """Tune a forest over ``grid`` (dicts with candidate_id, num_trees,
    max_depth, max_bins) by inner-holdout accuracy, the lowest candidate id
    winning a tie, and refit the winner on all ``rows``.

    ``rows`` are prepared (features, label) and carry a ``weight`` column of
    balancing copies; the inner split is keyed by u('tune:42:', key).  Every
    candidate is a forest of its own.  It is fitted on about ``max_fit_rows``
    of the inner training rows, chosen by a hash of the key (None: on all of
    them), and scored on the whole inner holdout."""
    # Numbering the classes without gaps makes a node's statistics smaller, and
    # every task of few rows would still have to load the whole forest.
    classes = sorted(r[0] for r in rows.select(training.TARGET).distinct().collect())
    numbered = rows.withColumn(training.TARGET, (F.array_position(F.array(*map(F.lit, classes)), F.col(training.TARGET)) - 1).cast("double")) if classes else rows
    inner_train, inner_holdout = sampling.split(numbered, key, TRAIN_RATIO, SEED, "tune")
    size = rows.count()
    inner_holdout = inner_holdout.coalesce(1 + size // ROWS_PER_TASK)
    grid = sorted(grid, key=lambda g: g["candidate_id"])
    if max_fit_rows is not None:
        share = min(1.0, max_fit_rows / max(1, inner_train.count()))
        # The chosen rows are sent to few tasks; these would otherwise read the whole table.
        inner_train = inner_train.where(unit_hash(f"fit:{SEED}:", F.col(key)) < F.lit(share)).repartition(1 + max_fit_rows // ROWS_PER_TASK)
    estimator = training.forest(seed=SEED, weight=weight, cacheNodeIds=True)
    maps = [{estimator.numTrees: g["num_trees"], estimator.maxDepth: g["max_depth"], estimator.maxBins: g["max_bins"]} for g in grid]
    results = training.tune(estimator, maps, inner_train, inner_holdout, training.TARGET, weight=weight, parallelism=parallelism)
    best_index = training.pick_best(results, "accuracy")
    best = grid[best_index]
    model = training.fit(training.forest(best["num_trees"], best["max_depth"], best["max_bins"], SEED, weight=weight), rows, size)
    table = [(g["candidate_id"], g["num_trees"], g["max_depth"], g["max_bins"],
              r["accuracy"], r["weighted_f1"], i == best_index)
             for i, (g, r) in enumerate(zip(grid, results))]
    candidates = spark.createDataFrame(
        table, "candidate_id int, num_trees int, max_depth int, max_bins int, accuracy double, "
               "weighted_f1 double, best boolean")
    return TuningResult(candidates, best, model)


def read_grid(spark: SparkSession, data_dir: str) -> list[dict]:
    """The tuning candidates (a fixed, small parameter table)."""
    grid = read_table(spark, data_dir, "tuning_grid")
    return [r.asDict() for r in grid.orderBy("candidate_id").collect()]


def grid_search(spark: SparkSession, data_dir: str, parallelism: int = 8,
                max_fit_rows: int | None = MAX_FIT_ROWS) -> DataFrame:
    """Every grid candidate's inner-holdout accuracy and weighted F1, with the winner marked.

    Training side of the keyed split, balanced (copies as weights), split
    again by the 'tune' hash; the winner is refitted on all balanced
    training rows and saved under the work folder."""
    train, _ = _sides(eligible_pool(spark, data_dir), "sample_id")
    balanced = sampling.balance_copies(train, LABEL, "sample_id", SEED)
    rows = _prepared(balanced, ["sample_id", LABEL, "copies"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        result = tune_forest(spark, rows, "sample_id", read_grid(spark, data_dir),
                             parallelism=parallelism, max_fit_rows=max_fit_rows)
        classes = sorted(r[0] for r in rows.select(LABEL).distinct().collect())
        model_store.save(result.model, work_path(spark, "models", "grid_search"), FEATURES, classes)
        return result.candidates
    finally:
        rows.unpersist()


# ------------------------------------------------------------------- jobs


def _report(spark: SparkSession, counts: dict, best: dict, metrics: dict, names: list[str]) -> DataFrame:
    values = [counts[n] for n in names] + [
        best["candidate_id"], best["num_trees"], best["max_depth"], best["max_bins"],
        metrics["accuracy"], metrics["weighted_f1"]]
    schema = ", ".join(f"{n} bigint" for n in names) + (
        ", candidate_id int, num_trees int, max_depth int, max_bins int, accuracy double, "
        "weighted_f1 double")
    return spark.createDataFrame([tuple(values)], schema)


def write_balance_report(balanced: DataFrame, report_dir: str, label: str = LABEL) -> None:
    """Class distribution before and after balancing, as two small tables."""
    profile.class_distribution(balanced, label).write.mode("overwrite").parquet(
        f"{report_dir}/class_distribution_before")
    profile.class_distribution(balanced, label, weight="copies").write.mode("overwrite").parquet(
        f"{report_dir}/class_distribution_after")


@dataclass
class Trained:
    """A tuned and refitted forest: copies per side, the winning candidate, its
    holdout metrics and the classes that it saw."""

    sides: dict
    best: dict
    metrics: dict
    model: object
    classes: list


def train_balanced_then_split(spark: SparkSession, rows: DataFrame, key: str, grid: list[dict],
                              report_dir: str, parallelism: int = 8, max_fit_rows: int | None = MAX_FIT_ROWS,
                              label: str = LABEL, features: list[str] = FEATURES) -> Trained:
    """Balance first, then split, then tune and refit: every copy of a row
    lands on the side its key hashes to, so no copy crosses into the holdout.

    Writes the class distributions and the per-candidate metrics under
    ``report_dir``."""
    balanced = sampling.balance_copies(rows, label, key, SEED)
    prepared = _prepared(balanced, [key, label, "copies"], label, features).withColumn(
        "_side", sampling.split_side(F.col(key), TRAIN_RATIO, SEED))
    prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sides = {r["_side"]: r["copies"] for r in
                 prepared.groupBy("_side").agg(F.sum("copies").alias("copies")).collect()}
        train = prepared.where(F.col("_side") == "training").drop("_side")
        holdout = prepared.where(F.col("_side") == "holdout").drop("_side")
        write_balance_report(prepared, report_dir, label)
        result = tune_forest(spark, train, key, grid, parallelism=parallelism, max_fit_rows=max_fit_rows)
        result.candidates.write.mode("overwrite").parquet(f"{report_dir}/candidates")
        metrics = evaluation.summarize(result.model.transform(holdout), label, weight="copies")
        classes = sorted(r[0] for r in prepared.select(label).distinct().collect())
    finally:
        prepared.unpersist()
    counts = {"training_rows": sides.get("training", 0), "holdout_rows": sides.get("holdout", 0)}
    return Trained(counts, result.best, metrics, result.model, classes)


def train_from_samples(spark: SparkSession, data_dir: str, model_path: str | None = None,
                       parallelism: int = 8, max_fit_rows: int | None = MAX_FIT_ROWS) -> DataFrame:
    """Train and save the tuned forest from the current lab rows.

    Ineligible current rows (other data sets, no label, a null or NaN
    measurement) are written to a quarantine table under the work folder."""
    path = model_path or work_path(spark, "models", "train_from_samples")
    cur = current_samples(read_table(spark, data_dir, "wine_samples"))
    in_pool = F.col("dataset").isin("training", "validation")
    reason = (F.when(~in_pool, F.lit("not_training_set"))
              .when(F.col(LABEL).isNull(), F.lit("no_label"))
              .when(~all_features_valid(), F.lit("bad_features")))
    tagged = cur.withColumn("reason", reason).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            output_path(spark, data_dir, "training_quarantine"))
        counts = {r["ok"]: r["n"] for r in tagged.groupBy(
            F.col("reason").isNull().alias("ok")).agg(F.count("*").alias("n")).collect()}
        rows = tagged.where(F.col("reason").isNull()).drop("reason")
        trained = train_balanced_then_split(
            spark, rows, "sample_id", read_grid(spark, data_dir),
            output_path(spark, data_dir, "train_from_samples_report"), parallelism, max_fit_rows)
        model_store.save(trained.model, path, FEATURES, trained.classes)
    finally:
        tagged.unpersist()
    counts = {"eligible_rows": counts.get(True, 0), "quarantined_rows": counts.get(False, 0), **trained.sides}
    return _report(spark, counts, trained.best, trained.metrics,
                   ["eligible_rows", "quarantined_rows", "training_rows", "holdout_rows"])


def predict_samples(spark: SparkSession, data_dir: str, model_path: str | None = None,
                    output: str | None = None) -> DataFrame:
    """Score every usable current test row with a saved model and write the
    scored table (replacing an earlier run) and its metrics report.

    Without ``model_path`` a forest is fitted on the eligible training pool
    and saved first, so the job always has a model to load."""
    if model_path is None:
        model_path = work_path(spark, "models", "predict_samples")
        model = training.fit(training.forest(20, 5, 32, SEED),
                             _prepared(eligible_pool(spark, data_dir), ["sample_id", LABEL]))
        model_store.save(model, model_path, FEATURES)
    model = model_store.load(spark, model_path)
    features = model_store.preparation(spark, model_path)["features"]
    cur = current_samples(read_table(spark, data_dir, "wine_samples"))
    test = cur.where((F.col("dataset") == "test") & all_features_valid(features))
    scored = training.score(model, training.prepare(test, None, features),
                            ["sample_id", LABEL], probability=True)
    out = output or output_path(spark, data_dir, "predict_samples")
    scored.write.mode("overwrite").parquet(out + "/scored")
    written = spark.read.parquet(out + "/scored")
    evaluation.evaluate_one(written).write.mode("overwrite").parquet(out + "/metrics")
    return written


def quality_regression(spark: SparkSession, data_dir: str, model_path: str | None = None,
                       fault_values: tuple[float, ...] = (-1.0, 9999.0)) -> DataFrame:
    """Quality of the current test samples by a plain linear regression, a baseline for
    the forests.

    It is fitted without penalty or balancing on all labelled training and validation
    samples, and saved with its feature order.  Samples in which a measurement is missing,
    or is one of the values that a faulty sensor reports, are left out.  ``prediction`` is
    the rounded score within the range of fitted qualities; accuracy and weighted F1 over
    labelled test samples are written next to the scores."""
    sound = all_features_valid()
    for name in FEATURES:
        sound = sound & ~F.col(name).isin(*fault_values)
    usable = current_samples(read_table(spark, data_dir, "wine_samples")).where(sound)
    fitted = usable.where(F.col("dataset").isin("training", "validation") & F.col(LABEL).isNotNull())
    low, high = fitted.agg(F.min(LABEL), F.max(LABEL)).first()
    model = training.fit(LinearRegression(featuresCol=training.VECTOR, labelCol=training.TARGET, predictionCol="score"), training.prepare(fitted, LABEL))
    model_store.save(model, model_path or work_path(spark, "models", "quality_regression"), FEATURES)
    rounded = F.floor(F.col("score") + 0.5)
    scored = model.transform(training.prepare(usable.where(F.col("dataset") == "test"), None)).select(
        "sample_id", LABEL, "score", F.greatest(F.lit(low), F.least(F.lit(high), rounded)).cast("double").alias("prediction"))
    scored = publish(scored, output_path(spark, data_dir, "quality_regression"))
    publish(evaluation.evaluate_one(scored), output_path(spark, data_dir, "quality_regression_metrics"))
    return scored
