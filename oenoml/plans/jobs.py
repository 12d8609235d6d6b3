"""End-to-end jobs: upload training and scoring, lab-table merge, leakage audit."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenoml.functions.columns import FEATURES, LABEL, all_features_valid, poisson_cdf, unit_hash
from oenoml.functions.current import delivery_order
from oenoml.operators import evaluation, training
from oenoml.plans import models
from oenoml.session import work_path
from oenoml.sources import keyed_table, model_store, uploads
from oenoml.sources.tables import output_path, publish, read_table


def _upload_key() -> F.Column:
    return F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))


def train_job(spark: SparkSession, data_dir: str, model_path: str | None = None,
              parallelism: int = 8, max_fit_rows: int | None = models.MAX_FIT_ROWS) -> DataFrame:
    """Train the quality classifier from the training and validation uploads.

    Parse by header name and quarantine bad lines (written under the work
    folder), balance then split by the line key, tune the forest over the
    grid, report holdout metrics and save the model with its feature order.
    Fails if either data set has no file."""
    path = model_path or work_path(spark, "models", "train_job")
    lines = read_table(spark, data_dir, "csv_lines").where(
        F.col("file_name").startswith("uploads/training/")
        | F.col("file_name").startswith("uploads/validation/"))
    present = {r["dataset"] for r in lines.select(
        uploads.dataset_of(F.col("file_name")).alias("dataset")).distinct().collect()}
    for needed in ("training", "validation"):
        if needed not in present:
            raise FileNotFoundError(f"no {needed} upload file")
    classified = uploads.classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = classified.where(F.col("reason").isNotNull())
        bad.select("file_name", "line_no", "reason", "line").write.mode("overwrite").parquet(
            output_path(spark, data_dir, "train_job_quarantine"))
        counts = {r["good"]: r["n"] for r in classified.groupBy(
            F.col("reason").isNull().alias("good")).agg(F.count("*").alias("n")).collect()}
        rows = (classified.where(F.col("reason").isNull() & F.col(LABEL).isNotNull())
                .withColumn("key", _upload_key()))
        trained = models.train_balanced_then_split(
            spark, rows, "key", models.read_grid(spark, data_dir),
            output_path(spark, data_dir, "train_job_report"), parallelism, max_fit_rows)
        model_store.save(trained.model, path, FEATURES, trained.classes)
    finally:
        classified.unpersist()
    report = {"rows_read": counts.get(True, 0), "bad_lines": counts.get(False, 0), **trained.sides}
    return models._report(spark, report, trained.best, trained.metrics,
                          ["rows_read", "bad_lines", "training_rows", "holdout_rows"])


def _quick_upload_model(spark: SparkSession, data_dir: str, path: str) -> None:
    """A default forest on the training and validation uploads, saved with
    its feature order, for scoring runs that are given no model."""
    rows = uploads.parse_uploads(read_table(spark, data_dir, "csv_lines")).where(
        F.col("dataset").isin("training", "validation") & F.col(LABEL).isNotNull())
    model = training.fit(training.forest(20, 5, 32, models.SEED),
                         training.prepare(rows, LABEL))
    model_store.save(model, path, FEATURES)


def predict_job(spark: SparkSession, data_dir: str, model_path: str | None = None,
                preview_rows: int = 20) -> DataFrame:
    """Score the test uploads with a saved model.

    The model type is read from its metadata before loading (other types
    stop the job); features are fed in the saved order.  The preview of the
    first lines and the accuracy / weighted F1 report are written next to
    the scored table.  Errors propagate."""
    if model_path is None:
        model_path = work_path(spark, "models", "predict_job")
        _quick_upload_model(spark, data_dir, model_path)
    model = model_store.load(spark, model_path)
    features = model_store.preparation(spark, model_path)["features"]
    rows = uploads.parse_uploads(read_table(spark, data_dir, "csv_lines")).where(
        F.col("dataset") == "test")
    scored = training.score(model, training.prepare(rows, None, features),
                            ["file_name", "line_no", LABEL])
    out = output_path(spark, data_dir, "predict_job")
    scored.write.mode("overwrite").parquet(out + "/scored")
    written = spark.read.parquet(out + "/scored")
    written.orderBy("file_name", "line_no").limit(preview_rows).write.mode("overwrite") \
        .parquet(out + "/preview")
    evaluation.evaluate_one(written).write.mode("overwrite").parquet(out + "/metrics")
    return written


def sample_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None,
                  batch: DataFrame | None = None) -> DataFrame:
    """Merge deliveries into the current-samples table, the latest delivery winning.

    By default the deliveries are the data folder's ``wine_samples`` and the
    table lives under the work folder, one table per data folder.  A merge
    rewrites only the key buckets that the deliveries fall into.  "Latest wins"
    is associative and idempotent, so batches may come in any order and a
    re-run or a retried merge gives the same table."""
    path = table_path or output_path(spark, data_dir, "current_samples")
    deliveries = batch if batch is not None else read_table(spark, data_dir, "wine_samples")
    keyed_table.merge(spark, path, deliveries, ["sample_id"], delivery_order(deliveries.columns))
    current = keyed_table.read(spark, path)
    return deliveries.limit(0) if current is None else current


def holdout_leakage_audit(spark: SparkSession, data_dir: str, seed: int = 42,
                          ratio: float = 0.8) -> DataFrame:
    """How much oversampling followed by a row-level random split leaks:
    per class, how many pool rows have copies on both sides and how many
    holdout copies have a twin in training.

    Copies follow a Poisson oversampler: every row once, plus a Poisson
    number of extra copies with mean (m - n) / n for a class of n rows
    (m the largest class).  Each copy then gets its own side from a hash of
    (key, copy number), as a row-level split would give it."""
    # Stored with its draw, which is compared with every entry of the class's table.
    pool = training.dealt(publish(models.eligible_pool(spark, data_dir).select("sample_id", LABEL, unit_hash(f"over:{seed}:", F.col("sample_id")).alias("_u")),
                                  output_path(spark, data_dir, "leakage_pool")))
    sizes = pool.groupBy(LABEL).agg(F.count("*").alias("n")).collect()
    largest = max((r["n"] for r in sizes), default=0)
    plan = []
    for r in sizes:
        mean = (largest - r["n"]) / r["n"]
        plan.append((r[LABEL], poisson_cdf(mean) if mean > 0 else []))
    plan_df = spark.createDataFrame(plan, f"{LABEL} int, cdf array<double>")
    rows = pool.join(F.broadcast(plan_df), LABEL)
    extra = F.size(F.filter(F.col("cdf"), lambda c: c <= F.col("_u")))
    copies = rows.withColumn("copies", extra + 1).drop("cdf", "_u")
    side = lambda copy: unit_hash(f"rowsplit:{seed}:", F.concat_ws(":", F.col("sample_id").cast("string"), copy.cast("string")))
    trained = F.filter(F.sequence(F.lit(0), F.col("copies") - 1), lambda copy: side(copy) < F.lit(ratio))
    per_row = copies.withColumn("in_training", F.size(trained)).withColumn("in_holdout", F.col("copies") - F.col("in_training"))
    leaked = (F.col("in_training") > 0) & (F.col("in_holdout") > 0)
    return per_row.groupBy(F.col(LABEL).alias("label")).agg(
        F.count("*").alias("rows"), F.sum("copies").cast("bigint").alias("copies"),
        F.sum("in_holdout").cast("bigint").alias("holdout_copies"),
        F.count(F.when(leaked, 1)).alias("leaked_rows"),
        F.sum(F.when(leaked, F.col("in_holdout")).otherwise(0)).cast("bigint")
        .alias("leaked_holdout_copies")).withColumn(
        "leaked_holdout_share", F.try_divide(F.col("leaked_holdout_copies").cast("double"),
                                             F.col("holdout_copies"))).orderBy("label")
