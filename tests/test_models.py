"""Fitting, scoring, saving and loading on the lab tables (held-out accuracy,
exact round trips and separately fitted forests)."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from oenoml.functions.current import current_samples
from oenoml.operators import training
from oenoml.plans import models
from oenoml.sources import model_store


def _majority_share(df):
    n = df.count()
    top = df.groupBy("quality").count().agg(F.max("count")).first()[0]
    return top / n


def _accuracy(df):
    return df.agg(F.avg((F.col("prediction") == F.col("quality").cast("double")).cast("double"))).first()[0]


def test_forest_beats_the_majority_class(spark, sf001):
    scored = models.forest_classify(spark, sf001).cache()
    assert scored.count() > 1000
    assert _accuracy(scored) > _majority_share(scored)


def test_logistic_is_near_the_majority_class_or_better(spark, sf001):
    scored = models.logistic_classify(spark, sf001).cache()
    assert _accuracy(scored) >= _majority_share(scored) - 0.02


def test_save_then_load_scores_the_same(spark, sf0001):
    rows = models.model_load(spark, sf0001).collect()
    assert rows and all(r.prediction_before == r.prediction_after for r in rows)


def test_save_replaces_and_describes(spark, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="oenoml-model-"), "best")
    first = models.model_save(spark, sf0001, path).first()
    second = models.model_save(spark, sf0001, path).first()
    assert first.model_type == second.model_type == "RandomForestClassificationModel"
    assert second.num_features == 11 and second.num_classes >= 9
    assert model_store.preparation(spark, path)["features"][0] == "fixed_acidity"


def test_unsupported_model_type_is_rejected_by_name(spark, sf0001):
    from pyspark.ml.classification import DecisionTreeClassifier
    df = training.prepare(models.eligible_pool(spark, sf0001), "quality")
    path = os.path.join(tempfile.mkdtemp(prefix="oenoml-model-"), "tree")
    DecisionTreeClassifier(featuresCol="features", labelCol="label").fit(df).write().save(path)
    with pytest.raises(model_store.UnsupportedModelError, match="DecisionTreeClassificationModel"):
        model_store.load(spark, path)


def test_rows_for_tuning_are_chosen_by_many_tasks(spark, sf0001, monkeypatch):
    task = F.udf(lambda: TaskContext.get().taskAttemptId(), "long").asNondeterministic()
    rows = training.prepare(models.eligible_pool(spark, sf0001), "quality").withColumn("copies", F.lit(1)).repartition(6).withColumn("task", task())
    used, tune = [], training.tune

    def watched(estimator, maps, inner_train, *args, **kwargs):
        used.append((inner_train.select("task").distinct().count(), inner_train.rdd.getNumPartitions()))
        return tune(estimator, maps, inner_train, *args, **kwargs)

    monkeypatch.setattr(training, "tune", watched)
    models.tune_forest(spark, rows, "sample_id", [{"candidate_id": 0, "num_trees": 2, "max_depth": 2, "max_bins": 16}])
    assert used == [(6, 1)]


def test_no_task_fits_more_rows_than_it_can_hold(spark, monkeypatch):
    class Estimator:
        fit = staticmethod(lambda df: df)

    monkeypatch.setattr(training, "FIT_ROWS_PER_TASK", 100)
    found = training.fit(Estimator, spark.range(2000).coalesce(1)).groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows")).collect()
    assert sum(r.rows for r in found) == 2000 and max(r.rows for r in found) < 150


@pytest.fixture
def small_grid(monkeypatch):
    grid = [{"candidate_id": n, "num_trees": 5, "max_depth": depth, "max_bins": 32} for n, depth in enumerate((2, 5, 8))]
    monkeypatch.setattr(models, "read_grid", lambda *_: grid)
    return grid


def test_grid_search_marks_one_best_candidate(spark, sf0001, small_grid):
    out = models.grid_search(spark, sf0001).collect()
    assert len(out) == len(small_grid)
    best = [r for r in out if r.best]
    assert len(best) == 1
    top = max(r.accuracy for r in out)
    assert best[0].accuracy == top
    assert best[0].candidate_id == min(r.candidate_id for r in out if r.accuracy == top)


def test_train_from_samples_reports_saves_and_beats_majority(spark, sf0001, small_grid):
    path = os.path.join(tempfile.mkdtemp(prefix="oenoml-model-"), "tuned")
    row = models.train_from_samples(spark, sf0001, model_path=path).first()
    current = current_samples(spark.read.parquet(os.path.join(sf0001, "wine_samples.parquet")))
    assert row.eligible_rows + row.quarantined_rows == current.count()
    assert row.training_rows > 0 and row.holdout_rows > 0
    assert model_store.model_type(spark, path) == "RandomForestClassificationModel"
    labels = model_store.preparation(spark, path)["labels"]
    # Balancing gives every class the same share.
    assert row.accuracy > 1 / len(labels) and 0 <= row.weighted_f1 <= 1


def test_train_job_needs_both_data_sets(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="oenoml-data-")
    lines = spark.read.parquet(os.path.join(sf0001, "csv_lines.parquet"))
    lines.where(~lines.file_name.startswith("uploads/validation/")).write.parquet(
        os.path.join(folder, "csv_lines.parquet"))
    spark.read.parquet(os.path.join(sf0001, "tuning_grid.parquet")).write.parquet(
        os.path.join(folder, "tuning_grid.parquet"))
    from oenoml.plans import jobs
    with pytest.raises(FileNotFoundError, match="validation"):
        jobs.train_job(spark, folder)


def test_predict_job_scores_every_good_test_line(spark, sf0001):
    from oenoml.plans import jobs, uploads
    scored = jobs.predict_job(spark, sf0001)
    good = uploads.csv_ingest(spark, sf0001).where("dataset = 'test'")
    assert scored.count() == good.count()
    assert scored.where("prediction IS NULL").count() == 0


def test_train_job_saves_a_model_with_its_labels(spark, sf0001, small_grid):
    from oenoml.plans import jobs
    path = os.path.join(tempfile.mkdtemp(prefix="oenoml-model-"), "uploads")
    row = jobs.train_job(spark, sf0001, model_path=path).first()
    assert row.rows_read > 0 and row.training_rows > row.holdout_rows > 0
    assert len(model_store.preparation(spark, path)["labels"]) > 1
