"""Metrics from confusion counts agree with MLlib's evaluator."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from oenoml.operators import evaluation

PAIRS = [(5, 5), (5, 5), (5, 5), (5, 6), (5, 6), (6, 6), (6, 6), (6, 6), (7, 7), (7, 4), (8, 6)]


def _scored(spark):
    return spark.createDataFrame([(float(a), float(b)) for a, b in PAIRS],
                                 "quality double, prediction double")


def test_hand_computed_values(spark):
    row = evaluation.evaluate(_scored(spark), []).first()
    assert row.rows == 11
    assert math.isclose(row.accuracy, 7 / 11)
    assert round(row.weighted_f1, 6) == 0.643939


def test_agrees_with_mllib(spark):
    df = _scored(spark)
    row = evaluation.evaluate(df, []).first()
    for metric, value in (("accuracy", row.accuracy), ("f1", row.weighted_f1)):
        ev = MulticlassClassificationEvaluator(labelCol="quality", predictionCol="prediction",
                                               metricName=metric)
        assert math.isclose(ev.evaluate(df), value, rel_tol=1e-12)


def test_weights_count_rows_several_times(spark):
    df = spark.createDataFrame([(1.0, 1.0, 3), (1.0, 2.0, 1)], "quality double, prediction double, w int")
    assert evaluation.evaluate(df, [], weight="w").first().accuracy == 0.75


def test_empty_input_gives_null_metrics(spark):
    row = evaluation.evaluate_one(_scored(spark).where("quality < 0")).first()
    assert row.rows == 0 and row.accuracy is None and row.weighted_f1 is None


def test_per_class_counts(spark):
    got = {r["class"]: r for r in evaluation.per_class(_scored(spark), []).collect()}
    assert (got[8].support, got[8].predicted, got[8].precision) == (1, 0, None)
    assert (got[4].support, got[4].recall, got[4].f1) == (0, None, 0.0)
    assert got[6].hits == 3 and got[6].predicted == 6
