"""Every query with reference SQL returns what the SQL states, on the
sf0.01 tables and on the small tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from oenoml.plans import jobs, samples, scores, uploads
from oenoml.plans.oracles import oracle_queries
from oenoml.streaming import jobs as streaming
from tests.compare import compare, run_sql

QUERIES = {
    **{n: getattr(samples, n) for n in (
        "row_count", "class_filter", "numeric_label", "label_mapping", "index_label",
        "assemble_features", "feature_validation", "class_distribution", "balance_plan",
        "class_distribution_by_dataset", "class_distribution_by_color", "oversample",
        "balance_report", "train_test_split", "sample_with_replacement", "feature_profile",
        "feature_correlation", "feature_drift", "duplicate_deliveries", "late_samples",
        "daily_intake", "monthly_quality_trend", "lab_quality_summary",
        "winery_quality_summary", "top_wineries")},
    **{n: getattr(scores, n) for n in (
        "model_evaluation", "accuracy", "weighted_f1", "evaluate", "confusion_matrix",
        "per_class_metrics", "prediction_preview", "prediction_distribution",
        "model_calibration", "metrics_by_color", "metrics_by_region", "model_disagreement",
        "model_leaderboard", "model_metadata", "model_versions", "current_models",
        "unsupported_models", "current_model_metrics", "model_param_summary",
        "unscored_samples", "model_accuracy_by_month", "high_quality_ranking")},
    **{n: getattr(uploads, n) for n in (
        "csv_ingest", "csv_quarantine", "prepare_table", "union_all", "multi_file_load",
        "clean_headers", "csv_header_profile", "csv_file_summary", "csv_scan",
        "quarantine_reasons")},
    "sample_upsert": jobs.sample_upsert,
}

STREAMING = {
    "sample_stream_ingest": streaming.sample_stream_ingest,
    "stream_class_counts": streaming.stream_class_counts,
    "stream_model_metrics": streaming.stream_model_metrics,
    "stream_csv_ingest": streaming.stream_csv_ingest,
}


def _check(spark, data_dir, name, fn):
    df = fn(spark, data_dir)
    sql = oracle_queries()[name]
    problem = compare(df.collect(), run_sql(data_dir, sql), df.columns)
    assert problem is None, f"{name}: {problem}"


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, sf001, name):
    _check(spark, sf001, name, QUERIES[name])


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name, QUERIES[name])


@pytest.mark.parametrize("name", sorted(STREAMING))
def test_stream_final_result_matches_sql(spark, sf001, name):
    _check(spark, sf001, name, STREAMING[name])
