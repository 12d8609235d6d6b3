"""Merging deliveries into the current-samples table: order and repeats do not matter."""

from __future__ import annotations

import math
import os
import tempfile

from oenoml.functions.columns import unit_hash
from oenoml.plans import jobs
from oenoml.sources import keyed_table
from pyspark.sql import functions as F


def _rows(df):
    def plain(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v
    return sorted((tuple(plain(v) for v in r) for r in df.select(sorted(df.columns)).collect()),
                  key=repr)


def test_batches_in_any_order_and_repeated_give_one_table(spark, sf0001):
    deliveries = spark.read.parquet(os.path.join(sf0001, "wine_samples.parquet"))
    first = deliveries.where(unit_hash("batch:", F.col("received_at")) < 0.5)
    second = deliveries.where(unit_hash("batch:", F.col("received_at")) >= 0.5)
    one = jobs.sample_upsert(spark, sf0001, table_path=tempfile.mkdtemp(prefix="oenoml-up-") + "/t")
    forward = tempfile.mkdtemp(prefix="oenoml-up-") + "/t"
    jobs.sample_upsert(spark, sf0001, forward, first)
    jobs.sample_upsert(spark, sf0001, forward, second)
    ab = jobs.sample_upsert(spark, sf0001, forward, second)
    backward = tempfile.mkdtemp(prefix="oenoml-up-") + "/t"
    jobs.sample_upsert(spark, sf0001, backward, second)
    ba = jobs.sample_upsert(spark, sf0001, backward, first)
    assert one.count() == deliveries.select("sample_id").distinct().count()
    assert _rows(one) == _rows(ab) == _rows(ba)


def _files(path):
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns for folder, _, names in os.walk(path) for f in names if f.startswith("part-")}


def test_a_small_batch_rewrites_only_its_buckets(spark, sf0001):
    path = tempfile.mkdtemp(prefix="oenoml-up-") + "/t"
    whole = jobs.sample_upsert(spark, sf0001, path).count()
    deliveries = spark.read.parquet(os.path.join(sf0001, "wine_samples.parquet"))
    one = deliveries.orderBy("sample_id").limit(1).withColumns({"received_at": F.lit("2030-01-01").cast("timestamp"), "quality": F.lit(9)})
    before = _files(path + "/data")
    for turn in range(4):
        merged = jobs.sample_upsert(spark, sf0001, path, one.withColumn("notes", F.lit(f"turn {turn}")))
        after = _files(path + "/data")
        changed = {os.path.dirname(f) for f in after.keys() ^ before.keys()} | {os.path.dirname(f) for f in after.keys() & before.keys() if after[f] != before[f]}
        assert len({folder.rsplit("bucket=")[1] for folder in changed}) == 1
        assert merged.count() == whole and merged.where("quality = 9 and notes = 'turn 3'").count() == (turn == 3)
        before = after
    # At most two versions of a bucket are kept, however many merges there were.
    assert len(after) <= len({f.rsplit("bucket=")[1] for f in after}) + 1


def test_a_stopped_merge_changes_nothing(spark, sf0001):
    path = tempfile.mkdtemp(prefix="oenoml-up-") + "/t"
    before = _rows(jobs.sample_upsert(spark, sf0001, path))
    batch = spark.read.parquet(os.path.join(sf0001, "wine_samples.parquet")).withColumn("quality", F.lit(1))
    broken = batch.withColumn("quality", F.when(F.rand(1) < 2, F.raise_error(F.lit("stopped"))).cast("int"))
    try:
        jobs.sample_upsert(spark, sf0001, path, broken)
    except Exception as error:
        assert "stopped" in str(error)
    else:
        raise AssertionError("the merge should have failed")
    assert _rows(keyed_table.read(spark, path)) == before


def test_an_empty_batch_makes_an_empty_table(spark, sf0001):
    deliveries = spark.read.parquet(os.path.join(sf0001, "wine_samples.parquet"))
    found = jobs.sample_upsert(spark, sf0001, tempfile.mkdtemp(prefix="oenoml-up-") + "/t", deliveries.limit(0))
    assert found.columns == deliveries.columns and found.isEmpty()
