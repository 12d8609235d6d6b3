"""Streaming ingest, scoring and running aggregates.

Every function returns the job's result table, read back from its sink
after the stream has processed all available input.  Pass the same ``run``
name to resume a job from its checkpoint; by default each call starts a
new run folder under the shared work folder.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenoml.functions.columns import FEATURES, LABEL, all_features_valid, utc_date
from oenoml.operators import evaluation, training
from oenoml.sources import keyed_table, model_store, uploads
from oenoml.streaming.common import read_stream, run_to_end, stream_dir, use_rocksdb_state, was_written

# Result tables have a row per model, or per day and class.
RESULT_BUCKETS = 8
# Groups that counted scores are kept in: enough for a billion scores at some MB each.  A
# run's saved progress holds only for the number that it began with.
SCORE_GROUPS = 4096
SCORE = np.dtype([("model_id", "i8"), ("sample_id", "i8"), ("at", "i8"), ("prediction", "f8"), (LABEL, "i4")])


def sample_stream_ingest(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Land wine_samples, read as a stream, without repeated full rows.

    Deduplication state is keyed by the whole row (nulls equal nulls, NaN
    equals NaN) and kept in the checkpointed state store; the file sink
    commits each batch once, so restarts neither lose nor duplicate rows.
    Corrections and late rows are distinct rows and are all kept."""
    use_rocksdb_state(spark)
    base = stream_dir(spark, "sample_stream_ingest", run)
    rows = read_stream(spark, data_dir, "wine_samples")
    deduped = rows.dropDuplicates()
    run_to_end(deduped.writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", base + "/checkpoint").option("path", base + "/landing"))
    return spark.read.parquet(base + "/landing")


def stream_class_counts(spark: SparkSession, data_dir: str, run: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Running count of distinct delivered rows per UTC arrival day and quality.

    Rows are deduplicated on the full row in state, then counted in a
    stateful aggregation.  Each batch hands on the counts that it changed, which
    are merged into the result table; counts only grow, so the largest is the
    newest and a replayed batch changes nothing."""
    use_rocksdb_state(spark)
    base = stream_dir(spark, "stream_class_counts", run)
    rows = read_stream(spark, data_dir, "wine_samples", files_per_trigger).dropDuplicates()
    counts = rows.groupBy(utc_date(F.col("received_at")).alias("day"), LABEL).agg(
        F.count("*").alias("rows"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        keyed_table.merge(batch.sparkSession, base + "/result", batch, ["day", LABEL], [F.col("rows").desc()], RESULT_BUCKETS)

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(publish)
               .option("checkpointLocation", base + "/checkpoint"))
    return keyed_table.read(spark, base + "/result")


def _score_changes(key: tuple, batches, state):
    """What a batch changes in the models' counts: of each sample with a new counted
    score, the one that counted before goes and the latest comes.  Of scores at one time
    the one with the greater prediction, then quality, counts.

    A group holds many samples, so that Python and the state store are called once for
    all of them."""
    before = np.frombuffer(state.get[0] if state.exists else b"", SCORE)
    latest = before
    for batch in batches:
        new = np.empty(len(batch), SCORE)
        for name in SCORE.names:
            new[name] = batch[name].fillna(-1) if name == LABEL else batch[name]
        rows = np.concatenate([latest, new])
        rows = rows[np.lexsort([rows[name] for name in reversed(SCORE.names)])]
        last = np.ones(len(rows), bool)
        last[:-1] = (rows["model_id"][1:] != rows["model_id"][:-1]) | (rows["sample_id"][1:] != rows["sample_id"][:-1])
        latest = rows[last]
    state.update((latest.tobytes(),))
    # Samples stay once they are in, and both tables are in order: where the old rows are now.
    old = np.zeros(len(latest), bool)
    if len(before):
        ids = pd.MultiIndex.from_arrays([before["model_id"], before["sample_id"]])
        old = pd.MultiIndex.from_arrays([latest["model_id"], latest["sample_id"]]).isin(ids)
    changed = ~old
    changed[old] = latest[old] != before
    gone = before[changed[old]]
    sides = pd.DataFrame(np.concatenate([latest[changed], gone])[["model_id", LABEL, "prediction"]])
    sides["change"] = np.repeat([1, -1], [changed.sum(), len(gone)])
    yield sides[sides[LABEL] >= 0]


def stream_model_metrics(spark: SparkSession, data_dir: str, run: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Every model's accuracy and weighted F1, kept current as scores stream in.

    State holds the counted score of each (model, sample), so a later re-score
    replaces an earlier one and a late older score never does.  The pairs are dealt
    over ``SCORE_GROUPS`` groups, whose scores are compared at once.  A batch passes on
    only the changes; they are added to the counts of the models concerned, and
    only these models' rows are merged into the result table.  Each row also keeps
    the counts from before its last batch: a replayed batch starts from them."""
    use_rocksdb_state(spark)
    base = stream_dir(spark, "stream_model_metrics", run)
    result = base + "/result"
    number = lambda value: F.coalesce(value, F.lit(-2**63))
    scores = read_stream(spark, data_dir, "model_scores", files_per_trigger).where("model_id is not null").select(
        F.pmod(F.xxhash64("model_id", "sample_id"), F.lit(SCORE_GROUPS)).alias("group"), "model_id",
        number(F.col("sample_id")).alias("sample_id"), number(F.unix_micros("scored_at")).alias("at"), "prediction", LABEL)
    changes = scores.groupBy("group").applyInPandasWithState(
        _score_changes, "model_id long, quality int, prediction double, change long", "scores binary", "update", "NoTimeout")
    cells = "array<struct<quality: int, prediction: double, rows: bigint>>"

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = batch.groupBy("model_id", LABEL, "prediction").agg(F.sum("change").alias("rows")).persist()
        held = keyed_table.read(batch.sparkSession, result)
        try:
            both = changed
            if held is not None:
                counts = F.when(F.col("batch") == batch_id, F.col("before")).otherwise(F.col("counts"))
                old = held.join(changed.select("model_id").distinct(), "model_id", "left_semi").select("model_id", F.inline(counts))
                both = changed.unionByName(old)
            both = both.groupBy("model_id", LABEL, "prediction").agg(F.sum("rows").alias("rows")).where("rows != 0")
            kept = lambda df, name: df.groupBy("model_id").agg(F.collect_list(F.struct(LABEL, "prediction", "rows")).cast(cells).alias(name))
            metrics = evaluation.metrics_from_counts(evaluation.class_counts(both, ["model_id"]), ["model_id"])
            new = changed.select("model_id").distinct().join(kept(both, "counts"), "model_id", "left").join(metrics, "model_id", "left")
            new = new.join(kept(old, "before"), "model_id", "left") if held is not None else new.withColumn("before", F.lit(None).cast(cells))
            new = new.select("model_id", "rows", "accuracy", "weighted_f1", F.lit(batch_id).cast("long").alias("batch"), "counts", "before")
            keyed_table.merge(batch.sparkSession, result, new, ["model_id"], [F.col("batch").desc()], RESULT_BUCKETS)
        finally:
            changed.unpersist()

    run_to_end(changes.writeStream.outputMode("update").foreachBatch(publish)
               .option("checkpointLocation", base + "/checkpoint"))
    return keyed_table.read(spark, result).where("rows > 0").select("model_id", "rows", "accuracy", "weighted_f1")


def stream_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None,
                   run: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Score arriving usable test rows, one prediction per (sample_id, received_at).

    The model is loaded once, by the type its metadata names.  Each batch
    scores one row per key (the last in full-row order) and appends it, with
    the row itself, to a folder named by the batch id, so a replayed batch
    replaces its own output.  Rows that share a key can arrive in different
    batches; reading the result picks the last of them, as one batch would.
    Without ``model_path`` a forest is fitted on the training pool and saved
    with the run, and a resumed run goes on with it."""
    from oenoml.plans.models import SEED, _prepared, eligible_pool

    base = stream_dir(spark, "stream_scoring", run)
    if model_path is None:
        model_path = base + "/model"
        if not was_written(spark, f"{model_path}/{model_store.PREPARATION}"):
            model = training.fit(training.forest(20, 5, 32, SEED),
                                 _prepared(eligible_pool(spark, data_dir), ["sample_id", LABEL]))
            model_store.save(model, model_path, FEATURES)
    model = model_store.load(spark, model_path)
    features = model_store.preparation(spark, model_path)["features"]
    out = base + "/scored"
    rows = read_stream(spark, data_dir, "wine_samples", files_per_trigger).where(
        (F.col("dataset") == "test") & all_features_valid(features))
    key, row = ["sample_id", "received_at"], F.struct(*rows.columns).alias("row")

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        pick = batch.groupBy(*key).agg(F.max(row).alias("row")).select("row", "row.*")
        scored = training.score(model, training.prepare(pick, None, features), [*key, "row"])
        scored.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    run_to_end(rows.writeStream.foreachBatch(score_batch)
               .option("checkpointLocation", base + "/checkpoint"))
    last = spark.read.parquet(out).groupBy(*key).agg(F.max(F.struct("row", "prediction")).alias("last"))
    return last.select(*key, f"last.row.{LABEL}", "last.prediction")


def stream_csv_ingest(spark: SparkSession, data_dir: str, run: str | None = None,
                      buckets: int = 64, files_per_trigger: int | None = None) -> DataFrame:
    """Parse upload lines read as a stream into typed rows and a quarantine.

    Lines land in a table by batch and bucket of files (replayed batches
    overwrite their own folder).  The buckets that a batch touches are
    parsed again from all their landed lines, so data lines that arrived
    before their header become typed rows once it arrives.  Each batch
    writes these buckets anew and leaves the others unread; the result is
    the newest version of every bucket.  ``csv_ingest_quarantine`` reads the
    other lines of a run."""
    base = stream_dir(spark, "stream_csv_ingest", run)
    landing = base + "/landing"
    lines = read_stream(spark, data_dir, "csv_lines", files_per_trigger)
    bucket = F.pmod(F.xxhash64("file_name"), F.lit(buckets)).cast("int")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite") \
            .partitionBy("bucket").parquet(f"{landing}/batch={batch_id}")
        landed = _landed(spark, base)
        touched = [r["bucket"] for r in landed.where(F.col("batch") == batch_id)
                   .select("bucket").distinct().collect()]
        held = landed.where(F.col("bucket").isin(touched)).select("file_name", "line_no", "line")
        classified = uploads.classify_lines(held).withColumn("bucket", bucket).persist()
        try:
            classified.where(F.col("reason").isNull()).select(
                "bucket", "file_name", "line_no", "dataset", *FEATURES, LABEL) \
                .write.mode("overwrite").parquet(f"{base}/typed/batch={batch_id}")
            classified.where(F.col("reason").isNotNull()).select(
                "bucket", "file_name", "line_no", "reason", "line") \
                .write.mode("overwrite").parquet(f"{base}/quarantine/batch={batch_id}")
        finally:
            classified.unpersist()

    run_to_end(lines.writeStream.foreachBatch(ingest)
               .option("checkpointLocation", base + "/checkpoint"))
    return _newest(spark, base, "typed")


def csv_ingest_quarantine(spark: SparkSession, run: str) -> DataFrame:
    """The lines that ``stream_csv_ingest`` could not parse in a run, with reasons."""
    return _newest(spark, stream_dir(spark, "stream_csv_ingest", run), "quarantine")


def _landed(spark: SparkSession, base: str) -> DataFrame:
    """All landed upload lines, with their batch and bucket as partitions."""
    return spark.read.schema("file_name string, line_no int, line string, batch long, bucket int") \
        .parquet(base + "/landing")


def _newest(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Each bucket as the last batch that touched it wrote it, be it empty."""
    newest = _landed(spark, base).groupBy("bucket").agg(F.max("batch").alias("batch"))
    return spark.read.parquet(f"{base}/{table}").join(
        F.broadcast(newest), ["bucket", "batch"], "left_semi").drop("bucket", "batch")


def stream_late_drop(spark: SparkSession, data_dir: str, delay: str = "2 hours",
                     run: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Hourly counts per quality class by measurement time, with a
    watermark on measurement time: rows arriving more than ``delay``
    behind the latest measurement seen are dropped, and each hour is
    emitted once, when the watermark passes its end.  The watermark moves
    between batches; ``files_per_trigger`` bounds the files of one batch."""
    use_rocksdb_state(spark)
    base = stream_dir(spark, "stream_late_drop", run)
    rows = read_stream(spark, data_dir, "wine_samples", files_per_trigger).withWatermark("measured_at", delay)
    counts = rows.groupBy(F.window("measured_at", "1 hour").alias("w"), LABEL).agg(
        F.count("*").alias("rows"))
    flat = counts.select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"),
                         LABEL, "rows")
    run_to_end(flat.writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", base + "/checkpoint").option("path", base + "/result"))
    return spark.read.parquet(base + "/result")
