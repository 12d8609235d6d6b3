"""Streaming jobs resume from their checkpoint without losing or repeating rows."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from oenoml.streaming import jobs as streaming


def test_ingest_restart_writes_nothing_twice(spark, sf0001):
    run = "t-" + uuid.uuid4().hex[:8]
    first = streaming.sample_stream_ingest(spark, sf0001, run=run).count()
    again = streaming.sample_stream_ingest(spark, sf0001, run=run).count()
    distinct = spark.read.parquet(f"{sf0001}/wine_samples.parquet").distinct().count()
    assert first == again == distinct


def test_scoring_restart_appends_each_key_once(spark, sf0001):
    run = "t-" + uuid.uuid4().hex[:8]
    first = streaming.stream_scoring(spark, sf0001, run=run)
    n = first.count()
    again = streaming.stream_scoring(spark, sf0001, run=run)
    assert again.count() == n
    assert again.groupBy("sample_id", "received_at").count().where(F.col("count") > 1).count() == 0


def test_late_drop_counts_hours(spark, sf0001):
    out = streaming.stream_late_drop(spark, sf0001)
    assert set(out.columns) == {"hour_start", "hour_end", "quality", "rows"}


def _rows_at(spark, like, *rows):
    """One valid test row of ``like``, repeated with other values."""
    base = like.where("dataset = 'test' and quality is not null and alcohol > 0 and ph > 0").dropna(
        subset=["fixed_acidity", "density", "alcohol"]).orderBy("sample_id").limit(1)
    out = None
    for values in rows:
        row = base
        for name, value in values.items():
            row = row.withColumn(name, F.lit(value).cast(like.schema[name].dataType))
        out = row if out is None else out.union(row)
    return out


def test_rows_behind_the_watermark_are_dropped(spark, sf0001):
    samples = spark.read.parquet(f"{sf0001}/wine_samples.parquet")
    on_time = _rows_at(spark, samples, {"measured_at": "2024-05-01 10:10:00"}, {"measured_at": "2024-05-01 20:00:00"})
    next_file = _rows_at(spark, samples, {"measured_at": "2024-05-01 20:30:00"})
    # Ten o'clock is over when the last file arrives; 19:30 is late but within the delay.
    late = _rows_at(spark, samples, {"measured_at": "2024-05-01 10:20:00"}, {"measured_at": "2024-05-01 19:30:00"},
                    {"measured_at": "2024-05-02 20:00:00"})
    folder = _table_of_files(spark, "wine_samples", on_time, next_file, late)
    out = streaming.stream_late_drop(spark, folder, files_per_trigger=1)
    got = {(str(r["hour_start"]), r["rows"]) for r in out.collect()}
    assert got == {("2024-05-01 10:00:00", 1), ("2024-05-01 19:00:00", 1), ("2024-05-01 20:00:00", 2)}


def test_scoring_keeps_the_last_row_of_a_key_across_batches(spark, sf0001):
    samples = spark.read.parquet(f"{sf0001}/wine_samples.parquet")
    valid = samples.dropna(subset=[f.name for f in samples.schema if f.dataType.typeName() == "double"])
    low, high = (_rows_at(spark, valid, {"winery_id": 1, "quality": q}) for q in (4, 7))
    pool = samples.where("dataset != 'test'")
    for first, second in ((low, high), (high, low)):
        folder = _table_of_files(spark, "wine_samples", first.union(pool), second)
        scored = streaming.stream_scoring(spark, folder, files_per_trigger=1).collect()
        assert [r["quality"] for r in scored] == [7]


def _table_of_files(spark, table, *parts):
    """A data folder whose ``table`` is a directory with one Parquet file for
    each part, written one after the other, so a stream reading one file per
    trigger sees them in this order."""
    import os
    import tempfile
    import time
    folder = tempfile.mkdtemp(prefix="oenoml-stream-")
    target = os.path.join(folder, f"{table}.parquet")
    subs = [f"part{n}" for n in range(len(parts))]
    for sub, part in zip(subs, parts):
        part.coalesce(1).write.parquet(os.path.join(target, sub))
        time.sleep(1.1)
    # Flatten into one directory so the stream lists the part files.
    for sub in subs:
        for name in os.listdir(os.path.join(target, sub)):
            if name.endswith(".parquet"):
                os.rename(os.path.join(target, sub, name), os.path.join(target, f"{sub}-{name}"))
    return folder


def test_csv_lines_wait_for_a_header_that_arrives_later(spark, sf0001):
    import os
    from oenoml.sources import uploads
    lines = spark.read.parquet(os.path.join(sf0001, "csv_lines.parquet"))
    folder = _table_of_files(spark, "csv_lines",
                             lines.where("line_no > 1"), lines.where("line_no = 1"))
    run = "t-" + uuid.uuid4().hex[:8]
    streamed = streaming.stream_csv_ingest(spark, folder, run=run, files_per_trigger=1)
    expected = uploads.parse_uploads(lines)
    assert streamed.count() == expected.count()
    assert streamed.select("file_name", "line_no").exceptAll(
        expected.select("file_name", "line_no")).count() == 0
    bad = uploads.classify_lines(lines).where("reason is not null").select("file_name", "line_no", "reason", "line")
    held = streaming.csv_ingest_quarantine(spark, run).select(*bad.columns)
    assert held.count() == bad.count() > 0
    assert held.exceptAll(bad).count() == 0


def test_a_late_older_score_never_replaces_a_newer_one(spark, sf0001):
    import os
    from oenoml.plans import scores
    raw = spark.read.parquet(os.path.join(sf0001, "model_scores.parquet"))
    latest = F.max("scored_at").over(__import__("pyspark.sql").sql.Window.partitionBy("model_id", "sample_id"))
    tagged = raw.withColumn("_newest", F.col("scored_at") == latest)
    folder = _table_of_files(spark, "model_scores",
                             tagged.where("_newest").drop("_newest"),
                             tagged.where("NOT _newest").drop("_newest"))
    streamed = streaming.stream_model_metrics(spark, folder, files_per_trigger=1)
    batch = scores.model_metrics(spark, sf0001)
    got = {r.model_id: (r.rows, round(r.accuracy, 9)) for r in streamed.collect()}
    want = {r.model_id: (r.rows, round(r.accuracy, 9)) for r in batch.collect()}
    assert got == want


def test_scoring_covers_each_usable_test_key_once(spark, sf0001):
    from oenoml.plans.oracles import FEATURE_LIST
    from tests.compare import duck
    valid = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in FEATURE_LIST)
    con = duck(sf0001)
    try:
        expected = con.execute(
            "SELECT count(*) FROM (SELECT DISTINCT sample_id, received_at FROM wine_samples "
            f"WHERE dataset = 'test' AND {valid})").fetchall()[0][0]
    finally:
        con.close()
    scored = streaming.stream_scoring(spark, sf0001)
    assert scored.count() == expected
    assert scored.where(F.col("prediction").isNull()).count() == 0


def test_a_batch_updates_only_the_models_it_scores(spark, sf0001):
    import os
    from oenoml.plans import scores
    from oenoml.sources import keyed_table
    from oenoml.streaming.common import stream_dir
    raw = spark.read.parquet(os.path.join(sf0001, "model_scores.parquet"))
    one = raw.where("quality is not null").orderBy("model_id", "sample_id").limit(1)
    again = one.withColumn("scored_at", F.col("scored_at") + F.expr("interval 900 days")).withColumn("prediction", F.col("quality") + 1.0)
    folder = _table_of_files(spark, "model_scores", raw, again)
    run = "t-" + uuid.uuid4().hex[:8]
    streamed = {r.model_id: r for r in streaming.stream_model_metrics(spark, folder, run=run, files_per_trigger=1).collect()}
    held = keyed_table.read(spark, stream_dir(spark, "stream_model_metrics", run) + "/result").collect()
    touched = one.first().model_id
    assert {r.model_id for r in held if r.batch == 1} == {touched}
    for r in scores.model_metrics(spark, folder).collect():
        assert (streamed[r.model_id].rows, round(streamed[r.model_id].weighted_f1, 9)) == (r.rows, round(r.weighted_f1, 9))


def test_one_call_compares_the_scores_of_many_samples():
    import pandas as pd
    from oenoml.streaming.jobs import _score_changes

    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    def changes(*rows):
        batch = pd.DataFrame(rows, columns=["model_id", "sample_id", "at", "prediction", "quality"])
        found = pd.concat(_score_changes((0,), iter([batch[:2], batch[2:]]), state))
        counts = found.groupby(["model_id", "quality", "prediction"])["change"].sum()
        return {key: n for key, n in counts.items() if n}

    state = State()
    first = changes((1, 7, 10, 5.0, 5), (1, 8, 10, 6.0, 5), (2, 7, 10, 5.0, 5), (2, 8, 10, 5.0, None), (1, 7, 10, 4.0, 5))
    assert first == {(1, 5, 5.0): 1, (1, 5, 6.0): 1, (2, 5, 5.0): 1}
    # A later score replaces the counted one, an older one doesn't, and a repeat changes nothing.
    assert changes((1, 8, 20, 5.0, 5), (1, 7, 9, 6.0, 5), (2, 7, 10, 5.0, 5), (2, 6, 1, 3.0, 3)) == {
        (1, 5, 6.0): -1, (1, 5, 5.0): 1, (2, 3, 3.0): 1}
