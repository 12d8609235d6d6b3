"""Access to the Parquet tables of a data folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from oenoml.session import work_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def collect_bounded(df: DataFrame, limit: int) -> list | None:
    """Collect a small summary to the driver, or None if it has more than
    ``limit`` rows.  Used before broadcasting per-class tables so that what is
    broadcast has a checked size."""
    rows = df.limit(limit + 1).collect()
    return None if len(rows) > limit else rows


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a query over ``data_dir`` keeps its written table ``name``:
    under the work folder, one folder per data folder, so re-running over
    the same data replaces the same table."""
    tag = hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, "tables", name, tag)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder under ``path`` and return the written table,
    so callers read what was stored and earlier results stay readable."""
    path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
