"""Stream sources, checkpoints and sinks shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oenoml.session import work_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk,
    checkpointed incrementally) unless the session already chose a store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def read_stream(spark: SparkSession, data_dir: str, table: str,
                files_per_trigger: int | None = None) -> DataFrame:
    """A table of the data folder read as a file stream with its batch schema."""
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    # A table stored as one file: watch its folder for that file name.
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)


def _is_directory(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(target) and fs.getFileStatus(target).isDirectory()


def was_written(spark: SparkSession, path: str) -> bool:
    """Whether a job has finished writing a table to this folder."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def stream_dir(spark: SparkSession, name: str, run: str | None = None) -> str:
    """Folder holding a stream's checkpoint and sinks.  The same ``run``
    name resumes from the saved progress; a new one starts afresh."""
    return work_path(spark, "streams", name, run) if run else work_path(spark, "streams", name, fresh=True)


def run_to_end(writer) -> None:
    """Process everything available now, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
