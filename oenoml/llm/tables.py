"""Moving rows between the steps of an operator.

``stored`` cuts lineage through a written table in the shared folder.  The
packed exchange sends records, such as a hash and where it was found, to the
task that owns them: whole arrays travel as binary values, one per receiving
part, instead of one row per record.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenoml.session import remove_own_folder, work_path

PACKED = "part int, data binary"
# Records that a task gathers before it sends them on.
SEND_BYTES = 48 << 20
# A side of a join of at most this many rows of two numbers is broadcast.
BROADCAST_ROWS = 500_000
# Lets Spark delete the shuffle files of a query as soon as it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows that Spark hands to Python at once.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


class Scratch:
    """Tables that one run writes to the shared folder and drops when done.

    ``batch_rows`` bounds the rows that Python is handed at once while they are
    written, and so the memory that whole texts take on both sides."""

    def __init__(self, spark: SparkSession, name: str, batch_rows: int | None = None):
        self.spark, self.root, self.count = spark, work_path(spark, "llm", name, fresh=True), 0
        self.settings = {FREE_SHUFFLES: "true"} | ({BATCH_ROWS: str(batch_rows)} if batch_rows else {})

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back; lost executors can't undo it.

        Its shuffle files are deleted once it is written.  Those of counted or collected
        tables go only after the driver has collected their plans as garbage, so this
        asks it to."""
        self.spark.sparkContext._jvm.System.gc()
        self.count += 1
        path = f"{self.root}/{self.count:03d}"
        before = {name: self.spark.conf.get(name) for name in self.settings}
        try:
            for name, value in self.settings.items():
                self.spark.conf.set(name, value)
            df.write.parquet(path)
        finally:
            for name, value in before.items():
                self.spark.conf.set(name, value)
        out = self.spark.read.schema(df.schema).parquet(path)
        out.stored_at = path
        return out

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that ``store`` wrote in this run."""
        for table in tables:
            remove_own_folder(self.spark, table.stored_at)


def unused(df: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``df`` doesn't have, whatever its case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def parts_of(spark: SparkSession) -> int:
    """Parts of a packed exchange: one for each shuffle partition.  A task sends
    a row to every part, so more of them would only make smaller rows."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack(records: np.ndarray, route: np.ndarray, parts: int) -> pa.RecordBatch:
    """One row for each part that ``route`` sends any of the records to."""
    part = (route % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    records, part = records[order], part[order]
    begin = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])[: len(part)])
    # The sorted records are the values already, one part after another.
    offsets = pa.array(np.append(begin, len(part)) * records.itemsize, pa.int32())
    data = pa.Array.from_buffers(pa.binary(), len(begin), [None, offsets.buffers()[1], pa.py_buffer(records.view(np.uint8))])
    return pa.RecordBatch.from_arrays([pa.array(part[begin], pa.int32()), data], names=["part", "data"])


def _joined(held: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Records and routes of all pairs, which are let go."""
    out = [np.concatenate(arrays) for arrays in zip(*held)]
    held.clear()
    return out


def packed(found: Iterable[tuple[np.ndarray, np.ndarray]], parts: int) -> Iterator[pa.RecordBatch]:
    """Pack (records, route) pairs, many together, as Arrow batches."""
    held, size = [], 0
    for pair in found:
        held.append(pair)
        size += pair[0].nbytes
        if size >= SEND_BYTES:
            yield pack(*_joined(held), parts)
            size = 0
    if size:
        yield pack(*_joined(held), parts)


def received(batches: Iterable[pa.RecordBatch], dtype: np.dtype) -> np.ndarray:
    """All records that a task was sent."""
    data = [value.as_buffer() for batch in batches for value in batch.column("data")]
    return np.concatenate([np.frombuffer(x, dtype) for x in data]) if data else np.zeros(0, dtype)


def exchange(df: DataFrame, receive, schema: str) -> DataFrame:
    """Deal packed rows out by part and apply ``receive`` to each task's batches."""
    return df.repartition("part").mapInArrow(receive, schema)


def measured(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it has few enough rows; a larger
    one is shuffled, or split by adaptive execution where a key is hot."""
    return F.broadcast(df) if df.count() <= rows else df


def with_ids(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents whose id is in the one column of a stored table; a null id
    matches a null id."""
    wanted = wanted.toDF("wanted_id")
    return docs.join(measured(wanted), docs["doc_id"].eqNullSafe(F.col("wanted_id")), "left_semi")
