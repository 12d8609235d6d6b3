"""What the steps of an operator leave behind."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from oenoml.llm.tables import FREE_SHUFFLES, Scratch, packed, received


def _shuffle_bytes(spark) -> int:
    """Shuffle files that this session's disk manager holds."""
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(i).length() for i in range(files.length()) if files.apply(i).getName().startswith("shuffle_"))


def test_stored_tables_leave_no_shuffle_files(spark):
    """The plan is still referred to, so garbage collection can't free its files."""
    spark.sparkContext._jvm.System.gc()
    before, setting = _shuffle_bytes(spark), spark.conf.get(FREE_SHUFFLES)
    rows = spark.range(2_000_000).select("id", F.xxhash64("id").alias("x")).repartition(4, "x")
    stored = Scratch(spark, "tables_test").store(rows)
    assert _shuffle_bytes(spark) <= before
    assert stored.count() == 2_000_000 and rows.count() == 2_000_000
    assert spark.conf.get(FREE_SHUFFLES) == setting


def test_packing_copies_records_few_times():
    """Every part gets its records in order, and a task holds them about three times at most."""
    pair = np.dtype([("a", "<u8"), ("b", "<u8"), ("c", "<u8")])

    def found():
        for start in range(0, 1_000_000, 100_000):
            records = np.zeros(100_000, dtype=pair)
            records["a"] = np.arange(start, start + 100_000)
            yield records, records["a"] % np.uint64(7)

    tracemalloc.start()
    batches = list(packed(found(), 5))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3.2 * 1_000_000 * pair.itemsize
    rows = {row["part"]: row["data"] for batch in batches for row in batch.to_pylist()}
    for part, data in rows.items():
        assert np.frombuffer(data, pair)["a"].tolist() == [n for n in range(1_000_000) if n % 7 % 5 == part]
    assert sorted(rows) == list(range(5)) and len(received(batches, pair)) == 1_000_000


def test_python_is_handed_few_rows_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)])], names=["n"])

    stored = Scratch(spark, "tables_test", 10).store(spark.range(100).coalesce(1).mapInArrow(sizes, "n long"))
    assert [r.n for r in stored.collect()] == [10] * 10
