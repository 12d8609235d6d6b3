"""A table with one row per key that is merged into, not rewritten.

Keys are dealt over buckets by a hash.  A merge reads and writes only the buckets that
the new rows fall into.  Each bucket has two slots: a merge fills the one that is not in
use, and then a new manifest names it, so readers never see half a merge, a stopped one
changes nothing, and storage stays within two versions of the table.  The manifest has
two slots as well, of which the newest complete one counts.  Only one job may merge at a
time, and a table that was read is good until the second merge after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenoml.functions.current import latest_per_key

# Buckets of a new table.  It keeps them; a bucket should fit in a few tasks' memory.
BUCKETS = 32
MANIFEST = "version long, buckets int, bucket int, slot int, schema string"


def _complete(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def manifest(spark: SparkSession, path: str) -> list:
    """A row per bucket that has data, naming its slot; empty for a new table."""
    found = [spark.read.schema(MANIFEST).parquet(f"{path}/manifest/{slot}").collect() for slot in (0, 1) if _complete(spark, f"{path}/manifest/{slot}")]
    return max(filter(None, found), key=lambda rows: rows[0].version, default=[])


def _read(spark: SparkSession, path: str, rows: list) -> DataFrame | None:
    if not rows:
        return None
    return spark.read.schema(rows[0].schema).parquet(*[f"{path}/data/slot={r.slot}/bucket={r.bucket}" for r in rows])


def read(spark: SparkSession, path: str) -> DataFrame | None:
    """The table as the last merge left it; None if there was none."""
    return _read(spark, path, manifest(spark, path))


def merge(spark: SparkSession, path: str, rows: DataFrame, keys: list[str], order: list, buckets: int = BUCKETS) -> list[int]:
    """Merge ``rows``: of all rows with a key, new or old, the first in ``order`` stays.

    Returns the buckets that were written.  Merging rows again changes nothing."""
    before = manifest(spark, path)
    buckets = before[0].buckets if before else buckets
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    touched = sorted(r[0] for r in rows.select(bucket.alias("bucket")).distinct().collect())
    if not touched:
        return []
    slot = {r.bucket: r.slot for r in before}
    held = _read(spark, path, [r for r in before if r.bucket in touched])
    merged = (rows if held is None else held.unionByName(rows)).withColumn("bucket", bucket).repartition("bucket")
    # Every touched bucket goes to the slot that it doesn't use.
    free = F.array(*[F.lit(1 - slot.get(b, 1)) for b in range(buckets)])[F.col("bucket")]
    (latest_per_key(merged, ["bucket", *keys], order).withColumn("slot", free)
     .write.partitionBy("slot", "bucket").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{path}/data"))
    slot |= {b: 1 - slot.get(b, 1) for b in touched}
    version = before[0].version + 1 if before else 0
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    (spark.createDataFrame([(version, buckets, b, s, schema) for b, s in sorted(slot.items())], MANIFEST).coalesce(1)
     .write.mode("overwrite").parquet(f"{path}/manifest/{version % 2}"))
    return touched
