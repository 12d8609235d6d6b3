"""Global order of rows without sorting a table, or a group, in one task.

Rows are dealt out by ranges of the sort columns, so each task holds a stretch of the
order.  Ranks within a stretch plus the sizes of the stretches before it, a table of one
row for each group and stretch, give every row its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked(df: DataFrame, order: list[str], store, group: list[str] | None = None, weight: str | None = None,
           name: str = "place") -> DataFrame:
    """Add ``name``, the number of rows before each one in ``order`` within its group.

    With ``weight`` a row stands for that many equal ones.  ``store`` writes a table and
    returns it as read back: ranges are drawn from samples, so the ranks must not be
    worked out from a second, different deal."""
    group = group or []
    size = F.col(weight) if weight else F.lit(1)
    dealt = store(df.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    stretches = dealt.groupBy(*group, "_range").agg(F.sum(size).alias("_size")).withColumn(
        "_before", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    within = Window.partitionBy(*group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("_within", F.coalesce(F.sum(size).over(within), F.lit(0)))
    stretches = stretches.select(*[F.col(c).alias(f"_{c}") for c in group], F.col("_range").alias("_stretch"), "_before")
    same = F.col("_range") == F.col("_stretch")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return placed.join(stretches, same).select(*df.columns, (F.col("_before") + F.col("_within")).alias(name))


def quartiles(values: DataFrame, group: list[str], value: str, store, wanted: dict[str, int] | None = None) -> DataFrame:
    """The exact quartiles of each group, ``q1`` and ``q3`` unless ``wanted`` names others
    by their number of quarters: the values at 0.25, 0.5 or 0.75 of the way from the first
    to the last in order, linear between neighbours."""
    wanted = wanted or {"q1": 1, "q3": 3}
    counts = values.groupBy(*group, value).agg(F.count("*").alias("_n"))
    placed = ranked(counts, [value], store, group, "_n", "_from")
    totals = placed.groupBy(*group).agg(F.sum("_n").alias("_total"))
    totals = totals.select(*[F.col(c).alias(f"_{c}") for c in group], "_total")
    same = F.lit(True)
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    rows = placed.join(totals, same)
    at = lambda k: F.max(F.when((F.col("_from") <= k) & (k < F.col("_from") + F.col("_n")), F.col(value)))
    aggs = []
    for name, quarters in wanted.items():
        steps = quarters * (F.col("_total") - 1)
        low = F.floor(steps / 4)
        aggs += [at(low).alias(f"_{name}_low"), at(F.least(low + 1, F.col("_total") - 1)).alias(f"_{name}_high"),
                 F.max(steps % 4 / 4).alias(f"_{name}_part")]
    out = rows.groupBy(*group).agg(*aggs)
    return out.select(*group, *[(F.col(f"_{q}_low") + F.col(f"_{q}_part") * (F.col(f"_{q}_high") - F.col(f"_{q}_low"))).alias(q) for q in wanted])
