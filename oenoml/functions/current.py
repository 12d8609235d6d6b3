"""Pick the row that counts when a key was delivered or scored more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep the first row of each key under ``order``.

    ``row_number() = 1`` lets Spark add a partial group limit before the
    shuffle, so a hot key ships at most one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def delivery_order(columns: list[str], arrival: str = "received_at") -> list:
    """Deliveries of a sample, the one that counts first: the latest arrival, then the
    row that sorts last column by column (nulls first, NaN above every number)."""
    return [F.col(arrival).desc()] + [F.col(c).desc_nulls_last() for c in columns]


def current_samples(samples: DataFrame, key: str = "sample_id",
                    arrival: str = "received_at") -> DataFrame:
    """One current row per sample: the latest arrival wins; remaining ties
    keep the row that sorts last column by column in table order (nulls
    first, NaN above every number).  Exact repeats collapse to one row."""
    return latest_per_key(samples, [key], delivery_order(samples.columns, arrival))


def latest_scores(scores: DataFrame) -> DataFrame:
    """One counted score per (model, sample): the latest scored_at, and on a
    tie the greater prediction.  Equal rows are copies and collapse."""
    order = [F.col("scored_at").desc(), F.col("prediction").desc()]
    return latest_per_key(scores, ["model_id", "sample_id"], order)
