"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oenoml.llm.tables import Scratch


def _is_star(edges: DataFrame) -> bool:
    """Whether each node is either a centre or linked with one centre alone."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("under"), F.lit(0).alias("over")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("under").alias("under"), F.max("over").alias("over")).where("under + over > 1 and under > 0").isEmpty()


def connected(links: DataFrame, scratch: Scratch, turns: int | None = None) -> DataFrame:
    """The smallest node reachable from each linked node: (node, component).

    ``links`` has the long columns ``a`` and ``b``.  Every turn moves each
    node's larger neighbours to its smallest one, then each node's smaller
    neighbours and itself to the smallest of these, so chains halve in length
    and a component ends as a star.  Minima are aggregated before they are
    joined back; a node with very many links is never gathered in one task.

    With ``turns``, this stops after so many.  The rows then still link all that
    ``links`` does and can be passed on as links, but a node may have several, and
    nodes of one component may have different smallest ones.
    """
    edges = scratch.store(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    done = 0
    while done != turns and not _is_star(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = scratch.store(large.where("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b")))
        after = scratch.store(small.where("a != b").distinct())
        scratch.drop(edges, large)
        edges, done = after, done + 1
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
