"""Laws of keyed splitting, balancing and the class plan."""

from __future__ import annotations

import pytest


def _imbalanced(spark, partitions=4):
    rows = [(i, 5) for i in range(10)] + [(10 + i, 6) for i in range(5)] + \
           [(15 + i, 7) for i in range(4)] + [(19, 3)]
    return spark.createDataFrame(rows, "id bigint, label int").repartition(partitions)


def test_the_audit_draws_once_for_each_row(spark, sf0001):
    """The draw is compared with every entry of a long table, so it must be at hand."""
    from oenoml.plans import jobs

    plan = jobs.holdout_leakage_audit(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "rowsplit:42:" in plan and "over:42:" not in plan
