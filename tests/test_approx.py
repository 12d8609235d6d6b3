"""Approximate queries stay within their stated error against exact counts."""

from __future__ import annotations

import bisect
import math

from oenoml.functions.columns import FEATURES
from oenoml.plans import samples
from tests.compare import duck


def test_quantiles_are_within_the_rank_bound(spark, sf001):
    got = {r.feature: r for r in samples.feature_quantiles_approx(spark, sf001).collect()}
    con = duck(sf001)
    try:
        from oenoml.plans.oracles import CURRENT_SAMPLES
        for f in FEATURES:
            values = sorted(v for (v,) in con.execute(
                f"WITH {CURRENT_SAMPLES} SELECT {f} FROM cur "
                f"WHERE {f} IS NOT NULL AND NOT isnan({f})").fetchall())
            n = len(values)
            assert got[f].n == n
            for q, name in ((0.01, "p01"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
                v = getattr(got[f], name)
                below = bisect.bisect_left(values, v)
                at_or_below = bisect.bisect_right(values, v)
                assert v in values
                assert below < (q + 0.001) * n and at_or_below >= (q - 0.001) * n, (f, q)
    finally:
        con.close()


def test_distinct_samples_within_five_percent(spark, sf001):
    con = duck(sf001)
    try:
        exact = dict(con.execute(
            "SELECT dataset, count(DISTINCT sample_id) FROM wine_samples GROUP BY 1").fetchall())
        deliveries = dict(con.execute(
            "SELECT dataset, count(*) FROM wine_samples GROUP BY 1").fetchall())
    finally:
        con.close()
    for r in samples.distinct_samples_approx(spark, sf001).collect():
        assert r.deliveries == deliveries[r.dataset]
        assert math.isclose(r.samples, exact[r.dataset], rel_tol=0.05)
