"""Backtest, label review, importance and faults against plain computations and laws."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from oenoml.operators.ranks import quartiles, ranked


@pytest.fixture
def store(spark):
    root = tempfile.mkdtemp(prefix="oenoml-ranks-")

    def write(df):
        path = os.path.join(root, str(len(os.listdir(root))))
        df.write.parquet(path)
        return spark.read.parquet(path)
    return write


def test_ranks_follow_the_order(spark, store):
    rng = random.Random(1)
    rows = [(rng.choice("ab") if n % 9 else None, rng.randint(0, 40), n) for n in range(500)]
    df = spark.createDataFrame(rows, "g string, x int, id int").repartition(7)
    found = ranked(df, ["x", "id"], store, ["g"]).collect()
    for g in ("a", "b", None):
        expected = sorted((x, i) for group, x, i in rows if group == g)
        assert [(r.x, r.id) for r in sorted((r for r in found if r.g == g), key=lambda r: r.place)] == expected
        assert sorted(r.place for r in found if r.g == g) == list(range(len(expected)))


def test_quartiles_are_exact(spark, store):
    rng = random.Random(2)
    rows = [(g, rng.choice([rng.gauss(0, 5), 1.5])) for g, n in (("a", 200), ("b", 1), ("c", 2), (None, 7)) for _ in range(n)]
    found = {r.g: (r.q1, r.q3) for r in quartiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", store).collect()}
    for g, (q1, q3) in found.items():
        values = sorted(v for group, v in rows if group == g)
        for got, share in ((q1, 0.25), (q3, 0.75)):
            at = share * (len(values) - 1)
            low, high = values[int(at)], values[min(int(at) + 1, len(values) - 1)]
            assert got == pytest.approx(low + (at - int(at)) * (high - low))
    assert len(found) == 4
