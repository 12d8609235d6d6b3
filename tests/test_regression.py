"""The linear baseline against least squares over the same rows."""

from __future__ import annotations

import numpy as np
import pytest

from oenoml.functions.columns import FEATURES
from oenoml.functions.current import current_samples
from oenoml.plans.models import quality_regression
from oenoml.sources.tables import read_table


def test_regression_gives_the_least_squares_scores(spark, sf0001):
    rows = [r for r in current_samples(read_table(spark, sf0001, "wine_samples")).collect()
            if all(r[f] is not None and r[f] == r[f] and r[f] not in (-1.0, 9999.0) for f in FEATURES)]
    fitted = [r for r in rows if r.dataset in ("training", "validation") and r.quality is not None]
    test = {r.sample_id: r for r in rows if r.dataset == "test"}
    x = np.array([[r[f] for f in FEATURES] for r in fitted])
    middle, spread = x.mean(axis=0), x.std(axis=0)
    packed = lambda values: np.column_stack([np.ones(len(values)), (values - middle) / spread])
    weights = np.linalg.lstsq(packed(x), np.array([r.quality for r in fitted], dtype=float), rcond=None)[0]
    found = quality_regression(spark, sf0001).collect()
    assert sorted(r.sample_id for r in found) == sorted(test)
    expected = packed(np.array([[test[r.sample_id][f] for f in FEATURES] for r in found])) @ weights
    assert [r.score for r in found] == pytest.approx(expected.tolist(), abs=1e-6)
    low, high = min(r.quality for r in fitted), max(r.quality for r in fitted)
    assert all(r.prediction == min(high, max(low, np.floor(r.score + 0.5))) and r.quality == test[r.sample_id].quality for r in found)
