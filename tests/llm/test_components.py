"""Connected links, and the sketches that spare near duplicates comparisons."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from oenoml.llm.components import connected
from oenoml.llm.near_duplicates import shingle_sets
from oenoml.llm.tables import Scratch


@pytest.mark.parametrize("first_turns", [None, 1])
def test_every_node_ends_with_the_smallest_one_in_reach(spark, first_turns):
    chain = [(n + 1, n) for n in range(40, 60)]
    random.Random(3).shuffle(chain)
    links = chain + [(1, 2), (2, 3), (1, 3), (7, 7), (9, 8), (9, 8), (100, 60), (100, 200)]
    scratch = Scratch(spark, "components")
    found = spark.createDataFrame(links, "a long, b long")
    if first_turns:
        found = connected(found, scratch, first_turns).toDF("a", "b")
    expected = {n: 40 for n in [*range(41, 61), 100, 200]} | {2: 1, 3: 1, 9: 8}
    assert sorted(map(tuple, connected(found, scratch).collect())) == sorted(expected.items())


def test_no_links_connect_nothing(spark):
    assert connected(spark.createDataFrame([], "a long, b long"), Scratch(spark, "components")).isEmpty()


def test_sketches_never_differ_in_more_bits_than_sets_in_shingles():
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 90))) for _ in range(60)] + [None, "", "one two"]
    sets = shingle_sets(pa.array(texts))
    sketches = sets.sketches().view(np.uint64)
    own = [set(sets.shingle[sets.text == n].tolist()) for n in range(len(texts))]
    for a, x in enumerate(own):
        for b, y in enumerate(own):
            assert np.bitwise_count(sketches[a] ^ sketches[b]).sum() <= len(x ^ y)
