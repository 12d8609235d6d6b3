"""Odd rows that once stopped an operator or cost it rows; all texts are made up."""

from __future__ import annotations

import random

import pytest

from oenoml.llm import decontamination, near_duplicates, packing, personal_data, quality_classifier


def _prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words))


def test_white_space_of_any_length_is_packed(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 1_200_000 + "b"), (2, "a b")], "doc_id long, text string")
    pieces = packing.token_pieces(docs, with_ids=True).collect()
    ids = [i for p in sorted(pieces, key=lambda p: p.piece) if p.doc_id == 1 for i in p.ids]
    assert len(ids) == 1_200_002 and ids[-1] == packing.END_ID
    assert len(pieces) == 1 + -(-len(ids) // packing.SEQUENCE)


def test_numbers_of_any_length_can_be_addresses():
    assert personal_data.rule_spans("0" * 5000 + ".1.1.1 and 1.2.3.456 at 10.0.0.255") == [("ip", 0, 5006), ("ip", 5024, 5034)]


def test_a_column_named_quality_does_not_clash(spark):
    docs = spark.createDataFrame([(n, _prose(n, 30), "s", "en", "x") for n in range(40)], "doc_id long, text string, source string, lang string, quality string")
    labels = spark.createDataFrame([(n, n % 2) for n in range(20)], "doc_id long, quality int")
    assert quality_classifier.score_quality(docs, quality_classifier.train(docs, labels)).count() == 40


def test_rows_without_an_id_go_only_as_copies(spark):
    base, lone, short = _prose(1, 80), _prose(2, 80), _prose(3, 90)
    rows = [(1, base), (None, base + " more"), (None, lone), (None, lone), (None, ""), (None, None), (5, base), (7, short), (7, _prose(4, 70)), (7, short + " x")]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, other_id string").repartition(3)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = sorted((r.doc_id or 0, (r.text or "")[:12]) for r in kept.collect())
    assert found == sorted([(1, base[:12]), (0, lone[:12]), (0, ""), (0, ""), (7, short[:12]), (7, _prose(4, 70)[:12])])


@pytest.mark.parametrize("remove", ["spans", "documents"])
def test_the_size_of_benchmark_blocks_changes_nothing(spark, remove):
    passage = _prose(5, 40).split()
    items = [(str(n), " ".join(passage[n: n + 14])) for n in range(0, 26, 4)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    text = _prose(6, 10) + " " + " ".join(passage) + " " + _prose(7, 10)
    docs = spark.createDataFrame([(1, text, 0), (2, _prose(8, 30), 0), (3, None, 0)], "doc_id long, text string, spans int")
    found = [sorted((r.doc_id, r.text, r.spans) for r in decontamination.remove_contamination(docs, benchmark, remove, block_chars=size).collect())
             for size in (1 << 20, 300, 120)]
    assert found[0] == found[1] == found[2]
    assert dict((r[0], r[1]) for r in found[0]).get(1) == (
        " ".join([_prose(6, 10), *passage[38:], _prose(7, 10)]) if remove == "spans" else None)
