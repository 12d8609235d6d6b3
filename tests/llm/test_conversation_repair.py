"""Repairs against a search of all edits, and reports on conversations made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import re

import pytest

from oenoml.llm.conversation_repair import plan_repairs, repair_conversations, repair_reports, search

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(turns: str) -> tuple[int, str]:
    """The cheapest repair, by trying all edits that cost no more than deleting all."""
    best = (3 * len(turns), "D" * len(turns))
    todo = [(0, 0, "", "")]
    while todo:
        at, cost, audit, roles = todo.pop()
        if cost > best[0]:
            continue
        if at == len(turns) and SOUND.fullmatch(roles):
            best = min(best, (cost, audit))
        todo += [(at, cost + 2, audit + "I", roles + role) for role in "ua"]
        if at < len(turns):
            todo.append((at + 1, cost + 3, audit + "D", roles))
            if turns[at] != "x":
                more = turns[at].isupper()
                todo.append((at + 1, cost + more, audit + "K", roles + turns[at].lower()))
                todo += [(at + 1, cost + 2 + more, audit + "R", roles + role) for role in "ua"]
    return best


def test_search_finds_the_least_of_the_cheapest_repairs():
    for length in range(4):
        for turns in itertools.product("suaoUAx", repeat=length):
            assert search("".join(turns)) == cheapest("".join(turns))
    for turns in ("uauxs", "aauus", "sUAau", "oAusu", "xuxaa"):
        assert search(turns) == cheapest(turns)


TURNS = "conv_id long, turn long, role string, text string, extra int"


def _reports(spark, rows, ids=None):
    turns = spark.createDataFrame([(*r, 0) for r in rows], TURNS)
    return {r.conv_id: r for r in repair_reports(turns, ids).collect()}


def test_reports_on_odd_conversations(spark):
    ids = spark.createDataFrame([(1,), (2,), (9,)], "conv_id long")
    found = _reports(spark, [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"), (1, 1, "assistant", "Yes!"), (1, 4, "user", "cut of \n"),
        (2, None, None, "What?"), (2, 3, "assistant", None),
        (None, 0, "system", "Be kind."), (None, 1, "user", "Why?"), (None, 2, "assistant", "So.")], ids)
    assert tuple(found[9])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 0, 1, 1, 1)
    assert (one.cost, one.audit) == (6, "KKDD")
    assert one.repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Yes!").hexdigest()
    assert (found[2].gaps, found[2].blank, found[2].cost, found[2].audit) == (0, 1, 6, "DD")
    assert (found[None].cost, found[None].audit) == (0, "KKK")


def test_repaired_turns_match_the_report(spark):
    rows = [(n, turn, role, f"{n} {turn}.") for n in range(20) for turn, role in enumerate(("user", "user", "system", "assistant", "tool")[: n % 6])]
    turns = spark.createDataFrame([(*r, 0) for r in rows], TURNS)
    repaired = {}
    for r in repair_conversations(turns).orderBy("conv_id", "turn").collect():
        repaired.setdefault(r.conv_id, []).append(r)
    for report in repair_reports(turns).collect():
        found = repaired.get(report.conv_id, [])
        assert SOUND.fullmatch("".join(r.role[0] for r in found))
        assert report.repaired_sha256 == hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in found).encode()).hexdigest()


def test_no_turns_give_no_reports(spark):
    assert plan_repairs(spark.createDataFrame([], TURNS)).count() == 0


@pytest.mark.parametrize("turns", ["ua" * 3000, "uA" * 2000 + "x", "s" * 3000])
def test_long_conversations(turns):
    cost, audit = search(turns)
    assert audit.count("I") + len(turns) == len(audit)
    assert cost == sum({"K": 0, "D": 3, "R": 2, "I": 2}[e] for e in audit) + sum(
        t.isupper() for t, e in zip(turns, audit.replace("I", "")) if e != "D")
