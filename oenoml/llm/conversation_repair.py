"""Cheapest repair of damaged conversations.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Turns can be kept, given another role or deleted, and
empty ones can be inserted.  The possible repairs are paths through a lattice of
(turns read, role of the last turn written).  Two Dijkstra searches, one from each
end, meet in it; they go on until no path as cheap as the best is left undiscovered,
and among these the one whose edits read least is taken.

A search needs a few hundred bytes for each turn of a conversation, but no texts:
those stream past in order when the edits are applied.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
# After nothing, a system, a user or an assistant turn: the turns that may follow.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
SOUND_PAIRS = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}
WHITE_SPACE = " \t\n\x0b\f\r"
MUST_GO = "x"

REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _edges(symbol: str, state: int) -> list[tuple[str, int, int, int]]:
    """Edits possible before a turn: letter, cost, turns read and new state.  Each
    letter leads to one place, so an audit names one repair."""
    new = next(role for role in FOLLOWS[state] if role in ROLES)
    out = [(INSERT, COST[INSERT], 0, FOLLOWS[state][new])]
    if symbol:
        out.append((DELETE, COST[DELETE], 1, state))
    if symbol and symbol != MUST_GO:
        more = TRUNCATED_COST * symbol.isupper()
        out.append((REROLE, COST[REROLE] + more, 1, FOLLOWS[state][new]))
        if symbol.lower() in FOLLOWS[state]:
            out.append((KEEP, COST[KEEP] + more, 1, FOLLOWS[state][symbol.lower()]))
    return out


# By symbol: s, u, a or another role (o), in capitals if truncated; or one that must go.
FORWARD = {symbol: [_edges(symbol, state) for state in range(4)] for symbol in ["", *"suaoSUAO", MUST_GO]}
BACKWARD = {symbol: [[(letter, cost, step, before) for before in range(4) for letter, cost, step, after in edges[before] if after == state and (step or not symbol)]
                     for state in range(4)] for symbol, edges in FORWARD.items()}


def search(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair, the least edits if there are several.

    A place in the lattice is four times the turns read plus the state.
    """
    last = 4 * len(turns)
    cost: tuple[dict[int, int], dict[int, int]] = ({0: 0}, {last + state: 0 for state in COMPLETE})
    heaps = [[(0, 0)], [(0, last + state) for state in COMPLETE]]
    done: tuple[set[int], set[int]] = (set(), set())
    best = most = COST[DELETE] * len(turns)

    def ahead(place):
        return [(letter, price, place - place % 4 + 4 * step + state)
                for letter, price, step, state in FORWARD[turns[place // 4: place // 4 + 1]][place % 4]]

    def behind(place):
        at = place // 4
        return [(letter, price, 4 * (at - step) + state) for symbol in {"", turns[at - 1: at] if at else ""}
                for letter, price, step, state in BACKWARD[symbol][place % 4]]

    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        price, place = heappop(heaps[side])
        if place in done[side]:
            continue
        done[side].add(place)
        for _, more, after in (behind if side else ahead)(place):
            total = price + more
            if total < cost[side].get(after, most + 1):
                cost[side][after] = total
                heappush(heaps[side], (total, after))
                if after in cost[1 - side]:
                    best = min(best, total + cost[1 - side][after])

    # What is left to pay from each place that a cheapest path passes: the forward
    # search's places count if a crossing can be reached from them.
    left = dict(cost[1])
    crossings = [place for place, paid in cost[0].items() if paid + cost[1].get(place, best + 1) == best
                 or any(paid + more + cost[1].get(after, best + 1) == best for _, more, after in ahead(place))]
    seen = set()
    while crossings:
        place = crossings.pop()
        if place not in seen:
            seen.add(place)
            left[place] = best - cost[0][place]
            crossings += [before for _, more, before in behind(place) if cost[0].get(before, best + 1) + more == cost[0][place]]
    place, audit = 0, []
    while place < last or place % 4 not in COMPLETE:
        letter, place = min((letter, after) for letter, more, after in ahead(place) if more + left.get(after, best + 1) == left[place])
        audit.append(letter)
    return best, "".join(audit)


_search_short = lru_cache(1 << 16)(search)


def cheapest_repair(turns: str) -> tuple[int, str]:
    """``search``, remembering the answers for short conversations."""
    return (_search_short if len(turns) <= 64 else search)(turns)


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with their place in the conversation and their faults."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "*", F.left("text", F.lit(32)).alias("begin"), F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))).alias("same"),
        F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("o").alias("initial"),
        F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").otherwise("").alias("fault"))


def _dealt(df: DataFrame, *first: str) -> DataFrame:
    """Whole conversations to each task, in order."""
    return df.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(), "role", "begin", "same")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)


def _examine(turns: Iterable[tuple]) -> tuple:
    """The report on one conversation from (conv_id, turn, initial, fault, same)."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
    symbols, seen = [], set()
    distinct, illegal, lowest, highest, before = 0, 0, None, None, None
    for _, turn, initial, fault, same in turns:
        if initial is None:
            continue
        if turn is not None and turn != highest:
            distinct, lowest, highest = distinct + 1, turn if lowest is None else lowest, turn
        if fault != "blank" and same in seen:
            fault = "duplicate"
        seen.add(same)
        faults[fault] += 1
        illegal += before is not None and before + initial not in SOUND_PAIRS
        before = initial
        symbols.append(initial.upper() if fault == "truncated" else initial if not fault else MUST_GO)
    gaps = highest - lowest + 1 - distinct if distinct else 0
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *cheapest_repair("".join(symbols))


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    for first in rows:
        held = [first, *(row for _, row in zip(range(size - 1), rows))]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def plan_repairs(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation, and cost and edits of its cheapest repair.

    A turn's first fault counts: ``blank``, ``duplicate`` of an earlier turn with the
    same role and text, or ``truncated``, which doesn't end in ``.``, ``!`` or ``?``.
    ``gaps`` are missing turn numbers and ``illegal`` neighbours that can't follow each
    other.  A null role or text is one space.  Turns without a number come first, and
    turns with the same number are ordered by role and text.  ``ids`` may name
    conversations (``conv_id``) that have no turns; their report is all zeros.
    """
    found = _ordered(turns).select("conv_id", "turn", "role", "begin", "same", "initial", "fault")
    if ids is not None:
        found = found.unionByName(ids.select("conv_id").distinct(), allowMissingColumns=True)
    kind = _arrow_type(turns, "conv_id")
    schema = pa.schema([("conv_id", kind), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])

    def examine(batches):
        rows = _rows(batch.select(["conv_id", "turn", "initial", "fault", "same"]) for batch in batches)
        yield from _batches(((key, *_examine(group)) for key, group in groupby(rows, itemgetter(0))), schema)

    return _dealt(found).mapInArrow(examine, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {REPORT}")


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(df.schema[column].dataType)


def repaired(audit: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Apply the edits of an audit to (role, text) turns: edit, role and text of each
    turn of the repaired conversation."""
    turns, state = iter(turns), 0
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        initial = role[0] if edit == KEEP else next(r for r in FOLLOWS[state] if r in ROLES)
        state = FOLLOWS[state][initial]
        yield edit, role if edit == KEEP else ROLES[initial], text


def _with_reports(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Each conversation's report, followed by its turns in order."""
    reports = plan_repairs(turns, ids).select("conv_id", F.struct(*[c.split()[0] for c in REPORT.split(", ")]).alias("report"))
    rows = _ordered(turns).select("conv_id", "turn", "role", "text", "begin", "same", F.lit(1).alias("is_turn"))
    both = rows.unionByName(reports.withColumn("is_turn", F.lit(0)), allowMissingColumns=True)
    return _dealt(both, "is_turn").select("conv_id", "report", "role", "text")


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, report, repaired turns) of each conversation; the turns are read as
    they are asked for."""
    for key, rows in groupby(_rows(batches), itemgetter(0)):
        report = next(rows)[1]
        yield key, report, repaired(report["audit"], (row[2:] for row in rows))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` (numbered from 0), ``role``,
    ``text`` and the ``edit`` that made each turn (K, R or I)."""
    schema = pa.schema([("conv_id", _arrow_type(turns, "conv_id")), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])

    def repair(batches):
        yield from _batches(((key, number, role, text, edit) for key, _, found in _conversations(batches)
                             for number, (edit, role, text) in enumerate(found)), schema)

    return _with_reports(turns, None).mapInArrow(repair, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, turn long, role string, text string, edit string")


def repair_reports(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``plan_repairs`` with ``repaired_sha256``, the hash of the repaired
    conversation's lines ``role:text``."""
    names = [c.split()[0] for c in REPORT.split(", ")]
    schema = pa.schema([("conv_id", _arrow_type(turns, "conv_id")), *((c, pa.int64()) for c in names[:-1]), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def digest(found):
        sha = hashlib.sha256()
        for number, (_, role, text) in enumerate(found):
            sha.update(f"{chr(10) * bool(number)}{role}:{text}".encode())
        return sha.hexdigest()

    def hashed(batches):
        yield from _batches(((key, *(report[n] for n in names), digest(found)) for key, report, found in _conversations(batches)), schema)

    return _with_reports(turns, ids).mapInArrow(hashed, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {REPORT}, repaired_sha256 string")
