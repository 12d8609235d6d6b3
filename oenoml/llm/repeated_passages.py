"""Removal of passages that repeat anywhere in the corpus.

A window of words is removed where the same words also start at another place.
Windows are searched by doubling lengths.  At each length a window is stood for
by the part with the smallest hash in it, which equal windows agree on, and only
windows whose part occurs at another place go on to twice that length.  The first
length thus sends a fraction of all places, and the last one, the whole window,
decides.

Places are matched in the task that owns their hash.  A part that one task finds
twice is settled there, and a single witness tells the others, so a passage in a
third of all documents weighs no more than one row from each task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenoml.llm.tables import PACKED, Scratch, exchange, packed, parts_of, received, with_ids
from oenoml.llm.words import Runs, Words, blocks, mix, split, text_bytes, windows
from oenoml.sources.tables import read_table

WINDOW = 35
SHORTEST = 8

FOUND = np.dtype([("hash", "<u8"), ("key", "<i8"), ("place", "<u4")])
PLACE = np.dtype([("key", "<i8"), ("place", "<u4")])
# The two high bits of a place: known to repeat, or only a witness that it does.
KNOWN, WITNESS, BITS = np.uint32(1 << 30), np.uint32(1 << 31), np.uint32((1 << 30) - 1)


def _read(texts: pa.Array) -> tuple[Words, Runs, np.ndarray]:
    """Words of a block, their runs, and a key of each text's words."""
    words = split(*text_bytes(texts))
    runs = Runs.of(words.hashes())
    return words, runs, runs(words.first[:-1], words.first[1:], 5).view(np.int64)


def lengths(size: int) -> list[int]:
    """Doubling lengths that end at ``size``."""
    out = [size]
    while out[0] > 2 * SHORTEST:
        out.insert(0, -(-out[0] // 2))
    return out


def picks(runs: Runs, starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """For each window, the place of the run of ``length`` words with the
    smallest hash in it, the first of equal ones."""
    if length == size or not len(starts):
        return starts
    every = np.arange(len(runs.sums) - length)
    low = (runs(every, every + length) & ~np.uint64(0xFFFFFFFF)) | every.astype(np.uint64)
    span, width = 1, size - length + 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return (np.minimum(low[starts], low[starts + width - span]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _settle(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct records of one task and which of them share a hash."""
    records = records[np.lexsort((records["place"], records["key"], records["hash"]))]
    new = np.ones(len(records), dtype=bool)
    new[1:] = records[1:] != records[:-1]
    records = records[new]
    same = records["hash"][1:] == records["hash"][:-1]
    ends = np.zeros(min(len(records), 1), dtype=bool)
    return records, np.concatenate([ends, same]) | np.concatenate([same, ends])


def _send(found, parts: int):
    """Pack places by hash; those that repeat here are settled already."""

    def settled():
        held, size = [], 0
        for records in found:
            held.append(records)
            size += len(records)
            if size > 2_000_000:
                yield from split_known(np.concatenate(held))
                held, size = [], 0
        if size:
            yield from split_known(np.concatenate(held))

    def split_known(records):
        records, repeated = _settle(records)
        known, single = records[repeated], records[~repeated]
        witness = known[np.concatenate([[True], known["hash"][1:] != known["hash"][:-1]])[: len(known)]].copy()
        witness["place"] |= WITNESS
        known["place"] |= KNOWN
        yield known, mix(known["key"].view(np.uint64), 6)
        for records in (single, witness):
            yield records, mix(records["hash"], 6)

    return packed(settled(), parts)


def _repeated(sent: DataFrame) -> DataFrame:
    """Places that repeat, by text: (key, places)."""
    parts = parts_of(sent.sparkSession)

    def match(batches):
        records = received(batches, FOUND)
        known = records["place"] & KNOWN > 0
        others, repeated = _settle(records[~known])
        kept = np.concatenate([records[known], others[repeated & (others["place"] & WITNESS == 0)]])
        out = np.empty(len(kept), dtype=PLACE)
        out["key"], out["place"] = kept["key"], kept["place"] & BITS
        yield from packed([(out, mix(out["key"].view(np.uint64), 7))], parts)

    def gather(batches):
        records = received(batches, PLACE)
        records = records[np.lexsort((records["place"], records["key"]))]
        begin = np.flatnonzero(np.concatenate([[True], records["key"][1:] != records["key"][:-1]])[: len(records)])
        places = [records["place"][a:b].tobytes() for a, b in zip(begin, np.append(begin[1:], len(records)))]
        yield pa.RecordBatch.from_arrays([pa.array(records["key"][begin]), pa.array(places, pa.binary())], names=["key", "places"])

    return exchange(exchange(sent, match, PACKED), gather, "key long, places binary")


def _records(words: Words, runs: Runs, keys: np.ndarray, picked: np.ndarray, length: int) -> np.ndarray:
    picked = np.unique(picked)
    text = np.searchsorted(words.first, picked, "right") - 1
    out = np.empty(len(picked), dtype=FOUND)
    out["hash"], out["key"], out["place"] = runs(picked, picked + length, length), keys[text], picked - words.first[text]
    return out


def _surviving(batch: pa.RecordBatch, words: Words, runs: Runs, size: int, length: int) -> np.ndarray:
    """Windows whose part of ``length`` words is among the repeated places."""
    places = [np.frombuffer(x.as_buffer(), "<u4") + first for x, first in zip(batch.column("places"), words.first)]
    repeated = np.zeros(len(words.starts) + 1, dtype=bool)
    repeated[np.concatenate([[], *places]).astype(np.int64)] = True
    starts = windows(words.first, size)
    return starts[repeated[picks(runs, starts, size, length)]]


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def remove_repeats(docs: DataFrame, size: int = WINDOW, with_text: bool = False) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` of every
    document, and with ``with_text`` the kept words themselves as ``kept``.

    Null and empty texts have no words.  Every row is a document of its own, so
    repeated rows are copies and lose all words once they have ``size`` of them.
    Only ``doc_id`` and ``text`` are read.
    """
    spark = docs.sparkSession
    docs, scratch, parts = docs.select("doc_id", "text"), Scratch(spark, "repeated_passages"), parts_of(spark)
    kind, steps = docs.schema["doc_id"].dataType.simpleString(), lengths(size)
    kept = ", kept string" if with_text else ""

    def survey(batches):
        for batch in blocks(batches):
            words, _, keys = _read(batch.column("text"))
            texts = [(t or "").encode().split() for t in batch.column("text").to_pylist()]
            columns = {"doc_id": batch.column("doc_id"), "key": pa.array(keys), "n_words": pa.array(words.counts, pa.int64()),
                       "all_sha256": pa.array(map(_digest, texts), pa.string())}
            if with_text:
                columns["kept"] = pa.array([b" ".join(t).decode() for t in texts], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    def first_places(batches):
        def found():
            seen: set[int] = set()
            for batch in blocks(batches):
                words, runs, keys = _read(batch.column("text"))
                starts = windows(words.first, size)
                records = _records(words, runs, keys, picks(runs, starts, size, steps[0]), steps[0])
                new = set(keys.tolist()) - seen
                seen.update(new)
                yield records[np.isin(records["key"], np.fromiter(new, np.int64))]

        yield from _send(found(), parts)

    def keyed(batches):
        for batch in blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(_read(batch.column("text"))[2]), batch.column("text")], names=["key", "text"])

    def next_places(before, length):
        def send(batches):
            def found():
                for batch in blocks(batches):
                    words, runs, keys = _read(batch.column("text"))
                    starts = _surviving(batch, words, runs, size, before)
                    yield _records(words, runs, keys, picks(runs, starts, size, length), length)

            yield from _send(found(), parts)

        return send

    def cut(batches):
        for batch in blocks(batches):
            words, runs, keys = _read(batch.column("text"))
            covering = _surviving(batch, words, runs, size, size)
            steps = np.zeros(len(words.starts) + 1, dtype=np.int32)
            np.add.at(steps, covering, 1)
            np.add.at(steps, covering + size, -1)
            left = np.cumsum(steps[:-1]) == 0
            texts = [[w for w, stays in zip(t.encode().split(), left[a:b].tolist()) if stays]
                     for t, a, b in zip(batch.column("text").to_pylist(), words.first, words.first[1:])]
            columns = {"key": pa.array(keys), "n_left": pa.array(map(len, texts), pa.int64()), "left_sha256": pa.array(map(_digest, texts), pa.string())}
            if with_text:
                columns["left"] = pa.array([b" ".join(t).decode() for t in texts], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    documents = scratch.store(docs.mapInArrow(survey, f"doc_id {kind}, key long, n_words long, all_sha256 string" + kept))
    classes = scratch.store(documents.where(F.col("n_words") >= size).groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))
    places = scratch.store(_repeated(docs.select("text").mapInArrow(first_places, PACKED)))
    wanted = scratch.store(classes.join(places, "key", "left_semi").select("first_id").distinct())
    texts = scratch.store(with_ids(docs, wanted).mapInArrow(keyed, "key long, text string"))
    for before, length in zip(steps, steps[1:]):
        longer = scratch.store(_repeated(texts.join(places, "key").select("text", "places").mapInArrow(next_places(before, length), PACKED)))
        scratch.drop(places)
        places = longer
        if places.isEmpty():
            break
    changed = texts.join(places, "key").select("text", "places").mapInArrow(
        cut, "key long, n_left long, left_sha256 string" + (", left string" if with_text else ""))
    values = ["n_left", "left_sha256"] + ["left"] * with_text
    changed = scratch.store(changed.groupBy("key").agg(*(F.max(c).alias(c) for c in values)))
    scratch.drop(texts, places)

    found = scratch.store(classes.where("copies > 1").select("key", "copies").join(changed, "key", "full"))
    gone, changes = F.col("copies") > 1, F.col("n_left").isNotNull()
    pick = lambda none, some, same: F.when(gone, F.lit(none)).when(changes, F.col(some)).otherwise(same)
    out = documents.join(found, "key", "left").select(
        "doc_id", "n_words", (F.col("n_words") - pick(0, "n_left", F.col("n_words"))).alias("n_removed"),
        pick(_digest([]), "left_sha256", F.col("all_sha256")).alias("kept_sha256"),
        *([pick("", "left", F.col("kept")).alias("kept")] if with_text else []))
    return out


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stay when passages of 35 words that occur
    elsewhere are removed."""
    return remove_repeats(read_table(spark, data_dir, "documents"))
