"""Packing of documents into training sequences with minimum bin slack.

Texts are turned into token ids, each document followed by an end id, and only
documents longer than a sequence are cut.  Which lengths go together depends on
nothing but how many pieces there are of each length, a table no longer than a
sequence.  So the driver plans with that table alone: for the longest length
left, a subset-sum over bits finds the lengths that fill the sequence best, and
the same combination is used for as long as there are pieces for it.  Tasks then
look up the place of each piece by its length and its rank among equal lengths.
"""

from __future__ import annotations

import base64
import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from oenoml.llm.tables import Scratch
from oenoml.llm.words import blocks
from oenoml.sources.tables import read_table

SEQUENCE = 2048
END_ID = 0
RANKS = "byte_bpe_50k.tiktoken"
# The same vocabulary for a slower library, which takes any text.
PLAIN = "byte_bpe_50k.json"
# How the vocabulary splits text before merging bytes, and its one special token.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL = {"<|endoftext|>": 50256}
# Pieces of one length that are ranked together.
RANKED_ROWS = 100_000


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("bytes", pat_str=PATTERN, special_tokens=SPECIAL,
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


@lru_cache(maxsize=2)
def _plain_encoding(vocabulary: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary)


def _token_ids(text: str, ranks: bytes, vocabulary: str) -> list[int]:
    """Token ids; where white space is too long for the fast pattern, the slow way."""
    try:
        return _encoding(ranks).encode(text, allowed_special="all")
    except ValueError:
        return _plain_encoding(vocabulary).encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE,
                 with_ids: bool = False) -> DataFrame:
    """Token ids of each document in pieces of at most ``size`` tokens: place,
    length and checksum of each piece, and the ids themselves if asked for.

    Every document ends with one end id, so a null or empty text is one piece
    of one token.  Only longer documents are cut; their first piece takes the
    remainder and the others are full.  Repeated rows each have their pieces.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS), "rb") as file:
        ranks = file.read()
    with open(os.path.join(folder, PLAIN), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast((ranks, file.read()))
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, "
              "ids_crc32 long" + ", ids array<int>" * with_ids)

    def encode(batches):
        for batch in blocks(batches):
            row, piece, start, length, check, ids = [], [], [], [], [], []
            for number, text in enumerate(batch.column("text").to_pylist()):
                found = np.array([*_token_ids(text or "", *shared.value), END_ID], dtype="<u4")
                cut = (len(found) - 1) % size + 1
                for at, (begin, end) in enumerate(zip([0, *range(cut, len(found), size)], range(cut, len(found) + 1, size))):
                    row.append(number), piece.append(at), start.append(begin), length.append(end - begin)
                    check.append(zlib.crc32(found[begin:end].tobytes()))
                    if with_ids:
                        ids.append(found[begin:end].astype(np.int32))
            columns = {"doc_id": batch.column("doc_id").take(pa.array(row, pa.int64())), "piece": pa.array(piece, pa.int32()),
                       "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(check, pa.int64())}
            if with_ids:
                columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The lengths, no more of each than ``counts`` has, that fill ``room`` best.

    Bit ``n`` of ``sums`` says whether some of the lengths so far add up to ``n``.
    """
    sums, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:
            times = min(times, left)
            steps.append((length, times, sums))
            sums |= sums << length * times & within
            left, times = left - times, times * 2
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            chosen[length] = chosen.get(length, 0) + times
    return chosen


def plan(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths, each with how many sequences use it."""
    left, out = dict(counts), []
    while left:
        longest = max(left)
        left[longest] -= 1
        if not left[longest]:
            del left[longest]
        chosen = fullest(left, size - longest)
        left[longest] = left.get(longest, 0) + 1
        chosen[longest] = chosen.get(longest, 0) + 1
        uses = min(left[length] // times for length, times in chosen.items())
        for length, times in chosen.items():
            left[length] -= times * uses
            if not left[length]:
                del left[length]
        out.append((chosen, uses))
    return out


def _places(combinations: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """For ranges of ranks of each length: the first sequence that takes them,
    how many each sequence takes and the offset of the first."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for chosen, uses in combinations:
        offset = 0
        for length, times in sorted(chosen.items(), reverse=True):
            rank = used.get(length, 0)
            rows.append((length << 48 | rank, rank, sequence, times, offset))
            used[length] = rank + times * uses
            offset += length * times
        sequence += uses
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Give each row of a stored table of pieces, told apart by ``doc_id`` and
    ``piece``, a ``sequence_id`` and an ``offset`` there.

    Lengths must be 1 to ``size``.  An empty table stays empty.  Equal rows get
    different places.
    """
    spark = pieces.sparkSession
    names = pieces.columns
    groups = 1 + pieces.count() // RANKED_ROWS
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(64 * groups)).cast("int"))
    counts = Scratch(spark, "packing").store(salted.groupBy("length", "_salt").agg(F.count("*").alias("_rows")))
    total = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_rows").alias("n")).collect()}
    places = spark.sparkContext.broadcast(_places(plan(total, size)))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "_salt", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (salted.withColumn("_rank", F.row_number().over(within) - 1)
              .join(first, ["length", "_salt"])
              .select(*names, (F.col("_rank") + F.col("_first")).alias("_rank")))

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = (x.to_numpy(zero_copy_only=False) for x in (length, rank))
        found = places.value[np.searchsorted(places.value[:, 0], length << 48 | rank, "right") - 1]
        step = rank - found[:, 1]
        return pa.StructArray.from_arrays([pa.array(found[:, 2] + step // found[:, 3]), pa.array(found[:, 4] + step % found[:, 3] * length)],
                                          names=["sequence_id", "offset"])

    # Only lengths and ranks go to Python; token ids, nearly all of the data, stay where they are.
    return ranked.withColumn("_place", place("length", "_rank")).select(*names, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE,
                   with_ids: bool = False) -> DataFrame:
    """Tokenise and pack documents: one row per piece with its sequence."""
    scratch = Scratch(docs.sparkSession, "packing")
    return pack(scratch.store(token_pieces(docs, tokenizer_dir, size, with_ids)), size)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
