"""Benchmark decontamination.

The windows of ten words of all benchmark items form a hash set that every task
gets.  Each task slides the same windows over whole training texts, looks them
up, compares the words of every hit, and marks the words that a passage covers.
Documents can then be dropped, or only the marked words cut out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from oenoml.llm.tables import Scratch, unused
from oenoml.llm.words import ALPHANUMERIC, LOWER, Runs, Words, blocks, split, text_bytes, windows
from oenoml.sources.tables import read_table

WINDOW = 10
# Benchmark text that is broadcast at a time; a larger benchmark is matched in
# several passes over the documents.
BLOCK_CHARS = 32_000_000
REPORT = "doc_id {id}, n_words long, n_hit long, items array<string>, spans array<array<int>>"


def _words(texts: pa.Array) -> tuple[Words, Runs]:
    data, bounds = text_bytes(texts)
    words = split(LOWER[data], bounds, ALPHANUMERIC)
    return words, Runs.of(words.hashes())


def _passage(words: Words, begin: int, end: int) -> bytes:
    return b" ".join(words.data[a:b].tobytes() for a, b in zip(words.starts[begin:end], words.ends[begin:end]))


class Passages:
    """The hash set: for each window length, sorted hashes with the words and
    the items of each.  Items shorter than a window are one shorter window."""

    def __init__(self, items: list[tuple[str | None, str]], size: int = WINDOW):
        owners: dict[int, dict[int, dict[bytes, set]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
        words, runs = _words(pa.array([text for _, text in items], pa.string()))
        for item, begin, end in zip(items, words.first, words.first[1:]):
            length = min(size, end - begin)
            if length:
                starts = np.arange(begin, end - length + 1)
                for at, key in zip(starts, runs(starts, starts + length).tolist()):
                    owners[int(length)][key][_passage(words, at, at + length)].add(item[0])
        self.owners = {length: dict(keys) for length, keys in owners.items()}
        self.filters = {}
        for length, keys in self.owners.items():
            hashes = np.sort(np.fromiter(keys, dtype=np.uint64))
            bits = 1 << max(16, min(26, len(hashes).bit_length() + 6))
            seen = np.zeros(bits, dtype=bool)
            seen[hashes & np.uint64(bits - 1)] = True
            self.filters[length] = (seen, hashes)

    def hits(self, words: Words, runs: Runs) -> Iterator[tuple[int, int, set]]:
        """Every verified occurrence: first word, end and the items."""
        for length, (seen, hashes) in self.filters.items():
            starts = windows(words.first, length)
            found = runs(starts, starts + length)
            near = seen[found & np.uint64(len(seen) - 1)]
            starts, found = starts[near], found[near]
            at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            same = hashes[at] == found
            for begin, key in zip(starts[same].tolist(), found[same].tolist()):
                if items := self.owners[length][key].get(_passage(words, begin, begin + length)):
                    yield begin, begin + length, items


def _cover(size: int, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which of ``size`` words any of the spans covers."""
    steps = np.zeros(size + 1, dtype=np.int32)
    begin, end = np.array(spans, dtype=np.int64).reshape(-1, 2).T
    np.add.at(steps, begin, 1)
    np.add.at(steps, end, -1)
    return np.cumsum(steps[:-1]) > 0


def _edges(covered: np.ndarray) -> list[list[int]]:
    """Begin and end of each covered run."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.view(np.int8), [0]])))
    return edges.reshape(-1, 2).tolist()


def _items(benchmark: DataFrame, block_chars: int) -> Iterator[tuple[bool, list[tuple[str | None, str]]]]:
    """The benchmark's rows in blocks of bounded size, each with whether it is
    the last."""
    chars = F.coalesce(F.length("text"), F.lit(0))
    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null")
    count = 1 + (rows.agg(F.sum(chars)).first()[0] or 0) // block_chars
    for block in range(count):
        found = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == block).collect()
        yield block == count - 1, [tuple(r) for r in found]


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW,
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: ``n_words``, ``n_hit`` (words inside benchmark
    passages), ``items`` (ids of the items found, sorted as text) and ``spans``
    (covered word ranges).

    A null or empty text has no words.  Repeated rows each get their row, a
    null item id still marks words but is not listed, and an empty benchmark
    leaves all documents clean.  Only ``doc_id`` and ``text`` are read.
    """
    spark = docs.sparkSession
    schema = REPORT.format(id=docs.schema["doc_id"].dataType.simpleString())
    found = docs.select("doc_id", "text")
    scratch = Scratch(spark, "decontamination")
    for number, (last, items) in enumerate(_items(benchmark, block_chars)):
        if number:  # texts are needed again: keep the finds so far beside them
            found = scratch.store(found)
        shared = spark.sparkContext.broadcast(Passages(items, size))

        def scan(batches, shared=shared, again=bool(number), last=last):
            for batch in blocks(batches):
                words, runs = _words(batch.column("text"))
                hits = list(shared.value.hits(words, runs))
                covered = _cover(len(words.starts), [h[:2] for h in hits])
                items = [set() for _ in range(len(batch))]
                for text, hit in zip(np.searchsorted(words.first, [h[0] for h in hits], "right") - 1, hits):
                    items[text] |= hit[2] - {None}
                if again:
                    for text, (own, spans) in enumerate(zip(batch.column("items").to_pylist(), batch.column("spans").to_pylist())):
                        items[text] |= set(own)
                        for begin, end in spans:
                            covered[words.first[text] + begin: words.first[text] + end] = True
                total = np.concatenate([[0], np.cumsum(covered)])
                n_hit = np.diff(total[words.first])
                spans = [_edges(covered[a:b]) if n else [] for a, b, n in zip(words.first, words.first[1:], n_hit)]
                columns = [batch.column("doc_id"), pa.array(words.counts, pa.int64()), pa.array(n_hit, pa.int64()),
                           pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                           pa.array(spans, pa.list_(pa.list_(pa.int32())))]
                names = ["doc_id", "n_words", "n_hit", "items", "spans"]
                if not last:
                    columns, names = [*columns, batch.column("text")], [*names, "text"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

        found = found.mapInArrow(scan, schema if last else schema + ", text string")
    return found


def remove_contamination(docs: DataFrame, benchmark: DataFrame, remove: str = "documents",
                         size: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` without benchmark passages, all columns kept.

    ``remove="documents"`` drops each document that holds a passage;
    ``remove="spans"`` cuts out the covered words, up to the next word, and
    keeps the rest.  Documents without a passage stay as they are, byte for
    byte, also those with a null text.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    scratch, spans = Scratch(docs.sparkSession, "decontamination"), unused(docs, "spans")
    plain, noted = docs.schema, StructType([*docs.schema, StructField(spans, ArrayType(ArrayType(IntegerType())))])
    for number, (last, items) in enumerate(_items(benchmark, block_chars)):
        if number:
            docs = scratch.store(docs)
        shared = docs.sparkSession.sparkContext.broadcast(Passages(items, size))
        # All passages are looked for in the whole texts, and cut out at the end.
        keep_notes = remove == "spans" and not last

        def clean(batches, shared=shared, keep_notes=keep_notes):
            for batch in blocks(batches):
                words, runs = _words(batch.column("text"))
                covered = _cover(len(words.starts), [h[:2] for h in shared.value.hits(words, runs)])
                if batch.num_columns > len(plain):
                    for text, found in enumerate(batch.column(len(plain)).to_pylist()):
                        for begin, end in found:
                            covered[words.first[text] + begin: words.first[text] + end] = True
                    batch = batch.select(plain.names)
                hit = np.diff(np.concatenate([[0], np.cumsum(covered)])[words.first]) > 0
                if keep_notes:
                    found = [_edges(covered[a:b]) if h else [] for a, b, h in zip(words.first, words.first[1:], hit)]
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.list_(pa.int32())))], names=noted.names)
                elif remove == "documents":
                    yield batch.filter(pa.array(~hit))
                else:
                    yield _cut(batch, words, covered, hit)

        docs = docs.mapInArrow(clean, noted if keep_notes else plain)
    return docs


def _cut(batch: pa.RecordBatch, words: Words, covered: np.ndarray, hit: np.ndarray) -> pa.RecordBatch:
    """The batch without the covered words of the texts that are hit."""
    texts = batch.column("text").to_pylist()
    for text in np.flatnonzero(hit):
        begin, end = words.first[text], words.first[text + 1]
        raw, offset = texts[text].encode(), words.bounds[text]
        starts, ends = words.starts[begin:end] - offset, [*(words.starts[begin + 1:end] - offset), len(raw)]
        kept, at = [], 0
        for first, last in _edges(covered[begin:end]):
            kept.append(raw[at:starts[first]])
            at = ends[last - 1]
        texts[text] = b"".join([*kept, raw[at:]]).decode()
    column = batch.schema.get_field_index("text")
    return batch.set_column(column, batch.schema.field(column), pa.array(texts, batch.schema.field(column).type))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document inside passages of the benchmark, and its items."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
