"""Language-model scores by prediction with partial matching (PPM).

Byte contexts of up to five bytes are counted over the training documents.  To
code a byte, the longest known context predicts it or escapes to the next shorter
one, where the bytes that the longer one offered are excluded.  Escapes get one
count for every different byte seen.  A document's score is the log probability
of all its bytes and its end.

Every context counts, however rare, so the model grows with the corpus and no task
gets all of it.  Each different byte with its context is scored once, by joins with
the next shorter context; blocks of documents then ask for those that they have.
Words for the smoothed unigram score beside it are matched in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oenoml.llm.tables import PACKED, Scratch, exchange, packed, parts_of, received
from oenoml.llm.words import BLOCK_BYTES, LOWER, Words, blocks, mix, split, text_bytes
from oenoml.sources.tables import read_table

ORDER = 5
LONGEST = (1 << 8 * (ORDER + 1)) - 1
# Text of one block: the larger, the fewer blocks ask for the same contexts.
ASKING_BYTES = 2 * BLOCK_BYTES
# A byte that no UTF-8 text has: before a text and after it.
END = 255

GRAM = np.dtype([("gram", "<u8"), ("n", "<u8")])
SCORED = np.dtype([("gram", "<u8"), ("score", "<f8")])
WORD = np.dtype([("hash", "<u8"), ("place", "<u8"), ("count", "<u4")])
TOTAL = np.dtype([("place", "<u8"), ("count", "<u8")])
# A place is the number of a block and, in these low bits, of one of its different
# words; a text can't have more of them.
INDEX_BITS = np.uint64(30)


def grams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For every byte, itself in the low byte of a number and the ``ORDER``
    bytes before it above; ``bounds`` are where texts begin and end."""
    padded = np.concatenate([np.full(7, END, np.uint8), data])
    out = np.ndarray(len(data), dtype=">u8", buffer=padded, strides=(1,)).astype(np.uint64) & np.uint64(LONGEST)
    for at in range(ORDER):
        start = bounds[:-1] + at
        out[start[start < bounds[1:]]] |= np.uint64(LONGEST >> 8 * (at + 1) << 8 * (at + 1))
    return out


def _ended(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    data[bounds[1:] - 1] = END
    return data, bounds


def _grams_of(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """The grams of a block in pieces of whole texts: first text, end and grams."""
    begin = 0
    while begin < len(bounds) - 1:
        end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + BLOCK_BYTES, "right")) - 1)
        yield begin, end, grams(data[bounds[begin]:bounds[end]], bounds[begin:end + 1] - bounds[begin])
        begin = end


def _words_of(data: np.ndarray, bounds: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of a block, their different hashes and which of these each has."""
    ended = data.copy()
    ended[bounds[1:] - 1] = 10
    words = split(ended, bounds)
    # One end token after the words of each text: hash 0.
    return words, *np.unique(np.insert(words.hashes(), words.first[1:], 0), return_inverse=True)


def _merged(records: np.ndarray) -> np.ndarray:
    """One record for each gram, in order, with the sum of its counts."""
    records = records[np.argsort(records["gram"])]
    begin = np.flatnonzero(np.concatenate([[True], records["gram"][1:] != records["gram"][:-1]])[: len(records)])
    out = records[begin]
    if len(out):
        out["n"] = np.add.reduceat(records["n"], begin)
    return out


def _counted(data: np.ndarray, bounds: np.ndarray, learnt: np.ndarray) -> np.ndarray:
    """All grams of a block, with how often they occur in its training texts."""
    found = [np.zeros(0, GRAM)]
    for begin, end, gram in _grams_of(data, bounds):
        training = np.repeat(learnt[begin:end], np.diff(bounds[begin:end + 1]))
        for part, counts in ((gram[training], True), (gram[~training], False)):
            own, n = np.unique(part, return_counts=True)
            found.append(np.zeros(len(own), GRAM))
            found[-1]["gram"], found[-1]["n"] = own, n * counts
    return _merged(np.concatenate(found))


def _compressed(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.tobytes(), "zstd", asbytes=True)


def _unpacked(data: pa.Scalar, number: int, kind: str = "<u8") -> np.ndarray:
    return np.frombuffer(pa.decompress(data.as_buffer(), 8 * number, "zstd"), kind)


def _steps(gram: np.ndarray) -> bytes:
    """Sorted grams as steps from one to the next, compressed."""
    return _compressed(np.diff(gram, prepend=np.uint64(0)))


def _by_part(gram: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts grams of one part together, each part's in the order that
    they have, and where in it the parts begin and end."""
    part = (mix(gram, 10) % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.int64)
    return np.argsort(part, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])


def gram_scores(counted: DataFrame) -> DataFrame:
    """The log10 probability of each gram's last byte after the others: (gram, score).

    ``counted`` has every gram once, and ``n``, 0 if no training text has it.
    ``share`` is a byte's part of its context's ``whole``, as a logarithm; without
    any context, all 256 bytes have one count each.
    """
    shorter = None
    for order in range(ORDER + 1):
        own = counted.groupBy(F.col("gram").bitwiseAND((1 << 8 * (order + 1)) - 1).alias("gram")).agg(F.sum("n").alias("n"))
        if order:
            own = own.withColumn("suffix", F.col("gram").bitwiseAND((1 << 8 * order) - 1)).join(shorter, "suffix")
        else:
            own = own.select("*", F.lit(1).cast("long").alias("less_n"), F.lit(256).cast("long").alias("less_whole"),
                             F.lit(0.0).alias("less_share"), F.lit(-float(np.log10(256))).alias("less_score"))
        context, seen = Window.partitionBy(F.shiftright("gram", 8)), F.col("n") > 0
        own = own.withColumns({"total": F.sum("n").over(context), "different": F.count(F.when(seen, 1)).over(context),
                               "excluded": F.coalesce(F.sum(F.when(seen, F.col("less_n"))).over(context), F.lit(0))})
        left = F.greatest(F.lit(1), F.col("less_whole") - F.col("excluded"))
        own = own.withColumn("whole", F.col("total") + F.col("different")).withColumn(
            "share", F.when(seen, F.log10("n")).otherwise(F.log10("different") + F.col("less_share") - F.log10(left)))
        own = own.withColumn("score", F.when(F.col("whole") > 0, F.col("share") - F.log10("whole")).otherwise(F.col("less_score")))
        shorter = own.select(F.col("gram").alias("suffix"), *(F.col(c).alias(f"less_{c}") for c in ("n", "whole", "share", "score")))
    return own.select("gram", "score")


def block_scores(asking: DataFrame, scratch: Scratch, parts: int) -> DataFrame:
    """Scores of the grams of each block: (block, scores), where ``asking`` has the
    packed grams of each block and how many it has.

    Each part gets a block's grams in order and returns their scores in the same order,
    so that neither needs to say where it belongs.  ``scores`` are in the order of
    ``_by_part``, compressed."""

    def deal(batches):
        for batch in batches:
            for block, number, known, times in zip(batch.column("block").to_pylist(), batch.column("different").to_pylist(), batch.column("known"), batch.column("times")):
                gram = np.cumsum(_unpacked(known, number))
                n = _unpacked(times, number) if times.is_valid else None
                order, bounds = _by_part(gram, parts)
                own = [(part, order[a:b]) for part, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part for part, _ in own], pa.int32()), pa.array([_steps(gram[at]) for _, at in own], pa.binary()),
                     pa.array([block] * len(own), pa.int64()), pa.array([len(at) for _, at in own], pa.int64()),
                     pa.array([None if n is None else _compressed(n[at]) for _, at in own], pa.binary())], names=["part", "data", "block", "different", "times"])

    def add(batches):
        found = [np.zeros(0, GRAM)]
        for batch in batches:
            for number, known, times in zip(batch.column("different").to_pylist(), batch.column("data"), batch.column("times")):
                found.append(np.empty(number, GRAM))
                found[-1]["gram"], found[-1]["n"] = np.cumsum(_unpacked(known, number)), _unpacked(times, number)
        records = _merged(np.concatenate(found))
        yield pa.RecordBatch.from_arrays([pa.array(records[c].astype(np.int64)) for c in ("gram", "n")], names=["gram", "n"])

    def tell(batches):
        def found():
            for batch in batches:
                out = np.empty(len(batch), dtype=SCORED)
                out["gram"], out["score"] = batch.column("gram").to_numpy(), batch.column("score").to_numpy()
                yield out, mix(out["gram"], 10)

        yield from packed(found(), parts)

    def answer(batches):
        batches = list(batches)
        model = received((batch.filter(batch.column("block").is_null()) for batch in batches), SCORED)
        model = model[np.argsort(model["gram"])]
        gram, score = (np.ascontiguousarray(model[c]) for c in ("gram", "score"))
        for batch in batches:
            asked = batch.filter(batch.column("block").is_valid())
            for part, block, number, known in zip(*(asked.column(c).to_pylist() for c in ("part", "block", "different")), asked.column("data")):
                found = score[np.searchsorted(gram, np.cumsum(_unpacked(known, number)))]
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([part], pa.int32()), pa.array([number], pa.int64()),
                                                  pa.array([_compressed(found)], pa.binary())], names=["block", "piece", "different", "data"])

    def gather(batches):
        found: dict[int, list] = {}
        for batch in batches:
            for block, *piece in zip(*(batch.column(c).to_pylist() for c in ("block", "piece", "different")), batch.column("data")):
                found.setdefault(block, []).append(piece)
        while found:
            block, pieces = found.popitem()
            scores = np.concatenate([_unpacked(data, number, "<f8") for _, number, data in sorted(pieces, key=lambda piece: piece[0])])
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([_compressed(scores)], pa.binary())], names=["block", "scores"])

    dealt = f"{PACKED}, block long, different long, times binary"
    none = F.lit(None)
    counted = scratch.store(exchange(asking.mapInArrow(deal, dealt), add, "gram long, n long"))
    model = scratch.store(gram_scores(counted))
    scratch.drop(counted)
    asked = asking.withColumn("times", none.cast("binary")).mapInArrow(deal, dealt).drop("times")
    told = model.mapInArrow(tell, PACKED).select("*", none.cast("long").alias("block"), none.cast("long").alias("different"))
    answers = exchange(asked.union(told), answer, "block long, piece int, different long, data binary")
    scores = scratch.store(answers.repartition("block").mapInArrow(gather, "block long, scores binary"))
    scratch.drop(model)
    return scores


def score_documents(docs: DataFrame, learn: str = "true") -> DataFrame:
    """Scores of every document, learnt from those for which the SQL condition
    ``learn`` on ``doc_id`` and ``text`` holds.

    ``score`` is the PPM log10 probability of the text in lower case (A-Z only)
    with its end.  ``base_score`` adds up smoothed unigram log10 probabilities of
    its words and one end token, ``n_tokens`` in all, of which ``n_known`` occur
    among the ``train_tokens``.  A null text is an empty one, repeated rows each
    get their row, and without any training document all bytes are equally likely.
    """
    spark = docs.sparkSession
    scratch, parts = Scratch(spark, "compression_model"), parts_of(spark)
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text", F.coalesce(F.expr(learn), F.lit(False)).alias("learnt"))

    def read(batches):
        number = TaskContext.get().partitionId() << 14
        for batch in blocks(batches, limit=ASKING_BYTES):
            data, bounds = _ended(batch.column("text"))
            words, known, index = _words_of(data, bounds)
            learnt = batch.column("learnt").to_numpy(zero_copy_only=False)
            times = np.bincount(index, weights=np.repeat(learnt, words.counts + 1), minlength=len(known))
            counted = _counted(data, bounds, learnt)
            row = {"block": number, "doc_id": batch.column("doc_id"), "learnt": learnt, "n_tokens": words.counts + 1,
                   "bytes": _compressed(data), "size": len(data),
                   "words": known.tobytes(), "counts": times.astype("<u4").tobytes(), "known": _steps(counted["gram"]), "times": _compressed(counted["n"])}
            number += 1
            lists = [pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), v if isinstance(v, pa.Array) else pa.array(v))
                     for v in (row["doc_id"], learnt, row["n_tokens"])]
            yield pa.RecordBatch.from_arrays([pa.array([row["block"]], pa.int64()), *lists, pa.array([row["size"]], pa.int64()), pa.array([len(counted)], pa.int64()),
                                              *(pa.array([row[c]], pa.binary()) for c in ("bytes", "words", "counts", "known", "times"))],
                                             names=["block", "doc_id", "learnt", "n_tokens", "size", "different", "bytes", "words", "counts", "known", "times"])

    read_blocks = scratch.store(docs.mapInArrow(
        read, f"block long, doc_id array<{kind}>, learnt array<boolean>, n_tokens array<long>, size long, different long, "
              "bytes binary, words binary, counts binary, known binary, times binary"))

    def send(batches):
        def found():
            for batch in batches:
                for block, words, counts in zip(batch.column("block").to_pylist(), batch.column("words"), batch.column("counts")):
                    hashes = np.frombuffer(words.as_buffer(), "<u8")
                    out = np.empty(len(hashes), dtype=WORD)
                    out["hash"], out["count"] = hashes, np.frombuffer(counts.as_buffer(), "<u4")
                    out["place"] = np.arange(len(hashes), dtype=np.uint64) | np.uint64(block) << INDEX_BITS
                    yield out, mix(hashes, 8)

        yield from packed(found(), parts)

    def add(batches):
        records = received(batches, WORD)
        records = records[np.argsort(records["hash"])]
        begin = np.flatnonzero(np.concatenate([[True], records["hash"][1:] != records["hash"][:-1]])[: len(records)])
        total = np.add.reduceat(records["count"].astype(np.int64), begin) if len(records) else np.zeros(0, np.int64)
        out = np.empty(len(records), dtype=TOTAL)
        out["place"], out["count"] = records["place"], np.repeat(total, np.diff(np.append(begin, len(records))))
        yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([np.int64(np.count_nonzero(total)).tobytes()], pa.binary())], names=["part", "data"])
        yield from packed([(out, mix(out["place"] >> INDEX_BITS, 9))], parts)

    def gather(batches):
        records = received(batches, TOTAL)
        records = records[np.argsort(records["place"])]
        block = records["place"] >> INDEX_BITS
        begin = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]])[: len(records)])
        data = [records["count"][a:b].tobytes() for a, b in zip(begin, np.append(begin[1:], len(records)))]
        yield pa.RecordBatch.from_arrays([pa.array(block[begin].astype(np.int64)), pa.array(data, pa.binary())], names=["block", "totals"])

    totals = scratch.store(exchange(read_blocks.select("block", "words", "counts").mapInArrow(send, PACKED), add, PACKED))
    different = sum(int.from_bytes(r["data"], "little") for r in
                    totals.where("part = -1").groupBy("part").agg(F.collect_list("data").alias("all")).selectExpr("explode(all) data").collect())
    trained = read_blocks.select(F.explode(F.arrays_zip("learnt", "n_tokens")).alias("x")).where("x.learnt").agg(F.sum("x.n_tokens")).first()[0] or 0
    usual = np.log10(trained + different + 1)

    def finish(batches):
        for batch in batches:
            for row in range(len(batch)):
                get = lambda name: batch.column(name)[row]
                count = np.frombuffer(get("totals").as_buffer(), "<u8")
                n_tokens = get("n_tokens").values.to_numpy()
                data = np.frombuffer(pa.decompress(get("bytes").as_buffer(), get("size").as_py(), "zstd"), np.uint8)
                bounds = np.concatenate([[0], np.flatnonzero(data == END) + 1])
                _, _, index = _words_of(data, bounds)
                # Found again in the text, which takes less room on the way than sending them along.
                gram = np.unique(np.concatenate([np.unique(own) for _, _, own in _grams_of(data, bounds)]))
                value = np.empty(len(gram))
                value[_by_part(gram, parts)[0]] = _unpacked(get("scores"), len(gram), "<f8")
                score = np.concatenate([np.add.reduceat(value[np.searchsorted(gram, own)], bounds[a:b] - bounds[a]) for a, b, own in _grams_of(data, bounds)])
                begin = np.cumsum(n_tokens) - n_tokens
                known = np.add.reduceat((count > 0)[index].astype(np.int64), begin)
                base = np.add.reduceat(np.log10(count + 1.0)[index], begin) - n_tokens * usual
                columns = [get("doc_id").values, get("learnt").values, pa.array(n_tokens), pa.array(known), pa.array(np.full(len(known), trained)),
                           pa.array(base), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "learnt", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    counted = scratch.store(exchange(totals.where("part >= 0"), gather, "block long, totals binary"))
    scratch.drop(totals)
    scores = block_scores(read_blocks.select("block", "different", "known", "times"), scratch, parts)
    return read_blocks.drop("words", "counts", "known", "times", "different").join(counted, "block").join(scores, "block").drop("block").mapInArrow(
        finish, f"doc_id {kind}, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and unigram scores of each document; a seventh of them, chosen by a
    checksum of the id, is held out from training."""
    held_out = "crc32(cast(doc_id as string)) % 7 = 2"
    found = score_documents(read_table(spark, data_dir, "documents"), f"not ({held_out})")
    return found.select("doc_id", F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"),
                        "n_tokens", "n_known", "train_tokens", "base_score", "score")
