"""Document quality by co-training two classifiers.

One classifier sees only the text: its shapes of letters, marks and digits and
how often it repeats words.  The other sees only the page's metadata: source,
language, length and line layout.  In each of several rounds, either one labels
the unlabelled documents it is most sure of for the other to learn from.  Both are
then calibrated on labelled documents kept aside, and their evidence is combined
to score all documents.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenoml.llm.words import blocks, text_bytes
from oenoml.sources.tables import read_table

SHAPES = 512
METADATA = 128
ROWS = 1024
# Documents that the classifiers are fitted on.
LABELLED = 4000
UNLABELLED = 6000
ROUNDS = 5
# Pseudo-labels that a classifier hands over in a round, and how sure it is.
HANDED = 200
SURE = 0.95
LEAST_SCORE = 0.5

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[48:58], _SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:] = 48, 65, 97, 97


def text_view(texts: pa.Array) -> np.ndarray:
    """Shares of hashed shape trigrams, and how varied the words are."""
    data, bounds = text_bytes(texts)
    shape = _SHAPE[data].astype(np.uint32)
    gram = shape[:-2] << 16 | shape[1:-1] << 8 | shape[2:] if len(shape) > 2 else shape[:0]
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))[: len(gram)]
    bucket = (gram * np.uint32(2654435769)) >> np.uint32(23)
    counts = np.bincount(text * SHAPES + bucket, minlength=len(texts) * SHAPES).reshape(-1, SHAPES)
    shares = np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))
    words = [(t or "").split() for t in texts.to_pylist()]
    size = np.array([len(w) for w in words])
    varied = np.array([len(set(w)) for w in words]) / np.maximum(1, size)
    expected = np.maximum(1, size) ** -0.1
    return np.column_stack([shares, varied, varied < 0.4 * expected, size < 20, np.ones(len(texts))])


def metadata_view(batch: pa.RecordBatch) -> np.ndarray:
    """Hashed source and language, and sizes of the page and its lines in steps."""
    out = np.zeros((len(batch), METADATA))
    out[:, -1] = 1
    columns = (batch.column(c).to_pylist() for c in ("source", "lang", "chars", "lines"))
    for row, (source, lang, chars, lines) in enumerate(zip(*columns)):
        out[row, zlib.crc32(f"source {source}".encode()) % 64] = 1
        out[row, 64 + zlib.crc32(f"lang {lang}".encode()) % 16] = 1
        out[row, 80 + min(15, (chars or 0).bit_length())] = 1
        out[row, 96 + min(15, (lines or 0).bit_length())] = 1
        out[row, 112 + min(14, ((chars or 0) // max(1, lines or 0)).bit_length())] = 1
    return out


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, turns: int = 15) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Classifier:
    """Weights of each view and of their combination."""

    views: list[np.ndarray]
    together: np.ndarray

    def evidence(self, views: list[np.ndarray]) -> np.ndarray:
        return np.column_stack([*(x @ w for x, w in zip(views, self.views)), np.ones(len(views[0]))])

    def score(self, views: list[np.ndarray]) -> np.ndarray:
        return _probability(self.evidence(views) @ self.together)


def co_train(views: list[np.ndarray], labels: np.ndarray, pool: list[np.ndarray], rounds: int = ROUNDS) -> Classifier:
    """Fit both views, with pseudo-labels from each other; every fourth labelled
    row is kept for calibration."""
    aside = np.arange(len(labels)) % 4 == 3 if len(labels) >= 40 else np.zeros(len(labels), bool)
    learnt = [(x[~aside], labels[~aside]) for x in views]
    free = [np.ones(len(pool[0]), bool) for _ in views]
    weights = [logistic(*side) for side in learnt]
    for _ in range(rounds):
        for giver, taker in ((0, 1), (1, 0)):
            sure = _probability(pool[giver] @ weights[giver])
            for label, confidence in ((1, sure), (0, 1 - sure)):
                best = np.flatnonzero(free[taker] & (confidence >= SURE))
                best = best[np.argsort(-confidence[best], kind="stable")][:HANDED]
                free[taker][best] = False
                learnt[taker] = (np.concatenate([learnt[taker][0], pool[taker][best]]), np.append(learnt[taker][1], np.full(len(best), label)))
        weights = [logistic(*side) for side in learnt]
    model = Classifier(weights, np.array([1.0, 0.0, 0.0]))
    kept = aside if aside.any() else ~aside
    model.together = logistic(model.evidence([x[kept] for x in views]), labels[kept])
    return model


def _prepared(docs: DataFrame, *more: str) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", "text", F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"),
                       F.length(text).alias("chars"), (F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1).alias("lines"), *more)


def _slices(batches):
    for batch in blocks(batches):
        for at in range(0, len(batch), ROWS):
            yield batch.slice(at, ROWS)


def train(docs: DataFrame, labels: DataFrame) -> Classifier | None:
    """Co-train on a bounded sample of labelled and other documents, drawn by a
    hash of the id.  Rows with a null label count as unlabelled."""
    docs = docs.select("doc_id", "text", "source", "lang")
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    n_known, n_all = known.count(), docs.count()
    if not n_known:
        return None
    chance = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 20)) / (1 << 20)
    picked = known.where(chance < LABELLED / n_known)
    sample = _prepared(docs.join(picked, "doc_id"), "quality").union(
        _prepared(docs.where(chance < UNLABELLED / n_all).join(known, "doc_id", "left_anti"), F.lit(None).cast("int").alias("quality")))

    def read(batches):
        for batch in _slices(batches):
            data = [[x.astype("<f4").tobytes() for x in view] for view in (text_view(batch.column("text")), metadata_view(batch))]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), *(pa.array(d, pa.binary()) for d in data)], names=["quality", "text", "metadata"])

    rows = sample.mapInArrow(read, "quality int, text binary, metadata binary").collect()
    views = lambda some: [np.array([np.frombuffer(r[c], "<f4") for r in some]).reshape(len(some), -1).astype(float) for c in ("text", "metadata")]
    labelled, others = [r for r in rows if r["quality"] is not None], [r for r in rows if r["quality"] is None]
    if not labelled:
        return None
    pool = views(others) if others else [x[:0] for x in views(labelled)]
    return co_train(views(labelled), np.array([float(r["quality"] > 0) for r in labelled]), pool)


def score_quality(docs: DataFrame, model: Classifier | None, least: float = LEAST_SCORE) -> DataFrame:
    """``doc_id``, the ``score`` that a document is good, what each view alone
    says, and whether the document is ``kept``.

    Null and empty texts are scored as such.  Repeated rows each get their row.
    Without a model every document scores one half and is kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def predict(batches):
        for batch in _slices(batches):
            columns = [np.full(len(batch), 0.5)] * 3
            if shared.value:
                views = [text_view(batch.column("text")), metadata_view(batch)]
                alone = _probability(shared.value.evidence(views)[:, :2])
                columns = [shared.value.score(views), alone[:, 0], alone[:, 1]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns), pa.array(columns[0] >= least)],
                                             names=["doc_id", "score", "text_score", "metadata_score", "kept"])

    return _prepared(docs).mapInArrow(predict, f"doc_id {kind}, score double, text_score double, metadata_score double, kept boolean")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good, learnt from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, train(docs, read_table(spark, data_dir, "labels")))
