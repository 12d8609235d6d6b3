"""Language identification by nearest centroid.

A text is a vector of letter trigrams, hashed to a fixed number of buckets and
weighted by TF-IDF, of length one.  Each language has several centroids, found by
clustering a bounded sample of its labelled texts, and a text gets the language
of the centroid with the greatest cosine.  A text farther from it than that
centroid's own texts is marked as unlike all known languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenoml.llm.words import blocks, text_bytes
from oenoml.sources.tables import read_table

BUCKET_BITS = 12
CENTROIDS = 4
# Labelled texts that centroids are fitted on, in all and for each language.
SAMPLE_ROWS = 2400
SAMPLE_PER_LANGUAGE = 600
# Texts that are vectors at the same time.
ROWS = 512
UNKNOWN = "und"

_LETTER = np.arange(256, dtype=np.uint8)
_LETTER[:128] = 32
_LETTER[97:123] = np.arange(97, 123)


def counts(texts: pa.Array) -> np.ndarray:
    """Trigram counts of each text; all that isn't a letter counts as a space."""
    data, bounds = text_bytes(pc.utf8_lower(texts))
    data = _LETTER[data].astype(np.uint32)
    gram = data[:-2] << 16 | data[1:-1] << 8 | data[2:] if len(data) > 2 else data[:0]
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))[: len(gram)]
    inside = np.ones(len(gram), dtype=bool)
    for back in (1, 2):
        last = bounds[1:] - back
        inside[last[(last >= 0) & (last < len(gram))]] = False
    inside &= (gram >> 8 != 0x2020) & (gram & 0xFFFF != 0x2020)
    bucket = (gram[inside] * np.uint32(2654435769)) >> np.uint32(32 - BUCKET_BITS)
    size = 1 << BUCKET_BITS
    return np.bincount(text[inside].astype(np.int64) * size + bucket, minlength=len(texts) * size).reshape(-1, size)


def _slices(batches) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        for at in range(0, len(batch), ROWS):
            yield batch.slice(at, ROWS)


@dataclass
class Languages:
    """Centroids with the language and the least usual cosine of each."""

    idf: np.ndarray
    names: list[str]
    language: np.ndarray
    centroids: np.ndarray
    reach: np.ndarray

    def vectors(self, count: np.ndarray) -> np.ndarray:
        weighted = np.log1p(count).astype(np.float32) * self.idf
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)

    def predict(self, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language number, cosine, and whether that is too far from it."""
        cosine = self.vectors(count) @ self.centroids.T
        best = cosine.argmax(axis=1)
        near = np.clip(cosine[np.arange(len(best)), best], 0, 1).astype(float)
        return self.language[best], near, near < self.reach[best]


def cluster(vectors: np.ndarray, count: int, turns: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit length, each begun at the vector farthest from the
    others, and the cosine that all but one in a hundred of its vectors reach."""
    centroids = [vectors.mean(axis=0)]
    for _ in range(1, min(count, len(vectors))):
        centroids.append(vectors[(vectors @ np.array(centroids).T).max(axis=1).argmin()])
    centroids = np.array(centroids)
    for _ in range(turns):
        own = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.array([vectors[own == c].mean(axis=0) if (own == c).any() else centroids[c] for c in range(len(centroids))])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    cosine = vectors @ centroids.T
    own = cosine.argmax(axis=1)
    reach = [np.quantile(cosine[own == c, c], 0.01) if (own == c).any() else 1.0 for c in range(len(centroids))]
    return centroids, np.array(reach)


def learn(labelled: DataFrame) -> Languages | None:
    """Fit centroids to rows of ``text`` and ``lang``.

    Document frequencies cover all rows.  Centroids are fitted on a sample whose
    size is bounded: rows whose hash falls under the share that gives each
    language its number.
    """
    labelled = labelled.where("text is not null and lang is not null")

    def frequencies(batches):
        total, rows = np.zeros(1 << BUCKET_BITS, dtype=np.int64), 0
        for batch in _slices(batches):
            total += np.count_nonzero(counts(batch.column("text")), axis=0)
            rows += len(batch)
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(total))), pa.array([rows, *total])], names=["bucket", "n"])

    found = dict(labelled.select("text").mapInArrow(frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect())
    rows = found.pop(-1, 0)
    if not rows:
        return None
    documents = np.array([found[b] for b in range(1 << BUCKET_BITS)])
    idf = np.log((1 + rows) / (1 + documents)).astype(np.float32) + 1
    sizes = sorted(labelled.groupBy("lang").count().collect(), key=lambda r: (-r["count"], r["lang"]))
    each = max(1, min(SAMPLE_PER_LANGUAGE, SAMPLE_ROWS // len(sizes)))
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r["lang"], min(1.0, each / r["count"]))))
    chance = F.pmod(F.xxhash64("text", F.lit(17)), F.lit(1 << 30)) / (1 << 30)

    def sample(batches):
        for batch in _slices(batches):
            data = [x.tobytes() for x in np.minimum(counts(batch.column("text")), 65535).astype("<u2")]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(data, pa.binary())], names=["lang", "data"])

    sampled = labelled.where(chance < share[F.col("lang")]).select("text", "lang").mapInArrow(sample, "lang string, data binary")
    by_language: dict[str, list[np.ndarray]] = {}
    for row in sampled.collect():
        by_language.setdefault(row["lang"], []).append(np.frombuffer(row["data"], "<u2"))
    names = [r["lang"] for r in sizes if r["lang"] in by_language]
    model = Languages(idf, names, np.zeros(0, int), np.zeros((0, len(idf))), np.zeros(0))
    fitted = [cluster(model.vectors(np.array(by_language[name])), CENTROIDS) for name in names]
    model.language = np.repeat(np.arange(len(names)), [len(c) for c, _ in fitted])
    model.centroids = np.concatenate([c for c, _ in fitted]).astype(np.float32)
    model.reach = np.concatenate([r for _, r in fitted])
    return model


def identify(docs: DataFrame, model: Languages | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (the cosine) and ``unlike``: whether
    the text is farther from its language than that language's texts.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text without a model.  A text too short for a trigram gets the commonest
    language with score 0.  Only ``doc_id`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def predict(batches):
        for batch in _slices(batches):
            texts = batch.column("text").to_pylist()
            lettered = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], dtype=bool)
            languages, near, unlike = np.zeros(len(texts), int), np.zeros(len(texts)), np.ones(len(texts), bool)
            if shared.value:
                languages, near, unlike = shared.value.predict(counts(batch.column("text")))
            known = lettered & bool(shared.value)
            names = [shared.value.names[x] if ok else UNKNOWN for x, ok in zip(languages, known)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(known, near, 0.0)),
                                              pa.array(unlike | ~known)], names=["doc_id", "lang_pred", "score", "unlike"])

    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, unlike boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a quarter of them, chosen by a checksum of
    the id, is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.expr("crc32(cast(doc_id as string)) % 4 = 2"), F.lit(False))
    found = identify(docs, learn(docs.where(~held_out & F.col("doc_id").isNotNull())))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "unlike")
