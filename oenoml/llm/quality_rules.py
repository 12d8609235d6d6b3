"""Quality rules, lines first.

Every line of a text is held against rules for punctuation, navigation, symbols,
shouting, repetition and boilerplate; failing lines are removed, and a document
that loses too much of its text this way is rejected.  Two rules on the whole
document come first: enough words, and not too many of them in repeated windows.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from oenoml.llm.words import NOT_SPACE, Runs, blocks, split, text_bytes, windows
from oenoml.sources.tables import read_table

MIN_WORDS = 20
MAX_REPEATED = 0.30
REPEAT_WINDOW = 8
# Bytes of text that are judged at once.
BLOCK_BYTES = 1 << 20
# A document keeps at least this share of its words, or goes.
MIN_KEPT = 0.5

# Marks that end a sentence in common scripts, and what may close it.
TERMINAL = tuple(".!?…。！？؟।")
CLOSING = "\"'”’»)]*_"
SEPARATORS = "|»›•·"
SYMBOLS = "#*$%&|<>"
BOILERPLATE = (
    "all rights reserved", "licensed under", "licenced under", "released under", "general public license",
    "copyright (c)", "copyright ©", "terms of use", "terms of service", "terms and conditions", "privacy policy",
    "cookie policy", "cookie settings", "accept cookies", "accept all cookies", "sign up for our newsletter",
    "subscribe to our", "enable javascript", "share on facebook", "share on twitter",
)

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
REPORT = ("doc_id {id}, " + ", ".join(f"{c} long" for c in _COUNTS)
          + ", base_failed boolean, kept boolean, n_bad_lines long, kept_words long")


def line_fault(line: str, words: list[str]) -> str | None:
    """The rule that a line of ``words`` breaks, if any."""
    count = len(words)
    if not line.rstrip().rstrip(CLOSING).endswith(TERMINAL):
        return "punctuation"
    if count > 1 and sum(map(line.count, SEPARATORS)) * 5 >= count:
        return "navigation"
    if sum(map(line.count, SYMBOLS)) * 4 > count:
        return "symbols"
    if count >= 3 and line.count("!") * 3 > count or count >= 8 and line.isupper():
        return "shouting"
    if count >= 12 and len(set(words)) * 4 < count:
        return "repetition"
    return None


def clean_lines(text: str) -> tuple[str, int, int, int]:
    """The text without failing lines, how many failed, and its words after and
    before.  A line without a word breaks no rule."""
    lines, kept, before, after = text.split("\n"), [], 0, 0
    low = text.lower()
    phrases = [phrase for phrase in BOILERPLATE if phrase in low]
    for line in lines:
        words = line.split()
        before += len(words)
        if not words or not (line_fault(line, words) or phrases and any(p in line.lower() for p in phrases)):
            kept.append(line)
            after += len(words)
    failed = len(lines) - len(kept)
    return "\n".join(kept) if failed else text, failed, after, before


def _repeated_words(first: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """Words of each text inside windows that the same text has twice or more."""
    runs, starts = Runs.of(hashes), windows(first, size)
    text = np.searchsorted(first, starts, "right").astype(np.uint64)
    found = runs(starts, starts + size) + text * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(found)
    same = found[order[1:]] == found[order[:-1]]
    twice = starts[order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]] if len(starts) else starts
    steps = np.zeros(len(hashes) + 1, dtype=np.int32)
    np.add.at(steps, twice, 1)
    np.add.at(steps, twice + size, -1)
    return np.diff(np.concatenate([[0], np.cumsum(np.cumsum(steps[:-1]) > 0)])[first])


def _duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def _judge(batch: pa.RecordBatch, min_kept: float) -> tuple[dict[str, np.ndarray], list[str | None]]:
    """Counts and verdicts for a block of texts, and their cleaned texts."""
    texts = batch.column("text").to_pylist()
    data, bounds = text_bytes(batch.column("text"))
    words = split(data, bounds)
    sums = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])
    out = {"n_words": words.counts, "word_chars": sums(NOT_SPACE[data] & (data & 0xC0 != 0x80)),
           "n_symbols": sums(_IS_SYMBOL[data]),
           "n_dup_lines": np.array([_duplicate_lines(t or "") for t in texts], dtype=np.int64),
           "n_repeat_words": _repeated_words(words.first, words.hashes(), REPEAT_WINDOW)}
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (out["n_repeat_words"] > MAX_REPEATED * out["n_words"] + 1e-9)
    cleaned = [clean_lines(t or "") for t in texts]
    out["n_bad_lines"] = np.array([c[1] for c in cleaned], dtype=np.int64)
    out["kept_words"] = np.array([c[2] for c in cleaned], dtype=np.int64)
    total = np.array([c[3] for c in cleaned], dtype=np.int64)
    out["kept"] = ~out["base_failed"] & (out["kept_words"] >= min_kept * total)
    return out, [c[0] for c in cleaned]


def judge_quality(docs: DataFrame, min_kept: float = MIN_KEPT) -> DataFrame:
    """Counts and the verdict for every document: ``base_failed`` by the two
    whole-document rules, ``kept`` if it also keeps ``min_kept`` of its words.

    A null or empty text has no words and fails.  Repeated rows each get their
    row.  Only ``doc_id`` and ``text`` are read.
    """
    schema = REPORT.format(id=docs.schema["doc_id"].dataType.simpleString())
    names = re.findall(r"(\w+) \w+(?:,|$)", schema)

    def judge(batches):
        for batch in blocks(batches, limit=BLOCK_BYTES):
            found, _ = _judge(batch, min_kept)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(found[n]) for n in names[1:])], names=names)

    return docs.select("doc_id", "text").mapInArrow(judge, schema)


def clean_documents(docs: DataFrame, min_kept: float = MIN_KEPT) -> DataFrame:
    """The documents that pass, without their failing lines; all columns stay."""

    def clean(batches):
        for batch in blocks(batches, limit=BLOCK_BYTES):
            found, cleaned = _judge(batch, min_kept)
            at = batch.schema.get_field_index("text")
            field = batch.schema.field(at)
            yield batch.set_column(at, field, pa.array(cleaned, field.type)).filter(pa.array(found["kept"]))

    return docs.mapInArrow(clean, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document and whether it is kept."""
    return judge_quality(read_table(spark, data_dir, "documents"))
