"""Personal data and secrets, by rules and a semi-Markov random field.

Rules find well-formed addresses, card and phone numbers.  A semi-Markov
conditional random field then reads every stretch of words with digits or an
``@`` and scores whole candidate spans of up to four words, by features such as
their number of digits, their separators and the word before.  Dynamic
programming picks boundaries and kinds for the stretch together.  It is trained
on what the rules, and a few sure patterns for secrets, find in a bounded sample
of the documents.  What it finds beside the rules' spans is added to them.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenoml.llm.words import blocks
from oenoml.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS, "secret")
# Words in the longest candidate span.
LONGEST = 4
# Documents and different stretches that the field is trained on.
SAMPLE_DOCUMENTS = 20_000
SAMPLE_STRETCHES = 3_000

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Sure forms of secrets, for training only.
SECRET = re.compile(r"AKIA[0-9A-Z]{16}|(?<==)[0-9a-f]{16,}|(?<=\")[0-9a-f]{32,}(?=\")")

WORD = re.compile(r"\S+")
SIGNAL = re.compile(r"[0-9@]")
EDGES = "\"'<>,;:!?."
CUES = {"email": r"e?-?mails?|contact", "ip": "ip|host|server|address", "card": "card|visa|mastercard|credit|konto|carte|tarjeta",
        "phone": r"tel|phone|call|fax|mobile|tél|telefon|teléfono", "secret": "password|passwort|token|key|secret|api|pwd"}
CUE = re.compile("|".join(f"(?P<{kind}>^(?:{words})$)" for kind, words in CUES.items()), re.I)

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses from left to right: from each ``@``, back over what may stand
    before it and on over the domain."""
    free, at = 0, text.find("@")
    while at >= 0:
        begin = free + len(text[free:at].rstrip(LOCAL))
        found = DOMAIN.match(text, at) if begin < at else None
        if found:
            yield "email", begin, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def rule_spans(text: str) -> list[Span]:
    """Spans by rule, in the order of ``KINDS`` and then of the text."""
    out = list(_emails(text)) if "@" in text else []
    if SIGNAL.search(text):
        out += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (p.lstrip("0") for p in m[0].split(".")))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                out.append(("card", *m.span()))
        out += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15] if "+" in text else []
    return out


def stretches(text: str) -> Iterator[tuple[list[tuple[int, int]], str]]:
    """Runs of words with a digit or an ``@``, and the word before each."""
    held: list[tuple[int, int]] = []
    before = last = ""
    for word in WORD.finditer(text):
        if SIGNAL.search(word[0]):
            if not held:
                before = last
            held.append(word.span())
        elif held:
            yield held, before
            held = []
        last = word[0]
    if held:
        yield held, before


def _trim(text: str, begin: int, end: int) -> tuple[int, int]:
    """A span without the quotes and marks around it, or the name before ``=``."""
    begin = max(begin, text.rfind("=", begin, end) + 1)
    part = text[begin:end]
    begin += len(part) - len(part.lstrip(EDGES))
    return begin, max(begin, begin + len(part.strip(EDGES)))


def features(span: str, words: int, before: str) -> list[str]:
    """What a candidate span looks like as a whole."""
    digits, letters = sum(map(str.isdigit, span)), sum(map(str.isalpha, span))
    groups = re.findall("[0-9]+", span)
    out = ["any", f"words {words}", "digits " + next((str(n) for n in (0, 6, 8, 12, 15, 19) if digits <= n), "more")]
    out.append("only digits" if digits == len(span) else "no letters" if not letters else "mixed" if digits else "no digits")
    tests = {"at": "@" in span and "." in span.partition("@")[2], "plus": span.startswith("+"), "brackets": "(" in span,
             "quad": len(groups) == 4 and span.count(".") == 3 and not letters, "octets": bool(groups) and max(map(len, groups)) <= 3,
             "long mix": digits and letters and len(span) >= 16 and span.isalnum(), "blank": " " in span, "dash": "-" in span}
    out += [name for name, true in tests.items() if true]
    cue = CUE.search(before.strip(EDGES + "=()"))
    return out + ([f"cue {cue.lastgroup}"] if cue else [])


class Field:
    """Weights of features by label, with training and decoding."""

    def __init__(self, names: list[str]):
        self.index = {name: n for n, name in enumerate(names)}
        self.weights = np.zeros((len(names), len(LABELS)))

    def scores(self, found: list[str]) -> np.ndarray:
        return self.weights[[self.index[f] for f in found if f in self.index]].sum(axis=0)

    def _table(self, candidates: dict[tuple[int, int], list[str]]) -> dict[tuple[int, int], np.ndarray]:
        table = {span: self.scores(found) for span, found in candidates.items()}
        for (begin, end), score in table.items():
            if end - begin > 1:
                score[0] = -np.inf  # what isn't personal data goes word by word
        return table

    def decode(self, candidates: dict[tuple[int, int], list[str]], size: int) -> list[tuple[int, int, str]]:
        """The best way to divide ``size`` words into labelled spans."""
        table = self._table(candidates)
        best, back = np.full(size + 1, -np.inf), [(0, 0)] * (size + 1)
        best[0] = 0
        for (begin, end), score in sorted(table.items(), key=lambda x: x[0][1]):
            label = int(score.argmax())
            if best[begin] + score[label] > best[end]:
                best[end], back[end] = best[begin] + score[label], (begin, label)
        out, end = [], size
        while end:
            begin, label = back[end]
            if label:
                out.append((begin, end, LABELS[label]))
            end = begin
        return out[::-1]

    def gradient(self, candidates: dict[tuple[int, int], list[str]], size: int, gold: set[tuple[int, int, int]]) -> np.ndarray:
        """Features of the right division less those expected of all divisions."""
        table = self._table(candidates)
        ahead, behind = np.full(size + 1, -np.inf), np.full(size + 1, -np.inf)
        ahead[0] = behind[size] = 0
        total = {span: np.logaddexp.reduce(score) for span, score in table.items()}
        for begin, end in sorted(table, key=lambda x: x[1]):
            ahead[end] = np.logaddexp(ahead[end], ahead[begin] + total[begin, end])
        for begin, end in sorted(table, reverse=True):
            behind[begin] = np.logaddexp(behind[begin], behind[end] + total[begin, end])
        out = np.zeros_like(self.weights)
        for (begin, end), score in table.items():
            change = -np.exp(ahead[begin] + score + behind[end] - ahead[size])
            for label in range(len(LABELS)):
                change[label] += (begin, end, label) in gold
            out[[self.index[f] for f in candidates[begin, end]]] += change
        return out

    def fit(self, examples: list[tuple[dict, int, set, float]], turns: int = 60, rate: float = 0.5) -> None:
        """Adaptive gradient ascent on the likelihood of weighted examples."""
        seen = np.full_like(self.weights, 1e-6)
        for _ in range(turns):
            step = sum((weight * self.gradient(*example) for *example, weight in examples), -0.01 * self.weights)
            seen += step ** 2
            self.weights += rate * step / np.sqrt(seen)


def _candidates(text: str, words: list[tuple[int, int]], before: str) -> dict[tuple[int, int], list[str]]:
    out = {}
    for begin in range(len(words)):
        for end in range(begin + 1, min(len(words), begin + LONGEST) + 1):
            a, b = _trim(text, words[begin][0], words[end - 1][1])
            cue = before if not begin else text[slice(*words[begin - 1])]
            name = text[words[begin][0]:a]
            out[begin, end] = features(text[a:b], end - begin, name if "=" in name else cue)
    return out


def _examples(text: str) -> Iterator[str]:
    """Short stretches with their rule spans, as text that equal ones share."""
    known = rule_spans(text) + [("secret", *m.span()) for m in SECRET.finditer(text)]
    for words, before in stretches(text):
        if len(words) > 3 * LONGEST:
            continue
        gold, taken = [], set()
        for kind, begin, end in known:
            inside = [n for n, (a, b) in enumerate(words) if a < end and b > begin]
            if inside and len(inside) <= LONGEST and not taken & set(inside):
                taken |= set(inside)
                gold.append((inside[0], inside[-1] + 1, LABELS.index(kind)))
        gold += [(n, n + 1, 0) for n in range(len(words)) if n not in taken]
        yield json.dumps([[[*span, found] for span, found in _candidates(text, words, before).items()], len(words), sorted(gold)])


def train(docs: DataFrame) -> Field:
    """Fit the field to what the rules find in a sample of the documents.  The
    sample is drawn by a hash of the id and has about ``SAMPLE_DOCUMENTS``."""
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))

    def read(batches):
        for batch in blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array([e for t in batch.column("text").to_pylist() if t for e in _examples(t)], pa.string())], names=["example"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("text")
    counted = sample.mapInArrow(read, "example string").groupBy("example").count()
    rows = counted.orderBy(F.desc("count"), "example").limit(SAMPLE_STRETCHES).collect()
    examples = []
    for example, count in rows:
        found, size, gold = json.loads(example)
        examples.append(({(a, b): f for a, b, f in found}, size, {tuple(g) for g in gold}, float(np.log1p(count))))
    field = Field(sorted({f for candidates, *_ in examples for found in candidates.values() for f in found}))
    if examples:
        field.fit(examples)
    return field


def all_spans(text: str, field: Field) -> tuple[list[Span], list[Span]]:
    """Spans by rule, and those with what the field adds beside them."""
    if not SIGNAL.search(text):
        return [], []
    base = rule_spans(text)
    taken, added = sorted((begin, end) for _, begin, end in base), []
    ends = np.maximum.accumulate([end for _, end in taken]) if taken else np.zeros(0, int)
    for words, before in stretches(text):
        for first, last, kind in field.decode(_candidates(text, words, before), len(words)):
            begin, end = _trim(text, words[first][0], words[last - 1][1])
            until = np.searchsorted([b for b, _ in taken], end)
            if begin < end and not (until and ends[until - 1] > begin):
                added.append((kind, begin, end))
    return base, sorted(base + added, key=lambda s: (LABELS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """``doc_id``, spans by rule (``base``) and all spans (``found``), each a list
    of ``kind:start:end`` in code points, by kind and place.

    Null and empty texts have none.  Repeated rows each get their row.  Only
    ``doc_id`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def find(batches):
        for batch in blocks(batches):
            found = [all_spans(t or "", shared.value) for t in batch.column("text").to_pylist()]
            lists = [pa.array([[f"{k}:{a}:{b}" for k, a, b in spans] for spans in side], pa.list_(pa.string())) for side in (zip(*found) if found else ([], []))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], names=["doc_id", "base", "found"])

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, base array<string>, found array<string>")


def mask_text(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind; overlapping ones are joined."""
    out, at = [], 0
    for kind, begin, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if begin >= at:
            out += [text[at:begin], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def mask_personal_data(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """The documents with personal data masked; all rows and columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(field or train(docs))

    def mask(batches):
        for batch in blocks(batches):
            texts = [t and mask_text(t, all_spans(t, shared.value)[1]) for t in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by rule, a digest and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = find_personal_data(docs, train(docs))
    count = lambda kind: F.size(F.filter("base", lambda s: s.startswith(kind + ":"))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(F.array_join("base", ","), 256).alias("base_sha256"),
                        F.array_join("found", ",").alias("spans"))
