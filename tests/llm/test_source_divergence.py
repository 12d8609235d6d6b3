"""The audit of sources against a plain computation over all pairs and terms."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np

from oenoml.llm.source_divergence import audit_sources, tree_corrections

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "lang string, source string, text string, term string, value int"


def expected(rows, least=3, top=200):
    counts, in_docs, out = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        words = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(words)
        in_docs[lang or ""].update(set(words))
    for lang, docs in in_docs.items():
        kept = [term for term, n in docs.items() if n >= least]
        found = {source: n for (other, source), n in counts.items() if other == lang}

        def shares(n):
            total = sum(n[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (n[t] + 1) // total for t in kept}

        of_lang, of = shares(sum(found.values(), Counter())), {source: shares(n) for source, n in found.items()}
        distance = lambda p, q: (p - q) ** 2 // q
        for source, p in of.items():
            pairs = sorted((-sum(distance(p[t], of[other][t]) for t in kept), other.encode(), other) for other in of if other != source)
            typical = sorted((-distance(p[t], of_lang[t]), t.encode(), t) for t in kept if found[source][t] and p[t] > of_lang[t])[:top]
            out |= {(lang, source, part, item, -value, rank) for part, items in (("pair", pairs), ("term", typical))
                    for rank, (value, _, item) in enumerate(items, 1)}
    return out


def _audit(spark, rows, **options):
    return [tuple(r) for r in audit_sources(spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS), **options).collect()]


def test_audit_of_small_sources(spark):
    rows = [("en", f"s{n % 5}", " ".join(f"w{chr(97 + (n * k) % 23)} Straße-{chr(65 + n % 3)}" for k in range(n % 9))) for n in range(120)]
    rows += [("en", "empty", None), ("en", None, "wa wa wb"), (None, "s1", "unknown"), (None, "s2", "words"), ("fr", "alone", "a b c a")] + [("de", "s1", "ja ja")] * 3
    found = _audit(spark, rows)
    assert len(found) == len(set(found)) and set(found) == expected(rows)
    assert set(_audit(spark, rows, least=1, top=2)) == expected(rows, 1, 2)


def test_audit_of_documents(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("lang", "source", "text").collect()]
    assert set(_audit(spark, rows)) == expected(rows)


def test_no_documents_have_no_sources(spark):
    assert _audit(spark, []) == []


def test_shared_paths_count_every_term():
    """Rows that begin alike give what they give one by one."""
    rng = np.random.default_rng(0)
    rows = [[(g, int(rng.integers(5, 8)) * 100, 3 + g) for g in range(5) if rng.random() < 0.6] for _ in range(300)]
    parts = lambda some: (np.cumsum([0] + [len(r) for r in some]), *(np.array([e[k] for r in some for e in r], dtype=np.int64) for k in range(3)))
    together = tree_corrections(*parts(rows), np.ones(len(rows), dtype=np.int64))
    apart = Counter()
    for row in rows:
        for pair, value in tree_corrections(*parts([row]), np.ones(1, dtype=np.int64)).items():
            apart[pair] += value
    assert dict(together) == dict(apart)
