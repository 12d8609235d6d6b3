"""How the wording of each source differs from others of the same language.

Every source gives each term of its language a smoothed share of its words, in parts
of a thousand million.  Two sources are compared by the chi-square distance of all
shares.  Most terms are missing from most sources, so the distance is first taken as
if both sources lacked every term, and then corrected for the terms that they have.

Corrections for terms that both sources have come from a frequent-pattern tree.  A term
is a row of its nonzero counts in the order of the sources; rows that begin alike share
a path, and each node knows how many terms pass through it.  So a pair of counts is
worked out once for each node and ancestor, not once for each term.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from oenoml.llm.tables import Scratch
from oenoml.sources.tables import read_table

SCALE = 1_000_000_000
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
# Terms are letters and everything outside ASCII; all other bytes become spaces.
LETTERS = bytes(byte if byte >= 128 or chr(byte).islower() else byte + 32 if chr(byte).isupper() else 32 for byte in range(256))
# Counts that a task holds before it sends them on.
HELD_TERMS = 500_000


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, occurrences ``n`` and documents ``docs``, summed
    up within each task only."""

    def count(batches):
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def send():
            for (lang, source), (n, in_docs) in found.items():
                # Both have their terms in the order in which they were first seen.
                columns = [pa.repeat(pa.scalar(lang), len(n)), pa.repeat(pa.scalar(source), len(n)), pa.array(n, pa.binary()).cast(pa.string()),
                           pa.array(n.values(), pa.int64()), pa.array(in_docs.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])
            found.clear()

        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = text.translate(LETTERS).split()
                n, in_docs = found[lang, source]
                n.update(terms)
                in_docs.update(dict.fromkeys(terms).keys())
            if sum(len(n) for n, _ in found.values()) > HELD_TERMS:
                yield from send()
        yield from send()

    return docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(count, "lang string, source string, term string, n long, docs long")


def share(n: str, total: str = "total", terms: str = "terms") -> F.Column:
    """The smoothed share of ``n`` words, exact for any count."""
    return F.expr(f"1 + ({SCALE} * (cast({n} as decimal(20, 0)) + 1)) div (cast({total} as decimal(20, 0)) + {terms})")


def distance(p: str, q: str) -> F.Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys' first places, the number of each row's key, and sums of values."""
    _, first, number = np.unique(keys, return_index=True, return_inverse=True)
    total = np.zeros(len(first), dtype=np.int64)
    np.add.at(total, number, values)
    return first, number, total


def tree_corrections(offsets: np.ndarray, group: np.ndarray, p: np.ndarray, absent: np.ndarray, weight: np.ndarray) -> dict[tuple[int, int], int]:
    """Corrections of the distance for terms that both groups have.

    Row ``i`` has the entries ``offsets[i]`` up to ``offsets[i + 1]``: the number of the
    group, the share ``p`` there and the share of an ``absent`` term; it stands for
    ``weight[i]`` terms.  The result is by pairs of groups.
    """
    lengths, rows = np.diff(offsets), np.arange(len(offsets) - 1)
    node = np.zeros(len(rows), dtype=np.int64)
    groups = int(group.max(initial=0)) + 1
    # The same number for the same group and share.
    kind = np.unique(p, return_inverse=True)[1] * groups + group
    kinds = int(kind.max(initial=0)) + 1
    # Nodes by depth: the number of the parent and the entry.
    levels: list[tuple[np.ndarray, np.ndarray]] = []
    out: dict[tuple[int, int], int] = defaultdict(int)
    for depth in range(int(lengths.max(initial=0))):
        more = lengths[rows] > depth
        rows, node = rows[more], node[more]
        entry = offsets[rows] + depth
        first, number, passing = _summed(node * kinds + kind[entry], weight[rows])
        above, here = node[first], entry[first]
        parent, found = above, []
        for parents, entries in reversed(levels):
            there = entries[above]
            for a, b in ((here, there), (there, here)):
                change = (_distance(p[a], p[b]) - _distance(p[a], absent[b])) - (_distance(absent[a], p[b]) - _distance(absent[a], absent[b]))
                found.append((group[a] * groups + group[b], change * passing))
            above = parents[above]
        if found:
            pair, change = map(np.concatenate, zip(*found))
            one, _, total = _summed(pair, change)
            for key, value in zip(pair[one].tolist(), total.tolist()):
                out[divmod(key, groups)] += value
        levels.append((parent, here))
        node = number
    return out


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _common_terms(rows: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``other`` and ``value``: the trees' corrections."""

    def correct(batches):
        for batch in batches:
            held = batch.column("held")
            entries = held.flatten()
            offsets = np.concatenate([[0], np.cumsum(held.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            langs = np.repeat(np.array(batch.column("lang").to_pylist(), dtype=object), np.diff(offsets))
            number: dict[tuple[str, str], int] = {}
            group = np.array([number.setdefault(name, len(number)) for name in zip(langs, entries.field("source").to_pylist())], dtype=np.int64)
            names = list(number)
            p, absent = (entries.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("p", "absent"))
            found = tree_corrections(offsets, group, p, absent, batch.column("weight").to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_pydict({"lang": pa.array([names[a][0] for a, _ in found], pa.string()), "source": pa.array([names[a][1] for a, _ in found], pa.string()),
                                              "other": pa.array([names[b][1] for _, b in found], pa.string()), "value": pa.array(found.values(), pa.int64())})

    return rows.mapInArrow(correct, "lang string, source string, other string, value long")


def audit_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and each source's typical terms.

    Rows are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  In part
    ``pair`` the items are the other sources; in part ``term`` they are the ``top`` terms
    that the source uses most beyond their share in the language.  Terms in fewer than
    ``least`` documents of a language are left out; repeated rows are documents of their
    own.  A null text, language or source is an empty one.  A source without terms is
    compared like any other, and all distances are 0 in a language without terms.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    scratch = Scratch(docs.sparkSession, "source_divergence")
    counts = (count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
              .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("in_lang"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("held"))
              .where(F.col("docs") >= least).drop("docs"))
    terms = scratch.store(counts)
    single = terms.select("lang", "term", "in_lang", F.inline("held"))

    totals = single.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["total", "terms", "lang_total"]))
    absent = F.when(F.col("terms") > 0, share("0", terms="greatest(terms, 1)")).otherwise(1)
    groups = scratch.store(groups.withColumn("absent", absent))

    shares = single.join(groups, ["lang", "source"]).withColumn("p", share("n"))
    typical = (shares.withColumn("q", share("in_lang", "lang_total")).where("p > q")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance("p", "q").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    typical = typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    # Terms that the source has and the other lacks, and the other way round.
    others = groups.select("lang", F.col("source").alias("other"), F.col("absent").alias("other_absent"), F.col("terms").alias("all_terms"))
    alike = shares.groupBy("lang", "source", "absent", "p").agg(F.count("*").alias("weight"))
    none = groups.select("lang", "source", "absent", F.lit(None).cast("long").alias("p"), F.col("terms").alias("weight"))
    pairs = alike.unionByName(none).join(others, "lang").where("source != other")
    neither, reverse = distance("absent", "other_absent"), distance("other_absent", "absent")
    one_sided = pairs.select("lang", F.inline(F.array(
        F.struct("source", "other", (F.when(F.col("p").isNull(), neither).otherwise(distance("p", "other_absent") - neither) * F.col("weight")).alias("value")),
        F.struct(F.col("other").alias("source"), F.col("source").alias("other"),
                 (F.when(F.col("p").isNull(), 0).otherwise(distance("other_absent", "p") - reverse) * F.col("weight")).alias("value")))))
    rows = (shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "p", "absent"))).alias("held"))
            .groupBy("lang", "held").agg(F.count("*").alias("weight")).where(F.size("held") > 1)
            .repartitionByRange("lang", "held").sortWithinPartitions("lang", "held"))
    value = F.sum(F.col("value").cast("decimal(38, 0)")).cast("long").alias("value")
    distances = one_sided.unionByName(_common_terms(rows)).groupBy("lang", "source", "other").agg(value)
    distances = distances.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value", F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "other")).alias("rank"))
    return distances.unionByName(typical)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between sources of documents, and the terms typical of each."""
    return audit_sources(read_table(spark, data_dir, "documents"))
