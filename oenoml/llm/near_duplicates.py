"""Near duplicates by a similarity join on word shingles.

Two texts are linked when the Jaccard similarity of their sets of five-word
shingles reaches a threshold.  Texts with equal sets form one class, and only
classes are compared.  Each class puts its shingles in one global order, rare
ones first, and sends out a prefix: similar sets must share a token there.  The
prefix adapts to the class.  Where its tokens are expected to bring many
candidates, it is made longer by up to three tokens, and then as many more of
them must be shared before a pair is compared.

Large groups would make all their pairs candidates, so the join has two steps.
First every class is compared, a few times, with a few classes of other components
that share its tokens; this connects a group of copies in a few times as
many comparisons as it has members.  Then only classes still in different
components are paired.  Each carries a sketch of its set, which bounds from above
what two sets can share, so texts that have a passage in common but little else
make no pair.  No link that would connect two components is lost.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from oenoml.llm.components import connected
from oenoml.llm.tables import PACKED, Scratch, exchange, measured, packed, parts_of, received, unused, with_ids
from oenoml.llm.words import LOWER, Runs, blocks, mix, split, text_bytes, windows
from oenoml.sources.tables import read_table

SHINGLE = 5
PERCENT = 75
# Shingle frequencies are estimated from this many counters, 4 MB for each task.
COUNTER_BITS = 22
SLICES = 64
# Times that classes are compared with leading ones before the rest is paired.
LEAD_TURNS = 3
# Leads that a class is compared with in a later turn.
LEADS = 8
# Longest extension of a prefix, and how much a comparison costs next to
# reading one entry of a token's list.
MAX_SHARED = 4
COMPARE_COST = 20
# Documents that share a token by chance, where it isn't known to be frequent.
CHANCE = 0.05
# Numbers of 64 bits in the sketch of a set.
SKETCH = [f"sketch_{i}" for i in range(8)]
# Earlier tokens of its class that an entry carries when all pairs are looked for.
TOKENS_BEFORE = 16
# Documents that a task takes at once.
BATCH_ROWS = 1000
# Tokens of about this many documents are spread over several tasks.
HOT_TOKEN = 2000

ENTRY = np.dtype([("token", "<u8"), ("key", "<i8"), ("place", "<u4"), ("size", "<u4")])


@dataclass
class Sets:
    """Distinct shingles of a block of texts, by text and then by hash."""

    text: np.ndarray
    shingle: np.ndarray
    size: np.ndarray
    key: np.ndarray

    def sketches(self) -> np.ndarray:
        """One row of numbers for each text, in which every shingle flips one bit.

        Sets that differ in d shingles differ in at most d bits."""
        bit = mix(self.shingle, 5) >> np.uint64(55)
        out = np.zeros(len(self.size) * len(SKETCH), dtype=np.uint64)
        np.bitwise_xor.at(out, self.text * len(SKETCH) + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
        return out.reshape(-1, len(SKETCH)).view(np.int64)


def shingle_sets(texts: pa.Array, width: int = SHINGLE) -> Sets:
    """The sets and a 62-bit key of each, equal for equal sets.

    A text of fewer words than a shingle has all of them as its one shingle; a
    text without words has none and the key 0.
    """
    data, bounds = text_bytes(texts)
    words = split(LOWER[data], bounds)
    runs = Runs.of(words.hashes())
    starts = windows(words.first, width)
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    begin = np.concatenate([starts, words.first[short]])
    end = np.concatenate([starts + width, words.first[short + 1]])
    shingle = runs(begin, end)
    text = np.searchsorted(words.first, begin, "right") - 1
    order = np.argsort(shingle)
    order = order[np.argsort(text[order].astype(np.uint16) if len(texts) < 1 << 16 else text[order], kind="stable")]
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    text, shingle = text[new], shingle[new]
    size = np.bincount(text, minlength=len(texts))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingle, 1))])
    last = np.cumsum(size)
    key = mix(sums[last] - sums[last - size], 2) & ~np.uint64(3)
    return Sets(text, shingle, size, np.where(size, key, 0).view(np.int64))


def _survey(docs: DataFrame, width: int) -> DataFrame:
    """Size, key and sketch of every document's set, and slices of each task's counters."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def survey(batches):
        counters = np.zeros(1 << COUNTER_BITS, dtype=np.uint32)
        names, id_type = ["doc_id", "n_shingles", "key", *SKETCH, "part", "data"], None
        for batch in blocks(batches):
            sets = shingle_sets(batch.column("text"), width)
            np.add.at(counters, (sets.shingle >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), np.uint32(1))
            ids, none = batch.column("doc_id"), len(batch)
            id_type = ids.type
            yield pa.RecordBatch.from_arrays([ids, pa.array(sets.size, pa.int64()), pa.array(sets.key), *map(pa.array, sets.sketches().T),
                                              pa.nulls(none, pa.int32()), pa.nulls(none, pa.binary())], names=names)
        if id_type is not None:
            data = [pa.compress(np.minimum(x, 255).astype(np.uint8), "zstd", asbytes=True) for x in np.split(counters, SLICES)]
            yield pa.RecordBatch.from_arrays([pa.nulls(SLICES, id_type), *[pa.nulls(SLICES, pa.int64())] * (2 + len(SKETCH)),
                                              pa.array(range(SLICES), pa.int32()), pa.array(data, pa.binary())], names=names)

    return docs.select("doc_id", "text").mapInArrow(survey, f"doc_id {kind}, n_shingles long, key long, {', '.join(f'{c} long' for c in SKETCH)}, {PACKED}")


def _frequencies(survey: DataFrame) -> np.ndarray:
    """Counters summed over all tasks: one bounded array, whatever the input."""

    def add(batches):
        total: dict[int, np.ndarray] = {}
        size = (1 << COUNTER_BITS) // SLICES
        for batch in batches:
            for part, data in zip(batch.column("part").to_pylist(), batch.column("data")):
                total[part] = total.get(part, 0) + np.frombuffer(pa.decompress(data.as_buffer(), size, "zstd"), np.uint8).astype("<u8")
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())],
                                             names=["part", "data"])

    rows = exchange(survey.where("data is not null").select("part", "data"), add, PACKED).collect()
    out = np.zeros((SLICES, (1 << COUNTER_BITS) // SLICES), dtype=np.int64)
    for row in rows:
        out[row["part"]] = np.frombuffer(row["data"], "<u8")
    return out.ravel()


@dataclass
class Order:
    """The global order of shingles: by estimated frequency, then by hash."""

    level: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Order:
        level = np.ceil(4 * np.log2(np.maximum(counts, 1))).astype(np.uint8)
        # What a level says beyond the load that any counter carries.
        usual = counts.mean() + 3 * np.sqrt(counts.mean())
        return cls(level, np.maximum(0, 2 ** (np.arange(256) / 4) - usual))

    def tokens(self, shingle: np.ndarray) -> np.ndarray:
        level = self.level[(shingle >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)].astype(np.uint64)
        return level << np.uint64(56) | mix(shingle, 3) >> np.uint64(8)

    def others(self, token: np.ndarray) -> np.ndarray:
        """About how many documents share each token."""
        return self.excess[(token >> np.uint64(56)).astype(np.int64)]


def prefixes(sets: Sets, order: Order, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Prefix tokens of each set with their text and place, and how many tokens
    each text must share with another (fewer if the other asks for fewer)."""
    token = order.tokens(sets.shingle)
    by = np.lexsort((token, sets.text))
    token, begin = token[by], np.cumsum(sets.size) - sets.size
    needed = -(-percent * sets.size // 100)
    cost = np.concatenate([[0], np.cumsum(order.others(token) + CHANCE)])
    least, best = np.ones(len(sets.size), dtype=np.int64), None
    for shared in range(1, MAX_SHARED + 1):
        length = np.minimum(sets.size, sets.size - needed + shared)
        listed = cost[begin + length] - cost[begin]
        total = length + listed + COMPARE_COST * listed / shared
        better = (total < best) & (shared <= needed) if best is not None else np.ones(len(total), dtype=bool)
        least, best = np.where(better, shared, least), np.where(better, total, best if best is not None else total)
    length = np.minimum(sets.size, sets.size - needed + least) * (sets.size > 0)
    place = np.arange(len(token)) - begin[sets.text]
    chosen = place < length[sets.text]
    return token[chosen], sets.text[chosen], place[chosen], least


def _shared_tokens(docs: DataFrame, order: Order, percent: int, width: int) -> DataFrame:
    """Prefix tokens that two or more classes have, with the place in the class's
    order, its size and how many tokens it asks to share."""
    spark = docs.sparkSession
    shared, parts = spark.sparkContext.broadcast(order), parts_of(spark)

    def send(batches):
        seen: set[int] = set()

        def found():
            for batch in blocks(batches):
                sets = shingle_sets(batch.column("text"), width)
                new = np.zeros(len(batch), dtype=bool)
                new[np.unique(sets.key, return_index=True)[1]] = True
                new &= [k not in seen for k in sets.key.tolist()]
                seen.update(sets.key[new].tolist())
                token, text, place, least = prefixes(sets, shared.value, percent)
                token, text, place = token[new[text]], text[new[text]], place[new[text]]
                records = np.empty(len(token), dtype=ENTRY)
                records["token"], records["key"] = token, (sets.key | (least - 1))[text]
                records["place"], records["size"] = place, sets.size[text]
                hot = shared.value.others(token) > HOT_TOKEN
                yield records, mix(np.where(hot, token ^ records["key"].view(np.uint64), token), 4)

        yield from packed(found(), parts)

    def match(batches):
        records = received(batches, ENTRY)
        records = records[np.lexsort((records["key"], records["token"]))]
        token, key = records["token"], records["key"]
        new = np.ones(len(records), dtype=bool)
        new[1:] = (token[1:] != token[:-1]) | (key[1:] != key[:-1])
        token, key, records = token[new], key[new], records[new]
        same = token[1:] == token[:-1]
        several = np.concatenate([[False], same]) | np.concatenate([same, [False]]) if len(token) else np.zeros(0, bool)
        several |= shared.value.others(token) > HOT_TOKEN
        yield pa.RecordBatch.from_arrays([pa.array(token[several].view(np.int64)), pa.array(key[several] & ~3),
                                          pa.array((key[several] & 3) + 1), pa.array(records["place"][several].astype(np.int64)),
                                          pa.array(records["size"][several].astype(np.int64))], names=["token", "key", "least", "place", "size"])

    return exchange(docs.select("text").mapInArrow(send, PACKED), match, "token long, key long, least long, place long, size long")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of classes whose sets are similar enough."""

    def compare(batches):
        for batch in batches:
            a, b = batch.column("left"), batch.column("right")
            keep = []
            for x, y in zip(a, b):
                x, y = np.frombuffer(x.as_buffer(), "<u8"), np.frombuffer(y.as_buffer(), "<u8")
                if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                    keep.append(False)
                    continue
                both = np.sort(np.concatenate([x, y]))
                common = np.count_nonzero(both[1:] == both[:-1])
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = (pairs.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("left")), "a")
              .join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("right")), "b"))
    return joined.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _placed(tokens: DataFrame, component: DataFrame) -> DataFrame:
    """Tokens that classes of different components share, with the components.

    Components only ever merge, so ``tokens`` may be what an earlier turn left."""
    component = component.groupBy(F.col("node").alias("key")).agg(F.min("component").alias("component"))
    placed = (tokens.drop("component").join(component, "key", "left")
              .withColumn("component", F.coalesce("component", "key")))
    mixed = placed.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    return placed.join(mixed.select("token"), "token")


SIDE = ("key", "least", "place", "size", "component")


def _candidates(joined: DataFrame, percent: int) -> DataFrame:
    """Rows of ``joined``, one for each token of a pair, whose token comes early enough.

    Two sizes fix how many shingles a link needs, and so how early in both orders the
    first shared tokens must come; later ones don't count.  Sets that share only a
    frequent passage are left out by this.
    """
    needed = F.expr(f"({percent} * (size_a + size_b) + {99 + percent}) div {100 + percent}")
    early = lambda side: F.col("place" + side) < F.col("size" + side) - F.col("needed") + F.col("least")
    return (joined.withColumn("needed", needed).withColumn("least", F.least("least_a", "least_b"))
            .where((F.col("needed") <= F.least("size_a", "size_b")) & early("_a") & early("_b")))


def _side(placed: DataFrame, side: str, columns: tuple[str, ...] = SIDE) -> DataFrame:
    return placed.select("token", *(F.col(c).alias(c + side) for c in columns))


def _nearest(placed: DataFrame, turn: int, percent: int) -> DataFrame:
    """A few leads of other components for each class: (a, b).

    At first one component leads every token list that it is in, and a class gets
    the lead that it meets most.  Later every list has a lead of its own, so that
    a class whose similarity is close to the threshold has several chances.
    """
    by = F.xxhash64("component", F.lit(turn)) if not turn else F.xxhash64("token", "key", F.lit(turn))
    leads = placed.groupBy("token").agg(F.min(F.struct(by, *SIDE)).alias("lead")).select("token", "lead.*")
    joined = _side(placed, "_a").join(_side(leads, "_b"), "token").where("component_a != component_b")
    met = F.reverse(F.sort_array(F.collect_list(F.struct("n", "b"))))
    counted = _candidates(joined, percent).groupBy(F.col("key_a").alias("a"), F.col("key_b").alias("b")).agg(F.count("*").alias("n"), F.min("least").alias("least"))
    best = counted.where(F.lit(turn > 0) | (F.col("n") >= F.col("least"))).groupBy("a").agg(F.slice(met, 1, LEADS if turn else 1).alias("best"))
    return best.select("a", F.explode("best.b").alias("b"))


def _apart(placed: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """All pairs of classes in different components that may be similar.

    The smaller set of a linked pair has the first shared tokens early in its
    order, so only such entries are joined with the others of their token.  Linked
    sets differ in few enough shingles, and so in no more bits of their sketches.
    A pair is made once, not for each token that it shares: at the token with which
    it shares enough of them.  For this, entries carry the tokens before them.  Where
    these are more than an entry may carry, a pair can come several times.
    """
    before = F.collect_list("token").over(Window.partitionBy("key").orderBy("place").rowsBetween(-TOKENS_BEFORE, -1))
    placed = placed.withColumn("before", before).join(classes.select("key", *SKETCH), "key")
    early = placed.where(F.expr(f"place < size - ({2 * percent} * size + {99 + percent}) div {100 + percent} + least"))
    differing = " + ".join(f"bit_count({c}_a ^ {c}_b)" for c in SKETCH)
    columns = (*SIDE, *SKETCH, "before")
    joined = _side(placed, "_a", columns).join(_side(early, "_b", columns), "token")
    apart = F.expr("component_a != component_b and (size_a > size_b or size_a = size_b and key_a > key_b)"
                   f" and {100 + percent} * ({differing}) <= {100 - percent} * (size_a + size_b)")
    shared = F.size(F.array_intersect("before_a", "before_b")) + 1
    all_carried = F.greatest(F.size("before_a"), F.size("before_b")) < TOKENS_BEFORE
    enough = (shared == F.col("least")) | ~all_carried & (shared < F.col("least"))
    # One filter, so that arrays are compared last and only for the few pairs left.
    return _candidates(joined, percent).where(apart & enough).select(F.col("key_a").alias("a"), F.col("key_b").alias("b")).distinct()


def _grouped(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """``near_duplicates`` with the ``key`` of each set and of its ``component``."""
    docs = docs.select("doc_id", "text")
    scratch = Scratch(docs.sparkSession, "near_duplicates", BATCH_ROWS)
    survey = scratch.store(_survey(docs, width))
    order = Order.of(_frequencies(survey))
    survey = survey.where("data is null")
    documents = survey.select("doc_id", "n_shingles", "key")
    classes = scratch.store(survey.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("first_id"), *(F.min(c).alias(c) for c in SKETCH)))
    tokens = scratch.store(_shared_tokens(docs, order, percent, width))

    def links(pairs: DataFrame) -> DataFrame:
        pairs = scratch.store(pairs)
        if pairs.isEmpty():
            return pairs
        keys = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
        wanted = scratch.store(keys.join(classes, "key").select("first_id").distinct())
        sets = scratch.store(with_ids(docs, wanted).mapInArrow(collect_sets, "key long, shingles binary"))
        found = scratch.store(_linked(pairs, sets, percent))
        scratch.drop(pairs, wanted, sets)
        return found

    def collect_sets(batches):
        for batch in blocks(batches):
            found = shingle_sets(batch.column("text"), width)
            last = np.cumsum(found.size)
            data = [found.shingle[a:b].astype("<u8").tobytes() for a, b in zip(last - found.size, last)]
            yield pa.RecordBatch.from_arrays([pa.array(found.key), pa.array(data, pa.binary())], names=["key", "shingles"])

    component = docs.sparkSession.createDataFrame([], "node long, component long")
    turn, last = 0, False
    while not last:
        last = turn == LEAD_TURNS
        placed = tokens if turn else tokens.withColumn("component", F.col("key"))
        found = links(_apart(placed, classes, percent) if last else _nearest(placed, turn, percent))
        turn = LEAD_TURNS if found.isEmpty() else turn + 1
        # Until all pairs are looked for, it is enough to know most of what is connected.
        component = connected(component.toDF("a", "b").union(found), scratch, 1 if turn < LEAD_TURNS else None)
        before = tokens
        if not last:
            tokens = scratch.store(_placed(tokens, component))
        scratch.drop(before)

    placed = classes.join(component.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    first = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = scratch.store(placed.join(first, "component").select("key", "component", "component_id"))
    return (documents.join(found, "key", "left")
            .select("doc_id", "n_shingles", "key", "component", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def near_duplicates(docs: DataFrame, percent: int = PERCENT, width: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document: the
    smallest id reachable over links of at least ``percent`` similarity.

    Null and empty texts have no shingles and stay alone.  Repeated rows each
    get their row; a null id is never a component's id unless nothing else is
    in it.  Only ``doc_id`` and ``text`` are read.  Classes are told apart by
    62-bit keys: among a billion different texts, one run in ten would merge two.
    """
    return _grouped(docs, percent, width).select("doc_id", "n_shingles", "component_id")


def without_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest
    id; documents without words all stay.  All columns are kept.

    Where rows repeat an id, or have none, they are told apart by their shingles;
    a row without an id goes before any that has one.
    """
    scratch = Scratch(docs.sparkSession, "near_duplicates", BATCH_ROWS)
    found = scratch.store(_grouped(docs, percent, SHINGLE))
    other, key = unused(docs, "other_id"), unused(docs, "set_key")
    ids = found.select(F.col("doc_id").alias(other), "n_shingles", "component_id", "key", "component")
    again = scratch.store(ids.groupBy(other).count().where("count > 1").select(other))
    gone = scratch.store(ids.where((F.col("n_shingles") > 0) & ~F.col(other).eqNullSafe(F.col("component_id"))).select(other).distinct())
    same_id = docs["doc_id"].eqNullSafe(F.col(other))
    if again.isEmpty():
        return docs.join(measured(gone), same_id, "left_anti")

    def add_keys(batches):
        for batch in blocks(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shingle_sets(batch.column("text")).key)], names=[*batch.schema.names, key])

    repeated = ids.join(again.withColumnRenamed(other, "_again"), F.col(other).eqNullSafe(F.col("_again")), "left_semi")
    groups = ids.join(repeated.select("component").distinct(), "component", "left_semi")
    stay = groups.groupBy("component").agg(F.min(F.struct(F.col(other).isNull(), other, "key")).alias("first")).select(f"first.{other}", F.col("first.key").alias("_key"))
    keyed = docs.join(measured(again), same_id, "left_semi").mapInArrow(add_keys, StructType([*docs.schema, StructField(key, LongType())]))
    one = keyed.where(F.col(key) != 0).join(scratch.store(stay), keyed["doc_id"].eqNullSafe(F.col(other)) & (keyed[key] == F.col("_key")), "left_semi").dropDuplicates(["doc_id", key])
    return (docs.join(measured(gone.union(again)), same_id, "left_anti")
            .union(keyed.where(F.col(key) == 0).union(one).drop(key)))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
