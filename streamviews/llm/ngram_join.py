"""Near-duplicate documents: an exact Jaccard join of word 5-gram sets.

Texts with equal sets are one node.  All n-grams have one global order, rare
ones first, so two similar sets must share an n-gram among their first few
(their prefixes).  Nodes that do are candidates; how many n-grams a candidate
pair has in common is counted separately in each fragment of the global order
and summed per pair.

Candidates are compared in three steps, so that a large group of near copies
needs few comparisons: first each node with the most typical node it shares a
prefix n-gram with; then, where many nodes share one, each node outside the
main group with the nearest ones in other groups, again and again until that
links nothing more; last, all pairs still unconnected that their sizes and
bit sketches do not rule out.  Both limits are exact bounds, so no link
between separate groups is lost.  Near copies share hundreds of prefix
n-grams; such a pair is taken at the first of them, not at each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from streamviews.llm.components import components, merged
from streamviews.llm.corpus import in_slices, read_corpus, store

WORDS = 5
SIMILAR = 75  # per cent of the union that two sets must share
COUNTER_BITS = 20, 24  # least and most hashed n-gram counters behind the global order, as powers of two
COUNTED = 2_000_000  # n-grams that a task counts at once
FRAGMENTS = 8  # pieces of the global order in which overlaps are counted
POSTINGS = 1_000_000  # prefix n-grams looked through at once
LONG_LIST = 50  # nodes at one n-gram from which nearest nodes are linked first
NEAREST = 5  # candidates per node there
CHUNK = 4_000  # nodes of a long list compared at once
SPOTS = 2**23  # bits of the table that marks documents to compare
SKETCH_WORDS = 16  # 64-bit words of a node's sketch
BEFORE = 8  # shared n-grams looked back at to tell whether a pair was met earlier

_LEVEL_BITS = 6
_COUNTER_PARTS = 64


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngrams(text: str | None) -> np.ndarray:
    """Distinct hashes of the text's word 5-grams, A-Z in lower case; of a
    shorter text, one hash of all its words; none without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(h) - WORDS + 1)
    total = np.full(n, min(len(words), WORDS), np.uint64)
    for i in range(min(len(h), WORDS)):
        total = total * np.uint64(0x9E3779B97F4A7C15) + h[i : i + n]
    return np.unique(_mixed(total))


def prefix_length(n: int) -> int:
    """How many of its first n-grams a set must show so that it shares one
    with every similar set."""
    return n - math.ceil(SIMILAR * n / 100) + 1 if n else 0


class Order:
    """The global order: the level of an n-gram's counter (its frequency on
    a log scale), then its hash."""

    def __init__(self, levels: np.ndarray, counters: np.ndarray, uses: np.ndarray):
        """``levels``: of each counter; ``counters`` and ``uses``: how many
        counters and n-grams are at each level."""
        self.levels = levels
        self.shift = np.uint64(64 - int(len(levels)).bit_length() + 1)
        usual = int(np.searchsorted(np.cumsum(counters), counters.sum() / 2)) if counters.any() else 0
        self.usual = np.uint64((usual + 2) << (64 - _LEVEL_BITS))
        self.cuts = self._cuts(uses)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each n-gram in the global order, ascending."""
        level = self.levels[(hashes >> self.shift).astype(np.int64)].astype(np.uint64)
        return np.sort(level << np.uint64(64 - _LEVEL_BITS) | hashes >> np.uint64(_LEVEL_BITS))

    def _cuts(self, by_level: np.ndarray) -> np.ndarray:
        """Keys that cut the order into fragments of about equal use."""
        upto = np.concatenate([[0], np.cumsum(by_level)])
        cuts = []
        for i in range(1, FRAGMENTS):
            at = upto[-1] * i / FRAGMENTS
            level = min(int(np.searchsorted(upto, at, side="right")) - 1, len(by_level) - 1)
            within = (at - upto[level]) / max(by_level[level], 1)
            cuts.append((level << (64 - _LEVEL_BITS)) + int(within * 2 ** (64 - _LEVEL_BITS)))
        return np.minimum(np.array(cuts, np.float64), 2.0**64 - 4096).astype(np.uint64)

    def node(self, keys: np.ndarray) -> int:
        """A number for the set, smaller the more of it other texts share."""
        own = float((keys < self.usual).mean())
        number = min(7, int(own * 8)) << 61 | xxhash.xxh3_64_intdigest(keys.tobytes()) >> 3
        return number - 2**63


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte, all lowest bytes first, which packs well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").reshape(-1).astype(np.int64)


def global_order(docs: DataFrame, text: str) -> tuple[Order, int]:
    """The order of all n-grams of all texts, and how many there are.

    The table of counters grows with the texts, so that a counter stands for
    few n-grams, up to 2^24 of one byte.  A larger corpus is ordered less
    finely: more texts are compared, with the same result."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bits = min(max(COUNTER_BITS[0], int(size // 6).bit_length()), COUNTER_BITS[1])
    shift, part = np.uint64(64 - bits), 2**bits // _COUNTER_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0

        def send() -> pa.RecordBatch:
            at, n = np.unique(np.concatenate(found), return_counts=True)
            ends = np.searchsorted(at, np.arange(1, _COUNTER_PARTS + 1) * part)
            rows = [
                (i, _planes(np.diff(at[s:e], prepend=i * part)), _planes(n[s:e]))
                for i, (s, e) in enumerate(zip([0, *ends[:-1]], ends, strict=True)) if e > s
            ]
            parts, steps, counts = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(steps), pa.array(counts)], names=["part", "steps", "counts"])

        for batch in in_slices(batches):
            for t in batch.column(0).to_pylist():
                grams = ngrams(t)
                if len(grams):
                    found.append((grams >> shift).astype(np.int64))
                    held += len(grams)
                if held >= COUNTED:
                    yield send()
                    found, held = [], 0
        if held:
            yield send()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, steps, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums.setdefault(i, np.zeros(part, np.int64))[np.cumsum(_numbers(steps))] += _numbers(counts)
        for i, counts in sums.items():
            levels = np.ceil(np.log2(np.maximum(counts, 1))).astype(np.uint8)
            counters, uses = (np.bincount(levels, weights=w, minlength=2**_LEVEL_BITS).astype(np.int64) for w in (counts > 0, counts))
            yield pa.RecordBatch.from_arrays(
                [pa.array([i], pa.int32()), *(pa.array([a.tobytes()]) for a in (levels, counters, uses))], names=["part", "levels", "counters", "uses"]
            )

    counted = docs.select(text).mapInArrow(count, "part int, steps binary, counts binary")
    summed = counted.repartition(_COUNTER_PARTS, "part").mapInArrow(add, "part int, levels binary, counters binary, uses binary")
    levels, counters, uses = np.zeros((_COUNTER_PARTS, part), np.uint8), *np.zeros((2, 2**_LEVEL_BITS), np.int64)
    for r in summed.collect():
        levels[r.part] = np.frombuffer(r.levels, np.uint8)
        counters += np.frombuffer(r.counters, np.int64)
        uses += np.frombuffer(r.uses, np.int64)
    return Order(levels.reshape(-1), counters, uses), int(uses.sum())


def bit_table(spots: DataFrame) -> np.ndarray:
    """Packed bits of which those numbered by the only column are set."""
    part = SPOTS // _COUNTER_PARTS

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits: dict[int, np.ndarray] = {}
        for batch in batches:
            spot = batch.column(0).to_numpy()
            for i in np.unique(spot // part).tolist():
                bits.setdefault(i, np.zeros(part, bool))[spot[spot // part == i] % part] = True
        for i, b in bits.items():
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([np.packbits(b).tobytes()])], names=["part", "bits"])

    table = np.zeros((_COUNTER_PARTS, part // 8), np.uint8)
    number = spots.columns[0]
    for r in spots.repartition(_COUNTER_PARTS, F.floor(F.col(number) / part)).mapInArrow(mark, "part int, bits binary").collect():
        table[r.part] |= np.frombuffer(r.bits, np.uint8)
    return table.reshape(-1)


_NODE = "doc_id long, n int, node long, sketch array<long>, wide binary"


def wide_sketch(keys: np.ndarray) -> np.ndarray:
    """A bit per hash value, at least two per n-gram, flipped by each n-gram:
    two sketches differ in at most as many bits as their sets do in n-grams."""
    size = max(64 * SKETCH_WORDS, 1 << int(2 * len(keys) - 1).bit_length())
    return (np.bincount((keys & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1).astype(np.uint8)


def folded(bits: np.ndarray, size: int) -> np.ndarray:
    """The sketch that a smaller table would have given."""
    return np.bitwise_xor.reduce(bits.reshape(-1, size), axis=0)


def differ_little(a: bytes, b: bytes, both: int) -> bool:
    """Whether two wide sketches allow sets of ``both`` n-grams together to
    be similar."""
    x, y = (np.unpackbits(np.frombuffer(s, np.uint8)) for s in (a, b))
    size = min(len(x), len(y))
    apart = int((folded(x, size) ^ folded(y, size)).sum())
    return (100 + SIMILAR) * apart <= (100 - SIMILAR) * both


def shared_prefixes(docs: DataFrame, order: Order, total: int, id: str, text: str) -> DataFrame:
    """Rows of two kinds: every document with its node (``_NODE``), and every
    (``key``, ``member``) of a prefix n-gram that several nodes share.

    Prefix n-grams travel in packed arrays, one per bucket of keys.  What a
    task already finds to be shared it sends on as such, with one of its
    nodes standing for the rest in the bucket.
    """
    spark = docs.sparkSession
    shared_order = spark.sparkContext.broadcast(order)
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / 4 / POSTINGS))
    schema = f"bucket int, {_NODE}, keys binary, members binary"
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=names)

    def shred(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = shared_order.value
        seen: set[int] = set()
        keys, members, held = [], [], 0

        def send() -> Iterator[pa.RecordBatch]:
            k, m = np.concatenate(keys), np.concatenate(members)
            by_key = np.lexsort((m, k))
            k, m = k[by_key], m[by_key]
            first = np.concatenate([[True], k[1:] != k[:-1]])
            several = ~first
            several[:-1] |= ~first[1:]
            if several.any():
                yield batch_of([(buckets + int(m[0] % buckets), None, None, None, None, None, k[several].tobytes(), m[several].tobytes())])
            k, m = k[first], m[first]
            bucket = (_mixed(k) % np.uint64(buckets)).astype(np.int64)
            by_bucket = np.argsort(bucket, kind="stable")
            k, m = k[by_bucket], m[by_bucket]
            ends = np.cumsum(np.bincount(bucket, minlength=buckets))
            yield batch_of(
                [
                    (b, None, None, None, None, None, k[s:e].tobytes(), m[s:e].tobytes())
                    for b, (s, e) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)) if e > s
                ]
            )

        for batch in in_slices(batches):
            rows = []
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                k = rank.keys(ngrams(body))
                if not len(k):
                    rows.append((buckets + xxhash.xxh32_intdigest(str(doc)) % buckets, doc, 0, None, None, None, None, None))
                    continue
                node = rank.node(k)
                bits = wide_sketch(k)
                narrow = np.packbits(folded(bits, 64 * SKETCH_WORDS)).view(np.int64).tolist()
                rows.append((buckets + node % buckets, doc, len(k), node, narrow, np.packbits(bits).tobytes(), None, None))
                if node not in seen:
                    seen.add(node)
                    keys.append(k[: prefix_length(len(k))])
                    members.append(np.full(len(keys[-1]), node, np.int64))
                    held += len(keys[-1])
            yield batch_of(rows)
            if held > 2 * POSTINGS:
                yield from send()
                keys, members, held = [], [], 0
        if held:
            yield from send()

    def meet(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        if key[0].as_py() >= buckets:
            return rows
        k = np.frombuffer(b"".join(rows.column("keys").to_pylist()), np.uint64)
        m = np.frombuffer(b"".join(rows.column("members").to_pylist()), np.int64)
        by_key = np.lexsort((m, k))
        k, m = k[by_key], m[by_key]
        new = np.concatenate([[True], (k[1:] != k[:-1]) | (m[1:] != m[:-1])])
        k, m = k[new], m[new]
        several = np.zeros(len(k), bool)
        several[1:] = k[1:] == k[:-1]
        several[:-1] |= several[1:].copy()
        return pa.Table.from_batches(
            [batch_of([(key[0].as_py(), None, None, None, None, None, k[several].tobytes(), m[several].tobytes())] if several.any() else [])]
        )

    packed = docs.select(F.col(id).cast("long").alias("doc_id"), text).mapInArrow(shred, schema)
    return packed.groupBy("bucket").applyInArrow(meet, schema)


def unpacked(shared: DataFrame) -> DataFrame:
    """(``key``, ``member``) rows of the packed arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, m in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(k, np.int64)), pa.array(np.frombuffer(m, np.int64))], names=["key", "member"])

    return shared.filter("keys is not null").select("keys", "members").mapInArrow(run, "key long, member long")


def with_lists(postings: DataFrame) -> DataFrame:
    """The distinct postings with the ``size`` of their n-gram's list and its
    most typical node, the ``center``."""
    of_key = Window.partitionBy("key")
    return postings.repartition("key").distinct().select(
        "key", "member", F.count("*").over(of_key).alias("size"), F.min("member").over(of_key).alias("center")
    )


def fragments(docs: DataFrame, wanted: DataFrame, order: Order, id: str, text: str) -> DataFrame:
    """The n-grams of the documents whose ids are ``wanted``, cut at the
    order's fragments: ``node``, ``fragment`` and ``items``.

    The ids are known to tasks as a bit table of fixed size, so texts are not
    shuffled; a few other documents may pass it and find no pair.
    """
    spots = wanted.select(F.pmod(F.xxhash64(wanted.columns[0]), F.lit(SPOTS)).cast("int").alias("spot"))
    shared = docs.sparkSession.sparkContext.broadcast((order, bit_table(spots)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, bits = shared.value
        for batch in in_slices(batches):
            spot = batch.column(0).to_numpy()
            picked = np.flatnonzero(bits[spot >> 3] >> (7 - (spot & 7)) & 1)
            rows = []
            for body in batch.column(1).take(pa.array(picked)).to_pylist():
                keys = rank.keys(ngrams(body))
                pieces = np.split(keys, np.searchsorted(keys, rank.cuts)) if len(keys) else []
                rows += [(rank.node(keys), i, p.view(np.int64)) for i, p in enumerate(pieces) if len(p)]
            columns = list(zip(*rows, strict=True)) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.list_(pa.int64()))],
                names=["node", "fragment", "items"],
            )

    spot = F.pmod(F.xxhash64(F.col(id).cast("long")), F.lit(SPOTS)).cast("int")
    cuts = docs.select(spot.alias("spot"), text).mapInArrow(cut, "node long, fragment int, items array<long>")
    return cuts.dropDuplicates(["node", "fragment"])


def may_link(a: str, b: str):
    """Whether sizes and sketches allow two nodes to be similar: similar sets
    of x and y n-grams differ in at most a seventh of x + y."""
    apart = sum(
        (F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0)
    )
    x, y = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (100 * F.least(x, y) >= SIMILAR * F.greatest(x, y)) & ((100 + SIMILAR) * apart <= (100 - SIMILAR) * (x + y))


def paired(pairs: DataFrame) -> DataFrame:
    """Candidate pairs of the nodes ``x`` and ``y`` that may be similar, with
    their sizes and first documents."""
    return pairs.filter(may_link("x", "y")).select(
        *(F.col(f"{side}.{c}").alias(f"{name}_{c}") for side, name in (("x", "a"), ("y", "b")) for c in ("node", "n", "first"))
    )


def nearest_outside(lists: DataFrame) -> DataFrame:
    """For each node of a long list outside the list's largest group, the
    nearest nodes of other groups that may be similar, as candidate pairs.

    A list is cut into chunks of bounded size and each pair of chunks is one
    task's work, so no list has to fit in memory; the result has at most
    ``NEAREST`` rows per node, list and pair of chunks.
    """
    sides = ("node", "n", "first")
    names = [f"{side}_{c}" for side in ("a", "b") for c in sides]
    chunks = F.ceil(F.col("size") / CHUNK).cast("int")
    rows = (
        lists.filter(F.col("size") > LONG_LIST)
        .withColumn("own", F.pmod(F.xxhash64("node"), chunks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), *sides, "sketch", "component")
    )

    def nearest(rows: pa.Table) -> pa.Table:
        node, n, component = (rows.column(c).to_numpy() for c in ("node", "n", "component"))
        sketch = rows.column("sketch").combine_chunks().flatten().to_numpy().reshape(-1, SKETCH_WORDS)
        groups, sizes = np.unique(component, return_counts=True)
        outside = np.flatnonzero(component != groups[sizes.argmax()])
        a, b = [], []
        for at in range(0, len(outside), 128):
            some = outside[at : at + 128]
            apart = sum(np.bitwise_count(sketch[some, w, None] ^ sketch[None, :, w]).astype(np.int64) for w in range(SKETCH_WORDS))
            x, y = n[some, None].astype(np.int64), n[None, :].astype(np.int64)
            possible = (100 + SIMILAR) * apart <= (100 - SIMILAR) * (x + y)
            possible &= 100 * np.minimum(x, y) >= SIMILAR * np.maximum(x, y)
            possible &= component[some, None] != component[None, :]
            best = np.argsort(np.where(possible, apart, 2**31), axis=1, kind="stable")[:, :NEAREST]
            row, column = np.nonzero(np.take_along_axis(possible, best, axis=1))
            a.append(some[row])
            b.append(best[row, column])
        a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (a, b))
        low, high = np.where(node[a] < node[b], a, b), np.where(node[a] < node[b], b, a)
        return pa.Table.from_arrays([rows.column(c).take(pa.array(side)) for side in (low, high) for c in sides], names=names)

    return rows.groupBy("key", "i", "j").applyInArrow(
        nearest, "a_node long, a_n int, a_first long, b_node long, b_n int, b_first long"
    )


def closer(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs whose wide sketches, too, allow them to be similar."""
    columns = pairs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, x, y = (batch.column(c).to_pylist() for c in ("a_wide", "b_wide", "a_n", "b_n"))
            kept = [differ_little(*row) for row in zip(a, b, map(int.__add__, x, y), strict=True)]
            yield batch.select(columns).filter(pa.array(kept, pa.bool_()))

    a = nodes.select(F.col("node").alias("a_node"), F.col("wide").alias("a_wide"))
    b = nodes.select(F.col("node").alias("b_node"), F.col("wide").alias("b_wide"))
    return pairs.join(a, "a_node").join(b, "b_node").mapInArrow(run, pairs.schema)


def linked(candidates: DataFrame, nodes: DataFrame, docs: DataFrame, order: Order, id: str, text: str) -> DataFrame:
    """The candidate pairs that are similar: their partial overlaps per
    fragment, summed per pair."""
    pairs = store(closer(candidates.distinct(), nodes), "ngram-pairs")
    if pairs.isEmpty():
        return pairs.select("a_node", "b_node")
    firsts = pairs.select("a_first").union(pairs.select("b_first"))
    parts = store(fragments(docs, firsts, order, id, text), "ngram-fragments")
    left = parts.select(F.col("node").alias("a_node"), "fragment", F.col("items").alias("left"))
    right = parts.select(F.col("node").alias("b_node"), "fragment", F.col("items").alias("right"))
    overlap = (
        pairs.select("a_node", "b_node", (F.col("a_n") + F.col("b_n")).alias("both")).join(left, "a_node")
        .join(right, ["b_node", "fragment"])
        .select("a_node", "b_node", "both", F.size(F.array_intersect("left", "right")).alias("common"))
        .groupBy("a_node", "b_node", "both").agg(F.sum("common").alias("common"))
    )
    similar = 100 * F.col("common") >= SIMILAR * (F.col("both") - F.col("common"))
    return store(overlap.filter(similar).select("a_node", "b_node"), "ngram-links")


def open_lists(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """The postings of each prefix n-gram that nodes of several groups share,
    with the ``component`` of their nodes."""
    of_key = Window.partitionBy("key")
    placed = postings.join(groups.withColumnRenamed("node", "member"), "member", "left").select(
        "key", "member", "size", F.coalesce("component", "member").alias("component")
    )
    ends = placed.withColumn("low", F.min("component").over(of_key)).withColumn("high", F.max("component").over(of_key))
    return ends.filter("low <> high").drop("low", "high")


def first_meetings(lists: DataFrame) -> DataFrame:
    """The lists without those whose nodes all come from one earlier list,
    and with the node's last few n-grams ``before`` each.

    Two nodes meet first at the smallest n-gram they share, and its list is
    never left out: an earlier one would hold both."""
    of_node, of_key = Window.partitionBy("member").orderBy("key"), Window.partitionBy("key")
    came = lists.withColumn("last", F.lag("key").over(of_node))
    ends = came.select(
        "key", "member", "component", F.min("last").over(of_key).alias("low"), F.max("last").over(of_key).alias("high"),
        F.count_if(F.isnull("last")).over(of_key).alias("new"),
    )
    kept = ends.filter("new > 0 or low <> high").select("key", "member", "component")
    return kept.withColumn("before", F.collect_list("key").over(of_node.rowsBetween(-BEFORE, -1)))


def across_groups(lists: DataFrame) -> DataFrame:
    """All pairs of nodes of different groups that share a prefix n-gram and
    may be similar.

    Where both nodes have an n-gram in ``before``, they met there or earlier.
    So no pair is lost, and few come more than once."""
    return lists.alias("x").join(
        lists.alias("y"),
        (F.col("x.key") == F.col("y.key")) & (F.col("x.node") < F.col("y.node"))
        & (F.col("x.component") != F.col("y.component")) & may_link("x", "y")
        & ~F.arrays_overlap("x.before", "y.before"),
    )


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id that can be reached over links.

    Texts link when their 5-gram sets share at least 75 % of their union.
    NULL texts and texts without words have no 5-grams and no links.  Rows of
    equal texts, repeated rows among them, belong together.  A NULL id is
    never a component's smallest unless the component has no other.
    """
    order, total = global_order(docs, text)
    found = store(shared_prefixes(docs, order, total, id, text), "ngram-prefixes")
    documents = found.filter("keys is null").drop("bucket", "keys", "members")
    nodes = documents.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first"), F.first("n").alias("n"), F.first("sketch").alias("sketch"), F.first("wide").alias("wide")
    )
    postings = store(with_lists(unpacked(found)), "ngram-postings")
    active = store(postings.select(F.col("member").alias("node")).distinct().join(nodes, "node"), "ngram-nodes")
    members = active.drop("wide").withColumnRenamed("node", "member")

    # First step: each node with the most typical one it shares an n-gram with.
    stars = postings.filter("center <> member").select("center", "member").distinct()
    candidates = (
        stars.join(active.drop("wide").alias("x"), F.col("center") == F.col("x.node"))
        .join(active.drop("wide").alias("y"), F.col("member") == F.col("y.node"))
    )
    groups = components(linked(paired(candidates), active, docs, order, id, text))

    # Second step: nearest nodes of other groups, where many share an n-gram.
    long = postings.filter(F.col("size") > LONG_LIST)
    while True:
        lists = open_lists(long, groups).join(members, "member").withColumnRenamed("member", "node")
        more = linked(nearest_outside(lists), active, docs, order, id, text)
        if more.isEmpty():
            break
        groups = merged(groups, more)

    # Third step: all other pairs across the groups found so far.
    lists = first_meetings(open_lists(postings, groups)).join(members, "member").withColumnRenamed("member", "node")
    lists = store(lists, "ngram-lists")
    groups = merged(groups, linked(paired(across_groups(lists)), active, docs, order, id, text))

    placed = nodes.select("node", "first").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    by_node = placed.join(smallest, "component").select("node", "component_id")
    return documents.select("doc_id", F.col("n").cast("long").alias("n_shingles"), "node").join(by_node, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_corpus(spark, root))


def keep_one_of_each(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the near duplicates of documents with smaller ids.
    All columns stay; so do rows with a NULL id."""
    copies = near_duplicates(docs, id, text).filter("doc_id <> component_id").select(F.col("doc_id").alias(id)).distinct()
    return docs.join(copies, id, "left_anti").select(docs.columns)
