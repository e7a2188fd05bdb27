"""Removal of passages that occurred before, anywhere in the corpus.

A passage of at least 20 words that occurs twice is a deep inner node of the
suffix tree over the words of all documents: its leaves are the suffixes that
start with the passage.

Only some suffixes can lie below such a node.  Every window of 20 words has an
anchor, its smallest hash of eight words in a row; equal windows have equal
anchors, so windows whose anchor occurs once are left out.  The suffixes at
the other windows are split by prefixes of varying length into parts of about
equal size: they are dealt by ranges of their leading words, so a frequent
prefix is split by the words that follow it.  Each part is sorted, which lays
out its subtree with the leaves of a node side by side, the earliest first.
The part is read in one sweep and never held in memory.

Texts that equal an earlier one are left out, too; all their windows occurred
before.  So did those that one task finds to be later occurrences by itself.
They are told as such at once, so a passage with very many copies does not
meet in one part.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from streamviews.llm.corpus import read_corpus

PASSAGE = 20  # words of the shortest passage that is removed
STEP = PASSAGE // 2  # words that one branch of the tree spans
ANCHOR = 8  # words of an anchor
HELD = 1_000_000  # anchors or suffixes that a task compares by itself
PART = 500_000  # anchors of a bucket

_FACTOR = 0x9E3779B97F4A7C15
_UPPER = np.uint64(0xFFFFFFFF00000000)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes | None) -> np.ndarray:
    """Hash of each word; none if no passage fits."""
    words = (text or b"").split()
    if len(words) < PASSAGE:
        return np.zeros(0, np.uint64)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _joined(h: np.ndarray, n: int) -> np.ndarray:
    if n == 1:
        return h
    half = _joined(h, n // 2)
    both = half[: -(n // 2)] * np.uint64(pow(_FACTOR, n // 2, 2**64)) + half[n // 2 :]
    return both if n % 2 == 0 else both[:-1] * np.uint64(_FACTOR) + h[n - 1 :]


def in_a_row(h: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each word on."""
    return _mixed(_joined(h, n)) if len(h) >= n else np.zeros(0, np.uint64)


def anchors(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first window of each anchor, and the anchors.  Of equally small
    ones a window's anchor is the leftmost."""
    hashes, span, choice = in_a_row(h, ANCHOR), 1, PASSAGE - ANCHOR + 1
    if len(hashes) < choice:
        return np.zeros(0, np.int32), hashes[:0]
    least = hashes & _UPPER | np.arange(len(hashes), dtype=np.uint64)
    while span < choice:
        more = min(span, choice - span)
        least, span = np.minimum(least[:-more], least[more:]), span + more
    windows = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return windows.astype(np.int32), hashes[(least[windows] & ~_UPPER).astype(np.int64)]


def _later(columns: list[np.ndarray], keys: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of the rows by all columns, and in it the first row of each
    run that is equal in the first ``keys`` columns, and the run of each row."""
    order = np.lexsort(columns[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[order[1:]] != c[order[:-1]] for c in columns[:keys]], axis=0)
    return order, np.flatnonzero(new), np.cumsum(new) - 1


_PACKED = "bucket int, keys binary, docs binary, places binary"


def _packed(bucket: int, keys: np.ndarray | None, docs: np.ndarray, places: np.ndarray) -> tuple:
    return bucket, None if keys is None else keys.tobytes(), docs.tobytes(), places.tobytes()


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    types = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=["bucket", "keys", "docs", "places"])


def repeated_anchors(texts: DataFrame, buckets: int) -> DataFrame:
    """``doc`` and ``place``: its anchors that occur again somewhere.

    Anchors travel in packed arrays.  Of those that a task meets several times
    it sends one and reports all.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0

        def send() -> Iterator[pa.RecordBatch]:
            keys, docs, places = (np.concatenate([f[i] for f in found]) for i in range(3))
            order, first, run = _later([keys], 1)
            several = np.bincount(run)[run] > 1
            if several.any():
                # Dealt by the first of them, so that these reports are spread.
                yield _batch([_packed(buckets + int(keys[0] % np.uint64(buckets)), None, docs[order[several]], places[order[several]])])
            one = np.sort(order[first])
            bucket = (keys[one] % np.uint64(buckets)).astype(np.int64)
            one = one[np.argsort(bucket, kind="stable")]
            ends = np.cumsum(np.bincount(bucket, minlength=buckets))
            yield _batch(
                [_packed(b, keys[one[s:e]], docs[one[s:e]], places[one[s:e]]) for b, (s, e) in enumerate(zip([0, *ends[:-1]], ends, strict=True)) if e > s]
            )

        for batch in batches:
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                places, keys = anchors(word_hashes(body))
                if len(places):
                    found.append((keys, np.full(len(places), doc, np.int64), places))
                    held += len(places)
                if held >= HELD:
                    yield from send()
                    found, held = [], 0
        if held:
            yield from send()

    def meet(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        docs, places = (np.frombuffer(b"".join(rows.column(c).to_pylist()), t) for c, t in (("docs", np.int64), ("places", np.int32)))
        if key[0].as_py() < buckets:
            keys = np.frombuffer(b"".join(rows.column("keys").to_pylist()), np.uint64)
            order, _, run = _later([keys], 1)
            several = order[np.bincount(run)[run] > 1]
            docs, places = docs[several], places[several]
        return pa.table({"doc": docs, "place": places})

    return texts.mapInArrow(find, _PACKED).groupBy("bucket").applyInArrow(meet, "doc long, place int")


def copies(texts: DataFrame) -> DataFrame:
    """``doc`` of the texts that equal one with a smaller id, with the
    ``place`` -1."""
    hashed = texts.select("doc", F.sha2("body", 256).alias("hash"))
    firsts = hashed.groupBy("hash").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last")
    return hashed.join(firsts, "hash").filter("doc > first").select("doc", F.lit(-1).alias("place"))


_SUFFIX = "upper long, lower long, doc long, start int, n int"


def suffixes(texts: DataFrame) -> DataFrame:
    """The suffixes at windows whose anchor repeats: the hashes of their first
    and next ten words, and where they start.  Windows known to have occurred
    before, in this task or as part of a copied text, come as runs of ``n``
    starts, with hashes that mean nothing."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        names = [c.split()[0] for c in _SUFFIX.split(", ")]

        def send() -> pa.RecordBatch:
            found.sort(key=lambda f: f[2][0])  # ids ascend, so that equal windows stay in order
            columns = [np.concatenate([f[i] for f in found]) for i in range(4)]
            order, first, run = _later(columns[:2], 2)
            upper, lower, doc, start = (c[order] for c in columns)
            again = (doc != doc[first[run]]) | (start != start[first[run]])
            again = np.sort(order[again])
            d, s = columns[2][again], columns[3][again]
            heads = np.flatnonzero(np.concatenate([[True], (d[1:] != d[:-1]) | (s[1:] != s[:-1] + 1)])[: len(d)])
            known = runs(d[heads], s[heads], np.diff(np.append(heads, len(d))))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c)) for c in zip((upper[first], lower[first], doc[first], start[first], np.zeros(len(first), np.int32)), known, strict=True)],
                names=names,
            )

        def runs(doc: np.ndarray, start: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
            spread = _mixed(doc.view(np.uint64) + start.astype(np.uint64)).view(np.int64)
            return [spread, spread, doc, start, n.astype(np.int32)]

        for batch in batches:
            copied = []
            for doc, body, places in zip(
                batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), strict=True
            ):
                if places is None or body is None:
                    continue
                if -1 in places:
                    copied.append((doc, len(body.split()) - PASSAGE + 1))
                    continue
                h = word_hashes(body)
                heads, _ = anchors(h)
                start = np.flatnonzero(np.repeat(np.isin(heads, places), np.diff(np.append(heads, len(h) - PASSAGE + 1)))).astype(np.int32)
                ten = in_a_row(h, STEP).view(np.int64)
                if len(start):
                    found.append((ten[start], ten[start + STEP], np.full(len(start), doc, np.int64), start))
                    held += len(start)
                if held >= HELD:
                    yield send()
                    found, held = [], 0
            copied = np.array([c for c in copied if c[1] > 0], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in runs(copied[:, 0].copy(), np.zeros(len(copied), np.int32), copied[:, 1])], names=names
            )
        if held:
            yield send()

    return texts.mapInArrow(emit, _SUFFIX)


def later_occurrences(tree: DataFrame) -> DataFrame:
    """``doc``, ``start`` and ``n``: runs of windows that occurred before.
    ``tree``: suffixes in parts, each sorted by all its columns."""

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = None  # hashes, document and start of the current node's first leaf
        for batch in batches:
            if not batch.num_rows:
                continue
            upper, lower, doc, start, n = (c.to_numpy() for c in batch.columns)
            if node is not None:
                upper, lower, doc, start = (np.concatenate([[v], c]) for v, c in zip(node, (upper, lower, doc, start), strict=True))
                n = np.concatenate([[0], n])
            new = np.concatenate([[True], (upper[1:] != upper[:-1]) | (lower[1:] != lower[:-1])])
            first = np.flatnonzero(new)[np.cumsum(new) - 1]
            later = (n > 0) | (doc != doc[first]) | (start != start[first])
            node = tuple(c[first[-1]] for c in (upper, lower, doc, start))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[later]), pa.array(start[later].astype(np.int32)), pa.array(np.maximum(n[later], 1).astype(np.int32))], names=["doc", "start", "n"]
            )

    return tree.mapInArrow(sweep, "doc long, start int, n int")


def passages(texts: DataFrame) -> DataFrame:
    """``doc`` and ``runs`` (first window, windows) of what it repeats."""
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = texts.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    buckets = max(parts, math.ceil(size / 30 / PART))  # about 30 bytes of text an anchor
    known = texts.dropna()
    repeated = repeated_anchors(known, buckets).union(copies(known)).groupBy("doc").agg(F.collect_list("place").alias("places"))
    tree = suffixes(texts.join(repeated, "doc", "left")).repartitionByRange(buckets, "upper", "lower").sortWithinPartitions("upper", "lower", "doc", "start")
    return later_occurrences(tree).groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("runs"))


def without(text: str | None, runs: list[dict] | None) -> tuple[list[bytes], int]:
    """The words outside the runs, and how many there were before."""
    words = (text or "").encode().split()
    if not runs:
        return words, len(words)
    edges = np.zeros(len(words) + 1, np.int64)
    start, n = (np.array([r[c] for r in runs]) for c in ("start", "n"))
    np.add.at(edges, np.minimum(start, len(words)), 1)
    np.add.at(edges, np.minimum(start + n + PASSAGE - 1, len(words)), -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)], len(words)


def repeated_passage_report(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its number of words, how many lie in a passage of at least 20
    words that occurred before (in a smaller id, or earlier in the same text),
    and the SHA-256 of the other words joined by spaces.

    Rows with a NULL id keep all words and take no part; NULL texts have no
    words.  Rows that repeat an id are taken for one document: what repeats in
    one of them goes at the same places in all.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [without(t, r) for t, r in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array([n for _, n in rows], pa.int64()), pa.array([n - len(kept) for kept, n in rows], pa.int64()),
                    pa.array([hashlib.sha256(b" ".join(kept)).hexdigest() for kept, _ in rows], pa.string()),
                ],
                names=["doc_id", "n_words", "n_removed", "kept_sha256"],
            )

    texts = docs.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("body"))
    joined = texts.join(passages(texts), "doc", "left").select("doc", "body", "runs")
    return joined.mapInArrow(report, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def document_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated passages does to every document."""
    return repeated_passage_report(read_corpus(spark, root))
