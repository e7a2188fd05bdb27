"""Removal of lines that several documents share.

Every distinct line is known by a 128-bit hash.  Half of it deals lines into
shards of bounded size, where a minimal perfect hash gives each line a place
in compact arrays: fingerprint (the other half), number of documents, and the
first document holding the line.  Documents send the hashes of their lines to
the shards and probe the arrays there; only the lines to drop come back.  A
shard that very frequent lines make busy is copied, and its probes are dealt
among the copies.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from streamviews.llm.corpus import read_corpus, store

LINES_PER_SHARD = 100_000
SHORTEST = 10  # characters of a line from which it can be dropped
ROOM = 2  # bits per key and level of the perfect hash
DROPPED = "__dropped_lines"

_SPACES = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes | None:
    """What equal lines have in common: the line without outer white space,
    A-Z in lower case.  None for short lines, which are never dropped."""
    key = line.strip(_SPACES).lower()
    if len(key) < SHORTEST or len(key) < 4 * SHORTEST and len(key.decode()) < SHORTEST:
        return None
    return key


def line_hashes(text: str) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The text's lines, the places of those that have a key, and per key its
    hash as two signed 64-bit numbers."""
    lines = text.encode().split(b"\n")
    keys = [line_key(line) for line in lines]
    places = np.array([i for i, k in enumerate(keys) if k is not None], np.int64)
    digests = b"".join(xxhash.xxh3_128_digest(k) for k in keys if k is not None)
    return lines, places, np.frombuffer(digests, "<i8").reshape(-1, 2)


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys.

    On each level keys hash into a bit array; those alone at their bit are
    placed, the others go on to the next level.  A key's index is the number
    of set bits before its own.
    """

    sizes: list[int]
    bits: np.ndarray  # all levels, one byte per 8 bits

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = ROOM * len(keys) + 1
            at = (_mixed(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(sizes, np.packbits(np.concatenate(levels)) if levels else np.zeros(0, np.uint8))

    def index(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key; of a key that was not given, any index or -1."""
        bits = np.unpackbits(self.bits, count=sum(self.sizes)).astype(bool)
        rank = np.cumsum(bits) - 1
        out, open_, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = start + (_mixed(keys[open_], level) % np.uint64(size)).astype(np.int64)
            found = bits[at]
            out[open_[found]] = rank[at[found]]
            open_, start = open_[~found], start + size
        return out


_ARRAYS = "shard int, copies int, sizes array<long>, bits binary, fingerprints binary, counts binary, firsts binary"


def line_arrays(lines: DataFrame, shards: int, total: int) -> DataFrame:
    """One row per shard: its perfect hash, the arrays it indexes, and the
    number of copies that its share of all probes calls for."""
    distinct = lines.groupBy("shard", "h", "f").agg(
        F.min("doc").alias("first"), F.when(F.min("doc") == F.max("doc"), 1).otherwise(F.count("*")).alias("n")
    )

    def build(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        h, f, first, n = (rows.column(c).to_numpy() for c in ("h", "f", "first", "n"))
        keys = h ^ f
        table = PerfectHash.of(np.unique(keys))
        at = table.index(keys)
        fingerprints, counts, firsts = (np.zeros(len(keys), np.int64) for _ in range(3))
        fingerprints[at], counts[at], firsts[at] = f, n, first
        copies = max(1, math.ceil(int(n.sum()) * shards / (2 * max(total, 1))))
        return pa.table(
            {
                "shard": pa.array([key[0].as_py()], pa.int32()), "copies": pa.array([copies], pa.int32()),
                "sizes": pa.array([table.sizes], pa.list_(pa.int64())), "bits": [table.bits.tobytes()],
                "fingerprints": [fingerprints.tobytes()], "counts": [counts.tobytes()], "firsts": [firsts.tobytes()],
            }
        )

    return distinct.groupBy("shard").applyInArrow(build, _ARRAYS)


def lines_to_drop(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document that loses lines, its id (``doc``) and the hashes of the
    lines it loses."""
    spark = docs.sparkSession

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                keys = np.unique(line_hashes(body)[2], axis=0)
                ids.append(np.full(len(keys), doc, np.int64))
                found.append(keys)
            both = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(ids) if ids else [], pa.int64()), pa.array(both[:, 0]), pa.array(both[:, 1])],
                names=["doc", "h", "f"],
            )

    known = docs.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("body")).dropna()
    lines = store(known.mapInArrow(hashes, "doc long, h long, f long"), "line-hashes")
    total = lines.count()
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / LINES_PER_SHARD))
    lines = lines.withColumn("shard", F.pmod("h", F.lit(shards)).cast("int"))
    arrays = store(line_arrays(lines, shards, total), "line-arrays")

    # At most one row per two average shards' worth of probes: a few bytes per 100,000 lines.
    busy = arrays.filter("copies > 1").select("shard", "copies")
    probes = lines.join(F.broadcast(busy), "shard", "left").withColumn(
        "copy", F.pmod(F.xxhash64("doc"), F.coalesce("copies", F.lit(1))).cast("int")
    )
    copied = arrays.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))

    def probe(asked: pa.Table, shard: pa.Table) -> pa.Table:
        doc, h, f = (asked.column(c).to_numpy() for c in ("doc", "h", "f"))
        if not len(doc) or not shard.num_rows:
            return pa.table({"doc": pa.array([], pa.int64()), "h": pa.array([], pa.int64())})
        row = shard.slice(0, 1).to_pylist()[0]
        at = PerfectHash(row["sizes"], np.frombuffer(row["bits"], np.uint8)).index(h ^ f)
        fingerprints, counts, firsts = (np.frombuffer(row[c], np.int64)[at] for c in ("fingerprints", "counts", "firsts"))
        drop = (at >= 0) & (fingerprints == f) & (counts > 1) & (firsts != doc)
        return pa.table({"doc": doc[drop], "h": h[drop]})

    dropped = (
        probes.select("shard", "copy", "doc", "h", "f").groupBy("shard", "copy")
        .cogroup(copied.groupBy("shard", "copy")).applyInArrow(probe, "doc long, h long")
    )
    return dropped.groupBy("doc").agg(F.collect_list("h").alias(DROPPED))


def without(text: str, dropped: list[int] | None) -> tuple[str, int, int]:
    """The text without the lines of the given hashes, its number of lines
    before, and how many were dropped."""
    if not dropped:
        return text, text.count("\n") + 1, 0
    lines, places, hashes = line_hashes(text)
    gone = set(places[np.isin(hashes[:, 0], np.array(dropped, np.int64))].tolist())
    kept = b"\n".join(line for i, line in enumerate(lines) if i not in gone)
    return kept.decode(), len(lines), len(gone)


def drop_shared_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with shared lines removed from ``text``.

    A line of at least 10 characters that several documents hold stays only
    in the one with the smallest id, there as often as it occurs.  All rows
    and columns stay; a text may become empty.  Rows with a NULL id or text
    are left as they are, and rows of one id count as one document.
    """
    names = docs.columns
    place = names.index(text)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns[:-1]
            texts = zip(columns[place].to_pylist(), batch.columns[-1].to_pylist(), strict=True)
            columns[place] = pa.array([t if t is None else without(t, d)[0] for t, d in texts], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    drops = lines_to_drop(docs, id, text)
    joined = docs.join(drops, docs[id] == drops["doc"], "left").select(*(docs[c] for c in names), DROPPED)
    return joined.mapInArrow(rewrite, docs.schema)


def line_dedup_report(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: number of lines, number dropped, and the SHA-256 of what is
    left.  A NULL text counts as one empty line."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, texts, drops = (c.to_pylist() for c in batch.columns)
            rows = [without(t or "", d) for t, d in zip(texts, drops, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([r[1] for r in rows], pa.int64()),
                    pa.array([r[2] for r in rows], pa.int64()),
                    pa.array([hashlib.sha256(r[0].encode()).hexdigest() for r in rows], pa.string()),
                ],
                names=["doc_id", "n_lines", "n_dropped", "kept_sha256"],
            )

    drops = lines_to_drop(docs, id, text)
    joined = docs.select(F.col(id).cast("long").alias("doc_id"), text).join(drops, F.col("doc_id") == F.col("doc"), "left")
    return joined.select("doc_id", text, DROPPED).mapInArrow(
        report, "doc_id long, n_lines long, n_dropped long, kept_sha256 string"
    )


def document_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What removing shared lines does to every document."""
    return line_dedup_report(read_corpus(spark, root))
