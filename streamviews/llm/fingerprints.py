"""Quartile bucket digests of documents, and how alike two digests are.

Byte triplets of a sliding window are hashed into 256 counters.  The digest
keeps for each counter only the quartile it falls in among the text's own
counters (2 bits), and the text's length on a log scale.  Texts that share
most of their passages keep most counters in place, so digests can be
compared without their texts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from streamviews.llm.corpus import read_corpus

BUCKETS = 256
# Offsets of a triplet's second and third byte from its first.
TRIPLETS = ((1, 2), (1, 3), (2, 4))
LENGTH_STEP = math.log(1.1)  # one unit of the length code is 10 % more bytes
UNRELATED = 1.25  # mean quartile difference of independent digests
LENGTH_WEIGHT = 0.002  # likeness lost per unit of length difference
LENGTH_MOST = 0.1


def digest(text: str) -> bytes:
    """65 bytes: the length code, then 256 quartile codes of 2 bits."""
    raw = text.encode("utf-8", "surrogatepass")
    # Padding gives texts shorter than a triplet triplets of their own.
    padded = np.frombuffer(b"\0\0\0\0" + raw + b"\0\0\0\0", np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    last = len(padded) - 4
    for second, third in TRIPLETS:
        h = padded[:last] * np.uint32(0x9E3779B1)
        h = (h ^ padded[second : last + second] * np.uint32(0x85EBCA6B)) * np.uint32(0xC2B2AE35)
        h = ((h ^ (h >> np.uint32(15))) + padded[third : last + third] * np.uint32(0x165667B1)) * np.uint32(0x27D4EB2F)
        counts += np.bincount(h >> np.uint32(24), minlength=BUCKETS)
    quartiles = np.partition(counts, (63, 127, 191))[[63, 127, 191]]
    codes = np.searchsorted(quartiles, counts, side="left").astype(np.uint8).reshape(-1, 4)
    packed = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return bytes([min(255, round(math.log1p(len(raw)) / LENGTH_STEP))]) + packed.tobytes()


def _codes(fingerprint: bytes) -> np.ndarray:
    packed = np.frombuffer(fingerprint, np.uint8, offset=1)
    return np.stack([packed >> s & 3 for s in (0, 2, 4, 6)]).astype(np.int8)


def likeness(a: bytes, b: bytes) -> float:
    """1 for equal digests, near 0 for digests of unrelated texts."""
    if a == b:
        return 1.0
    apart = float(np.abs(_codes(a) - _codes(b)).mean()) / UNRELATED
    return max(0.0, 1.0 - apart - min(LENGTH_MOST, LENGTH_WEIGHT * abs(a[0] - b[0])))


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and hexadecimal ``fingerprint`` of every row; a NULL text
    counts as empty.  Equal texts have equal fingerprints."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [digest(t or "").hex() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints, pa.string())], names=["doc_id", "fingerprint"]
            )

    return docs.select(F.col(id).cast("long").alias("doc_id"), text).mapInArrow(
        make, "doc_id long, fingerprint string"
    )


def with_next(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows dealt into ranges of ids, each range in one partition, with the
    first row of the following range repeated at its end (``is_next``).

    Every row so meets its successor in id order without a single global
    sort; the last row's successor is the first row.  Only one id per range
    reaches the driver.  NULL ids come first; rows of one id follow their
    text's order.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col(id).cast("long"), F.lit(-(2**63))).alias("key"), F.col(text).alias("text"))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = np.unique(np.array(rows.approxQuantile("key", shares, 0.2 / ranges) if shares else [], np.float64))

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(np.float64), side="right").astype(np.int32))

    firsts = {r.range: r.first for r in rows.groupBy(range_of("key").alias("range")).agg(F.min("key").alias("first")).collect()}
    order = sorted(firsts)
    before = {firsts[r]: order[i - 1] for i, r in enumerate(order)}

    @F.pandas_udf("array<int>")
    def places(keys: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, keys.to_numpy(np.float64), side="right")
        return pd.Series([[r, before[k]] if k in before else [r] for r, k in zip(own.tolist(), keys.tolist(), strict=True)])

    return (
        rows.select("key", "text", F.posexplode(places("key")).alias("place", "range"))
        .withColumn("is_next", F.col("place") > 0)
        .repartitionById(ranges, F.col("range"))
        .sortWithinPartitions("range", "is_next", "key", "text")
        .select("range", "is_next", "key", "text")
    )


def edit_robustness(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """How well fingerprints hold when the last quarter of a text is replaced
    by the start of the next document.

    Per row: ``n_chars``, SHA-256 of the edited text, both fingerprints, and
    the likeness of the row's fingerprint to the edited text's and to the
    next document's.  NULL texts count as empty; an empty table gives an
    empty result; a single row is its own successor.
    """
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str]]:
        held = None  # (range, key, text) still without its successor
        for batch in batches:
            for part, is_next, key, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and held[0] == part:
                    yield held[1], held[2], body or ""
                # Rows repeated at a range's end only follow others.
                held = None if is_next else (part, key, body or "")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in schema.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        out: list[tuple] = []
        known: tuple[str, bytes] = ("", digest(""))

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            return pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=names
            )

        for key, own, after in pairs(batches):
            replaced = len(own) // 4
            edited = own[: len(own) - replaced] + after[:replaced]
            a = known[1] if known[0] == own else digest(own)
            b = a if edited == own else digest(edited)
            c = a if after == own else digest(after)
            known = (after, c)
            out.append(
                (
                    None if key == -(2**63) else key, len(own), hashlib.sha256(edited.encode()).hexdigest(),
                    a.hex(), b.hex(), likeness(a, b), likeness(a, c),
                )
            )
            if len(out) == 2000:
                yield batch_of(out)
                out = []
        yield batch_of(out)

    return with_next(docs, id, text).mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, its edited text and their likeness."""
    return edit_robustness(read_corpus(spark, root))
