"""How document filters overlap, and what each costs in every order of use.

One table-driven pass over the bytes of a text counts what the filters ask
for.  A byte's class alone decides the next state (inside or between words),
so a block of bytes is looked up at once and only the state is carried on.
Words are inserted by their spans into a hash table that compares the bytes
of words with equal hashes.

Documents then only count as the set of filters they fail.  At most 32 sets a
part are left, and the result of each order follows from their sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from streamviews.llm.corpus import read_corpus, store

FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT = 50  # per cent of the words
MOST_CAPITALS = 2  # per cent of the code points
COPY = 1 << FILTERS.index("E")
BLOCK = 1 << 20  # bytes looked up at once

_SPACES, _SYMBOLS = b" \t\n\x0b\x0c\r", b"#$%&*|"
_BYTES = np.arange(256)
_IN_WORD = ~np.isin(_BYTES, list(_SPACES))
#: What each byte adds to the capitals, code points and symbols of a text.
_ADDS = np.stack([(_BYTES >= 65) & (_BYTES <= 90), _BYTES & 0xC0 != 0x80, np.isin(_BYTES, list(_SYMBOLS))], axis=1).astype(np.int64)


def scan(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, distinct words, capitals A-Z, code points and symbols."""
    totals, words, seen, start = np.zeros(3, np.int64), 0, set(), -1
    for at in range(0, len(text), BLOCK):
        block = np.frombuffer(text, np.uint8, min(BLOCK, len(text) - at), at)
        totals += np.bincount(block, minlength=256) @ _ADDS
        edges = (np.flatnonzero(np.diff(_IN_WORD[block], prepend=start >= 0)) + at).tolist()
        if start >= 0:
            edges.insert(0, start)
        start = edges.pop() if len(edges) % 2 else -1
        words += len(edges) // 2
        seen.update(map(text.__getitem__, map(slice, edges[::2], edges[1::2])))
    if start >= 0:
        words += 1
        seen.add(text[start:])
    return words, len(seen), *totals.tolist()


def failures(text: bytes) -> int:
    """The filters that the text fails by itself, one bit each: too few words,
    too few distinct ones, too many capitals, a symbol."""
    words, distinct, capitals, points, symbols = scan(text)
    failed = (
        words < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT * words, 100 * capitals > MOST_CAPITALS * points, symbols > 0,
    )
    return sum(1 << i for i, f in enumerate(failed) if f)


def marked(docs: DataFrame, id: str, text: str, part: str) -> DataFrame:
    """Per row: ``doc``, ``part``, the filters its text fails by itself, and
    the text's 128-bit hash."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(2).cast(pa.binary()).to_pylist()]
            hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, texts)), "<i8").reshape(-1, 2)
            fails = pa.array([failures(t) for t in texts], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), fails, pa.array(hashes[:, 0]), pa.array(hashes[:, 1])],
                names=["doc", "part", "fails", "h", "f"],
            )

    named = docs.select(F.col(id).cast("long").alias("doc"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text)
    return named.mapInArrow(mark, "doc long, part string, fails int, h long, f long")


def failure_sets(rows: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters, copies included: all of
    them, the good and the toxic ones.

    Of each text the row with the smallest id is no copy.  Only that row is
    picked per text, so copies are summed up before they are shuffled.
    """
    facts = ["part", "fails", "good", "toxic"]
    firsts = rows.groupBy("h", "f").agg(F.min(F.struct("doc", *facts)).alias("first")).select("first.*")
    copies = rows.groupBy(facts).agg(F.count("*").alias("n")).withColumn("fails", F.col("fails").bitwiseOR(F.lit(COPY)))
    firsts = firsts.groupBy(facts).agg(F.count("*").alias("n"))
    not_copies = firsts.withColumn("n", -F.col("n")).withColumn("fails", F.col("fails").bitwiseOR(F.lit(COPY)))
    return copies.union(firsts).union(not_copies).groupBy("part", "fails").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


_STEPS = [(order, step, order[step - 1], order[: step - 1]) for order in map("".join, permutations(FILTERS)) for step in range(1, 6)]
_RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def outcomes(sets: DataFrame) -> DataFrame:
    """What each step of each order keeps and removes, per part."""
    bits = lambda letters: sum(1 << FILTERS.index(x) for x in letters)
    fails = np.arange(2 ** len(FILTERS))
    own = np.array([bits(f) for _, _, f, _ in _STEPS])[:, None]
    before = np.array([bits(b) for _, _, _, b in _STEPS])[:, None]
    failing, earlier = (fails & own) > 0, (fails & before) > 0
    # A document is removed by each filter it fails in an equal share of all orders.
    share = failing * (120 // np.maximum(np.bitwise_count(fails), 1)).astype(np.int64)
    removed = (failing & ~earlier).astype(np.int64)
    counted = {"kept": ~failing & ~earlier, "removed": removed, "redundant": failing & earlier, "unique_fails": fails == own}
    orders, steps = (pa.array([s[i] for s in _STEPS], t) for i, t in ((0, pa.string()), (1, pa.int32())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                n = np.zeros((len(fails), 3), np.int64)
                for s in found:
                    n[s["fails"]] = s["n"], s["good"], s["toxic"]
                columns = [weights.astype(np.int64) @ n[:, 0] for weights in counted.values()]
                columns += [removed @ n[:, 1], removed @ n[:, 2], share @ n[:, 0]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(_STEPS), pa.string()), orders, steps, *map(pa.array, columns)],
                    names=[c.split()[0] for c in _RESULT.split(", ")],
                )

    return sets.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("sets")).mapInArrow(run, _RESULT)


def filter_audit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """One row per part, order of the five filters, and step.

    The filters reject texts of under 200 words (A), with under half of the
    words distinct (B), with over 2 % capitals (C), with one of ``#$%&*|``
    (D), and copies of a text with a smaller id in the whole table (E).
    ``shapley`` sums what a filter removes over all orders.

    A NULL text counts as empty, a NULL part as the empty string.  Of rows
    with equal text and id one is the first and the others are copies; a NULL
    id is smaller than all others.  Labels that repeat an id count as good or
    toxic if one of them does.  An empty table gives no rows.
    """
    flag = lambda name: F.max(F.when(F.col(name) == 1, 1).otherwise(0)).alias(name)
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc")).agg(flag("quality"), flag("toxic"))
    rows = marked(docs, id, text, part).join(known, "doc", "left").select(
        "doc", "part", "fails", "h", "f", *(F.coalesce(c, F.lit(0)).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic")))
    )
    return outcomes(failure_sets(store(rows, "filter-marks")))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all documents, per source."""
    return filter_audit(read_corpus(spark, root), read_corpus(spark, root, "labels"))
