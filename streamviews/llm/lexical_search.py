"""Ranked lexical search of a set of queries over all documents.

Documents are inverted once into index segments: for each term that a query
asks for, the documents of the segment holding it.  Segments are small enough
for one task's memory and are stored, so texts are read once.

Each segment answers all queries term by term, the rarest (heaviest) first.
A document gets an accumulator when a term first adds to its score.  Once the
terms still to come cannot lift a new document to the k-th best score known
so far, no more accumulators are made; the existing ones are completed, so
scores are exact.  The k-th best score is carried from segment to segment.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from streamviews.llm.corpus import read_corpus, store

TOP = 10
LENGTH_SHARE = 75  # per cent of a document's length that counts against it
SEGMENT_DOCS = 2**15
SEGMENT_POSTINGS = 2_000_000
QUERY_BYTES = 8_000_000  # text of the queries that are answered in one pass over the index

_DOCS, _TERMS = -1, -2  # kinds of counts beside those of terms
_TABLE = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: bytes) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, A-Z in lower case."""
    return text.translate(_TABLE).split()


@dataclass
class Queries:
    """Queries as numbered terms with their repeats."""

    ids: list
    vocabulary: dict[bytes, int]
    terms: list[dict[int, int]]

    @classmethod
    def of(cls, rows: list) -> Queries:
        by_id: dict = defaultdict(Counter)
        for item, text in rows:
            by_id[item].update(terms((text or "").encode()))
        vocabulary = {t: i for i, t in enumerate(dict.fromkeys(t for c in by_id.values() for t in c))}
        return cls(list(by_id), vocabulary, [{vocabulary[t]: n for t, n in c.items()} for c in by_id.values()])


_SEGMENT = "docs binary, sizes binary, starts binary, places binary, counts binary"


def segments(docs: DataFrame, queries: Queries, id: str, text: str) -> DataFrame:
    """Index segments: document ids and lengths in terms, and for each query
    term where its postings start: places of documents, and occurrences."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.vocabulary)

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        size = len(shared.value)
        ids, lengths, found, held = [], [], [], 0

        def segment() -> pa.RecordBatch:
            term, n = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
            place = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            order = np.argsort(term, kind="stable")
            starts = np.searchsorted(term[order], np.arange(size + 1))
            arrays = (np.array(ids, np.int64), np.array(lengths, np.int64), starts, place[order].astype(np.uint16), n[order].astype(np.uint32))
            return pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays], names=[c.split()[0] for c in _SEGMENT.split(", ")])

        for batch in batches:
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                words = terms(body or b"")
                if not words:
                    continue
                known = np.array([i for i in map(number, words) if i is not None], np.int64)
                found.append(np.unique(known, return_counts=True))
                ids.append(doc)
                lengths.append(len(words))
                held += len(found[-1][0])
                if len(ids) == SEGMENT_DOCS or held >= SEGMENT_POSTINGS:
                    yield segment()
                    ids, lengths, found, held = [], [], [], 0
        if ids:
            yield segment()

    return docs.select(F.col(id).cast("long"), text).dropna().mapInArrow(invert, _SEGMENT)


def frequencies(index: DataFrame) -> tuple[dict[int, int], int, int]:
    """Documents holding each term, and the numbers of documents and terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, docs, total = 0, 0, 0
        for batch in batches:
            for sizes, starts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                holding = holding + np.diff(np.frombuffer(starts, np.int64))
                docs, total = docs + len(sizes) // 8, total + int(np.frombuffer(sizes, np.int64).sum())
        if docs:
            held = np.flatnonzero(holding)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([[_DOCS, _TERMS], held])), pa.array(np.concatenate([[docs, total], holding[held]]))], names=["what", "n"]
            )

    counts = index.select("sizes", "starts").mapInArrow(count, "what long, n long").groupBy("what").agg(F.sum("n").alias("n"))
    n = {r.what: r.n for r in counts.collect()}  # as many rows as the queries have terms
    return n, n.pop(_DOCS, 0), n.pop(_TERMS, 0)


def best(postings: list[tuple[np.ndarray, np.ndarray]], n_docs: int, least: int, k: int) -> np.ndarray:
    """Scores of a segment's documents for one query, right for all that may
    be among its k best.  ``postings``: the documents of each term and what it
    adds to them, the heaviest term first.  ``least``: a score that k
    documents are known to reach."""
    scores = np.zeros(n_docs, np.int64)
    to_come = sum(int(adds.max()) for _, adds in postings)
    creating = True
    for places, adds in postings:
        if creating and to_come < least:
            creating = False
        if not creating:
            alive = scores[places] > 0
            places, adds = places[alive], adds[alive]
        scores[places] += adds
        to_come -= int(adds.max()) if len(adds) and creating else 0
        if creating and n_docs > k:
            least = max(least, int(np.partition(scores, n_docs - k)[n_docs - k]))
    return scores


def answers(index: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The k best documents of every query among those that each task reads."""
    holding, n_docs, n_terms = frequencies(index)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in holding.items()}
    heaviest_first = [sorted(((weight[t], t, n) for t, n in q.items() if weight.get(t)), reverse=True) for q in queries.terms]
    shared = index.sparkSession.sparkContext.broadcast(heaviest_first)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        tops: list[list[tuple[int, int]]] = [[] for _ in asked]  # (-score, doc), the best first
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                docs, sizes, starts, places, counts = map(np.frombuffer, row, (np.int64, np.int64, np.int64, np.uint16, np.uint32))
                length = 100 - LENGTH_SHARE + LENGTH_SHARE * sizes * n_docs // n_terms
                adds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
                for q, wanted in enumerate(asked):
                    postings = []
                    for w, t, n in wanted:
                        if starts[t] == starts[t + 1]:
                            continue
                        if t not in adds:
                            at, tf = places[starts[t] : starts[t + 1]], counts[starts[t] : starts[t + 1]].astype(np.int64)
                            adds[t] = at, w * (10**9 * tf // (1000 * tf + 8 * length[at]))
                        postings.append((adds[t][0], n * adds[t][1]))
                    least = -tops[q][-1][0] if len(tops[q]) == k else 1
                    scores = best(postings, len(docs), least, k)
                    able = np.flatnonzero(scores >= least)
                    if len(able) > k:
                        able = able[np.lexsort((docs[able], -scores[able]))[:k]]
                    tops[q] = sorted([*tops[q], *zip((-scores[able]).tolist(), docs[able].tolist(), strict=True)])[:k]
        rows = [(q, doc, -score) for q, top in enumerate(tops) for score, doc in top]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=["query", "doc_id", "score"])

    return index.mapInArrow(search, "query long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = TOP, id: str = "doc_id", text: str = "text", item: str = "item_id", query: str = "text") -> DataFrame:
    """The k highest-scoring documents of every item: ``item_id``, ``rank``,
    ``doc_id`` and ``score``, ties by ascending id.

    Items are answered in blocks of bounded text, each in one pass over an
    index of the terms it asks for.  NULL and empty texts hold no terms and
    do not count.  Rows with a NULL id count neither; rows that repeat an id
    count each by itself.  Items that repeat an id are one item.  An item
    without a match has no rows.
    """
    spark = docs.sparkSession
    asked = items.select(F.col(item).alias("item_id"), F.col(query).alias("query")).dropna(subset=["query"])
    size = asked.agg(F.sum(F.octet_length("query"))).first()[0] or 0
    blocks = max(1, math.ceil(size / QUERY_BYTES))
    kind = asked.schema["item_id"].dataType.simpleString()
    found = None
    for block in range(blocks):
        queries = Queries.of(asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect())
        index = store(segments(docs, queries, id, text), "index-segments")
        names = spark.createDataFrame(list(enumerate(queries.ids)), f"query long, item_id {kind}")
        part = answers(index, queries, k).withColumn(
            "rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        ).filter(F.col("rank") <= k).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        found = part if found is None else found.union(part)
    return found


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(read_corpus(spark, root), read_corpus(spark, root, "benchmark"))
