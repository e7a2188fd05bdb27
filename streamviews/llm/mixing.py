"""Mixing a corpus so that its domains reach target shares of the tokens.

A document's domain is not taken as given: a classifier fitted on labelled
documents says with which probability it belongs to each domain.  Projected
gradient descent then finds how often each document should be used (its
rate), as near to once as possible, so that the expected tokens of each
domain meet their targets.  Only sums per domain reach the driver; each
document's rate follows from its own membership and the steps taken so far,
so no step rewrites the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from streamviews.llm.corpus import read_corpus, store
from streamviews.llm.languages import DIMENSIONS, trigram_counts

TEXTS_PER_DOMAIN = 400  # labelled documents the classifier is fitted on
EVIDENCE = 40.0  # independent trigrams that a long text counts for
SMOOTHING = 0.7  # default targets: natural shares to this power
FEWEST, MOST = 1.0, math.inf  # bounds of a document's rate
STEPS = 12
NEAR_ONE = 0.01  # weight of staying near rate 1


@dataclass
class Mixture:
    """Domains, their classifier, and the gradient steps that give rates."""

    domains: list[str]
    log_shares: np.ndarray  # (trigram, domain)
    fewest: float = FEWEST
    most: float = MOST
    steps: list[np.ndarray] = field(default_factory=list)
    targets: np.ndarray | None = None  # share of the tokens that each domain should have
    reached: np.ndarray | None = None  # and the share it has at the fitted rates

    def memberships(self, texts: list[str]) -> np.ndarray:
        """Probability of each domain per text; even for an empty text."""
        counts = np.array([trigram_counts(t) for t in texts], np.float32).reshape(-1, DIMENSIONS)
        counts[[not t for t in texts]] = 0
        sizes = counts.sum(axis=1, keepdims=True)
        odds = counts @ self.log_shares * (np.minimum(sizes, EVIDENCE) / np.maximum(sizes, 1))
        p = np.exp(odds - odds.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    def rates(self, memberships: np.ndarray) -> np.ndarray:
        """The rates after all steps, each projected into its bounds."""
        r = np.ones(len(memberships))
        for g in self.steps:
            r = np.clip((r - memberships @ g - NEAR_ONE * (r - 1)), self.fewest, self.most)
        return r


def tokens_of(text: str) -> int:
    """Size of a text in words, the unit of the targets."""
    return len(text.split())


def fit_classifier(labelled: DataFrame, id: str = "doc_id", text: str = "text", domain: str = "domain") -> Mixture:
    """Trigram shares per domain from at most ``TEXTS_PER_DOMAIN`` documents
    of each, chosen by a hash of their ids."""
    rows = labelled.filter(F.col(text).isNotNull() & F.col(domain).isNotNull() & F.col(id).isNotNull())
    rank = F.row_number().over(Window.partitionBy(domain).orderBy(F.xxhash64(id), id))
    ids = [r[0] for r in rows.select(id, domain).withColumn("rank", rank).filter(F.col("rank") <= TEXTS_PER_DOMAIN).select(id).collect()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                c = trigram_counts(body)
                sums[name] = sums.get(name, 0) + c / max(c.sum(), 1)
        yield pa.RecordBatch.from_pydict(
            {"domain": pa.array(list(sums), pa.string()), "shares": pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64()))}
        )

    parts = rows.filter(F.col(id).isin(ids)).select(F.col(domain).cast("string"), text).mapInArrow(count, "domain string, shares array<double>").collect()
    domains = sorted({p.domain for p in parts}) or ["all"]
    sums = np.full((DIMENSIONS, len(domains)), 1e-3)
    for p in parts:
        sums[:, domains.index(p.domain)] += np.array(p.shares)
    return Mixture(domains, np.log(sums / sums.sum(axis=0)).astype(np.float32))


def fit_mixture(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None,
    fewest: float = FEWEST, most: float = MOST, id: str = "doc_id", text: str = "text",
) -> tuple[Mixture, DataFrame]:
    """The fitted mixture, and per row of ``docs`` its ``doc_id``, ``tokens``
    and ``memberships``.

    ``targets`` are shares of the tokens per domain; by default natural
    shares, smoothed in favour of small domains.  The mixed corpus is as
    large as it must be for every domain to reach its target although no
    document is used less often than ``fewest``.
    """
    mixture = fit_classifier(labelled, id, text)
    mixture.fewest, mixture.most = fewest, most

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            if texts:
                parts = [mixture.memberships(texts[i : i + 512]) for i in range(0, len(texts), 512)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0), pa.array([tokens_of(t) for t in texts], pa.int64()),
                        pa.array(np.concatenate(parts).tolist(), pa.list_(pa.float64())),
                    ],
                    names=["doc_id", "tokens", "memberships"],
                )

    members = store(
        docs.select(F.col(id).cast("long").alias("doc_id"), text).mapInArrow(classify, "doc_id long, tokens long, memberships array<double>"),
        "memberships",
    )

    def domain_tokens() -> np.ndarray:
        """Expected tokens per domain at the current rates."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(mixture.domains))
            for batch in batches:
                p = np.asarray(batch.column(1).flatten()).reshape(-1, len(sums))
                sums += (batch.column(0).to_numpy() * mixture.rates(p)) @ p
            yield pa.RecordBatch.from_pydict({"domain": pa.array(range(len(sums)), pa.int32()), "tokens": sums})

        rows = members.select("tokens", "memberships").mapInArrow(add, "domain int, tokens double").groupBy("domain").agg(F.sum("tokens").alias("tokens"))
        found = np.zeros(len(mixture.domains))
        for r in rows.collect():
            found[r.domain] = r.tokens
        return found

    natural = domain_tokens()
    total = natural.sum()
    if not total:
        return mixture, members
    shares = np.maximum(natural / total, 1e-12)
    wanted = np.array([targets.get(d, 0.0) for d in mixture.domains]) if targets else shares**SMOOTHING
    wanted = wanted / wanted.sum()
    size = max([1.0, *(fewest * shares[wanted > 0] / wanted[wanted > 0])])
    current = shares
    for _ in range(STEPS):
        mixture.steps.append((current - wanted * size) / shares)
        current = domain_tokens() / total
    mixture.targets, mixture.reached = wanted, current / current.sum()
    return mixture, members


def copies(rates: np.ndarray, ids: list, texts_or_tokens: list) -> list[int]:
    """Whole numbers of copies whose mean is the rate; the draw depends on
    the row alone."""
    draws = [xxhash.xxh3_64_intdigest(f"{i}:{t}".encode()) / 2**64 for i, t in zip(ids, texts_or_tokens, strict=True)]
    return [int(r + d) for r, d in zip(rates.tolist(), draws, strict=True)]


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that reviewers found good, with their language as domain."""
    good = labels.filter("quality = 1").select("doc_id").distinct()
    return docs.select("doc_id", "text", F.col("lang").alias("domain")).join(good, "doc_id", "left_semi")


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often each document should be used for a balanced language mix:
    ``rate``, the ``copies`` drawn from it, and the likeliest ``domain`` with
    the share of the tokens that it should have and has at these rates."""
    docs = read_corpus(spark, root)
    mixture, members = fit_mixture(docs, labelled_domains(docs, read_corpus(spark, root, "labels")))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tokens, _ = (c.to_pylist() for c in batch.columns)
            p = np.asarray(batch.column(2).flatten()).reshape(-1, len(mixture.domains))
            rates = mixture.rates(p)
            best = p.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1), pa.array([mixture.domains[b] for b in best], pa.string()),
                    pa.array(p.max(axis=1) if len(p) else [], pa.float64()), pa.array(rates, pa.float64()), pa.array(copies(rates, ids, tokens), pa.int64()),
                    *(pa.array(s[best] if s is not None else np.zeros(len(p)), pa.float64()) for s in (mixture.targets, mixture.reached)),
                ],
                names=["doc_id", "tokens", "domain", "membership", "rate", "copies", "target_share", "reached_share"],
            )

    return members.mapInArrow(rate, "doc_id long, tokens long, domain string, membership double, rate double, copies long, target_share double, reached_share double")


def mix(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with each row repeated as often as its rate says, all columns
    as they were.  No row is lost; a NULL text belongs evenly to all domains."""
    mixture, _ = fit_mixture(docs, labelled_domains(docs, labels), id=id, text=text)
    at, key = docs.columns.index(text), docs.columns.index(id)

    def repeat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                rows = batch.slice(start, 512)
                texts = [t or "" for t in rows.column(at).to_pylist()]
                many = copies(mixture.rates(mixture.memberships(texts)), rows.column(key).to_pylist(), [tokens_of(t) for t in texts])
                yield rows.take(pa.array(np.repeat(np.arange(len(texts)), many)))

    return docs.mapInArrow(repeat, docs.schema)
