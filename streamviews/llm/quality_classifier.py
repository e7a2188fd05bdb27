"""Quality of documents from their text and from where they come from.

A logistic model over style measures of a text, fitted on labelled
documents, gives each document's own evidence.  Sites add theirs in two
levels, host and path: grouped means of the documents' posteriors, where a
path is shrunk towards its host and a host towards the whole corpus the more,
the fewer documents it has.  A document's final odds are its own evidence on
top of its path's prior.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from streamviews.llm.corpus import read_corpus, store

SAMPLE = 20_000  # labelled documents the model is fitted on
SHRINKAGE = 50.0  # documents a prior counts for
PENALTY = 1e-3

_CLASS = np.zeros(256, np.uint8)  # 0 other, 1 lower case, 2 upper case, 3 digit, 4 space, 5 end mark, 6 bar, 7 symbol
_CLASS[0x61:0x7B] = 1
_CLASS[0x80:] = 1
_CLASS[0x41:0x5B] = 2
_CLASS[0x30:0x3A] = 3
_CLASS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 4
_CLASS[[0x2E, 0x2C, 0x3B, 0x3A, 0x3F]] = 5
_CLASS[0x7C] = 6
_CLASS[list(b"#*$%&<>!@^~=_{}[]\\")] = 7
FEATURES = 12


def features(text: str) -> np.ndarray:
    """Style measures, each between 0 and about 1."""
    raw = text.encode("utf-8", "surrogatepass")
    if not raw:
        return np.zeros(FEATURES, np.float32)
    shares = np.bincount(_CLASS[np.frombuffer(raw, np.uint8)], minlength=8) / len(raw)
    words = raw.split()
    n = len(words)
    same = sum(map(bytes.__eq__, words, words[1:])) / n if n else 0.0
    pairs = len(set(zip(words, words[1:]))) / (n - 1) if n > 1 else 1.0
    return np.array(
        [
            *np.sqrt(shares), 1.0 if not n else min(1.0, len(raw) / n / 20), same, 1.0 - pairs, 1.0 / np.sqrt(1 + n),
        ],
        np.float32,
    )


@dataclass
class StyleModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the intercept last
    prior: float  # share of good documents among the labelled ones

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return _expand((x - self.mean) / self.scale) @ self.weights


def _expand(z: np.ndarray) -> np.ndarray:
    z = np.clip(z, -6, 6)
    return np.hstack([z, z * z, np.ones((len(z), 1))])


def fit_style(x: np.ndarray, good: np.ndarray, steps: int = 25) -> StyleModel:
    """Logistic regression by Newton's method, classes weighted as they come.
    Without both classes every document is as good as the prior."""
    if not len(x) or good.all() or not good.any():
        prior = float((good.sum() + 1) / (len(good) + 2))
        flat = np.zeros(2 * FEATURES + 1)
        flat[-1] = np.log(prior / (1 - prior))
        return StyleModel(np.zeros(FEATURES), np.ones(FEATURES), flat, prior)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = _expand((x - mean) / scale).astype(np.float64)
    w = np.zeros(z.shape[1])
    ridge = PENALTY * len(z) * np.eye(len(w))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, z.T @ (good - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return StyleModel(mean, scale, w, float(good.mean()))


def _logit(p: Column) -> Column:
    kept = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(kept / (1 - kept))


def site_priors(scored: DataFrame, prior: float, shrinkage: float = SHRINKAGE) -> DataFrame:
    """``host``, ``path`` and ``path_prior`` from rows of ``host``, ``path``
    and ``own`` (a document's posterior by its text alone)."""
    paths = scored.groupBy("host", "path").agg(F.sum("own").alias("good"), F.count("own").alias("n"))
    hosts = paths.groupBy(F.col("host").alias("of_host")).agg(
        ((F.sum("good") + shrinkage * prior) / (F.sum("n") + shrinkage)).alias("host_prior")
    )
    return paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).select(
        "host", "path", ((F.col("good") + shrinkage * F.col("host_prior")) / (F.col("n") + shrinkage)).alias("path_prior")
    )


def rate_quality(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``row_key``, ``doc_id``, ``own``, ``path_prior``, ``quality`` (0 to 1)
    and ``kept`` (quality of at least 0.5) of every row.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad, NULL ignored);
    at most ``SAMPLE`` of its documents, chosen by a hash of their ids, fit
    the style model.  All documents take part in the site priors.  NULL hosts
    and paths are sites of their own; NULL texts count as empty; repeated
    rows are rated one by one.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t or "").tolist() for t in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(3)), pa.array(rows, pa.list_(pa.float32()))],
                names=["doc_id", "host", "path", "style"],
            )

    measured = store(
        docs.select(F.col(id).cast("long"), host.cast("string"), path.cast("string"), text).mapInArrow(
            measure, "doc_id long, host string, path string, style array<float>"
        ),
        "document-style",
    )
    known = labels.filter(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("good"))
    sample = (
        measured.join(known, "doc_id").select("style", "good", F.xxhash64("doc_id").alias("draw"), "doc_id")
        .orderBy("draw", "doc_id").limit(SAMPLE).collect()
    )
    model = fit_style(
        np.array([r.style for r in sample], np.float32).reshape(-1, FEATURES), np.array([r.good == 1 for r in sample], bool)
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.asarray(batch.column(3).flatten(), np.float32).reshape(-1, FEATURES)
            odds = np.clip(model.log_odds(x), -30, 30)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(3)), pa.array(odds, pa.float64()), pa.array(1 / (1 + np.exp(-odds)), pa.float64())],
                names=["doc_id", "host", "path", "odds", "own"],
            )

    scored = measured.mapInArrow(score, "doc_id long, host string, path string, odds double, own double")
    sites = site_priors(scored, model.prior).withColumnsRenamed({"host": "at_host", "path": "at_path"})
    base = F.lit(float(np.log(model.prior / (1 - model.prior))))
    quality = 1 / (1 + F.exp(-(F.col("odds") - base + _logit(F.col("path_prior")))))
    return (
        scored.join(sites, F.col("host").eqNullSafe(F.col("at_host")) & F.col("path").eqNullSafe(F.col("at_path")))
        .withColumn("quality", quality)
        .select("doc_id", "host", "path", "own", "path_prior", "quality", (F.col("quality") >= 0.5).alias("kept"))
    )


def document_site(docs: DataFrame) -> tuple[Column, Column]:
    """A document's source is its host, and the source's section in the
    document's language its path."""
    return docs["source"], F.concat_ws("/", docs["source"], docs["lang"])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document and whether it is good enough to keep."""
    docs = read_corpus(spark, root)
    return rate_quality(docs, read_corpus(spark, root, "labels"), *document_site(docs))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The rows of ``docs`` whose quality is good enough; all columns stay.
    A row without an id, which no rating can be tied to, stays too."""
    rated = rate_quality(docs, read_corpus(spark, root, "labels"), *document_site(docs))
    rejected = rated.filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
