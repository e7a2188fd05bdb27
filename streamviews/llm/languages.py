"""Language of documents by the nearest of several centroids per language.

A text becomes a vector of hashed letter trigram counts, weighted by inverse
document frequency and normalised to length 1.  Labelled texts of each
language are clustered into a few centroids, since one language comes in
several styles.  A text takes the language of the centroid with the greatest
cosine; one that lies further from it than nearly all labelled texts of that
language is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from streamviews.llm.corpus import read_corpus

DIMENSIONS = 4096  # hashed trigrams
CENTROIDS = 4  # clusters per language
TEXTS_PER_LANGUAGE = 400  # labelled texts a model is fitted on
REJECTED_SHARE = 0.01  # of labelled texts that would be rejected


def trigram_counts(text: str) -> np.ndarray:
    """Counts of hashed byte trigrams of the text in lower case, where
    everything but letters counts as a space."""
    raw = np.frombuffer(b" " + text.lower().encode("utf-8", "surrogatepass") + b" ", np.uint8)
    letters = np.where((raw >= 0x61) & (raw <= 0x7A) | (raw >= 0x80), raw, 0x20).astype(np.uint32)
    h = (letters[:-2] << np.uint32(16) | letters[1:-1] << np.uint32(8) | letters[2:]) * np.uint32(0x9E3779B1)
    return np.bincount(h >> np.uint32(20), minlength=DIMENSIONS)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # inverse document frequency per dimension
    centroids: np.ndarray  # rows of length 1
    language_of: np.ndarray  # per centroid, an index into ``languages``
    least: np.ndarray  # per language, the cosine below which texts are rejected

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts.astype(np.float32)) * self.weights
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row of trigram counts, the language's index and the cosine."""
        cosines = self.vectors(counts) @ self.centroids.T
        nearest = cosines.argmax(axis=1)
        return self.language_of[nearest], cosines[np.arange(len(nearest)), nearest]


def _clusters(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means, started from rows that lie far from each other."""
    centroids = [vectors.mean(axis=0)]
    for _ in range(min(k, len(vectors)) - 1):
        centroids.append(vectors[np.max(vectors @ np.array(centroids).T, axis=1).argmin()])
    centers = np.array(centroids)
    for _ in range(rounds):
        nearest = (vectors @ centers.T).argmax(axis=1)
        means = np.array([vectors[nearest == c].sum(axis=0) for c in range(len(centers)) if (nearest == c).any()])
        centers = means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-9)
    return centers


def fit_languages(labelled: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit a model on at most ``TEXTS_PER_LANGUAGE`` rows of each language,
    chosen by a hash of their ids.  Rows without a text or language are
    ignored; a table without any gives a model without languages."""
    rows = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
    rank = F.row_number().over(Window.partitionBy(lang).orderBy(F.xxhash64(id), id))
    chosen = rows.select(id, lang).withColumn("rank", rank).filter(F.col("rank") <= TEXTS_PER_LANGUAGE)
    last = {r[0]: r[1] for r in chosen.groupBy(lang).agg(F.max(F.xxhash64(id))).collect()}
    wanted = F.lit(False)
    for name, most in last.items():
        wanted = wanted | ((F.col(lang) == name) & (F.xxhash64(id) <= most))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.minimum(trigram_counts(t), 65535).astype("<u2").tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.binary())], names=["lang", "counts"])

    sample = rows.filter(wanted).select(F.col(lang).cast("string"), text).mapInArrow(count, "lang string, counts binary").collect()
    languages = sorted({r.lang for r in sample})
    if not languages:
        return LanguageModel([], np.ones(DIMENSIONS, np.float32), np.zeros((0, DIMENSIONS)), np.zeros(0, int), np.zeros(0))
    counts = np.array([np.frombuffer(r.counts, "<u2") for r in sample])
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
    own = np.array([languages.index(r.lang) for r in sample])
    model = LanguageModel(languages, weights, np.zeros((0, DIMENSIONS)), np.zeros(0, int), np.zeros(0))
    vectors = model.vectors(counts)
    parts = [_clusters(vectors[own == i], CENTROIDS) for i in range(len(languages))]
    model.centroids = np.concatenate(parts).astype(np.float32)
    model.language_of = np.repeat(np.arange(len(languages)), [len(p) for p in parts])
    best = (vectors @ model.centroids.T).max(axis=1)
    model.least = np.array([np.quantile(best[own == i], REJECTED_SHARE) for i in range(len(languages))])
    return model


def predict_languages(docs: DataFrame, model: LanguageModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``
    of every row.  A NULL text or one without a letter is ``und`` with score
    0; so is every text if the model knows no language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            texts = batch.column(1).to_pylist()
            names, scores = ["und"] * len(texts), [0.0] * len(texts)
            known = [i for i, t in enumerate(texts) if t and m.languages and any(map(str.isalpha, t))]
            rejected = [True] * len(texts)
            for at in range(0, len(known), 512):
                some = known[at : at + 512]
                which, cosines = m.predict(np.array([trigram_counts(texts[i]) for i in some]))
                for i, w, c in zip(some, which, cosines, strict=True):
                    names[i], scores[i], rejected[i] = m.languages[w], min(1.0, max(0.0, float(c))), bool(c < m.least[w])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                names=["doc_id", "lang_pred", "score", "rejected"],
            )

    return docs.select(F.col(id).cast("long").alias("doc_id"), text).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, rejected boolean"
    )


def held_out(id: str = "doc_id"):
    """A quarter of the ids, by checksum, that models are not fitted on."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, from a model fitted on three quarters of
    them; ``held_out`` marks the others, on which accuracy can be measured."""
    docs = read_corpus(spark, root)
    model = fit_languages(docs.filter(~held_out()))
    return predict_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )
