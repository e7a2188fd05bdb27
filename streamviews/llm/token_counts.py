"""Token counts of documents, from a two-tier table of pre-token lengths.

A sentence-piece vocabulary without pieces that reach across a space splits a
text exactly like its space-separated pre-tokens.  So a document's count is
the sum of its pre-tokens' lengths:

* the first tier holds the lengths of the corpus's most frequent pre-tokens.
  It has a fixed number of entries and is broadcast;
* the second tier is each worker's own cache, which encodes a pre-token when
  it first meets it.

Pre-tokens are never shuffled; only each task's most frequent ones are summed
to choose the first tier.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from streamviews.llm.corpus import read_corpus, texts_of, tokenizer_file

FREQUENT = 32_768  # entries of the broadcast table
FREQUENT_PER_TASK = 4_096  # pre-tokens each task proposes for it
COUNTED_AT_ONCE = 400_000  # distinct pre-tokens a task counts before it forgets the rarest
CACHED = 400_000  # pre-tokens a worker remembers besides the frequent ones
LONGEST = 40  # characters of a pre-token that is remembered


@lru_cache(maxsize=2)
def _model(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def pre_tokens(text: str) -> list[str] | None:
    """The text's pre-tokens: words with the space before them, and line
    starts with their newline.  None where runs of spaces, which have pieces
    of their own, or the sign that the library puts for spaces make the split
    inexact."""
    if "  " in text or text.startswith(" ") or "\u2581" in text:
        return None
    return text.replace("\n", " \n").split(" ")


def lengths(model: sentencepiece.SentencePieceProcessor, words: list[str]) -> dict[str, int]:
    """Tokens of each pre-token.  The library puts a space before what it
    encodes; a line start has none, and an empty word is that space alone."""
    return {
        w: len(ids) - w.startswith("\n") if w else 1
        for w, ids in zip(words, model.encode(words, num_threads=1), strict=True)
    }


class TokenCounter:
    """Counts tokens of texts, remembering pre-tokens between texts."""

    def __init__(self, model_file: str, frequent: dict[str, int]):
        self.model = _model(model_file)
        self.frequent = frequent
        self.known = dict(frequent)

    def count(self, text: str) -> int:
        if not text:
            return 0
        words = pre_tokens(text)
        if words is None:
            return len(self.model.encode(text, num_threads=1))
        if new := list(set(words).difference(self.known)):
            if len(self.known) + len(new) > CACHED + len(self.frequent):
                self.known = dict(self.frequent)
                new = list(set(words).difference(self.known))
            found = lengths(self.model, new)
            self.known.update((w, n) for w, n in found.items() if len(w) <= LONGEST)
            return sum(found[w] if w in found else self.known[w] for w in words)
        return sum(map(self.known.__getitem__, words))


def frequent_pre_tokens(docs: DataFrame, text: str = "text") -> list[str]:
    """The corpus's most frequent pre-tokens, at most ``FREQUENT``."""

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for t in texts_of(batch.column(0)):
                seen.update([w for w in pre_tokens(t) or () if len(w) <= LONGEST])
                if len(seen) > COUNTED_AT_ONCE:
                    seen = Counter(dict(seen.most_common(COUNTED_AT_ONCE // 4)))
        top = seen.most_common(FREQUENT_PER_TASK)
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array([w for w, _ in top], pa.string()), "n": pa.array([n for _, n in top], pa.int64())}
        )

    words = docs.select(text).mapInArrow(propose, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in words.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]


def count_tokens(
    docs: DataFrame, model_file: str, limit: int = 4096, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).

    NULL and empty texts have 0 tokens.  Rows are counted one by one, so
    repeated rows and NULL ids stay; other columns are not read.
    """
    model = _model(model_file)
    frequent = docs.sparkSession.sparkContext.broadcast(lengths(model, frequent_pre_tokens(docs, text)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(model_file, frequent.value)
        for batch in batches:
            texts = texts_of(batch.column(1))
            tokens = [counter.count(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).cast(pa.int64()),
                    pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array(tokens, pa.int64()),
                    pa.array([n > limit for n in tokens], pa.bool_()),
                ],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select(id, text).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds a 4096-token context."""
    return count_tokens(read_corpus(spark, root), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
