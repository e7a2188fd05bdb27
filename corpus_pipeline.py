"""From raw documents to packed training windows.

Each stage takes the session, the documents its predecessor kept, and the
folder of the stored tables; what it returns is written as Parquet and read
again as the next stage's documents.  All stages but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from streamviews.llm.corpus import read_corpus, store
from streamviews.llm.line_dedup import drop_shared_lines
from streamviews.llm.mixing import mix
from streamviews.llm.ngram_join import keep_one_of_each
from streamviews.llm.packing import pack_documents
from streamviews.llm.quality_classifier import keep_good


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejected documents go."""
    return keep_good(spark, docs, sf_dir)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that an earlier document holds go; ``n_chars`` follows the text."""
    size = F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), F.col("n_chars"))
    return drop_shared_lines(docs).withColumn("n_chars", size)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return keep_one_of_each(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of languages below their target share are repeated."""
    return mix(docs, read_corpus(spark, sf_dir, "labels"))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents become pieces of training windows."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", classify_quality),
    ("line dedup", remove_shared_lines),
    ("n-gram Jaccard join", remove_near_duplicates),
    ("mixing", mix_languages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages applied to the stored documents, one after another."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
