"""Reading corpus tables, keeping intermediate tables, and text helpers."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from streamviews.sources.workdir import new_run_dir


def read_corpus(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back, so that
    later steps neither repeat its work nor depend on a lost executor."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def texts_of(column: pa.ChunkedArray | pa.Array) -> list[str]:
    """The column's texts, NULL as the empty text."""
    return [t or "" for t in column.to_pylist()]


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most ``rows``, so that what is derived from
    whole texts leaves a task in small pieces."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def with_columns(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Each non-empty batch with the named columns as Python lists."""
    for batch in batches:
        if batch.num_rows:
            yield batch, [batch.column(n).to_pylist() for n in names]
