"""Readers for the landed tables.

A table root is a folder holding one ``<name>.parquet`` file or folder per
stream.  Batch reads and stream reads both use the declared schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from streamviews.sources.schemas import schema_of


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of a landed stream with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def _stream_path(path: str) -> str:
    # A file stream source lists a folder or a glob.  A table stored as one
    # parquet file is read through a one-character glob that matches only it.
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed stream with its declared schema."""
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(table_path(root, name)))
