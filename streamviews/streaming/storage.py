"""Durable tables written by micro-batches: batch-partitioned append tables
and versioned state tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def append_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as the rows of micro-batch ``batch_id``; a replay of the
    same batch overwrites exactly the partitions it wrote before."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH)
        .parquet(path)
    )


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of a batch-partitioned table with the given schema (other
    partition columns included), without the batch column; empty before the
    first batch wrote to it."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    full = StructType(list(schema.fields) + [StructField(BATCH, LongType())])
    return spark.read.schema(full).parquet(path).drop(BATCH)


class VersionedTable:
    """A small keyed table rewritten by every micro-batch as a new version.

    Version ``n`` is complete once its ``_SUCCESS`` marker exists; readers take
    the greatest complete version, and batch ``n`` builds on the greatest
    complete version below ``n``, so a replayed batch rebuilds the same
    version from the same inputs."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._written: list[int] = []

    def versions(self) -> list[int]:
        out = []
        for name in child_names(self.spark, self.path):
            if name.startswith("version=") and path_exists(
                self.spark, os.path.join(self.path, name, "_SUCCESS")
            ):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def read(self, before: int | None = None) -> DataFrame:
        vs = [v for v in self.versions() if before is None or v < before]
        if not vs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(os.path.join(self.path, f"version={vs[-1]}"))

    def write(self, df: DataFrame, version: int) -> None:
        """Write version ``version``.  Versions this object wrote earlier in
        the same run are removed once two newer ones exist: a replay of the
        current batch still finds the version before it, and versions left by
        earlier runs are never touched."""
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            os.path.join(self.path, f"version={version}")
        )
        if version not in self._written:
            self._written.append(version)
        keep = sorted(self._written)[-2:]
        for old in [v for v in self._written if v not in keep]:
            fs, p = _fs_path(self.spark, os.path.join(self.path, f"version={old}"))
            fs.delete(p, True)
            self._written.remove(old)


def run_to_end(query, timeout_seconds: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish; fail loudly otherwise.

    The jobs use no processing-time timers, so an ``availableNow`` run ends
    once it has caught up; a backfill of a large log may take hours, so by
    default there is no time limit.  Pass ``timeout_seconds`` to stop a run
    that takes longer."""
    if timeout_seconds is None:
        query.awaitTermination()
        done = True
    else:
        done = query.awaitTermination(timeout_seconds)
    if not done:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_seconds}s")
    if query.exception() is not None:
        raise query.exception()
