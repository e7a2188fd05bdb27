"""A keyed table kept as a log of changed rows, merged when read.

Each batch writes only the rows it changed.  Batches take turns in a fixed
number of slots; when all are in use, their rows are merged into one of two
base folders, and the slots are written anew.  Storage is thus bounded by
twice the table plus the changes since the last merge, however many batches
and runs there are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from streamviews.streaming.storage import BATCH, path_exists

SLOTS = 8
REMOVED = "__removed"


class UpdateLog:
    """The current row per key of a table that batches change in place."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str], slots: int = SLOTS):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.slots = slots
        self.columns = schema.fieldNames()
        self.schema = schema
        self.stored = StructType([*schema.fields, StructField(REMOVED, BooleanType()), StructField(BATCH, LongType())])

    def _folder(self, kind: str, number: int) -> str:
        return os.path.join(self.path, f"{kind}-{number}")

    def _complete(self, folder: str) -> DataFrame | None:
        if not path_exists(self.spark, os.path.join(folder, "_SUCCESS")):
            return None
        return self.spark.read.schema(self.stored).parquet(folder)

    def _base(self, before: int) -> tuple[int, int, DataFrame | None]:
        """The newest merge of batches before one: the last batch in it, its
        folder, and its rows.  ``upto`` is written after the rows, so a merge
        that was cut off does not count."""
        found = (-1, 1, None)
        for side in (0, 1):
            if path_exists(self.spark, os.path.join(self._folder("upto", side), "_SUCCESS")):
                last = self.spark.read.schema("last long").parquet(self._folder("upto", side)).first()[0]
                rows = self._complete(self._folder("base", side))
                if rows is not None and found[0] < last < before:
                    found = (last, side, rows)
        return found

    def _rows(self, before: int) -> tuple[DataFrame, int]:
        """All stored rows that count, and the base folder not in use."""
        last, side, rows = self._base(before)
        parts = [] if rows is None else [rows]
        for slot in range(self.slots):
            changed = self._complete(self._folder("changes", slot))
            if changed is not None:
                parts.append(changed.where((F.col(BATCH) > last) & (F.col(BATCH) < before)))
        rows = self.spark.createDataFrame([], self.stored)
        for part in parts:
            rows = rows.unionByName(part)
        return rows, 1 - side

    def _latest(self, rows: DataFrame) -> DataFrame:
        """The row of the last batch per key; rows of one batch have
        different keys."""
        values = F.struct(*(c for c in self.stored.fieldNames() if c not in self.keys))
        newest = rows.groupBy(*self.keys).agg(F.max_by(values, BATCH).alias("row"))
        return newest.select(*self.keys, "row.*").select(*self.stored.fieldNames())

    def read(self, before: int = 2**62) -> DataFrame:
        """The table as batches before ``before`` left it."""
        return self._latest(self._rows(before)[0]).where(~F.col(REMOVED)).select(*self.columns)

    def write(self, changed: DataFrame, batch_id: int, removed: DataFrame | None = None) -> None:
        """Store a batch's new rows, and the keys it removes.  A batch that
        runs again replaces what it wrote."""
        rows = changed.select(*self.columns).withColumn(REMOVED, F.lit(False))
        if removed is not None:
            rows = rows.unionByName(removed.select(*self.keys).withColumn(REMOVED, F.lit(True)), allowMissingColumns=True)
        slot = self._folder("changes", batch_id % self.slots)
        held = self._complete(slot)
        held = None if held is None else held.where(F.col(BATCH) < batch_id).agg(F.max(BATCH)).first()[0]
        if held is not None and held > self._base(batch_id)[0]:
            self._merge(batch_id)
        rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(slot)

    def _merge(self, batch_id: int) -> None:
        """Merge all before ``batch_id`` into the base folder not in use, so
        that the slots may be written anew."""
        rows, side = self._rows(batch_id)
        merged = self._latest(rows).where(~F.col(REMOVED)).withColumn(BATCH, F.lit(batch_id - 1).cast("long"))
        merged.write.mode("overwrite").parquet(self._folder("base", side))
        upto = self.spark.range(1).select(F.lit(batch_id - 1).cast("long").alias("last"))
        upto.write.mode("overwrite").parquet(self._folder("upto", side))
