"""Landing raw records into a durable, typed event log without copies.

The log is partitioned by a date column (the UTC arrival date by default) so
that trailing-window readers prune to the few partitions they need.  A
redelivered copy has the same ``arrival_seq``, arrival stamp and date as its
original, so copies are dropped by an anti join against only the stored rows
of the batch's dates and arrival span.
"""

from __future__ import annotations

from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from streamviews.functions.times import utc_date
from streamviews.streaming.storage import BATCH, append_batch, path_exists

SEQ = "arrival_seq"


def typed_by_position(df: DataFrame, schema: StructType, longest: int | None = None) -> tuple[list[Column], Column]:
    """The columns of ``df`` renamed by position and read as their declared
    types, and a column that is true for rows with a value that does not fit:
    one that cannot be read, or a text of over ``longest`` characters.  Times
    given as text are in UTC and name no zone."""
    cols, bad = [], F.lit(False)
    for (src, kind), field in zip(df.dtypes, schema.fields):
        raw = F.col(f"`{src}`")
        in_utc = kind == "string" and isinstance(field.dataType, TimestampType)
        typed = (F.concat(raw, F.lit("Z")) if in_utc else raw).try_cast(field.dataType)
        cols.append(typed.alias(field.name))
        bad = bad | (raw.isNotNull() & typed.isNull())
        if longest is not None and isinstance(field.dataType, StringType):
            bad = bad | F.coalesce(F.length(typed) > longest, F.lit(False))
    return cols, bad


def coerce_by_position(df: DataFrame, schema: StructType) -> tuple[DataFrame, Column]:
    """``df`` with its columns as :func:`typed_by_position` reads them, and
    the column that is true for rows that do not fit."""
    cols, bad = typed_by_position(df, schema)
    return df.select(*cols, bad.alias("__unfit")), F.col("__unfit")


class EventLog:
    """A durable log of one stream, partitioned by ``date_column``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType,
                 date_of: Callable[[], Column] | None = None, date_column: str = "arrival_date"):
        self.spark = spark
        self.path = path
        self.date_column = date_column
        self.row_schema = schema
        self.schema = StructType(list(schema.fields) + [StructField(date_column, DateType())])
        self._date_of = date_of or (lambda: utc_date(F.col("arrival_timestamp")))

    def _stored(self) -> DataFrame:
        full = StructType(list(self.schema.fields) + [StructField(BATCH, LongType())])
        return self.spark.read.schema(full).parquet(self.path)

    def land(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Append the batch's new records; returns the rows written (read
        back from storage, so later stages consume the durable rows)."""
        rows = batch.distinct().withColumn(self.date_column, self._date_of())
        if path_exists(self.spark, self.path):
            # A copy repeats its twin's arrival stamp, so only stored rows of
            # the batch's dates and arrival span can be its twin; both bounds
            # prune the stored log (partitions, then row-group statistics).
            span = rows.agg(
                F.collect_set(self.date_column).alias("dates"),
                F.unix_micros(F.min("arrival_timestamp")).alias("lo"),
                F.unix_micros(F.max("arrival_timestamp")).alias("hi"),
            ).collect()[0]
            if span["dates"]:
                stored = (
                    self._stored()
                    .where(F.col(self.date_column).isin(span["dates"]) & (F.col(BATCH) < batch_id))
                    .where(F.col("arrival_timestamp").between(F.timestamp_micros(F.lit(span["lo"])),
                                                              F.timestamp_micros(F.lit(span["hi"]))))
                    .select(self.date_column, "arrival_timestamp", SEQ)
                )
                rows = rows.join(stored, [self.date_column, "arrival_timestamp", SEQ], "left_anti")
        # Ranges of about equal size: a date gets few files, a large one several.
        rows = rows.repartitionByRange(self.date_column, "arrival_timestamp", SEQ)
        append_batch(rows, self.path, batch_id, partition_by=(self.date_column,))
        return self.batch_rows(batch_id)

    def unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """``rows`` without records that an earlier batch landed, told by
        their number alone, for sources whose copies get another stamp.  Only
        the stored numbers in the span of the batch's are read."""
        if not path_exists(self.spark, self.path):
            return rows
        lo, hi = rows.agg(F.min(SEQ), F.max(SEQ)).first()
        if lo is None:
            return rows
        landed = self._stored().where((F.col(BATCH) < batch_id) & F.col(SEQ).between(lo, hi))
        return rows.join(landed.select(SEQ), SEQ, "left_anti").select(rows.columns)

    def batch_rows(self, batch_id: int) -> DataFrame:
        """Rows that batch ``batch_id`` landed; only that batch's folders are listed."""
        pattern = f"{self.path}/{self.date_column}=*/{BATCH}={batch_id}"
        full = StructType(list(self.schema.fields) + [StructField(BATCH, LongType())])
        try:
            return self.spark.read.schema(full).option("basePath", self.path).parquet(pattern).drop(BATCH)
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)

    def landed_after(self, batch_id: int) -> DataFrame:
        """Rows that batches after ``batch_id`` landed, with their batch."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], StructType(list(self.schema.fields) + [StructField(BATCH, LongType())]))
        return self._stored().where(F.col(BATCH) > batch_id)

    def read(self) -> DataFrame:
        """Every landed row (empty, with the log's schema, before the first batch)."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self._stored().drop(BATCH)
