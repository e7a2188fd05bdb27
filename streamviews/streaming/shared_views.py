"""Several continuous views kept in one table, as semi-structured rows.

Downstream systems read one table whatever views exist: the view's name, a
stable row id, the row as a VARIANT, and when it last changed.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType, VariantType

from streamviews.functions.json import json_object
from streamviews.functions.rows import stable_row_id
from streamviews.streaming.jobs import StreamJob
from streamviews.streaming.landing import EventLog
from streamviews.streaming.update_log import UpdateLog

VIEWS = ("total_products", "event_frequency", "current_status")

_RECORD = StructType([
    StructField("view_name", StringType()), StructField("key", StringType()), StructField("status", StringType()),
    StructField("arrival_timestamp", TimestampType()), StructField("arrival_seq", LongType()),
])
_STORED = StructType([
    StructField("view_name", StringType()), StructField("row_id", StringType()), StructField("data", VariantType()),
    StructField("updated_at", TimestampType()), StructField("seq", LongType()),
])


def view_records(checks: DataFrame, errors: DataFrame, statuses: DataFrame) -> DataFrame:
    """The records that the three views count or show, as one stream."""
    flag = F.when(F.col("ok"), "t").when(~F.col("ok"), "f")
    parts = [
        rows.select(F.lit(view).alias("view_name"), key.alias("key"), status.cast("string").alias("status"), "arrival_timestamp", "arrival_seq")
        for view, rows, key, status in zip(
            VIEWS, (checks, errors, statuses), (flag, F.col("type"), F.col("machine_name")), (F.lit(None), F.lit(None), F.col("status")), strict=True
        )
    ]
    return reduce(DataFrame.unionByName, parts)


def _row(view: F.Column) -> F.Column:
    """A view's row as the JSON of its own columns."""
    flag = F.when(F.col("key") == "t", True).when(F.col("key") == "f", False)
    count = F.col("count").alias("count")
    return (
        F.when(view == VIEWS[0], json_object(flag.alias("ok"), count))
        .when(view == VIEWS[1], json_object(F.col("key").alias("type"), count))
        .otherwise(json_object(F.col("key").alias("name"), F.col("updated_at").alias("ts"), "status"))
    )


class SharedViewsJob(StreamJob):
    """Counts of product checks per verdict and of errors per type, and the
    last arrived status per machine.  Each batch writes only the rows that it
    changed; copies count once."""

    name = "shared_views"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.logs = {v: EventLog(spark, os.path.join(folder, "log", v), _RECORD) for v in VIEWS}
        self.store = UpdateLog(spark, self.path("views"), _STORED, ["view_name", "row_id"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        landed = reduce(DataFrame.unionByName, [log.land(batch.where(F.col("view_name") == v), batch_id) for v, log in self.logs.items()])
        fresh = landed.groupBy("view_name", "key").agg(
            F.count("*").alias("n"), F.max(F.struct("arrival_timestamp", "arrival_seq", "status")).alias("last")
        ).withColumn("row_id", stable_row_id(F.col("key")))
        old = self.store.read(before=batch_id).select(
            "view_name", "row_id", F.expr("variant_get(data, '$.count', 'bigint')").alias("counted"),
            F.when(F.col("view_name") == VIEWS[2], F.expr("variant_get(data, '$.status', 'string')")).alias("old_status"),
            F.col("updated_at").alias("old_at"), F.col("seq").alias("old_seq"),
        )
        before = F.when(F.col("old_at").isNotNull(), F.struct(
            F.col("old_at").alias("arrival_timestamp"), F.col("old_seq").alias("arrival_seq"), F.col("old_status").alias("status")))
        changed = (
            fresh.join(old, ["view_name", "row_id"], "left")
            .withColumn("count", F.col("n") + F.coalesce("counted", F.lit(0)))
            .withColumn("last", F.greatest("last", before))
            .select("view_name", "row_id", "key", "count", F.col("last.status").alias("status"),
                    F.col("last.arrival_timestamp").alias("updated_at"), F.col("last.arrival_seq").alias("seq"))
        )
        self.store.write(changed.withColumn("data", F.parse_json(_row(F.col("view_name")))), batch_id)

    def rows(self) -> DataFrame:
        """The current rows of all views; fields of ``data`` are read with
        ``variant_get``."""
        return self.store.read().drop("seq")
