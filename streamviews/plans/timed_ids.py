"""Ids with their own event time: counts over an event-time trailing
window and the all-history summary.

Input ``timed_ids(id int, event_timestamp, ...)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamviews.functions.times import as_interval
from streamviews.operators.copies import drop_copies
from streamviews.operators.windows import as_of_column
from streamviews.sources.tables import read_table


def _ids(spark, root):
    return read_table(spark, root, "timed_ids")


def event_time_window(records: DataFrame, as_of, width) -> DataFrame:
    """Records arrived by ``as_of`` whose event time lies strictly after
    ``as_of - width``; event times after ``as_of`` count too."""
    return records.where(
        (F.col("arrival_timestamp") <= as_of)
        & (F.col("event_timestamp") > as_of - F.lit(as_interval(width)))
    )


def id_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("id").agg(
        F.count("id").alias("count"), F.max("event_timestamp").alias("last_modified")
    )


def recent_id_counts_event_time(spark: SparkSession, root: str, as_of=None, width="24 hours") -> DataFrame:
    """Per id, records and latest event time in the event-time trailing window."""
    ids = _ids(spark, root)
    live = event_time_window(ids, as_of_column(ids, as_of), width)
    return id_counts(drop_copies(live.select("id", "event_timestamp", "arrival_seq")))


RECENT_ID_COUNTS_EVENT_TIME_SQL = """
SELECT id, count(id) AS count, max(event_timestamp) AS last_modified
FROM (SELECT DISTINCT * FROM timed_ids
      WHERE event_timestamp > (SELECT max(arrival_timestamp) FROM timed_ids) - INTERVAL 24 HOUR)
GROUP BY id
"""


def id_event_time_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per id over all history: records, timed records, latest event time and arrival."""
    ids = drop_copies(_ids(spark, root))
    return ids.groupBy("id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("event_timestamp").alias("timed"),
        F.max("event_timestamp").alias("last_modified"),
        F.max("arrival_timestamp").alias("last_arrival"),
    )


ID_EVENT_TIME_SUMMARY_SQL = """
SELECT id, count(*) AS records, count(event_timestamp) AS timed, max(event_timestamp) AS last_modified,
       max(arrival_timestamp) AS last_arrival
FROM (SELECT DISTINCT * FROM timed_ids) GROUP BY id
"""
