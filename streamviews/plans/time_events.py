"""Typed machine events: stable row ids, trailing counts per machine and
type, their change feeds and the exported change table.

Input ``time_events(machine_uuid, type, value, event_timestamp, ...)``.  The
group ``(machine_uuid, type)`` is keyed by a stable id, the MD5 of its record
text, so a delete exported later names the row an earlier insert created.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from streamviews.functions.json import json_object
from streamviews.functions.rows import stable_row_id
from streamviews.operators.copies import drop_copies
from streamviews.operators.export import change_records, fold_changes
from streamviews.operators.feeds import null_if_zero, window_count_changes
from streamviews.operators.scans import CHUNK_ROWS
from streamviews.operators.windows import as_of_column, trailing
from streamviews.sources.tables import read_table

KEYS = ["machine_uuid", "type"]
COUNT_VIEW = "cv_count_events"

ROW_SCHEMA = StructType([
    StructField("row_id", StringType()),
    StructField("machine_uuid", StringType()),
    StructField("type", StringType()),
    StructField("count", LongType()),
])


def _events(spark, root):
    return read_table(spark, root, "time_events")


def row_id_column():
    return stable_row_id(F.col("machine_uuid"), F.col("type"))


def add_row_ids(events: DataFrame) -> DataFrame:
    """Every event with its stable ``row_id`` put first; copies kept."""
    return events.select(row_id_column().alias("row_id"), *events.columns)


def time_events_row_ids(spark: SparkSession, root: str) -> DataFrame:
    return add_row_ids(_events(spark, root))


TIME_EVENTS_ROW_IDS_SQL = """
WITH f AS (
  SELECT *,
    CASE WHEN machine_uuid IS NULL THEN ''
         WHEN machine_uuid = '' OR regexp_matches(machine_uuid, '[ \\t\\n\\x0B\\f\\r,()"\\\\]')
           THEN '"' || replace(replace(machine_uuid, '\\', '\\\\'), '"', '""') || '"'
         ELSE machine_uuid END AS fm,
    CASE WHEN type IS NULL THEN ''
         WHEN type = '' OR regexp_matches(type, '[ \\t\\n\\x0B\\f\\r,()"\\\\]')
           THEN '"' || replace(replace(type, '\\', '\\\\'), '"', '""') || '"'
         ELSE type END AS ft
  FROM time_events)
SELECT md5('(' || fm || ',' || ft || ')') AS row_id, machine_uuid, type, value, event_timestamp,
       arrival_timestamp, arrival_seq
FROM f
"""


def _live_groups(spark, root, as_of, width):
    ev = _events(spark, root)
    live = trailing(ev, as_of_column(ev, as_of), width)
    return drop_copies(live.select(*KEYS, "event_timestamp", "arrival_seq")).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("count"), F.max("event_timestamp").alias("last_modified")
    )


def trailing_type_counts(spark: SparkSession, root: str, as_of=None, width="1 minute") -> DataFrame:
    """Live events per machine and type in the trailing window, keyed by row id."""
    g = _live_groups(spark, root, as_of, width)
    return g.select(row_id_column().alias("row_id"), *KEYS, "count")


TRAILING_TYPE_COUNTS_SQL = f"""
SELECT row_id, machine_uuid, type, count(*) AS count
FROM (SELECT DISTINCT * FROM ({TIME_EVENTS_ROW_IDS_SQL})
      WHERE arrival_timestamp > (SELECT max(arrival_timestamp) FROM time_events) - INTERVAL 1 MINUTE)
GROUP BY ALL
"""


def trailing_type_counts_json(spark: SparkSession, root: str, as_of=None, width="5 minutes") -> DataFrame:
    """JSON snapshot of live counts and last event time per machine and type."""
    g = _live_groups(spark, root, as_of, width)
    return g.select(
        json_object(row_id_column().alias("row_id"), *[F.col(k) for k in KEYS], F.col("count"),
                    F.col("last_modified")).alias("data")
    )


def machine_type_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Frequency table of types per machine over all history; tables of
    disjoint inputs merge by summing counts."""
    ev = drop_copies(_events(spark, root).select(*KEYS, "arrival_seq"))
    return ev.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("count"))


MACHINE_TYPE_FREQUENCY_SQL = """
SELECT machine_uuid, type, count(*) AS count FROM (SELECT DISTINCT * FROM time_events) GROUP BY ALL
"""


def machine_last_modified(spark: SparkSession, root: str) -> DataFrame:
    """Events, timed events and latest event time per machine."""
    ev = drop_copies(_events(spark, root).select("machine_uuid", "event_timestamp", "arrival_seq"))
    return ev.groupBy("machine_uuid").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("event_timestamp").alias("timed"),
        F.max("event_timestamp").alias("last_modified"),
    )


MACHINE_LAST_MODIFIED_SQL = """
SELECT machine_uuid, count(*) AS events, count(event_timestamp) AS timed, max(event_timestamp) AS last_modified
FROM (SELECT DISTINCT * FROM time_events) GROUP BY machine_uuid
"""


def _window_changes(spark, root, keys, width, as_of, chunk_rows):
    ev = _events(spark, root)
    until = as_of_column(ev, as_of, plus=width if as_of is None else None)
    raw = ev.select(*keys, "arrival_timestamp", "arrival_seq")
    return window_count_changes(drop_copies(raw), keys, width, until, chunk_rows=chunk_rows, raw=raw)


def trailing_machine_count_feed(spark: SparkSession, root: str, as_of=None, width="1 hour",
                                chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Every change of each machine's trailing-hour count, expiries included."""
    ch = _window_changes(spark, root, ["machine_uuid"], width, as_of, chunk_rows)
    return ch.select(
        "machine_uuid", F.col("t").alias("changed_at"),
        null_if_zero(F.col("old_count")).alias("old_count"),
        null_if_zero(F.col("new_count")).alias("new_count"),
    )


# Count at each instant as a range condition over the deduplicated events,
# evaluated at every arrival and expiry instant.
TRAILING_MACHINE_COUNT_FEED_SQL = """
WITH d AS (SELECT DISTINCT machine_uuid, arrival_timestamp, arrival_seq FROM time_events),
inst AS (SELECT DISTINCT machine_uuid, arrival_timestamp AS t FROM d
         UNION SELECT DISTINCT machine_uuid, arrival_timestamp + INTERVAL 1 HOUR FROM d),
c AS (SELECT i.machine_uuid, i.t,
             (SELECT count(*) FROM d WHERE d.machine_uuid IS NOT DISTINCT FROM i.machine_uuid
                AND d.arrival_timestamp > i.t - INTERVAL 1 HOUR AND d.arrival_timestamp <= i.t) AS n
      FROM inst i),
l AS (SELECT *, lag(n, 1, 0) OVER (PARTITION BY machine_uuid ORDER BY t) AS p FROM c)
SELECT machine_uuid, t AS changed_at, CAST(NULLIF(p, 0) AS BIGINT) AS old_count,
       CAST(NULLIF(n, 0) AS BIGINT) AS new_count
FROM l WHERE n <> p
"""


def count_change_records(changes: DataFrame) -> DataFrame:
    """Export rows of trailing-count changes per machine and type."""
    present = F.col("new_count") > 0
    payload = F.struct(F.col("row_id"), *[F.col(k) for k in KEYS], F.col("new_count").alias("count"))
    return changes.withColumn("row_id", row_id_column()).select(
        *change_records(COUNT_VIEW, F.col("row_id"), present, payload),
        F.col("t").alias("changed_at"),
    )


def type_count_change_export(spark: SparkSession, root: str, as_of=None, width="1 minute",
                             chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Insert/delete records for every change of the trailing one-minute
    count per machine and type, up to the last expiry."""
    return count_change_records(_window_changes(spark, root, KEYS, width, as_of, chunk_rows))


def change_log_snapshot_from(changes: DataFrame, at) -> DataFrame:
    """Current trailing counts rebuilt from an exported change table."""
    return fold_changes(changes, at, ROW_SCHEMA)
