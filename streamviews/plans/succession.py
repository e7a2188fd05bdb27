"""Ids in arrival order: the newest id of the whole stream and the periods
during which each id was the newest.

Input ``succession_ids(id string, ...)``.  The newest id is the one last in
arrival order, not the largest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamviews.operators.scans import CHUNK_ROWS
from streamviews.operators.timelines import succession
from streamviews.sources.tables import read_table


def _ids(spark, root):
    return read_table(spark, root, "succession_ids")


def newest_id(spark: SparkSession, root: str) -> DataFrame:
    """One row: the id last in arrival order and the greatest arrival time."""
    last = F.max(F.struct("arrival_timestamp", "arrival_seq", "id")).alias("last")
    return _ids(spark, root).agg(last).select(F.col("last.id").alias("id"), F.col("last.arrival_timestamp").alias("ts"))


NEWEST_ID_SQL = """
SELECT arg_max_null(id, (arrival_timestamp, arrival_seq)) AS id, max(arrival_timestamp) AS ts FROM succession_ids
"""


def id_succession_intervals(spark: SparkSession, root: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """For each change of the newest id, the period the previous id was newest."""
    recs = _ids(spark, root).select("id", "arrival_timestamp", "arrival_seq")
    return succession(recs, "id", chunk_rows=chunk_rows)


ID_SUCCESSION_INTERVALS_SQL = """
WITH l AS (SELECT id, arrival_timestamp AS ts, lag(id) OVER w AS p_id, lag(arrival_timestamp) OVER w AS p_ts,
                  row_number() OVER w AS rn
           FROM (SELECT DISTINCT * FROM succession_ids) WINDOW w AS (ORDER BY arrival_timestamp, arrival_seq))
SELECT p_id AS id, p_ts AS start, ts AS "end" FROM l
WHERE rn > 1 AND NOT (p_id IS NOT DISTINCT FROM id AND p_ts = ts)
"""
