"""Id/name update records: counts per name over all history and over the
trailing hour, recent updates and the current name of every id.

Input ``name_updates(id, name, ...)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamviews.operators.copies import drop_copies
from streamviews.operators.feeds import append_feed, signed_deltas
from streamviews.operators.windows import as_of_column, trailing
from streamviews.sources.tables import read_table


def _updates(spark, root):
    return read_table(spark, root, "name_updates")


def name_counts_all(spark: SparkSession, root: str) -> DataFrame:
    """Update records per name, counted from the change feed of the view
    that stores every update row (one ``new`` image per record)."""
    ups = drop_copies(_updates(spark, root).select("name", "arrival_seq"))
    feed = append_feed(ups, ["name", "arrival_seq"])
    return feed.groupBy(F.col("new.name").alias("name")).agg(F.count(F.lit(1)).alias("count"))


NAME_COUNTS_ALL_SQL = "SELECT name, count(*) AS count FROM (SELECT DISTINCT * FROM name_updates) GROUP BY name"


def name_counts_recent(spark: SparkSession, root: str, as_of=None, width="1 hour") -> DataFrame:
    """Live update records per name in the trailing window.

    Kept as the fold of the window's change feed: +1 per arrival, -1 per
    expiry, summed up to ``as_of``; names at zero are dropped.  Only records
    that can still be live matter, so the scan is pruned to them first."""
    ups = _updates(spark, root)
    at = as_of_column(ups, as_of)
    live_span = trailing(ups, at, width).select("name", "arrival_timestamp", "arrival_seq")
    deltas = signed_deltas(drop_copies(live_span), ["name"], width).where(F.col("t") <= at)
    return (
        deltas.groupBy("name").agg(F.sum("delta").alias("count"))
        .where(F.col("count") > 0)
    )


NAME_COUNTS_RECENT_SQL = """
SELECT name, count(*) AS count FROM (SELECT DISTINCT * FROM name_updates
  WHERE arrival_timestamp > (SELECT max(arrival_timestamp) FROM name_updates) - INTERVAL 1 HOUR)
GROUP BY name
"""


def recent_updates(spark: SparkSession, root: str, as_of=None, width="1 hour") -> DataFrame:
    """Update records that arrived in the trailing window."""
    ups = _updates(spark, root)
    return drop_copies(trailing(ups, as_of_column(ups, as_of), width)).select(
        "id", "name", "arrival_timestamp", "arrival_seq"
    )


RECENT_UPDATES_SQL = """
SELECT DISTINCT id, name, arrival_timestamp, arrival_seq FROM name_updates
WHERE arrival_timestamp > (SELECT max(arrival_timestamp) FROM name_updates) - INTERVAL 1 HOUR
"""


def latest_name_per_id(spark: SparkSession, root: str) -> DataFrame:
    """Current name of every id, when it was set and how many updates the id had."""
    ups = drop_copies(_updates(spark, root))
    last = F.max(F.struct("arrival_timestamp", "arrival_seq", "name")).alias("last")
    return ups.groupBy("id").agg(last, F.count(F.lit(1)).alias("updates")).select(
        "id", F.col("last.name").alias("name"), F.col("last.arrival_timestamp").alias("updated_at"), "updates"
    )


LATEST_NAME_PER_ID_SQL = """
SELECT id, arg_max_null(name, (arrival_timestamp, arrival_seq)) AS name, max(arrival_timestamp) AS updated_at,
       count(*) AS updates
FROM (SELECT DISTINCT * FROM name_updates) GROUP BY id
"""
