"""Error events counted by type: counts, lookups of named types, exact and
approximate top-k, and top-k per arrival day.

Input ``type_events(event_id, type, ...)``.  Types are exact text; NULL types
are a group of their own in counts and are never ranked.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamviews.functions.times import utc_date
from streamviews.operators.copies import drop_copies
from streamviews.operators.frequency import (
    count_by,
    lookup_columns,
    merge_sketches,
    sketch_top_k,
    top_k,
    top_k_per_group,
    top_k_sketch,
)
from streamviews.sources.tables import read_table

DEFAULT_LOOKUPS = ("ERR_TIMEOUT", "ERR_JAM", "ERR_NEVER_SEEN")


def _events(spark, root):
    return read_table(spark, root, "type_events")


def _type_counts(spark, root) -> DataFrame:
    return count_by(drop_copies(_events(spark, root).select("type", "arrival_seq")), "type")


def type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per type over the whole stream (NULL is a type)."""
    return _type_counts(spark, root)


TYPE_COUNTS_SQL = "SELECT type, count(*) AS count FROM (SELECT DISTINCT * FROM type_events) GROUP BY type"


def type_frequency_lookup(spark: SparkSession, root: str, values: Sequence[str] = DEFAULT_LOOKUPS) -> DataFrame:
    """Per type group, one column per looked-up type: its count if the group
    is that type, else 0."""
    return lookup_columns(_type_counts(spark, root), "type", list(values))


TYPE_FREQUENCY_LOOKUP_SQL = """
SELECT type,
       CAST(CASE WHEN type = 'ERR_TIMEOUT' THEN count(*) ELSE 0 END AS BIGINT) AS freq_1,
       CAST(CASE WHEN type = 'ERR_JAM' THEN count(*) ELSE 0 END AS BIGINT) AS freq_2,
       CAST(CASE WHEN type = 'ERR_NEVER_SEEN' THEN count(*) ELSE 0 END AS BIGINT) AS freq_3
FROM (SELECT DISTINCT * FROM type_events) GROUP BY type
"""


def top_types_exact(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k most frequent types with exact counts, ties by type."""
    counts = _type_counts(spark, root).where(F.col("type").isNotNull())
    return top_k(counts, "type", k)


TOP_TYPES_EXACT_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, type, count FROM (
  SELECT type, count, row_number() OVER (ORDER BY count DESC, type) AS rank
  FROM (SELECT type, count(*) AS count FROM (SELECT DISTINCT * FROM type_events)
        WHERE type IS NOT NULL GROUP BY type))
WHERE rank <= 3
"""


def type_sketches(events: DataFrame, groups: Sequence[str] = (), tracked: int = 10_000) -> DataFrame:
    """Storable top-k sketches of the types of each group."""
    return top_k_sketch(drop_copies(events.select(*groups, "type", "arrival_seq")), "type", tracked, groups)


def top_types_approx(spark: SparkSession, root: str, k: int = 3, tracked: int = 10_000) -> DataFrame:
    """Approximate top-k types from bounded-size sketches.

    One sketch per arrival day is built and then merged, as a stream would
    merge the sketches of its micro-batches; the merged sketch keeps the
    per-item error bound of the frequent-items summary."""
    ev = _events(spark, root).withColumn("day", utc_date(F.col("arrival_timestamp")))
    merged = merge_sketches(type_sketches(ev, ["day"], tracked), tracked)
    return sketch_top_k(merged, "type", k)


def top_types_per_day(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k most frequent types of each UTC arrival day."""
    ev = drop_copies(_events(spark, root).select("type", "arrival_timestamp", "arrival_seq"))
    counts = count_by(ev.where(F.col("type").isNotNull()).withColumn("day", utc_date(F.col("arrival_timestamp"))),
                      "day", "type")
    return top_k_per_group(counts, "day", "type", k)


TOP_TYPES_PER_DAY_SQL = """
SELECT day, CAST(rank AS INTEGER) AS rank, type, count FROM (
  SELECT day, type, count, row_number() OVER (PARTITION BY day ORDER BY count DESC, type) AS rank
  FROM (SELECT CAST(arrival_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, type, count(*) AS count
        FROM (SELECT DISTINCT * FROM type_events) WHERE type IS NOT NULL GROUP BY ALL))
WHERE rank <= 3
"""


def error_type_trend(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Each day's count per type against its daily mean over the ``days``
    before: new types have no ratio, types that stopped have ratio 0.

    Every daily count is added to its own day and to the days whose mean it
    enters, so days without records need no filling."""
    ev = _events(spark, root).withColumn("day", utc_date(F.col("arrival_timestamp")))
    reach = ev.agg(F.date_add(F.min("day"), days).alias("first"), F.max("day").alias("last"))
    counts = count_by(drop_copies(ev.where(F.col("type").isNotNull()).select("type", "day", "arrival_seq")), "day", "type")
    shares = counts.select("type", "count", F.col("day").alias("of"), F.explode(
        F.sequence("day", F.date_add("day", days))).alias("day"))
    today = F.col("day") == F.col("of")
    usual = F.sum(F.when(today, 0).otherwise(F.col("count"))) / F.lit(float(days))
    trend = shares.join(F.broadcast(reach), F.col("day").between(F.col("first"), F.col("last"))).groupBy("day", "type").agg(
        F.sum(F.when(today, F.col("count")).otherwise(0)).alias("count"), usual.alias("usual"))
    return trend.withColumn("ratio", F.when(F.col("usual") > 0, F.col("count") / F.col("usual")))


ERROR_TYPE_TREND_SQL = """
WITH e AS (SELECT DISTINCT type, arrival_seq, CAST(arrival_timestamp AT TIME ZONE 'UTC' AS DATE) AS day FROM type_events),
days AS (SELECT CAST(unnest(generate_series(min(day) + 7, max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM e),
n AS (SELECT d.day, e.type, count(*) FILTER (WHERE e.day = d.day) AS count,
             count(*) FILTER (WHERE e.day < d.day) / 7.0::DOUBLE AS usual
      FROM days d JOIN e ON e.day BETWEEN d.day - 7 AND d.day WHERE e.type IS NOT NULL GROUP BY ALL)
SELECT day, type, count, usual, CASE WHEN usual > 0 THEN count / usual END AS ratio FROM n
"""
