"""Status periods from separate begin and end streams.

Begins and ends are paired on exact ``correlation_id`` text when the
stored views are read; NULL ids match nothing.  Pairing at read time shows an
open period as soon as its begin has landed, and an end that arrives before
its begin, or days later, still pairs.

NULL ids would all hash to one join partition; they can never match, so they
bypass the joins.  Redelivered copies are removed before the joins, whose
shuffles adaptive execution may then split when one id is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamviews.functions.times import as_interval, elapsed_seconds
from streamviews.operators.copies import drop_copies
from streamviews.operators.scans import CHUNK_ROWS, running
from streamviews.operators.timelines import status_node
from streamviews.sources.tables import read_table
from streamviews.sources.workdir import work_dir

CID = "correlation_id"


def _begins(spark, root):
    return read_table(spark, root, "status_begins").select(
        CID, "machine_name", "status", "event_timestamp", "arrival_timestamp", "arrival_seq"
    )


def _ends(spark, root):
    return read_table(spark, root, "status_ends").select(CID, "event_timestamp", "arrival_timestamp", "arrival_seq")


def pair_begins_ends(begins: DataFrame, ends: DataFrame) -> DataFrame:
    """Left outer pairing on the id: one row per (begin, end) pair plus one
    per begin without an end.  Columns: correlation_id, machine_name,
    status, start, end."""
    begins = drop_copies(begins.select(CID, "machine_name", "status", "event_timestamp", "arrival_seq"))
    ends = drop_copies(ends.where(F.col(CID).isNotNull()).select(CID, F.col("event_timestamp").alias("end"), "arrival_seq"))
    paired = begins.where(F.col(CID).isNotNull()).join(ends.drop("arrival_seq"), CID, "left").select(
        CID, "machine_name", "status", F.col("event_timestamp").alias("start"), "end"
    )
    unkeyed = begins.where(F.col(CID).isNull()).select(
        CID, "machine_name", "status", F.col("event_timestamp").alias("start"),
        F.lit(None).cast("timestamp").alias("end"),
    )
    return paired.unionByName(unkeyed)


def without_match(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Each record of ``rows`` whose id is not among ``ids``, copies removed."""
    rows = drop_copies(rows)
    keyed = rows.where(F.col(CID).isNotNull()).join(ids.where(F.col(CID).isNotNull()).select(CID), CID, "left_anti")
    return keyed.unionByName(rows.where(F.col(CID).isNull()))


def begin_end_intervals(spark: SparkSession, root: str) -> DataFrame:
    """(machine_name, status, start, end) of every begin, paired with its ends."""
    return pair_begins_ends(_begins(spark, root), _ends(spark, root)).drop(CID)


BEGIN_END_INTERVALS_SQL = """
SELECT b.machine_name, b.status, b.event_timestamp AS start, e.event_timestamp AS "end"
FROM (SELECT DISTINCT * FROM status_begins) b
LEFT JOIN (SELECT DISTINCT * FROM status_ends) e ON b.correlation_id = e.correlation_id
"""


def begin_end_durations(spark: SparkSession, root: str) -> DataFrame:
    """Paired periods with their length in seconds (NULL while open)."""
    p = pair_begins_ends(_begins(spark, root), _ends(spark, root))
    return p.withColumn("duration", elapsed_seconds(F.col("start"), F.col("end")))


BEGIN_END_DURATIONS_SQL = """
SELECT b.correlation_id, b.machine_name, b.status, b.event_timestamp AS start, e.event_timestamp AS "end",
       (epoch_us(e.event_timestamp) - epoch_us(b.event_timestamp)) / 1e6 AS duration
FROM (SELECT DISTINCT * FROM status_begins) b
LEFT JOIN (SELECT DISTINCT * FROM status_ends) e ON b.correlation_id = e.correlation_id
"""


def open_begin_periods(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Begins with no end as of ``as_of``, with their age in seconds.

    An anti join needs only the distinct ids of the ends, so ends keep their
    copies; begins drop theirs."""
    begins, ends = _begins(spark, root), _ends(spark, root)
    if as_of is None:
        # The last arrival of either table: nothing arrives later, so the
        # instant only dates the ages and stays a scalar subquery.
        at = F.greatest(begins.agg(F.max("arrival_timestamp")).scalar(),
                        ends.agg(F.max("arrival_timestamp")).scalar())
        b, e = begins, ends
    else:
        at = F.lit(as_of).cast("timestamp")
        b = begins.where(F.col("arrival_timestamp") <= at)
        e = ends.where(F.col("arrival_timestamp") <= at)
    return without_match(b, e).select(
        CID, "machine_name", "status", F.col("event_timestamp").alias("start"),
        elapsed_seconds(F.col("event_timestamp"), at).alias("age_seconds"),
    )


OPEN_BEGIN_PERIODS_SQL = """
WITH cutoff AS (SELECT greatest((SELECT max(arrival_timestamp) FROM status_begins),
                            (SELECT max(arrival_timestamp) FROM status_ends)) AS t)
SELECT correlation_id, machine_name, status, event_timestamp AS start,
       (epoch_us((SELECT t FROM cutoff)) - epoch_us(event_timestamp)) / 1e6 AS age_seconds
FROM (SELECT DISTINCT * FROM status_begins) b
WHERE NOT EXISTS (SELECT 1 FROM status_ends e WHERE e.correlation_id = b.correlation_id)
"""


def orphan_status_ends(spark: SparkSession, root: str) -> DataFrame:
    """End records whose id matches no begin, unchanged."""
    return without_match(_ends(spark, root), _begins(spark, root)).select(
        CID, "event_timestamp", "arrival_timestamp", "arrival_seq"
    )


ORPHAN_STATUS_ENDS_SQL = """
SELECT DISTINCT correlation_id, event_timestamp, arrival_timestamp, arrival_seq
FROM status_ends e
WHERE NOT EXISTS (SELECT 1 FROM status_begins b WHERE b.correlation_id = e.correlation_id)
"""


def begin_end_late_ends(spark: SparkSession, root: str, max_wait="1 day") -> DataFrame:
    """Matched begin/end pairs whose end arrived before its begin, or more
    than ``max_wait`` after it, with the arrival gap in seconds: the data
    that tells how long read-time pairing must keep an open period waiting."""
    wait = as_interval(max_wait).total_seconds()
    b = drop_copies(_begins(spark, root).where(F.col(CID).isNotNull()).select(
        CID, "machine_name", "status", F.col("arrival_timestamp").alias("begin_arrival"), "arrival_seq"))
    e = drop_copies(_ends(spark, root).where(F.col(CID).isNotNull()).select(
        CID, F.col("arrival_timestamp").alias("end_arrival"), "arrival_seq")).drop("arrival_seq")
    gap = elapsed_seconds(F.col("begin_arrival"), F.col("end_arrival"))
    return (
        b.join(e, CID, "inner")
        .withColumn("arrival_gap_seconds", gap)
        .where((F.col("arrival_gap_seconds") < 0) | (F.col("arrival_gap_seconds") > wait))
        .select(CID, "machine_name", "status", "begin_arrival", "end_arrival", "arrival_gap_seconds")
    )


BEGIN_END_LATE_ENDS_SQL = """
SELECT b.correlation_id, b.machine_name, b.status, b.arrival_timestamp AS begin_arrival,
       e.arrival_timestamp AS end_arrival,
       (epoch_us(e.arrival_timestamp) - epoch_us(b.arrival_timestamp)) / 1e6 AS arrival_gap_seconds
FROM (SELECT DISTINCT * FROM status_begins) b
JOIN (SELECT DISTINCT * FROM status_ends) e ON b.correlation_id = e.correlation_id
WHERE e.arrival_timestamp < b.arrival_timestamp OR e.arrival_timestamp > b.arrival_timestamp + INTERVAL 1 DAY
"""


def merged_status_periods(spark: SparkSession, root: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Continuous stretches per machine and status: begin/end periods that
    overlap or touch become one, also through chains.

    Periods with the same start are combined first.  In order of their
    starts, one that starts after all earlier ones ended opens a stretch."""
    keys = ["machine_name", "status"]
    periods = begin_end_intervals(spark, root).where(F.col("end") >= F.col("start"))
    work_dir(spark)  # makes sure that there is a checkpoint folder
    starts = periods.groupBy(*keys, "start").agg(F.max("end").alias("end"), F.count(F.lit(1)).alias("periods")).checkpoint()
    sized = (starts, 1)
    reached = running(starts, keys, ["start"], F.col("end"), "reached", inclusive=False, chunk_rows=chunk_rows, size_from=sized)
    opens = F.when(F.col("reached").isNull() | (F.col("start") > F.col("reached")), F.col("start"))
    return (
        running(reached, keys, ["start"], opens, "first", chunk_rows=chunk_rows, size_from=sized)
        .groupBy(*keys, "first").agg(F.max("end").alias("end"), F.sum("periods").alias("periods"))
        .select(*keys, F.col("first").alias("start"), "end", "periods")
    )


MERGED_STATUS_PERIODS_SQL = f"""
WITH p AS (SELECT * FROM ({BEGIN_END_INTERVALS_SQL}) WHERE "end" >= start),
m AS (SELECT *, max("end") OVER (PARTITION BY machine_name, status ORDER BY start, "end"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM p),
g AS (SELECT *, count(*) FILTER (WHERE reached IS NULL OR start > reached)
                OVER (PARTITION BY machine_name, status ORDER BY start, "end" ROWS UNBOUNDED PRECEDING) AS stretch FROM m)
SELECT machine_name, status, min(start) AS start, max("end") AS "end", count(*) AS periods
FROM g GROUP BY machine_name, status, stretch
"""


def begin_status_check(spark: SparkSession, root: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Each begin beside the status that the machine's own events showed when
    the begin arrived.

    Begins and events are walked together in arrival order, events first
    where both share a stamp; a running maximum holds the current status.
    Begins without a machine name have nothing to compare with and skip it."""
    begins = drop_copies(_begins(spark, root).select("arrival_seq", "machine_name", "status", "arrival_timestamp"))
    node = status_node()
    events = read_table(spark, root, "status_events").where("machine_name is not null and event_timestamp is not null").select(
        "machine_name", "arrival_timestamp", (-1 - F.col("arrival_seq")).alias("place"), node.alias("seen"))
    named = begins.where("machine_name is not null").withColumn("place", F.col("arrival_seq"))
    walked = running(events.unionByName(named, allowMissingColumns=True), ["machine_name"], ["arrival_timestamp", "place"],
                     F.col("seen"), "reported", chunk_rows=chunk_rows).where("place >= 0")
    checked = walked.unionByName(begins.where("machine_name is null"), allowMissingColumns=True)
    return checked.select(
        "arrival_seq", "machine_name", "status", F.col("reported.status").alias("reported_status"),
        F.col("reported.ts").alias("reported_start"), (F.col("status") == F.col("reported.status")).alias("agrees"),
    )


BEGIN_STATUS_CHECK_SQL = """
WITH b AS (SELECT DISTINCT * FROM status_begins),
r AS (
  SELECT b.arrival_seq, max(e.event_timestamp) AS reported_start,
         arg_max_null(e.status, (e.event_timestamp, e.arrival_timestamp, e.arrival_seq)) AS reported_status
  FROM b JOIN status_events e ON e.machine_name = b.machine_name AND e.event_timestamp IS NOT NULL
                             AND e.arrival_timestamp <= b.arrival_timestamp
  GROUP BY b.arrival_seq)
SELECT b.arrival_seq, b.machine_name, b.status, r.reported_status, r.reported_start,
       b.status = r.reported_status AS agrees
FROM b LEFT JOIN r USING (arrival_seq)
"""
