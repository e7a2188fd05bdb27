"""Machine status: current status, closed intervals, durations, totals,
status transitions and the per-minute last status.

Input ``status_events(machine_name, status, event_timestamp, ...)``.  Machine
names and statuses are exact text; NULL is a value of its own.  The current
status of a machine is the record with the greatest event time, ties to the
later arrival, so late records never rewrite the timeline.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamviews.functions.times import elapsed_seconds, floor_to_width, utc_date
from streamviews.operators.copies import drop_copies
from streamviews.operators.scans import CHUNK_ROWS, running
from streamviews.operators.timelines import (
    ARRIVAL_ORDER,
    PREV,
    arrival_transitions,
    closed_intervals,
    current_pairs,
    status_changes,
    status_node,
    with_duration,
)
from streamviews.operators.windows import arrived_by, as_of_column, trailing
from streamviews.sources.tables import read_table

EVENT_COLUMNS = ["machine_name", "status", "event_timestamp", "arrival_timestamp", "arrival_seq"]


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "status_events").select(*EVENT_COLUMNS)


def _events_as_of(spark: SparkSession, root: str, as_of):
    """Events arrived by ``as_of`` and the instant as a column.  By default
    it is the last arrival: nothing is filtered, and the instant is only used
    for ages, so it stays a scalar subquery inside the plan."""
    ev = _events(spark, root)
    if as_of is None:
        return ev, ev.agg(F.max("arrival_timestamp")).scalar()
    at = as_of_column(ev, as_of)
    return arrived_by(ev, at), at


# --------------------------------------------------------------------------- current status

def current_machine_status(spark: SparkSession, root: str) -> DataFrame:
    """Current status of every machine with the event time it started."""
    return current_pairs(_events(spark, root)).select("machine", "status", "start")


CURRENT_MACHINE_STATUS_SQL = """
SELECT machine_name AS machine,
       arg_max_null(status, (event_timestamp, arrival_timestamp, arrival_seq))
         FILTER (WHERE event_timestamp IS NOT NULL) AS status,
       max(event_timestamp) AS start
FROM status_events
GROUP BY machine_name
"""


def current_status_by_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Status of each name's last-arrived record, with that arrival time."""
    ev = _events(spark, root)
    last = F.max(F.struct("arrival_timestamp", "arrival_seq", "status")).alias("last")
    return ev.groupBy(F.col("machine_name").alias("name")).agg(last).select(
        "name", F.col("last.arrival_timestamp").alias("ts"), F.col("last.status").alias("status")
    )


CURRENT_STATUS_BY_ARRIVAL_SQL = """
SELECT machine_name AS name, max(arrival_timestamp) AS ts,
       arg_max_null(status, (arrival_timestamp, arrival_seq)) AS status
FROM status_events GROUP BY machine_name
"""


# --------------------------------------------------------------------------- intervals

def status_intervals(spark: SparkSession, root: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Closed status intervals: each status, its start and the start of the
    status that replaced it."""
    return closed_intervals(status_changes(_events(spark, root), chunk_rows=chunk_rows))


# Replacing records are those whose event time is at least the maximum of
# the machine's earlier records; consecutive replacing records bound an
# interval unless they repeat the same start and status.
STATUS_INTERVALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM status_events WHERE event_timestamp IS NOT NULL),
m AS (
  SELECT *, max(event_timestamp) OVER (PARTITION BY machine_name ORDER BY arrival_timestamp, arrival_seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max
  FROM d),
r AS (SELECT * FROM m WHERE before_max IS NULL OR event_timestamp >= before_max),
l AS (
  SELECT *, lag(event_timestamp) OVER w AS p_ts, lag(status) OVER w AS p_status, row_number() OVER w AS rn
  FROM r WINDOW w AS (PARTITION BY machine_name ORDER BY arrival_timestamp, arrival_seq))
SELECT machine_name AS machine, p_status AS status, p_ts AS start, event_timestamp AS "end"
FROM l
WHERE rn > 1 AND NOT (p_ts IS NOT DISTINCT FROM event_timestamp AND p_status IS NOT DISTINCT FROM status)
"""


def status_durations(spark: SparkSession, root: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Seconds each machine spent in each closed status interval."""
    return with_duration(status_intervals(spark, root, chunk_rows))


STATUS_DURATIONS_SQL = f"""
SELECT machine, status, (epoch_us("end") - epoch_us(start)) / 1e6 AS duration
FROM ({STATUS_INTERVALS_SQL})
"""


def _open_age(current: DataFrame, at) -> DataFrame:
    return current.select("machine", "status", elapsed_seconds(F.col("start"), at).alias("duration"))


def durations_with_open(spark: SparkSession, root: str, as_of=None, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Closed durations plus the age of each current status, duplicates removed."""
    ev, at = _events_as_of(spark, root, as_of)
    closed = with_duration(closed_intervals(status_changes(ev, chunk_rows=chunk_rows)))
    return closed.unionByName(_open_age(current_pairs(ev), at)).distinct()


DURATIONS_WITH_OPEN_SQL = f"""
SELECT machine, status, duration FROM ({STATUS_DURATIONS_SQL})
UNION
SELECT machine, status,
       (epoch_us((SELECT max(arrival_timestamp) FROM status_events)) - epoch_us(start)) / 1e6
FROM ({CURRENT_MACHINE_STATUS_SQL})
"""


def timeline_with_open(spark: SparkSession, root: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Closed intervals plus each current status with an open end."""
    ev = _events(spark, root)
    closed = closed_intervals(status_changes(ev, chunk_rows=chunk_rows))
    current = current_pairs(ev).select("machine", "status", "start", F.lit(None).cast("timestamp").alias("end"))
    return closed.unionByName(current).distinct()


TIMELINE_WITH_OPEN_SQL = f"""
SELECT * FROM ({STATUS_INTERVALS_SQL})
UNION
SELECT machine, status, start, CAST(NULL AS TIMESTAMPTZ) FROM ({CURRENT_MACHINE_STATUS_SQL})
"""


def status_time_totals(spark: SparkSession, root: str, as_of=None, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Total time per machine and status: closed intervals summed plus the
    running age of the current status.

    Closed and current rows are unioned and grouped once, instead of joined."""
    ev, at = _events_as_of(spark, root, as_of)
    closed = with_duration(closed_intervals(status_changes(ev, chunk_rows=chunk_rows))).select(
        "machine", "status", F.lit(1).alias("n"), F.col("duration").alias("closed"),
        F.lit(None).cast("double").alias("open"),
    )
    current = _open_age(current_pairs(ev), at).select(
        "machine", "status", F.lit(0).alias("n"), F.lit(0.0).alias("closed"), F.col("duration").alias("open"),
    )
    return (
        closed.unionByName(current)
        .groupBy("machine", "status")
        .agg(
            F.sum("n").cast("long").alias("closed_intervals"),
            F.sum("closed").alias("closed_seconds"),
            F.max("open").alias("open_seconds"),
        )
        .withColumn("total_seconds", F.col("closed_seconds") + F.coalesce(F.col("open_seconds"), F.lit(0.0)))
    )


STATUS_TIME_TOTALS_SQL = f"""
WITH c AS (SELECT machine, status, count(*) AS n, sum(duration) AS secs
           FROM ({STATUS_DURATIONS_SQL}) GROUP BY ALL),
o AS (SELECT machine, status,
             (epoch_us((SELECT max(arrival_timestamp) FROM status_events)) - epoch_us(start)) / 1e6 AS open_s
      FROM ({CURRENT_MACHINE_STATUS_SQL}))
SELECT coalesce(c.machine, o.machine) AS machine, coalesce(c.status, o.status) AS status,
       CAST(coalesce(c.n, 0) AS BIGINT) AS closed_intervals, coalesce(c.secs, 0.0) AS closed_seconds,
       o.open_s AS open_seconds, coalesce(c.secs, 0.0) + coalesce(o.open_s, 0.0) AS total_seconds
FROM c FULL OUTER JOIN o ON c.machine IS NOT DISTINCT FROM o.machine AND c.status IS NOT DISTINCT FROM o.status
"""


# --------------------------------------------------------------------------- feeds

def status_change_feed_batch(spark: SparkSession, root: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Change feed of the current-status view from the stored events."""
    return change_feed_rows(status_changes(_events(spark, root), chunk_rows=chunk_rows))


def change_feed_rows(changes: DataFrame) -> DataFrame:
    prev = F.col(PREV)
    return changes.select(
        F.col("machine_name").alias("machine"),
        prev["status"].alias("old_status"),
        prev["ts"].alias("old_start"),
        F.col("status").alias("new_status"),
        F.col("event_timestamp").alias("new_start"),
        F.col("arrival_seq").alias("seq"),
    )


STATUS_CHANGE_FEED_SQL = """
WITH d AS (SELECT DISTINCT * FROM status_events WHERE event_timestamp IS NOT NULL),
m AS (
  SELECT *, max(event_timestamp) OVER (PARTITION BY machine_name ORDER BY arrival_timestamp, arrival_seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max
  FROM d),
r AS (SELECT * FROM m WHERE before_max IS NULL OR event_timestamp >= before_max),
l AS (
  SELECT *, lag(event_timestamp) OVER w AS p_ts, lag(status) OVER w AS p_status, row_number() OVER w AS rn
  FROM r WINDOW w AS (PARTITION BY machine_name ORDER BY arrival_timestamp, arrival_seq))
SELECT machine_name AS machine, p_status AS old_status, p_ts AS old_start,
       status AS new_status, event_timestamp AS new_start, arrival_seq AS seq
FROM l
WHERE rn = 1 OR NOT (p_ts IS NOT DISTINCT FROM event_timestamp AND p_status IS NOT DISTINCT FROM status)
"""


def status_transitions(spark: SparkSession, root: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Every change of (arrival time, status) per name in arrival order."""
    ev = _events(spark, root)
    changes = arrival_transitions(ev, "machine_name", "status", chunk_rows=chunk_rows)
    prev = F.col(PREV)
    return changes.select(
        F.col("machine_name").alias("name"),
        prev["arrival_timestamp"].alias("old_ts"),
        prev["status"].alias("old_status"),
        F.col("arrival_timestamp").alias("new_ts"),
        F.col("status").alias("new_status"),
        F.col("arrival_seq").alias("seq"),
    )


STATUS_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM status_events),
l AS (SELECT *, lag(arrival_timestamp) OVER w AS o_ts, lag(status) OVER w AS o_st, row_number() OVER w AS rn
      FROM d WINDOW w AS (PARTITION BY machine_name ORDER BY arrival_timestamp, arrival_seq))
SELECT machine_name AS name, o_ts AS old_ts, o_st AS old_status, arrival_timestamp AS new_ts,
       status AS new_status, arrival_seq AS seq
FROM l
WHERE rn = 1 OR NOT (o_ts IS NOT DISTINCT FROM arrival_timestamp AND o_st IS NOT DISTINCT FROM status)
"""


# --------------------------------------------------------------------------- per minute

def _last_per_minute(ev: DataFrame) -> DataFrame:
    minute = floor_to_width(F.col("event_timestamp"), dt.timedelta(minutes=1))
    node = F.struct("event_timestamp", "arrival_timestamp", "arrival_seq", "status")
    return (
        ev.groupBy(minute.alias("minute"), F.col("machine_name").alias("machine"))
        .agg(F.max(node).alias("last"))
        .select(
            "minute",
            F.when(F.col("minute").isNotNull(), F.col("last.status")).alias("status"),
            "machine",
        )
    )


def last_status_per_minute(spark: SparkSession, root: str, as_of=None, width="24 hours") -> DataFrame:
    """Last status per machine and event-time minute among records that
    arrived in the trailing window."""
    ev = _events(spark, root)
    return _last_per_minute(trailing(ev, as_of_column(ev, as_of), width))


def last_status_per_minute_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Last status per machine and event-time minute over all history."""
    return _last_per_minute(_events(spark, root))


LAST_STATUS_PER_MINUTE_BACKFILL_SQL = """
SELECT minute, any_value(status) AS status, machine FROM (
  SELECT date_trunc('minute', event_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS minute,
         CASE WHEN event_timestamp IS NULL THEN NULL
              ELSE arg_max_null(status, (event_timestamp, arrival_timestamp, arrival_seq)) OVER (
                PARTITION BY machine_name, date_trunc('minute', event_timestamp AT TIME ZONE 'UTC')) END AS status,
         machine_name AS machine
  FROM status_events)
GROUP BY minute, machine
"""

LAST_STATUS_PER_MINUTE_SQL = """
SELECT minute, any_value(status) AS status, machine FROM (
  SELECT date_trunc('minute', event_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS minute,
         CASE WHEN event_timestamp IS NULL THEN NULL
              ELSE arg_max_null(status, (event_timestamp, arrival_timestamp, arrival_seq)) OVER (
                PARTITION BY machine_name, date_trunc('minute', event_timestamp AT TIME ZONE 'UTC')) END AS status,
         machine_name AS machine
  FROM status_events
  WHERE arrival_timestamp > (SELECT max(arrival_timestamp) FROM status_events) - INTERVAL 24 HOUR)
GROUP BY minute, machine
"""


# --------------------------------------------------------------------------- counts

def machine_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Status events per machine and status, with the latest event time."""
    ev = drop_copies(_events(spark, root).select("machine_name", "status", "event_timestamp", "arrival_seq"))
    return ev.groupBy("machine_name", "status").agg(
        F.count(F.lit(1)).alias("count"), F.max("event_timestamp").alias("last_modified")
    )


MACHINE_STATUS_COUNTS_SQL = """
SELECT machine_name, status, count(*) AS count, max(event_timestamp) AS last_modified
FROM (SELECT DISTINCT * FROM status_events) GROUP BY machine_name, status
"""


def recent_machine_activity(spark: SparkSession, root: str, as_of=None, width="5 minutes") -> DataFrame:
    """Per machine, live events and latest event time in the trailing window."""
    ev = _events(spark, root)
    live = drop_copies(trailing(ev, as_of_column(ev, as_of), width).select("machine_name", "event_timestamp", "arrival_seq"))
    return live.groupBy("machine_name").agg(
        F.count(F.lit(1)).alias("count"), F.max("event_timestamp").alias("last_modified")
    )


RECENT_MACHINE_ACTIVITY_SQL = """
SELECT machine_name, count(*) AS count, max(event_timestamp) AS last_modified
FROM (SELECT DISTINCT * FROM status_events
      WHERE arrival_timestamp > (SELECT max(arrival_timestamp) FROM status_events) - INTERVAL 5 MINUTE)
GROUP BY machine_name
"""


# --------------------------------------------------------------------------- interval statistics

def status_interval_stats(spark: SparkSession, root: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Per machine and status, how many closed intervals there were and how
    long they lasted: total, mean, shortest and longest, in seconds.  Many
    short intervals of one status point at an unstable machine."""
    d = status_durations(spark, root, chunk_rows)
    return d.groupBy("machine", "status").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.sum("duration").alias("total_seconds"),
        F.avg("duration").alias("mean_seconds"),
        F.min("duration").alias("min_seconds"),
        F.max("duration").alias("max_seconds"),
    )


STATUS_INTERVAL_STATS_SQL = f"""
SELECT machine, status, count(*) AS intervals, sum(duration) AS total_seconds, avg(duration) AS mean_seconds,
       min(duration) AS min_seconds, max(duration) AS max_seconds
FROM ({STATUS_DURATIONS_SQL}) GROUP BY machine, status
"""


def status_time_per_day(spark: SparkSession, root: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Seconds each machine spent in each status per UTC day, from its closed
    intervals; an interval crossing midnight is split between the days.

    Each interval is exploded into the days it touches (bounded by its own
    length in days), clipped to each day, and summed per machine, status and
    day with map-side partial aggregation."""
    iv = status_intervals(spark, root, chunk_rows).where(F.col("end") > F.col("start"))
    day_us = F.lit(86_400_000_000)
    pieces = iv.select(
        "machine", "status", "start", "end",
        F.explode(F.sequence(utc_date(F.col("start")), utc_date(F.col("end")))).alias("day"),
    )
    day_start = F.timestamp_micros(F.unix_date(F.col("day")).cast("long") * day_us)
    day_end = F.timestamp_micros((F.unix_date(F.col("day")).cast("long") + 1) * day_us)
    seconds = elapsed_seconds(F.greatest(F.col("start"), day_start), F.least(F.col("end"), day_end))
    return (
        pieces.select("machine", "status", "day", seconds.alias("seconds"))
        .where(F.col("seconds") > 0)
        .groupBy("machine", "status", "day")
        .agg(F.sum("seconds").alias("seconds"))
    )


STATUS_TIME_PER_DAY_SQL = f"""
WITH iv AS (SELECT * FROM ({STATUS_INTERVALS_SQL}) WHERE "end" > start),
p AS (
  SELECT machine, status, start, "end",
         CAST(unnest(generate_series(CAST(start AT TIME ZONE 'UTC' AS DATE),
                                     CAST("end" AT TIME ZONE 'UTC' AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM iv),
c AS (
  SELECT machine, status, day,
         (least(epoch_us("end"), (CAST(day - DATE '1970-01-01' AS BIGINT) + 1) * 86400000000)
          - greatest(epoch_us(start), CAST(day - DATE '1970-01-01' AS BIGINT) * 86400000000)) / 1e6 AS seconds
  FROM p)
SELECT machine, status, day, sum(seconds) AS seconds FROM c WHERE seconds > 0 GROUP BY machine, status, day
"""


def maintenance_episodes(spark: SparkSession, root: str, opening: str = "MAINTENANCE_NEEDED", closing: str = "PRODUCING",
                         chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Episodes from a machine's first ``opening`` status to its next
    ``closing`` one, with their length; both are NULL while one is open.

    All that becomes current after one closing status, up to and including
    the next, belongs together and holds at most one episode."""
    ev = _events(spark, root)
    changes = status_changes(ev, chunk_rows=chunk_rows, keep_chunks=True).where(F.col("status").isin(opening, closing)).drop(PREV)
    closed = F.when(F.col("status") == closing, F.struct(*ARRIVAL_ORDER))
    since = running(changes, ["machine_name"], ARRIVAL_ORDER, closed, "since", inclusive=False, chunk_rows=chunk_rows,
                    size_from=(ev, 1))
    first = F.min(F.when(F.col("status") == opening, F.struct(*ARRIVAL_ORDER, "event_timestamp")))
    end = F.max(F.when(F.col("status") == closing, F.col("event_timestamp")))
    episodes = since.groupBy("machine_name", "since").agg(first.alias("first"), end.alias("end")).where("first is not null")
    return episodes.select(
        F.col("machine_name").alias("machine"), F.col("first.event_timestamp").alias("start"), "end",
        elapsed_seconds(F.col("first.event_timestamp"), F.col("end")).alias("duration"),
    )


MAINTENANCE_EPISODES_SQL = f"""
WITH c AS (SELECT f.machine, f.new_status AS status, f.new_start AS ts, e.arrival_timestamp AS arrived, f.seq
           FROM ({STATUS_CHANGE_FEED_SQL}) f
           JOIN (SELECT DISTINCT arrival_seq, arrival_timestamp FROM status_events) e ON e.arrival_seq = f.seq
           WHERE f.new_status IN ('MAINTENANCE_NEEDED', 'PRODUCING')),
p AS (SELECT *, lag(status) OVER (PARTITION BY machine ORDER BY arrived, seq) AS before FROM c),
t AS (SELECT *, lead(ts) OVER (PARTITION BY machine ORDER BY arrived, seq) AS closed_at
      FROM p WHERE before IS NULL OR before <> status)
SELECT machine, ts AS start, closed_at AS "end", (epoch_us(closed_at) - epoch_us(ts)) / 1e6 AS duration
FROM t WHERE status = 'MAINTENANCE_NEEDED'
"""


def fleet_status_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Machines in each status at every full UTC hour between the first and
    the last arrival.

    Events shrink to one row per machine and hour; what then changes hands
    between statuses is summed up per status.  A status without changes in an
    hour keeps its number of machines."""
    ev = _events(spark, root)
    arrived, width = F.unix_micros("arrival_timestamp"), F.lit(3_600_000_000)
    hour = arrived + F.pmod(-arrived, width)
    last = ev.agg(F.max(arrived - F.pmod(arrived, width))).scalar()
    node = F.when(F.col("event_timestamp").isNotNull(), status_node())
    hourly = ev.groupBy("machine_name", hour.alias("hour")).agg(F.max(node).alias("node"))
    walk = Window.partitionBy("machine_name").orderBy("hour")
    held = hourly.select("machine_name", "hour", F.max("node").over(walk)["status"].alias("status"))
    held = held.withColumn("left", F.lag(F.struct("status")).over(walk))
    joins = F.struct("status", F.lit(1).alias("n"))
    leaves = F.when(F.col("left").isNotNull(), F.struct(F.col("left.status").alias("status"), F.lit(-1).alias("n")))
    moves = held.select("hour", F.explode(F.array(joins, leaves)).alias("move")).where("move is not null")
    net = moves.groupBy("move.status", "hour").agg(F.sum("move.n").alias("n")).where("n <> 0")
    by_status = Window.partitionBy("status").orderBy("hour")
    spans = net.select("status", "hour", F.sum("n").over(by_status).alias("machines"),
                       F.lead("hour").over(by_status).alias("next")).where("machines > 0")
    until = F.least(F.coalesce(F.col("next") - width, F.col("upto")), F.col("upto"))
    spans = spans.withColumn("upto", last).where(F.col("hour") <= F.col("upto"))
    return spans.select(F.explode(F.sequence("hour", until, width)).alias("at"), "status", "machines").select(
        F.timestamp_micros("at").alias("hour"), "status", "machines")


FLEET_STATUS_BY_HOUR_SQL = """
WITH h AS (
  SELECT unnest(range(CAST(ceil(min(epoch_us(arrival_timestamp)) / 3.6e9) AS BIGINT),
                      max(epoch_us(arrival_timestamp)) // 3600000000 + 1)) * 3600000000 AS hour
  FROM status_events),
r AS (
  SELECT hour, machine_name,
         arg_max_null(status, (event_timestamp, arrival_timestamp, arrival_seq))
           FILTER (WHERE event_timestamp IS NOT NULL) AS status
  FROM h JOIN status_events ON epoch_us(arrival_timestamp) <= hour
  GROUP BY hour, machine_name)
SELECT make_timestamptz(hour) AS hour, status, count(*) AS machines FROM r GROUP BY ALL
"""
