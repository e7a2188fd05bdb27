"""What records that arrive late change about the machines' timelines.

Input ``status_events(machine_name, status, event_timestamp, ...)``; records
without an event time are left out.  The live timeline skips late records.
The rebuilt one has every record in its place by event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamviews.operators.copies import drop_copies
from streamviews.operators.scans import CHUNK_ROWS, previous, running
from streamviews.operators.timelines import ARRIVAL_ORDER, PREV, status_node
from streamviews.sources.tables import read_table
from streamviews.sources.workdir import new_run_dir


def rebuilt_intervals(events: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """(machine, status, start, end) between records that follow each other
    in event time, ties in arrival order; a machine's last record is open
    and has no interval."""
    scanned = previous(events, ["machine_name"], ["event_timestamp", *ARRIVAL_ORDER], ["status"], PREV, chunk_rows=chunk_rows)
    prev = F.col(PREV)
    return scanned.where(prev.isNotNull()).select(
        F.col("machine_name").alias("machine"), prev["status"].alias("status"),
        prev["event_timestamp"].alias("start"), F.col("event_timestamp").alias("end"),
    )


def live_parts(events: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """What each record adds to the live timeline: ``late`` (1 or 0) to its
    own status and, unless it is late, ``live`` microseconds to the status it
    follows.

    The greatest event time so far belongs to the last record that was not
    late, so one scan in arrival order gives both."""
    scanned = running(events, ["machine_name"], ARRIVAL_ORDER, status_node(), PREV, inclusive=False, chunk_rows=chunk_rows)
    prev, none = F.col(PREV), F.lit(0).cast("long")
    lasted = F.unix_micros("event_timestamp") - F.unix_micros(prev["ts"])
    own = F.struct("status", (F.coalesce(lasted, none) < 0).cast("long").alias("late"), none.alias("live"))
    before = F.when(lasted >= 0, F.struct(prev["status"].alias("status"), none.alias("late"), lasted.alias("live")))
    parts = scanned.select(F.col("machine_name").alias("machine"), F.explode(F.array(own, before)).alias("part"))
    return parts.where(F.col("part").isNotNull()).select("machine", "part.*")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table of its own and read back."""
    table = new_run_dir(df.sparkSession, name)
    df.write.parquet(table)
    return df.sparkSession.read.schema(df.schema).parquet(table)


def late_status_corrections(spark: SparkSession, root: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Per machine and status, the number of late records and the seconds
    spent in it by the live and by the rebuilt timeline.

    The rebuilt intervals are written as a table of their own, from which
    the totals are read.  So are the records without copies, as both
    timelines read them several times."""
    events = _stored(drop_copies(read_table(spark, root, "status_events").where(F.col("event_timestamp").isNotNull())), "timed_events")
    rebuilt = _stored(rebuilt_intervals(events, chunk_rows), "rebuilt_intervals").select("machine", "status", (F.unix_micros("end") - F.unix_micros("start")).alias("rebuilt"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return live_parts(events, chunk_rows).unionByName(rebuilt, allowMissingColumns=True).groupBy("machine", "status").agg(
        total("late").alias("late_records"),
        (total("live") / F.lit(1e6)).alias("live_seconds"),
        (total("rebuilt") / F.lit(1e6)).alias("rebuilt_seconds"),
    )


LATE_STATUS_CORRECTIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM status_events WHERE event_timestamp IS NOT NULL),
m AS (SELECT *, max(event_timestamp) OVER (
          PARTITION BY machine_name ORDER BY arrival_timestamp, arrival_seq
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM d),
r AS (SELECT *, coalesce(latest > event_timestamp, false) AS late,
             epoch_us(lead(event_timestamp) OVER w) - epoch_us(event_timestamp) AS lasted
      FROM m WINDOW w AS (PARTITION BY machine_name ORDER BY event_timestamp, arrival_timestamp, arrival_seq)),
l AS (SELECT arrival_seq, epoch_us(lead(event_timestamp) OVER w) - epoch_us(event_timestamp) AS live
      FROM r WHERE NOT late WINDOW w AS (PARTITION BY machine_name ORDER BY event_timestamp, arrival_timestamp, arrival_seq))
SELECT machine_name AS machine, status, count(*) FILTER (WHERE late) AS late_records,
       CAST(coalesce(sum(live), 0) AS DOUBLE) / 1e6 AS live_seconds,
       CAST(coalesce(sum(lasted), 0) AS DOUBLE) / 1e6 AS rebuilt_seconds
FROM r LEFT JOIN l USING (arrival_seq) GROUP BY machine_name, status
"""
