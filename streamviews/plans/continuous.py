"""Continuously maintained views: each query runs its Structured Streaming
job over the landed tables (read as file streams with declared schemas) in a
fresh job folder under the session's checkpoint folder, waits until the job
has caught up, and returns the durable result it maintains.

In production the same job objects run on a fixed folder, started again on
each trigger or kept running; their checkpoints make every restart resume
exactly where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from streamviews.functions.times import as_interval, utc_date, width_micros
from streamviews.operators.windows import greatest_micros, instant
from streamviews.operators.frequency import lookup_columns
from streamviews.operators.timelines import current_pairs
from streamviews.plans.begin_end import pair_begins_ends
from streamviews.plans.machine_status import _last_per_minute
from streamviews.plans.time_events import TIME_EVENTS_ROW_IDS_SQL, add_row_ids, change_log_snapshot_from, row_id_column
from streamviews.plans.timed_ids import event_time_window, id_counts
from streamviews.plans.type_events import DEFAULT_LOOKUPS
from streamviews.operators.windows import trailing
from streamviews.sources.schemas import schema_of
from streamviews.sources.tables import read_stream
from streamviews.sources.workdir import new_run_dir
from streamviews.streaming.expiry import TrailingCountJob
from streamviews.streaming.intake import FileIntakeJob
from streamviews.streaming.jobs import (
    CountChangeExportJob,
    IdSuccessionJob,
    IngestJob,
    ProductQualityFeedJob,
    SigninAuditJob,
    StatusTimelineJob,
    TypeCountView,
    TypeCountsJob,
    TypeTopKView,
    UntypedIngestJob,
    WindowedLogJob,
)
from streamviews.streaming.shared_views import SharedViewsJob, view_records
from streamviews.streaming.storage import path_exists, run_to_end
from streamviews.streaming.totals import RunningTotalJob


# --------------------------------------------------------------------------- landing

def _ingest(spark, root, table) -> DataFrame:
    job = IngestJob(spark, new_run_dir(spark, f"ingest_{table}"), table)
    job.run(read_stream(spark, root, table))
    cols = [f.name for f in schema_of(table).fields] + ["arrival_date"]
    return job.log.read().select(*cols)


def ingest_status_events(spark: SparkSession, root: str) -> DataFrame:
    """Status events landed into the durable, copy-free log by arrival date."""
    return _ingest(spark, root, "status_events")


def ingest_product_checks(spark: SparkSession, root: str) -> DataFrame:
    """Product checks coerced to the declared types and landed into the log."""
    return _ingest(spark, root, "product_checks")


def land_untyped_records(spark: SparkSession, records: DataFrame, table: str) -> DataFrame:
    """A stream of text records typed, stamped on arrival and landed once."""
    job = UntypedIngestJob(spark, new_run_dir(spark, f"untyped_{table}"), table)
    job.run(records)
    return job.log.read().select(*schema_of(table).fieldNames())


def land_status_files(spark: SparkSession, files: str) -> DataFrame:
    """What became of each day's files of status events in a folder."""
    job = FileIntakeJob(spark, new_run_dir(spark, "status_files_log"), "status_events")
    job.take(files)
    return job.days()


# --------------------------------------------------------------------------- machine status

def _status_job(spark, root) -> StatusTimelineJob:
    job = StatusTimelineJob(spark, new_run_dir(spark, "status_timeline"))
    job.run(read_stream(spark, root, "status_events"))
    return job


def status_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """The durable change feed of the current-status view."""
    return _status_job(spark, root).feed()


def status_timeline_stream(spark: SparkSession, root: str) -> DataFrame:
    """Closed intervals appended as the stream's statuses change."""
    return _status_job(spark, root).intervals()


def current_status_change_export(spark: SparkSession, root: str) -> DataFrame:
    """Keyed insert records of every current-status change, with JSON."""
    return _status_job(spark, root).exported()


def current_status_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The keyed current-status table merged batch by batch."""
    return _status_job(spark, root).current()


# --------------------------------------------------------------------------- ids

def id_succession_stream(spark: SparkSession, root: str) -> DataFrame:
    """Periods each id was the newest, from three chained streaming stages."""
    job = IdSuccessionJob(spark, new_run_dir(spark, "id_succession"))
    job.run(read_stream(spark, root, "succession_ids"))
    return job.periods()


def _micros(spark: SparkSession, as_of, default: int | None) -> int | None:
    """``as_of`` in epoch microseconds, or the default where it is not given."""
    if as_of is None:
        return default
    return spark.range(1).select(F.unix_micros(F.lit(as_of).cast("timestamp"))).first()[0]


def recent_id_counts_stream(spark: SparkSession, root: str, width="24 hours", as_of=None) -> DataFrame:
    """Per-id counts over an event-time trailing window, maintained from a
    log partitioned by event date; records already too old on arrival are
    never stored."""
    w = as_interval(width)
    keep = F.col("event_timestamp") > F.col("arrival_timestamp") - F.lit(w)
    job = WindowedLogJob(spark, new_run_dir(spark, "recent_id_counts"), "timed_ids", keep=keep,
                         date_of=lambda: utc_date(F.col("event_timestamp")), date_column="event_date")
    job.run(read_stream(spark, root, "timed_ids"))
    as_of = _micros(spark, as_of, job.greatest_arrival())
    log = job.read(since_micros=None if as_of is None else as_of - width_micros(w))
    return id_counts(event_time_window(log, instant(as_of), w))


# --------------------------------------------------------------------------- types

def type_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Counts per type kept as a readable table across micro-batches."""
    job = TypeCountsJob(spark, new_run_dir(spark, "type_counts"))
    job.run(read_stream(spark, root, "type_events"))
    return job.current()


def type_counts_per_machine_stream(spark: SparkSession, root: str) -> DataFrame:
    """Counts per machine and type kept as a readable table, with row ids."""
    job = TypeCountsJob(spark, new_run_dir(spark, "machine_type_counts"), "time_events", ("machine_uuid", "type"))
    job.run(read_stream(spark, root, "time_events"))
    return job.current().select(row_id_column().alias("row_id"), "machine_uuid", "type", "count")


TYPE_COUNTS_PER_MACHINE_STREAM_SQL = f"""
SELECT row_id, machine_uuid, type, count(DISTINCT arrival_seq) AS count
FROM ({TIME_EVENTS_ROW_IDS_SQL}) GROUP BY ALL
"""


def type_views_fanout(spark: SparkSession, root: str, k: int = 3, lookups=DEFAULT_LOOKUPS) -> DataFrame:
    """One landed type stream feeding three independent views - counts,
    lookups of named types and a top-k sketch - each with its own progress.

    Returns the views side by side as ``(view_name, type, count, rank)``;
    the lookup view names each looked-up type with its count."""
    folder = new_run_dir(spark, "type_fanout")
    ingest = IngestJob(spark, f"{folder}/landed", "type_events")
    ingest.run(read_stream(spark, root, "type_events"))
    counts = TypeCountView(spark, f"{folder}/counts", ingest.log)
    lookup = TypeCountView(spark, f"{folder}/lookups", ingest.log)
    topk = TypeTopKView(spark, f"{folder}/topk", ingest.log)
    for view in (counts, lookup, topk):
        view.refresh()

    looked = lookup_columns(lookup.current(), "type", list(lookups))
    lookup_rows = looked.select(F.explode(F.array(*[
        F.struct(F.lit(v).alias("type"), F.col(f"freq_{i}").alias("count")) for i, v in enumerate(lookups, 1)
    ])).alias("r")).groupBy("r.type").agg(F.sum("r.count").cast("long").alias("count"))
    return (
        counts.current().select(F.lit("type_counts").alias("view_name"), "type", "count",
                                F.lit(None).cast("int").alias("rank"))
        .unionByName(lookup_rows.select(F.lit("type_lookups").alias("view_name"), "type", "count",
                                        F.lit(None).cast("int").alias("rank")))
        .unionByName(topk.top(k).select(F.lit("type_topk").alias("view_name"), "type", "count", "rank"))
    )


def shared_view_store(spark: SparkSession, root: str) -> DataFrame:
    """The current rows of three views from one table of JSON-like rows."""
    job = SharedViewsJob(spark, new_run_dir(spark, "shared_views"))
    job.run(view_records(*(read_stream(spark, root, t) for t in ("product_checks", "type_events", "status_events"))))
    return job.rows().select("view_name", "row_id", F.to_json("data").alias("data"), "updated_at")


# --------------------------------------------------------------------------- windows over logs

def last_status_per_minute_stream(spark: SparkSession, root: str, width="24 hours", as_of=None) -> DataFrame:
    """Last status per machine and event-time minute over the trailing
    arrivals, read from the landed log at the latest arrival."""
    w = as_interval(width)
    job = WindowedLogJob(spark, new_run_dir(spark, "last_status_per_minute"), "status_events")
    job.run(read_stream(spark, root, "status_events"))
    as_of = _micros(spark, as_of, job.greatest_arrival())
    log = job.read(since_micros=None if as_of is None else as_of - width_micros(w))
    return _last_per_minute(trailing(log, instant(as_of), w))


def begin_end_stream(spark: SparkSession, root: str) -> DataFrame:
    """Begins and ends landed by two streams; periods paired when read, so
    an open period is visible as soon as its begin has landed."""
    begins = WindowedLogJob(spark, new_run_dir(spark, "status_begins"), "status_begins")
    begins.run(read_stream(spark, root, "status_begins"))
    ends = WindowedLogJob(spark, new_run_dir(spark, "status_ends"), "status_ends")
    ends.run(read_stream(spark, root, "status_ends"))
    return pair_begins_ends(begins.read(), ends.read()).drop("correlation_id")


BOARD = """
SELECT m.machine, s.status, s.start, (unix_micros(timestamp '{as_of}') - unix_micros(s.start)) / 1e6 AS age_seconds,
       coalesce(r.records, 0) AS recent_events, coalesce(o.open_periods, 0) AS open_periods, o.open_since
FROM (SELECT machine FROM machine_current_status UNION SELECT machine FROM machine_open_periods) m
LEFT JOIN machine_current_status s ON s.machine <=> m.machine
LEFT JOIN machine_recent_activity r ON r.machine <=> m.machine
LEFT JOIN machine_open_periods o ON o.machine <=> m.machine
"""


def _name_machine_views(spark: SparkSession, root: str, width="24 hours", as_of=None) -> int | None:
    """Keep the logs of status events, begins and ends, and name three views
    of them at ``as_of`` for SQL: ``machine_current_status``,
    ``machine_recent_activity`` and ``machine_open_periods``.  Returns the
    instant in epoch microseconds."""
    jobs = [WindowedLogJob(spark, new_run_dir(spark, t), t) for t in ("status_events", "status_begins", "status_ends")]
    for job in jobs:
        job.run(read_stream(spark, root, job.table))
    as_of = _micros(spark, as_of, max((a for j in jobs if (a := j.greatest_arrival()) is not None), default=None))
    events, begins, ends = (j.read().where(F.col("arrival_timestamp") <= instant(as_of)) for j in jobs)
    recent = trailing(jobs[0].read(None if as_of is None else as_of - width_micros(as_interval(width))), instant(as_of), as_interval(width))
    ended = ends.select("correlation_id").distinct().withColumn("ended", F.lit(True))
    still_open = F.col("ended").isNull()
    current_pairs(events).createOrReplaceTempView("machine_current_status")
    recent.groupBy(F.col("machine_name").alias("machine")).agg(F.count("*").alias("records")).createOrReplaceTempView("machine_recent_activity")
    begins.join(ended, "correlation_id", "left").groupBy(F.col("machine_name").alias("machine")).agg(
        F.count_if(still_open).alias("open_periods"), F.min(F.when(still_open, F.col("event_timestamp"))).alias("open_since")
    ).createOrReplaceTempView("machine_open_periods")
    return as_of


def machine_board(spark: SparkSession, root: str, width="24 hours", as_of=None) -> DataFrame:
    """Per machine its current status and the age of it, recent events, and
    status periods without an end: one SQL query over named views."""
    at = _name_machine_views(spark, root, width, as_of)
    shown = spark.range(1).select(instant(at).cast("string")).first()[0]
    return spark.sql(BOARD.format(as_of=shown or "1970-01-01"))


def product_quality_feed_buckets(spark: SparkSession, root: str, width="10 seconds",
                                 bucket="5 seconds", as_of=None) -> DataFrame:
    """Bucketed good/bad counts folded from the trailing window's change
    feed up to ``as_of`` (default: the latest arrival)."""
    job = ProductQualityFeedJob(spark, new_run_dir(spark, "product_quality_feed"), width, bucket)
    job.run(read_stream(spark, root, "product_checks"))
    return job.view(_micros(spark, as_of, job.greatest_arrival()))


# --------------------------------------------------------------------------- exports with expiry

def _count_export_job(spark, root, width="1 minute") -> CountChangeExportJob:
    job = CountChangeExportJob(spark, new_run_dir(spark, "count_change_export"), width)
    job.run(read_stream(spark, root, "time_events"))
    return job


KEYED_EVENTS = StructType([StructField("row_id", StringType()), *schema_of("time_events").fields])


def forward_keyed_events(spark: SparkSession, events: DataFrame, folder: str) -> str:
    """Write every time event of a stream with its stable row id to a durable
    stream (a file sink with exactly-once commits); returns its path."""
    q = (
        add_row_ids(events)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .option("path", f"{folder}/keyed")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return f"{folder}/keyed"


def time_events_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every time event keyed by its stable row id, forwarded for later jobs."""
    keyed = forward_keyed_events(spark, read_stream(spark, root, "time_events"), new_run_dir(spark, "time_events_row_ids"))
    return spark.read.schema(KEYED_EVENTS).parquet(keyed) if path_exists(spark, keyed) else spark.createDataFrame([], KEYED_EVENTS)


def activity_bursts(spark: SparkSession, root: str, width="5 minutes") -> DataFrame:
    """Unbroken times in which a machine sent events of a type, each event
    counting for ``width``.  A second job reads the keyed stream that the
    first one forwards, and reports a burst once it has run out."""
    folder = new_run_dir(spark, "activity_bursts")
    keyed = forward_keyed_events(spark, read_stream(spark, root, "time_events"), folder)
    keys = StructType(KEYED_EVENTS.fields[1:3])
    job = TrailingCountJob(spark, f"{folder}/bursts", keys, width)
    last = greatest_micros(spark.read.schema(KEYED_EVENTS).parquet(keyed)) if path_exists(spark, keyed) else None
    if last is not None:
        job.tick(last + job.width + job.late + 1000)  # all bursts have ended by then; timers count in milliseconds
        job.run(spark.readStream.schema(KEYED_EVENTS).parquet(keyed))
    return job.bursts().select(row_id_column().alias("row_id"), "*")


def type_count_change_export(spark: SparkSession, root: str, width="1 minute", as_of=None) -> DataFrame:
    """The change table of the trailing count per machine and type up to
    ``as_of`` (default: the last expiry)."""
    return _count_export_job(spark, root, width).changes(_micros(spark, as_of, None))


def change_log_snapshot(spark: SparkSession, root: str, at=None) -> DataFrame:
    """Trailing one-minute counts at ``at`` (default: the last arrival),
    rebuilt by folding the exported change table."""
    job = _count_export_job(spark, root)
    return change_log_snapshot_from(job.changes(), instant(_micros(spark, at, greatest_micros(job.log.read()))))


def _signin_job(spark, root, width="1 minute") -> SigninAuditJob:
    job = SigninAuditJob(spark, new_run_dir(spark, "signin_audit"), width)
    job.run(read_stream(spark, root, "user_signins"))
    return job


def total_signins_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running total of sign-ins, kept in the state of a streaming aggregation."""
    job = RunningTotalJob(spark, new_run_dir(spark, "total_signins"), "user_signins")
    job.run(read_stream(spark, root, "user_signins"))
    return job.current()


def typed_user_signins_stream(spark: SparkSession, root: str) -> DataFrame:
    """The typed sign-in log landed by the audit job (invalid ids quarantined)."""
    return _signin_job(spark, root).typed()


def view_update_audit_log(spark: SparkSession, root: str, width="1 minute", as_of=None) -> DataFrame:
    """Audit rows of the recent-users and total-users views up to ``as_of``
    (default: the last expiry)."""
    return _signin_job(spark, root, width).audit(_micros(spark, as_of, None))


# --------------------------------------------------------------------------- result SQL
# The streams converge to the batch views over the same records.

INGEST_STATUS_EVENTS_SQL = """
SELECT DISTINCT machine_name, status, event_timestamp, arrival_timestamp, arrival_seq,
       CAST(arrival_timestamp AT TIME ZONE 'UTC' AS DATE) AS arrival_date
FROM status_events
"""

INGEST_PRODUCT_CHECKS_SQL = """
SELECT DISTINCT product_id, ok, arrival_timestamp, arrival_seq,
       CAST(arrival_timestamp AT TIME ZONE 'UTC' AS DATE) AS arrival_date
FROM product_checks
"""

CURRENT_STATUS_UPSERT_SQL = """
WITH d AS (SELECT DISTINCT * FROM status_events),
t AS (SELECT * FROM d WHERE event_timestamp IS NOT NULL),
m AS (SELECT *, max(event_timestamp) OVER (PARTITION BY machine_name ORDER BY arrival_timestamp, arrival_seq
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max FROM t),
r AS (SELECT * FROM m WHERE before_max IS NULL OR event_timestamp >= before_max),
l AS (SELECT *, lag(event_timestamp) OVER w AS p_ts, lag(status) OVER w AS p_status, row_number() OVER w AS rn
      FROM r WINDOW w AS (PARTITION BY machine_name ORDER BY arrival_timestamp, arrival_seq)),
changed AS (SELECT machine_name, max(arrival_timestamp) AS at FROM l
            WHERE rn = 1 OR NOT (p_ts IS NOT DISTINCT FROM event_timestamp AND p_status IS NOT DISTINCT FROM status)
            GROUP BY machine_name),
cur AS (SELECT machine_name, arg_max_null(status, (event_timestamp, arrival_timestamp, arrival_seq))
               FILTER (WHERE event_timestamp IS NOT NULL) AS status,
               max(event_timestamp) AS start, min(arrival_timestamp) AS first_at
        FROM d GROUP BY machine_name)
SELECT cur.machine_name AS machine, cur.status, cur.start, coalesce(changed.at, cur.first_at) AS updated_at
FROM cur LEFT JOIN changed ON cur.machine_name IS NOT DISTINCT FROM changed.machine_name
"""

ACTIVITY_BURSTS_SQL = f"""
WITH d AS (SELECT DISTINCT row_id, machine_uuid, type, arrival_timestamp AS t, arrival_seq FROM ({TIME_EVENTS_ROW_IDS_SQL})),
s AS (SELECT *, count(*) OVER (PARTITION BY machine_uuid, type ORDER BY t
                               RANGE BETWEEN INTERVAL '299.999999 seconds' PRECEDING AND CURRENT ROW) AS live,
             lag(t) OVER (PARTITION BY machine_uuid, type ORDER BY t, arrival_seq) AS before FROM d),
b AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR t > before + INTERVAL '5 minutes')
                OVER (PARTITION BY machine_uuid, type ORDER BY t, arrival_seq) AS burst FROM s)
SELECT row_id, machine_uuid, type, min(t) AS start, max(t) + INTERVAL '5 minutes' AS "end", count(*) AS events, max(live) AS peak
FROM b GROUP BY row_id, machine_uuid, type, burst
"""

MACHINE_BOARD_SQL = """
WITH t AS (SELECT max(a) AS now FROM (SELECT max(arrival_timestamp) AS a FROM status_events UNION ALL
           SELECT max(arrival_timestamp) FROM status_begins UNION ALL SELECT max(arrival_timestamp) FROM status_ends)),
e AS (SELECT DISTINCT * FROM status_events), b AS (SELECT DISTINCT * FROM status_begins),
s AS (SELECT machine_name, max(event_timestamp) AS start, count(*) FILTER (WHERE arrival_timestamp > now - INTERVAL '24 hours') AS recent,
             arg_max_null(status, (event_timestamp, arrival_timestamp, arrival_seq)) FILTER (WHERE event_timestamp IS NOT NULL) AS status
      FROM e, t GROUP BY machine_name),
o AS (SELECT machine_name, count(*) AS n, min(event_timestamp) AS since FROM b
      WHERE NOT EXISTS (SELECT 1 FROM status_ends WHERE status_ends.correlation_id = b.correlation_id) GROUP BY machine_name),
m AS (SELECT machine_name FROM e UNION SELECT machine_name FROM b)
SELECT m.machine_name AS machine, s.status, s.start, (epoch_us(now) - epoch_us(s.start)) / 1e6 AS age_seconds,
       coalesce(s.recent, 0) AS recent_events, coalesce(o.n, 0) AS open_periods, o.since AS open_since
FROM t, m LEFT JOIN s ON m.machine_name IS NOT DISTINCT FROM s.machine_name LEFT JOIN o ON m.machine_name IS NOT DISTINCT FROM o.machine_name
"""
