"""Micro-batch jobs.

Each job owns a folder: ``checkpoint/`` for the streaming query, and one
sub-folder per durable output.  ``run(source)`` processes everything
available and stops; running it again later continues from the checkpoint.

Files may bring records in any order.  Jobs whose outputs depend on arrival
order land all available records first and then walk the landed log
(:class:`OrderedJob`).  Views that change with the passage of time store each
record's expiry together with its arrival, and are read at a chosen ``as_of``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from streamviews.functions.rows import stable_row_id
from streamviews.functions.times import as_interval, floor_to_width, utc_date, width_micros
from streamviews.operators.windows import greatest_micros, instant
from streamviews.operators.feeds import signed_deltas, window_count_changes
from streamviews.operators.scans import CHUNK_ROWS, previous
from streamviews.operators.timelines import ARRIVAL_ORDER, PREV, status_changes, status_node
from streamviews.operators.export import change_records
from streamviews.operators.frequency import merge_sketches, sketch_top_k, top_k_sketch
from streamviews.plans.signins import audit_rows, quarantined_rows, typed_rows
from streamviews.plans.time_events import count_change_records
from streamviews.streaming.landing import EventLog, coerce_by_position, typed_by_position
from streamviews.streaming.storage import (
    BATCH,
    VersionedTable,
    append_batch,
    read_appended,
    run_to_end,
)
from streamviews.sources.schemas import schema_of

def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


def _columns(table: str, *names: str) -> StructType:
    src = schema_of(table)
    return StructType([src[n] for n in names])


STR, TS, LONG = StringType(), TimestampType(), LongType()
FEED_SCHEMA = _schema(("machine", STR), ("old_status", STR), ("old_start", TS), ("new_status", STR),
                      ("new_start", TS), ("seq", LONG), ("arrival_timestamp", TS))
CHANGES_SCHEMA = _schema(("view_name", STR), ("row_id", STR), ("op", STR), ("data", STR), ("changed_at", TS))
PERIODS_SCHEMA = _schema(("id", STR), ("start", TS), ("end", TS))
QUALITY_FEED_SCHEMA = _schema(("bucket_start", TS), ("t", TS), ("oks", LONG), ("noks", LONG), ("delta", LONG),
                              ("arrival_date", DateType()))
TYPED_SIGNIN_SCHEMA = _schema(("user_id", IntegerType()), ("arrival_timestamp", TS), ("arrival_seq", LONG))
QUARANTINE_SCHEMA = _schema(("user_id", STR), ("arrival_timestamp", TS), ("arrival_seq", LONG))


class StreamJob:
    """A ``foreachBatch`` job with its own folder and checkpoint."""

    name = "job"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, *parts: str) -> str:
        return os.path.join(self.folder, *parts)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def run(self, source: DataFrame, timeout_seconds: float | None = None) -> None:
        query = (
            source.writeStream.queryName(f"{self.name}_{os.path.basename(self.folder)}")
            .option("checkpointLocation", self.path("checkpoint"))
            .foreachBatch(self.process)
            .trigger(availableNow=True)
            .start()
        )
        run_to_end(query, timeout_seconds)


RUN_SCHEMA = _schema(("run", STR), ("lo", LONG), ("hi", LONG), ("state_at", LONG), ("batch", LONG))
ALWAYS = 2**62
NEVER = -ALWAYS


class OrderedJob(StreamJob):
    """Lands records in whatever order files bring them, then walks the
    landed log in arrival order.

    A walk starts at the earliest instant that has new records, writes its
    outputs and the state it ends with to folders of its own, and is then
    entered in the table of runs.  That entry hides what earlier runs wrote
    for the same or later instants, so records that land late correct the
    outputs, and a walk that was cut off leaves nothing visible.
    """

    state_schema: StructType

    def __init__(self, spark: SparkSession, folder: str, log: EventLog):
        super().__init__(spark, folder)
        self.log = log
        self.runs = VersionedTable(spark, self.path("runs"), RUN_SCHEMA)

    def process(self, batch, batch_id):
        self.log.land(batch.select(*self.log.row_schema.fieldNames()), batch_id)

    def run(self, source: DataFrame, timeout_seconds: float | None = None) -> None:
        super().run(source, timeout_seconds)
        self.walk()

    def walk(self) -> None:
        """Bring the outputs up to date with the landed log."""
        runs = self.runs.read().collect()
        landed = self.log.landed_after(max((r.batch for r in runs), default=-1))
        since, last, batch = landed.agg(
            F.unix_micros(F.min("arrival_timestamp")), F.unix_micros(F.max("arrival_timestamp")), F.max(BATCH)
        ).first()
        if since is None:
            return
        last = max(last, self.state_until(runs))
        run = uuid.uuid4().hex
        self.derive(run, since, last, runs)
        # A state that reaches into the new run's time lacks its records.
        kept = [
            (r.run, r.lo, min(r.hi, since - 1), r.state_at if r.state_at < since else NEVER, r.batch)
            for r in runs if r.lo < since
        ]
        self.runs.write(self.spark.createDataFrame([*kept, (run, since, ALWAYS, last, batch)], RUN_SCHEMA).coalesce(1), batch)

    def derive(self, run: str, since: int, last: int, runs: list) -> None:
        """Write the outputs of instants from ``since`` on."""
        raise NotImplementedError

    def write(self, df: DataFrame, output: str, run: str) -> DataFrame:
        """Write one run's rows of an output; returns the stored rows."""
        path = self.path(output, f"run={run}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def visible(self, output: str, schema: StructType, at: str) -> DataFrame:
        """The output's rows that no later run replaced; ``at`` names the
        column with a row's instant."""
        if not self.runs.versions():
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(StructType([*schema.fields, StructField("run", STR)])).parquet(self.path(output))
        return (
            rows.join(self.runs.read().select("run", "lo", "hi"), "run")
            .where(F.unix_micros(at).between(F.col("lo"), F.col("hi")))
            .select(*schema.fieldNames())
        )

    @staticmethod
    def state_until(runs: list) -> int:
        """The latest arrival that earlier runs took in."""
        return max((r.state_at for r in runs), default=NEVER)

    def stored_state(self, since: int, runs: list) -> tuple[DataFrame, int]:
        """The newest stored state from before ``since`` and the instant up
        to which it holds."""
        known = max((r for r in runs if NEVER < r.state_at < since), key=lambda r: r.state_at, default=None)
        if known is None:
            return self.spark.createDataFrame([], self.state_schema), NEVER
        return self.spark.read.schema(self.state_schema).parquet(self.path("state", f"run={known.run}")), known.state_at

    def between(self, after: int, before: int | None = None) -> DataFrame:
        """Landed records that arrived after one instant and before another."""
        rows = self.log.read()
        if after > NEVER:
            rows = rows.where((F.col("arrival_date") >= utc_date(instant(after))) & (F.col("arrival_timestamp") > instant(after)))
        return rows if before is None else rows.where(F.col("arrival_timestamp") < instant(before))


# --------------------------------------------------------------------------- landing

class IngestJob(StreamJob):
    """Land a raw stream into its typed event log, partitioned by arrival
    date and free of copies.  Records that do not fit the declared schema
    (missing arrival columns, values that cannot be coerced) are set aside
    in ``rejects``."""

    name = "ingest"

    def __init__(self, spark, folder, table: str):
        super().__init__(spark, folder)
        self.schema = schema_of(table)
        self.log = EventLog(spark, self.path("log"), self.schema)

    def process(self, batch, batch_id):
        typed, unfit = coerce_by_position(batch, self.schema)
        unfit = unfit | F.col("arrival_seq").isNull() | F.col("arrival_timestamp").isNull()
        append_batch(typed.where(unfit).drop("__unfit"), self.path("rejects"), batch_id)
        self.log.land(typed.where(~unfit).drop("__unfit"), batch_id)


class UntypedIngestJob(StreamJob):
    """Land records that come as text and without an arrival time.

    The source gives the table's own columns in their declared order, then
    the record's number.  Each micro-batch has one arrival stamp, stored
    before anything lands, so a batch that runs again keeps it; a record that
    is delivered again keeps its first stamp.  Records that do not fit, or
    have no number, are set aside whole."""

    name = "untyped_ingest"

    def __init__(self, spark, folder, table: str, longest: int = 255):
        super().__init__(spark, folder)
        full = schema_of(table)
        self.schema = StructType([f for f in full.fields if f.name != "arrival_timestamp"])
        self.longest = longest
        self.log = EventLog(spark, self.path("log"), full)
        self.stamps = VersionedTable(spark, self.path("stamps"), _schema(("micros", LONG)))

    def stamp(self, batch_id: int) -> int:
        """When the batch first ran, in microseconds since the epoch."""
        if batch_id not in self.stamps.versions():
            now = self.spark.range(1).select(F.unix_micros(F.current_timestamp()).alias("micros"))
            self.stamps.write(now, batch_id)
        return self.stamps.read(before=batch_id + 1).first()[0]

    def process(self, batch, batch_id):
        arrived = instant(self.stamp(batch_id))
        batch = batch.toDF(*self.schema.fieldNames())
        typed, unfit = typed_by_position(batch, self.schema, self.longest)
        unfit = unfit | F.col("arrival_seq").isNull()
        append_batch(batch.where(unfit), self.path("rejects"), batch_id)
        rows = self.log.unseen(batch.where(~unfit).select(*typed), batch_id)
        self.log.land(rows.withColumn("arrival_timestamp", arrived).select(*self.log.row_schema.fieldNames()), batch_id)

    def rejected(self) -> DataFrame:
        """Records set aside, as they came, each once."""
        texts = [StructField(f.name, STR) for f in self.schema.fields[:-1]]
        return read_appended(self.spark, self.path("rejects"), StructType([*texts, self.schema.fields[-1]])).distinct()


# --------------------------------------------------------------------------- machine status

PAIR_STATE = StructType([
    StructField("machine_name", StringType()),
    StructField("value", StructType([
        StructField("ts", TimestampType()),
        StructField("arrival_timestamp", TimestampType()),
        StructField("arrival_seq", LongType()),
        StructField("status", StringType()),
    ])),
    StructField("updated_at", TimestampType()),
])


class StatusTimelineJob(OrderedJob):
    """Current status per machine, its change feed, closed intervals and
    exported change records.

    The state holds each machine's current pair.  A walk starts with the
    state as the starting pair of every machine (the same ordered scan as the
    batch timeline), so the feed does not depend on how files and
    micro-batches cut the input."""

    name = "status_timeline"
    state_schema = PAIR_STATE

    def __init__(self, spark, folder, chunk_rows: int = CHUNK_ROWS):
        super().__init__(spark, folder, EventLog(spark, os.path.join(folder, "log"), schema_of("status_events")))
        self.chunk_rows = chunk_rows

    def derive(self, run, since, last, runs):
        state, upto = self.stored_state(since, runs)
        if upto < self.state_until(runs):
            earlier = self.between(upto, since)
            told = self._feed().where((F.unix_micros("arrival_timestamp") > upto) & (F.unix_micros("arrival_timestamp") < since))
            state = self._merged(state, earlier, told, "latest_before", run)
        events = self.between(since - 1)
        changes = status_changes(events, initial=state.select("machine_name", "value"), chunk_rows=self.chunk_rows)
        prev = F.col(PREV)
        feed = changes.select(
            F.col("machine_name").alias("machine"),
            prev["status"].alias("old_status"), prev["ts"].alias("old_start"),
            F.col("status").alias("new_status"), F.col("event_timestamp").alias("new_start"),
            F.col("arrival_seq").alias("seq"), "arrival_timestamp",
        )
        told = self.write(feed, "feed", run)
        self.write(self._merged(state, events, told, "latest", run), "state", run)

    def _merged(self, old: DataFrame, events: DataFrame, feed: DataFrame, output: str, run: str) -> DataFrame:
        """The state after further events and their changes: the last pair
        per machine, and the last arrival stamp whose records left the
        machine with another pair than before.

        A change to a later start always leaves another pair.  So only changes
        to the latest start are compared as a whole, and Spark need not sort
        all of them by machine.  The latest starts are stored first: Spark then
        knows how small that table is, and joins it without shuffling the
        changes."""
        latest = self.write(
            events.groupBy("machine_name").agg(F.max("event_timestamp").alias("start"), F.min("arrival_timestamp").alias("first_arrival")),
            output, run,
        )
        recent = feed.join(latest, F.col("machine").eqNullSafe(F.col("machine_name")) & (F.col("new_start") == F.col("start")))
        pair = lambda side: F.struct(F.col(f"{side}_status").alias("s"), F.col(f"{side}_start").alias("t"))
        changed = (
            recent.groupBy("machine_name", "arrival_timestamp")
            .agg(F.min_by(pair("old"), "seq").alias("old"), F.max_by(pair("new"), "seq").alias("new"), F.max("seq").alias("arrival_seq"))
            .groupBy("machine_name")
            .agg(F.max(F.struct(F.col("new.t").alias("ts"), "arrival_timestamp", "arrival_seq", F.col("new.s").alias("status"))).alias("value"),
                 F.max(F.when(~F.col("old").eqNullSafe(F.col("new")), F.col("arrival_timestamp"))).alias("changed_at"))
        )
        return (
            old.unionByName(latest.drop("start"), allowMissingColumns=True).unionByName(changed, allowMissingColumns=True)
            .groupBy("machine_name")
            .agg(F.max("value").alias("value"),
                 F.coalesce(F.max("changed_at"), F.max("updated_at"), F.min("first_arrival")).alias("updated_at"))
        )

    def _feed(self) -> DataFrame:
        return self.visible("feed", FEED_SCHEMA, "arrival_timestamp")

    def feed(self) -> DataFrame:
        return self._feed().drop("arrival_timestamp")

    def intervals(self) -> DataFrame:
        return self.feed().where(F.col("old_start").isNotNull()).select(
            "machine", F.col("old_status").alias("status"), F.col("old_start").alias("start"),
            F.col("new_start").alias("end"),
        )

    def current(self) -> DataFrame:
        state, _ = self.stored_state(ALWAYS, self.runs.read().collect())
        return state.select(
            F.col("machine_name").alias("machine"), F.col("value.status").alias("status"),
            F.col("value.ts").alias("start"), "updated_at",
        )

    def exported(self) -> DataFrame:
        """Keyed insert records of all changes, with JSON payloads."""
        return self.feed().select(
            *change_records(
                "current_status",
                stable_row_id(F.col("machine")),
                F.lit(True),
                F.struct(F.col("machine"), F.col("new_status").alias("status"), F.col("new_start").alias("start")),
            ),
            "seq",
        )


# --------------------------------------------------------------------------- id succession

NEWEST_STATE = StructType([
    StructField("value", StructType([
        StructField("arrival_timestamp", TimestampType()),
        StructField("arrival_seq", LongType()),
        StructField("id", StringType()),
    ])),
])


class IdSuccessionJob(OrderedJob):
    """Three chained stages, each consuming the durable output of the one
    before: (1) keep every record in the rows log, (2) track the newest
    record of the whole stream and publish its change feed, (3) turn that
    feed into the periods each id was newest."""

    name = "id_succession"
    state_schema = NEWEST_STATE

    def __init__(self, spark, folder, chunk_rows: int = CHUNK_ROWS):
        super().__init__(spark, folder, EventLog(spark, os.path.join(folder, "rows"), schema_of("succession_ids")))
        self.chunk_rows = chunk_rows

    def derive(self, run, since, last, runs):
        stored, upto = self.stored_state(since, runs)
        newest = F.max(F.struct("arrival_timestamp", "arrival_seq", "id")).alias("value")
        greatest = lambda values: values.agg(F.max("value").alias("value")).where(F.col("value").isNotNull())
        state = greatest(stored.unionByName(self.between(upto, since).agg(newest)))
        rows = self.between(since - 1)
        scanned = previous(rows.select("id", *ARRIVAL_ORDER), [], ARRIVAL_ORDER, ["id"], PREV,
                           initial=state, chunk_rows=self.chunk_rows)
        prev = F.col(PREV)
        same = prev["id"].eqNullSafe(F.col("id")) & prev["arrival_timestamp"].eqNullSafe(F.col("arrival_timestamp"))
        feed = self.write(scanned.where(prev.isNull() | ~same).select(
            prev["id"].alias("old_id"), prev["arrival_timestamp"].alias("old_ts"),
            F.col("id").alias("new_id"), F.col("arrival_timestamp").alias("new_ts"), F.col("arrival_seq").alias("seq"),
        ), "feed", run)
        self.write(feed.where(F.col("old_ts").isNotNull()).select(
            F.col("old_id").alias("id"), F.col("old_ts").alias("start"), F.col("new_ts").alias("end")
        ), "periods", run)
        self.write(greatest(state.unionByName(rows.agg(newest))), "state", run)

    def periods(self) -> DataFrame:
        return self.visible("periods", PERIODS_SCHEMA, "end")


# --------------------------------------------------------------------------- type counts

COUNT_STATE = StructType([StructField("type", StringType()), StructField("count", LongType())])


class TypeCountsJob(StreamJob):
    """Exact counts per type, or per other ``keys`` of a table, kept readable
    as a table and exact across restarts and redelivered copies (copies are
    dropped when landing)."""

    name = "type_counts"

    def __init__(self, spark, folder, table: str = "type_events", keys: tuple[str, ...] = ("type",)):
        super().__init__(spark, folder)
        self.keys = keys
        self.log = EventLog(spark, self.path("log"), schema_of(table))
        self.counts = VersionedTable(spark, self.path("counts"), StructType([*_columns(table, *keys), StructField("count", LONG)]))

    def process(self, batch, batch_id):
        rows = self.log.land(batch.select(*self.log.row_schema.fieldNames()), batch_id)
        fresh = rows.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("count"))
        merged = self.counts.read(before=batch_id).unionByName(fresh).groupBy(*self.keys).agg(
            F.sum("count").cast("long").alias("count"))
        self.counts.write(merged, batch_id)

    def current(self) -> DataFrame:
        return self.counts.read()


SKETCH_STATE_TRACKED = 10_000

# Stored form of a frequent-items sketch of strings.
SKETCH_SCHEMA = StructType([StructField("sketch", StructType([
    StructField("sketch", BinaryType(), False),
    StructField("maxItemsTracked", IntegerType(), False),
    StructField("itemDataType", StringType()),
    StructField("itemDataTypeDDL", StringType(), False),
]))])


class LogView:
    """A table kept up with a landed log that other views read too.

    Its version number is the last landed batch it took.  A batch that a
    replay of the landing job writes again is therefore not taken twice."""

    def __init__(self, spark: SparkSession, folder: str, log: EventLog, schema: StructType):
        self.log = log
        self.table = VersionedTable(spark, folder, schema)

    def merge(self, old: DataFrame, fresh: DataFrame) -> DataFrame:
        raise NotImplementedError

    def refresh(self) -> None:
        fresh = self.log.landed_after(max(self.table.versions(), default=-1))
        batch = fresh.agg(F.max(BATCH)).first()[0]
        if batch is not None:
            self.table.write(self.merge(self.table.read(), fresh), batch)

    def current(self) -> DataFrame:
        return self.table.read()


class TypeCountView(LogView):
    """Exact counts per type."""

    def __init__(self, spark, folder, log):
        super().__init__(spark, folder, log, COUNT_STATE)

    def merge(self, old, fresh):
        counts = fresh.groupBy("type").agg(F.count(F.lit(1)).alias("count"))
        return old.unionByName(counts).groupBy("type").agg(F.sum("count").cast("long").alias("count"))


class TypeTopKView(LogView):
    """A mergeable top-k sketch of the types."""

    def __init__(self, spark, folder, log, tracked: int = SKETCH_STATE_TRACKED):
        super().__init__(spark, folder, log, SKETCH_SCHEMA)
        self.tracked = tracked

    def merge(self, old, fresh):
        return merge_sketches(old.unionByName(top_k_sketch(fresh, "type", self.tracked)), self.tracked)

    def top(self, k: int) -> DataFrame:
        return sketch_top_k(self.current(), "type", k)


# --------------------------------------------------------------------------- trailing views read from logs

class WindowedLogJob(StreamJob):
    """Lands a stream into a date-partitioned log; trailing views are read
    from the log at any ``as_of``, pruned to the date partitions the window
    can touch, so rows age out with no new input.  An optional filter drops
    records that can never enter the view (for example, records whose event
    time is already older than the window when they arrive)."""

    name = "windowed_log"

    def __init__(self, spark, folder, table: str, keep=None, date_of=None, date_column="arrival_date"):
        super().__init__(spark, folder)
        self.table = table
        self.keep = keep
        self.log = EventLog(spark, self.path("log"), schema_of(table), date_of=date_of, date_column=date_column)

    def process(self, batch, batch_id):
        # The clock counts all arrivals, those the filter drops included.
        append_batch(batch.agg(F.max("arrival_timestamp").alias("arrival_timestamp")), self.path("clock"), batch_id)
        rows = batch if self.keep is None else batch.where(self.keep)
        self.log.land(rows, batch_id)

    def read(self, since_micros: int | None = None) -> DataFrame:
        """The log; with ``since_micros``, only date partitions on or after
        that instant's UTC date are listed and read."""
        df = self.log.read()
        if since_micros is not None:
            df = df.where(F.col(self.log.date_column) >= utc_date(instant(since_micros)))
        return df

    def greatest_arrival(self) -> int | None:
        clock = StructType([StructField("arrival_timestamp", TimestampType())])
        return greatest_micros(read_appended(self.spark, self.path("clock"), clock))


class ProductQualityFeedJob(StreamJob):
    """Bucketed good/bad counts maintained from the change feed of the
    trailing window: each landed check publishes +1 at arrival and -1 at
    expiry for its bucket; the view at ``as_of`` folds the feed up to it."""

    name = "product_quality_feed"

    def __init__(self, spark, folder, width="10 seconds", bucket="5 seconds"):
        super().__init__(spark, folder)
        self.width = as_interval(width)
        self.bucket = as_interval(bucket)
        self.log = EventLog(spark, self.path("log"), schema_of("product_checks"))

    def process(self, batch, batch_id):
        rows = self.log.land(batch.select("product_id", "ok", "arrival_timestamp", "arrival_seq"), batch_id)
        keyed = rows.withColumn("bucket_start", floor_to_width(F.col("arrival_timestamp"), self.bucket)) \
            .withColumn("arrival_date", utc_date(F.col("arrival_timestamp")))
        deltas = signed_deltas(
            keyed, ["bucket_start", "arrival_date"], self.width,
            measures={"oks": F.when(F.col("ok"), 1).otherwise(0), "noks": F.when(~F.col("ok"), 1).otherwise(0)},
        )
        append_batch(deltas, self.path("feed"), batch_id, partition_by=("arrival_date",))

    def greatest_arrival(self) -> int | None:
        return greatest_micros(self.log.read())

    def view(self, as_of_micros: int | None) -> DataFrame:
        """The bucket counts at ``as_of``: the feed folded up to it.  Records
        that arrived before ``as_of - width`` have both their +1 and -1 in
        that fold and cancel, so only recent date partitions are read."""
        if as_of_micros is None:
            return self.spark.createDataFrame([], "bucket_start timestamp, oks bigint, noks bigint")
        since = instant(as_of_micros - width_micros(self.width))
        feed = read_appended(self.spark, self.path("feed"), QUALITY_FEED_SCHEMA).where(
            (F.col("arrival_date") >= utc_date(since)) & (F.col("t") <= instant(as_of_micros))
        )
        return (
            feed.groupBy("bucket_start")
            .agg(F.sum("oks").alias("oks"), F.sum("noks").alias("noks"), F.sum("delta").alias("rows"))
            .where(F.col("rows") > 0)
            .select("bucket_start", F.col("oks").cast("long"), F.col("noks").cast("long"))
        )


# --------------------------------------------------------------------------- change export with expiry

class CountChangeExportJob(OrderedJob):
    """Export each change of the trailing count per machine and type as
    insert/delete records.  Expiries that lie ahead are stored with the
    arrivals; reading the table at ``as_of`` shows those that are due."""

    name = "count_change_export"
    KEYS = ["machine_uuid", "type"]

    def __init__(self, spark, folder, width="1 minute"):
        super().__init__(spark, folder, EventLog(spark, os.path.join(folder, "log"), _columns(
            "time_events", *self.KEYS, "arrival_timestamp", "arrival_seq")))
        self.width = as_interval(width)

    def derive(self, run, since, last, runs):
        # A count at ``since`` or later depends on records of one width before it.
        width = width_micros(self.width)
        records = self.between(since - width - 1).select(*self.KEYS, "arrival_timestamp")
        changes = window_count_changes(records, self.KEYS, self.width, instant(last + width))
        self.write(count_change_records(changes.where(F.col("t") >= instant(since))), "changes", run)

    def changes(self, as_of_micros: int | None = None) -> DataFrame:
        """The changes up to ``as_of``; without one, all that are stored."""
        rows = self.visible("changes", CHANGES_SCHEMA, "changed_at")
        return rows if as_of_micros is None else rows.where(F.col("changed_at") <= instant(as_of_micros))


# --------------------------------------------------------------------------- sign-ins and audit log

AUDIT_SCHEMA = StructType([StructField("view_name", StringType()), StructField("updated_at", TimestampType())])


class SigninAuditJob(StreamJob):
    """Land sign-ins; append valid rows to the typed log and invalid ones to
    the quarantine; log every change of the ``recent_users`` (trailing
    window of valid sign-ins) and ``total_users`` (count of all) views.  Each
    record's expiry is logged with its arrival, so neither depends on the
    order of files; reading the log at ``as_of`` shows the changes due."""

    name = "signin_audit"

    def __init__(self, spark, folder, width="1 minute"):
        super().__init__(spark, folder)
        self.width = as_interval(width)
        self.log = EventLog(spark, self.path("log"), schema_of("user_signins"))

    def process(self, batch, batch_id):
        rows = self.log.land(batch.select("user_id", "arrival_timestamp", "arrival_seq"), batch_id)
        append_batch(typed_rows(rows), self.path("typed"), batch_id)
        append_batch(quarantined_rows(rows), self.path("quarantine"), batch_id)
        append_batch(audit_rows(rows, self.width), self.path("audit"), batch_id)

    def typed(self) -> DataFrame:
        return read_appended(self.spark, self.path("typed"), TYPED_SIGNIN_SCHEMA)

    def quarantine(self) -> DataFrame:
        return read_appended(self.spark, self.path("quarantine"), QUARANTINE_SCHEMA)

    def audit(self, as_of_micros: int | None = None) -> DataFrame:
        """The audit log up to ``as_of``; without one, all that is stored."""
        rows = read_appended(self.spark, self.path("audit"), AUDIT_SCHEMA)
        return rows if as_of_micros is None else rows.where(F.col("updated_at") <= instant(as_of_micros))
