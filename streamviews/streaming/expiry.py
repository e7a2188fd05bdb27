"""Trailing counts whose changes appear when their time has come.

A trailing count changes in two ways: records arrive, and records grow too
old.  :class:`TrailingCountJob` keeps both as pending changes in the stream's
state store and has a timer wake it at the next one, so a count that expires
is reported without new input, and never before it is due.

Time is the watermark of the arrival stamps.  A quiet stream is moved on by
ticks: :meth:`TrailingCountJob.tick` records that an instant has passed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from streamviews.functions.times import as_interval, width_micros
from streamviews.operators.windows import instant
from streamviews.streaming.jobs import StreamJob
from streamviews.streaming.storage import append_batch, path_exists, read_appended

PIECE = 50_000  # pending changes kept in one entry of a key's state
GATHERED = 1_000_000  # changes taken in before they are added to the state
STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Counting rows, which only metrics show, looks up each key again before it is written or removed.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

NOTHING = (0, 0, 0, 0, b"", False)  # state of a key without records

_FEED = ("changed_at", "old_count", "new_count", "since", "events", "peak")


def fold(pending: np.ndarray, live: tuple[int, int, int, int]) -> tuple[np.ndarray, tuple[int, int, int, int]]:
    """Apply pending changes, rows of (instant, change, arrivals), to a count.

    ``live`` is the count with the start, records and greatest count of the
    unbroken time it has been above zero.  Returns one row of ``_FEED``
    values per instant, zero for none, and the count after the last one.
    """
    pending = pending[np.argsort(pending[:, 0], kind="stable")]
    first = np.flatnonzero(np.concatenate([[True], pending[1:, 0] != pending[:-1, 0]]))
    at = pending[first, 0]
    change, arrived = np.add.reduceat(pending[:, 1:], first, axis=0).T
    count, since, events, peak = live
    new = count + np.cumsum(change)
    old = np.concatenate([[count], new[:-1]])
    rows = np.stack([at, old, new, *np.zeros((3, len(at)), np.int64)], axis=1)
    ends = np.flatnonzero(new == 0)
    begins = np.concatenate([[0], ends + 1])
    begins = begins[begins < len(at)]  # the last time may still go on
    starts, totals, peaks = at[begins], np.add.reduceat(arrived, begins), np.maximum.reduceat(new, begins)
    if count:
        starts[0] = since
    totals[0] += events
    peaks[0] = max(peaks[0], peak)
    times = np.stack([starts, totals, peaks], axis=1)
    rows[ends, 3:] = times[: len(ends)]
    return rows, (int(new[-1]), *times[-1].tolist()) if new[-1] else (0, 0, 0, 0)


def _unpacked(changes: bytes) -> np.ndarray:
    return np.frombuffer(bytes(changes), np.int64).reshape(-1, 3)


def pieces(changes: np.ndarray, start: int) -> list[tuple[int, np.ndarray]]:
    """Changes cut by time into entries of about ``PIECE``, each with the
    instant it begins at, the first with ``start``.  An instant is never cut."""
    if len(changes) <= PIECE:
        return [(start, changes)]
    changes = changes[np.argsort(changes[:, 0], kind="stable")]
    cuts = np.unique(np.searchsorted(changes[:, 0], changes[PIECE // 2 :: PIECE // 2, 0]))
    cuts = cuts[cuts > 0]
    return list(zip([start, *changes[cuts, 0].tolist()], np.split(changes, cuts), strict=True))


class TrailingCounts(StatefulProcessor):
    """State of one key: the count with its pending changes in one value.

    A busy key has too many for that.  They are kept in a map then, packed by
    the time they are due, and one entry at a time is held in memory."""

    def __init__(self, width: int, keys: list[str]):
        self.width = width
        self.keys = keys

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getMapState("pending", "start long", "changes binary")
        self.live = handle.getValueState("live", "count long, since long, events long, peak long, changes binary, busy boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        due, found, held = None, [], 0
        for frame in rows:
            at, n = frame["arrived"].to_numpy(np.int64), frame["records"].to_numpy(np.int64)
            at, n = at[n > 0], n[n > 0]  # ticks bring no records
            if not len(at):
                continue
            found += [np.stack([at, n, n], axis=1), np.stack([at + self.width, -n, 0 * n], axis=1)]
            held += 2 * len(at)
            due = int(at.min()) if due is None else min(due, int(at.min()))
            if held >= GATHERED:
                self._add(np.concatenate(found))
                found, held = [], 0
        if found:
            self._add(np.concatenate(found))
        if due is not None:
            self._wake(due)
        return iter(())

    def _add(self, changes: np.ndarray) -> None:
        *live, held, busy = self.live.get() or NOTHING
        if not busy:
            changes = np.concatenate([_unpacked(held), changes])
            busy = len(changes) > PIECE
            self.live.update((*live, b"" if busy else changes.tobytes(), busy))
        if busy:
            self._add_to_map(changes)

    def _add_to_map(self, changes: np.ndarray) -> None:
        starts = sorted(s for (s,) in self.pending.keys())
        entry = np.searchsorted(np.array(starts, np.int64), changes[:, 0], side="right") - 1
        for i in np.unique(entry).tolist():
            more = changes[entry == i]
            if i >= 0:
                more = np.concatenate([_unpacked(self.pending.getValue((starts[i],))[0]), more])
            for start, piece in pieces(more, starts[i] if i >= 0 else int(more[:, 0].min())):
                self.pending.updateValue((start,), (piece.tobytes(),))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentWatermarkInMs() * 1000
        before = self.live.get()
        *live, held, busy = before or NOTHING
        starts = sorted(s for (s,) in self.pending.keys()) if busy else [0]
        done = 0
        for start in starts:
            if start > now:
                self._wake(start)
                break
            changes = _unpacked(self.pending.getValue((start,))[0] if busy else held)
            ahead = changes[:, 0] > now
            if not ahead.all():
                rows, live = fold(changes[~ahead], live)
                yield pd.DataFrame({**dict(zip(self.keys, key, strict=True)), **dict(zip(_FEED, rows.T, strict=True))})
            if ahead.any():
                held = changes[ahead].tobytes()
                self._wake(int(changes[ahead, 0].min()))
                if busy:
                    self.pending.updateValue((start,), (held,))
                    held = b""
                break
            done += 1
        if done == len(starts):
            if busy:
                self.pending.clear()
            held, busy = b"", False
        elif busy:
            for start in starts[:done]:
                self.pending.removeKey((start,))
        if live[0] or held or busy:
            self.live.update((*live, held, busy))
        elif before:
            self.live.clear()

    def _wake(self, micros: int) -> None:
        self.handle.registerTimer(-(-micros // 1000))


class TrailingCountJob(StreamJob):
    """Changes of the trailing count per key, each written once it is due.

    ``changes/`` has, per key and instant, the count before and after it.  A
    row that brings a count back to zero also tells since when the count was
    above zero, and the records and greatest count of that time.

    ``late``: how long after its arrival stamp a record may still be read by a
    later run; changes appear that much later.  What has been read by one run may come
    in any order.  Copies count once.
    """

    name = "trailing_counts"

    def __init__(self, spark: SparkSession, folder: str, keys: StructType, width="1 minute", late="1 minute"):
        super().__init__(spark, folder)
        self.keys = keys
        self.width = width_micros(as_interval(width))
        self.late = width_micros(as_interval(late))
        self.schema = StructType([*keys.fields, *(StructField(c, TimestampType() if c in ("changed_at", "since") else LongType()) for c in _FEED)])

    def tick(self, micros: int) -> None:
        """Let the stream know that ``micros`` (epoch) has passed.  The next
        run writes what is due by then."""
        self.spark.range(1).select(instant(micros).alias("arrival_timestamp")).write.mode("append").parquet(self.path("clock"))

    def run(self, source: DataFrame, timeout_seconds: float | None = None) -> None:
        names = self.keys.fieldNames()
        rows = source.select(*names, "arrival_timestamp", "arrival_seq").withColumn("records", F.lit(1))
        if not path_exists(self.spark, self.path("clock")):
            self.tick(0)
        ticks = self.spark.readStream.schema("arrival_timestamp timestamp").parquet(self.path("clock"))
        ticks = ticks.select(
            *(F.lit(None).cast(f.dataType).alias(f.name) for f in self.keys.fields), "arrival_timestamp", F.lit(None).cast("long").alias("arrival_seq"),
            F.lit(0).alias("records"),
        )
        once = rows.unionByName(ticks).withWatermark("arrival_timestamp", f"{self.late} microseconds").dropDuplicates(["arrival_timestamp", "arrival_seq"])
        # Late records are gone by now, so the stamp itself need not go to Python.
        changes = (
            once.select(*names, F.unix_micros("arrival_timestamp").alias("arrived"), "records")
            .groupBy(*names)
            .transformWithStateInPandas(
                TrailingCounts(self.width, names), StructType([*self.keys.fields, *(StructField(c, LongType()) for c in _FEED)]), "Append", "EventTime"
            )
        )
        before = {name: self.spark.conf.get(name, None) for name in STORE}
        try:
            for name, value in STORE.items():
                self.spark.conf.set(name, value)
            super().run(changes, timeout_seconds)
        finally:
            for name, value in before.items():
                if value is None:
                    self.spark.conf.unset(name)
                else:
                    self.spark.conf.set(name, value)

    def process(self, batch, batch_id):
        none_if_zero = lambda c: F.when(F.col(c) != 0, F.col(c))
        append_batch(
            batch.select(
                *self.keys.fieldNames(), F.timestamp_micros("changed_at").alias("changed_at"), none_if_zero("old_count").alias("old_count"),
                none_if_zero("new_count").alias("new_count"), F.timestamp_micros(F.when(F.col("events") > 0, F.col("since"))).alias("since"),
                none_if_zero("events").alias("events"), none_if_zero("peak").alias("peak"),
            ),
            self.path("changes"), batch_id,
        )

    def _written(self) -> DataFrame:
        return read_appended(self.spark, self.path("changes"), self.schema)

    def changes(self) -> DataFrame:
        """Every change of a count so far; NULL stands for no records."""
        return self._written().where(~F.col("old_count").eqNullSafe(F.col("new_count"))).drop("since", "events", "peak")

    def bursts(self) -> DataFrame:
        """The times a count was above zero, as far as they have ended."""
        return self._written().where(F.col("events").isNotNull()).select(
            *self.keys.fieldNames(), F.col("since").alias("start"), F.col("changed_at").alias("end"), "events", "peak"
        )
