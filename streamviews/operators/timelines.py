"""Status timelines built from events in arrival order.

Each key (a machine) holds a current pair ``(start, status)``.  Walking the
key's records in arrival order and skipping those without an event time, a
record replaces the pair when its event time is at least the current start;
late records change nothing.  Ties go to the later arrival.

The pair in force after a prefix of records is therefore the record with the
greatest ``(event_time, arrival_timestamp, arrival_seq)`` in that prefix, a
running maximum.  A record *replaces* when it is greater than the maximum of
the records before it, and it *emits* a change when it also differs from
that maximum in start or status.  An exact copy equals its twin, so it never
emits, and none of these operators needs copy removal.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamviews.functions.times import elapsed_seconds
from streamviews.operators.scans import CHUNK_ROWS, previous, running

ARRIVAL_ORDER = ["arrival_timestamp", "arrival_seq"]
PREV = "__prev"


def status_node(ts: str = "event_timestamp", status: str = "status") -> Column:
    """Ordering struct of a record: event time, then arrival order, carrying the status."""
    return F.struct(
        F.col(ts).alias("ts"),
        F.col("arrival_timestamp").alias("arrival_timestamp"),
        F.col("arrival_seq").alias("arrival_seq"),
        F.col(status).alias("status"),
    )


def status_changes(
    events: DataFrame,
    key: str = "machine_name",
    ts: str = "event_timestamp",
    status: str = "status",
    chunk_rows: int = CHUNK_ROWS,
    initial: DataFrame | None = None,
    keep_chunks: bool = False,
) -> DataFrame:
    """Records that set or change their key's current pair.

    Adds ``__prev``, the pair in force before the record (NULL for the key's
    first record).  ``initial`` holds pairs left by earlier input, with
    columns ``key`` and ``value`` (a struct like :func:`status_node`).
    ``keep_chunks`` is for a further scan of the changes in arrival order.
    """
    timed = events.where(F.col(ts).isNotNull())
    scanned = running(
        timed, [key], ARRIVAL_ORDER, status_node(ts, status), PREV,
        how="max", inclusive=False, chunk_rows=chunk_rows, initial=initial, keep_chunks=keep_chunks,
    )
    node = status_node(ts, status)
    prev = F.col(PREV)
    replaces = prev.isNull() | (node > prev)
    same_pair = prev["ts"].eqNullSafe(F.col(ts)) & prev["status"].eqNullSafe(F.col(status))
    return scanned.where(replaces & (prev.isNull() | ~same_pair))


def closed_intervals(changes: DataFrame, key: str = "machine_name", ts: str = "event_timestamp") -> DataFrame:
    """(machine, status, start, end) for each replaced pair."""
    prev = F.col(PREV)
    return changes.where(prev.isNotNull()).select(
        F.col(key).alias("machine"),
        prev["status"].alias("status"),
        prev["ts"].alias("start"),
        F.col(ts).alias("end"),
    )


def with_duration(intervals: DataFrame) -> DataFrame:
    return intervals.select("machine", "status", elapsed_seconds(F.col("start"), F.col("end")).alias("duration"))


def current_pairs(
    events: DataFrame,
    key: str = "machine_name",
    ts: str = "event_timestamp",
    status: str = "status",
) -> DataFrame:
    """One row per key: (machine, status, start) of the greatest event time,
    ties to the later arrival; NULL start and status if the key has no time.

    A grouped maximum with map-side partial aggregation, so a hot key costs
    no more than any other."""
    node = F.when(F.col(ts).isNotNull(), status_node(ts, status))
    return (
        events.groupBy(F.col(key).alias("machine"))
        .agg(F.max(node).alias("cur"))
        .select("machine", F.col("cur.status").alias("status"), F.col("cur.ts").alias("start"))
    )


def arrival_transitions(
    events: DataFrame,
    key: str,
    status: str,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Per key in arrival order, each record whose (arrival time, status)
    differs from the previous record's, with the previous pair (NULL for the
    first record).  Copies repeat their twin and emit nothing."""
    scanned = previous(events, [key], ARRIVAL_ORDER, [status], PREV, chunk_rows=chunk_rows)
    prev = F.col(PREV)
    same = prev["arrival_timestamp"].eqNullSafe(F.col("arrival_timestamp")) & prev[status].eqNullSafe(F.col(status))
    return scanned.where(prev.isNull() | ~same)


def succession(
    records: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    chunk_rows: int = CHUNK_ROWS,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Periods during which each value was the newest record (of its key, or
    of the whole stream when ``keys`` is empty).

    State after a record is (value, its arrival time); each change of state
    emits (previous value, previous time, new time)."""
    scanned = previous(records, list(keys), ARRIVAL_ORDER, [value], PREV,
                       chunk_rows=chunk_rows, initial=initial)
    prev = F.col(PREV)
    same = prev[value].eqNullSafe(F.col(value)) & prev["arrival_timestamp"].eqNullSafe(F.col("arrival_timestamp"))
    return scanned.where(prev.isNotNull() & ~same).select(
        *keys,
        prev[value].alias(value),
        prev["arrival_timestamp"].alias("start"),
        F.col("arrival_timestamp").alias("end"),
    )
