"""Trailing counts kept by timers: changes appear when they are due."""

import sys

import numpy as np
import pandas as pd
import pytest
from landed import at

from streamviews.plans.continuous import activity_bursts, time_events_row_ids
from streamviews.sources.schemas import schema_of
from streamviews.sources.tables import read_stream
from streamviews.streaming.expiry import TrailingCountJob, TrailingCounts, fold
from pyspark.sql.types import StructType

MACHINE = StructType([schema_of("time_events")["machine_uuid"]])
micros = lambda seconds: int((at(seconds) - at(0)).total_seconds() * 1e6) + 1_546_300_800_000_000


def events(tables, machines, arrivals, seqs):
    tables("time_events", [(m, "idle", 1, at(0)) for m in machines], [at(s) for s in arrivals], seqs)


def seen(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_delete_appears_only_once_it_is_due(spark, tables):
    events(tables, ["a", "a", "b", "a", None], [10, 12, 12, 12, 13], [1, 2, 3, 2, 4])
    run = lambda: TrailingCountJob(spark, tables.root + "/job", MACHINE, "10 seconds", late="0 seconds")
    job = run()
    job.run(read_stream(spark, tables.root, "time_events"))
    arrived = [("a", at(10), None, 1), ("a", at(12), 1, 2), ("b", at(12), None, 1), (None, at(13), None, 1)]
    assert seen(job.changes()) == sorted(arrived, key=repr)
    assert job.bursts().isEmpty()

    job = run()  # a restart, and no new input but the clock
    job.tick(micros(22))
    job.run(read_stream(spark, tables.root, "time_events"))
    expired = [("a", at(20), 2, 1), ("a", at(22), 1, None), ("b", at(22), 1, None)]
    assert seen(job.changes()) == sorted(arrived + expired, key=repr)
    assert seen(job.bursts()) == [("a", at(10), at(22), 2, 2), ("b", at(12), at(22), 1, 1)]


def test_fold_equals_counting_each_instant():
    draw = np.random.default_rng(2)
    for _ in range(50):
        times = np.sort(draw.integers(0, 60, draw.integers(1, 15)))
        changes = np.array([(t, 1, 1) for t in times] + [(t + 7, -1, 0) for t in times], np.int64)
        changes = changes[draw.permutation(len(changes))]
        cut = int(draw.integers(0, 70))
        live, rows = (0, 0, 0, 0), []
        for part in (changes[changes[:, 0] <= cut], changes[changes[:, 0] > cut]):
            if len(part):
                found, live = fold(part, live)
                rows += found.tolist()
        count = lambda t: int(((times <= t) & (times > t - 7)).sum())
        assert live == (0, 0, 0, 0)
        assert [r[:3] for r in rows] == [[t, count(t - 1), count(t)] for t in sorted(set(changes[:, 0].tolist()))]
        ends = [r for r in rows if r[4]]
        assert sum(r[4] for r in ends) == len(times)
        for end, _, _, since, events, peak in ends:
            inside = times[(times >= since) & (times < end)]
            assert events == len(inside) and peak == max(count(t) for t in inside) and end == inside.max() + 7


def test_fold_takes_no_more_steps_for_more_bursts():
    def steps(bursts):
        times, one = np.arange(bursts) * 10, np.ones(bursts, np.int64)
        changes = np.concatenate([np.stack([times, one, one], axis=1), np.stack([times + 7, -one, 0 * one], axis=1)])
        calls = []
        sys.setprofile(lambda frame, event, arg: calls.append(event))
        try:
            fold(changes, (0, 0, 0, 0))
        finally:
            sys.setprofile(None)
        return len(calls)

    assert steps(2000) == steps(20)


def test_a_record_that_comes_too_late_changes_nothing(spark, tables):
    run = lambda: TrailingCountJob(spark, tables.root + "/job", MACHINE, "10 seconds", late="5 seconds")
    for n, (machine, second) in enumerate([("a", 100), ("b", 90), ("b", 97)]):
        spark.createDataFrame([(machine, "idle", 1, at(0), at(second), n)], schema_of("time_events")).write.parquet(f"{tables.root}/in/part{n}")
        run().run(spark.readStream.schema(schema_of("time_events")).parquet(f"{tables.root}/in/*"))
    job = run()
    job.tick(micros(200))
    job.run(spark.readStream.schema(schema_of("time_events")).parquet(f"{tables.root}/in/*"))
    assert seen(job.bursts()) == [("a", at(100), at(110), 1, 1), ("b", at(97), at(107), 1, 1)]


def test_bursts_carry_the_row_id_of_their_events(spark, tables):
    events(tables, ["a", "a", None, "", None], [10, 12, 12, 12, 12], [1, 2, 3, 4, 3])
    ids = {(r.machine_uuid, r.row_id) for r in time_events_row_ids(spark, tables.root).collect()}
    assert len(ids) == 3
    assert {(r.machine_uuid, r.row_id) for r in activity_bursts(spark, tables.root).collect()} == ids


class Entries(dict):
    """A map or value state that counts how often its entries are used."""

    calls = 0

    def __getattribute__(self, name):
        if name in ("getValue", "updateValue", "removeKey"):
            Entries.calls += 1
        return super().__getattribute__(name)

    getValue, updateValue, removeKey = dict.get, dict.__setitem__, dict.__delitem__
    update = lambda self, value: self.__setitem__("value", value)
    get = lambda self: self.__getitem__("value") if self else None


class Handle:
    getMapState = getValueState = lambda self, *_: Entries()
    registerTimer = lambda self, at: None


class Clock:
    def __init__(self, millis):
        self.getCurrentWatermarkInMs = lambda: millis


def folded(batches, ticks):
    """What one key reports for batches of arrivals, each followed by a time."""
    state = TrailingCounts(7000, ["k"])
    state.init(Handle())
    out = []
    for arrived, now in zip(batches, ticks, strict=True):
        state.handleInputRows(("a",), iter([pd.DataFrame({"arrived": arrived, "records": 1})]), Clock(0))
        out += [tuple(r) for frame in state.handleExpiredTimer(("a",), Clock(now), None) for r in frame.itertuples(index=False)]
    return out


def test_a_quiet_key_needs_few_entries_however_long_it_lasts():
    Entries.calls = 0
    day = 86_400_000_000
    assert len(folded([np.arange(28) * day], [28 * day])) == 56
    assert Entries.calls <= 4


def test_entries_of_a_busy_key_do_not_change_its_counts(monkeypatch):
    arrived = np.random.default_rng(4).integers(20, 90, 600) * 1000
    parts = [arrived[:300], arrived[300:]]
    whole = folded(parts, [0, 200])
    monkeypatch.setattr("streamviews.streaming.expiry.PIECE", 20)
    assert folded(parts, [0, 200]) == whole
    early, late = arrived[arrived <= 50_000], arrived[arrived > 50_000]
    assert folded([early, late], [50, 200]) == whole
