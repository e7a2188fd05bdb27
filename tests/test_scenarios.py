"""Small scenarios with an explicit clock; results compared as multisets."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from landed import at
from streamviews.plans import (
    begin_end,
    machine_status,
    names,
    products,
    signins,
    succession,
    time_events,
    timed_ids,
    type_events,
)

D = dt.datetime


def rows(df, *cols):
    return Counter(tuple(r) for r in df.select(*cols).collect()) if cols else Counter(tuple(r) for r in df.collect())


# ---------------------------------------------------------------- product buckets (trailing window)

@pytest.mark.parametrize("as_of,want", [
    (7, {(at(0), 2, 2), (at(5), 0, 2)}),
    (12, {(at(0), 2, 0), (at(5), 0, 2)}),
    (16, set()),
])
def test_quality_buckets(spark, tables, as_of, want):
    tables("product_checks", [(str(i), ok) for i, ok in enumerate([False, False, True, True, False, False], 1)])
    got = products.product_quality_buckets(spark, tables.root, as_of=at(as_of), width="10 seconds", bucket="5 seconds")
    assert set(rows(got, "bucket_start", "oks", "noks")) == want


def test_null_verdict_keeps_its_bucket(spark, tables):
    tables("product_checks", [("1", None)])
    got = products.product_quality_buckets(spark, tables.root)
    assert rows(got, "oks", "noks") == Counter({(0, 0): 1})


# ---------------------------------------------------------------- count deltas

def test_count_deltas(spark, tables):
    tables("product_checks", [(str(i), ok) for i, ok in enumerate([False, False, True, True, False, False], 1)])
    assert rows(products.product_counts_by_ok(spark, tables.root)) == Counter({(False, 4): 1, (True, 2): 1})
    per_event = products.product_count_deltas_per_event(spark, tables.root)
    assert rows(per_event, "ok", "old_count", "new_count", "diff") == Counter([
        (False, None, 1, 1), (False, 1, 2, 1), (True, None, 1, 1), (True, 1, 2, 1),
        (False, 2, 3, 1), (False, 3, 4, 1)])


def test_count_deltas_one_batch(spark, tables):
    tables("product_checks", [(str(i), ok) for i, ok in enumerate([False, False, True, True, False, False], 1)],
           arrivals=[at(0)] * 6)
    got = products.product_count_deltas_per_batch(spark, tables.root)
    assert rows(got, "ok", "old_count", "new_count", "diff") == Counter([(False, None, 4, 4), (True, None, 2, 2)])


# ---------------------------------------------------------------- frequencies

def test_frequencies(spark, tables):
    tables("type_events", [(str(i), t) for i, t in enumerate("abbccc", 1)])
    assert rows(type_events.top_types_exact(spark, tables.root)) == Counter([(1, "c", 3), (2, "b", 2), (3, "a", 1)])
    assert rows(type_events.top_types_approx(spark, tables.root)) == Counter([(1, "c", 3), (2, "b", 2), (3, "a", 1)])
    look = type_events.type_frequency_lookup(spark, tables.root, values=["a", "b", "c"])
    assert rows(look) == Counter([("a", 1, 0, 0), ("b", 0, 2, 0), ("c", 0, 0, 3)])


# ---------------------------------------------------------------- change export with expiry

MACHINE = "4580077b-c0e1-56db-8e9c-ea47a8330d87"
PROCESS_ID = "f3b18d5ff77a9d263bc62b8e3569d82f"
OPERATOR_ID = "974ebcd339d9847a5662a7dc19628069"


def test_change_export_with_expiry(spark, tables):
    tables("time_events", [(MACHINE, t, 1000, None) for t in ["process"] * 4 + ["operator"]], arrivals=[at(0)] * 5)
    snap = time_events.trailing_type_counts(spark, tables.root, as_of=at(1))
    assert rows(snap) == Counter([(PROCESS_ID, MACHINE, "process", 4), (OPERATOR_ID, MACHINE, "operator", 1)])
    changes = time_events.type_count_change_export(spark, tables.root, as_of=at(61)).collect()
    ops = Counter((c.row_id, c.op, c.changed_at) for c in changes)
    assert ops == Counter([(PROCESS_ID, "I", at(0)), (OPERATOR_ID, "I", at(0)),
                           (PROCESS_ID, "D", at(60)), (OPERATOR_ID, "D", at(60))])
    for c in changes:
        if c.op == "D":
            assert c.data is None
        else:
            assert json.loads(c.data)["count"] in (4, 1)
    assert rows(time_events.change_log_snapshot_from(
        time_events.type_count_change_export(spark, tables.root), at(61))) == Counter()


def test_partial_expiry(spark, tables):
    tables("time_events", [("m", "x", 1, None)] * 2, arrivals=[at(0), at(30)])
    got = time_events.type_count_change_export(spark, tables.root, as_of=at(200))
    seq = [(r.op, json.loads(r.data)["count"] if r.data else None)
           for r in got.orderBy("changed_at").collect()]
    assert seq == [("I", 1), ("I", 2), ("I", 1), ("D", None)]


def test_null_key_is_a_live_group(spark, tables):
    tables("time_events", [("m", None, 1, None)])
    got = time_events.type_count_change_export(spark, tables.root, as_of=at(1))
    assert [r.op for r in got.collect()] == ["I"]


def test_json_snapshot(spark, tables):
    tables("time_events", [(MACHINE, t, 1000, at(i)) for i, t in
                           enumerate(["process"] * 4 + ["operator"], 1)])
    got = [json.loads(r.data) for r in time_events.trailing_type_counts_json(
        spark, tables.root, as_of=at(10), width="5 minutes").collect()]
    by_type = {d["type"]: d for d in got}
    assert by_type["process"]["count"] == 4
    assert by_type["process"]["last_modified"] == "2019-01-01T00:00:04.000000+00:00"
    assert by_type["operator"]["last_modified"] == "2019-01-01T00:00:05.000000+00:00"
    assert set(by_type["process"]) == {"row_id", "machine_uuid", "type", "count", "last_modified"}


# ---------------------------------------------------------------- per-minute last status

def test_last_status_per_minute(spark, tables):
    day = D(2019, 3, 12)
    evs = [("machine1", "PRODUCING", day.replace(hour=10, minute=9, second=1)),
           ("machine1", "MAINTENANCE_NEEDED", day.replace(hour=10, minute=9, second=2)),
           ("machine2", "MAINTENANCE_NEEDED", day.replace(hour=10, minute=9, second=3)),
           ("machine2", "PRODUCING", day.replace(hour=10, minute=9, second=4)),
           ("machine1", "MAINTENANCE_NEEDED", day.replace(hour=10, minute=11, second=1)),
           ("machine1", "NOT_PRODUCING", day.replace(hour=10, minute=11, second=2))]
    tables("status_events", evs, arrivals=[e[2] for e in evs])
    got = machine_status.last_status_per_minute(spark, tables.root, as_of=day.replace(hour=10, minute=12))
    assert rows(got) == Counter([
        (day.replace(hour=10, minute=9), "MAINTENANCE_NEEDED", "machine1"),
        (day.replace(hour=10, minute=9), "PRODUCING", "machine2"),
        (day.replace(hour=10, minute=11), "NOT_PRODUCING", "machine1")])


# ---------------------------------------------------------------- begin / end pairing

def test_begin_end_pairing(spark, tables):
    day = D(2019, 3, 12, 9)
    tables("status_begins", [
        ("1", "machine1", "PRODUCING", day.replace(minute=49, second=59, microsecond=386611)),
        ("2", "machine2", "MAINTENANCE_NEEDED", day.replace(minute=49, second=59, microsecond=408409)),
        ("3", "machine3", "PRODUCING", day.replace(minute=55, second=33, microsecond=781916)),
        (None, "machine4", "IDLE", day)])
    tables("status_ends", [
        ("1", day.replace(minute=50, second=6, microsecond=796336)),
        ("2", day.replace(minute=50, second=6, microsecond=818846)),
        ("2", day.replace(minute=51)),  # second end of one begin
        ("9", day)])  # an end with no begin
    got = begin_end.begin_end_intervals(spark, tables.root)
    assert rows(got) == Counter([
        ("machine1", "PRODUCING", day.replace(minute=49, second=59, microsecond=386611),
         day.replace(minute=50, second=6, microsecond=796336)),
        ("machine2", "MAINTENANCE_NEEDED", day.replace(minute=49, second=59, microsecond=408409),
         day.replace(minute=50, second=6, microsecond=818846)),
        ("machine2", "MAINTENANCE_NEEDED", day.replace(minute=49, second=59, microsecond=408409),
         day.replace(minute=51)),
        ("machine3", "PRODUCING", day.replace(minute=55, second=33, microsecond=781916), None),
        ("machine4", "IDLE", day, None)])
    assert [r.correlation_id for r in begin_end.orphan_status_ends(spark, tables.root).collect()] == ["9"]
    open_ = begin_end.open_begin_periods(spark, tables.root)
    assert sorted(r.machine_name for r in open_.collect()) == ["machine3", "machine4"]


# ---------------------------------------------------------------- flagship timeline

FLAGSHIP = [("machine1", "PRODUCING", "12:00"), ("machine1", "MAINTENANCE_NEEDED", "12:05"),
            ("machine2", "MAINTENANCE_NEEDED", "11:50"), ("machine2", "PRODUCING", "12:30"),
            ("machine2", "MAINTENANCE_NEEDED", "12:40"), ("machine2", "PRODUCING", "12:45")]


def _t(hhmm):
    h, m = hhmm.split(":")
    return D(2019, 1, 1, int(h), int(m))


def test_flagship_timeline(spark, tables):
    tables("status_events", [(m, s, _t(t)) for m, s, t in FLAGSHIP])
    now = D(2019, 3, 13, 13, 30, 52, 347554)
    cur = machine_status.current_machine_status(spark, tables.root)
    assert rows(cur) == Counter([("machine1", "MAINTENANCE_NEEDED", _t("12:05")), ("machine2", "PRODUCING", _t("12:45"))])
    closed = Counter([("machine1", "PRODUCING", 300.0), ("machine2", "MAINTENANCE_NEEDED", 2400.0),
                      ("machine2", "PRODUCING", 600.0), ("machine2", "MAINTENANCE_NEEDED", 300.0)])
    assert rows(machine_status.status_durations(spark, tables.root)) == closed
    allrows = machine_status.durations_with_open(spark, tables.root, as_of=now)
    got = Counter((m, s, round(d, 6)) for m, s, d in allrows.collect())
    assert got == Counter([("machine1", "PRODUCING", 300.0), ("machine1", "MAINTENANCE_NEEDED", 6139552.347554),
                           ("machine2", "MAINTENANCE_NEEDED", 2400.0), ("machine2", "PRODUCING", 600.0),
                           ("machine2", "MAINTENANCE_NEEDED", 300.0), ("machine2", "PRODUCING", 6137152.347554)])
    timeline = machine_status.timeline_with_open(spark, tables.root)
    assert sum(1 for r in timeline.collect() if r.end is None) == 2 and timeline.count() == 6


@pytest.mark.parametrize("events,closed,current", [
    # a tie goes to the later arrival; the earlier status gets a zero-length interval
    ([("x", "12:00"), ("y", "12:00")], [("x", "12:00", "12:00")], "y"),
    # a late event changes nothing
    ([("x", "12:00"), ("y", "12:10"), ("z", "12:05")], [("x", "12:00", "12:10")], "y"),
    # a repeated status with a newer time starts a new interval
    ([("x", "12:00"), ("x", "12:05"), ("x", "12:10")], [("x", "12:00", "12:05"), ("x", "12:05", "12:10")], "x"),
])
def test_timeline_edges(spark, tables, events, closed, current):
    tables("status_events", [("m", s, _t(t)) for s, t in events])
    got = machine_status.status_intervals(spark, tables.root)
    assert rows(got, "status", "start", "end") == Counter((s, _t(a), _t(b)) for s, a, b in closed)
    assert machine_status.current_machine_status(spark, tables.root).collect()[0].status == current


def test_exact_copy_emits_nothing(spark, tables):
    tables("status_events", [("m", "x", _t("12:00"))] * 2, seqs=[1, 1], arrivals=[at(1)] * 2)
    assert machine_status.status_intervals(spark, tables.root).count() == 0
    assert machine_status.machine_status_counts(spark, tables.root).collect()[0]["count"] == 1


def test_equal_stays_collapse_in_the_union(spark, tables):
    tables("status_events", [("m", "x", _t(t)) for t in ("12:00", "12:05", "12:10")])
    assert machine_status.status_durations(spark, tables.root).count() == 2
    got = machine_status.durations_with_open(spark, tables.root, as_of=_t("12:10"))
    assert rows(got) == Counter([("m", "x", 300.0), ("m", "x", 0.0)])
    totals = machine_status.status_time_totals(spark, tables.root, as_of=_t("12:15")).collect()[0]
    assert (totals.closed_intervals, totals.closed_seconds, totals.open_seconds, totals.total_seconds) == (
        2, 600.0, 300.0, 900.0)


# ---------------------------------------------------------------- global succession

def test_global_succession(spark, tables):
    ids = ["1", "2", "3", "4", "7", "8", "10", "11", "12"]
    tables("succession_ids", [(i,) for i in ids])
    assert rows(succession.newest_id(spark, tables.root)) == Counter([("12", at(9))])
    got = succession.id_succession_intervals(spark, tables.root)
    assert rows(got) == Counter((ids[i - 1], at(i), at(i + 1)) for i in range(1, 9))


# ---------------------------------------------------------------- name counts

@pytest.mark.parametrize("as_of,want", [
    (10, {("a", 3), ("b", 1), ("c", 1)}),
    (3603, {("a", 1), ("c", 1)}),
    (3605, set()),
])
def test_recent_name_counts(spark, tables, as_of, want):
    tables("name_updates", [(i, n) for i, n in enumerate("abaac", 1)])
    assert rows(names.name_counts_all(spark, tables.root)) == Counter([("a", 3), ("b", 1), ("c", 1)])
    assert set(rows(names.name_counts_recent(spark, tables.root, as_of=at(as_of)))) == want


# ---------------------------------------------------------------- sign-ins and audit

def test_audit_log(spark, tables):
    tables("user_signins", [("1",), ("2",), ("3",)])
    assert signins.total_signins(spark, tables.root).collect()[0]["count"] == 3
    got = signins.view_update_audit_log(spark, tables.root, as_of=at(63))
    assert Counter(r.view_name for r in got.collect()) == Counter({"recent_users": 6, "total_users": 3})
    assert rows(signins.recent_user_ids(spark, tables.root, as_of=at(10)), "user_id") == Counter([(1,), (2,), (3,)])
    assert signins.recent_user_ids(spark, tables.root, as_of=at(63)).count() == 0


def test_quarantine(spark, tables):
    # made-up ids for the test
    tables("user_signins", [("x",), (" 7",), (None,), ("3000000000",)])
    assert rows(signins.typed_user_signins(spark, tables.root), "user_id") == Counter([(7,), (None,)])
    assert rows(signins.user_id_quarantine(spark, tables.root), "user_id") == Counter([("x",), ("3000000000",)])


def test_empty_total(spark, tables):
    tables("user_signins", [])
    assert signins.total_signins(spark, tables.root).collect()[0]["count"] == 0


# ---------------------------------------------------------------- event-time window edge

def test_event_time_window_edge(spark, tables):
    now = D(2019, 4, 15, 10, 35, 25, 704635)
    tables("timed_ids", [(1, now - dt.timedelta(hours=23)), (1, now - dt.timedelta(hours=23, minutes=59))],
           arrivals=[now, now])
    got = timed_ids.recent_id_counts_event_time(spark, tables.root, as_of=now)
    assert rows(got) == Counter([(1, 2, D(2019, 4, 14, 11, 35, 25, 704635))])
    later = timed_ids.recent_id_counts_event_time(spark, tables.root, as_of=now + dt.timedelta(minutes=1))
    assert rows(later, "count") == Counter([(1,)])


# ---------------------------------------------------------------- transitions by arrival

def test_status_transitions(spark, tables):
    tables("status_events", [("a", s, None) for s in ["running", "stopped", "running", "servicing"]])
    got = machine_status.status_transitions(spark, tables.root)
    assert rows(got, "old_ts", "old_status", "new_ts", "new_status") == Counter([
        (None, None, at(1), "running"), (at(1), "running", at(2), "stopped"),
        (at(2), "stopped", at(3), "running"), (at(3), "running", at(4), "servicing")])
    cur = machine_status.current_status_by_arrival(spark, tables.root)
    assert rows(cur) == Counter([("a", at(4), "servicing")])


def test_bad_cast_raises(spark):
    with pytest.raises(PySparkException):
        spark.createDataFrame([("x",)], "u string").selectExpr("cast(u as int)").collect()
