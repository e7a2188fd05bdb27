"""The rebuilt timeline does not depend on how hot machines are cut, and
both timelines add up."""

import os

from compare import assert_same, duck, rows_of_spark
from landed import at
from streamviews.plans.late_records import LATE_STATUS_CORRECTIONS_SQL, late_status_corrections
from streamviews.plans.machine_status import status_durations


def test_hot_machines_in_chunks(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    assert_same(late_status_corrections(spark, root, chunk_rows=50), duck(root), LATE_STATUS_CORRECTIONS_SQL)


def test_totals(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = late_status_corrections(spark, root).groupBy("machine").sum("live_seconds", "rebuilt_seconds").collect()
    live = {r.machine: r[1] for r in status_durations(spark, root).groupBy("machine").sum("duration").collect()}
    ev = spark.read.parquet(os.path.join(root, "status_events.parquet"))
    whole = {r[0]: r[1] for r in ev.where("event_timestamp is not null").groupBy("machine_name").agg(
        {"event_timestamp": "max"}).collect()}
    first = {r[0]: r[1] for r in ev.where("event_timestamp is not null").groupBy("machine_name").agg(
        {"event_timestamp": "min"}).collect()}
    for machine, live_seconds, rebuilt_seconds in rows:
        assert abs(live_seconds - live.get(machine, 0)) < 1e-3
        assert abs(rebuilt_seconds - (whole[machine] - first[machine]).total_seconds()) < 1e-3


def test_a_late_record_takes_its_place(spark, tables):
    """10 s of IDLE, of which the live timeline misses 4 s of SETUP told late."""
    tables("status_events", [("m", "IDLE", at(0)), ("m", "DONE", at(10)), ("m", "SETUP", at(6)), ("m", "LOST", None)])
    assert rows_of_spark(late_status_corrections(spark, tables.root)) == {
        ("m", "IDLE", 0, 10.0, 6.0): 1, ("m", "SETUP", 1, 0.0, 4.0): 1, ("m", "DONE", 0, 0.0, 0.0): 1}


def test_copies_are_removed_once(spark, tables):
    """Both timelines read the records without copies from a table of their own."""
    tables("status_events", [("m", "IDLE", at(0)), ("m", "DONE", at(10))])
    assert not [f for f in late_status_corrections(spark, tables.root).inputFiles() if tables.root in f]
