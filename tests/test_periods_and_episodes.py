"""Periods, episodes and readings that span many records, on small tables
and with scans cut into small chunks."""

import os

import pytest

from compare import assert_same, duck
from landed import at
from streamviews.plans import begin_end, machine_status


@pytest.mark.parametrize("query,sql", [
    (machine_status.maintenance_episodes, machine_status.MAINTENANCE_EPISODES_SQL),
    (begin_end.merged_status_periods, begin_end.MERGED_STATUS_PERIODS_SQL),
    (begin_end.begin_status_check, begin_end.BEGIN_STATUS_CHECK_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_small_chunks_change_nothing(spark, data_dir, query, sql):
    root = os.path.join(data_dir, "sf0.001")
    assert_same(query(spark, root, chunk_rows=50), duck(root), sql)


def test_an_episode_lasts_from_the_first_need_to_the_next_production(spark, tables):
    need, make = "MAINTENANCE_NEEDED", "PRODUCING"
    tables("status_events", [
        ("a", make, at(0)), ("a", need, at(10)), ("a", "IDLE", at(20)), ("a", need, at(30)),
        ("a", make, at(5)),  # late: changes nothing
        ("a", make, at(40)), ("a", need, at(50)), (None, need, at(1)), ("b", need, None),
    ])
    got = machine_status.maintenance_episodes(spark, tables.root).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [("a", at(10), at(40), 30.0), ("a", at(50), None, None), (None, at(1), None, None)], key=str)


def test_periods_merge_through_chains_and_where_they_touch(spark, tables):
    times = [(0, 10), (2, 3), (9, 15), (15, 20), (21, 22), (30, 29)]
    tables("status_begins", [(str(i), "a", None, at(s)) for i, (s, _) in enumerate(times)])
    tables("status_ends", [(str(i), at(e)) for i, (_, e) in enumerate(times)])
    got = begin_end.merged_status_periods(spark, tables.root).collect()
    assert sorted(map(tuple, got), key=str) == [("a", None, at(0), at(20), 4), ("a", None, at(21), at(22), 1)]


def test_machines_keep_their_status_through_silent_hours(spark, tables):
    hour = 3600
    tables("status_events", [("a", "ON", at(0)), ("b", None, None), ("a", "OFF", at(9))],
           arrivals=[at(0), at(hour + 1), at(4 * hour)])
    got = {(r.hour, r.status): r.machines for r in machine_status.fleet_status_by_hour(spark, tables.root).collect()}
    assert got == {(at(h * hour), "ON"): 1 for h in range(4)} | {(at(h * hour), None): 1 for h in (2, 3, 4)} | {(at(4 * hour), "OFF"): 1}
