"""Continuous views read at a chosen time, and ties of the approximate top-k."""

import datetime as dt

import pytest
from landed import BASE, at
from test_streaming import rows_of_spark

from streamviews.plans import continuous, products, signins, time_events, timed_ids, type_events


def test_tied_types_rank_by_name(spark, tables):
    names = [f"E{i:03d}" for i in range(200)]
    tables("type_events", [(f"e{i}", n) for i, n in enumerate(reversed(names))])
    top = type_events.top_types_approx(spark, tables.root, k=3).orderBy("rank").collect()
    assert [r.type for r in top] == names[:3]


def test_clock_counts_records_without_event_time(spark, tables):
    day = dt.timedelta(days=1)
    arrivals = [BASE, BASE + 2 * day]
    tables("timed_ids", [(1, BASE), (2, None)], arrivals=arrivals)
    got = continuous.recent_id_counts_stream(spark, tables.root)
    assert rows_of_spark(got) == rows_of_spark(timed_ids.recent_id_counts_event_time(spark, tables.root))
    assert got.count() == 0


@pytest.mark.parametrize("seconds", [1, 4, 60])
def test_stream_views_at_a_time_equal_the_batch_views(spark, tables, seconds):
    tables("product_checks", [(str(i), i % 3 > 0) for i in range(12)])
    tables("timed_ids", [(i % 3, at(i)) for i in range(12)])
    tables("user_signins", [(str(i) if i % 4 else "x",) for i in range(12)])
    tables("time_events", [("m", "a", i, at(i)) for i in range(12)])
    pairs = [
        (continuous.view_update_audit_log, signins.view_update_audit_log),
        (continuous.type_count_change_export, time_events.type_count_change_export),
        (continuous.product_quality_feed_buckets, products.product_quality_buckets),
        (continuous.recent_id_counts_stream, timed_ids.recent_id_counts_event_time),
    ]
    for stream, batch in pairs:
        want = batch(spark, tables.root, as_of=at(seconds))
        assert rows_of_spark(stream(spark, tables.root, as_of=at(seconds))) == rows_of_spark(want)
