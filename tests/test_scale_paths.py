"""The plans keep their scale properties: hot keys are cut into chunks
automatically and still give exact results; window bounds reach the scan."""

import os

import pytest

from compare import assert_same, duck
from streamviews.plans import machine_status, products, succession, time_events


@pytest.mark.parametrize("fn,sql", [
    (machine_status.status_intervals, machine_status.STATUS_INTERVALS_SQL),
    (machine_status.status_transitions, machine_status.STATUS_TRANSITIONS_SQL),
    (products.product_count_deltas_per_event, products.PRODUCT_COUNT_DELTAS_PER_EVENT_SQL),
    (succession.id_succession_intervals, succession.ID_SUCCESSION_INTERVALS_SQL),
    (time_events.trailing_machine_count_feed, time_events.TRAILING_MACHINE_COUNT_FEED_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_chunked_scans_are_exact(spark, data_dir, fn, sql):
    root = os.path.join(data_dir, "sf0.01")
    assert_same(fn(spark, root, chunk_rows=300), duck(root), sql)


def test_trailing_window_bounds_reach_the_scan(spark, data_dir, capsys):
    root = os.path.join(data_dir, "sf0.01")
    products.recent_products(spark, root).explain("formatted")
    pushed = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "GreaterThan(arrival_timestamp" in pushed[0] and "LessThanOrEqual(arrival_timestamp" in pushed[0]
