"""Each query with result SQL beside it equals that SQL run by DuckDB,
on sf0.01 and on the small table copy with NULLs, copies and repeated keys."""

import os

import pytest

from compare import assert_same, duck
from streamviews.plans import (
    begin_end,
    continuous,
    late_records,
    machine_status,
    names,
    products,
    signins,
    succession,
    time_events,
    timed_ids,
    type_events,
)

MODULES = [machine_status, begin_end, products, time_events, type_events, names, signins, succession, timed_ids, late_records]
RENAMED = {"status_change_feed": "status_change_feed_batch"}


def _pairs():
    out = []
    for mod in MODULES:
        for const, sql in vars(mod).items():
            if const.endswith("_SQL") and not const.startswith("_"):
                name = const[:-4].lower()
                fn = getattr(mod, RENAMED.get(name, name))
                out.append(pytest.param(fn, sql, id=f"{mod.__name__.rsplit('.', 1)[1]}.{name}"))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, duck(root)


@pytest.mark.parametrize("fn,sql", _pairs())
def test_query_matches_sql(spark, scale, fn, sql):
    root, con = scale
    assert_same(fn(spark, root), con, sql)


@pytest.mark.parametrize("fn,sql", [
    (continuous.current_status_upsert, continuous.CURRENT_STATUS_UPSERT_SQL),
    (continuous.ingest_status_events, continuous.INGEST_STATUS_EVENTS_SQL),
    (continuous.type_counts_per_machine_stream, continuous.TYPE_COUNTS_PER_MACHINE_STREAM_SQL),
    (continuous.total_signins_stream, signins.TOTAL_SIGNINS_SQL),
    (continuous.machine_board, continuous.MACHINE_BOARD_SQL),
    (continuous.activity_bursts, continuous.ACTIVITY_BURSTS_SQL),
    (continuous.ingest_product_checks, continuous.INGEST_PRODUCT_CHECKS_SQL),
    (continuous.status_timeline_stream, machine_status.STATUS_INTERVALS_SQL),
    (continuous.id_succession_stream, succession.ID_SUCCESSION_INTERVALS_SQL),
    (continuous.product_quality_feed_buckets, products.PRODUCT_QUALITY_BUCKETS_SQL),
    (continuous.recent_id_counts_stream, timed_ids.RECENT_ID_COUNTS_EVENT_TIME_SQL),
    (continuous.view_update_audit_log, signins.VIEW_UPDATE_AUDIT_LOG_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_stream_matches_sql(spark, data_dir, fn, sql):
    root = os.path.join(data_dir, "odd")
    assert_same(fn(spark, root), duck(root), sql)
