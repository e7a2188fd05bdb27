"""Every query runs on empty tables: grouped views give no rows, the total
gives one row of 0, and stream jobs with no micro-batch still answer."""

import inspect
import os

import pytest

from streamviews.plans import (
    begin_end,
    continuous,
    late_records,
    machine_status,
    maintenance,
    names,
    products,
    signins,
    succession,
    time_events,
    timed_ids,
    type_events,
)
from streamviews.sources.schemas import SCHEMAS

MODULES = [machine_status, begin_end, products, time_events, type_events, names, signins, succession,
           timed_ids, continuous, late_records, maintenance]


def _queries():
    out = []
    for mod in MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                out.append(pytest.param(fn, id=f"{mod.__name__.rsplit('.', 1)[1]}.{name}"))
    return out


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("fn", _queries())
def test_runs_on_empty_tables(spark, empty_root, fn):
    rows = fn(spark, empty_root).collect()
    if fn in (signins.total_signins, continuous.total_signins_stream):
        assert [r["count"] for r in rows] == [0]
    elif fn is succession.newest_id:
        assert len(rows) == 1 and rows[0]["id"] is None
    else:
        assert rows == []
