"""The maintenance forecast: its rows and outcomes against plain SQL, what
it may learn from, and how much better it is than one share for all."""

import datetime as dt
import os

import pytest

from compare import assert_same, duck
from streamviews.plans.maintenance import MICROS_PER_HOUR, ReportRates, hourly_reports, maintenance_forecast
from streamviews.sources.workdir import new_run_dir

OUTCOMES_SQL = """
WITH h AS (SELECT machine_name AS machine, epoch_us(arrival_timestamp) // 3600000000 AS hour,
                  coalesce(bool_or(status = 'MAINTENANCE_NEEDED'), false) AS reported
           FROM status_events GROUP BY ALL),
s AS (SELECT (max(epoch_us(arrival_timestamp)) // 86400000000 - 6) * 24 AS lo,
             max(epoch_us(arrival_timestamp)) // 3600000000 AS hi FROM status_events)
SELECT a.machine, make_timestamptz(a.hour * 3600000000) AS hour, coalesce(b.reported, false) AS needed
FROM s JOIN h a ON a.hour >= lo AND a.hour < hi
LEFT JOIN h b ON b.hour = a.hour + 1 AND b.machine IS NOT DISTINCT FROM a.machine
"""
SHARE_SQL = f"""
WITH h AS (SELECT machine_name AS machine, epoch_us(arrival_timestamp) // 3600000000 AS hour,
                  coalesce(bool_or(status = 'MAINTENANCE_NEEDED'), false) AS reported
           FROM status_events GROUP BY ALL)
SELECT avg(CAST(coalesce(b.reported, false) AS INTEGER))
FROM h a LEFT JOIN h b ON b.hour = a.hour + 1 AND b.machine IS NOT DISTINCT FROM a.machine
WHERE a.hour < (SELECT (max(epoch_us(arrival_timestamp)) // 86400000000 - 6) * 24 FROM status_events) - 1
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rows_and_outcomes(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    forecast = maintenance_forecast(spark, root)
    assert_same(forecast.drop("probability"), duck(root), OUTCOMES_SQL)
    assert forecast.where("probability is null or probability < 0 or probability > 1").count() == 0


def test_better_than_one_share_for_all(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = maintenance_forecast(spark, root).toPandas()
    share = duck(root).sql(SHARE_SQL).fetchall()[0][0]
    needed = rows["needed"].astype(float)
    error, plain = ((rows["probability"] - needed) ** 2).mean(), ((share - needed) ** 2).mean()
    print(f"rows {len(rows)}, error {error:.4f}, one share {plain:.4f}, lower by {1 - error / plain:.1%}")
    assert error < 0.95 * plain


def test_learns_only_from_earlier_records(spark, tables):
    """Records made up for the test: one machine reports every hour of the
    first days, the other never; in the span they change places."""
    start = dt.datetime(2025, 3, 3)
    records, arrivals = [], []
    for hour in range(24 * 10):
        early = hour < 24 * 3
        for machine, reports in (("a", early), (None, not early)):
            records.append((machine, "MAINTENANCE_NEEDED" if reports else "IDLE", None))
            arrivals.append(start + dt.timedelta(hours=hour))
    tables("status_events", records, arrivals)
    rows = maintenance_forecast(spark, tables.root).toPandas()
    assert len(rows) == 2 * (24 * 7 - 1)
    a = rows["machine"] == "a"
    assert not rows[a]["needed"].any() and rows[~a]["needed"].all()
    assert rows[a]["probability"].min() > 0.5 > 0.2 > rows[~a]["probability"].max()


def test_no_history_and_no_records(spark, tables):
    tables("status_events", [("a", "IDLE", None)] * 2, [dt.datetime(2025, 3, 3, h) for h in (1, 2)])
    row, = maintenance_forecast(spark, tables.root).collect()
    assert not row.needed and 0 <= row.probability <= 1
    tables("status_events", [])
    assert maintenance_forecast(spark, tables.root).count() == 0


def test_stored_rates_score_later_hours(spark, tables):
    tables("status_events", [("a", "MAINTENANCE_NEEDED", None)] * 30, [dt.datetime(2025, 3, 3 + i // 24, i % 24) for i in range(30)])
    events = spark.read.parquet(os.path.join(tables.root, "status_events.parquet"))
    folder = new_run_dir(spark, "test_rates")
    until = int(dt.datetime(2025, 3, 4, 6, tzinfo=dt.timezone.utc).timestamp() * 1e6) // MICROS_PER_HOUR
    ReportRates(spark, folder).learn(hourly_reports(events), until)
    later = spark.createDataFrame([("a", until + 5), ("new", until + 5)], "machine_name string, hour long")
    scored = {r.machine_name: r.probability for r in ReportRates(spark, folder).score(later, later["hour"]).collect()}
    assert 0.5 < scored["a"] < 1 and 0 < scored["new"] < 1
