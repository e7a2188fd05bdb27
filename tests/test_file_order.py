"""Stream outputs do not depend on the order in which files bring records."""

import os
import random

import pyarrow.parquet as pq
import pytest
from compare import assert_same, duck, rows_of_spark
from landed import at

from streamviews.plans import machine_status, signins, succession, time_events
from streamviews.plans.continuous import CURRENT_STATUS_UPSERT_SQL
from streamviews.sources.schemas import schema_of
from streamviews.sources.tables import read_stream
from streamviews.sources.workdir import new_run_dir
from streamviews.streaming.jobs import (
    CountChangeExportJob,
    IdSuccessionJob,
    IngestJob,
    SigninAuditJob,
    StatusTimelineJob,
    TypeCountView,
)

JOBS = [
    ("status_events", StatusTimelineJob, StatusTimelineJob.feed, machine_status.status_change_feed_batch),
    ("succession_ids", IdSuccessionJob, IdSuccessionJob.periods, succession.id_succession_intervals),
    ("time_events", CountChangeExportJob, CountChangeExportJob.changes, time_events.type_count_change_export),
    ("user_signins", SigninAuditJob, SigninAuditJob.audit, signins.view_update_audit_log),
]


def put(folder, number, rows):
    path = folder / f"part-{number:05d}.parquet"
    pq.write_table(rows, path)
    os.utime(path, (1_000_000 + number, 1_000_000 + number))


@pytest.mark.parametrize("table,job_type,output,batch", JOBS, ids=[j[0] for j in JOBS])
@pytest.mark.parametrize("restart", [False, True])
def test_file_order_does_not_matter(spark, data_dir, tmp_path, table, job_type, output, batch, restart):
    rows = pq.read_table(os.path.join(data_dir, "sf0.001", f"{table}.parquet"))
    folder = tmp_path / f"{table}.parquet"
    folder.mkdir()
    job = job_type(spark, new_run_dir(spark, "test_order"))
    run = lambda: job.run(read_stream(spark, str(tmp_path), table, max_files_per_trigger=1))
    if restart:  # the newer half lands first, the older half after a restart
        rows = rows.sort_by([("arrival_timestamp", "ascending"), ("arrival_seq", "ascending")])
        half = rows.num_rows // 2
        put(folder, 0, rows.slice(half))
        run()
        put(folder, 1, rows.slice(0, half // 2))
        run()
        put(folder, 2, rows.slice(half // 2, half - half // 2))
        job = job_type(spark, job.folder)
    else:
        for i in range(3):
            put(folder, i, rows.take(list(range(i, rows.num_rows, 3))))
    run()
    assert rows_of_spark(output(job)) == rows_of_spark(batch(spark, str(tmp_path)))
    if table == "status_events":
        want = rows_of_spark(machine_status.current_machine_status(spark, str(tmp_path)))
        assert rows_of_spark(job.current().drop("updated_at")) == want


def test_a_batch_that_changes_nothing_keeps_updated_at(spark, tables):
    payload = [("m", "A", at(0)), ("m", "B", at(0)), ("m", "A", at(0))]
    tables("status_events", payload, arrivals=[at(1), at(2), at(2)])
    job = StatusTimelineJob(spark, new_run_dir(spark, "test_updated"))
    job.run(read_stream(spark, tables.root, "status_events"))
    assert [r.updated_at for r in job.current().collect()] == [at(1)]


def test_updated_at_follows_the_last_batch_with_another_pair(spark, tmp_path):
    """Few start times and statuses, so that batches often end as they began;
    some machines have no event time, and every run brings copies."""
    draw = random.Random(5)
    rows = [(draw.choice(["a", "b", None]), draw.choice(["X", "Y", None]), at(draw.choice([0, 0, 0, i // 60])) if i % 7 else None, at(i // 3), i)
            for i in range(240)] + [(m, "X", None, at(i), 240 + i) for i, m in enumerate(["never", "never", ""])]
    schema = schema_of("status_events")
    folder, root = new_run_dir(spark, "test_updated"), str(tmp_path)
    for part in (rows[:80] + rows[240:242], rows[60:170], rows[165:240] + rows[242:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{root}/status_events.parquet")
        job = StatusTimelineJob(spark, folder, chunk_rows=25)
        job.run(read_stream(spark, root, "status_events"))
        con = duck(f"{root}/none")
        con.execute(f"CREATE VIEW status_events AS SELECT * FROM read_parquet('{root}/status_events.parquet/*.parquet')")
        assert_same(job.current(), con, CURRENT_STATUS_UPSERT_SQL)


def test_views_take_a_replayed_batch_once(spark, tables):
    tables("type_events", [(f"e{i}", "a") for i in range(10)])
    job = IngestJob(spark, new_run_dir(spark, "test_replay"), "type_events")
    events = spark.read.parquet(f"{tables.root}/type_events.parquet")
    view = TypeCountView(spark, job.path("view"), job.log)
    for _ in range(2):
        job.process(events, 0)
        view.refresh()
    assert [tuple(r) for r in view.current().collect()] == [("a", 10)]
