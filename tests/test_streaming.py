"""Streams give the batch answer for any cut into micro-batches, drop
copies redelivered in later batches, and repeat nothing on restart."""

import os

import pyarrow.parquet as pq

from compare import rows_of_spark
from streamviews.plans import machine_status, succession, time_events, type_events, signins
from streamviews.operators.windows import greatest_micros
from streamviews.sources.tables import read_stream
from streamviews.sources.workdir import new_run_dir
from streamviews.streaming.jobs import (
    CountChangeExportJob,
    IdSuccessionJob,
    SigninAuditJob,
    StatusTimelineJob,
    TypeCountsJob,
)


def split_into_batches(data_dir, tmp_path, table, parts=4, copies=50):
    """The table as ``parts`` files in arrival order (one micro-batch each),
    the last one also carrying redelivered copies of early records."""
    src = pq.read_table(os.path.join(data_dir, "sf0.01", f"{table}.parquet"))
    src = src.sort_by([("arrival_timestamp", "ascending"), ("arrival_seq", "ascending")])
    root = tmp_path / "split"
    folder = root / f"{table}.parquet"
    folder.mkdir(parents=True)
    n = src.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in range(parts):
        piece = src.slice(bounds[i], bounds[i + 1] - bounds[i])
        if i == parts - 1:
            import pyarrow as pa
            piece = pa.concat_tables([piece, src.slice(0, copies)])
        path = folder / f"part-{i:05d}.parquet"
        pq.write_table(piece, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return str(root)


def test_status_stream_parity_and_restart(spark, data_dir, tmp_path):
    root = split_into_batches(data_dir, tmp_path, "status_events")
    job = StatusTimelineJob(spark, new_run_dir(spark, "test_status"), chunk_rows=500)
    job.run(read_stream(spark, root, "status_events", max_files_per_trigger=1))
    batches = spark.read.parquet(job.log.path).select("batch_id").distinct().count()
    assert batches == 4  # one micro-batch per file
    batch_feed = rows_of_spark(machine_status.status_change_feed_batch(spark, root))
    assert rows_of_spark(job.feed()) == batch_feed
    assert rows_of_spark(job.intervals()) == rows_of_spark(machine_status.status_intervals(spark, root))
    cur = job.current().select("machine", "status", "start")
    assert rows_of_spark(cur) == rows_of_spark(machine_status.current_machine_status(spark, root))
    job.run(read_stream(spark, root, "status_events", max_files_per_trigger=1))
    assert rows_of_spark(job.feed()) == batch_feed


def test_id_succession_stream_parity(spark, data_dir, tmp_path):
    root = split_into_batches(data_dir, tmp_path, "succession_ids", parts=5)
    job = IdSuccessionJob(spark, new_run_dir(spark, "test_succession"))
    job.run(read_stream(spark, root, "succession_ids", max_files_per_trigger=1))
    assert rows_of_spark(job.periods()) == rows_of_spark(succession.id_succession_intervals(spark, root))


def test_type_counts_drop_copies_across_batches(spark, data_dir, tmp_path):
    root = split_into_batches(data_dir, tmp_path, "type_events", copies=500)
    job = TypeCountsJob(spark, new_run_dir(spark, "test_types"))
    job.run(read_stream(spark, root, "type_events", max_files_per_trigger=1))
    assert job.counts.versions() == [2, 3]  # older state versions of this run are removed
    want = rows_of_spark(type_events.type_counts(spark, root))
    assert rows_of_spark(job.current()) == want
    job.run(read_stream(spark, root, "type_events", max_files_per_trigger=1))
    assert rows_of_spark(job.current()) == want


def test_change_export_stream_with_clock(spark, data_dir, tmp_path):
    root = split_into_batches(data_dir, tmp_path, "time_events")
    job = CountChangeExportJob(spark, new_run_dir(spark, "test_export"))
    last = greatest_micros(spark.read.parquet(f"{root}/time_events.parquet"))
    job.run(read_stream(spark, root, "time_events", max_files_per_trigger=1))
    partial = job.changes(last).count()
    want = rows_of_spark(time_events.type_count_change_export(spark, root))
    assert rows_of_spark(job.changes(last + 60_000_000)) == want  # a minute passes with no new events
    assert partial < sum(want.values())


def test_audit_stream(spark, data_dir, tmp_path):
    root = split_into_batches(data_dir, tmp_path, "user_signins", parts=3)
    job = SigninAuditJob(spark, new_run_dir(spark, "test_audit"))
    job.run(read_stream(spark, root, "user_signins", max_files_per_trigger=1))
    assert rows_of_spark(job.audit()) == rows_of_spark(signins.view_update_audit_log(spark, root))
    assert rows_of_spark(job.quarantine()) == rows_of_spark(signins.user_id_quarantine(spark, root))


def test_ingest_drops_copies_across_batches(spark, data_dir, tmp_path):
    from streamviews.streaming.jobs import IngestJob
    root = split_into_batches(data_dir, tmp_path, "product_checks", copies=300)
    job = IngestJob(spark, new_run_dir(spark, "test_ingest"), "product_checks")
    job.run(read_stream(spark, root, "product_checks", max_files_per_trigger=1))
    landed = job.log.read()
    assert landed.count() == landed.select("arrival_seq").distinct().count()
    want = spark.read.parquet(f"{root}/product_checks.parquet").distinct().count()
    assert landed.count() == want
    job.run(read_stream(spark, root, "product_checks", max_files_per_trigger=1))
    assert job.log.read().count() == want


def test_quality_feed_and_event_time_logs(spark, data_dir, tmp_path):
    from streamviews.functions.times import utc_date
    from streamviews.plans import products, timed_ids
    from streamviews.plans.timed_ids import event_time_window, id_counts
    from streamviews.streaming.jobs import ProductQualityFeedJob, WindowedLogJob
    from streamviews.operators.windows import instant
    from pyspark.sql import functions as F

    root = split_into_batches(data_dir, tmp_path, "product_checks", copies=300)
    job = ProductQualityFeedJob(spark, new_run_dir(spark, "test_quality"), "24 hours", "5 minutes")
    job.run(read_stream(spark, root, "product_checks", max_files_per_trigger=1))
    want = products.product_quality_buckets(spark, root, width="24 hours", bucket="5 minutes")
    assert rows_of_spark(job.view(job.greatest_arrival())) == rows_of_spark(want)

    root2 = split_into_batches(data_dir, tmp_path / "t", "timed_ids", copies=300)
    keep = F.col("event_timestamp") > F.col("arrival_timestamp") - F.expr("INTERVAL 24 HOURS")
    logjob = WindowedLogJob(spark, new_run_dir(spark, "test_timed"), "timed_ids", keep=keep,
                            date_of=lambda: utc_date(F.col("event_timestamp")), date_column="event_date")
    logjob.run(read_stream(spark, root2, "timed_ids", max_files_per_trigger=1))
    as_of = logjob.greatest_arrival()
    got = id_counts(event_time_window(logjob.read(as_of - 86_400_000_000), instant(as_of), "24 hours"))
    assert rows_of_spark(got) == rows_of_spark(timed_ids.recent_id_counts_event_time(spark, root2))


def test_begin_end_logs_pair_at_read_time(spark, data_dir, tmp_path):
    from streamviews.plans import begin_end
    from streamviews.plans.begin_end import pair_begins_ends
    from streamviews.streaming.jobs import WindowedLogJob
    root = split_into_batches(data_dir, tmp_path, "status_begins", copies=100)
    split_into_batches(data_dir, tmp_path, "status_ends", copies=100)
    begins = WindowedLogJob(spark, new_run_dir(spark, "test_begins"), "status_begins")
    begins.run(read_stream(spark, root, "status_begins", max_files_per_trigger=1))
    # before any end has landed, every begin is visible as an open period
    empty_ends = spark.createDataFrame([], "correlation_id string, event_timestamp timestamp, "
                                           "arrival_timestamp timestamp, arrival_seq bigint")
    opened = pair_begins_ends(begins.read(), empty_ends)
    assert opened.where("end is not null").count() == 0
    assert opened.count() == spark.read.parquet(f"{root}/status_begins.parquet").distinct().count()
    ends = WindowedLogJob(spark, new_run_dir(spark, "test_ends"), "status_ends")
    ends.run(read_stream(spark, root, "status_ends", max_files_per_trigger=1))
    got = pair_begins_ends(begins.read(), ends.read()).drop("correlation_id")
    assert rows_of_spark(got) == rows_of_spark(begin_end.begin_end_intervals(spark, root))
