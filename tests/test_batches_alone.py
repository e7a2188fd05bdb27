"""What a stream job does with a new batch does not read landed history,
and totals survive restarts and copies."""

import glob

from compare import rows_of_spark
from landed import at, write_table
from streamviews.plans import machine_status
from streamviews.sources.tables import read_stream
from streamviews.sources.workdir import new_run_dir
from streamviews.streaming.jobs import StatusTimelineJob
from streamviews.streaming.totals import RunningTotalJob


def put(spark, root, name, payloads, arrivals, seqs):
    """Add a file of records to a table."""
    write_table(spark, f"{root}/new", name, payloads, arrivals, seqs)
    spark.read.parquet(f"{root}/new/{name}.parquet").coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


def test_changes_of_a_new_batch_read_no_history(spark, tmp_path):
    """After the first day has landed, its files are overwritten with text
    that no reader accepts (made up for the test)."""
    root = str(tmp_path / "tables")
    put(spark, root, "status_events", [("m", "IDLE", at(0)), ("n", "IDLE", at(0))], [at(1), at(2)], [1, 2])
    job = StatusTimelineJob(spark, new_run_dir(spark, "test_alone"))
    job.run(read_stream(spark, root, "status_events"))
    landed = glob.glob(f"{job.log.path}/*/*/*.parquet")
    assert landed
    for path in landed:
        with open(path, "w") as f:
            f.write("not a table")
        crc = glob.glob(path.rpartition("/")[0] + "/.*.crc")
        for c in crc:
            with open(c, "w") as f:
                f.write("")
    later = 2 * 86_400
    put(spark, root, "status_events", [("m", "BUSY", at(later)), ("n", "IDLE", at(0))], [at(later + 1), at(later + 2)], [3, 4])
    job.run(read_stream(spark, root, "status_events"))
    assert rows_of_spark(job.feed()) == rows_of_spark(machine_status.status_change_feed_batch(spark, root))


def test_total_after_restart_and_copies(spark, tmp_path):
    root = str(tmp_path / "tables")
    times = [at(i) for i in range(5)]
    put(spark, root, "user_signins", [("7",), (None,), ("x",)], times[:3], [1, 2, 3])
    folder = new_run_dir(spark, "test_total")
    for _ in range(2):
        job = RunningTotalJob(spark, folder, "user_signins")
        job.run(read_stream(spark, root, "user_signins"))
        assert job.current().first()[0] == 3
    put(spark, root, "user_signins", [(None,), ("x",), ("8",), ("8",)], times[1:], [2, 3, 4, 5])
    job = RunningTotalJob(spark, folder, "user_signins")
    job.run(read_stream(spark, root, "user_signins"))
    assert job.current().first()[0] == 5


def test_total_of_nothing(spark, tmp_path):
    root = str(tmp_path / "tables")
    write_table(spark, root, "user_signins", [])
    job = RunningTotalJob(spark, new_run_dir(spark, "test_total"), "user_signins")
    job.run(read_stream(spark, root, "user_signins"))
    assert job.current().first()[0] == 0
