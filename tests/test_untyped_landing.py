"""Text records without an arrival time are typed, stamped once and landed
once; those that do not fit are set aside."""

import os

from landed import at
from streamviews.sources.workdir import new_run_dir
from streamviews.streaming.jobs import UntypedIngestJob

COLUMNS = "a string, b string, c string, n long"


def test_records_are_stamped_once_and_misfits_set_aside(spark, tmp_path):
    # Made-up records; the second file delivers the first record again.
    source = str(tmp_path / "raw")
    job = UntypedIngestJob(spark, new_run_dir(spark, "test_untyped"), "status_events")

    def deliver(*rows):
        spark.createDataFrame(rows, COLUMNS).coalesce(1).write.mode("append").parquet(source)
        job.run(spark.readStream.schema(COLUMNS).parquet(source))
        return {r.arrival_seq: r for r in job.log.read().collect()}

    first = ("m\t1 ", "", "2019-01-01 00:00:01.000002", 1)
    before = deliver(first, first, ("x" * 255, None, None, 2), ("x" * 256, "s", None, 3), ("m", "s", "soon", 4), ("m", "s", None, None))
    assert set(before) == {1, 2}
    assert (before[1].machine_name, before[1].status, before[1].event_timestamp) == ("m\t1 ", "", at(1.000002))
    assert before[1].arrival_timestamp is not None
    assert {(len(r.machine_name), r.event_timestamp, r.arrival_seq) for r in job.rejected().collect()} == {
        (256, None, 3), (1, "soon", 4), (1, None, None)}

    after = deliver(first, ("m", "s", None, 5))
    assert set(after) == {1, 2, 5}
    assert after[1] == before[1]
    assert after[5].arrival_timestamp > after[1].arrival_timestamp

    # A batch that runs again keeps its stamp and lands nothing twice.
    job.process(spark.createDataFrame([first, ("m", "s", None, 5)], COLUMNS), 1)
    assert {r.arrival_seq: r for r in job.log.read().collect()} == after
    assert job.log.read().count() == 3


def test_a_batch_over_many_dates_writes_few_files(spark, tmp_path):
    from streamviews.sources.schemas import schema_of
    from streamviews.streaming.landing import EventLog

    log = EventLog(spark, str(tmp_path / "log"), schema_of("type_events"))
    rows = spark.range(4000).selectExpr(
        "string(id) AS event_id", "'t' AS type",
        "timestamp_seconds(1546300800 + 86400 * (id % 40)) AS arrival_timestamp", "id AS arrival_seq")
    log.land(rows.repartition(8), 0)
    files = sum(name.endswith(".parquet") for _, _, names in os.walk(log.path) for name in names)
    assert log.read().count() == 4000
    assert files <= 40 + 8
