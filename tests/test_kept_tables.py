"""Tables kept by writing changed rows only, and the intake of files."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landed import at
from streamviews.plans.continuous import view_records
from streamviews.plans.machine_status import current_status_by_arrival
from streamviews.sources.tables import read_stream
from streamviews.streaming.intake import FileIntakeJob
from streamviews.streaming.shared_views import SharedViewsJob
from streamviews.streaming.update_log import UpdateLog


def test_update_log_keeps_the_last_row_per_key(spark, tmp_path):
    schema = StructType.fromDDL("k string, v long")
    path, draw, want = str(tmp_path / "log"), random.Random(4), {}
    log = lambda: UpdateLog(spark, path, schema, ["k"], slots=3)
    for batch in range(11):
        changed = {k: draw.randint(0, 99) for k in draw.sample("abcdefgh", 3)}
        gone = {k for k in draw.sample("abcdefgh", 2) if k not in changed} if batch != 7 else set(want) - set(changed)
        rows = spark.createDataFrame(list(changed.items()), schema)
        removed = spark.createDataFrame([(k,) for k in gone], "k string")
        if batch % 4 == 3:  # a first try that was cut off after writing other rows
            log().write(spark.createDataFrame([("z", -1)], schema), batch)
        before = dict(want)
        log().write(rows, batch, removed)
        want = {k: v for k, v in {**want, **changed}.items() if k not in gone}
        assert dict(map(tuple, log().read().collect())) == want
        assert dict(map(tuple, log().read(before=batch).collect())) == before
    stored = spark.read.parquet(f"{path}/changes-{10 % 3}")
    assert stored.count() == len(changed) + len(gone)  # only what the batch changed
    assert len(os.listdir(path)) <= 3 + 2 + 2


def test_a_table_of_removed_rows_stays_empty(spark, tmp_path):
    schema = StructType.fromDDL("k string, v long")
    log = UpdateLog(spark, str(tmp_path / "log"), schema, ["k"], slots=2)
    row, none = spark.createDataFrame([("a", 1)], schema), spark.createDataFrame([], schema)
    log.write(row, 0)
    log.write(none, 1, row)
    for batch in range(2, 7):
        log.write(none, batch)
        assert log.read().isEmpty()


def test_shared_views_over_batches_and_restarts(spark, tables):
    folder = tables.root + "/job"
    checks, errors, statuses = [], [], []
    for part in range(3):
        checks += [("p", ok) for ok in (True, False, None, True)]
        errors += [(f"e{len(errors)}", t) for t in ("ERR", "", None)]
        statuses += [(m, f"S{part}", None) for m in ("m 1", None, "m(2)")]
        tables("product_checks", checks)  # all earlier records come again
        tables("type_events", errors)
        tables("status_events", statuses)
        job = SharedViewsJob(spark, folder)
        job.run(view_records(*(read_stream(spark, tables.root, t) for t in ("product_checks", "type_events", "status_events"))))
    field = lambda name, kind: F.expr(f"variant_get(data, '$.{name}', '{kind}')").alias(name)
    rows = lambda view, *fields: {tuple(r) for r in job.rows().where(F.col("view_name") == view).select(*fields).collect()}
    assert rows("total_products", field("ok", "boolean"), field("count", "bigint")) == {(True, 6), (False, 3), (None, 3)}
    assert rows("event_frequency", field("type", "string"), field("count", "bigint")) == {("ERR", 3), ("", 3), (None, 3)}
    current = {tuple(r) for r in current_status_by_arrival(spark, tables.root).collect()}
    assert rows("current_status", field("name", "string"), "updated_at", field("status", "string")) == current
    assert job.rows().select("row_id").distinct().count() == 3 + 3 + 3 - 2  # NULL is a key of all views, with one id


def test_unfit_files_are_set_aside_whole(spark, tables, tmp_path):
    tables("status_events", [("m", "IDLE", at(0)), ("m", "SETUP", at(1))])
    good = spark.read.parquet(f"{tables.root}/status_events.parquet").toArrow()
    folder = tmp_path / "files"
    folder.mkdir()
    put = lambda name, table: pq.write_table(table, folder / name)
    put("2019-01-01-a.parquet", good)
    put("2019-01-02-a.parquet", good.drop_columns(["status"]))
    put("2019-01-03-a.parquet", good.set_column(2, "event_timestamp", pa.array(["n/a", "n/a"])))
    (folder / "2019-01-04-a.parquet").write_bytes(b"damaged on purpose for this test")
    job = FileIntakeJob(spark, tables.root + "/intake", "status_events")
    job.take(str(folder), files_per_batch=2)
    reports = lambda: {str(r.file_date): (r.fits, r.records, r.reason) for r in job.days().collect()}
    assert reports() == {
        "2019-01-01": (True, 2, None), "2019-01-02": (False, 0, "column status is missing"),
        "2019-01-03": (False, 0, "column event_timestamp is string, not timestamp"), "2019-01-04": (False, 0, "not a Parquet table"),
    }
    put("2019-01-01-b.parquet", good)  # copies in a later file
    job = FileIntakeJob(spark, tables.root + "/intake", "status_events")
    job.take(str(folder))
    assert job.files().count() == 5 and reports()["2019-01-01"] == (True, 2, None) and job.log.read().count() == 2
