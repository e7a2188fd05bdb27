"""Queries without a plain-SQL statement, checked against brute force,
round trips or their exact counterparts on sf0.01."""

import json
import os
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from streamviews.plans import machine_status, signins, time_events, type_events
from streamviews.plans.time_events import change_log_snapshot_from
from streamviews.functions.ints import is_valid_int32


def _root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_change_log_fold_equals_trailing_counts(spark, data_dir):
    root = _root(data_dir)
    changes = time_events.type_count_change_export(spark, root).cache()
    arrivals = spark.read.parquet(f"{root}/time_events.parquet").select("arrival_timestamp")
    instants = [r[0] for r in arrivals.orderBy(F.rand(7)).limit(4).collect()]
    for t in instants:
        folded = Counter(tuple(r) for r in change_log_snapshot_from(changes, F.lit(t)).collect())
        direct = Counter(tuple(r) for r in time_events.trailing_type_counts(spark, root, as_of=t).collect())
        assert folded == direct, t
    # every exported id ends with a delete once its window has passed
    last = changes.groupBy("row_id").agg(F.max(F.struct("changed_at", "op")).alias("l"))
    assert last.where(F.col("l.op") != "D").count() == 0
    changes.unpersist()


def test_feed_old_equals_previous_new(spark, data_dir):
    feed = time_events.trailing_machine_count_feed(spark, _root(data_dir)).toPandas()
    for _, g in feed.sort_values("changed_at").groupby("machine_uuid", dropna=False):
        olds = g["old_count"].fillna(0).tolist()[1:]
        news = g["new_count"].fillna(0).tolist()[:-1]
        assert olds == news


def test_status_feed_folds_to_current(spark, data_dir):
    root = _root(data_dir)
    feed = machine_status.status_change_feed_batch(spark, root)
    last = feed.groupBy("machine").agg(F.max(F.struct("new_start", "seq", "new_status")).alias("l"))
    folded = Counter((r.machine, r.l.new_status, r.l.new_start) for r in last.collect())
    cur = machine_status.current_machine_status(spark, root).where(F.col("start").isNotNull())
    assert folded == Counter(tuple(r) for r in cur.collect())


def test_json_snapshot_matches_counts(spark, data_dir):
    root = _root(data_dir)
    docs = [json.loads(r.data) for r in time_events.trailing_type_counts_json(spark, root, width="24 hours").collect()]
    counts = {r.row_id: r["count"] for r in time_events.trailing_type_counts(spark, root, width="24 hours").collect()}
    assert docs and {d["row_id"]: d["count"] for d in docs} == counts
    assert all(set(d) == {"row_id", "machine_uuid", "type", "count", "last_modified"} for d in docs)


def test_approx_top_k_within_bounds(spark, data_dir):
    root = _root(data_dir)
    exact = {r.type: r["count"] for r in type_events.type_counts(spark, root).where("type is not null").collect()}
    n = sum(exact.values())
    for k in (3, 10):
        approx = type_events.top_types_approx(spark, root, k=k).collect()
        assert len(approx) == min(k, len(exact))
        for r in approx:
            assert abs(r["count"] - exact[r.type]) <= 0.001 * n
        ranked = sorted(exact.values(), reverse=True)
        cut = ranked[k] if len(ranked) > k else -1
        must = {t for t, c in exact.items() if c > cut + 0.002 * n}
        assert must <= {r.type for r in approx}


def test_recent_user_ids_brute_force(spark, data_dir):
    root = _root(data_dir)
    raw = duckdb.sql(f"SELECT DISTINCT * FROM '{root}/user_signins.parquet'").fetchall()
    as_of = max(r[1] for r in raw)
    import datetime as dt

    def parse(text):
        if text is None:
            return True, None
        t = text.strip(" \t\n\x0b\f\r")
        body = t[1:] if t[:1] in "+-" else t
        if not body or not all("0" <= ch <= "9" for ch in body):
            return False, None
        v = int(t)
        return (-(2**31) <= v < 2**31), v

    want = Counter()
    for uid, arr, seq in raw:
        ok, v = parse(uid)
        if ok and as_of - dt.timedelta(minutes=1) < arr <= as_of:
            want[(v, seq)] += 1
    got = Counter((r.user_id, r.arrival_seq) for r in signins.recent_user_ids(spark, root).collect())
    assert got == want
    flags = spark.read.parquet(f"{root}/user_signins.parquet").select(
        "user_id", is_valid_int32(F.col("user_id")).alias("ok")).collect()
    assert all(parse(r.user_id)[0] == r.ok for r in flags)


def _record_text(*values):
    def field(v):
        if v is None:
            return ""
        if v == "" or any(c in v for c in ' \t\n\x0b\f\r,()"\\'):
            return '"' + v.replace("\\", "\\\\").replace('"', '""') + '"'
        return v
    return "(" + ",".join(field(v) for v in values) + ")"


def test_status_export_matches_feed(spark, data_dir):
    import datetime as dt
    import hashlib
    from streamviews.plans import continuous

    root = os.path.join(data_dir, "odd")
    feed = {r.seq: r for r in machine_status.status_change_feed_batch(spark, root).collect()}
    exported = continuous.current_status_change_export(spark, root).collect()
    assert len(exported) == len(feed)
    for r in exported:
        f = feed[r.seq]
        assert (r.view_name, r.op) == ("current_status", "I")
        assert r.row_id == hashlib.md5(_record_text(f.machine).encode("utf-8")).hexdigest()
        doc = json.loads(r.data)
        start = f.new_start.astimezone(dt.timezone.utc).isoformat(timespec="microseconds")
        assert doc == {"machine": f.machine, "status": f.new_status, "start": start}


def test_count_export_row_ids_match_python_md5(spark, data_dir):
    import hashlib
    root = os.path.join(data_dir, "odd")
    rows = time_events.time_events_row_ids(spark, root).select("row_id", "machine_uuid", "type").distinct().collect()
    assert rows
    for r in rows:
        assert r.row_id == hashlib.md5(_record_text(r.machine_uuid, r.type).encode("utf-8")).hexdigest()


def test_timeline_tiles_without_gaps(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        rows = machine_status.timeline_with_open(spark, os.path.join(data_dir, scale)).collect()
        by_machine = {}
        for r in rows:
            by_machine.setdefault(r.machine, []).append(r)
        checked = 0
        for machine, rs in by_machine.items():
            timed = sorted((r for r in rs if r.start is not None),
                           key=lambda r: (r.start, r.end is None, r.end))
            if not timed:
                continue
            checked += 1
            assert timed[-1].end is None and all(r.end is not None for r in timed[:-1]), machine
            for a, b in zip(timed, timed[1:]):
                assert a.end == b.start, (machine, a, b)
        assert checked > 0


def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir):
    from streamviews.plans import products, type_events

    root = os.path.join(data_dir, "sf0.01")
    queries = [machine_status.last_status_per_minute_backfill, products.product_quality_by_hour,
               type_events.top_types_per_day, time_events.trailing_type_counts_json]

    def snapshot(fn):
        df = fn(spark, root)
        cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
        return sorted(map(tuple, df.select(*cols).collect()), key=repr)

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [snapshot(fn) for fn in queries]
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [snapshot(fn) for fn in queries] == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_time_per_day_adds_up_to_durations(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    per_day = machine_status.status_time_per_day(spark, root).groupBy("machine", "status").agg(
        F.sum("seconds").alias("s"))
    durations = machine_status.status_durations(spark, root).groupBy("machine", "status").agg(
        F.sum("duration").alias("s")).where(F.col("s") > 0)
    got = {(r.machine, r.status): r.s for r in per_day.collect()}
    want = {(r.machine, r.status): r.s for r in durations.collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-3 for k in want)
