"""The chunked ordered scan equals a plain walk over each key's rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from streamviews.operators.scans import chunked, previous, running
from streamviews.operators.timelines import status_changes
from streamviews.plans.machine_status import status_durations, status_intervals

T0 = dt.datetime(2025, 6, 1)


def _rows(n, keys, seed):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(keys)  # one key holds ~40% of rows
        out.append((key, T0 + dt.timedelta(seconds=rnd.randint(0, 4000)), i, rnd.randint(0, 9)))
    return out


def _walk(rows, how):
    by_key = {}
    for r in sorted(rows, key=lambda r: (str(r[0]), r[1], r[2])):
        by_key.setdefault(r[0], []).append(r)
    want = {}
    for key, rs in by_key.items():
        acc = None
        for r in rs:
            acc = r[3] if acc is None else (max(acc, r[3]) if how == "max" else acc + r[3])
            want[r[2]] = acc
    return want


def test_running_sum_and_max_match_plain_walk(spark):
    rows = _rows(3000, ["a", "b", None, "c"], 1)
    df = spark.createDataFrame(rows, "k string, t timestamp, s long, v long")
    for how in ("sum", "max"):
        want = _walk(rows, how)
        for size in (5, 300, None):
            kwargs = {} if size is None else {"chunk_rows": size}
            got = running(df, ["k"], ["t", "s"], F.col("v"), "out", how=how, **kwargs)
            assert {r.s: r.out for r in got.collect()} == want, (how, size)


def test_previous_row_with_carry_across_chunks(spark):
    rows = _rows(1500, ["x", "y"], 2)
    df = spark.createDataFrame(rows, "k string, t timestamp, s long, v long")
    order = sorted(rows, key=lambda r: (str(r[0]), r[1], r[2]))
    want, last = {}, {}
    for r in order:
        p = last.get(r[0])
        want[r[2]] = None if p is None else p[2]
        last[r[0]] = r
    got = previous(df, ["k"], ["t", "s"], ["v"], "p", chunk_rows=20)
    assert {r.s: (r.p.s if r.p else None) for r in got.collect()} == want


def test_global_scan_without_keys(spark):
    rows = [(None, T0 + dt.timedelta(seconds=i // 3), i, 1) for i in range(900)]
    df = spark.createDataFrame(rows, "k string, t timestamp, s long, v long")
    got = running(df, [], ["t", "s"], F.col("v"), "n", how="sum", chunk_rows=30)
    assert sorted(r.n for r in got.collect()) == list(range(1, 901))


def test_status_changes_independent_of_chunking(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(2000):
        m = "hot" if rnd.random() < 0.5 else rnd.choice(["m1", "m2", None])
        ev = T0 + dt.timedelta(seconds=rnd.randint(0, 3000)) if rnd.random() > 0.02 else None
        rows.append((m, rnd.choice(["A", "B", None]), ev, T0 + dt.timedelta(seconds=i // 4), i))
    rows += rows[:40]  # redelivered copies
    df = spark.createDataFrame(rows, "machine_name string, status string, event_timestamp timestamp, "
                                     "arrival_timestamp timestamp, arrival_seq long")
    plain = sorted(map(tuple, status_changes(df).select("machine_name", "arrival_seq").collect()), key=str)
    chunked = sorted(map(tuple, status_changes(df, chunk_rows=50)
                         .select("machine_name", "arrival_seq").collect()), key=str)
    assert plain == chunked and plain


def _chunk_sizes(df, keys, rows):
    cut = chunked(df, keys, ["t", "s"], rows)
    return {(r.k, r.chunk): r["count"] for r in cut.groupBy("k", F.col("__scan_chunk").alias("chunk")).count().collect()}


def test_chunks_are_bounded_in_a_burst_and_leave_small_keys_whole(spark):
    # 3000 rows of one key spread over ten days, a burst of 3000 in one minute, and a small key
    spread = [("k", T0 + dt.timedelta(minutes=5 * i), i) for i in range(3000)]
    burst = [("k", T0 + dt.timedelta(days=3, milliseconds=20 * i), 3000 + i) for i in range(3000)]
    small = [("small", T0 + dt.timedelta(hours=i), 6000 + i) for i in range(200)]
    df = spark.createDataFrame(spread + burst + small, "k string, t timestamp, s long")
    sizes = _chunk_sizes(df, ["k"], 500)
    assert max(sizes.values()) <= 500
    assert [n for (k, _), n in sizes.items() if k == "small"] == [200]


def test_a_crowded_instant_adds_only_the_chunks_it_needs(spark):
    # 20,000 rows over a day, and 3,000 in one instant, with other keys' numbers between theirs
    spread = [("k", T0 + dt.timedelta(seconds=4 * i), 7 * i) for i in range(20_000)]
    crowd = [("k", T0 + dt.timedelta(seconds=40_001), 70_001 + 7 * i) for i in range(3000)]
    without = _chunk_sizes(spark.createDataFrame(spread, "k string, t timestamp, s long"), ["k"], 2000)
    df = spark.createDataFrame(spread + crowd, "k string, t timestamp, s long")
    sizes = _chunk_sizes(df, ["k"], 2000)
    assert max(sizes.values()) <= 2000 and len(sizes) <= len(without) + 6
    got = running(df, ["k"], ["t", "s"], F.lit(1), "n", how="sum", chunk_rows=2000)
    in_order = [s for _, _, s in sorted(spread + crowd, key=lambda r: r[1:])]
    assert [r.s for r in got.orderBy("n").collect()] == in_order


@pytest.mark.parametrize("keys", [["k"], []])
def test_one_key_with_one_stamp_is_cut_and_exact(spark, keys):
    df = spark.createDataFrame([("k", T0, i) for i in range(5000)], "k string, t timestamp, s long")
    sizes = _chunk_sizes(df, keys, 500)
    assert len(sizes) == 10 and max(sizes.values()) == 500
    got = running(df, keys, ["t", "s"], F.lit(1), "n", how="sum", chunk_rows=500)
    assert got.where("n <> s + 1").count() == 0 and got.count() == 5000


def test_tasks_stay_small_as_rows_grow(spark, monkeypatch):
    monkeypatch.setattr("streamviews.operators.scans.TASK_ROWS", 100)
    rows = [(f"k{i % 400}", T0 + dt.timedelta(seconds=i), i) for i in range(8000)]
    got = running(spark.createDataFrame(rows, "k string, t timestamp, s long"), ["k"], ["t", "s"], F.lit(1), "n", how="sum")
    assert max(r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()) <= 500
    assert got.agg(F.sum("n")).first()[0] == 400 * sum(range(1, 21))


def test_tasks_stay_small_with_many_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr("streamviews.operators.scans.TASK_ROWS", 20)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    rows = spark.createDataFrame([(f"k{i % 400}", T0 + dt.timedelta(seconds=i), i) for i in range(8000)], "k string, t timestamp, s long")
    spark.conf.set("spark.sql.shuffle.partitions", "500")
    try:
        got = running(rows, ["k"], ["t", "s"], F.lit(1), "n", how="sum")
        assert max(r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()) <= 500
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_a_large_key_is_spread_over_tasks(spark):
    rows = spark.range(1_500_000).select(F.lit("k").alias("k"), F.timestamp_seconds(F.col("id")).alias("t"), F.col("id").alias("s"))
    got = running(rows, ["k"], ["t", "s"], F.lit(1), "n", how="sum")
    tasks = got.groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows"), F.count_if(F.expr("n <> s + 1")).alias("wrong")).collect()
    assert sum(r.wrong for r in tasks) == 0 and sum(r.rows for r in tasks) == 1_500_000
    assert max(r.rows for r in tasks) < 1_000_000


def test_earlier_state_reaches_cut_and_whole_keys(spark):
    rows = [("hot", T0 + dt.timedelta(seconds=i), i) for i in range(900)] + [("small", T0, 900)]
    state = spark.createDataFrame([("hot", 10), ("small", 20), ("gone", 30)], "k string, value long")
    got = running(spark.createDataFrame(rows, "k string, t timestamp, s long"), ["k"], ["t", "s"], F.lit(1), "n", how="sum", chunk_rows=100, initial=state)
    assert {r.s: r.n for r in got.collect()} == {**{i: 11 + i for i in range(900)}, 900: 21}


def test_deciding_where_to_cut_reads_rows_twice_at_most(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def key(i):
        seen.add(1)
        return "hot" if i % 3 else "small"

    rows = spark.range(900).select(key("id").alias("k"), F.timestamp_seconds("id").alias("t"), F.col("id").alias("s"))
    got = running(rows, ["k"], ["t", "s"], F.lit(1), "n", how="sum", chunk_rows=350)
    assert seen.value <= 2 * 900
    assert sorted(r.n for r in got.collect()) == sorted([*range(1, 601), *range(1, 301)])


def test_a_second_scan_uses_the_cuts_of_the_first(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(i):
        seen.add(1)
        return i

    rows = spark.range(900).select(F.when(F.col("id") % 3 > 0, "hot").alias("k"), F.timestamp_seconds("id").alias("t"), F.col("id").alias("s"))
    first = running(rows, ["k"], ["t", "s"], F.lit(1), "n", how="sum", chunk_rows=50, keep_chunks=True)
    some = first.where("n % 2 = 0").withColumn("n", counted("n"))
    scan = lambda df: running(df, ["k"], ["t", "s"], F.when(F.col("n") % 10 == 0, F.struct("n")), "last", inclusive=False, chunk_rows=50, size_from=(rows, 1))
    second = scan(some)
    assert seen.value == 0
    got = sorted((r.k or "", r.n, r.last and r.last.n) for r in second.collect())
    assert got == [(k, n, (n - 1) // 10 * 10 or None) for k, most in (("", 300), ("hot", 600)) for n in range(2, most + 1, 2)]
    assert "__scan_chunk" not in second.columns


def _tasks_of(spark, tables, monkeypatch, query):
    monkeypatch.setattr("streamviews.operators.scans.TASK_ROWS", 100)
    tables("status_events", [(f"m{i % 400}", "AB"[i // 400 % 2], T0 + dt.timedelta(seconds=i)) for i in range(4000)])
    return query(spark, tables.root).groupBy(F.spark_partition_id()).count().count()


def test_durations_use_more_tasks_for_more_rows(spark, tables, monkeypatch):
    assert _tasks_of(spark, tables, monkeypatch, status_durations) > 20


def test_intervals_use_more_tasks_for_more_rows(spark, tables, monkeypatch):
    assert _tasks_of(spark, tables, monkeypatch, status_intervals) > 20
