"""Status timelines equal a literal record-by-record walk of the rules, on
random inputs with ties, late records, NULLs and redelivered copies."""

import datetime as dt
import random
from collections import Counter

import pytest

from compare import rows_of_spark
from streamviews.operators.timelines import closed_intervals, current_pairs, status_changes

T0 = dt.datetime(2025, 6, 1)
SCHEMA = "machine_name string, status string, event_timestamp timestamp, arrival_timestamp timestamp, arrival_seq long"


def walk(records):
    """Per machine in arrival order: the first timed record sets the pair;
    a record with event time >= the current start replaces it and emits the
    replaced pair when start or status differ."""
    intervals, current = Counter(), {}
    for m, st, ev, arr, seq in sorted(set(records), key=lambda r: (r[3], r[4])):
        if ev is None:
            current.setdefault(m, None)
            continue
        pair = current.get(m)
        if pair is None:
            current[m] = (ev, st)
        elif ev >= pair[0]:
            if (ev, st) != pair:
                intervals[(m, pair[1], pair[0], ev)] += 1
            current[m] = (ev, st)
    cur = Counter((m, p[1] if p else None, p[0] if p else None) for m, p in current.items())
    return intervals, cur


def random_records(seed, n=600):
    rnd = random.Random(seed)
    recs = []
    for i in range(n):
        m = rnd.choice(["hot", "hot", "hot", "a", "A ", None])
        st = rnd.choice(["PRODUCING", "IDLE", "", None])
        ev = None if rnd.random() < 0.05 else T0 + dt.timedelta(minutes=rnd.randint(0, 60))
        arr = T0 + dt.timedelta(minutes=i // 5)  # five records share each arrival stamp
        recs.append((m, st, ev, arr, i))
    recs += rnd.sample(recs, 30)  # redelivered copies
    return recs


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("chunk", [None, 20])
def test_intervals_match_walk(spark, seed, chunk):
    recs = random_records(seed)
    df = spark.createDataFrame(recs, SCHEMA)
    kwargs = {} if chunk is None else {"chunk_rows": chunk}
    want_intervals, want_current = walk(recs)
    assert rows_of_spark(closed_intervals(status_changes(df, **kwargs))) == want_intervals
    assert rows_of_spark(current_pairs(df)) == want_current
