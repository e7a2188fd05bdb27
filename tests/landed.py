"""Times and small landed tables for tests."""

from __future__ import annotations

import datetime as dt
import os

from streamviews.sources.schemas import schema_of

BASE = dt.datetime(2019, 1, 1)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def write_table(spark, root: str, name: str, payloads, arrivals=None, seqs=None) -> None:
    """Write ``payloads`` (tuples of the table's payload columns) as a landed
    table.  Record i (from 1) arrives at +i s with sequence i unless
    ``arrivals`` / ``seqs`` say otherwise."""
    schema = schema_of(name)
    rows = []
    for i, p in enumerate(payloads, start=1):
        arrival = arrivals[i - 1] if arrivals is not None else at(i)
        seq = seqs[i - 1] if seqs is not None else i
        rows.append(tuple(p) + (arrival, seq))
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(root, f"{name}.parquet")
    )
