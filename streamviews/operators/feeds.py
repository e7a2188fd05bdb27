"""Change feeds of running and trailing-window counts.

A trailing-window count changes when a record arrives and again, with no new
input, when it ages out ``width`` later.  Each record therefore contributes
``+1`` at its arrival and ``-1`` at its expiry.  Summing those per key and
instant (map-side partial aggregation absorbs hot keys) and then running a
sum over instants gives the count just after every instant.  Arrivals and
expiries at the same instant merge, and instants whose changes cancel emit
nothing.  Retraction is exact: expired rows leave the counts.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamviews.functions.times import as_interval
from streamviews.operators.scans import CHUNK_ROWS, running

ARRIVAL = "arrival_timestamp"


def signed_deltas(records: DataFrame, keys: Sequence[str], width, at: str = ARRIVAL,
                  measures: dict[str, Column] | None = None) -> DataFrame:
    """``+m`` at each record's ``at`` and ``-m`` at ``at + width`` for each
    measure (``delta`` = 1 always), summed per key and instant ``t``."""
    measures = dict(measures or {})
    measures["delta"] = F.lit(1)
    vals = [F.struct(*[m.cast("long").alias(n) for n, m in measures.items()])]
    neg = [F.struct(*[(-m.cast("long")).alias(n) for n, m in measures.items()])]
    w = F.lit(as_interval(width))
    events = records.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.col(at).alias("t"), vals[0].alias("m")),
                F.struct((F.col(at) + w).alias("t"), neg[0].alias("m")),
            )
        ).alias("e"),
    ).select(*keys, F.col("e.t").alias("t"), "e.m.*")
    return events.groupBy(*keys, "t").agg(*[F.sum(n).alias(n) for n in measures])


def window_count_changes(
    records: DataFrame,
    keys: Sequence[str],
    width,
    until: Column,
    chunk_rows: int = CHUNK_ROWS,
    raw: DataFrame | None = None,
) -> DataFrame:
    """Per key and instant ``t <= until`` where the trailing count changes:
    ``keys``, ``t``, ``delta``, ``old_count``, ``new_count`` (0 for empty).

    ``records`` must hold each record once; ``raw``, the same records before
    copy removal, if given, sizes the scan's chunks without recomputing it."""
    deltas = signed_deltas(records, keys, width).where((F.col("delta") != 0) & (F.col("t") <= until))
    fed = running(deltas, keys, ["t"], F.col("delta"), "new_count", how="sum", inclusive=True,
                  chunk_rows=chunk_rows, size_from=(raw if raw is not None else records, 2))
    return fed.withColumn("old_count", F.col("new_count") - F.col("delta"))


def running_counts(
    records: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    out: str = "new_count",
    chunk_rows: int = CHUNK_ROWS,
    raw: DataFrame | None = None,
) -> DataFrame:
    """Inclusive running count of each key's records in ``order``; ``raw``
    (the records before copy removal) sizes the chunks if given."""
    size_from = (raw, 1) if raw is not None else None
    return running(records, keys, order, F.lit(1).cast("long"), out, how="sum", inclusive=True,
                   chunk_rows=chunk_rows, size_from=size_from)


def null_if_zero(c: Column) -> Column:
    return F.when(c != 0, c)


def append_feed(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Change feed of a view that keeps every row: each stored row is one
    change whose ``new`` image is the row and whose ``old`` image is NULL."""
    new = F.struct(*[F.col(c) for c in columns])
    return rows.select(
        F.lit(None).cast(rows.select(new.alias("n")).schema["n"].dataType).alias("old"),
        new.alias("new"),
    )
