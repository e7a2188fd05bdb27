"""Ordered scans that stay parallel when one key holds most of the rows.

Many views walk a key's records in arrival order: a running maximum (the
current status), the previous record (transitions), a running count (count
deltas).  A window partitioned by the key alone would put a hot key - a
machine with a third of all rows - into a single task.

Here the rows of a key are cut into chunks of at most ``chunk_rows`` records,
and each chunk is one window partition.  What a chunk needs from earlier rows
of its key is an associative summary: the maximum or the sum over all earlier
chunks.  It is computed on the small table of per-chunk summaries and joined
in as one extra leading row per chunk (a union, not a join), so the big table
is shuffled once, on ``(key, chunk)``.

Only keys that hold more than a chunk are cut, each by its own density: into
spans of time that hold half a chunk on average, and a span that holds too
much into parts of about a chunk.  An instant with more records than that is
cut by record number.  So a burst adds the chunks it needs and no more, and
where no key is that large, the scan is a plain window per key.  The tables
that tell where to cut are small and worked out once, and the scan uses as
many tasks as keep each at about ``TASK_ROWS`` records.  A chunk is at most half
of that, as several chunks may meet in one task.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TASK_ROWS = 250_000
CHUNK_ROWS = TASK_ROWS // 2

_V = "__scan_value"
_CHUNK = "__scan_chunk"
_REAL = "__scan_real"
_ALL = "__scan_all"

_AGGS = {"max": F.max, "sum": F.sum}
_PLACE = ("span", "part", "instant", "number")


def key_sizes(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Rows of all keys together, and of the key that has most."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(F.sum("n"), F.max("n")).first()
    return sizes[0] or 0, sizes[1] or 0


def _kept(table: DataFrame) -> DataFrame:
    """A small table with its rows worked out, so that no later step does it again."""
    return table.sparkSession.createDataFrame(table.collect(), table.schema)


def _beside(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with the columns of a small table; NULL keys are equal.  The
    tables here have at most two rows per chunk."""
    other = {k: f"__scan_{i}" for i, k in enumerate(keys)}
    same = [F.col(k).eqNullSafe(F.col(n)) for k, n in other.items()]
    return df.join(F.broadcast(table.withColumnsRenamed(other)), same, "left").drop(*other.values())


def large_keys(df: DataFrame, by: Sequence[str], order: Sequence[str], chunk_rows: int) -> tuple[int, int, DataFrame]:
    """Rows of all keys together and of the key that has most, and the keys
    with more than ``chunk_rows`` rows, with where their time starts and the
    width of the spans that it is cut into.  ``df`` is read once for all."""
    at, limit = F.unix_micros(order[0]), F.lit(chunk_rows)
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.min(at).alias("__from"), F.max(at).alias("to"))
    width = F.greatest(F.lit(1), F.floor((F.col("to") - F.col("__from") + 1) * limit.cast("double") / (2 * F.col("n"))))
    cut = F.when(F.col("n") > limit, F.struct(*by, "__from", width.alias("__width")))
    found = sizes.agg(F.sum("n").alias("total"), F.max("n").alias("largest"), F.collect_list(cut).alias("large"))
    total, largest, large = found.first()
    return total or 0, largest or 0, df.sparkSession.createDataFrame(large, found.schema["large"].dataType.elementType)


def chunked(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk_rows: int, large: DataFrame | None = None) -> DataFrame:
    """``df`` with the chunk of each row, ascending in ``order`` within a key;
    NULL for keys that are not cut."""
    columns, by = df.columns, list(keys) or [_ALL]
    rows = df.withColumn(_ALL, F.lit(0))
    large = large or large_keys(rows, by, order, chunk_rows)[2]
    rows = rows.withColumn("__at", F.unix_micros(order[0]))
    rows = rows.withColumn("__number", F.col(order[1]).cast("long") if len(order) > 1 else F.lit(0).cast("long"))
    count, limit = F.count(F.lit(1)).alias("n"), F.lit(chunk_rows)

    rows = _beside(rows, large, by)
    rows = rows.withColumn("__span", F.floor((F.col("__at") - F.col("__from")) / F.col("__width")))
    place = [F.col("__span")]

    by.append("__span")
    full = _kept(rows.where(F.col("__span").isNotNull()).groupBy(*by).agg(count).where(F.col("n") > limit))
    if not full.isEmpty():
        held = _beside(rows, full, by).where(F.col("n").isNotNull()).groupBy(*by, "__at").agg(
            count, F.min("__number").alias("first"), F.max("__number").alias("last"))
        in_span = Window.partitionBy(*by).orderBy("__at")
        before = F.coalesce(F.sum("n").over(in_span.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        held = held.withColumn("part", F.floor(before / limit))
        starts = F.when(F.col("part") > F.coalesce(F.lag("part").over(in_span), F.lit(-1)), F.col("__at"))
        step = F.ceil((F.col("last") - F.col("first") + 1) * limit.cast("double") / F.col("n"))
        busy = F.when(F.col("n") > limit, F.struct(F.col("__at").alias("at"), "first", step.alias("step")))
        cuts = held.withColumn("starts", starts).groupBy(*by).agg(F.collect_list("starts").alias("__starts"), F.collect_list(busy).alias("__busy"))

        rows = _beside(rows, _kept(cuts), by).withColumn("__hit", F.get(F.filter("__busy", lambda b: b["at"] == F.col("__at")), F.lit(0)))
        place += [
            F.size(F.filter("__starts", lambda s: s <= F.col("__at"))), F.col("__hit").isNotNull().cast("int"),
            F.floor((F.col("__number") - F.col("__hit.first")) / F.col("__hit.step")),
        ]
    place += [F.lit(0)] * (len(_PLACE) - len(place))
    chunk = F.struct(*(F.coalesce(p.cast("long"), F.lit(0).cast("long")).alias(n) for n, p in zip(_PLACE, place, strict=True)))
    return rows.select(*columns, F.when(F.col("__span").isNotNull(), chunk).alias(_CHUNK))


def _summaries(rows: DataFrame, by: Sequence[str], how: str) -> DataFrame:
    """The maximum or sum of each chunk.

    Spark sorts all rows to find the greatest struct of a group, but not for
    the greatest number or time.  So only rows that have the greatest first
    field are compared as a whole."""
    kind = rows.schema[_V].dataType
    if how == "max" and isinstance(kind, StructType):
        first = F.col(_V)[kind.names[0]]
        rows = _beside(rows, rows.groupBy(*by).agg(F.max(first).alias("__top")), by).where(first.eqNullSafe(F.col("__top")))
    return rows.groupBy(*by).agg(_AGGS[how](_V).alias(_V))


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    how: str = "max",
    inclusive: bool = True,
    chunk_rows: int = CHUNK_ROWS,
    initial: DataFrame | None = None,
    size_from: tuple | None = None,
    keep_chunks: bool = False,
) -> DataFrame:
    """Add ``out`` = running ``how`` ('max' or 'sum') of ``value`` over each
    key's rows in ``order``, including the current row or only earlier ones.

    ``order`` must be a total order within a key: a timestamp, and a record
    number where several rows share one.  ``initial`` optionally holds a
    starting value per key (columns ``keys`` + ``value``), for example the
    state left by earlier micro-batches.  ``size_from`` = ``(raw_df,
    rows_per_record)`` tells from a cheaper input whether a key is large.
    ``keep_chunks`` leaves the chunks of the rows in the result.  Another scan
    of all or some of these rows, by the same keys and order, then finds them
    there, and need not work the rows out again to cut them.
    """
    agg = _AGGS[how]
    keys = list(keys)
    is_cut = _CHUNK in df.columns and initial is None
    df = df if is_cut else df.drop(_CHUNK)
    base = df.withColumn(_V, value)
    by, carry, every = keys, None, keys or [_ALL]
    find_large = lambda: large_keys(base.withColumn(_ALL, F.lit(0)), every, order, chunk_rows)
    if size_from is None:
        per_record = 1
        total, largest, large = find_large()
    else:
        sized, per_record = size_from
        total, largest = key_sizes(sized, keys)
    if initial is not None:
        carry = initial.select(*keys, F.col("value").alias(_V))
    if is_cut:
        # Rows of a chunk are together and in order already.  Keys that are
        # whole stay in, so that Spark reads the same shuffled rows again.
        by = [*keys, _CHUNK]
        before = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
        earlier = F.when(F.col(_CHUNK).isNotNull(), agg(_V).over(before))
        carry = base.groupBy(*by).agg(agg(_V).alias(_V)).select(*by, earlier.alias(_V)).where(F.col(_V).isNotNull())
    elif largest * per_record > chunk_rows:
        by = [*keys, _CHUNK]
        large = large if size_from is None else find_large()[2]
        base = chunked(base, keys, order, chunk_rows, large)
        parts = _summaries(base.where(F.col(_CHUNK).isNotNull()), by, how)
        if carry is not None:
            first = F.struct(*(F.lit(-(2**62)).cast("long").alias(n) for n in _PLACE))
            carry = _beside(carry.withColumn(_ALL, F.lit(0)), large, every).withColumn(_CHUNK, F.when(F.col("__from").isNotNull(), first))
            parts = parts.unionByName(carry.select(*by, _V))
        before = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
        earlier = F.when(F.col(_CHUNK).isNull(), F.col(_V)).otherwise(agg(_V).over(before))
        carry = parts.select(*by, earlier.alias(_V)).where(F.col(_V).isNotNull())

    rows = base.withColumn(_REAL, F.lit(True))
    if carry is not None:
        rows = rows.unionByName(carry.withColumn(_REAL, F.lit(False)), allowMissingColumns=True)
    tasks = math.ceil(total * per_record / TASK_ROWS)
    # Without a number of its own, the shuffle may be merged down to about one task per core.
    spark = df.sparkSession
    if by and tasks > min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism):
        rows = rows.repartition(tasks, *by)
    w = (
        Window.partitionBy(*by)
        .orderBy(F.col(_REAL), *[F.col(c) for c in order])
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return rows.withColumn(out, agg(_V).over(w)).where(F.col(_REAL)).drop(_V, _REAL, *([] if keep_chunks else [_CHUNK]))


def previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
    out: str,
    chunk_rows: int = CHUNK_ROWS,
    initial: DataFrame | None = None,
    size_from: tuple | None = None,
) -> DataFrame:
    """Add ``out``: a struct of ``order`` + ``payload`` of the key's previous
    row in ``order`` (NULL for the first).  Exact copies of a row see their
    twin as the previous row."""
    node = F.struct(*[F.col(c) for c in list(order) + list(payload)])
    return running(df, keys, order, node, out, how="max", inclusive=False,
                   chunk_rows=chunk_rows, initial=initial, size_from=size_from)
