"""Frequency tables, lookups and top-k summaries.

Exact frequencies are a grouped count: a mergeable table whose partial
counts are combined by summing.  Approximate top-k uses a bounded-size
frequent-items sketch that can be stored per partition, per day or per
micro-batch and merged later without losing its error guarantee.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def lookup_columns(counts: DataFrame, key: str, values: Sequence[str], count_col: str = "count",
                   prefix: str = "freq_") -> DataFrame:
    """One column per looked-up value: the group's count if its key equals
    the value, else 0."""
    cols = [
        F.when(F.col(key) == F.lit(v), F.col(count_col)).otherwise(F.lit(0)).cast("long").alias(f"{prefix}{i}")
        for i, v in enumerate(values, start=1)
    ]
    return counts.select(key, *cols)


def top_k(counts: DataFrame, item: str, k: int, count_col: str = "count") -> DataFrame:
    """The ``k`` largest counts, ties by item in code point order, ranked
    from 1.  Planned as a take-ordered (per-partition top-k, then merge)."""
    top = counts.orderBy(F.col(count_col).desc(), F.col(item).asc()).limit(k)
    w = Window.orderBy(F.col(count_col).desc(), F.col(item).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), item, count_col)


def top_k_per_group(counts: DataFrame, group: str, item: str, k: int, count_col: str = "count") -> DataFrame:
    w = Window.partitionBy(group).orderBy(F.col(count_col).desc(), F.col(item).asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(group, "rank", item, count_col)
    )


_ONE = "__one_group"


def _grouped(df: DataFrame, groups: Sequence[str], agg) -> DataFrame:
    # A constant grouping key instead of a global aggregate: partitions
    # without input then emit no partial sketch at all.
    if groups:
        return df.groupBy(*groups).agg(agg)
    return df.groupBy(F.lit(0).alias(_ONE)).agg(agg).drop(_ONE)


def top_k_sketch(df: DataFrame, item: str, tracked: int = 10_000, groups: Sequence[str] = ()) -> DataFrame:
    """Per group, a storable frequent-items sketch of ``item`` (NULLs left out)."""
    agg = F.expr(f"approx_top_k_accumulate(`{item}`, {int(tracked)})").alias("sketch")
    return _grouped(df.where(F.col(item).isNotNull()), groups, agg)


def merge_sketches(sketches: DataFrame, tracked: int = 10_000, groups: Sequence[str] = ()) -> DataFrame:
    """Merge stored sketches (per group) into one."""
    agg = F.expr(f"approx_top_k_combine(sketch, {int(tracked)})").alias("sketch")
    return _grouped(sketches, groups, agg)


def sketch_top_k(sketches: DataFrame, item: str, k: int, tracked: int = 10_000) -> DataFrame:
    """Expand a merged sketch into ``k`` ranked rows ``(rank, item, count)``.

    Every tracked item is estimated before ranking, so that ties are broken
    by item exactly as in the exact form."""
    cand = sketches.select(F.inline(F.expr(f"approx_top_k_estimate(sketch, {int(tracked)})")))
    cand = cand.select(F.col("item").alias(item), F.col("count").cast("long").alias("count"))
    return top_k(cand, item, k)
