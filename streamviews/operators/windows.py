"""Trailing windows that end at an ``as_of`` instant.

A record is live at ``as_of`` when it arrived within the last ``width``:
``as_of - width < arrival_timestamp <= as_of``.  The window is exact, and it
is evaluated when the view is read, so rows age out with no new input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamviews.functions.times import as_interval

ARRIVAL = "arrival_timestamp"


def greatest_micros(df: DataFrame, column: str = ARRIVAL) -> int | None:
    """Greatest value of a timestamp column as epoch microseconds (one
    aggregate over one column; a single number reaches the driver)."""
    return df.agg(F.unix_micros(F.max(column))).collect()[0][0]


def instant(micros: int | None) -> Column:
    """A timestamp literal from epoch microseconds; folded to a constant,
    so filters on it reach the Parquet scan and skip row groups."""
    if micros is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(micros))


def as_of_column(df: DataFrame, as_of=None, column: str = ARRIVAL, plus=None) -> Column:
    """The ``as_of`` instant as a column.

    With no explicit value it is the greatest ``column`` of ``df``, computed
    once up front so that the window bounds are literals in the plan.
    """
    if as_of is None:
        col = instant(greatest_micros(df, column))
    elif isinstance(as_of, Column):
        col = as_of
    else:
        col = F.lit(as_of).cast("timestamp")
    if plus is not None:
        col = col + F.lit(as_interval(plus))
    return col


def greatest_of(*frames_and_columns) -> Column:
    """The greatest value of a timestamp column across several frames."""
    values = [v for v in (greatest_micros(df, c) for df, c in frames_and_columns) if v is not None]
    return instant(max(values) if values else None)


def is_live(as_of: Column, width, column: str = ARRIVAL) -> Column:
    ts = F.col(column)
    return (ts > as_of - F.lit(as_interval(width))) & (ts <= as_of)


def trailing(df: DataFrame, as_of: Column, width, column: str = ARRIVAL) -> DataFrame:
    """Rows of ``df`` live at ``as_of`` in a trailing window of ``width``."""
    return df.where(is_live(as_of, width, column))


def arrived_by(df: DataFrame, as_of: Column) -> DataFrame:
    return df.where(F.col(ARRIVAL) <= as_of)

