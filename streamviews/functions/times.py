"""Time arithmetic on UTC instants, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def as_interval(width) -> dt.timedelta:
    """Normalise a width given as a timedelta, a number of seconds or text
    such as ``'10 seconds'``, ``'5 minutes'`` or ``'24 hours'``."""
    if isinstance(width, dt.timedelta):
        return width
    if isinstance(width, (int, float)):
        return dt.timedelta(seconds=width)
    return pd.Timedelta(str(width)).to_pytimedelta()


def width_micros(width) -> int:
    w = as_interval(width)
    return (w.days * 86_400 + w.seconds) * MICROS_PER_SECOND + w.microseconds


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(ts)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """``end - start`` in fractional seconds with microsecond precision;
    NULL when either side is NULL."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def floor_to_width(ts: Column, width) -> Column:
    """Start of the fixed-width bucket holding ``ts``; buckets are whole
    multiples of ``width`` counted from 1970-01-01 00:00:00 UTC."""
    w = width_micros(width)
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(w)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))
