"""Strict reading of text as a 32-bit integer.

A value is read when, after trimming leading and trailing ASCII white space,
it is an optional sign followed by ASCII digits and lies in the 32-bit range.
NULL is a valid value and stays NULL.  Everything else is invalid and must be
set aside rather than silently turned into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_SPACE = r"[ \t\n\x0B\f\r]"
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, rf"^{_ASCII_SPACE}+|{_ASCII_SPACE}+$", "")


def _as_long(text: Column) -> Column:
    t = _trimmed(text)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("bigint"))


def is_valid_int32(text: Column) -> Column:
    """True when ``text`` is NULL or reads as a 32-bit integer."""
    v = _as_long(text)
    return text.isNull() | (v.isNotNull() & v.between(-(2**31), 2**31 - 1))


def strict_int32(text: Column) -> Column:
    """The integer value of ``text``; NULL for NULL or invalid text."""
    v = _as_long(text)
    return F.when(v.between(-(2**31), 2**31 - 1), v.cast("int"))
