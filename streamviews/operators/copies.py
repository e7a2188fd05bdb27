"""Removal of redelivered copies.

A source may deliver a record twice; copies are equal in every column and
share ``arrival_seq``.  Counting operators need each record once.  Operators
built on maxima (latest value, running maximum, previous record) give the same
answer with or without copies and skip this shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

SEQ = "arrival_seq"


def drop_copies(df: DataFrame) -> DataFrame:
    """One row per ``arrival_seq``.

    Copies are equal in every column, so removing equal rows of the selected
    columns (which must include ``arrival_seq``) removes exactly the copies.
    That plans as a hash aggregate with map-side combining; keeping one row
    per id with ``first()`` of the other columns would need a sort-based
    aggregate for text columns.  The shuffle hashes whole rows, which carry
    the unique ``arrival_seq``, so a hot key is spread like any other.
    """
    if SEQ not in df.columns:
        raise ValueError("drop_copies needs the arrival_seq column")
    return df.distinct()

