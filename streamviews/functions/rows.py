"""Stable row ids hashed from the text form of a record of key columns.

A group key such as ``(machine_uuid, type)`` is written the way a SQL record
literal is printed, ``(a,b)``, and hashed with MD5.  The id is the same for the
same key values in every run and every job, so a later delete record can name
the row an earlier insert created.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that force a field of the record text into double quotes:
# ASCII white space (space, tab, newline, vertical tab, form feed, carriage
# return), comma, both parentheses, double quote and backslash.
_NEEDS_QUOTES = r'[ \t\n\x0B\f\r,()"\\]'


def record_field(value: Column) -> Column:
    """Text of one field inside a record literal.

    NULL is written as nothing; an empty string, or a value holding a special
    character, is double-quoted, with quotes and backslashes doubled.
    """
    text = value.cast("string")
    doubled = F.regexp_replace(text, r'(["\\])', "$1$1")
    return (
        F.when(text.isNull(), F.lit(""))
        .when((text == "") | text.rlike(_NEEDS_QUOTES), F.concat(F.lit('"'), doubled, F.lit('"')))
        .otherwise(text)
    )


def record_text(*values: Column) -> Column:
    """``(f1,f2,...)`` for the given columns."""
    fields = [record_field(v) for v in values]
    body = fields[0]
    for f in fields[1:]:
        body = F.concat(body, F.lit(","), f)
    return F.concat(F.lit("("), body, F.lit(")"))


def stable_row_id(*values: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 record text of the given key columns."""
    return F.md5(record_text(*values).cast("binary"))
