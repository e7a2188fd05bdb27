"""Change export: keyed insert/delete records with JSON payloads, and the
fold that rebuilds a view from its exported changes.

A change record is ``(view_name, row_id, op, data, ...)``: ``op`` is ``'I'``
for an insert or update, with the new row as JSON in ``data``, and ``'D'``
for a removal, with NULL ``data``.  Downstream systems apply the records by
``row_id`` in change order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamviews.functions.json import JSON_OPTIONS


def change_records(view_name: str, row_id: Column, present: Column, payload: Column) -> list[Column]:
    """Columns ``view_name, row_id, op, data`` of a change record."""
    return [
        F.lit(view_name).alias("view_name"),
        row_id.alias("row_id"),
        F.when(present, F.lit("I")).otherwise(F.lit("D")).alias("op"),
        F.when(present, F.to_json(payload, JSON_OPTIONS)).alias("data"),
    ]


def fold_changes(changes: DataFrame, at: Column, schema: StructType, order: str = "changed_at") -> DataFrame:
    """The view as of ``at``: per ``row_id`` the last change at or before
    ``at``; rows whose last change is a delete are gone.  Returns the
    payload's fields parsed with ``schema``."""
    last = (
        changes.where(F.col(order) <= at)
        .groupBy("row_id")
        .agg(F.max(F.struct(F.col(order), F.col("op"), F.col("data"))).alias("last"))
        .where(F.col("last.op") == "I")
    )
    return last.select(F.from_json(F.col("last.data"), schema, JSON_OPTIONS).alias("row")).select("row.*")
