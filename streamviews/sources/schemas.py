"""Declared schemas of the landed event streams.

Schemas are fixed and declared, never inferred.  Every stream ends with the
two ingest columns: ``arrival_timestamp`` (UTC, microseconds; one stamp per
micro-batch) and ``arrival_seq`` (the source's record id).  Records with equal
``arrival_seq`` are redelivered copies and count once.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ARRIVAL_FIELDS = [
    StructField("arrival_timestamp", TimestampType(), True),
    StructField("arrival_seq", LongType(), True),
]


def _stream(*fields: StructField) -> StructType:
    return StructType(list(fields) + ARRIVAL_FIELDS)


SCHEMAS: dict[str, StructType] = {
    "status_events": _stream(
        StructField("machine_name", StringType()),
        StructField("status", StringType()),
        StructField("event_timestamp", TimestampType()),
    ),
    "status_begins": _stream(
        StructField("correlation_id", StringType()),
        StructField("machine_name", StringType()),
        StructField("status", StringType()),
        StructField("event_timestamp", TimestampType()),
    ),
    "status_ends": _stream(
        StructField("correlation_id", StringType()),
        StructField("event_timestamp", TimestampType()),
    ),
    "product_checks": _stream(
        StructField("product_id", StringType()),
        StructField("ok", BooleanType()),
    ),
    "time_events": _stream(
        StructField("machine_uuid", StringType()),
        StructField("type", StringType()),
        StructField("value", LongType()),
        StructField("event_timestamp", TimestampType()),
    ),
    "type_events": _stream(
        StructField("event_id", StringType()),
        StructField("type", StringType()),
    ),
    "name_updates": _stream(
        StructField("id", IntegerType()),
        StructField("name", StringType()),
    ),
    "user_signins": _stream(
        StructField("user_id", StringType()),
    ),
    "succession_ids": _stream(
        StructField("id", StringType()),
    ),
    "timed_ids": _stream(
        StructField("id", IntegerType()),
        StructField("event_timestamp", TimestampType()),
    ),
}


def schema_of(name: str) -> StructType:
    return SCHEMAS[name]
