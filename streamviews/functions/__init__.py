"""Column expressions shared by the operators."""

from streamviews.functions.rows import record_field, record_text, stable_row_id
from streamviews.functions.times import (
    as_interval,
    elapsed_seconds,
    floor_to_width,
    micros,
    utc_date,
)
from streamviews.functions.json import json_object
from streamviews.functions.ints import strict_int32, is_valid_int32

__all__ = [
    "record_field",
    "record_text",
    "stable_row_id",
    "as_interval",
    "elapsed_seconds",
    "floor_to_width",
    "micros",
    "utc_date",
    "json_object",
    "strict_int32",
    "is_valid_int32",
]
