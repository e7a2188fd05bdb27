"""JSON export of rows: NULL fields are kept and timestamps carry
microseconds and an explicit UTC offset (``2019-01-01T00:00:04.000000+00:00``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}


def json_object(*columns: Column) -> Column:
    """A JSON object string holding the given (named) columns."""
    return F.to_json(F.struct(*columns), JSON_OPTIONS)
