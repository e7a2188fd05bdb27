"""Declared schemas, batch and stream readers, and durable event logs."""

from streamviews.sources.schemas import SCHEMAS, schema_of
from streamviews.sources.tables import read_table, read_stream, table_path
from streamviews.sources.workdir import work_dir, new_run_dir

__all__ = ["SCHEMAS", "schema_of", "read_table", "read_stream", "table_path", "work_dir", "new_run_dir"]
