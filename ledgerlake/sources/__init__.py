"""Sources and sinks: raw table scans, stream readers and versioned table storage."""

from ledgerlake.sources.storage import (
    append_rows,
    current_version,
    new_work_dir,
    publish,
    publish_view,
    read_current,
    replace,
    work_root,
)
from ledgerlake.sources.tables import SCHEMAS, Tables, conform_schema, read_stream, scan_table, table_path

__all__ = [
    "SCHEMAS",
    "Tables",
    "append_rows",
    "conform_schema",
    "current_version",
    "publish_view",
    "new_work_dir",
    "publish",
    "read_current",
    "read_stream",
    "replace",
    "scan_table",
    "table_path",
    "work_root",
]
