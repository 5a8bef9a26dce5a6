"""Raw-table schemas, readers and snapshot sinks."""

from assay.sources.readers import input_state, read_csv, read_raw, read_table, nan_to_null
from assay.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from assay.sources.snapshots import latest_version, read_snapshot, write_snapshot

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "input_state", "latest_version", "nan_to_null", "read_csv", "read_raw", "read_snapshot",
           "read_table", "write_snapshot"]
