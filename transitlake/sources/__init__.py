"""Sources and sinks: table reads, landed-file listing, layout-aware file reads, table writes."""

from transitlake.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
