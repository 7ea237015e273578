"""Sources and sinks: typed table scans, CSV export and import, JSON requests."""

from wattspark.sources.tables import SCHEMAS, Tables, read_jdbc, read_table, table_path

__all__ = ["SCHEMAS", "Tables", "read_jdbc", "read_table", "table_path"]
