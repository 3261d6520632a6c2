"""Table scans with declared schemas, previews and table sinks."""

from larder.sources.schemas import SCHEMAS
from larder.sources.tables import preview, read_table, read_tables, table_path

__all__ = ["SCHEMAS", "preview", "read_table", "read_tables", "table_path"]
