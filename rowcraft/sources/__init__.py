"""Declared table schemas, batch and stream readers, and writers."""

from rowcraft.sources.tables import SCHEMAS, read_table, read_table_stream, read_table_with_extras, table_path

__all__ = ["SCHEMAS", "read_table", "read_table_stream", "read_table_with_extras", "table_path"]
