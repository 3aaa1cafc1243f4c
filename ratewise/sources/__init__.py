"""Readers for the landed tables and for tables this package writes."""

from ratewise.sources.tables import read_model, read_raw, read_table, table_path

__all__ = ["read_model", "read_raw", "read_table", "table_path"]
