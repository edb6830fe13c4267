"""Raw inputs: reading delivered Parquet tables and loading them once."""

from galley.sources.tables import RAW_TABLE_NAMES, read_table, read_tables

__all__ = ["RAW_TABLE_NAMES", "read_table", "read_tables"]
