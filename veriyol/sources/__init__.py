"""Readers and parsers that turn stored tables and raw lines into typed DataFrames."""

from veriyol.sources.tables import REGISTER_COLUMNS, read_register, read_table, table_path

__all__ = ["REGISTER_COLUMNS", "read_register", "read_table", "table_path"]
