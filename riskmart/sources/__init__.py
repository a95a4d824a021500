"""Readers for the landing tables and card extracts, and sinks for the reporting outputs."""

from riskmart.sources.tables import read_table, read_tables, with_file_position

__all__ = ["read_table", "read_tables", "with_file_position"]
