"""Readers and writers: declared-schema table scans, CSV/TSV, JSON reports."""

from orchard.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
