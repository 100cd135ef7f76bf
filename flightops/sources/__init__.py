"""Stored tables: declared schemas, reading and appending."""

from flightops.sources.tables import SCHEMAS, TableStore, read_table, shared_dir, written

__all__ = ["SCHEMAS", "TableStore", "read_table", "shared_dir", "written"]
