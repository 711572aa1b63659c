"""Readers for the input tables."""

from scoreline.sources.tables import read_table, spread, table_path

__all__ = ["read_table", "spread", "table_path"]
