"""Readers of the raw tables and the versioned table store the jobs publish into."""

from shelfspark.sources.tables import Tables, load_tables, tables
from shelfspark.sources.store import TableStore

__all__ = ["Tables", "TableStore", "load_tables", "tables"]
