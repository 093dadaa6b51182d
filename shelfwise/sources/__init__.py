"""Input tables and the ingest jobs that clean them."""

from shelfwise.sources.tables import SCHEMAS, Inputs, read_table

__all__ = ["SCHEMAS", "Inputs", "read_table"]
