"""Sources: stored tables, line feeds, message-queue topics, CSV tables and custom replays."""

from kestrel.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
