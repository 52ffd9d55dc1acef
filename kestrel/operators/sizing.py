"""Size-checked broadcast of small tables.

A broadcast join copies one side to every executor, which is only safe when
that side is known to be small. ``bounded_broadcast`` proves the bound with a
count that stops after ``max_rows + 1`` rows; above it the join falls back to
a shuffle join (and AQE may still broadcast it at runtime if it turns out
small after filtering).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
