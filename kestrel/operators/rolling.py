"""Rolling (running) per-key aggregates: one output row per input row.

A keyed stream reduced with a running function emits the aggregate so far
after every element. On a table that is a running window in arrival order;
:func:`kestrel.operators.ordered.running_aggregates` computes it without
putting a hot key into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordered import Running, running_aggregates


def rolling_reduce(readings: DataFrame, key: str = "id", order: Sequence[str] = ("seq",),
                   buckets: int | None = None) -> DataFrame:
    """Add max_timestamp and min_temperature so far for the row's key, taken independently."""
    return running_aggregates(readings, [key], order, [
        Running("max_timestamp", "max", F.col("timestamp")),
        Running("min_temperature", "min", F.col("temperature")),
    ], buckets=buckets)


def rolling_sum(readings: DataFrame, key: str = "id", order: Sequence[str] = ("seq",),
                buckets: int | None = None) -> DataFrame:
    """Add temperature_sum so far and first_timestamp, the key's first timestamp."""
    return running_aggregates(readings, [key], order, [
        Running("temperature_sum", "sum", F.col("temperature")),
        Running("first_timestamp", "first", F.col("timestamp")),
    ], buckets=buckets)


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "count",
                  buckets: int | None = None) -> DataFrame:
    """Add ``name``: how many rows of the same key come at or before this one."""
    return running_aggregates(df, keys, order, [Running(name, "count", F.lit(1))], buckets=buckets)
