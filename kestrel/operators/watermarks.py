"""Exact watermarks computed as columns, and lateness classes.

A watermark is the engine's claim that no earlier event time will arrive. The
stream jobs this library models advance one watermark for all keys as rows
arrive, so a row's watermark depends on every row that arrived before it. Here
that is computed exactly, per row, as a prefix maximum over the arrival order
(``seq``); see :mod:`kestrel.operators.ordered` for how the prefix is split
so that no task sees the whole table. Spark's own ``withWatermark`` is the
streaming counterpart; it advances only between micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.epoch import add_within_range, floor_div
from kestrel.operators.ordered import Running, running_aggregates

ON_TIME, LATE_UPDATE, DROPPED = "on_time", "late_update", "dropped"


def bounded_watermark(df: DataFrame, delay: int, time_col: str = "timestamp",
                      order: Sequence[str] = ("seq",), name: str = "watermark",
                      buckets: int | None = None, newest_before: int | None = None) -> DataFrame:
    """``name`` = largest ``time_col`` minus ``delay`` over all earlier rows; null for the first.

    ``newest_before`` is the largest time of rows that came before all of ``df``, such as earlier micro-batches.
    ``delay = 0`` is the ascending-timestamps watermark. Where the difference is below the 64-bit
    range, nothing can be late yet and the watermark is null too.
    """
    newest = running_aggregates(df, [], order, [Running(name, "max", F.col(time_col))],
                                include_current=False, buckets=buckets)
    if newest_before is not None:
        newest = newest.withColumn(name, F.greatest(name, F.lit(newest_before)))
    return newest.withColumn(name, F.try_subtract(name, F.lit(delay)))


def punctuated_watermark(df: DataFrame, marker: Column, delay: int, time_col: str = "timestamp",
                         order: Sequence[str] = ("seq",), name: str = "watermark",
                         buckets: int | None = None) -> DataFrame:
    """Watermark advanced only by marker rows, to their time minus ``delay``, for every key."""
    newest = running_aggregates(df, [], order, [Running(name, "max", F.when(marker, F.col(time_col)))],
                                include_current=False, buckets=buckets)
    return newest.withColumn(name, F.try_subtract(name, F.lit(delay)))


def periodic_watermark(df: DataFrame, arrival_col: str, interval_ms: int, delay: int,
                       time_col: str = "timestamp", name: str = "watermark",
                       buckets: int | None = None) -> DataFrame:
    """Bounded watermark that only advances at fixed arrival-time ticks.

    Rows arriving in the same ``interval_ms`` tick share a watermark: the
    largest ``time_col`` minus ``delay`` over rows of earlier ticks. The tick
    table has one row per tick, so it scales with the covered time span, not
    with the row count.
    """
    tick = floor_div(F.unix_micros(F.col(arrival_col)), interval_ms * 1000)
    with_tick = df.withColumn("_tick", tick)
    per_tick = with_tick.groupBy("_tick").agg(F.try_subtract(F.max(time_col), F.lit(delay)).alias("_tick_max"))
    ticks = running_aggregates(per_tick, [], ["_tick"], [Running(name, "max", F.col("_tick_max"))],
                               include_current=False, buckets=buckets).select("_tick", name)
    # The tick table is small next to the rows; AQE broadcasts it once its size is known.
    return with_tick.join(ticks, "_tick").drop("_tick")


def lateness_class(watermark: Column, window_end: Column, lateness: int) -> Column:
    """'on_time' before the window closes, 'late_update' within ``lateness``, else 'dropped'."""
    return (F.when(watermark.isNull() | (watermark < window_end), F.lit(ON_TIME))
            .when(watermark < add_within_range(window_end, lateness), F.lit(LATE_UPDATE))
            .otherwise(F.lit(DROPPED)))
