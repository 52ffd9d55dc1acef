"""Event-time windows over epoch-second timestamps: tumbling, sliding, session and count windows.

Windows are epoch-aligned: a window of ``size`` seconds starting every
``slide`` seconds has starts that are multiples of ``slide``. Assigning rows
to windows is a projection (plus an explode for sliding windows); the
aggregation is an ordinary ``groupBy``, so Spark combines partial aggregates
before the shuffle and a hot sensor costs no more than any other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.epoch import add_within_range, floor_to_multiple
from kestrel.operators.ordered import Running, running_aggregates
from kestrel.operators.watermarks import DROPPED, lateness_class


def tumbling_start(t: Column, size: int) -> Column:
    """Start of the ``size``-second window holding ``t``."""
    return floor_to_multiple(t, size)


def sliding_starts(t: Column, size: int, slide: int) -> Column:
    """Array of the starts of every ``size``-second window (every ``slide`` s) holding ``t``."""
    last = floor_to_multiple(t, slide)
    candidates = [F.try_subtract(last, F.lit(j * slide)) for j in range(math.ceil(size / slide))]
    return F.filter(F.array(*candidates), lambda s: s.isNotNull() & (add_within_range(s, size) > t))


def assign_windows(df: DataFrame, size: int, slide: int | None = None,
                   time_col: str = "timestamp") -> DataFrame:
    """Add ``window_start`` and ``window_end``; sliding windows give one row per window.

    Windows at the ends of the 64-bit range are cut off there.
    """
    t = F.col(time_col)
    if slide is None or slide == size:
        start = tumbling_start(t, size)
        out = df.withColumn("window_start", start)
    else:
        out = df.withColumn("window_start", F.explode(sliding_starts(t, size, slide)))
    return out.withColumn("window_end", add_within_range("window_start", size))


def classify_lateness(df: DataFrame, lateness: int, watermark_col: str = "watermark") -> DataFrame:
    """Add ``class`` for each (row, window): on_time, late_update or dropped."""
    return df.withColumn("class", lateness_class(F.col(watermark_col), F.col("window_end"), lateness))


def window_aggregate(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column],
                     drop_late: bool = True) -> DataFrame:
    """Final value of each window: aggregate its non-dropped rows per key and window.

    With allowed lateness a window first fires when the watermark reaches its
    end and again for every late row; the last firing covers every kept row,
    which is what this returns.
    """
    kept = df.where(F.col("class") != DROPPED) if drop_late and "class" in df.columns else df
    return kept.groupBy(*keys, "window_start", "window_end").agg(*aggs)


def session_windows(df: DataFrame, keys: Sequence[str], gap: int, time_col: str = "timestamp",
                    tiebreak: str = "seq", buckets: int | None = None) -> DataFrame:
    """Add ``session_start``: sessions split where a key's sorted times jump by more than ``gap``.

    A gap of exactly ``gap`` still joins the session. Gaps-and-islands in two
    ordered scans (previous time, then the latest session start), so a hot
    key is never sorted in one task.
    """
    order = [time_col, tiebreak]
    prev = running_aggregates(df, keys, order, [Running("_prev_t", "last", F.col(time_col))],
                              include_current=False, buckets=buckets)
    starts = prev.withColumn("_new_session", F.col("_prev_t").isNull()
                             | (F.col(time_col) > F.col("_prev_t") + F.lit(gap)))
    sess = running_aggregates(starts, keys, order,
                              [Running("session_start", "last",
                                       F.when(F.col("_new_session"), F.col(time_col)))],
                              buckets=buckets)
    return sess.drop("_prev_t", "_new_session")
