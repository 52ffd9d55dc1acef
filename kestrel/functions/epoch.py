"""Epoch arithmetic that is exact for any 64-bit input and independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds from the epoch to 0001-01-01T00:00:00Z and to 9999-12-31T23:59:59Z,
# the bounds of Spark's timestamp type.
MIN_TIMESTAMP_SECONDS = -62135596800
MAX_TIMESTAMP_SECONDS = 253402300799

MIN_LONG, MAX_LONG = -(1 << 63), (1 << 63) - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column | str, d: int) -> Column:
    """Integer division rounding toward negative infinity."""
    x = _col(c)
    below = (x < 0) & (F.pmod(x, F.lit(d)) != 0)
    return F.call_function("div", x, F.lit(d)) - F.when(below, 1).otherwise(0)


def floor_to_multiple(c: Column | str, d: int) -> Column:
    """Round down to a multiple of ``d`` (window starts aligned to the epoch).

    Where that multiple is below the 64-bit range, the result is the lowest integer.
    """
    x = _col(c)
    return F.coalesce(F.try_subtract(x, F.pmod(x, F.lit(d))), F.when(x.isNotNull(), F.lit(MIN_LONG)))


def add_within_range(c: Column | str, d: int) -> Column:
    """``c + d`` for ``d >= 0``, or the highest 64-bit integer where the sum is beyond it."""
    x = _col(c)
    return F.coalesce(F.try_add(x, F.lit(d)), F.when(x.isNotNull(), F.lit(MAX_LONG)))


def epoch_seconds_to_timestamp(c: Column | str) -> Column:
    """UTC instant ``c`` seconds after the epoch; null outside the timestamp range."""
    x = _col(c)
    ok = (x >= F.lit(MIN_TIMESTAMP_SECONDS)) & (x <= F.lit(MAX_TIMESTAMP_SECONDS))
    return F.when(ok, F.timestamp_seconds(x))


def utc_date_text(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp as ``yyyy-MM-dd``, whatever the session zone."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(86400000000))) / F.lit(86400000000)
    return F.date_from_unix_date(days.cast("int")).cast("string")
