"""Numeric parsing and formatting with the sensor feed's rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits: the accepted form of an integer field.
# The patterns end in \z, as $ also matches before a final line break.
LONG_PATTERN = r"^[+-]?[0-9]+\z"
# Digits with optional sign, decimal point and exponent: the accepted form of a decimal field.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_long_text(c: Column | str) -> Column:
    """True when the text is a signed decimal integer that fits in 64 bits."""
    s = _col(c)
    return s.rlike(LONG_PATTERN) & s.try_cast("bigint").isNotNull()


def long_text_to_long(c: Column | str) -> Column:
    """The 64-bit value of an integer field, or null when it is not one."""
    s = _col(c)
    return F.when(s.rlike(LONG_PATTERN), s.try_cast("bigint"))


def decimal_text_to_double(c: Column | str) -> Column:
    """The finite double value of a decimal field, or null.

    ``NaN``, ``Infinity``, hexadecimal and type-suffixed forms are rejected, as
    is any value that overflows to infinity.
    """
    s = _col(c)
    v = F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
    return F.when(v.isNotNull() & (F.abs(v) != F.lit(float("inf"))), v)


def double_to_jvm_text(c: Column | str) -> Column:
    """Shortest text that reads back to the same double, JVM style.

    Always has a fractional digit (``14.0``) and switches to E notation for
    magnitudes of at least 1e7 or below 1e-3 (``1.0E7``).
    """
    return _col(c).cast("string")


def wrap_to_int32(c: Column | str) -> Column:
    """Low 32 bits of a 64-bit integer as a two's-complement int, never failing."""
    x = _col(c).cast("bigint")
    return (F.pmod(x, F.lit(4294967296)) - F.when(F.pmod(x, F.lit(4294967296)) >= F.lit(2147483648),
                                                  F.lit(4294967296)).otherwise(F.lit(0))).cast("int")
