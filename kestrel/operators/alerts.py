"""Keyed alerts: temperature jumps against the previous reading of the same sensor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordered import previous_value


def with_previous(readings: DataFrame, key: str = "id", order: Sequence[str] = ("seq",),
                  value: str = "temperature", initial: float | None = 0.0,
                  name: str = "previous", buckets: int | None = None) -> DataFrame:
    """Add ``name``: the key's previous ``value`` in ``order`` (``initial`` before the first).

    This is the keyed value state of the alert jobs: every row updates it,
    alerted or not. An unset state reads as ``initial`` (0.0 by default);
    ``initial=None`` leaves the first row's previous value null.
    """
    out = previous_value(readings, [key], order, F.col(value), name, buckets=buckets)
    if initial is not None:
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(float(initial))))
    return out


def jump_alerts(readings: DataFrame, threshold: float | Column = 10.0, key: str = "id",
                order: Sequence[str] = ("seq",), initial: float | None = 0.0,
                buckets: int | None = None) -> DataFrame:
    """Rows whose temperature differs from the key's previous one by more than ``threshold``.

    ``threshold`` may be a column (a per-row threshold). A change of exactly
    the threshold does not alert.
    """
    limit = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    prev = with_previous(readings, key, order, initial=initial, buckets=buckets)
    return prev.where(F.col("previous").isNotNull()
                      & (F.abs(F.col("temperature") - F.col("previous")) > limit))
