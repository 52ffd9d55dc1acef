"""Routing rows to named outputs, selecting outputs and merging them back.

A split stream labels each row with route names; selecting a route is a
filter on the label array, and several outputs of one pass are written with
one partitioned write (see :mod:`kestrel.sinks.files`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIGH, LOW = "high", "low"
WARNING_STATUS = "high temperature warnning"
NORMAL_STATUS = "normal"


def split_routes(df: DataFrame, routes: Sequence[tuple[str, Column]], otherwise: str | None = None,
                 name: str = "routes") -> DataFrame:
    """Add ``name``: the route names whose condition holds (``otherwise`` when none does)."""
    labels = [F.when(cond, F.lit(label)) for label, cond in routes]
    matched = F.filter(F.array(*labels), lambda x: x.isNotNull())
    if otherwise is not None:
        matched = F.when(F.size(matched) == 0, F.array(F.lit(otherwise))).otherwise(matched)
    return df.withColumn(name, matched)


def high_low_routes(df: DataFrame, value_col: str, threshold: float = 30.0) -> DataFrame:
    """Route 'high' when ``value_col`` is above ``threshold``, else 'low'."""
    return split_routes(df, [(HIGH, F.col(value_col) > F.lit(threshold))], otherwise=LOW)


def select_routes(df: DataFrame, names: Sequence[str], routes_col: str = "routes") -> DataFrame:
    """Keep rows routed to any of ``names``."""
    return df.where(F.arrays_overlap(F.col(routes_col), F.array(*[F.lit(n) for n in names])))


def comap_warning_normal(high: DataFrame, low: DataFrame, value_col: str) -> DataFrame:
    """Merge two differently shaped outputs into one: warnings keep the value, normal rows do not."""
    warn = high.withColumn("temperature", F.col(value_col)).withColumn("status", F.lit(WARNING_STATUS))
    norm = low.withColumn("temperature", F.lit(None).cast("double")).withColumn(
        "status", F.lit(NORMAL_STATUS))
    cols = ["seq", "id", "temperature", "status"]
    return warn.select(*cols).unionByName(norm.select(*cols))
