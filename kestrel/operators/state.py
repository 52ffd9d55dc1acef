"""Keyed state tables: latest-version upserts, per-sensor command state and list state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.joins import latest_versions
from kestrel.operators.ordered import neighbours

COMMAND_KINDS = ("setpoint", "calibrate", "mute", "unmute")


def upsert_latest(current: DataFrame | None, updates: DataFrame, key: str, version: str) -> DataFrame:
    """Merge ``updates`` into ``current`` keeping only the newest version per key.

    A version older than the stored one is ignored, and merging the same rows
    again, or in another order, gives the same table.
    """
    merged = updates if current is None else current.unionByName(updates)
    return latest_versions(merged, key, version)


def command_state_partials(commands: DataFrame) -> DataFrame:
    """Per sensor: the latest counted command of each kind, with its order key.

    Each field is a struct ``(order, value)`` so that partial states from
    different batches merge by taking the larger order, which makes merging
    associative, commutative and idempotent. Repeated command rows are
    copies and leave every maximum unchanged.
    """
    counted = commands.where(F.col("kind").isin(*COMMAND_KINDS))
    order = F.struct(F.col("issued_at"), F.col("cmd_id"))

    def latest(cond: Column, value: Column) -> Column:
        return F.max(F.when(cond, F.struct(order.alias("order"), value.alias("value"))))

    return counted.groupBy("sensor_id").agg(
        latest((F.col("kind") == "setpoint") & F.col("value").isNotNull(), F.col("value")).alias("setpoint_p"),
        latest((F.col("kind") == "calibrate") & F.col("value").isNotNull(), F.col("value")).alias("calibration_p"),
        latest(F.col("kind").isin("mute", "unmute"), F.col("kind") == "mute").alias("muted_p"),
        F.max(F.struct(order.alias("order"), F.col("issued_at").alias("value"))).alias("updated_p"))


def merge_command_states(current: DataFrame | None, partials: DataFrame) -> DataFrame:
    """Upsert new partial states into the stored ones by sensor id (field-wise newest wins)."""
    merged = partials if current is None else current.unionByName(partials)
    return merged.groupBy("sensor_id").agg(
        *[F.max(c).alias(c) for c in ("setpoint_p", "calibration_p", "muted_p", "updated_p")])


def command_state_view(partials: DataFrame) -> DataFrame:
    """Readable state: sensor_id, setpoint, calibration, muted, updated_at."""
    return partials.select(
        "sensor_id",
        F.col("setpoint_p.value").alias("setpoint"),
        F.col("calibration_p.value").alias("calibration"),
        F.coalesce(F.col("muted_p.value"), F.lit(False)).alias("muted"),
        F.col("updated_p.value").alias("updated_at"))


def last_values(df: DataFrame, key: str, order: Sequence[str], value: str, n: int, name: str,
                buckets: int | None = None) -> DataFrame:
    """Add ``name``: the key's last ``n`` values up to and including this row, oldest first."""
    prev = neighbours(df, [key], order, F.col(value), n - 1, "_lv_prev", buckets=buckets)
    return prev.withColumn(name, F.concat(F.reverse(F.col("_lv_prev")), F.array(F.col(value)))).drop("_lv_prev")
