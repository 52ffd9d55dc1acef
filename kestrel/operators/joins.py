"""Two-input operators: interval (band) joins, as-of lookups and rule matching.

None of these needs a nested-loop join. A band join turns the time bound into
an equi-join on time buckets; an as-of lookup is a tagged union scanned in
time order per key; rule matching resolves the few applicable rules per key
once and joins them back on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.epoch import floor_div
from kestrel.operators.ordered import Running, running_aggregates
from kestrel.operators.sizing import bounded_broadcast


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_us: Column, right_us: Column, lower_us: int, upper_us: int) -> DataFrame:
    """Pairs with equal keys and ``right_us + lower_us <= left_us <= right_us + upper_us``.

    Times are microseconds. Both sides are cut into buckets of the bound's
    width; each right row is repeated into the (at most two) buckets its range
    touches, so the join is an equi-join on ``(key, bucket)`` followed by the
    exact bound check, and every pair is produced once.
    """
    width = max(1, upper_us - lower_us)
    lb = left.withColumn("_ij_t", left_us).withColumn("_ij_bucket", floor_div(F.col("_ij_t"), width))
    rb = (right.withColumn("_ij_rt", right_us)
          .withColumn("_ij_bucket", F.explode(F.sequence(
              floor_div(F.col("_ij_rt") + F.lit(lower_us), width),
              floor_div(F.col("_ij_rt") + F.lit(upper_us), width)))))
    joined = lb.join(rb, (lb[left_key] == rb[right_key]) & (lb["_ij_bucket"] == rb["_ij_bucket"]))
    cond = ((F.col("_ij_t") >= F.col("_ij_rt") + F.lit(lower_us))
            & (F.col("_ij_t") <= F.col("_ij_rt") + F.lit(upper_us)))
    return joined.where(cond).drop("_ij_t", "_ij_rt", "_ij_bucket")


def as_of_latest(events: DataFrame, updates: DataFrame, key: str, event_time: str,
                 update_time: str, event_order: str, update_order: str, value: Column,
                 name: str, buckets: int | None = None) -> DataFrame:
    """Add ``name`` to every event: the value of the latest update of its key at or before it.

    Updates are ordered by ``(update_time, update_order)``; an update at the
    same instant as an event counts as before it. Events keep all their
    columns; the key column must be named ``key`` in both inputs.
    """
    ev_cols = events.columns
    ev = events.select(F.col(key).alias("_ao_key"), F.col(event_time).alias("_ao_time"),
                       F.lit(1).alias("_ao_tag"), F.col(event_order).cast("bigint").alias("_ao_ord"),
                       F.lit(None).alias("_ao_val").cast(updates.select(value).schema[0].dataType),
                       F.struct(*[F.col(c) for c in ev_cols]).alias("_ao_event"))
    up = updates.select(F.col(key).alias("_ao_key"), F.col(update_time).alias("_ao_time"),
                        F.lit(0).alias("_ao_tag"), F.col(update_order).cast("bigint").alias("_ao_ord"),
                        value.alias("_ao_val"),
                        F.lit(None).cast(ev.schema["_ao_event"].dataType).alias("_ao_event"))
    scanned = running_aggregates(ev.unionByName(up), ["_ao_key"], ["_ao_time", "_ao_tag", "_ao_ord"],
                                 [Running(name, "last", F.col("_ao_val"))], buckets=buckets)
    return scanned.where(F.col("_ao_tag") == 1).select("_ao_event.*", name)


def latest_versions(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the highest ``version``, all columns unchanged."""
    cols = df.columns
    latest = df.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(version)).alias("_row"))
    return latest.select("_row.*")


def applicable_rules(ids: DataFrame, sensors: DataFrame, rules: DataFrame,
                     max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Rules that apply to each id, with the level at which they match.

    ``ids`` has one column ``id``; ``sensors`` maps ``sensor_id`` to ``site``;
    ``rules`` has ``rule_id, sensor_id, site`` and rule fields. A rule applies
    to an id through its sensor_id (level 0), through the id's site when its
    sensor_id is null (level 1), or to every id when both are null (level 2).

    Both sides get a *match key*: each id expands to three keys (its own id,
    its site, and the global key) and each rule has exactly one, so all three
    levels are a single equi-join. Small sides are broadcast only after their
    size is checked.
    """
    sites = ids.join(bounded_broadcast(sensors.select(F.col("sensor_id").alias("id"), "site"),
                                       max_broadcast_rows), "id", "left")
    id_keys = sites.select("id", F.explode(F.array(
        F.struct(F.lit(0).alias("level"), F.col("id").alias("match")),
        F.struct(F.lit(1).alias("level"), F.col("site").alias("match")),
        F.struct(F.lit(2).alias("level"), F.lit("").alias("match")))).alias("k")
    ).select("id", "k.level", "k.match").where(F.col("match").isNotNull())
    rule_level = (F.when(F.col("sensor_id").isNotNull(), F.lit(0))
                  .when(F.col("site").isNotNull(), F.lit(1)).otherwise(F.lit(2)))
    rule_match = F.coalesce(F.col("sensor_id"), F.col("site"), F.lit(""))
    keyed_rules = rules.withColumn("level", rule_level).withColumn("match", rule_match)
    joined = id_keys.join(bounded_broadcast(keyed_rules, max_broadcast_rows), ["level", "match"])
    return joined.drop("match")
