"""Shards from a consistent-hash ring with virtual nodes and bounded loads, in DataFrame operations alone."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Equal steps of the ring; virtual nodes stand between them.
STEPS = 4096


def ring_owners(shards: int, virtual_nodes: int) -> list[int]:
    """The shard whose virtual node comes first clockwise from each step of the ring."""
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            nodes.setdefault(int.from_bytes(digest) % STEPS, shard)
    owners, owner = [0] * STEPS, nodes[min(nodes)]
    for step in range(STEPS - 1, -1, -1):
        owner = nodes.get(step, owner)
        owners[step] = owner
    return owners


def fill_shards(counts: dict[int, int], owners: list[int], shards: int) -> list[dict[str, int]]:
    """Who takes which keys: stretches (step, first, last, shard, slot) of the keys of each step.

    A shard may hold its even share of all keys, rounded so that shares differ by one at most and add
    up to all keys. A step's keys go to its owner as long as that has room; what is left continues
    clockwise to the next shards with room.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used, placed, left = [0] * shards, [], []

    def take(step: int, first: int, shard: int) -> int:
        last = min(counts[step], first + room[shard] - used[shard])
        if last > first:
            placed.append({"step": step, "first": first, "last": last, "shard": shard, "slot": used[shard]})
            used[shard] += last - first
        return last

    for step in sorted(counts):
        first = take(step, 0, owners[step])
        if first < counts[step]:
            left.append((step, first))
    for step, first in left:
        ahead = step
        while first < counts[step]:
            ahead = (ahead + 1) % STEPS
            first = take(step, first, owners[ahead])
    return placed


def shard_rows(rows: DataFrame, shards: int = 8, virtual_nodes: int = 64) -> DataFrame:
    """Add `shard` (0 up) and `slot` (the row's place in its shard, gapless from 0); loads differ by one at most.

    A row's place on the ring comes from a hash of all its columns, nulls included, so rows that share
    a key spread out; repeated rows lie side by side. Pass only the columns that are needed, which keeps
    texts out of the shuffle. Columns named shard or slot are replaced.
    """
    rows = rows.drop("shard", "slot")
    place = F.xxhash64(*[F.col(f"`{name}`") for name in rows.columns])
    placed = rows.withColumn("__place", place).withColumn("__step", F.pmod("__place", F.lit(STEPS)).cast("int"))
    counts = {r["__step"]: r["count"] for r in placed.groupBy("__step").count().collect()}  # at most STEPS rows
    stretches = json.dumps(fill_shards(counts, ring_owners(shards, virtual_nodes), shards))
    plan = rows.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(stretches), "array<struct<step int, first long, last long, shard int, slot long>>")))
    plan = plan.select(*[F.col(name).alias(f"__plan_{name}") for name in plan.columns])
    order = Window.partitionBy("__step").orderBy("__place", *[F.col(f"`{name}`") for name in rows.columns])
    ranked = placed.withColumn("__rank", F.row_number().over(order) - 1)
    joined = ranked.join(F.broadcast(plan), (F.col("__step") == F.col("__plan_step")) & (F.col("__rank") >= F.col("__plan_first"))
                         & (F.col("__rank") < F.col("__plan_last")))
    return joined.select(*[F.col(f"`{name}`") for name in rows.columns], F.col("__plan_shard").alias("shard"),
                         (F.col("__plan_slot") + F.col("__rank") - F.col("__plan_first")).alias("slot"))
