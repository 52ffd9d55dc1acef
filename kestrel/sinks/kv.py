"""Upserting the latest value per key into a hash of an external key-value store.

Rows (hash, field, value) are written partition by partition from the
executors through a client created per task, so nothing passes through the
driver. Writes are idempotent: an upsert sets a field to a value, so a retried
task or micro-batch leaves the same contents. Within a batch the rows are one
per field (the latest value), so the order of writes does not matter.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import ship_package
from kestrel.sinks.tables import merge_into, replace_rows

#: Parts of a stored hash; an upsert rewrites the parts that its fields fall into.
HASH_PARTS = 16


class HashClient:
    """What the sink needs from a store client: set many fields of a hash, then close."""

    def hset_many(self, hash_name: str, mapping: dict[str, str]) -> None:
        raise NotImplementedError

    def close(self) -> None:
        pass


class FileHashClient(HashClient):
    """A store kept as one JSON file per hash, one line per (field, value) update.

    Reading replays the lines in order, so the last write of a field wins;
    suitable for tests and single-machine runs.
    """

    def __init__(self, folder: str):
        self.folder = folder
        os.makedirs(folder, exist_ok=True)

    def hset_many(self, hash_name: str, mapping: dict[str, str]) -> None:
        with open(os.path.join(self.folder, f"{hash_name}.jsonl"), "a", encoding="utf-8") as f:
            for field, value in mapping.items():
                f.write(json.dumps([field, value]) + "\n")

    @staticmethod
    def read(folder: str, hash_name: str) -> dict[str, str]:
        out: dict[str, str] = {}
        path = os.path.join(folder, f"{hash_name}.jsonl")
        if os.path.exists(path):
            with open(path, encoding="utf-8") as f:
                for line in f:
                    field, value = json.loads(line)
                    out[field] = value
        return out


class RedisHashClient(HashClient):
    """A Redis-compatible store through the ``redis`` package (when it is installed)."""

    def __init__(self, host: str = "localhost", port: int = 6379, **kwargs):
        import redis

        self.conn = redis.Redis(host=host, port=port, **kwargs)

    def hset_many(self, hash_name: str, mapping: dict[str, str]) -> None:
        self.conn.hset(hash_name, mapping=mapping)

    def close(self) -> None:
        self.conn.close()


def upsert_hash(df: DataFrame, client_factory: Callable[[], HashClient], batch_size: int = 500) -> None:
    """Write (hash, field, value) rows with one client per task, in chunks of ``batch_size``."""
    ship_package(df.sparkSession)

    def write_partition(rows: Iterable) -> None:
        client = client_factory()
        try:
            pending: dict[str, dict[str, str]] = {}
            count = 0
            for row in rows:
                pending.setdefault(row["hash"], {})[row["field"]] = row["value"]
                count += 1
                if count >= batch_size:
                    for h, m in pending.items():
                        client.hset_many(h, m)
                    pending, count = {}, 0
            for h, m in pending.items():
                client.hset_many(h, m)
        finally:
            client.close()

    df.select("hash", "field", "value").foreachPartition(write_partition)


def upsert_hash_table(df: DataFrame, path: str) -> DataFrame:
    """Upsert (hash, field, value) rows, one per field, into a hash stored as a table, and return all of it."""
    part = F.pmod(F.xxhash64("hash", "field"), F.lit(HASH_PARTS))
    return merge_into(df.select("hash", "field", "value"), path, part, replace_rows("hash", "field"))


def upsert_hash_stream(df: DataFrame, client_factory: Callable[[], HashClient], order: str):
    """A ``foreachBatch`` function that upserts each micro-batch's latest value, by ``order``, of every field."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_hash(batch.groupBy("hash", "field").agg(F.max_by("value", order).alias("value")), client_factory)

    return per_batch
