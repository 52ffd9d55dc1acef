"""Tables that a streaming job carries from one micro-batch to the next.

A version is written for every batch that changes the table. A batch that is retried, or run
again after a restart, reads what earlier batches left and replaces its own version, so it
comes to the same result. A table with keys stores only the changed rows of each batch; every
now and then they are merged into a full version.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Batches after which the changes are merged into a full version.
MERGE_AFTER = 10


def versions(root: str, prefix: str = "v") -> list[int]:
    """Numbers of the completely written folders ``<prefix>=<number>`` under ``root``, in order."""
    filesystem, path = _located(root)
    if filesystem.get_file_info(path).type == fs.FileType.NotFound:
        return []
    folders = [info for info in filesystem.get_file_info(fs.FileSelector(path))
               if info.type == fs.FileType.Directory and info.base_name.startswith(f"{prefix}=")]
    done = filesystem.get_file_info([f"{info.path}/_SUCCESS" for info in folders]) if folders else []
    return sorted(int(info.base_name[len(prefix) + 1:]) for info, mark in zip(folders, done) if mark.type != fs.FileType.NotFound)


def _located(root: str):
    return fs.FileSystem.from_uri(root if "://" in root else f"file://{root}")


class StateTable:
    """One carried table: its newest rows before a batch, and the version that a batch leaves.

    Without ``keys`` each version is the whole table. With them it holds the changed rows, and the
    last one written for a key counts. Versions that no retry can need any more are deleted, if this
    object wrote them.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: tuple[str, ...] = ()):
        self.spark, self.root, self.schema, self.keys = spark, root, schema, list(keys)
        self.written: list[tuple[str, int]] = []

    def before(self, batch_id: int) -> DataFrame:
        """The table as all batches before ``batch_id`` left it."""
        full = [n for n in versions(self.root, "full") if n < batch_id]
        changed = [n for n in versions(self.root, "changed") if (full[-1] if full else -1) < n < batch_id] if self.keys else []
        parts = [self._read("full", n) for n in full[-1:]] + [self._read("changed", n) for n in changed]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return parts[0].drop("_version") if len(parts) == 1 else self._newest(parts)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Leave ``rows`` (all of the table, or with keys its changed rows) for the batches after ``batch_id``."""
        kind = "changed" if self.keys else "full"
        if self.keys:
            last = max([n for n in versions(self.root, "full") if n < batch_id], default=-1)
            if sum(last < n < batch_id for n in versions(self.root, "changed")) >= MERGE_AFTER:
                now = rows.withColumn("_version", F.lit(batch_id))
                rows, kind = self._newest([self.before(batch_id).withColumn("_version", F.lit(-1)), now]), "full"
        rows.write.mode("overwrite").parquet(f"{self.root}/{kind}={batch_id}")
        self.written.append((kind, batch_id))
        if kind == "full":
            self._forget(batch_id)

    def _read(self, kind: str, number: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{kind}={number}").withColumn("_version", F.lit(number))

    def _newest(self, parts: list[DataFrame]) -> DataFrame:
        every = parts[0]
        for part in parts[1:]:
            every = every.unionByName(part)
        rest = [name for name in every.columns if name not in (*self.keys, "_version")]
        newest = every.groupBy(*self.keys).agg(F.max_by(F.struct(*rest), "_version").alias("_row"))
        return newest.select(*self.keys, "_row.*")

    def _forget(self, batch_id: int) -> None:
        full = [n for n in versions(self.root, "full") if n < batch_id]
        if not full:
            return
        filesystem, path = _located(self.root)
        for kind, number in [version for version in self.written if version[1] < full[-1]]:
            filesystem.delete_dir(f"{path}/{kind}={number}")
            self.written.remove((kind, number))
