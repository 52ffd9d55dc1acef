"""Running streaming queries over bounded inputs and reading their results.

A bounded run starts the query with the default trigger, lets it drain every
offset the source reports, waits for the trailing no-data batch that lets
watermarks fire, and stops it. Results go to Parquet through Spark's file
sink, whose metadata log makes each micro-batch's output exactly-once across
retries and restarts; the checkpoint holds source offsets and operator state.
"""

from __future__ import annotations

import math
import time
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kestrel.session import work_dir
from kestrel.sources.replay import SOURCE_NAME, register_replay_source
from kestrel.sources.tables import table_path


#: Stored bytes that one micro-batch of a replay, and one task in it, should read at most.
BATCH_BYTES = 8 << 30
TASK_BYTES = 4 << 20


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its output, checkpoint and source progress."""

    root: str

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def progress(self) -> str:
        return f"{self.root}/checkpoint/source-progress.json"

    def side(self, name: str) -> str:
        return f"{self.root}/{name}"


def new_paths(spark: SparkSession, name: str) -> StreamPaths:
    """Fresh folders for a run of job ``name`` under the checkpoint root."""
    return StreamPaths(work_dir(spark, name))


def replay_splits(size: int, batches: int, partitions: int) -> tuple[int, int]:
    """(micro-batches, tasks in each) for a table of ``size`` bytes: the given numbers, more where either would be too large."""
    batches = max(batches, math.ceil(size / BATCH_BYTES))
    return batches, max(partitions, math.ceil(size / batches / TASK_BYTES))


def replay_stream(spark: SparkSession, base_dir: str, table: str, paths: StreamPaths,
                  order: str = "seq", columns: tuple[str, ...] | None = None,
                  batches: int = 4, partitions: int = 4, end_marker: dict | None = None,
                  until: int | None = None) -> DataFrame:
    """A stored table replayed as a stream in order of ``order``, at least ``batches`` ranges long.

    Large tables get more ranges and tasks, so that neither grows with the table.

    ``end_marker`` (column values) is served once after the last stored row;
    ``until`` stops the replay at that order value (what has arrived so far).
    """
    register_replay_source(spark)
    stored = spark.read.parquet(table_path(base_dir, table))
    size = int(str(stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    batches, partitions = replay_splits(size, batches, partitions)
    reader = (spark.readStream.format(SOURCE_NAME)
              .option("path", table_path(base_dir, table))
              .option("orderColumn", order)
              .option("batches", str(batches))
              .option("numPartitions", str(partitions))
              .option("progressPath", _uri(paths.progress)))
    if columns:
        reader = reader.option("columns", ",".join(columns))
    if until is not None:
        reader = reader.option("maxOrder", str(until))
    if end_marker is not None:
        import json

        reader = reader.option("endMarker", json.dumps(end_marker))
    return reader.load()


def _uri(path: str) -> str:
    return path if "://" in path else f"file://{path}"


def drain(query: StreamingQuery, settle_seconds: float = 0.5) -> None:
    """Process everything available, let trailing no-data batches run, then stop."""
    try:
        query.processAllAvailable()
        last = query.lastProgress["batchId"] if query.lastProgress else -1
        quiet = 0
        # Two quiet checks in a row: no new batch and no trigger running.
        while quiet < 2:
            time.sleep(settle_seconds)
            if query.exception() is not None:
                raise query.exception()
            now = query.lastProgress["batchId"] if query.lastProgress else -1
            if now == last and not query.status["isTriggerActive"]:
                quiet += 1
            else:
                quiet = 0
                query.processAllAvailable()
            last = now
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def state_partitions(spark: SparkSession, count: int | None = None):
    """Start queries inside this block with ``count`` shuffle (and state) partitions.

    A stateful query fixes its number of state partitions when it first starts
    and keeps it in its checkpoint. The default follows the cluster's total
    cores (``defaultParallelism``) rather than the session's batch shuffle width.
    """
    count = count or spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(count))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def run_to_parquet(writer: DataStreamWriter, paths: StreamPaths, spark: SparkSession,
                   query_name: str | None = None, partitions: int | None = None) -> DataFrame:
    """Run a bounded streaming query into the Parquet file sink and return what it wrote."""
    w = writer.format("parquet").option("path", paths.output).option("checkpointLocation", paths.checkpoint)
    if query_name:
        w = w.queryName(query_name)
    with state_partitions(spark, partitions):
        query = w.start()
    drain(query)
    return spark.read.parquet(paths.output)


def run_foreach_batch(writer: DataStreamWriter, paths: StreamPaths, query_name: str | None = None,
                      spark: SparkSession | None = None, partitions: int | None = None) -> None:
    """Run a bounded streaming query whose writer already has a ``foreachBatch`` sink."""
    w = writer.option("checkpointLocation", paths.checkpoint)
    if query_name:
        w = w.queryName(query_name)
    if spark is None:
        query = w.start()
    else:
        with state_partitions(spark, partitions):
            query = w.start()
    drain(query)
