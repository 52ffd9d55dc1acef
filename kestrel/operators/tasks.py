"""Per-task setup and teardown around a vectorized map.

Some maps need a resource for the lifetime of a task (a connection, a model,
a file handle). ``map_with_resource`` opens one per task before the first
batch and always closes it after the last, including when the task fails;
rows travel as Arrow batches, never one at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from kestrel.session import ship_package


class TaskResource:
    """A per-task resource; subclass and override ``open``/``close``."""

    def open(self, partition_id: int) -> None:
        self.partition_id = partition_id

    def close(self) -> None:
        pass


def map_with_resource(df: DataFrame, fn: Callable[[pd.DataFrame, TaskResource], pd.DataFrame],
                      schema: str, resource_factory: Callable[[], TaskResource] = TaskResource
                      ) -> DataFrame:
    """Apply ``fn(batch, resource)`` to every Arrow batch with one resource per task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = resource_factory()
        ctx = TaskContext.get()
        resource.open(ctx.partitionId() if ctx is not None else 0)
        try:
            for batch in batches:
                yield fn(batch, resource)
        finally:
            resource.close()

    ship_package(df.sparkSession)
    return df.mapInPandas(run, schema)
