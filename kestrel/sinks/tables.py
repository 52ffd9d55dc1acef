"""Merging rows into a stored table, of which only the partitions that they touch are rewritten."""

from __future__ import annotations

from collections.abc import Callable

from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import work_dir

PART = "part"


def is_written(path: str) -> bool:
    """Whether :func:`merge_into` has stored anything at ``path``."""
    filesystem, place = fs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
    return any(info.base_name.startswith(f"{PART}=") for info in filesystem.get_file_info(fs.FileSelector(place, allow_not_found=True)))


def replace_rows(*keys: str) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """The merge by which new rows take the place of stored ones with the same keys."""
    def merge(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
        return rows if stored is None else stored.join(rows, list(keys), "left_anti").unionByName(rows)
    return merge


def merge_into(rows: DataFrame, path: str, part: Column, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame:
    """Merge ``rows`` into the table at ``path``, which is created if it isn't there, and return the table.

    ``part`` names a row's partition and depends on its keys only. ``merge`` gets the stored rows of the
    partitions that ``rows`` touch (None if nothing is stored) and the new rows. Where merging the same rows
    again changes nothing, running this again leaves the same table. The new partitions are complete before
    the first old one is replaced. The driver sees the names of the touched partitions only.
    """
    spark = rows.sparkSession
    stored = None
    if is_written(path):
        touched = [row[0] for row in rows.select(part.alias(PART)).distinct().collect()]
        stored = spark.read.parquet(path).where(F.col(PART).isin(touched)).drop(PART)
    ready = f"{work_dir(spark, 'merged')}/rows"
    merge(stored, rows).withColumn(PART, part).write.parquet(ready)
    (spark.read.parquet(ready).hint("rebalance", PART).write.option("partitionOverwriteMode", "dynamic")
     .mode("overwrite").partitionBy(PART).parquet(path))
    return spark.read.parquet(path).drop(PART)
