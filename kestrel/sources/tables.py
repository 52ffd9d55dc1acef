"""Reading the stored Parquet tables of the monitoring service."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet file or folder per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: Sequence[str] | None = None, spread: bool = True) -> DataFrame:
    """Scan a stored table; projecting ``columns`` here lets the scan read only those.

    A table stored as very few row groups scans in very few tasks, and the
    per-row parsing that follows would run on a fraction of the cores. With
    ``spread`` such a scan is redistributed round-robin to the session's
    default parallelism; scans that already yield enough splits (any large
    table) are left as they are.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    if columns:
        df = df.select(*columns)
    if spread:
        want = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < want:
            df = df.repartition(want)
    return df
