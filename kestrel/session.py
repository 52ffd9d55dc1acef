"""Session construction and the shared working folder.

Jobs that cut lineage or keep streaming state write under the folder named by
``spark.checkpoint.dir``. On a cluster that setting points at shared storage;
``work_root`` only invents a local folder when the setting is absent (tests,
single-machine runs).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "kestrel",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the cluster sets it; otherwise creates
    a private folder once per session and registers it as the checkpoint dir.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kestrel-work-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows as a table in the shared work folder: lineage ends there and lost executors do no harm."""
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Operators that run Python inside tasks (``mapInPandas``,
    ``applyInPandas``, stateful stream processors) reference functions of this
    package by module name. When the workers cannot import it already (it
    was not installed on the cluster or passed with ``--py-files``), a zip of
    the package is written under the checkpoint root and added with
    ``addPyFile``, which distributes it to every executor.
    """
    import zipfile

    sc = spark.sparkContext
    marker = "spark.kestrel.shipped"
    if sc.getLocalProperty(marker) == "1" or getattr(sc, "_kestrel_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = work_dir(spark, "pyfiles")
    if "://" in target:
        local_dir = tempfile.mkdtemp(prefix="kestrel-pyfiles-")
    else:
        local_dir = target
    archive = os.path.join(local_dir, "kestrel.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    rel = os.path.relpath(full, os.path.dirname(package_dir))
                    zf.write(full, rel)
    sc.addPyFile(archive)
    sc._kestrel_shipped = True
