"""Writing results to files, tables or the console."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import work_dir


def tag(df: DataFrame, label: str | None, column: str = "label") -> DataFrame:
    """Prefix rows with an output label (null when none is given)."""
    return df.select(F.lit(label).cast("string").alias(column), *df.columns)


def write_tagged(df: DataFrame, label: str | None, path: str | None = None, fmt: str = "parquet",
                 mode: str = "append") -> None:
    """Emit labelled rows to files (``path``) or, without a path, to the console."""
    out = tag(df, label)
    if path is None:
        out.show(truncate=False)
    else:
        out.write.mode(mode).format(fmt).save(path)


def write_side_outputs(df: DataFrame, path: str, output_col: str = "output", fmt: str = "parquet",
                       mode: str = "errorifexists") -> None:
    """Write every named output to its own folder (``output=<name>``) in one pass over ``df``."""
    df.write.mode(mode).partitionBy(output_col).format(fmt).save(path)


def stored_outputs(df: DataFrame, name: str, folder: str | None = None, output_col: str | None = None) -> DataFrame:
    """Write ``df`` to ``folder``, every value of ``output_col`` to a folder of its own there, and return what is stored.

    ``folder`` must not exist yet; by default it is a new one for ``name`` in the work folder.
    """
    folder = folder or f"{work_dir(df.sparkSession, name)}/outputs"
    df.write.mode("errorifexists").partitionBy(*([output_col] if output_col else [])).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)
