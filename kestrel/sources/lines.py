"""Text-line and CSV sources, bounded or streaming."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file (or folder of files) as one row per line: ``value``."""
    return spark.read.text(path)


def text_line_stream(spark: SparkSession, path: str | None = None, host: str | None = None,
                     port: int | None = None, files_per_trigger: int = 1) -> DataFrame:
    """Lines as a stream: new files in a watched folder, or a text socket when host/port are given.

    The socket source keeps no offsets and suits only demonstrations; a
    watched folder (or a message-queue topic) is the restartable choice.
    """
    if host is not None:
        return spark.readStream.format("socket").option("host", host).option("port", port).load()
    return spark.readStream.option("maxFilesPerTrigger", files_per_trigger).text(path)


def csv_table(spark: SparkSession, path: str, schema: StructType | str, name: str | None = None,
              streaming: bool = False) -> DataFrame:
    """A headerless CSV file read with a declared schema, optionally registered as a named view.

    Nothing is inferred from the data. Fields beyond the schema are ignored and empty fields are
    null. Rows with fewer fields, or with one that is not of its type, are dropped; blank lines are
    skipped.
    """
    declared = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    as_text = StructType([StructField(f.name, StringType()) for f in declared] + [StructField("_odd_line", StringType())])
    reader = spark.readStream if streaming else spark.read
    fields = (reader.schema(as_text).option("header", "false").option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", "_odd_line").csv(path))
    long_enough = F.col("_odd_line").isNull() | (F.size(F.split("_odd_line", ",")) > len(declared))
    fits = [F.col(f"`{f.name}`").isNull() | F.col(f"`{f.name}`").try_cast(f.dataType).isNotNull() for f in declared]
    df = fields.where(reduce(and_, fits, long_enough)).select(
        *[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in declared])
    if name:
        df.createOrReplaceTempView(name)
    return df
