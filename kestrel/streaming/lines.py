"""Lines that arrive in a watched folder, numbered once each across batches and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.ordered import numbered
from kestrel.streaming.jobs import file_table_stream
from kestrel.streaming.runner import StreamPaths, new_paths, run_foreach_batch
from kestrel.streaming.state_tables import StateTable


def number_lines(stream: DataFrame, order: list[str], paths: StreamPaths) -> DataFrame:
    """Take in all lines that have arrived and return every numbered line so far.

    The count goes on from batch to batch, and after a stop with the same ``paths``. Rows that are equal in
    ``order`` keep the order in which their file has them.
    """
    spark = stream.sparkSession
    counter = StateTable(spark, paths.side("counter"), "lines long")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        last = counter.before(batch_id).first()
        after = last.lines if last else 0
        lines = numbered(batch.withColumn("_place", F.monotonically_increasing_id()), [*order, "_place"], "line_no", after).drop("_place")
        folder = f"{paths.output}/batch_id={batch_id}"
        lines.write.mode("overwrite").parquet(folder)
        count = spark.read.parquet(folder).count()
        counter.write(spark.range(1).select(F.lit(after + count).cast("long").alias("lines")), batch_id)

    run_foreach_batch(stream.writeStream.foreachBatch(per_batch), paths, spark=spark)
    return spark.read.parquet(paths.output).drop("batch_id")


def folder_line_feed(spark: SparkSession, base_dir: str, table: str = "word_lines", paths: StreamPaths | None = None) -> DataFrame:
    """Number the lines of a stored table of text lines, whose folder is watched for new files.

    Lines present together are numbered by ``line_id``, and files that are added later come after them.
    """
    paths = paths or new_paths(spark, "line-feed")
    stream = file_table_stream(spark, base_dir, table, "line_id long, file_name string, line string", files_per_trigger=1 << 30)
    return number_lines(stream, ["line_id"], paths).select("line_id", "line_no", "file_name", "line")


def text_folder_feed(spark: SparkSession, folder: str, paths: StreamPaths | None = None) -> DataFrame:
    """Number the lines of the text files in ``folder``: (line_no, file_name, line), older files first."""
    paths = paths or new_paths(spark, "text-feed")
    lines = spark.readStream.text(folder).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("_modified"), F.col("_metadata.file_block_start").alias("_block"))
    return number_lines(lines, ["_modified", "file_name", "_block"], paths).select("line_no", "file_name", "line")


FOLDER_LINE_FEED_SQL = "SELECT line_id, row_number() OVER (ORDER BY line_id) AS line_no, file_name, line FROM word_lines"
