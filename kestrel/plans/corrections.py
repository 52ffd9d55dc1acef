"""Stored 5 s window results and their correction by readings that came too late for the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.epoch import floor_div
from kestrel.operators.watermarks import DROPPED, bounded_watermark
from kestrel.operators.windows import assign_windows, classify_lateness
from kestrel.plans.inputs import VALID_READINGS_SQL, readings
from kestrel.session import work_dir
from kestrel.sinks.tables import is_written, merge_into, replace_rows

_DAY = 86400


def late_reading_corrections(spark: SparkSession, base_dir: str, table: str | None = None, size: int = 5, delay: int = 20,
                             lateness: int = 1) -> DataFrame:
    """The windows that late readings change, with their results before and after, merged into the stored results.

    ``table`` is where the window results are stored, a partition for each day. Without one the results that the
    stream gave are stored first, in the work folder. Running it again leaves the same table.
    """
    table = table or f"{work_dir(spark, 'window-results')}/table"
    marked = assign_windows(bounded_watermark(readings(spark, base_dir), delay), size)
    late = F.col("class") == DROPPED
    every = classify_lateness(marked, lateness).groupBy("id", "window_start").agg(
        F.count_if(late).alias("late_readings"), F.min(F.when(~late, F.col("temperature"))).alias("old_min_temperature"),
        F.max(F.when(~late, F.col("timestamp"))).alias("old_max_timestamp"), F.max("timestamp").alias("max_timestamp"),
        F.min("temperature").alias("min_temperature"), F.count("*").alias("readings")).checkpoint()
    day = floor_div("window_start", _DAY)
    if not is_written(table):
        in_time = every.where("readings > late_readings").select(
            "id", "window_start", F.col("old_max_timestamp").alias("max_timestamp"), F.col("old_min_temperature").alias("min_temperature"),
            (F.col("readings") - F.col("late_readings")).alias("readings"))
        merge_into(in_time, table, day, replace_rows("id", "window_start"))
    changed = every.where("late_readings > 0").drop("old_max_timestamp")
    merge_into(changed.drop("late_readings", "old_min_temperature"), table, day, replace_rows("id", "window_start"))
    return changed


LATE_READING_CORRECTIONS_SQL = VALID_READINGS_SQL + """, wm AS (
    SELECT *, max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 20 AS watermark,
           timestamp - (timestamp % 5 + 5) % 5 AS window_start
    FROM readings
), marked AS (
    SELECT *, watermark IS NOT NULL AND watermark >= window_start + 6 AS late FROM wm
)
SELECT id, window_start, count(*) FILTER (WHERE late) AS late_readings,
       min(CASE WHEN NOT late THEN temperature END) AS old_min_temperature,
       max(timestamp) AS max_timestamp, min(temperature) AS min_temperature, count(*) AS readings
FROM marked GROUP BY id, window_start HAVING count(*) FILTER (WHERE late) > 0
"""
