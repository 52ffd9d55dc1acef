"""Event-time and processing-time window jobs over the sensor feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.epoch import floor_to_multiple
from kestrel.operators import windows as W
from kestrel.operators.watermarks import (
    DROPPED,
    bounded_watermark,
    periodic_watermark,
    punctuated_watermark,
)
from kestrel.operators.ordered import Running, running_aggregates
from kestrel.operators.sizing import bounded_broadcast
from kestrel.plans.inputs import TRIMMED_READINGS_SQL, VALID_READINGS_SQL, readings
from kestrel.sinks.files import stored_outputs
from kestrel.sources.tables import read_table
from kestrel.sources.topic import topic_readings, topic_records

def min_max_count() -> tuple:
    """max_timestamp, min_temperature and readings (row count) aggregates."""
    return (F.max("timestamp").alias("max_timestamp"),
            F.min("temperature").alias("min_temperature"),
            F.count(F.lit(1)).alias("readings"))


def tumbling_windows_with_late_output(readings_df: DataFrame, size: int = 5, delay: int = 20,
                                      lateness: int = 1) -> tuple[DataFrame, DataFrame]:
    """Per-sensor tumbling windows under an exact bounded watermark.

    Returns ``(windows, late)``: the final value of every window (max
    timestamp, min temperature, count over its kept rows) and the side output
    of readings that arrived after their window's allowed lateness.
    """
    marked = W.classify_lateness(
        W.assign_windows(bounded_watermark(readings_df, delay), size), lateness)
    windows = W.window_aggregate(marked, ["id"], min_max_count()).select(
        "id", "window_start", "window_end", "max_timestamp", "min_temperature", "readings")
    late = marked.where(F.col("class") == DROPPED).select(
        "seq", "id", "timestamp", "temperature", "window_start", "watermark")
    return windows, late


def tumbling_window_late_output(spark: SparkSession, base_dir: str, late_folder: str | None = None) -> DataFrame:
    """5 s windows per sensor, 20 s watermark delay, 1 s allowed lateness: final window values.

    Readings that come later are stored in ``late_folder``, which must not exist yet; by default it is in the work folder.
    """
    windows, late = tumbling_windows_with_late_output(readings(spark, base_dir))
    stored_outputs(late, "late-readings", late_folder)
    return windows


def late_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The late side output of the 5 s / 20 s / 1 s window job: readings it dropped."""
    _, late = tumbling_windows_with_late_output(readings(spark, base_dir))
    return late


def lateness_classes(spark: SparkSession, base_dir: str, size: int = 5, delay: int = 20,
                     lateness: int = 1) -> DataFrame:
    """Every reading with its window, watermark and class (on_time, late_update, dropped)."""
    marked = W.classify_lateness(
        W.assign_windows(bounded_watermark(readings(spark, base_dir), delay), size), lateness)
    return marked.select("seq", "id", "window_start", "watermark", "class")


def late_data_report(spark: SparkSession, base_dir: str, size: int = 5, delay: int = 20,
                     lateness: int = 1) -> DataFrame:
    """Hourly per-sensor counts of on-time, late-updating and dropped readings."""
    marked = W.classify_lateness(
        W.assign_windows(bounded_watermark(readings(spark, base_dir), delay), size), lateness)
    hourly = marked.withColumn("hour_start", floor_to_multiple(F.col("timestamp"), 3600))
    return hourly.groupBy("id", "hour_start").agg(
        F.count(F.when(F.col("class") == "on_time", 1)).alias("on_time"),
        F.count(F.when(F.col("class") == "late_update", 1)).alias("late_update"),
        F.count(F.when(F.col("class") == "dropped", 1)).alias("dropped"))


def row_watermark_annotate(spark: SparkSession, base_dir: str, delay: int = 20) -> DataFrame:
    """Each reading with the bounded watermark it sees and whether it is already behind it."""
    wm = bounded_watermark(readings(spark, base_dir), delay)
    return wm.select("seq", "id", "timestamp", "watermark",
                     F.coalesce(F.col("timestamp") <= F.col("watermark"), F.lit(False)).alias("behind"))


def _kept_window_min(marked: DataFrame, with_end: bool = False) -> DataFrame:
    kept = marked.where(F.col("watermark").isNull() | (F.col("watermark") < F.col("window_end")))
    out = kept.groupBy("id", "window_start", "window_end").agg(*min_max_count())
    cols = ["id", "window_start"] + (["window_end"] if with_end else []) + \
        ["max_timestamp", "min_temperature", "readings"]
    return out.select(*cols)


def periodic_watermark_window(spark: SparkSession, base_dir: str, size: int = 5, delay: int = 3,
                              interval_ms: int = 500) -> DataFrame:
    """5 s windows with a 3 s bounded watermark that advances every 500 ms of arrival time."""
    r = readings(spark, base_dir, keep=("seq", "arrival_ts"))
    marked = W.assign_windows(periodic_watermark(r, "arrival_ts", interval_ms, delay), size)
    return _kept_window_min(marked)


def ascending_watermark_window(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """5 s windows under the ascending-timestamps watermark (delay zero)."""
    marked = W.assign_windows(bounded_watermark(readings(spark, base_dir), 0), size)
    return _kept_window_min(marked)


def punctuated_window_min(spark: SparkSession, base_dir: str, size: int = 5, delay: int = 1,
                          marker_id: str = "sensor1") -> DataFrame:
    """5 s windows whose watermark advances only on marker readings (``marker_id``, any case)."""
    r = readings(spark, base_dir)
    marker = F.lower(F.col("id")) == F.lit(marker_id.lower())
    marked = W.assign_windows(punctuated_watermark(r, marker, delay), size)
    return _kept_window_min(marked, with_end=True)


def sliding_window_min_trimmed(spark: SparkSession, base_dir: str, size: int = 10, slide: int = 3,
                               delay: int = 1) -> DataFrame:
    """Minimum temperature per sensor over 10 s windows every 3 s, trimmed parsing, 1 s delay."""
    r = readings(spark, base_dir, trim_fields=True)
    marked = W.assign_windows(bounded_watermark(r, delay), size, slide)
    kept = marked.where(F.col("watermark").isNull() | (F.col("watermark") < F.col("window_end")))
    return kept.groupBy("id", "window_start", "window_end").agg(
        F.min("temperature").alias("min_temperature"))


def chained_windows(spark: SparkSession, base_dir: str, size: int = 15, slide: int = 5) -> DataFrame:
    """Re-window the final 5 s window results into 15 s windows sliding every 5 s."""
    first, _ = tumbling_windows_with_late_output(readings(spark, base_dir))
    # A first-stage result carries the time of its window's last instant, which lies in its last second.
    stage = first.select("id", "max_timestamp", "min_temperature", (F.col("window_end") - 1).alias("_last"))
    second = stage.withColumn("window_start", F.explode(W.sliding_starts(F.col("_last"), size, slide)))
    return second.groupBy("id", "window_start").agg(
        F.max("max_timestamp").alias("max_timestamp"),
        F.min("min_temperature").alias("min_temperature"),
        F.count(F.lit(1)).alias("windows"))


def site_hourly_window_stats(spark: SparkSession, base_dir: str, size: int = 3600,
                             max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Hourly statistics per site: readings, distinct sensors and temperature range and mean.

    The registry is joined on the exact id; ids missing from it (or with no
    site) form the null-site group. The registry is broadcast only when its
    size is proven small; otherwise the join shuffles and AQE splits hot ids.
    """
    r = readings(spark, base_dir)
    sensors = read_table(spark, base_dir, "sensors", ["sensor_id", "site"]).withColumnRenamed("sensor_id", "id")
    with_site = r.join(bounded_broadcast(sensors, max_broadcast_rows), "id", "left")
    w = W.assign_windows(with_site, size)
    return w.groupBy("site", "window_start").agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("id").alias("sensors"),
        F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("mean_temperature"))


def min_watermark_merged_inputs(spark: SparkSession, base_dir: str, size: int = 5,
                                delay: int = 20) -> DataFrame:
    """Windowed minimum over the merged line and topic feeds under the slower feed's watermark.

    Both feeds are put in one arrival order (arrival time, topic before lines
    on ties, then each feed's own order). Each feed's watermark is a prefix
    maximum over its own earlier rows; a row sees the smaller of the two, or
    none while either feed has none yet.
    """
    lines = readings(spark, base_dir, keep=("seq", "arrival_ts")).select(
        "id", F.col("timestamp").alias("t"), "temperature", F.col("arrival_ts").alias("_arr"),
        F.lit(1).alias("_src"), F.col("seq").alias("_o1"), F.lit(0).cast("bigint").alias("_o2"))
    topic = topic_readings(topic_records(read_table(spark, base_dir, "sensor_topic"))).select(
        "id", F.col("seconds").alias("t"), "temperature", F.col("broker_time").alias("_arr"),
        F.lit(0).alias("_src"), F.col("partition").cast("bigint").alias("_o1"), F.col("offset").alias("_o2"))
    merged = lines.unionByName(topic)
    late = F.col("t") - F.lit(delay)
    wm = running_aggregates(merged, [], ["_arr", "_src", "_o1", "_o2"], [
        Running("_wm_lines", "max", F.when(F.col("_src") == 1, late)),
        Running("_wm_topic", "max", F.when(F.col("_src") == 0, late)),
    ], include_current=False)
    merged_wm = F.when(F.col("_wm_lines").isNotNull() & F.col("_wm_topic").isNotNull(),
                       F.least("_wm_lines", "_wm_topic"))
    w = W.assign_windows(wm.withColumn("watermark", merged_wm), size, time_col="t")
    kept = w.where(F.col("watermark").isNull() | (F.col("watermark") < F.col("window_end")))
    return kept.groupBy("id", "window_start").agg(
        F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temperature"))


def window_mean(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """Mean temperature per sensor and 5 s window (an incremental average aggregate)."""
    w = W.assign_windows(readings(spark, base_dir), size)
    return w.groupBy("id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("mean_temperature"))


def window_process_list(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """Per sensor and 5 s window, all temperatures sorted plus their median."""
    w = W.assign_windows(readings(spark, base_dir), size)
    agg = w.groupBy("id", "window_start").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sort_array(F.collect_list("temperature")).alias("temperatures"))
    n = F.col("readings")
    lo = F.element_at("temperatures", ((n + 1) / 2).cast("int"))
    hi = F.element_at("temperatures", (n / 2).cast("int") + 1)
    median = F.when(n % 2 == 1, lo).otherwise((F.element_at("temperatures", (n / 2).cast("int")) + hi) / 2)
    return agg.select("id", "window_start", "readings", "temperatures", median.alias("median_temperature"))


def window_all_unkeyed(spark: SparkSession, base_dir: str, size: int = 60) -> DataFrame:
    """One-minute windows over all sensors together: count and temperature range."""
    w = W.assign_windows(readings(spark, base_dir), size)
    return w.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"))


def processing_time_window_min(spark: SparkSession, base_dir: str, size: str = "5 seconds") -> DataFrame:
    """Per sensor and 5 s window of arrival (processing) time: max timestamp, min temperature."""
    r = readings(spark, base_dir, keep=("seq", "arrival_ts"))
    g = r.groupBy("id", F.window("arrival_ts", size).alias("w")).agg(*min_max_count())
    return g.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "max_timestamp", "min_temperature", "readings")


def session_window(spark: SparkSession, base_dir: str, gap: int = 5) -> DataFrame:
    """Per-sensor sessions of readings separated by gaps of more than ``gap`` seconds."""
    s = W.session_windows(readings(spark, base_dir), ["id"], gap)
    return s.groupBy("id", "session_start").agg(
        (F.max("timestamp") + F.lit(gap)).alias("session_end"),
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temperature"))


# Reference SQL (DuckDB) for the jobs above; tests compare each job with it.
_WATERMARK_20 = """, wm AS (
    SELECT *, max(timestamp - 20) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              AS watermark,
           timestamp - (timestamp % 5 + 5) % 5 AS window_start
    FROM readings
), classed AS (
    SELECT *, window_start + 5 AS window_end,
           CASE WHEN watermark IS NULL OR watermark < window_start + 5 THEN 'on_time'
                WHEN watermark < window_start + 6 THEN 'late_update' ELSE 'dropped' END AS class
    FROM wm
)
"""

TUMBLING_WINDOW_LATE_OUTPUT_SQL = VALID_READINGS_SQL + _WATERMARK_20 + """
SELECT id, window_start, window_end, max(timestamp) AS max_timestamp,
       min(temperature) AS min_temperature, count(*) AS readings
FROM classed WHERE class <> 'dropped' GROUP BY id, window_start, window_end
"""

LATENESS_CLASSES_SQL = VALID_READINGS_SQL + _WATERMARK_20 + """
SELECT seq, id, window_start, watermark, class FROM classed
"""

LATE_DATA_REPORT_SQL = VALID_READINGS_SQL + _WATERMARK_20 + """
SELECT id, timestamp - (timestamp % 3600 + 3600) % 3600 AS hour_start,
       count(*) FILTER (WHERE class = 'on_time') AS on_time,
       count(*) FILTER (WHERE class = 'late_update') AS late_update,
       count(*) FILTER (WHERE class = 'dropped') AS dropped
FROM classed GROUP BY 1, 2
"""

ROW_WATERMARK_ANNOTATE_SQL = VALID_READINGS_SQL + _WATERMARK_20 + """
SELECT seq, id, timestamp, watermark, coalesce(timestamp <= watermark, false) AS behind FROM wm
"""

PERIODIC_WATERMARK_WINDOW_SQL = VALID_READINGS_SQL + """, ticked AS (
    SELECT *, (epoch_us(arrival_ts) // 500000) AS tick,
           timestamp - (timestamp % 5 + 5) % 5 AS window_start FROM readings
), ticks AS (
    SELECT tick, max(max(timestamp) - 3) OVER (ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS watermark
    FROM ticked GROUP BY tick
)
SELECT id, window_start, max(timestamp) AS max_timestamp, min(temperature) AS min_temperature,
       count(*) AS readings
FROM ticked JOIN ticks USING (tick)
WHERE watermark IS NULL OR watermark < window_start + 5
GROUP BY id, window_start
"""

ASCENDING_WATERMARK_WINDOW_SQL = VALID_READINGS_SQL + """, wm AS (
    SELECT *, max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark,
           timestamp - (timestamp % 5 + 5) % 5 AS window_start
    FROM readings
)
SELECT id, window_start, max(timestamp) AS max_timestamp, min(temperature) AS min_temperature,
       count(*) AS readings
FROM wm WHERE watermark IS NULL OR watermark < window_start + 5 GROUP BY id, window_start
"""

PUNCTUATED_WINDOW_MIN_SQL = VALID_READINGS_SQL + """, wm AS (
    SELECT *, max(CASE WHEN lower(id) = 'sensor1' THEN timestamp - 1 END)
                OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark,
           timestamp - (timestamp % 5 + 5) % 5 AS window_start
    FROM readings
)
SELECT id, window_start, window_start + 5 AS window_end, max(timestamp) AS max_timestamp,
       min(temperature) AS min_temperature, count(*) AS readings
FROM wm WHERE watermark IS NULL OR watermark < window_start + 5 GROUP BY id, window_start
"""

SLIDING_WINDOW_MIN_TRIMMED_SQL = TRIMMED_READINGS_SQL + """, wm AS (
    SELECT *, max(timestamp - 1) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              AS watermark
    FROM readings
), win AS (
    SELECT *, timestamp - (timestamp % 3 + 3) % 3 - 3 * j AS window_start
    FROM wm, range(0, 4) r(j)
)
SELECT id, window_start, window_start + 10 AS window_end, min(temperature) AS min_temperature
FROM win
WHERE window_start > timestamp - 10 AND (watermark IS NULL OR watermark < window_start + 10)
GROUP BY id, window_start
"""

CHAINED_WINDOWS_SQL = VALID_READINGS_SQL + _WATERMARK_20 + """, first_stage AS (
    SELECT id, window_end, max(timestamp) AS max_timestamp, min(temperature) AS min_temperature
    FROM classed WHERE class <> 'dropped' GROUP BY id, window_start, window_end
)
SELECT id, window_end - 5 * j AS window_start, max(max_timestamp) AS max_timestamp,
       min(min_temperature) AS min_temperature, count(*) AS windows
FROM first_stage, range(1, 4) r(j)
GROUP BY 1, 2
"""

WINDOW_MEAN_SQL = VALID_READINGS_SQL + """
SELECT id, timestamp - (timestamp % 5 + 5) % 5 AS window_start,
       timestamp - (timestamp % 5 + 5) % 5 + 5 AS window_end,
       count(*) AS readings, avg(temperature) AS mean_temperature
FROM readings GROUP BY 1, 2, 3
"""

WINDOW_PROCESS_LIST_SQL = VALID_READINGS_SQL + """
SELECT id, timestamp - (timestamp % 5 + 5) % 5 AS window_start, count(*) AS readings,
       list_sort(list(temperature)) AS temperatures, median(temperature) AS median_temperature
FROM readings GROUP BY 1, 2
"""

WINDOW_ALL_UNKEYED_SQL = VALID_READINGS_SQL + """
SELECT timestamp - (timestamp % 60 + 60) % 60 AS window_start, count(*) AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM readings GROUP BY 1
"""

PROCESSING_TIME_WINDOW_MIN_SQL = VALID_READINGS_SQL + """
SELECT id, make_timestamp(epoch_us(arrival_ts) // 5000000 * 5000000) AS window_start,
       make_timestamp(epoch_us(arrival_ts) // 5000000 * 5000000 + 5000000) AS window_end,
       max(timestamp) AS max_timestamp, min(temperature) AS min_temperature, count(*) AS readings
FROM readings GROUP BY 1, 2, 3
"""

SESSION_WINDOW_SQL = VALID_READINGS_SQL + """, gaps AS (
    SELECT *, CASE WHEN lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp, seq) IS NULL
                     OR timestamp > lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp, seq) + 5
                   THEN 1 ELSE 0 END AS new_session
    FROM readings
), numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY id ORDER BY timestamp, seq) AS session_no FROM gaps
)
SELECT id, min(timestamp) AS session_start, max(timestamp) + 5 AS session_end, count(*) AS readings,
       min(temperature) AS min_temperature
FROM numbered GROUP BY id, session_no
"""

SITE_HOURLY_WINDOW_STATS_SQL = VALID_READINGS_SQL + """
SELECT s.site, r.timestamp - (r.timestamp % 3600 + 3600) % 3600 AS window_start, count(*) AS readings,
       count(DISTINCT r.id) AS sensors, min(r.temperature) AS min_temperature,
       max(r.temperature) AS max_temperature, avg(r.temperature) AS mean_temperature
FROM readings r LEFT JOIN sensors s ON s.sensor_id = r.id
GROUP BY 1, 2
"""

MIN_WATERMARK_MERGED_INPUTS_SQL = VALID_READINGS_SQL + """, topic AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", timestamp AS broker_time, value
    FROM sensor_topic WHERE topic = 'sensor'
), tparts AS (
    -- Invalid UTF-8 bytes decode to U+FFFD each (DuckDB marks them with '?').
    SELECT partition, "offset", broker_time,
           string_split(replace(decode(value, 'replace'), '?', '�'), ',') AS f
    FROM topic WHERE value IS NOT NULL
), treadings AS (
    SELECT partition, "offset", broker_time, f[1] AS id,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ms,
           regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t3
    FROM tparts
), merged AS (
    SELECT id, timestamp AS t, temperature, arrival_ts AS arr, 1 AS src, seq AS o1, 0 AS o2 FROM readings
    UNION ALL
    SELECT id, CAST(floor(ms / 1000) AS BIGINT), TRY_CAST(t3 AS DOUBLE), broker_time, 0, partition, "offset"
    FROM treadings
    WHERE ms IS NOT NULL AND regexp_full_match(t3, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(t3 AS DOUBLE))
), wm AS (
    SELECT *,
        max(CASE WHEN src = 1 THEN t - 20 END) OVER w AS wm_lines,
        max(CASE WHEN src = 0 THEN t - 20 END) OVER w AS wm_topic,
        t - (t % 5 + 5) % 5 AS window_start
    FROM merged
    WINDOW w AS (ORDER BY arr, src, o1, o2 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT id, window_start, count(*) AS readings, min(temperature) AS min_temperature
FROM wm
WHERE wm_lines IS NULL OR wm_topic IS NULL OR least(wm_lines, wm_topic) < window_start + 5
GROUP BY 1, 2
"""

LATE_READINGS_SQL = VALID_READINGS_SQL + _WATERMARK_20 + """
SELECT seq, id, timestamp, temperature, window_start, watermark FROM classed WHERE class = 'dropped'
"""
