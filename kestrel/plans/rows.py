"""Row-at-a-time jobs: parsing, scalar functions, tagging, splitting, unions and table queries."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.epoch import epoch_seconds_to_timestamp, floor_div
from kestrel.functions.json_values import json_field_string, json_field_type
from kestrel.functions.numeric import double_to_jvm_text
from kestrel.functions.text import jvm_split_fields, jvm_trim
from kestrel.operators.parse import parse_readings as parse_readings_op
from kestrel.operators.parse import with_reading
from kestrel.operators.tasks import TaskResource, map_with_resource
from kestrel.plans.inputs import TRIMMED_READINGS_SQL, VALID_READINGS_SQL, reading_lines, readings
from kestrel.sinks.files import stored_outputs
from kestrel.sources.tables import read_table
from kestrel.sources.topic import decoded_records, topic_readings, topic_records

READINGS_VIEW = "sensor_readings"


def parse_readings(spark: SparkSession, base_dir: str, on_error: str = "quarantine", folder: str | None = None) -> DataFrame:
    """Store every non-empty line as a typed reading ('ok') or a quarantined raw line ('bad'), and return both.

    Each status has its own folder under ``folder``, which must not exist yet; by default it is in the work folder.
    """
    return stored_outputs(parse_readings_op(reading_lines(spark, base_dir), on_error=on_error), "parsed", folder, "status")


def parse_readings_trimmed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid readings under the lenient parser that trims every field."""
    return readings(spark, base_dir, trim_fields=True).select("seq", "id", "timestamp", "temperature")


def scalar_string_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """String functions of the sensor jobs applied to every raw line."""
    lines = reading_lines(spark, base_dir)
    pieces = jvm_split_fields(F.col("line"), ",")
    first = F.when(F.size(pieces) > 0, F.get(pieces, 0)).otherwise(F.col("line"))
    return lines.select(
        "seq",
        F.size(pieces).cast("int").alias("fields"),
        first.alias("first_field"),
        jvm_trim(F.col("line")).alias("trimmed"),
        F.concat(first, F.lit("_suffix")).alias("suffixed"),
        F.upper(first).alias("upper_first"),
        (F.col("line") == "").alias("is_empty"),
        F.col("line").startswith("sensor").alias("starts_sensor"),
        (F.lower(first) == "sensor1").alias("is_marker"))


def scalar_numeric_functions(spark: SparkSession, base_dir: str, cap: float = 30.0,
                             floor: float = 0.0) -> DataFrame:
    """Numeric conversions of each reading: JVM text, absolute value, capped and floored."""
    r = readings(spark, base_dir)
    return r.select("seq", "timestamp", "temperature",
                    double_to_jvm_text(F.col("temperature")).alias("temperature_text"),
                    F.abs("temperature").alias("abs_temperature"),
                    F.least(F.col("temperature"), F.lit(cap)).alias("capped"),
                    F.greatest(F.col("temperature"), F.lit(floor)).alias("floored"))


def scalar_time_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event time in milliseconds and as an instant, and arrival delay in whole milliseconds."""
    r = readings(spark, base_dir, keep=("seq", "arrival_ts"))
    r = r.withColumn("event_ms", F.try_multiply(F.col("timestamp"), F.lit(1000))).where(
        F.col("event_ms").isNotNull())
    event_time = epoch_seconds_to_timestamp(F.col("timestamp"))
    diff_us = F.unix_micros(F.col("arrival_ts")) - F.col("timestamp") * F.lit(1_000_000)
    return r.select("seq", "event_ms", event_time.alias("event_time"),
                    F.when(event_time.isNotNull(), floor_div(diff_us, 1000)).alias("delay_ms"))


def _narrow_batch(batch: pd.DataFrame, resource: TaskResource) -> pd.DataFrame:
    low = (batch["timestamp"].to_numpy(dtype=np.int64) & 0xFFFFFFFF).astype(np.uint32).view(np.int32)
    return pd.DataFrame({"seq": batch["seq"].to_numpy(dtype=np.int64), "value": low})


def rich_map_int_narrowing(spark: SparkSession, base_dir: str,
                           resource_factory=TaskResource) -> DataFrame:
    """Each reading's timestamp narrowed to 32 bits (wrapping), inside a per-task resource."""
    r = readings(spark, base_dir).select("seq", "timestamp")
    return map_with_resource(r, _narrow_batch, "seq long, value int", resource_factory)


def tagged_sink_output(spark: SparkSession, base_dir: str, label: str | None = "stream2", folder: str | None = None) -> DataFrame:
    """Store the parsed readings labelled for an output (null label when none is given), and return them."""
    r = readings(spark, base_dir)
    return stored_outputs(r.select(F.lit(label).cast("string").alias("label"), "seq", "id", "timestamp", "temperature"), "tagged", folder)


def side_outputs_split(spark: SparkSession, base_dir: str, threshold: float = 30.0, folder: str | None = None) -> DataFrame:
    """Write every raw line to exactly one output, 'high', 'low' or 'bad', in one pass, and return all three.

    Each output has its own folder under ``folder``, which must not exist yet; by default it is in the work folder.
    """
    parsed = with_reading(reading_lines(spark, base_dir), "line")
    output = (F.when(F.col("timestamp").isNull(), F.lit("bad"))
              .when(F.col("temperature") > F.lit(threshold), F.lit("high"))
              .otherwise(F.lit("low")))
    return stored_outputs(parsed.select("seq", output.alias("output"), "line"), "side-outputs", folder, "output")


def register_readings_view(spark: SparkSession, base_dir: str, name: str = READINGS_VIEW) -> str:
    """Register the valid readings (seq, id, timestamp, temperature) as a temporary view."""
    readings(spark, base_dir).createOrReplaceTempView(name)
    return name


def table_select_filter(spark: SparkSession, base_dir: str, literal: str = "sensor_1") -> DataFrame:
    """Table query: project id and temperature of the readings whose id equals ``literal``."""
    view = register_readings_view(spark, base_dir)
    return spark.table(view).select("seq", "id", "temperature").where(F.col("id") == F.lit(literal))


def sensor_stats_sql(view: str) -> str:
    """Spark SQL of the per-sensor count and temperature range over ``view``."""
    return (f"SELECT id, count(*) AS readings, min(temperature) AS min_temperature, "
            f"max(temperature) AS max_temperature FROM {view} GROUP BY id")


def sensor_stats_by_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sensor count and temperature range by SQL over the registered readings view."""
    return spark.sql(sensor_stats_sql(register_readings_view(spark, base_dir)))


def union_reading_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bag union of readings from the text feed (epoch s) and the topic (epoch ms)."""
    lines = readings(spark, base_dir).select(
        F.lit("lines").alias("source"), "id",
        epoch_seconds_to_timestamp(F.col("timestamp")).alias("event_time"), "temperature")
    topic = topic_readings(topic_records(read_table(spark, base_dir, "sensor_topic"))).select(
        F.lit("topic").alias("source"), "id", "event_time", "temperature")
    return lines.unionByName(topic)


def topic_sensor_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of topic 'sensor' with key and value as text, one per (partition, offset)."""
    return decoded_records(topic_records(read_table(spark, base_dir, "sensor_topic")))


def mixed_element_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per command, the JSON type of its payload's field 'v', and the value when it is a string."""
    cmds = read_table(spark, base_dir, "control_events", ["cmd_id", "payload"]).dropDuplicates(["cmd_id"])
    return cmds.select("cmd_id", json_field_type("payload", "v").alias("v_type"),
                       json_field_string("payload", "v").alias("v_string"))


# Reference SQL (DuckDB) for the jobs above; tests compare each job with it.
PARSE_READINGS_SQL = VALID_READINGS_SQL + """
SELECT l.seq, CASE WHEN r.seq IS NULL THEN 'bad' ELSE 'ok' END AS status, r.id, r.timestamp, r.temperature,
       CASE WHEN r.seq IS NULL THEN l.line END AS raw
FROM reading_lines l LEFT JOIN readings r USING (seq) WHERE l.line <> ''
"""

PARSE_READINGS_TRIMMED_SQL = TRIMMED_READINGS_SQL + """
SELECT seq, id, timestamp, temperature FROM readings
"""

SCALAR_NUMERIC_FUNCTIONS_SQL = VALID_READINGS_SQL + """
SELECT seq, timestamp, temperature, CAST(temperature AS VARCHAR) AS temperature_text,
       abs(temperature) AS abs_temperature,
       least(temperature, 30.0) AS capped, greatest(temperature, 0.0) AS floored
FROM readings
"""

SCALAR_TIME_FUNCTIONS_SQL = VALID_READINGS_SQL + """
SELECT seq, timestamp * 1000 AS event_ms, make_timestamp(timestamp * 1000000) AS event_time,
       CAST(floor((epoch_us(arrival_ts) - timestamp * 1000000) / 1000.0) AS BIGINT) AS delay_ms
FROM readings
"""

RICH_MAP_INT_NARROWING_SQL = VALID_READINGS_SQL + """
SELECT seq, CAST(CASE WHEN ((timestamp % 4294967296) + 4294967296) % 4294967296 >= 2147483648
                      THEN ((timestamp % 4294967296) + 4294967296) % 4294967296 - 4294967296
                      ELSE ((timestamp % 4294967296) + 4294967296) % 4294967296 END AS INTEGER) AS value
FROM readings
"""

TAGGED_SINK_OUTPUT_SQL = VALID_READINGS_SQL + """
SELECT 'stream2' AS label, seq, id, timestamp, temperature FROM readings
"""

SIDE_OUTPUTS_SPLIT_SQL = VALID_READINGS_SQL + """
SELECT l.seq, CASE WHEN r.seq IS NULL THEN 'bad' WHEN r.temperature > 30 THEN 'high' ELSE 'low' END AS output,
       l.line
FROM reading_lines l LEFT JOIN readings r USING (seq)
"""

TABLE_SELECT_FILTER_SQL = VALID_READINGS_SQL + """
SELECT seq, id, temperature FROM readings WHERE id = 'sensor_1'
"""

SENSOR_STATS_BY_SQL_SQL = VALID_READINGS_SQL + """
SELECT id, count(*) AS readings, min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM readings GROUP BY id
"""

UNION_READING_SOURCES_SQL = VALID_READINGS_SQL + """, topic AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", value FROM sensor_topic WHERE topic = 'sensor'
), tparts AS (
    -- Invalid UTF-8 bytes decode to U+FFFD each (DuckDB marks them with '?').
    SELECT string_split(replace(decode(value, 'replace'), '?', '�'), ',') AS f
    FROM topic WHERE value IS NOT NULL
), treadings AS (
    SELECT f[1] AS id,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ms,
           regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t3
    FROM tparts
)
SELECT 'lines' AS source, id, make_timestamp(timestamp * 1000000) AS event_time, temperature FROM readings
UNION ALL
SELECT 'topic', id, make_timestamp(ms * 1000), TRY_CAST(t3 AS DOUBLE) FROM treadings
WHERE ms IS NOT NULL AND regexp_full_match(t3, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(t3 AS DOUBLE))
"""
