"""Loading the service's stored inputs as typed DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators.parse import valid_readings
from kestrel.sources.tables import read_table


def reading_lines(spark: SparkSession, base_dir: str,
                  columns: Sequence[str] = ("seq", "line")) -> DataFrame:
    """Raw text lines of the sensor feed."""
    return read_table(spark, base_dir, "reading_lines", columns)


def readings(spark: SparkSession, base_dir: str, keep: Sequence[str] = ("seq",),
             trim_fields: bool = False) -> DataFrame:
    """Valid readings of the sensor feed: ``keep`` columns plus id, timestamp, temperature."""
    lines = reading_lines(spark, base_dir, (*keep, "line"))
    return valid_readings(lines, keep=tuple(keep), trim_fields=trim_fields)


# Reference SQL (DuckDB dialect) for the valid readings of ``reading_lines``;
# the per-job reference queries below build on it. Field 2 must be an
# optional sign and digits within 64 bits, field 3 a finite decimal after
# stripping characters up to U+0020.
VALID_READINGS_SQL = r"""
WITH _split AS (
    SELECT seq, arrival_ts, string_split(line, ',') AS f FROM reading_lines
), _typed AS (
    SELECT seq, arrival_ts, f[1] AS id,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS timestamp,
           regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t3
    FROM _split
), readings AS (
    SELECT seq, arrival_ts, id, timestamp, TRY_CAST(t3 AS DOUBLE) AS temperature
    FROM _typed
    WHERE timestamp IS NOT NULL
      AND regexp_full_match(t3, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(t3 AS DOUBLE))
)
"""

# The same with every field trimmed of characters up to U+0020.
TRIMMED_READINGS_SQL = r"""
WITH _split AS (
    SELECT seq, arrival_ts,
           list_transform(string_split(line, ','),
                          lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
    FROM reading_lines
), _typed AS (
    SELECT seq, arrival_ts, f[1] AS id,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS timestamp,
           f[3] AS t3
    FROM _split
), readings AS (
    SELECT seq, arrival_ts, id, timestamp, TRY_CAST(t3 AS DOUBLE) AS temperature
    FROM _typed
    WHERE timestamp IS NOT NULL
      AND regexp_full_match(t3, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(t3 AS DOUBLE))
)
"""
