"""Parsing raw ``id,timestamp,temperature`` lines into typed readings.

A line is split on commas; fields after the third are ignored. It is a valid
reading when field 2 is an optional sign and ASCII digits that fit in 64 bits
and field 3, after removing leading and trailing characters up to U+0020, is
a finite decimal number. The id is field 1 as written. With ``trim_fields``
every field is trimmed that way first (the lenient parser).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.epoch import epoch_seconds_to_timestamp
from kestrel.functions.numeric import DECIMAL_PATTERN, decimal_text_to_double, long_text_to_long
from kestrel.functions.text import jvm_trim

READING_COLUMNS = ("id", "timestamp", "temperature")


def reading_fields(line: Column, trim_fields: bool = False, time_unit: str = "s"
                   ) -> tuple[Column, Column, Column]:
    """(id, timestamp, temperature) columns of a raw line; all null when invalid.

    A single-expression form for ad-hoc use; jobs use :func:`with_reading`,
    which stages the work so that every regular expression runs once per row.
    ``time_unit`` only documents the unit of field 2 (``s`` or ``ms``).
    """
    parts = F.split(line, ",", 4)
    f1, f2 = F.get(parts, 0), F.get(parts, 1)
    if trim_fields:
        f1, f2 = jvm_trim(f1), jvm_trim(f2)
    ts = long_text_to_long(f2)
    temp = decimal_text_to_double(jvm_trim(F.get(parts, 2)))
    ok = ts.isNotNull() & temp.isNotNull()
    return F.when(ok, f1), F.when(ok, ts), F.when(ok, temp)


def with_fields(df: DataFrame, text_col: str, trim_fields: bool = False,
                names: tuple[str, str, str] = ("id", "timestamp", "temperature")) -> DataFrame:
    """Add the three typed fields of ``text_col`` (``a,integer,decimal``); all null when invalid.

    The split, the trims and each validation run once per row: every stage
    refers to the previous stage's columns, and Catalyst does not merge
    projections that would repeat expensive expressions.
    """
    staged = df.withColumn("_parts", F.split(F.col(text_col), ",", 4))
    f1, f2 = F.get("_parts", 0), F.get("_parts", 1)
    if trim_fields:
        f1, f2 = jvm_trim(f1), jvm_trim(f2)
    staged = staged.withColumns({"_f1": f1, "_f2": f2, "_f3": jvm_trim(F.get("_parts", 2))})
    staged = staged.withColumns({"_ts": long_text_to_long(F.col("_f2")),
                                 "_dec": F.when(F.col("_f3").rlike(DECIMAL_PATTERN), F.col("_f3").try_cast("double"))})
    finite = F.col("_dec").isNotNull() & (F.abs(F.col("_dec")) != F.lit(float("inf")))
    staged = staged.withColumn("_temp", F.when(finite, F.col("_dec")))
    ok = F.col("_ts").isNotNull() & F.col("_temp").isNotNull()
    rid, ts, temp = names
    out = staged.withColumns({rid: F.when(ok, F.col("_f1")), ts: F.when(ok, F.col("_ts")),
                              temp: F.when(ok, F.col("_temp"))})
    return out.drop("_parts", "_f1", "_f2", "_f3", "_ts", "_dec", "_temp")


def filter_parsed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on columns computed by a parse, evaluated where the parse left them.

    Catalyst pushes filters through projections by inlining the projected
    expressions, which here would repeat every regular expression and move
    the filter below any repartition that spreads the parse over the cluster.
    A projection holding a nondeterministic column (the task's partition id)
    is a boundary that filter pushdown does not cross; the filter refers to
    it (it is never negative) so that column pruning keeps the boundary.
    """
    fenced = df.withColumn("_fence", F.spark_partition_id())
    return fenced.where(condition & (F.col("_fence") >= 0)).drop("_fence")


def with_reading(df: DataFrame, line_col: str = "line", trim_fields: bool = False) -> DataFrame:
    """Add id, timestamp and temperature columns parsed from ``line_col`` (null when bad)."""
    return with_fields(df, line_col, trim_fields)


def valid_readings(lines: DataFrame, line_col: str = "line", trim_fields: bool = False,
                   keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Typed readings of the valid lines only: ``keep`` columns plus id, timestamp, temperature."""
    parsed = with_reading(lines.select(*keep, line_col), line_col, trim_fields)
    return filter_parsed(parsed, F.col("timestamp").isNotNull()).select(*keep, *READING_COLUMNS)


def parse_readings(lines: DataFrame, line_col: str = "line", trim_fields: bool = False,
                   on_error: str = "quarantine") -> DataFrame:
    """One row per non-empty line: seq, status ('ok' or 'bad'), id, timestamp, temperature, raw.

    Lines that are exactly empty are dropped first; whitespace-only lines are
    not empty and are quarantined as bad. ``on_error`` chooses what happens to
    bad lines: ``quarantine`` keeps them with their raw text, ``drop`` removes
    them, ``fail`` stops the job at the first one.
    """
    if on_error not in ("quarantine", "drop", "fail"):
        raise ValueError("on_error is 'quarantine', 'drop' or 'fail'")
    parsed = with_reading(lines.where(F.col(line_col) != ""), line_col, trim_fields)
    ok = F.col("timestamp").isNotNull()
    out = parsed.select(
        "seq",
        F.when(ok, F.lit("ok")).otherwise(F.lit("bad")).alias("status"),
        "id", "timestamp", "temperature",
        F.when(ok, F.lit(None).cast("string")).otherwise(F.col(line_col)).alias("raw"))
    if on_error == "drop":
        return filter_parsed(out, F.col("status") == "ok")
    if on_error == "fail":
        return out.withColumn("status", F.when(
            F.col("status") == "bad",
            F.raise_error(F.concat(F.lit("unparseable sensor line at seq "),
                                   F.col("seq").cast("string")))).otherwise(F.col("status")))
    return out


def readings_with_event_time(readings: DataFrame, unit: str = "s") -> DataFrame:
    """Add ``event_time``: the timestamp field as a UTC instant (null outside the type's range)."""
    if unit == "s":
        et = epoch_seconds_to_timestamp(F.col("timestamp"))
    elif unit == "ms":
        et = F.timestamp_millis(F.col("timestamp"))
    else:
        raise ValueError("unit is 's' or 'ms'")
    return readings.withColumn("event_time", et)
