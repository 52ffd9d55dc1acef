from pyspark.sql import functions as F

from kestrel.functions import (
    decimal_text_to_double,
    double_to_jvm_text,
    jvm_split_fields,
    jvm_trim,
    long_text_to_long,
    space_tokens,
    utc_date_text,
    wrap_to_int32,
)
from kestrel.functions.json_values import json_field_string, json_field_type


def one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(col(F.col("v")).alias("r")).first()["r"]


def test_space_tokens_follow_jvm_split(spark):
    assert one(spark, space_tokens, " a  b  ") == ["", "a", "", "b"]
    assert one(spark, space_tokens, "") == [""]
    assert one(spark, space_tokens, "  ") == []
    assert one(spark, space_tokens, "a\tb c") == ["a\tb", "c"]


def test_split_fields_drop_trailing_empties(spark):
    assert one(spark, lambda c: jvm_split_fields(c, ","), "a,1,,") == ["a", "1"]
    assert one(spark, lambda c: jvm_split_fields(c, ","), ",,,") == []
    assert one(spark, lambda c: jvm_split_fields(c, ","), ",x") == ["", "x"]


def test_jvm_trim_strips_control_characters(spark):
    assert one(spark, jvm_trim, "\t 36.5\r\x00") == "36.5"
    assert one(spark, jvm_trim, " x") == " x"


def test_decimal_and_long_fields(spark):
    assert one(spark, decimal_text_to_double, "36.5") == 36.5
    assert one(spark, decimal_text_to_double, "1e3") == 1000.0
    for bad in ["NaN", "Infinity", "1e999", "n/a", "", "36,5", "0x1p3", "1.5f", " 1"]:
        assert one(spark, decimal_text_to_double, bad) is None, bad
    assert one(spark, long_text_to_long, "+001593936101") == 1593936101
    for bad in ["1593936101.5", " 1", "99999999999999999999", "", "1e3"]:
        assert one(spark, long_text_to_long, bad) is None, bad


def test_wrap_to_int32(spark):
    assert one(spark, wrap_to_int32, 1593936101000, "long") == 503234184
    assert one(spark, wrap_to_int32, 4294967296, "long") == 0
    assert one(spark, wrap_to_int32, -1, "long") == -1
    assert one(spark, wrap_to_int32, 2147483648, "long") == -2147483648


def test_double_to_jvm_text(spark):
    assert one(spark, double_to_jvm_text, 14.0, "double") == "14.0"
    assert one(spark, double_to_jvm_text, 1e7, "double") == "1.0E7"
    assert one(spark, double_to_jvm_text, -3.5, "double") == "-3.5"
    assert one(spark, double_to_jvm_text, 0.0001, "double") == "1.0E-4"


def test_utc_date_is_independent_of_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1,)], "x int").select(
            utc_date_text(F.timestamp_seconds(F.lit(1593907200 + 3600))).alias("d"))
        assert df.first()["d"] == "2020-07-05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_json_field_types(spark):
    # Made-up command payloads.
    cases = {
        '{"v": "1"}': ("string", "1"), '{"v": 10}': ("integer", None), '{"v": 26.0}': ("decimal", None),
        '{"v": 1e2}': ("decimal", None), '{"v": true}': ("boolean", None), '{"v": [1]}': ("array", None),
        '{"v": {"a": 1}}': ("object", None), '{"v": null}': ("null", None), "{}": ("missing", None),
        "[1]": ("invalid", None), "not json": ("invalid", None), None: ("invalid", None),
    }
    rows = [(k,) for k in cases]
    out = spark.createDataFrame(rows, "p string").select(
        "p", json_field_type("p", "v").alias("t"), json_field_string("p", "v").alias("s")).collect()
    for r in out:
        assert (r["t"], r["s"]) == cases[r["p"]], r["p"]


def test_line_breaks_at_the_end_of_fields(spark):
    from kestrel.functions.numeric import decimal_text_to_double, long_text_to_long
    from kestrel.functions.text import jvm_split_fields, jvm_trim, space_tokens

    row = spark.createDataFrame([("1593936101\r", "36.5\n", "a,1,2,,\r", "word  \r", "x \u0085")], "a string, b string, c string, d string, e string").select(
        long_text_to_long("a").alias("a"), decimal_text_to_double("b").alias("b"), jvm_split_fields("c").alias("c"),
        space_tokens("d").alias("d"), jvm_trim("e").alias("e")).first()
    assert tuple(row) == (None, None, ["a", "1", "2", "", "\r"], ["word", "", "\r"], "x \u0085")


def test_floor_division_holds_at_the_ends_of_the_64_bit_range(spark):
    from kestrel.functions.epoch import floor_div

    values = [-(1 << 63), -61, -60, -59, -1, 0, 1, 59, 60, (1 << 63) - 1]
    rows = spark.createDataFrame([(v,) for v in values], "v long").select("v", floor_div("v", 60).alias("q")).collect()
    assert {row.v: row.q for row in rows} == {v: v // 60 for v in values}
