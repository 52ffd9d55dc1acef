import pytest
from pyspark.sql import functions as F

from fixtures import SENSOR_LINES, lines_df
from kestrel.operators.parse import parse_readings, valid_readings


def test_parse_rules(spark):
    # Made-up raw lines covering each rule.
    rows = [(1, "a,1,2,9"), (2, "b, 1 ,2"), (3, "c,1"), (4, "d,1.5,2"), (5, "e,1,NaN"), (6, ""),
            (7, "   "), (8, "\ufeffsensor1,+5, 3.5\r"), (9, "x,1,36,5")]
    out = {r["seq"]: r for r in parse_readings(lines_df(spark, rows)).collect()}
    assert 6 not in out                     # exactly empty lines are dropped
    assert out[7]["status"] == "bad"        # whitespace-only lines are not empty
    assert (out[1]["id"], out[1]["timestamp"], out[1]["temperature"]) == ("a", 1, 2.0)
    assert [out[s]["status"] for s in (2, 3, 4, 5)] == ["bad"] * 4
    assert out[2]["raw"] == "b, 1 ,2" and out[1]["raw"] is None
    assert (out[8]["id"], out[8]["timestamp"], out[8]["temperature"]) == ("\ufeffsensor1", 5, 3.5)
    assert out[9]["temperature"] == 36.0


def test_trimmed_parser_accepts_padded_fields(spark):
    rows = [(1, "b, 1 ,2"), (2, " a ,\t7\t, 1.5 "), (3, "c,1")]
    got = {r["seq"]: (r["id"], r["timestamp"], r["temperature"])
           for r in valid_readings(lines_df(spark, rows), trim_fields=True).collect()}
    assert got == {1: ("b", 1, 2.0), 2: ("a", 7, 1.5)}


def test_fail_mode_raises(spark):
    with pytest.raises(Exception):
        parse_readings(lines_df(spark, [(1, "a,1,2"), (2, "junk")]), on_error="fail").collect()


def test_reference_file_parses_completely(spark):
    assert valid_readings(lines_df(spark, SENSOR_LINES)).count() == 17
