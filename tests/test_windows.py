from pyspark.sql import functions as F

from fixtures import SENSOR_ROWS, readings_df
from kestrel.operators import windows as W
from kestrel.operators.watermarks import bounded_watermark, punctuated_watermark
from kestrel.plans.windows import tumbling_windows_with_late_output


def test_tumbling_with_lateness_on_reference_file(spark):
    windows, late = tumbling_windows_with_late_output(readings_df(spark, SENSOR_ROWS), 5, 20, 1)
    got = {(r["id"], r["window_start"]): (r["max_timestamp"], r["min_temperature"], r["readings"])
           for r in windows.collect()}
    assert got == {
        ("sensor1", 1593936100): (1593936103, 1.0, 8),
        ("sensor1", 1593936105): (1593936108, 6.0, 1),
        ("sensor1", 1593936115): (1593936119, 4.0, 1),
        ("sensor1", 1593936130): (1593936131, 6.0, 2),
        ("sensor1", 1594483015): (1594483018, 6.0, 1),
        ("sensor1", 1594485260): (1594485262, 6.0, 2),
        ("sensor9", 1594485260): (1594485263, 9.0, 1),
        ("sensor9", 1594486220): (1594486222, 3.0, 1),
    }
    assert late.count() == 0


def test_punctuated_watermark_drops_closed_windows(spark, buckets):
    r = readings_df(spark, SENSOR_ROWS)
    marked = W.assign_windows(punctuated_watermark(r, F.lower("id") == "sensor1", 1), 5)
    kept = marked.where(F.col("watermark").isNull() | (F.col("watermark") < F.col("window_end")))
    assert sorted(r["seq"] for r in marked.subtract(kept).collect()) == [5, 6, 7, 8, 9, 10]
    starts = {(r["id"], r["window_start"]) for r in kept.collect()}
    assert ("sensor1", 1593936105) not in starts and len(starts) == 7


def test_sliding_windows_of_reference_file(spark):
    r = bounded_watermark(readings_df(spark, SENSOR_ROWS), 1)
    marked = W.assign_windows(r, 10, 3)
    assert sorted(x["window_start"] for x in marked.where("seq = 1").collect()) == \
        [1593936093, 1593936096, 1593936099]
    kept = marked.where(F.col("watermark").isNull() | (F.col("watermark") < F.col("window_end")))
    assert kept.select("id", "window_start").distinct().count() == 23
    assert sorted({x["seq"] for x in marked.collect()} - {x["seq"] for x in kept.collect()}) == \
        [5, 6, 7, 8, 9, 10]


def test_lateness_classes_with_allowed_lateness(spark):
    marked = W.classify_lateness(W.assign_windows(bounded_watermark(readings_df(spark, SENSOR_ROWS), 1), 5), 10)
    classes = {r["seq"]: r["class"] for r in marked.collect()}
    assert classes[6] == "late_update"
    assert [classes[s] for s in (5, 7, 8, 9, 10)] == ["dropped"] * 5
    assert classes[1] == "on_time"


def test_session_gap_is_inclusive(spark, buckets):
    # Made-up readings of one sensor.
    r = readings_df(spark, [(1, "a", 0, 1), (2, "a", 5, 2), (3, "a", 11, 3), (4, "b", 11, 1)])
    s = W.session_windows(r, ["id"], 5)
    got = sorted((x["id"], x["session_start"], x["n"]) for x in
                 s.groupBy("id", "session_start").agg(F.count("*").alias("n")).collect())
    assert got == [("a", 0, 2), ("a", 11, 1), ("b", 11, 1)]


def test_negative_times_align_to_the_epoch(spark):
    r = readings_df(spark, [(1, "a", -1, 1), (2, "a", -5, 1), (3, "a", 4, 1)])
    got = sorted((x["seq"], x["window_start"]) for x in W.assign_windows(r, 5).collect())
    assert got == [(1, -5), (2, -5), (3, 0)]
