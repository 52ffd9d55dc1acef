import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fixtures import SENSOR_ROWS, WORD_LINES, readings_df
from kestrel.operators import routing, timers, words
from kestrel.operators.alerts import jump_alerts
from kestrel.operators.rolling import rolling_reduce
from kestrel.operators.state import last_values
from kestrel.operators.timers import rise_timer_alerts


def test_rolling_reduce_and_routes_on_reference_file(spark, buckets):
    rolled = rolling_reduce(readings_df(spark, SENSOR_ROWS))
    assert rolled.count() == 17
    last = {r["id"]: (r["max_timestamp"], r["min_temperature"]) for r in
            rolled.where("seq in (19, 21)").collect()}
    assert last == {"sensor1": (1594485262, 1.0), "sensor9": (1594486222, 3.0)}
    routed = routing.high_low_routes(rolled, "min_temperature")
    assert routing.select_routes(routed, ["high"]).count() == 0


def test_route_uses_running_minimum(spark):
    r = readings_df(spark, [(1, "a", 1, 35), (2, "a", 2, 30), (3, "a", 3, 40)])
    routed = routing.high_low_routes(rolling_reduce(r), "min_temperature")
    assert [x["routes"] for x in routed.orderBy("seq").collect()] == [["high"], ["low"], ["low"]]


def test_jump_alerts(spark, buckets):
    # Made-up readings; a change of exactly 10 does not alert.
    r = readings_df(spark, [(1, "a", 1, 5), (2, "a", 2, 15), (3, "a", 3, 25.5), (4, "a", 4, 10),
                            (5, "b", 1, 36.1), (6, "c", 1, 10)])
    got = sorted((x["id"], x["previous"], x["temperature"]) for x in jump_alerts(r).collect())
    assert got == [("a", 15.0, 25.5), ("a", 25.5, 10.0), ("b", 0.0, 36.1)]
    assert jump_alerts(readings_df(spark, SENSOR_ROWS)).count() == 0


def test_rise_alerts_with_and_without_cancel(spark):
    # Made-up (time, value) readings of two sensors.
    rows = [(1, "a", 1000, 1), (2, "a", 1004, 2), (3, "a", 1008, 3), (4, "a", 1012, 4), (5, "a", 1015, 2),
            (6, "a", 1030, 5), (7, "b", 1000, 5), (8, "b", 1005, 4), (9, "b", 1020, 4)]
    r = readings_df(spark, rows)
    k3 = sorted(tuple(x) for x in rise_timer_alerts(r, 10, True).collect())
    k4 = sorted(tuple(x) for x in rise_timer_alerts(r, 10, False).collect())
    assert k3 == [("a", 1010)]
    assert k4 == [("a", 1010), ("a", 1022), ("b", 1010)]


def test_rise_alerts_match_sequential_replay(spark, buckets):
    rnd = random.Random(7)
    rows, seq = [], 0
    for key in ["a", "b", "c"]:
        t = 0
        for _ in range(60):
            seq += 1
            t += rnd.choice([0, 1, 3, 5, 9, 12])
            rows.append((seq, key, t, float(rnd.randint(0, 6))))
    for cancel in (True, False):
        got = sorted(tuple(x) for x in rise_timer_alerts(readings_df(spark, rows), 10, cancel).collect())
        assert got == sorted(_replay(rows, 10, cancel)), cancel


def _replay(rows, delay, cancel):
    tmax = max(r[2] for r in rows)
    out = []
    for key in sorted({r[1] for r in rows}):
        last, timer = 0.0, None
        for _, _, t, v in sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0])):
            if timer is not None and timer <= t:
                out.append((key, timer))
                timer = None
            if v > last and timer is None:
                timer = t + delay
            elif cancel and v < last:
                timer = None
            last = v
        if timer is not None and timer <= tmax:
            out.append((key, timer))
    return out


def test_last_values(spark, buckets):
    r = readings_df(spark, [(i, "a", i, i) for i in range(1, 6)] + [(9, "b", 1, 7)])
    got = {x["seq"]: x["last"] for x in last_values(r, "id", ["seq"], "temperature", 3, "last").collect()}
    assert got[1] == [1.0] and got[2] == [1.0, 2.0] and got[5] == [3.0, 4.0, 5.0] and got[9] == [7.0]


def test_word_counts_of_reference_file(spark, buckets):
    lines = spark.createDataFrame(WORD_LINES, "line_id long, line string")
    counts = {r["word"]: r["count"] for r in words.word_count(words.tokenize(lines)).collect()}
    assert len(counts) == 14 and counts["is"] == 2 and counts["today"] == 2 and counts["JOHN"] == 1
    running = words.running_word_count(words.tokenize(lines))
    assert running.count() == 16
    assert sorted(r["count"] for r in running.where(F.col("word") == "is").collect()) == [1, 2]


def test_distinct_upper_characters(spark):
    lines = spark.createDataFrame([(1, "hello world"), (2, "straße é")], "line_id long, line string")
    chars = {r["ch"] for r in words.distinct_upper_characters(lines).collect()}
    assert chars == set("HELOWRDSTA") | {"́"}
    assert "h" not in chars


@pytest.mark.parametrize("cancel", [True, False])
def test_rise_alerts_are_the_same_however_readings_are_dealt(cancel):
    """Sorted readings cut anywhere into ranges and batches, also inside a sensor and between equal times."""
    rnd = random.Random(11)
    for trial in range(150):
        delay, rows = rnd.choice([0, 1, 10, 40]), []
        for key in ["a", "b", "c"][:rnd.randint(1, 3)]:
            t = rnd.randint(-5, 5)
            for _ in range(rnd.randint(1, 60)):
                t += rnd.choice([0, 0, 1, 1, 2, 12 if trial % 2 else 1])
                rows.append((len(rows), key, t, float(rnd.randint(0, 4) if trial % 3 else len(rows))))
        cuts = [0, *sorted(rnd.sample(range(len(rows) + 1), min(rnd.randint(0, 6), len(rows)))), len(rows)]
        ranges = [[pa.RecordBatch.from_pydict({"key": [r[1] for r in part], "time": pa.array([r[2] for r in part], pa.int64()),
                                               "value": [r[3] for r in part], "range": [k] * len(part)})
                   for part in (rows[a:b][i:i + 7] for i in range(0, b - a, 7))] for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        rule = timers.Rule(delay, cancel, 0.0)
        summary = to_arrow_schema(StructType.fromDDL(timers._SUMMARY.format(kind="string")))
        found = [row for batches in ranges for out in timers._summaries(iter(batches), rule, summary) for row in out.to_pylist()]
        schema = pa.schema([("key", pa.string()), ("alert_time", pa.int64())])
        got = [tuple(row.values()) for batches in ranges
               for out in timers._alerts(iter(batches), rule, timers._starts(found, rule), max(r[2] for r in rows), schema) for row in out.to_pylist()]
        assert sorted(got) == sorted(_replay(rows, delay, cancel)), (trial, delay)


def test_rise_alerts_sort_more_ranges_of_larger_input(spark, tmp_path):
    path = str(tmp_path / "readings")
    spark.range(4000).selectExpr("concat('s', id % 5) AS id", "id AS timestamp", "id AS seq", "double(id % 9) AS temperature").write.parquet(path)
    stored, before = spark.read.parquet(path), int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.kestrel.order.bucketBytes", str(1 << 30))
    try:
        whole = sorted(map(tuple, rise_timer_alerts(stored).collect()))
        size = int(str(stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        spark.conf.set("spark.kestrel.order.bucketBytes", str(size // before))
        dealt = rise_timer_alerts(stored)
        assert dealt.rdd.getNumPartitions() > 4 * before
        assert sorted(map(tuple, dealt.collect())) == whole
    finally:
        spark.conf.unset("spark.kestrel.order.bucketBytes")
