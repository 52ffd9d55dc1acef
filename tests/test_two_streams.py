"""Jobs over two streams: the reference result for any split into micro-batches, and after a stop."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import diff_frames, duckdb_frame
from kestrel.streaming import two_streams
from kestrel.streaming.runner import new_paths

JOBS = ["setpoint_response_stream", "setpoint_deviation_stream"]


def expected(name, base):
    return duckdb_frame(base, getattr(two_streams, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("folder, batches", [("sf0.001", 5), ("odd", 2)])
@pytest.mark.parametrize("name", JOBS)
def test_same_result_for_any_split(spark, data_root, name, folder, batches):
    base = os.path.join(data_root, folder)
    got = getattr(two_streams, name)(spark, base, batches=batches).toPandas()
    assert len(got) and diff_frames(got, expected(name, base)) is None


@pytest.mark.parametrize("name", JOBS)
def test_resumes_after_a_stop(spark, data_root, name):
    base = os.path.join(data_root, "sf0.001")
    times = pq.read_table(os.path.join(base, "control_events.parquet"), columns=["issued_at"])["issued_at"]
    places = sorted(round(time.timestamp() * 1_000_000) for time in times.to_pylist())
    paths = new_paths(spark, "restart")
    first = getattr(two_streams, name)(spark, base, batches=2, paths=paths, until=places[len(places) // 2]).count()
    final = getattr(two_streams, name)(spark, base, batches=3, paths=paths).toPandas()
    assert 0 < first < len(final)
    assert diff_frames(final, expected(name, base)) is None


def test_commands_are_missed_before_the_input_ends_and_rows_are_forgotten(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    paths = new_paths(spark, "missed")
    every = two_streams.setpoint_response_stream(spark, base, batches=6, paths=paths).count()
    in_time = spark.read.parquet(paths.output)
    assert in_time.where("status = 'missed'").count() > every / 4
    readings = spark.read.parquet(os.path.join(base, "reading_lines.parquet")).count()
    last = max(spark.read.parquet(paths.side("waiting/full=*")).groupBy(F.input_file_name()).count().collect(), key=lambda r: r[1])
    assert last[1] < readings / 2


def test_what_is_known_of_sensors_is_not_joined(spark):
    """A join may send the state of every sensor through the driver, however many there are."""
    sensors = spark.createDataFrame([("a", 20.0, "off"), ("b", 20.0, None), ("c", None, "back")], two_streams._SENSOR)
    readings = spark.createDataFrame([("a", 5, 1, 35.0), ("b", 5, 2, 35.0), ("b", 7, 3, 35.0), ("c", 5, 4, 35.0)], two_streams._READING)
    commands = spark.createDataFrame([("b", 6, 1, 30.0), ("d", 6, 2, 10.0)], two_streams._COMMAND)
    rows = two_streams.judged(sensors, readings, commands, 10.0)
    after = two_streams.sensors_after(sensors, rows, commands)
    for result in (rows, after):
        assert "Join" not in result._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.seq, r.setpoint, r.status) for r in rows.collect()) == [(1, 20.0, "off"), (2, 20.0, "off"), (3, 30.0, "back")]
    assert sorted(map(tuple, after.collect())) == [("a", 20.0, "off"), ("b", 30.0, "back"), ("d", 10.0, None)]
    assert sorted(r.seq for r in two_streams.status_changes(sensors, rows).collect()) == [2, 3]


def test_pairs_of_readings_and_commands_are_not_sorted(spark):
    readings = spark.createDataFrame([("a", 5, 9, 20.5), ("a", 5, 8, 21.0), ("a", 5, 7, 22.0), ("a", 4, 10, 25.0), ("a", 6, 1, 20.0), ("b", 5, 2, 20.0)],
                                     two_streams._READING)
    commands = spark.createDataFrame([("a", 4, 1, 20.0), ("a", 6, 2, 20.0), ("a", 7, 3, 20.0), ("b", 5, 4, 30.0)], two_streams._COMMAND)
    looked = two_streams.first_reached(commands, readings, 100, 1.0)
    assert "SortAggregate" not in looked._jdf.queryExecution().executedPlan().toString()
    assert {r.cmd_id: r.first and tuple(r.first) for r in looked.collect()} == {1: (5, 8), 2: (6, 1), 3: None, 4: None}
