import os
import tempfile
from functools import partial

from fixtures import SENSOR_LINES, SENSOR_ROWS, lines_df, readings_df
from kestrel.operators.parse import with_reading
from kestrel.sinks.files import write_side_outputs
from kestrel.sinks.kv import FileHashClient, upsert_hash
from kestrel.sources.lines import csv_table, text_lines
from pyspark.sql import functions as F


def test_latest_temperature_hash_round_trip(spark):
    from kestrel.functions.numeric import double_to_jvm_text

    r = readings_df(spark, SENSOR_ROWS)
    latest = r.groupBy("id").agg(F.max_by("temperature", "seq").alias("t")).select(
        F.lit("sensor_temp").alias("hash"), F.col("id").alias("field"), double_to_jvm_text("t").alias("value"))
    folder = tempfile.mkdtemp(prefix="kv-")
    upsert_hash(latest, partial(FileHashClient, folder))
    upsert_hash(latest, partial(FileHashClient, folder))  # a retried write changes nothing
    assert FileHashClient.read(folder, "sensor_temp") == {"sensor1": "6.0", "sensor9": "3.0"}


def test_side_outputs_in_one_write(spark):
    # Made-up raw lines.
    lines = lines_df(spark, [(1, "a,1,31"), (2, "b,2,20"), (3, "junk"), (4, "")])
    parsed = with_reading(lines, "line")
    tagged = parsed.select("seq", F.when(F.col("timestamp").isNull(), "bad")
                           .when(F.col("temperature") > 30, "high").otherwise("low").alias("output"), "line")
    out = os.path.join(tempfile.mkdtemp(prefix="side-"), "outputs")
    write_side_outputs(tagged, out)
    assert sorted(n for n in os.listdir(out) if n.startswith("output=")) == \
        ["output=bad", "output=high", "output=low"]
    assert spark.read.parquet(os.path.join(out, "output=bad")).count() == 2


def test_text_and_csv_sources(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    path = os.path.join(folder, "sensor.txt")
    with open(path, "w") as f:
        f.write("\n".join(line for _, line in SENSOR_LINES) + "\n\n")
    assert text_lines(spark, path).count() == 18
    table = csv_table(spark, path, "id string, timestamp long, temperature double", name="sensor_csv")
    assert spark.table("sensor_csv").count() == 17 == table.count()


def test_csv_rows_with_more_fields_stay(spark, tmp_path):
    path = tmp_path / "readings.csv"
    path.write_text("a,1,2.5\nb,2,3.0,ok\n\nc,x,1.0\nd,4\ne,,5.0\n")
    table = csv_table(spark, str(path), "id string, timestamp long, temperature double")
    assert sorted(map(tuple, table.collect())) == [("a", 1, 2.5), ("b", 2, 3.0), ("e", None, 5.0)]


def test_jobs_store_their_outputs(spark, data_root, tmp_path):
    from kestrel.plans import keyed, patterns, rows, windows

    base = os.path.join(data_root, "sf0.001")
    parsed = rows.parse_readings(spark, base, folder=str(tmp_path / "parsed"))
    assert spark.read.parquet(str(tmp_path / "parsed/status=bad")).count() == parsed.where("status = 'bad'").count() > 0
    patterns.pattern_timeouts(spark, base, folder=str(tmp_path / "faults"))
    assert sorted(n for n in os.listdir(tmp_path / "faults") if "=" in n) == ["status=matched", "status=timeout"]
    windows.tumbling_window_late_output(spark, base, str(tmp_path / "late"))
    assert spark.read.parquet(str(tmp_path / "late")).count() == windows.late_readings(spark, base).count() > 0
    once = sorted(map(tuple, keyed.latest_temperature_hash(spark, base, table=str(tmp_path / "hash")).collect()))
    again = sorted(map(tuple, keyed.latest_temperature_hash(spark, base, table=str(tmp_path / "hash")).collect()))
    assert once == again and len(once) == len({row[1] for row in once})
    outside = keyed.latest_temperature_hash(spark, base, client=partial(FileHashClient, str(tmp_path / "store")))
    assert FileHashClient.read(str(tmp_path / "store"), "sensor_temp") == {row.field: row.value for row in outside.collect()}


def test_hash_stream_keeps_the_latest_value_of_a_batch(spark, tmp_path):
    from kestrel.sinks.kv import upsert_hash_stream

    # Made-up updates, the latest one first.
    batch = spark.createDataFrame([("h", "a", "new", 2), ("h", "a", "old", 1), ("h", "b", "only", 1)], "hash string, field string, value string, seq long")
    upsert_hash_stream(batch, partial(FileHashClient, str(tmp_path)), "seq")(batch, 0)
    assert FileHashClient.read(str(tmp_path), "h") == {"a": "new", "b": "only"}
