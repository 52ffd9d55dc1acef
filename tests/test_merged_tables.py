"""Merging into stored tables: only touched partitions change, and a second run changes nothing."""

import os

from pyspark.sql import functions as F

from kestrel.plans import corrections, keyed
from kestrel.sinks.tables import merge_into, replace_rows


def contents(spark, path):
    return sorted(map(str, spark.read.parquet(path).collect()))


def test_only_touched_partitions_are_rewritten(spark, tmp_path):
    path, part = str(tmp_path / "t"), F.pmod("k", F.lit(3))
    merge_into(spark.createDataFrame([(k, 0) for k in range(9)], "k long, v long"), path, part, replace_rows("k"))
    files = {name: sorted(os.listdir(f"{path}/{name}")) for name in os.listdir(path) if name.startswith("part=")}
    new = spark.createDataFrame([(4, 1), (10, 1)], "k long, v long")
    for _ in range(2):
        table = merge_into(new, path, part, replace_rows("k"))
        assert sorted(map(tuple, table.collect())) == [(k, int(k in (4, 10))) for k in (*range(9), 10)]
    assert {name for name in files if sorted(os.listdir(f"{path}/{name}")) != files[name]} == {"part=1"}


def test_corrections_and_states_merge_into_the_same_table_again(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    for name, job in (("windows", corrections.late_reading_corrections), ("rules", keyed.rule_versions_upsert), ("states", keyed.sensor_state_upsert)):
        path = str(tmp_path / name)
        first = sorted(map(str, job(spark, base, table=path).collect()))
        stored = contents(spark, path)
        assert sorted(map(str, job(spark, base, table=path).collect())) == first and contents(spark, path) == stored and first
    changed = corrections.late_reading_corrections(spark, base, table=str(tmp_path / "windows"))
    now = spark.read.parquet(str(tmp_path / "windows")).drop("part")
    assert changed.select(now.columns).exceptAll(now).isEmpty() and now.count() > changed.count()
