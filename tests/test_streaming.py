"""Streams over the stored tables: batch equality for several splits, restart, sources."""

import os

import pyarrow.parquet as pq
import pytest

from compare import diff_frames
from kestrel.plans import keyed, rows, text
from kestrel.streaming import jobs
from kestrel.streaming.runner import BATCH_BYTES, TASK_BYTES, new_paths, replay_splits


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("batches", [1, 5])
def test_jump_stream_equals_batch(spark, small, batches):
    got = jobs.jump_alert_stream(spark, small, batches=batches).toPandas()
    assert diff_frames(got, keyed.jump_alert(spark, small).toPandas()) is None


def test_jump_stream_resumes_after_stop(spark, small):
    seqs = pq.read_table(os.path.join(small, "reading_lines.parquet"), columns=["seq"])["seq"].to_pylist()
    midway = sorted(seqs)[len(seqs) // 2]
    paths = new_paths(spark, "jump-restart")
    first = jobs.jump_alert_stream(spark, small, batches=3, paths=paths, until=midway).count()
    final = jobs.jump_alert_stream(spark, small, batches=3, paths=paths).toPandas()
    assert 0 < first < len(final)
    assert diff_frames(final, keyed.jump_alert(spark, small).toPandas()) is None


def test_word_count_stream_equals_batch(spark, small):
    got = jobs.streaming_word_count(spark, small, batches=3).toPandas()
    assert diff_frames(got, text.running_word_count(spark, small).toPandas()) is None


def test_replay_and_file_sources_serve_every_line_once(spark, small):
    want = rows.reading_lines(spark, small, ("seq", "arrival_ts", "line")).toPandas()
    assert diff_frames(jobs.replay_custom_source(spark, small, batches=4).toPandas(), want) is None
    assert diff_frames(jobs.text_file_stream(spark, small).toPandas(), want[["seq", "line"]]) is None


def test_rise_stream_equals_batch(spark, small):
    got = jobs.rising_alert_stream(spark, small, batches=4).toPandas()
    assert diff_frames(got, keyed.rising_alert(spark, small).toPandas()) is None


def test_rise_stream_resumes_after_stop(spark, small):
    seqs = sorted(pq.read_table(os.path.join(small, "reading_lines.parquet"), columns=["seq"])["seq"].to_pylist())
    paths = new_paths(spark, "rise-restart")
    first = jobs.rising_alert_stream(spark, small, batches=2, paths=paths, until=seqs[len(seqs) * 2 // 3]).count()
    final = jobs.rising_alert_stream(spark, small, batches=3, paths=paths).toPandas()
    assert 0 < first < len(final)
    assert diff_frames(final, keyed.rising_alert(spark, small).toPandas()) is None


def test_sql_view_in_update_mode(spark, small):
    got = jobs.stream_table_sql_view(spark, small, batches=3).toPandas()
    assert diff_frames(got, rows.sensor_stats_by_sql(spark, small).toPandas()) is None


def test_rule_stream_picks_up_new_rules_without_restart(spark, small, tmp_path):
    from pyspark.sql import functions as F

    rules = spark.read.parquet(os.path.join(small, "alert_rules.parquet"))
    rules_dir = str(tmp_path / "rules")
    rules.write.parquet(rules_dir)
    seqs = sorted(pq.read_table(os.path.join(small, "reading_lines.parquet"), columns=["seq"])["seq"].to_pylist())
    midway = seqs[len(seqs) // 2]
    paths = new_paths(spark, "rule-reload")
    first = jobs.rule_match_stream(spark, small, rules_path=rules_dir, batches=2, paths=paths, until=midway)
    before = first.count()
    # Made-up new rule version: a global rule that every reading above -1000 breaks.
    newest = rules.agg(F.max("rule_id")).first()[0] + 1
    extra = rules.limit(1).select(F.lit(newest).cast("long").alias("rule_id"), F.lit(1).alias("version"),
                                  F.lit(None).cast("string").alias("sensor_id"),
                                  F.lit(None).cast("string").alias("site"), F.lit("above").alias("kind"),
                                  F.lit(-1000.0).alias("threshold"), F.lit(True).alias("enabled"),
                                  F.current_timestamp().alias("updated_at"))
    extra.write.mode("append").parquet(rules_dir)
    final = jobs.rule_match_stream(spark, small, rules_path=rules_dir, batches=2, paths=paths)
    late_hits = final.where(F.col("rule_id") == newest)
    assert late_hits.count() > 0 and late_hits.where(F.col("seq") <= midway).count() == 0
    assert final.where(F.col("seq") <= midway).count() == before


def test_ingest_resumes_without_loss_or_repeats(spark, small):
    from compare import duckdb_frame

    seqs = sorted(pq.read_table(os.path.join(small, "reading_lines.parquet"), columns=["seq"])["seq"].to_pylist())
    paths = new_paths(spark, "ingest-restart")
    jobs.ingest_readings_table(spark, small, batches=3, paths=paths, until=seqs[len(seqs) // 3])
    final = jobs.ingest_readings_table(spark, small, batches=3, paths=paths).toPandas()
    assert diff_frames(final, duckdb_frame(small, jobs.INGEST_READINGS_TABLE_SQL)) is None
    quarantine = jobs.ingested_quarantine(spark, paths).toPandas()
    lines = pq.read_table(os.path.join(small, "reading_lines.parquet")).to_pandas()
    nonempty = lines[lines.line != ""]
    assert len(quarantine) + len(final) == len(nonempty)
    assert quarantine.seq.is_unique and set(quarantine.seq).isdisjoint(set(final.seq))


def test_native_window_stream_in_one_batch_keeps_every_reading(spark, small):
    from pyspark.sql import functions as F

    from kestrel.operators.windows import assign_windows
    from kestrel.plans.inputs import readings

    got = jobs.window_aggregate_stream(spark, small, batches=1).toPandas()
    want = assign_windows(readings(spark, small), 5).groupBy("id", "window_start", "window_end").agg(
        F.max("timestamp").alias("max_timestamp"), F.min("temperature").alias("min_temperature"),
        F.count(F.lit(1)).alias("readings")).toPandas()
    assert diff_frames(got, want) is None


def test_native_window_stream_drops_no_more_than_exact_mode(spark, small):
    from pyspark.sql import functions as F

    from kestrel.operators.windows import assign_windows
    from kestrel.plans.inputs import readings
    from kestrel.plans.windows import tumbling_windows_with_late_output

    got = jobs.window_aggregate_stream(spark, small, batches=6).toPandas()
    # The engine's watermark lags the exact per-row watermark, so it drops a subset.
    exact, _ = tumbling_windows_with_late_output(readings(spark, small), 5, 20, 0)
    everything = assign_windows(readings(spark, small), 5).groupBy("id", "window_start").agg(
        F.count(F.lit(1)).alias("all_readings")).toPandas()
    assert got.readings.sum() >= exact.toPandas().readings.sum()
    merged = got.merge(everything, on=["id", "window_start"], how="left")
    assert (merged.readings <= merged.all_readings).all()


def test_word_count_stream_resumes_after_stop(spark, small):
    ids = sorted(pq.read_table(os.path.join(small, "word_lines.parquet"), columns=["line_id"])["line_id"].to_pylist())
    paths = new_paths(spark, "word-restart")
    first = jobs.streaming_word_count(spark, small, batches=3, paths=paths, until=ids[len(ids) // 2]).count()
    final = jobs.streaming_word_count(spark, small, batches=3, paths=paths).toPandas()
    assert 0 < first < len(final)
    assert diff_frames(final, text.running_word_count(spark, small).toPandas()) is None


def test_replay_grows_in_splits_not_in_split_size():
    assert replay_splits(1 << 20, 4, 4) == (4, 4)
    batches, tasks = replay_splits(100 << 40, 4, 4)
    assert (100 << 40) / batches <= BATCH_BYTES and (100 << 40) / batches / tasks <= TASK_BYTES
    assert replay_splits(200 << 40, 4, 4) == (2 * batches, tasks)


def test_replay_tasks_stay_small_in_middling_tables():
    assert replay_splits(560 << 20, 4, 4) == (4, 35)


@pytest.mark.parametrize("job, table, order", [
    (jobs.replay_custom_source, "reading_lines", "seq"), (jobs.csv_table_append_stream, "reading_lines", "seq"),
    (jobs.topic_sensor_source, "sensor_topic", "timestamp"), (jobs.topic_readings_dedup_ingest, "sensor_topic", "timestamp")])
def test_sources_resume_after_stop(spark, small, job, table, order):
    values = pq.read_table(os.path.join(small, f"{table}.parquet"), columns=[order])[order].cast("int64").to_pylist()
    paths = new_paths(spark, "source-restart")
    first = job(spark, small, batches=2, paths=paths, until=sorted(values)[len(values) // 2]).count()
    final = job(spark, small, batches=2, paths=paths).toPandas()
    assert 0 < first < len(final)
    assert diff_frames(final, job(spark, small, batches=1).toPandas()) is None


def test_topic_keeps_late_records_and_drops_late_copies(spark, tmp_path):
    table = str(tmp_path / "records")
    rows_of = lambda *keys: spark.createDataFrame(keys, "partition int, offset long, hour int")
    jobs.new_records(rows_of((0, 5, 9), (0, 6, 9)), 0, [table]).write.parquet(f"{table}/batch_id=0")
    late = jobs.new_records(rows_of((0, 4, 6), (0, 5, 20), (1, 5, 9), (1, 5, 9)), 1, [table])
    assert sorted(map(tuple, late.collect())) == [(0, 4, 6), (1, 5, 9)]


def test_replay_tasks_open_only_their_own_files(spark, tmp_path):
    from kestrel.sources.replay import TableReplayReader

    spark.range(0, 400, 1, 4).withColumnRenamed("id", "seq").write.parquet(str(tmp_path / "t"))
    reader = TableReplayReader({"path": str(tmp_path / "t"), "numPartitions": "8"}, ["seq"])
    tasks = reader.partitions({"pos": -1}, {"pos": 399})
    assert len(tasks) == 8 and {len(task.files) for task in tasks} == {1}
    (tmp_path / "t" / os.path.basename(tasks[-1].files[0])).write_bytes(b"not a table any more")  # made-up damage
    assert [row for batch in reader.read(tasks[0]) for row in batch["seq"].to_pylist()] == list(range(50))
