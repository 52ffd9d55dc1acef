"""Event-time streams: the reference result for any split into micro-batches, and after a stop."""

import os

import pyarrow.parquet as pq
import pytest

from compare import diff_frames, duckdb_frame
from kestrel.streaming import event_time
from kestrel.streaming.runner import new_paths
from kestrel.streaming.state_tables import StateTable

JOBS = {"window_updates_stream": ("reading_lines", "seq"), "fault_reset_stream": ("device_events", "event_id"),
        "rolling_route_stream": ("reading_lines", "seq")}


def expected(name, base):
    return duckdb_frame(base, getattr(event_time, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("folder, batches", [("sf0.001", 1), ("sf0.001", 7), ("odd", 3)])
@pytest.mark.parametrize("name", JOBS)
def test_same_result_for_any_split(spark, data_root, name, folder, batches):
    base = os.path.join(data_root, folder)
    got = getattr(event_time, name)(spark, base, batches=batches).toPandas()
    assert diff_frames(got, expected(name, base)) is None


@pytest.mark.parametrize("name", JOBS)
def test_resumes_after_a_stop(spark, data_root, name):
    base = os.path.join(data_root, "sf0.001")
    table, order = JOBS[name]
    places = sorted(pq.read_table(os.path.join(base, f"{table}.parquet"), columns=[order])[order].to_pylist())
    paths = new_paths(spark, "restart")
    first = getattr(event_time, name)(spark, base, batches=2, paths=paths, until=places[len(places) // 2]).count()
    final = getattr(event_time, name)(spark, base, batches=3, paths=paths).toPandas()
    assert 0 < first < len(final)
    assert diff_frames(final, expected(name, base)) is None


def test_late_rows_and_timeouts_are_written_apart(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    paths = new_paths(spark, "sides")
    event_time.window_updates_stream(spark, base, paths=paths)
    late = duckdb_frame(base, event_time.VALID_READINGS_SQL + """, wm AS (
        SELECT seq, timestamp, max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 20 AS w FROM readings)
        SELECT seq FROM wm WHERE w >= timestamp - (timestamp % 5 + 5) % 5 + 6""")
    assert diff_frames(spark.read.parquet(paths.side("late")).select("seq").toPandas(), late) is None
    assert spark.read.parquet(paths.side("windows/full=*")).count() < spark.read.parquet(paths.output).count() / 10


def test_state_table_keeps_the_newest_row_of_each_key(spark, tmp_path):
    table = StateTable(spark, str(tmp_path / "t"), "k long, v long", keys=("k",))
    for batch in range(25):
        assert {row.k: row.v for row in table.before(batch).collect()} == {
            k: max(n for n in range(batch) if n % 3 == k or n % 5 == k) for k in range(5)
            if any(n % 3 == k or n % 5 == k for n in range(batch))}
        table.write(spark.createDataFrame([(k, batch) for k in {batch % 3, batch % 5}], "k long, v long"), batch)
    retried = StateTable(spark, str(tmp_path / "t"), "k long, v long", keys=("k",))
    assert {row.k: row.v for row in retried.before(24).collect()}[3] == 23


def test_lines_of_a_watched_folder_are_numbered_once(spark, tmp_path):
    from kestrel.streaming.lines import text_folder_feed

    paths, folder = new_paths(spark, "feed"), tmp_path / "in"
    folder.mkdir()
    texts = {"b.txt": ["one", "", "two", "two"], "a.txt": [f"line {k}" for k in range(500)], "c.txt": ["last"]}
    expected = []
    for number, (name, lines) in enumerate(texts.items()):
        (folder / name).write_text("\n".join(lines) + "\n")
        os.utime(folder / name, (1_600_000_000 + number, 1_600_000_000 + number))
        expected += [(len(expected) + k, name, line) for k, line in enumerate(lines, 1)]
        if number != 0:  # the first two files are there together
            assert sorted(map(tuple, text_folder_feed(spark, str(folder), paths).collect())) == expected


def test_stored_lines_are_numbered_in_order(spark, data_root):
    from kestrel.streaming import lines

    base = os.path.join(data_root, "sf0.001")
    assert diff_frames(lines.folder_line_feed(spark, base).toPandas(), duckdb_frame(base, lines.FOLDER_LINE_FEED_SQL)) is None


def test_words_of_lines_without_numbers(spark, tmp_path):
    from kestrel.streaming.jobs import running_word_totals

    paths, expected = new_paths(spark, "words"), []
    for number, text in enumerate(["a b\nb", "b a"]):
        (tmp_path / f"{number}.txt").write_text(text)
        got = running_word_totals(spark.readStream.text(str(tmp_path)).withColumnRenamed("value", "line"), paths)
        expected += [[(1, 1, "a", 1), (1, 2, "b", 1), (2, 1, "b", 2)], [(3, 1, "b", 3), (3, 2, "a", 2)]][number]
        assert sorted(map(tuple, got.collect())) == expected


def test_windows_at_the_ends_of_the_integers(spark):
    from kestrel.operators.watermarks import bounded_watermark
    from kestrel.operators.windows import assign_windows, classify_lateness

    low, high = -(1 << 63), (1 << 63) - 1
    rows = spark.createDataFrame([(1, low), (2, 7), (3, high), (4, 7)], "seq long, timestamp long")
    got = classify_lateness(assign_windows(bounded_watermark(rows, 20), 5), 1).orderBy("seq").collect()
    assert [(row.watermark, row.window_start, row["class"]) for row in got] == [
        (None, low, "on_time"), (None, 5, "on_time"), (-13, high - 2, "on_time"), (high - 20, 5, "dropped")]
    assert assign_windows(rows, 10, 3).count() > 4
