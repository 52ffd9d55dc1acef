"""Event-time streams whose result doesn't depend on where micro-batches split.

Every row has its own watermark: the newest time of all rows before it, less a delay. The newest time
is carried from batch to batch, and so is what the watermark hasn't passed yet: open windows, events
that wait for their turn, running values. All of it lives in tables beside the checkpoint
(:mod:`kestrel.streaming.state_tables`), is joined to each batch in the JVM, and goes once it can't
matter any more. Outputs are written to folders named by batch, so a retried batch replaces its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.epoch import MIN_LONG, add_within_range
from kestrel.operators.ordered import Running, running_aggregates
from kestrel.operators.parse import valid_readings
from kestrel.operators.patterns import first_following
from kestrel.operators.rolling import rolling_reduce
from kestrel.operators.routing import NORMAL_STATUS, WARNING_STATUS
from kestrel.operators.watermarks import DROPPED, LATE_UPDATE, ON_TIME, bounded_watermark
from kestrel.operators.windows import assign_windows, classify_lateness
from kestrel.plans.inputs import VALID_READINGS_SQL
from kestrel.streaming.runner import StreamPaths, new_paths, replay_stream, run_foreach_batch
from kestrel.streaming.state_tables import StateTable

#: Stands for the batch after all others, when the input has ended.
END = 1 << 62


class Clock:
    """The newest event time of a stream, carried exactly from batch to batch."""

    def __init__(self, spark: SparkSession, paths: StreamPaths, delay: int):
        self.table = StateTable(spark, paths.side("clock"), "newest long")
        self.delay = delay

    def advance(self, batch: DataFrame, time_col: str, batch_id: int) -> tuple[int | None, int]:
        """The newest time before the batch, and the watermark after it."""
        last = self.table.before(batch_id).first()
        before = last.newest if last else None
        seen = [time for time in (before, batch.agg(F.max(time_col)).first()[0]) if time is not None]
        if seen:
            self.table.write(self.table.spark.range(1).select(F.lit(max(seen)).cast("long").alias("newest")), batch_id)
        return before, max(max(seen, default=MIN_LONG) - self.delay, MIN_LONG)


def save(rows: DataFrame, folder: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def written(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema + ", batch_id long").parquet(folder).drop("batch_id")


def at_end(rows: DataFrame, folder: str) -> DataFrame:
    """What is left when the input has ended: written apart, as a resumed stream may have more to say."""
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


# ---------------------------------------------------------------- windows with updates

_WINDOW = ["id", "window_start", "window_end"]
_OPEN = ("id string, window_start long, window_end long, max_timestamp long, min_temperature double, "
         "readings long, emissions long")
_EMISSION = "id string, window_start long, emission int, max_timestamp long, min_temperature double, readings long"


def _totals(emissions: Column) -> list[Column]:
    return [F.max("max_timestamp").alias("max_timestamp"), F.min("min_temperature").alias("min_temperature"),
            F.sum("readings").alias("readings"), F.sum(emissions).alias("emissions")]


def window_emissions(open_windows: DataFrame, classed: DataFrame, watermark: int, lateness: int) -> tuple[DataFrame, DataFrame]:
    """(results that windows give now, windows to keep) after a batch of classed readings.

    A window gives its first result when the watermark reaches its end, and one more for every late reading.
    It is kept until its allowed lateness is over too.
    """
    single = classed.select(*_WINDOW, "seq", "class", F.col("timestamp").alias("max_timestamp"), F.col("temperature").alias("min_temperature"),
                            F.lit(1).cast("long").alias("readings"))
    on_time = single.where(F.col("class") == ON_TIME).withColumn("emissions", F.lit(0).cast("long")).drop("seq", "class")
    known = open_windows.unionByName(on_time).groupBy(*_WINDOW).agg(*_totals(F.col("emissions")))
    closes = (F.col("emissions") == 0) & (F.col("window_end") <= F.lit(watermark))
    known = known.withColumn("closes", closes).withColumn("emissions", F.when(F.col("closes"), 1).otherwise(F.col("emissions")))

    updates = single.where(F.col("class") == LATE_UPDATE)
    running = running_aggregates(updates, _WINDOW, ["seq"], [
        Running("_newest", "max", F.col("max_timestamp")), Running("_lowest", "min", F.col("min_temperature")), Running("_n", "count", F.lit(1))])
    first = known.select(*_WINDOW, F.struct("max_timestamp", "min_temperature", "readings", "emissions").alias("known"))
    updated = running.join(first, _WINDOW, "left").select(
        "id", "window_start", (F.coalesce("known.emissions", F.lit(0)) + F.col("_n")).cast("int").alias("emission"),
        F.greatest("known.max_timestamp", "_newest").alias("max_timestamp"), F.least("known.min_temperature", "_lowest").alias("min_temperature"),
        (F.coalesce("known.readings", F.lit(0)) + F.col("_n")).alias("readings"))
    closed = known.where("closes").select("id", "window_start", F.lit(1).alias("emission"), "max_timestamp", "min_temperature", "readings")

    kept = known.drop("closes").unionByName(updates.withColumn("emissions", F.lit(1).cast("long")).drop("seq", "class"))
    kept = kept.where(add_within_range("window_end", lateness) > F.lit(watermark)).groupBy(*_WINDOW).agg(*_totals(F.col("emissions")))
    return closed.unionByName(updated), kept


def window_updates_stream(spark: SparkSession, base_dir: str, size: int = 5, delay: int = 20, lateness: int = 1,
                          batches: int = 4, paths: StreamPaths | None = None, until: int | None = None) -> DataFrame:
    """Per-sensor tumbling windows as a stream: a result when the watermark reaches a window's end, and another
    for each reading that comes within the allowed lateness. Later ones go to the side output ``late``.

    The ``paths`` of an earlier run resume it; ``until`` is the last ``seq`` that has arrived so far. When all
    input has arrived, the windows still open close.
    """
    paths = paths or new_paths(spark, "window-updates")
    lines = replay_stream(spark, base_dir, "reading_lines", paths, "seq", ("seq", "line"), batches=batches, until=until)
    clock, windows = Clock(spark, paths, delay), StateTable(spark, paths.side("windows"), _OPEN)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        before, watermark = clock.advance(batch, "timestamp", batch_id)
        marked = assign_windows(bounded_watermark(batch, delay, newest_before=before), size)
        classed = classify_lateness(marked, lateness).persist()
        save(classed.where(F.col("class") == DROPPED).drop("class"), paths.side("late"), batch_id)
        results, kept = window_emissions(windows.before(batch_id), classed, watermark, lateness)
        save(results, paths.output, batch_id)
        windows.write(kept, batch_id)
        classed.unpersist()
        batch.unpersist()

    run_foreach_batch(valid_readings(lines).writeStream.foreachBatch(per_batch), paths, spark=spark)
    results = written(spark, paths.output, _EMISSION)
    if until is not None:
        return results
    left = windows.before(END).where("emissions = 0").select(
        "id", "window_start", F.lit(1).alias("emission"), "max_timestamp", "min_temperature", "readings")
    return results.unionByName(at_end(left, paths.side("closed-at-end")))


# ---------------------------------------------------------------- patterns with a time limit

_EVENT = "device_id long, event_id long, time long, name string"
_OUTCOME = "device_id long, fault_id long, status string, reset_id long, expires_at timestamp"


def settled(events: DataFrame, first: str, then: str, within: int, watermark: int) -> DataFrame:
    """Every ``first`` event with its outcome, ``matched``, ``timeout`` or null while that is open.

    ``events`` are all that the watermark has passed and that can still matter, ordered by time and id.
    """
    looked = first_following(events, "device_id", ["time", "event_id"], F.col("name") == then, ["time", "event_id"], "_then")
    in_time = F.col("_then.time") - F.col("time") < within
    over = F.col("_then").isNotNull() | (F.col("time") + within <= F.lit(watermark))
    return looked.where(F.col("name") == first).withColumn("status", F.when(in_time, "matched").when(over, "timeout"))


def fault_reset_stream(spark: SparkSession, base_dir: str, first: str = "fault", then: str = "reset", within_seconds: int = 600,
                       delay_seconds: int = 20, batches: int = 4, paths: StreamPaths | None = None, until: int | None = None) -> DataFrame:
    """Faults and whether their device was reset within the time limit, from a stream of events out of order.

    Events wait until the watermark passes them and are matched in order of time. Those that come behind it go
    to the side output ``late``. A fault times out, into the side output ``timeouts``, once the watermark passes
    its expiry. The ``paths`` of an earlier run resume it; ``until`` is the last ``event_id`` that has arrived so
    far. When all input has arrived, the faults still open time out.
    """
    paths = paths or new_paths(spark, "fault-reset")
    within, delay = within_seconds * 1_000_000, delay_seconds * 1_000_000
    stream = replay_stream(spark, base_dir, "device_events", paths, "event_id", ("event_id", "device_id", "event_ts", "name"),
                           batches=batches, until=until)
    events = stream.select("device_id", "event_id", F.unix_micros(F.col("event_ts").cast("timestamp")).alias("time"), "name")
    clock, waiting = Clock(spark, paths, delay), StateTable(spark, paths.side("waiting"), _EVENT)

    def outcomes(done: DataFrame, status: str) -> DataFrame:
        matched = status == "matched"
        return done.where(F.col("status") == status).select(
            "device_id", F.col("event_id").alias("fault_id"), "status", (F.col("_then.event_id") if matched else F.lit(None).cast("long")).alias("reset_id"),
            (F.lit(None).cast("timestamp") if matched else F.timestamp_micros(F.col("time") + within)).alias("expires_at"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        before, watermark = clock.advance(batch, "time", batch_id)
        marked = bounded_watermark(batch, delay, "time", ["event_id"], newest_before=before).persist()
        late = F.coalesce(F.col("time") <= F.col("watermark"), F.lit(False))
        save(marked.where(late), paths.side("late"), batch_id)
        known = waiting.before(batch_id).unionByName(marked.where(~late & F.col("name").isin(first, then)).drop("watermark")).persist()
        passed = F.col("time") <= F.lit(watermark)
        done = settled(known.where(passed), first, then, within, watermark).persist()
        save(outcomes(done, "matched"), paths.side("matched"), batch_id)
        save(outcomes(done, "timeout"), paths.side("timeouts"), batch_id)
        waiting.write(known.where(~passed).unionByName(done.where("status is null").select(known.columns)), batch_id)
        for rows in (done, known, marked, batch):
            rows.unpersist()

    run_foreach_batch(events.writeStream.foreachBatch(per_batch), paths, spark=spark)
    results = written(spark, paths.side("matched"), _OUTCOME).unionByName(written(spark, paths.side("timeouts"), _OUTCOME))
    if until is not None:
        return results
    last = settled(waiting.before(END), first, then, within, END)
    return results.unionByName(at_end(outcomes(last, "matched"), paths.side("matched-at-end"))).unionByName(
        at_end(outcomes(last, "timeout"), paths.side("timeouts-at-end")))


# ---------------------------------------------------------------- running extremes

_ROUTED = "seq long, id string, max_timestamp long, min_temperature double, status string"


def rolling_route_stream(spark: SparkSession, base_dir: str, threshold: float = 30.0, batches: int = 4,
                         paths: StreamPaths | None = None, until: int | None = None) -> DataFrame:
    """Every reading with its sensor's largest timestamp and lowest temperature so far: a warning while the
    lowest is above the threshold, in the output ``high``, and normal otherwise, in the output ``low``.

    The running values are kept per sensor. The ``paths`` of an earlier run resume it; ``until`` is the last
    ``seq`` that has arrived so far.
    """
    paths = paths or new_paths(spark, "rolling-route")
    lines = replay_stream(spark, base_dir, "reading_lines", paths, "seq", ("seq", "line"), batches=batches, until=until)
    sensors = StateTable(spark, paths.side("sensors"), "id string, max_timestamp long, min_temperature double", keys=("id",))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.count()
        known = sensors.before(batch_id).select("id", F.struct("max_timestamp", "min_temperature").alias("known"))
        newest = F.greatest("known.max_timestamp", "max_timestamp").alias("max_timestamp")
        lowest = F.least("known.min_temperature", "min_temperature").alias("min_temperature")
        rolled = rolling_reduce(batch).join(known, "id", "left").select("seq", "id", newest, lowest).persist()
        high = F.col("min_temperature") > threshold
        save(rolled.where(high).withColumn("status", F.lit(WARNING_STATUS)), paths.side("high"), batch_id)
        save(rolled.where(~high).withColumn("status", F.lit(NORMAL_STATUS)), paths.side("low"), batch_id)
        met = batch.groupBy("id").agg(F.max("timestamp").alias("max_timestamp"), F.min("temperature").alias("min_temperature"))
        sensors.write(met.join(known, "id", "left").select("id", newest, lowest), batch_id)
        rolled.unpersist()
        batch.unpersist()

    run_foreach_batch(valid_readings(lines).writeStream.foreachBatch(per_batch), paths, spark=spark)
    return written(spark, paths.side("high"), _ROUTED).unionByName(written(spark, paths.side("low"), _ROUTED))


# Reference SQL (DuckDB) for the final tables.
WINDOW_UPDATES_STREAM_SQL = VALID_READINGS_SQL + """, wm AS (
    SELECT *, max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 20 AS watermark,
           timestamp - (timestamp % 5 + 5) % 5 AS window_start
    FROM readings
), results AS (
    SELECT id, window_start, 0 AS late, 0 AS seq, max(timestamp) AS t, min(temperature) AS v, count(*) AS n
    FROM wm WHERE watermark IS NULL OR watermark < window_start + 5 GROUP BY id, window_start
    UNION ALL
    SELECT id, window_start, 1 AS late, seq, timestamp AS t, temperature AS v, 1 AS n
    FROM wm WHERE watermark >= window_start + 5 AND watermark < window_start + 6
)
SELECT id, window_start,
       CAST(row_number() OVER (PARTITION BY id, window_start ORDER BY late, seq) AS INTEGER) AS emission,
       max(t) OVER (PARTITION BY id, window_start ORDER BY late, seq) AS max_timestamp,
       min(v) OVER (PARTITION BY id, window_start ORDER BY late, seq) AS min_temperature,
       CAST(sum(n) OVER (PARTITION BY id, window_start ORDER BY late, seq) AS BIGINT) AS readings
FROM results
"""

FAULT_RESET_STREAM_SQL = """
WITH wm AS (
    SELECT *, max(event_ts) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM device_events
), kept AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_ts, event_id) AS n
    FROM wm WHERE newest IS NULL OR event_ts > newest - INTERVAL 20 SECOND
), looked AS (
    SELECT *, min(CASE WHEN name = 'reset' THEN n END) OVER (
        PARTITION BY device_id ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_n
    FROM kept
), outcomes AS (
    SELECT f.device_id, f.event_id AS fault_id, f.event_ts, r.event_id AS reset_id,
           r.event_id IS NOT NULL AND epoch_us(r.event_ts) - epoch_us(f.event_ts) < 600000000 AS matched
    FROM looked f LEFT JOIN kept r ON r.device_id = f.device_id AND r.n = f.next_n
    WHERE f.name = 'fault'
)
SELECT device_id, fault_id, CASE WHEN matched THEN 'matched' ELSE 'timeout' END AS status,
       CASE WHEN matched THEN reset_id END AS reset_id,
       CASE WHEN NOT matched THEN event_ts + INTERVAL 600 SECOND END AS expires_at
FROM outcomes
"""

ROLLING_ROUTE_STREAM_SQL = VALID_READINGS_SQL + """, rolled AS (
    SELECT seq, id, max(timestamp) OVER (PARTITION BY id ORDER BY seq) AS max_timestamp,
           min(temperature) OVER (PARTITION BY id ORDER BY seq) AS min_temperature
    FROM readings
)
SELECT *, CASE WHEN min_temperature > 30 THEN 'high temperature warnning' ELSE 'normal' END AS status FROM rolled
"""
