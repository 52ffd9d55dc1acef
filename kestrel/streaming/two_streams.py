"""Readings and setpoint commands followed as two streams in one job.

Each stream comes in order of its own time, but one may be ahead of the other. So each has a clock of its
own, and a row waits until the other stream has come as far as it needs. Waiting rows and what is known of
each sensor are carried from batch to batch in tables beside the checkpoint
(:mod:`kestrel.streaming.state_tables`), and a row goes once nothing can match it any more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.epoch import MIN_LONG
from kestrel.operators.joins import as_of_latest, interval_join
from kestrel.operators.ordered import previous_value
from kestrel.operators.parse import valid_readings
from kestrel.plans.inputs import VALID_READINGS_SQL
from kestrel.streaming.event_time import END, Clock, at_end, save, written
from kestrel.streaming.runner import StreamPaths, new_paths, replay_stream, run_foreach_batch
from kestrel.streaming.state_tables import StateTable

_READING = "id string, at long, seq long, temperature double"
_COMMAND = "id string, at long, cmd_id long, setpoint double"


def _micros(name: str) -> Column:
    return F.unix_micros(F.col(name).cast("timestamp"))


class _TwoStreams:
    """Both tables as one stream of ``reading`` and ``command`` structs, with a clock for each."""

    def __init__(self, spark: SparkSession, base_dir: str, paths: StreamPaths, batches: int, until: int | None):
        beside = StreamPaths(paths.side("commands"))
        lines = replay_stream(spark, base_dir, "reading_lines", paths, "arrival_ts", ("seq", "arrival_ts", "line"), batches=batches, until=until)
        events = replay_stream(spark, base_dir, "control_events", beside, "issued_at", ("cmd_id", "sensor_id", "issued_at", "kind", "value"),
                               batches=batches, until=until)
        reading = F.struct("id", _micros("arrival_ts").alias("at"), "seq", "temperature").alias("reading")
        command = F.struct(F.col("sensor_id").alias("id"), _micros("issued_at").alias("at"), "cmd_id", F.col("value").alias("setpoint")).alias("command")
        setpoints = events.where((F.col("kind") == "setpoint") & F.col("value").isNotNull() & ~F.isnan("value"))
        self.rows = valid_readings(lines, keep=("seq", "arrival_ts")).select(reading).unionByName(setpoints.select(command), allowMissingColumns=True)
        self.reading_clock, self.command_clock = Clock(spark, paths, 0), Clock(spark, beside, 0)

    def split(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame, int, int]:
        """(readings, commands, time up to which all readings are here, the same for commands).

        A command that was sent again has the time of the first, so both are in one batch.
        """
        readings = batch.where("reading is not null").select("reading.*")
        commands = batch.where("command is not null").select("command.*").dropDuplicates(["cmd_id"])
        return (readings, commands, self.reading_clock.advance(readings, "at", batch_id)[1],
                self.command_clock.advance(commands, "at", batch_id)[1])


# ---------------------------------------------------------------- how fast a sensor reaches its setpoint

_RESPONSE = "cmd_id long, sensor_id string, setpoint double, status string, reached_seq long, seconds double"


def first_reached(commands: DataFrame, readings: DataFrame, within: int, tolerance: float) -> DataFrame:
    """Commands with ``first``: time and ``seq`` of the first reading that meets them in time, or null.

    Readings are looked up by sensor, time range and temperature range, so few are paired that don't match.
    """
    steps = F.array_distinct(F.transform(F.sequence(F.lit(-2), F.lit(2)), lambda k: F.rint(F.col("setpoint") / tolerance) + k))
    near = commands.select(F.col("id").alias("sensor_id"), F.col("at").alias("issued"), "cmd_id", "setpoint", F.explode(steps).alias("step"))
    keyed = near.withColumn("place", F.struct("sensor_id", "step"))
    measured = readings.withColumn("near", F.struct(F.col("id").alias("sensor_id"), F.rint(F.col("temperature") / tolerance).alias("step")))
    pairs = interval_join(measured, keyed, "near", "place", F.col("at"), F.col("issued"), 0, within - 1)
    met = F.abs(F.col("temperature") - F.col("setpoint")) <= tolerance
    # A sensor with many readings gives far more pairs than rows. The least time of each command is kept in a hash
    # table as pairs come, while the least struct would need all pairs sorted; ``seq`` is looked up afterwards.
    soonest = commands.drop("at").join(pairs.where(met).groupBy("cmd_id").agg(F.min("at").alias("at")), "cmd_id")
    first = soonest.join(readings, ["id", "at"]).where(met).groupBy("cmd_id", "at").agg(F.min("seq").alias("seq"))
    return commands.join(first.select("cmd_id", F.struct("at", "seq").alias("first")), "cmd_id", "left")


def setpoint_response_stream(spark: SparkSession, base_dir: str, within_seconds: int = 600, tolerance: float = 1.0, batches: int = 4,
                             paths: StreamPaths | None = None, until: int | None = None) -> DataFrame:
    """Whether each sensor reached a new setpoint in time, and how fast, from the streams of commands and readings.

    A command is reported as soon as a reading meets it, or as missed once the readings have passed its time
    limit. Readings are forgotten when the commands have come as far. The ``paths`` of an earlier run resume
    it; ``until`` is the time in microseconds up to which both streams have arrived so far. When all input has
    arrived, the commands still open are missed.
    """
    paths = paths or new_paths(spark, "setpoint-response")
    within = within_seconds * 1_000_000
    streams = _TwoStreams(spark, base_dir, paths, batches, until)
    waiting, open_commands = StateTable(spark, paths.side("waiting"), _READING), StateTable(spark, paths.side("open"), _COMMAND)

    def response(status: str) -> list[Column]:
        return ["cmd_id", F.col("id").alias("sensor_id"), "setpoint", F.lit(status).alias("status"), F.col("first.seq").alias("reached_seq"),
                ((F.col("first.at") - F.col("at")) / 1_000_000).alias("seconds")]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        readings, commands, readings_until, commands_until = streams.split(batch, batch_id)
        here = waiting.before(batch_id).unionByName(readings).persist()
        looked = first_reached(open_commands.before(batch_id).unionByName(commands), here, within, tolerance).persist()
        over = F.col("first").isNull() & (F.col("at") + within <= F.lit(readings_until))
        save(looked.where("first is not null").select(*response("reached")).unionByName(looked.where(over).select(*response("missed"))),
             paths.output, batch_id)
        open_commands.write(looked.where(F.col("first").isNull() & ~over).select("id", "at", "cmd_id", "setpoint"), batch_id)
        waiting.write(here.where(F.col("at") > F.lit(commands_until)), batch_id)
        for rows in (looked, here, batch):
            rows.unpersist()

    run_foreach_batch(streams.rows.writeStream.foreachBatch(per_batch), paths, spark=spark)
    results = written(spark, paths.output, _RESPONSE)
    if until is not None:
        return results
    left = open_commands.before(END).withColumn("first", F.lit(None).cast("struct<at:long,seq:long>")).select(*response("missed"))
    return results.unionByName(at_end(left, paths.side("missed-at-end")))


# ---------------------------------------------------------------- sensors that stray from their setpoint

_CHANGE = "seq long, id string, setpoint double, temperature double, status string"
_SENSOR = "id string, setpoint double, status string"


def judged(sensors: DataFrame, readings: DataFrame, commands: DataFrame, tolerance: float) -> DataFrame:
    """Readings with their latest setpoint and ``status``, ``off`` or ``back``; those without a setpoint are left out.

    ``sensors`` holds the latest setpoint and status of each sensor before these rows. Its setpoints count as
    commands older than all others: looked up in the same scan, they need no join, whose copy of all sensors
    would have to fit into the driver.
    """
    earlier = sensors.where("setpoint is not null").select("id", F.lit(MIN_LONG).alias("at"), F.lit(MIN_LONG).alias("cmd_id"), "setpoint")
    ruled = as_of_latest(readings, commands.unionByName(earlier), "id", "at", "at", "seq", "cmd_id", F.col("setpoint"), "setpoint")
    off = F.abs(F.col("temperature") - F.col("setpoint")) > tolerance
    return ruled.where("setpoint is not null").withColumn("status", F.when(off, "off").otherwise("back"))


def status_changes(sensors: DataFrame, rows: DataFrame) -> DataFrame:
    """The judged readings whose status differs from the one before; a sensor starts as ``back``."""
    earlier = sensors.where("status is not null").select("id", F.lit(MIN_LONG).alias("at"), F.lit(MIN_LONG).alias("seq"), "status")
    followed = previous_value(rows.unionByName(earlier, allowMissingColumns=True), ["id"], ["at", "seq"], F.col("status"), "before")
    changes = followed.where((F.col("at") > F.lit(MIN_LONG)) & (F.col("status") != F.coalesce("before", F.lit("back"))))
    return changes.select("seq", "id", "setpoint", "temperature", "status")


def sensors_after(sensors: DataFrame, rows: DataFrame, commands: DataFrame) -> DataFrame:
    """Latest setpoint and status of the sensors that these judged readings and commands are about."""
    told = commands.groupBy("id").agg(F.max_by("setpoint", F.struct("at", "cmd_id")).alias("setpoint"))
    seen = rows.groupBy("id").agg(F.max_by("status", F.struct("at", "seq")).alias("status"))
    now = told.unionByName(seen, allowMissingColumns=True).withColumn("new", F.lit(True))
    latest = [F.max_by(name, F.when(F.col(name).isNotNull(), F.col("new"))).alias(name) for name in ("setpoint", "status")]
    return now.unionByName(sensors.withColumn("new", F.lit(False))).groupBy("id").agg(*latest, F.max("new").alias("new")).where("new").drop("new")


def setpoint_deviation_stream(spark: SparkSession, base_dir: str, tolerance: float = 10.0, batches: int = 4,
                              paths: StreamPaths | None = None, until: int | None = None) -> DataFrame:
    """Readings at which a sensor strays from its latest setpoint, or is back, from both streams.

    Rows are handled in order of time once both streams have passed them; both then share what is known of
    their sensor. The ``paths`` of an earlier run resume it; ``until`` is the time in microseconds up to which
    both streams have arrived so far. When all input has arrived, the rows still waiting are handled too.
    """
    paths = paths or new_paths(spark, "setpoint-deviation")
    streams = _TwoStreams(spark, base_dir, paths, batches, until)
    early_readings = StateTable(spark, paths.side("early-readings"), _READING)
    early_commands = StateTable(spark, paths.side("early-commands"), _COMMAND)
    sensors = StateTable(spark, paths.side("sensors"), _SENSOR, keys=("id",))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        readings, commands, readings_until, commands_until = streams.split(batch, batch_id)
        passed = F.col("at") <= F.lit(min(readings_until, commands_until))
        readings = early_readings.before(batch_id).unionByName(readings).persist()
        commands = early_commands.before(batch_id).unionByName(commands).persist()
        known = sensors.before(batch_id)
        rows_now = judged(known, readings.where(passed), commands.where(passed), tolerance).persist()
        save(status_changes(known, rows_now), paths.output, batch_id)
        sensors.write(sensors_after(known, rows_now, commands.where(passed)), batch_id)
        early_readings.write(readings.where(~passed), batch_id)
        early_commands.write(commands.where(~passed), batch_id)
        for rows in (rows_now, readings, commands, batch):
            rows.unpersist()

    run_foreach_batch(streams.rows.writeStream.foreachBatch(per_batch), paths, spark=spark)
    results = written(spark, paths.output, _CHANGE)
    if until is not None:
        return results
    known = sensors.before(END)
    left = judged(known, early_readings.before(END), early_commands.before(END), tolerance)
    return results.unionByName(at_end(status_changes(known, left), paths.side("changes-at-end")))


# Reference SQL (DuckDB) for the final tables.
_SETPOINTS_SQL = VALID_READINGS_SQL + """, setpoints AS (
    SELECT DISTINCT ON (cmd_id) cmd_id, sensor_id, issued_at, value FROM control_events
    WHERE kind = 'setpoint' AND value IS NOT NULL AND NOT isnan(value)
)"""

SETPOINT_RESPONSE_STREAM_SQL = _SETPOINTS_SQL + """, met AS (
    SELECT s.cmd_id, r.seq, epoch_us(r.arrival_ts) - epoch_us(s.issued_at) AS us,
           row_number() OVER (PARTITION BY s.cmd_id ORDER BY r.arrival_ts, r.seq) AS n
    FROM setpoints s JOIN readings r ON r.id = s.sensor_id AND r.arrival_ts >= s.issued_at
         AND r.arrival_ts < s.issued_at + INTERVAL 600 SECOND AND abs(r.temperature - s.value) <= 1.0
)
SELECT s.cmd_id, s.sensor_id, s.value AS setpoint, CASE WHEN m.seq IS NULL THEN 'missed' ELSE 'reached' END AS status,
       m.seq AS reached_seq, m.us / 1000000.0 AS seconds
FROM setpoints s LEFT JOIN met m ON m.cmd_id = s.cmd_id AND m.n = 1
"""

SETPOINT_DEVIATION_STREAM_SQL = _SETPOINTS_SQL + """, latest AS (
    SELECT sensor_id, issued_at, max_by(value, cmd_id) AS setpoint FROM setpoints GROUP BY sensor_id, issued_at
), judged AS (
    SELECT r.seq, r.id, r.arrival_ts, l.setpoint, r.temperature,
           CASE WHEN abs(r.temperature - l.setpoint) > 10.0 THEN 'off' ELSE 'back' END AS status
    FROM readings r ASOF JOIN latest l ON r.id = l.sensor_id AND r.arrival_ts >= l.issued_at
), followed AS (
    SELECT *, lag(status, 1, 'back') OVER (PARTITION BY id ORDER BY arrival_ts, seq) AS before FROM judged
)
SELECT seq, id, setpoint, temperature, status FROM followed WHERE status <> before
"""
