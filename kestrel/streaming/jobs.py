"""Streaming jobs. Each runs over a stored table replayed as a stream, drains it, and returns
the final result table, so the same function serves live use (swap the source) and tests.

Every job checkpoints its source offsets and operator state; outputs are written
either by the exactly-once Parquet file sink or by ``foreachBatch`` into folders
named by batch id (a retried batch overwrites its own folder), so a stop and
restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, LongType, StringType, DoubleType

from kestrel.functions.epoch import epoch_seconds_to_timestamp, utc_date_text
from kestrel.functions.text import space_tokens
from kestrel.operators.alerts import with_previous
from kestrel.operators.ordered import numbered
from kestrel.operators.parse import valid_readings, with_reading
from kestrel.operators.timers import rise_timer_alerts
from kestrel.plans.inputs import VALID_READINGS_SQL as _READINGS_SQL
from kestrel.plans.inputs import readings as stored_readings
from kestrel.plans.rows import sensor_stats_sql
from kestrel.sources.tables import table_path
from kestrel.sources.topic import (
    decoded_records,
    kafka_topic_stream,
    millis_to_timestamp,
    strict_utf8_text,
    topic_reading_fields,
)
from kestrel.streaming.event_time import END, Clock, at_end, save, written
from kestrel.streaming.runner import (
    StreamPaths,
    new_paths,
    replay_stream,
    run_foreach_batch,
    run_to_parquet,
)
from kestrel.streaming.state_tables import StateTable, versions

READING_SCHEMA = StructType([
    StructField("id", StringType()), StructField("timestamp", LongType()),
    StructField("temperature", DoubleType()),
])


def _valid_readings(lines: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    return valid_readings(lines, keep=keep)


# ---------------------------------------------------------------- pass-through sources

def text_file_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the stored line file once as a stream and emit every line unchanged.

    Uses Spark's file stream source with ``availableNow``, so the query stops by
    itself once the files present at start are read.
    """
    paths = new_paths(spark, "text-file-stream")
    schema = "seq bigint, arrival_ts timestamp, line string"
    stream = file_table_stream(spark, base_dir, "reading_lines", schema)
    query = (stream.select("seq", "line").writeStream.format("parquet")
             .option("path", paths.output).option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(paths.output)


def file_table_stream(spark: SparkSession, base_dir: str, table: str, schema: str,
                      files_per_trigger: int = 1) -> DataFrame:
    """Spark's file stream source over a stored table (a folder, or one file in ``base_dir``)."""
    import os

    path = table_path(base_dir, table)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def replay_custom_source(spark: SparkSession, base_dir: str, batches: int = 4,
                         paths: StreamPaths | None = None, until: int | None = None) -> DataFrame:
    """Serve the stored lines through the custom replay source by ``seq`` ranges.

    The ``paths`` of an earlier run resume it; ``until`` is the last ``seq`` served.
    """
    paths = paths or new_paths(spark, "replay-source")
    stream = replay_stream(spark, base_dir, "reading_lines", paths, "seq",
                           ("seq", "arrival_ts", "line"), batches=batches, until=until)
    return run_to_parquet(stream.writeStream.outputMode("append"), paths, spark)


def collection_stream(spark: SparkSession, records: list, schema: str, folder: str) -> DataFrame:
    """Turn a driver-side list of records into a stream.

    The list is written once as a Parquet folder under ``folder`` and read
    with the file stream source, so downstream stages see an ordinary stream.
    Meant for small, driver-held inputs (fixtures, configuration).
    """
    spark.createDataFrame(records, schema).write.mode("errorifexists").parquet(folder)
    return spark.readStream.schema(schema).parquet(folder)


def csv_table_append_stream(spark: SparkSession, base_dir: str, table_name: str = "sensor_csv",
                            batches: int = 4, paths: StreamPaths | None = None,
                            until: int | None = None) -> DataFrame:
    """Register the headerless sensor CSV feed as a named table with a declared schema and
    stream it out as appended rows (seq, id, timestamp, temperature).

    The ``paths`` of an earlier run resume it; ``until`` is the last ``seq`` served.
    """
    paths = paths or new_paths(spark, "csv-table")
    lines = replay_stream(spark, base_dir, "reading_lines", paths, "seq", ("seq", "line"), batches=batches, until=until)
    typed = _valid_readings(lines)
    declared = typed.select("seq", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in READING_SCHEMA])
    declared.createOrReplaceTempView(table_name)
    return run_to_parquet(spark.table(table_name).writeStream.outputMode("append"), paths, spark)


# ---------------------------------------------------------------- topic

def _topic_stream(spark: SparkSession, base_dir: str, paths: StreamPaths, batches: int,
                  bootstrap_servers: str | None, topic: str, until: int | None,
                  group_id: str = "kestrel-sensor") -> DataFrame:
    """Records of one topic: a live subscription when ``bootstrap_servers`` is given (from the latest
    offsets, under consumer group ``group_id``), else the stored topic replayed in broker-time order."""
    if bootstrap_servers:
        records = kafka_topic_stream(spark, bootstrap_servers, topic, group_id, "latest")
    else:
        records = replay_stream(spark, base_dir, "sensor_topic", paths, "timestamp", batches=batches, until=until)
    return records.where(F.col("topic") == topic)


def new_records(batch: DataFrame, batch_id: int, tables: list[str]) -> DataFrame:
    """One row for each (partition, offset) of the batch that no earlier batch wrote to ``tables``.

    A record counts as new however late it comes, and a copy as a copy however much later. Only stored
    files that overlap the batch's offsets are read back, and of them only the two key columns.
    """
    fresh = batch.dropDuplicates(["partition", "offset"])
    if batch_id == 0:
        return fresh
    first, last = batch.agg(F.min("offset"), F.max("offset")).first()
    for table in tables if first is not None else ():
        stored = batch.sparkSession.read.schema("partition int, offset long, batch_id long").parquet(table)
        known = stored.where((F.col("batch_id") < batch_id) & F.col("offset").between(first, last))
        fresh = fresh.join(known, ["partition", "offset"], "left_anti")
    return fresh


def topic_sensor_source(spark: SparkSession, base_dir: str, topic: str = "sensor", batches: int = 4,
                        bootstrap_servers: str | None = None, paths: StreamPaths | None = None,
                        until: int | None = None) -> DataFrame:
    """Consume topic ``sensor`` as text key/value records, one per (partition, offset).

    The ``paths`` of an earlier run resume it; ``until`` ends the replay at a broker time (epoch microseconds).
    """
    paths = paths or new_paths(spark, "topic-source")
    records = decoded_records(_topic_stream(spark, base_dir, paths, batches, bootstrap_servers, topic, until))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        new_records(batch, batch_id, [paths.output]).write.mode("overwrite").parquet(f"{paths.output}/batch_id={batch_id}")
        batch.unpersist()

    run_foreach_batch(records.writeStream.foreachBatch(write_batch), paths, spark=spark)
    return spark.read.parquet(paths.output).drop("batch_id")


def topic_readings_dedup_ingest(spark: SparkSession, base_dir: str, topic: str = "sensor", batches: int = 4,
                                bootstrap_servers: str | None = None, paths: StreamPaths | None = None,
                                until: int | None = None) -> DataFrame:
    """Ingest the topic into a typed readings table, dropping redeliveries and quarantining
    values that are null, empty, not UTF-8 or unparseable (kept with their raw bytes).

    The ``paths`` of an earlier run resume it; ``until`` ends the replay at a broker time (epoch microseconds).
    """
    paths = paths or new_paths(spark, "topic-ingest")
    records = _topic_stream(spark, base_dir, paths, batches, bootstrap_servers, topic, until)
    rid, ms, temp = topic_reading_fields(strict_utf8_text("value"))
    event_time = millis_to_timestamp(ms)
    typed = records.select("partition", "offset", "value", rid.alias("id"), event_time.alias("event_time"),
                           temp.alias("temperature"), F.col("timestamp").alias("broker_time"))
    readings_root, quarantine_root = paths.side("readings"), paths.side("quarantine")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        fresh = new_records(batch, batch_id, [readings_root, quarantine_root]).persist()
        ok = F.col("event_time").isNotNull()
        fresh.where(ok).drop("value").write.mode("overwrite").parquet(f"{readings_root}/batch_id={batch_id}")
        fresh.where(~ok).select("partition", "offset", F.col("value").alias("raw"), "broker_time") \
            .write.mode("overwrite").parquet(f"{quarantine_root}/batch_id={batch_id}")
        fresh.unpersist()
        batch.unpersist()

    run_foreach_batch(typed.writeStream.foreachBatch(write_batch), paths, spark=spark)
    return spark.read.parquet(readings_root).select(
        "partition", "offset", "id", "event_time", "temperature", "broker_time")


# ---------------------------------------------------------------- ingest

def ingest_readings_table(spark: SparkSession, base_dir: str, batches: int = 4,
                          paths: StreamPaths | None = None, until: int | None = None) -> DataFrame:
    """Continuously ingest raw lines into a readings table partitioned by event date,
    quarantining every other non-empty line with its seq and raw text.

    Passing the ``paths`` of an earlier run resumes it from its checkpoint; ``until``
    limits the replay to the lines that have arrived so far.
    """
    paths = paths or new_paths(spark, "ingest")
    lines = replay_stream(spark, base_dir, "reading_lines", paths, "seq", ("seq", "arrival_ts", "line"),
                          batches=batches, until=until)
    parsed = with_reading(lines.where(F.col("line") != ""), "line")
    event_time = epoch_seconds_to_timestamp(F.col("timestamp"))
    typed = parsed.select("seq", "line", "arrival_ts", "id", "temperature", event_time.alias("event_time"))
    readings_root, quarantine_root = paths.side("readings"), paths.side("quarantine")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        ok = F.col("event_time").isNotNull()
        (batch.where(ok).select("seq", "id", "event_time", "temperature", "arrival_ts",
                                utc_date_text(F.col("event_time")).alias("event_date"))
         .write.mode("overwrite").partitionBy("event_date").parquet(f"{readings_root}/batch_id={batch_id}"))
        batch.where(~ok).select("seq", F.col("line").alias("raw")) \
            .write.mode("overwrite").parquet(f"{quarantine_root}/batch_id={batch_id}")
        batch.unpersist()

    run_foreach_batch(typed.writeStream.foreachBatch(write_batch), paths, spark=spark)
    return ingested_readings(spark, paths)


def ingested_readings(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The readings table written by :func:`ingest_readings_table` (all committed batches)."""
    table = spark.read.parquet(paths.side("readings"))
    return table.select("seq", "id", "event_time", "temperature", "arrival_ts",
                        F.col("event_date").cast("string").alias("event_date"))


def ingested_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The quarantine table written by :func:`ingest_readings_table`: seq and raw line."""
    return spark.read.parquet(paths.side("quarantine")).select("seq", "raw")


# ---------------------------------------------------------------- SQL over a stream

def stream_table_sql_view(spark: SparkSession, base_dir: str, view: str = "sensor_reading_stream",
                          batches: int = 4) -> DataFrame:
    """Register the reading stream as a SQL view, run the per-sensor count and range in update
    mode, and upsert each batch's changed rows into a stats table."""
    paths = new_paths(spark, "sql-view")
    lines = replay_stream(spark, base_dir, "reading_lines", paths, "seq", ("seq", "line"), batches=batches)
    _valid_readings(lines).createOrReplaceTempView(view)
    stats = spark.sql(sensor_stats_sql(view))
    table_root = paths.side("stats")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Each batch writes a full new version; a retried batch rewrites its own.
        batch.persist()
        previous = _latest_version(table_root, below=batch_id)
        current = None if previous is None else spark.read.parquet(f"{table_root}/v={previous}")
        merged = batch if current is None else current.join(batch.select("id"), "id", "left_anti").unionByName(batch)
        merged.write.mode("overwrite").parquet(f"{table_root}/v={batch_id}")
        batch.unpersist()

    run_foreach_batch(stats.writeStream.outputMode("update").foreachBatch(upsert), paths, spark=spark)
    latest = _latest_version(table_root)
    if latest is None:
        return spark.createDataFrame([], "id string, readings bigint, min_temperature double, max_temperature double")
    return spark.read.parquet(f"{table_root}/v={latest}")


def _latest_version(root: str, below: int | None = None) -> int | None:
    """Largest committed version folder ``v=N`` under ``root`` (optionally below ``below``)."""
    return max([n for n in versions(root) if below is None or n < below], default=None)


# ---------------------------------------------------------------- keyed state

def jump_alert_stream(spark: SparkSession, base_dir: str, threshold: float = 10.0, initial: float = 0.0,
                      batches: int = 4, paths: StreamPaths | None = None, until: int | None = None
                      ) -> DataFrame:
    """Temperature-jump alerts over the reading stream, the last temperature per sensor kept in
    a table beside the checkpoint; equal to the batch alerts for any split into micro-batches.

    Passing the ``paths`` of an earlier run resumes it from its checkpoint; ``until``
    limits the replay to the lines that have arrived so far.
    """
    paths = paths or new_paths(spark, "jump-stream")
    lines = replay_stream(spark, base_dir, "reading_lines", paths, "seq", ("seq", "line"), batches=batches,
                          until=until)
    sensors = StateTable(spark, paths.side("sensors"), "id string, last double", keys=("id",))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.count()
        followed = with_previous(batch, initial=None).join(sensors.before(batch_id), "id", "left")
        previous = F.coalesce("previous", "last", F.lit(float(initial)))
        jumps = followed.select("seq", "id", previous.alias("previous"), "temperature")
        save(jumps.where(F.abs(F.col("temperature") - F.col("previous")) > threshold), paths.output, batch_id)
        sensors.write(batch.groupBy("id").agg(F.max_by("temperature", "seq").alias("last")), batch_id)
        batch.unpersist()

    run_foreach_batch(_valid_readings(lines).writeStream.foreachBatch(per_batch), paths, spark=spark)
    return written(spark, paths.output, "seq long, id string, previous double, temperature double")


def streaming_word_count(spark: SparkSession, base_dir: str, batches: int = 4,
                         socket: tuple[str, int] | None = None, paths: StreamPaths | None = None,
                         until: int | None = None) -> DataFrame:
    """Running word count over a stream of lines: one updated total per token as it arrives.

    The per-word totals live in a table in the job's checkpoint folder, one
    version per micro-batch. Each batch counts its tokens per word in
    (line, position) order with the skew-safe ordered scan, adds the word's
    total so far from the previous version (a join on the word), writes its
    rows to a folder named by batch id and writes the next version of the
    totals. Everything stays in the JVM however many distinct words there
    are, and a replayed batch rewrites exactly its own output and version.

    Lines come from the stored files replayed in ``line_id`` order, or from a
    text socket when ``socket=(host, port)`` is given (socket lines are
    numbered in arrival order).
    """
    paths = paths or new_paths(spark, "word-stream")
    if socket is not None:
        host, port = socket
        lines = spark.readStream.format("socket").option("host", host).option("port", port).load()
        return running_word_totals(lines.select(F.col("value").alias("line")), paths)
    return running_word_totals(replay_stream(spark, base_dir, "word_lines", paths, "line_id", ("line_id", "line"),
                                             batches=batches, until=until), paths)


def running_word_totals(lines: DataFrame, paths: StreamPaths) -> DataFrame:
    """The running count of every token of a stream of lines: (line_id, pos, word, count).

    Lines without a ``line_id`` are numbered as they arrive, across batches and restarts.
    """
    from kestrel.operators.rolling import running_count

    spark = lines.sparkSession
    out_root, totals_root = paths.side("counts"), paths.side("totals")
    counter = None if "line_id" in lines.columns else StateTable(spark, paths.side("counter"), "lines long")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if counter is not None:
            last = counter.before(batch_id).first()
            after = last.lines if last else 0
            batch = numbered(batch.withColumn("_place", F.monotonically_increasing_id()), ["_place"], "line_id", after)
            counter.write(spark.range(1).select(F.lit(after + batch.count()).cast("long").alias("lines")), batch_id)
        batch = batch.select("line_id", F.posexplode(space_tokens(F.col("line"))).alias("p", "word")) \
            .select("line_id", (F.col("p") + 1).cast("int").alias("pos"), "word").persist()
        previous = _latest_version(totals_root, below=batch_id)
        before = (spark.read.parquet(f"{totals_root}/v={previous}") if previous is not None
                  else spark.createDataFrame([], "word string, total long"))
        ranked = running_count(batch, ["word"], ["line_id", "pos"], "_n")
        counted = ranked.join(before, "word", "left").select(
            "line_id", "pos", "word", (F.col("_n") + F.coalesce(F.col("total"), F.lit(0))).alias("count"))
        counted.write.mode("overwrite").parquet(f"{out_root}/batch_id={batch_id}")
        now = before.unionByName(batch.groupBy("word").agg(F.count(F.lit(1)).alias("total"))) \
            .groupBy("word").agg(F.sum("total").alias("total"))
        now.write.mode("overwrite").parquet(f"{totals_root}/v={batch_id}")
        batch.unpersist()

    run_foreach_batch(lines.writeStream.foreachBatch(per_batch), paths, spark=spark)
    return spark.read.parquet(out_root).select("line_id", "pos", "word", F.col("count").cast("long"))


# Reference SQL (DuckDB) for the final tables of the ingest jobs.
INGEST_READINGS_TABLE_SQL = r"""
WITH _split AS (
    SELECT seq, arrival_ts, string_split(line, ',') AS f FROM reading_lines
), _typed AS (
    SELECT seq, arrival_ts, f[1] AS id,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS timestamp,
           regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t3
    FROM _split
)
SELECT seq, id, make_timestamp(timestamp * 1000000) AS event_time, TRY_CAST(t3 AS DOUBLE) AS temperature,
       arrival_ts, strftime(make_timestamp(timestamp * 1000000), '%Y-%m-%d') AS event_date
FROM _typed
WHERE timestamp BETWEEN -62135596800 AND 253402300799
  AND regexp_full_match(t3, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(t3 AS DOUBLE))
"""

TOPIC_READINGS_DEDUP_INGEST_SQL = r"""
WITH topic AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", timestamp AS broker_time, value
    FROM sensor_topic WHERE topic = 'sensor'
), parts AS (
    SELECT partition, "offset", broker_time, string_split(TRY(decode(value)), ',') AS f
    FROM topic WHERE value IS NOT NULL
), typed AS (
    SELECT partition, "offset", broker_time, f[1] AS id,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ms,
           regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t3
    FROM parts WHERE f IS NOT NULL
)
SELECT partition, "offset", id, make_timestamp(ms * 1000) AS event_time, TRY_CAST(t3 AS DOUBLE) AS temperature,
       broker_time
FROM typed
WHERE ms BETWEEN -62135596800000 AND 253402300799999
  AND regexp_full_match(t3, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(t3 AS DOUBLE))
"""


# ---------------------------------------------------------------- event-time timers

END_OF_INPUT_ID = "\u0000end-of-input"
_ALERT = "id string, alert_time long"


def rising_alert_stream(spark: SparkSession, base_dir: str, delay: int = 10, cancel_on_fall: bool = True,
                        lateness_seconds: int = 3 * 3600, initial: float = 0.0, batches: int = 4,
                        paths: StreamPaths | None = None, until: int | None = None) -> DataFrame:
    """The event-time rising-temperature alert over the reading stream. Readings wait until the watermark
    (``lateness_seconds`` behind the newest event time) passes them, so each sensor sees them in time order,
    and timers fire once it passes their due time. Waiting readings and each sensor's last value and timer
    are kept in tables beside the checkpoint.

    A reading that comes behind the watermark cannot be placed in its sensor's time order any more. The
    alerts of those sensors are made anew from the stored readings, so the final table is whole.

    The ``paths`` of an earlier run resume it; ``until`` is the last ``seq`` that has arrived so far. When all
    input has arrived, the readings still waiting are handled and timers due by the newest reading fire.
    """
    paths = paths or new_paths(spark, "rise-stream")
    lines = replay_stream(spark, base_dir, "reading_lines", paths, "seq", ("seq", "line"), batches=batches, until=until)
    clock = Clock(spark, paths, lateness_seconds)
    waiting = StateTable(spark, paths.side("waiting"), "seq long, id string, timestamp long, temperature double")
    sensors = StateTable(spark, paths.side("sensors"), "id string, last double, due long")

    def handled(ready: DataFrame, batch_id: int, end_time: int) -> DataFrame:
        return rise_timer_alerts(ready, delay, cancel_on_fall, initial=initial, end_time=end_time, states=sensors.before(batch_id))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        before, watermark = clock.advance(batch, "timestamp", batch_id)
        behind = F.lit(False) if before is None else F.col("timestamp") <= F.lit(before - lateness_seconds)
        save(batch.where(behind).select("id").distinct(), paths.side("late"), batch_id)
        here = waiting.before(batch_id).unionByName(batch.where(~behind)).persist()
        passed = F.col("timestamp") <= F.lit(watermark)
        rows = handled(here.where(passed), batch_id, watermark).persist()
        save(rows.where("alert_time is not null").select("id", "alert_time"), paths.output, batch_id)
        sensors.write(rows.where("alert_time is null").select("id", "last", "due"), batch_id)
        waiting.write(here.where(~passed), batch_id)
        for kept in (rows, here, batch):
            kept.unpersist()

    run_foreach_batch(_valid_readings(lines).writeStream.foreachBatch(per_batch), paths, spark=spark)
    alerts, late = written(spark, paths.output, _ALERT), written(spark, paths.side("late"), "id string").distinct()
    last = clock.table.before(END).first()
    if last is None:
        return alerts
    stored = stored_readings(spark, base_dir)
    end_time = last.newest
    if until is None:
        left = handled(waiting.before(END), END, end_time).where("alert_time is not null").select("id", "alert_time")
        alerts = alerts.unionByName(at_end(left, paths.side("alerts-at-end")))
    else:
        end_time -= lateness_seconds
        stored = stored.where((F.col("seq") <= until) & (F.col("timestamp") <= end_time))
    redone = rise_timer_alerts(stored.join(late, "id", "left_semi"), delay, cancel_on_fall, initial=initial, end_time=end_time)
    return alerts.join(late, "id", "left_anti").unionByName(redone)


TEXT_FILE_STREAM_SQL = "SELECT seq, line FROM reading_lines"

REPLAY_CUSTOM_SOURCE_SQL = "SELECT seq, arrival_ts, line FROM reading_lines"

CSV_TABLE_APPEND_STREAM_SQL = _READINGS_SQL + "SELECT seq, id, timestamp, temperature FROM readings"

TOPIC_SENSOR_SOURCE_SQL = r"""
WITH topic AS (
    SELECT DISTINCT ON (partition, "offset") * FROM sensor_topic WHERE topic = 'sensor'
)
-- Invalid UTF-8 bytes decode to U+FFFD each (DuckDB marks them with '?').
SELECT partition, "offset", timestamp,
       replace(decode(key, 'replace'), '?', '�') AS key,
       replace(decode(value, 'replace'), '?', '�') AS value
FROM topic
"""


# ---------------------------------------------------------------- rules reloaded per batch

def rule_matches(readings: DataFrame, rules: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings joined to the current above/below rules that apply to them and that they break."""
    from kestrel.operators.joins import applicable_rules, latest_versions

    current = latest_versions(rules, "rule_id", "version").where(
        F.col("enabled") & F.col("kind").isin("above", "below"))
    per_id = applicable_rules(readings.select("id").distinct(), sensors.select("sensor_id", "site"),
                              current.select("rule_id", "sensor_id", "site", "kind", "threshold"))
    hits = readings.join(per_id.select("id", "rule_id", "kind", "threshold"), "id")
    broken = ((F.col("kind") == "above") & (F.col("temperature") > F.col("threshold"))) | \
        ((F.col("kind") == "below") & (F.col("temperature") < F.col("threshold")))
    return hits.where(broken).select("seq", "id", "rule_id", "kind", "threshold", "temperature")


def rule_match_stream(spark: SparkSession, base_dir: str, rules_path: str | None = None,
                      sensors_path: str | None = None, batches: int = 4,
                      paths: StreamPaths | None = None, until: int | None = None) -> DataFrame:
    """Apply the current alert rules to the reading stream, re-reading the rules table at every
    micro-batch so that rule changes apply without restarting the stream.

    ``rules_path`` and ``sensors_path`` default to the stored tables; each batch's matches
    go to a folder named by its batch id, so a retried batch replaces its own output.
    """
    paths = paths or new_paths(spark, "rule-stream")
    rules_path = rules_path or table_path(base_dir, "alert_rules")
    sensors_path = sensors_path or table_path(base_dir, "sensors")
    lines = replay_stream(spark, base_dir, "reading_lines", paths, "seq", ("seq", "line"), batches=batches,
                          until=until)
    out_root = paths.side("matches")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rules = spark.read.parquet(rules_path)
        sensors = spark.read.parquet(sensors_path)
        rule_matches(batch, rules, sensors).write.mode("overwrite").parquet(f"{out_root}/batch_id={batch_id}")

    run_foreach_batch(_valid_readings(lines).writeStream.foreachBatch(per_batch), paths, spark=spark)
    return spark.read.parquet(out_root).drop("batch_id")


# ---------------------------------------------------------------- native event-time windows

def window_aggregate_stream(spark: SparkSession, base_dir: str, size_seconds: int = 5, delay_seconds: int = 20,
                            batches: int = 4, paths: StreamPaths | None = None) -> DataFrame:
    """Per-sensor tumbling windows with Spark's own watermark, in append mode.

    Each window is emitted once, when the watermark (newest event time minus
    ``delay_seconds``, advanced between micro-batches) passes its end; readings
    older than the watermark are dropped by the engine. Unlike the exact batch
    jobs, which watermark every row, the result depends on where micro-batches
    split. A replay ends with an end-of-input record so the last windows close.
    """
    paths = paths or new_paths(spark, "window-stream")
    newest = stored_readings(spark, base_dir).agg(F.max("timestamp")).first()[0] or 0
    end_line = f"{END_OF_INPUT_ID},{newest + delay_seconds + size_seconds + 1},0"
    lines = replay_stream(spark, base_dir, "reading_lines", paths, "seq", ("seq", "line"), batches=batches,
                          end_marker={"line": end_line})
    # The end-of-input record advances the watermark; its own window never closes, so it is
    # never emitted (a filter on it would be pushed below the watermark and hide it).
    timed = _valid_readings(lines).withColumn("event_time", epoch_seconds_to_timestamp(F.col("timestamp")))
    windows = (timed.withWatermark("event_time", f"{delay_seconds} seconds")
               .groupBy("id", F.window("event_time", f"{size_seconds} seconds").alias("w"))
               .agg(F.max("timestamp").alias("max_timestamp"), F.min("temperature").alias("min_temperature"),
                    F.count(F.lit(1)).alias("readings")))
    out = windows.select("id", F.unix_seconds(F.col("w.start")).alias("window_start"),
                         F.unix_seconds(F.col("w.end")).alias("window_end"),
                         "max_timestamp", "min_temperature", "readings")
    return run_to_parquet(out.writeStream.outputMode("append"), paths, spark)
