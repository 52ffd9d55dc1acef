"""Reports that operators of a monitored site read: limits, outages, incidents, drift, silence, even series.

None gathers a sensor's readings in one task: runs of readings are told apart by a running count
(:mod:`kestrel.operators.ordered`), and what is left are aggregations that combine before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.epoch import floor_to_multiple
from kestrel.operators.alerts import jump_alerts
from kestrel.operators.ordered import Running, next_value, previous_value, running_aggregates
from kestrel.operators.sizing import bounded_broadcast
from kestrel.operators.windows import session_windows
from kestrel.plans.inputs import TRIMMED_READINGS_SQL, VALID_READINGS_SQL, readings
from kestrel.sources.tables import read_table


def _registry(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The sensor registry, its ``sensor_id`` as ``id``."""
    return read_table(spark, base_dir, "sensors", ("sensor_id", *columns)).withColumnRenamed("sensor_id", "id")


def _median(name: str) -> Column:
    """The middle value, the lower one of two. It keeps a count for each distinct value, not the rows."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {name})")


def over_limit_episodes(spark: SparkSession, base_dir: str, default_limit: float = 30.0) -> DataFrame:
    """Every stretch in which a sensor stayed above its own limit, with its peak and when it cleared.

    The readings above the limit between two others have the same number of others before them, so that
    number names the stretch, and the reading that follows it has the next one.
    """
    limits = _registry(spark, base_dir, "high_limit")
    known = F.when(~F.isnan("high_limit"), F.col("high_limit"))
    rows = readings(spark, base_dir).join(bounded_broadcast(limits), "id", "left").withColumn("high_limit", F.coalesce(known, F.lit(default_limit)))
    rows = rows.withColumn("over", F.col("temperature") > F.col("high_limit"))
    counted = running_aggregates(rows, ["id"], ["timestamp", "seq"], [Running("others", "count", F.when(~F.col("over"), 1))])
    stretch = F.when(F.col("over"), F.col("others")).otherwise(F.col("others") - 1)
    over, place = F.col("over"), F.struct("timestamp", "seq")
    return counted.groupBy("id", "high_limit", stretch.alias("stretch")).agg(
        F.min(F.when(over, place)).alias("first"), F.max(F.when(over, F.col("timestamp"))).alias("end_timestamp"),
        F.count_if(over).alias("readings"), F.max(F.when(over, F.col("temperature"))).alias("peak"),
        F.max(F.when(~over, F.col("timestamp"))).alias("cleared_at"),
    ).where("readings > 0").select("first.seq", "id", "high_limit", F.col("first.timestamp").alias("start_timestamp"), "end_timestamp",
                                   "readings", "peak", "cleared_at").withColumnRenamed("seq", "first_seq")


def minute_series(spark: SparkSession, base_dir: str, longest_gap: int = 10) -> DataFrame:
    """One temperature per sensor and minute; gaps of up to ``longest_gap`` minutes keep the one before."""
    start = F.try_subtract(F.col("timestamp"), F.pmod(F.col("timestamp"), F.lit(60)))
    minutes = readings(spark, base_dir).withColumn("start", start).where("start is not null").groupBy("id", "start").agg(
        F.count("*").alias("measured"), F.max_by("temperature", F.struct("timestamp", "seq")).alias("temperature"))
    followed = next_value(minutes, ["id"], ["start"], F.col("start"), "next")
    empty = F.try_subtract(F.col("next"), F.col("start")) / 60 - 1
    last = F.when(empty.between(1, longest_gap), F.col("next") - 60).otherwise(F.col("start"))
    filled = followed.withColumn("minute_start", F.explode(F.sequence("start", last, F.lit(60).cast("long"))))
    measured = F.when(F.col("minute_start") == F.col("start"), F.col("measured")).otherwise(0)
    return filled.select("id", "minute_start", measured.alias("readings"), "temperature")


def device_outage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outages of every device, from a fault to the next reset: how many, how long, and the share of time down.

    Each reset ends one span of events. A span has an outage if it has a fault, from its first fault on; the
    last span has no reset, and its outage lasts to the device's last event.
    """
    events = read_table(spark, base_dir, "device_events", ("device_id", "event_id", "event_ts", "name"))
    timed = events.select("device_id", "event_id", "name", F.unix_micros(F.col("event_ts").cast("timestamp")).alias("time"))
    reset = F.col("name") == "reset"
    spans = running_aggregates(timed, ["device_id"], ["time", "event_id"], [Running("span", "count", F.when(reset, 1))], include_current=False)
    spans = spans.groupBy("device_id", "span").agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.min(F.when(F.col("name") == "fault", F.col("time"))).alias("down"),
        F.max(F.when(reset, F.col("time"))).alias("repaired"))
    length, repair = F.coalesce("repaired", "last") - F.col("down"), F.col("repaired") - F.col("down")
    observed, down = F.max("last") - F.min("first"), F.coalesce(F.sum(length), F.lit(0))
    return spans.groupBy("device_id").agg(
        F.count("down").alias("outages"), F.bool_or(F.col("down").isNotNull() & F.col("repaired").isNull()).alias("still_down"),
        (observed / 1e6).alias("observed_seconds"), (down / 1e6).alias("down_seconds"), (F.max(length) / 1e6).alias("longest_seconds"),
        (F.avg(repair) / 1e6).alias("mean_repair_seconds"), F.try_divide(down.cast("double"), observed.cast("double")).alias("down_share"))


def alert_incidents(spark: SparkSession, base_dir: str, threshold: float = 10.0, gap_seconds: int = 60) -> DataFrame:
    """Temperature jumps of sensors in one place that come close together, as one incident each."""
    alerts = jump_alerts(readings(spark, base_dir, keep=("seq", "arrival_ts")), threshold)
    placed = alerts.join(bounded_broadcast(_registry(spark, base_dir, "site", "zone")), "id", "left").select(
        "seq", "id", "site", "zone", F.to_json(F.struct("site", "zone")).alias("place"), F.unix_micros(F.col("arrival_ts").cast("timestamp")).alias("at"),
        F.abs(F.col("temperature") - F.col("previous")).alias("jump"))
    return session_windows(placed, ["place"], gap_seconds * 1_000_000, "at").groupBy("place", "session_start").agg(
        F.min_by("seq", F.struct("at", "seq")).alias("first_seq"), F.first("site").alias("site"), F.first("zone").alias("zone"),
        F.timestamp_micros(F.min("at")).alias("started_at"), F.timestamp_micros(F.max("at")).alias("ended_at"),
        F.count("*").alias("alerts"), F.count_distinct("id").alias("sensors"), F.max("jump").alias("largest_jump")).drop("place", "session_start")


def sensor_drift(spark: SparkSession, base_dir: str, least_sensors: int = 3) -> DataFrame:
    """How far each sensor reads above or below its site, from hourly medians of at least ``least_sensors`` sensors."""
    sites = _registry(spark, base_dir, "site").where("site is not null")
    hourly = readings(spark, base_dir).groupBy("id", floor_to_multiple("timestamp", 3600).alias("hour")).agg(_median("temperature").alias("own"))
    hourly = hourly.join(bounded_broadcast(sites), "id").checkpoint()
    usual = hourly.groupBy("site", "hour").agg(_median("own").alias("usual"), F.count("*").alias("sensors")).where(F.col("sensors") >= least_sensors)
    compared = hourly.join(usual, ["site", "hour"]).withColumn("deviation", F.col("own") - F.col("usual"))
    return compared.groupBy("id", "site").agg(F.count("*").alias("hours"), _median("deviation").alias("drift"),
                                              F.max(F.abs("deviation")).alias("largest_deviation"))


def sensor_registry_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered sensors and senders side by side: who is silent, who isn't registered, and the longest silences."""
    heard = previous_value(readings(spark, base_dir, trim_fields=True), ["id"], ["timestamp", "seq"], F.col("timestamp"), "before")
    heard = heard.groupBy("id").agg(F.count("*").alias("heard"), F.max("timestamp").alias("last_timestamp"),
                                    F.max(F.try_subtract(F.col("timestamp"), F.col("before"))).alias("longest_gap"))
    registered = _registry(spark, base_dir, "site").withColumn("registered", F.lit(True))
    status = F.when(F.col("heard").isNull(), "silent").when(F.col("registered"), "reporting").otherwise("unregistered")
    return heard.join(registered, "id", "full").select(
        "id", status.alias("status"), "site", F.coalesce("heard", F.lit(0)).alias("readings"), "last_timestamp", "longest_gap")


# Reference SQL (DuckDB).
OVER_LIMIT_EPISODES_SQL = VALID_READINGS_SQL + """, limited AS (
    SELECT r.*, CASE WHEN s.high_limit IS NULL OR isnan(s.high_limit) THEN 30 ELSE s.high_limit END AS high_limit
    FROM readings r LEFT JOIN sensors s ON s.sensor_id = r.id
), numbered AS (
    SELECT *, temperature > high_limit AS over, row_number() OVER w AS n, lead(timestamp) OVER w AS next_timestamp
    FROM limited WINDOW w AS (PARTITION BY id ORDER BY timestamp, seq)
), runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY id ORDER BY n) AS run FROM numbered WHERE over
)
SELECT arg_min(seq, n) AS first_seq, id, any_value(high_limit) AS high_limit, min(timestamp) AS start_timestamp,
       max(timestamp) AS end_timestamp, count(*) AS readings, max(temperature) AS peak, arg_max_null(next_timestamp, n) AS cleared_at
FROM runs GROUP BY id, run
"""

MINUTE_SERIES_SQL = VALID_READINGS_SQL + """, minutes AS (
    SELECT id, timestamp::HUGEINT - (timestamp % 60 + 60) % 60 AS start, count(*) AS n, arg_max(temperature, (timestamp, seq)) AS temperature
    FROM readings GROUP BY 1, 2 HAVING start >= -9223372036854775808
), followed AS (
    SELECT *, lead(start) OVER (PARTITION BY id ORDER BY start) - start AS step FROM minutes
)
SELECT id, (start + 60 * k)::BIGINT AS minute_start, CASE WHEN k = 0 THEN n ELSE 0 END AS readings, temperature
FROM followed, range(0, 11) AS t(k) WHERE k = 0 OR (step <= 660 AND 60 * k < step)
"""

DEVICE_OUTAGE_REPORT_SQL = """
WITH switches AS (
    SELECT *, lag(name, 1, 'reset') OVER (PARTITION BY device_id ORDER BY event_ts, event_id) AS before
    FROM device_events WHERE name IN ('fault', 'reset')
), paired AS (
    SELECT device_id, name, event_ts, lead(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts, event_id) AS repaired
    FROM switches WHERE name <> before
), observed AS (
    SELECT device_id, min(event_ts) AS first, max(event_ts) AS last FROM device_events GROUP BY device_id
), outages AS (
    SELECT o.*, p.event_ts AS down, p.repaired, (epoch_us(coalesce(p.repaired, o.last)) - epoch_us(p.event_ts)) / 1e6 AS seconds
    FROM observed o LEFT JOIN paired p ON p.device_id = o.device_id AND p.name = 'fault'
)
SELECT device_id, count(down) AS outages, bool_or(down IS NOT NULL AND repaired IS NULL) AS still_down,
       any_value(epoch_us(last) - epoch_us(first)) / 1e6 AS observed_seconds, coalesce(sum(seconds), 0) AS down_seconds,
       max(seconds) AS longest_seconds, avg(seconds) FILTER (WHERE repaired IS NOT NULL) AS mean_repair_seconds,
       coalesce(sum(seconds), 0) / nullif(any_value(epoch_us(last) - epoch_us(first)) / 1e6, 0) AS down_share
FROM outages GROUP BY device_id
"""

ALERT_INCIDENTS_SQL = VALID_READINGS_SQL + """, jumps AS (
    SELECT *, abs(temperature - lag(temperature, 1, 0.0) OVER (PARTITION BY id ORDER BY seq)) AS jump FROM readings
), alerts AS (
    SELECT j.*, s.site, s.zone FROM jumps j LEFT JOIN sensors s ON s.sensor_id = j.id WHERE jump > 10.0
), starts AS (
    SELECT *, coalesce(arrival_ts > lag(arrival_ts) OVER (PARTITION BY site, zone ORDER BY arrival_ts, seq) + INTERVAL 60 SECOND, true) AS fresh
    FROM alerts
), incidents AS (
    SELECT *, sum(fresh::INT) OVER (PARTITION BY site, zone ORDER BY arrival_ts, seq) AS incident FROM starts
)
SELECT arg_min(seq, (arrival_ts, seq)) AS first_seq, site, zone, min(arrival_ts) AS started_at, max(arrival_ts) AS ended_at,
       count(*) AS alerts, count(DISTINCT id) AS sensors, max(jump) AS largest_jump
FROM incidents GROUP BY site, zone, incident
"""

SENSOR_DRIFT_SQL = VALID_READINGS_SQL + """, hourly AS (
    SELECT r.id, s.site, floor(timestamp / 3600) AS hour, quantile_disc(temperature, 0.5) AS own
    FROM readings r JOIN sensors s ON s.sensor_id = r.id WHERE s.site IS NOT NULL GROUP BY 1, 2, 3
), usual AS (
    SELECT site, hour, quantile_disc(own, 0.5) AS usual FROM hourly GROUP BY site, hour HAVING count(*) >= 3
)
SELECT id, site, count(*) AS hours, quantile_disc(own - usual, 0.5) AS drift, max(abs(own - usual)) AS largest_deviation
FROM hourly JOIN usual USING (site, hour) GROUP BY id, site
"""

SENSOR_REGISTRY_CHECK_SQL = TRIMMED_READINGS_SQL + """, gaps AS (
    SELECT id, timestamp, timestamp - lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp) AS gap FROM readings
), heard AS (
    SELECT id, count(*) AS n, max(timestamp) AS last_timestamp, max(gap) AS longest_gap FROM gaps GROUP BY id
)
SELECT coalesce(h.id, s.sensor_id) AS id,
       CASE WHEN h.id IS NULL THEN 'silent' WHEN s.sensor_id IS NULL THEN 'unregistered' ELSE 'reporting' END AS status,
       s.site, coalesce(h.n, 0) AS readings, h.last_timestamp, h.longest_gap
FROM heard h FULL JOIN sensors s ON s.sensor_id = h.id
"""
