"""Per-sensor stateful jobs: rolling aggregates, routes, alerts, count windows and lookups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.numeric import double_to_jvm_text
from kestrel.operators import routing
from kestrel.operators.alerts import jump_alerts, with_previous
from kestrel.operators.joins import applicable_rules, as_of_latest, interval_join, latest_versions
from kestrel.operators.ordered import neighbours
from kestrel.operators.rolling import rolling_reduce as rolling_reduce_op
from kestrel.operators.rolling import rolling_sum as rolling_sum_op
from kestrel.operators.rolling import running_count
from kestrel.operators.timers import rise_timer_alerts
from kestrel.operators.state import (
    command_state_partials,
    command_state_view,
    last_values,
    merge_command_states,
    upsert_latest,
)
from kestrel.plans.inputs import VALID_READINGS_SQL, readings
from kestrel.session import work_dir
from kestrel.sinks.kv import HashClient, upsert_hash, upsert_hash_table
from kestrel.sinks.tables import merge_into
from kestrel.sources.tables import read_table

#: Partitions of the tables that rows are merged into by key.
TABLE_PARTS = 16


def rolling_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading: the sensor's max timestamp and min temperature so far."""
    return rolling_reduce_op(readings(spark, base_dir)).select(
        "seq", "id", "max_timestamp", "min_temperature")


def rolling_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading: running temperature sum, with the sensor's first timestamp."""
    return rolling_sum_op(readings(spark, base_dir)).select(
        "seq", "id", F.col("first_timestamp").alias("timestamp"), "temperature_sum")


def _routed(spark: SparkSession, base_dir: str, threshold: float) -> DataFrame:
    return routing.high_low_routes(rolling_reduce_op(readings(spark, base_dir)), "min_temperature",
                                   threshold)


def select_high_routes(spark: SparkSession, base_dir: str, names: Sequence[str] = ("high",),
                       threshold: float = 30.0) -> DataFrame:
    """Rolling minima routed high (above 30) or low; keep the routes in ``names``."""
    return routing.select_routes(_routed(spark, base_dir, threshold), names).select(
        "seq", "id", "max_timestamp", "min_temperature")


def rolling_route_merge(spark: SparkSession, base_dir: str, threshold: float = 30.0) -> DataFrame:
    """Route rolling minima high/low, then co-map both routes into one warning/normal output."""
    routed = _routed(spark, base_dir, threshold)
    high = routing.select_routes(routed, [routing.HIGH])
    low = routing.select_routes(routed, [routing.LOW])
    return routing.comap_warning_normal(high, low, "min_temperature")


def rolling_route_union(spark: SparkSession, base_dir: str, threshold: float = 30.0) -> DataFrame:
    """The plain union of the high and low routes: every rolling row with its route."""
    routed = _routed(spark, base_dir, threshold)
    high = routing.select_routes(routed, [routing.HIGH]).withColumn("route", F.lit(routing.HIGH))
    low = routing.select_routes(routed, [routing.LOW]).withColumn("route", F.lit(routing.LOW))
    cols = ["seq", "id", "max_timestamp", "min_temperature", "route"]
    return high.select(*cols).unionByName(low.select(*cols))


def jump_alert(spark: SparkSession, base_dir: str, threshold: float = 10.0) -> DataFrame:
    """Readings whose temperature moved more than 10 degrees from the sensor's previous one."""
    return jump_alerts(readings(spark, base_dir), threshold).select("seq", "id", "previous", "temperature")


def current_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest version of every alert rule."""
    return latest_versions(read_table(spark, base_dir, "alert_rules"), "rule_id", "version")


def rule_threshold_jump_alert(spark: SparkSession, base_dir: str, default: float = 10.0) -> DataFrame:
    """Jump alerts whose threshold comes from the sensor's current jump rule (default 10)."""
    r = readings(spark, base_dir)
    rules = current_rules(spark, base_dir).where(F.col("enabled") & (F.col("kind") == "jump"))
    sensors = read_table(spark, base_dir, "sensors", ["sensor_id", "site"])
    ids = r.select("id").distinct()
    matched = applicable_rules(ids, sensors, rules.select("rule_id", "sensor_id", "site", "threshold"))
    # One rule per id: the most specific level, then the smallest rule id.
    chosen = matched.groupBy("id").agg(F.min(F.struct("level", "rule_id", "threshold")).alias("r")).select(
        "id", F.col("r.rule_id").alias("rule_id"), F.col("r.threshold").alias("threshold"))
    with_rule = r.join(chosen, "id", "left").withColumn(
        "threshold", F.coalesce(F.col("threshold"), F.lit(default)))
    alerts = jump_alerts(with_rule, F.col("threshold"))
    return alerts.select("seq", "id", "rule_id", "threshold", "previous", "temperature")


def muted_jump_alerts(spark: SparkSession, base_dir: str, threshold: float = 10.0) -> DataFrame:
    """Jump alerts, suppressed while the latest mute/unmute command at arrival was 'mute'."""
    r = with_previous(readings(spark, base_dir, keep=("seq", "arrival_ts")))
    cmds = read_table(spark, base_dir, "control_events", ["cmd_id", "sensor_id", "issued_at", "kind"]) \
        .where(F.col("kind").isin("mute", "unmute")).withColumnRenamed("sensor_id", "id")
    state = as_of_latest(r, cmds, "id", "arrival_ts", "issued_at", "seq", "cmd_id",
                         F.col("kind") == "mute", "muted")
    alerts = state.where(~F.coalesce(F.col("muted"), F.lit(False))
                         & (F.abs(F.col("temperature") - F.col("previous")) > F.lit(threshold)))
    return alerts.select("seq", "id", "previous", "temperature")


def keyed_last_n_state(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Each reading with the sensor's last ``n`` temperatures, oldest first."""
    return last_values(readings(spark, base_dir), "id", ["seq"], "temperature", n,
                       "last_temperatures").select("seq", "id", "last_temperatures")


def count_window_tumbling(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """Per sensor, blocks of ``size`` consecutive readings: max timestamp and min temperature."""
    numbered = running_count(readings(spark, base_dir), ["id"], ["seq"], "_n")
    blocks = numbered.withColumn("block", ((F.col("_n") - 1) / F.lit(size)).cast("bigint"))
    agg = blocks.groupBy("id", "block").agg(
        F.count(F.lit(1)).alias("_size"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.max("timestamp").alias("max_timestamp"), F.min("temperature").alias("min_temperature"))
    return agg.where(F.col("_size") == size).drop("_size")


def count_window_sliding(spark: SparkSession, base_dir: str, size: int = 5, every: int = 2) -> DataFrame:
    """Every ``every``-th reading of a sensor: min temperature over its last ``size`` readings."""
    r = readings(spark, base_dir)
    numbered = running_count(r, ["id"], ["seq"], "_n")
    with_prev = neighbours(numbered, ["id"], ["seq"], F.col("temperature"), size - 1, "_prev")
    due = with_prev.where(F.col("_n") % every == 0)
    return due.select("seq", "id", F.least(F.col("_n"), F.lit(size)).cast("bigint").alias("readings"),
                      F.array_min(F.concat(F.array("temperature"), F.col("_prev"))).alias("min_temperature"))


def kind_count_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device, each event with the running count of its exact name so far."""
    ev = read_table(spark, base_dir, "device_events", ["event_id", "device_id", "event_ts", "name"])
    return running_count(ev, ["device_id", "name"], ["event_ts", "event_id"], "name_count").select(
        "event_id", "device_id", "name", "name_count")


def co_process_latest_setpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading with the latest setpoint issued for its sensor by its arrival time."""
    r = readings(spark, base_dir, keep=("seq", "arrival_ts"))
    sp = (read_table(spark, base_dir, "control_events", ["cmd_id", "sensor_id", "issued_at", "kind", "value"])
          .where((F.col("kind") == "setpoint") & F.col("value").isNotNull())
          .withColumnRenamed("sensor_id", "id"))
    out = as_of_latest(r, sp, "id", "arrival_ts", "issued_at", "seq", "cmd_id", F.col("value"), "setpoint")
    return out.select("seq", "id", "temperature", "setpoint",
                      (F.col("temperature") - F.col("setpoint")).alias("deviation"))


def interval_join_calibration(spark: SparkSession, base_dir: str, bound_seconds: int = 60) -> DataFrame:
    """Every (reading, calibration command) pair of a sensor within 60 s of each other."""
    r = readings(spark, base_dir)
    cal = (read_table(spark, base_dir, "control_events", ["cmd_id", "sensor_id", "issued_at", "kind", "value"])
           .where(F.col("kind") == "calibrate")
           .dropDuplicates(["cmd_id"])
           .select("cmd_id", "sensor_id", "issued_at", F.col("value").alias("offset")))
    bound = bound_seconds * 1_000_000
    pairs = interval_join(r, cal, "id", "sensor_id", F.try_multiply(F.col("timestamp"), F.lit(1_000_000)),
                          F.unix_micros(F.col("issued_at")), -bound, bound)
    return pairs.select("seq", "cmd_id", "id", "temperature", "offset",
                        (F.col("temperature") + F.col("offset")).alias("calibrated"))


def broadcast_rule_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading and current above/below rule it breaks (sensor, site or global rules)."""
    r = readings(spark, base_dir)
    rules = current_rules(spark, base_dir).where(F.col("enabled") & F.col("kind").isin("above", "below"))
    sensors = read_table(spark, base_dir, "sensors", ["sensor_id", "site"])
    per_id = applicable_rules(r.select("id").distinct(), sensors,
                              rules.select("rule_id", "sensor_id", "site", "kind", "threshold"))
    per_id = per_id.select("id", "rule_id", "kind", "threshold")
    hits = r.join(per_id, "id")
    broken = ((F.col("kind") == "above") & (F.col("temperature") > F.col("threshold"))) | \
        ((F.col("kind") == "below") & (F.col("temperature") < F.col("threshold")))
    return hits.where(broken).select("seq", "id", "rule_id", "kind", "threshold", "temperature")


def latest_temperature_hash(spark: SparkSession, base_dir: str, hash_name: str = "sensor_temp", table: str | None = None,
                            client: Callable[[], HashClient] | None = None) -> DataFrame:
    """Upsert the latest temperature of every sensor, as JVM text, into a key-value hash and return its rows.

    ``client`` makes a client of the external store that holds the hash. Without one it is a table, at ``table``
    or in the work folder. Running it again leaves the same contents.
    """
    latest = readings(spark, base_dir).groupBy("id").agg(F.max_by("temperature", "seq").alias("t"))
    rows = latest.select(F.lit(hash_name).alias("hash"), F.col("id").alias("field"), double_to_jvm_text(F.col("t")).alias("value"))
    if client is None:
        return upsert_hash_table(rows, table or f"{work_dir(spark, 'hash')}/table").where(F.col("hash") == hash_name)
    rows = rows.checkpoint()
    upsert_hash(rows, client)
    return rows


def rising_alert(spark: SparkSession, base_dir: str, delay: int = 10) -> DataFrame:
    """Alert when a sensor's temperature keeps rising for 10 s of event time without a fall."""
    return rise_timer_alerts(readings(spark, base_dir), delay, cancel_on_fall=True)


def rising_alert_as_written(spark: SparkSession, base_dir: str, delay: int = 10) -> DataFrame:
    """The rise alert whose timer, once armed, is never cancelled: every rise with no timer
    pending arms one, and each fires 10 s later."""
    return rise_timer_alerts(readings(spark, base_dir), delay, cancel_on_fall=False)


def rule_versions_upsert(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Merge alert-rule versions into the current-rules table at ``table``, which keeps each rule's newest version.

    Without a place for it, the table is created in the work folder.
    """
    table = table or f"{work_dir(spark, 'current-rules')}/table"
    versions = read_table(spark, base_dir, "alert_rules")
    return merge_into(versions, table, F.pmod(F.xxhash64("rule_id"), F.lit(TABLE_PARTS)),
                      lambda stored, rows: upsert_latest(stored, rows, "rule_id", "version"))


def sensor_state_upsert(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Merge commands into the per-sensor state table at ``table``: setpoint, calibration, mute flag, last update.

    Without a place for it, the table is created in the work folder. It keeps when each value was set, so
    commands can come in any order and more than once.
    """
    table = table or f"{work_dir(spark, 'sensor-state')}/table"
    cmds = read_table(spark, base_dir, "control_events", ["cmd_id", "sensor_id", "issued_at", "kind", "value"])
    return command_state_view(merge_into(command_state_partials(cmds), table, F.pmod(F.xxhash64("sensor_id"), F.lit(TABLE_PARTS)),
                                         merge_command_states))


# Reference SQL (DuckDB) for the jobs above; tests compare each job with it.
ROLLING_REDUCE_SQL = VALID_READINGS_SQL + """
SELECT seq, id, max(timestamp) OVER w AS max_timestamp, min(temperature) OVER w AS min_temperature
FROM readings WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ROLLING_SUM_SQL = VALID_READINGS_SQL + """
SELECT seq, id, first(timestamp) OVER w AS timestamp, sum(temperature) OVER w AS temperature_sum
FROM readings WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_ROLLING = """, rolling AS (
    SELECT seq, id, max(timestamp) OVER w AS max_timestamp, min(temperature) OVER w AS min_temperature
    FROM readings WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""

SELECT_HIGH_ROUTES_SQL = VALID_READINGS_SQL + _ROLLING + """
SELECT seq, id, max_timestamp, min_temperature FROM rolling WHERE min_temperature > 30
"""

ROLLING_ROUTE_MERGE_SQL = VALID_READINGS_SQL + _ROLLING + """
SELECT seq, id, CASE WHEN min_temperature > 30 THEN min_temperature END AS temperature,
       CASE WHEN min_temperature > 30 THEN 'high temperature warnning' ELSE 'normal' END AS status
FROM rolling
"""

_PREVIOUS = """, prev AS (
    SELECT *, coalesce(lag(temperature) OVER (PARTITION BY id ORDER BY seq), 0.0) AS previous FROM readings
)
"""

JUMP_ALERT_SQL = VALID_READINGS_SQL + _PREVIOUS + """
SELECT seq, id, previous, temperature FROM prev WHERE abs(temperature - previous) > 10.0
"""

RULE_THRESHOLD_JUMP_ALERT_SQL = VALID_READINGS_SQL + _PREVIOUS + """, cur AS (
    SELECT * FROM alert_rules QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY version DESC) = 1
), jr AS (SELECT * FROM cur WHERE enabled AND kind = 'jump'),
ids AS (SELECT DISTINCT p.id, s.site FROM prev p LEFT JOIN sensors s ON s.sensor_id = p.id),
cand AS (
    SELECT ids.id, 0 AS level, jr.rule_id, jr.threshold FROM ids JOIN jr ON jr.sensor_id = ids.id
    UNION ALL
    SELECT ids.id, 1, jr.rule_id, jr.threshold FROM ids JOIN jr ON jr.sensor_id IS NULL AND jr.site = ids.site
    UNION ALL
    SELECT ids.id, 2, jr.rule_id, jr.threshold FROM ids, jr WHERE jr.sensor_id IS NULL AND jr.site IS NULL
), chosen AS (
    SELECT id, rule_id, threshold FROM cand
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY level, rule_id) = 1
)
SELECT p.seq, p.id, c.rule_id, coalesce(c.threshold, 10.0) AS threshold, p.previous, p.temperature
FROM prev p LEFT JOIN chosen c USING (id)
WHERE abs(p.temperature - p.previous) > coalesce(c.threshold, 10.0)
"""

MUTED_JUMP_ALERTS_SQL = VALID_READINGS_SQL + _PREVIOUS + """, mutes AS (
    SELECT sensor_id, issued_at, cmd_id, kind FROM control_events WHERE kind IN ('mute', 'unmute')
), state AS (
    SELECT p.seq, (SELECT m.kind FROM mutes m WHERE m.sensor_id = p.id AND m.issued_at <= p.arrival_ts
                   ORDER BY m.issued_at DESC, m.cmd_id DESC LIMIT 1) AS last_kind
    FROM prev p
)
SELECT p.seq, p.id, p.previous, p.temperature
FROM prev p JOIN state s USING (seq)
WHERE coalesce(s.last_kind, 'unmute') <> 'mute' AND abs(p.temperature - p.previous) > 10.0
"""

KEYED_LAST_N_STATE_SQL = VALID_READINGS_SQL + """
SELECT seq, id, list(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
       AS last_temperatures
FROM readings
"""

COUNT_WINDOW_TUMBLING_SQL = VALID_READINGS_SQL + """, numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY id ORDER BY seq) - 1) // 5 AS block FROM readings
)
SELECT id, block, min(seq) AS first_seq, max(seq) AS last_seq, max(timestamp) AS max_timestamp,
       min(temperature) AS min_temperature
FROM numbered GROUP BY id, block HAVING count(*) = 5
"""

COUNT_WINDOW_SLIDING_SQL = VALID_READINGS_SQL + """, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS n,
           min(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS m
    FROM readings
)
SELECT seq, id, least(n, 5) AS readings, m AS min_temperature FROM numbered WHERE n % 2 = 0
"""

KIND_COUNT_STATE_SQL = """
SELECT event_id, device_id, name,
       count(*) OVER (PARTITION BY device_id, name ORDER BY event_ts, event_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS name_count
FROM device_events
"""

CO_PROCESS_LATEST_SETPOINT_SQL = VALID_READINGS_SQL + """, sp AS (
    SELECT DISTINCT cmd_id, sensor_id, issued_at, value FROM control_events
    WHERE kind = 'setpoint' AND value IS NOT NULL
), joined AS (
    SELECT r.seq, r.id, r.temperature,
           (SELECT s.value FROM sp s WHERE s.sensor_id = r.id AND s.issued_at <= r.arrival_ts
            ORDER BY s.issued_at DESC, s.cmd_id DESC LIMIT 1) AS setpoint
    FROM readings r
)
SELECT seq, id, temperature, setpoint, temperature - setpoint AS deviation FROM joined
"""

INTERVAL_JOIN_CALIBRATION_SQL = VALID_READINGS_SQL + """, cal AS (
    SELECT DISTINCT cmd_id, sensor_id, issued_at, value FROM control_events WHERE kind = 'calibrate'
)
SELECT r.seq, c.cmd_id, r.id, r.temperature, c.value AS offset, r.temperature + c.value AS calibrated
FROM readings r JOIN cal c ON c.sensor_id = r.id
 AND r.timestamp * 1000000 BETWEEN epoch_us(c.issued_at) - 60000000 AND epoch_us(c.issued_at) + 60000000
"""

BROADCAST_RULE_MATCH_SQL = VALID_READINGS_SQL + """, cur AS (
    SELECT * FROM alert_rules QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY version DESC) = 1
), ar AS (SELECT * FROM cur WHERE enabled AND kind IN ('above', 'below')),
rs AS (SELECT r.*, s.site AS rsite FROM readings r LEFT JOIN sensors s ON s.sensor_id = r.id)
SELECT rs.seq, rs.id, ar.rule_id, ar.kind, ar.threshold, rs.temperature
FROM rs JOIN ar ON (ar.sensor_id = rs.id)
                OR (ar.sensor_id IS NULL AND ar.site = rs.rsite)
                OR (ar.sensor_id IS NULL AND ar.site IS NULL)
WHERE (ar.kind = 'above' AND rs.temperature > ar.threshold)
   OR (ar.kind = 'below' AND rs.temperature < ar.threshold)
"""

RULE_VERSIONS_UPSERT_SQL = """
SELECT rule_id, version, sensor_id, site, kind, threshold, enabled, updated_at FROM alert_rules
QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY version DESC) = 1
"""

SENSOR_STATE_UPSERT_SQL = """
WITH c AS (SELECT DISTINCT * FROM control_events WHERE kind IN ('setpoint', 'calibrate', 'mute', 'unmute'))
SELECT sensor_id,
       arg_max(value, (issued_at, cmd_id)) FILTER (WHERE kind = 'setpoint' AND value IS NOT NULL) AS setpoint,
       arg_max(value, (issued_at, cmd_id)) FILTER (WHERE kind = 'calibrate' AND value IS NOT NULL) AS calibration,
       coalesce(arg_max(kind = 'mute', (issued_at, cmd_id)) FILTER (WHERE kind IN ('mute', 'unmute')), false)
           AS muted,
       max(issued_at) AS updated_at
FROM c GROUP BY sensor_id
"""

LATEST_TEMPERATURE_HASH_SQL = VALID_READINGS_SQL + """
SELECT 'sensor_temp' AS hash, id AS field, CAST(arg_max(temperature, seq) AS VARCHAR) AS value
FROM readings GROUP BY id
"""

_RISE_WALK = VALID_READINGS_SQL + """, r AS (
    SELECT id, timestamp, temperature,
           row_number() OVER (PARTITION BY id ORDER BY timestamp, seq) AS rn FROM readings
), walk AS (
    SELECT id, 0 AS rn, CAST(0.0 AS DOUBLE) AS last, CAST(NULL AS BIGINT) AS timer, CAST(NULL AS BIGINT) AS alert
    FROM (SELECT DISTINCT id FROM r)
    UNION ALL
    SELECT w.id, x.rn, x.temperature,
           CASE WHEN x.temperature > w.last
                     AND (w.timer IS NULL OR w.timer <= x.timestamp) THEN x.timestamp + 10
                WHEN w.timer IS NOT NULL AND w.timer <= x.timestamp THEN NULL
                CANCEL_ON_FALL
                ELSE w.timer END,
           CASE WHEN w.timer IS NOT NULL AND w.timer <= x.timestamp THEN w.timer END
    FROM walk w JOIN r x ON x.id = w.id AND x.rn = w.rn + 1
), finals AS (
    SELECT id, timer FROM walk QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn DESC) = 1
)
SELECT id, alert AS alert_time FROM walk WHERE alert IS NOT NULL
UNION ALL
SELECT id, timer FROM finals WHERE timer IS NOT NULL AND timer <= (SELECT max(timestamp) FROM readings)
"""

RISING_ALERT_SQL = _RISE_WALK.replace("WITH _split AS", "WITH RECURSIVE _split AS").replace(
    "CANCEL_ON_FALL", "WHEN x.temperature < w.last THEN NULL")

RISING_ALERT_AS_WRITTEN_SQL = _RISE_WALK.replace("WITH _split AS", "WITH RECURSIVE _split AS").replace(
    "CANCEL_ON_FALL", "")

ROLLING_ROUTE_UNION_SQL = VALID_READINGS_SQL + _ROLLING + """
SELECT seq, id, max_timestamp, min_temperature, CASE WHEN min_temperature > 30 THEN 'high' ELSE 'low' END AS route
FROM rolling
"""
