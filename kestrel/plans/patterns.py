"""Event-pattern jobs over the device event log.

Events of a device are ordered by (event_ts, event_id); names compare
exactly, and resent copies are events of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import patterns as P
from kestrel.operators.next_greater import first_greater_later
from kestrel.sinks.files import stored_outputs
from kestrel.sources.tables import read_table

KEY, ID, TS = "device_id", "event_id", "event_ts"
ORDER = (TS, ID)


def device_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The device event log: event_id, device_id, event_ts, name, kind, temp."""
    return read_table(spark, base_dir, "device_events", ["event_id", "device_id", "event_ts", "name", "kind", "temp"])


def _named(name: str):
    return F.col("name") == F.lit(name)


def pattern_start_next_followed_by(spark: SparkSession, base_dir: str, device: int = 42,
                                   min_temp: float = 10.0) -> DataFrame:
    """A device-42 event, strictly next a 'sub' event of at least 10 degrees, then later an 'end'."""
    ev = device_events(spark, base_dir).where(F.col(KEY) == F.lit(device))
    warm_sub = (F.col("kind") == "sub") & F.col("temp").isNotNull() & ~F.isnan("temp") & \
        (F.col("temp") >= F.lit(min_temp))
    pattern = (P.Pattern.begin("start", F.lit(True))
               .next("middle", warm_sub)
               .followed_by("end", _named("end")))
    return P.match_chain(ev, pattern, KEY, ORDER, ID, TS).select(KEY, "start_id", "middle_id", "end_id")


def pattern_not_next(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 'fault' whose immediately next event of the device is not a 'reset'."""
    ev = device_events(spark, base_dir)
    nxt = P.running_aggregates(ev, [KEY], ORDER, [P.Running("_next", "last", F.struct(ID, "name"))],
                               include_current=False, reverse=True)
    hits = nxt.where(_named("fault") & F.col("_next").isNotNull() & (F.col("_next.name") != "reset"))
    return hits.select(KEY, F.col(ID).alias("fault_id"), F.col(f"_next.{ID}").alias("next_id"),
                       F.col("_next.name").alias("next_name"))


def pattern_not_followed_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 'start' followed later by an 'end' with no 'fault' in between."""
    pattern = (P.Pattern.begin("start", _named("start"))
               .not_followed_by("fault", _named("fault"))
               .followed_by("end", _named("end")))
    return P.match_chain(device_events(spark, base_dir), pattern, KEY, ORDER, ID, TS).select(
        KEY, "start_id", "end_id")


def heating_cycles_per_run(spark: SparkSession, base_dir: str, seconds: float = 600) -> DataFrame:
    """Every device run from a 'start' to the next 'end', with its cycles of a 'heat' and the next 'cool'.

    A cycle takes less than ``seconds``, and cycles don't overlap. Several starts may share an end.
    """
    cycle = P.Pattern.begin("heat", _named("heat")).followed_by("cool", _named("cool")).within(seconds)
    pattern = P.Pattern.begin("start", _named("start")).repeated(cycle).followed_by("end", _named("end"))
    return P.match_chain(device_events(spark, base_dir), pattern, KEY, ORDER, ID, TS).select(
        KEY, "start_id", "end_id", F.col("repeats").alias("cycles"), F.col("first_id").alias("first_heat_id"),
        F.col("last_id").alias("last_cool_id"))


def pattern_within(spark: SparkSession, base_dir: str, seconds: float = 600) -> DataFrame:
    """A 'fault' followed by the device's next 'reset' within 10 minutes."""
    pattern = P.Pattern.begin("fault", _named("fault")).followed_by("reset", _named("reset")).within(seconds)
    m = P.match_chain(device_events(spark, base_dir), pattern, KEY, ORDER, ID, TS)
    gap = (F.unix_micros("last_time") - F.unix_micros("first_time")) / F.lit(1_000_000.0)
    return m.select(KEY, "fault_id", "reset_id", gap.alias("seconds"))


def pattern_timeouts(spark: SparkSession, base_dir: str, seconds: int = 600, folder: str | None = None) -> DataFrame:
    """Fault-then-reset within 10 minutes; unmatched faults come back as timed-out partial matches.

    Matches and timeouts are stored apart under ``folder``, which must not exist yet; by default it is in the work folder.
    """
    ev = device_events(spark, base_dir)
    looked = P.first_following(ev, KEY, ORDER, _named("reset"), [ID, TS], "_reset")
    faults = looked.where(_named("fault"))
    ok = F.col("_reset").isNotNull() & (
        F.unix_micros(F.col(f"_reset.{TS}")) - F.unix_micros(F.col(TS)) < F.lit(seconds * 1_000_000))
    return stored_outputs(faults.select(
        KEY, F.col(ID).alias("fault_id"),
        F.when(ok, F.lit("matched")).otherwise(F.lit("timeout")).alias("status"),
        F.when(ok, F.col(f"_reset.{ID}")).alias("reset_id"),
        F.when(~ok, F.col(TS) + F.make_dt_interval(secs=F.lit(seconds))).alias("expires_at")), "fault-outcomes", folder, "status")


def pattern_followed_by_any(spark: SparkSession, base_dir: str, seconds: float = 300) -> DataFrame:
    """Every 'reset' after a 'fault' of the same device within 5 minutes, all combinations."""
    pairs = P.followed_by_any(device_events(spark, base_dir), KEY, ID, TS, _named("fault"),
                              _named("reset"), seconds)
    return pairs.select(KEY, F.col("a_id").alias("fault_id"), F.col("b_id").alias("reset_id"))


def pattern_times_range(spark: SparkSession, base_dir: str, low: int = 2, high: int = 4,
                        seconds: float = 60) -> DataFrame:
    """Two to four 'heat' events of one device within 60 seconds, other events allowed between."""
    return P.times_within(device_events(spark, base_dir), KEY, ORDER, ID, TS, _named("heat"),
                          low, high, seconds)


def pattern_one_or_more_until(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 'start' then one or more 'heat' events, the loop ended by a 'cool': one match per prefix."""
    ev = device_events(spark, base_dir)
    loops = P.loop_until(ev, KEY, ORDER, ID, _named("start"), _named("heat"), _named("cool"))
    per_k = loops.where(F.col("loop_count") > 0).select(
        KEY, "start_id", "loop_offset", F.explode(F.sequence(F.lit(1), F.col("loop_count"))).alias("heats"))
    heats = P.indexed_loop_events(ev, KEY, ORDER, ID, _named("heat"))
    joined = per_k.join(heats, (per_k[KEY] == heats[KEY])
                        & (heats["loop_index"] == per_k["loop_offset"] + per_k["heats"]))
    return joined.select(per_k[KEY], "start_id", F.col("heats").cast("int").alias("heats"),
                         F.col("loop_id").alias("last_heat_id"))


def pattern_optional_greedy(spark: SparkSession, base_dir: str, min_loop: int = 2) -> DataFrame:
    """A 'start', an optional greedy loop of two or more 'heat' events, then the first later 'end'.

    The loop takes every heat between the start and the end when there are at
    least ``min_loop`` of them; otherwise it is skipped (zero heats).
    """
    ev = device_events(spark, base_dir)
    loops = P.loop_until(ev, KEY, ORDER, ID, _named("start"), _named("heat"), _named("end"))
    done = loops.where(F.col("until_id").isNotNull())
    return done.select(KEY, "start_id",
                       F.when(F.col("loop_count") >= min_loop, F.col("loop_count")).otherwise(F.lit(0))
                       .cast("int").alias("heats"),
                       F.col("until_id").alias("end_id"))


def pattern_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 'start', then the group ('heat' followed by 'cool') as one step, then a later 'end'."""
    group = P.Pattern.begin("heat", _named("heat")).followed_by("cool", _named("cool"))
    pattern = P.Pattern.begin("start", _named("start")).followed_by_group(group).followed_by("end", _named("end"))
    return P.match_chain(device_events(spark, base_dir), pattern, KEY, ORDER, ID, TS).select(
        KEY, "start_id", "heat_id", "cool_id", "end_id")


def pattern_iterative_condition(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 'start' followed by the first later 'heat' hotter than that start (condition on matched events)."""
    ev = device_events(spark, base_dir)
    hits = first_greater_later(ev, KEY, ORDER, ID, "temp", _named("start"), _named("heat"))
    found = hits.where(F.col("answer_id").isNotNull())
    return found.select(KEY, F.col("query_id").alias("start_id"), F.col("answer_id").alias("heat_id"),
                        (F.col("answer_value") - F.col("query_value")).alias("rise"))


# Reference SQL (DuckDB) for the jobs above; tests compare each job with it.
_ORDERED = """
WITH ev AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_ts, event_id) AS rn FROM device_events
)
"""

PATTERN_START_NEXT_FOLLOWED_BY_SQL = _ORDERED + """
SELECT s.device_id, s.event_id AS start_id, m.event_id AS middle_id,
       (SELECT e.event_id FROM ev e WHERE e.device_id = m.device_id AND e.rn > m.rn AND e.name = 'end'
        ORDER BY e.rn LIMIT 1) AS end_id
FROM ev s JOIN ev m ON m.device_id = s.device_id AND m.rn = s.rn + 1
WHERE s.device_id = 42 AND m.kind = 'sub' AND m.temp >= 10.0 AND NOT isnan(m.temp) AND end_id IS NOT NULL
"""

PATTERN_NOT_NEXT_SQL = _ORDERED + """
SELECT f.device_id, f.event_id AS fault_id, n.event_id AS next_id, n.name AS next_name
FROM ev f JOIN ev n ON n.device_id = f.device_id AND n.rn = f.rn + 1
WHERE f.name = 'fault' AND n.name <> 'reset'
"""

PATTERN_NOT_FOLLOWED_BY_SQL = _ORDERED + """, nx AS (
    SELECT s.device_id, s.event_id AS start_id, s.rn,
           (SELECT min(e.rn) FROM ev e WHERE e.device_id = s.device_id AND e.rn > s.rn AND e.name = 'end') AS end_rn,
           (SELECT min(e.rn) FROM ev e WHERE e.device_id = s.device_id AND e.rn > s.rn AND e.name = 'fault') AS fault_rn
    FROM ev s WHERE s.name = 'start'
)
SELECT nx.device_id, nx.start_id, e.event_id AS end_id
FROM nx JOIN ev e ON e.device_id = nx.device_id AND e.rn = nx.end_rn
WHERE nx.fault_rn IS NULL OR nx.fault_rn > nx.end_rn
"""

_FIRST_RESET = _ORDERED + """, fr AS (
    SELECT f.device_id, f.event_id AS fault_id, f.event_ts AS fault_ts,
           (SELECT min(e.rn) FROM ev e WHERE e.device_id = f.device_id AND e.rn > f.rn AND e.name = 'reset') AS r_rn
    FROM ev f WHERE f.name = 'fault'
), frr AS (
    SELECT fr.*, r.event_id AS r_id, r.event_ts AS r_ts,
           (epoch_us(r.event_ts) - epoch_us(fr.fault_ts)) / 1000000.0 AS seconds
    FROM fr LEFT JOIN ev r ON r.device_id = fr.device_id AND r.rn = fr.r_rn
)
"""

PATTERN_WITHIN_SQL = _FIRST_RESET + """
SELECT device_id, fault_id, r_id AS reset_id, seconds FROM frr WHERE r_id IS NOT NULL AND seconds < 600
"""

PATTERN_TIMEOUTS_SQL = _FIRST_RESET + """
SELECT device_id, fault_id,
       CASE WHEN r_id IS NOT NULL AND seconds < 600 THEN 'matched' ELSE 'timeout' END AS status,
       CASE WHEN r_id IS NOT NULL AND seconds < 600 THEN r_id END AS reset_id,
       CASE WHEN r_id IS NOT NULL AND seconds < 600 THEN NULL ELSE fault_ts + INTERVAL 600 SECOND END AS expires_at
FROM frr
"""

PATTERN_FOLLOWED_BY_ANY_SQL = """
SELECT f.device_id, f.event_id AS fault_id, r.event_id AS reset_id
FROM device_events f JOIN device_events r ON r.device_id = f.device_id
WHERE f.name = 'fault' AND r.name = 'reset'
  AND (r.event_ts > f.event_ts OR (r.event_ts = f.event_ts AND r.event_id > f.event_id))
  AND epoch_us(r.event_ts) - epoch_us(f.event_ts) < 300000000
"""

PATTERN_TIMES_RANGE_SQL = """
WITH h AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_ts, event_id) AS hn
    FROM device_events WHERE name = 'heat'
)
SELECT a.device_id, a.event_id AS first_id, b.event_id AS last_id, CAST(k AS INTEGER) AS events
FROM h a, range(2, 5) t(k), h b
WHERE b.device_id = a.device_id AND b.hn = a.hn + k - 1
  AND epoch_us(b.event_ts) - epoch_us(a.event_ts) < 60000000
"""

PATTERN_ONE_OR_MORE_UNTIL_SQL = _ORDERED + """, s AS (
    SELECT s.device_id, s.event_id AS start_id, s.rn,
           coalesce((SELECT min(e.rn) FROM ev e WHERE e.device_id = s.device_id AND e.rn > s.rn
                     AND e.name = 'cool'), 9223372036854775807) AS c_rn
    FROM ev s WHERE s.name = 'start'
), h AS (
    SELECT s.device_id, s.start_id, e.event_id,
           row_number() OVER (PARTITION BY s.start_id ORDER BY e.rn) AS k
    FROM s JOIN ev e ON e.device_id = s.device_id AND e.rn > s.rn AND e.rn < s.c_rn AND e.name = 'heat'
)
SELECT device_id, start_id, CAST(k AS INTEGER) AS heats, event_id AS last_heat_id FROM h
"""

PATTERN_ITERATIVE_CONDITION_SQL = _ORDERED + """, m AS (
    SELECT s.device_id, s.event_id AS start_id, s.temp AS st,
           (SELECT min(e.rn) FROM ev e WHERE e.device_id = s.device_id AND e.rn > s.rn AND e.name = 'heat'
            AND e.temp > s.temp AND NOT isnan(e.temp)) AS h_rn
    FROM ev s WHERE s.name = 'start' AND s.temp IS NOT NULL AND NOT isnan(s.temp)
)
SELECT m.device_id, m.start_id, e.event_id AS heat_id, e.temp - m.st AS rise
FROM m JOIN ev e ON e.device_id = m.device_id AND e.rn = m.h_rn
"""

HEATING_CYCLES_PER_RUN_SQL = """
WITH ev AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_ts, event_id) AS n FROM device_events
), ahead AS (
    SELECT *, min(CASE WHEN name = 'cool' THEN n END) OVER later AS cool_n, min(CASE WHEN name = 'end' THEN n END) OVER later AS end_n
    FROM ev WINDOW later AS (PARTITION BY device_id ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
), heats AS (
    SELECT h.device_id, h.n, h.event_id, h.cool_n, c.event_id AS cool_id, h.end_n
    FROM ahead h JOIN ev c ON c.device_id = h.device_id AND c.n = h.cool_n
    WHERE h.name = 'heat' AND epoch_us(c.event_ts) - epoch_us(h.event_ts) < 600000000 AND (h.end_n IS NULL OR h.cool_n < h.end_n)
), runs AS (
    SELECT s.device_id, s.n, s.event_id AS start_id, s.end_n, e.event_id AS end_id
    FROM ahead s JOIN ev e ON e.device_id = s.device_id AND e.n = s.end_n WHERE s.name = 'start'
), cycles AS (
    -- heats before the same cool make one cycle, which the first of them after the start begins
    SELECT r.device_id, r.start_id, h.cool_n, min(h.n) AS heat_n
    FROM runs r JOIN heats h ON h.device_id = r.device_id AND h.n > r.n AND h.n < r.end_n
    GROUP BY r.device_id, r.start_id, h.cool_n
), totals AS (
    SELECT device_id, start_id, count(*) AS cycles, min(heat_n) AS heat_n, max(cool_n) AS cool_n FROM cycles GROUP BY device_id, start_id
)
SELECT r.device_id, r.start_id, r.end_id, CAST(coalesce(t.cycles, 0) AS INTEGER) AS cycles,
       h.event_id AS first_heat_id, c.event_id AS last_cool_id
FROM runs r LEFT JOIN totals t ON t.device_id = r.device_id AND t.start_id = r.start_id
LEFT JOIN ev h ON h.device_id = r.device_id AND h.n = t.heat_n
LEFT JOIN ev c ON c.device_id = r.device_id AND c.n = t.cool_n
"""
