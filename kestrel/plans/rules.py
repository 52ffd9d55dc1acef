"""Trying alert rules on stored readings without pairing the two.

Every reading is counted by its place among the rules' sorted thresholds. A rule then adds up the places
beyond its own, for one sensor, one site or all of them, so nothing grows with readings times rules.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.alerts import with_previous
from kestrel.plans.inputs import VALID_READINGS_SQL, readings
from kestrel.sources.tables import read_table


def _passed(df: DataFrame, value: Column, thresholds: list[float]) -> DataFrame:
    """Add `passed`: how many of the thresholds lie below the value."""
    # the bucketizer counts thresholds up to a value, so both change their sign; adding 0.0 turns -0.0 into 0.0
    splits = [-math.inf, *sorted({-threshold + 0.0 for threshold in thresholds}), math.inf]
    placed = Bucketizer(splits=splits, inputCol="_value", outputCol="_place").transform(df.withColumn("_value", -value + F.lit(0.0)))
    return placed.withColumn("passed", F.lit(len(splits) - 2) - F.col("_place").cast("int")).drop("_value", "_place")


def alert_rule_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every version of every alert rule: the readings it covers, those it would have alerted on, and their sensors.

    The driver holds the distinct thresholds, of which there are never more than rule versions.
    """
    # a reading alerts where its value is above a limit; for rules of kind 'below', both have their sign changed
    rules = read_table(spark, base_dir, "alert_rules", ["rule_id", "version", "sensor_id", "site", "kind", "threshold"])
    signed = F.when(F.col("kind") == "below", -F.col("threshold")).otherwise(F.col("threshold"))
    known = F.col("kind").isin("above", "below", "jump") & ~F.isnan("threshold")
    rules = rules.select("rule_id", "version", "sensor_id", "site", F.when(known, F.col("kind")).otherwise("above").alias("measure"),
                         F.when(known, signed).alias("limit"))
    finite = F.abs("limit") < math.inf
    thresholds = [row[0] for row in rules.where(finite).select("limit").distinct().collect()]
    needed = F.when(F.col("limit") == -math.inf, 0).when(finite, F.col("passed") + 1)
    rules = _passed(rules.withColumn("_limit", F.when(finite, F.col("limit")).otherwise(0.0)), F.col("_limit"), thresholds).withColumn("needed", needed)
    rules = rules.withColumn("scope", F.when(F.col("sensor_id").isNotNull(), F.struct(F.lit("sensor").alias("by"), F.col("sensor_id").alias("name")))
                             .when(F.col("site").isNotNull(), F.struct(F.lit("site").alias("by"), F.col("site").alias("name")))
                             .otherwise(F.struct(F.lit("all").alias("by"), F.lit("").alias("name"))))

    values = F.explode(F.create_map(F.lit("above"), F.col("temperature"), F.lit("below"), -F.col("temperature"),
                                    F.lit("jump"), F.abs(F.col("temperature") - F.col("previous")))).alias("measure", "value")
    measured = with_previous(readings(spark, base_dir)).select("id", values)
    counts = _passed(measured, F.col("value"), thresholds).groupBy("id", "measure", "passed").agg(F.count("*").alias("n"))
    counts = counts.checkpoint()
    highest = counts.groupBy("id", "measure").agg(F.max("passed").alias("passed"), F.lit(1).alias("sensors"))
    sites = read_table(spark, base_dir, "sensors", ["sensor_id", "site"]).select(F.col("sensor_id").alias("id"), "site")
    scopes = F.array(F.struct(F.lit("sensor").alias("by"), F.col("id").alias("name")), F.struct(F.lit("site").alias("by"), F.col("site").alias("name")),
                     F.struct(F.lit("all").alias("by"), F.lit("").alias("name")))
    placed = counts.join(highest, ["id", "measure", "passed"], "left").join(sites, "id", "left").withColumn("scope", F.explode(scopes))
    totals = placed.groupBy("scope", "measure", "passed").agg(F.sum("n").alias("n"), F.sum("sensors").alias("sensors"))

    tried = rules.drop("passed").join(totals, ["scope", "measure"], "left")
    alerts = F.col("passed") >= F.col("needed")
    return tried.groupBy("rule_id", "version").agg(
        *[F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name) for name, value in (
            ("covered", F.col("n")), ("alerts", F.when(alerts, F.col("n"))), ("sensors", F.when(alerts, F.col("sensors"))))])


ALERT_RULE_BACKTEST_SQL = VALID_READINGS_SQL + """, prev AS (
    SELECT r.*, coalesce(lag(temperature) OVER (PARTITION BY id ORDER BY seq), 0.0) AS previous FROM readings r
), placed AS (
    SELECT p.*, s.site FROM prev p LEFT JOIN sensors s ON s.sensor_id = p.id
), tried AS (
    SELECT a.rule_id, a.version, p.id, p.seq,
           NOT isnan(a.threshold) AND ((a.kind = 'above' AND p.temperature > a.threshold)
               OR (a.kind = 'below' AND p.temperature < a.threshold)
               OR (a.kind = 'jump' AND abs(p.temperature - p.previous) > a.threshold)) AS alerts
    FROM alert_rules a JOIN placed p
      ON a.sensor_id = p.id OR (a.sensor_id IS NULL AND (a.site = p.site OR a.site IS NULL))
), totals AS (
    SELECT rule_id, version, count(*) AS covered, count(*) FILTER (WHERE alerts) AS alerts,
           count(DISTINCT CASE WHEN alerts THEN id END) AS sensors
    FROM tried GROUP BY rule_id, version
)
SELECT a.rule_id, a.version, coalesce(t.covered, 0) AS covered, coalesce(t.alerts, 0) AS alerts, coalesce(t.sensors, 0) AS sensors
FROM alert_rules a LEFT JOIN totals t ON t.rule_id = a.rule_id AND t.version = a.version
"""
