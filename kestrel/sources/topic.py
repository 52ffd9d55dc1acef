"""Message-queue topic records: decoding, redelivery removal and reading typed readings.

Records have the shape Spark's Kafka source produces (key, value, topic,
partition, offset, timestamp, timestampType), whether they come from a live
broker or from a stored copy of a topic. A record is identified by
(topic, partition, offset); a redelivered record repeats that identity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.epoch import floor_div
from kestrel.functions.numeric import decimal_text_to_double, long_text_to_long
from kestrel.functions.text import jvm_trim

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z.
MIN_TIMESTAMP_MILLIS = -62135596800000
MAX_TIMESTAMP_MILLIS = 253402300799999


def utf8_text(c: Column | str) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD; null stays null."""
    b = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(b.cast("string"))


def strict_utf8_text(c: Column | str) -> Column:
    """Bytes decoded as UTF-8, or null when they are not valid UTF-8."""
    b = F.col(c) if isinstance(c, str) else c
    s = b.cast("string")
    return F.when(F.is_valid_utf8(s), s)


def topic_records(raw: DataFrame, topic: str = "sensor") -> DataFrame:
    """Records of one topic (exact name), one per (partition, offset), redeliveries removed."""
    return raw.where(F.col("topic") == topic).dropDuplicates(["partition", "offset"])


def decoded_records(records: DataFrame) -> DataFrame:
    """partition, offset, timestamp, key and value decoded as UTF-8 text (lenient)."""
    return records.select("partition", "offset", "timestamp",
                          utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def topic_reading_fields(value_text: Column) -> tuple[Column, Column, Column]:
    """(id, epoch_ms, temperature) of an ``id,epoch ms,temperature`` value; null when invalid."""
    parts = F.split(value_text, ",", 4)
    ms = long_text_to_long(F.get(parts, 1))
    temp = decimal_text_to_double(jvm_trim(F.get(parts, 2)))
    ok = ms.isNotNull() & temp.isNotNull()
    return F.when(ok, F.get(parts, 0)), F.when(ok, ms), F.when(ok, temp)


def millis_to_timestamp(ms: Column) -> Column:
    """UTC instant of epoch milliseconds; null outside the timestamp type's range."""
    ok = (ms >= F.lit(MIN_TIMESTAMP_MILLIS)) & (ms <= F.lit(MAX_TIMESTAMP_MILLIS))
    return F.when(ok, F.timestamp_millis(ms))


def topic_readings(records: DataFrame, strict: bool = False) -> DataFrame:
    """Typed readings of topic records: partition, offset, id, epoch_ms, seconds, temperature,
    event_time and broker_time; invalid values are left out.

    With ``strict`` a value must be valid UTF-8; otherwise invalid sequences
    are replaced before parsing.
    """
    from kestrel.operators.parse import filter_parsed, with_fields

    text = strict_utf8_text("value") if strict else utf8_text("value")
    decoded = records.select("partition", "offset", text.alias("_text"), F.col("timestamp").alias("broker_time"))
    typed = with_fields(decoded, "_text", names=("id", "epoch_ms", "temperature"))
    typed = filter_parsed(typed, F.col("epoch_ms").isNotNull()).select(
        "partition", "offset", "id", "epoch_ms", "temperature", "broker_time")
    return typed.withColumns({
        "seconds": floor_div(F.col("epoch_ms"), 1000),
        "event_time": millis_to_timestamp(F.col("epoch_ms")),
    })


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str = "sensor",
                       group_id: str = "kestrel-sensor", starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to a live topic with Spark's Kafka source (needs the Kafka connector on the classpath).

    Offsets are tracked in the query's checkpoint, so a restarted query
    resumes where it stopped; ``group_id`` names the consumer group.
    """
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("kafka.group.id", group_id)
            .option("startingOffsets", starting_offsets)
            .load())
