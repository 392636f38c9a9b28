"""Decoding broker messages into typed ad events, and quarantining the rest.

Messages arrive from two topics, ``clicks`` and ``displays``, as rows of
``msg_key, msg_value (binary JSON), topic, kafka_partition, kafka_offset,
broker_time, time_type`` (the columns of Spark's Kafka source, renamed). The
payload's ``eventType`` is the truth; the topic does not decide the type.

Decoding rules (one declared schema for batch and streaming):

* the value must be valid UTF-8 holding a JSON object; only its top-level fields
  ``eventType``, ``uid``, ``ip``, ``impressionId`` and ``timestamp`` are read and
  all five must be present and not JSON null; ``ua`` is read where it is given and
  other fields are skipped unparsed;
* text fields are kept exactly; a JSON number in a text field becomes its text;
* ``timestamp`` is a JSON number or a string holding one, truncated toward zero,
  and must lie in 0..253402300799 (year 9999), the range a timestamp can hold.

A rejected message keeps its raw bytes and the first failing reason:
``not_json``, ``missing_field`` or ``bad_timestamp``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPICS = ("clicks", "displays")
MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]
MAX_EPOCH_SECOND = 253402300799

# Every payload field is read as text; numbers keep their JSON text.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("eventType", T.StringType()),
    T.StructField("uid", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("impressionId", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("ua", T.StringType()),
])

STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

EVENT_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "broker_time",
                 "event_type", "uid", "ip", "impression_id", "ts_sec", "event_time"]
REJECT_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "broker_time", "reason", "raw_value"]


def parse_epoch_seconds(text: Column) -> Column:
    """Epoch seconds from numeric text, truncated toward zero; null if not a number
    or outside 0..253402300799."""
    d = text.try_cast(T.DecimalType(38, 18))
    in_range = (d > F.lit(-1)) & (d < F.lit(MAX_EPOCH_SECOND + 1))
    return F.when(in_range, d.cast("long"))


def decode_payloads(df: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Add the event columns and ``reason`` (null when accepted) to rows of binary JSON."""
    raw = F.col(value_col)
    text = raw.cast("string")
    # Read as the only element of an array: text after the object, or a second one, is then an error.
    # The parser takes single quotes and bare NaN unless told not to.
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(PAYLOAD_SCHEMA), STRICT_JSON)
    staged = df.withColumn("_a", parsed).withColumn("_p", F.get("_a", F.lit(0))).withColumn(
        "_bad_json",
        raw.isNull() | ~F.coalesce(F.is_valid_utf8(text), F.lit(False)) | ~text.rlike(r"(?s)^\s*\{.*\}\s*$")
        | F.col("_p").isNull() | (F.size("_a") != 1),
    )
    p = F.col("_p")
    missing = (p["eventType"].isNull() | p["uid"].isNull() | p["ip"].isNull()
               | p["impressionId"].isNull() | p["timestamp"].isNull())
    ts = parse_epoch_seconds(p["timestamp"])
    reason = (F.when(F.col("_bad_json"), F.lit("not_json"))
              .when(missing, F.lit("missing_field"))
              .when(ts.isNull(), F.lit("bad_timestamp")))
    out = staged.select(
        "*",
        p["eventType"].alias("event_type"), p["uid"].alias("uid"), p["ip"].alias("ip"),
        p["impressionId"].alias("impression_id"), ts.alias("ts_sec"), p["ua"].alias("ua"), reason.alias("reason"),
    ).drop("_a", "_p", "_bad_json")
    return out.withColumn("event_time", F.timestamp_seconds("ts_sec"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Accepted messages as typed events, one row per (topic, partition, offset).

    Decoding runs before de-duplication, so the shuffle that removes redelivered
    copies carries the small decoded columns, not the multi-KB raw payloads.
    Producer retries (same bytes under a new offset) stay separate rows.
    """
    decoded = decode_payloads(messages.where(F.col("topic").isin(*TOPICS)))
    return decoded.where(F.col("reason").isNull()).select(*EVENT_COLUMNS).dropDuplicates(MESSAGE_KEY)


def reject_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, with the first failing reason and the raw value."""
    decoded = decode_payloads(messages.where(F.col("topic").isin(*TOPICS)))
    rejected = decoded.where(F.col("reason").isNotNull()).select(
        "topic", "kafka_partition", "kafka_offset", "broker_time", "reason",
        F.col("msg_value").alias("raw_value"))
    return rejected.dropDuplicates(MESSAGE_KEY)


def topic_event_mix(events: DataFrame) -> DataFrame:
    """Decoded events per (topic, payload event type); off-diagonal rows are misrouted."""
    return events.groupBy("topic", "event_type").agg(F.count(F.lit(1)).alias("messages"))


def read_topics(spark: SparkSession, bootstrap_servers: str, topics=TOPICS,
                starting_offsets: str = "earliest", **options) -> DataFrame:
    """Subscribe to the event topics as a stream, with the message columns renamed.

    Needs the Kafka connector (``spark-sql-kafka-0-10``) on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return from_kafka_columns(reader.load())


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the message schema used here."""
    return df.select(
        F.col("key").alias("msg_key"), F.col("value").alias("msg_value"), "topic",
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_time"), F.col("timestampType").alias("time_type"),
    )
