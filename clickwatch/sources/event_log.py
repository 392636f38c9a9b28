"""Batch sources: the columnar event dump and raw JSON Lines dumps.

The event dump has one row per line of a day's export with the columns
``line_no, event_type, uid, ip, impression_id, ts_sec, ua``. ``line_no`` is the
tie-breaker that a DataFrame otherwise lacks (it stands in for arrival order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.sources.messages import MESSAGE_KEY, TOPICS, decode_payloads

# Column of the event dump -> field of the event's JSON.
WIRE_NAMES = {"event_type": "eventType", "uid": "uid", "ip": "ip", "impression_id": "impressionId",
              "ts_sec": "timestamp", "ua": "ua"}
EVENT_LOG_COLUMNS = ["line_no", *WIRE_NAMES]
IS_OBJECT = "reason is null or reason <> 'not_json'"


def table_path(base_dir: str, name: str) -> str:
    """Path of a Parquet table ``name`` stored under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_event_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event dump as loaded into columns (Parquet)."""
    return read_table(spark, base_dir, "event_log")


def write_jsonl_dump(messages: DataFrame, path: str) -> None:
    """Extract broker messages to a JSON Lines dump: one event per line, in UTF-8.

    Each (topic, partition, offset) gives one line with the fields that the event
    table has. Events with missing or bad fields are kept without them; only what
    isn't a JSON object is left out.
    """
    decoded = decode_payloads(messages.where(F.col("topic").isin(*TOPICS)))
    events = decoded.where(IS_OBJECT).select(*MESSAGE_KEY, *WIRE_NAMES).dropDuplicates(MESSAGE_KEY)
    # Line breaks within values are escaped by the JSON writer.
    line = F.to_json(F.struct(*(F.col(name).alias(wire) for name, wire in WIRE_NAMES.items())))
    events.select(line.alias("value")).write.text(path, lineSep="\n")


def scan_jsonl_dump(spark: SparkSession, path: str) -> DataFrame:
    """Load a JSON Lines dump (one wire event per line) into the event-dump columns.

    Each line is decoded with the same rules as the broker decoder. A line with a
    missing or bad field stays, with null in its place, so that it counts wherever
    its other fields suffice; lines that aren't JSON objects are dropped.
    ``line_no`` is increasing in file order within each input split, which keeps
    ties between equal times stable.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("value").cast("binary").alias("msg_value"),
        F.monotonically_increasing_id().alias("line_no"),
    )
    return decode_payloads(lines).where(IS_OBJECT).select(*EVENT_LOG_COLUMNS)
