"""Replaying an archive of broker messages as a file stream.

A backfill or a test feeds the live job from an archived table of messages
instead of the broker. A part of the archive, up to a point of broker time, is
written in one distributed job; a stream then reads what is there and, after a
restart, what was added. What has been read is judged between micro-batches only, so
the order of files within a part doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwatch.streaming.landing import END_MS, HEARTBEAT_TOPIC

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("time_type", T.IntegerType()),
])


def write_part(messages: DataFrame, source_dir: str, start: int | None = None, stop: int | None = None) -> None:
    """Append the messages with ``start <= broker time < stop`` (epoch seconds, open if None)."""
    if start is not None:
        messages = messages.where(F.col("broker_time") >= F.timestamp_seconds(F.lit(start)))
    if stop is not None:
        messages = messages.where(F.col("broker_time") < F.timestamp_seconds(F.lit(stop)))
    messages.select(*MESSAGE_SCHEMA.fieldNames()).write.mode("append").option("compression", "zstd").parquet(source_dir)


def write_end(spark: SparkSession, source_dir: str) -> None:
    """Append the heartbeat after which nothing comes, so that all windows close."""
    columns = {"topic": F.lit(HEARTBEAT_TOPIC), "kafka_partition": F.lit(0), "kafka_offset": F.lit(END_MS),
               "broker_time": F.timestamp_millis(F.lit(END_MS))}
    end = [columns.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name) for field in MESSAGE_SCHEMA]
    spark.range(1).select(*end).coalesce(1).write.mode("append").parquet(source_dir)


def message_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Read replayed parts as a stream, all that is there in one micro-batch unless limited."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source_dir)
