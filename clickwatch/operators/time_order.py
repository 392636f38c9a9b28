"""Events in time order with a running number, written so that a query on an hour reads that hour's files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwatch.functions.windows import hour_start

ORDER = ["topic", "kafka_partition", "kafka_offset"]


def numbered(events: DataFrame) -> DataFrame:
    """Add ``position``: 1, 2, 3 ... by ``ts_sec``, then by ``ORDER``.

    Counts per second are summed up within their hour, and hours among themselves, so no task
    sorts more than the events of one second or the seconds of one hour.
    """
    seconds = events.groupBy("ts_sec").agg(F.count("*").alias("_n")).withColumn("_hour", hour_start("ts_sec"))
    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = seconds.groupBy("_hour").agg(F.sum("_n").alias("_h")).select("_hour", F.coalesce(F.sum("_h").over(earlier), F.lit(0)).alias("_h"))
    before = Window.partitionBy("_hour").orderBy("ts_sec").rowsBetween(Window.unboundedPreceding, -1)
    first = seconds.withColumn("_s", F.coalesce(F.sum("_n").over(before), F.lit(0))).join(hours, "_hour")
    within = F.row_number().over(Window.partitionBy("ts_sec").orderBy(*ORDER))
    placed = events.join(first.select("ts_sec", (F.col("_h") + F.col("_s")).alias("_base")), "ts_sec")
    return placed.select((F.col("_base") + within).alias("position"), *events.columns)


def write_in_order(events: DataFrame, path: str) -> None:
    """Write the numbered events sorted by position, one folder (``event_hour``) per hour."""
    placed = numbered(events).withColumn("event_hour", hour_start("ts_sec"))
    placed.repartitionByRange("position").sortWithinPartitions("position").write.partitionBy("event_hour").parquet(path)


def read_in_order(spark: SparkSession, path: str, start: int | None = None, stop: int | None = None) -> DataFrame:
    """The events with ``start <= ts_sec < stop``; only the folders of these hours are read."""
    rows = spark.read.parquet(path)
    if start is not None:
        rows = rows.where((F.col("event_hour") > start - 3600) & (F.col("ts_sec") >= start))
    if stop is not None:
        rows = rows.where((F.col("event_hour") < stop) & (F.col("ts_sec") < stop))
    return rows.drop("event_hour")
