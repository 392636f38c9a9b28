"""Distinct impressions and users over any range of days, from one stored summary per day.

A summary holds the day's number of events and two mergeable sketches. Any range is then
answered by merging its days' sketches, without the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwatch.functions.expressions import utc_date

# 2^16 registers, 64 KB at most: a standard error of 0.4 %.
SKETCH_BITS = 16


def daily_summaries(events: DataFrame) -> DataFrame:
    """One row per UTC date: ``day, events`` and the sketches ``impressions`` and ``users``."""
    return events.groupBy(utc_date("ts_sec").alias("day")).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("impression_id", SKETCH_BITS).alias("impressions"),
        F.hll_sketch_agg("uid", SKETCH_BITS).alias("users"))


def reach_by_days(summaries: DataFrame) -> DataFrame:
    """Every range of days that begins and ends on a day with events, from ``daily_summaries``."""
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    begun = summaries.withColumn("_first", F.collect_list("day").over(upto)).withColumn("from_date", F.explode("_first"))
    # For each first day, the summaries merge one by one.
    grown = Window.partitionBy("from_date").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return begun.select(
        "from_date", F.col("day").alias("to_date"), F.sum("events").over(grown).alias("events"),
        *(F.hll_sketch_estimate(F.hll_union_agg(name).over(grown)).cast("double").alias(f"{name}_estimate")
          for name in ("impressions", "users")))
