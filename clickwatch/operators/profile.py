"""Offline profiling of an event dump: counts, delays and lifetime click-through rates.

These are the figures an analyst uses to choose detector thresholds. Each
function returns a DataFrame; nothing is collected. Unlike the live detectors,
the profile counts only the exact type ``display`` as a display.

Skew: every per-key statistic is an aggregate with a partial phase before the
shuffle. The time-before-second-event statistic first reduces each
(key, impression) group to its distinct timestamps, so even a group holding a
large share of all rows reaches the ordered step as at most one row per second
of history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwatch.functions.expressions import is_click, is_display, plain_ratio

# --- whole-dump figures ---------------------------------------------------------------------


def event_count(events: DataFrame) -> DataFrame:
    """``events``: number of rows, nulls and repeats included."""
    return events.agg(F.count(F.lit(1)).alias("events"))


def event_type_counts(events: DataFrame) -> DataFrame:
    """Rows per exact event type (null is its own group), most frequent first."""
    counts = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    return counts.orderBy(F.desc("events"), F.asc_nulls_last("event_type"))


def impression_sizes(events: DataFrame) -> DataFrame:
    """Rows per non-null impression id: ``impression_id, events``."""
    return (events.where(F.col("impression_id").isNotNull())
            .groupBy("impression_id").agg(F.count(F.lit(1)).alias("events")))


def max_events_per_impression(events: DataFrame) -> DataFrame:
    """``max_events``: the most rows sharing one impression id (null if none)."""
    return impression_sizes(events).agg(F.max("events").alias("max_events"))


def impression_event_counts(events: DataFrame) -> DataFrame:
    """How many impressions have 1, 2, 3... events: ``events_per_impression, impressions``."""
    return (impression_sizes(events).groupBy(F.col("events").alias("events_per_impression"))
            .agg(F.count(F.lit(1)).alias("impressions")))


def impression_coverage(events: DataFrame) -> DataFrame:
    """Distinct non-null impressions next to the number of exact ``display`` rows."""
    return events.agg(
        F.count_distinct("impression_id").alias("impressions"),
        F.count_if(is_display("event_type")).alias("displays"),
    )


def approx_impression_coverage(events: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct impressions (default 0.5 % standard error)."""
    return events.agg(
        F.approx_count_distinct("impression_id", rsd).cast("double").alias("impressions_estimate"),
        F.count_if(is_display("event_type")).alias("displays"),
    )


def global_ctr(events: DataFrame) -> DataFrame:
    """All exact clicks over all exact displays; null when there is no display."""
    agg = events.agg(
        F.count_if(is_click("event_type")).alias("clicks"),
        F.count_if(is_display("event_type")).alias("displays"),
    )
    return agg.withColumn("ctr", plain_ratio("clicks", "displays"))


def earliest_events(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest rows by event time (null times last), ordered by time.

    A top-k: Spark keeps ``n`` rows per task and merges them, no full sort.
    """
    return events.orderBy(F.asc_nulls_last("ts_sec"), F.asc("line_no")).limit(n)


# --- time before the second event of an impression ------------------------------------------


def click_delay(events: DataFrame, key: str) -> DataFrame:
    """Per (key, impression) with two or more rows: first and second smallest time.

    Types are ignored and repeated rows count, so a repeated line gives a delay
    of 0. Output: ``key, impression_id, first_ts, second_ts, delay_sec``.
    """
    ev = events.where(F.col(key).isNotNull() & F.col("impression_id").isNotNull()
                      & F.col("ts_sec").isNotNull())
    per_second = ev.groupBy(key, "impression_id", "ts_sec").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(key, "impression_id").orderBy("ts_sec")
    ranked = per_second.select(
        key, "impression_id", "ts_sec", "_c",
        F.row_number().over(w).alias("_rn"), F.lead("ts_sec").over(w).alias("_next"),
    )
    first = ranked.where((F.col("_rn") == 1) & ((F.col("_c") >= 2) | F.col("_next").isNotNull()))
    second = F.when(F.col("_c") >= 2, F.col("ts_sec")).otherwise(F.col("_next"))
    return first.select(
        key, "impression_id", F.col("ts_sec").alias("first_ts"), second.alias("second_ts"),
        (second - F.col("ts_sec")).alias("delay_sec"),
    )


def click_delay_stats(delays: DataFrame, key: str) -> DataFrame:
    """Min, max and mean delay per key: ``key, min_delay, max_delay, mean_delay``."""
    return delays.groupBy(key).agg(
        F.min("delay_sec").alias("min_delay"),
        F.max("delay_sec").alias("max_delay"),
        F.avg("delay_sec").cast("double").alias("mean_delay"),
    )


# --- lifetime click-through rates -------------------------------------------------------------


def lifetime_ctr(events: DataFrame, key: str, with_events: bool = False) -> DataFrame:
    """Lifetime exact clicks, exact displays and their ratio per non-null key.

    ``ctr`` is null when there is no display, also when there are clicks.
    """
    aggs = [F.count_if(is_click("event_type")).alias("clicks"),
            F.count_if(is_display("event_type")).alias("displays")]
    if with_events:
        aggs.insert(0, F.count(F.lit(1)).alias("events"))
    agg = events.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    return agg.withColumn("ctr", plain_ratio("clicks", "displays"))


def heavy_clicker_ctr_range(ctr: DataFrame, min_clicks: int = 3) -> DataFrame:
    """Smallest and largest lifetime CTR of keys with more than ``min_clicks`` clicks."""
    sel = F.when((F.col("clicks") > min_clicks) & F.col("ctr").isNotNull(), F.col("ctr"))
    return ctr.agg(F.min(sel).alias("min_ctr"), F.max(sel).alias("max_ctr"))


def single_clicker_mean_ctr(ctr: DataFrame) -> DataFrame:
    """Unweighted mean lifetime CTR of keys that clicked exactly once (and had a display)."""
    sel = F.when((F.col("clicks") == 1) & F.col("ctr").isNotNull(), F.col("ctr"))
    return ctr.agg(F.avg(sel).cast("double").alias("mean_ctr"))


def approx_ctr_quantiles(ctr: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the non-null CTR (rank error about 1 / accuracy of N).

    No rows when there is no value.
    """
    vals = ctr.where(F.col("ctr").isNotNull())
    pct = vals.agg(F.percentile_approx("ctr", list(qs), accuracy).alias("_v"), F.count(F.lit(1)).alias("_n"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    zipped = pct.where(F.col("_n") > 0).select(F.explode(F.arrays_zip(qarr.alias("q"), F.col("_v").alias("v"))).alias("z"))
    return zipped.select(F.col("z.q").alias("q"), F.col("z.v").alias("ctr_at_q"))


# --- one row of behaviour per key -------------------------------------------------------------


def key_profile(events: DataFrame, key: str) -> DataFrame:
    """Per key: events, exact clicks and displays, CTR and time-before-second-event stats.

    Both sides of the join are aggregated by ``key``, so they arrive hash-partitioned
    on it and are joined without another shuffle.
    """
    life = lifetime_ctr(events, key, with_events=True)
    delays = click_delay(events, key).groupBy(key).agg(
        F.count(F.lit(1)).alias("delay_pairs"),
        F.min("delay_sec").alias("min_delay"),
        F.max("delay_sec").alias("max_delay"),
        F.avg("delay_sec").cast("double").alias("mean_delay"),
    )
    j = life.join(delays, key, "left")
    return j.select(
        key, "events", "clicks", "displays", "ctr",
        F.coalesce(F.col("delay_pairs"), F.lit(0)).alias("delay_pairs"),
        "min_delay", "max_delay", "mean_delay",
    )


# --- data quality -----------------------------------------------------------------------------


def event_log_quality(events: DataFrame) -> DataFrame:
    """One-row validation report of an event dump.

    ``repeated_lines`` counts rows equal in every column but ``line_no`` to an
    earlier line; ``clicks_without_display`` counts impressions with an exact
    click and no exact display.
    """
    content = [c for c in events.columns if c != "line_no"]
    repeats = (events.groupBy(*content).agg(F.count(F.lit(1)).alias("_c"))
               .agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("v")))
    orphans = (events.where(F.col("impression_id").isNotNull()).groupBy("impression_id")
               .agg(F.count_if(is_click("event_type")).alias("_k"),
                    F.count_if(is_display("event_type")).alias("_d"))
               .agg(F.count_if((F.col("_k") > 0) & (F.col("_d") == 0)).alias("v")))
    et = F.col("event_type")
    base = events.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(et.isNull()).alias("null_event_type"),
        F.count_if(F.col("uid").isNull()).alias("null_uid"),
        F.count_if(F.col("ip").isNull()).alias("null_ip"),
        F.count_if(F.col("impression_id").isNull()).alias("null_impression_id"),
        F.count_if(F.col("ts_sec").isNull()).alias("null_ts"),
        F.count_if(et.isNotNull() & ~is_click(et) & ~is_display(et)).alias("other_event_type"),
        F.count_if(F.col("ts_sec") == 0).alias("zero_ts"),
    )
    return base.select(
        "*",
        repeats.select("v").scalar().alias("repeated_lines"),
        orphans.select("v").scalar().alias("clicks_without_display"),
    )
