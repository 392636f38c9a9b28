"""Alert records: one schema for every rule, text lines, and summaries.

Every detector's output is normalised to
``rule, alert_key, window_start, window_end, impression_id, metric, clicks`` so
that all rules can be unioned, archived and written by one sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwatch.functions.expressions import shortest_double_text, utc_hour_bucket

ALERT_COLUMNS = ["rule", "alert_key", "window_start", "window_end", "impression_id", "metric", "clicks"]

# Rule name -> (first field of the text line, the metric's caption, whether the line carries clicks).
# These are the alert sinks' text formats.
LINE_FORMATS = {
    "ctr_uid": ("Fraudulent UID", "CTR", True),
    "ctr_ip": ("Fraudulent IP", "CTR", True),
    "fast_click_uid": ("Fraudulent uid (Timestamp between click and display)", "Mean Time between click and display", False),
    "fast_click_ip": ("Fraudulent ip (Timestamp between click and display)", "Mean Time between click and display", False),
    "rapid_click_uid": ("Fraudulent uid (Timestamp)", "mean time between each click :", False),
}

# Rule name -> the folder its sink writes to.
SINK_DIRS = {
    "ctr_uid": "fraudulent_ctr_uid_detection",
    "ctr_ip": "fraudulent_ctr_ip_detection",
    "fast_click_uid": "fraudulent_impressionid_tmstp_per_uid",
    "fast_click_ip": "fraudulent_impressionid_tmstp_per_ip",
}


def ctr_to_alerts(alerts: DataFrame, rule: str, key: str) -> DataFrame:
    """Normalise CTR alerts (metric = ctr, clicks kept, no impression)."""
    return alerts.select(
        F.lit(rule).alias("rule"), F.col(key).alias("alert_key"), "window_start", "window_end",
        F.lit(None).cast("string").alias("impression_id"), F.col("ctr").alias("metric"),
        F.col("clicks").cast("long").alias("clicks"),
    )


def fast_click_to_alerts(alerts: DataFrame, rule: str, key: str) -> DataFrame:
    """Normalise latency alerts (metric = running mean gap, no clicks)."""
    return alerts.select(
        F.lit(rule).alias("rule"), F.col(key).alias("alert_key"), "window_start", "window_end",
        "impression_id", F.col("mean_gap").alias("metric"), F.lit(None).cast("long").alias("clicks"),
    )


def rapid_click_to_alerts(alerts: DataFrame, rule: str, key: str) -> DataFrame:
    """Normalise rapid-click alerts (metric = mean click gap, clicks kept)."""
    return alerts.select(
        F.lit(rule).alias("rule"), F.col(key).alias("alert_key"), "window_start", "window_end",
        F.lit(None).cast("string").alias("impression_id"), F.col("mean_gap").alias("metric"),
        F.col("clicks").cast("long").alias("clicks"),
    )


def alert_line(rule: str | Column = "rule") -> Column:
    """The sink's text line: fields joined by commas inside parentheses, unescaped."""
    r = F.col(rule) if isinstance(rule, str) else rule
    metric = shortest_double_text("metric")
    line = F.lit(None).cast("string")
    for name, (label, caption, with_clicks) in LINE_FORMATS.items():
        parts = [F.lit(label), F.col("alert_key"), F.lit(caption), metric]
        if with_clicks:
            parts += [F.lit("NB_clicks"), F.col("clicks").cast("string")]
        text = F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
        line = F.when(r == F.lit(name), text).otherwise(line)
    return line


def with_lines(alerts: DataFrame) -> DataFrame:
    """Add ``line`` and ``bucket`` (UTC hour of window_end, ``YYYY-MM-DD--HH``)."""
    return alerts.withColumn("line", alert_line()).withColumn("bucket", utc_hour_bucket("window_end"))


def alert_lines(alerts: DataFrame) -> DataFrame:
    """``rule, bucket, line`` for every alert; equal lines are kept."""
    return with_lines(alerts).select("rule", "bucket", "line")


def alert_summary(alerts: DataFrame) -> DataFrame:
    """How often and over what span each key was flagged by each rule."""
    return alerts.groupBy("rule", "alert_key").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min("window_start").alias("first_window_start"),
        F.max("window_start").alias("last_window_start"),
        F.max("metric").alias("max_metric"),
        F.min("metric").alias("min_metric"),
    )
