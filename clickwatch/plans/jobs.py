"""Named jobs: each reads the tables under a base folder and returns a DataFrame.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds the Parquet
tables ``event_log``, ``ad_messages``, ``alert_archive`` and
``detector_settings``. Nothing is collected; callers decide how to consume the
result (write it, count it, compare it).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from clickwatch.operators import alerts as A
from clickwatch.operators import archive
from clickwatch.operators.clicks import inter_click_gap as _inter_click_gap
from clickwatch.operators.clicks import rapid_click_alerts as _rapid_click_alerts
from clickwatch.operators.ctr import ctr_alerts, windowed_ctr
from clickwatch.operators.pairing import fast_click_alerts, impression_pairs as _impression_pairs, running_gap
from clickwatch.operators import distribution as D
from clickwatch.operators import profile as P
from clickwatch.operators import reach as R
from clickwatch.operators.time_order import read_in_order, write_in_order
from clickwatch.plans import detection, insight, profiling
from clickwatch.sources import messages as M
from clickwatch.sources.messages import MESSAGE_KEY
from clickwatch.session import fresh_subdir
from clickwatch.sources.event_log import read_event_log, read_table, scan_jsonl_dump, write_jsonl_dump
from clickwatch.streaming import lateness

# --- live detectors, in batch over the event dump -------------------------------------------


def windowed_ctr_uid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, non-clicks and CTR per user in 60 s windows every 30 s."""
    return windowed_ctr(read_event_log(spark, base_dir), "uid", 60, 30)


def windowed_ctr_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, non-clicks and CTR per IP in 300 s windows every 60 s."""
    return windowed_ctr(read_event_log(spark, base_dir), "ip", 300, 60)


def ctr_alerts_uid(spark: SparkSession, base_dir: str) -> DataFrame:
    """High-CTR alerts per user (60/30 s windows, CTR > 0.2, > 3 clicks, clicks < displays)."""
    return ctr_alerts(read_event_log(spark, base_dir), "uid", 60, 30)


def ctr_alerts_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    """High-CTR alerts per IP (300/60 s windows, CTR > 0.2, > 3 clicks, clicks < displays)."""
    return ctr_alerts(read_event_log(spark, base_dir), "ip", 300, 60)


def ctr_alerts_uid_all_clickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """High-CTR alerts per user without the clicks-below-displays test, so bots that click
    every ad are flagged too."""
    return ctr_alerts(read_event_log(spark, base_dir), "uid", 60, 30, clicks_below_displays=False)


def impression_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each impression's two events per 60/30 s window, with gap and the earlier event's keys."""
    p = _impression_pairs(read_event_log(spark, base_dir), 60, 30)
    return p.withColumnRenamed("line_no", "first_line")


def running_gap_uid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running mean display-to-click gap per user, one row per pair."""
    return running_gap(_impression_pairs(read_event_log(spark, base_dir), 60, 30), "uid")


def running_gap_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running mean display-to-click gap per IP, one row per pair."""
    return running_gap(_impression_pairs(read_event_log(spark, base_dir), 60, 30), "ip")


def fast_click_alerts_uid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs for which the user's running mean gap is below one second."""
    return fast_click_alerts(read_event_log(spark, base_dir), "uid")


def fast_click_alerts_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs for which the IP's running mean gap is below one second."""
    return fast_click_alerts(read_event_log(spark, base_dir), "ip")


def inter_click_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean time between a user's consecutive clicks per 60/30 s window."""
    return _inter_click_gap(read_event_log(spark, base_dir), "uid", 60, 30)


def rapid_click_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users whose mean click gap in a 60/30 s window is under five seconds."""
    return _rapid_click_alerts(read_event_log(spark, base_dir), "uid", 5.0, 60, 30)


def all_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four live detectors in batch over the event dump, as one alert table."""
    return detection.all_alerts(read_event_log(spark, base_dir))


def configured_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every enabled rule of ``detector_settings`` over the event dump."""
    return detection.configured_alerts(read_event_log(spark, base_dir),
                                       read_table(spark, base_dir, "detector_settings"))


def alert_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each batch alert as the text line its sink writes, with its hourly folder."""
    return A.alert_lines(all_alerts(spark, base_dir))


def alert_summary_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule and key: number of alerts, first and last window, metric range."""
    return A.alert_summary(all_alerts(spark, base_dir))


# --- offline profile of the event dump --------------------------------------------------------


def event_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of rows in the dump."""
    return P.event_count(read_event_log(spark, base_dir))


def event_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per exact event type, most frequent first."""
    return P.event_type_counts(read_event_log(spark, base_dir))


def max_events_per_impression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest number of rows under one impression id."""
    return P.max_events_per_impression(read_event_log(spark, base_dir))


def impression_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct impressions next to the number of displays."""
    return P.impression_coverage(read_event_log(spark, base_dir))


def approx_impression_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch estimate of distinct impressions, with the exact display count."""
    return P.approx_impression_coverage(read_event_log(spark, base_dir))


def impression_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many impressions have one, two, three or more rows."""
    return P.impression_event_counts(read_event_log(spark, base_dir))


def global_ctr(spark: SparkSession, base_dir: str) -> DataFrame:
    """All clicks over all displays in the dump."""
    return P.global_ctr(read_event_log(spark, base_dir))


def earliest_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten earliest rows by event time."""
    return P.earliest_events(read_event_log(spark, base_dir), 10)


def click_delay_uid(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and second event time per (user, impression) over the whole dump."""
    return P.click_delay(read_event_log(spark, base_dir), "uid")


def click_delay_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and second event time per (IP, impression) over the whole dump."""
    return P.click_delay(read_event_log(spark, base_dir), "ip")


def click_delay_stats_uid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min, max and mean time before an impression's second event, per user."""
    return P.click_delay_stats(click_delay_uid(spark, base_dir), "uid")


def click_delay_stats_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min, max and mean time before an impression's second event, per IP."""
    return P.click_delay_stats(click_delay_ip(spark, base_dir), "ip")


def lifetime_ctr_uid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime clicks, displays and CTR per user."""
    return P.lifetime_ctr(read_event_log(spark, base_dir), "uid")


def lifetime_ctr_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime clicks, displays and CTR per IP."""
    return P.lifetime_ctr(read_event_log(spark, base_dir), "ip")


def heavy_clicker_ctr_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range of lifetime CTR among users with more than three clicks."""
    return P.heavy_clicker_ctr_range(lifetime_ctr_uid(spark, base_dir), 3)


def single_clicker_mean_ctr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean lifetime CTR of users who clicked exactly once."""
    return P.single_clicker_mean_ctr(lifetime_ctr_uid(spark, base_dir))


def approx_ctr_quantiles_uid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the per-user lifetime CTR."""
    return P.approx_ctr_quantiles(lifetime_ctr_uid(spark, base_dir))


def user_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of behaviour per user, for choosing thresholds."""
    return P.key_profile(read_event_log(spark, base_dir), "uid")


def ip_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of behaviour per IP, for choosing thresholds."""
    return P.key_profile(read_event_log(spark, base_dir), "ip")


def event_log_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation report of the dump: nulls, odd types, repeats and orphan clicks."""
    return P.event_log_quality(read_event_log(spark, base_dir))


def offline_profile_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole profile of the dump, written to a folder of its own; returns the headline figures."""
    root = fresh_subdir(spark, "profile")
    profiling.write_profile(read_event_log(spark, base_dir), root)
    return spark.read.parquet(f"{root}/summary")


def load_stream_dump(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broker messages extracted to a JSON Lines dump and loaded as an event table,
    events with missing fields included."""
    path = fresh_subdir(spark, "stream-dump")
    write_jsonl_dump(read_table(spark, base_dir, "ad_messages"), path)
    return scan_jsonl_dump(spark, path).drop("line_no")


def profile_stream_dump(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole profile of the dump extracted from the broker; returns every histogram and curve."""
    root = fresh_subdir(spark, "profile")
    # The profile goes over its events several times. Kept on the executors' disks, the dump is parsed only once.
    events = load_stream_dump(spark, base_dir).drop("ua").persist(StorageLevel.DISK_ONLY)
    try:
        # Jobs that start side by side would each parse the dump, so it is kept before they do.
        events.count()
        profiling.write_profile(events, root)
    finally:
        events.unpersist()
    return profiling.read_charts(spark, root)


# --- distributions of per-key statistics ------------------------------------------------------


def ctr_histogram_uid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten equal-width bins of the per-user lifetime CTR."""
    return D.histogram(lifetime_ctr_uid(spark, base_dir), "ctr", 10)


def ctr_histogram_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten equal-width bins of the per-IP lifetime CTR."""
    return D.histogram(lifetime_ctr_ip(spark, base_dir), "ctr", 10)


def delay_distribution_uid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density histogram of the per-user mean delay (Freedman-Diaconis bins)."""
    return D.density_histogram(click_delay_stats_uid(spark, base_dir), "mean_delay")


def delay_distribution_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density histogram of the per-IP mean delay (Freedman-Diaconis bins)."""
    return D.density_histogram(click_delay_stats_ip(spark, base_dir), "mean_delay")


def ctr_distribution_uid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density histogram of the per-user lifetime CTR (Freedman-Diaconis bins)."""
    return D.density_histogram(lifetime_ctr_uid(spark, base_dir), "ctr")


def ctr_distribution_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density histogram of the per-IP lifetime CTR (Freedman-Diaconis bins)."""
    return D.density_histogram(lifetime_ctr_ip(spark, base_dir), "ctr")


def delay_density_uid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kernel density curve of the per-user mean delay (Scott's bandwidth)."""
    return D.kernel_density(click_delay_stats_uid(spark, base_dir), "mean_delay")


def delay_density_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kernel density curve of the per-IP mean delay (Scott's bandwidth)."""
    return D.kernel_density(click_delay_stats_ip(spark, base_dir), "mean_delay")


def ctr_density_uid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kernel density curve of the per-user lifetime CTR with bandwidth 0.1."""
    return D.kernel_density(lifetime_ctr_uid(spark, base_dir), "ctr", bandwidth=0.1)


def ctr_density_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kernel density curve of the per-IP lifetime CTR (Scott's bandwidth)."""
    return D.kernel_density(lifetime_ctr_ip(spark, base_dir), "ctr")


# --- broker messages --------------------------------------------------------------------------


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived broker messages decoded into typed events (well-formed ones only)."""
    return M.decode_messages(read_table(spark, base_dir, "ad_messages"))


def reject_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived broker messages that cannot be decoded, written to a quarantine table with the reason."""
    return _written(M.reject_messages(read_table(spark, base_dir, "ad_messages")), "quarantine")


def topic_event_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded events per topic and payload type, exposing misrouted messages."""
    return M.topic_event_mix(decode_messages(spark, base_dir))


def late_event_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and 60/30 s window: events counted and events that arrived too late."""
    return lateness.late_event_windows(decode_messages(spark, base_dir), "uid", 60, 30)


# --- alert archive ----------------------------------------------------------------------------


def dedupe_alert_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive with rewritten alerts collapsed to their latest copy."""
    return archive.dedupe_archive(read_table(spark, base_dir, "alert_archive"))


def merge_alert_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """This run's batch alerts upserted into the archive, which is written as a new version."""
    run = A.with_lines(all_alerts(spark, base_dir))
    return _written(archive.merge_into_archive(read_table(spark, base_dir, "alert_archive"), run), "alert-archive")


def _written(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to a new table and read back."""
    path = f"{fresh_subdir(rows.sparkSession, name)}/table"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


# --- reports on the detectors -----------------------------------------------------------------


def hot_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of all events per IP and hour, with the number of users behind it."""
    return insight.hot_key_report(read_event_log(spark, base_dir))


def ctr_threshold_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys and windows that would alert at each candidate click-through threshold."""
    return insight.ctr_threshold_backtest(read_event_log(spark, base_dir))


def alert_precision_by_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each rule's alerts that another rule confirms."""
    return insight.alert_precision_by_rule(all_alerts(spark, base_dir))


def flag_fraudulent_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event with a flag per rule; clean and flagged events are also written to tables of their own."""
    events = read_event_log(spark, base_dir)
    root = fresh_subdir(spark, "flagged-events")
    insight.flag_fraudulent_events(events, all_alerts(spark, base_dir)).write.parquet(f"{root}/flags")
    flags = spark.read.parquet(f"{root}/flags")
    marked = " or ".join(name for name in flags.columns if name != "line_no")
    for table, kept in (("flagged", marked), ("clean", f"not ({marked})")):
        events.join(flags.where(kept), "line_no", "left_semi").write.parquet(f"{root}/{table}")
    return flags


def valid_traffic_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, displays and click-through rate per hour, before and after flagged events are taken out."""
    return insight.valid_traffic_by_hour(read_event_log(spark, base_dir), flag_fraudulent_events(spark, base_dir))


def alert_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts of overlapping windows on one user or IP as single incidents."""
    return insight.alert_incidents(all_alerts(spark, base_dir))


def reach_by_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct impressions and users over every range of days, from one stored summary per day."""
    path = f"{fresh_subdir(spark, 'reach')}/days"
    R.daily_summaries(decode_messages(spark, base_dir)).write.parquet(path)
    return R.reach_by_days(spark.read.parquet(path))


def time_ordered_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """All events numbered and written in time order, an hour to a folder."""
    path = f"{fresh_subdir(spark, 'timeline')}/events"
    events = decode_messages(spark, base_dir).select(*MESSAGE_KEY, "event_type", "uid", "ip", "impression_id", "ts_sec")
    write_in_order(events, path)
    return read_in_order(spark, path)


def attribute_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click joined to the display that led to it."""
    return insight.attribute_clicks(decode_messages(spark, base_dir))
