"""Reports over detectors' output: choosing thresholds, checking rules, marking events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwatch.functions.expressions import is_click, is_display, plain_ratio
from clickwatch.functions.windows import hour_start
from clickwatch.operators.ctr import DEFAULT_MIN_CLICKS, DEFAULT_WINDOWS, windowed_ctr
from clickwatch.plans.detection import LIVE_RULES

THRESHOLDS_PCT = tuple(range(5, 100, 5))


def hot_key_report(events: DataFrame) -> DataFrame:
    """Each IP's share of an hour's events and the users behind it, to tell a gateway from a bot."""
    timed = events.where("ts_sec is not null").withColumn("hour_start", hour_start("ts_sec"))
    # Users are first counted apart, so that a hot IP is reduced before the shuffle.
    by_user = timed.groupBy("hour_start", "ip", "uid").agg(F.count("*").alias("n"))
    by_ip = by_user.groupBy("hour_start", "ip").agg(F.sum("n").alias("events"), F.count("uid").alias("users"))
    hours = by_ip.groupBy("hour_start").agg(F.sum("events").alias("hour_events"))
    return by_ip.where("ip is not null").join(hours, "hour_start").select(
        "ip", "hour_start", "events", "hour_events", (F.col("events") / F.col("hour_events")).alias("share"), "users")


def ctr_threshold_backtest(events: DataFrame, thresholds=THRESHOLDS_PCT) -> DataFrame:
    """How many keys and windows would alert at each click-through threshold, for both CTR rules."""
    spark, parts = events.sparkSession, []
    for key in ("uid", "ip"):
        metrics = windowed_ctr(events, key, *DEFAULT_WINDOWS[key]).where(
            (F.col("clicks") > DEFAULT_MIN_CLICKS) & (F.col("clicks") < F.col("displays")))
        passed = F.filter(F.array(*map(F.lit, thresholds)), lambda pct: F.col("ctr") > pct / 100)
        # One row per key and its number of windows at each threshold, then the totals.
        by_key = metrics.select(key, F.explode(passed).alias("threshold_pct")).groupBy(key, "threshold_pct").count()
        parts.append(by_key.groupBy("threshold_pct").agg(F.sum("count").alias("windows"), F.count("*").alias("keys"))
                     .withColumn("rule", F.lit(f"ctr_{key}")))
    every = spark.range(1).select(F.explode(F.array(F.lit("ctr_uid"), F.lit("ctr_ip"))).alias("rule")).select(
        "rule", F.explode(F.array(*map(F.lit, thresholds))).alias("threshold_pct"))
    found = every.join(reduce(DataFrame.unionByName, parts), ["rule", "threshold_pct"], "left")
    return found.select("rule", "threshold_pct", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("windows", "keys")))


def alert_precision_by_rule(alerts: DataFrame) -> DataFrame:
    """Share of each rule's alerts whose key another rule on the same kind of key names too."""
    kind = F.element_at(F.split("rule", "_"), -1)
    by_key = alerts.groupBy("rule", "alert_key").agg(F.count("*").alias("n")).withColumn("kind", kind)
    rules = F.count("*").over(Window.partitionBy("kind", "alert_key"))  # at most one row per rule
    found = by_key.withColumn("rules", rules).groupBy("rule").agg(
        F.sum("n").alias("alerts"), F.sum(F.when(F.col("rules") > 1, F.col("n")).otherwise(0)).alias("confirmed"))
    every = alerts.sparkSession.range(1).select(F.explode(F.array(*(F.lit(r.rule) for r in LIVE_RULES))).alias("rule"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("alerts", "confirmed")]
    return every.join(found, "rule", "left").select("rule", *counts, (F.col("confirmed") / F.nullif("alerts", F.lit(0))).alias("share"))


def flag_fraudulent_events(events: DataFrame, alerts: DataFrame) -> DataFrame:
    """Each event with one flag per rule: does an alert on its user or IP cover its time?

    An alert's window is a run of steps of its slide, and an event lies in one step,
    so both meet in an equality join; alerts are made distinct per step first.
    """
    flagged = events.select("line_no", "uid", "ip", "ts_sec")
    for rule in LIVE_RULES:
        step, width, name = rule.slide_sec, rule.window_sec, f"{rule.rule}_alert"
        steps = F.sequence(F.col("window_start"), F.col("window_start") + (width - step), F.lit(step).cast("long"))
        covered = alerts.where(F.col("rule") == rule.rule).select(
            F.col("alert_key").alias(rule.key_column), F.explode(steps).alias("_step")).distinct().withColumn(name, F.lit(True))
        flagged = flagged.withColumn("_step", F.col("ts_sec") - F.pmod("ts_sec", F.lit(step))).join(
            covered, [rule.key_column, "_step"], "left").drop("_step")
    return flagged.select("line_no", *(F.coalesce(f"{r.rule}_alert", F.lit(False)).alias(r.rule) for r in LIVE_RULES))


def attribute_clicks(events: DataFrame) -> DataFrame:
    """Each click with the latest display of its impression up to then, and the time between them."""
    same = ["event_type", "uid", "ip", "impression_id", "ts_sec"]
    known = events.where(F.col("event_type").isin("click", "display")).select(*same).distinct()
    shown = F.when(F.col("event_type") == "display", F.col("ts_sec"))
    # By value, so a display in the same second as the click counts.
    earlier = Window.partitionBy("impression_id").orderBy("ts_sec").rangeBetween(Window.unboundedPreceding, 0)
    found = known.withColumn("display_ts", F.max(shown).over(earlier)).where("event_type = 'click'")
    return found.select("impression_id", "uid", "ip", F.col("ts_sec").alias("click_ts"), "display_ts",
                        (F.col("ts_sec") - F.col("display_ts")).alias("delay_sec"))


def valid_traffic_by_hour(events: DataFrame, flags: DataFrame) -> DataFrame:
    """Clicks, displays and their ratio per hour, of all events and of those without a flag of ``flag_fraudulent_events``."""
    valid = ~reduce(lambda a, b: a | b, (F.col(rule.rule) for rule in LIVE_RULES))
    rows = events.where("ts_sec is not null").join(flags.select("line_no", valid.alias("_valid")), "line_no")
    counts = rows.groupBy(hour_start("ts_sec").alias("hour_start")).agg(
        F.count_if(is_click()).alias("clicks"), F.count_if(is_display()).alias("displays"),
        F.count_if(is_click() & F.col("_valid")).alias("valid_clicks"),
        F.count_if(is_display() & F.col("_valid")).alias("valid_displays"))
    return counts.select("*", plain_ratio("clicks", "displays").alias("ctr"),
                         plain_ratio("valid_clicks", "valid_displays").alias("valid_ctr"))


def alert_incidents(alerts: DataFrame) -> DataFrame:
    """Alerts on one user or IP whose windows overlap or touch, joined to incidents.

    A key's alerts are first combined per window, so that the ordered pass sees one row a window.
    """
    ctr, key = F.col("rule").startswith("ctr"), ["key_column", "alert_key"]
    windows = alerts.withColumn("key_column", F.element_at(F.split("rule", "_"), -1)).groupBy(*key, "window_start", "window_end").agg(
        F.count("*").alias("alerts"), F.max(F.when(ctr, F.col("metric"))).alias("max_ctr"),
        F.min(F.when(~ctr, F.col("metric"))).alias("min_mean_gap"))
    order = Window.partitionBy(*key).orderBy("window_start", "window_end")
    reach = F.max("window_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("window_start") > reach, F.lit(True)).cast("int")
    number = F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    rules = F.max(F.col("max_ctr").isNotNull().cast("int")) + F.max(F.col("min_mean_gap").isNotNull().cast("int"))
    return windows.withColumn("_new", new).withColumn("_incident", number).groupBy(*key, "_incident").agg(
        F.min("window_start").alias("incident_start"), F.max("window_end").alias("incident_end"), F.sum("alerts").alias("alerts"),
        rules.alias("rules"), F.max("max_ctr").alias("max_ctr"), F.min("min_mean_gap").alias("min_mean_gap")).drop("_incident")
