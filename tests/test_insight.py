"""Reports on the detectors, on hand-built events and alerts."""
from clickwatch.plans import insight
from clickwatch.sources.messages import decode_payloads

T0 = 1704067200
EVENTS = "line_no long, event_type string, uid string, ip string, impression_id string, ts_sec long"
ALERTS = "rule string, alert_key string, window_start long"


def test_hot_key_report_counts_every_event_of_the_hour(spark):
    rows = [(1, "click", "a", "x", "m", T0), (2, "x", "a", "x", "m", T0 + 3599), (3, "click", None, "x", "m", T0),
            (4, "click", "b", None, "m", T0), (5, "click", "b", "y", "m", T0 + 3600), (6, "click", "b", "y", "m", None)]
    got = {tuple(r) for r in insight.hot_key_report(spark.createDataFrame(rows, EVENTS)).collect()}
    assert got == {("x", T0, 3, 4, 0.75, 1), ("y", T0 + 3600, 1, 1, 1.0, 1)}


def test_threshold_backtest_is_strict_and_complete(spark):
    rows = [(i, "click" if i < 5 else "display", "a", "x", "m", T0 + 1) for i in range(15)]
    got = {(r["rule"], r["threshold_pct"]): (r["windows"], r["keys"])
           for r in insight.ctr_threshold_backtest(spark.createDataFrame(rows, EVENTS)).collect()}
    assert len(got) == 38
    assert got["ctr_uid", 45] == (2, 1) and got["ctr_uid", 50] == (0, 0) and got["ctr_ip", 5] == (5, 1)


def test_confirmed_alerts_need_another_rule_on_the_same_kind_of_key(spark):
    alerts = [("ctr_uid", "a", 0), ("ctr_uid", "a", 30), ("ctr_uid", "b", 0), ("fast_click_uid", "a", 900), ("ctr_ip", "b", 0)]
    got = {r["rule"]: (r["alerts"], r["confirmed"], r["share"]) for r in insight.alert_precision_by_rule(spark.createDataFrame(alerts, ALERTS)).collect()}
    assert got == {"ctr_uid": (3, 2, 2 / 3), "fast_click_uid": (1, 1, 1.0), "ctr_ip": (1, 0, 0.0), "fast_click_ip": (0, 0, None)}


def test_flags_cover_exactly_the_alerts_window(spark):
    rows = [(n, "click", uid, ip, "m", ts) for n, (uid, ip, ts) in enumerate(
        [("a", "x", T0 - 1), ("a", "x", T0), ("a", "y", T0 + 59), ("a", "x", T0 + 60), ("b", "x", T0 + 299), (None, None, T0), ("a", "x", None)])]
    alerts = [("ctr_uid", "a", T0), ("ctr_uid", "a", T0), ("ctr_ip", "x", T0)]
    got = {r["line_no"]: (r["ctr_uid"], r["ctr_ip"], r["fast_click_uid"]) for r in
           insight.flag_fraudulent_events(spark.createDataFrame(rows, EVENTS), spark.createDataFrame(alerts, ALERTS)).collect()}
    f, t = False, True
    assert got == {0: (f, f, f), 1: (t, t, f), 2: (t, f, f), 3: (f, t, f), 4: (f, t, f), 5: (f, f, f), 6: (f, f, f)}


def test_clicks_belong_to_the_latest_earlier_display(spark):
    rows = [(1, "display", "a", "x", "m", 10), (2, "display", "b", "y", "m", 20), (3, "click", "a", "x", "m", 20), (4, "click", "a", "x", "m", 20),
            (5, "click", "a", "x", "m", 5), (6, "Click", "a", "x", "m", 30), (7, "click", "a", "x", "n", 30)]
    got = sorted((r["impression_id"], r["click_ts"], r["display_ts"], r["delay_sec"]) for r in insight.attribute_clicks(spark.createDataFrame(rows, EVENTS)).collect())
    assert [g for g in got if g[2] is None] == [("m", 5, None, None), ("n", 30, None, None)]
    assert ("m", 20, 20, 0) in got and len(got) == 3


def test_only_one_whole_json_object_is_an_event(spark):
    good = '{"eventType":"click","uid":"u","ip":"i","impressionId":"m","timestamp":5}'
    bad = [good + " x", good + good, f"{good},{good}", good.replace('"', "'"), good[:-1] + ',"x":NaN}', "[1]", ""]
    rows = spark.createDataFrame([(text.encode(),) for text in [good, f" {good}\n", *bad]], "msg_value binary")
    assert [r["reason"] for r in decode_payloads(rows).collect()] == [None, None, *["not_json"] * len(bad)]


def test_incidents_join_windows_that_touch(spark):
    from clickwatch.plans.insight import alert_incidents

    rows = [("ctr_uid", "a", 0, 60, 0.5), ("fast_click_uid", "a", 60, 120, 0.1), ("fast_click_uid", "a", 60, 120, 0.2),
            ("ctr_uid", "a", 150, 210, 0.9), ("ctr_ip", "a", 0, 300, 0.3), ("ctr_ip", "a", 60, 120, 0.4), ("ctr_ip", "a", 240, 540, 0.2)]
    alerts = spark.createDataFrame(rows, "rule string, alert_key string, window_start long, window_end long, metric double")
    found = sorted((tuple(r) for r in alert_incidents(alerts).collect()), key=str)
    assert found == [("ip", "a", 0, 540, 3, 1, 0.4, None), ("uid", "a", 0, 120, 3, 2, 0.5, 0.1), ("uid", "a", 150, 210, 1, 1, 0.9, None)]


def test_valid_traffic_leaves_out_flagged_events(spark):
    from clickwatch.plans.insight import valid_traffic_by_hour

    events = spark.createDataFrame(
        [(1, "click", 3600), (2, "display", 7199), (3, "display", 3700), (4, "Click", 3601), (5, "click", None), (6, None, 7200)],
        "line_no long, event_type string, ts_sec long")
    flags = spark.createDataFrame([(n, n == 1, False, n == 3, False) for n in range(1, 7)],
                                  "line_no long, ctr_uid boolean, ctr_ip boolean, fast_click_uid boolean, fast_click_ip boolean")
    found = sorted(tuple(r) for r in valid_traffic_by_hour(events, flags).collect())
    assert found == [(3600, 1, 2, 0, 1, 0.5, 0.0), (7200, 0, 0, 0, 0, None, None)]


def test_reach_of_any_range_comes_close_to_the_exact_count(spark):
    from pyspark.sql import functions as F

    from clickwatch.operators.reach import daily_summaries, reach_by_days

    events = spark.range(300_000).select(
        (F.col("id") % 3 * 172_800).alias("ts_sec"), (F.col("id") % 90_001).cast("string").alias("impression_id"),
        F.lit("u").alias("uid"))
    found = reach_by_days(daily_summaries(events)).collect()
    assert len(found) == 6
    for row in found:
        days = (row["to_date"] - row["from_date"]).days // 2 + 1
        first = (row["from_date"].toordinal() - 719_163) // 2
        exact = len({n % 90_001 for n in range(300_000) if first <= n % 3 < first + days})
        assert row["events"] == 100_000 * days and row["users_estimate"] == 1
        assert abs(row["impressions_estimate"] - exact) < 0.02 * exact


def test_a_question_about_an_hour_reads_its_folder(spark, tmp_path):
    from clickwatch.operators.time_order import read_in_order, write_in_order

    rows = [("clicks", n % 2, n, 7000 + 100 * (n % 9)) for n in range(40)]
    events = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, ts_sec long")
    write_in_order(events, f"{tmp_path}/t")
    want = [(i + 1, *row) for i, row in enumerate(sorted(rows, key=lambda r: (r[3], *r[:3])))]
    assert sorted(map(tuple, read_in_order(spark, f"{tmp_path}/t").collect())) == want
    hour = read_in_order(spark, f"{tmp_path}/t", 7200, 10_800)
    assert sorted(map(tuple, hour.collect())) == [row for row in want if row[4] >= 7200]
    plan = hour._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_hour" in plan
