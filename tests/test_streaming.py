"""Streaming queries over a replayed archive against reference SQL, and restart equivalence."""

import pytest
import support
from clickwatch.streaming import jobs as stream_jobs
from clickwatch.streaming.tables import BatchTable

STREAM_SQL = ["stream_windowed_ctr_uid", "stream_windowed_ctr_ip", "landed_offset_ranges", "stream_impression_pairs", "stream_fast_click_alerts_ip",
              "stream_rapid_click_alerts"]


def test_neither_restarts_nor_lagging_partitions_change_alerts(spark):
    base = support.sf_dir("sf0.001")
    once = support.spark_rows(stream_jobs.live_detection_job(spark, base))
    support.assert_same_rows(support.spark_rows(stream_jobs.stream_restart_alerts(spark, base)), once, label="restart")
    support.assert_same_rows(support.spark_rows(stream_jobs.lagging_partition_alerts(spark, base)), once, label="lagging")
    keys = [(r[0], r[1], r[2], r[4]) for r in once]
    assert len(keys) == len(set(keys)), "an alert was written twice"


def test_landed_events_equal_decoded_archive(spark):
    from clickwatch.plans import jobs

    base = support.sf_dir("sf0.001")
    landed = stream_jobs.land_events(spark, base).drop("event_date")
    decoded = jobs.decode_messages(spark, base)
    support.assert_same_rows(support.spark_rows(landed, decoded.columns), support.spark_rows(decoded),
                             label="land_events")


def test_alert_sink_roundtrip_preserves_lines(spark):
    from pyspark.sql import functions as F

    from clickwatch.plans import jobs

    base = support.sf_dir("sf0.01")
    back = stream_jobs.alert_sink_roundtrip(spark, base)
    dirs = {"ctr_uid": "fraudulent_ctr_uid_detection", "ctr_ip": "fraudulent_ctr_ip_detection",
            "fast_click_uid": "fraudulent_impressionid_tmstp_per_uid",
            "fast_click_ip": "fraudulent_impressionid_tmstp_per_ip"}
    lines = jobs.alert_lines(spark, base)
    mapping = F.create_map(*[x for k, v in dirs.items() for x in (F.lit(k), F.lit(v))])
    want = lines.select(mapping[F.col("rule")].alias("sink_dir"), "bucket", "line")
    support.assert_same_rows(support.spark_rows(back), support.spark_rows(want), label="roundtrip")


def test_key_totals_equal_counts_over_the_archive(spark):
    from pyspark.sql import functions as F

    from clickwatch.plans import jobs

    base = support.sf_dir("sf0.001")
    found = stream_jobs.live_key_totals(spark, base)
    events = jobs.decode_messages(spark, base)
    counts = [F.count("*").alias("events"), F.count_if(F.col("event_type") == "click").alias("clicks"), F.max("ts_sec").alias("last_ts")]
    want = None
    for key in ("uid", "ip"):
        part = events.groupBy(F.lit(key).alias("key_column"), F.col(key).alias("key")).agg(*counts)
        want = part if want is None else want.unionByName(part)
    support.assert_same_rows(support.spark_rows(found, want.columns), support.spark_rows(want), label="totals")
    pairs = stream_jobs.stream_impression_pairs(spark, base).agg(F.count("*"), F.sum("gap_sec")).first()
    for key in ("uid", "ip"):
        assert tuple(found.where(F.col("key_column") == key).agg(F.sum("pairs"), F.sum("gap_sum")).first()) == tuple(pairs)


def test_the_first_batch_joins_nothing(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "topic string")
    joined = spark.range(3).selectExpr("cast(id as string) topic").join(table.read(-1), "topic", "left")
    assert "Join" not in support.explained(joined) and joined.count() == 3
