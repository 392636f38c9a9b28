"""Streams lose nothing: lagging partitions, late redelivery, idle streams, repeated batches and hot keys.

The messages are made up for the tests.
"""

import json
import random
import re
import time
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from clickwatch.operators.alerts import ctr_to_alerts, fast_click_to_alerts
from clickwatch.operators.ctr import ctr_alerts
from clickwatch.operators.pairing import fast_click_alerts, impression_pairs
from clickwatch.streaming import jobs as stream_jobs
from clickwatch.streaming import service
from clickwatch.streaming.landing import (BLOCKS, EVENTS, QUARANTINE, RANGES, decode_once, land_batch, landed, merge_ranges, offset_blocks,
                                          offset_ranges)
from clickwatch.streaming.live import LiveBatch
from clickwatch.streaming.replay import MESSAGE_SCHEMA, message_stream, write_part
from clickwatch.streaming.sinks import AlertFiles, append_lines
from clickwatch.streaming.tables import BatchTable, Totals
from support import explained

T0 = 1777939200 - 3600


def message(partition, offset, arrived, ts=None, uid="u", kind="click", value=None, impression=None):
    event = {"eventType": kind, "uid": uid, "ip": "i", "impressionId": impression or f"m{partition}-{offset}",
             "timestamp": ts if ts is not None else arrived}
    text = json.dumps(event) if value is None else value
    return (None, text.encode(), "clicks", partition, offset, datetime.fromtimestamp(arrived, UTC), 1)


def archive(spark, folder, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{folder}/ad_messages.parquet")
    return str(folder)


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_every_message_lands_once_however_late_and_in_any_time_zone(spark, tmp_path, new_york):
    late = [message(1, 0, T0 + 5), message(1, 1, T0 + 6, value="{broken")]
    batches = [
        [message(0, 0, T0), message(0, 1, T0 + 4000)],
        [message(0, 2, T0 + 9000), message(0, 2, T0 + 9000)],
        [*late, message(0, 1, T0 + 4000)],
        [*late, message(0, 4, T0 + 90_000, ts=T0 + 90_000 + 4 * 3600)],
    ]
    for number, rows in enumerate(batches):
        for _ in range(1 + number % 2):  # a batch that is repeated replaces itself
            land_batch(spark.createDataFrame(rows, MESSAGE_SCHEMA), str(tmp_path), number)
    events = landed(spark, str(tmp_path), EVENTS).select("kafka_partition", "kafka_offset", F.col("event_date").cast("string"))
    dates = {T0: "2026-05-04", T0 + 4000: "2026-05-05"}
    want = [(0, 0, dates[T0]), (0, 1, dates[T0 + 4000]), (0, 2, "2026-05-05"), (0, 4, "2026-05-06"), (1, 0, dates[T0])]
    assert sorted(map(tuple, events.collect())) == want
    rejects = landed(spark, str(tmp_path), QUARANTINE).select("kafka_partition", "kafka_offset", "reason", "raw_value").collect()
    assert [(r[0], r[1], r[2], bytes(r[3])) for r in rejects] == [(1, 1, "not_json", b"{broken")]
    ranges = BatchTable(spark, f"{tmp_path}/ranges", RANGES).read(3).drop("topic").collect()
    assert sorted(map(tuple, ranges)) == [(0, 0, 2), (0, 4, 4), (1, 0, 1)]


def test_ranges_join_across_blocks(spark):
    offsets = [*range(65_530, 65_545), 65_546, 65_547, 200_000]
    rows = spark.createDataFrame([("clicks", 0, n) for n in offsets], "topic string, kafka_partition int, kafka_offset long")
    found = offset_ranges(rows)
    assert sorted(map(tuple, found.drop("topic", "kafka_partition").collect())) == [(65_530, 65_544), (65_546, 65_547), (200_000, 200_000)]
    gap = spark.createDataFrame([("clicks", 0, 65_545, 65_545)], RANGES)
    assert merge_ranges(found.unionByName(gap)).count() == 2


def test_only_messages_with_copies_are_shuffled(spark, tmp_path):
    rows = [message(0, n, T0 + n) for n in range(1020, 1030)] + [message(0, 1025, T0 + 1025)] * 2
    batch, table = spark.createDataFrame(rows, MESSAGE_SCHEMA), BatchTable(spark, str(tmp_path), BLOCKS)
    table.write(offset_blocks(batch), 0)
    assert sorted(tuple(r)[2:] for r in table.read(0).collect()) == [(0, [1020], [1023], []), (1, [1024], [1029], [1])]
    found = decode_once(batch, table.read(0))
    plan = explained(found)
    shuffled = plan[plan.index("Exchange hashpartitioning("):]
    assert plan.count("Exchange hashpartitioning(") == 1
    # What is shuffled stands below the exchange: repeated offsets, and none of the others.
    assert "Filter coalesce(array_contains(repeated" in shuffled and "NOT coalesce(array_contains(repeated" not in shuffled
    assert sorted(r["kafka_offset"] for r in found.collect()) == [*range(1020, 1030)]


def test_last_windows_close_and_events_from_the_future_count(spark, tmp_path):
    base = archive(spark, tmp_path, [message(0, 0, T0), message(0, 1, T0 + 1), message(1, 0, T0 + 2, ts=T0 + 4 * 3600)])
    found = {(r["window_start"], r["clicks"]) for r in stream_jobs.stream_windowed_ctr_uid(spark, base).collect()}
    assert found == {(T0 - 30, 2), (T0, 2), (T0 + 4 * 3600 - 30, 1), (T0 + 4 * 3600, 1)}


def test_a_lagging_partition_keeps_windows_open(spark, tmp_path):
    """Partition 1 delivers 27 minutes late, in a batch of its own; its clicks still count in their window."""
    batches = [[message(0, 0, T0), message(0, 1, T0 + 1700)], [message(1, 0, T0 + 1)], [message(1, 1, T0 + 1800)]]
    closed = []
    for number, rows in enumerate(batches):
        land_batch(spark.createDataFrame(rows, MESSAGE_SCHEMA), f"{tmp_path}/landed", number, [("clicks", 0), ("clicks", 1)])
        batch = LiveBatch(spark, str(tmp_path), number)
        windows = stream_jobs.windowed_ctr(batch.events, "uid", 60, 30, batch.windows("ctr_uid"))
        closed.append(sorted((r["window_start"] - T0, r["clicks"]) for r in windows.collect()))
    assert closed == [[], [], [(-30, 2), (0, 2)]]


def test_means_go_on_over_batches_and_repeats_change_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Totals, "MERGE_EVERY", 3)
    shown = [[message(0, 4 * i + j, T0 + 600 * i + 5 * j, impression=f"m{i}-{j % 2}") for j in range(4)] for i in range(6)]
    found = []
    for number, rows in enumerate(shown):
        for _ in range(1 + (number in (2, 3))):
            land_batch(spark.createDataFrame(rows, MESSAGE_SCHEMA), f"{tmp_path}/landed", number)
            batch = LiveBatch(spark, str(tmp_path), number)
            running = batch.running_gap("uid").select("window_start", "impression_id", "gap_sum", "pairs").collect()
            batch.add_totals(spark.createDataFrame([], service.ALERT_SCHEMA))
        found += map(tuple, running)
    found.sort()
    assert len(found) == 20 and [(r[2], r[3]) for r in found] == [(10 * n, n) for n in range(1, 21)]


def test_a_restart_before_the_first_message_changes_nothing(spark, tmp_path):
    later = stream_jobs.RESTART_AT + 500
    shown = [message(0, n, later + n % 9, kind="click" if n % 3 == 0 else "display") for n in range(24)]
    base = archive(spark, tmp_path, shown)
    alerts = stream_jobs.stream_restart_alerts(spark, base).where("rule = 'ctr_uid'").collect()
    assert alerts and all(r["clicks"] == 8 and r["metric"] == pytest.approx(0.5) for r in alerts)


def test_the_live_job_closes_windows_on_an_idle_stream(spark, tmp_path):
    now = int(time.time()) - 90
    shown = [message(0, n, now + n % 3, kind="click" if n % 3 == 0 else "display") for n in range(24)]
    write_part(spark.createDataFrame([*shown, message(0, 99, now, value="{broken")], MESSAGE_SCHEMA), f"{tmp_path}/source")
    root = str(tmp_path / "job")
    query = service.start_live_job(message_stream(spark, f"{tmp_path}/source"), root, "1 second")
    alerts, deadline = [], time.time() + 90
    while len(alerts) < 4 and time.time() < deadline:
        time.sleep(3)
        done = query.lastProgress["batchId"] if query.lastProgress else -1
        alerts = service.alert_table(spark, root).read(*range(done + 1)).collect()
    query.stop()
    assert {(r["rule"], r["clicks"]) for r in alerts} == {("ctr_uid", 8), ("ctr_ip", 8)}
    lines = AlertFiles(spark, root).lines().collect()
    assert sorted((r["bucket"], r["line"]) for r in lines) == sorted((r["bucket"], r["line"]) for r in alerts)
    assert {r["reason"] for r in landed(spark, f"{root}/landed", QUARANTINE).collect()} == {"not_json"}


def test_merged_alert_files_hold_every_line_once(spark, tmp_path):
    root, files = str(tmp_path), AlertFiles(spark, str(tmp_path))

    def add(batch_id, *lines):
        rows = [("ctr_uid", line, bucket) for bucket, line in lines]
        append_lines(spark.createDataFrame(rows, "rule string, line string, bucket string"), f"{root}/sinks", batch_id)

    def seen(version):
        return sorted((r["bucket"], r["line"]) for r in files.lines(version).collect())

    first = [("a", "(x)"), ("a", "(x)"), ("a", "(with\na break)"), ("b", "(ü)")]
    add(0, *first[:2])
    add(1, *first[2:])
    version = files.merge(1)
    assert version == 0 and seen(-1) == seen(0) == sorted(first)
    add(2, ("a", "(new)"))
    assert seen(0) == sorted([*first, ("a", "(new)")])
    assert files.merge(1, 0) == 0, "nothing new up to that batch"
    assert files.merge(2, 0, largest=10) == 1 and seen(1) == sorted([*first, ("a", "(new)")])
    versions = {r["bucket"]: r["file"].split("/merged/files/")[1][0] for r in files.lines(1).collect()}
    assert versions == {"a": "1", "b": "0"}


def test_readers_open_no_merged_small_files(spark, tmp_path):
    files = AlertFiles(spark, str(tmp_path))
    rows = [("ctr_uid", "(u)", "a"), ("ctr_ip", "(i)", "a"), ("ctr_ip", "(i)", "b")]
    for batch_id in range(3):
        append_lines(spark.createDataFrame(rows, "rule string, line string, bucket string"), f"{tmp_path}/sinks", batch_id)
    lines = files.lines(files.merge(1))
    assert "Join" not in explained(lines)
    found = lines.collect()
    # Of each of the three hour folders one merged file, and what the last micro-batch added.
    scans = lines._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = [scans.apply(n).metrics() for n in range(scans.size())]
    assert sum(m.apply("numFiles").value() for m in metrics if m.contains("numFiles")) == len({r["file"] for r in found}) == 6
    assert sorted(r["line"] for r in found) == ["(i)"] * 6 + ["(u)"] * 3


def test_totals_read_few_batches(spark, tmp_path):
    totals = Totals(spark, str(tmp_path), {"key": "string"}, {"n": F.sum, "first": F.min})
    for batch_id in range(19):
        totals.add(spark.createDataFrame([("a", 1, batch_id), ("a", 1, 50)], "key string, n long, first long"), batch_id)
    assert [tuple(r) for r in totals.until(18).collect()] == [("a", 38, 0)]
    assert len(totals.until(18).inputFiles()) <= 2 * 8 and totals.until(-1).count() == 0


def test_corrections_name_what_late_events_change(spark, tmp_path):
    clicks = [message(0, n, T0 + n, kind="click" if n < 4 else "display") for n in range(9)]
    late = [message(1, 0, T0 + 500, ts=T0 + 5, kind="click")]
    missed = [message(2, n, T0 + 500, ts=T0 + n, uid="v", kind="click" if n < 4 else "display") for n in range(9)]
    base = archive(spark, tmp_path, clicks + late + missed)
    found = stream_jobs.correct_live_alerts(spark, base).where("rule = 'ctr_uid'").collect()
    seen = {(r["alert_key"], r["status"], r["live_clicks"], r["full_clicks"]) for r in found}
    # The late click makes as many clicks as displays, which is no alert.
    assert seen == {("u", "withdrawn", 4, None), ("v", "missed", None, 4)}
    tried = {r["lateness_sec"]: tuple(r)[2:6] for r in stream_jobs.lateness_backtest(spark, base).where("rule = 'ctr_uid'").collect()}
    # Two windows hold these events.
    assert tried[10] == (0, 0, 2, 2) and tried[600] == (2, 0, 0, 0)


def test_events_are_shuffled_before_they_are_repeated_for_windows(spark):
    events = spark.createDataFrame([], "impression_id string, ts_sec long, line_no long, uid string, ip string")
    plan = explained(impression_pairs(events))
    assert plan.count("Exchange") == 1 and plan.index("Generate explode(sequence(") < plan.index("Exchange")


def test_closed_windows_without_a_pair_are_not_kept(spark, tmp_path):
    rows = [message(0, n, T0 + n) for n in range(5)] + [message(0, 5, T0 + 1, impression="m0-0"), message(0, 6, T0 + 3600)]
    land_batch(spark.createDataFrame(rows, MESSAGE_SCHEMA), f"{tmp_path}/landed", 0)
    found = LiveBatch(spark, str(tmp_path), 0).pairs.collect()
    assert sorted((r["impression_id"], r["window_start"] - T0, r["gap_sec"]) for r in found) == [("m0-0", -30, 1), ("m0-0", 0, 1)]
    assert spark.read.parquet(f"{tmp_path}/windows/pairs").count() == 1


def test_only_recent_events_are_read_for_windows_still_open(spark, tmp_path, monkeypatch):
    rows = [message(0, n, T0 + n) for n in range(200)]
    land_batch(spark.createDataFrame(rows, MESSAGE_SCHEMA), f"{tmp_path}/landed", 0)
    plans, write = {}, BatchTable.write

    def noted(table, rows, *args):
        plans[table.path.removeprefix(f"{tmp_path}/")] = explained(rows)
        write(table, rows, *args)

    monkeypatch.setattr(BatchTable, "write", noted)
    assert LiveBatch(spark, str(tmp_path), 0).pairs.count() == 0
    assert re.search(r"PushedFilters: .*GreaterThan\(ts_sec,", plans["windows/pairs"])
    # An event waits until ten seconds, less a millisecond, after the end of its last window.
    want = [T0 + n for n in range(200) if ((T0 + n) // 30 * 30 + 60) * 1000 + 9999 > (T0 + 199) * 1000]
    assert sorted(r["ts_sec"] for r in spark.read.parquet(f"{tmp_path}/windows/pairs").collect()) == want


def test_closed_windows_without_an_alert_are_not_kept(spark, tmp_path):
    shown = [message(0, n, T0 + n % 9, kind="click" if n % 3 == 0 else "display") for n in range(24)]
    quiet = [message(1, n, T0 + 300 * n, uid="v") for n in range(5)] + [message(1, 9, T0 + 3600, uid="w")]
    land_batch(spark.createDataFrame(shown + quiet, MESSAGE_SCHEMA), f"{tmp_path}/landed", 0)
    # All windows that ended before the slower partition's last message have closed.
    land_batch(spark.createDataFrame([message(0, 99, T0 + 3600, uid="w")], MESSAGE_SCHEMA), f"{tmp_path}/landed", 1)
    alerts = [LiveBatch(spark, str(tmp_path), number).ctr_alerts("uid", 60, 30).collect() for number in (0, 1)]
    assert not alerts[0] and sorted((r["uid"], r["window_start"] - T0, r["clicks"]) for r in alerts[1]) == [("u", -30, 8), ("u", 0, 8)]
    kept = spark.read.parquet(f"{tmp_path}/windows/ctr_uid/batch_id=1").collect()
    assert {(r["uid"], r["closed"]) for r in kept} == {("u", True), ("w", False)}


def test_a_part_of_the_archive_is_read_alone(spark, tmp_path):
    shown = [message(0, n, T0 + 600 * n) for n in range(24)]
    messages = spark.read.parquet(archive(spark, tmp_path, shown) + "/ad_messages.parquet")
    part = stream_jobs.read_between(messages, F.unix_seconds("broker_time") + 3600, T0 + 3600, T0 + 7200)
    assert sorted(r["kafka_offset"] for r in part.collect()) == [*range(6)]
    # Conditions on the column itself, which the Parquet reader compares with each row group's bounds.
    assert re.search(r"broker_time#\d+ >= 2026-05-04 23:00:00", explained(part)) and re.search(r"broker_time#\d+ < 2026-05-05 01:00:00", explained(part))


def test_files_between_batches_are_small(spark, tmp_path):
    write_part(spark.createDataFrame([message(0, 0, T0)], MESSAGE_SCHEMA), f"{tmp_path}/source")
    table = BatchTable(spark, f"{tmp_path}/table", "n long")
    table.write(spark.createDataFrame([(1,)], "n long"), 0)
    files = [*spark.read.parquet(f"{tmp_path}/source").inputFiles(), *table.read(0).inputFiles()]
    assert len(files) >= 2 and all(".zstd." in file for file in files)


def test_events_are_blocked_once_an_alert_is_known(spark, tmp_path):
    shown = [message(0, n, T0 + n % 9, kind="click" if n % 3 == 0 else "display") for n in range(24)]
    # The first window with an alert ends at T0 + 30, and its alert is known ten seconds later.
    after = [message(1, 0, T0 + 39), message(1, 1, T0 + 40), message(1, 2, T0 + 40, uid="v"), message(1, 3, T0 + 900, ts=T0)]
    found = stream_jobs.block_flagged_traffic(spark, archive(spark, tmp_path, shown + after))
    assert found.count() == 28 and all(".zstd." in file for file in found.inputFiles())
    flags = {r["kafka_offset"]: (r["blocked_uid"], r["blocked_ip"]) for r in found.where("kafka_partition = 1").collect()}
    assert {n: flag[0] for n, flag in flags.items()} == {0: False, 1: True, 2: False, 3: True}
    # The IP's windows slide by a minute, and the first one ends with T0.
    assert flags[3][1] and not found.where("kafka_partition = 0 and (blocked_uid or blocked_ip)").count()
