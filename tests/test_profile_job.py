"""The whole profile as one job, and the dump extracted from the broker.

The messages are made up for the tests.
"""

import json
from datetime import UTC, datetime

import support

from clickwatch.plans import jobs, profiling
from clickwatch.streaming.replay import MESSAGE_SCHEMA


def test_stream_dump_keeps_incomplete_events_once(spark, tmp_path):
    whole = {"eventType": "click", "uid": 7, "ip": "i", "impressionId": "line\nbreak", "timestamp": 5.9, "ua": "b"}
    values = [json.dumps(whole, indent=1), json.dumps({"uid": "u", "timestamp": "soon"}), "{}", "[1]", "{broken"]
    rows = [(None, v.encode(), "clicks", 0, n, datetime.fromtimestamp(n, UTC), 1) for n, v in enumerate(values)]
    retried = [*rows[0][:4], 9, *rows[0][5:]]
    messages = spark.createDataFrame([*rows, rows[0], rows[1], tuple(retried)], MESSAGE_SCHEMA)
    messages.write.parquet(f"{tmp_path}/ad_messages.parquet")
    found = jobs.load_stream_dump(spark, str(tmp_path))
    assert found.columns == ["event_type", "uid", "ip", "impression_id", "ts_sec", "ua"]
    complete = ("click", "7", "i", "line\nbreak", 5, "b")
    want = [complete, complete, (None, "u", None, None, None, None), (None,) * 6]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_profile_of_the_stream_equals_the_single_charts(spark, tmp_path):
    base = support.sf_dir("odd")
    jobs.load_stream_dump(spark, base).selectExpr("monotonically_increasing_id() as line_no", "*").write.parquet(
        f"{tmp_path}/event_log.parquet")
    charts = jobs.profile_stream_dump(spark, base).cache()
    assert charts.count() == charts.select("chart", "key_column", "position").distinct().count()
    for key in ("uid", "ip"):
        for chart in ("ctr_histogram", "delay_distribution", "ctr_distribution", "delay_density", "ctr_density"):
            want = getattr(jobs, f"{chart}_{key}")(spark, str(tmp_path))
            columns = ["position", "lo", "n", "density"]
            names = {"point_index": "position", "bin": "position", "point": "lo", "bin_lo": "lo"}
            want = want.withColumnsRenamed(names)
            columns = [name for name in columns if name in want.columns]
            got = charts.where(f"chart = '{chart}' and key_column = '{key}'").select(*columns)
            support.assert_same_rows(support.spark_rows(got), support.spark_rows(want, columns), label=f"{chart}_{key}")


def test_profile_parses_the_dump_once(spark, monkeypatch):
    seen, write = [], profiling.write_profile

    def noted(events, root):
        seen.append((events.storageLevel, support.explained(events.groupBy("uid").count())))
        write(events, root)

    monkeypatch.setattr(profiling, "write_profile", noted)
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert jobs.profile_stream_dump(spark, support.sf_dir("sf0.001")).count() > 0
    (level, plan), = seen
    assert level.useDisk and not level.useMemory and "InMemoryTableScan" in plan
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept, "the kept events are released"
