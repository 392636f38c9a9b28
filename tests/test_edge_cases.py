"""Hand-built inputs pinning the detectors' exact semantics, odd rows included."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from clickwatch.operators import alerts as A
from clickwatch.operators import profile as P
from clickwatch.operators.ctr import ctr_rule, windowed_ctr
from clickwatch.operators.pairing import impression_pairs, running_gap
from clickwatch.sources.messages import decode_payloads

T0 = 1704067200  # 2024-01-01 00:00:00 UTC
EV_SCHEMA = "line_no long, event_type string, uid string, ip string, impression_id string, ts_sec long, ua string"


def events(spark, rows):
    """rows: (event_type, uid, ip, impression_id, seconds after T0 or None)."""
    data = [(i, t, u, ip, imp, None if s is None else T0 + s, None) for i, (t, u, ip, imp, s) in enumerate(rows)]
    return spark.createDataFrame(data, EV_SCHEMA)


def ctr_case(spark, clicks, others, other_type="display"):
    rows = [("click", "a", "x", f"c{i}", 5) for i in range(clicks)]
    rows += [(other_type, "a", "x", f"d{i}", 5) for i in range(others)]
    return windowed_ctr(events(spark, rows), "uid", 60, 30).where(F.col("window_start") == T0)


@pytest.mark.parametrize("clicks,others,ctr,alert", [
    (1, 10, 0.10000000149011612, False),
    (4, 10, 0.4000000059604645, True),
    (4, 20, 0.20000000298023224, True),
    (4, 21, 0.190476194024086, False),
    (3, 4, 0.75, False),
    (4, 4, 1.0, False),
    (5, 4, 1.25, False),
    (5, 0, 0.0, False),
])
def test_ctr_rule(spark, clicks, others, ctr, alert):
    m = ctr_case(spark, clicks, others)
    row = m.first()
    assert row["clicks"] == clicks and row["displays"] == others
    assert row["ctr"] == ctr
    assert (ctr_rule(m).count() == 1) is alert


def test_any_other_type_counts_as_display(spark):
    m = ctr_case(spark, 4, 5, other_type="Click")
    assert m.first()["ctr"] == 0.800000011920929
    assert ctr_rule(m).count() == 1


def test_null_type_counts_as_display_and_null_key_is_dropped(spark):
    rows = [("click", "a", "x", "i1", 5), (None, "a", "x", "i2", 6), ("click", None, "x", "i3", 7),
            ("click", "a", "x", "i4", None)]
    m = windowed_ctr(events(spark, rows), "uid", 60, 30).where(F.col("window_start") == T0).first()
    assert (m["clicks"], m["displays"]) == (1, 1)


def pairs_of(spark, rows):
    p = impression_pairs(events(spark, rows), 60, 30)
    return sorted((r["window_start"] - T0, r["gap_sec"], r["uid"]) for r in p.collect())


@pytest.mark.parametrize("rows,expected", [
    ([("display", "a", "x", "i", 5), ("click", "a", "x", "i", 5)], [(-30, 0, "a"), (0, 0, "a")]),
    ([("display", "a", "x", "i", 29), ("click", "a", "x", "i", 32)], [(0, 3, "a")]),
    ([("display", "a", "x", "i", 0), ("click", "a", "x", "i", 59)], [(0, 59, "a")]),
    ([("display", "a", "x", "i", 29), ("click", "a", "x", "i", 60)], []),
    ([("click", "a", "x", "i", 5), ("display", "a", "x", "i", 8)], [(-30, 3, "a"), (0, 3, "a")]),
    ([("display", "a", "x", "i", 5), ("display", "a", "x", "i", 6)], [(-30, 1, "a"), (0, 1, "a")]),
    ([("display", "a", "x", "i", 5), ("click", "a", "x", "i", 6), ("click", "a", "x", "i", 7)], []),
    ([("display", "a", "x", "i", 5), ("click", "a", "x", "i", 6), ("click", "a", "x", "i", 40)], [(-30, 1, "a")]),
    ([("display", "a", "x", "i", 5)], []),
    ([("display", "a", "x", "i", 5), ("click", "b", "x", "i", 6)], [(-30, 1, "a"), (0, 1, "a")]),
])
def test_pairing(spark, rows, expected):
    assert pairs_of(spark, rows) == expected


def test_running_mean_never_resets(spark):
    rows = [("display", "a", "x", "i1", 5), ("click", "a", "x", "i1", 5),
            ("display", "a", "x", "i2", 29), ("click", "a", "x", "i2", 32),
            ("display", "a", "x", "i3", 95), ("click", "a", "x", "i3", 95)]
    r = running_gap(impression_pairs(events(spark, rows), 60, 30), "uid").orderBy("window_start", "impression_id")
    got = [(x["window_start"] - T0, x["impression_id"], x["gap_sum"], x["pairs"]) for x in r.collect()]
    assert got == [(-30, "i1", 0, 1), (0, "i1", 0, 2), (0, "i2", 3, 3), (60, "i3", 3, 4), (90, "i3", 3, 5)]
    means = [x["mean_gap"] for x in r.collect()]
    assert means[2] == 1.0 and means[3] == 0.75 and means[4] == float(np.float32(0.6))


# Made-up broker payloads for the decoder, including deliberately broken ones.
WIRE = '{"eventType":"click","uid":"a","ip":"x","impressionId":"i1","timestamp":1704067205}'


@pytest.mark.parametrize("payload,reason,uid,ts", [
    (WIRE, None, "a", 1704067205),
    (WIRE.replace('"uid":"a"', '"uid":7'), None, "7", 1704067205),
    (WIRE.replace("1704067205", '"1704067205"'), None, "a", 1704067205),
    (WIRE.replace("1704067205", "1704067205.9"), None, "a", 1704067205),
    (WIRE.replace('"uid":"a"', '"uid":"a ","extra":{"uid":"b"}'), None, "a ", 1704067205),
    (WIRE.replace('"uid":"a",', ""), "missing_field", None, None),
    (WIRE.replace('"uid":"a"', '"uid":null'), "missing_field", None, None),
    (WIRE.replace("1704067205", '"soon"'), "bad_timestamp", None, None),
    (WIRE.replace("1704067205", "1e17"), "bad_timestamp", None, None),
    (WIRE.replace("1704067205", "1704067205123"), "bad_timestamp", None, None),
    (WIRE[:40], "not_json", None, None),
    ("[1, 2]", "not_json", None, None),
    ("", "not_json", None, None),
    (None, "not_json", None, None),
])
def test_decoding(spark, payload, reason, uid, ts):
    value = None if payload is None else payload.encode("utf-8")
    df = spark.createDataFrame([(value,)], "msg_value binary")
    r = decode_payloads(df).first()
    assert r["reason"] == reason
    if reason is None:
        assert r["uid"] == uid and r["ts_sec"] == ts


def test_invalid_utf8_is_not_json(spark):
    df = spark.createDataFrame([(b'{"eventType":"click","uid":"\xc3\x28"}',)], "msg_value binary")
    assert decode_payloads(df).first()["reason"] == "not_json"


PROFILE_ROWS = [("display", "a", "x", "i1", 0), ("click", "a", "x", "i1", 2), ("click", "a", "x", "i1", 9),
                ("display", "a", "x", "i2", 10), ("click", "a", "x", "i2", 110), ("display", "b", "x", "i3", 20),
                ("click", "c", "x", "i3", 21), ("display", "b", "y", "i4", 30), ("click", "b", "y", "i4", 30),
                ("display", "b", "y", "i5", 40), ("click", "a", "x", "i2", 120)]


def test_offline_profile(spark):
    ev = events(spark, PROFILE_ROWS)
    assert P.event_count(ev).first()["events"] == 11
    assert P.max_events_per_impression(ev).first()["max_events"] == 3
    cov = P.impression_coverage(ev).first()
    assert (cov["impressions"], cov["displays"]) == (5, 5)
    assert P.global_ctr(ev).first()["ctr"] == 1.2
    stats = {r["uid"]: (r["min_delay"], r["max_delay"], r["mean_delay"])
             for r in P.click_delay_stats(P.click_delay(ev, "uid"), "uid").collect()}
    assert stats == {"a": (2, 100, 51.0), "b": (0, 0, 0.0)}
    ip_stats = {r["ip"]: r["mean_delay"] for r in P.click_delay_stats(P.click_delay(ev, "ip"), "ip").collect()}
    assert math.isclose(ip_stats["x"], 103 / 3) and ip_stats["y"] == 0.0
    life = {r["uid"]: (r["clicks"], r["displays"], r["ctr"]) for r in P.lifetime_ctr(ev, "uid").collect()}
    assert life["a"] == (4, 2, 2.0) and life["c"] == (1, 0, None) and math.isclose(life["b"][2], 1 / 3)
    rng = P.heavy_clicker_ctr_range(P.lifetime_ctr(ev, "uid")).first()
    assert (rng["min_ctr"], rng["max_ctr"]) == (2.0, 2.0)
    assert math.isclose(P.single_clicker_mean_ctr(P.lifetime_ctr(ev, "uid")).first()["mean_ctr"], 1 / 3)


def test_alert_line_format(spark):
    df = spark.createDataFrame(
        [("ctr_uid", "a", T0, T0 + 60, None, 0.4000000059604645, 4),
         ("fast_click_ip", "1.2.3.4", T0, T0 + 60, "i1", 2.0e-4, None),
         ("fast_click_uid", "u", T0, T0 + 60, "i2", 0.0, None)],
        "rule string, alert_key string, window_start long, window_end long, impression_id string, "
        "metric double, clicks long")
    got = {r["rule"]: (r["bucket"], r["line"]) for r in A.alert_lines(df).collect()}
    assert got["ctr_uid"] == ("2024-01-01--00", "(Fraudulent UID,a,CTR,0.4000000059604645,NB_clicks,4)")
    assert got["fast_click_ip"][1] == ("(Fraudulent ip (Timestamp between click and display),1.2.3.4,"
                                       "Mean Time between click and display,2.0E-4)")
    assert got["fast_click_uid"][1].endswith(",0.0)")


def test_jsonl_dump_scan_keeps_incomplete_lines(spark, tmp_path):
    # Made-up dump lines; the third is deliberately broken, the fourth has no IP and a bad time.
    path = tmp_path / "dump.json"
    path.write_text("\n".join([WIRE, WIRE.replace('"click"', '"display"'), WIRE[:30],
                               '{"eventType": "click", "uid": "only", "timestamp": "soon", "ua": "x"}']) + "\n")
    from clickwatch.sources.event_log import EVENT_LOG_COLUMNS, scan_jsonl_dump

    df = scan_jsonl_dump(spark, str(path))
    assert df.columns == EVENT_LOG_COLUMNS
    rows = df.collect()
    assert sorted(r["event_type"] for r in rows) == ["click", "click", "display"]
    assert [tuple(r)[1:] for r in rows if r["uid"] == "only"] == [("click", "only", None, None, None, "x")]


def test_windows_when_slide_does_not_divide_size(spark):
    from clickwatch.functions.windows import explode_windows

    df = spark.createDataFrame([(5,), (25,), (-7,)], "ts_sec long")
    got = sorted((r["ts_sec"], r["window_start"]) for r in explode_windows(df, "ts_sec", 50, 30).collect())
    assert got == [(-7, -30), (5, -30), (5, 0), (25, 0)]
