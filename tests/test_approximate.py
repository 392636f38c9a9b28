"""Approximate queries checked against exact figures: error bounds, not values."""

import math

import support

from clickwatch.plans import jobs


def test_approx_impression_coverage_within_two_percent(spark):
    base = support.sf_dir("sf0.1")
    est = jobs.approx_impression_coverage(spark, base).first()
    exact = jobs.impression_coverage(spark, base).first()
    assert abs(est["impressions_estimate"] - exact["impressions"]) <= 0.02 * exact["impressions"]
    assert est["displays"] == exact["displays"]


def test_approx_ctr_quantiles_rank_error(spark):
    base = support.sf_dir("sf0.01")
    vals = sorted(r["ctr"] for r in jobs.lifetime_ctr_uid(spark, base).collect() if r["ctr"] is not None)
    n = len(vals)
    got = {r["q"]: r["ctr_at_q"] for r in jobs.approx_ctr_quantiles_uid(spark, base).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        below = sum(1 for x in vals if x < v)
        at_or_below = sum(1 for x in vals if x <= v)
        assert below <= math.ceil((q + 0.01) * n)
        assert at_or_below >= math.floor((q - 0.01) * n)


def test_earliest_events_is_a_top_ten(spark):
    base = support.sf_dir("odd")
    got = jobs.earliest_events(spark, base).collect()
    all_ts = sorted(r["ts_sec"] for r in spark.read.parquet(f"{base}/event_log.parquet").collect()
                    if r["ts_sec"] is not None)
    assert len(got) == 10
    assert max(r["ts_sec"] for r in got) == all_ts[9]
    assert [r["ts_sec"] for r in got] == sorted(r["ts_sec"] for r in got)
