"""Display-to-click timing: impression pairing and the running-mean latency detector.

An impression should have one display and at most one click under the same id.
For every sliding window, the events of one impression that fall in it are paired
when there are exactly two of them (of any type: two displays pair up too, and a
click stamped before its display still pairs). The pair's gap is the absolute
difference of the two times and it is credited to the key of the earlier event.
A pair held by two overlapping windows counts twice, so short gaps weigh more.

Each key then keeps a running mean of its pair gaps that never resets; the
latency detector alerts on every pair for which that mean is below a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwatch.functions.expressions import single_precision_ratio
from clickwatch.functions.windows import WindowHook, explode_windows, window_starts

FAST_CLICK_LABELS = {
    "uid": "Fraudulent uid (Timestamp between click and display)",
    "ip": "Fraudulent ip (Timestamp between click and display)",
}
DEFAULT_PAIR_WINDOW = (60, 30)
DEFAULT_GAP_THRESHOLD = 1.0
# Length of a block of windows that are paired in one place, in slides.
BLOCK_SLIDES = 20


def gather_impressions(events: DataFrame, size: int, slide: int) -> DataFrame:
    """One row per event and window, all windows of an impression that start in one ``_block`` of time in one partition.

    The events are shuffled before they are repeated for each window that holds them. Blocks of
    time spread a hot impression id; only events near a block's start go to two blocks.
    """
    block = BLOCK_SLIDES * slide
    blocks = F.array_distinct(F.transform(window_starts("ts_sec", size, slide), lambda start: F.floor(start / block)))
    dealt = events.withColumn("_block", F.explode(blocks)).repartition("impression_id", "_block")
    return explode_windows(dealt, "ts_sec", size, slide).where(F.floor(F.col("window_start") / block) == F.col("_block"))


def impression_pairs(events: DataFrame, size: int = 60, slide: int = 30,
                     order_by: Sequence[str] = ("ts_sec", "line_no"),
                     carry: Sequence[str] = ("uid", "ip", "line_no"),
                     window_hook: WindowHook | None = None) -> DataFrame:
    """Pairs per (impression_id, window) holding exactly two events.

    ``order_by`` decides which event is "earlier" (event time then line number for
    a dump; arrival order for a stream) and ``carry`` names that event's columns to
    keep. Output: ``impression_id, window_start, window_end, gap_sec`` plus the
    carried columns of the earlier event.

    ``window_hook`` lets a stream choose among the (event, window) rows. All other steps
    follow the one shuffle of ``gather_impressions``.
    """
    hook = window_hook or WindowHook()
    keep = list(dict.fromkeys(["impression_id", "ts_sec", *order_by, *carry, *hook.carry]))
    ev = events.where(F.col("impression_id").isNotNull() & F.col("ts_sec").isNotNull()).select(*keep)
    first = F.min(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
                           *[F.col(c).alias(c) for c in carry]))
    agg = hook.apply(gather_impressions(ev, size, slide)).groupBy("impression_id", "_block", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("ts_sec").alias("_t0"),
        F.max("ts_sec").alias("_t1"),
        first.alias("_first"),
    )
    return agg.where(F.col("_n") == 2).select(
        "impression_id", "window_start", "window_end",
        *[F.col(f"_first.{c}").alias(c) for c in carry],
        (F.col("_t1") - F.col("_t0")).alias("gap_sec"),
    )


def running_totals(rows: DataFrame, key: str, values: dict[str, str | Column], carried: DataFrame | None = None) -> DataFrame:
    """Add running sums of ``values`` per key, in ``(window_start, impression_id)`` order.

    The totals include the current row. Rows with a null key are left out.

    Skew: a running total over a whole key would put a hot key's rows in one
    task. Instead the rows are summed per (key, window_start) first, the
    per-window totals get a prefix sum per key (at most one row per window slide
    of history, whatever the traffic), and the final running sum runs per
    (key, window_start), so a hot key is spread over its windows.

    ``carried`` holds totals to go on from, one row per key.
    """
    p = rows.where(F.col(key).isNotNull())
    per_window = p.groupBy(key, "window_start").agg(*(F.sum(value).alias(name) for name, value in values.items()))
    before = Window.partitionBy(key).orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_window.select(
        key, "window_start", *(F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_base_{name}") for name in values))
    if carried is not None:
        earlier = carried.select(key, *(F.col(name).alias(f"_carried_{name}") for name in values))
        offsets = offsets.join(earlier, key, "left").select(key, "window_start", *(
            (F.col(f"_base_{name}") + F.coalesce(f"_carried_{name}", F.lit(0))).alias(f"_base_{name}") for name in values))
    within = (Window.partitionBy(key, "window_start").orderBy("impression_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = [(F.col(f"_base_{name}") + F.sum(value).over(within)).cast("long").alias(name) for name, value in values.items()]
    return p.join(offsets, [key, "window_start"]).select(*p.columns, *totals)


def running_gap(pairs: DataFrame, key: str, carried: DataFrame | None = None) -> DataFrame:
    """Running gap sum, pair count and mean per key, one row per pair (see ``running_totals``).

    ``mean_gap`` is rounded to single precision like the live detector's.
    ``carried`` holds totals to go on from (``key, gap_sum, pairs``), one row per key.
    Output: ``key, window_start, impression_id, gap_sec, gap_sum, pairs, mean_gap``.
    """
    p = pairs.select(key, "window_start", "impression_id", "gap_sec")
    out = running_totals(p, key, {"gap_sum": "gap_sec", "pairs": F.lit(1)}, carried)
    return out.withColumn("mean_gap", single_precision_ratio("gap_sum", "pairs"))


def fast_click_rule(running: DataFrame, threshold: float = DEFAULT_GAP_THRESHOLD) -> DataFrame:
    """Keep pairs whose running mean gap is strictly below ``threshold`` seconds."""
    return running.where(F.col("mean_gap") < F.lit(float(threshold)))


def fast_click_alerts(events: DataFrame, key: str, threshold: float = DEFAULT_GAP_THRESHOLD,
                      size: int = 60, slide: int = 30, label: str | None = None,
                      pairs: DataFrame | None = None, carried: DataFrame | None = None) -> DataFrame:
    """Latency alerts: ``key, window_start, window_end, impression_id, mean_gap, label``.

    ``pairs`` may be passed to share one pairing between the user and IP detectors, and
    ``carried`` to go on from earlier totals (see ``running_gap``).
    """
    if pairs is None:
        pairs = impression_pairs(events, size, slide)
    alerts = fast_click_rule(running_gap(pairs, key, carried), threshold)
    return alerts.select(
        key, "window_start", (F.col("window_start") + F.lit(size)).alias("window_end"),
        "impression_id", "mean_gap",
        F.lit(label or FAST_CLICK_LABELS.get(key, f"Fraudulent {key}")).alias("label"),
    )
