"""Click-through-rate metrics and the high-CTR detectors.

Per key (a user id or an IP) and sliding window, the detector counts clicks and
everything else; anything that is not exactly ``click`` counts as a display, as
in the live job. The ratio is computed in single precision (see
``single_precision_ratio``), which decides whether a CTR of exactly 20 % alerts.

Plan shape: the window fan-out (``size / slide`` rows per event) is followed by a
hash aggregate whose partial phase runs before the shuffle, so a hot key such as
a carrier gateway IP is reduced map-side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwatch.functions.expressions import is_click, single_precision_ratio
from clickwatch.functions.windows import WindowHook, explode_windows

CTR_LABELS = {"uid": "Fraudulent UID", "ip": "Fraudulent IP"}

# Defaults of the live job: user windows 60 s every 30 s, IP windows 300 s every 60 s.
DEFAULT_WINDOWS = {"uid": (60, 30), "ip": (300, 60)}
DEFAULT_CTR_THRESHOLD = 0.2
DEFAULT_MIN_CLICKS = 3


def windowed_ctr(events: DataFrame, key: str, size: int, slide: int,
                 window_hook: WindowHook | None = None) -> DataFrame:
    """Clicks, non-clicks and their ratio per (key, window) holding at least one event.

    Input rows need ``key``, ``event_type`` and ``ts_sec``; rows with a null key or
    time are left out, and repeated rows count each time. ``window_hook`` lets a
    stream drop late (event, window) rows and add its event-time grouping column.
    Output: ``key, window_start, window_end, clicks, displays, ctr``.
    """
    hook = window_hook or WindowHook()
    ev = events.where(F.col(key).isNotNull()).select(
        key, "ts_sec", is_click("event_type").cast("int").alias("_click"), *hook.carry
    )
    win = hook.apply(explode_windows(ev, "ts_sec", size, slide))
    group = [key, "window_start", "window_end"]
    if hook.aggregate is not None:
        agg = hook.aggregate(win, group, "ctr", {})
    else:
        agg = win.groupBy(*group).agg(
            F.sum("_click").cast("long").alias("clicks"),
            F.count(F.lit(1)).alias("_n"),
        )
    return agg.select(
        key,
        "window_start",
        "window_end",
        "clicks",
        (F.col("_n") - F.col("clicks")).alias("displays"),
        single_precision_ratio("clicks", F.col("_n") - F.col("clicks")).alias("ctr"),
    )


def is_high_ctr(threshold: float = DEFAULT_CTR_THRESHOLD, min_clicks: int = DEFAULT_MIN_CLICKS,
                clicks_below_displays: bool = True, ctr: str | Column = "ctr", clicks: str | Column = "clicks",
                displays: str | Column = "displays") -> Column:
    """Whether a window has ``ctr > threshold`` and ``clicks > min_clicks`` (both strict).

    With ``clicks_below_displays`` the clicks must also be fewer than the displays,
    so a key that clicks every ad it is shown raises no alert, as in the live job.
    """
    ctr, clicks, displays = (F.col(c) if isinstance(c, str) else c for c in (ctr, clicks, displays))
    cond = (ctr > F.lit(float(threshold))) & (clicks > F.lit(int(min_clicks)))
    if clicks_below_displays:
        cond = cond & (clicks < displays)
    return cond


def ctr_rule(metrics: DataFrame, threshold: float = DEFAULT_CTR_THRESHOLD,
             min_clicks: int = DEFAULT_MIN_CLICKS, clicks_below_displays: bool = True) -> DataFrame:
    """Keep the windows of high CTR (see ``is_high_ctr``)."""
    return metrics.where(is_high_ctr(threshold, min_clicks, clicks_below_displays))


def ctr_alerts(events: DataFrame, key: str, size: int | None = None, slide: int | None = None,
               threshold: float = DEFAULT_CTR_THRESHOLD, min_clicks: int = DEFAULT_MIN_CLICKS,
               clicks_below_displays: bool = True, label: str | None = None,
               window_hook: WindowHook | None = None) -> DataFrame:
    """High-CTR alerts per key: ``key, window_start, window_end, clicks, displays, ctr, label``."""
    dsize, dslide = DEFAULT_WINDOWS[key] if key in DEFAULT_WINDOWS else (60, 30)
    metrics = windowed_ctr(events, key, size or dsize, slide or dslide, window_hook)
    alerts = ctr_rule(metrics, threshold, min_clicks, clicks_below_displays)
    return alerts.withColumn("label", F.lit(label or CTR_LABELS.get(key, f"Fraudulent {key}")))
