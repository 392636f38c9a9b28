"""The arrival-time lateness rule shared by the live detectors.

An event counts in a window only if it arrived (broker time, in milliseconds)
before ``window_end + lateness - 1 ms``, that is within ``lateness`` of the
window's end; otherwise it is left out of that window only, and may still count
in a later window holding it. Because it depends on each event's own arrival
time, the rule gives the same result however a stream is split into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwatch.functions.windows import explode_windows

DEFAULT_LATENESS_MS = 10_000


def deadline_ms(window_end: str | Column, lateness_ms: int = DEFAULT_LATENESS_MS) -> Column:
    """The last arrival instant (exclusive, in epoch ms) at which a window still counts."""
    end = F.col(window_end) if isinstance(window_end, str) else window_end
    return end * F.lit(1000) + F.lit(lateness_ms - 1)


def on_time(arrival: str | Column = "broker_time", window_end: str | Column = "window_end",
            lateness_ms: int = DEFAULT_LATENESS_MS) -> Column:
    """True when the event arrived in time to count in the window."""
    a = F.col(arrival) if isinstance(arrival, str) else arrival
    return F.unix_millis(a) < deadline_ms(window_end, lateness_ms)


def late_event_windows(events: DataFrame, key: str = "uid", size: int = 60, slide: int = 30,
                       lateness_ms: int = DEFAULT_LATENESS_MS) -> DataFrame:
    """Per (key, window) holding an event: how many counted (``on_time``) and how many
    arrived too late (``late``). Works on a table of landed events, late ones included."""
    ev = events.where(F.col(key).isNotNull()).select(key, "ts_sec", "broker_time")
    win = explode_windows(ev, "ts_sec", size, slide)
    flag = on_time("broker_time", "window_end", lateness_ms)
    return win.groupBy(key, "window_start", "window_end").agg(
        F.count_if(flag).alias("on_time"), F.count_if(~flag).alias("late"))
