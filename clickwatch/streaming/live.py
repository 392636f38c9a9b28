"""The live detectors, one micro-batch at a time.

Every detector here is the batch operator from ``clickwatch.operators`` with a
``WindowHook``, so dump and stream share one implementation. The hook

* leaves out what came too late for a window, judged by broker time (see ``lateness``);
* adds the batch's rows to the windows that were still open after the batch before;
* hands on the windows that closed: those whose last admissible arrival lies before
  the time up to which all broker partitions have been read.

A partition that lags keeps its windows open, so it loses nothing, and how the stream is cut
into micro-batches changes no result. A window is given once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwatch.functions.expressions import is_click, single_precision_ratio
from clickwatch.functions.windows import WindowHook
from clickwatch.operators import alerts as A
from clickwatch.operators.ctr import ctr_alerts, is_high_ctr
from clickwatch.operators.pairing import fast_click_alerts, impression_pairs, running_gap
from clickwatch.sources.messages import EVENT_COLUMNS
from clickwatch.streaming.landing import EVENTS, landed_messages, of_kind, slowest_clock
from clickwatch.streaming.lateness import DEFAULT_LATENESS_MS, deadline_ms, on_time
from clickwatch.streaming.tables import BatchTable, Totals

ARRIVAL_ORDER = ("broker_time", "topic", "kafka_partition", "kafka_offset")
PAIR_COLUMNS = ["impression_id", "window_start", "window_end", "uid", "ip", "gap_sec"]
PAIRS = "impression_id string, window_start long, window_end long, uid string, ip string, gap_sec long"
# What pairing needs of an event.
PAIRED = ("impression_id string, ts_sec long, broker_time timestamp, topic string, kafka_partition int, kafka_offset long, "
          "uid string, ip string")

# How rows of one window become one, and what the batch operators call the results.
_MERGE = {"n": F.sum, "clicks": F.sum, "low": F.min, "high": F.max}
_NAMES = {
    "ctr": {"clicks": "clicks", "n": "_n"},
    "span": {"n": "clicks", "low": "_lo", "high": "_hi"},
}


class LiveBatch:
    """One landed micro-batch and what the detectors know from those before it.

    Each window table, ``pairs`` and ``add_totals`` write the state of this batch when they are used.
    """

    def __init__(self, spark: SparkSession, root: str, batch_id: int, lateness_ms: int = DEFAULT_LATENESS_MS):
        self.spark, self.root, self.batch_id, self.lateness_ms = spark, root, batch_id, lateness_ms
        self.read_until = slowest_clock(spark, f"{root}/landed", batch_id)
        self.read_before = slowest_clock(spark, f"{root}/landed", batch_id - 1)
        self.events = of_kind(landed_messages(spark, f"{root}/landed").read(batch_id), EVENTS).select(*EVENT_COLUMNS)
        self.totals = key_totals(spark, root)

    def windows(self, name: str, wanted: Column | None = None) -> WindowHook:
        """A hook that keeps the open windows under ``name`` and gives those that closed in this batch.

        Of the closed ones, only those that are ``wanted`` are written, a condition on the window's sums.
        """

        def in_time(rows: DataFrame) -> DataFrame:
            close = deadline_ms("window_end", self.lateness_ms)
            return rows.where(on_time("broker_time", "window_end", self.lateness_ms) & (close > self.read_before))

        def add(rows: DataFrame, group: Sequence[str], kind: str, options: dict) -> DataFrame:
            return self._closed(name, rows, group, kind, wanted)

        return WindowHook(carry=ARRIVAL_ORDER, transform=in_time, aggregate=add)

    def _closed(self, name: str, rows: DataFrame, group: Sequence[str], kind: str, wanted: Column | None) -> DataFrame:
        one = {"n": F.lit(1).cast("long")}
        if kind == "ctr":
            one["clicks"] = F.col("_click").cast("long")
        else:
            one |= {"low": F.col("ts_sec"), "high": F.col("ts_sec")}
        new = rows.select(*group, *(column.alias(part) for part, column in one.items()))
        table = BatchTable(self.spark, f"{self.root}/windows/{name}", T.StructType([*new.schema, T.StructField("closed", T.BooleanType())]))
        held = table.read(self.batch_id - 1).where("not closed").drop("closed")
        merged = new.unionByName(held).groupBy(*group).agg(*(_MERGE[part](part).alias(part) for part in one))
        merged = merged.withColumn("closed", deadline_ms("window_end", self.lateness_ms) <= self.read_until)
        table.write(merged if wanted is None else merged.where(~F.col("closed") | wanted), self.batch_id)
        return table.read(self.batch_id).where("closed").select(*group, *(F.col(k).alias(v) for k, v in _NAMES[kind].items()))

    @cached_property
    def pairs(self) -> DataFrame:
        """The pairs of the windows that closed, credited to the event that arrived first.

        Few windows hold a pair. So what waits for the next batch are the events of open
        windows, not the windows, and only windows that close now are put together.
        """
        waiting = BatchTable(self.spark, f"{self.root}/windows/pairs", PAIRED)
        events = self.events.select("impression_id", "ts_sec", *ARRIVAL_ORDER, "uid", "ip").unionByName(waiting.read(self.batch_id - 1))
        last_end = F.col("ts_sec") - F.pmod("ts_sec", F.lit(30)) + 60
        still_open = on_time("broker_time", last_end, self.lateness_ms) & (deadline_ms(last_end, self.lateness_ms) > self.read_until)
        # This follows from the condition above. As a plain comparison it lets Spark skip files that hold only older events.
        recent = F.col("ts_sec") > (self.read_until - self.lateness_ms) // 1000 - 60
        waiting.write(events.where(recent & still_open), self.batch_id)

        def closing(rows: DataFrame) -> DataFrame:
            close = deadline_ms("window_end", self.lateness_ms)
            return rows.where(on_time("broker_time", "window_end", self.lateness_ms) & (close > self.read_before) & (close <= self.read_until))

        found = impression_pairs(events, 60, 30, order_by=ARRIVAL_ORDER, carry=("uid", "ip"), window_hook=WindowHook(transform=closing))
        table = BatchTable(self.spark, f"{self.root}/pairs", PAIRS)
        table.write(found.select(*PAIR_COLUMNS), self.batch_id)
        return table.read(self.batch_id)

    def carried(self, key: str) -> DataFrame:
        """Each key's gap sum and number of pairs before this batch."""
        known = self.totals.until(self.batch_id - 1).where((F.col("key_column") == key) & (F.col("pairs") > 0))
        return known.select(F.col("key").alias(key), "gap_sum", "pairs")

    def running_gap(self, key: str) -> DataFrame:
        return running_gap(self.pairs, key, self.carried(key))

    def ctr_alerts(self, key: str, size: int, slide: int) -> DataFrame:
        displays = F.col("n") - F.col("clicks")
        high = is_high_ctr(ctr=single_precision_ratio("clicks", displays), displays=displays)
        return ctr_alerts(self.events, key, size, slide, window_hook=self.windows(f"ctr_{key}", high))

    def fast_click_alerts(self, key: str) -> DataFrame:
        return fast_click_alerts(self.events, key, pairs=self.pairs, carried=self.carried(key))

    def add_totals(self, alerts: DataFrame) -> None:
        """Add the batch's events, pairs and alerts to each user's and IP's totals."""
        parts = []
        for key in ("uid", "ip"):
            one = {"events": F.lit(1), "clicks": is_click().cast("int"), "last_ts": F.col("ts_sec")}
            parts.append(_additions(self.events, key, F.col(key), one))
            parts.append(_additions(self.pairs, key, F.col(key), {"gap_sum": F.col("gap_sec"), "pairs": F.lit(1)}))
            parts.append(_additions(alerts.where(F.col("rule").endswith(f"_{key}")), key, F.col("alert_key"),
                                    {"alerts": F.lit(1), "first_alert": F.col("window_end")}))
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        self.totals.add(rows, self.batch_id)


# What is known of each user and IP; ``first_alert`` is the end of the first window with an alert.
TOTALS = {"events": F.sum, "clicks": F.sum, "last_ts": F.max, "gap_sum": F.sum, "pairs": F.sum, "alerts": F.sum, "first_alert": F.min}


def key_totals(spark: SparkSession, root: str) -> Totals:
    """The running totals of all users and IPs of a live job."""
    return Totals(spark, f"{root}/totals", {"key_column": "string", "key": "string"}, TOTALS)


def _additions(rows: DataFrame, key_column: str, key: Column, values: dict[str, Column]) -> DataFrame:
    columns = [values.get(name, F.lit(0 if merge is F.sum else None)).cast("long").alias(name) for name, merge in TOTALS.items()]
    return rows.where(key.isNotNull()).select(F.lit(key_column).alias("key_column"), key.alias("key"), *columns)


RULES: dict[str, Callable[[LiveBatch], DataFrame]] = {
    "ctr_uid": lambda batch: A.ctr_to_alerts(batch.ctr_alerts("uid", 60, 30), "ctr_uid", "uid"),
    "ctr_ip": lambda batch: A.ctr_to_alerts(batch.ctr_alerts("ip", 300, 60), "ctr_ip", "ip"),
    "fast_click_uid": lambda batch: A.fast_click_to_alerts(batch.fast_click_alerts("uid"), "fast_click_uid", "uid"),
    "fast_click_ip": lambda batch: A.fast_click_to_alerts(batch.fast_click_alerts("ip"), "fast_click_ip", "ip"),
}
