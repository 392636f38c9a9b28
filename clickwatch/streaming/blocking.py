"""Passing or blocking live events by the alerts already raised on their user and IP.

An alert is known ``KNOWN_AFTER`` seconds after its window's end. An event is judged once all
broker partitions have been read up to its arrival, as only then every earlier alert
has been raised; until then it waits in a table of its own.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from clickwatch.sources.messages import EVENT_COLUMNS
from clickwatch.streaming.live import LiveBatch
from clickwatch.streaming.tables import BatchTable

KNOWN_AFTER = 10
PASSED, BLOCKED = "passed", "blocked"


def judge(batch: LiveBatch) -> None:
    """Write the events that can be judged after this micro-batch to ``traffic``, by ``PASSED`` or ``BLOCKED``.

    Comes after the detectors' step, whose totals hold each key's first alert.
    """
    waiting = BatchTable(batch.spark, f"{batch.root}/waiting", batch.events.schema)
    events = waiting.read(batch.batch_id - 1).unionByName(batch.events)
    ready = F.unix_millis("broker_time") <= batch.read_until
    waiting.write(events.where(~ready), batch.batch_id)
    judged = events.where(ready)
    alerted = batch.totals.until(batch.batch_id).where("first_alert is not null")
    for key in ("uid", "ip"):
        first = alerted.where(F.col("key_column") == key).select(F.col("key").alias(key), "first_alert")
        known = F.unix_millis("broker_time") >= (F.col("first_alert") + KNOWN_AFTER) * 1000
        judged = judged.join(first, key, "left").withColumn(f"blocked_{key}", F.coalesce(known, F.lit(False))).drop("first_alert")
    table = F.when(F.col("blocked_uid") | F.col("blocked_ip"), BLOCKED).otherwise(PASSED).alias("table")
    path = f"{batch.root}/traffic/batch_id={batch.batch_id}"
    rows = judged.select(*EVENT_COLUMNS, "blocked_uid", "blocked_ip", table)
    rows.write.mode("overwrite").option("compression", "zstd").partitionBy("table").parquet(path)
