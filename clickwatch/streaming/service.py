"""The live detection job: any stream of broker messages in, alerts out.

One query lands every message, decoded once, and runs the four detectors on what has
landed. Everything is kept under one root folder:

* ``landed``: events, rejected messages, offset ranges and partition clocks (see ``landing``);
* ``windows``, ``pairs``, ``totals``: what the detectors carry from one micro-batch to the next;
* ``alerts``: alerts as Parquet;
* ``sinks/<folder of the rule>/bucket=<hour>``: the same alerts as text lines;
* ``checkpoint``: a job started again with the same root goes on where it stopped.

Against a broker::

    query = start_live_job(read_topics(spark, "broker:9092"), "/shared/clickwatch")

A micro-batch needs only the folders of the 16 batches before it, so older ones of
``windows``, ``pairs``, ``totals``, ``landed/ranges``, ``landed/blocks`` and ``landed/clocks`` can be removed at any time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickwatch.operators.alerts import ALERT_COLUMNS, with_lines
from clickwatch.streaming.landing import HEARTBEAT_TOPIC, land_batch
from clickwatch.streaming.live import RULES, LiveBatch
from clickwatch.streaming.sinks import append_lines
from clickwatch.streaming.tables import BatchTable

LIVE_COLUMNS = [*ALERT_COLUMNS, "line", "bucket"]
_TYPES = {"window_start": "long", "window_end": "long", "metric": "double", "clicks": "long"}
ALERT_SCHEMA = ", ".join(f"{name} {_TYPES.get(name, 'string')}" for name in LIVE_COLUMNS)
# How far a heartbeat's time stays behind the clock: a message may need this long from the broker to its topic's end.
HEARTBEAT_DELAY = 5
# How many files a task writes at once; past that, it sorts the rest of its rows.
OPEN_FILES = 16


def follow(messages: DataFrame, root: str, step: Callable[[LiveBatch], None] | None = None,
           partitions: Iterable[tuple[str, int]] = (), **options) -> DataStreamWriter:
    """A writer that lands each micro-batch and then takes a ``step`` with it; the caller sets the trigger.

    ``options`` go to ``LiveBatch``.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        # The stream has a session of its own. With several files open, tasks needn't sort messages by kind and date.
        batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES)
        land_batch(batch, f"{root}/landed", batch_id, partitions)
        if step:
            step(LiveBatch(batch.sparkSession, root, batch_id, **options))

    return messages.writeStream.foreachBatch(run).option("checkpointLocation", f"{root}/checkpoint")


def alert_table(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, f"{root}/alerts", ALERT_SCHEMA)


def detect(batch: LiveBatch) -> None:
    """Run the four rules on a micro-batch; write its alerts, their lines, and the totals per key."""
    found = None
    for rule in RULES.values():
        alerts = with_lines(rule(batch)).select(*LIVE_COLUMNS)
        found = alerts if found is None else found.unionByName(alerts)
    table = alert_table(batch.spark, batch.root)
    table.write(found, batch.batch_id)
    written = table.read(batch.batch_id)
    append_lines(written, f"{batch.root}/sinks", batch.batch_id)
    batch.add_totals(written)


def with_heartbeats(messages: DataFrame) -> DataFrame:
    """The stream with a heartbeat a second, so that windows also close while no message comes.

    A micro-batch reads every partition up to its end, or some of each that has more. So one
    that brings nothing has been read up to the time of the heartbeats beside it.
    """
    ticks = messages.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load()
    columns = {
        "topic": F.lit(HEARTBEAT_TOPIC),
        "kafka_offset": F.col("value"),
        "broker_time": F.col("timestamp") - F.expr(f"interval {HEARTBEAT_DELAY} seconds"),
    }
    beats = ticks.select(*(columns.get(f.name, F.lit(0 if f.name == "kafka_partition" else None)).cast(f.dataType).alias(f.name)
                           for f in messages.schema))
    return messages.unionByName(beats)


def start_live_job(messages: DataFrame, root: str, interval: str = "15 seconds") -> StreamingQuery:
    """Start the live job over a stream of messages; it runs until stopped."""
    return follow(with_heartbeats(messages), root, detect).trigger(processingTime=interval).start()


def live_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts that the job under ``root`` has written."""
    return alert_table(spark, root).all()
