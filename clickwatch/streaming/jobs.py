"""Named streaming jobs over an archived message table, run to completion.

Each job replays ``ad_messages`` under a base folder as a stream through the live job's
steps (see ``service``) until the archive is consumed, and returns what they wrote. All
files of a run go to a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.functions.expressions import single_precision_ratio
from clickwatch.operators.alerts import alert_lines, ctr_to_alerts, fast_click_to_alerts, with_lines
from clickwatch.operators.clicks import rapid_click_alerts
from clickwatch.operators.ctr import windowed_ctr
from clickwatch.plans import jobs as batch_jobs
from clickwatch.session import fresh_subdir, stored
from clickwatch.sources.event_log import read_table
from clickwatch.sources.messages import EVENT_COLUMNS, MESSAGE_KEY, TOPICS
from clickwatch.streaming import landing, service
from clickwatch.streaming.blocking import judge
from clickwatch.streaming.correction import compare_alerts, full_alerts
from clickwatch.streaming.correction import lateness_backtest as _lateness_backtest
from clickwatch.streaming.landing import EVENTS, QUARANTINE, landed
from clickwatch.streaming.lateness import DEFAULT_LATENESS_MS
from clickwatch.streaming.live import LiveBatch, key_totals
from clickwatch.streaming.replay import message_stream, write_end, write_part
from clickwatch.streaming.revisions import revise_hourly
from clickwatch.streaming.sinks import AlertFiles, append_lines, read_alert_folders, write_alert_folders
from clickwatch.streaming.tables import BatchTable

# End of the first run in the restart job: 2026-05-05 00:00:00 UTC.
RESTART_AT = 1777939200
# How long a machine that judges lateness by its own clock needs to get a message.
READ_DELAY_MS = 5_000
# The lagging job reads the archive in steps of this many seconds.
LAG, READ_EVERY = 3600, 12 * 3600


class Replay:
    """One run folder: replayed messages, and what the job under it keeps and writes."""

    def __init__(self, spark: SparkSession, base_dir: str, name: str, step: Callable[[LiveBatch], None] | None,
                 partitions: Iterable[tuple[str, int]] = (), **options):
        self.spark, self.root = spark, fresh_subdir(spark, name)
        self.source = f"{self.root}/source"
        self.messages = read_table(spark, base_dir, "ad_messages")
        self.step, self.partitions, self.options = step, partitions, options
        self.last_batch = -1

    def read(self, messages: DataFrame | None = None, start: int | None = None, stop: int | None = None) -> None:
        """Let the job read a part of the archive; each part is a run of its own, resumed from the checkpoint."""
        write_part(self.messages if messages is None else messages, self.source, start, stop)
        self._run()

    def finish(self) -> None:
        """Tell the job that all has been read."""
        write_end(self.spark, self.source)
        self._run()

    def _run(self) -> None:
        stream = message_stream(self.spark, self.source)
        writer = service.follow(stream, self.root, self.step, self.partitions, **self.options)
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        self.last_batch = query.lastProgress["batchId"] if query.lastProgress else self.last_batch


def _whole(spark: SparkSession, base_dir: str, name: str, step: Callable[[LiveBatch], None], **options) -> Replay:
    run = Replay(spark, base_dir, name, step, **options)
    run.read()
    run.finish()
    return run


def _single(spark: SparkSession, base_dir: str, name: str, build: Callable[[LiveBatch], DataFrame],
            to_alerts: Callable[[DataFrame], DataFrame] | None = None, **options) -> DataFrame:
    """One output of the stream; alerts also go to their rule's sink folder."""

    def step(batch: LiveBatch) -> None:
        path = f"{batch.root}/out/batch_id={batch.batch_id}"
        build(batch).write.mode("overwrite").parquet(path)
        if to_alerts:
            append_lines(with_lines(to_alerts(batch.spark.read.parquet(path))), f"{batch.root}/sinks", batch.batch_id)

    run = _whole(spark, base_dir, name, step, **options)
    return spark.read.parquet(f"{run.root}/out").drop("batch_id")


# --- one detector per query -------------------------------------------------------------------


def stream_windowed_ctr_uid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live CTR per user in 60/30 s windows over the replayed broker stream."""
    return _single(spark, base_dir, "windowed_ctr_uid", lambda b: windowed_ctr(b.events, "uid", 60, 30, b.windows("ctr_uid")))


def stream_windowed_ctr_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live CTR per IP in 300/60 s windows over the replayed broker stream."""
    return _single(spark, base_dir, "windowed_ctr_ip", lambda b: windowed_ctr(b.events, "ip", 300, 60, b.windows("ctr_ip")))


def stream_ctr_alerts_uid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live high-CTR alerts per user."""
    return _single(spark, base_dir, "ctr_alerts_uid", lambda b: b.ctr_alerts("uid", 60, 30),
                   lambda alerts: ctr_to_alerts(alerts, "ctr_uid", "uid"))


def stream_ctr_alerts_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live high-CTR alerts per IP."""
    return _single(spark, base_dir, "ctr_alerts_ip", lambda b: b.ctr_alerts("ip", 300, 60),
                   lambda alerts: ctr_to_alerts(alerts, "ctr_ip", "ip"))


def stream_impression_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live pairing of each impression's two events per 60/30 s window."""
    return _single(spark, base_dir, "impression_pairs", lambda b: b.pairs)


def _fast_clicks(spark: SparkSession, base_dir: str, key: str) -> DataFrame:
    def build(batch: LiveBatch) -> DataFrame:
        # The means of the next batches go on from the pairs of this one.
        batch.add_totals(spark.createDataFrame([], service.ALERT_SCHEMA))
        return batch.fast_click_alerts(key)

    return _single(spark, base_dir, f"fast_click_alerts_{key}", build,
                   lambda alerts: fast_click_to_alerts(alerts, f"fast_click_{key}", key))


def stream_fast_click_alerts_uid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live latency alerts per user, running totals kept between micro-batches."""
    return _fast_clicks(spark, base_dir, "uid")


def stream_fast_click_alerts_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live latency alerts per IP, running totals kept between micro-batches."""
    return _fast_clicks(spark, base_dir, "ip")


def stream_rapid_click_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live rapid-click alerts per user (mean click gap under five seconds)."""
    return _single(spark, base_dir, "rapid_click_alerts", lambda b: rapid_click_alerts(b.events, window_hook=b.windows("clicks_uid")))


def wall_clock_watermark_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user CTR detector where the reading machine's clock judges lateness.

    The archive is read as it came in: the machine gets each message ``READ_DELAY_MS`` after the broker did.
    """
    return _single(spark, base_dir, "wall_clock_ctr_uid", lambda b: b.ctr_alerts("uid", 60, 30),
                   lateness_ms=DEFAULT_LATENESS_MS - READ_DELAY_MS)


# --- the live job -----------------------------------------------------------------------------


def live_detection_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live job over the replayed stream: four rules, each with its own text folder; returns every alert written."""
    return service.live_alerts(spark, _whole(spark, base_dir, "live", service.detect).root)


def stream_restart_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live job stopped at a point in the stream and restarted from its checkpoint."""
    run = Replay(spark, base_dir, "restart", service.detect)
    run.read(stop=RESTART_AT)
    run.read(start=RESTART_AT)
    run.finish()
    return service.live_alerts(spark, run.root)


def lagging_partition_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live job while the first partition of each topic is read an hour late; no alert changes."""
    messages = read_table(spark, base_dir, "ad_messages").where(F.col("topic").isin(*TOPICS))
    partitions = [tuple(row) for row in messages.select("topic", "kafka_partition").distinct().collect()]
    first = {topic: min(number for name, number in partitions if name == topic) for topic, _ in partitions}
    slow = F.lit(False)
    for topic, number in first.items():
        slow = slow | ((F.col("topic") == topic) & (F.col("kafka_partition") == number))
    read_at = F.unix_seconds("broker_time") + F.when(slow, LAG).otherwise(0)
    begin, end = messages.agg(F.min(read_at), F.max(read_at)).first()
    run = Replay(spark, base_dir, "lagging", service.detect, partitions)
    for start in range(begin, end + 1, READ_EVERY) if partitions else ():
        run.read(read_between(messages, read_at, start, start + READ_EVERY))
    run.finish()
    return service.live_alerts(spark, run.root)


def read_between(messages: DataFrame, read_at: Column, start: int, stop: int) -> DataFrame:
    """The messages read from ``start`` on and before ``stop``, at most ``LAG`` seconds after they arrived.

    The bounds of broker time let Spark skip the other parts of the archive.
    """
    near = (F.col("broker_time") >= F.timestamp_seconds(F.lit(start - LAG))) & (F.col("broker_time") < F.timestamp_seconds(F.lit(stop)))
    return messages.where(near & (read_at >= start) & (read_at < stop))


def live_key_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per user and IP, brought up to date with every micro-batch of the live job."""
    run = Replay(spark, base_dir, "totals", service.detect)
    run.read(stop=RESTART_AT)
    run.read(start=RESTART_AT)
    run.finish()
    return current_totals(spark, run.root, run.last_batch)


def current_totals(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The totals of all users and IPs after a micro-batch of the job under ``root``."""
    mean = F.when(F.col("pairs") > 0, single_precision_ratio("gap_sum", "pairs"))
    return key_totals(spark, root).until(batch_id).select(
        "key_column", "key", "events", "clicks", "last_ts", "gap_sum", "pairs", mean.alias("mean_gap"), "alerts")


def compact_alert_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live job's small text files merged behind a manifest, and what a reader then finds in each hour folder."""
    run = _whole(spark, base_dir, "compact", service.detect)
    files = AlertFiles(spark, run.root)
    lines = files.lines(files.merge(run.last_batch))
    return lines.groupBy("sink_dir", "bucket").agg(
        F.countDistinct("file").alias("files"), F.count("*").alias("lines"), F.sum(F.octet_length("line") + 1).alias("bytes"))


def correct_live_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live job's alerts next to those that late events would have given."""
    root = _whole(spark, base_dir, "live", service.detect).root
    return compare_alerts(service.live_alerts(spark, root), full_alerts(landed(spark, f"{root}/landed", EVENTS)))


def alert_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hour, the alerts that the events of that hour added, withdrew or changed, late ones included."""
    return revise_hourly(batch_jobs.decode_messages(spark, base_dir), fresh_subdir(spark, "revisions"))


def lateness_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Right, changed, wrong and missed live alerts for each time that windows could wait for late events."""
    return _lateness_backtest(stored(batch_jobs.decode_messages(spark, base_dir), "decoded"))


def block_flagged_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each live event passed or blocked by the alerts known when it arrives."""

    def step(batch: LiveBatch) -> None:
        service.detect(batch)
        judge(batch)

    run = _whole(spark, base_dir, "blocking", step)
    return spark.read.parquet(f"{run.root}/traffic").select(*MESSAGE_KEY, "blocked_uid", "blocked_ip")


def _landed_run(spark: SparkSession, base_dir: str) -> Replay:
    """All messages landed in two runs, the second resumed from the first one's checkpoint."""
    run = Replay(spark, base_dir, "land", None)
    run.read(stop=RESTART_AT)
    run.read(start=RESTART_AT)
    return run


def land_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events landed exactly once per message, partitioned by UTC event date; bad messages go to quarantine."""
    run = _landed_run(spark, base_dir)
    return landed(spark, f"{run.root}/landed", EVENTS).select(*EVENT_COLUMNS, "event_date")


def landed_offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """What has landed, as unbroken ranges of offsets per broker partition."""
    run = _landed_run(spark, base_dir)
    ranges = BatchTable(spark, f"{run.root}/landed/ranges", landing.RANGES).read(run.last_batch)
    return ranges.withColumn("messages", F.col("last_offset") - F.col("first_offset") + 1)


def landing_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and partition: what the broker delivered against what the landed tables hold."""
    run = _landed_run(spark, base_dir)
    key = ["topic", "kafka_partition"]
    offsets = run.messages.groupBy(*key, "kafka_offset").agg(F.count("*").alias("n"))
    sent = offsets.groupBy(*key).agg(
        F.sum("n").alias("delivered"), F.count("*").alias("offsets"),
        (F.max("kafka_offset") - F.min("kafka_offset") + 1 - F.count("*")).alias("missing_offsets"))
    found = landed(spark, f"{run.root}/landed", EVENTS).select(*key, F.lit("landed").alias("what")).union(
        landed(spark, f"{run.root}/landed", QUARANTINE).select(*key, "reason"))
    kinds = ["landed", "not_json", "missing_field", "bad_timestamp"]
    held = found.groupBy(*key).agg(*(F.count_if(F.col("what") == kind).alias(kind) for kind in kinds))
    counts = [F.coalesce(kind, F.lit(0)).alias(kind) for kind in kinds]
    return sent.join(held, key, "left").select(*key, "delivered", "offsets", *counts, "missing_offsets")


# --- alert sinks ------------------------------------------------------------------------------


def alert_sink_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the batch alert lines into per-rule folders split by hour, read them back."""
    lines = alert_lines(batch_jobs.all_alerts(spark, base_dir))
    settings = read_table(spark, base_dir, "detector_settings")
    root = fresh_subdir(spark, "alert-sinks")
    folders = write_alert_folders(lines, settings, root)
    return read_alert_folders(spark, root, folders)
