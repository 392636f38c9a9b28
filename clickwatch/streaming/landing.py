"""Landing broker messages exactly once, however late they come.

Each micro-batch decodes its messages once and writes them in one step: events, rejected
messages with their reason, and the keys of messages that had landed before. What has
landed is known as ranges of offsets, a few rows for each broker partition. So a batch
costs the same however many came before it, and there is no lateness limit.

A message is known by its offset, and few come twice in a batch. So the offsets alone are
shuffled to find those; other messages are written as they were read. That also keeps them
in order of arrival, which makes for small files and lets later sums start before a shuffle.

The landed messages also tell how far each broker partition has been read. A heartbeat
says that a partition without new messages has been read up to its time; the message
``END`` says that nothing more will come.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwatch.functions.expressions import utc_date
from clickwatch.sources.messages import EVENT_COLUMNS, MESSAGE_KEY, REJECT_COLUMNS, TOPICS, decode_payloads
from clickwatch.streaming.tables import BatchTable

EVENTS, QUARANTINE, REPEATED, HEARTBEATS = "events", "quarantine", "repeated", "heartbeats"
HEARTBEAT_TOPIC = "heartbeat"
# The last millisecond of the year 9999: the time of a heartbeat after which nothing comes.
END_MS = 253402300799999
PARTITION = ["topic", "kafka_partition"]
# Offsets are compared within blocks of 1,024, so that a busy partition is spread over tasks.
BLOCK_BITS = 10

_TYPES = {"kafka_partition": "int", "kafka_offset": "long", "broker_time": "timestamp", "ts_sec": "long",
          "raw_value": "binary", "event_date": "date", "batch_id": "long"}
_DECODED = [*(name for name in EVENT_COLUMNS if name != "event_time"), "reason", "raw_value"]
_FIELDS = [*_DECODED, "kind", "event_date"]
LANDED = ", ".join(f"{name} {_TYPES.get(name, 'string')}" for name in _FIELDS)
RANGES = "topic string, kafka_partition int, first_offset long, last_offset long"
CLOCKS = "topic string, kafka_partition int, clock_ms long"
BLOCKS = "topic string, kafka_partition int, block long, first_offset array<long>, last_offset array<long>, repeated array<smallint>"


def landed_messages(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, f"{root}/messages", LANDED)


def of_kind(messages: DataFrame, table: str) -> DataFrame:
    """Landed messages that are ``EVENTS`` (with their UTC date) or in ``QUARANTINE``."""
    columns = [*EVENT_COLUMNS, "event_date"] if table == EVENTS else REJECT_COLUMNS
    return messages.where(F.col("kind") == table).withColumn("event_time", F.timestamp_seconds("ts_sec")).select(*columns)


def landed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A landed table (``EVENTS`` by UTC date, or ``QUARANTINE``) under ``root``."""
    return of_kind(landed_messages(spark, root).all(), table)


def merge_ranges(ranges: DataFrame, keys: Iterable[str] = PARTITION) -> DataFrame:
    """Ranges that touch or overlap as one, within each of ``keys``."""
    before = Window.partitionBy(*keys).orderBy("first_offset").rowsBetween(Window.unboundedPreceding, -1)
    gap = F.coalesce(F.col("first_offset") > F.max("last_offset").over(before) + 1, F.lit(True))
    upto = Window.partitionBy(*keys).orderBy("first_offset").rowsBetween(Window.unboundedPreceding, 0)
    marked = ranges.withColumn("_gap", gap.cast("long")).withColumn("_range", F.sum("_gap").over(upto))
    bounds = [F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")]
    return marked.groupBy(*keys, "_range").agg(*bounds).drop("_range")


def _block() -> Column:
    return F.shiftright("kafka_offset", BLOCK_BITS).alias("block")


def _place() -> Column:
    """An offset's place in its block, in two bytes."""
    return F.col("kafka_offset").bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).cast("smallint")


def offset_blocks(messages: DataFrame) -> DataFrame:
    """One row per block of offsets: the ends of its unbroken ranges, and the places in it that came more than once."""
    dealt = messages.select(*PARTITION, _block(), "kafka_offset").repartition(*PARTITION, "block")
    times = dealt.groupBy(*PARTITION, "block", "kafka_offset").agg(F.count(F.lit(1)).alias("times"))
    blocks = times.groupBy(*PARTITION, "block").agg(
        F.sort_array(F.collect_list("kafka_offset")).alias("offsets"),
        F.collect_list(F.when(F.col("times") > 1, _place())).alias("repeated"))
    first = F.filter("offsets", lambda n, at: F.coalesce(n > F.get("offsets", at - 1) + 1, F.lit(True)))
    last = F.filter("offsets", lambda n, at: F.coalesce(n < F.get("offsets", at + 1) - 1, F.lit(True)))
    return blocks.select(*PARTITION, "block", first.alias("first_offset"), last.alias("last_offset"), "repeated")


def _block_ranges(blocks: DataFrame) -> DataFrame:
    return blocks.select(*PARTITION, F.inline(F.arrays_zip("first_offset", "last_offset")))


def offset_ranges(messages: DataFrame) -> DataFrame:
    """The unbroken ranges of offsets per broker partition."""
    return merge_ranges(_block_ranges(offset_blocks(messages)))


def _decode(messages: DataFrame) -> DataFrame:
    decoded = decode_payloads(messages)
    return decoded.withColumn("raw_value", F.when(F.col("reason").isNotNull(), F.col("msg_value"))).select(*_DECODED)


def decode_once(messages: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each message decoded, without its copies; only those that ``blocks`` names as repeated are shuffled.

    All tasks get the blocks: a row per 1,024 offsets, and two bytes for each that is repeated.
    """
    repeated = F.broadcast(blocks.select(*PARTITION, "block", "repeated"))
    known = messages.withColumn("block", _block()).join(repeated, [*PARTITION, "block"], "left")
    copied = F.coalesce(F.array_contains("repeated", _place()), F.lit(True))
    copies = _decode(known.where(copied)).repartition(*MESSAGE_KEY).dropDuplicates(MESSAGE_KEY)
    return _decode(known.where(~copied)).unionByName(copies)


def _has_landed(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``_landed``: true for offsets within the ranges.

    Only offsets up to a partition's newest one are compared with its ranges.
    """
    newest = ranges.groupBy(*PARTITION).agg(F.max("last_offset").alias("_newest"))
    rows = rows.join(newest, PARTITION, "left").withColumn("_old", F.coalesce(F.col("kafka_offset") <= F.col("_newest"), F.lit(False)))
    ranges = ranges.withColumn("_old", F.lit(True))
    m, r = rows.alias("m"), ranges.alias("r")
    same: Column = F.col("kafka_offset").between(F.col("r.first_offset"), F.col("r.last_offset"))
    for name in (*PARTITION, "_old"):
        same = same & (F.col(f"m.{name}") == F.col(f"r.{name}"))
    return m.join(r, same, "left").select("m.*", F.col("r.first_offset").isNotNull().alias("_landed"))


def land_batch(messages: DataFrame, root: str, batch_id: int, partitions: Iterable[tuple[str, int]] = ()) -> None:
    """Decode and write one micro-batch, then bring the ranges and clocks of the partitions up to date.

    ``partitions`` names (topic, partition) pairs to wait for though nothing has come from them yet.
    """
    spark, table = messages.sparkSession, landed_messages(messages.sparkSession, root)
    ranges, blocks = BatchTable(spark, f"{root}/ranges", RANGES), BatchTable(spark, f"{root}/blocks", BLOCKS)
    before = ranges.read(batch_id - 1)
    messages = messages.where(F.col("topic").isin(*TOPICS, HEARTBEAT_TOPIC))
    blocks.write(offset_blocks(messages), batch_id)
    came = blocks.read(batch_id)
    kind = (F.when(F.col("topic") == HEARTBEAT_TOPIC, HEARTBEATS).when(F.col("_landed"), REPEATED)
            .when(F.col("reason").isNull(), EVENTS).otherwise(QUARANTINE))
    rows = _has_landed(decode_once(messages, came), before).withColumn("kind", kind).withColumn("event_date", utc_date("ts_sec"))
    table.write(rows.select(*_FIELDS), batch_id, ["kind", "event_date"])
    new = table.read(batch_id)
    ranges.write(merge_ranges(_block_ranges(came.where(F.col("topic") != HEARTBEAT_TOPIC)).unionByName(before)), batch_id)
    _move_clocks(new, root, batch_id, partitions)


def _move_clocks(new: DataFrame, root: str, batch_id: int, partitions: Iterable[tuple[str, int]]) -> None:
    """Write how far each broker partition has been read: a few rows."""
    clocks = BatchTable(new.sparkSession, f"{root}/clocks", CLOCKS)
    known = dict.fromkeys(partitions, 0) | {tuple(row[:2]): row[2] for row in clocks.read(batch_id - 1).collect()}
    latest = new.groupBy(*PARTITION).agg(F.max(F.unix_millis("broker_time"))).collect()
    beat = max((row[2] for row in latest if row[0] == HEARTBEAT_TOPIC), default=0)
    read = {tuple(row[:2]): row[2] for row in latest if row[0] != HEARTBEAT_TOPIC and row[2] is not None}
    for key in {*known, *read}:
        silent = key not in read or beat >= END_MS
        known[key] = max(known.get(key, 0), read.get(key, 0), beat if silent else 0)
    rows = [(*key, clock) for key, clock in known.items()]
    clocks.write(new.sparkSession.createDataFrame(rows, CLOCKS).coalesce(1), batch_id)


def slowest_clock(spark: SparkSession, root: str, batch_id: int) -> int:
    """Up to when all broker partitions have been read after a batch, in epoch milliseconds."""
    clocks = BatchTable(spark, f"{root}/clocks", CLOCKS).read(batch_id)
    return clocks.agg(F.min("clock_ms")).first()[0] or 0
