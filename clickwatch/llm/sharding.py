"""Balanced contiguous shards by global prefix sums of sizes.

Rows are put in order of id over range partitions. Each partition's total, added
up over the partitions before it, is where its own running sum starts; a row's
shard is where its middle falls among equal targets. Only one total per partition
comes to the driver.

Defined cases: a null text has size 8, the row's own overhead; ids may repeat or
be null (nulls first); an empty table gives an empty result; a row larger than a
target fills a shard alone, and a shard may then stay empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_BYTES = 8


def with_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text plus ``ROW_BYTES``) and ``text_crc32``."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    return docs.select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))


def balanced_shards(rows: DataFrame, shards: int, partitions: int | None = None) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within it) to sized rows.

    ``rows`` has ``doc_id, size, text_crc32``. The ordered rows are checkpointed, so
    totals and running sums rest on the same partitions, also after a lost executor.
    """
    spread = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", "text_crc32", "size"]
    ordered = rows.select("doc_id", "size", "text_crc32").repartitionByRange(spread, *order).sortWithinPartitions(*order)
    placed = ordered.checkpoint().withColumn("part", F.spark_partition_id())
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes")).orderBy("part").collect()
    before, total = {}, 0
    for part, size in totals:
        before[part] = total
        total += size

    # In half bytes, to compare with a row's middle; whole numbers, so cuts are the same everywhere.
    cuts = np.array([-(-2 * total * shard // shards) for shard in range(1, shards)], np.int64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = None
        for batch in batches:
            if batch.num_rows:
                size = batch.column("size").to_numpy()
                done = before[batch.column("part")[0].as_py()] if done is None else done
                ends = done + np.cumsum(size)
                shard = pa.array(np.searchsorted(cuts, 2 * ends - size, side="right").astype(np.int32))
                done = int(ends[-1])
                yield pa.RecordBatch.from_arrays([*batch.columns, shard], [*batch.schema.names, "shard"])

    schema = ", ".join(f"{name} {kind}" for name, kind in [*placed.dtypes, ("shard", "int")])
    return _with_slots(placed.mapInArrow(cut, schema))


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard, again from the counts of partitions before."""
    counts = rows.groupBy("part", "shard").count().orderBy("shard", "part").collect()
    first: dict[tuple[int, int], int] = {}
    done: dict[int, int] = {}
    for part, shard, n in counts:
        first[part, shard] = done.get(shard, 0)
        done[shard] = first[part, shard] + n

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following: dict[int, int] = {}
        for batch in batches:
            shard = batch.column("shard").to_numpy()
            slot = np.zeros(len(shard), np.int64)
            for one in np.unique(shard).tolist():
                here = np.flatnonzero(shard == one)
                start = following.get(one, first[batch.column("part")[0].as_py(), one])
                slot[here] = start + np.arange(len(here))
                following[one] = start + len(here)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(slot)], [*batch.schema.names, "slot"])

    schema = ", ".join(f"{name} {kind}" for name, kind in [*rows.dtypes, ("slot", "long")])
    return rows.mapInArrow(number, schema).drop("part")
