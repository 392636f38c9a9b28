"""Tables that a stream keeps between its micro-batches.

Each batch writes a folder of its own (``batch_id=<n>``) and reads those of the batches
before it by name. A batch that is repeated after a failure replaces its own folder
only, so nothing counts twice, and no batch lists or reads the stream's whole history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T


class BatchTable:
    """One folder of Parquet files per micro-batch under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: str | T.StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def write(self, rows: DataFrame, batch_id: int, partition_by: Iterable[str] = ()) -> None:
        rows.write.mode("overwrite").option("compression", "zstd").partitionBy(*partition_by).parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, *batch_ids: int) -> DataFrame:
        """The rows of some batches; ids below zero have none."""
        paths = [f"{self.path}/batch_id={batch_id}" for batch_id in batch_ids if batch_id >= 0]
        if not paths:
            # The limit tells Spark that there is nothing, so it plans no shuffle for a join with it.
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths).drop("batch_id")

    def all(self) -> DataFrame:
        """The rows of every batch."""
        return self.spark.read.schema(self.schema).parquet(self.path).drop("batch_id")


class Totals:
    """Sums, minima or maxima per key that follow every batch.

    A batch writes what it adds. Every ``MERGE_EVERY``th batch also writes the totals so
    far, so that at most this many folders are read however long the stream has run.
    """

    MERGE_EVERY = 16

    def __init__(self, spark: SparkSession, path: str, keys: dict[str, str],
                 values: dict[str, Callable[[str], Column]]):
        self.keys = list(keys)
        self.steps = [merge(name).alias(name) for name, merge in values.items()]
        schema = ", ".join([*(f"{k} {kind}" for k, kind in keys.items()), *(f"{name} long" for name in values)])
        self.added, self.merged = (BatchTable(spark, f"{path}/{part}", schema) for part in ("added", "merged"))

    def until(self, batch_id: int) -> DataFrame:
        """The totals after a batch."""
        merged = batch_id - batch_id % self.MERGE_EVERY if batch_id >= 0 else -1
        return self._sum(self.merged.read(merged).unionByName(self.added.read(*range(merged + 1, batch_id + 1))))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write what a batch adds: any number of rows a key."""
        self.added.write(self._sum(rows), batch_id)
        if batch_id % self.MERGE_EVERY == 0:
            self.merged.write(self._sum(self.until(batch_id - 1).unionByName(self.added.read(batch_id))), batch_id)

    def _sum(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*self.steps)


class HourIndex:
    """Which runs wrote rows of an hour, so that reading some hours opens only their files.

    The index has one row per hour and is read on Spark's driver.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.table = spark, BatchTable(spark, path, "hour long, runs array<long>")
        self._known: dict[int, dict[int, list[int]]] = {}

    def until(self, run: int) -> dict[int, list[int]]:
        """Each hour known after a run, with the runs that wrote rows of it."""
        if run not in self._known:
            self._known[run] = dict(map(tuple, self.table.read(run).collect()))
        return self._known[run]

    def add(self, run: int, hours: Iterable[int]) -> None:
        """Note the hours that ``run`` wrote."""
        known = self.until(run - 1)
        self._known[run] = known | {hour: [*known.get(hour, []), run] for hour in hours}

    def save(self, run: int) -> None:
        """Store the index, for a job that goes on after ``run``."""
        known = self._known[run]
        columns = {"hour": pa.array(known, pa.int64()), "runs": pa.array(known.values(), pa.list_(pa.int64()))}
        self.table.write(self.spark.createDataFrame(pa.table(columns)).coalesce(1), run)
