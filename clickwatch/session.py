"""Session and working-folder helpers.

Library code never chooses a storage location on its own: checkpoints and
streaming state go under the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def local_session(app_name: str = "clickwatch", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A single-machine session for tests and local runs (UI off, UTC, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )


def _configured_root(spark: SparkSession) -> str | None:
    return spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session: ``spark.checkpoint.dir``.

    On a single machine without this setting, a folder in the warehouse serves. A cluster
    must name one, as its warehouse may be a folder of one machine. The session's own setting is
    never replaced.
    """
    root = _configured_root(spark)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint folder, or ``default`` where none is set (tests)."""
    root = _configured_root(spark)
    if not root:
        spark.sparkContext.setCheckpointDir(default)
        root = spark.sparkContext.getCheckpointDir()
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint root for one run's files."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to a new folder and read from there, for plans that use them several times."""
    path = fresh_subdir(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
