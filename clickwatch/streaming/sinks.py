"""Alert text folders: one folder per rule, one subfolder per hour of window end.

Lines are written as UTF-8 text, one newline-terminated line per alert, under
``<root>/<sink_dir>/bucket=<YYYY-MM-DD--HH>/``. Spark's commit protocol makes a
write visible only when its job commits, so files of an interrupted write are
never read back. The live job adds a subfolder per micro-batch, which a repeated batch
replaces. ``AlertFiles`` merges these small files into large ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.operators.alerts import SINK_DIRS
from clickwatch.streaming.tables import BatchTable

# A line ends with a bracket and a line break; a key may hold a line break too.
LINE_END = ")\n"
LARGEST_FILE = 1 << 30
MANIFEST = "sink_dir string, bucket string, version int, merged_until long"
LINES = "sink_dir string, bucket string, line string, file string"


def rule_sink_dirs(settings: DataFrame) -> dict[str, str]:
    """Rule -> sink folder name from the (few-row) detector settings table."""
    rows = settings.where(F.col("sink_dir").isNotNull()).select("rule", "sink_dir").collect()
    return {r["rule"]: r["sink_dir"] for r in rows}


def write_alert_folders(lines: DataFrame, settings: DataFrame, root: str) -> list[str]:
    """Write ``rule, bucket, line`` rows into each rule's folder; returns the folders written."""
    written = []
    for rule, sink_dir in sorted(rule_sink_dirs(settings).items()):
        part = lines.where(F.col("rule") == F.lit(rule)).select(F.col("line").alias("value"), "bucket")
        part.write.mode("errorifexists").partitionBy("bucket").text(f"{root}/{sink_dir}")
        written.append(sink_dir)
    return written


def append_lines(alerts: DataFrame, root: str, batch_id: int) -> None:
    """Add a micro-batch's alerts to their rules' folders; the same batch again replaces its own lines."""
    for rule, sink_dir in SINK_DIRS.items():
        lines = alerts.where(F.col("rule") == rule).select(F.col("line").alias("value"), "bucket", F.lit(batch_id).alias("batch_id"))
        writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("bucket", "batch_id").text(f"{root}/{sink_dir}")


def _read_lines(spark: SparkSession, path: str | list[str], sink_dir: str) -> DataFrame:
    # Hour and micro-batch are taken from the path, as a folder without alerts has no such columns.
    file = F.col("_metadata.file_path")
    batch = F.regexp_extract(file, "batch_id=([0-9]+)", 1).try_cast("long")
    reader = spark.read.option("lineSep", LINE_END).option("recursiveFileLookup", "true")
    return reader.text(path).select(
        F.lit(sink_dir).alias("sink_dir"), F.regexp_extract(file, "bucket=([^/]+)", 1).alias("bucket"),
        F.concat("value", F.lit(")")).alias("line"), file.alias("file"), batch.alias("_batch"))


def read_alert_folders(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    """Read rule folders back as ``sink_dir, bucket, line``."""
    out = None
    for sink_dir in folders:
        part = _read_lines(spark, f"{root}/{sink_dir}", sink_dir).select("sink_dir", "bucket", "line")
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], "sink_dir string, bucket string, line string")
    return out


class AlertFiles:
    """The live job's text lines under ``root``, merged into large files behind a manifest.

    A manifest names, for each hour folder, the version that holds its merged lines and the
    micro-batch up to which they reach. Readers take the newest manifest, and what later
    batches added. As a manifest appears in one step, after its files, a reader finds every
    line once at any time, also if a merge is interrupted. Small files that a manifest
    has passed are no longer read and can be removed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.manifests = BatchTable(spark, f"{root}/merged/manifests", MANIFEST)

    def _manifest(self, version: int) -> list:
        return self.manifests.read(version).collect()

    def lines(self, version: int = -1, until: int | None = None) -> DataFrame:
        """All lines as a reader of a manifest finds them: ``sink_dir, bucket, line, file``.

        With ``until``, those of later micro-batches are left out.
        """
        manifest = self._manifest(version)
        # A merge takes in every small file up to its micro-batch. As only paths tell which are newer, Spark opens no others.
        new = F.col("_batch") > max((row["merged_until"] for row in manifest), default=-1)
        if until is not None:
            new = new & (F.col("_batch") <= until)
        found = self.spark.createDataFrame([], LINES)
        for sink_dir in SINK_DIRS.values():
            small = _read_lines(self.spark, f"{self.root}/sinks/{sink_dir}", sink_dir)
            found = found.unionByName(small.where(new).drop("_batch"))
            folders = [f"{self.root}/merged/files/{row['version']}/{sink_dir}/bucket={row['bucket']}"
                       for row in manifest if row["sink_dir"] == sink_dir]
            if folders:
                found = found.unionByName(_read_lines(self.spark, folders, sink_dir).drop("_batch"))
        return found

    def merge(self, until: int, version: int = -1, largest: int = LARGEST_FILE) -> int:
        """Merge the lines of all micro-batches up to ``until``, the last finished one; returns the newest version.

        Only hour folders that grew since ``version`` are written anew.
        """
        before = {(row["sink_dir"], row["bucket"]): row for row in self._manifest(version)}
        lines = self.lines(version, until)
        size = F.sum(F.octet_length("line") + 1).alias("size")
        small = F.count_if(~F.col("file").contains("/merged/files/")).alias("small")
        grown = lines.groupBy("sink_dir", "bucket").agg(size, small).where("small > 0")
        # Twice as many files as the size needs, as lines are dealt at random.
        files = F.when(F.col("size") <= largest, 1).otherwise(F.ceil(2 * F.col("size") / largest))
        folders = grown.select("sink_dir", "bucket", files.cast("int").alias("files")).collect()
        if not folders:
            return version
        version += 1
        sizes = F.broadcast(self.spark.createDataFrame(folders, "sink_dir string, bucket string, files int"))
        part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.col("files"))
        for sink_dir in sorted({row["sink_dir"] for row in folders}):
            # The folder is chosen first: Spark moves no filter below the numbering of lines, and would read all folders.
            own = lines.where(F.col("sink_dir") == sink_dir).join(sizes, ["sink_dir", "bucket"])
            rows = own.select(F.col("line").alias("value"), "bucket", part.alias("part")).repartition("bucket", "part")
            rows.write.mode("overwrite").partitionBy("bucket", "part").text(f"{self.root}/merged/files/{version}/{sink_dir}")
        named = {key: tuple(row) for key, row in before.items()}
        named |= {tuple(row[:2]): (*row[:2], version, until) for row in folders}
        self.manifests.write(self.spark.createDataFrame(list(named.values()), MANIFEST).coalesce(1), version)
        return version
