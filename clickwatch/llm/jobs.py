"""The text operators applied to whole tables, one function (spark, base_dir) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.llm.collocations import collocations
from clickwatch.llm.decontamination import benchmark_hits
from clickwatch.llm.language import fit_language, identify
from clickwatch.llm.licenses import license_scan
from clickwatch.llm.packing import pack, token_pieces
from clickwatch.llm.periodic_runs import periodic_runs
from clickwatch.llm.quality import COUNTS, fit_quality, quality
from clickwatch.llm.secret_scan import forest_score, secrets, starter_findings, train_forest
from clickwatch.llm.sharding import balanced_shards, with_sizes
from clickwatch.llm.simhash import near_duplicates
from clickwatch.llm.token_counts import count_tokens
from clickwatch.llm.warc import archive_records, read_archive, write_archive
from clickwatch.session import checkpoint_root, fresh_subdir
from clickwatch.sources.event_log import read_table

SHARDS = 24


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return read_table(spark, base_dir, "documents")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are fit for training, with the counts that decide it."""
    docs = _documents(spark, base_dir)
    model = fit_quality(docs, read_table(spark, base_dir, "labels"))
    judged = docs.select("doc_id", quality(model)(F.col("text")).alias("q"))
    return judged.select("doc_id", *(f"q.{name}" for name in (*COUNTS, "base_failed", "kept", "score")))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document, to plan a training run's budget."""
    docs = _documents(spark, base_dir)
    return docs.select("doc_id", count_tokens()(F.col("text")).alias("t")).select("doc_id", "t.*")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that documents name, to decide what may be trained on."""
    docs = _documents(spark, base_dir)
    return docs.select("doc_id", license_scan()(F.col("text")).alias("s")).select("doc_id", "s.*").drop("findings")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's tokens go in as few training sequences as possible."""
    return pack(token_pieces(_documents(spark, base_dir)))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, which would spoil its evaluation."""
    return benchmark_hits(_documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of nearly equal documents by their SimHash fingerprints."""
    return near_duplicates(_documents(spark, base_dir))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning, to measure accuracy."""
    docs = _documents(spark, base_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_language(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(model)(F.col("text")).alias("l"))
    return found.select("doc_id", "held_out", "l.*")


def leaked_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials that stand in documents, by hash."""
    docs = _documents(spark, base_dir)
    return secrets(docs, forest_score(train_forest(starter_findings(spark))))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contiguous shards of nearly equal size, one per reader of a training job."""
    placed = balanced_shards(with_sizes(_documents(spark, base_dir)), SHARDS)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web pages written to WARC archives, each payload once, and read back with their digests checked."""
    root = fresh_subdir(spark, "archives")
    write_archive(archive_records(read_table(spark, base_dir, "pages")), root)
    columns = "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long, intact boolean"
    page_id, damaged = (lambda urn: F.substring_index(urn, ":", -1).cast("long")), F.lit("a payload doesn't match its digest")
    return read_archive(spark, root, columns).select(
        page_id("record_id").alias("page_id"),
        "payload_bytes",
        F.when(F.col("intact").eqNullSafe(False), F.raise_error(damaged)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        page_id("refers_to").alias("refers_to"),
    )


def cut_periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of each document: their number, the longest one, and digests of all runs and of the text without repeats."""
    found = docs.select("doc_id", periodic_runs()(F.col("text")).alias("t")).select("doc_id", "t.*")
    # The longest first, then the earliest, then the shortest period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("s"), (-r.period).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = found.withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.s")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.p")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.p")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def common_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each language's strongest collocations."""
    return collocations(_documents(spark, base_dir))
