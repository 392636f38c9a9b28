"""From raw documents to packed training sequences.

Documents of poor quality go, one of each group of near-duplicates stays, those
that hold benchmark items go, secrets are masked, and what is left is tokenised
and packed. Each stage takes all documents that the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.llm.decontamination import drop_contaminated
from clickwatch.llm.packing import pack, token_pieces
from clickwatch.llm.quality import fit_quality, quality
from clickwatch.llm.secret_scan import forest_score, mask_secrets, starter_findings, train_forest
from clickwatch.llm.simhash import drop_near_duplicates
from clickwatch.session import checkpoint_root, fresh_subdir
from clickwatch.sources.event_log import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    model = fit_quality(docs, read_table(spark, base_dir, "labels"))
    return docs.where(quality(model)(F.col("text"))["kept"])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document of smallest id."""
    checkpoint_root(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def mask_leaked_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Mask credentials; ``n_chars`` follows the new text."""
    masked = mask_secrets(docs, forest_score(train_forest(starter_findings(spark))))
    kind = dict(docs.dtypes)["n_chars"]
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), "n_chars"))


def pack_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences."""
    checkpoint_root(spark)
    return pack(token_pieces(docs))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_leaked_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is kept as Parquet in the shared checkpoint folder."""
    folder = fresh_subdir(spark, "corpus")
    docs = read_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
