"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, source_dir)`` and returns a table that is written before
the next stage reads it. The first four return documents; the last returns the pieces of
the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import jobs, line_templates, packing, quality, secret_scan, simhash
from quayside.session import stored
from quayside.sources.store import read_landed


def _with_text(docs: DataFrame, original: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``original`` and an up-to-date ``n_chars``, if it has one."""
    if "n_chars" in original.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(original.schema["n_chars"].dataType))
    return docs.select(*original.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier scores at or above the threshold."""
    # Measured before the join with the labels, so that no text is shuffled.
    measured = docs.select("doc_id", quality.statistics(F.col("text")).alias("statistics"))
    model = jobs.train_quality_model(measured, read_landed(spark, source_dir, "labels"))
    if model is None:
        return docs
    return docs.filter(model.score(quality.statistics(F.col("text"))) >= jobs.KEEP_FROM_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove boilerplate lines that recur across documents; all documents stay."""
    return _with_text(line_templates.without_repeated_lines(docs), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs, shingle_words=3, max_bits=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts by a placeholder."""
    return _with_text(docs.withColumn("text", secret_scan.redacted(F.col("text"))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut the documents' tokens into pieces and place these in training sequences."""
    return packing.packed_documents(docs, jobs.byte_vocabulary())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed pieces with their token ids."""
    docs = read_landed(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
