"""Runnable jobs over the corpus tables: each takes ``(spark, source_dir)``.

``source_dir`` holds ``documents.parquet``, ``embeddings.parquet`` and ``labels.parquet``.
The jobs apply the operators of this package with production parameters to whole tables
and derive digests and flags that are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    best_fit_packing, exact_dedup, filter_audit, licences, line_templates, packing, personal_data, pieces,
    quality, secret_scan, simhash, source_divergence, spans, vector_graph)
from quayside.session import stored
from quayside.sources.store import read_landed

# Folds of the quality labels: one is held out of training altogether, one calibrates.
FOLDS = 5
KEEP_FROM_SCORE = 0.3


def byte_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def piece_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def word_vocabulary() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which copy of each text stays, with the digest of every normalised text."""
    digest = exact_dedup.text_digest(F.col("text")).alias("text_sha256")
    return exact_dedup.exact_duplicates(
        read_landed(spark, source_dir, "documents"), carry=[digest]).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash groups over three-word shingles, linked at three differing bits or fewer."""
    groups = simhash.near_duplicates(read_landed(spark, source_dir, "documents"),
                                     shingle_words=3, max_bits=3)
    return groups.withColumn("fingerprint", simhash.hex_fingerprint(F.col("fingerprint")))


def packed_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1024 tokens."""
    pieces = packing.token_pieces(read_landed(spark, source_dir, "documents"), byte_vocabulary())
    slim = pieces.withColumn("token_ids", F.crc32("token_ids")).withColumnRenamed(
        "token_ids", "ids_crc32")
    return packing.pack(stored(slim, "packing")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def find_secrets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets in every document: counts by pattern, a digest and all spans."""
    found = secret_scan.find_secrets(read_landed(spark, source_dir, "documents"))
    return found.select(
        "doc_id", *[spans.count_of(F.col("secrets"), k).alias(f"n_{k}")
                    for k in secret_scan.PATTERN_KINDS],
        spans.digest(spans.of_kinds(F.col("secrets"), secret_scan.PATTERN_KINDS)).alias(
            "base_sha256"),
        spans.joined(F.col("secrets")).alias("spans"))


def label_fold(doc_id: Column) -> Column:
    """Which of the folds a document's label belongs to; fold 0 is held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def train_quality_model(statistics: DataFrame, labels: DataFrame) -> quality.QualityModel | None:
    """A model from ``doc_id`` and ``statistics``, without the labels of the held-out fold."""
    known = labels.select("doc_id", F.col("quality").alias("label")).filter(
        label_fold(F.col("doc_id")) != 0)
    rows = statistics.select("doc_id", "statistics").join(known, "doc_id")
    return quality.train(rows.withColumn("fold", label_fold(F.col("doc_id")) - 1))


def quality_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document and whether its fold was held out of training.

    A document without an id has no label, so it is not held out.
    """
    documents = read_landed(spark, source_dir, "documents")
    measured = stored(documents.select(
        "doc_id", quality.statistics(F.col("text")).alias("statistics")), "quality")
    model = train_quality_model(measured, read_landed(spark, source_dir, "labels"))
    score = model.score(F.col("statistics")) if model else F.lit(0.5)
    return measured.select(
        "doc_id", F.coalesce(label_fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"),
        score.alias("score"),
    ).withColumn("predicted", (F.col("score") >= KEEP_FROM_SCORE).cast("int"))


def repeated_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    documents = read_landed(spark, source_dir, "documents")
    return line_templates.without_repeated_lines(documents).select(
        "doc_id", "dropped_lines", "text")


def piece_encoding_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as unigram piece ids, and whether they decode to its text."""
    encoded = pieces.encode_documents(read_landed(spark, source_dir, "documents"), piece_model())
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "restored", "piece_ids")


def personal_data_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts by pattern, a digest and all spans."""
    found = personal_data.find_personal_data(read_landed(spark, source_dir, "documents"))
    everything = personal_data.in_order(F.concat("base", "added"))
    return found.select(
        "doc_id", *[spans.count_of(F.col("base"), k).alias(f"n_{k}") for k in personal_data.KINDS],
        spans.digest(F.col("base")).alias("base_sha256"), spans.joined(everything).alias("spans"))


def nearest_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, searched among all."""
    return vector_graph.nearest_vectors(read_landed(spark, source_dir, "embeddings"),
                                        F.col("vec_id") % 50 == 0, k=5)


def licence_notices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence notices of all documents, with their families."""
    return licences.find_licences(read_landed(spark, source_dir, "documents"))


def filter_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each of five filters removes from every source, in every order of the filters."""
    return filter_audit.filter_interactions(filter_audit.failure_patterns(
        read_landed(spark, source_dir, "documents"), read_landed(spark, source_dir, "labels")))


def source_divergence_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the words of each source diverge from the other sources and from its language."""
    return source_divergence.source_divergence(read_landed(spark, source_dir, "documents"))


def whole_document_packing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each whole document lies in training sequences of 4096 tokens."""
    pieces = best_fit_packing.document_pieces(
        read_landed(spark, source_dir, "documents"), word_vocabulary())
    slim = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return best_fit_packing.pack_whole(stored(slim, "whole-documents"))
