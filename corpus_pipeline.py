"""From raw documents to packed training sequences, one stage after the other.

Every stage is a function of ``(spark, docs, location)``: ``docs`` is what the
stage before it kept, and ``location`` holds the corpus tables.  Each result is
stored and read again before the next stage, so a lost executor costs at most
the stage at hand.  All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashbridge.llm.decontamination import benchmark_matches
from cashbridge.llm.near_duplicates import near_duplicate_groups
from cashbridge.llm.packing import pack_documents
from cashbridge.llm.passage_quality import score_quality, train_quality_model
from cashbridge.llm.secret_scan import redact_secrets, train_randomness_model
from cashbridge.llm.storage import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labels table.

    Null and empty texts get one score, as empty passages.
    """
    labels = spark.read.parquet(f"{location}/labels.parquet")
    model = train_quality_model(docs, labels)
    # Whole rows go through as one column, so that none of theirs can clash with the score.
    scored = score_quality(docs.select("text", F.struct("*").alias("row")), model)
    return scored.where("quality_score >= 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    copies = stored(near_duplicate_groups(docs).where("NOT kept").select("doc_id").distinct(), "near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that hold benchmark items, also with other numbers or names.

    Texts stand for themselves here, so that documents without an id are dropped too.
    """
    text_key = F.md5("text")
    matches = benchmark_matches(docs.select(text_key.alias("doc_id"), "text"), spark.read.parquet(f"{location}/benchmark.parquet"))
    leaks = stored(matches.select(F.col("doc_id").alias("leaked")).distinct(), "benchmark-leaks")
    return docs.join(leaks, F.md5(docs["text"]) == leaks["leaked"], "left_anti")


def redact_credentials(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Replace secrets in texts, and count the characters of changed texts anew."""
    redacted = redact_secrets(docs, train_randomness_model(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token ids of all remaining documents in sequences of 1024; a null or empty text is its end token alone."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents table in ``location``."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), name)
    return docs
