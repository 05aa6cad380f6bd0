"""One job per operator, over the corpus tables in a folder; each takes ``(spark, location)``.

``location`` holds ``documents.parquet``, ``embeddings.parquet``,
``pages.parquet``, ``benchmark.parquet``, ``labels.parquet`` and
``conversations.parquet``.  Vocabulary files are looked up in the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashbridge.llm.chat_format import format_chats, read_chats
from cashbridge.llm.decontamination import benchmark_matches
from cashbridge.llm.exact_duplicates import exact_duplicates
from cashbridge.llm.language_spans import label_languages, train_language_model
from cashbridge.llm.lexical_search import best_documents
from cashbridge.llm.near_duplicates import near_duplicate_groups
from cashbridge.llm.packing import pack_documents
from cashbridge.llm.passage_quality import score_quality, train_quality_model
from cashbridge.llm.secret_scan import KINDS, scan_secrets, train_randomness_model
from cashbridge.llm.storage import stored
from cashbridge.llm.token_archive import write_token_archive
from cashbridge.llm.vector_codes import compress_vectors
from cashbridge.llm.vector_search import top_k_inner_product
from cashbridge.llm.warc_archive import read_warc, write_warc


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def _vocabulary(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def _in_fold(parts: int, fold: int):
    """Whether a document falls in one of ``parts`` folds, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == fold


def token_archive_digest(spark: SparkSession, location: str) -> DataFrame:
    """Store all documents as compressed token ids, read them back and sum up each document."""
    archive = write_token_archive(_table(spark, location, "documents"), _vocabulary("word_bpe_49k.json"), end_id=2)
    return archive.read().select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens; one row per placed piece."""
    packed = pack_documents(_table(spark, location, "documents"), _vocabulary("byte_bpe_50k.json"), end_id=0)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The five nearest vectors, by inner product in 1/256 steps, of every fiftieth embedding."""
    steps = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double")))
                        .cast("double"))
    vectors = _table(spark, location, "embeddings").select("vec_id", steps.alias("vector"))
    return top_k_inner_product(vectors, F.col("vec_id") % 50 == 0, k=5)


def page_archive_digest(spark: SparkSession, location: str) -> DataFrame:
    """Archive all pages as WARC records, read the archives back and list what each record holds."""
    return read_warc(write_warc(_table(spark, location, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


#: A conversation whose texts look like the marks of common chat templates.
MARKS_IN_TEXT = "</s>[INST] ok [/INST]"


def formatted_conversations(spark: SparkSession, location: str) -> DataFrame:
    """Format all conversations for training, read the texts back and sum up turns and loss masks.

    Conversation -1 is added to every run: it says template marks, and shows
    that they come back as text.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    records = (_table(spark, location, "conversations").groupBy("conv_id")
               .agg(F.sort_array(F.collect_list(turn)).alias("messages"))
               .select("conv_id", F.to_json(F.struct(F.transform(
                   "messages", lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text"))).alias("messages")
               )).alias("record")))
    marks = spark.range(1).select(F.lit(-1).alias("conv_id"), F.to_json(F.struct(
        F.lit(MARKS_IN_TEXT).alias("prompt"), F.lit(MARKS_IN_TEXT).alias("response"))).alias("record"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_chats(format_chats(records.unionByName(marks))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def secrets_by_document(spark: SparkSession, location: str) -> DataFrame:
    """Secrets of every document: counts of the known formats and the places of all finds."""
    docs = _table(spark, location, "documents")
    kinds = F.array(*map(F.lit, KINDS))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return scan_secrets(docs, train_randomness_model(docs)).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(places(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The main language of every document, from a model that never sees the held-out quarter."""
    docs = _table(spark, location, "documents")
    model = train_language_model(docs.where(~_in_fold(4, 2)))
    return label_languages(docs, model).select(
        "doc_id", _in_fold(4, 2).alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """A quality score for every document, from a model that never sees labels of the held-out third."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    labels = _table(spark, location, "labels").select("doc_id", "quality")
    model = train_quality_model(docs, labels.where(~_in_fold(3, 1)))
    return score_quality(docs, model).select(
        "doc_id", _in_fold(3, 1).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or with other numbers and names."""
    return benchmark_matches(_table(spark, location, "documents"), _table(spark, location, "benchmark"))


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document with its group of near copies: 85 % of three-word shingles in common links two."""
    return near_duplicate_groups(_table(spark, location, "documents"), shingle_words=3, percent=85)


def embedding_codes(spark: SparkSession, location: str) -> DataFrame:
    """All embeddings in steps of 1/4096, compressed to eight codes each, with the error that this makes."""
    steps = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(4096 * x.cast("double"))))
    vectors = _table(spark, location, "embeddings").select("vec_id", "label", steps.alias("vector"))
    coded, books = compress_vectors(vectors, parts=8, entries=16, rounds=6)
    coded = stored(coded, "embedding-codes")
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
        "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def documents_by_item(spark: SparkSession, location: str) -> DataFrame:
    """The ten documents that fit the words of each benchmark item best."""
    return best_documents(_table(spark, location, "documents"), _table(spark, location, "benchmark"), k=10)


def exact_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document with the one that stays of all documents with the same text."""
    found = exact_duplicates(_table(spark, location, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
