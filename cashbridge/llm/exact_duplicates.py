"""Exact duplicates, with a Bloom filter deciding which rows need to meet at all.

Most texts occur once.  A first pass over the digests of all texts builds a
filter of those that may occur twice; a second pass tests every row against
it.  Rows that pass can have copies and are grouped; all others go straight to
the result.  The filter never misses a repeated text, and a text that passes
by chance only takes the longer way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashbridge.llm.repeats import find_repeats
from cashbridge.llm.storage import stored, text_slices

#: A text that takes more than one in so many rows is frequent; there are at most that many such texts.
FREQUENT_SHARE = 1000


def _digests(docs: DataFrame) -> DataFrame:
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            # bytes.lower folds A-Z only.
            texts = ((t or "").encode("utf-8", "surrogatepass").lower() for t in part.column("text").to_pylist())
            yield pa.record_batch({"doc_id": part.column("doc_id"),
                                   "digest": pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(digest, "doc_id long, digest binary")


def _hashes(batch: pa.RecordBatch) -> np.ndarray:
    """The first eight bytes of each digest."""
    return np.frombuffer(b"".join(batch.column("digest").to_pylist()), np.uint64).reshape(-1, 4)[:, 0]


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document with the group of documents whose texts equal its own but for the case of A-Z.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  Returns
    ``doc_id``, ``keep_id`` (the largest id of the group), ``group_size``,
    ``kept`` (whether that is the document itself) and ``digest`` (SHA-256 of
    the folded text).  Null texts are equal to empty ones.  Rows that repeat id
    and text are kept or dropped together.  A row without an id stays only if
    no row of its group has one.  An empty table gives no rows.
    """
    keys = stored(_digests(docs), "text-digests")
    rows = keys.count()
    repeats = find_repeats(keys, _hashes, rows)

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("repeated", pa.array(repeats.may_repeat(_hashes(batch))))

    tested = stored(keys.mapInArrow(test, "doc_id long, digest binary, repeated boolean"), "tested-digests")
    candidates = tested.where("repeated").select("doc_id", "digest")
    groups = stored(candidates.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                    .where("group_size > 1"), "repeated-texts")
    # Rows of frequent texts stay where they are, so that none of those texts fills a task.
    is_frequent = F.col("group_size") * FREQUENT_SHARE > rows
    frequent = F.broadcast(groups.where(is_frequent))
    copies = candidates.join(frequent, "digest").select("doc_id", "keep_id", "group_size", "digest")
    others = candidates.join(frequent, "digest", "left_anti").join(groups.where(~is_frequent), "digest", "left").select(
        "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), "digest")
    single = tested.where("NOT repeated").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    return copies.unionByName(others).unionByName(single).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
