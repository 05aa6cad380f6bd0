"""Exact top-k inner-product search, pruned with segment means and deviations.

A vector cut into segments is described per segment by its mean and by the
length of what remains once the mean is taken away.  For two vectors the inner
product of a segment is at most ``width * mean * mean' + rest * rest'``, which
bounds the distance from below and the inner product from above.  Candidates
are bounded with one segment first, then with finer ones; those whose bound
falls below a score that k candidates already reach are left out, and the
survivors are scored exactly.

Queries and candidates meet block by block: both are stored as blocks of
vectors, every pair of blocks is one row, and each pair returns at most k rows
per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashbridge.llm.storage import stored

#: Segments per level, coarse to fine; levels with more segments than components are skipped.
LEVELS = (1, 4, 16)
CANDIDATE_ROWS = 4096
QUERY_ROWS = 32768


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors of equal width packed into blocks of up to ``rows``: ``width``, ``block_ids``, ``block``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def out(width: int) -> pa.RecordBatch:
            ids, values = zip(*waiting.pop(width))
            return pa.record_batch({"width": [width], "block_ids": [np.array(ids, "<i8").tobytes()],
                                    "block": [np.array(values, "<f8").tobytes()]})

        for batch in batches:
            for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("vector").to_pylist()):
                waiting.setdefault(len(vector), []).append((vec_id, vector))
                if len(waiting[len(vector)]) == rows:
                    yield out(len(vector))
        for width in list(waiting):
            yield out(width)

    return vectors.mapInArrow(pack, "width long, block_ids binary, block binary")


def _summary(x: np.ndarray, segments: int) -> np.ndarray:
    """Per segment ``sqrt(width) * mean`` and the length of the rest; their inner products are the bound."""
    parts = np.array_split(x, segments, axis=1)
    means = np.stack([p.mean(axis=1) for p in parts], axis=1)
    rests = np.stack([np.linalg.norm(p - p.mean(axis=1, keepdims=True), axis=1) for p in parts], axis=1)
    return np.hstack([means * np.sqrt([p.shape[1] for p in parts]), rests])


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its k best candidates of one block: (query id, vector ids, scores)."""
    by_id = np.argsort(ids, kind="stable")
    vectors, ids = vectors[by_id], ids[by_id]
    levels = [s for s in LEVELS if s <= vectors.shape[1]]
    summaries = [(_summary(queries, s), _summary(vectors, s)) for s in levels]
    # Rounding in the bounds grows with the vectors' lengths.
    slack = 1e-9 * (1 + np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0))
    coarse = summaries[0][0] @ summaries[0][1].T if levels else np.zeros((len(queries), len(ids)))
    for q, query in enumerate(queries):
        bound = coarse[q]
        left = np.flatnonzero(ids != query_ids[q])
        if len(left) > 4 * k:
            # Scores of the most promising candidates set the mark that others must reach.
            first = left[np.argpartition(-bound[left], 4 * k - 1)[:4 * k]]
            mark = np.partition(vectors[first] @ query, -k)[-k] - slack[q]
            left = left[bound[left] >= mark]
            for of_queries, of_vectors in summaries[1:]:
                left = left[of_vectors[left] @ of_queries[q] >= mark]
        scores = vectors[left] @ query
        # Candidates are in id order, so a stable sort gives ties to the smaller id.
        top = np.argsort(-scores, kind="stable")[:k]
        yield int(query_ids[q]), ids[left[top]], scores[top]


def top_k_inner_product(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every row that satisfies ``is_query``.

    ``vectors`` has ``vec_id`` and ``vector`` (array of doubles holding whole
    numbers, so that scores are exact up to 2**53).  All rows are candidates
    but the query's own id; ties go to the smaller id.  Only vectors of equal
    width are compared.  Rows whose id or vector is null, or whose vector
    holds a null or non-finite component, take no part; neither do empty
    vectors.  Rows that repeat an id are candidates one by one, and one query.  Fewer than ``k`` candidates give fewer rows; an empty table
    gives none.  Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & sound)
    vectors = vectors.withColumn("vec_id", F.col("vec_id").cast("long"))
    # One vector per query id; equal work for each block of queries.
    queries = stored(vectors.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    query_blocks = max(1, -(-queries.count() // QUERY_ROWS))
    queries = stored(_blocks(queries.repartition(query_blocks), QUERY_ROWS)
                     .withColumn("part", F.monotonically_increasing_id()), "query-blocks")
    parts = [row.part for row in queries.select("part").collect()]
    candidates = stored(_blocks(vectors.select("vec_id", "vector"), CANDIDATE_ROWS), "candidate-blocks")
    # Every pair of blocks meets once: candidate blocks are sent to each block of queries, and the
    # queries to so many groups that a group has a few candidate blocks.
    groups = max(1, candidates.count() // 4)
    left = (candidates.withColumn("group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
            .withColumn("part", F.explode(F.array(*map(F.lit, parts)).cast("array<long>"))))
    right = (queries.withColumnsRenamed({"block_ids": "query_ids", "block": "queries"})
             .withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))))
    pairs = left.join(right, ["width", "part", "group"]).select("width", "block_ids", "block", "query_ids", "queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                width, ids, block, query_ids, wanted = (column[i].as_py() for column in batch.columns)
                ids, query_ids = np.frombuffer(ids, "<i8"), np.frombuffer(query_ids, "<i8")
                block, wanted = (np.frombuffer(x, "<f8").reshape(-1, width) for x in (block, wanted))
                for start in range(0, len(query_ids), 1024):
                    found = list(best_in_block(wanted[start:start + 1024], query_ids[start:start + 1024],
                                               block, ids, k))
                    yield pa.record_batch({
                        "query_id": np.repeat([q for q, _, _ in found], [len(v) for _, v, _ in found]),
                        "vec_id": np.concatenate([v for _, v, _ in found]),
                        "score": np.concatenate([s for _, _, s in found]).astype(np.int64),
                    })

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
