"""Vectors compressed to one code per part, with codebooks learned in exact integer arithmetic.

Matrix products are fastest in floating point, and exact there as long as every
sum stays below 2**53.  Integers are therefore split into a high and a low limb:
the products of limbs are computed by the floating-point library and put
together as 64-bit integers.  Distances are exact, so ties really are ties and
results don't depend on how rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashbridge.llm.storage import stored

LIMB = 15
ROWS_AT_ONCE = 4096


def largest_component(width: int) -> int:
    """Up to this size of components all squared distances of vectors of ``width`` fit 64 bits."""
    return isqrt((1 << 60) // max(1, width))


def exact_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``x @ y.T`` for 64-bit integers up to ``largest_component`` of their width."""
    # The low limb has 15 bits and the high one at most 15 more, so a product of limbs stays below
    # 2**30 and a sum of 2**22 of them below 2**53.
    (x_high, x_low), (y_high, y_low) = (((a >> LIMB).astype(float), (a & ((1 << LIMB) - 1)).astype(float)) for a in (x, y))
    whole = lambda product: product.astype(np.int64)
    return ((whole(x_high @ y_high.T) << 2 * LIMB) + (whole(x_high @ y_low.T + x_low @ y_high.T) << LIMB)
            + whole(x_low @ y_low.T))


def nearest_entries(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``x`` its nearest row of ``book`` (the first of equally near ones) and the squared distance."""
    distances = (x * x).sum(axis=1)[:, None] - 2 * exact_products(x, book) + (book * book).sum(axis=1)
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(x)), best]


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            yield part, part.column("vector").flatten().to_numpy().reshape(-1, width)


def _parts(x: np.ndarray, books: list[np.ndarray]) -> list[np.ndarray]:
    return np.split(x, np.cumsum([b.shape[1] for b in books])[:-1], axis=1)


def _improve(vectors: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """One round: the mean, rounded down, of the parts that are nearest to each entry; unused entries stay."""
    width, size = sum(b.shape[1] for b in books), len(books[0])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((len(books), size), np.int64), np.zeros((size, width), np.int64)
        for _, x in _blocks(batches, width):
            start = 0
            for p, (part, book) in enumerate(zip(_parts(x, books), books)):
                best = nearest_entries(part, book)[0]
                counts[p] += np.bincount(best, minlength=size)
                np.add.at(sums[:, start:start + book.shape[1]], best, part)
                start += book.shape[1]
        yield pa.record_batch({"place": np.arange(counts.size + sums.size), "total": np.concatenate([counts.ravel(), sums.ravel()])})

    # One row per entry and component, whatever the number of vectors.
    rows = vectors.mapInArrow(add_up, "place long, total long").groupBy("place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("place").collect()
    totals = [int(row["total"]) for row in rows]
    improved, start = [], 0
    for p, book in enumerate(books):
        new = book.copy()
        for e in range(size):
            if count := totals[p * size + e]:
                at = len(books) * size + e * width + start
                new[e] = [total // count for total in totals[at:at + book.shape[1]]]
        improved.append(new)
        start += book.shape[1]
    return improved


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes for ``vectors`` (``vec_id``, ``vector`` of whole numbers), and the codebook of every part.

    Each vector is cut into ``parts`` equal parts.  A codebook starts as that
    part of the vectors with the smallest ids and is improved for ``rounds``
    rounds.  Returned rows have all other columns, ``codes`` (the index of the
    nearest entry per part) and ``error`` (the squared distances to them, summed up).

    The width of all vectors is that of the smallest id, and must divide into
    ``parts``.  Vectors that are null, of another width, hold a null or have components
    beyond ``largest_component`` take no part.  Repeated rows count each time.
    Without vectors there are no rows and no codebooks.
    """
    vectors = vectors.withColumn("vector", F.col("vector").cast("array<long>"))
    vectors = vectors.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()))
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select(F.size("vector").alias("width")).first()
    others = [f for f in vectors.schema if f.name not in ("vector", "codes", "error")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others) + ", codes array<int>, error long"
    if first is None:
        return vectors.sparkSession.createDataFrame([], schema), []
    width = first["width"]
    if width % parts:
        raise ValueError(f"vectors of {width} components don't divide into {parts} equal parts")
    limit = largest_component(width)
    vectors = stored(vectors.where((F.size("vector") == width) & F.forall("vector", lambda x: x.between(-limit, limit))), "whole-vectors")
    start = np.array([row["vector"] for row in vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()], np.int64)
    if not len(start):
        return vectors.sparkSession.createDataFrame([], schema), []
    books = np.split(start, parts, axis=1)
    for _ in range(rounds):
        books = _improve(vectors, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _blocks(batches, width):
            found = [nearest_entries(part, book) for part, book in zip(_parts(x, books), books)]
            codes = np.stack([best for best, _ in found], axis=1).astype(np.int32)
            yield pa.record_batch([*(batch.column(f.name) for f in others), pa.array(list(codes), pa.list_(pa.int32())),
                                   pa.array(sum(distance for _, distance in found))], [*(f.name for f in others), "codes", "error"])

    return vectors.mapInArrow(encode, schema), books
