"""Packing documents into fixed-length training sequences with the sum-of-squares rule.

Each task packs the documents it reads, one after the other.  A document
longer than a sequence fills whole sequences first; what remains of it goes to
the open sequence whose new fill level keeps the sum of squared counts over
all levels smallest, so that open sequences stay spread over the levels and
later documents find a level that they complete.  One array holds the number
of open sequences at every level, so a placement costs one vector operation
however many sequences are open.

When a task's input ends, the sequences still open are poured into full ones,
and the last, incomplete one is cut into sequences whose lengths are powers of
two, which trainers accept without padding.  No token is padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashbridge.llm.storage import text_slices
from cashbridge.llm.tokenization import SLICE_BYTES, PieceEncoder

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence", pa.int64()), ("offset", pa.int64()),
])


class LevelPacker:
    """Places remainders of documents; a piece is (document, start in it, length)."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(capacity + 1)]

    def place(self, piece: tuple) -> list | None:
        """Put a piece shorter than a sequence into one; returns the sequence if that completes it."""
        length, n = piece[2], self.counts
        # Moving a sequence from level h to h + length changes the sum of squared counts by
        # 2 * (n[h + length] - n[h] + 1), and by one less where it starts empty or ends full.
        change = 2 * (n[length:] - n[:self.capacity - length + 1] + 1)
        change[[0, -1]] -= 1
        change[1:][n[1:self.capacity - length + 1] == 0] = np.iinfo(np.int64).max
        # Of equally good sequences the fullest is taken.
        level = len(change) - 1 - int(np.argmin(change[::-1]))
        sequence = self.open[level].pop() if level else []
        n[level] -= level > 0
        sequence.append(piece)
        if level + length == self.capacity:
            return sequence
        self.open[level + length].append(sequence)
        n[level + length] += 1
        return None

    def close(self) -> Iterator[list]:
        """Sequences made of everything still open: full ones, then powers of two."""
        rest = [p for level in reversed(self.open) for sequence in level for p in sequence]
        left = sum(p[2] for p in rest)
        sequence: list = []
        room = filled = 0
        for doc, start, length in rest:
            while length:
                if not sequence:
                    room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                    filled = 0
                take = min(length, room - filled)
                sequence.append((doc, start, take))
                start, length, left, filled = start + take, length - take, left - take, filled + take
                if filled == room:
                    yield sequence
                    sequence = []


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Pack every text of ``docs`` (``doc_id``, ``text``) into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of its document
    before it), ``length``, ``ids`` (unsigned 32-bit little-endian token ids),
    ``doc_tokens`` (with ``end_id``, which closes every document),
    ``sequence_id`` and ``offset`` in the sequence.  A null or empty text is one
    end token.  Rows with a null or repeated ``doc_id`` are packed like any
    other; columns besides the two are not read.  An empty table gives no rows.
    Sequence ids are unique, not consecutive across tasks.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(tokenizer_path)
        packer, sequences, waiting = LevelPacker(capacity), 0, {}
        rows: list[tuple] = []
        size = 0

        def emit(sequence: list) -> None:
            nonlocal sequences, size
            offset = 0
            for key, start, length in sequence:
                doc_id, first, total, ids = waiting[key]
                rows.append((doc_id, start, length, ids[4 * (start - first):4 * (start - first + length)],
                             total, sequences, offset))
                offset += length
                if start + length == total:
                    del waiting[key]
            sequences += 1
            size += offset

        def batch() -> pa.RecordBatch:
            nonlocal rows, size
            columns = list(zip(*rows)) if rows else [()] * len(PIECES)
            rows, size = [], 0
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)

        key = 0
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            ids, lengths = encoder.encode(part.column("text").to_pylist(), end_id)
            raw, at = ids.astype("<u4").tobytes(), 0
            for doc_id, total in zip(part.column("doc_id").to_pylist(), lengths.tolist()):
                data = raw[4 * at:4 * (at + total)]
                at += total
                whole = total - total % capacity
                waiting[key] = (doc_id, 0, total, data)
                for start in range(0, whole, capacity):
                    emit([(key, start, capacity)])
                if total > whole:
                    waiting[key] = (doc_id, whole, total, data[4 * whole:])
                    done = packer.place((key, whole, total - whole))
                    if done:
                        emit(done)
                key += 1
                if size > 1 << 20:
                    yield batch()
        for sequence in packer.close():
            emit(sequence)
        yield batch()

    fields = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence long, offset long"
    packed = docs.select("doc_id", "text").mapInArrow(pack, fields)
    # Tasks number their own sequences; the task's number goes above them.
    return packed.select(
        "doc_id", "start", "length", "ids", "doc_tokens",
        (F.shiftleft(F.spark_partition_id().cast("long"), 40) + F.col("sequence")).alias("sequence_id"),
        "offset",
    )
