"""A Bloom filter of the hashes that may occur more than once in a table.

Every task marks what it has seen once and what it has seen again.  Two such
marks combine like one longer task: seen again is what either has seen again
or what both have seen.  The filter never misses a repeated hash, and a hash
that passes by chance only takes the longer way.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cashbridge.llm.storage import frees_memory, kept_table, scratch_path, stored_batches

BITS_PER_HASH = 16
#: The filter is cut into segments of so many bits, combined one by one.
SEGMENT = 1 << 20
#: At most 256 MB are held by a task.  Beyond 130 million hashes more of them pass by chance.
#: Places in the filter have to fit in 32 bits.
MOST_SEGMENTS = 2048
#: Marks that a task collects before it hands them on.
MARKS_AT_ONCE = 1 << 22


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two places in the filter for each 64-bit hash."""
    other = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return np.stack([hashes % np.uint64(bits), (other >> np.uint64(16)) % np.uint64(bits)], axis=1).astype(np.uint32)


def _bitmap(places: np.ndarray) -> bytes:
    flags = np.zeros(SEGMENT, np.uint8)
    flags[places] = 1
    return zlib.compress(np.packbits(flags).tobytes(), 1)


def _combine(parts: pa.Table) -> pa.Table:
    """The marks of one segment from all tasks; only what was seen again is kept."""
    bits = lambda data: np.frombuffer(zlib.decompress(data), np.uint8)
    seen, again = np.zeros(SEGMENT // 8, np.uint8), np.zeros(SEGMENT // 8, np.uint8)
    for one, more in zip(parts.column("seen"), parts.column("again")):
        one = bits(one.as_py())
        again |= bits(more.as_py()) | (seen & one)
        seen |= one
    return pa.table({"segment": parts.column("segment")[:1], "again": pa.array([zlib.compress(again.tobytes(), 1)], pa.binary())})


def _load(path: str, bits: int) -> np.ndarray:
    """The whole filter as packed bits."""
    found = np.zeros((bits // SEGMENT, SEGMENT // 8), np.uint8)
    for batch in stored_batches(path):
        for segment, again in zip(batch.column("segment").to_pylist(), batch.column("again").to_pylist()):
            found[segment] = np.frombuffer(zlib.decompress(again), np.uint8)
    return found.ravel()


@dataclass(frozen=True)
class RepeatFilter:
    """A stored filter; tasks read it from the shared folder."""

    path: str
    bits: int

    def may_repeat(self, hashes: np.ndarray) -> np.ndarray:
        """False for hashes that certainly occur once."""
        places = _places(hashes, self.bits)
        again = kept_table(self.path, lambda: _load(self.path, self.bits))
        return ((again[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1).all(axis=1)


def find_repeats(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], np.ndarray], count: int) -> RepeatFilter:
    """The filter for about ``count`` hashes, taken from the batches of ``rows`` by ``hashes_of``."""
    bits = SEGMENT * min(MOST_SEGMENTS, max(1, -(-BITS_PER_HASH * count // SEGMENT)))
    path = scratch_path(rows.sparkSession, "repeated-hashes")

    @frees_memory
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def segments() -> pa.RecordBatch:
            places, times = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            numbers, starts = np.unique(places // SEGMENT, return_index=True)
            once = [_bitmap(p % SEGMENT) for p in np.split(places, starts[1:])]
            again = [_bitmap(p[t > 1] % SEGMENT) for p, t in zip(np.split(places, starts[1:]), np.split(times, starts[1:]))]
            return pa.record_batch({"segment": numbers.astype(np.int64), "seen": pa.array(once, pa.binary()), "again": pa.array(again, pa.binary())})

        for batch in batches:
            held.append(_places(hashes_of(batch), bits).ravel())
            if sum(map(len, held)) >= MARKS_AT_ONCE:
                yield segments()
        if held:
            yield segments()

    marks = rows.mapInArrow(mark, "segment long, seen binary, again binary")
    marks.groupBy("segment").applyInArrow(_combine, "segment long, again binary").write.parquet(path)
    return RepeatFilter(path, bits)
