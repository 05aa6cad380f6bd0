"""Intermediate tables and binary files in the folder that the whole cluster shares.

The folder comes from ``spark.checkpoint.dir``.  Tables go through Spark's
writers.  Binary archives are written by tasks through ``pyarrow.fs``, each
attempt to a name of its own; only files named in a committed manifest table
count, so a task that is lost and rerun leaves at most an unreferenced file.
"""

from __future__ import annotations

import ctypes
import posixpath
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import wraps
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as pads
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession

from cashbridge.sources.sinks import storage_root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path in the shared folder."""
    return storage_root(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to the shared folder and return it as read back, with its lineage cut."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_output(path: str):
    """A stream that writes ``path``, creating its folder where the store has folders."""
    filesystem, inner = pafs.FileSystem.from_uri(path)
    filesystem.create_dir(posixpath.dirname(inner), recursive=True)
    # Files named .zst are compressed by their writers, not by the stream.
    return filesystem.open_output_stream(inner, compression=None)


def open_input(path: str):
    """A seekable reader of ``path``."""
    filesystem, inner = pafs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def stored_batches(path: str) -> Iterator[pa.RecordBatch]:
    """The rows of a stored Parquet table, read by a task itself; for small tables that every task looks things up in."""
    filesystem, inner = pafs.FileSystem.from_uri(path)
    return pads.dataset(inner, filesystem=filesystem, format="parquet").to_batches()


_kept: dict[Hashable, Any] = {}


def kept_table(key: Hashable, make: Callable[[], Any]) -> Any:
    """The one large table that a worker process keeps from task to task; asking for another one frees it first."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def forget_table() -> None:
    """Free what ``kept_table`` keeps in this process."""
    _kept.clear()


def release_memory() -> None:
    """Give freed memory back to the system; allocators keep much of it otherwise."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def frees_memory(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Let a function for ``mapInArrow`` release its memory at its end, since worker processes outlive their tasks."""
    @wraps(task)
    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        release_memory()

    return run


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each slice holds about ``max_bytes`` of ``column`` (one row at least)."""
    for batch in batches:
        start, size = 0, 0
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        for i, n in enumerate(lengths):
            if i > start and size + n > max_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if start < batch.num_rows:
            yield batch.slice(start)
