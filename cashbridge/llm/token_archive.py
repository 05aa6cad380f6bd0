"""Token-id archives compressed with range asymmetric numeral systems (rANS).

One table of token frequencies, counted over the whole corpus, serves all
files.  A file holds the documents of one range of ids in ascending order, as
blocks that are coded independently: token ``i`` of a block belongs to lane
``i mod LANES``, and all lanes advance together, so coding is a sequence of
vector operations.  The file ends with its checkpoints (where each block
starts, in bytes and in tokens, and its checksum) and the length of every
document, so that any block can be decoded by itself.

File layout, all numbers little-endian:

    blocks     4-byte words: the lanes' final states, then the coded words
    index      document ids (i8), lengths (i8), block offsets (i8), tokens
               per block (i8), block checksums (u4), each array end to end
    trailer    documents (i8), blocks (i8), index checksum (u4), magic (4 bytes)
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashbridge.llm.storage import forget_table, frees_memory, kept_table, open_input, open_output, scratch_path, stored, text_slices
from cashbridge.llm.tokenization import SLICE_BYTES, PieceEncoder, shared_tokenizer

MAGIC = b"TRA1"
LANES = 1024
BLOCK_TOKENS = 1 << 18
#: Lane states stay in [LOW, LOW << 32).
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
MANIFEST = "file string, first_doc long, tokens long"
FREQUENCIES = "id long, n long"


class FrequencyTable:
    """Token counts scaled to a total of ``2 ** bits``; every counted token keeps at least one slot."""

    def __init__(self, counts: np.ndarray):
        present = np.flatnonzero(counts)
        self.bits = max(12, int(len(present)).bit_length() + 4)
        total = 1 << self.bits
        scaled = np.zeros(len(counts), np.int64)
        if len(present):
            scaled[present] = np.maximum(1, counts[present] * (total / counts.sum())).astype(np.int64)
            # Rounding leaves a surplus or a gap of at most one slot per token; the common tokens absorb it.
            order = present[np.argsort(-scaled[present], kind="stable")]
            gap = total - int(scaled.sum())
            while gap:
                able = order if gap > 0 else order[scaled[order] > 1]
                step = able[:abs(gap)]
                scaled[step] += np.sign(gap)
                gap -= int(np.sign(gap)) * len(step)
        self.size = scaled.astype(np.uint64)
        self.start = (np.cumsum(scaled) - scaled).astype(np.uint64)
        self.token_at = np.repeat(np.arange(len(counts), dtype=np.uint32), scaled)


def encode_block(tokens: np.ndarray, table: FrequencyTable) -> bytes:
    bits = np.uint64(table.bits)
    states = np.full(LANES, LOW, np.uint64)
    words = []
    for row in range((len(tokens) - 1) // LANES, -1, -1):
        ids = tokens[row * LANES:(row + 1) * LANES]
        size, x = table.size[ids], states[:len(ids)]
        full = x >= size << (np.uint64(63) - bits)
        words.append(x[full].astype("<u4"))
        x[full] >>= WORD
        high, low = np.divmod(x, size)
        states[:len(ids)] = (high << bits) + low + table.start[ids]
    return states.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


def decode_block(data: bytes, n: int, table: FrequencyTable) -> np.ndarray:
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    states = np.frombuffer(data, "<u8", LANES).astype(np.uint64)
    words, at = np.frombuffer(data, "<u4", offset=8 * LANES).astype(np.uint64), 0
    tokens = np.empty(n, np.uint32)
    for first in range(0, n, LANES):
        x = states[:min(LANES, n - first)]
        slot = x & mask
        ids = table.token_at[slot]
        x[:] = table.size[ids] * (x >> bits) + slot - table.start[ids]
        low = x < LOW
        end = at + int(np.count_nonzero(low))
        x[low] = (x[low] << WORD) | words[at:end]
        at = end
        tokens[first:first + len(ids)] = ids
    return tokens


class ArchiveWriter:
    """Writes one file; documents come as id, tokens."""

    def __init__(self, path: str, table: FrequencyTable):
        self.stream, self.table, self.offset = open_output(path), table, 0
        self.docs, self.lengths, self.blocks = [], [], []
        self.buffer: list[np.ndarray] = []
        self.buffered = 0

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, tokens: np.ndarray) -> None:
        self.docs.append(doc_ids)
        self.lengths.append(lengths)
        self.buffer.append(tokens)
        self.buffered += len(tokens)
        if self.buffered >= BLOCK_TOKENS:
            self._flush(BLOCK_TOKENS)

    def _flush(self, least: int) -> None:
        tokens, at = np.concatenate([*self.buffer, np.zeros(0, np.uint32)]), 0
        while len(tokens) - at >= max(least, 1):
            block = tokens[at:at + BLOCK_TOKENS]
            data = encode_block(block, self.table)
            self.blocks.append((self.offset, len(block), zlib.crc32(data)))
            self.stream.write(data)
            self.offset += len(data)
            at += len(block)
        self.buffer, self.buffered = [tokens[at:]], len(tokens) - at

    def close(self) -> None:
        self._flush(1)
        offsets, sizes, checks = (np.array(c) for c in zip(*self.blocks))
        docs = np.concatenate(self.docs)
        index = b"".join([docs.astype("<i8").tobytes(), np.concatenate(self.lengths).astype("<i8").tobytes(),
                          offsets.astype("<i8").tobytes(), sizes.astype("<i8").tobytes(),
                          checks.astype("<u4").tobytes()])
        self.stream.write(index + np.array([len(docs), len(offsets)], "<i8").tobytes()
                          + np.array([zlib.crc32(index)], "<u4").tobytes() + MAGIC)
        self.stream.close()


class ArchiveReader:
    """Reads one file: its index at once, its blocks one by one or by position."""

    def __init__(self, path: str, table: FrequencyTable):
        self.file, self.table = open_input(path), table
        size = self.file.size()
        trailer = self.file.read_at(24, size - 24)
        n_docs, n_blocks = np.frombuffer(trailer, "<i8", 2).tolist()
        length = 16 * n_docs + 20 * n_blocks
        index = self.file.read_at(length, size - 24 - length)
        if trailer[20:] != MAGIC or zlib.crc32(index) != int(np.frombuffer(trailer, "<u4", 1, 16)[0]):
            raise ValueError(f"damaged index in {path}")
        self.doc_ids = np.frombuffer(index, "<i8", n_docs)
        self.lengths = np.frombuffer(index, "<i8", n_docs, 8 * n_docs)
        self.offsets = np.append(np.frombuffer(index, "<i8", n_blocks, 16 * n_docs), size - 24 - length)
        self.sizes = np.frombuffer(index, "<i8", n_blocks, 16 * n_docs + 8 * n_blocks)
        self.checks = np.frombuffer(index, "<u4", n_blocks, 16 * n_docs + 16 * n_blocks)

    def block(self, k: int) -> np.ndarray:
        data = self.file.read_at(int(self.offsets[k + 1] - self.offsets[k]), int(self.offsets[k]))
        if zlib.crc32(data) != int(self.checks[k]):
            raise ValueError(f"damaged block {k}")
        return decode_block(data, int(self.sizes[k]), self.table)

    def documents(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(positions in the index, lengths, tokens) of whole documents, a few blocks at a time."""
        tokens, ends = [np.zeros(0, np.uint32)], np.cumsum(self.lengths)
        done = seen = given = 0
        for k in range(len(self.sizes)):
            tokens.append(self.block(k))
            seen += len(tokens[-1])
            whole = int(np.searchsorted(ends, seen, "right"))
            if whole > done:
                joined = np.concatenate(tokens)
                cut = int(ends[whole - 1]) - given
                yield np.arange(done, whole), self.lengths[done:whole], joined[:cut]
                tokens, given, done = [joined[cut:]], given + cut, whole


class TokenArchive:
    """The archive under ``root``: coded files, their ``manifest`` and the shared ``frequencies``, both tables.

    Files are named relative to ``root``, so that an archive can be copied elsewhere.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.files = spark.read.schema(MANIFEST).parquet(f"{root}/manifest")
        self.counts = _counts(spark.read.schema(FREQUENCIES).parquet(f"{root}/frequencies"))

    def read(self) -> DataFrame:
        """Decode all files: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``
        and ``ids`` (unsigned 32-bit little-endian)."""
        root, counts = self.root, self.counts

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = FrequencyTable(counts)
            for batch in batches:
                for file, file_start in zip(*(batch.column(c).to_pylist() for c in ("file", "file_start"))):
                    reader = ArchiveReader(f"{root}/{file}", table)
                    starts = file_start + np.cumsum(reader.lengths) - reader.lengths
                    for at, lengths, tokens in reader.documents():
                        ends = np.cumsum(lengths) * 4
                        data = tokens.astype("<u4").tobytes()
                        yield pa.record_batch({
                            "doc_id": reader.doc_ids[at], "start": starts[at], "n_tokens": lengths,
                            "ids": [data[e - 4 * n:e] for e, n in zip(ends.tolist(), lengths.tolist())],
                        })

        # The manifest has one row per file, so one window over all of it stays small.
        before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
        placed = self.files.withColumn("file_start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
        n = max(1, self.files.count())
        return placed.repartition(n).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def _tokenized(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids``, unsigned and little-endian, in as few bytes as the vocabulary needs."""
    job = uuid.uuid4().hex

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Later tasks of this job go on with the words that earlier ones have encoded.
        encoder = kept_table(job, lambda: PieceEncoder(tokenizer_path, max_pieces=2_000_000))
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            ids, lengths = encoder.encode(part.column("text").to_pylist(), end_id)
            data, ends = ids.astype(kind).tobytes(), np.cumsum(lengths) * kind.itemsize
            yield pa.record_batch({"doc_id": part.column("doc_id"), "n_tokens": lengths, "ids": [
                data[e - n * kind.itemsize:e] for e, n in zip(ends.tolist(), lengths.tolist())]})

    kind = _id_type(tokenizer_path, end_id)
    return docs.mapInArrow(tokenize, "doc_id long, n_tokens long, ids binary")


def _id_type(tokenizer_path: str, end_id: int) -> np.dtype:
    largest = max(shared_tokenizer(tokenizer_path).get_vocab_size() - 1, end_id)
    return np.dtype("<u2" if largest < 1 << 16 else "<u4")


def count_tokens(tokenized: DataFrame, kind: np.dtype) -> DataFrame:
    """How often each token id (``id``, ``n``) occurs in the whole corpus."""
    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # All texts are tokenized by now.
        forget_table()
        total = np.zeros(1, np.int64)
        for part in text_slices(batches, "ids"):
            found = np.bincount(np.frombuffer(b"".join(part.column("ids").to_pylist()), kind), minlength=len(total))
            found[:len(total)] += total
            total = found
        found = np.flatnonzero(total)
        yield pa.record_batch({"id": found, "n": total[found]})

    return tokenized.select("ids").mapInArrow(count, FREQUENCIES).groupBy("id").agg(F.sum("n").alias("n"))


def _counts(frequencies: DataFrame) -> np.ndarray:
    # At most one row per vocabulary entry reaches the driver.
    rows = frequencies.toArrow()
    ids, n = (rows.column(c).to_numpy() for c in ("id", "n"))
    counts = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
    counts[ids] = n
    return counts


def write_token_archive(docs: DataFrame, tokenizer_path: str, end_id: int, root: str | None = None) -> TokenArchive:
    """Tokenize every text of ``docs`` (``doc_id``, ``text``) and store the ids under ``root``.

    ``end_id`` closes every document; a null or empty text is that id alone.
    Documents are stored in ascending ``doc_id`` order; rows that repeat an id
    all stay, side by side.  Rows without an id cannot be addressed
    and are left out.  Other columns are not read.  An empty table gives an
    archive without files.  ``TokenArchive(spark, root)`` opens the archive again
    in any later session; a ``root`` that already holds one is an error.
    """
    spark = docs.sparkSession
    root = root or scratch_path(spark, "token-archive")
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    kind = _id_type(tokenizer_path, end_id)
    # Texts are tokenized once; counting and sorting then work on the ids.
    tokenized = stored(_tokenized(docs, tokenizer_path, end_id), "token-ids", compression="zstd")
    count_tokens(tokenized, kind).coalesce(1).write.parquet(f"{root}/frequencies")
    counts = _counts(spark.read.schema(FREQUENCIES).parquet(f"{root}/frequencies"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, tokens, first = None, 0, None
        file = f"ids-{uuid.uuid4().hex}.rans"
        for part in text_slices(batches, "ids"):
            if writer is None:
                writer, first = ArchiveWriter(f"{root}/{file}", FrequencyTable(counts)), part.column("doc_id")[0].as_py()
            ids = np.frombuffer(b"".join(part.column("ids").to_pylist()), kind).astype(np.uint32)
            writer.add(part.column("doc_id").to_numpy(), part.column("n_tokens").to_numpy(), ids)
            tokens += len(ids)
        if writer:
            writer.close()
            yield pa.record_batch({"file": [file], "first_doc": [first], "tokens": [tokens]})

    ordered = tokenized.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{root}/manifest")
    return TokenArchive(spark, root)
