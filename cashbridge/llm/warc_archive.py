"""WARC archives whose records are Zstandard frames compressed with a shared dictionary.

A dictionary is built from a bounded sample of the archived records.  Every
archive file starts with it, in a skippable frame that plain Zstandard readers
step over, and each record follows as a frame of its own, so one record can be
read without its neighbours.  A payload that occurs more than once is stored
once, by the page with the smallest id; the other pages get ``revisit``
records that name that page and repeat digest and length.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashbridge.llm.samples import sample_pieces
from cashbridge.llm.storage import open_input, open_output, scratch_path, stored, text_slices

#: First bytes of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
#: Pages are stored without their response headers, so every response starts with the least that HTTP asks for.
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, payload binary")


def train_dictionary(pages: DataFrame, date: str, sample_rows: int, sample_chars: int, size: int) -> bytes:
    """A Zstandard dictionary from the records of at most ``sample_rows`` pages; empty if they are too few.

    Of a page longer than ``sample_chars`` characters, a piece from any part of it is used.
    """
    sample = sample_pieces(pages, "html", "page_id", sample_rows, sample_chars).toArrow().to_pylist()
    records = {page["html"]: record(page["page_id"], page["url"], page["html"].encode(), None, date) for page in sample}
    try:
        return zstandard.train_dictionary(size, list(records.values())).as_bytes()
    except zstandard.ZstdError:
        return b""


def _header(fields: dict) -> bytes:
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None), "\r\n"]).encode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has an empty block.  A page without an address is named by its id."""
    revisit = refers_to is not None
    block = b"" if revisit else HTTP_HEAD + payload
    return _header({
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        # Line breaks would end the header field.
        "WARC-Target-URI": f"urn:page:{page_id}" if url is None else "".join(url.splitlines()),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "WARC-Payload-Length": len(payload),
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }) + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORDS`` from one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: int(fields[name][len("<urn:page:"):-1]) if name in fields else None
    payload = rest[len(HTTP_HEAD):int(fields["Content-Length"])] if fields["WARC-Type"] == "response" else None
    if payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != fields["WARC-Payload-Digest"][5:]:
        raise ValueError(f"payload of page {page('WARC-Record-ID')} does not match its digest")
    url = fields["WARC-Target-URI"]
    return (page("WARC-Record-ID"), None if fields["WARC-Record-ID"] == f"<{url}>" else url, int(fields["WARC-Payload-Length"]),
            fields["WARC-Payload-Digest"][5:], fields["WARC-Type"], page("WARC-Refers-To"), payload)


@lru_cache(maxsize=2)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def read_records(path: str) -> Iterator[bytes]:
    """Records of one archive file in order, with the dictionary taken from the file itself."""
    with open_input(path) as file:
        head = file.read(8)
        if head[:4] != DICTIONARY_FRAME:
            raise ValueError(f"{path} does not start with a dictionary")
        dictionary = file.read(int.from_bytes(head[4:], "little"))
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        data = b""
        while data or (data := file.read(1 << 20)):
            frame, parts = reader.decompressobj(), []
            while not frame.eof:
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else file.read(1 << 20)
                if not data and not frame.eof:
                    raise ValueError(f"{path} ends within a record")
            yield b"".join(parts)


def write_warc(pages: DataFrame, root: str | None = None, least_bytes: int = 0,
               sample_rows: int = 2000, sample_chars: int = 8192, dictionary_bytes: int = 65536) -> DataFrame:
    """Archive every row of ``pages`` (``page_id``, ``url``, ``html``) under ``root``.

    The payload is ``html`` in UTF-8; null is an empty payload.  Payloads of
    ``least_bytes`` or more that occur again become revisits of the row with
    the smallest ``page_id``; rows that repeat that id too stay responses.
    Rows without an id cannot be named in a record and are left out.  Other
    columns are not read.  The dictionary is built from ``sample_rows`` rows
    at most, and from ``sample_chars`` characters of each.  All records carry
    the time of writing.  An empty table gives no files.  Returns the manifest: ``path``
    and ``records`` per archive file.
    """
    spark = pages.sparkSession
    root = root or scratch_path(spark, "warc")
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.where("page_id IS NOT NULL")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = train_dictionary(pages, date, sample_rows, sample_chars, dictionary_bytes)
    pages = pages.withColumn("digest", F.sha1("html"))
    digests = pages.select("page_id", "digest", F.octet_length("html").alias("bytes"))
    first = (digests.where(F.col("bytes") >= least_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"))
    revisits = (digests.join(stored(first.select("digest", "refers_to"), "repeated-payloads"), "digest")
                .where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct())
    marked = pages.join(stored(revisits, "revisits"), ["page_id", "digest"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, stream, records = f"{root}/pages-{uuid.uuid4().hex}.warc.zst", None, 0
        compressor = _compressor(dictionary)
        for part in text_slices(batches, "html"):
            if stream is None:
                stream = open_output(path)
                stream.write(DICTIONARY_FRAME + len(dictionary).to_bytes(4, "little") + dictionary)
            columns = (part.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))
            for page_id, url, html, refers_to in zip(*columns):
                stream.write(compressor.compress(record(page_id, url, html.encode(), refers_to, date)))
            records += part.num_rows
        if stream:
            stream.close()
            yield pa.record_batch({"path": [path], "records": [records]})

    return stored(marked.mapInArrow(write, "path string, records long"), "warc-files")


def read_warc(files: DataFrame) -> DataFrame:
    """All records of the archives in ``files`` (a ``path`` column), with the fields of ``RECORDS``.

    ``payload`` is null for revisits; a response whose payload does not match
    its digest, or a file cut short, is an error.
    """
    names = [f.split()[0] for f in RECORDS.split(", ")]
    types = pa.schema([(n, pa.string() if f.endswith("string") else pa.binary() if f.endswith("binary") else pa.int64())
                       for n, f in zip(names, RECORDS.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for path in batch.column("path").to_pylist():
                for data in read_records(path):
                    rows.append(parse_record(data))
                    size += len(data)
                    if size > 4 << 20:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types.types)], schema=types)
                        rows, size = [], 0
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types.types)], schema=types)

    return files.select("path").repartition(max(1, files.count())).mapInArrow(read, RECORDS)
