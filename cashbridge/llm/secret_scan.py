"""Finding credentials in texts: known formats, and strings that look random.

Known formats are patterns.  For secrets without one, two character Markov
models are compared: one of random strings, one of ordinary words and
identifiers, both counted from labelled samples.  A token is reported when its
log-likelihood ratio per character favours the random model clearly.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashbridge.llm.samples import sample_pieces
from cashbridge.llm.storage import text_slices

#: A keyword, an equals sign or colon, and a value, which has to be long enough.
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
ASSIGNED_LEAST = 6
KEYWORDS = re.compile(r"passw|secret|token|api", re.IGNORECASE | re.ASCII)
#: Strings long enough to be a key of any kind; access keys and hex strings lie within one.
LONG_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
#: What random keys are commonly written in.
ALPHABETS = (
    "0123456789abcdef",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
)
SPANS = "array<struct<start:long,kind:int,end:long>>"


class RandomnessModel:
    """Log-likelihood ratio of two first-order character models, per character."""

    def __init__(self, random_strings: Iterable[str], ordinary_strings: Iterable[str]):
        self.ratio = np.log(self._transitions(random_strings)) - np.log(self._transitions(ordinary_strings))

    @staticmethod
    def _codes(text: str) -> np.ndarray:
        # A zero marks the start; characters outside ASCII share one code.
        codes = np.frombuffer(text.encode("ascii", "replace"), np.uint8)
        return np.concatenate([[0], codes & 127])

    def _transitions(self, samples: Iterable[str]) -> np.ndarray:
        counts = np.zeros((128, 128))
        for text in samples:
            codes = self._codes(text)
            np.add.at(counts, (codes[:-1], codes[1:]), 1)
        # What rarely follows a character falls back on how common it is at all.
        common = counts.sum(axis=0) + 0.5
        counts += common / common.sum()
        return counts / counts.sum(axis=1, keepdims=True)

    def score(self, text: str) -> float:
        codes = self._codes(text)
        return float(self.ratio[codes[:-1], codes[1:]].mean())


def random_samples(n: int, seed: int = 7) -> list[str]:
    """``n`` strings of 16 to 64 characters, drawn evenly from ``ALPHABETS``."""
    draw = random.Random(seed)
    return ["".join(draw.choices(ALPHABETS[i % len(ALPHABETS)], k=draw.randint(16, 64))) for i in range(n)]


def train_randomness_model(docs: DataFrame, sample_docs: int = 2000, samples: int = 20000,
                           sample_chars: int = 4000) -> RandomnessModel:
    """Fit the models: random strings against words and identifiers of at most ``sample_docs`` texts.

    The texts are those whose ids hash lowest, and of each a piece of at most
    ``sample_chars`` characters from any part of it; scans always cover whole
    texts.  Known secrets in them count as random strings; other words of six
    characters or more are the ordinary ones.
    """
    pieces = sample_pieces(docs.select("doc_id", "text"), "text", "doc_id", sample_docs, sample_chars)
    texts = pieces.select("text").toArrow().column("text").to_pylist()
    secrets, ordinary = random_samples(samples), []
    for text in texts:
        last = 0
        for start, _, end in known_spans(text):
            secrets.append(re.split(r"[\x20:=\"']", text[start:end])[-1])
            ordinary += re.findall(r"[A-Za-z0-9+/_=-]{6,}", text[last:start])
            last = max(last, end)
        ordinary += re.findall(r"[A-Za-z0-9+/_=-]{6,}", text[last:])
    return RandomnessModel(secrets, ordinary)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, position in ``KINDS``, end) of all strings in a known format, sorted."""
    found = []
    if KEYWORDS.search(text):
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= ASSIGNED_LEAST]
    for token in LONG_TOKEN.finditer(text):
        for kind, pattern in ((1, ACCESS_KEY), (2, HEX)):
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text, token.start(), token.end())]
    return sorted(found)


def secret_spans(text: str, model: RandomnessModel, threshold: float) -> list[tuple[int, int, int]]:
    """Known formats, and random-looking tokens that touch none of them."""
    known = known_spans(text)
    return sorted(known + [
        (m.start(), 3, m.end()) for m in LONG_TOKEN.finditer(text)
        if not any(start < m.end() and m.start() < end for start, _, end in known)
        and model.score(m[0]) > threshold
    ])


def scan_secrets(docs: DataFrame, model: RandomnessModel, threshold: float = 1.0) -> DataFrame:
    """All secrets of every whole text: ``doc_id`` and ``spans`` (``start``, ``kind``, ``end``).

    ``kind`` is a position in ``KINDS``; positions count characters and ``end``
    is exclusive.  A null or empty text has no spans.  Rows are scanned one by
    one, so repeated or null ids stay; other columns are not read.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [[{"start": s, "kind": k, "end": e} for s, k, e in secret_spans(text or "", model, threshold)]
                     for text in part.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": part.column("doc_id"), "spans": pa.array(found, spans)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, spans {SPANS}")


def redact_secrets(docs: DataFrame, model: RandomnessModel, threshold: float = 1.0) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``; rows and other columns stay as they are."""

    def clean(text: str | None) -> str | None:
        parts, last = [], 0
        for start, _, end in secret_spans(text or "", model, threshold):
            if start >= last:
                parts += text[last:start], "[secret]"
            last = max(last, end)
        return "".join(parts) + text[last:] if parts else text

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            at = part.schema.get_field_index("text")
            texts = pa.array(map(clean, part.column(at).to_pylist()), part.schema.field(at).type)
            yield part.set_column(at, part.schema.field(at), texts)

    return docs.mapInArrow(redact, docs.schema)
