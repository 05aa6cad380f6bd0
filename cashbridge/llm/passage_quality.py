"""Document quality by attention-based multiple-instance learning.

Labels are given for documents, while what spoils a document may be a single
passage.  A text is cut into passages; each is encoded from how often kinds of
characters follow one another, which works alike in all languages.  Gated
attention weighs the passages, and the weighted representation is scored.
Encoder, attention and score are learned together from document labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from cashbridge.llm.characters import code_points
from cashbridge.llm.samples import sample_texts
from cashbridge.llm.storage import text_slices

PASSAGE_CHARS = 300
#: Texts are encoded in slices of about this size.
SLICE_BYTES = 512 << 10
#: Characters of one kind are treated alike; letters are told apart by case only.
KINDS = ("\n", " \t\r", ".", ",", "!?", "|", "-_", "\"'()[]{}<>", ":;", "/\\@", "#$%&*+=~^`")
UPPER, LOWER, DIGIT, OTHER = range(len(KINDS), len(KINDS) + 4)
N_KINDS = OTHER + 1
FEATURES = N_KINDS * N_KINDS


@lru_cache(maxsize=1)
def _kind_of() -> np.ndarray:
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            kinds[code] = UPPER if c.isupper() else LOWER
        elif c.isdigit():
            kinds[code] = DIGIT
    for kind, characters in enumerate(KINDS):
        kinds[[ord(c) for c in characters]] = kind
    return kinds


def passage_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and the text of each; a text without characters has one empty passage."""
    codes, lengths = code_points(texts)
    passages = np.maximum(1, -(-lengths // PASSAGE_CHARS))
    text_of = np.repeat(np.arange(len(texts)), passages)
    kinds = _kind_of()[codes]
    starts = np.cumsum(lengths) - lengths
    before = np.concatenate([[0], kinds[:-1]]).astype(np.uint8)[:len(kinds)]
    # A text starts as if after a line break.
    before[starts[lengths > 0]] = 0
    # The characters at which passages start, where the text has any.
    place = np.arange(len(text_of)) - np.repeat(np.cumsum(passages) - passages, passages)
    edges = starts[text_of] + place * PASSAGE_CHARS
    counts = np.zeros((len(text_of), FEATURES), np.float32)
    # Some passages at a time, so that a long text needs no large arrays of whole numbers.
    for first in range(0, len(text_of), 1024):
        last = min(first + 1024, len(text_of))
        start, end = edges[first], edges[last] if last < len(edges) else len(codes)
        sizes = np.diff(np.append(edges[first:last], end))
        pair = before[start:end].astype(np.int64) * N_KINDS + kinds[start:end]
        pair += np.repeat(np.arange(last - first) * FEATURES, sizes)
        counts[first:last] = np.bincount(pair, minlength=(last - first) * FEATURES).reshape(-1, FEATURES)
    return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True))), text_of


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class AttentionModel:
    """Passage encoder, gated attention and document score."""

    def __init__(self, hidden: int = 24, attention: int = 12, seed: int = 3):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
        self.weights = {
            "encode": normal(FEATURES, hidden) * 4, "encode_bias": np.zeros(hidden),
            "content": normal(hidden, attention), "gate": normal(hidden, attention), "attend": normal(attention),
            "score": normal(hidden), "score_bias": np.zeros(1),
        }

    def forward(self, x: np.ndarray, text_of: np.ndarray) -> tuple:
        """Passages of a text are consecutive, and every text has one at least."""
        w = self.weights
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(h @ w["content"]), _sigmoid(h @ w["gate"])
        logits = (content * gate) @ w["attend"]
        starts = np.flatnonzero(np.diff(text_of, prepend=-1))
        grown = np.exp(logits - np.maximum.reduceat(logits, starts)[text_of])
        attention = grown / np.add.reduceat(grown, starts)[text_of]
        document = np.add.reduceat(attention[:, None] * h, starts)
        return _sigmoid(document @ w["score"] + w["score_bias"]), document, attention, h, content, gate, starts

    def gradients(self, x: np.ndarray, text_of: np.ndarray, labels: np.ndarray) -> dict:
        w = self.weights
        score, document, attention, h, content, gate, starts = self.forward(x, text_of)
        error = (score - labels) / len(labels)
        to_document = error[:, None] * w["score"]
        to_attention = (to_document[text_of] * h).sum(axis=1)
        mean = np.add.reduceat(attention * to_attention, starts)[text_of]
        to_logits = attention * (to_attention - mean)
        to_content = to_logits[:, None] * w["attend"] * gate * (1 - content ** 2)
        to_gate = to_logits[:, None] * w["attend"] * content * gate * (1 - gate)
        to_h = attention[:, None] * to_document[text_of] + to_content @ w["content"].T + to_gate @ w["gate"].T
        to_encode = to_h * (1 - h ** 2)
        return {
            "encode": x.T @ to_encode, "encode_bias": to_encode.sum(axis=0),
            "content": h.T @ to_content, "gate": h.T @ to_gate, "attend": (content * gate).T @ to_logits,
            "score": document.T @ error, "score_bias": error.sum(keepdims=True),
        }

    def fit(self, x: np.ndarray, text_of: np.ndarray, labels: np.ndarray, steps: int = 1200, batch: int = 128,
            rate: float = 0.004, decay: float = 1e-4, seed: int = 3) -> "AttentionModel":
        """Adam over random batches of texts."""
        rng = np.random.default_rng(seed)
        starts = np.append(np.flatnonzero(np.diff(text_of, prepend=-1)), len(text_of))
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(labels), min(batch, len(labels)))
            sizes = starts[chosen + 1] - starts[chosen]
            rows = np.repeat(starts[chosen] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            found = self.gradients(x[rows], np.repeat(np.arange(len(chosen)), sizes), labels[chosen])
            for k, g in found.items():
                g = g + decay * self.weights[k]
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                self.weights[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        return self


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_docs: int = 6000, sample_passages: int = 100) -> AttentionModel:
    """Fit a model on the texts of ``docs`` that ``labels`` calls good (``quality`` 1) or bad (0).

    At most ``sample_docs`` different texts are used, and of each at most
    ``sample_passages`` passages, evenly spread over the whole text.  Rows
    without an id or a label do not count.  Without any labelled row every text
    gets the same score.
    """
    rows = sample_texts(docs, labels.where("quality IN (0, 1)"), "quality", sample_docs)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            x, text_of = passage_features(part.column("text").to_pylist())
            edges = np.append(np.flatnonzero(np.diff(text_of, prepend=-1)), len(text_of))
            spread = [np.unique(np.linspace(a, b - 1, min(b - a, sample_passages)).astype(int)) for a, b in zip(edges[:-1], edges[1:])]
            yield pa.record_batch({"features": [x[at].tobytes() for at in spread], "quality": part.column("quality").cast(pa.int64())})

    found = rows.mapInArrow(encode, "features binary, quality long").toArrow()
    model = AttentionModel()
    if not found.num_rows:
        return model
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in found.column("features").to_pylist()]
    return model.fit(np.concatenate(bags), np.repeat(np.arange(len(bags)), list(map(len, bags))),
                     found.column("quality").to_numpy().astype(float))


def score_texts(texts: list[str | None], model: AttentionModel) -> np.ndarray:
    return model.forward(*passage_features(texts))[0]


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``docs`` with a column ``quality_score`` from 0 to 1; higher means that a good label is likelier.

    Whole texts are scored.  Null and empty texts are one empty passage and get
    its score.  All rows and columns stay; an earlier ``quality_score`` is replaced.
    """
    docs = docs.drop("quality_score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            scores = pa.array(score_texts(part.column("text").to_pylist(), model), pa.float64())
            yield part.append_column("quality_score", scores)

    return docs.mapInArrow(score, StructType([*docs.schema, StructField("quality_score", DoubleType())]))
