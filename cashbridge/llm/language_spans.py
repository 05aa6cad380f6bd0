"""Languages of texts, including texts that switch between languages.

Every word is scored by the character trigrams of each language.  The word's
script narrows the candidates to languages that were seen in that script.  A
Viterbi pass over the words of a text then finds the labelling with the best
total score, where every switch of language costs a penalty, so that short or
shared words follow their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashbridge.llm.characters import code_points, lower_case_letters
from cashbridge.llm.samples import sample_texts
from cashbridge.llm.storage import text_slices

#: First code points of script ranges; letters before Greek are Latin.
SCRIPTS = {
    0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic",
    0x0900: "indic", 0x0E00: "thai", 0x0E80: "other", 0x1100: "hangul", 0x1200: "other", 0x1E00: "latin",
    0x1F00: "greek", 0x2000: "other", 0x3040: "kana", 0x3100: "han", 0xAC00: "hangul", 0xD7B0: "other",
}
SCRIPT_NAMES = ("latin", *sorted(set(SCRIPTS.values()) - {"latin"}))
BUCKETS = 1 << 17
UNKNOWN = "und"


@dataclass
class Words:
    """The words of some texts: each word's text, script, letters and place among the characters."""

    trigrams: np.ndarray
    starts: np.ndarray
    text: np.ndarray
    script: np.ndarray
    letters: np.ndarray


#: Put behind every text, so that no trigram reaches into the next one.
GAP = "  "


def split_words(texts: list[str | None]) -> Words:
    codes, lengths = code_points([(t or "") + GAP for t in texts])
    letters = np.zeros(len(codes) + 3, np.uint32)
    letters[2:-1] = lower_case_letters()[codes]
    text_of = np.repeat(np.arange(len(texts)), lengths)
    here, before = letters[2:], letters[1:-1]
    starts = np.flatnonzero((here > 0) & (before == 0))
    # The trigram that ends one place behind a word marks its end; places further on have none.
    mixed = (letters[:-2] * np.uint32(0x9E3779B1) ^ before * np.uint32(0x85EBCA77)) + here * np.uint32(0xC2B2AE3D)
    trigrams = (mixed >> np.uint32(15)).astype(np.int32) % BUCKETS + 1
    trigrams[(here == 0) & (before == 0)] = 0
    sizes = np.add.reduceat(here[:-1] > 0, starts, dtype=np.int64) if len(starts) else starts
    first = here[:-1][starts]
    ranges = np.searchsorted(np.array(list(SCRIPTS)), first, "right")
    script = np.array([SCRIPT_NAMES.index(s) for s in ("latin", *SCRIPTS.values())])[ranges]
    return Words(trigrams[:-1], starts, text_of[starts], script, sizes)


class LanguageModel:
    """Trigram log-probabilities and scripts of each language."""

    def __init__(self, texts: list[str], languages: list[str]):
        self.languages = sorted(set(languages))
        of_text = np.searchsorted(self.languages, languages)
        counts = np.full((len(self.languages), BUCKETS + 1), 0.2)
        scripts = np.zeros((len(SCRIPT_NAMES), len(self.languages)))
        for first in range(0, len(texts), 500):
            words = split_words(texts[first:first + 500])
            language = of_text[first:first + 500][words.text]
            np.add.at(scripts, (words.script, language), words.letters)
            ends = np.append(words.starts[1:], len(words.trigrams))
            of_trigram = np.repeat(language, ends - words.starts)
            trigrams = words.trigrams[words.starts[0]:] if len(words.starts) else words.trigrams[:0]
            np.add.at(counts, (of_trigram, trigrams), 1)
        counts[:, 0] = 0
        with np.errstate(divide="ignore"):
            scores = np.log(counts / counts.sum(axis=1, keepdims=True))
        scores[:, 0] = 0
        self.scores = scores.astype(np.float32)
        # A language counts as written in a script from a hundredth of its letters on.
        self.written = scripts >= np.maximum(1, 0.01 * scripts.sum(axis=0))

    def word_scores(self, words: Words) -> np.ndarray:
        """One row per word and one column per language, relative to the word's best language."""
        found = np.stack([np.add.reduceat(row[words.trigrams], words.starts) for row in self.scores], axis=1)
        allowed = self.written[words.script]
        found = np.where(allowed | ~allowed.any(axis=1, keepdims=True), found, found - 100)
        return found - found.max(axis=1, keepdims=True)


def best_labels(scores: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of consecutive sequences with ``sizes`` rows of ``scores`` each.

    All sequences advance together, longest first, so that those still running
    are always the first ones.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    running = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), "left")
    total = np.zeros((len(sizes), scores.shape[1]), np.float32)
    switched, source = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int16)
    for step, n in enumerate(running):
        at, now = starts[:n] + step, total[:n]
        best = now.argmax(axis=1)
        change = now[np.arange(n), best][:, None] - penalty
        source[at], switched[at] = best, change > now
        np.maximum(now, change, out=now)
        now += scores[at]
    label = total.argmax(axis=1)
    labels = np.zeros(len(scores), np.int64)
    for step in range(len(running) - 1, -1, -1):
        n = running[step]
        at, now = starts[:n] + step, label[:n]
        labels[at] = now
        label[:n] = np.where(switched[at, now], source[at], now)
    return labels


def train_language_model(labelled: DataFrame, sample_docs: int = 6000, sample_chars: int = 4000) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` of at most ``sample_docs`` different texts, and the first characters of each.

    Rows without id, text or language do not count.
    """
    labelled = labelled.where("length(text) > 0")
    rows = (sample_texts(labelled, labelled, "lang", sample_docs)
            .select(F.substring("text", 1, sample_chars).alias("text"), "lang").toArrow())
    return LanguageModel(rows.column("text").to_pylist(), rows.column("lang").to_pylist())


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """Languages of every whole text: ``doc_id``, ``lang``, ``score`` and ``spans``.

    ``spans`` lists runs of words of one language as ``lang``, ``start`` and
    ``end`` (character positions, from the first word's start to the next
    run's).  ``lang`` is the language with most letters and ``score`` its share
    of them.  A text that is null or has no letter is ``und`` with score 0 and
    no spans, as is every text if the model knows no language.  Rows are
    labelled one by one, so repeated or null ids stay; other columns are not read.
    """
    kind = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = part.column("text").to_pylist()
            n, names = len(texts), np.array([*model.languages, UNKNOWN])
            words = split_words(texts)
            share, best, spans = np.zeros(n), np.full(n, -1), [[] for _ in texts]
            if len(words.starts) and model.languages:
                labels = best_labels(model.word_scores(words), np.bincount(words.text, minlength=n), penalty)
                letters = np.zeros((n, len(model.languages)))
                np.add.at(letters, (words.text, labels), words.letters)
                some = letters.sum(axis=1) > 0
                best[some] = letters[some].argmax(axis=1)
                share[some] = letters[some].max(axis=1) / letters[some].sum(axis=1)
                lengths = np.array([len(t or "") for t in texts])
                text_starts = np.cumsum(lengths + len(GAP)) - lengths - len(GAP)
                turn = np.flatnonzero(np.diff(words.text, prepend=-1) | np.diff(labels, prepend=-1))
                of_text = words.text[turn]
                start = words.starts[turn] - text_starts[of_text]
                end = np.where(np.append(of_text[1:], -1) == of_text, np.append(start[1:], 0), lengths[of_text])
                for t, name, a, b in zip(of_text, names[labels[turn]], start.tolist(), end.tolist()):
                    spans[t].append({"lang": str(name), "start": a, "end": b})
            yield pa.record_batch({"doc_id": part.column("doc_id"), "lang": pa.array(names[best].tolist(), pa.string()),
                                   "score": share, "spans": pa.array(spans, kind)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        label, "doc_id long, lang string, score double, spans array<struct<lang:string,start:long,end:long>>")
