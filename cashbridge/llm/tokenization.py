"""Whole texts to token ids with a ``tokenizers`` vocabulary, each distinct piece encoded once.

Subword vocabularies split a text into words before merging, and never merge
across the start of a word that follows a space.  A text is therefore cut
before every space that is followed by a visible character, the library
encodes each distinct piece once per task, and the ids are put together by
position.  The result equals encoding the whole text.
"""

from __future__ import annotations

import os
import re
import weakref
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Stands between pieces that are encoded together.  No other character gives its token.
MARK = " \x01"
TOGETHER = 200
#: Texts are encoded in slices of about this size, since their pieces take many times as much memory.
SLICE_BYTES = 512 << 10
_SPACE_RUN = re.compile(r" (?:\s|\Z)")
_WORD_START = re.compile(r" (?=\S)")


class _Positions(dict):
    """Piece -> position in the table of encoded pieces; unseen pieces queue up for encoding."""

    def __init__(self, encoder: "PieceEncoder", prefix: str):
        super().__init__()
        # Without a strong reference the whole encoder goes as soon as its task is done with it.
        self.encoder, self.prefix = weakref.proxy(encoder), prefix

    def __missing__(self, piece: str) -> int:
        position = self[piece] = self.encoder.known + len(self.encoder.queue)
        self.encoder.queue.append(self.prefix + piece)
        return position


class PieceEncoder:
    """Encodes lists of texts; remembers about ``max_pieces`` pieces.

    Whoever makes one decides how long it lives: for one task, or for all tasks
    of a job in a worker process, which then encode fewer pieces.

    When the table is full the half that was seen first stays: frequent words
    come early in any text.
    """

    def __init__(self, path: str, max_pieces: int = 1_000_000):
        self.tokenizer = shared_tokenizer(path)
        self.max_pieces = max_pieces
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.known, self.queue = 0, []
        self.first, self.later = _Positions(self, ""), _Positions(self, " ")
        self.flat = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 14, np.int64)
        self.sizes = np.zeros(1 << 14, np.int64)
        self.used = 0

    def _forget_newer_half(self) -> None:
        keep = self.max_pieces // 2
        for table in (self.first, self.later):
            kept = {piece: i for piece, i in table.items() if i < keep}
            table.clear()
            table.update(kept)
        self.known, self.used = keep, int(self.starts[keep])

    def _store(self, numbers: list[int], ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        """Remember ``ids`` of some queued pieces; each piece's lie from its start on."""
        while self.used + len(ids) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        self.flat[self.used:self.used + len(ids)] = ids
        at = self.known + np.array(numbers)
        self.starts[at], self.sizes[at] = self.used + starts, sizes
        self.used += len(ids)

    def _encode_queue(self) -> None:
        end = self.known + len(self.queue)
        while end > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.sizes = np.concatenate([self.sizes, np.zeros_like(self.sizes)])
        # A call of the library costs about as much as a word, so pieces are encoded many at a time.
        together = [i for i, piece in enumerate(self.queue) if self.mark and piece[:1] == " " and MARK not in piece]
        alone = sorted(set(range(len(self.queue))) - set(together))
        groups = [together[i:i + TOGETHER] for i in range(0, len(together), TOGETHER)]
        encode = lambda texts: [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        for group, ids in zip(groups, encode([MARK.join([*map(self.queue.__getitem__, group), ""]) for group in groups])):
            ends = np.flatnonzero(ids == self.mark[-1]) + 1
            starts = np.concatenate([[0], ends[:-1]])
            self._store(group, ids, starts, ends - starts - len(self.mark))
        for i, ids in zip(alone, encode([self.queue[i] for i in alone])):
            self._store([i], ids, np.zeros(1, np.int64), np.array([len(ids)]))
        self.known, self.queue = end, []

    def encode(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, ``end_id`` after each text, and the ids per text."""
        if self.known > self.max_pieces:
            self._forget_newer_half()
        positions, pieces_of = [np.zeros(0, np.int64)], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if not text:
                continue
            pieces = _WORD_START.split(text) if _SPACE_RUN.search(text) else text.split(" ")
            pieces_of[i] = len(pieces)
            at = np.fromiter(map(self.later.__getitem__, pieces), np.int64, len(pieces))
            at[0] = self.first[pieces[0]]
            positions.append(at)
        self._encode_queue()
        at = np.concatenate(positions)
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.flat[np.repeat(self.starts[at] - (ends - sizes), sizes) + np.arange(total)]
        text_ends = np.concatenate([[0], ends])[np.cumsum(pieces_of)]
        lengths = np.diff(text_ends, prepend=0)
        return np.insert(ids, text_ends, np.uint32(end_id)), lengths + 1


@lru_cache(maxsize=2)
def shared_tokenizer(path: str) -> Tokenizer:
    """The vocabulary of ``path``, loaded once by each worker process."""
    # Spark runs a task on every core already; threads of the library would only add memory and waiting.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)
