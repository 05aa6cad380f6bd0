"""Ranked search for the words of many items, by groups of documents that hold the same words.

For an item with k words, every document has a mask of k bits: which of the
words it holds.  Most documents share few different masks, and a mask bounds
the score of all its documents.  Masks are read off bitmaps of the words and
their documents are scored from the highest bound down, until no other mask
can reach the list.

Documents are read once to count the searched words.  The counts are stored,
summed up to word frequencies, and then searched block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashbridge.llm.storage import stored, text_slices

#: Word characters are ASCII letters and digits and everything beyond ASCII; A-Z are folded.
_SPACED = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
ITEMS_AT_ONCE = 5000
BLOCK_ROWS = 32768
BITMAP_BYTES = 64 << 20


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_SPACED).split()


def _count_words(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """Per document its number of words, and which searched words it holds how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            lengths, found = [], [np.zeros(0, np.int64)]
            for i, text in enumerate(part.column("text").to_pylist()):
                words = words_of(text)
                at = np.fromiter(map(places.get, words, repeat(-1)), np.int64, len(words))
                lengths.append(len(words))
                found.append(at[at >= 0] + i * len(places))
            keys, times = np.unique(np.concatenate(found), return_counts=True)
            offsets = pa.array(np.searchsorted(keys, np.arange(len(lengths) + 1) * len(places)), pa.int32())
            lists = lambda values: pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32()))
            yield pa.record_batch({"doc_id": part.column("doc_id"), "length": pa.array(lengths, pa.int64()),
                                   "words": lists(keys % max(1, len(places))), "times": lists(times)})

    return docs.mapInArrow(count, "doc_id long, length long, words array<int>, times array<int>")


def _frequencies(counted: DataFrame, n_words: int) -> tuple[int, int, np.ndarray]:
    """Documents with words, words of all documents, and documents per searched word."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_words + 2, np.int64)
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            sums[:n_words] += np.bincount(batch.column("words").flatten().to_numpy(), minlength=n_words)
            sums[n_words:] += (np.count_nonzero(lengths), lengths.sum())
        yield pa.record_batch({"place": np.arange(n_words + 2), "total": sums})

    rows = counted.mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(n_words + 2, np.int64)
    sums[rows.column("place").to_numpy()] = rows.column("total").to_numpy()
    return int(sums[-2]), int(sums[-1]), sums[:-2]


class _Block:
    """Some documents with a bitmap of every searched word and the most it adds to a score."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, words: np.ndarray, times: np.ndarray,
                 n_docs: int, n_terms: int, weights: np.ndarray):
        self.ids, self.rows = ids, len(ids)
        norm = 10 + 90 * lengths * n_docs // max(1, n_terms)
        doc = np.repeat(np.arange(self.rows), sizes)
        keys = words.astype(np.int64) * self.rows + doc
        order = np.argsort(keys)
        self.keys, times, doc, words = keys[order], times[order].astype(np.int64), doc[order], words[order]
        self.adds = weights[words] * (1_000_000_000 * times // (1000 * times + 8 * norm[doc]))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, words, self.adds)
        self.bitmaps = np.zeros((len(weights), -(-self.rows // 8)), np.uint8)
        cells = words.astype(np.int64) * self.bitmaps.shape[1] + (doc >> 3)
        if len(cells):
            first = np.flatnonzero(np.diff(cells, prepend=-1))
            self.bitmaps.ravel()[cells[first]] = np.bitwise_or.reduceat(np.uint8(128) >> (doc & 7).astype(np.uint8), first)

    def _scores(self, words: np.ndarray, docs: np.ndarray) -> np.ndarray:
        wanted = words[:, None] * self.rows + docs
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.adds[at], 0).sum(axis=0)

    def best(self, words: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents, equal ones by id."""
        words = words[self.most[words] > 0]
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(words):
            return ids, scores
        held = np.unpackbits(self.bitmaps[words], axis=1, count=self.rows)
        packed = np.packbits(held, axis=0)
        masks = np.zeros((self.rows, -(-len(packed) // 8) * 8), np.uint8)
        masks[:, :len(packed)] = packed.T
        masks = masks.view(np.uint64 if masks.shape[1] == 8 else f"V{masks.shape[1]}").ravel()
        _, first, group, sizes = np.unique(masks, return_index=True, return_inverse=True, return_counts=True)
        bounds = held[:, first].T.astype(np.int64) @ self.most[words]
        down = np.argsort(-bounds, kind="stable")
        place = np.empty_like(down)
        place[down] = np.arange(len(down))
        docs, ends, bounds = np.argsort(place[group], kind="stable"), np.cumsum(sizes[down]), bounds[down]
        done, start, step = 0, 0, 8 * k
        while done < len(down) and bounds[done] > 0 and (len(ids) < k or bounds[done] >= scores[-1]):
            # Whole groups, more of them at a time the longer the search takes.
            done = max(done + 1, int(np.searchsorted(ends, start + step)))
            more = docs[start:ends[done - 1]]
            ids, scores = np.concatenate([ids, self.ids[more]]), np.concatenate([scores, self._scores(words, more)])
            top = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top], scores[top]
            start, step = int(ends[done - 1]), 4 * step
        return ids[scores > 0], scores[scores > 0]


def _search(counted: DataFrame, items: list[tuple[int | None, np.ndarray]], totals: tuple[int, int], weights: np.ndarray,
            k: int) -> DataFrame:
    block_rows = max(8, min(BLOCK_ROWS, 8 * BITMAP_BYTES // max(1, len(weights))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def found() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            flat = lambda c: pa.concat_arrays([x.flatten() for x in table.column(c).chunks]).to_numpy()
            sizes = np.concatenate([np.diff(x.offsets.to_numpy()) for x in table.column("words").chunks])
            block = _Block(table.column("doc_id").to_numpy(), table.column("length").to_numpy(), sizes, flat("words"), flat("times"),
                           *totals, weights)
            best, none = [block.best(words, k) for _, words in items], np.zeros(0, np.int64)
            return pa.record_batch({
                "item": np.repeat(np.arange(len(items)), [len(ids) for ids, _ in best]),
                "doc_id": np.concatenate([none, *(ids for ids, _ in best)]), "score": np.concatenate([none, *(s for _, s in best)])})

        rows = 0
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                part = batch.slice(start, block_rows)
                if held and rows + part.num_rows > block_rows:
                    yield found()
                    rows = 0
                held.append(part)
                rows += part.num_rows
        if rows:
            yield found()

    return counted.where("doc_id IS NOT NULL").mapInArrow(search, "item long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs`` (``doc_id``, ``text``) that fit the words of each item best.

    ``items`` has ``item_id`` and ``text``.  Words are runs of ASCII letters,
    digits and all characters beyond ASCII, with A-Z folded.  A document's
    score adds up, over the item's different words, the word's rarity times
    how often the document holds it, damped by the document's length (BM25 in
    whole numbers).  Returns ``item_id``, ``rank`` from 1, ``doc_id`` and
    ``score`` for scores above 0; equal scores are ranked by ``doc_id``.

    Null texts have no words.  Rows that repeat an ``item_id`` are one item
    with the words of all of them.  Documents without an id count in the
    frequencies and are not returned.  Other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = stored(items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.array_join(F.collect_set("text"), " ").alias("text")), "items")
    parts = max(1, -(-items.count() // ITEMS_AT_ONCE))
    results = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).orderBy("item_id").toArrow().to_pylist()
        words = [sorted(set(words_of(row["text"]))) for row in rows]
        places = {word: i for i, word in enumerate(sorted(set().union(*words)))}
        counted = stored(_count_words(docs, places), "searched-words")
        n_docs, n_terms, holding = _frequencies(counted, len(places))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
        wanted = [(row["item_id"], np.array([places[w] for w in held], np.int64)) for row, held in zip(rows, words)]
        found = _search(counted, wanted, (n_docs, n_terms), weights, k)
        best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(wanted)], "item long, item_id long")
        results.append(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found
