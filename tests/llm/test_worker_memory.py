"""What worker processes keep from task to task."""

import os
import weakref

import numpy as np

from cashbridge.llm import near_duplicates, repeats, token_archive
from cashbridge.llm.storage import forget_table, kept_table
from cashbridge.llm.tokenization import PieceEncoder


class Table:
    pass


def test_a_worker_keeps_one_table():
    first = weakref.ref(kept_table("first", Table))
    assert kept_table("first", Table) is first()
    seen = []
    kept_table("second", lambda: seen.append(first()) or Table())
    assert seen == [None], "the first table is freed before the second is made"
    forget_table()


def test_word_hashes_stay_few():
    hashes = near_duplicates._WordHashes()
    words = [b"%d" % i for i in range(300_000)]
    before = hashes[words[0]]
    assert max(len(hashes) for w in words if hashes[w]) <= 100_000
    assert hashes[words[0]] == before


def test_places_of_the_largest_filter_take_four_bytes():
    bits = repeats.SEGMENT * repeats.MOST_SEGMENTS
    hashes = np.array([0, bits - 1, (1 << 64) - 1], np.uint64)
    places = repeats._places(hashes, bits)
    assert places.itemsize == 4
    assert places[:, 0].tolist() == [0, bits - 1, ((1 << 64) - 1) % bits]


def test_tasks_of_one_archive_share_encoded_words(spark, monkeypatch):
    made = []
    monkeypatch.setattr(token_archive, "PieceEncoder", lambda *a, **k: made.append(1) or PieceEncoder(*a, **k))
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tasks = []
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, task, schema: tasks.append(task))
    token_archive._tokenized(docs, path, 2)
    batch = docs.toArrow().to_batches()
    ids = [[b.column("ids").to_pylist() for b in tasks[0](iter(batch))] for _ in range(2)]
    assert ids[0] == ids[1] and len(made) == 1
    forget_table()
