"""Operators with exact results, against plain Python: duplicates, vector codes and ranked search."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cashbridge.llm import repeats
from cashbridge.llm.exact_duplicates import exact_duplicates
from cashbridge.llm.lexical_search import _Block, best_documents
from cashbridge.llm.vector_codes import compress_vectors, exact_products, largest_component, nearest_entries

DOCS = "doc_id long, text string, digest string, extra int"


def fold(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def copies(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[fold(text)].append(doc_id)
    found = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        found += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).digest()) for i in ids]
    return sorted(found, key=str)


def found_copies(df):
    return sorted((tuple(r) for r in exact_duplicates(df).collect()), key=str)


def test_duplicates_keep_the_largest_id(spark):
    texts = [None, "", "Straße", "STRAßE", "straße", "same", "Same", "sAME ", "É", "é", "x" * 300_000, "X" * 300_000]
    rows = [(i, t, "own", 0) for i, t in enumerate(texts)] + [(100 + i, "copied often", None, 1) for i in range(500)]
    rows += [(5, "same", None, 2), (None, "same", None, 3), (None, "nobody", None, 4), (None, "nobody", None, 5)]
    rows += [(1000 + i, f"only {i}", None, 6) for i in range(400)]
    table = spark.createDataFrame(rows, DOCS).repartition(7)
    assert found_copies(table) == copies(rows)
    assert found_copies(table.limit(0)) == []


def test_marks_of_several_tasks_combine_like_one_task():
    rng = random.Random(7)
    tasks = [[rng.randrange(400) for _ in range(150)] for _ in range(3)]
    marks = [(repeats._bitmap(list(set(t))), repeats._bitmap([p for p, n in Counter(t).items() if n > 1])) for t in tasks]
    combined = repeats._combine(pa.table({"segment": [5] * 3, "seen": [m[0] for m in marks], "again": [m[1] for m in marks]}))
    again = np.unpackbits(np.frombuffer(zlib.decompress(combined.column("again")[0].as_py()), np.uint8))
    assert np.flatnonzero(again).tolist() == sorted(p for p, n in Counter(sum(tasks, [])).items() if n > 1)
    assert combined.column("segment").to_pylist() == [5]


def test_products_and_distances_are_exact_up_to_the_limit():
    rng = np.random.default_rng(1)
    for width in (1, 8, 300):
        limit = largest_component(width)
        x, y = rng.integers(-limit, limit, (40, width), endpoint=True), rng.integers(-limit, limit, (16, width), endpoint=True)
        x[0], y[0], y[1] = limit, -limit, limit
        exact = x.astype(object) @ y.T.astype(object)
        assert (exact_products(x, y) == exact).all()
        best, distance = nearest_entries(x, y)
        distances = ((x.astype(object)[:, None] - y.astype(object)) ** 2).sum(axis=2)
        assert distance.tolist() == distances.min(axis=1).tolist()
        assert best.tolist() == [row.tolist().index(min(row)) for row in distances]


def plain_codes(vectors, parts, entries, rounds):
    width = vectors.shape[1] // parts
    books = [vectors[:entries, p * width:(p + 1) * width].copy() for p in range(parts)]
    nearest = lambda p: ((vectors[:, None, p * width:(p + 1) * width] - books[p]) ** 2).sum(axis=2)
    for _ in range(rounds):
        for p in range(parts):
            best = nearest(p).argmin(axis=1)
            for e in set(best):
                books[p][e] = vectors[best == e, p * width:(p + 1) * width].sum(axis=0) // (best == e).sum()
    distances = [nearest(p) for p in range(parts)]
    return np.stack([d.argmin(axis=1) for d in distances], axis=1).tolist(), sum(d.min(axis=1) for d in distances).tolist(), books


def test_codes_equal_plain_clustering(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-50, 50, (300, 8)) * rng.integers(1, 3, (300, 1))
    vectors[10:20] = vectors[3]
    rows = [(i, v.tolist(), str(i % 3), i) for i, v in enumerate(vectors)]
    odd = [(1000, None, "a", 0), (1001, [1, None] * 4, "a", 0), (1002, [1] * 4, "a", 0), (1003, [1 << 40] * 8, "a", 0), (1004, [], "a", 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, codes string, label int").repartition(5)
    coded, books = compress_vectors(table, parts=4, entries=6, rounds=3)
    codes, errors, expected = plain_codes(vectors, 4, 6, 3)
    found = sorted((r.vec_id, r.label, list(r.codes), r.error) for r in coded.collect())
    assert found == [(i, i, c, e) for i, (c, e) in enumerate(zip(codes, errors))]
    assert all((a == b).all() for a, b in zip(books, expected))


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [3, 5])], "vec_id long, vector array<long>")
    coded, books = compress_vectors(table, parts=2)
    assert sorted((r.vec_id, list(r.codes), r.error) for r in coded.collect()) == [(1, [0, 0], 0), (2, [1, 1], 0)]
    coded, books = compress_vectors(table.limit(0), parts=2)
    assert (coded.collect(), books) == ([], [])
    with pytest.raises(ValueError):
        compress_vectors(table, parts=3)


def plain_ranking(docs, items, k):
    words = {i: Counter(re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", fold(t))) for i, t in docs}
    lengths = {i: sum(c.values()) for i, c in words.items()}
    n, total = sum(map(bool, lengths.values())), sum(lengths.values())
    holding = Counter(w for c in words.values() for w in c)
    found = []
    for item_id, text in items:
        wanted = set(re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", fold(text)))
        scores = []
        for i, c in words.items():
            norm = 10 + 90 * lengths[i] * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 8 * norm))
                        for w in wanted if w in c)
            scores += [(-score, i)] if score > 0 else []
        found += [(item_id, place + 1, i, -s) for place, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(found)


def test_ranking_equals_scoring_every_document(spark):
    rng = random.Random(3)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 400}"
    docs = [(i, " ".join(word() for _ in range(rng.randint(1, 60)))) for i in range(900)]
    docs += [(1000, None), (1001, ""), (1002, "W1 w1-W1_w1 é É naïve"), (1003, docs[5][1]), (1004, docs[5][1]), (1005, "w2 " * 50_000)]
    items = [(i, " ".join(word() for _ in range(rng.randint(1, 12)))) for i in range(30)]
    items += [(50, " ".join(f"w{i}" for i in range(150))), (51, "É é"), (52, "nobody says this"), (53, ""), (54, docs[5][1])]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(6)
    wanted = spark.createDataFrame(items + [(55, None), (0, items[0][1])], "item_id long, text string")
    found = sorted(tuple(r) for r in best_documents(table, wanted, k=7).collect())
    assert found == plain_ranking(docs, items, 7)
    assert best_documents(table.limit(0), wanted).collect() == []
    assert best_documents(table, wanted.limit(0)).collect() == []


def test_search_stops_before_most_documents_are_scored(monkeypatch):
    scored = []
    scores = _Block._scores
    monkeypatch.setattr(_Block, "_scores", lambda self, words, docs: scored.append(len(docs)) or scores(self, words, docs))
    rare = np.arange(2000) % 100 == 0
    sizes = 1 + rare
    words = np.concatenate([[0, 1] if r else [0] for r in rare])
    block = _Block(np.arange(2000), np.full(2000, 5), sizes, words, np.ones(len(words)), 2000, 10_000, np.array([3, 4000]))
    ids, _ = block.best(np.array([0, 1]), 10)
    assert ids.tolist() == list(range(0, 1000, 100)) and sum(scored) == 20
