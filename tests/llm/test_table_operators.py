"""Operators that compare rows with one another: near copies, benchmark leaks, archives and vector search."""

import base64
import hashlib
import random

import numpy as np
import pytest

import corpus_pipeline
from cashbridge.llm.components import connected_components
from cashbridge.llm.decontamination import benchmark_matches
from cashbridge.llm.near_duplicates import near_duplicate_groups
from cashbridge.llm.vector_search import top_k_inner_product
from cashbridge.llm.warc_archive import parse_record, read_warc, record, write_warc


def exact_groups(texts, size, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group, [len(s) for s in sets]


def test_near_copies_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    word = lambda: rng.choice("abcdefghijkl") + str(rng.randint(0, 300))
    base = [word() for _ in range(120)]
    texts = [None, "", " ", "two words", "Two  words", "one"]
    for i in range(120):
        # Most rows are edited copies of one text; others share nothing or its first half only.
        copy = base[:] if i % 4 else base[:60] + [word() for _ in range(60)]
        for _ in range(i % 6):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    rows = sorted(near_duplicate_groups(docs, 3, 85).collect())
    group, sizes = exact_groups(texts, 3, 85)
    assert [(r.component_id, r.n_shingles, r.kept) for r in rows] == [(g, n, g == i) for i, (g, n) in enumerate(zip(group, sizes))]
    assert near_duplicate_groups(docs.where("false")).count() == 0


def test_near_copies_among_pages_of_one_template(spark):
    # Made-up pages: any two are 83 % alike, which is too little, and every 40th has a copy that is 88 % alike.
    texts, group = [], []
    for i in range(3000):
        own = [f"p{i}w{j}" for j in range(18)]
        first = len(texts)
        for words in [own, own[:6] + [f"q{i}w{j}" for j in range(12)]][:1 + (i % 40 == 0)]:
            texts.append(" ".join([f"t{j}" for j in range(180)] + words))
            group.append(first)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.component_id for r in sorted(near_duplicate_groups(docs, 1, 87).collect())] == group


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(50, i) for i in range(51, 70)] + [(70, 70), (None, 3), (5, 4), (4, 5)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 10 for i in range(10, 31)}, **{i: 50 for i in range(50, 70)}, 4: 4, 5: 4}


def test_leaks_with_other_numbers_and_names(spark):
    question = "A farmer in Ohio sold 12 cows and 30 pigs for 500 dollars and then 12 more. How many animals did Peter sell?"
    items = spark.createDataFrame([(1, question), (2, None), (3, "hm"), (4, "what lies under here")], "item_id long, text string")
    changed = question.replace("12", "15").replace("30", "41").replace("Ohio", "Iowa")
    docs = spark.createDataFrame([
        (1, f"Some words before.\n{question} And after.", 0), (2, changed, 0),
        # The same number of the item has two values here, so it is not the same question.
        (3, changed.replace("then 15", "then 16"), 0), (4, "a farmer sold cows and pigs", 0), (5, None, 0), (6, "", 0),
        (7, "so what lies under here then", 0)], "doc_id long, text string, item_id int")
    rows = {(r.doc_id, r.item_id): r.verbatim for r in benchmark_matches(docs, items).collect()}
    assert rows == {(1, 1): True, (2, 1): False, (7, 4): True}
    assert benchmark_matches(docs, items.where("false")).count() == 0


def test_long_text_with_thousands_of_matches_fits_in_memory(spark):
    item = "a farmer keeps many brown hens in old wooden sheds behind that quiet river mill near town"
    docs = spark.createDataFrame([(1, " ".join([item] * 2000))], "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [tuple(r) for r in benchmark_matches(docs, items).collect()] == [(1, 7, 17, True)]


def test_leaks_with_edits_slots_cases_and_scripts(spark):
    # Made-up benchmark items and copies of them.
    farm = "The farmer sold 12 cows at the old market near the river before noon and later bought back 12 of them"
    apples = "Peter has 3 apples, Mary 5 and Tom 7. How many in total?"
    chinese = "小明有三个苹果，又买了五个，一共有几个？"
    items = spark.createDataFrame([(1, farm), (2, apples), (3, chinese), (4, "Why not?")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, farm.replace("back 12", "back 13")), (2, f"So: {apples}"), (3, apples.lower()), (4, apples.upper()),
        (5, f"问题：{chinese}谢谢"), (6, "why not"), (7, "And why not go there?")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(docs, items).collect()}
    assert found == {(1, 1), (2, 2), (3, 2), (4, 2), (5, 3), (6, 4)}


def test_leaks_dense_with_numbers_and_names(spark):
    # Made-up questions; the second document counts other things in the same form.
    sold = "On Monday the baker sold Peter {} pies, Mary {} pies, Tom {} pies and Ann {} pies. How many pies is that?"
    table = " ".join(f"Row {i} {i + 1} {i + 2}" for i in range(300))
    items = spark.createDataFrame([(1, sold.format(3, 5, 7, 9)), (2, "Sum: " + " ".join(map(str, range(20))))], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, sold.format(4, 6, 8, 10).replace("Peter", "Paul").replace("Mary", "Jane")), (2, sold.format(4, 6, 8, 10).replace("pies", "cakes")),
        (3, table), (4, "so " + " ".join(map(str, range(20)))), (5, " ".join(map(str, range(100, 140))))], "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.verbatim) for r in benchmark_matches(docs, items).collect()}
    assert found == {(1, 1, False), (4, 2, True)}


def test_leaks_without_an_id_are_dropped(spark, scratch_dir):
    # A made-up benchmark item.
    item = "how many boats cross the wide river on a calm day in early spring"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"so {item}"), (None, "other words"), (1, item), (2, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch_dir).collect()
    assert {tuple(r) for r in kept} == {(None, "other words"), (2, None)}


def test_archives_return_every_page(spark):
    html = ["<p>one</p>", "", None, "<p>one</p>", "é" * 50_000, "<p>one</p>", *(f"<p>page {i} of many</p>" * 9 for i in range(40))]
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\nX: y", h, "z") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, path string")
    rows = sorted(read_warc(write_warc(pages)).collect())
    first = {}
    for i, (row, text) in enumerate(zip(rows, html, strict=True)):
        data = (text or "").encode()
        origin = first.setdefault(data, i)
        assert (row.page_id, row.payload_bytes) == (i, len(data))
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if origin == i else ("revisit", origin))
        assert row.payload == (data if origin == i else None)
    assert read_warc(write_warc(pages.where("false"))).count() == 0


def test_records_have_the_fields_that_the_format_requires():
    common = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"}
    for refers_to, required in ((None, {"WARC-Target-URI"}), (1, {"WARC-Target-URI", "WARC-Profile"})):
        data = record(2, None, b"<p>", refers_to, "2024-01-02T03:04:05Z")
        head, block = data.split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert common | required <= set(fields) and int(fields["Content-Length"]) + 4 == len(block)
        assert parse_record(data)[:2] == (2, None) and parse_record(data)[5:] == (refers_to, None if refers_to else b"<p>")


@pytest.mark.parametrize("spread", [3, 40])
def test_search_equals_brute_force(spark, spread):
    # A small spread gives many ties.
    vectors = np.random.default_rng(spread).integers(-spread, spread, (400, 8))
    odd = [(1000, None), (1001, []), (1002, [1.0, None]), (1003, [float("nan")] * 8), (1004, [5.0, 5.0])]
    df = spark.createDataFrame([(i, v.astype(float).tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, vector array<double>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k_inner_product(df, df.vec_id % 50 == 0, 5).collect()}
    scores = vectors @ vectors.T
    expected = {}
    for q in range(0, 400, 50):
        order = [i for i in np.lexsort((np.arange(400), -scores[q])) if i != q][:5]
        expected |= {(q, r + 1): (i, scores[q, i]) for r, i in enumerate(order)}
    assert found == expected
