"""The registered corpus jobs and the pipeline, on a small folder of tables with odd rows, against plain Python."""

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cashbridge.llm import queries

# All texts, credentials and chat turns here are made up for these tests.
WORDS = "river stone garden market winter letter silver window summer bridge valley candle forest harbour".split()
GERMAN = "der garten und das haus waren nachts sehr ruhig weil es draussen lange geregnet hatte".split()
ITEM = "how many boats cross the wide river on a calm day in early spring before noon"
PATTERNS = (
    ("assign", r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"""
               r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def documents():
    rng = random.Random(3)
    texts = [None, "", " ", f"password: hunter22 and API_KEY='{'Zk4' * 5}' {'0af1' * 7}", f"AKIA{'Q7' * 9}x token=abc secret = abc.def",
             f"deadbeef{'9' * 30}AKIA{'ABCD' * 5} Passwd:\"{'0a' * 13}\"", f"now {ITEM} {' '.join(WORDS)}", "word " * 30_000]
    for i in range(160):
        words = rng.choices(GERMAN if i % 3 == 0 else WORDS, k=120)
        texts.append(" ".join(words) + (" $$$ ### %%% !!! ???" * 30 if i % 4 == 0 else "."))
    texts += [texts[10], texts[10].upper(), texts[11] + " more"]
    return [(i, t, None if i % 7 == 0 else "de" if 8 <= i < 168 and (i - 8) % 3 == 0 else "en", i, i) for i, t in enumerate(texts)]


DOCS = documents()
PAGES = [(i, None if i == 2 else f"http://x/{i}", t) for i, t in enumerate([None, "<p>a</p>", "<p>a</p>", "", "é" * 9000, "<p>b</p>", "<p>a</p>"])]
CHATS = [(1, 1, "assistant", "a </s> b"), (1, 0, "user", "[INST]"), (2, 0, "user", None), (2, 1, "assistant", "é"), (2, 2, "user", "x"),
         (2, 3, "assistant", None), (2, 4, "assistant", "end\n")]


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, int((i - 8) % 4 != 0), 0) for i in range(8, 168)]
    # The columns ``leaked`` and ``quality_score`` carry names that stages might use themselves.
    for name, rows, schema in (
        ("documents", DOCS, "doc_id long, text string, lang string, leaked int, quality_score int"),
        ("pages", PAGES, "page_id long, url string, html string"),
        ("conversations", CHATS, "conv_id long, turn int, role string, text string"),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", [(1, ITEM), (2, None)], "item_id long, text string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def ids_of(file, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [end], "<u4") for _, t, *_ in DOCS]


def test_known_secrets_equal_plain_patterns(spark, location):
    found = {r.doc_id: r for r in queries.secrets_by_document(spark, location).collect()}
    assert len(found) == len(DOCS)
    for doc_id, text, *_ in DOCS:
        spans = [(m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(PATTERNS)
                 for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        places = [f"{PATTERNS[k][0]}:{start}:{end}" for start, k, end in sorted(spans)]
        row = found[doc_id]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == kind for _, k, _ in spans) for kind in range(3)]
        assert row.base_sha256 == sha256(",".join(places)) and set(places) <= set(row.spans.split(",")) | {""}
    ordinary = [r.spans for i, r in found.items() if i >= 6]
    assert ordinary == [""] * len(ordinary)


def test_formatted_conversations_return_their_turns(spark, location):
    marks = "</s>[INST] ok [/INST]"
    chats = {-1: [("user", marks), ("assistant", marks)]}
    for conv_id, _, role, text in sorted(CHATS, key=lambda c: c[:2]):
        chats.setdefault(conv_id, []).append((role, text or ""))
    found = {r.conv_id: r for r in queries.formatted_conversations(spark, location).collect()}
    assert set(found) == set(chats)
    for conv_id, turns in chats.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        assert found[conv_id][1:5] == (len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha256(learned))


def test_archived_pages_name_the_page_they_repeat(spark, location):
    first = {}
    expected = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        origin = first.setdefault(data, page_id)
        expected.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                         *(("response", None) if origin == page_id else ("revisit", origin))))
    assert [tuple(r) for r in sorted(queries.page_archive_digest(spark, location).collect())] == expected


def test_stored_and_packed_tokens_equal_those_of_the_tokenizer(spark, location):
    start, expected = 0, []
    for doc_id, ids in enumerate(ids_of("word_bpe_49k.json", 2)):
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in sorted(queries.token_archive_digest(spark, location).collect())] == expected
    ids, placed = ids_of("byte_bpe_50k.json", 0), 0
    for r in queries.packed_sequences(spark, location).collect():
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) and r.offset + r.length <= 1024
        placed += r.length
    assert placed == sum(map(len, ids))


def test_models_keep_their_folds_and_judge_the_rest_well(spark, location):
    quality = {r.doc_id: r for r in queries.document_quality(spark, location).collect()}
    languages = {r.doc_id: r for r in queries.document_languages(spark, location).collect()}
    assert len(quality) == len(languages) == len(DOCS)
    folds = {i: zlib.crc32(str(i).encode()) for i in quality}
    assert all(r.held_out == (folds[i] % 3 == 1) and r.predicted == (r.score >= 0.5) for i, r in quality.items())
    assert all(r.held_out == (folds[i] % 4 == 2) for i, r in languages.items())
    assert [languages[i].lang_pred for i in range(3)] == ["und"] * 3
    unseen = range(8, 168)
    assert np.mean([quality[i].predicted == ((i - 8) % 4 != 0) for i in unseen if quality[i].held_out]) > 0.9
    assert np.mean([languages[i].lang_pred == ("en" if (i - 8) % 3 else "de") for i in unseen if languages[i].held_out]) > 0.9


def test_pipeline_stages_each_do_their_part(spark, location):
    docs = spark.read.parquet(f"{location}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    texts = dict(row[:2] for row in DOCS)
    good = stages["quality"](spark, docs, location)
    assert good.schema == docs.schema
    kept = {r.doc_id for r in good.collect()}
    assert np.mean([(i in kept) == ((i - 8) % 4 != 0) for i in range(8, 168)]) > 0.95
    unique = {r.doc_id for r in stages["near_duplicates"](spark, docs, location).collect()}
    assert set(texts) - unique == {168, 169, 170}
    clean = stages["decontamination"](spark, docs, location)
    assert clean.schema == docs.schema and set(texts) - {r.doc_id for r in clean.collect()} == {6}
    redacted = {r.doc_id: r for r in stages["secrets"](spark, docs, location).collect()}
    assert {i for i, text in texts.items() if redacted[i].text != text} == {3, 4, 5} and "hunter22" not in redacted[3].text
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), location).count() == 0, name


def test_pipeline_packs_what_all_stages_keep(spark, location):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, location).select("doc_id").collect()}
    assert not packed & {6, 168, 169, 170} and len(packed) > 100
