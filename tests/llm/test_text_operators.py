"""Operators on single texts: tokens, packing, secrets, languages, quality and chat formats."""

import os
import shutil

import numpy as np
import pytest
from tokenizers import Tokenizer

from cashbridge.llm import chat_format, language_spans, packing, passage_quality, secret_scan, token_archive
from cashbridge.llm.samples import sample_pieces, sample_texts

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, path string"
# Odd rows: null, empty, blank and very long texts, repeated rows, other white space, and extra columns.
TEXTS = [None, "", "  ", "a  b \n c\t", " x", "don't 12.5", "\x1c a \x1c é é", "word " * 3000, "word " * 3000,
         "one\n\ntwo  <|endoftext|> three", "日本語 text", "same text here", "same text here"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(TEXTS)], SCHEMA)


def expected_ids(file, end_id):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/{file}")
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [end_id], "<u4") for t in TEXTS]


def test_token_archive_returns_all_ids_in_order(spark, docs, scratch_dir):
    token_archive.write_token_archive(docs, f"{FOLDER}/word_bpe_49k.json", 2, f"{scratch_dir}/ids")
    # The copy is opened by its path alone.
    shutil.copytree(f"{scratch_dir}/ids", f"{scratch_dir}/copy")
    rows = sorted(token_archive.TokenArchive(spark, f"{scratch_dir}/copy").read().collect())
    start = 0
    for row, (doc_id, ids) in zip(rows, enumerate(expected_ids("word_bpe_49k.json", 2)), strict=True):
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (doc_id, start, len(ids), ids.tobytes())
        start += len(ids)
    empty = token_archive.write_token_archive(docs.where("false"), f"{FOLDER}/word_bpe_49k.json", 2)
    assert empty.read().count() == 0


@pytest.mark.parametrize("size", [1, 1023, 1024, 5000])
def test_coded_blocks_decode_to_the_same_tokens(size):
    tokens = (np.random.default_rng(size).zipf(1.3, size) % 40_000).astype(np.uint32)
    table = token_archive.FrequencyTable(np.bincount(tokens))
    assert int(table.size.sum()) == 1 << table.bits
    assert (token_archive.decode_block(token_archive.encode_block(tokens, table), size, table) == tokens).all()


def test_packing_places_every_token_once_without_padding(docs):
    rows = packing.pack_documents(docs, f"{FOLDER}/byte_bpe_50k.json", 0, capacity=64).collect()
    ids = expected_ids("byte_bpe_50k.json", 0)
    sequences, pieces = {}, {}
    for r in rows:
        assert bytes(r.ids) == ids[r.doc_id][r.start:r.start + r.length].tobytes() and r.doc_tokens == len(ids[r.doc_id])
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
    for placed in [*sequences.values(), *pieces.values()]:
        placed.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(placed, placed[1:])) and placed[0][0] == 0
    lengths = [sum(n for _, n in placed) for placed in sequences.values()]
    assert all(n <= 64 and n & (n - 1) == 0 for n in lengths)
    assert sum(lengths) == sum(map(len, ids))
    assert packing.pack_documents(docs.where("false"), f"{FOLDER}/byte_bpe_50k.json", 0).count() == 0


# The credentials below are made up for this test.
MADE_UP_KEY = "AKIA" + "ABCDEFGHIJ234567"
MADE_UP_TOKEN = "q7Zp0XkV9sLw3TnB8yRd5FhJ2mCg"


def test_secrets_of_known_and_unknown_formats(spark):
    words = "the quick brown foxes were jumping over the lazy_dog_runner repeatedly".split()
    model = secret_scan.RandomnessModel(secret_scan.random_samples(2000), words * 50)
    text = f"é password = hunter22 key {MADE_UP_KEY} or {MADE_UP_TOKEN}; ſecret: abcdefgh token: abc {'0a' * 12}"
    kinds = [secret_scan.KINDS[k] for _, k, _ in secret_scan.secret_spans(text, model, 1.0)]
    assert kinds == ["assign", "access", "random", "hex"]
    assert secret_scan.secret_spans("the lazy_dog_runner_repeatedly jumping", model, 1.0) == []
    docs = spark.createDataFrame([(1, text, 5), (2, None, None), (3, "", 0)], "doc_id long, text string, spans int")
    found = {r.doc_id: r.spans for r in secret_scan.scan_secrets(docs, model).collect()}
    assert len(found[1]) == 4 and found[2] == found[3] == []
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs, model).collect()}
    assert MADE_UP_TOKEN not in clean[1] and "hunter22" not in clean[1] and clean[2] is None and clean[3] == ""


def test_languages_of_mixed_texts(spark):
    samples = {"en": "the house and the garden were quiet that night with rain ", "de": "der garten und das haus waren nachts ruhig ",
               "el": "το σπίτι και ο κήπος ήταν ήσυχα "}
    model = language_spans.LanguageModel([t * 20 for t in samples.values()], list(samples))
    mixed = samples["en"] * 2 + samples["de"] * 3
    docs = spark.createDataFrame([(1, mixed, "x"), (2, None, "x"), (3, "12 !", "x"), (4, samples["el"], "x"), (5, "", "x")],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_spans.label_languages(docs, model).collect()}
    assert [found[i].lang for i in range(1, 6)] == ["de", "und", "und", "el", "und"]
    assert [(s.lang, s.start) for s in found[1].spans] == [("en", 0), ("de", 2 * len(samples["en"]))]
    assert found[2].score == 0 and 0.5 < found[1].score < 1


def test_rare_languages_and_frequent_texts_in_samples(spark):
    rows = [(f"house number {i}", "en") for i in range(80)] + [("the same page", "en")] * 300 + [("das haus", "de"), ("το σπίτι", "el")]
    labelled = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    assert sorted(language_spans.train_language_model(labelled, sample_docs=10).languages) == ["de", "el", "en"]
    texts = [r.text for r in sample_texts(labelled, labelled, "lang", 83).collect()]
    assert sorted(texts) == sorted({text for text, _ in rows})


def test_sampled_pieces_come_from_all_parts_of_texts(spark):
    text = "".join(chr(0x4e00 + i) for i in range(10_000))
    rows = [(i, text) for i in range(4000)] + [(None, "short"), (1, None), (2, "")]
    pieces = [r.text for r in sample_pieces(spark.createDataFrame(rows, "doc_id long, text string"), "text", "doc_id", 500, 100).collect()]
    assert len(pieces) == 500 and all(p in text and len(p) == 100 or p == "short" for p in pieces)
    starts = np.array([ord(p[0]) - 0x4e00 for p in pieces if p != "short"])
    assert np.histogram(starts, 5, (0, 9901))[0].min() > 60


def test_viterbi_labels_equal_the_best_of_all_labellings():
    from itertools import product

    scores = np.random.default_rng(5).normal(0, 2, (6, 3)).astype(np.float32)
    value = lambda labels: sum(scores[i, k] for i, k in enumerate(labels)) - 1.5 * sum(a != b for a, b in zip(labels, labels[1:]))
    best = max(product(range(3), repeat=6), key=value)
    assert tuple(language_spans.best_labels(scores, np.array([6]), 1.5)) == best


def test_quality_model_finds_one_bad_passage():
    rng = np.random.default_rng(1)
    good = lambda: " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(200)) + "."
    texts = [good() + ("" if i % 2 else " $$$ ### %%%" * 20) + good() for i in range(200)]
    x, text_of = passage_quality.passage_features(texts[:150])
    labels = np.arange(200) % 2
    model = passage_quality.AttentionModel().fit(x, text_of, labels[:150].astype(float), steps=200)
    assert ((passage_quality.score_texts(texts[150:], model) >= 0.5) == labels[150:]).mean() > 0.95
    assert ((0 <= (s := passage_quality.score_texts([None, ""], model))) & (s <= 1)).all()


def test_features_equal_counts_of_single_characters():
    rng = np.random.default_rng(4)
    texts = [None, "", "a", "\n", "x" * 300, "".join(rng.choice(list("aB1 .\n,$é")) for _ in range(700)), "", "b" * 330_001]
    x, text_of = passage_quality.passage_features(texts)
    kinds, expected, owners = passage_quality._kind_of(), [], []
    for i, text in enumerate(texts):
        pairs = list(zip("\n" + (text or ""), text or ""))
        for start in range(0, max(1, len(pairs)), 300):
            counts = np.zeros((passage_quality.N_KINDS,) * 2)
            for a, b in pairs[start:start + 300]:
                counts[kinds[ord(a)], kinds[ord(b)]] += 1
            expected.append(np.sqrt(counts.ravel() / max(1, counts.sum())))
            owners.append(i)
    assert text_of.tolist() == owners and np.allclose(x, expected, atol=1e-6)


def test_attention_gradients_match_differences():
    rng = np.random.default_rng(2)
    model, x, text_of = passage_quality.AttentionModel(4, 3), rng.random((5, passage_quality.FEATURES)), np.array([0, 0, 1, 1, 1])
    labels = np.array([1.0, 0.0])
    loss = lambda: -np.mean(np.log(np.where(labels == 1, (p := model.forward(x, text_of)[0]), 1 - p)))
    for name, gradient in model.gradients(x, text_of, labels).items():
        at = (0,) * gradient.ndim
        model.weights[name][at] += 1e-5
        up = loss()
        model.weights[name][at] -= 2e-5
        down = loss()
        model.weights[name][at] += 1e-5
        assert abs((up - down) / 2e-5 - gradient[at]) < 1e-6, name


# Chat turns made up for this test; the texts imitate template marks.
@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "\\", "<\\s>[a]\\\\", "", "a\nb]"])
def test_control_strings_come_back_as_text(text):
    turns = [("user", text), ("assistant", text), ("o[d]d", text)]
    formatted, spans = chat_format.format_turns(turns)
    assert chat_format.read_turns(formatted) == turns
    assert formatted.count("</s>") == 3 and len(spans) == 1


def test_layouts_become_the_same_turns(spark):
    records = ['{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}]}',
               '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}',
               '{"prompt":"q","response":"a"}', '{"instruction":"q","input":"","output":"a"}']
    odd = ['{"unknown":1}', "not json", None]
    df = spark.createDataFrame(list(enumerate(records + odd)), "conv_id long, record string")
    rows = sorted(chat_format.read_chats(chat_format.format_chats(df)).collect())
    assert all([tuple(t) for t in r.turns] == [("user", "q"), ("assistant", "a")] and r.loss_text == "a" for r in rows[:4])
    assert all(r.turns is None and r.loss_text is None for r in rows[4:])


def test_odd_chat_records_lose_no_text_and_stop_nothing(spark):
    # Chat records made up for this test.
    records = {
        '{"question":"2+3?","answer":5}': [("user", "2+3?"), ("assistant", "5")],
        '{"id":7,"messages":[{"role":"user","content":"q","at":1},{"role":"assistant"},{"content":"c"}],"source":"x"}':
            [("user", "q"), ("assistant", ""), ("", "c")],
        '{"messages":[]}': [], '{"messages":[null,{"role":null,"content":["a",1]},{"role":"user","content":"b"}]}':
            [("", ""), ("", '["a", 1]'), ("user", "b")],
        '{"prompt":"p","response":null,"score":0.5}': [("user", "p")],
        '{"instruction":"i","input":"n","output":true,"meta":{"a":[]}}': [("user", "i\nn"), ("assistant", "true")],
        '{"messages":"none"}': None, '[1]': None, '5': None, 'null': None, '{}': None, "[" * 100_000: None,
    }
    df = spark.createDataFrame(list(enumerate(records)), "conv_id long, record string")
    found = {r.conv_id: [tuple(t) for t in r.turns] if r.turns else r.turns
             for r in chat_format.read_chats(chat_format.format_chats(df)).collect()}
    assert [found[i] for i in range(len(records))] == list(records.values())
