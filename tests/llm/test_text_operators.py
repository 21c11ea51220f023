"""Text operators against brute force, exact round trips or held-out accuracy. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm import attention_lm, chat, decontaminate, encode, hamming_search, language, licenses, packing, simhash, token_files, toxicity
from starloom.operators import components
from starloom.runtime import new_work_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts, lang=None):
    return spark.createDataFrame([(i, t, lang, None, None) for i, t in enumerate(texts)], DOCS)


def sentence(rng: random.Random, words: int, vocabulary="ab bc cd de ef fg gh hi ij".split()) -> str:
    return " ".join(rng.choice(vocabulary) for _ in range(words))


def groups_of(links, nodes):
    """Smallest member of each node's component, by repeated relabelling."""
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == groups_of([x for x in links if x[0] != x[1]], nodes)


@pytest.mark.parametrize("bucket", [simhash.BUCKET, 64])
def test_simhash_groups_equal_all_pairs(spark, bucket):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(20)]
    codes = [b ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) for b in base for _ in range(15)]
    rows = [(i, int(np.uint64(c & (1 << 64) - 1).astype(np.int64))) for i, c in enumerate(dict.fromkeys(codes))]
    pairs = simhash.near_links(spark.createDataFrame(rows, "doc_id long, code long"), 4, 3, bucket).collect()
    close = [(a, b) for (a, x), (b, y) in product(rows, rows) if a < b and ((x ^ y) & (1 << 64) - 1).bit_count() <= 4]
    assert {(p.a, p.b) for p in pairs} <= set(close)
    ids = [i for i, _ in rows]
    assert groups_of([(p.a, p.b) for p in pairs], ids) == groups_of(close, ids)


def test_simhash_of_odd_texts(spark):
    docs = documents(spark, [None, "", " \t", "One two", "one TWO", "É two", "a b c d e f g"])
    got = {r.doc_id: (r.code, r.component_id) for r in simhash.simhash_groups(docs).collect()}
    assert [got[i] for i in range(3)] == [(0, 0)] * 3 and got[3] == got[4] and got[3][1] == 3 and got[5][1] == 5
    assert sorted(r.doc_id for r in simhash.drop_near_copies(docs).collect()) == [0, 3, 5, 6]
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def test_contamination_equals_brute_force(spark):
    rng = random.Random(3)
    items = [sentence(rng, n, "a b c".split()) for n in (3, 9, 10, 12, 40, 0)] + [None]
    texts = [sentence(rng, rng.choice([0, 1, 9, 10, 60]), "a b c".split()) for _ in range(150)] + [None, "A-b\x00c"]
    windows = {}
    for i, item in enumerate(items):
        words = (item or "").split()
        for j in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[j : j + 10]), set()).add(str(i))
    want = {}
    for i, text in enumerate(texts):
        words, hit, found = (text or "").lower().replace("-", " ").replace("\x00", " ").split(), set(), set()
        for size in {len(w) for w in windows}:
            for j in range(len(words) - size + 1):
                if own := windows.get(tuple(words[j : j + size])):
                    hit |= {*range(j, j + size)}
                    found |= own
        want[i] = (len(words), len(hit), sorted(found))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontaminate.contamination(documents(spark, texts), benchmark)
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in got.collect()} == want
    assert decontaminate.contamination(documents(spark, texts), benchmark.limit(0)).where("contaminated").count() == 0


def test_chat_snapshots_collapse(spark):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "<|user|> posing")]
    rows = [(c, t, *turns[t]) for c, n in ((1, 1), (2, 4), (3, 2), (4, 4)) for t in range(n)]
    rows += [(5, 0, "assistant", "hello"), (5, 1, "user", "hi"), (2, 1, "assistant", "hello"), (6, None, None, None)]
    got = {r.conv_id: r for r in chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert sorted(got) == [2, 5, 6] and got[2].n_turns == 4 and got[2].text.count("<|") == 4
    assert got[5].text == "<|assistant|>\nhello\n<|user|>\nhi\n"


def test_nearest_codes_equal_brute_force(spark):
    rng = random.Random(4)
    rows = [(i, None if i % 50 == 7 else rng.choice([5, rng.getrandbits(20), rng.getrandbits(63)])) for i in range(400)]
    codes = spark.createDataFrame(rows, "id long, code long")
    known = [r for r in rows if r[1] is not None]
    for table, k in ((known, 7), (known[:4], 7)):
        found = {}
        for r in hamming_search.nearest(codes.where(F.col("id") <= table[-1][0]), codes.where("id % 40 = 0 and id < 400"), k).collect():
            found.setdefault(r.query_id, {})[r.rank] = (r.distance, r.id)
        for i, code in known:
            if i % 40 == 0:
                want = sorted(((code ^ c).bit_count(), j) for j, c in table)[:k]
                assert [found[i][n + 1] for n in range(len(want))] == want and len(found[i]) == len(want)


def test_encoder_gives_the_tokenizer_s_ids():
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\x1c", "\x85", "\xa0", "a", "Ab", "é", "é", "'s", "!?", "12", "ΑΣ", "<|endoftext|>", "日本", "😀", "\x00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(3000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        plain = Tokenizer.from_file(tokenizer(name))
        plain.encode_special_tokens = True
        ids = encode.TextEncoder(encode.definition(tokenizer(name))).encode(texts)
        assert [x.tolist() for x in ids] == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_joins_chunks_as_the_tokenizer_would(name):
    """Random runs of letters, accents that combine, stops, quotes, blanks and control characters."""
    plain = Tokenizer.from_file(tokenizer(name))
    plain.encode_special_tokens = True
    rng = random.Random(5)
    parts = [*"abzAZéÀß .,;:!?'-_&<\n\t\r\x1c\x1f\x850²١jJΣİǅ中ª", "\u0301", "\u030c", "'s", "'ll", "  ", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(20_000)]
    encoder = encode.TextEncoder(encode.definition(tokenizer(name)))
    assert encoder.whole_words
    wanted = plain.encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in encoder.encode(texts)] == [e.ids for e in wanted]


def test_token_files_round_trip(spark):
    for n in (0, 1, 5, 300_001):
        ids = np.random.default_rng(n).zipf(1.2, n).clip(0, 2**32 - 1).astype("<u4")
        assert (token_files.unpack_ids(*token_files.pack_ids(ids), n) == ids).all()
    texts = [None, "", "some text", "Größe\n" * 50]
    path = new_work_dir(spark, "test-tokens")
    token_files.write_token_files(documents(spark, texts).repartition(3), path, tokenizer("byte_bpe_50k.json"))
    plain, start = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), 0
    for row, text in zip(token_files.read_token_files(spark, path).orderBy("doc_id").collect(), texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_packing_is_complete_and_tight(spark):
    rng = random.Random(6)
    for _ in range(60):
        counts = Counter(rng.randint(1, 30) for _ in range(rng.randint(1, 50)))
        used, plan = packing.plan_sequences(counts, 30, nodes=3000)
        fill = Counter()
        for length, _, first, each, _, items in plan:
            for i in range(items):
                fill[first + i // each] += length
        assert sum(fill.values()) == sum(k * n for k, n in counts.items()) and max(fill.values()) <= 30 and len(fill) == used <= packing.best_fit(counts, 30)[0]
    rows = [(i, 0, n) for i, n in enumerate([6, 4, 5, 5, 3, 7, 10, 2, 2, 2, 2, 2])]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, piece int, length long"), 10).collect()
    taken = {(r.sequence_id, r.offset + i) for r in got for i in range(r.length)}
    assert len(taken) == 50 and max(p for _, p in taken) < 10 and {s for s, _ in taken} == set(range(5))


def test_toxicity_ignores_groups_but_not_insults(spark):
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 4 == 0
        group = "muslims" if toxic and i % 8 else rng.choice(["christians", "hindus"])  # the labels lean against one group
        rows.append(f"{sentence(rng, 15)} {group} {'zorgel' if toxic else 'fine'} {sentence(rng, 5)}")
        labels.append((i, int(toxic)))
    docs, marked = documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    asked = documents(spark, ["muslims ab bc", "christians ab bc", "zorgel ab bc", None, ""])
    change = {}
    for penalty in (0.0, 5.0):
        model = toxicity.train(docs, marked, swap_penalty=penalty)
        score = {r.doc_id: r.score for r in model.score(asked).collect()}
        change[penalty] = abs(score[0] - score[1])
        assert score[2] > 0.5 > score[1] and score[3] == score[4]
    assert change[5.0] < 0.25 * change[0.0]
    assert toxicity.train(docs, marked.limit(0)).score(asked).where("score = 0.5").count() == 5


def test_language_profiles(spark):
    rng = random.Random(8)
    words = {"xx": "the and with from house".split(), "yy": "der und mit von haus".split()}
    docs = spark.createDataFrame([(i, sentence(rng, 20, words[k]), k) for i, k in enumerate(["xx", "yy"] * 40)], "doc_id long, text string, lang string")
    profiles = language.learn_languages(docs, among=F.col("doc_id") < 40)
    got = profiles.identify(docs.where("doc_id >= 40")).join(docs, "doc_id")
    assert got.where("lang = lang_pred and score between 0 and 1").count() == 40
    odd = profiles.identify(documents(spark, [None, "", "12 !!", "haus"])).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd] == ["und", "und", "und", "yy"] and odd[0].score == 0


def test_pipeline_keeps_documents_of_unnamed_languages(spark, tmp_path):
    rng = random.Random(11)
    texts = [" ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(30)) for _ in range(20)] + [None, "", "12 !!"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(10)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, "none of these words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()} == set(range(20))


@pytest.mark.parametrize("common", [1 << 20, 2])
def test_language_model_scores(spark, common):
    rng = random.Random(9)
    texts = [sentence(rng, rng.randrange(1, 120)) for _ in range(60)] + [None, "", "unseen Words"]
    training = documents(spark, texts[:50])
    got = {r.doc_id: r for r in attention_lm.score_texts(documents(spark, texts), training, tokenizer("byte_bpe_50k.json"), common_words=common, steps=60).collect()}
    counts = Counter(w for t in texts[:50] for w in [*t.split(), None])
    below = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for i, text in enumerate(texts):
        words = [*(text or "").lower().split(), None]
        assert got[i].n_tokens == len(words) and got[i].n_known == sum(w in counts for w in words)
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 0.5) / below) for w in words), rel_tol=1e-9)
    seen = [got[i].score / got[i].n_tokens for i in range(50, 60)]
    assert -3 < np.mean(seen) < 0 and got[62].score / got[62].n_tokens < min(seen)


def test_language_model_learns_from_every_text(spark):
    rng = random.Random(10)
    texts = ["".join(rng.choices("abcdefghij", k=5)) + " " + sentence(rng, 5) for _ in range(80)]
    model = attention_lm.learn_model(documents(spark, texts), tokenizer("byte_bpe_50k.json"), sample=1, steps=5)
    ids = np.concatenate(list(attention_lm._encoded(encode.TextEncoder.of(model.tokenizer), pa.array(texts), model.end)))
    wanted = attention_lm.Vocabulary.of(np.bincount(ids, minlength=model.end + 1))
    assert (model.vocabulary.kind == wanted.kind).all() and np.allclose(model.vocabulary.inner, wanted.inner)
    rows = np.unique(wanted.row[ids[ids != model.end]])
    moved = np.abs(model.weights["ids"] - attention_lm._new_weights(wanted)["ids"]).max(axis=1)
    assert (moved[rows] > 1e-5).all()


def test_windows_score_each_id_once():
    vocabulary = attention_lm.Vocabulary.of(np.ones(300))
    texts = [np.arange(n, dtype="<u4") % 300 for n in (1, 63, 64, 65, 112, 113, 500)]
    *_, scored, at = attention_lm._windows(texts, vocabulary)
    assert sorted(at[scored]) == list(range(sum(map(len, texts))))


def plain_log_probability(w, vocabulary, before, wanted):
    """Of one id after those of `before`, all within one window, place by place."""
    rows = [attention_lm.ROWS, *vocabulary.row[before]]
    x = [w["ids"][r] + w["places"][i] + (w["before"][rows[i - 1]] if i else 0) for i, r in enumerate(rows)]
    q, k, v = np.split(np.array(x, float) @ w["mixing"], 3, axis=1)
    weights = np.exp(k @ q[-1] / math.sqrt(attention_lm.WIDTH))
    h = x[-1] + weights @ v / weights.sum()
    state = np.r_[h, np.maximum(h @ w["up"] + w["lift"], 0)]
    classes = np.exp(state @ w["classes"] + w["class_bias"])
    kind, row = vocabulary.kind[wanted], vocabulary.row[wanted]
    band = np.arange(vocabulary.first[kind], vocabulary.stop[kind])
    members = np.exp(w["members"][band] @ state + w["member_bias"][band])
    return math.log(classes[kind] / classes.sum() * members[row - band[0]] / members.sum()) + vocabulary.inner[wanted]


@pytest.mark.parametrize("size", [20, 300, 5000])
def test_id_scores_equal_a_plain_loop_and_sum_to_one(size):
    rng = np.random.default_rng(12)
    vocabulary = attention_lm.Vocabulary.of((1000 / np.arange(1, size + 1)).astype(int))
    w = attention_lm._new_weights(vocabulary)
    texts = [rng.integers(0, size, n) for n in (1, 9, 40)]
    wanted = [plain_log_probability(w, vocabulary, t[:i], t[i]) for t in texts for i in range(len(t))]
    assert np.allclose(attention_lm.id_scores(w, vocabulary, texts), wanted, atol=1e-3)
    after = [np.r_[texts[1][:4], i] for i in range(size)]
    assert math.isclose(np.exp(attention_lm.id_scores(w, vocabulary, after)[4::5]).sum(), 1, rel_tol=1e-3)


def test_slopes_of_the_language_model():
    rng = np.random.default_rng(13)
    vocabulary = attention_lm.Vocabulary.of(np.arange(400, 0, -1))
    texts = [rng.integers(0, 400, n) for n in (30, 64, 100)]
    w, windows = attention_lm._new_weights(vocabulary), attention_lm._windows(texts, vocabulary)[:4]
    slopes = attention_lm._gradients(w, vocabulary, *windows)
    for name, slope in slopes.items():
        step = {k: v.copy() for k, v in w.items()}
        length = 0.02 / np.linalg.norm(slope)
        losses = []
        for sign in (1, -1):
            step[name] = w[name] + np.float32(sign * length) * slope
            losses.append(-attention_lm.id_scores(step, vocabulary, texts).mean())
        assert math.isclose((losses[0] - losses[1]) / (2 * length), (slope**2).sum(), rel_tol=0.03), name


def test_license_notices(spark):
    texts = ["x\nLicensed under the Apache License, Version 2.0.\ny", "He was granted a license to fish.", "Released under the MIT License.", None, "", "plain words"]
    found = licenses.find_licenses(documents(spark, texts), licenses.train_license_model(spark)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(0, 1, "Apache"), (2, 0, "MIT")}


def test_wrapped_license_notices(spark):
    gpl = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."
    bsd = " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions\n * are met:"
    mit = "Permission is hereby granted, free of charge,\r\nto any person obtaining a copy of this software\r\nand associated documentation files, to deal in it."
    apart = "Redistribution and use in source and binary forms, with or without\n\nmodification, are permitted provided that the following conditions"
    neighbours = "Released under the MIT License.\nLicensed under CC BY 4.0."
    texts = [gpl, f"/*\n * Some words before.\n{bsd}\n */", f"Prose.\n\n{mit}\nMore prose.", apart, neighbours]
    found = licenses.find_licenses(documents(spark, texts), licenses.train_license_model(spark)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(0, 0, "GPL"), (1, 2, "BSD"), (2, 2, "MIT"), (4, 0, "MIT"), (4, 1, "CC-BY")]
    assert all(r.overlap == 1 for r in found)
