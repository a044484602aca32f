"""Corpus operators against brute force, exact round trips and held-out accuracy. All texts are made up for the tests."""

import os
import random
import re
import uuid
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from orderstar.llm import (block_search, curve_search, languages, licences, mixing, pieces, restaurants, shingle_join,
                           token_files, url_rules)
from orderstar.session import ensure_checkpoint_dir

ODD_TEXTS = ["", "   ", "a", "a  b\n\n c \t", "don't stop, we'll go.\nNext", "日本語 テスト　は", "x" * 3000, "<|endoftext|> </s>", "é\x85ü \x1c. 12 3456",
             "word " * 2000, None]
DOCS = "doc_id long, text string, source string, start string"


@pytest.fixture(scope="module")
def vocabulary():
    return Path(os.environ["TOKENIZER_DIR"])


def sentences(seed, n, words=("lorem", "ipsum", "dolor", "sit", "amet", "magna", "elit", "tempor", "nulla", "quis")):
    chance = random.Random(seed)
    return [" ".join(chance.choice(words) + str(chance.randrange(40)) for _ in range(chance.randrange(20, 60))) for _ in range(n)]


def test_token_files_round_trip(spark, vocabulary, tmp_path):
    rows = [(i, t, "s", "kept out") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "s", ""), (3, ODD_TEXTS[3], "s", "")]
    json = (vocabulary / "byte_bpe_50k.json").read_text()
    plain = Tokenizer.from_str(json)
    plain.encode_special_tokens = True
    folder = str(tmp_path / uuid.uuid4().hex)
    token_files.write_token_files(spark.createDataFrame(rows, DOCS), folder, json, end_id=0)
    back = token_files.read_token_files(spark, folder).orderBy("start").collect()
    ids = [np.frombuffer(r["ids"], "<u4").tolist() for r in back]
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r["doc_id"] for r in back] == [r[0] for r in want]
    assert ids == [plain.encode(r[1] or "", add_special_tokens=False).ids + [0] for r in want]
    assert [r["start"] for r in back] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    only = token_files.read_token_files(spark, folder, only=[6]).collect()
    assert [(r["doc_id"], r["start"]) for r in only] == [(6, next(r["start"] for r in back if r["doc_id"] == 6))]


def test_damaged_frame_is_noticed(spark, vocabulary, tmp_path):
    folder = tmp_path / "files"
    token_files.write_token_files(spark.createDataFrame([(1, "some words", "", "")], DOCS), str(folder),
                                  (vocabulary / "byte_bpe_50k.json").read_text(), end_id=None)
    file = next(folder.glob("*.zst"))
    data = bytearray(file.read_bytes())
    data[-13] ^= 1  # the last checksum of the table belongs to the index, the one before to the text
    data[-25] ^= 1
    file.write_bytes(data)
    with pytest.raises(Exception, match="damaged"):
        token_files.read_token_files(spark, str(folder)).collect()


def test_words_need_the_model_alone(vocabulary):
    json = Path(vocabulary, "byte_bpe_50k.json").read_text(encoding="utf-8")
    encoder, library = token_files.PieceEncoder(json), Tokenizer.from_str(json)
    rng = random.Random(5)
    # Random signs, made up for the test.
    texts = ["".join(rng.choices("abzZ éÀſΩώЯ'stre\n\t.,!019½中文\u0301\xa0\u2009ʼ҂ǅ", k=rng.randint(0, 30))) for _ in range(5000)]
    for text, codes in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(codes, encoder.dtype).tolist() == library.encode(text, add_special_tokens=False).ids
    encoder.tokenizer = None  # whoever needs more than the model fails now
    assert encoder.encode(["unheard wördlings"])[0] == np.array(library.encode("unheard wördlings").ids, encoder.dtype).tobytes()


def test_pieces_equal_the_library(spark, vocabulary):
    model = (vocabulary / "piece_bpe_32k.model").read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(ODD_TEXTS + sentences(1, 5))], DOCS)
    for row in pieces.decode_pieces(pieces.encode_pieces(docs, model), model).collect():
        assert row["ids"] == library.encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "")


def test_rows_of_ids_are_decoded_together(vocabulary):
    model = pieces.PieceModel((vocabulary / "piece_bpe_32k.model").read_bytes())
    texts = [text or "" for text in ODD_TEXTS + sentences(2, 5)]
    rows = pa.array([np.frombuffer(model.encode(text), "<i4") for text in texts] + [None], pa.list_(pa.int32()))
    half = pa.array([np.frombuffer(model.encode("デ"), "<i4")[:-1], [], None], pa.list_(pa.int32()))
    assert model.decode_rows(half).to_pylist() == [model.decode(row or ()) for row in half.to_pylist()]
    model.decode = None  # ids of whole signs need no work row by row
    assert model.decode_rows(rows).to_pylist() == [*texts, ""]
    assert model.decode_rows(rows[3:6]).to_pylist() == texts[3:6]


def test_languages_of_held_out_and_mixed_texts(spark):
    one, other = ("the", "thing", "weather", "with"), ("große", "über", "nicht", "schön")  # stand-ins for two languages
    make = lambda words, seed: " ".join(random.Random(seed).choices(words, k=60))
    labelled = [(make(one, i), "aa") for i in range(20)] + [(make(other, i), "bb") for i in range(20)] + [(None, "aa"), ("x", None)]
    model = languages.train_languages(spark.createDataFrame(labelled, "text string, lang string"))
    asked = [(make(one, 99), "aa"), (make(other, 99), "bb"), ("12 !?", "und"), ("", "und"), (None, "und"), (make(one, 5) + " " + make(other, 6), None)]
    found = languages.identify_languages(spark.createDataFrame(asked, "text string, score string"), model).collect()
    assert [r["lang_pred"] for r in found[:5]] == [lang for _, lang in asked[:5]]
    assert set(found[5]["lang_shares"]) == {"aa", "bb"} and 0.3 < found[5]["score"] < 0.7


def brute_force(vectors, asked, k):
    out = []
    for q in asked:
        scored = sorted((-float(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out += [(q, r, i, -s) for r, (s, i) in enumerate(scored[:k], 1)]
    return out


def test_vector_searches(spark):
    chance = np.random.default_rng(3)
    vectors = {i: chance.normal(size=6).round(2) for i in range(300)} | {i: np.ones(6) for i in range(300, 420)}
    odd = [(500, None), (501, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (502, [float("nan")] * 6), (503, []), (None, [1.0] * 6)]
    rows = [(i, v.tolist()) for i, v in vectors.items()] + odd + [(7, vectors[7].tolist())]
    df = spark.createDataFrame(rows, "key long, vector array<double>")
    whole = {i: np.floor(256 * v) for i, v in vectors.items()}
    exact = block_search.top_inner_products(df, "key", "vector", "id % 50 = 0", 5, rows_at_once=100, queries_at_once=3, block=8)
    assert sorted(map(tuple, exact.collect())) == brute_force(whole, range(0, 420, 50), 5)
    near = curve_search.nearest_neighbours(df, "key", "vector", "id % 20 = 0", 10, window=64).collect()
    want = {(q, i) for q, _, i, _ in brute_force(vectors, range(0, 420, 20), 10)}
    assert len({(r["query_id"], r["vec_id"]) for r in near} & want) >= 0.9 * len(want)
    empty = df.where("false")
    assert not block_search.top_inner_products(empty, "key", "vector", "true").collect()
    assert not curve_search.nearest_neighbours(empty, "key", "vector", "true").collect()


def test_url_rules(spark):
    rules = [url_rules.site_rule("allow", "org", "/"), url_rules.site_rule("block", "a.org", "/x/1"), *url_rules.PAGE_PATTERNS]
    cases = [("http://B.A.org/x/12?q", "b.a.org", "/x/12", "a.org/x/1", "block"), ("http://xa.org/x/12", "xa.org", "/x/12", "org/", "allow"),
             ("https://a.org?utm_source=1", "a.org", "", None, "block"), ("a.org/x/1", "", "", None, "allow"), (None, "", "", None, "allow"),
             ("ftp://c.com/f.zip#a", "c.com", "/f.zip", None, "block"), ("http://B.A.org/x/12?q", "b.a.org", "/x/12", "a.org/x/1", "block")]
    df = spark.createDataFrame([(c[0], "clash") for c in cases], "url string, rule string")
    found = url_rules.judge_urls(df, rules).select("url", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, found), key=str) == sorted(cases, key=str)


def test_licences(spark):
    grant = next(s for s, i in licences.SENTENCES.items() if i == "MitGrant")
    notice = next(s for s, i in licences.SENTENCES.items() if i == "MitNotice")
    texts = {f"# {grant.capitalize()}:\n#\n# {notice.replace(' in ', chr(10) + '# in ')}.": ["MIT"], "Prose.\nReleased under the MIT License.\nMore": ["MIT"],
             "A licence to write": [], "": [], None: [], "Licensed under CC BY 4.0. Licensed under the Apache License, Version 2.0.": ["CC-BY-4.0", "Apache-2.0"]}
    found = licences.scan_licences(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r["text"]: r["licences"] for r in found} == texts


def test_near_copies_against_all_pairs(spark):
    chance, rows = random.Random(5), []
    for text in sentences(2, 12):
        for _ in range(8):  # copies of copies, so that groups hold chains
            rows.append(text)
            words = text.split()
            words[chance.randrange(len(words))] = "changed" + str(chance.randrange(10**6))
            text = " ".join(words)
    rows += ["One", "one", "a b", "", None, "A  B\n"]
    sets = []
    for text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(rows)], DOCS)
    for limits in ({}, {"postings": 8, "grams_a_cell": 300}):
        found = shingle_join.link_near_copies(docs, words=3, percent=80, **limits).orderBy("id").collect()
        assert [tuple(r) for r in found] == [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root))]
    assert not shingle_join.link_near_copies(docs.where("false")).collect()


def test_source_mix_meets_targets(spark):
    rows = [(i, t, ("a", "b", None, "c")[min(3, i % 7)], "x") for i, t in enumerate(sentences(4, 200))] + [(900, None, "a", ""), (901, " ", "z", "")]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS), block=16, per_shard=50)
    texts = mixing.mixed_documents(mixed, block=16).collect()
    for source in mixed.sources:
        taken = [len(r["text"].split()) for r in texts if r["source"] == source.name]
        assert sum(taken) == round(source.target) <= 2 * source.size
    used = {r[0]: 0 for r in rows}
    for r in texts:
        used[r["doc_id"]] += len(r["text"].split())
    assert all(used[i] <= 2 * len((t or "").split()) for i, t, *_ in rows)


def test_targets_stop_at_the_cap():
    assert mixing.set_targets({"a": 10, "b": 100, None: 10}, (3, 1, 2), 1.5, 2) == {"a": 20, None: 20, "b": 140}


def test_text_scores_beat_single_words(spark):
    chance = random.Random(8)
    after = {w: chance.sample(range(50), 3) for w in range(50)}

    def text():
        word, out = chance.randrange(50), []
        for _ in range(80):
            out.append(f"w{word}")
            word = chance.choice(after[word])
        return " ".join(out)

    rows = [(i, text(), "s", "x") for i in range(120)] + [(200, None, "s", ""), (201, "unseen words", "s", ""), (None, "w1", "s", "")]
    found = restaurants.score_texts(spark.createDataFrame(rows, DOCS), "doc_id < 100").collect()
    held_out = [r for r in found if r["id"] and 100 <= r["id"] < 120]
    assert len(found) == len(rows) and sum(r["score"] for r in held_out) > 0.7 * sum(r["base_score"] for r in held_out)
    by_id = {r["id"]: r for r in found}
    assert (by_id[200]["n_tokens"], by_id[200]["n_known"], by_id[201]["n_known"]) == (1, 1, 1)
    assert all(r["score"] < 0 and r["train_tokens"] == 100 * 81 for r in found)


def test_tables_of_large_dishes_follow_their_distribution():
    discount, ways = 0.8, np.array([-np.inf, 0.0])
    for n in range(1, 2500):
        t = np.arange(1, n + 2)
        stay = np.append(ways[1:], -np.inf) + np.log(np.maximum(n - discount * t, 1e-300))
        ways = np.append(-np.inf, np.logaddexp(ways, stay))
        if n + 1 not in (60, 1000, 2500):
            continue
        for opening, parent_p in ((100.0, 0.01), (1000.0, 0.01), (3000.0, 0.2)):
            weight = ways[1:] + np.cumsum(np.log((opening + discount * (t - 1)) * parent_p))
            share = np.exp(weight - weight.max())
            mean = (t * share).sum() / share.sum()
            chance = (np.arange(200) + 0.5) / 200
            drawn = restaurants.seat(np.full(200, n + 1), np.full(200, opening), np.full(200, parent_p), discount, chance)
            assert abs(drawn.mean() - mean) < 0.02 * mean


def test_text_scores_do_not_depend_on_buckets(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(sentences(8, 150))], DOCS)
    whole = {r["id"]: r for r in restaurants.score_texts(docs, "doc_id < 120").collect()}
    monkeypatch.setattr(restaurants, "BUCKET_BYTES", 6000)
    for r in restaurants.score_texts(docs, "doc_id < 120").collect():
        assert r["score"] == pytest.approx(whole[r["id"]]["score"]) and r["base_score"] == pytest.approx(whole[r["id"]]["base_score"])


def test_text_scores_keep_little_on_disk(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{k}" for k in range(2000)), "s", "x") for i in range(100)], DOCS)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ensure_checkpoint_dir(spark))
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    before = store.getContentSummary(folder).getLength()
    restaurants.score_texts(docs, "true")
    assert store.getContentSummary(folder).getLength() - before < 25 * 200_000  # bytes for each pair of words


def test_every_preceding_word_has_its_own_restaurant(spark):
    text = " ".join(f"w{i}" for i in range(20_000))
    docs = spark.createDataFrame([(1, text, True)], "id long, text string, train boolean")
    assert restaurants.count_pairs(docs, 3).select("context").distinct().count() == 20_001


def test_licences_with_named_holders_and_of_more_families(spark):
    known = {i: s for s, i in licences.SENTENCES.items()}
    bsd = ". ".join([known["BsdGrant"], known["BsdSource"], known["BsdBinary"]])
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} General Public License"
           " as published by the Free Software Foundation; {} of the License{}.")
    later = ", or (at your option) any later version"
    texts = {
        f"{bsd}. * Neither the name of Google Inc. nor the names of its\n * contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission.": ["BSD-3-Clause"],
        f"{bsd}. Neither the name of Example University nor the names of its contributors may be used to endorse or promote products derived"
        " from this software without specific prior written permission.": ["BSD-3-Clause"],
        bsd + ".": ["BSD-2-Clause"],
        gnu.format("Lesser", "either version 2.1", later): ["LGPL-2.1-or-later"],
        gnu.format("Affero", "either version 3", later): ["AGPL-3.0-or-later"],
        gnu.format("", "version 2", ""): ["GPL-2.0-only"],
        gnu.format("", "either version 2", later): ["GPL-2.0-or-later"],
        "This Source Code Form is subject to the terms of the Mozilla Public\n License, v. 2.0. If a copy": ["MPL-2.0"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that"
        " the above copyright notice and this permission notice appear in all copies.": ["ISC"],
    }
    found = licences.scan_licences(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r["text"]: r["licences"] for r in found} == texts


def test_near_copies_without_ids_stay_once(spark):
    text = " ".join(f"w{i}" for i in range(100))
    other = " ".join(f"v{i}" for i in range(100))
    rows = [(None, text), (None, text + " more"), (None, other), (None, other), (7, other + " more"), (5, other + " again"), (8, "alone"), (None, None)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.keep_one_copy(spark, docs, "").collect()]
    assert len(kept) == 4 and {(5, other + " again"), (8, "alone"), (None, None)} < set(kept)
