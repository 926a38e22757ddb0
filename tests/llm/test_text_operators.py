"""Benchmark passages, licences, toxicity, token counts and token files on small rows."""

import os
import random
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm import decontaminate, licences, rans, token_counts, token_files, tokens, toxicity


def test_benchmark_windows_hit_and_map_back(spark, monkeypatch):
    question = [f"q{i}" for i in range(16)]
    text = "É  intro! " + ", ".join(question[2:16]).upper() + "\nend short answer"
    docs = spark.createDataFrame([(1, text, 5), (2, " ".join(question[:12]), 6), (3, None, 7), (4, "", 8)], "doc_id long, text string, found int")
    items = spark.createDataFrame([("a", " ".join(question)), ("a", " ".join(question)), ("b", "Short, answer"), ("c", ""), (None, "end"), ("d", None)], "item_id string, text string")
    for limit in (decontaminate.AUTOMATON_CHARS, 30):
        monkeypatch.setattr(decontaminate, "AUTOMATON_CHARS", limit)
        found = {r.doc_id: r.found for r in decontaminate.find_benchmark(docs, items).collect()}
        assert (found[1].n_words, found[1].items) == (19, ["a", "b"])
        assert [text[s.start : s.end] for s in found[1].spans] == [text[10:]]
        assert [(s.first_word, s.last_word) for s in found[1].spans] == [(2, 18)]
        assert [(found[i].n_words, found[i].spans) for i in (2, 3, 4)] == [(12, []), (0, []), (0, [])]
    assert sorted(r.doc_id for r in decontaminate.without_benchmark(docs, items).collect()) == [2, 3, 4]
    assert decontaminate.without_benchmark(docs, items.limit(0)).count() == 4


def test_filters_keep_columns_named_like_their_own(spark):
    docs = spark.createDataFrame([(1, 5, "some text", "x", 0.5)], "doc_id long, Found int, text string, found_ string, toxicity double")
    items = spark.createDataFrame([("a", "other words")], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for kept in (decontaminate.without_benchmark(docs, items), toxicity.without_toxic(docs, labels)):
        assert kept.columns == docs.columns
        assert kept.collect() == docs.collect()


def test_licence_phrases_and_notices():
    pick = random.Random(3)
    words = "the gnu general public license apache cc by mit version permission is hereby granted".split()
    for _ in range(300):
        text = pick.choices(words, k=pick.randint(0, 60))
        found = licences._find(" ".join(text).encode())
        expected = [
            (label, i, i + n - 1)
            for phrase, label in licences.PHRASES.items()
            for n in [len(phrase.split())]
            for i in range(len(text))
            if text[i : i + n] == phrase.split()
        ]
        assert sorted((p["label"], p["first_word"], p["last_word"]) for p in found["phrases"]) == sorted(expected)
    notice = licences.TEMPLATES["mit-notice"].replace("free of charge", "at no charge")
    spans = licences._find(f"header {notice} footer".encode())["spans"]
    assert [s for s in spans if s["label"] == "mit-notice"][0]["covered"] > 0.9


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under the GNU General Public License, version 2", {"gpl-2.0"}),
        ("licensed under the GNU General Public License, version 3.", {"gpl-3.0"}),
        ("under the GNU Lesser General Public License, version 2.1 or later", {"lgpl-2.1"}),
        ("Licensed under the Apache License, Version 1.1", {"apache-1.1"}),
        (
            "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
            {"cc-by-nc-sa-4.0"},
        ),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License", {"cc-by-4.0"}),
        ("Licensed under the Imaginary Public License 2.0", set()),
        ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
         "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) "
         "any later version.", {"lgpl-2.1"}),
    ],
)
def test_versions_and_variants_of_licences_are_told_apart(text, labels):
    assert {s["label"] for s in licences._find(text.encode())["spans"] if s["holds"]} == labels


def test_a_notice_counts_where_a_full_text_would_go_on():
    notice = licences.TEMPLATES["mit-notice"]
    found = licences._find(f"{notice}, and to permit persons to whom the pudding is served".encode())["spans"]
    assert {s["label"] for s in found if s["holds"]} == {"mit-notice"}


def test_full_licence_texts_earn_their_own_label_only():
    files = list((Path(licences.__file__).parent / "licence_texts").glob("*.txt"))
    assert {"mpl-2.0", "isc", "zlib", "unlicense", "gpl-2.0", "gpl-3.0", "lgpl-2.1", "apache-2.0"} <= {f.stem for f in files}
    for file in files:
        words = file.read_text(encoding="utf-8").split()
        for at in range(300, len(words), 300):
            words[at] = "edited"
        found = licences._find(" ".join(["Some", "code.", *words, "More", "code."]).encode())["spans"]
        assert {s["label"] for s in found if s["holds"]} == {file.stem}


def test_licences_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "MIT-License, MIT license"), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licences.find_licences(docs).collect()}
    assert [p.first_word for p in found[1].phrases] == [0, 2]
    assert [(found[i].n_words, found[i].phrases) for i in (2, 3)] == [(0, []), (0, [])]


def test_toxicity_is_learnt_from_labels(spark):
    # Made-up insults, so that the test needs none that exist.
    pick = random.Random(4)
    plain, rude = [f"{a}{b}" for a in "bdfgklm" for b in ("anto", "erin", "oval", "uste")], ["grobzak", "vilnarg", "ruxtomp"]
    rows, labels = [], []
    for i in range(900):
        words, toxic = pick.choices(plain, k=60), i % 3 == 0
        for at in pick.sample(range(60), 4 if toxic else 0):
            words[at] = pick.choice(rude)
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.learn(docs, known.where("doc_id < 600"))
    scores = {r.doc_id: r.toxicity for r in toxicity.scored(docs, model).collect()}
    right = [(scores[i] >= 0.7) == (i % 3 == 0) for i in range(600, 900)]
    assert sum(right) > 290
    assert scores[1000] == scores[1001] < 0.7
    assert toxicity.scored(docs, toxicity.learn(docs, known.limit(0))).where("toxicity > 0").count() == 0


@pytest.mark.parametrize(("letters", "rude"), [("山川田中日月火水木金土天地人大小上下左右", "龘靐"), ("กขคงจชซดตถทนบปพมยรลว", "ฬฮฌฑฒ")])
def test_toxicity_is_learnt_without_spaces(spark, letters, rude):
    # Made-up sentences and insults: random characters without a meaning.
    pick = random.Random(12)
    rows = []
    for i in range(900):
        text = ["".join(pick.choices(letters, k=20)) for _ in range(12)]
        for at in pick.sample(range(12), 4 if i % 3 == 0 else 0):
            cut = pick.randint(1, 19)
            text[at] = text[at][:cut] + rude + text[at][cut:]
        rows.append((i, "。".join(text), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.learn(docs, docs.where("doc_id < 600").select("doc_id", F.col("label").alias("toxic")))
    found = toxicity.scored(docs.where("doc_id >= 600"), model).collect()
    assert sum((r.toxicity >= 0.7) == r.label for r in found) > 290


def test_token_counts_equal_the_best_segmentation(spark):
    scores = {"▁": -1.0, "▁a": -1.5, "a": -2.0, "ab": -2.5, "b": -2.2, "ba": -2.1, "bab": -4.0}

    @cache
    def best(text):
        ways = [(0.0, 0)] if not text else []
        for n in range(1, len(text) + 1):
            head, (score, count) = text[:n], best(text[n:])
            if head in scores:
                ways.append((scores[head] + score, count - 1))
            elif n == 1:
                size = len(head.encode())
                ways.append((size * -5.0 + score, count - size))
        return max(ways)

    pick = random.Random(5)
    words = {"".join(pick.choices("abé", k=pick.randint(1, 9))) for _ in range(200)}
    counter = token_counts.WordCounter(scores)
    counter.learn(set(list(words)[:50]))
    counter.learn(words)
    for word in words:
        assert counter.known[word] == -best("▁" + word)[1]
    docs = spark.createDataFrame([(1, "two words"), (2, None), (3, " ")], "doc_id long, text string")
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.PIECES)
    found = {r.doc_id: tuple(r.counted) for r in token_counts.token_counts(docs, pieces).collect()}
    assert found == {1: (2, 2), 2: (0, 0), 3: (0, 0)}


@pytest.mark.parametrize("n", [0, 1, rans.LANES, 3 * rans.LANES + 17])
def test_blocks_of_ids_survive_coding(n):
    ids = np.random.default_rng(n).zipf(1.3, n).clip(0, 50_000).astype(np.uint32)
    table = rans.Table(rans.scaled(np.bincount(ids, minlength=1)))
    block = rans.encode(ids, table)
    assert (rans.decode(block, table) == ids).all()
    if n > 10_000:
        assert len(block) < 2 * n + 8 * rans.LANES
    if n:
        with pytest.raises(ValueError):
            rans.decode(b"\1\0\0\0" + b"\7" + block[5:], table)


def test_token_files_hold_every_document_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 50)
    pick = random.Random(6)
    odd = ["", " ", "a  b", "a   b \n c", "x\n\n  y", "tab\t z", "  q   r", "it's  's", "end ", "123 456", None]
    rows = [(i, pick.choice(odd) if i % 2 else " ".join(pick.choices(["mill", "river", "Ünder", "9"], k=30))) for i in range(80)]
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER)
    docs = spark.createDataFrame(pick.sample(rows, 80), "doc_id long, text string").withColumn("start", F.lit("clash"))
    token_files.write_tokens(docs, str(tmp_path / "set"), tokenizer)
    found = {r.doc_id: tuple(r)[1:] for r in token_files.token_index(spark, str(tmp_path / "set")).collect()}
    plain, at = Tokenizer.from_file(tokenizer), 0
    for i, text in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, token_files.END_ID], "<u4")
        assert found[i] == (at, len(ids), zlib.crc32(ids.tobytes())), repr(text)
        at += len(ids)
    assert token_files.tokenised_documents(docs.limit(0), tokenizer).count() == 0
