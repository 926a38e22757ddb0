"""Ranked documents against scores computed one by one."""

import math
import random
import re

import pytest

from shopflow.llm import ranked_search
from shopflow.llm.ranked_search import ranked_documents

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in _TERM.findall(text or "")]


def plain_ranking(docs, items, best):
    words = [(d, terms_of(t)) for d, t in docs]
    n_docs, total = sum(bool(w) for _, w in words), sum(len(w) for _, w in words)
    out = []
    for item_id in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item_id for t in terms_of(text)}
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in w for _, w in words) + 1))) for t in wanted}
        scores = []
        for doc_id, w in words:
            m = 100 - 50 + (50 * len(w) * n_docs) // max(1, total)
            score = sum(weight[t] * ((10**9 * w.count(t)) // (1000 * w.count(t) + 20 * m)) for t in wanted if t in w)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("pairs", [ranked_search.BUCKET_PAIRS, 60])
def test_ranking_equals_plain_scores(spark, monkeypatch, pairs):
    monkeypatch.setattr(ranked_search, "BUCKET_PAIRS", pairs)
    pick = random.Random(7)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "Ab", "aB", "x-y", "1.5", "_", "\n", "  "]
    common = [1 / (1 + i % 60) for i in range(len(words))]
    text = lambda most: " ".join(pick.choices(words, common, k=pick.randint(0, most)))
    docs = [(i, text(80)) for i in range(300)] + [(i, "w9 w9 same text") for i in range(1000, 1080)]
    docs += [(400, None), (401, ""), (None, "w1 w50"), (402, "w3 " * 5000), (7, "w50 w51"), (7, "w50 w51")]
    items = [(i, text(30)) for i in range(20)] + [(50, None), (51, ""), (52, "w9"), (52, "w8"), (None, "w7 w7"), (53, "unheard")]
    found = ranked_documents(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "5 as n", "'a' as rank").repartition(3),
        spark.createDataFrame(items * 2, "item_id long, text string"), 20,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(docs, items, 20)


def test_items_of_several_passes(spark, monkeypatch):
    docs, items = [(1, "a b c"), (2, "b c d"), (3, "e")], [(i, t) for i, t in enumerate("abcdef")]
    monkeypatch.setattr(ranked_search, "PASS_TERMS", 2)
    found = ranked_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(docs, items, 50)


def test_empty_tables_rank_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert ranked_documents(docs, items.limit(0)).count() == 0
    assert ranked_documents(docs.limit(0), items).count() == 0
