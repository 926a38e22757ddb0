"""Repeated passages against plain comparisons of all windows."""

import random

import pytest

from shopflow.llm import repeats
from shopflow.llm.repeated_bytes import without_repeated_bytes
from shopflow.llm.repeated_words import without_repeated_words


def texts(units, joiner, seed):
    """Random texts that share passages, repeat themselves and come in copies."""
    pick = random.Random(seed)
    shared = [joiner.join(pick.choices(units, k=pick.randint(5, 40))) for _ in range(6)]
    found = [joiner.join(pick.choice([*shared, *units]) for _ in range(pick.randint(0, 14))) for _ in range(60)]
    return [*found, found[3], found[3], shared[0] * 3, joiner.join(["a"] * 50), joiner.join(["a"] * 70), "", None]


def brute_force(rows, split, join, width, earlier_only):
    places = {}
    cut = [(key, split(text)) for key, text in rows]
    for n, (key, units) in enumerate(cut):
        for i in range(len(units) - width + 1):
            places.setdefault(tuple(units[i : i + width]), []).append((key, n, i))
    out = []
    for n, (key, units) in enumerate(cut):
        gone = set()
        for i in range(len(units) - width + 1):
            found = places[tuple(units[i : i + width])]
            if any(k < key for k, _, _ in found) if earlier_only else len(found) > 1:
                gone.update(range(i, i + width))
        out.append((key, len(units), join(u for i, u in enumerate(units) if i not in gone)))
    return sorted(out)


@pytest.fixture(params=[0.02, 1.0], ids=["no common anchors", "common anchors"], autouse=True)
def sampled(request, monkeypatch):
    monkeypatch.setattr(repeats, "SAMPLE", request.param)


@pytest.mark.parametrize("seed", range(2))
def test_words_of_earlier_documents_go(spark, seed):
    rows = list(enumerate(texts(list("abcdefé"), " ", seed)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = without_repeated_words(docs, width=8).select("doc_id", "n_words", "kept").collect()
    expected = brute_force(rows, lambda t: (t or "").split(), " ".join, 8, earlier_only=True)
    assert sorted(map(tuple, found)) == expected


@pytest.mark.parametrize("seed", range(2))
def test_bytes_found_anywhere_else_go(spark, seed):
    rows = list(enumerate(texts(list("abé"), "", seed)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = without_repeated_bytes(docs, width=12).select("doc_id", "n_bytes", "kept").collect()
    expected = brute_force(rows, lambda t: (t or "").encode(), bytes, 12, earlier_only=False)
    assert sorted((a, b, bytes(c)) for a, b, c in found) == expected


def test_repeated_rows_and_missing_ids(spark):
    long = " ".join("abcdefghij")
    rows = [(1, long, "x"), (1, long, "x"), (None, long, "y"), (2, None, None), (3, "short", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    words = {(r.doc_id, r.n_words, r.kept) for r in without_repeated_words(docs, width=5).collect()}
    assert words == {(1, 10, long), (None, 10, ""), (2, 0, ""), (3, 1, "short")}
    kept = sorted(bytes(r.kept) for r in without_repeated_bytes(docs, width=10).collect())
    assert kept == [b"", b"", b"", b"", b"short"]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeated_words(docs).count() == 0
    assert without_repeated_bytes(docs).count() == 0
