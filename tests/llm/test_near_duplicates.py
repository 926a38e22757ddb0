"""Fingerprints, Golay keys and groups against plain comparisons."""

import random

import numpy as np
from xxhash import xxh64_intdigest

from shopflow.llm import golay, near_duplicates
from shopflow.llm.near_duplicates import components, fingerprint, linked, near_duplicate_groups


def test_values_one_bit_apart_share_a_codeword():
    values = np.arange(1 << 16)
    nearest = golay.codewords(values)[:, :1]
    for bit in range(16):
        assert (golay.codewords(values ^ (1 << bit)) == nearest).any(axis=1).all()


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "the Cat sat on the mat the cat sat".split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).lower(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(" ".join(words).encode()) % 2**64 == expected
    assert fingerprint(b" \n") == 0


def groups_of(values, bits=3):
    found = []
    for v in values:
        near = [g for g in found if any((v ^ w).bit_count() <= bits for w in g)]
        found = [g for g in found if g not in near] + [set().union({v}, *near)]
    return {frozenset(g) for g in found}


def test_all_links_are_found_also_in_large_buckets(spark, monkeypatch):
    pick = random.Random(1)
    centre = pick.getrandbits(63)
    values = {centre ^ sum(1 << b for b in pick.sample(range(63), pick.randint(1, 5))) for _ in range(150)}
    values |= {pick.getrandbits(63) for _ in range(50)}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for bucket in (2000, 7):
        monkeypatch.setattr(near_duplicates, "BUCKET", bucket)
        tied = {}
        for r in components(linked(prints)).collect():
            tied.setdefault(r.component, set()).add(r.node)
        assert {frozenset(g) for g in tied.values()} == {g for g in groups_of(values) if len(g) > 1}


def test_chains_are_followed_to_their_end(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text, "a"), (3, text + " more", "b"), (3, text + " more", "b"), (9, "quite another text", "c"), (None, None, None), (8, "", "d"), (7, " ", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    named = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert named == {5: 3, 3: 3, 9: 9, None: 7, 8: 7, 7: 7}
    stay = near_duplicates.without_near_duplicates(docs)
    assert stay.columns == docs.columns
    # The row without an id is blank like 7 and 8.
    assert sorted(r.doc_id for r in stay.collect()) == [3, 7, 9]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_rows_with_shared_or_missing_ids_keep_every_unique_text(spark):
    pick = random.Random(8)
    texts = [" ".join(pick.choices("abcdefghijklmnop", k=200)) for _ in range(6)]
    rows = [(1, texts[0], 0), (1, texts[1], 1), (None, texts[2], 2), (None, texts[3], 3), (None, texts[3], 4), (2, texts[1], 5), (3, texts[4], 6), (3, texts[4], 7), (None, texts[5], 8), (4, texts[5], 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, nth int")
    stay = near_duplicates.without_near_duplicates(docs)
    assert stay.columns == docs.columns
    found = stay.collect()
    assert sorted(r.text for r in found) == sorted(texts)
    assert sorted(str(r.doc_id) for r in found) == ["1", "1", "3", "4", "None", "None"]


def test_no_table_of_keys_is_broadcast(spark):
    prints = spark.createDataFrame([(v,) for v in range(50)], "fingerprint long")
    assert "Broadcast" not in linked(prints)._jdf.queryExecution().executedPlan().toString()
