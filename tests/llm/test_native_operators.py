"""Mixing and fingerprints, which run as SQL functions only, and the whole pipeline on small rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopflow.llm import fingerprints, mixing
from shopflow.llm.mixing import mix_plan, mixed, permuted, round_keys, target_words


def expected_targets(sizes):
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes))}
    found, left, total = {}, dict(sizes), 1.5 * sum(sizes.values())
    while left:
        level = (total - sum(found.values())) / sum(weights[s] for s in left)
        full = {s for s in left if weights[s] * level > 2 * sizes[s]}
        if not full:
            return found | {s: weights[s] * level for s in left}
        found |= {s: 2.0 * sizes[s] for s in full}
        left = {s: n for s, n in left.items() if s not in full}
    return found


@pytest.mark.parametrize("seed", range(3))
def test_targets_share_what_full_sources_leave(spark, seed):
    pick = random.Random(seed)
    sizes = {f"s{i:02}": pick.choice([0, 3, 100, pick.randint(1, 9000)]) for i in range(12)}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in target_words(rows).collect()}
    assert found == pytest.approx(expected_targets(sizes))


def test_permutations_reach_every_index_once(spark):
    for n in (1, 2, 37, 256):
        row = spark.range(n).withColumn("n", F.lit(n).cast("long"))
        found = row.select(permuted(F.col("id"), F.col("n"), round_keys(F.col("n"), F.lit("seed")))).collect()
        assert sorted(r[0] for r in found) == list(range(n))


def test_the_mix_meets_its_targets_and_holds_whole_words(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 16)
    monkeypatch.setattr(mixing, "RUN_BLOCKS", 8)
    pick = random.Random(2)
    rows = [(i, " \n" * (i % 2) + "  ".join(f"w{i}_{j}" for j in range(pick.randint(0, 90))), pick.choice(["a", "a", "a", "b", None]), i) for i in range(150)]
    rows += [rows[7], rows[7], (None, "no id", "b", 1), (None, "no id", "b", 1), (200, None, "c", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    plan = mix_plan(docs).collect()
    assert len(plan) == len(rows)
    assert all(r.taken <= 2 * r.size for r in plan)
    for source in {r.source for r in plan if r.target}:
        own = [r for r in plan if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 16
    assert sorted(map(str, plan)) == sorted(map(str, mix_plan(docs.repartition(5)).collect()))
    out = mixed(docs)
    assert out.columns == docs.columns
    texts = [r.text for r in out.collect()]
    assert sum(len(t.split()) for t in texts) == sum(r.taken for r in plan)
    assert {w for t in texts for w in t.split()} <= {w for r in rows for w in (r[1] or "").split()}
    assert mixed(docs.limit(0)).count() == 0


def test_fingerprints_follow_the_weighted_votes(spark):
    docs = spark.createDataFrame([(1, "alpha be alpha\tgammas"), (2, " alpha  be alpha gammas\n"), (3, None), (4, "")], "doc_id long, text string")
    found = {r.doc_id: r.fingerprint for r in fingerprints.fingerprinted(docs, "text", "doc_id").collect()}
    words = spark.createDataFrame([("alpha", 10), ("be", 2), ("gammas", 6)], "w string, votes int")
    hashes = [(r[0] % 2**64, r[1]) for r in words.select(F.xxhash64("w"), "votes").collect()]
    expected = sum(1 << b for b in range(64) if 2 * sum(v for h, v in hashes if h >> b & 1) > 18)
    assert found[1] % 2**64 == expected
    assert (found[2], found[3], found[4]) == (found[1], 0, 0)


def test_block_tables_find_all_close_fingerprints(spark):
    pick = random.Random(8)
    centre = pick.getrandbits(64)
    values = [centre ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 6))) for _ in range(80)]
    signed = [v - 2**64 if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in [*signed, signed[0], None]], "fingerprint long")
    found = {(r["query"], r.found): r.distance for r in fingerprints.within_radius(prints, prints).collect()}
    assert found == {(a, b): d for a in signed for b in signed if (d := ((a ^ b) % 2**64).bit_count()) <= 3}


def test_edits_take_the_next_documents_start(spark, tmp_path):
    rows = [(i * 7 % 40, f"{'é' * (i % 5)}text number {i} " * (i % 6)) for i in range(40)] + [(100, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in fingerprints.edit_report(spark, str(tmp_path)).collect()}
    order = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(found) == len(rows)
    for n, (i, text) in enumerate(order):
        cut, following = len(text) // 3, order[(n + 1) % len(order)]
        edited = text[: len(text) - cut] + following[1][:cut]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        a, b = int(found[i].fingerprint, 16), int(found[following[0]].fingerprint, 16)
        assert found[i].near_next == 1 - (a ^ b).bit_count() / 64


def test_the_report_counts_close_documents(spark, tmp_path):
    pick = random.Random(11)
    rows = [(i, " ".join(f"word{pick.randint(0, 400)}" for _ in range(300))) for i in range(120)]
    rows += [(150, rows[50][1]), (151, rows[50][1]), (152, rows[50][1] + " a"), (200, None), (201, ""), (None, "no id")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = fingerprints.edit_report(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    prints = [int(r.fingerprint, 16) for r in found]
    for r in found:
        close = sum((int(r.fingerprint, 16) ^ p).bit_count() <= 3 for p in prints) - 1
        assert r.n_close == (close if r.doc_id is not None and r.doc_id % 50 == 0 else None)
    assert {r.doc_id: r.n_close for r in found}[50] >= 3


def test_each_stage_keeps_the_columns_and_clean_documents(spark, tmp_path):
    pick = random.Random(9)
    passage = " ".join(f"exam{i}" for i in range(30))
    text = lambda: " ".join(f"w{pick.randint(0, 5000)}" for _ in range(40))
    rows = [(i, text(), "en", "a", 1) for i in range(30)]
    rows += [(30, rows[4][1], "en", "a", 1), (31, f"{text()} {passage}", "en", "a", 1), (32, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(i, i % 2) for i in range(0, 6)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES:
        path = f"{tmp_path}/{len(kept)}"
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        if len(kept) < len(corpus_pipeline.STAGES):
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert kept[0] == set(range(33))
    assert kept[1] == set(range(33)) - {30}
    assert kept[2] == set(range(33)) - {30, 31}
    assert kept[3] == kept[4] <= kept[2]
