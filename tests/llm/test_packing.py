"""Packed sequences hold every token once, without gaps and with little waste."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm import packing, tokens


def test_pieces_go_where_the_squares_become_smallest():
    pick = random.Random(1)
    packer, used = packing.Packer(20), {}
    for _ in range(2000):
        length = pick.randint(1, 20)

        def squares(number):
            after = used | {number: used.get(number, 0) + length}
            gaps = np.bincount([20 - n for n in after.values()], minlength=21)
            return int((gaps[1:] ** 2).sum())

        ways = {n: squares(n) for n in [*(k for k, v in used.items() if v + length <= 20), packer.sequences]}
        number, offset = packer.place(length)
        assert ways[number] == min(ways.values())
        assert offset == used.get(number, 0)
        used[number] = offset + length
        if len(used) > 60:
            packer, used = packing.Packer(20), {}


def test_every_token_is_packed_once(spark):
    pick = random.Random(2)
    rows = [(i % 90, " ".join(pick.choices(["mill", "river", "Ünder", "9"], k=pick.randint(0, 70))), "x") for i in range(300)]
    rows += [(None, "no id", "y"), (None, "no id", "y"), (400, None, None), (401, "", None), (402, "long " * 3000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string")
    path = tokens.tokenizer_path()
    found = packing.packed(docs, path, 64, 7).cache()
    plain = Tokenizer.from_file(path)
    want = sorted((d or -1, *plain.encode(t or "", add_special_tokens=False).ids, 7) for d, t, _ in rows)
    whole, last = [], {}
    for r in sorted(found.collect(), key=lambda r: (r.doc_id or -1, r.start)):
        assert r.length <= 64 and 4 * r.length == len(r.ids)
        if r.start:
            assert r.length == 64
    for r in packing.sequences(found).collect():
        assert r.length == len(r.ids) // 4 <= 64
        at = 0
        for d in r.documents:
            assert d.offset == at
            at += d.length
            last.setdefault((d.doc_id or -1, d.piece), []).append(np.frombuffer(r.ids, "<u4")[d.offset : at].tolist())
    # Pieces of rows that share an id can't be told apart, so documents of one piece are compared.
    for (doc_id, piece), ids in last.items():
        if piece == 0 and (doc_id, 1) not in last:
            whole += [(doc_id, *i) for i in ids]
    several = {d for d, p in last if p}
    assert sorted(whole) == [w for w in want if w[0] not in several]
    assert found.agg(F.sum("length")).first()[0] == sum(len(w) - 1 for w in want)
    long = [i for p in range(len(want)) for i in last.get((402, p), [[]])[0]]
    assert (402, *long) in want
    total = sum(len(w) - 1 for w in want)
    assert found.select("sequence_id").distinct().count() <= 1.03 * total / 64 + 2
    assert packing.packed(docs.limit(0), path).count() == 0
    found.unpersist()


def test_ids_equal_the_tokenizers_own():
    pick = random.Random(3)
    path = tokens.tokenizer_path()
    plain, encode = Tokenizer.from_file(path), tokens.Encoder(path)
    some = ["a", "B", "é", "ñ", "×", "5", "9", ",", "'", "'s", "'ll", " ", "  ", "\n", "\n\n", "\t", " ", " ", "中", "’"]
    some += ["<|endoftext|>", "xxx", "!?", "\r", "½", "²", "_", "\x85", "ſ", "🙂", "\x1c"]
    rows = ["".join(pick.choices(some, k=pick.randint(0, 14))) for _ in range(5000)]
    got = encode([r.encode() for r in rows])
    for text, ids in zip(rows, got, strict=True):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_an_encoder_that_forgets_stays_right(monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_PIECES", 5)
    monkeypatch.setattr(tokens, "RUN_BYTES", 20)
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER)
    rows = [f"words {i} and more of {i * i}" for i in range(60)] * 2
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(rows, add_special_tokens=False)]
    assert [i.tolist() for i in tokens.Encoder(path)([r.encode() for r in rows])] == want
