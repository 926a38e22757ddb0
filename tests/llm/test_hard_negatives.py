"""Hard negatives against all scores computed one by one."""

import math
import random

import pytest
from pyspark.sql import functions as F

from shopflow.llm import hard_negatives as hn


def plain(rows, is_anchor):
    usable = [
        (n, i, lab, [math.floor(256 * x) for x in v])
        for n, (i, v, lab) in enumerate(rows)
        if None not in (i, v, lab) and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for n, i, lab, v in usable:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), j, m, other) for m, j, other, w in usable if m != n)
        for p, j, *_ in [s for s in scored if s[3] == lab][:5]:
            fit = [(s, k) for s, k, _, other in scored if other != lab and -30 * p <= -100 * s <= -90 * p]
            out += [(i, j, rank, k, -p, -s) for rank, (s, k) in enumerate(fit[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize(("block", "group", "size"), [(25_000, 20_000, 1.0), (40, 7, 1.0), (100, 20_000, 3000.0)])
def test_negatives_equal_plain_search(spark, monkeypatch, block, group, size):
    monkeypatch.setattr(hn, "BLOCK_ROWS", block)
    monkeypatch.setattr(hn, "GROUP_ROWS", group)
    monkeypatch.setattr(hn, "FIRST_BLOCKS", 2)
    monkeypatch.setattr(hn, "CELLS", 3000)
    pick = random.Random(block)
    hubs = [[pick.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    near = lambda: [size * (x + pick.gauss(0, 0.4)) for x in pick.choice(hubs)]
    rows = [(i, near(), pick.randint(0, 3)) for i in range(300)]
    rows += [(i, rows[3][1], 1) for i in range(300, 380)]
    rows += [(500, None, 1), (510, [1.0, None], 1), (520, [math.nan] * 6, 1), (530, [math.inf] * 6, 2), (540, near(), None)]
    rows += [(None, near(), 2), (550, [], 1), (560, [0.5, 0.5], 2), (570, [0.0] * 6, 1), (20, near(), 1), (30, *rows[30][1:])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("row", F.lit("x"))
    exact = [(r.vec_id, r.embedding, r.label) for r in vectors.collect()]
    found = hn.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == plain(exact, lambda i: i % 10 == 0)


def test_without_anchors_or_rows_nothing_is_found(spark):
    vectors = spark.createDataFrame([(1, [1.0], 1)], "vec_id long, embedding array<float>, label int")
    assert hn.hard_negatives(vectors, F.lit(False)).count() == 0
    assert hn.hard_negatives(vectors, F.lit(True)).count() == 0
    assert hn.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
