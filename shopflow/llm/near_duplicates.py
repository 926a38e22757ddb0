"""Group near-duplicate documents by SimHash fingerprints and Golay-code keys.

The fingerprint of a text has the bits set that are set in over half of the hashes of its
shingles. Its four 16-bit segments can't all hold one of three errors, and a segment without
errors is always followed, going round, by one with at most one error, for at least one
choice of the two. So each fingerprint is filed under four keys (a segment, and the nearest
Golay codeword of the next one) and looked up with the at most six codewords near that next
segment. Fingerprints that meet under a key are compared, and linked ones form groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopflow.llm import golay, texts
from shopflow.operators.lineage import durable
from shopflow.operators.skew import key_salts, salted_join

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
#: Keys and links are many times more than their stored source suggests, so Spark's size
#: estimates would have it broadcast tables that the driver can't hold.
JOIN = "merge"
#: Fingerprints under one key that are compared by one task; larger keys are cut into squares.
BUCKET = 2000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(content: bytes) -> int:
    """Majority of the shingles' hashes, bit by bit; 0 without words."""
    words = content.translate(_LOWER).split()
    if not words:
        return 0
    size = min(SHINGLE_WORDS, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    total, votes = 0, np.zeros(64, np.int64)
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), "<u8")
    for at in range(0, len(hashes), 100_000):
        some = hashes[at : at + 100_000]
        votes += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(some)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def fingerprinted(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id, fingerprint and content (a hash of the text) of every row."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = [fingerprint(t) for t in texts.raw(batch.column(1))]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64()), batch.column(2)], ["doc_id", "fingerprint", "content"])

    rows = docs.select(F.col(doc_id).cast("long"), text, _content(text).alias("content"))
    return rows.mapInArrow(texts.per_batch(work), "doc_id long, fingerprint long, content long")


def _content(text: str) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _keys(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Every fingerprint under its keys: filed once for each segment, looked up under all near codewords."""
    prints = batch.column("fingerprint").to_numpy()
    segments = [(prints >> (16 * i)) & 0xFFFF for i in range(4)]
    found = []
    for i in range(4):
        codes = golay.codewords(segments[(i + 1) % 4])
        keys = (segments[i][:, None] << 12 | codes) << 2 | i
        repeated = np.zeros(codes.shape, bool)
        repeated[:, 1:] = codes[:, 1:] == codes[:, :1]
        row, column = np.nonzero(~repeated)
        found += [(keys[:, 0], prints, np.zeros(len(prints), bool)), (keys[row, column], prints[row], np.ones(len(row), bool))]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["key", "fingerprint", "seeks"])


def _links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints that meet under a key, leaving out those that close a ring within the task."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := above.setdefault(x, x)) != x:
            above[x] = x = above[up]
        return x

    for batch in batches:
        links = []
        for filed, seeking in zip(batch.column("filed"), batch.column("seeking"), strict=True):
            a, b = filed.values.to_numpy(), seeking.values.to_numpy()
            near = np.bitwise_count((a[:, None] ^ b).view(np.uint64)) <= MOST_BITS
            near &= a[:, None] != b
            for x, y in zip(*(side[at].tolist() for side, at in zip((a, b), np.nonzero(near), strict=True)), strict=True):
                if (p := top(x)) != (q := top(y)):
                    above[max(p, q)] = min(p, q)
                    links.append((x, y))
        columns = list(zip(*links, strict=True)) or [[], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])


def linked(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most MOST_BITS bits apart."""
    keys = prints.select("fingerprint").distinct().mapInArrow(texts.per_batch(_keys), "key long, fingerprint long, seeks boolean")
    seeks = F.col("seeks").cast("long")
    sizes = keys.groupBy("key").agg(F.sum(1 - seeks).alias("filed"), F.sum(seeks).alias("seeking"))
    squares = lambda n: F.ceil(F.col(n) / BUCKET)
    shared = sizes.where("filed > 0 and seeking > 1").select("key", squares("filed").alias("rows"), squares("seeking").alias("columns"))
    # A filed fingerprint goes to every column of its row of squares, a seeking one to every row of its column.
    own = lambda n: F.pmod(F.xxhash64("fingerprint"), F.col(n))
    every = lambda n: F.explode(F.expr(f"sequence(0, {n} - 1)"))
    met = keys.join(shared.hint(JOIN), "key")
    filed = met.where("not seeks").select("key", own("rows").alias("r"), every("columns").alias("c"), "fingerprint", "seeks")
    seeking = met.where("seeks").select("key", every("rows").alias("r"), own("columns").alias("c"), "fingerprint", "seeks")
    one = lambda side: F.collect_list(F.when(side, F.col("fingerprint")))
    buckets = filed.union(seeking).groupBy("key", "r", "c").agg(one(~F.col("seeks")).alias("filed"), one(F.col("seeks")).alias("seeking"))
    return buckets.where("size(filed) > 0 and size(seeking) > 0").select("filed", "seeking").mapInArrow(_links, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): node, component (its smallest node).

    Large and small stars alternate: neighbours above a node, then those below it, are tied
    to the node's smallest neighbour, until nothing changes. Each round is stored.
    """

    def star(links: DataFrame, above: bool) -> DataFrame:
        both = links.union(links.select("b", "a")) if above else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        tied = both.join(least.hint(JOIN), "a")
        rows = tied.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if above else tied.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        return rows.where("a <> b").distinct()

    links, seen = durable(links.where("a <> b").distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        links, seen = durable(star(star(links, True), False), "links"), state


def _grouped(prints: DataFrame) -> DataFrame:
    """Per fingerprint: its component and the first row that has it (by id, rows without one last)."""
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content")
    first = prints.groupBy("fingerprint").agg(F.min(row).alias("first"))
    groups = components(linked(prints)).withColumnRenamed("node", "fingerprint")
    return first.join(groups.hint(JOIN), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id, fingerprint and component_id (the smallest id in the group) of every row.

    Texts without words (empty, blank or NULL) have fingerprint 0 and are linked like any other.
    Rows without an id are grouped but never name a group.
    """
    prints = durable(fingerprinted(docs, text, doc_id), "fingerprints")
    known = _grouped(prints)
    least = known.groupBy("component").agg(F.min("first").doc_id.alias("component_id"))
    named = known.join(least.hint(JOIN), "component").select("fingerprint", "component_id")
    return salted_join(prints, named.hint(JOIN), "fingerprint", "inner", key_salts(prints, "fingerprint", least_rows=100)).select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, location: str) -> DataFrame:
    """Per document: its fingerprint in hex and the smallest id in its group of near duplicates."""
    groups = near_duplicate_groups(texts.table(spark, location, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, with its columns unchanged: the one with the smallest id.

    Rows that share an id, or have none, are documents of their own: one stays unless its text
    has a near duplicate elsewhere.
    """
    known = _grouped(durable(fingerprinted(docs), "fingerprints"))
    stays = known.groupBy("component").agg(F.min("first").alias("first")).select("first.doc_id", "first.content")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), _content("text").alias("text_hash"))
    found = rows.join(stays.hint(JOIN), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("text_hash") == F.col("content")), "left_semi")
    nth = F.row_number().over(W.partitionBy("id", "text_hash").orderBy("id"))
    return found.withColumn("nth", nth).where("nth = 1").select("row.*")
