"""SimHash fingerprints of documents, and the search for close ones.

Every word of a text votes with its length on the 64 signed bits of its hash, so
short everyday words count little; a fingerprint has the bits that won. Two counters
share each 64-bit sum, which halves the aggregation. A search cuts fingerprints into
blocks: within a Hamming radius of r, at least two of r + 2 blocks are equal, so a table
for each pair of blocks, keyed by the two, finds every neighbour.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopflow.llm import texts
from shopflow.operators.lineage import durable

BITS = 64
RADIUS = 3
#: A word's vote grows with its length up to this; 2 GB of text then still fits a 32-bit counter.
LONGEST_VOTE = 16
#: The report searches close documents for the ids that this divides.
SEARCHED_ID = 50

_SPACES = r"[\x20\x09-\x0D]++"
_PAIR = (1 << 32) | 1


def _votes(word: str) -> list[Column]:
    """Sums over the words of one text: all votes, and those for bits i and i + 32 in one value each."""
    weight = F.least(F.length(word), F.lit(LONGEST_VOTE)).cast("long")
    name = F.xxhash64(word)
    pairs = [F.sum(weight * F.shiftrightunsigned(name, i).bitwiseAND(_PAIR)).alias(f"v{i}") for i in range(32)]
    return [F.sum(weight).alias("votes"), *pairs]


def _winners() -> Column:
    """The fingerprint from the sums of _votes; no votes give zero."""
    half = F.coalesce("votes", F.lit(0))
    bits = []
    for i in range(32):
        low, high = F.col(f"v{i}").bitwiseAND((1 << 32) - 1), F.shiftrightunsigned(f"v{i}", 32)
        bits += [F.when(2 * low > half, 1 << i).otherwise(0), F.when(2 * high > half, F.shiftleft(F.lit(1).cast("long"), i + 32)).otherwise(0)]
    return reduce(Column.bitwiseOR, [b.cast("long") for b in bits])


def fingerprinted(docs: DataFrame, text: str = "text", *keys: str) -> DataFrame:
    """One row for each distinct keys, with the fingerprint (long) of its text's words.

    Texts without a word (empty, blank or NULL) get 0; the texts of rows with equal
    keys are taken as one.
    """
    word = F.explode_outer(F.split(text, _SPACES)).alias("word")
    words = docs.select(*keys, word).withColumn("word", F.coalesce("word", F.lit("")))
    return words.groupBy(*keys).agg(*_votes("word")).select(*keys, _winners().alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of distinct fingerprints at most radius bits apart: query, found, distance.

    Both inputs have a column fingerprint; NULL and repeated ones are passed over, and a
    fingerprint finds itself. Equal documents thus never multiply the pairs.
    """
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def tables(side: DataFrame, name: str) -> DataFrame:
        value = F.col("fingerprint")
        keys = [
            F.struct(F.lit(n).alias("table"), value.bitwiseAND(F.lit(a).bitwiseOR(F.lit(b))).alias("blocks"))
            for n, (a, b) in enumerate(combinations(signed, 2))
        ]
        distinct = side.select("fingerprint").where("fingerprint is not null").distinct()
        return distinct.select(value.alias(name), F.explode(F.array(*keys)).alias("key"))

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("found")))
    pairs = tables(queries, "query").join(tables(fingerprints, "found"), "key").where(distance <= radius)
    return pairs.select("query", "found", distance.alias("distance")).distinct()


def close_counts(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For each distinct fingerprint of queries (query), how many rows of fingerprints are at most radius bits away (n_close)."""
    rows = fingerprints.groupBy(F.col("fingerprint").alias("found")).agg(F.count("*").alias("n"))
    return within_radius(queries, fingerprints, radius).join(rows, "found").groupBy("query").agg(F.sum("n").alias("n_close"))


def _cut_points(docs: DataFrame, doc_id: str) -> list:
    """Ids that cut the documents into one slice per shuffle partition; the last is the largest."""
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = docs.agg(F.percentile_approx(doc_id, [(i + 1) / n for i in range(n)], 100 * n)).first()[0]
    return sorted(set(points or []))


def edit_report(spark: SparkSession, location: str) -> DataFrame:
    """How far a document's fingerprint moves when the last third of its text is replaced.

    The replacement is the start of the next document by descending id (after the last,
    the first). Documents are cut into slices by id; each slice's largest is also sent to
    the slice above as the guest that follows its last document.

    For every SEARCHED_ID-th id, n_close is the number of other documents whose fingerprint
    is within RADIUS bits; for the others it is NULL.
    """
    docs = texts.table(spark, location, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    points = F.array(*map(F.lit, _cut_points(docs, "doc_id") or [0]))
    below = F.size(F.filter(points, lambda p: p < F.col("doc_id")))
    above = F.when(F.array_contains(points, F.col("doc_id")), (below + 1) % F.size(points))
    slices = F.array(F.struct(below.alias("slice"), F.lit(0).alias("guest")), F.struct(above.alias("slice"), F.lit(1).alias("guest")))
    order = W.partitionBy("slice").orderBy("guest", F.desc("doc_id"))
    need = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - need), F.substring("next", F.lit(1), need))
    both = (
        docs.select("*", F.inline(slices))
        .where("slice is not null")
        .select("slice", "guest", "doc_id", "text", F.row_number().over(order).alias("nth"), F.lead("text", 1, "").over(order).alias("next"))
        .withColumn("edited", edited)
        .select(
            "slice", "guest", "nth", "doc_id", F.length("text").cast("long").alias("n_chars"), texts.hex_digest("edited").alias("edited_sha256"),
            F.posexplode(F.array("text", "edited")).alias("which", "text"),
        )
    )
    keys = ["slice", "guest", "nth", "doc_id", "n_chars", "edited_sha256"]
    prints = fingerprinted(both, "text", *keys, "which")
    one = lambda n: F.max(F.when(F.col("which") == n, F.col("fingerprint")))
    paired = prints.groupBy(*keys).agg(one(0).alias("own"), one(1).alias("changed"))
    following = paired.withColumn("following", F.lead("own").over(W.partitionBy("slice").orderBy("nth")))
    digits = lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))
    moved = following.where("guest = 0").select("doc_id", "n_chars", "edited_sha256", "own", "changed", "following")
    # Stored, as the search reads the fingerprints several times.
    moved = durable(moved, "fingerprints")
    searched = F.coalesce(F.col("doc_id") % SEARCHED_ID == 0, F.lit(False))
    prints = moved.select("doc_id", F.col("own").alias("fingerprint"))
    close = close_counts(prints.where(searched), prints)
    rest = moved.where(~searched).withColumn("n_close", F.lit(None).cast("long"))
    found = moved.where(searched).join(close, F.col("own") == F.col("query"), "left").drop("query").withColumn("n_close", F.col("n_close") - 1)
    return rest.unionByName(found).select(
        "doc_id", "n_chars", "edited_sha256",
        digits("own").alias("fingerprint"), digits("changed").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
        "n_close",
    )
