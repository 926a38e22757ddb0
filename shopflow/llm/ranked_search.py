"""Rank documents for each item of a small query set by the words they share.

A document is a vector with one impact per term, an item one with a weight per term, and a score
is their inner product. Each task sorts its documents' vectors by length and reads them in
buckets, longest first, while keeping every item's best documents so far. An item skips a bucket
if the Cauchy-Schwarz bound on its scores there is too low. Inside a bucket, an item's heaviest
terms are summed and the others bounded, by their greatest impacts in the bucket and by
Cauchy-Schwarz; only documents whose bound reaches the item's best are scored, exactly in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopflow.llm import texts
from shopflow.llm.best import Best
from shopflow.operators.lineage import durable

BEST = 50
#: Terms of items that one pass over the documents takes, counted once for each item.
PASS_TERMS = 2_000_000
#: Pairs of an item and a document that one bucket bounds at once.
BUCKET_PAIRS = 400_000
#: Part of an item's length that its terms outside the heaviest ones may hold.
REST = 0.3
#: Bounds are computed in doubles; this covers their rounding.
SLACK = 1 + 1e-9

_COUNTS = "doc_id long, n long, terms array<int>, counts array<int>"
_FOUND = "item int, doc_id long, score long"


def _runs(column: pa.Array, size: int = 4_000_000) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a column, in plain words, in runs of about size bytes with their first row."""
    first, run, held = 0, [], 0
    for i, content in enumerate(texts.raw(column)):
        run.append(content.translate(texts.PLAIN_WORDS))
        held += len(content)
        if held >= size:
            yield first, run
            first, run, held = i + 1, [], 0
    if run:
        yield first, run


def _counted(run: list[bytes], terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and (text, term, occurrences) of the given terms in ascending order."""
    joined = b" ".join(run)
    ends = np.cumsum([len(t) + 1 for t in run])
    blank = np.frombuffer(joined, np.uint8) == 32
    edges = np.flatnonzero(np.concatenate(([True], blank[1:] != blank[:-1], [True]))) if len(blank) else np.zeros(1, np.int64)
    starts = edges[:-1]
    words = np.bincount(np.searchsorted(ends, starts[~blank[starts]], "right"), minlength=len(run))
    pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(joined)])
    found = pc.index_in(pieces, terms)
    hits = np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False))
    keys = np.searchsorted(ends, starts[hits], "right") * np.int64(max(1, len(terms))) + found.drop_null().to_numpy()
    keys, counts = np.unique(keys, return_counts=True)
    return words, *np.divmod(keys, max(1, len(terms))), counts


def term_counts(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """Per document: doc_id, n (all its words, repeats too), and which terms occur in it how often."""
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(known.value, pa.binary())
        for batch in batches:
            for first, run in _runs(batch.column(1)):
                words, text, term, counts = _counted(run, vocabulary)
                offsets = pa.array(np.searchsorted(text, np.arange(len(run) + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (term, counts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(run)), pa.array(words.astype(np.int64)), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(work, _COUNTS)


class Items:
    """Items as sparse vectors: terms and weights of each, heaviest first, and the heaviest ones by term."""

    def __init__(self, terms: list[np.ndarray], weights: np.ndarray):
        self.n, self.width = len(terms), len(weights)
        sorted_terms = [t[np.argsort(-weights[t], kind="stable")] for t in terms]
        self.starts = np.concatenate(([0], np.cumsum([len(t) for t in terms]))).astype(np.int64)
        self.terms = np.concatenate([np.zeros(0, np.int64), *sorted_terms]).astype(np.int64)
        self.weights = weights[self.terms]
        self.item = np.repeat(np.arange(self.n), np.diff(self.starts))
        # The squared length from each term to its item's last one.
        squares = np.concatenate((np.cumsum((self.weights.astype(float) ** 2)[::-1])[::-1], [0.0]))
        left = squares[:-1] - squares[self.starts[self.item + 1]]
        self.length = np.sqrt(np.bincount(self.item, self.weights.astype(float) ** 2, self.n))
        heavy = np.sqrt(np.maximum(left, 0)) > REST * self.length[self.item]
        self.rest = np.flatnonzero(~heavy)
        self.rest_length = np.sqrt(np.bincount(self.item[self.rest], self.weights[self.rest].astype(float) ** 2, self.n))
        focus = np.flatnonzero(heavy)
        self.focus = focus[np.argsort(self.terms[focus], kind="stable")]
        self.focus_starts = np.searchsorted(self.terms[self.focus], np.arange(self.width + 1))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one range after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Search:
    """Every item's best documents among those of the buckets read so far."""

    def __init__(self, items: Items, best: int):
        self.items, self.best = items, Best(np.ones(items.n), best)

    def read(self, doc_ids: np.ndarray, lengths: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Take a bucket of documents: their impacts by ascending row and term."""
        items, least = self.items, self.best.least
        awake = items.length * lengths.max(initial=0) * SLACK >= least
        if not awake.any():
            return
        sizes = (items.focus_starts[1:] - items.focus_starts[:-1])[term]
        at = items.focus[_ranges(items.focus_starts[term], sizes)]
        bound = np.bincount(items.item[at] * len(doc_ids) + np.repeat(row, sizes), items.weights[at] * np.repeat(impact, sizes).astype(float), items.n * len(doc_ids))
        greatest = np.zeros(items.width)
        np.maximum.at(greatest, term, impact)
        box = np.bincount(items.item[items.rest], items.weights[items.rest] * greatest[items.terms[items.rest]], items.n)
        bound = bound.reshape(items.n, -1) + np.minimum(np.outer(items.rest_length, lengths), box[:, None])
        item, doc = np.nonzero((bound * SLACK >= least[:, None]) & awake[:, None])
        self.best.add(item, doc_ids[doc], self._scores(item, doc, row * items.width + term, impact))

    def _scores(self, item: np.ndarray, doc: np.ndarray, keys: np.ndarray, impact: np.ndarray) -> np.ndarray:
        """Exact scores of pairs of an item and a document of the bucket."""
        items, out = self.items, np.zeros(len(item), np.int64)
        for some in np.array_split(np.arange(len(item)), 1 + len(item) // 50_000):
            sizes = np.diff(items.starts)[item[some]]
            at, pair = _ranges(items.starts[item[some]], sizes), np.repeat(some, sizes)
            wanted = doc[pair] * items.width + items.terms[at]
            place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            hit = keys[place] == wanted
            np.add.at(out, pair[hit], items.weights[at[hit]] * impact[place[hit]])
        return out


def _passes(items: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, list[set[bytes]]]]:
    """Item ids and their terms, in runs of about PASS_TERMS: mostly a single one."""
    ids, terms, held = [], [], 0
    rows = items.select(F.col(item_id).alias("id"), F.col(text).cast("string").cast("binary").alias("text"))
    for row in rows.distinct().orderBy("id").toLocalIterator():
        if not ids or ids[-1] != row.id:
            if held >= PASS_TERMS:
                yield ids, terms
                ids, terms, held = [], [], 0
            ids.append(row.id)
            terms.append(set())
        terms[-1].update(bytes(row.text or b"").translate(texts.PLAIN_WORDS).split())
        held += len(terms[-1])
    if ids:
        yield ids, terms


def _vectors(counts: DataFrame, documents: int, words: int) -> DataFrame:
    """Impacts of the terms of every document that has any, and the length of this vector."""
    scale = F.expr(f"50 + (50 * n * {documents}L) div {max(1, words)}L")
    impact = F.expr("transform(counts, c -> (1000000000L * c) div (1000L * c + 20 * scale))")
    length = F.expr("sqrt(aggregate(impacts, 0D, (a, x) -> a + double(x) * x))")
    known = counts.where("doc_id is not null and size(terms) > 0").withColumn("scale", scale)
    return known.withColumn("impacts", impact).select("doc_id", length.alias("length"), "terms", "impacts")


def _searched(vectors: DataFrame, items: Items, best: int) -> DataFrame:
    """Each task's best documents for every item."""
    shared = vectors.sparkSession.sparkContext.broadcast(items)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(shared.value, best)
        size = max(1, BUCKET_PAIRS // max(1, shared.value.n))
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                doc_ids, lengths, terms, impacts = batch.slice(at, size).columns
                row = np.repeat(np.arange(len(doc_ids)), pc.list_value_length(terms).to_numpy())
                search.read(doc_ids.to_numpy(), lengths.to_numpy(), row, terms.flatten().to_numpy().astype(np.int64), impacts.flatten().to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(search.best.query, pa.int32()), pa.array(search.best.id), pa.array(search.best.score)], ["item", "doc_id", "score"])

    return vectors.sortWithinPartitions(F.desc("length")).mapInArrow(work, _FOUND)


def ranked_documents(docs: DataFrame, items: DataFrame, best: int = BEST, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The best documents (doc_id, text) for each item: item_id, rank from 1, doc_id, score.

    Scores are 64-bit integers and above 0; equal ones rank by ascending doc_id. NULL and empty
    texts have no terms: such documents and items find nothing. Rows of items that share an id,
    or have none, are one item with the terms of all. Repeated documents rank side by side;
    those without a doc_id count in the statistics but aren't ranked. Very long texts are read
    whole. Other columns of docs are ignored.
    """
    spark, found = docs.sparkSession, []
    kind = items.schema[item_id].dataType.simpleString()
    for ids, terms in _passes(items, item_id, text):
        known = sorted(set().union(*terms))
        number = dict(zip(known, range(len(known)), strict=True))
        counts = durable(term_counts(docs, known), "term-counts")
        total = counts.where("n > 0").agg(F.count("*").alias("n"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
        # One row for each term of the items at most.
        held = counts.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        holders = np.zeros(len(known), np.int64)
        holders[held["term"].to_numpy()] = held["count"].to_numpy()
        weights = np.array([math.floor(1000 * math.log((2 * total.n + 2) / (2 * h + 1))) for h in holders.tolist()], np.int64)
        vectors = Items([np.array(sorted(number[t] for t in some), np.int64) for some in terms], weights)
        names = spark.createDataFrame(list(enumerate(ids)), f"item int, item_id {kind}")
        found.append(_searched(_vectors(counts, total.n, total.words), vectors, best).join(names, "item"))
    if not found:
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    order = W.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_ranking(spark: SparkSession, location: str) -> DataFrame:
    """The stored documents that share most with each benchmark item."""
    return ranked_documents(texts.table(spark, location, "documents"), texts.table(spark, location, "benchmark"))
