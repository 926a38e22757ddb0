"""Find hard negatives: vectors of another label that score nearly as high as an anchor's positives.

Scores are inner products. Anchors are clustered by direction. For each cluster, candidates are
sorted once by a bound on what they can score with any member: their length times the cosine of
their angle to the cluster's centre, less the cluster's widest angle. All members walk this shared
list, and one stops as soon as the next bound can't reach the last of its best, so that no better
candidate is left. Candidates come in blocks; later blocks start from the best of earlier ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopflow.llm.best import Best
from shopflow.operators.lineage import durable

#: Vectors are scored as integers: each component times SCALE, rounded down.
SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: A negative's score lies between these percentages of the positive's.
BAND = (30, 90)
#: Candidates and anchors that meet in one task, and blocks of candidates that meet before
#: the best so far are passed on; each further step takes this many times as many.
BLOCK_ROWS, GROUP_ROWS, FIRST_BLOCKS = 25_000, 20_000, 8
#: Centres are learnt from so many anchors at most.
CLUSTERS, SAMPLE_ANCHORS = 16, 5_000
#: Scores that a task computes at once.
CELLS = 4_000_000

_NEVER = np.iinfo(np.int64).max
_FOUND = "anchor long, band int, id long, score long"


def integer_vectors(vectors: DataFrame, vec_id: str, vector: str, label: str, anchor: Column) -> DataFrame:
    """The rows that take part: row, vec_id, label, anchor, components (32-bit integers)."""
    whole = F.transform(vector, lambda x: F.floor(F.lit(float(SCALE)) * x.cast("double")))
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < 2**31 / SCALE))
    squares = F.aggregate("components", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    rows = vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).where(finite)
    known = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"), F.coalesce(anchor, F.lit(False)).alias("anchor"), whole.cast("array<int>").alias("components"))
    return known.where(squares < 2.0**53).withColumn("row", F.monotonically_increasing_id())


def _matrix(column: pa.ChunkedArray | pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows, filled up with zeros to the width of the longest."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), max(width, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors**2).sum(axis=1))


def centres(anchors: np.ndarray, rounds: int = 5) -> np.ndarray:
    """Directions that the anchors gather around, by spherical k-means; at least one."""
    anchors = anchors / np.maximum(_lengths(anchors), 1)[:, None]
    if not len(anchors):
        return np.zeros((1, anchors.shape[1]))
    found = anchors[np.linspace(0, len(anchors) - 1, CLUSTERS).astype(int)]
    for _ in range(rounds):
        nearest = (anchors @ found.T).argmax(axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, anchors)
        size = _lengths(sums)[:, None]
        found = np.where(size > 0, sums / np.maximum(size, 1e-300), found)
    return found


def _angles(vectors: np.ndarray, lengths: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ centre / np.maximum(lengths, 1e-300), -1, 1))


def walk(anchors: pa.Table, candidates: pa.Table, centre: np.ndarray, same_label: bool, size: int) -> pa.Table:
    """The size best candidates of these for each band (low to high) of each anchor's scores."""
    width = centre.shape[1]
    a, c = _matrix(anchors["components"], width), _matrix(candidates["components"], width)
    wider = max(a.shape[1], c.shape[1])
    a, c, centre = (np.pad(x, ((0, 0), (0, wider - x.shape[1]))) for x in (a, c, centre))
    a_length, c_length = _lengths(a), _lengths(c)
    ids, rows, c_rows = candidates["vec_id"].to_numpy(), anchors["row"].to_numpy(), candidates["row"].to_numpy()
    labels = pa.chunked_array(anchors["label"].chunks + candidates["label"].chunks, pa.string()).combine_chunks().dictionary_encode().indices.to_numpy()
    low, high = _matrix(anchors["low"]), _matrix(anchors["high"])
    bands = low.shape[1]
    least = np.where((low <= high) & (np.arange(bands) < anchors["low"].combine_chunks().value_lengths().to_numpy()[:, None]), low, _NEVER)
    best = Best(np.where(least == _NEVER, 0, least).ravel(), size)
    best.least[least.ravel() == _NEVER] = _NEVER
    # Integers up to 2**24 are exact in single precision.
    kind = np.float32 if a_length.max(initial=0) * c_length.max(initial=0) < 2**24 else np.float64
    a_cells, c_cells, high = a.astype(kind), c.astype(kind), high.astype(kind)
    cluster = (a @ centre.T).argmax(axis=1)
    for k in np.unique(cluster):
        members = np.flatnonzero(cluster == k)
        widest = _angles(a[members], a_length[members], centre[k]).max()
        # The added part covers the rounding of angles.
        bound = c_length * (np.cos(np.maximum(0, _angles(c, c_length, centre[k]) - widest)) + 1e-7)
        order = np.argsort(-bound, kind="stable")
        at, step = 0, 64
        while at < len(order):
            needed = best.least.reshape(-1, bands)[members].min(axis=1)
            members = members[a_length[members] * bound[order[at]] >= needed]
            if not len(members):
                break
            some = order[at : at + max(1, min(step, CELLS // len(members)))]
            scores = a_cells[members] @ c_cells[some].T
            fits = (labels[members][:, None] == labels[len(rows) + some]) == same_label
            fits &= rows[members][:, None] != c_rows[some]
            scores[~fits] = -np.inf
            found = []
            for band in range(bands):
                query = members * bands + band
                x, y = np.nonzero((scores >= best.least[query].astype(kind)[:, None]) & (scores <= high[members, band][:, None]))
                found.append((query[x], ids[some[y]], scores[x, y].astype(np.int64)))
            best.add(*map(np.concatenate, zip(*found, strict=True)))
            at, step = at + len(some), 2 * step
    query, band = np.divmod(best.query, max(1, bands))
    return pa.table({"anchor": rows[query], "band": pa.array(band, pa.int32()), "id": best.id, "score": best.score})


def _found(candidates: DataFrame, anchors: DataFrame, centre: np.ndarray, blocks: int, groups: int, same_label: bool, size: int) -> DataFrame:
    """The size best candidates for each band of each anchor: anchor, band, id, score, place from 1."""
    order = W.partitionBy("anchor", "band").orderBy(F.desc("score"), "id")
    every = lambda first, last: F.explode(F.sequence(F.lit(first), F.lit(last - 1)))
    best, first, last = None, 0, min(FIRST_BLOCKS, blocks)
    while first < blocks:
        asked = anchors
        if best is not None:
            full = best.groupBy("anchor", "band").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(f"n = {size}")
            reached = full.groupBy(F.col("anchor").alias("row")).agg(F.map_from_entries(F.collect_list(F.struct("band", "least"))).alias("least"))
            low = F.transform("low", lambda x, i: F.greatest(x, F.coalesce(F.col("least")[i], x)))
            asked = anchors.join(reached, "row", "left").withColumn("low", low).drop("least")
        some = candidates.where((F.col("block") >= first) & (F.col("block") < last)).withColumn("group", every(0, groups))
        # Both sides come from the same rows; new column identities tell them apart.
        asked = asked.withColumn("block", every(first, last)).toDF(*asked.columns, "block")
        work = lambda left, right: walk(left, right, centre, same_label, size)
        new = asked.groupBy("block", "group").cogroup(some.groupBy("block", "group")).applyInArrow(work, _FOUND)
        both = new if best is None else new.union(best.drop("place"))
        best = durable(both.withColumn("place", F.row_number().over(order)).where(f"place <= {size}"), "best-scores")
        first, last = last, min(blocks, last * FIRST_BLOCKS)
    return best


def hard_negatives(vectors: DataFrame, anchor: Column, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives for the rows of vectors where anchor holds.

    Each anchor's POSITIVES highest-scoring other rows of its label are its positives; for each,
    the NEGATIVES highest-scoring rows of other labels inside BAND of the positive's score follow,
    ranked from 1: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    Equal scores rank by smaller id. Rows without an id, label or vector take no part, nor do
    those with a NULL, infinite or NaN component, or with one too large for exact scores (a squared
    length of 2**53 after scaling). Shorter vectors count as filled up with zeros. Repeated rows
    count as often as they occur, also as anchors. Other columns are ignored. No anchors or no
    candidates give no rows.
    """
    spark = vectors.sparkSession
    known = durable(integer_vectors(vectors, vec_id, vector, label, anchor), "integer-vectors")
    asked = known.where("anchor")
    rows, anchors = known.count(), asked.count()
    sample = asked.orderBy(F.xxhash64("vec_id"), "row").limit(SAMPLE_ANCHORS).select("components").toArrow()
    blocks, groups = 1 + rows // BLOCK_ROWS, 1 + anchors // GROUP_ROWS
    shape = (centres(_matrix(sample["components"])), blocks, groups)
    dealt = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    candidates = known.select("row", "vec_id", "label", "components", dealt(blocks).alias("block"))
    asked = asked.select("row", "vec_id", "label", "components", dealt(groups).alias("group"))

    all_scores = {"low": F.array(F.lit(-(2**53))), "high": F.array(F.lit(2**53))}
    positives = _found(candidates, asked.withColumns(all_scores), *shape, True, POSITIVES)
    # Bands in the order of the positives' places; whole numbers inside the percentages.
    score = F.transform(F.sort_array(F.collect_list(F.struct("place", "score"))), lambda p: p.score)
    low = F.transform("scores", lambda s: -F.floor(-BAND[0] * s / 100).cast("long"))
    high = F.transform("scores", lambda s: F.floor(BAND[1] * s / 100).cast("long"))
    bands = positives.groupBy(F.col("anchor").alias("row")).agg(score.alias("scores")).select("row", low.alias("low"), high.alias("high"))
    negatives = _found(candidates, asked.join(bands, "row"), *shape, False, NEGATIVES)

    pairs = positives.select("anchor", (F.col("place") - 1).alias("band"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    named = pairs.join(asked.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
    return negatives.join(named, ["anchor", "band"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
