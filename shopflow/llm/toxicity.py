"""Score documents for toxicity by compression distance.

Two zstandard dictionaries are made of words from labelled documents: both hold the
everyday words, one also the words that stand out in toxic text. Phrases whose words
are all ordinary are not learnt. Text without spaces is read in short pieces. A
document is cut into windows of a few words, and each window is compressed with either
dictionary; a window that gets clearly shorter with the toxic one resembles toxic text.
How many windows gain how many bytes is turned into a probability by a logistic
regression, calibrated on labelled documents that neither dictionary has seen.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import texts
from shopflow.operators.lineage import durable

#: Labelled documents to learn from, at most.
SAMPLE_DOCS = 20_000
COMMON_WORDS = 200
#: Of so many frequent ordinary words, those like toxic ones are common words too, up to ALIKE_WORDS.
KNOWN_WORDS = 20_000
ALIKE_WORDS = 400
TOXIC_WORDS = 1500
#: Bytes of the shortest word that zstandard can still find, with the spaces around it.
SHORTEST_WORD = 3
#: Log-likelihood ratio from which a word counts as typical of toxic text.
EVIDENCE = 35.0
#: How many times as frequent it must be there as in other text.
RATIO = 4
WINDOW_WORDS = 4
#: Gains of this many bytes or more count alike.
MOST_GAIN = 8
TOXIC_FROM = 0.7

_SETTINGS = dict(
    window_log=15, hash_log=13, chain_log=13, search_log=4, min_match=5, target_length=32, strategy=zstd.STRATEGY_LAZY2,
    write_checksum=False, write_content_size=False, write_dict_id=False,
)
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
#: Runs of characters that are written without spaces: Chinese and Japanese, or Thai, Lao, Burmese and Khmer.
_UNSPACED = re.compile(
    rb"((?:\xe3[\x81-\xbf][\x80-\xbf]|[\xe4-\xe9][\x80-\xbf]{2})+)"
    rb"|(?:\xe0[\xb8-\xbb][\x80-\xbf]|\xe1[\x80-\x82\x9e\x9f][\x80-\xbf])+"
)


@dataclass(frozen=True)
class Model:
    """Words of the two dictionaries, rarest first, and the weights of the gains."""

    common: tuple[bytes, ...]
    toxic: tuple[bytes, ...]
    weights: tuple[float, ...] = ()


def _pieces(run: re.Match) -> bytes:
    """All pieces of 2 characters (Chinese, Japanese) or 4 (the others), as words; each character has 3 bytes."""
    text, size = run[0], 6 if run[1] else 12
    return b" %s " % b" ".join(text[i : i + size] for i in range(0, max(1, len(text) - size + 3), 3))


def _words(content: bytes) -> list[bytes]:
    """Lower-case words; text without spaces gives overlapping pieces instead."""
    return _UNSPACED.sub(_pieces, content).translate(_LETTERS).split()


def _padded(words: list[bytes] | tuple[bytes, ...]) -> bytes:
    return b" %s " % b" ".join(words)


@cache
def _compressors(common: tuple[bytes, ...], toxic: tuple[bytes, ...]) -> list[zstd.ZstdCompressor]:
    """For ordinary and for toxic text. The words that matter stand last, where references are short."""
    settings = zstd.ZstdCompressionParameters(**_SETTINGS)
    found = []
    for words in (common, common + toxic):
        trained = zstd.ZstdCompressionDict(_padded(words), dict_type=zstd.DICT_TYPE_RAWCONTENT)
        trained.precompute_compress(compression_params=settings)
        found.append(zstd.ZstdCompressor(compression_params=settings, dict_data=trained))
    return found


def _gains(model: Model, content: bytes) -> np.ndarray:
    """Number of windows by the bytes that the toxic dictionary saves."""
    words = _words(content)
    ordinary, toxic = (c.compress for c in _compressors(model.common, model.toxic))
    windows = (_padded(words[i : i + WINDOW_WORDS]) for i in range(0, len(words), WINDOW_WORDS))
    saved = [len(ordinary(w)) - len(toxic(w)) for w in windows] or [0]
    return np.bincount(np.clip(saved, 0, MOST_GAIN), minlength=MOST_GAIN + 1)


def _features(gains: np.ndarray) -> np.ndarray:
    """Per row of window counts: how many gain at least 1, 2, ... bytes, as such and per window."""
    n = gains.sum(axis=1, keepdims=True)
    least = gains[:, ::-1].cumsum(axis=1)[:, ::-1][:, 1:]
    return np.hstack([np.log1p(least), np.log1p(50 * least / n), np.log(n), np.ones_like(n, float)])


def _probability(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))


def _fitted(gains: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, by Newton's method."""
    x = _features(gains)
    weights, ridge = np.zeros(x.shape[1]), 1e-4 * len(x) + 1e-2
    for _ in range(50):
        p = _probability(weights, x)
        slope = x.T @ (p - toxic) + ridge * weights
        weights -= np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + ridge * np.eye(len(weights)), slope)
    return weights


def _word_contexts(docs: DataFrame) -> DataFrame:
    """Distinct places of words in labelled documents: word, before (a hash), toxic."""

    def pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
        seen = set()
        for content, toxic in zip(texts.raw(batch.column("text")), batch.column("toxic").to_pylist(), strict=True):
            words = _words(content)
            seen.update(zip(words, [b"", *words], [toxic] * len(words), strict=False))
        columns = list(zip(*seen, strict=True)) or [[], [], []]
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.int32())],
            ["word", "before", "toxic"],
        )

    found = docs.select("text", "toxic").mapInArrow(texts.per_batch(pairs), "word binary, before binary, toxic int")
    return found.select("word", F.xxhash64("before").alias("before"), "toxic").distinct()


def _with_alike(ordinary: list[bytes], toxic: list[bytes]) -> list[bytes]:
    """The commonest ordinary words, and others that share a piece with a toxic word.

    Both dictionaries have these, so a word that only resembles a toxic one gains nothing.
    """
    pieces = lambda w: {w[i : i + 5] for i in range(len(w) - 4)}
    shared = {p for word in toxic for p in pieces(b" %s " % word)}
    alike = [w for w in ordinary[COMMON_WORDS:] if not shared.isdisjoint(pieces(b" %s " % w))]
    return ordinary[:COMMON_WORDS] + alike[:ALIKE_WORDS]


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model to docs (doc_id, text) and labels (doc_id, toxic).

    At most SAMPLE_DOCS labelled documents are used, chosen by a hash of their id; a
    third of them calibrate. A word counts once for each different word before it, so
    copies of one document are no evidence. NULL ids and labels are passed over, of
    several labels the highest holds. Without both kinds of label every score is 0.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    sample = durable(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3)) == 0

    contexts = _word_contexts(sample.where(~calibrates))
    counts = contexts.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o"))
    counts = durable(counts, "words")
    total = counts.agg(F.sum("t"), F.sum("o")).first()
    if not total[0] or not total[1]:
        return Model((), ())
    t, o = (n / 200 for n in total)
    ratio = (F.col("t") + 0.1) / (t + 0.2) * (o + 0.2) / (F.col("o") + 0.1)
    evidence = F.col("t") * F.log(ratio)
    stands_out = (F.length("word") >= SHORTEST_WORD) & (ratio >= RATIO) & (evidence >= EVIDENCE)
    typical = counts.where(stands_out).orderBy(evidence.desc(), "word").limit(TOXIC_WORDS)
    common = counts.where(~stands_out).orderBy(F.desc("o"), "word").limit(KNOWN_WORDS)
    toxic, ordinary = ([bytes(r.word) for r in rows.collect()] for rows in (typical, common))
    model = Model(tuple(_with_alike(ordinary, toxic)[::-1]), tuple(toxic[::-1]))

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        gains = [_gains(model, t).tolist() for t in texts.raw(batch.column("text"))]
        return pa.RecordBatch.from_arrays([pa.array(gains, pa.list_(pa.int64())), batch.column("toxic")], ["gains", "toxic"])

    rows = sample.where(calibrates).select("text", "toxic").mapInArrow(texts.per_batch(measure), "gains array<long>, toxic int").collect()
    if len({r.toxic for r in rows}) < 2:
        return Model((), ())
    weights = _fitted(np.array([r.gains for r in rows]), np.array([r.toxic for r in rows]))
    return Model(model.common, model.toxic, tuple(weights.tolist()))


def scored(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Every row of docs, unchanged, with toxicity from 0 to 1; texts without words count as one plain window.

    A column of docs that is already called toxicity is replaced.
    """
    out = docs.drop("toxicity").withColumn("toxicity", F.lit(None).cast("double"))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        at = batch.schema.get_field_index("toxicity")
        values = np.zeros(batch.num_rows)
        if model.weights and batch.num_rows:
            gains = np.array([_gains(model, t) for t in texts.raw(batch.column(text))])
            values = _probability(np.array(model.weights), _features(gains))
        return batch.set_column(at, batch.schema.field(at), pa.array(values))

    return out.mapInArrow(texts.per_batch(score), out.schema)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_report(spark: SparkSession, location: str) -> DataFrame:
    """Score every document, learning only from labels of two thirds of the ids; the rest is held out."""
    docs = texts.table(spark, location, "documents").select("doc_id", "text")
    model = learn(docs, texts.table(spark, location, "labels").where(~_held_out()))
    return scored(docs, model).select(
        "doc_id",
        F.coalesce(_held_out(), F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below TOXIC_FROM, with their columns unchanged."""
    found = scored(texts.set_aside(docs, "toxicity"), learn(docs, labels))
    return found.where(F.col("toxicity") < TOXIC_FROM).drop("toxicity").toDF(*docs.columns)
