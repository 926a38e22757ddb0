"""Remove byte strings that occur more than once, by grouping suffixes to a limited depth.

Only the first WIDTH bytes of a suffix matter: suffixes that agree so far are repeated
strings, and how they would be ordered beyond is never asked. Suffixes are first dealt by
a DIGIT-byte piece of those bytes, the one with the smallest hash, so that neighbouring
suffixes share it and move as one. What this leaves undecided is grouped by a 64-bit hash of
all WIDTH bytes in place of sorting by one byte after another; a suffix alone in its group
is dropped, and the other groups are the repeated strings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import hashing, repeats, texts

WIDTH = 400
DIGIT = 200


def sliding_least(values: np.ndarray, n: int) -> np.ndarray:
    """The least of each n consecutive values."""
    rows = np.full(-(-len(values) // n) * n, np.iinfo(values.dtype).max, values.dtype)
    rows[: len(values)] = values
    rows = rows.reshape(-1, n)
    so_far = np.minimum.accumulate(rows, axis=1).ravel()
    to_come = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_come[: len(values) - n + 1], so_far[n - 1 : len(values)])


@dataclass(frozen=True)
class ByteSuffixes:
    """Suffixes cut to width bytes, with their leading digit."""

    width: int = WIDTH
    digit: int = DIGIT

    def names(self, content: bytes) -> np.ndarray:
        return hashing.byte_names(content)

    def anchors(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.arange(len(names) - self.digit + 1)
        digits = hashing.Spans(names).of(at, at + self.digit)
        low = np.uint64(32)
        least = sliding_least((digits >> low << low) | at.astype(np.uint64), self.width - self.digit + 1)
        place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        return digits[place], place


_FOUND = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"


def without_repeated_bytes(docs: DataFrame, width: int = WIDTH, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every row's doc_id, n_bytes, spans of removed bytes and the bytes kept.

    A byte goes if a string of width bytes covers it that also starts anywhere else, in this or
    any other row; all are judged on the texts as given. Rows that repeat as a whole are repeats of
    each other. NULL texts are empty, and texts shorter than width stay whole.
    """
    units = ByteSuffixes(width, width // 2)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for content, known in zip(texts.raw(batch.column("text")), batch.column("repeats").to_pylist(), strict=True):
            gone = repeats.covered(known, len(content), width) if known else np.zeros(0, bool)
            kept = np.frombuffer(content, np.uint8)[~gone].tobytes() if known else content
            found.append((len(content), repeats.runs(gone), kept))
        sizes, spans, kept = list(zip(*found, strict=True)) or [[]] * 3
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "spans", "kept"],
        )

    known = repeats.with_repeats(docs, units, repeats.Rule(earlier_only=False), text, doc_id)
    named = known.select(F.nullif("id", F.lit(2**63 - 1)).alias("doc_id"), "text", "repeats")
    return named.mapInArrow(texts.per_batch(cut), _FOUND)


def repeated_bytes_report(spark: SparkSession, location: str) -> DataFrame:
    """Per document: its bytes, those removed, in how many runs, and a checksum of the rest."""
    return without_repeated_bytes(texts.table(spark, location, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        texts.hex_digest("kept").alias("kept_sha256"),
    )
