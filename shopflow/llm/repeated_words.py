"""Remove long word passages that an earlier document already has, found by recompression.

Recompression rewrites the sequence of words in rounds: first each run of one word, then,
round after round, pairs of neighbours get a name of their own. Names are hashes of what
they stand for and the choice of pairs depends on the names alone, so all tasks name alike
and equal passages turn into equal symbols except near their ends. How far a symbol depends on
its surroundings is tracked; each window is represented by the highest symbol that depends
on nothing outside it, which any equal window contains too. Shared symbols reveal the
candidates, whose windows are then compared by 64-bit hashes of all their words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import repeats, texts
from shopflow.llm.hashing import mix, word_names

WIDTH = 50
#: Rounds of pairing; later symbols rarely fit into a window with all that decides them.
ROUNDS = 8


@dataclass
class Symbols:
    """One round's symbols: name, first unit, and the units [low, high) that decided them."""

    name: np.ndarray
    start: np.ndarray
    low: np.ndarray
    high: np.ndarray


def name_runs(words: np.ndarray) -> Symbols:
    """One symbol for each run of a repeated word, and one for each other word."""
    n = len(words)
    first = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1])))
    end = np.append(first[1:], n)
    length = (end - first).astype(np.uint64)
    name = np.where(length > 1, mix(words[first] + length), words[first])
    return Symbols(name, first, first - 1, end + 1)


def name_pairs(symbols: Symbols, step: int, outside: int) -> Symbols:
    """Replace each left symbol followed by a right one; bit step of its name says which a symbol is.

    A right symbol's fate depends on the one before it, a left symbol's on the one after;
    what lies beyond the ends is unknown.
    """
    right = (symbols.name >> np.uint64(step) & np.uint64(1)).astype(bool)
    joins = np.flatnonzero(right[1:] > right[:-1])
    name = symbols.name.copy()
    name[joins] = mix(name[joins] * np.uint64(3) + name[joins + 1] * np.uint64(5))
    low = np.where(right, np.concatenate(([-1], symbols.low[:-1])), symbols.low)
    high = np.where(right, symbols.high, np.concatenate((symbols.high[1:], [outside])))
    keep = np.ones(len(name), bool)
    keep[joins + 1] = False
    return Symbols(name[keep], symbols.start[keep], low[keep], high[keep])


@dataclass(frozen=True)
class WordWindows:
    """Windows of width words, represented by recompression symbols."""

    width: int = WIDTH

    def names(self, content: bytes) -> np.ndarray:
        return word_names(content.split())

    def anchors(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(names)
        windows = np.arange(n - self.width + 1)
        core, place = names[windows], windows.copy()
        symbols = name_runs(names)
        for step in range(ROUNDS + 1):
            # Both bounds rise along the sequence, so the first symbol that begins inside is the one to ask.
            at = np.searchsorted(symbols.low, windows)
            inside = np.append(symbols.high, n + self.width)[at] <= windows + self.width
            core[inside], place[inside] = symbols.name[at[inside]], symbols.start[at[inside]]
            if step < ROUNDS:
                symbols = name_pairs(symbols, step, n + 1)
        return core, place


_FOUND = "doc_id long, n_words long, spans array<struct<start:long,end:long>>, kept string"


def without_repeated_words(docs: DataFrame, width: int = WIDTH, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every row's doc_id, n_words, spans of removed words, and the words kept, joined by a space.

    A word goes if a window of width words covers it that also starts in a row with a smaller
    id; all windows are judged on the texts as given. Words are runs of bytes other than ASCII
    white space. NULL texts have none; rows with equal ids never remove each other's words, and
    a NULL id counts as the largest.
    """

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for content, known in zip(texts.raw(batch.column("text")), batch.column("repeats").to_pylist(), strict=True):
            words = content.split()
            gone = repeats.covered(known, len(words), width) if known else np.zeros(0, bool)
            kept = [w for w, g in zip(words, gone, strict=True) if not g] if known else words
            found.append((len(words), repeats.runs(gone), b" ".join(kept)))
        sizes, spans, kept = list(zip(*found, strict=True)) or [[]] * 3
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "spans", "kept"],
        )

    known = repeats.with_repeats(docs, WordWindows(width), repeats.Rule(earlier_only=True), text, doc_id)
    named = known.select(F.nullif("id", F.lit(2**63 - 1)).alias("doc_id"), "text", "repeats")
    return named.mapInArrow(texts.per_batch(cut), _FOUND)


def repeated_words_report(spark: SparkSession, location: str) -> DataFrame:
    """Per document: its words, those removed, and a checksum of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return without_repeated_words(texts.table(spark, location, "documents")).select(
        "doc_id", "n_words", removed.alias("n_removed"), texts.hex_digest("kept").alias("kept_sha256")
    )
