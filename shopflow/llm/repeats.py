"""Find every window of fixed width that occurs more than once in a collection of texts.

A text is a sequence of units (words or bytes). Each window has an anchor, a piece of its
own content that any equal window picks too, and consecutive windows with one anchor form a
slice. Three exchanges then settle all windows, most of them in bulk:

1. Slices meet by anchor. An anchor that occurs once rules out its windows, and equal
   slices settle all of theirs.
2. Only slices that share an anchor but differ send single windows: one of each kind.
3. What was found returns to its text.

An anchor inside a very common passage gathers slices that all differ. Such anchors are
looked for in a sample, and their slices and windows are dealt out by content as well. An
anchor the sample misses only costs balance; no result depends on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopflow.llm import texts
from shopflow.llm.hashing import Spans, mix
from shopflow.operators.lineage import durable
from shopflow.operators.skew import hot_keys

#: Windows of a very long text are taken in parts, which bounds a task's memory.
PART = 2_000_000
#: Share of the texts in which common anchors are looked for, and share of slices that makes one common.
SAMPLE = 0.02
COMMON = 0.002
SALTS = 4096

# firsts lists all places of a slice in its text, so that a line repeated over and over is one row.
_SLICE = "id long, mark long, core long, whole long, n long, firsts array<long>"
_WINDOWS = "id long, mark long, core long, places long, firsts array<long>, offset long, salt long, windows array<long>"


class Units(Protocol):
    """How to read texts: names of units, and an anchor for each window."""

    width: int

    def names(self, content: bytes) -> np.ndarray: ...

    def anchors(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each window, by start: its anchor's name and position."""


@dataclass(frozen=True)
class Rule:
    """When a window counts as a repeat: anywhere else, or only if a text with a smaller id has it."""

    earlier_only: bool


def _slices(units: Units, names: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor, content, first window and number of windows of each slice."""
    for at in range(0, len(names) - units.width + 1, PART):
        part = names[at : at + PART + units.width - 1]
        core, place = units.anchors(part)
        first = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (core[1:] != core[:-1]))))
        n = np.diff(np.append(first, len(core)))
        whole = Spans(part).of(first, first + n - 1 + units.width) ^ mix((place[first] - first).astype(np.uint64))
        yield core[first], whole, first + at, n


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Consecutive values as lists of the given sizes."""
    ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.int64()))


def _find_slices(units: Units):
    """The distinct slices of each text."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        none = np.zeros(0, np.int64)
        found = [(none,) * 7]
        rows = zip(batch.column("id").to_pylist(), batch.column("mark").to_pylist(), texts.raw(batch.column("text")), strict=True)
        for doc_id, mark, content in rows:
            for core, whole, first, n in _slices(units, units.names(content)):
                order = np.argsort(whole, kind="stable")
                new = np.flatnonzero(np.concatenate(([True], whole[order][1:] != whole[order][:-1])))
                one, times = order[new], np.diff(np.append(new, len(order)))
                own = np.full(len(one), doc_id), np.full(len(one), mark)
                found.append((*own, core[one].view(np.int64), whole[one].view(np.int64), n[one], times, first[order]))
        *columns, times, firsts = map(np.concatenate, zip(*found, strict=True))
        arrays = [*(pa.array(c, pa.int64()) for c in columns), _lists(firsts, times)]
        return pa.RecordBatch.from_arrays(arrays, ["id", "mark", "core", "whole", "n", "firsts"])

    return texts.per_batch(work)


def _find_windows(units: Units):
    """Hashes of all windows of the slices in open: a row for a slice, or for a window of a common anchor."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        slices = batch.column("open").flatten()
        firsts = slices.field("firsts")
        n, common, core, places = (slices.field(c).to_numpy(zero_copy_only=False) for c in ("n", "common", "core", "places"))
        first = firsts.flatten().to_numpy()[np.concatenate(([0], np.cumsum(firsts.value_lengths().to_numpy())))[:-1]] if len(n) else n
        counts = batch.column("open").value_lengths().fill_null(0).to_numpy()
        windows, at = [np.zeros(0, np.int64)], 0
        for count, content in zip(counts.tolist(), batch.column("text").cast(pa.binary()), strict=True):
            if count:
                size = n[at : at + count]
                starts = np.repeat(first[at : at + count] - np.cumsum(size) + size, size) + np.arange(size.sum())
                windows.append(Spans(units.names(content.as_py())).of(starts, starts + units.width).view(np.int64))
                at += count
        windows = np.concatenate(windows)
        rows = np.repeat(np.arange(len(n)), np.where(common, n, 1))
        sizes = np.where(common, 1, n)[rows]
        begin = np.cumsum(sizes) - sizes
        offset = begin - (np.cumsum(n) - n)[rows]
        salt = np.where(common[rows].astype(bool), windows[begin] % SALTS, 0) if len(rows) else rows
        text = np.repeat(np.arange(batch.num_rows), counts)[rows]
        return pa.RecordBatch.from_arrays(
            [
                batch.column("id").take(pa.array(text)),
                batch.column("mark").take(pa.array(text)),
                *(pa.array(c[rows], pa.int64()) for c in (core, places)),
                firsts.take(pa.array(rows)),
                *(pa.array(c, pa.int64()) for c in (offset, salt)),
                _lists(windows, sizes),
            ],
            ["id", "mark", "core", "places", "firsts", "offset", "salt", "windows"],
        )

    return texts.per_batch(work)


def with_repeats(docs: DataFrame, units: Units, rule: Rule, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """id, mark, text and repeats of every row: repeats lists runs of n repeated windows, each
    starting offset windows after all of its firsts.

    NULL texts are empty. A NULL id counts as the largest.
    """
    known = docs.select(
        F.coalesce(F.col(doc_id), F.lit(2**63 - 1)).alias("id"), F.xxhash64(text).alias("mark"), F.col(text).alias("text")
    )
    find = _find_slices(units)
    common = hot_keys(known.sample(SAMPLE, seed=1).mapInArrow(find, _SLICE), "core", COMMON)
    is_common = F.col("core").isin(common) if common else F.lit(False)
    same, anchor = W.partitionBy("core", "salt", "whole"), W.partitionBy("core", "salt")
    if rule.earlier_only:
        settled, speaks = F.min("id").over(same) < F.col("id"), F.min("id").over(same) == F.col("id")
    else:
        settled, speaks = F.sum(F.size("firsts")).over(same) > 1, F.row_number().over(same.orderBy("id", "mark", "firsts")) == 1
    slices = (
        known.mapInArrow(find, _SLICE)
        .withColumn("common", is_common)
        .withColumn("salt", F.when(F.col("common"), F.pmod("whole", F.lit(SALTS))).otherwise(0))
        .repartition("core", "salt")
        .select("*", settled.alias("settled"), speaks.alias("speaks"), F.sum(F.size("firsts")).over(same).alias("places"))
        .withColumn("differ", F.col("common") | (F.min("whole").over(anchor) != F.max("whole").over(anchor)))
        .where("settled or (differ and speaks)")
        .select("id", "mark", "core", "common", "firsts", "n", "places", "settled", (F.col("differ") & F.col("speaks")).alias("open"))
    )
    slices = durable(slices, "slices", "zstd")

    # Both joins read the texts by the same exchange, so they are shuffled once.
    opened = slices.where("open").groupBy("id", "mark").agg(F.collect_list(F.struct("core", "common", "firsts", "n", "places")).alias("open"))
    windows = known.join(opened, ["id", "mark"], "left").mapInArrow(_find_windows(units), _WINDOWS).repartition("core", "salt")
    one = windows.select("id", "mark", "core", "salt", "firsts", "offset", "places", F.posexplode("windows").alias("nth", "window"))
    equal = W.partitionBy("core", "salt", "window")
    again = F.min("id").over(equal) < F.col("id") if rule.earlier_only else F.sum("places").over(equal) > 1
    again = one.withColumn("again", again).where("again")
    single = again.select("id", "mark", "firsts", (F.col("offset") + F.col("nth")).alias("offset"), F.lit(1).cast("long").alias("n"))

    runs = slices.where("settled").select("id", "mark", "firsts", F.lit(0).cast("long").alias("offset"), "n").union(single)
    repeats = runs.groupBy("id", "mark").agg(F.collect_list(F.struct("firsts", "offset", "n")).alias("repeats"))
    return known.join(repeats, ["id", "mark"], "left")


def covered(repeats: list[dict] | None, size: int, width: int) -> np.ndarray:
    """Which of size units some repeated window covers."""
    step = np.zeros(size + 1, np.int64)
    if repeats:
        first = np.array([first + r["offset"] for r in repeats for first in r["firsts"]])
        n = np.array([r["n"] for r in repeats for _ in r["firsts"]])
        np.add.at(step, first, 1)
        np.add.at(step, first + n - 1 + width, -1)
    return np.cumsum(step[:-1]) > 0


def runs(mask: np.ndarray) -> list[dict]:
    """Maximal runs of true values: start and end (exclusive)."""
    edges = np.diff(np.concatenate(([0], mask.astype(np.int8), [0])))
    return [{"start": a, "end": b} for a, b in zip(np.flatnonzero(edges > 0).tolist(), np.flatnonzero(edges < 0).tolist(), strict=True)]
