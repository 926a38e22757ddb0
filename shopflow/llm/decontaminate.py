"""Find benchmark questions and answers inside training documents.

Every run of 13 consecutive words of a benchmark item (or the whole item, when
it is shorter) is a window. All windows go into one Aho-Corasick automaton,
which reads each normalised document once and reports every occurrence; the
places found are mapped back to word and character positions of the original.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import texts
from shopflow.operators.lineage import durable

WINDOW = 13
#: Characters of windows that one automaton takes; it needs about 100 bytes for each.
AUTOMATON_CHARS = 4_000_000

_SPAN = "struct<first_word:long,last_word:long,start:long,end:long>"
FOUND = f"struct<n_words:long,spans:array<{_SPAN}>,items:array<string>>"


def _automata(benchmark: DataFrame, item_id: str, text: str) -> Iterator[ahocorasick.Automaton]:
    """Automata over all windows: one, unless the benchmark outgrows AUTOMATON_CHARS."""
    found: dict[str, tuple[int, set]] = {}
    size = 0

    def built():
        out = ahocorasick.Automaton()
        for window, (n, items) in found.items():
            out.add_word(window, (n, tuple(items)))
        out.make_automaton()
        return out

    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text).cast("binary")).distinct()
    for item, content in rows.toLocalIterator():
        words = bytes(content or b"").translate(texts.PLAIN_WORDS).decode("latin-1").split(" ")
        words = [w for w in words if w]
        n = min(WINDOW, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            window = f" {' '.join(words[i : i + n])} "
            if window not in found:
                size += len(window)
                found[window] = (n, set())
            if item is not None and item not in found[window][1]:
                size += len(item)
                found[window][1].add(item)
            if size >= AUTOMATON_CHARS:
                yield built()
                found, size = {}, 0
    if found:
        yield built()


def _spans(content: bytes, places: list[tuple[int, int]], known: list[dict]) -> list[dict]:
    """Merge occurrences (first and last word) with spans known before; add character positions."""
    plain = np.frombuffer(b" " + content.translate(texts.PLAIN_WORDS) + b" ", np.uint8) != 32
    starts, ends = np.flatnonzero(plain[1:] & ~plain[:-1]), np.flatnonzero(plain[:-1] & ~plain[1:])
    chars = np.concatenate(([0], np.cumsum((np.frombuffer(content, np.uint8) & 0xC0) != 0x80)))
    merged: list[list[int]] = []
    for first, last in sorted([*places, *((x["first_word"], x["last_word"]) for x in known)]):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return [
        {"first_word": a, "last_word": b, "start": int(chars[starts[a]]), "end": int(chars[ends[b]])} for a, b in merged
    ]


def _scan(automaton: ahocorasick.Automaton | None, content: bytes, known: dict | None) -> dict:
    """What one text holds, added to what was known of it before."""
    words = content.translate(texts.PLAIN_WORDS).split()
    plain = b" " + b" ".join(words) + b" "
    hits = list(automaton.iter(plain.decode("latin-1"))) if automaton and words else []
    known = known or {"spans": [], "items": []}
    if not hits:
        return {"n_words": len(words), "spans": known["spans"], "items": known["items"]}
    gaps = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
    last = np.searchsorted(gaps, [end for end, _ in hits]) - 1
    places = {(int(b) - n + 1, int(b)) for b, (_, (n, _)) in zip(last, hits, strict=True)}
    items = {i for found in {found for _, (_, found) in hits} for i in found}
    return {
        "n_words": len(words),
        "spans": _spans(content, list(places), known["spans"]),
        "items": sorted(items.union(known["items"])),
    }


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Every row of docs, unchanged, with a struct column found (n_words, spans, items).

    spans are the merged runs of words inside any occurrence of a window, by word
    and by character of the original text (end exclusive); items are the ids of
    the benchmark items found, sorted as text. NULL texts have no words. Repeated
    documents are judged alike, repeated items count once, items without an id
    hit words but are not listed, and an empty benchmark hits nothing. A column
    of docs that is already called found is replaced.
    """
    out = docs.drop("found").withColumn("found", F.lit(None).cast(FOUND))
    passes = 0
    for automaton in _automata(benchmark, item_id, item_text):
        out = _scanned(durable(out) if passes else out, text, automaton)
        passes += 1
    return out if passes else _scanned(out, text, None)


def _scanned(docs: DataFrame, text: str, automaton: ahocorasick.Automaton | None) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        at = batch.schema.get_field_index("found")
        known = batch.column(at)
        found = [_scan(shared.value, t, k) for t, k in zip(texts.raw(batch.column(text)), known.to_pylist(), strict=True)]
        return batch.set_column(at, batch.schema.field(at), pa.array(found, known.type))

    return docs.mapInArrow(texts.per_batch(scan), docs.schema)


def hit_words(found: str = "found") -> Column:
    """Number of words that benchmark windows cover."""
    return F.aggregate(f"{found}.spans", F.lit(0).cast("long"), lambda n, s: n + s.last_word - s.first_word + 1)


def is_contaminated(found: str = "found") -> Column:
    """Whether benchmark windows cover at least one word in twenty."""
    return (hit_words(found) > 0) & (20 * hit_words(found) >= F.col(found).n_words)


def benchmark_report(spark: SparkSession, location: str) -> DataFrame:
    """Per document: its words, those that repeat benchmark passages, and the items found."""
    docs = texts.table(spark, location, "documents").select("doc_id", "text")
    return find_benchmark(docs, texts.table(spark, location, "benchmark")).select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        hit_words().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        texts.hex_digest(F.array_join("found.items", ",")).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged."""
    found = find_benchmark(texts.set_aside(docs, "found"), benchmark)
    return found.where(~is_contaminated()).drop("found").toDF(*docs.columns)
