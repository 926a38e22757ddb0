"""Pack tokenised documents into sequences of a fixed greatest length.

Documents longer than a sequence are cut into full sequences and one shorter piece. The pieces
are dealt to tasks at random, and each task places its own, longest first: a piece goes where
the sum of squares, over all gap sizes, of the number of open sequences with that gap becomes
smallest. This keeps gaps of all sizes at hand, so that later pieces fit without waste. A task
remembers only the gaps, never the pieces, so its memory doesn't grow with the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import texts, tokens

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Documents whose pieces one task packs. More waste less room, at the ends of the tasks' work.
TASK_DOCUMENTS = 20_000

_PIECES = pa.schema(
    [("row", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
)
PACKED = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


class Packer:
    """Places pieces in sequences by the sum-of-squares rule."""

    def __init__(self, size: int):
        self.size, self.sequences = size, 0
        #: How many open sequences have each gap, and which ones.
        self.counts = np.zeros(size + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(size + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of 1 to size tokens, and the piece's place in it."""
        # How half the sum of squares changes if a sequence with gap length + i takes the piece, less one.
        gaps = self.counts[length:]
        change = self.counts[: self.size + 1 - length] - gaps
        change[0] = -gaps[0]
        change = np.where(gaps > 0, change, self.size * self.sequences + 1)
        left = int(change.argmin())
        fresh = self.counts[self.size - length] if length < self.size else 0
        if gaps[left] == 0 or change[left] + (left > 0) > fresh:
            left, number = self.size - length, self.sequences
            self.sequences += 1
            offset = 0
        else:
            number = self.open[length + left].pop()
            self.counts[length + left] -= 1
            offset = self.size - length - left
        if left:
            self.open[left].append(number)
            self.counts[left] += 1
        return number, offset


def pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The documents' tokens with their end id, cut to size: row, doc_id, piece, start, length, ids.

    ids holds little-endian integers of 16 bits if the vocabulary allows it, else of 32.
    """

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, row = tokens.encoder(tokenizer), TaskContext.get().partitionId() << 33
        kind = encode.id_type
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some, found = batch.slice(at, 1000), []
                for doc_id, ids in zip(some.column(0).to_pylist(), encode(texts.raw(some.column(1))), strict=True):
                    content = np.append(ids, np.uint32(end_id)).astype(kind)
                    first = len(content) % size or size
                    ends = range(first, len(content) + 1, size)
                    for n, end in enumerate(ends):
                        start = ends[n - 1] if n else 0
                        found.append((row, doc_id, n, start, end - start, content[start:end].tobytes()))
                    row += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), _PIECES, strict=True)], schema=_PIECES)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(work, "row long, doc_id long, piece int, start long, length long, ids binary")


def packed(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Every piece of docs (doc_id, text) with its place: doc_id, piece, start, length, ids, sequence_id, offset.

    start counts the document's tokens before the piece, offset the sequence's; ids are
    little-endian 32-bit integers. Sequences have no gaps but at their end. NULL and empty texts
    have only the end id. Repeated rows and rows without a doc_id are all packed; other columns
    of docs are ignored, and a very long text is as many pieces as it needs. No documents give
    no rows.
    """
    path = tokens.tokenizer_path(tokenizer)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, base = Packer(size), TaskContext.get().partitionId() << 40
        kind = tokens.encoder(path).id_type
        for batch in batches:
            places = np.array([packer.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            ids = pa.array([np.frombuffer(i, kind).astype("<u4").tobytes() for i in batch.column("ids").to_pylist()], pa.binary())
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length")]
            yield pa.RecordBatch.from_arrays([*kept, ids, pa.array(places[:, 0] + base), pa.array(places[:, 1])], ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    tasks = 1 + docs.count() // TASK_DOCUMENTS
    dealt = pieces(docs, path, size, end_id).repartition(tasks, "row", "piece")
    return dealt.sortWithinPartitions(F.desc("length"), "row", "piece").mapInArrow(work, PACKED)


def sequences(pieces: DataFrame) -> DataFrame:
    """Packed pieces put together: sequence_id, length, ids (32-bit little-endian) and documents in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "start", "length", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p.ids))
    documents = F.transform("parts", lambda p: p.dropFields("ids"))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select("sequence_id", "length", joined.alias("ids"), documents.alias("documents"))


def packing_report(spark: SparkSession, location: str) -> DataFrame:
    """Where every piece of the stored documents stands in the packed sequences."""
    places = packed(texts.table(spark, location, "documents"))
    return places.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
