"""Write documents as compressed token ids, and read them back.

A token file set is a folder with two Parquet datasets. blocks/ has one row per run of
consecutive documents in ascending id order: the position of its first token among all
tokens (first), the documents' ids and lengths, and their ids coded with static range
asymmetric numerals. table/ has the one frequency table that all blocks share. Every
row is a checkpoint from which decoding can start, so readers split the work freely.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import rans, texts, tokens
from shopflow.operators.lineage import durable, work_location

END_ID = 2
BLOCK_TOKENS = 1_000_000
_BLOCK = "part int, offset long, doc_ids array<long>, lengths array<long>, payload binary"


def _groups(batches: Iterable[pa.RecordBatch], encode: tokens.Encoder) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Runs of documents of about BLOCK_TOKENS tokens, each with its end id."""
    end = np.array([END_ID], np.uint32)
    doc_ids, contents, size = [], [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows = batch.slice(at, 1000)
            for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encode(texts.raw(rows.column("text"))), strict=True):
                doc_ids.append(doc_id)
                contents.append(np.append(ids, end))
                size += len(ids) + 1
                if size >= BLOCK_TOKENS:
                    yield doc_ids, contents
                    doc_ids, contents, size = [], [], 0
    if doc_ids:
        yield doc_ids, contents


def _tokenised(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Blocks of plain ids, in the encoder's id_type, in id order; offset counts a partition's tokens before the block."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, offset = TaskContext.get().partitionId(), 0
        kind = tokens.encoder(tokenizer).id_type
        for doc_ids, contents in _groups(batches, tokens.encoder(tokenizer)):
            lengths = [len(c) for c in contents]
            row = {"part": part, "offset": offset, "doc_ids": doc_ids, "lengths": lengths, "payload": np.concatenate(contents).astype(kind).tobytes()}
            offset += sum(lengths)
            yield pa.RecordBatch.from_pylist([row], schema)
        # The process serves later stages too, which need the memory.
        pa.default_memory_pool().release_unused()

    schema = pa.schema(
        [("part", pa.int32()), ("offset", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("payload", pa.binary())]
    )
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return rows.mapInArrow(work, _BLOCK)


def _counts(blocks: DataFrame, kind: str) -> DataFrame:
    """How often each id occurs: token, n."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for payload in batch.column("payload").to_pylist():
                found = np.bincount(np.frombuffer(payload, kind), minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    return blocks.select("payload").mapInArrow(work, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _table(rows: DataFrame, value: str) -> np.ndarray:
    """A column by token id; there is a row per id of the vocabulary at most."""
    found = rows.select("token", value).toArrow()
    out = np.zeros(1 + max(found["token"].to_pylist(), default=0), np.int64)
    out[found["token"].to_numpy()] = found[value].to_numpy()
    return out


def _recoded(blocks: DataFrame, frequency: np.ndarray, code, then=iter, schema: str | None = None) -> DataFrame:
    """Blocks with each payload passed through code(payload, table).

    then, which gives rows of schema, reads them in the same process: two mapInArrow steps
    in a row would take two processes for each running task.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(frequency)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rans.Table(shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                payload = pa.array([code(row.column("payload")[0].as_py(), table)], pa.binary())
                yield row.set_column(row.schema.get_field_index("payload"), "payload", payload)

    return blocks.mapInArrow(lambda batches: then(work(batches)), schema or blocks.schema)


def write_tokens(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Write docs (doc_id, text) as a new token file set under path.

    NULL texts are empty and hold only the end id. Rows with equal ids are all kept,
    side by side; NULL ids come first.
    """
    spark = docs.sparkSession
    kind = tokens.encoder(tokenizer).id_type
    blocks = durable(_tokenised(docs, tokenizer), "tokens", "zstd")
    counts = durable(_counts(blocks, kind), "token-counts")
    frequency = rans.scaled(_table(counts, "n"))
    used = np.flatnonzero(frequency)
    table = pa.table({"token": used, "frequency": frequency[used].astype(np.int64)})
    spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/table")

    # One row for each partition of the range shuffle.
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")).collect()
    before, at = {}, 0
    for row in sorted(totals):
        before[row.part], at = at, at + row.n
    base = F.create_map(*(F.lit(x) for item in before.items() for x in item)) if before else F.lit(None)
    coded = _recoded(blocks, frequency, lambda payload, table: rans.encode(np.frombuffer(payload, kind).astype(np.uint32), table))
    first = (F.col("offset") + base[F.col("part")]).cast("long") if before else F.col("offset")
    coded.select(first.alias("first"), "doc_ids", "lengths", "payload").write.option("compression", "none").parquet(f"{path}/blocks")


def _decoded(spark: SparkSession, path: str, *then) -> DataFrame:
    frequency = _table(spark.read.parquet(f"{path}/table"), "frequency")
    blocks = spark.read.parquet(f"{path}/blocks")
    return _recoded(blocks, frequency, lambda payload, table: rans.decode(payload, table).astype("<u4").tobytes(), *then)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The blocks under path with payload decoded to plain ids (little-endian, 32 bits each)."""
    return _decoded(spark, path)


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ends = np.cumsum([0, *row["lengths"]])
            payload = memoryview(row["payload"])
            sums = [zlib.crc32(payload[4 * a : 4 * b]) for a, b in zip(ends, ends[1:], strict=False)]
            columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + ends[:-1]), pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files: doc_id, start among all tokens, n_tokens, ids_crc32."""
    return _decoded(spark, path, _documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenised_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write docs to a new token file set in the session's shared folder and index it."""
    path = work_location(docs.sparkSession, "token-files")
    write_tokens(docs, path, tokens.tokenizer_path(tokenizer))
    return token_index(docs.sparkSession, path)


def token_file_report(spark: SparkSession, location: str) -> DataFrame:
    """Every document's place, length and checksum in the token files written from the stored documents."""
    return tokenised_documents(texts.table(spark, location, "documents"))
