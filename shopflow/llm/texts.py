"""Small helpers for operators that read whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lower-cases A-Z, keeps a-z, digits and every byte above 0x7F, and turns all else into a space.
PLAIN_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One stored Parquet table."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def raw(column: pa.Array) -> list[bytes]:
    """Each text's UTF-8 bytes; NULL counts as the empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def set_aside(docs: DataFrame, name: str) -> DataFrame:
    """docs with its column of that name, if any, under a name that no other column has."""
    taken, free = {c.lower() for c in docs.columns}, name
    while free.lower() in taken:
        free += "_"
    return docs.withColumnRenamed(name, free)


def per_batch(work: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable[[Iterable], Iterator]:
    """Turn a function of one Arrow batch into one for mapInArrow."""

    def all_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(work, batches)
        # The process serves later stages too, which need the memory.
        pa.default_memory_pool().release_unused()

    return all_batches


def hex_digest(column: Column | str) -> Column:
    """Lower-case hex SHA-256 of a text or binary column."""
    return F.sha2(F.col(column) if isinstance(column, str) else column, 256)
