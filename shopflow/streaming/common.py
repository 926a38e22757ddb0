"""Shared pieces of the streaming jobs.

Sources are folders where export files arrive; each job reads them with a
declared schema, keeps its progress and operator state in a checkpoint folder
on shared storage, and writes every micro-batch to ``<sink>/batch_id=<n>``
with overwrite. A batch replayed after a failure therefore replaces its own
earlier attempt instead of adding a copy: delivery is exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

BATCH_COLUMN = "batch_id"


def export_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    fmt: str = "parquet",
    files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Files arriving under ``source`` (a folder or glob) as a stream."""
    reader = spark.readStream.schema(schema).format(fmt).options(**options)
    if fmt == "csv":
        reader = reader.option("header", "true").option("enforceSchema", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.load(source)


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer replacing ``<path>/batch_id=<n>`` idempotently."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return write


def each_batch_once(apply: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a micro-batch function that reads its batch more than once: the
    batch is computed once and kept for the duration of the call."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            apply(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has arrived, then stop; resumable from ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def new_rows(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Store the distinct ``rows`` of a batch that no earlier one stored; returns all rows so far.

    Column ``is_new`` marks those of this batch. NULL equals NULL.
    """
    spark, schema = rows.sparkSession, rows.schema
    earlier = read_batches(spark, path, schema, batch_id).withColumn("is_new", F.lit(False))
    seen = rows.withColumn("is_new", F.lit(True)).unionByName(earlier)
    fresh = seen.groupBy(*rows.columns).agg(F.bool_and("is_new").alias("is_new")).where("is_new")
    batch_writer(path)(fresh.drop("is_new"), batch_id)
    stored = spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")
    return earlier.unionByName(stored.withColumn("is_new", F.lit(True)))


def read_batches(
    spark: SparkSession, path: str, schema: T.StructType | None = None, before: int | None = None
) -> DataFrame:
    """All micro-batch outputs under ``path``, or those of the batches ``before`` one, without the batch column.

    ``schema`` describes the rows; with it, a path that does not exist yet holds
    none. Any other failure, such as a damaged file, is an error.
    """
    if schema is None:
        return spark.read.parquet(path).drop(BATCH_COLUMN)
    try:
        found = spark.read.schema(schema).parquet(path)
        if before is not None and BATCH_COLUMN in found.columns:
            found = found.where(F.col(BATCH_COLUMN) < before)
        return found.drop(BATCH_COLUMN)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The row emitted last (highest batch) for each key of an update log."""
    log = spark.read.parquet(path)
    latest = Window.partitionBy(*keys)
    return (
        log.withColumn("_last", F.max(BATCH_COLUMN).over(latest))
        .where(F.col(BATCH_COLUMN) == F.col("_last"))
        .drop("_last", BATCH_COLUMN)
    )
