"""The batch job run incrementally as export files arrive.

Each source folder is watched by a file stream whose checkpoint records which
files were already taken, so every arrived file is ingested exactly once, also
across a stop and restart. Raw rows are appended to a raw store on shared
storage, with a mark on those whose numbers don't read; after each arrival the whole order model is rebuilt over everything
stored so far and republished, so de-duplication, orphan checks, windows and
ranks always span all files, and a line that arrives before its order is
matched as soon as the order is in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopflow.operators.lineage import scratch_space
from shopflow.plans.model import OrderModel
from shopflow.plans.publish import dataset_row_counts, publish, published_schemas
from shopflow.sources.ingest import FAILS, checked
from shopflow.specs import SOURCES, SourceSpec
from shopflow.streaming.common import (
    batch_writer,
    export_stream,
    read_batches,
    run_until_caught_up,
)


def _sub(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}"


def _checked_writer(path: str, spec: SourceSpec) -> Callable[[DataFrame, int], None]:
    """Stores each micro-batch with the outcome of its number checks."""
    write = batch_writer(path)
    return lambda rows, batch_id: write(checked(rows, spec) if spec.numeric else rows, batch_id)


def ingest_arrivals(
    spark: SparkSession,
    arrivals: dict[str, str],
    raw_store: str,
    checkpoint: str,
    fmt: str = "parquet",
    files_per_trigger: int | None = None,
) -> None:
    """Append the raw rows of newly arrived export files to the raw store.

    ``arrivals`` maps source name to the folder (or glob) its files land in; a
    backlog is taken ``files_per_trigger`` files at a time.
    """
    for name, source in arrivals.items():
        spec = SOURCES[name]
        stream = export_stream(spark, source, spec.text_schema(), fmt, files_per_trigger)
        writer = stream.writeStream.foreachBatch(_checked_writer(_sub(raw_store, name), spec))
        run_until_caught_up(writer, _sub(checkpoint, name))


def stored_exports(spark: SparkSession, raw_store: str) -> dict[str, DataFrame]:
    """Everything ingested so far, per source, in declared column order.

    Sources with numbers end with the stored outcome of their checks, NULL in files
    that were stored without it.
    """

    def stored(name: str, spec: SourceSpec) -> DataFrame:
        marks = [T.StructField(FAILS, T.BooleanType())] if spec.numeric else []
        schema = T.StructType([*spec.text_schema(), *marks])
        return read_batches(spark, _sub(raw_store, name), schema).select(*schema.names)

    return {name: stored(name, spec) for name, spec in SOURCES.items()}


def run_incremental_etl(
    spark: SparkSession,
    arrivals: dict[str, str],
    work: str,
    output: str,
    fmt: str = "parquet",
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest new arrivals, then republish every dataset over all rows so far.

    ``work`` holds the raw store and the stream checkpoints; rerunning with the
    same ``work`` resumes where the last run stopped.
    """
    raw_store, checkpoint = _sub(work, "raw"), _sub(work, "checkpoints")
    ingest_arrivals(spark, arrivals, raw_store, checkpoint, fmt, files_per_trigger)
    with scratch_space(spark):
        model = OrderModel(stored_exports(spark, raw_store), reuse_enriched=True)
        publish(model, output)
        schemas = published_schemas(model)
    return dataset_row_counts(spark, output, schemas)
