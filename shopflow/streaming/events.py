"""Streaming jobs over the order status feed.

The feed is read in arrival order. Redelivered copies share an ``event_id``
and are dropped by de-duplication state keyed on it, however late they come.
Keyed results (current status per order, counts per hour and status, placed
and delivered times per order) are kept in Spark's state store and emitted in
update mode; each micro-batch's updated rows go to an update log, and a
table view reads the last version of every key. A backlog is read in one
micro-batch, or ``files_per_trigger`` files at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.specs import STATUS_EVENTS_SCHEMA
from shopflow.streaming.common import (
    batch_writer,
    export_stream,
    latest_per_key,
    run_until_caught_up,
)


def _events(
    spark: SparkSession, source: str, fmt: str, files_per_trigger: int | None = None
) -> DataFrame:
    return export_stream(spark, source, STATUS_EVENTS_SCHEMA, fmt, files_per_trigger)


def deduplicate_events(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    fmt: str = "parquet",
    files_per_trigger: int | None = None,
) -> None:
    """Append every event id once to a Parquet sink (exactly-once file sink)."""
    distinct = _events(spark, source, fmt, files_per_trigger).dropDuplicates(["event_id"])
    writer = distinct.writeStream.format("parquet").option("path", sink)
    run_until_caught_up(writer.outputMode("append"), checkpoint)


def read_distinct_events(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(STATUS_EVENTS_SCHEMA).parquet(sink)


def maintain_current_status(
    spark: SparkSession,
    source: str,
    log: str,
    checkpoint: str,
    fmt: str = "parquet",
    files_per_trigger: int | None = None,
) -> None:
    """Upsert each order's current status: the latest event time, then the
    larger event id. An older late event only raises the event count."""
    distinct = _events(spark, source, fmt, files_per_trigger).dropDuplicates(["event_id"])
    current = distinct.groupBy("order_id").agg(
        F.max(F.struct("event_time", "event_id", "status")).alias("current"),
        F.count(F.lit(1)).alias("events"),
    )
    writer = current.writeStream.outputMode("update").foreachBatch(batch_writer(log))
    run_until_caught_up(writer, checkpoint)


def current_status_view(spark: SparkSession, log: str) -> DataFrame:
    """One row per order with its current status."""
    latest = latest_per_key(spark, log, ["order_id"])
    return latest.select(
        "order_id",
        F.col("current.status").alias("status"),
        F.col("current.event_time").alias("event_time"),
        F.col("current.event_id").alias("event_id"),
        "events",
    )


def maintain_hourly_status_counts(
    spark: SparkSession,
    source: str,
    log: str,
    checkpoint: str,
    fmt: str = "parquet",
    files_per_trigger: int | None = None,
) -> None:
    """Distinct events per one-hour event-time window and status.

    No watermark: a late event still updates its window, so every event
    counts in its own hour however late it arrives.
    """
    distinct = _events(spark, source, fmt, files_per_trigger).dropDuplicates(["event_id"])
    counts = distinct.groupBy(F.window("event_time", "1 hour"), "status").agg(
        F.count(F.lit(1)).alias("events")
    )
    flat = counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "status",
        "events",
    )
    writer = flat.writeStream.outputMode("update").foreachBatch(batch_writer(log))
    run_until_caught_up(writer, checkpoint)


def hourly_status_view(spark: SparkSession, log: str) -> DataFrame:
    return latest_per_key(spark, log, ["window_start", "status"]).select(
        "window_start", "window_end", "status", "events"
    )


def maintain_fulfilment(
    spark: SparkSession,
    source: str,
    log: str,
    checkpoint: str,
    fmt: str = "parquet",
    files_per_trigger: int | None = None,
) -> None:
    """Per order, the earliest placed and earliest delivered event times."""
    events = _events(spark, source, fmt, files_per_trigger)
    times = events.groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "placed", F.col("event_time"))).alias(
            "placed_at"
        ),
        F.min(F.when(F.col("status") == "delivered", F.col("event_time"))).alias(
            "delivered_at"
        ),
    )
    writer = times.writeStream.outputMode("update").foreachBatch(batch_writer(log))
    run_until_caught_up(writer, checkpoint)


def fulfilment_view(spark: SparkSession, log: str) -> DataFrame:
    """Orders seen both placed and delivered, with the hours in between."""
    latest = latest_per_key(spark, log, ["order_id"])
    done = latest.where(F.col("placed_at").isNotNull() & F.col("delivered_at").isNotNull())
    micros = F.unix_micros("delivered_at") - F.unix_micros("placed_at")
    return done.select(
        "order_id",
        "placed_at",
        "delivered_at",
        (micros.cast("double") / F.lit(3_600_000_000.0)).alias("hours_to_deliver"),
    )
