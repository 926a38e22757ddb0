"""Streaming jobs over the order exports.

* :func:`ingest_orders` types each arriving order row and routes failures to a
  quarantine sink.
* :func:`maintain_rolling_orders` keeps enriched orders and per-day order
  counts current; the trailing 7-day counts are derived from the day counts,
  so an early-dated order arriving late raises the counts of the following
  six days automatically.
* :func:`maintain_category_revenue` joins arriving order lines to arriving
  orders in either order and keeps monthly category revenue current.

Exact duplicates are dropped, also across batches, so a copy arriving in a later
file is never counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.money import exact_line_revenue, exact_sum, to_double
from shopflow.operators.cleanse import drop_missing_keys, normalise
from shopflow.operators.measures import share_within, trailing_day_sum
from shopflow.operators.relate import enrich_orders
from shopflow.sources.ingest import rejected_rows, typed_rows
from shopflow.specs import ORDER_ITEMS, ORDERS
from shopflow.streaming.common import (
    BATCH_COLUMN,
    batch_writer,
    each_batch_once,
    export_stream,
    new_rows,
    read_batches,
    run_until_caught_up,
)


def _sub(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}"


def ingest_orders(
    spark: SparkSession,
    source: str,
    clean_sink: str,
    quarantine_sink: str,
    checkpoint: str,
    fmt: str = "parquet",
    files_per_trigger: int | None = None,
) -> None:
    """Type the order rows that have arrived under ``source`` since the last run.

    Each micro-batch is kept while it is written twice, so give a large backlog's
    number of ``files_per_trigger``.
    """
    raw = export_stream(spark, source, ORDERS.text_schema(), fmt, files_per_trigger)
    write_clean, write_rejected = batch_writer(clean_sink), batch_writer(quarantine_sink)

    def route(batch: DataFrame, batch_id: int) -> None:
        write_clean(typed_rows(batch, ORDERS), batch_id)
        write_rejected(rejected_rows(batch, ORDERS), batch_id)

    run_until_caught_up(raw.writeStream.foreachBatch(each_batch_once(route)), checkpoint)


def read_typed_orders(spark: SparkSession, clean_sink: str) -> DataFrame:
    return read_batches(spark, clean_sink, ORDERS.typed_schema())


def clean_order_stream(
    spark: SparkSession, source: str, fmt: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Typed and cleaned order rows, each exact duplicate once."""
    raw = export_stream(spark, source, ORDERS.text_schema(), fmt, files_per_trigger)
    deduped = typed_rows(raw, ORDERS).dropDuplicates()
    return normalise(drop_missing_keys(deduped, ORDERS.required_keys), ORDERS)


def maintain_rolling_orders(
    spark: SparkSession,
    source: str,
    customers_clean: DataFrame,
    sink: str,
    checkpoint: str,
    fmt: str = "parquet",
    hot_customers: dict | None = None,
    files_per_trigger: int | None = None,
) -> None:
    """Append newly arrived enriched orders and their per-day count increments.

    Orders of ``hot_customers`` are spread over many tasks in the customer join.
    """
    orders = clean_order_stream(spark, source, fmt, files_per_trigger)
    enriched = enrich_orders(orders, customers_clean, hot_customers)
    write_rows = batch_writer(_sub(sink, "rows"))
    write_days = batch_writer(_sub(sink, "days"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_rows(batch, batch_id)
        # Count the rows just written rather than recomputing the batch.
        written = spark.read.schema(batch.schema).parquet(
            f"{_sub(sink, 'rows')}/{BATCH_COLUMN}={batch_id}"
        )
        increments = written.groupBy("customer_id", "order_date").agg(
            F.count(F.lit(1)).alias("rows")
        )
        write_days(increments, batch_id)

    run_until_caught_up(enriched.writeStream.foreachBatch(apply), checkpoint)


def rolling_orders_view(spark: SparkSession, sink: str) -> DataFrame:
    """Every enriched order so far with its trailing 7-day order count."""
    rows = read_batches(spark, _sub(sink, "rows"))
    days = (
        read_batches(spark, _sub(sink, "days"))
        .groupBy("customer_id", "order_date")
        .agg(F.sum("rows").alias("rows"))
    )
    rolled = trailing_day_sum(
        days, "customer_id", "order_date", "rows", 7, "rolling_7d_order_count"
    )
    l, r = rows.alias("l"), rolled.alias("r")
    cond = (l["customer_id"] == r["customer_id"]) & l["order_date"].eqNullSafe(
        r["order_date"]
    )
    return l.join(r, cond, "inner").select(
        *[l[c] for c in rows.columns], r["rolling_7d_order_count"]
    )


def maintain_category_revenue(
    spark: SparkSession,
    items_source: str,
    orders_source: str,
    customers_clean: DataFrame,
    sink: str,
    checkpoint: str,
    fmt: str = "parquet",
    hot_customers: dict | None = None,
    files_per_trigger: int | None = None,
) -> None:
    """Append monthly category revenue increments of newly matched order lines.

    Lines and orders are stored until their partner arrives; lines whose order
    never arrives never count. Each batch joins what is new on either side to all
    rows so far. They are kept as files and not as stream state, which takes several
    times the room in memory and a look-up for every row.
    """
    sources = {"line": (items_source, ORDER_ITEMS), "order": (orders_source, ORDERS)}
    streams = [
        export_stream(spark, path, spec.text_schema(), fmt, files_per_trigger).select(
            *[(F.struct(*spec.names) if name == side else F.lit(None).cast(other.text_schema())).alias(name) for name, (_, other) in sources.items()]
        )
        for side, (path, spec) in sources.items()
    ]
    write = batch_writer(_sub(sink, "revenue"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        typed = {
            name: typed_rows(batch.where(F.col(name).isNotNull()).select(f"{name}.*"), spec)
            for name, (_, spec) in sources.items()
        }
        lines = new_rows(typed["line"].where(F.col("order_id").isNotNull()), _sub(sink, "lines"), batch_id)
        orders = new_rows(drop_missing_keys(typed["order"], ORDERS.required_keys), _sub(sink, "orders"), batch_id)
        enriched = enrich_orders(normalise(orders, ORDERS), customers_clean, hot_customers, ("is_new",))
        dated = enriched.select("order_id", "order_date", F.col("is_new").alias("_new_order"))
        matched = lines.join(dated, "order_id").where(F.col("is_new") | F.col("_new_order"))
        increments = matched.groupBy(
            F.date_format("order_date", "yyyy-MM").alias("order_month"), "category"
        ).agg(exact_sum(exact_line_revenue("quantity", "unit_price")).alias("revenue"))
        write(increments, batch_id)

    both = streams[0].unionByName(streams[1])
    run_until_caught_up(both.writeStream.foreachBatch(apply), checkpoint)


def category_revenue_view(spark: SparkSession, sink: str) -> DataFrame:
    """Monthly category revenue and shares over everything matched so far."""
    summed = (
        read_batches(spark, _sub(sink, "revenue"))
        .groupBy("order_month", "category")
        .agg(exact_sum("revenue").alias("_revenue"))
    )
    shared = share_within(summed, ["order_month"], "_revenue", "monthly_revenue_share")
    return shared.select(
        "order_month",
        "category",
        to_double("_revenue").alias("category_revenue"),
        "monthly_revenue_share",
    )
