"""Reports on ingestion: raw scans, typing, quarantine and how texts are read.

Every report takes a session and the location of the stored exports and
returns a lazy DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.parsing import (
    amount_value,
    count_value,
    date_shape,
    export_date,
    parse_failed,
)
from shopflow.operators import cleanse as cl
from shopflow.operators.relate import unmatched
from shopflow.operators.skew import SALT, salted_join
from shopflow.plans.model import OrderModel
from shopflow.sources.ingest import failure
from shopflow.sources.raw import read_export
from shopflow.specs import CUSTOMERS, ORDER_ITEMS, ORDERS, RETURNS, SOURCES

# (source, column) pairs holding money or percent text.
AMOUNT_FIELDS = (
    (ORDERS, "total_amount"),
    (ORDERS, "discount_pct"),
    (ORDER_ITEMS, "unit_price"),
    (RETURNS, "refund_amount"),
)
# (source, column) pairs holding export dates.
DATE_FIELDS = (
    (CUSTOMERS, "signup_date"),
    (ORDERS, "order_date"),
    (RETURNS, "return_date"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def raw_orders_scan(spark: SparkSession, location: str) -> DataFrame:
    """The raw order export, every column as its stored text."""
    return read_export(spark, location, ORDERS)


def orders_typed(spark: SparkSession, location: str) -> DataFrame:
    return OrderModel.from_location(spark, location).orders_typed


def order_items_typed(spark: SparkSession, location: str) -> DataFrame:
    return OrderModel.from_location(spark, location).order_items_typed


def returns_typed(spark: SparkSession, location: str) -> DataFrame:
    return OrderModel.from_location(spark, location).returns_typed


def orders_rejected(spark: SparkSession, location: str) -> DataFrame:
    return OrderModel.from_location(spark, location).orders_rejected


def order_items_rejected(spark: SparkSession, location: str) -> DataFrame:
    return OrderModel.from_location(spark, location).order_items_rejected


def returns_rejected(spark: SparkSession, location: str) -> DataFrame:
    return OrderModel.from_location(spark, location).returns_rejected


def quantity_parsing(spark: SparkSession, location: str) -> DataFrame:
    """Every distinct raw quantity text with its integer reading or rejection."""
    raw = read_export(spark, location, ORDER_ITEMS)
    counted = raw.groupBy("quantity").agg(F.count(F.lit(1)).alias("raw_rows"))
    value = count_value(F.col("quantity"))
    return counted.select(
        F.col("quantity").alias("raw_quantity"),
        value.alias("quantity"),
        parse_failed(F.col("quantity"), value).alias("rejected"),
        "raw_rows",
    )


def _texts_by_column(
    spark: SparkSession, location: str, fields
) -> dict[str, DataFrame]:
    """Per source table: (column_name, raw_text, raw_rows) for the listed
    columns, from one scan of the table."""
    by_table: dict[str, list[str]] = {}
    specs = {}
    for spec, column in fields:
        by_table.setdefault(spec.name, []).append(column)
        specs[spec.name] = spec
    out = {}
    for name, columns in by_table.items():
        raw = read_export(spark, location, specs[name]).select(*columns)
        long = raw.unpivot([], columns, "column_name", "raw_text")
        out[name] = long.groupBy("column_name", "raw_text").agg(
            F.count(F.lit(1)).alias("raw_rows")
        )
    return out


def amount_parsing(spark: SparkSession, location: str) -> DataFrame:
    """Every distinct raw money or percent text per column, with its reading."""
    frames = []
    for counted in _texts_by_column(spark, location, AMOUNT_FIELDS).values():
        value = amount_value(F.col("raw_text"))
        frames.append(
            counted.select(
                "column_name",
                "raw_text",
                value.alias("value"),
                parse_failed(F.col("raw_text"), value).alias("rejected"),
                "raw_rows",
            )
        )
    return _union(frames)


def date_normalization(spark: SparkSession, location: str) -> DataFrame:
    """Every distinct raw date text per column, with the date it reads as."""
    frames = [
        counted.select(
            "column_name",
            "raw_text",
            export_date(F.col("raw_text")).alias("parsed"),
            "raw_rows",
        )
        for counted in _texts_by_column(spark, location, DATE_FIELDS).values()
    ]
    return _union(frames)


def date_format_mix(spark: SparkSession, location: str) -> DataFrame:
    """How each date column's raw values split between the accepted shapes."""
    frames = []
    for spec, column in DATE_FIELDS:
        shape = date_shape(F.col(column))
        frames.append(
            read_export(spark, location, spec).agg(
                *[
                    F.count(F.when(shape == F.lit(s), F.lit(1))).alias(f"{s}_rows")
                    for s in ("iso", "day_first", "missing", "unparsed")
                ]
            ).select(
                F.lit(spec.table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "iso_rows",
                "day_first_rows",
                "missing_rows",
                "unparsed_rows",
            )
        )
    return _union(frames)


def source_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Per source: stored rows, typed rows and quarantined rows, in one scan."""
    frames = []
    for spec in SOURCES.values():
        raw = read_export(spark, location, spec)
        frames.append(
            raw.agg(
                F.count(F.lit(1)).alias("raw_rows"),
                F.count(F.when(failure(spec), F.lit(1))).alias("rejected_rows"),
            ).select(
                F.lit(spec.name).alias("source"),
                "raw_rows",
                (F.col("raw_rows") - F.col("rejected_rows")).alias("clean_rows"),
                "rejected_rows",
            )
        )
    return _union(frames)


def _dedup_inputs(model: OrderModel) -> dict[str, DataFrame]:
    return {
        CUSTOMERS.name: model.raw[CUSTOMERS.name],
        ORDERS.name: model.orders_typed,
        ORDER_ITEMS.name: model.order_items_typed,
        RETURNS.name: model.returns_typed,
    }


def _dedup_counts(model: OrderModel) -> list[DataFrame]:
    """Per source, rows entering de-duplication and distinct rows, in one pass:
    rows are grouped once by all columns and the groups are then counted."""
    frames = []
    for name, df in _dedup_inputs(model).items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        frames.append(
            groups.agg(
                F.sum("_copies").alias("rows_before"),
                F.count(F.lit(1)).alias("rows_after"),
            ).withColumn("source", F.lit(name))
        )
    return frames


def duplicate_rows_removed(spark: SparkSession, location: str) -> DataFrame:
    """Per source: rows entering de-duplication, rows left, rows removed."""
    model = OrderModel.from_location(spark, location)
    counts = reduce(lambda a, b: a.unionByName(b), _dedup_counts(model))
    return counts.select(
        "source",
        F.coalesce(F.col("rows_before"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.col("rows_after").cast("bigint"),
        (F.coalesce(F.col("rows_before"), F.lit(0)) - F.col("rows_after")).cast("bigint").alias("removed"),
    )


def csv_scan_summary(spec, stored: DataFrame, read_back: DataFrame) -> DataFrame:
    """One row for a CSV round trip of ``spec``'s export: rows read back, and
    how many fields were empty strings when stored and came back as NULL."""
    empties = [F.count(F.when(F.col(c) == F.lit(""), F.lit(1))) for c in spec.names]
    empty = reduce(lambda a, b: a + b, empties)
    both = stored.agg(F.lit(0).cast("bigint").alias("rows"), empty.alias("lost")).unionByName(
        read_back.agg(F.count(F.lit(1)).alias("rows"), (-empty).alias("lost"))
    )
    return both.agg(F.sum("rows").alias("rows"), F.sum("lost").alias("lost")).select(
        F.lit(spec.name).alias("source"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("lost").cast("bigint").alias("empty_to_null"),
    )


def _metrics(df: DataFrame, source: str, **metrics) -> DataFrame:
    """Several counts of ``df`` in one aggregate: one row, a column per metric."""
    return df.agg(*[m.alias(k) for k, m in metrics.items()]).withColumn(
        "source", F.lit(source)
    )


def _rows_where(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def data_quality_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per source, the defects the job absorbs (see :func:`model_quality`)."""
    return model_quality(OrderModel.from_location(spark, location))


def model_quality(m: OrderModel) -> DataFrame:
    """Per source, the defects the job absorbs, from one aggregate per table.

    ``duplicate_rows`` compares the rows entering de-duplication with the rows
    left; ``missing_key_rows`` counts cleaned rows without their key (orders:
    de-duplicated typed rows dropped for a missing key); ``null_date_rows``
    counts cleaned rows whose date did not parse; ``orphan_rows`` counts
    orders of unknown customers, orphan lines and orphan returns.
    """
    cust, orders, items, rets = CUSTOMERS.name, ORDERS.name, ORDER_ITEMS.name, RETURNS.name
    parts = []
    for spec in SOURCES.values():
        parts.append(
            _metrics(
                m.raw[spec.name],
                spec.name,
                raw_rows=F.count(F.lit(1)),
                rejected_rows=_rows_where(failure(spec)),
            )
        )
    # Orders and lines are moved once, by the key that tells orphans, before duplicates are removed.
    placed = salted_join(
        m.orders_by_customer.select("customer_id", "order_date", SALT),
        m.clean_customer_ids.distinct().withColumn("_known", F.lit(True)),
        "customer_id",
        "left",
        m.hot_customers,
    ).select("order_date", "_known", F.lit(False).alias("_keyless"))
    keyless = cl.drop_exact_duplicates(cl.missing_key_rows(m.orders_typed, ORDERS.required_keys))
    all_orders = placed.unionByName(keyless.select(F.lit(True).alias("_keyless")), allowMissingColumns=True)
    parents = m.clean_order_ids.distinct().withColumn("_known", F.lit(True))
    lines = m.order_lines.join(parents, "order_id", "left").select("order_id", "_known")
    all_lines = lines.unionByName(m.keyless_lines.select("order_id"), allowMissingColumns=True)
    parts += [
        _metrics(
            m.customers_clean,
            cust,
            _after=F.count(F.lit(1)),
            missing_key_rows=_rows_where(F.col("customer_id").isNull()),
            null_date_rows=_rows_where(F.col("signup_date").isNull()),
        ),
        _metrics(
            all_orders,
            orders,
            _after=F.count(F.lit(1)),
            missing_key_rows=_rows_where(F.col("_keyless")),
            null_date_rows=_rows_where(~F.col("_keyless") & F.col("order_date").isNull()),
            orphan_rows=_rows_where(~F.col("_keyless") & F.col("_known").isNull()),
        ),
        _metrics(
            all_lines,
            items,
            _after=F.count(F.lit(1)),
            missing_key_rows=_rows_where(F.col("order_id").isNull()),
            orphan_rows=_rows_where(F.col("_known").isNull()),
        ),
        _metrics(
            m.returns_clean,
            rets,
            _after=F.count(F.lit(1)),
            missing_key_rows=_rows_where(F.col("order_id").isNull()),
            null_date_rows=_rows_where(F.col("return_date").isNull()),
        ),
        _metrics(
            unmatched(m.returns_clean, m.clean_order_ids, "order_id"),
            rets,
            orphan_rows=F.count(F.lit(1)),
        ),
    ]
    metrics = ["raw_rows", "rejected_rows", "_after", "missing_key_rows", "null_date_rows", "orphan_rows"]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    wide = merged.groupBy("source").agg(
        *[F.max(F.col(k)).cast("bigint").alias(k) for k in metrics]
    )
    # Rows entering de-duplication are the typed rows (all rows for customers).
    return wide.select(
        "source",
        "raw_rows",
        "rejected_rows",
        (F.col("raw_rows") - F.col("rejected_rows") - F.col("_after")).alias("duplicate_rows"),
        "missing_key_rows",
        "null_date_rows",
        "orphan_rows",
    )


__all__ = [
    "amount_parsing",
    "csv_scan_summary",
    "data_quality_summary",
    "date_format_mix",
    "date_normalization",
    "duplicate_rows_removed",
    "order_items_rejected",
    "order_items_typed",
    "orders_rejected",
    "orders_typed",
    "quantity_parsing",
    "raw_orders_scan",
    "returns_rejected",
    "returns_typed",
    "source_ingest",
]
