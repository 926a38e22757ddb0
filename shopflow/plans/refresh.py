"""Keeping published monthly partitions current when new and back-filled orders arrive.

Only months that new orders can change are computed again, and of those only the ones whose
rows really differ are replaced. The files of all other months stay untouched.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators.lineage import durable
from shopflow.operators.measures import with_trailing_day_count_in_place
from shopflow.operators.skew import SALT
from shopflow.plans.model import OrderModel
from shopflow.plans.publish import PARTITION_COLUMNS, cached, with_partition_columns

#: A day's orders count on that day and the six after it.
DAYS = 7


#: Stands for the month of a missing date; no date is so late.
NO_MONTH = 1_000_000


def _month(day: Column) -> Column:
    """Months since January 1970, so that months are plain numbers.

    The day is named only once, as filters read it from its text wherever it is named.
    """
    months = F.months_between(F.trunc(day, "month"), F.lit(dt.date(1970, 1, 1)))
    return F.coalesce(months.cast("int"), F.lit(NO_MONTH))


def touched_months(arrived: DataFrame) -> set:
    """Months whose counts newly arrived orders (order_date) can change."""
    reach = F.explode(F.array("order_date", F.date_add("order_date", DAYS - 1))).alias("day")
    return {r[0] for r in arrived.select(reach).select(_month(F.col("day"))).distinct().collect()}


def orders_near(model: OrderModel, months: set) -> DataFrame:
    """The enriched orders of ``months`` and of the month before each, whose last days count in it.

    They are gathered by customer and salt.
    """
    near = months | {m - 1 for m in months}
    return model.enriched_by_customer.where(_month(F.col("order_date")).isin(near))


def rolling_months(near: DataFrame, months: set, hot_customers: dict) -> DataFrame:
    """The orders of ``months`` with their trailing seven-day counts and partition columns.

    ``near`` comes from :func:`orders_near`.
    """
    counted = with_trailing_day_count_in_place(
        near, "customer_id", "order_date", DAYS, "rolling_7d_order_count", hot_customers
    )
    return with_partition_columns(counted.where(_month(F.col("order_date")).isin(months)).drop(SALT))


def _contents(rows: DataFrame) -> DataFrame:
    """Per partition: its rows and two sums of row hashes, equal exactly for equal rows with repeats."""
    columns = sorted(c for c in rows.columns if c not in PARTITION_COLUMNS)
    wide = lambda *c: F.sum(F.xxhash64(*c).cast("decimal(20,0)"))
    return rows.groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"), wide(*columns).alias("sum"), wide(F.lit("second"), *columns).alias("sum2")
    )


def _published(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def refresh_rolling_orders(model: OrderModel, arrived: DataFrame, path: str) -> DataFrame:
    """Bring the rolling counts published under ``path`` up to date and say what changed.

    ``model`` spans all orders so far, ``arrived`` has the ``order_date`` of the cleaned new ones. Returns one
    row per partition now published: order_year, order_month, rows, rewritten. A run that
    stops half-way is repaired by the next one over the same arrivals.
    """
    spark = arrived.sparkSession
    months = touched_months(arrived)
    with cached(orders_near(model, months)) as (near,):
        new = durable(rolling_months(near, months, model.hot_customers), "refreshed-months")
    same = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in PARTITION_COLUMNS])
    old = _contents(_published(spark, path, new.schema)).alias("old")
    differs = F.col("new.rows").isNotNull() & ~(
        F.col("old.sum").eqNullSafe(F.col("new.sum")) & F.col("old.sum2").eqNullSafe(F.col("new.sum2")) & F.col("old.rows").eqNullSafe(F.col("new.rows"))
    )
    known = F.col("new.rows").isNotNull()
    report = durable(
        old.join(_contents(new).alias("new"), same, "full").select(
            *[F.when(known, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in PARTITION_COLUMNS],
            F.coalesce("new.rows", "old.rows").alias("rows"),
            differs.alias("rewritten"),
        ),
        "refresh-report",
    )
    changed = report.where("rewritten").select(*PARTITION_COLUMNS).alias("old")
    rows = new.alias("new").join(F.broadcast(changed), same, "left_semi")
    (
        rows.hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )
    return report
