"""Bounded-error summaries for very large order histories.

Each one is a mergeable sketch or a partially aggregated count, so the work
per task stays bounded however large a group is: HyperLogLog sketches for
distinct customers, greedy quantile summaries for order values, and
map-side-combined counts for frequent products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.lineage import durable
from shopflow.plans.model import OrderModel

# log2 of the HLL sketch size: 2^14 buckets give about 0.8% relative error.
HLL_LG_K = 14
# Quantile summary accuracy: rank error at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
# Minimum share of order lines for a frequent product.
FREQUENT_SHARE = 0.01


def approx_distinct_customers_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct ordering customers per order month (HLL sketch)."""
    clean = OrderModel.from_location(spark, location).orders_clean
    return clean.groupBy(
        F.date_format("order_date", "yyyy-MM").alias("order_month")
    ).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K)).alias(
            "customers"
        )
    )


def approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Median, 90th and 99th percentile of net order value per country."""
    enriched = OrderModel.from_location(spark, location).orders_enriched
    priced = enriched.where(F.col("net_amount").isNotNull())
    q = F.percentile_approx("net_amount", list(QUANTILES), QUANTILE_ACCURACY)
    summary = priced.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    )
    return summary.select(
        "country",
        "rows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_top_products(spark: SparkSession, location: str) -> DataFrame:
    """Products on at least one percent of cleaned order lines.

    Line counts per product are combined map-side before the shuffle, so each
    task holds one partial count per product it has seen. The total is the sum
    of these counts, lines without a product included.
    """
    lines = OrderModel.from_location(spark, location).order_items_clean
    counts = durable(
        lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines")), "product_lines"
    )
    total = counts.agg(F.sum("lines")).first()[0] or 0
    frequent = F.col("product_id").isNotNull() & (F.col("lines") >= FREQUENT_SHARE * total)
    return counts.where(frequent).select(
        "product_id",
        "lines",
        (F.col("lines").cast("double") / F.lit(float(total))).alias("share"),
    )
