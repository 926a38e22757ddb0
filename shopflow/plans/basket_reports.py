"""Reports on what an order's lines hold: products bought together, refunds and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.money import (
    exact,
    exact_difference,
    exact_line_revenue,
    exact_sum,
    to_double,
)
from shopflow.operators.lineage import durable
from shopflow.operators.skew import every_salt
from shopflow.plans.model import OrderModel

#: Products of one basket that one task pairs with as many others.
SQUARE = 200


def basket_pairs(baskets: DataFrame, square: int = SQUARE) -> DataFrame:
    """How many baskets hold both of two items: item, companion (the larger one), together.

    ``baskets`` has distinct rows (basket, item). Pairs are made inside each basket
    by a join. A basket of more than ``square`` items is cut into squares, each a
    join key of its own, so a huge basket is paired by many tasks.
    """
    sizes = baskets.groupBy("basket").agg(F.ceil(F.count(F.lit(1)) / square).cast("int").alias("parts"))
    sized = baskets.join(sizes.where("parts > 1"), "basket", "left").select(
        "basket", "item", F.coalesce("parts", F.lit(1)).alias("parts")
    )
    own = F.pmod(F.xxhash64("item"), F.col("parts")).cast("int")
    every = every_salt(F.col("parts"))
    rows = sized.select("basket", F.col("item").alias("item"), own.alias("row"), every.alias("column"))
    columns = sized.select("basket", F.col("item").alias("companion"), every.alias("row"), own.alias("column"))
    pairs = rows.join(columns, ["basket", "row", "column"]).where("item < companion")
    return pairs.groupBy("item", "companion").agg(F.count(F.lit(1)).alias("together"))


def products_bought_together(
    spark: SparkSession, location: str, companions: int = 5
) -> DataFrame:
    """For every product, the products most often bought in the same order.

    Only orders that were kept count. A window rank with a limit keeps each task's
    best rows before the shuffle, so a product with very many companions is never
    gathered.
    """
    m = OrderModel.from_location(spark, location)
    lines = m.order_items_typed.select(F.col("order_id").alias("basket"), F.col("product_id").alias("item"))
    orders = m.clean_order_ids.select(F.col("order_id").alias("basket"))
    baskets = durable(lines.dropna().distinct().join(orders, "basket", "left_semi"), "baskets")
    held = baskets.groupBy("item").agg(F.count(F.lit(1)).alias("orders"))
    all_orders = baskets.select("basket").distinct().count()

    pairs = basket_pairs(baskets)
    both = pairs.union(pairs.select("companion", "item", "together")).toDF(
        "product_id", "companion_id", "orders_together"
    )
    order = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")
    best = both.withColumn("position", F.row_number().over(order)).where(F.col("position") <= companions)
    named = best.join(held.toDF("product_id", "_orders"), "product_id").join(
        held.toDF("companion_id", "_companion_orders"), "companion_id"
    )
    confidence = F.col("orders_together") / F.col("_orders")
    return named.select(
        "product_id",
        "position",
        "companion_id",
        "orders_together",
        confidence.alias("confidence"),
        (confidence / (F.col("_companion_orders") / F.lit(all_orders))).alias("lift"),
    )


def order_total_check(spark: SparkSession, location: str) -> DataFrame:
    """Every cleaned order's stated total beside the exact sum of its lines."""
    m = OrderModel.from_location(spark, location)
    lines = m.order_items_clean.where(F.col("order_id").isNotNull())
    summed = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum(exact_line_revenue("quantity", "unit_price")).alias("_total"),
        F.bool_or(F.col("quantity").isNull() | F.col("unit_price").isNull()).alias("_unknown"),
    )
    joined = m.orders_clean.join(summed, "order_id", "left").withColumn(
        "difference", exact_difference(exact("total_amount"), "_total")
    )
    lines_count = F.coalesce(F.col("lines"), F.lit(0))
    outcome = (
        F.when(lines_count == 0, "no_lines")
        .when(F.col("total_amount").isNull() | F.col("_unknown"), "unknown")
        .when(F.col("difference") == 0, "equal")
        .otherwise("different")
    )
    return joined.select(
        "order_id",
        "customer_id",
        "total_amount",
        lines_count.alias("lines"),
        to_double("_total").alias("lines_total"),
        "difference",
        outcome.alias("outcome"),
    )


def refunds_by_product(spark: SparkSession, location: str) -> DataFrame:
    """Each order's refunds shared among its products by line revenue.

    Only lines with positive revenue of kept orders count. Shares are doubles.
    """
    m = OrderModel.from_location(spark, location)
    revenue = exact_line_revenue("quantity", "unit_price")
    lines = (
        m.order_lines.join(m.clean_order_ids, "order_id", "left_semi")
        .withColumn("_revenue", revenue)
        .where(to_double("_revenue") > 0)
        .groupBy("order_id", "product_id")
        .agg(exact_sum("_revenue").alias("_revenue"))
        .withColumn("_total", exact_sum("_revenue", Window.partitionBy("order_id")))
    )
    refunds = (
        m.returns_clean.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(exact_sum(exact("refund_amount")).alias("_refund"))
    )
    rate = F.coalesce(to_double("_refund") / to_double("_total"), F.lit(0.0))
    shared = lines.join(refunds, "order_id", "left").withColumn("_refund", to_double("_revenue") * rate)
    summed = shared.groupBy("product_id").agg(
        to_double(exact_sum("_revenue")).alias("line_revenue"), F.sum("_refund").alias("refunds")
    )
    return summed.withColumn("refund_rate", F.col("refunds") / F.col("line_revenue"))
