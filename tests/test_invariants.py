"""Laws the order model keeps on stored data, under both ANSI settings."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from pyspark.sql import Window

from shopflow.plans.model import OrderModel
from shopflow.sources.raw import read_exports


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "non_ansi"])
def model(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield OrderModel.from_location(spark, data_dir("sf0.01"))
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_typed_plus_rejected_is_raw(model):
    for typed, rejected, raw in (
        (model.orders_typed, model.orders_rejected, model.raw["customer_orders"]),
        (model.order_items_typed, model.order_items_rejected, model.raw["order_items"]),
        (model.returns_typed, model.returns_rejected, model.raw["order_returns"]),
    ):
        assert typed.count() + rejected.count() == raw.count()


def test_orphans_plus_matched_lines_cover_clean_lines(model):
    clean = model.order_items_clean
    matched = clean.join(model.clean_order_ids.distinct(), "order_id", "left_semi")
    assert matched.count() + model.orphan_items.count() == clean.count()


def test_monthly_shares_sum_to_one(model):
    sums = (
        model.category_revenue_share.groupBy("order_month")
        .agg(F.sum("monthly_revenue_share").alias("s"), F.count("monthly_revenue_share").alias("n"))
        .where(F.col("n") > 0)
        .collect()
    )
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_rates_are_fractions(model):
    for df in (model.return_rate_by_category, model.return_rate_by_tier):
        assert all(0.0 <= r.return_rate <= 1.0 for r in df.collect())


def test_rolling_count_between_one_and_customer_rows(model):
    rows = model.rolling_7d_orders.withColumn(
        "_all", F.count(F.lit(1)).over(Window.partitionBy("customer_id"))
    )
    bad = rows.where(
        (F.col("rolling_7d_order_count") < 1)
        | (F.col("rolling_7d_order_count") > F.col("_all"))
    )
    assert bad.count() == 0


def test_results_do_not_depend_on_input_partitioning(spark, model):
    spread = {k: v.repartition(5) for k, v in read_exports(spark, data_dir("sf0.01")).items()}
    other = OrderModel(spread)
    for name in ("customer_country_rank", "category_revenue_share", "top_refund_customers"):
        a = sorted(map(tuple, model.table(name).collect()), key=str)
        b = sorted(map(tuple, other.table(name).collect()), key=str)
        assert a == b, name
