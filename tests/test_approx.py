"""Bounded-error summaries stay within their stated bounds of the exact answers."""

from __future__ import annotations

import os

import pytest
from conftest import data_dir, data_root
from pyspark.sql import functions as F

from shopflow.plans import approx_reports as ap
from shopflow.plans.model import OrderModel


def _locations():
    locs = [data_dir("sf0.001"), data_dir("sf0.01")]
    odd = os.path.join(data_root(), "odd")
    return locs + ([odd] if os.path.isdir(odd) else [])


@pytest.mark.parametrize("location", _locations(), ids=os.path.basename)
def test_distinct_customers_within_five_percent(spark, location):
    clean = OrderModel.from_location(spark, location).orders_clean
    exact = {
        r.m: r.n
        for r in clean.groupBy(F.date_format("order_date", "yyyy-MM").alias("m"))
        .agg(F.countDistinct("customer_id").alias("n"))
        .collect()
    }
    est = {r.order_month: r.customers for r in ap.approx_distinct_customers_by_month(spark, location).collect()}
    assert set(est) == set(exact)
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.05 * n, (month, est[month], n)


@pytest.mark.parametrize("location", _locations(), ids=os.path.basename)
def test_quantiles_within_rank_error(spark, location):
    enriched = OrderModel.from_location(spark, location).orders_enriched
    values = {}
    for r in enriched.where(F.col("net_amount").isNotNull()).select("country", "net_amount").collect():
        values.setdefault(r.country, []).append(r.net_amount)
    got = ap.approx_order_value_quantiles(spark, location).collect()
    assert {r.country for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.country])
        n = len(vals)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            below = sum(1 for x in vals if x < v) / n
            at_or_below = sum(1 for x in vals if x <= v) / n
            assert below - 0.01 <= q <= at_or_below + 0.01, (r.country, q, v)


@pytest.mark.parametrize("location", _locations(), ids=os.path.basename)
def test_frequent_products_listed(spark, location):
    lines = OrderModel.from_location(spark, location).order_items_clean
    total = lines.count()
    exact = {
        r.product_id: r.n
        for r in lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    got = {r.product_id: r.lines for r in ap.approx_top_products(spark, location).collect()}
    for pid, n in exact.items():
        if n >= 0.01 * total:
            assert pid in got
        if n < 0.009 * total:
            assert pid not in got
    for pid, n in got.items():
        assert abs(n - exact[pid]) <= 0.001 * total
