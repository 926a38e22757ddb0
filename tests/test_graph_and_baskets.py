"""Components, basket pairs and range-slice measures against plain versions, on skewed rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from shopflow.operators.graph import connected_components
from shopflow.operators.measures import last_known_within, running_sum
from shopflow.operators.skew import gathered
from shopflow.plans.basket_reports import basket_pairs, refunds_by_product
from shopflow.plans.customer_reports import account_persons, month_pairs, monthly_customer_sketches, united_sketches


def test_components_of_chains_and_odd_links(spark):
    links = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(150)] + [("x", "x"), ("p", None), ("z", "y"), ("z", "y")]
    random.Random(1).shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a string, b string"))
    expected = {f"n{i:03d}": "n000" for i in range(151)} | {"y": "y", "z": "y"}
    assert sorted(map(tuple, found.collect())) == sorted(expected.items())


def test_accounts_are_one_person_by_chains_and_common_emails(spark):
    # Made-up addresses: a chain of accounts, one address that a third of all share, blank ones.
    rows = [(f"c{i:03d}", f"A{i}@x.example ") for i in range(60)] + [(f"c{i + 1:03d}", f" a{i}@X.example") for i in range(60)]
    rows += [(f"k{i:03d}", "desk@x.example") for i in range(60)] + [("b1", " "), ("b2", ""), ("b3", None), (None, "desk@x.example")]
    found = dict(map(tuple, account_persons(spark.createDataFrame(rows, "customer_id string, email string")).collect()))
    assert found == {f"c{i:03d}": "c000" for i in range(61)} | {f"k{i:03d}": "k000" for i in range(60)}


def test_basket_pairs_of_a_huge_basket_and_a_common_item(spark):
    pick = random.Random(2)
    baskets = {(f"o{i}", f"p{pick.randint(0, 40)}") for i in range(200) for _ in range(4)}
    baskets |= {(f"o{i}", "common") for i in range(0, 200, 3)} | {("huge", f"p{i}") for i in range(70)}
    held = {}
    for basket, item in baskets:
        held.setdefault(basket, set()).add(item)
    expected = Counter(pair for items in held.values() for pair in combinations(sorted(items), 2))
    frame = spark.createDataFrame(sorted(baskets), "basket string, item string")
    for square in (7, 200):
        found = {(r.item, r.companion): r.together for r in basket_pairs(frame, square).collect()}
        assert found == expected


def test_running_sums_and_last_values_cross_slices(spark):
    pick = random.Random(3)
    rows = [(pick.choice(["hot"] * 4 + ["a", "b"]), pick.randint(0, 90), i, pick.choice([None, None, f"v{i}"]), pick.randint(-3, 3)) for i in range(600)]
    frame = spark.createDataFrame(rows, "g string, t int, i int, v string, n int")
    summed = {r.i: r.up_to for r in running_sum(frame, "t", "n", "up_to", slices=9).collect()}
    assert summed == {i: sum(r[4] for r in rows if r[1] <= t) for _, t, i, _, _ in rows}
    known = {r.i: r.v for r in last_known_within(frame, "g", ["t", "i"], "v", slices=9).collect()}
    for g, t, i, _, _ in rows:
        before = [r for r in rows if r[0] == g and (r[1], r[2]) <= (t, i) and r[3]]
        assert known[i] == (max(before, key=lambda r: (r[1], r[2]))[3] if before else None)


def test_returning_customers_stay_within_the_stated_error(spark):
    pick = random.Random(4)
    orders = [(f"c{pick.randint(0, 60_000)}", f"2024-0{m}-10") for m in (1, 2, 3) for _ in range(40_000)] + [("c1", None)]
    frame = spark.createDataFrame(orders, "customer_id string, day string").withColumn("order_date", F.to_date("day"))
    # Sketches of parts, stored at different times, are united per month.
    parts = monthly_customer_sketches(frame.where("customer_id < 'c3'")).union(monthly_customer_sketches(frame.where("customer_id >= 'c3'")))
    months = {f"2024-0{m}": {c for c, d in orders if d and d[6] == str(m)} for m in (1, 2, 3)}
    found = month_pairs(united_sketches(parts)).collect()
    assert len(found) == 3
    for r in found:
        first, later = months[r.first_month], months[r.later_month]
        allowed = 0.05 * len(first | later)
        assert abs(r.returning_customers - len(first & later)) <= allowed
        assert abs(r.lost_customers - len(first - later)) <= allowed


def test_refunds_remove_duplicate_lines_after_moving_them(spark, tmp_path):
    """Made-up lines: no task collects the distinct lines of a whole input split."""
    line = "item_id string, order_id string, product_id string, quantity string, unit_price string, category string"
    tables = {
        "order_items": ([("I1", "O1", "P1", "1", "30", "a")] * 2 + [("I2", "O1", "P2", "1", "10", "a"), ("I3", None, "P1", "1", "5", "a")], line),
        "customer_orders": ([("O1", "C1", "2024-01-01", "shipped", "40", "0")], "order_id string, customer_id string, order_date string, status string, total_amount string, discount_pct string"),
        "order_returns": ([("R1", "O1", "2024-01-05", "damaged", "8")], "return_id string, order_id string, return_date string, reason string, refund_amount string"),
        "customers": ([("C1", "2023-01-01", "Kenya", "gold", "c1@example.com")], "customer_id string, signup_date string, country string, customer_tier string, email string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    df = refunds_by_product(spark, str(tmp_path))
    assert {(r.product_id, r.line_revenue, r.refunds) for r in df.collect()} == {("P1", 30.0, 6.0), ("P2", 10.0, 2.0)}
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [order_id" in plan


def test_gathering_uses_more_partitions_for_more_rows(spark):
    rows = spark.range(1000).selectExpr("cast(id as string) AS key")
    assert gathered(rows, "key", rows, rows_of_task=20).rdd.getNumPartitions() == 50
    one_key = spark.range(3000).selectExpr("'a' AS key")
    assert gathered(one_key, "key", one_key, rows_of_task=1000).rdd.getNumPartitions() == one_key.rdd.getNumPartitions()
