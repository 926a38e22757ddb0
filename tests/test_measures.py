"""Skew-safe measures agree with their direct definitions."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopflow.operators.measures import rank_desc_within, with_trailing_day_count


def test_rank_matches_window_rank_with_hot_group(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # One group holds most rows; values repeat to force ties; some NULLs.
        group = "hot" if i % 3 else rng.choice(["a", "b", None])
        value = None if i % 97 == 0 else rng.randint(0, 200)
        rows.append((group, f"k{i}", value))
    df = spark.createDataFrame(rows, "g string, k string, v int")
    got = rank_desc_within(df, ["g"], "v", "r", slices=16)
    want = df.withColumn(
        "r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last()))
    )
    assert sorted(got.collect(), key=lambda r: r.k) == sorted(
        want.collect(), key=lambda r: r.k
    )


def test_trailing_count_matches_range_window(spark):
    rows = [
        ("c1", "2024-01-01"),
        ("c1", "2024-01-07"),
        ("c1", "2024-01-08"),
        ("c1", "2024-01-08"),
        ("c1", "2024-06-01"),
        ("c1", None),
        ("c1", None),
        ("c2", "2024-01-08"),
    ]
    df = spark.createDataFrame(rows, "c string, d string").withColumn(
        "d", F.to_date("d")
    )
    got = with_trailing_day_count(df, "c", "d", 7, "n")
    counts = sorted((r.c, str(r.d), r.n) for r in got.collect())
    assert counts == sorted(
        [
            ("c1", "2024-01-01", 1),
            ("c1", "2024-01-07", 2),
            ("c1", "2024-01-08", 3),
            ("c1", "2024-01-08", 3),
            ("c1", "2024-06-01", 1),
            ("c1", "None", 2),
            ("c1", "None", 2),
            ("c2", "2024-01-08", 1),
        ]
    )


def test_salted_join_equals_plain_join(spark):
    from shopflow.operators.skew import key_salts, salted_join

    # Made-up orders: one account places most of them; one key has no customer.
    orders = [(f"o{i}", "hot" if i % 4 else f"c{i % 7}") for i in range(400)]
    orders += [("o_null", None), ("o_ghost", "ghost")]
    customers = [("hot", "gold"), ("hot", "Gold"), ("c1", "silver"), ("c2", None)]
    left = spark.createDataFrame(orders, "order_id string, customer_id string")
    right = spark.createDataFrame(customers, "customer_id string, tier string")
    hot = key_salts(left, "customer_id", 8, least_rows=1)
    assert hot == {"hot": 6}
    for how in ("left", "inner", "left_anti", "left_semi"):
        plain = sorted(map(tuple, left.join(right, "customer_id", how).collect()), key=str)
        salted = sorted(
            map(tuple, salted_join(left, right, "customer_id", how, hot).collect()), key=str
        )
        assert salted == plain, how


def test_previous_within_matches_lag_with_hot_group(spark):
    from shopflow.operators.measures import previous_within

    rng = random.Random(11)
    rows = []
    for i in range(2000):
        # One order holds most events; made-up statuses and times.
        order = "hot" if i % 5 else f"o{i % 13}"
        rows.append((order, rng.randint(0, 500), i, rng.choice(["placed", "paid", "shipped"])))
    df = spark.createDataFrame(rows, "o string, t int, e int, s string")
    got = previous_within(df, ["o"], ["t", "e"], "s", "prev", slices=16)
    want = df.withColumn("prev", F.lag("s").over(Window.partitionBy("o").orderBy("t", "e")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_spread_entities_are_counted_in_place(spark):
    """Rows of a busy entity lie in several partitions, and none is moved to be counted. Made-up days."""
    from shopflow.operators.measures import with_trailing_day_count_in_place
    from shopflow.operators.skew import SALT, gathered_salted

    rows = [("busy" if i % 3 else f"c{i % 5}", None if i % 7 == 0 else f"2024-01-{1 + i * i % 28:02d}", i) for i in range(600)]
    df = spark.createDataFrame(rows, "entity string, day string, id int").withColumn("day", F.to_date("day"))
    hot = {"busy": 5}
    placed = gathered_salted(df, "entity", df, hot)
    assert placed.where("entity = 'busy'").select(SALT).distinct().count() == 5
    got = with_trailing_day_count_in_place(placed, "entity", "day", 7, "n", hot)
    want = with_trailing_day_count(df, "entity", "day", 7, "n")
    assert got.drop(SALT).dtypes == want.dtypes
    assert sorted(map(str, got.drop(SALT).collect())) == sorted(map(str, want.collect()))
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" not in plan
