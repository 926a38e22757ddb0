"""The order model on a hand-sized set of raw exports with worked-out results.

All ids, names and amounts below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from shopflow.plans.model import OrderModel
from shopflow.specs import CUSTOMERS, ORDER_ITEMS, ORDERS, RETURNS

CUSTOMER_ROWS = [
    ("C1", "2023-01-05", "Kenya", "Gold", "c1@example.com"),
    ("C1", "2023-01-05", "Kenya", "Gold", "c1@example.com"),
    ("C2", "05/03/2023", "Kenya", "SILVER", "c2@example.com"),
    ("C3", "junk", "Kenya", "gold", None),
    ("C4", "2023-04-01", "Ghana", "bronze", "c4@example.com"),
]
ORDER_ROWS = [
    ("O1", "C1", "2024-01-01", "completed", "100.00", "0"),
    ("O1", "C1", "2024-01-01", "completed", "100.0", "0"),
    ("O2", "C1", "07/01/2024", "completed", "200.00", "50"),
    ("O3", "C1", "2024-01-08", "completed", "100.00", "0"),
    ("O4", "C2", "2024-01-08", "completed", "400.00", "25"),
    ("O5", "C3", "2024-02-01", "cancelled", "-40.00", "0"),
    ("O6", "C4", "2024-02-30", "completed", "80.00", None),
    ("O7", "C9", "2024-02-02", "completed", "60.00", "0"),
    ("O8", None, "2024-02-03", "completed", "10.00", "0"),
    ("O9", "C2", "2024-02-04", "completed", "N/A", "0"),
]
ITEM_ROWS = [
    ("I1", "O1", "P1", "2", "25.00", "books"),
    ("I2", "O1", "P2", "1", "50.00", "books"),
    ("I3", "O2", "P3", "3.7", "100.00", "toys"),
    ("I4", "O4", "P4", "1", "100.00", None),
    ("I5", "O5", "P1", "1", "0.00", "books"),
    ("I6", "O6", "P3", "1", "80.00", "toys"),
    ("I7", "O8", "P1", "1", "10.00", "books"),
    ("I8", "O9", "P1", "1", "10.00", "books"),
    ("I9", "OX", "P1", "1", "10.00", "books"),
    ("I10", None, "P1", "1", "10.00", "books"),
    ("I11", "O3", "P1", "two", "10.00", "books"),
]
RETURN_ROWS = [
    ("R1", "O1", "2024-01-10", "damaged", "60.00"),
    ("R2", "O1", "11/01/2024", "damaged", "60.00"),
    ("R3", "O2", "2024-01-12", "late", "120.00"),
    ("R4", "O4", "2024-01-15", "late", "240.00"),
    ("R5", "O6", "2024-03-01", "other", "10.00"),
    ("R6", "OX", "2024-03-02", "other", "999.00"),
]


@pytest.fixture(scope="module")
def model(spark):
    raw = {
        CUSTOMERS.name: spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS.text_schema()),
        ORDERS.name: spark.createDataFrame(ORDER_ROWS, ORDERS.text_schema()),
        ORDER_ITEMS.name: spark.createDataFrame(ITEM_ROWS, ORDER_ITEMS.text_schema()),
        RETURNS.name: spark.createDataFrame(RETURN_ROWS, RETURNS.text_schema()),
    }
    return OrderModel(raw)


def _key(t):
    return tuple("" if v is None else str(v) for v in t)


def _set(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


def test_quarantine_and_clean_counts(model):
    assert _set(model.orders_rejected, "order_id") == [("O9",)]
    assert _set(model.order_items_rejected, "item_id") == [("I11",)]
    assert model.returns_rejected.count() == 0
    assert model.customers_clean.count() == 4
    assert model.orders_clean.count() == 7
    assert model.order_items_clean.count() == 10
    assert model.returns_clean.count() == 6
    i3 = model.order_items_clean.where("item_id = 'I3'").first()
    assert i3.quantity == 3


def test_net_amount(model):
    got = dict(_set(model.orders_enriched, "order_id", "net_amount"))
    assert got == {
        "O1": 100.0,
        "O2": 100.0,
        "O3": 100.0,
        "O4": 300.0,
        "O5": -40.0,
        "O6": None,
        "O7": 60.0,
    }


def test_orphans(model):
    assert _set(model.orphan_items, "item_id") == [("I10",), ("I7",), ("I8",), ("I9",)]
    assert model.orphan_items.columns[0] == "order_id"


def test_country_rank(model):
    got = _set(
        model.customer_country_rank,
        "country",
        "customer_id",
        "lifetime_net_spend",
        "spend_rank",
    )
    assert sorted(got, key=_key) == sorted(
        [
            ("Kenya", "C1", 300.0, 1),
            ("Kenya", "C2", 300.0, 1),
            ("Kenya", "C3", -40.0, 3),
            ("Ghana", "C4", None, 1),
            (None, "C9", 60.0, 1),
        ],
        key=_key,
    )


def test_rolling_seven_days(model):
    got = dict(_set(model.rolling_7d_orders, "order_id", "rolling_7d_order_count"))
    assert got == {"O1": 1, "O2": 2, "O3": 2, "O4": 1, "O5": 1, "O6": 1, "O7": 1}


def test_category_share(model):
    got = _set(
        model.category_revenue_share,
        "order_month",
        "category",
        "category_revenue",
        "monthly_revenue_share",
    )
    assert sorted(got, key=_key) == sorted(
        [
            ("2024-01", "books", 100.0, 0.2),
            ("2024-01", "toys", 300.0, 0.6),
            ("2024-01", None, 100.0, 0.2),
            ("2024-02", "books", 0.0, None),
            (None, "toys", 80.0, 1.0),
        ],
        key=_key,
    )


def test_return_flags_and_rates(model):
    flags = dict(_set(model.returns_enriched, "return_id", "refund_exceeds_order"))
    assert flags == {"R1": False, "R2": False, "R3": True, "R4": False, "R5": None}
    by_cat = {r.category: tuple(r)[1:] for r in model.return_rate_by_category.collect()}
    assert by_cat == {"books": (2, 1, 0.5), "toys": (2, 2, 1.0), None: (1, 1, 1.0)}
    by_tier = {r.customer_tier: tuple(r)[1:] for r in model.return_rate_by_tier.collect()}
    assert by_tier == {
        "gold": (4, 2, 0.5),
        "silver": (1, 1, 1.0),
        "bronze": (1, 1, 1.0),
        None: (1, 0, 0.0),
    }


def test_top_refunds_tie_broken_by_id(model):
    got = [tuple(r) for r in model.top_refund_customers.collect()]
    assert got == [("C1", 240.0), ("C2", 240.0), ("C4", 10.0)]


def test_dates_parsed(model):
    c2 = model.customers_clean.where("customer_id = 'C2'").first()
    assert c2.signup_date == dt.date(2023, 3, 5)
    assert c2.customer_tier == "silver"
    o6 = model.orders_clean.where("order_id = 'O6'").first()
    assert o6.order_date is None


def test_case_variants_survive_and_multiply_orders(spark):
    # Made-up rows: one customer exported twice with different tier case.
    customers = [
        ("C5", "2023-01-01", "Kenya", "Gold", "c5@example.com"),
        ("C5", "2023-01-01", "Kenya", "gold", "c5@example.com"),
    ]
    orders = [("O50", "C5", "2024-01-03", "completed", "10.00", "0")]
    items = [
        ("I50", "O50", "P1", "1", "4.00", "books"),
        ("I51", "O50", "P2", "1", "6.00", "toys"),
    ]
    returns = [("R50", "O50", "2024-01-05", "damaged", "10.00")]
    m = OrderModel(
        {
            CUSTOMERS.name: spark.createDataFrame(customers, CUSTOMERS.text_schema()),
            ORDERS.name: spark.createDataFrame(orders, ORDERS.text_schema()),
            ORDER_ITEMS.name: spark.createDataFrame(items, ORDER_ITEMS.text_schema()),
            RETURNS.name: spark.createDataFrame(returns, RETURNS.text_schema()),
        }
    )
    assert m.customers_clean.count() == 2
    assert m.orders_enriched.count() == 2
    by_cat = {r.category: (r.total_orders, r.returned_orders) for r in m.return_rate_by_category.collect()}
    assert by_cat == {"books": (1, 1), "toys": (1, 1)}
    assert [tuple(r) for r in m.top_refund_customers.collect()] == [("C5", 20.0)]
