"""Quarantined rows come back once their numbers are in plain form."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from test_model import CUSTOMER_ROWS

from shopflow.functions.parsing import plain_number
from shopflow.plans.publish import publish_exports, read_published
from shopflow.plans.replay import replay_quarantine
from shopflow.specs import CUSTOMERS, ORDER_ITEMS, ORDERS, RETURNS

PLAIN = {
    "$5.00": "5.00",
    " 1,234.50 ": "1234.50",
    "$1,000": "1000",
    "1,000,000": "1000000",
    "12,50": "12,50",
    "1,0000": "1,0000",
    "1,000,50": "1,000,50",
    "1,2,3.5": "123.5",
    "1.5,000": "1.5000",
    "-$5": "-$5",
    "$$5": "$5",
    "": "",
    None: None,
}

# Made-up exports with numbers that don't read as they are.
ORDER_ROWS = [
    ("O1", "C1", "2024-01-01", "completed", "$1,100.00", "0"),
    ("O1", "C1", "2024-01-01", "completed", "1100.00", "0"),
    ("O2", "C2", "2024-01-02", "completed", "$20", "5"),
    ("O3", "C2", "2024-01-03", "completed", "$30", "5 percent"),
]
ITEM_ROWS = [("I1", "O2", "P1", "1,000", "$0.02", "books"), ("I2", "O3", "P1", "1", "30", "books")]
RETURN_ROWS = [("R1", "O2", "2024-01-09", "late", " $20.00"), ("R2", "O1", "2024-01-09", "late", "12,50")]


def test_plain_numbers(spark):
    rows = spark.createDataFrame([(t,) for t in PLAIN], "t string")
    assert {r.t: r.plain for r in rows.select("t", plain_number("t").alias("plain")).collect()} == PLAIN


@pytest.fixture()
def exports(spark):
    rows = {CUSTOMERS: CUSTOMER_ROWS, ORDERS: ORDER_ROWS, ORDER_ITEMS: ITEM_ROWS, RETURNS: RETURN_ROWS}
    return {spec.name: spark.createDataFrame(r, spec.text_schema()) for spec, r in rows.items()}


def test_repaired_rows_join_the_reports_and_the_rest_stays_in_quarantine(spark, exports, tmp_path):
    output = str(tmp_path / "published")
    before = dict(map(tuple, publish_exports(spark, exports, output).collect()))
    assert (before["orders_enriched"], before["orders_rejected"], before["orphan_items"]) == (1, 3, 1)
    after = dict(map(tuple, replay_quarantine(spark, exports, output).collect()))
    # The repaired copy of O1 is a duplicate; O2 takes back its line and its return.
    assert (after["orders_enriched"], after["orphan_items"], after["returns_enriched"]) == (2, 1, 1)
    published = read_published(spark, output)
    assert list(map(tuple, published["orders_rejected"].collect())) == ORDER_ROWS[3:]
    assert list(map(tuple, published["returns_rejected"].collect())) == RETURN_ROWS[1:]
    assert published["orders_enriched"].agg(F.sum("total_amount")).first()[0] == 1120.0
    assert dict(map(tuple, replay_quarantine(spark, exports, output).collect())) == after
