"""The lenient number and date rules, under both ANSI settings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopflow.functions.parsing import (
    amount_value,
    count_value,
    date_shape,
    export_date,
    parse_failed,
)

QUANTITIES = [
    (" 3 ", 3, False),
    ("3.0", 3, False),
    ("3.7", 3, False),
    ("-3.7", -3, False),
    ("-1", -1, False),
    ("+4", 4, False),
    ("3.", 3, False),
    (" ", None, False),
    ("", None, False),
    (None, None, False),
    ("1e2", None, True),
    ("1,000", None, True),
    ("2147483648", None, True),
    ("-2147483648", -2147483648, False),
    ("0x10", None, True),
    ("many", None, True),
    ("two", None, True),
]

AMOUNTS = [
    ("12.5", 12.5, False),
    ("12.500", 12.5, False),
    (" 12.50 ", 12.5, False),
    ("-397.19", -397.19, False),
    ("1e2", 100.0, False),
    (".5", 0.5, False),
    ("+7", 7.0, False),
    ("", None, False),
    ("   ", None, False),
    (None, None, False),
    ("NaN", None, True),
    ("inf", None, True),
    ("-Infinity", None, True),
    ("1e400", None, True),
    ("N/A", None, True),
    ("$5.00", None, True),
    ("1,234.50", None, True),
    ("pending", None, True),
    ("ten", None, True),
    ("1.5d", None, True),
]

DATES = [
    ("2023-03-05", dt.date(2023, 3, 5), "iso"),
    ("05/03/2023", dt.date(2023, 3, 5), "day_first"),
    ("2024-02-29", dt.date(2024, 2, 29), "iso"),
    ("2023-02-30", None, "unparsed"),
    ("2023-3-5", None, "unparsed"),
    ("5/3/2023", None, "unparsed"),
    ("05/03/23", None, "unparsed"),
    ("03/25/2024", None, "unparsed"),
    ("2023-03-05 10:15:00", None, "unparsed"),
    (" 2023-03-05", None, "unparsed"),
    ("2023/03/05", None, "unparsed"),
    ("unknown", None, "unparsed"),
    ("N/A", None, "unparsed"),
    ("", None, "missing"),
    ("  ", None, "missing"),
    (None, None, "missing"),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "non_ansi"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_quantity_rule(session):
    df = session.createDataFrame([(q,) for q, _, _ in QUANTITIES], "q string")
    v = count_value(F.col("q"))
    got = df.select("q", v.alias("v"), parse_failed(F.col("q"), v).alias("f")).collect()
    assert [(r.q, r.v, r.f) for r in got] == QUANTITIES


def test_amount_rule(session):
    df = session.createDataFrame([(a,) for a, _, _ in AMOUNTS], "a string")
    v = amount_value(F.col("a"))
    got = df.select("a", v.alias("v"), parse_failed(F.col("a"), v).alias("f")).collect()
    assert [(r.a, r.v, r.f) for r in got] == AMOUNTS


def test_date_rule(session):
    df = session.createDataFrame([(d,) for d, _, _ in DATES], "d string")
    got = df.select(
        "d", export_date(F.col("d")).alias("v"), date_shape(F.col("d")).alias("s")
    ).collect()
    assert [(r.d, r.v, r.s) for r in got] == DATES
