"""Sinks: round trips, overwrite on rerun, raw text kept, and the batch job."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from conftest import data_dir
from test_model import CUSTOMER_ROWS, ITEM_ROWS, ORDER_ROWS, RETURN_ROWS

from shopflow.operators.measures import with_trailing_day_count
from shopflow.plans import publish as pub
from shopflow.plans.model import OrderModel
from shopflow.sources.raw import read_csv_export, write_csv_export
from shopflow.specs import CUSTOMERS, ORDER_ITEMS, ORDERS, RETURNS, SOURCES


def _raw(spark, orders=ORDER_ROWS):
    return {
        CUSTOMERS.name: spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS.text_schema()),
        ORDERS.name: spark.createDataFrame(orders, ORDERS.text_schema()),
        ORDER_ITEMS.name: spark.createDataFrame(ITEM_ROWS, ORDER_ITEMS.text_schema()),
        RETURNS.name: spark.createDataFrame(RETURN_ROWS, RETURNS.text_schema()),
    }


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="shopflow-publish-")


def test_enriched_round_trip_and_null_partition(spark, folder):
    model = OrderModel(_raw(spark))
    back = pub.enriched_orders_parquet_at(model, os.path.join(folder, "oe"))
    assert back.columns == model.orders_enriched.columns + ["order_year", "order_month"]
    counts = {(r.order_year, r.order_month): r.rows for r in pub.partition_counts(back).collect()}
    # O6 has an impossible date and lands in the NULL partition.
    assert counts == {(2024, 1): 4, (2024, 2): 2, (None, None): 1}


def test_rerun_on_less_data_leaves_no_stale_partition(spark, folder):
    path = os.path.join(folder, "oe")
    pub.enriched_orders_parquet_at(OrderModel(_raw(spark)), path)
    january_only = [r for r in ORDER_ROWS if r[2] is None or "02" not in r[2][3:7]]
    back = pub.enriched_orders_parquet_at(OrderModel(_raw(spark, january_only)), path)
    months = {(r.order_year, r.order_month) for r in back.collect()}
    assert (2024, 2) not in months
    assert back.count() == OrderModel(_raw(spark, january_only)).orders_enriched.count()


def test_rejected_rows_keep_raw_text(spark, folder):
    rows = [("O1", "C1", "2024-01-01", "completed", " N/A ", "0")]
    model = OrderModel({**_raw(spark), ORDERS.name: spark.createDataFrame(rows, ORDERS.text_schema())})
    path = os.path.join(folder, "rejected")
    pub.write_parquet(model.orders_rejected, path)
    back = spark.read.parquet(path).collect()
    assert [tuple(r) for r in back] == rows


def test_csv_report_header_and_nulls(spark, folder):
    model = OrderModel(_raw(spark))
    path = os.path.join(folder, "orphans")
    pub.write_csv_report(model.orphan_items, path)
    back = pub.read_csv_report(spark, path, model.orphan_items.schema)
    assert back.columns == ["order_id", "item_id", "product_id", "quantity", "unit_price", "category"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        map(tuple, model.orphan_items.collect()), key=str
    )


def test_job_publishes_every_dataset_and_reruns_idempotently(spark, folder):
    stored = os.path.join(folder, "exports")
    for name, df in _raw(spark).items():
        write_csv_export(df, os.path.join(stored, name))
    out = os.path.join(folder, "out")
    first = {r.dataset: r.rows for r in pub.run_order_etl(spark, stored, out, "csv").collect()}
    second = {r.dataset: r.rows for r in pub.run_order_etl(spark, stored, out, "csv").collect()}
    assert first == second
    assert set(first) == set(pub.JOB_DATASETS)
    assert first["orders_enriched"] == 7
    assert first["orphan_items"] == 4
    assert first["top_refund_customers"] == 3


def test_csv_export_binds_by_position(spark, folder):
    path = os.path.join(folder, "swapped")
    os.makedirs(path)
    # Made-up export: swapped header names, a short line and a long line.
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write("order_id,item_id,product_id,quantity,unit_price,category\n")
        fh.write("I1,O1,P1,2,25.00,books\n")
        fh.write("I2,O1\n")
        fh.write("I3,O2,P3,1,5.00,toys,extra\n")
    back = read_csv_export(spark, path, SOURCES["order_items"]).orderBy("item_id").collect()
    assert [tuple(r) for r in back] == [
        ("I1", "O1", "P1", "2", "25.00", "books"),
        ("I2", "O1", None, None, None, None),
        ("I3", "O2", "P3", "1", "5.00", "toys"),
    ]


def test_partition_columns_are_integers(spark):
    df = spark.createDataFrame([("2024-03-05",)], "d string").select(
        F.to_date("d").alias("order_date")
    )
    out = pub.with_partition_columns(df).first()
    assert (out.order_year, out.order_month) == (2024, 3)


def test_caches_released_when_a_write_fails(spark, folder):
    model = OrderModel(_raw(spark))
    blocker = os.path.join(folder, "blocker")
    with open(blocker, "w") as fh:
        fh.write("a file where a folder is needed")
    with pytest.raises(Exception):
        pub.publish(model, os.path.join(blocker, "out"))
    assert not model.orders_enriched.is_cached
    assert not model.items_with_orders.is_cached


def test_header_only_exports_give_empty_outputs(spark, folder):
    stored = os.path.join(folder, "empty_exports")
    for name, spec in SOURCES.items():
        path = os.path.join(stored, name)
        os.makedirs(path)
        with open(os.path.join(path, "part-0.csv"), "w") as fh:
            fh.write(",".join(spec.names) + "\n")
    counts = {
        r.dataset: r.rows
        for r in pub.run_order_etl(spark, stored, os.path.join(folder, "out"), "csv").collect()
    }
    assert set(counts) == set(pub.JOB_DATASETS)
    assert all(v == 0 for v in counts.values())


def test_csv_reports_keep_padded_text(spark, folder):
    df = spark.createDataFrame([("gold ", 1), ("gold", 2), (None, 3)], "customer_tier string, n int")
    path = os.path.join(folder, "tiers")
    pub.write_csv_report(df, path)
    back = pub.read_csv_report(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_csv_scan_summary_counts_empty_strings_read_as_null(spark, folder):
    from shopflow.plans.ingest_reports import csv_scan_summary

    spec = SOURCES["order_returns"]
    # Made-up returns with an empty date, an empty refund and a real NULL.
    rows = [("R1", "O1", "", "damaged", "1.00"), ("R2", "O2", "2024-01-01", None, "")]
    stored = spark.createDataFrame(rows, spec.text_schema())
    path = os.path.join(folder, "returns_csv")
    write_csv_export(stored, path)
    out = csv_scan_summary(spec, stored, read_csv_export(spark, path, spec)).first()
    assert (out.source, out.rows, out.empty_to_null) == ("order_returns", 2, 2)


def test_exports_in_another_dialect_keep_every_field(spark, folder):
    """Made-up rows with separators, quotes and line breaks inside fields, and an empty order id."""
    dialect = {"sep": ";", "quote": '"', "escape": '"', "nullValue": "\\N", "emptyValue": ""}
    order = dict(zip(ORDERS.names, ORDER_ROWS[0], strict=True))
    back = dict(zip(RETURNS.names, RETURN_ROWS[0], strict=True)) | {"order_id": order["order_id"]}
    reasons = ["torn:\nbox", 'said "no"; left', " déjà vu ", "", None, "back\\slash"]
    returns = [tuple((back | {"return_id": f"D{i}", "reason": r}).values()) for i, r in enumerate(reasons)]
    orders = [*ORDER_ROWS, tuple((order | {"order_id": ""}).values()), tuple((order | {"order_id": None}).values())]
    raw = _raw(spark, orders) | {RETURNS.name: spark.createDataFrame(returns, RETURNS.text_schema())}
    stored, out = os.path.join(folder, "exports"), os.path.join(folder, "out")
    for name, df in raw.items():
        write_csv_export(df, os.path.join(stored, name), quoteAll="true", **dialect)
    pub.run_order_etl(spark, stored, out, "csv", **dialect)
    published = pub.read_published(spark, out)
    assert {r.reason for r in published["returns_enriched"].collect()} == set(reasons)
    expected = OrderModel(raw)
    for name in ("orders_enriched", "returns_enriched"):
        rows = getattr(expected, name)
        got = published[name].select(*rows.columns)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
    ids = [r.order_id for r in published["orders_enriched"].collect()]
    assert "" in ids and None not in ids


def test_job_moves_lines_and_orders_once_for_all_reports(spark):
    """The batch job's tables equal those of single reports, and joins find their rows in place."""
    location = data_dir("sf0.001")
    single, job = (OrderModel.from_location(spark, location, reuse_enriched=r) for r in (False, True))
    for name in ("orders_enriched", "orphan_items", "items_with_orders", "return_rate_by_category"):
        columns = single.table(name).columns
        assert job.table(name).columns == columns
        assert Counter(job.table(name).collect()) == Counter(single.table(name).collect())
    counted = job.rolling_7d_orders._jdf.queryExecution().optimizedPlan().toString()
    assert counted.count("RepartitionByExpression [customer_id") == 1
    assert "Join Inner" not in counted


def test_trailing_counts_without_heavy_entities_equal_joined_ones(spark):
    """Made-up days, some missing and some repeated."""
    rows = [(f"c{i % 3}", None if i % 7 == 0 else f"2024-01-{1 + i * i % 28:02d}", i) for i in range(60)]
    df = spark.createDataFrame(rows, "entity string, day string, id int").withColumn("day", F.to_date("day"))
    plain, in_place = (with_trailing_day_count(df, "entity", "day", 7, "n", hot) for hot in (None, {}))
    assert in_place.dtypes == plain.dtypes
    assert Counter(in_place.collect()) == Counter(plain.collect())


def test_job_joins_lines_and_orders_once_for_all_reports(spark):
    """Reports on lines read the stored join; lines of unknown and of nameless orders stay apart."""
    orders = [*ORDER_ROWS, ORDER_ROWS[0][:3] + ("again", *ORDER_ROWS[0][4:])]
    lines = [*ITEM_ROWS, ("I90", None, "P1", "1", "2.00", "toys"), ("I91", "O404", "P1", "1", "2.00", "toys")]
    raw = _raw(spark, orders) | {ORDER_ITEMS.name: spark.createDataFrame(lines, ORDER_ITEMS.text_schema())}
    single, job = (OrderModel(raw, reuse_enriched=r) for r in (False, True))
    # Each report reads the stored lines; orphans also the nameless lines, the rate also the returns.
    tables_read = {"orphan_items": 2, "category_revenue_share": 1, "return_rate_by_category": 2}
    with pub.cached(job.orders_enriched, job.dated_lines):
        for name, tables in tables_read.items():
            assert job.table(name).columns == single.table(name).columns
            assert Counter(job.table(name).collect()) == Counter(single.table(name).collect())
            assert job.table(name)._jdf.queryExecution().withCachedData().collectLeaves().size() == tables
