"""Worked-out cases: unusual amounts, line breaks in texts, damaged stores, leftovers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shopflow.functions.money import exact, exact_line_revenue, exact_net, exact_sum, exceeds, to_double
from shopflow.functions.parsing import amount_value, count_value, export_date
from shopflow.operators.measures import with_trailing_day_count
from shopflow.plans import order_reports
from shopflow.plans.publish import read_csv_report, run_order_etl, write_csv_report
from shopflow.sources.raw import read_csv_export, write_csv_export
from shopflow.specs import RETURNS, SOURCES
from shopflow.streaming.common import read_batches


def test_no_amount_is_lost(spark):
    rows = [(1e15, 0.0), (4e-7, 0.0), (100.0, -2000000.0), (100.0, 15.0), (None, 1.0), (2.0, None)]
    df = spark.createDataFrame(rows, "total double, pct double")
    net = [r[0] for r in df.select(to_double(exact_net("total", "pct"))).collect()]
    assert net == [1e15, 4e-7, 2000100.0, 85.0, None, None]
    total = df.agg(to_double(exact_sum(exact("total")))).first()[0]
    assert total == 1e15 + 202
    line = spark.createDataFrame([(3, 1e15), (2, 0.1)], "q int, p double")
    assert [r[0] for r in line.select(to_double(exact_line_revenue("q", "p"))).collect()] == [3e15, 0.2]
    larger = df.select(exceeds(exact("total"), exact(F.lit(2.0)))).collect()
    assert [r[0] for r in larger] == [True, False, True, True, None, False]


def test_a_final_line_break_is_part_of_the_text(spark):
    df = spark.createDataFrame([("12.5", "3", "2024-01-31"), ("12.5\n", "3\n", "2024-01-31\n")], "a string, b string, c string")
    found = df.select(amount_value("a"), count_value("b"), export_date("c"), export_date(F.lit("31/01/2024\n"))).collect()
    assert [tuple(r) for r in found] == [(12.5, 3, dt.date(2024, 1, 31), None), (None, None, None, None)]


def test_csv_keeps_line_breaks_in_fields(spark, tmp_path):
    rows = [("R1", "O1", "2024-01-01", "other: torn\nand wet", "5"), ("R2", "O2", "2024-01-02", "damaged", "6")]
    df = spark.createDataFrame(rows, RETURNS.text_schema())
    write_csv_export(df, str(tmp_path / "export"))
    assert sorted(map(tuple, read_csv_export(spark, str(tmp_path / "export"), RETURNS).collect())) == rows
    write_csv_report(df, str(tmp_path / "report"))
    assert sorted(map(tuple, read_csv_report(spark, str(tmp_path / "report"), df.schema).collect())) == rows


def test_only_a_missing_store_is_empty(spark, tmp_path):
    schema = RETURNS.text_schema()
    assert read_batches(spark, str(tmp_path / "none"), schema).count() == 0
    damaged = tmp_path / "store" / "batch_id=0"
    damaged.mkdir(parents=True)
    (damaged / "part-0.parquet").write_bytes(b"damaged on purpose")
    with pytest.raises(Exception, match="(?i)parquet|read"):
        read_batches(spark, str(tmp_path / "store"), schema).count()


def test_rows_of_a_busy_account_are_spread(spark):
    rows = [("busy", None, i) for i in range(400)] + [("busy", dt.date(2024, 1, 1), 1), ("busy", dt.date(2024, 1, 7), 2), ("c", None, 3)]
    df = spark.createDataFrame(rows, "c string, d date, v int")
    counted = with_trailing_day_count(df, "c", "d", 7, "n", hot={"busy": 8})
    found = {(r.c, r.d): r.n for r in counted.collect()}
    assert found == {("busy", None): 400, ("busy", dt.date(2024, 1, 1)): 1, ("busy", dt.date(2024, 1, 7)): 2, ("c", None): 1}
    assert counted.count() == len(rows)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in [line for line in plan.splitlines() if "Join" in line][0]


def stored(spark, folder, **tables):
    """Exports in folder: the rows given, each filled up with NULLs, and empty tables for the rest."""
    for name, spec in SOURCES.items():
        schema = spec.text_schema()
        rows = [(*r, *[None] * (len(schema) - len(r))) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{spec.table}.parquet")
    return str(folder)


def test_tier_history(spark, tmp_path):
    rows = [("C1", "2023-05-01", "FR", "Gold"), ("C1", "2023-05-01", "FR", "Gold"), ("C1", "30/04/2023", "FR", "gOLD"), ("C2", "soon", "DE", None), (None, "2023-01-01", "DE", "gold")]
    found = order_reports.customer_tier_history(spark, stored(spark, tmp_path, customers=rows))
    assert sorted(map(tuple, found.collect())) == [("C1", 2, ["Gold", "gOLD"], dt.date(2023, 4, 30)), ("C2", 1, [], None)]


def test_late_orders(spark, tmp_path):
    orders = [("O1", "C1", "2024-03-10"), ("O2", "C1", "2024-03-08"), ("O3", "C2", "2024-03-09"), ("O4", "C2", "2030-01-01"), ("O5", "C3", "2024-03-10"), ("O6", "C3", None), ("O7", "C3", "2024-01-01")]
    location = stored(spark, tmp_path, customer_orders=orders)
    at = lambda day, hour: dt.datetime(2024, 3, day, hour)
    log = [(1, "O1", at(10, 9)), (2, "O2", at(10, 9)), (3, "O4", at(10, 10)), (4, "O3", at(11, 8)), (5, "O5", at(11, 9)), (6, "O1", at(20, 1)), (7, "O6", at(11, 9)), (8, None, at(1, 1))]
    spark.createDataFrame(log, "arrival_id long, order_id string, received_at timestamp").write.parquet(f"{location}/order_arrivals.parquet")
    found = order_reports.late_backfill_orders(spark, location).collect()
    assert [(r.order_id, r.latest_date_seen, r.days_behind) for r in found] == [("O3", dt.date(2024, 3, 10), 1)]


def test_the_batch_job_leaves_no_lineage_cuts(spark, tmp_path):
    from shopflow.operators.lineage import checkpoint_root

    location = stored(spark, tmp_path / "in", customers=[("C1", "2023-05-01", "FR", "gold")], customer_orders=[("O1", "C1", "2024-03-10", "completed", "10", "0")])
    root = checkpoint_root(spark).removeprefix("file:") + "/shopflow"
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    counts = {r.dataset: r.rows for r in run_order_etl(spark, location, str(tmp_path / "out")).collect()}
    assert counts["orders_enriched"] == 1
    assert set(os.listdir(root) if os.path.isdir(root) else []) == before
