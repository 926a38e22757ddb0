"""Refreshed months equal a full run, and untouched months keep their files."""

from __future__ import annotations

from pathlib import Path

from conftest import data_dir, rows_of_spark
from pyspark.sql import functions as F

from shopflow.plans.model import OrderModel
from shopflow.plans.publish import with_partition_columns
from shopflow.plans.refresh import refresh_rolling_orders


def _files(path: Path) -> dict:
    found = {}
    for file in path.rglob("*.parquet"):
        found.setdefault(str(file.parent.relative_to(path)), set()).add(file.name)
    return found


def test_only_months_that_change_are_replaced(spark, tmp_path):
    exports = OrderModel.from_location(spark, data_dir("sf0.01")).raw
    orders = exports["customer_orders"]
    # Held back: one month's last days for some customers, and the undated orders.
    late = F.col("order_date").like("2023-03-3%") & (F.xxhash64("customer_id") % 2 == 0)
    late = F.coalesce(late, F.lit(True))
    parts = [orders.where(~late), orders.where(late)]
    path, before = tmp_path / "months", {}
    for i, part in enumerate(parts):
        model = OrderModel({**exports, "customer_orders": parts[0].union(part) if i else part})
        new = OrderModel({**exports, "customer_orders": part}).orders_clean
        report = refresh_rolling_orders(model, new, str(path)).collect()
        files = _files(path)
        kept = {p for p in before if before[p] == files[p]}
        changed = {f"order_year={r.order_year or '__HIVE_DEFAULT_PARTITION__'}/order_month={r.order_month or '__HIVE_DEFAULT_PARTITION__'}" for r in report if r.rewritten}
        assert changed == set(files) - kept
        before = files
    assert 0 < len(changed) <= 3
    whole = with_partition_columns(OrderModel(exports).rolling_7d_orders)
    published = spark.read.schema(whole.schema).parquet(str(path))
    assert rows_of_spark(published) == rows_of_spark(whole)
    assert sum(r.rows for r in report) == whole.count()
    again = refresh_rolling_orders(OrderModel(exports), new, str(path))
    assert again.where("rewritten").count() == 0
    assert _files(path) == files
