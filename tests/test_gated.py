"""A failed check or a crash leaves the last good output as it was."""

from __future__ import annotations

from pathlib import Path

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from shopflow.plans import gated
from shopflow.plans.ingest_reports import model_quality
from shopflow.plans.model import OrderModel
from shopflow.plans.publish import dataset_row_counts, published_schemas


def _files(path: Path) -> dict:
    return {str(p): p.stat().st_mtime_ns for p in path.rglob("*") if p.is_file()}


def test_only_good_data_replaces_the_current_version(spark, tmp_path, monkeypatch):
    output = tmp_path / "published"
    model = OrderModel.from_location(spark, data_dir("sf0.001"), reuse_enriched=True)
    assert gated.current_version(spark, str(output)) is None
    good = gated.publish_if_good(model.raw, str(output)).collect()
    assert len(good) == 18 and all(r.passed and r.published for r in good)
    current, before = gated.current_version(spark, str(output)), _files(output)
    counts = {r.dataset: r.rows for r in dataset_row_counts(spark, current, published_schemas(model)).collect()}
    assert len(counts) == 12 and counts["orders_enriched"] == model.orders_enriched.count()

    # Made-up damage: no order total can be read.
    orders = model.raw["customer_orders"].withColumn("total_amount", F.lit("N/A"))
    bad = gated.publish_if_good({**model.raw, "customer_orders": orders}, str(output)).collect()
    assert not any(r.published for r in bad)
    assert {(r.source, r.defect) for r in bad if not r.passed} >= {("customer_orders", "rejected_rows")}
    assert _files(output) == before

    write = gated.publish

    def crash(model, path):
        write(model, path)
        raise OSError("made-up crash after the last write")

    monkeypatch.setattr(gated, "publish", crash)
    with pytest.raises(OSError):
        gated.publish_if_good(model.raw, str(output))
    assert gated.current_version(spark, str(output)) == current
    assert before.items() <= _files(output).items()
    monkeypatch.setattr(gated, "publish", write)
    gated.publish_if_good(model.raw, str(output))
    assert gated.current_version(spark, str(output)) != current


def test_a_source_without_rows_fails(spark):
    model = OrderModel.from_location(spark, data_dir("sf0.001"))
    empty = OrderModel({**model.raw, "order_returns": model.raw["order_returns"].limit(0)})
    found = gated.quality_checks(empty).where("source = 'order_returns'").collect()
    assert found and all(r.share is None and not r.passed for r in found)


def test_quality_checks_move_lines_once(spark):
    """One scan counts raw lines, one is moved for all checks, and one has the lines that name no order."""
    model = OrderModel.from_location(spark, data_dir("sf0.001"), reuse_enriched=True)
    plan = model_quality(model)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [item_id") == 3
