"""Erasing inactive customers changes who is named, and nothing else."""

from __future__ import annotations

import datetime as dt

from test_publish import _raw

from shopflow.plans.erasure import erase_inactive_customers
from shopflow.plans.model import OrderModel
from shopflow.plans.publish import publish, published_schemas, read_published


def _rows(published, name):
    return [r.asDict() for r in published[name].collect()]


def _without(rows, *names):
    return sorted(str({k: v for k, v in r.items() if k not in names}) for r in rows)


def test_erased_customers_have_one_new_id_and_no_email(spark, tmp_path):
    output = str(tmp_path / "published")
    model = OrderModel(_raw(spark))
    publish(model, output)
    schemas = published_schemas(model)
    before = {n: _rows(read_published(spark, output, schemas), n) for n in schemas}
    # C1 and C2 ordered last on 8 January, C3 and C9 in February; C4's only order has no date.
    report = erase_inactive_customers(spark, output, schemas, dt.date(2024, 2, 8), 30)
    erased = {r.dataset: r.erased_rows for r in report.collect()}
    after = {n: _rows(read_published(spark, output, schemas), n) for n in schemas}
    assert {r.dataset: r.rows for r in report.collect()} == {n: len(rows) for n, rows in before.items()}
    assert (erased["orders_enriched"], erased["orphan_items"], erased["orders_rejected"]) == (4, 0, 1)

    new_ids = {r["order_id"]: r["customer_id"] for r in after["orders_enriched"]}
    assert new_ids["O1"] == new_ids["O2"] == new_ids["O3"] != new_ids["O4"]
    assert {new_ids[o] for o in ("O5", "O6", "O7")} == {"C3", "C4", "C9"}
    named = [n for n in after if after[n] and "customer_id" in after[n][0]]
    assert len(named) == 6
    for name in named:
        found = {r["customer_id"] for r in after[name]}
        assert found <= set(new_ids.values()) and not found & {"C1", "C2"}
    for name in after:
        assert _without(after[name], "customer_id", "email") == _without(before[name], "customer_id", "email")
    emails = {r["order_id"]: r["email"] for r in after["orders_enriched"]}
    assert emails["O1"] is None and emails["O4"] is None and emails["O6"] == "c4@example.com"
