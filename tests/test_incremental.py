"""The batch job run as export files arrive."""

from __future__ import annotations

from collections import Counter

from test_model import CUSTOMER_ROWS, ITEM_ROWS, ORDER_ROWS, RETURN_ROWS

from shopflow.plans import publish as pub
from shopflow.plans.incremental import ingest_arrivals, run_incremental_etl, stored_exports
from shopflow.plans.model import OrderModel
from shopflow.sources.ingest import FAILS
from shopflow.specs import CUSTOMERS, ORDER_ITEMS, ORDERS, RETURNS

# Made-up exports with an order whose total is no number.
ROWS = {
    CUSTOMERS: CUSTOMER_ROWS,
    ORDERS: [*ORDER_ROWS, ("O90", "C1", "2024-01-01", "completed", " N/A ", "0")],
    ORDER_ITEMS: ITEM_ROWS,
    RETURNS: RETURN_ROWS,
}


def test_numbers_are_checked_once_on_arrival(spark, tmp_path):
    arrivals = {s.name: f"{tmp_path}/landing/{s.name}/*" for s in ROWS}
    raw = {s.name: spark.createDataFrame(rows, s.text_schema()) for s, rows in ROWS.items()}
    # One batch of orders was stored before outcomes were kept.
    early = raw[ORDERS.name].where("order_id = 'O90' or order_id = 'O1'")
    early.write.parquet(f"{tmp_path}/work/raw/{ORDERS.name}/batch_id=-1")
    for name, rows in raw.items():
        rows = rows.exceptAll(early) if name == ORDERS.name else rows
        rows.coalesce(1).write.parquet(f"{tmp_path}/landing/{name}/export-0")
    run_incremental_etl(spark, arrivals, f"{tmp_path}/work", f"{tmp_path}/out")
    ingest_arrivals(spark, arrivals, f"{tmp_path}/work/raw", f"{tmp_path}/work/checkpoints")
    stored = stored_exports(spark, f"{tmp_path}/work/raw")
    assert stored[ORDERS.name].where(f"{FAILS} is null").count() == early.count()
    assert stored[ORDER_ITEMS.name].where(f"{FAILS} is null").count() == 0
    published, expected = pub.read_published(spark, f"{tmp_path}/out"), OrderModel(raw)
    for name in ("orders_enriched", "orders_rejected", "order_items_rejected", "returns_enriched"):
        rows = getattr(expected, name)
        assert Counter(published[name].select(*rows.columns).collect()) == Counter(rows.collect())
