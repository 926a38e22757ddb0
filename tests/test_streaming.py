"""Streaming jobs over export files delivered in two steps with a restart in
between give the same results as the batch definitions."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from test_model import CUSTOMER_ROWS, ITEM_ROWS, ORDER_ROWS

from shopflow.plans.model import OrderModel
from shopflow.specs import CUSTOMERS, ORDER_ITEMS, ORDERS, STATUS_EVENTS_SCHEMA
from shopflow.streaming import events as sev
from shopflow.streaming import orders as sor

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def _t(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


# Made-up status feed in arrival order. Event 3 is redelivered late; event 5
# is an older event arriving after a newer one; O3 is delivered before placed.
EVENTS_FIRST = [
    (1, "O1", "placed", _t(0), _t(0.1), "web"),
    (2, "O1", "paid", _t(1), _t(1.1), "web"),
    (3, "O2", "placed", _t(2), _t(2.0), "app"),
    (4, "O1", "delivered", _t(50), _t(50.2), None),
]
EVENTS_SECOND = [
    (3, "O2", "placed", _t(2), _t(2.0), "app"),
    (5, "O1", "packed", _t(3), _t(90), "web"),
    (6, "O3", "delivered", _t(5), _t(5.5), "phone"),
    (7, "O3", "placed", _t(7), _t(6.9), "phone"),
    (8, "O2", "delivered", _t(1.5), _t(8), "app"),
]


def _deliver(spark, rows, schema, landing, k):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(landing, f"export-{k}"))


def _glob(landing):
    return os.path.join(landing, "export-*", "*.parquet")


def _two_deliveries(spark, first, second, schema, run):
    work = tempfile.mkdtemp(prefix="shopflow-stream-")
    landing = os.path.join(work, "landing")
    for k, rows in enumerate((first, second)):
        _deliver(spark, rows, schema, landing, k)
        run(_glob(landing), work)
    return work


def test_event_dedup_keeps_each_event_once(spark):
    work = _two_deliveries(
        spark,
        EVENTS_FIRST,
        EVENTS_SECOND,
        STATUS_EVENTS_SCHEMA,
        lambda src, w: sev.deduplicate_events(spark, src, f"{w}/out", f"{w}/ck"),
    )
    ids = sorted(r.event_id for r in sev.read_distinct_events(spark, f"{work}/out").collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7, 8]


def test_current_status_ignores_older_and_repeated_events(spark):
    work = _two_deliveries(
        spark,
        EVENTS_FIRST,
        EVENTS_SECOND,
        STATUS_EVENTS_SCHEMA,
        lambda src, w: sev.maintain_current_status(spark, src, f"{w}/log", f"{w}/ck"),
    )
    got = {r.order_id: (r.status, r.event_id, r.events) for r in
           sev.current_status_view(spark, f"{work}/log").collect()}
    assert got == {
        "O1": ("delivered", 4, 4),
        "O2": ("placed", 3, 2),
        "O3": ("placed", 7, 2),
    }


def test_hourly_counts_take_late_events(spark):
    work = _two_deliveries(
        spark,
        EVENTS_FIRST,
        EVENTS_SECOND,
        STATUS_EVENTS_SCHEMA,
        lambda src, w: sev.maintain_hourly_status_counts(spark, src, f"{w}/log", f"{w}/ck"),
    )
    got = {(r.window_start, r.status): r.events for r in
           sev.hourly_status_view(spark, f"{work}/log").collect()}
    assert got[(_t(2), "placed")] == 1
    assert got[(_t(3), "packed")] == 1
    assert got[(_t(1), "delivered")] == 1
    assert sum(got.values()) == 8


def test_fulfilment_hours_can_be_negative(spark):
    work = _two_deliveries(
        spark,
        EVENTS_FIRST,
        EVENTS_SECOND,
        STATUS_EVENTS_SCHEMA,
        lambda src, w: sev.maintain_fulfilment(spark, src, f"{w}/log", f"{w}/ck"),
    )
    got = {r.order_id: r.hours_to_deliver for r in
           sev.fulfilment_view(spark, f"{work}/log").collect()}
    assert got == {"O1": 50.0, "O2": -0.5, "O3": -2.0}


def _customers(spark):
    raw = {CUSTOMERS.name: spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS.text_schema())}
    return OrderModel(raw).customers_clean


def _batch_model(spark):
    return OrderModel(
        {
            CUSTOMERS.name: spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS.text_schema()),
            ORDERS.name: spark.createDataFrame(ORDER_ROWS, ORDERS.text_schema()),
            ORDER_ITEMS.name: spark.createDataFrame(ITEM_ROWS, ORDER_ITEMS.text_schema()),
        }
    )


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_order_ingest_is_exactly_once(spark):
    work = _two_deliveries(
        spark,
        ORDER_ROWS[:5],
        ORDER_ROWS[5:],
        ORDERS.text_schema(),
        lambda src, w: sor.ingest_orders(spark, src, f"{w}/clean", f"{w}/bad", f"{w}/ck"),
    )
    assert _rows(sor.read_typed_orders(spark, f"{work}/clean")) == _rows(
        _batch_model(spark).orders_typed
    )


def test_rolling_counts_revised_by_late_orders(spark):
    # The early-dated O1 arrives last and must raise the later counts.
    late_first = ORDER_ROWS[2:] + ORDER_ROWS[:2]
    customers = _customers(spark)
    work = _two_deliveries(
        spark,
        late_first[:5],
        late_first[5:],
        ORDERS.text_schema(),
        lambda src, w: sor.maintain_rolling_orders(spark, src, customers, f"{w}/sink", f"{w}/ck"),
    )
    assert _rows(sor.rolling_orders_view(spark, f"{work}/sink")) == _rows(
        _batch_model(spark).rolling_7d_orders
    )


def test_category_revenue_waits_for_orders(spark):
    customers = _customers(spark)
    work = tempfile.mkdtemp(prefix="shopflow-stream-")
    items_landing, orders_landing = f"{work}/items", f"{work}/orders"
    deliveries = [(ITEM_ROWS, ORDER_ROWS[:3]), ([], ORDER_ROWS[3:])]
    for k, (items, orders) in enumerate(deliveries):
        _deliver(spark, items, ORDER_ITEMS.text_schema(), items_landing, k)
        _deliver(spark, orders, ORDERS.text_schema(), orders_landing, k)
        sor.maintain_category_revenue(
            spark, _glob(items_landing), _glob(orders_landing), customers,
            f"{work}/sink", f"{work}/ck",
        )
    assert _rows(sor.category_revenue_view(spark, f"{work}/sink")) == _rows(
        _batch_model(spark).category_revenue_share
    )


def test_category_revenue_holds_no_rows_in_stream_state(spark):
    work = tempfile.mkdtemp(prefix="shopflow-stream-")
    for k in range(2):  # the second delivery repeats every row of the first
        _deliver(spark, ITEM_ROWS, ORDER_ITEMS.text_schema(), f"{work}/items", k)
        _deliver(spark, ORDER_ROWS, ORDERS.text_schema(), f"{work}/orders", k)
        sor.maintain_category_revenue(
            spark, _glob(f"{work}/items"), _glob(f"{work}/orders"), _customers(spark),
            f"{work}/sink", f"{work}/ck",
        )
    assert not os.path.exists(f"{work}/ck/state")
    assert _rows(sor.category_revenue_view(spark, f"{work}/sink")) == _rows(
        _batch_model(spark).category_revenue_share
    )


def test_order_ingest_from_csv_exports_keeps_raw_text(spark):
    from shopflow.sources.raw import write_csv_export

    work = tempfile.mkdtemp(prefix="shopflow-stream-")
    landing = os.path.join(work, "landing")
    # Made-up export rows; one has a padded amount, one a failing amount.
    batches = [
        [("O1", "C1", "2024-01-01", "completed", " 12.50 ", "0")],
        [("O2", "C2", "2024-01-02", "shipped", "N/A", "5"), ("O3", "C2", "", "shipped", "7", "")],
    ]
    for k, rows in enumerate(batches):
        write_csv_export(
            spark.createDataFrame(rows, ORDERS.text_schema()), os.path.join(landing, f"export-{k}")
        )
        sor.ingest_orders(
            spark,
            os.path.join(landing, "export-*", "*.csv"),
            f"{work}/clean",
            f"{work}/bad",
            f"{work}/ck",
            fmt="csv",
        )
    clean = _rows(sor.read_typed_orders(spark, f"{work}/clean"))
    assert clean == sorted(
        [
            ("O1", "C1", "2024-01-01", "completed", 12.5, 0.0),
            ("O3", "C2", None, "shipped", 7.0, None),
        ],
        key=str,
    )
    bad = spark.read.parquet(f"{work}/bad").drop("batch_id").collect()
    assert [tuple(r) for r in bad] == [("O2", "C2", "2024-01-02", "shipped", "N/A", "5")]
