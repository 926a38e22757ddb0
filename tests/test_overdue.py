"""Overdue orders are reported once, and only when nothing can still clear them."""

from __future__ import annotations

import datetime as dt
import os

from shopflow.specs import STATUS_EVENTS_SCHEMA
from shopflow.streaming.overdue import read_overdue_orders, report_overdue_orders

DAY_0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def _event(number, order, status, day, received=None):
    at = DAY_0 + dt.timedelta(days=day)
    seen = DAY_0 + dt.timedelta(days=day if received is None else received)
    return (number, order, status, at, seen, "web")


# Made-up status feed, one list for each delivery, in order of arrival.
DELIVERIES = [
    [
        _event(1, "in-time", "placed", 0),
        _event(2, "learned-late", "placed", 0),
        _event(3, "too-late", "placed", 0),
        _event(4, "cancelled", "placed", 0),
        _event(5, "silent", "placed", 0),
        _event(6, "on-deadline", "placed", 0),
        _event(7, "just-after", "placed", 0),
        _event(8, "forgotten", "placed", 0),
        _event(9, "never-placed", "delivered", 1),
        _event(10, None, "placed", 1),
        _event(11, "in-time", "delivered", 3),
        _event(12, "cancelled", "cancelled", 5),
        _event(13, "on-deadline", "delivered", 7),
        _event(14, "just-after", "delivered", 7 + 1e-4),
    ],
    [
        # The feed has passed the deadline, but not yet the patience after it.
        _event(15, "too-late", "delivered", 12),
        _event(16, "learned-late", "delivered", 6.9, received=16.8),
        _event(17, "recent", "placed", 16.9),
    ],
    [
        # More than ten days after it happened, this no longer counts.
        _event(18, "forgotten", "delivered", 6, received=16.95),
        _event(19, "other", "shipped", 18),
    ],
    [
        # Redelivered and repeated events never repeat a report.
        _event(5, "silent", "placed", 0),
        _event(20, "silent", "placed", 18.5),
        _event(21, "silent", "delivered", 19),
        _event(22, "other", "shipped", 25),
        _event(23, "other", "shipped", 40),
    ],
]
OVERDUE_ON_DAY_18 = {"too-late", "silent", "just-after", "forgotten"}


def _reported(spark, sink):
    return sorted(r.order_id for r in read_overdue_orders(spark, sink).collect())


def test_each_overdue_order_is_reported_once_after_restarts(spark, tmp_path):
    landing, sink, checkpoint = (str(tmp_path / n) for n in ("landing", "sink", "checkpoint"))
    seen = []
    for k, rows in enumerate(DELIVERIES):
        path = os.path.join(landing, f"export-{k}")
        spark.createDataFrame(rows, STATUS_EVENTS_SCHEMA).coalesce(1).write.parquet(path)
        report_overdue_orders(spark, f"{landing}/export-*/*.parquet", sink, checkpoint)
        seen.append(_reported(spark, sink))
    assert seen[0] == seen[1] == []
    assert seen[2] == sorted(OVERDUE_ON_DAY_18)
    assert seen[3] == sorted(OVERDUE_ON_DAY_18 | {"recent"})


def test_reports_carry_the_times_and_do_not_depend_on_the_batches(spark, tmp_path):
    landing = str(tmp_path / "landing")
    for k, rows in enumerate(DELIVERIES):
        path = os.path.join(landing, f"export-{k}")
        spark.createDataFrame(rows, STATUS_EVENTS_SCHEMA).coalesce(1).write.parquet(path)
    found = []
    for name, files in (("whole", None), ("stepwise", 1)):
        sink, checkpoint = str(tmp_path / name), str(tmp_path / f"{name}-checkpoint")
        source = f"{landing}/export-*/*.parquet"
        report_overdue_orders(spark, source, sink, checkpoint, files_per_trigger=files)
        found.append(sorted(tuple(r) for r in read_overdue_orders(spark, sink).collect()))
    assert found[0] == found[1]
    silent = next(r for r in found[0] if r[0] == "silent")
    assert silent[2] - silent[1] == dt.timedelta(days=7)


def test_orders_judged_together_do_not_mix(spark, tmp_path):
    landing, sink = str(tmp_path / "landing"), str(tmp_path / "sink")
    for k, rows in enumerate(DELIVERIES):
        path = os.path.join(landing, f"export-{k}")
        spark.createDataFrame(rows, STATUS_EVENTS_SCHEMA).coalesce(1).write.parquet(path)
    source = f"{landing}/export-*/*.parquet"
    report_overdue_orders(spark, source, sink, str(tmp_path / "checkpoint"), files_per_trigger=1, groups=1)
    assert _reported(spark, sink) == sorted(OVERDUE_ON_DAY_18 | {"recent"})
