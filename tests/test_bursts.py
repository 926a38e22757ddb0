"""Orders form the same bursts in whatever order they arrive."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from shopflow.specs import ORDERS
from shopflow.streaming.bursts import maintain_order_bursts, merged, order_bursts_view


def _order(order, customer, date, total="10.00", discount="0"):
    return (order, customer, date, "completed", total, discount)


# Made-up orders, one list for each delivery.
DELIVERIES = [
    [
        _order("1", "joined", "2024-01-01"),
        _order("2", "joined", "2024-01-13", "5.10", "50"),
        _order("3", "apart", "2024-01-01"),
        _order("4", "apart", "2024-01-09", None),
        _order("5", "undated", "soon"),
        _order("6", None, "2024-01-01"),
    ],
    [
        # Six days from either side, this one joins both bursts.
        _order("7", "joined", "07/01/2024", "0.20"),
        _order("1", "joined", "2024-01-01"),
        # The same order again on another day counts once, but its amount is added.
        _order("3", "apart", "2024-01-02"),
    ],
    [_order("1", "joined", "2024-01-01"), _order("8", "new", "2024-03-01", "N/A"), _order("9", "new", "2024-03-01")],
]
DAY = dt.date
EXPECTED = [
    ("apart", DAY(2024, 1, 1), DAY(2024, 1, 2), 1, 20.0),
    ("apart", DAY(2024, 1, 9), DAY(2024, 1, 9), 1, None),
    ("joined", DAY(2024, 1, 1), DAY(2024, 1, 13), 3, 12.75),
    ("new", DAY(2024, 3, 1), DAY(2024, 3, 1), 1, 10.0),
]


def test_bursts_do_not_depend_on_the_order_of_arrival(spark, tmp_path):
    for name, order in (("forth", DELIVERIES), ("back", DELIVERIES[::-1])):
        landing, sink, checkpoint = (str(tmp_path / name / n) for n in ("landing", "sink", "checkpoint"))
        for k, rows in enumerate(order):
            path = os.path.join(landing, f"export-{k}")
            spark.createDataFrame(rows, ORDERS.text_schema()).coalesce(1).write.parquet(path)
            maintain_order_bursts(spark, f"{landing}/export-*/*.parquet", sink, checkpoint)
        assert sorted(map(tuple, order_bursts_view(spark, sink).collect()), key=lambda r: r[:2]) == EXPECTED


@given(st.lists(st.integers(0, 80), min_size=1), st.integers(0, 8), st.randoms())
def test_merging_in_steps_equals_a_plain_sweep(days, gap, random):
    sweep = []
    for day in sorted(days):
        if sweep and day - sweep[-1][1] <= gap:
            sweep[-1][1] = day
        else:
            sweep.append([day, day])
    random.shuffle(days)
    first = last = np.zeros(0, np.int64)
    for some in itertools.batched(days, 3):
        first, last = merged(np.append(first, some), np.append(last, some), gap)
    assert np.stack([first, last], 1).tolist() == sweep
