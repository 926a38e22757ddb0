"""Report overdue orders while the status feed streams in.

An order is overdue when it was placed and nothing delivered or cancelled it by
its deadline. The feed learns of events late, so an order is judged only once
the feed has moved past the deadline by ``PATIENCE``; events that arrive later
than that are ignored. An order's state is three small values. Orders are kept in
groups, each with a timer on the feed's watermark, and a group is judged as a whole,
since a call for every single order would take most of the time. A judged order
keeps its state, so a redelivered event can't open it again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopflow.specs import STATUS_EVENTS_SCHEMA
from shopflow.streaming.common import (
    batch_writer,
    export_stream,
    read_batches,
    run_until_caught_up,
)

DEADLINE = dt.timedelta(days=7)
PATIENCE = dt.timedelta(days=10)

# In microseconds, the year 2255: the last whole number that pandas also keeps
# exactly in a column that it has turned into doubles.
NEVER = 2**53
_REPORT = "order_id string, placed bigint, due bigint"
_STATE = "orders binary"
#: Groups of orders; a task holds one at a time.
GROUPS = 1024


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def _judge(deadline: int) -> Callable[..., Iterator[pd.DataFrame]]:
    """The state function of one group of orders, for a deadline in microseconds."""

    def packed(orders: pd.DataFrame) -> bytes:
        table, out = pa.Table.from_pandas(orders, preserve_index=False), pa.BufferOutputStream()
        with pa.ipc.new_stream(out, table.schema) as stream:
            stream.write_table(table)
        return out.getvalue().to_pybytes()

    def judge(key, events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = [pa.ipc.open_stream(state.get[0]).read_all().to_pandas()] if state.exists else []
        for rows in events:
            if rows.empty:  # a timer that ran out brings no events
                continue
            times = rows[["placed", "closed"]].astype("int64")
            known.append(times.assign(order_id=rows["order_id"], judged=False))
        by_order = pd.concat(known).groupby("order_id", as_index=False, sort=False)
        orders = by_order.agg({"placed": "min", "closed": "min", "judged": "max"})
        due = orders["placed"] + deadline
        waits = ~orders["judged"] & (orders["placed"] != NEVER)
        watermark = state.getCurrentWatermarkMs()
        ready = waits & (due // 1000 < watermark)
        orders["judged"] |= ready
        state.update((packed(orders),))
        if (waits & ~ready).any():
            state.setTimeoutTimestamp(max(int(due[waits & ~ready].min()) // 1000, watermark + 1))
        overdue = ready & (orders["closed"] > due)
        if overdue.any():
            yield orders.loc[overdue, ["order_id", "placed"]].assign(due=due[overdue])

    return judge


def report_overdue_orders(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    fmt: str = "parquet",
    files_per_trigger: int | None = None,
    deadline: dt.timedelta = DEADLINE,
    patience: dt.timedelta = PATIENCE,
    groups: int = GROUPS,
) -> None:
    """Append each order to ``sink`` once it is known to be overdue.

    The watermark trails the latest arrival by ``patience``, so it passes an
    order's deadline exactly when no event that counts can still be missing.
    Files must arrive in the order the feed received their events. Events
    without an order id are left out. Keep ``groups`` as it is for a checkpoint's
    whole life.
    """
    feed = export_stream(spark, source, STATUS_EVENTS_SCHEMA, fmt, files_per_trigger)
    feed = feed.withWatermark("received_at", f"{_micros(patience)} microseconds")
    # Every condition reads received_at: a filter without it would run below the
    # watermark, which would then miss the arrival times of the rows left out.
    lateness = F.unix_micros("received_at") - F.unix_micros("event_time")
    counted = F.when((lateness <= _micros(patience)) & F.col("order_id").isNotNull(), F.col("status"))
    time = F.unix_micros("event_time")
    marks = feed.where(counted.isin("placed", "delivered", "cancelled")).select(
        F.pmod(F.xxhash64("order_id"), F.lit(groups)).alias("orders"),
        "order_id",
        "received_at",
        F.when(F.col("status") == "placed", time).otherwise(F.lit(NEVER)).alias("placed"),
        F.when(F.col("status") != "placed", time).otherwise(F.lit(NEVER)).alias("closed"),
    )
    overdue = marks.groupBy("orders").applyInPandasWithState(
        _judge(_micros(deadline)), _REPORT, _STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    writer = overdue.writeStream.outputMode("append").foreachBatch(batch_writer(sink))
    run_until_caught_up(writer, checkpoint)


def read_overdue_orders(spark: SparkSession, sink: str) -> DataFrame:
    """Every order reported so far, with the times it was placed and due."""
    return read_batches(spark, sink).select(
        "order_id",
        F.timestamp_micros("placed").alias("placed_at"),
        F.timestamp_micros("due").alias("due_at"),
    )
