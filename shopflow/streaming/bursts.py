"""Group each customer's orders into bursts while the order export streams in.

Orders of one customer belong to one burst as long as no more than ``GAP`` days lie
between one order date and the next. A late order may therefore extend a burst or join
two. Each customer's state is the first and last day of their bursts; it changes only
when a day without orders gets its first one, so a busy customer costs one small row
for each day, not for each order. The orders themselves are kept in a log, from which
the view counts and adds up what each burst holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopflow.functions.money import exact_net, exact_sum, to_double
from shopflow.operators.cleanse import drop_missing_keys, normalise
from shopflow.sources.ingest import typed_rows
from shopflow.specs import ORDERS
from shopflow.streaming.common import (
    batch_writer,
    export_stream,
    latest_per_key,
    read_batches,
    run_until_caught_up,
)
from shopflow.streaming.orders import clean_order_stream

GAP = 6

_BURSTS = "customer_id string, first_day int, last_day int"
_STATE = "first_days array<int>, last_days array<int>"


def merged(first: np.ndarray, last: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Spans of days, in any order, joined wherever at most ``gap`` days lead from one to the next."""
    order = np.argsort(first)
    first, last = first[order], np.maximum.accumulate(last[order])
    apart = first[1:] - last[:-1] > gap
    return first[np.append(True, apart)], last[np.append(apart, True)]


def _follow(gap: int) -> Callable[..., Iterator[pd.DataFrame]]:
    """The state function of one customer; gives all their bursts after each change."""

    def follow(key, days: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = state.get if state.exists else ([], [])
        new = [rows["day"].to_numpy(np.int64) for rows in days]
        first, last = merged(*(np.concatenate([np.array(k, np.int64), *new]) for k in known), gap)
        state.update((first.tolist(), last.tolist()))
        yield pd.DataFrame({"customer_id": key[0], "first_day": first, "last_day": last})

    return follow


def maintain_order_bursts(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    fmt: str = "parquet",
    files_per_trigger: int | None = None,
    gap: int = GAP,
) -> None:
    """Take in the orders that have arrived under ``source`` since the last run.

    Two streams read them, one for the order log and one for the bursts' days. If the job
    stops between the two, the next run catches up. Orders without a date are left out.
    Keep ``gap`` the same for one ``checkpoint``.
    """
    orders = clean_order_stream(spark, source, fmt, files_per_trigger).where("order_date is not null")
    log = orders.select("customer_id", "order_id", "order_date", exact_net("total_amount", "discount_pct").alias("net"))
    run_until_caught_up(log.writeStream.foreachBatch(batch_writer(f"{sink}/orders")), f"{checkpoint}/orders")

    raw = export_stream(spark, source, ORDERS.text_schema(), fmt, files_per_trigger)
    rows = normalise(drop_missing_keys(typed_rows(raw, ORDERS), ORDERS.required_keys), ORDERS)
    days = rows.where("order_date is not null").select("customer_id", F.unix_date("order_date").alias("day"))
    bursts = days.dropDuplicates().groupBy("customer_id").applyInPandasWithState(
        _follow(gap), _BURSTS, _STATE, "append", GroupStateTimeout.NoTimeout
    )
    run_until_caught_up(bursts.writeStream.foreachBatch(batch_writer(f"{sink}/bursts")), f"{checkpoint}/bursts")


def order_bursts_view(spark: SparkSession, sink: str) -> DataFrame:
    """Every burst so far: its days, distinct orders and exact net spend."""
    bursts = latest_per_key(spark, f"{sink}/bursts", ["customer_id"])
    # At most GAP days without orders follow each day with one, so this stays small beside the orders.
    days = bursts.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    orders = read_batches(spark, f"{sink}/orders").withColumn("day", F.unix_date("order_date"))
    burst = ["customer_id", "first_day", "last_day"]
    each = orders.join(days, ["customer_id", "day"]).groupBy(*burst, "order_id").agg(exact_sum("net").alias("net"))
    return (
        each.groupBy(*burst)
        .agg(F.count(F.lit(1)).alias("orders"), exact_sum("net").alias("net"))
        .select(
            "customer_id",
            F.date_from_unix_date("first_day").alias("burst_start"),
            F.date_from_unix_date("last_day").alias("burst_end"),
            "orders",
            to_double("net").alias("net_spend"),
        )
    )
