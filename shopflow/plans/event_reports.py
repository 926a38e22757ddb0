"""Batch analyses of the order status feed.

The feed repeats events on redelivery (copies share an ``event_id``), so each
analysis counts distinct event ids. Days and hours are UTC, computed from
epoch seconds so that the session time zone does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.measures import last_known_within, previous_within, running_sum
from shopflow.plans.model import OrderModel
from shopflow.sources.raw import read_table
from shopflow.specs import STATUS_EVENTS_SCHEMA, STATUS_EVENTS_TABLE

LATE_AFTER_SECONDS = 24 * 3600


def read_status_events(spark: SparkSession, location: str) -> DataFrame:
    """The stored status feed with its declared columns."""
    df = read_table(spark, location, STATUS_EVENTS_TABLE)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in STATUS_EVENTS_SCHEMA])


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The timestamp truncated to its whole UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id; redelivered copies are identical, so any is kept."""
    return events.dropDuplicates(["event_id"])


def late_event_counts(spark: SparkSession, location: str) -> DataFrame:
    """Per UTC day of event time: events, late deliveries and clock-skewed ones."""
    ev = distinct_events(read_status_events(spark, location))
    lag = F.unix_micros("received_at") - F.unix_micros("event_time")
    return ev.groupBy(utc_day(F.col("event_time")).alias("event_day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(lag > F.lit(LATE_AFTER_SECONDS * 1_000_000), F.lit(1))).alias(
            "late_events"
        ),
        F.count(F.when(F.col("received_at") < F.col("event_time"), F.lit(1))).alias(
            "early_events"
        ),
    )


def order_status_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Orders and distinct events reaching each status of the life cycle."""
    ev = read_status_events(spark, location)
    return ev.groupBy("status").agg(
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("event_id").alias("events"),
    )


def status_transitions(spark: SparkSession, location: str) -> DataFrame:
    """How often each status follows another within one order.

    Each order's distinct events are put in event-time order (ties by event
    id); every pair of consecutive events is one transition from the first
    status to the second. Flows outside the usual life cycle (a delivery
    followed by a cancellation, a status repeated) show up as rare pairs. The
    previous event is found on range slices of the feed, so even an order
    with a huge number of events is spread over many tasks.
    """
    ev = distinct_events(read_status_events(spark, location)).select(
        "order_id", "event_time", "event_id", "status"
    )
    with_prev = previous_within(
        ev, ["order_id"], ["event_time", "event_id"], "status", "from_status"
    )
    pairs = with_prev.select(
        "order_id", "from_status", F.col("status").alias("to_status")
    ).where(F.col("from_status").isNotNull())
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.countDistinct("order_id").alias("orders"),
    )


def feed_order_coverage(spark: SparkSession, location: str) -> DataFrame:
    """How the order export and the status feed cover each other.

    One row per side: cleaned order ids with no status event, and order ids
    of the feed that are not among the cleaned orders; ``orders`` counts
    distinct ids and ``events`` the distinct events behind them (0 for orders
    without events).
    """
    ev = distinct_events(read_status_events(spark, location))
    clean_ids = OrderModel.from_location(spark, location).clean_order_ids.distinct()
    feed_ids = ev.select("order_id").distinct()
    silent = clean_ids.join(feed_ids, "order_id", "left_anti")
    unknown = ev.join(clean_ids, "order_id", "left_anti")
    return silent.agg(
        F.lit("orders_without_events").alias("side"),
        F.count(F.lit(1)).alias("orders"),
        F.lit(0).cast("bigint").alias("events"),
    ).unionByName(
        unknown.agg(
            F.lit("events_for_unknown_orders").alias("side"),
            F.countDistinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def return_lag_by_channel(spark: SparkSession, location: str) -> DataFrame:
    """Days from delivery to return, per channel of the delivery event.

    An order's delivery is its earliest ``delivered`` event (ties by event id);
    its channel is that event's channel (NULL is its own group). Each cleaned
    return with a date is paired with its order's delivery; ``days`` is the
    return day minus the UTC delivery day, negative when the return is dated
    first.
    """
    ev = distinct_events(read_status_events(spark, location))
    first = F.struct("event_time", "event_id")
    delivered = (
        ev.where(F.col("status") == "delivered")
        .groupBy("order_id")
        .agg(
            F.min("event_time").alias("delivered_at"),
            F.min_by("channel", first).alias("channel"),
        )
    )
    returns = OrderModel.from_location(spark, location).returns_clean.where(
        F.col("order_id").isNotNull() & F.col("return_date").isNotNull()
    )
    pairs = returns.join(delivered, "order_id", "inner").withColumn(
        "days", F.datediff("return_date", utc_day(F.col("delivered_at")))
    )
    return pairs.groupBy("channel").agg(
        F.count(F.lit(1)).alias("returns"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
        F.avg(F.col("days").cast("double")).alias("avg_days"),
        F.count(F.when(F.col("days") < 0, F.lit(1))).alias("before_delivery"),
    )


def _end_of_day(day: Column) -> Column:
    """The first microsecond after a UTC calendar day, since 1970."""
    return (F.unix_date(day).cast("bigint") + 1) * F.lit(86_400_000_000)


def order_status_at_return(spark: SparkSession, location: str) -> DataFrame:
    """Every cleaned return with its order's status at the end of the day it is dated.

    Returns and events of one order are put in time order and each return takes the
    last event before it (ties by event id). An order with a huge number of events
    is spread over many tasks. Returns without an order id or date have no status.
    """
    returns = OrderModel.from_location(spark, location).returns_clean.select(
        "return_id", "order_id", "return_date", "refund_amount"
    )
    datable = F.col("order_id").isNotNull() & F.col("return_date").isNotNull()
    event = F.struct("status", "event_time", "event_id")
    asked = returns.where(datable).select(
        "order_id",
        _end_of_day(F.col("return_date")).alias("at"),
        # A return comes before an event of the same instant: that is the next day's.
        F.lit(-(2**63)).alias("event"),
        F.struct("return_id", "return_date", "refund_amount").alias("row"),
    )
    events = distinct_events(read_status_events(spark, location)).join(
        returns.select("order_id"), "order_id", "left_semi"
    )
    known = events.select(
        "order_id", F.unix_micros("event_time").alias("at"), F.col("event_id").alias("event"), event.alias("found")
    )
    both = asked.unionByName(known, allowMissingColumns=True)
    filled = last_known_within(both, "order_id", ["at", "event"], "found").where(F.col("row").isNotNull())
    columns = ["return_id", "order_id", "return_date", "refund_amount"]
    found = filled.select(
        "row.return_id",
        "order_id",
        "row.return_date",
        "row.refund_amount",
        F.col("found.status").alias("status_at_return"),
        F.col("found.event_time").alias("status_since"),
        F.col("found.event_id").alias("event_id"),
    )
    undated = returns.where(~datable).select(*columns)
    return found.unionByName(undated, allowMissingColumns=True)


def open_orders_by_day(spark: SparkSession, location: str) -> DataFrame:
    """Per UTC day: orders opening and closing, the most open at once, and those left open.

    An order is open from its first placed event to its first delivered or cancelled
    event after that. Openings and closings are summed per instant, and a running sum
    over range slices of time gives the open orders at each. An empty change at every
    midnight makes quiet days appear and carries the orders of earlier days over.
    """
    at = F.unix_micros("event_time")
    events = read_status_events(spark, location).select("order_id", "status", at.alias("at"))
    opened = events.where("status = 'placed'").groupBy("order_id").agg(F.min("at").alias("opened"))
    closed = (
        events.where("status in ('delivered', 'cancelled')")
        .join(opened, "order_id")
        .where("at >= opened")
        .groupBy("order_id")
        .agg(F.min("at").alias("at"))
    )
    day = lambda c: F.floor(F.col(c) / F.lit(86_400_000_000.0))
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    moves = opened.select(F.col("opened").alias("at"), one.alias("opened"), none.alias("closed")).union(
        closed.select("at", none, one)
    )
    instants = moves.groupBy("at").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    span = instants.agg(F.min(day("at")).alias("first"), F.max(day("at")).alias("last")).dropna()
    midnight = F.transform(F.sequence("first", "last"), lambda d: d * F.lit(86_400_000_000))
    midnights = span.select(F.explode(midnight).alias("at"), none.alias("opened"), none.alias("closed"))
    changes = instants.union(midnights).withColumn("change", F.col("opened") - F.col("closed"))
    return (
        running_sum(changes, "at", "change", "open")
        .groupBy(F.date_from_unix_date(day("at").cast("int")).alias("day"))
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("closed").alias("closed"),
            F.max("open").alias("peak_open"),
            F.max_by("open", "at").alias("open_at_end"),
        )
    )


#: The statuses that may follow each status of an order; None stands for its start.
LIFE_CYCLE = {
    None: ["placed"],
    "placed": ["paid", "cancelled"],
    "paid": ["packed", "cancelled"],
    "packed": ["shipped", "cancelled"],
    "shipped": ["delivery_attempted", "delivered"],
    "delivery_attempted": ["delivery_attempted", "delivered"],
    "delivered": ["return_requested"],
    "return_requested": ["refunded"],
    "cancelled": ["refunded"],
}


def life_cycle_deviations(spark: SparkSession, location: str) -> DataFrame:
    """The first event of each order that doesn't fit the usual life cycle.

    While a history fits, its last status alone decides what may follow, so every
    event is compared with the one before it and the first that doesn't fit counts.
    """
    events = distinct_events(read_status_events(spark, location)).select(
        "order_id", "event_time", "event_id", "status"
    )
    pairs = previous_within(events, ["order_id"], ["event_time", "event_id"], "status", "previous_status")
    fits = F.col("previous_status").isNull() & F.col("status").isin(LIFE_CYCLE[None])
    for before, after in LIFE_CYCLE.items():
        if before:
            fits = fits | ((F.col("previous_status") == before) & F.col("status").isin(after))
    # NULL if the previous status is missing: only the first event has none.
    odd = pairs.where(~F.coalesce(fits, F.lit(False)))
    first = odd.groupBy("order_id").agg(
        F.min(F.struct("event_time", "event_id", "previous_status", "status")).alias("odd")
    )
    upto = events.select("order_id", F.struct("event_time", "event_id").alias("place")).join(first, "order_id")
    reached = F.col("place") <= F.struct("odd.event_time", "odd.event_id")
    places = upto.where(reached).groupBy("order_id", "odd").agg(F.count(F.lit(1)).alias("position"))
    return places.select("order_id", "position", "odd.previous_status", "odd.status", "odd.event_time", "odd.event_id")
