"""Declared shapes of the four raw shop exports and of the status feed.

Every export arrives as text. A spec says which fields are numbers (and of
which kind), which field is the row's date, which keys a row must carry to be
kept, and which fields are case-normalised. The ingest, cleaning and join
operators are driven by these specs instead of being written once per table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

TEXT = "text"
AMOUNT = "amount"  # finite decimal text, typed as double
COUNT = "count"  # whole-number text, truncated toward zero, typed as int

_SPARK_TYPES = {TEXT: T.StringType(), AMOUNT: T.DoubleType(), COUNT: T.IntegerType()}


@dataclass(frozen=True)
class SourceSpec:
    """One raw export: its stored table name and its declared columns."""

    name: str
    table: str
    columns: tuple[tuple[str, str], ...]
    date_column: str | None = None
    required_keys: tuple[str, ...] = ()
    lowered: tuple[str, ...] = ()
    negative_flags: tuple[tuple[str, str], ...] = ()

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def numeric(self) -> list[tuple[str, str]]:
        return [(c, k) for c, k in self.columns if k != TEXT]

    def text_schema(self) -> T.StructType:
        """All-text schema in declared column order (what the export holds)."""
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.names])

    def typed_schema(self) -> T.StructType:
        """Schema after number typing; dates are still text at this stage."""
        return T.StructType(
            [T.StructField(c, _SPARK_TYPES[k], True) for c, k in self.columns]
        )


CUSTOMERS = SourceSpec(
    name="customers",
    table="customers",
    columns=(
        ("customer_id", TEXT),
        ("signup_date", TEXT),
        ("country", TEXT),
        ("customer_tier", TEXT),
        ("email", TEXT),
    ),
    date_column="signup_date",
    lowered=("customer_tier",),
)

ORDERS = SourceSpec(
    name="customer_orders",
    table="customer_orders",
    columns=(
        ("order_id", TEXT),
        ("customer_id", TEXT),
        ("order_date", TEXT),
        ("status", TEXT),
        ("total_amount", AMOUNT),
        ("discount_pct", AMOUNT),
    ),
    date_column="order_date",
    required_keys=("order_id", "customer_id"),
    negative_flags=(("is_negative_amount", "total_amount"),),
)

ORDER_ITEMS = SourceSpec(
    name="order_items",
    table="order_items",
    columns=(
        ("item_id", TEXT),
        ("order_id", TEXT),
        ("product_id", TEXT),
        ("quantity", COUNT),
        ("unit_price", AMOUNT),
        ("category", TEXT),
    ),
)

RETURNS = SourceSpec(
    name="order_returns",
    table="order_returns",
    columns=(
        ("return_id", TEXT),
        ("order_id", TEXT),
        ("return_date", TEXT),
        ("reason", TEXT),
        ("refund_amount", AMOUNT),
    ),
    date_column="return_date",
)

SOURCES: dict[str, SourceSpec] = {
    s.name: s for s in (CUSTOMERS, ORDERS, ORDER_ITEMS, RETURNS)
}

# The order status feed arrives already typed.
STATUS_EVENTS_TABLE = "order_status_events"
STATUS_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("order_id", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("channel", T.StringType(), True),
    ]
)
