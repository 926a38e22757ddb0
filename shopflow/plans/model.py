"""The order model: named tables built lazily from the four raw exports.

``OrderModel`` holds the raw exports and derives every table of the model on
first use, so each table is one lazy DataFrame that shares its upstream plan
with the others. Spark jobs run while building are the search for hot customer
ids (two passes over the order keys) and the stored range slices of the
country ranking.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.money import (
    exact,
    exact_line_revenue,
    exact_net,
    exact_sum,
    to_double,
)
from shopflow.functions.parsing import export_date
from shopflow.operators import cleanse as cl
from shopflow.operators import measures as ms
from shopflow.operators import relate as rl
from shopflow.operators.skew import SALT, gathered, gathered_salted, key_salts
from shopflow.sources.ingest import ingest
from shopflow.sources.raw import read_exports
from shopflow.specs import CUSTOMERS, ORDER_ITEMS, ORDERS, RETURNS

ORDER_MODEL_TABLES = (
    "customers_clean",
    "orders_clean",
    "order_items_clean",
    "returns_clean",
    "orders_enriched",
    "orphan_items",
    "items_with_orders",
    "customer_country_rank",
    "rolling_7d_orders",
    "category_revenue_share",
)
RETURN_ANALYSIS_TABLES = ORDER_MODEL_TABLES + (
    "returns_enriched",
    "return_rate_by_category",
    "return_rate_by_tier",
    "top_refund_customers",
)


class OrderModel:
    """Every derived table of the order analytics, from four raw exports.

    ``raw`` maps source name (customers, customer_orders, order_items,
    order_returns) to an all-text DataFrame in declared column order. Enriched
    returns clean and join only the returned orders; with ``reuse_enriched`` they
    come from ``orders_enriched``, and all reports on lines from ``dated_lines``, for
    jobs that keep the ``shared_tables`` at hand.
    """

    def __init__(
        self,
        raw: dict[str, DataFrame],
        top_n: int = 10,
        reuse_enriched: bool = False,
    ):
        self.raw = raw
        self.top_n = top_n
        self.reuse_enriched = reuse_enriched

    @classmethod
    def from_location(cls, spark: SparkSession, location: str, **kw) -> "OrderModel":
        """The model over the exports stored under ``location``."""
        return cls(read_exports(spark, location), **kw)

    # -- ingest ---------------------------------------------------------------
    @cached_property
    def orders_ingested(self):
        return ingest(self.raw[ORDERS.name], ORDERS)

    @cached_property
    def items_ingested(self):
        return ingest(self.raw[ORDER_ITEMS.name], ORDER_ITEMS)

    @cached_property
    def returns_ingested(self):
        return ingest(self.raw[RETURNS.name], RETURNS)

    @property
    def orders_typed(self) -> DataFrame:
        return self.orders_ingested.typed

    @property
    def order_items_typed(self) -> DataFrame:
        return self.items_ingested.typed

    @property
    def returns_typed(self) -> DataFrame:
        return self.returns_ingested.typed

    @property
    def orders_rejected(self) -> DataFrame:
        return self.orders_ingested.rejected

    @property
    def order_items_rejected(self) -> DataFrame:
        return self.items_ingested.rejected

    @property
    def returns_rejected(self) -> DataFrame:
        return self.returns_ingested.rejected

    # -- cleaning -------------------------------------------------------------
    @cached_property
    def customers_clean(self) -> DataFrame:
        return cl.cleanse(self.raw[CUSTOMERS.name], CUSTOMERS)

    @cached_property
    def orders_deduped(self) -> DataFrame:
        return cl.drop_exact_duplicates(self.orders_typed)

    @cached_property
    def orders_clean(self) -> DataFrame:
        kept = cl.drop_missing_keys(self.orders_deduped, ORDERS.required_keys)
        return cl.normalise(kept, ORDERS)

    @cached_property
    def order_items_clean(self) -> DataFrame:
        return cl.cleanse(self.order_items_typed, ORDER_ITEMS)

    @cached_property
    def order_lines(self) -> DataFrame:
        """The rows of ``order_items_clean`` that name an order, gathered by it.

        They are moved once, before duplicates are removed; joins and groups by
        order then find them in place.
        """
        named = self.order_items_typed.where(F.col("order_id").isNotNull())
        return cl.cleanse(gathered(named, "order_id", self.raw[ORDER_ITEMS.name]), ORDER_ITEMS)

    @cached_property
    def keyless_lines(self) -> DataFrame:
        """The rows of ``order_items_clean`` that name no order, picked before their numbers are read."""
        raw = self.raw[ORDER_ITEMS.name].where(F.col("order_id").isNull())
        return cl.cleanse(ingest(raw, ORDER_ITEMS).typed, ORDER_ITEMS)

    @cached_property
    def returns_clean(self) -> DataFrame:
        return cl.cleanse(self.returns_typed, RETURNS)

    @cached_property
    def orders_missing_keys(self) -> DataFrame:
        return cl.missing_key_rows(self.orders_deduped, ORDERS.required_keys)

    # -- key sets -------------------------------------------------------------
    # De-duplication and date parsing never add or remove a key value, so the
    # key sets of the cleaned tables come straight from the typed rows. Reading
    # them there lets the scans prune every other column and skips the
    # whole-row de-duplication shuffle.
    @cached_property
    def clean_order_ids(self) -> DataFrame:
        """The order ids present in ``orders_clean``."""
        keys = ORDERS.required_keys
        kept = self.orders_typed.dropna(how="any", subset=list(keys))
        return kept.select("order_id")

    @cached_property
    def clean_order_dates(self) -> DataFrame:
        """The distinct dates of ``orders_clean`` as ``order_date``."""
        kept = cl.drop_missing_keys(self.orders_typed, ORDERS.required_keys)
        return kept.select("order_date").distinct().select(export_date("order_date").alias("order_date")).distinct()

    @cached_property
    def returned_order_ids(self) -> DataFrame:
        """The non-NULL order ids present in ``returns_clean``."""
        return self.returns_typed.where(F.col("order_id").isNotNull()).select("order_id")

    @cached_property
    def clean_customer_ids(self) -> DataFrame:
        """The customer ids present in ``customers_clean``."""
        return self.raw[CUSTOMERS.name].select("customer_id")

    # -- joins ----------------------------------------------------------------
    @cached_property
    def hot_customers(self) -> dict:
        """Customer ids whose orders overfill a partition, with their salts."""
        return key_salts(self.raw[ORDERS.name], "customer_id")

    @cached_property
    def orders_by_customer(self) -> DataFrame:
        """``orders_clean`` and a salt, gathered by customer and salt before duplicates are removed."""
        kept = cl.drop_missing_keys(self.orders_typed, ORDERS.required_keys)
        return cl.cleanse(gathered_salted(kept, "customer_id", self.raw[ORDERS.name], self.hot_customers), ORDERS)

    @cached_property
    def enriched_by_customer(self) -> DataFrame:
        """``orders_enriched`` and a salt, gathered by customer and salt."""
        return rl.enrich_orders(self.orders_by_customer, self.customers_clean, self.hot_customers, (SALT,))

    @cached_property
    def orders_enriched(self) -> DataFrame:
        if self.reuse_enriched:
            return self.enriched_by_customer.drop(SALT)
        return rl.enrich_orders(self.orders_clean, self.customers_clean, self.hot_customers)

    @property
    def shared_tables(self) -> tuple[DataFrame, ...]:
        """What most tables are made from with ``reuse_enriched``, in the order of computing."""
        return self.enriched_by_customer, self.dated_lines, self.returns_enriched

    @cached_property
    def orphan_items(self) -> DataFrame:
        if not self.reuse_enriched:
            return rl.unmatched(self.order_items_clean, self.clean_order_ids, "order_id")
        unknown = self.dated_lines.where(F.col("has_order").isNull()).drop("order_date", "has_order")
        # Lines that name no order are never matched.
        return unknown.unionByName(self.keyless_lines)

    @cached_property
    def dated_lines(self) -> DataFrame:
        """``order_lines`` with the date of their enriched orders.

        A line appears once for each of them. Without any it appears once, and
        ``has_order`` is NULL. So one join serves all reports on lines.
        """
        orders = self.orders_enriched.select("order_id", "order_date", F.lit(True).alias("has_order"))
        return rl.attach(self.order_lines, orders, "order_id", "left")

    @cached_property
    def items_with_orders(self) -> DataFrame:
        if self.reuse_enriched:
            return rl.attach(self.order_lines, self.orders_enriched, "order_id")
        items = self.order_items_clean.where(F.col("order_id").isNotNull())
        return rl.attach(items, self.orders_enriched, "order_id")

    @cached_property
    def returns_enriched_exact(self) -> DataFrame:
        """Enriched returns plus the exact net amount ``_net_exact``."""
        returns = self.returns_clean.where(F.col("order_id").isNotNull())
        if self.reuse_enriched:
            return rl.enrich_returns(returns, self.orders_enriched)
        returned = self.orders_clean.join(self.returned_order_ids, "order_id", "left_semi")
        orders = rl.enrich_orders(returned, self.customers_clean, self.hot_customers)
        return rl.enrich_returns(returns, orders)

    @cached_property
    def returns_enriched(self) -> DataFrame:
        return self.returns_enriched_exact.select(*rl.RETURN_ENRICHED_COLUMNS)

    # -- window reports -------------------------------------------------------
    @cached_property
    def customer_spend_exact(self) -> DataFrame:
        """(country, customer_id, lifetime net spend as a money value)."""
        return self.orders_enriched.groupBy("country", "customer_id").agg(
            exact_sum(exact_net("total_amount", "discount_pct")).alias("_spend")
        )

    @cached_property
    def customer_lifetime_spend(self) -> DataFrame:
        return self.customer_spend_exact.select(
            "country", "customer_id", to_double("_spend").alias("lifetime_net_spend")
        )

    @cached_property
    def customer_country_rank(self) -> DataFrame:
        ranked = ms.rank_desc_within(
            self.customer_spend_exact, ["country"], "_spend", "spend_rank"
        )
        return ranked.select(
            "country",
            "customer_id",
            to_double("_spend").alias("lifetime_net_spend"),
            "spend_rank",
        )

    @cached_property
    def daily_order_counts(self) -> DataFrame:
        """Trailing 7-day order counts per (customer_id, order_date)."""
        return ms.trailing_day_count(
            self.orders_enriched,
            "customer_id",
            "order_date",
            7,
            "rolling_7d_order_count",
        )

    @cached_property
    def rolling_7d_orders(self) -> DataFrame:
        how = ("customer_id", "order_date", 7, "rolling_7d_order_count", self.hot_customers)
        if self.reuse_enriched:
            return ms.with_trailing_day_count_in_place(self.enriched_by_customer, *how).drop(SALT)
        return ms.with_trailing_day_count(self.orders_enriched, *how[:-1], self.hot_customers or None)

    @cached_property
    def monthly_category_revenue_exact(self) -> DataFrame:
        items = self.dated_lines.where("has_order") if self.reuse_enriched else self.items_with_orders
        lines = items.select(
            F.date_format("order_date", "yyyy-MM").alias("order_month"),
            "category",
            exact_line_revenue("quantity", "unit_price").alias("_revenue"),
        )
        return lines.groupBy("order_month", "category").agg(
            exact_sum("_revenue").alias("_revenue")
        )

    @cached_property
    def monthly_category_revenue(self) -> DataFrame:
        return self.monthly_category_revenue_exact.select(
            "order_month", "category", to_double("_revenue").alias("category_revenue")
        )

    @cached_property
    def category_revenue_share(self) -> DataFrame:
        shared = ms.share_within(
            self.monthly_category_revenue_exact,
            ["order_month"],
            "_revenue",
            "monthly_revenue_share",
        )
        return shared.select(
            "order_month",
            "category",
            to_double("_revenue").alias("category_revenue"),
            "monthly_revenue_share",
        )

    # -- return analysis ------------------------------------------------------
    @cached_property
    def order_category_pairs(self) -> DataFrame:
        return self.items_with_orders.groupBy("order_id", "category").agg(
            F.count(F.lit(1)).alias("lines")
        )

    @cached_property
    def return_rate_by_category(self) -> DataFrame:
        # The pairs of lines with a cleaned order; its customer doesn't matter here.
        if self.reuse_enriched:
            pairs = self.dated_lines.where("has_order").select("order_id", "category").distinct()
        else:
            pairs = self.order_items_typed.select("order_id", "category").distinct()
            pairs = pairs.join(self.clean_order_ids, "order_id", "left_semi")
        marked = rl.mark_existing(pairs, self.returned_order_ids, "order_id")
        return ms.rate_by(marked, ["category"], "returned")

    @cached_property
    def return_rate_by_tier(self) -> DataFrame:
        marked = rl.mark_existing(
            self.orders_enriched.select("order_id", "customer_tier"),
            self.returned_order_ids,
            "order_id",
        )
        return ms.rate_by(marked, ["customer_tier"], "returned")

    @cached_property
    def customer_refund_exact(self) -> DataFrame:
        return self.returns_enriched.groupBy("customer_id").agg(
            exact_sum(exact("refund_amount")).alias("_refund")
        )

    @cached_property
    def customer_refund_totals(self) -> DataFrame:
        return self.customer_refund_exact.select(
            "customer_id", to_double("_refund").alias("total_refund_amount")
        )

    @cached_property
    def top_refund_customers(self) -> DataFrame:
        top = ms.top_n(
            self.customer_refund_exact,
            self.top_n,
            [F.col("_refund").desc_nulls_last(), F.col("customer_id").asc_nulls_first()],
        )
        return top.select(
            "customer_id", to_double("_refund").alias("total_refund_amount")
        )

    def table(self, name: str) -> DataFrame:
        """A named table of the model."""
        return getattr(self, name)

    def tables(self, names=RETURN_ANALYSIS_TABLES) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in names}
