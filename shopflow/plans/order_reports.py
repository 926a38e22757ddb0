"""Reports over the cleaned and enriched order model.

Every function takes a session and the location of the stored exports and
returns a lazy DataFrame. Money is summed exactly (see
:mod:`shopflow.functions.money`); groups are formed with NULL as an ordinary
value unless stated otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.money import (
    exact,
    exact_difference,
    exact_line_revenue,
    exact_net,
    exact_sum,
    exceeds,
    to_double,
)
from shopflow.functions.parsing import export_date
from shopflow.operators import measures as ms
from shopflow.operators import relate as rl
from shopflow.operators.cleanse import drop_exact_duplicates
from shopflow.operators.skew import salted_join
from shopflow.plans.event_reports import utc_day
from shopflow.plans.model import ORDER_MODEL_TABLES, RETURN_ANALYSIS_TABLES, OrderModel
from shopflow.sources.raw import read_table
from shopflow.specs import CUSTOMERS

TOP_PRODUCTS = 10


def _model(spark: SparkSession, location: str) -> OrderModel:
    return OrderModel.from_location(spark, location)


def _month(c: str) -> F.Column:
    return F.date_format(F.col(c), "yyyy-MM")


# -- cleaning -----------------------------------------------------------------
def customers_clean(spark: SparkSession, location: str) -> DataFrame:
    return _model(spark, location).customers_clean


def orders_clean(spark: SparkSession, location: str) -> DataFrame:
    return _model(spark, location).orders_clean


def order_items_clean(spark: SparkSession, location: str) -> DataFrame:
    return _model(spark, location).order_items_clean


def returns_clean(spark: SparkSession, location: str) -> DataFrame:
    return _model(spark, location).returns_clean


def orders_missing_keys(spark: SparkSession, location: str) -> DataFrame:
    """De-duplicated typed orders dropped for a missing order or customer id."""
    dropped = _model(spark, location).orders_missing_keys
    oid, cid = F.col("order_id").isNull(), F.col("customer_id").isNull()
    return dropped.withColumn(
        "missing",
        F.when(oid & cid, F.lit("both"))
        .when(oid, F.lit("order_id"))
        .otherwise(F.lit("customer_id")),
    ).select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        "total_amount",
        "discount_pct",
        "missing",
    )


def negative_amount_orders(spark: SparkSession, location: str) -> DataFrame:
    """Cleaned orders with a negative total; they stay in every report."""
    clean = _model(spark, location).orders_clean
    return clean.where(F.col("is_negative_amount")).drop("is_negative_amount")


def tier_normalization(spark: SparkSession, location: str) -> DataFrame:
    """Each raw tier spelling, the tier it becomes and its distinct customers."""
    raw = _model(spark, location).raw["customers"].distinct()
    counted = raw.groupBy("customer_tier").agg(
        F.countDistinct("customer_id").alias("customers")
    )
    return counted.select(
        F.col("customer_tier").alias("raw_tier"),
        F.lower(F.col("customer_tier")).alias("customer_tier"),
        "customers",
    )


def customer_tier_history(spark: SparkSession, location: str) -> DataFrame:
    """Per customer id: cleaned rows, tier spellings as delivered, first signup.

    Several rows of one id multiply its orders in every customer join.
    """
    rows = drop_exact_duplicates(_model(spark, location).raw[CUSTOMERS.name])
    return rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.array_sort(F.collect_set("customer_tier")).alias("tier_spellings"),
        F.min(export_date("signup_date")).alias("first_signup_date"),
    )


def late_backfill_orders(spark: SparkSession, location: str) -> DataFrame:
    """Orders dated before the latest order date already seen when they arrive.

    They change rolling counts that were already published. An order arrives with
    the first logged line of its id. Only dates up to an order's own arrival day
    count as seen. The latest date seen at an instant is a running maximum over one
    row per arrival day and, within a day, over one row per instant.
    """
    log = read_table(spark, location, "order_arrivals").where(F.col("order_id").isNotNull())
    arrived = log.groupBy("order_id").agg(F.min("received_at").alias("received_at"))
    dated = _model(spark, location).orders_clean.where(F.col("order_date").isNotNull())
    orders = dated.select("order_id", "customer_id", "order_date").join(arrived, "order_id")
    arrival_day = utc_day(F.col("received_at"))
    credible = F.when(F.col("order_date") <= arrival_day, F.col("order_date"))
    instants = orders.groupBy("received_at").agg(F.max(credible).alias("_date"))
    instants = instants.withColumn("_day", arrival_day)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    days = instants.groupBy("_day").agg(F.max("_date").alias("_date")).select(
        "_day", F.max("_date").over(earlier.orderBy("_day")).alias("_before")
    )
    within = F.max("_date").over(earlier.partitionBy("_day").orderBy("received_at"))
    seen = instants.withColumn("_within", within).join(days, "_day").select(
        "received_at", F.greatest("_within", "_before").alias("latest_date_seen")
    )
    late = orders.join(seen, "received_at").where("order_date < latest_date_seen")
    return late.select(
        "order_id",
        "customer_id",
        "order_date",
        "received_at",
        "latest_date_seen",
        F.date_diff("latest_date_seen", "order_date").alias("days_behind"),
    )


def duplicate_customer_ids(spark: SparkSession, location: str) -> DataFrame:
    """Customer ids with several cleaned rows and the enriched rows they add."""
    m = _model(spark, location)
    repeated = (
        m.customers_clean.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("clean_rows"),
            F.countDistinct("customer_tier").alias("tiers"),
        )
        .where(F.col("clean_rows") >= 2)
    )
    orders = m.orders_clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_rows")
    )
    joined = repeated.join(orders, "customer_id", "left").withColumn(
        "order_rows", F.coalesce(F.col("order_rows"), F.lit(0)).cast("bigint")
    )
    return joined.select(
        "customer_id",
        "clean_rows",
        "tiers",
        "order_rows",
        (F.col("order_rows") * (F.col("clean_rows") - 1)).alias("extra_enriched_rows"),
    )


def duplicate_account_groups(spark: SparkSession, location: str) -> DataFrame:
    """Customer ids sharing one email once case and surrounding spaces are ignored."""
    clean = _model(spark, location).customers_clean
    keyed = (
        clean.select(
            F.lower(F.trim(F.col("email"))).alias("email_key"), "customer_id"
        )
        .where(
            F.col("email_key").isNotNull()
            & (F.col("email_key") != F.lit(""))
            & F.col("customer_id").isNotNull()
        )
        .distinct()
    )
    return (
        keyed.groupBy("email_key")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
        )
        .where(F.col("accounts") >= 2)
    )


# -- joins --------------------------------------------------------------------
def orders_enriched(spark: SparkSession, location: str) -> DataFrame:
    return _model(spark, location).orders_enriched


def orphan_items(spark: SparkSession, location: str) -> DataFrame:
    return _model(spark, location).orphan_items


def items_with_orders(spark: SparkSession, location: str) -> DataFrame:
    return _model(spark, location).items_with_orders


def returns_enriched(spark: SparkSession, location: str) -> DataFrame:
    return _model(spark, location).returns_enriched


def returned_order_marks(spark: SparkSession, location: str) -> DataFrame:
    """Each enriched order id, whether it was returned and its distinct returns."""
    m = _model(spark, location)
    orders = m.clean_order_ids.distinct()
    returns = (
        m.returns_clean.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.countDistinct("return_id").alias("_returns"))
    )
    return orders.join(returns, "order_id", "left").select(
        "order_id",
        F.col("_returns").isNotNull().alias("returned"),
        F.coalesce(F.col("_returns"), F.lit(0)).cast("bigint").alias("returns"),
    )


def over_refund_returns(spark: SparkSession, location: str) -> DataFrame:
    """Enriched returns whose single refund exceeds the order's net amount."""
    er = _model(spark, location).returns_enriched_exact
    return er.where(F.col("refund_exceeds_order")).select(
        "order_id",
        "return_id",
        "customer_id",
        "refund_amount",
        "net_amount",
        exact_difference(exact("refund_amount"), "_net_exact").alias("excess"),
    )


def orphan_returns(spark: SparkSession, location: str) -> DataFrame:
    """Cleaned returns whose order is not among the cleaned orders."""
    m = _model(spark, location)
    cols = m.returns_clean.columns
    return rl.unmatched(m.returns_clean, m.clean_order_ids, "order_id").select(*cols)


def unknown_customer_orders(spark: SparkSession, location: str) -> DataFrame:
    """Cleaned orders whose customer id matches no cleaned customer."""
    m = _model(spark, location)
    cols = m.orders_clean.columns
    orphans = rl.unmatched(
        m.orders_clean, m.clean_customer_ids, "customer_id", m.hot_customers
    )
    return orphans.select(*cols)


def order_category_pairs(spark: SparkSession, location: str) -> DataFrame:
    return _model(spark, location).order_category_pairs


def orphan_item_causes(spark: SparkSession, location: str) -> DataFrame:
    """Why order lines are orphans, with lines and distinct orders per cause."""
    m = _model(spark, location)
    marked = rl.mark_existing(m.orphan_items, m.orders_rejected, "order_id", "_rejected")
    marked = rl.mark_existing(marked, m.orders_missing_keys, "order_id", "_missing")
    cause = (
        F.when(F.col("order_id").isNull(), F.lit("null_order_id"))
        .when(F.col("_rejected"), F.lit("rejected_order"))
        .when(F.col("_missing"), F.lit("missing_key_order"))
        .otherwise(F.lit("unknown_order"))
    )
    return marked.groupBy(cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders")
    )


# -- spend, windows and revenue -------------------------------------------------
def customer_lifetime_spend(spark: SparkSession, location: str) -> DataFrame:
    return _model(spark, location).customer_lifetime_spend


def customer_country_rank(spark: SparkSession, location: str) -> DataFrame:
    return _model(spark, location).customer_country_rank


def rolling_7d_orders(spark: SparkSession, location: str) -> DataFrame:
    return _model(spark, location).rolling_7d_orders


def monthly_category_revenue(spark: SparkSession, location: str) -> DataFrame:
    return _model(spark, location).monthly_category_revenue


def category_revenue_share(spark: SparkSession, location: str) -> DataFrame:
    return _model(spark, location).category_revenue_share


def peak_weekly_orders(spark: SparkSession, location: str) -> DataFrame:
    """Each customer's largest trailing 7-day order count and the first day of it."""
    daily = _model(spark, location).daily_order_counts.where(
        F.col("order_date").isNotNull()
    )
    best = daily.groupBy("customer_id").agg(
        F.max(
            F.struct(
                F.col("rolling_7d_order_count").alias("n"),
                (-F.unix_date("order_date")).alias("neg_day"),
            )
        ).alias("_best")
    )
    return best.select(
        "customer_id",
        F.col("_best.n").alias("peak_7d_orders"),
        F.date_from_unix_date(-F.col("_best.neg_day")).alias("first_peak_date"),
    )


def monthly_net_revenue_by_country(spark: SparkSession, location: str) -> DataFrame:
    """Net revenue and order rows per country and calendar month."""
    enriched = _model(spark, location).orders_enriched
    return enriched.groupBy("country", _month("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("order_rows"),
        to_double(exact_sum(exact_net("total_amount", "discount_pct"))).alias(
            "net_revenue"
        ),
    )


def category_revenue_by_country(spark: SparkSession, location: str) -> DataFrame:
    """Each category's share of a country's pre-discount line revenue."""
    lines = _model(spark, location).items_with_orders
    summed = lines.groupBy("country", "category").agg(
        exact_sum(exact_line_revenue("quantity", "unit_price")).alias("_revenue")
    )
    shared = ms.share_within(summed, ["country"], "_revenue", "country_share")
    return shared.select(
        "country",
        "category",
        to_double("_revenue").alias("category_revenue"),
        "country_share",
    )


def top_products_by_revenue(spark: SparkSession, location: str) -> DataFrame:
    """The ten products with the most pre-discount revenue over matched lines."""
    lines = _model(spark, location).items_with_orders
    per_product = lines.groupBy("product_id").agg(
        exact_sum(exact_line_revenue("quantity", "unit_price")).alias("_revenue"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.countDistinct("order_id").alias("orders"),
    )
    top = ms.top_n(
        per_product,
        TOP_PRODUCTS,
        [F.col("_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_first()],
    )
    return top.select(
        "product_id", to_double("_revenue").alias("revenue"), "units", "orders"
    )


def tier_spend_summary(spark: SparkSession, location: str) -> DataFrame:
    """Customers, order rows and net spend per customer tier."""
    enriched = _model(spark, location).orders_enriched
    net = exact_net("total_amount", "discount_pct")
    summed = enriched.groupBy("customer_tier").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("order_rows"),
        exact_sum(net).alias("_net"),
        F.count(net).alias("_priced"),
    )
    return summed.select(
        "customer_tier",
        "customers",
        "order_rows",
        to_double("_net").alias("net_spend"),
        F.when(
            F.col("_priced") > 0, to_double("_net") / F.col("_priced").cast("double")
        ).alias("avg_net"),
    )


def revenue_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Net revenue by country and order year, with country subtotals and a total."""
    enriched = _model(spark, location).orders_enriched.withColumn(
        "order_year", F.year("order_date")
    )
    rolled = enriched.rollup("country", "order_year").agg(
        F.grouping_id().alias("_level"),
        F.count(F.lit(1)).alias("order_rows"),
        exact_sum(exact_net("total_amount", "discount_pct")).alias("_net"),
    )
    level = (
        F.when(F.col("_level") == 0, F.lit("country_year"))
        .when(F.col("_level") == 1, F.lit("country"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(
        level.alias("level"),
        "country",
        F.col("order_year").cast("int").alias("order_year"),
        "order_rows",
        to_double("_net").alias("net_revenue"),
    )


def customer_order_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per customer over cleaned orders: rows, distinct orders, first/last day, spend."""
    clean = _model(spark, location).orders_clean
    return clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.countDistinct("order_id").alias("distinct_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        to_double(exact_sum(exact_net("total_amount", "discount_pct"))).alias("net_spend"),
    )


def signup_cohort_activity(spark: SparkSession, location: str) -> DataFrame:
    """Active customers and orders by signup month and months since signup."""
    m = _model(spark, location)
    signup = (
        m.customers_clean.where(F.col("signup_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("signup_date").alias("signup_day"))
    )
    orders = m.orders_clean.where(F.col("order_date").isNotNull()).select(
        "customer_id", "order_id", "order_date"
    )
    joined = salted_join(orders, signup, "customer_id", "inner", m.hot_customers)
    months = (F.year("order_date") * 12 + F.month("order_date")) - (
        F.year("signup_day") * 12 + F.month("signup_day")
    )
    return joined.groupBy(
        _month("signup_day").alias("cohort_month"),
        months.cast("int").alias("months_since_signup"),
    ).agg(
        F.countDistinct("customer_id").alias("active_customers"),
        F.countDistinct("order_id").alias("orders"),
    )


# -- returns --------------------------------------------------------------------
def return_rate_by_category(spark: SparkSession, location: str) -> DataFrame:
    return _model(spark, location).return_rate_by_category


def return_rate_by_tier(spark: SparkSession, location: str) -> DataFrame:
    return _model(spark, location).return_rate_by_tier


def return_rate_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Returned enriched order rows over enriched order rows, per order month."""
    m = _model(spark, location)
    rows = m.orders_enriched.select("order_id", _month("order_date").alias("order_month"))
    marked = rl.mark_existing(rows, m.returned_order_ids, "order_id")
    return ms.rate_by(marked, ["order_month"], "returned")


def customer_refund_totals(spark: SparkSession, location: str) -> DataFrame:
    return _model(spark, location).customer_refund_totals


def top_refund_customers(spark: SparkSession, location: str) -> DataFrame:
    return _model(spark, location).top_refund_customers


def _reason_key() -> F.Column:
    return F.lower(F.trim(F.col("reason")))


def return_reason_summary(spark: SparkSession, location: str) -> DataFrame:
    """Returns, refunded money and over-refunds per normalised return reason."""
    er = _model(spark, location).returns_enriched
    return er.groupBy(_reason_key().alias("reason_key")).agg(
        F.count(F.lit(1)).alias("returns"),
        to_double(exact_sum(exact("refund_amount"))).alias("total_refund"),
        F.count(F.when(F.col("refund_exceeds_order"), F.lit(1))).alias("over_refunds"),
    )


def _dated_return_pairs(m: OrderModel) -> DataFrame:
    returns = m.returns_clean.where(
        F.col("order_id").isNotNull() & F.col("return_date").isNotNull()
    )
    orders = m.orders_clean.where(F.col("order_date").isNotNull()).select(
        "order_id", "order_date"
    )
    return returns.join(orders, "order_id", "inner")


def days_to_return(spark: SparkSession, location: str) -> DataFrame:
    """Days from order to return per reason, including returns dated first."""
    pairs = _dated_return_pairs(_model(spark, location)).withColumn(
        "days", F.datediff("return_date", "order_date")
    )
    return pairs.groupBy(_reason_key().alias("reason_key")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
        F.avg(F.col("days").cast("double")).alias("avg_days"),
        F.count(F.when(F.col("days") < 0, F.lit(1))).alias("early_returns"),
    )


def returns_before_order(spark: SparkSession, location: str) -> DataFrame:
    """Returns dated strictly before the order they point at."""
    pairs = _dated_return_pairs(_model(spark, location))
    return pairs.where(F.col("return_date") < F.col("order_date")).select(
        "return_id",
        "order_id",
        "return_date",
        "order_date",
        F.datediff("order_date", "return_date").alias("days_early"),
    )


def over_refunded_customers(spark: SparkSession, location: str) -> DataFrame:
    """Customers whose total refunds exceed their total net spend."""
    m = _model(spark, location)
    spend = m.orders_enriched.groupBy("customer_id").agg(
        exact_sum(exact_net("total_amount", "discount_pct")).alias("_spend")
    )
    joined = m.customer_refund_exact.join(spend, "customer_id", "inner")
    return joined.where(exceeds("_refund", "_spend")).select(
        "customer_id",
        to_double("_refund").alias("total_refund_amount"),
        to_double("_spend").alias("lifetime_net_spend"),
        exact_difference("_refund", "_spend").alias("excess"),
    )


# -- the model as a whole ---------------------------------------------------------
def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def order_model(spark: SparkSession, location: str) -> DataFrame:
    """Row counts of the ten tables of the order model."""
    return _row_counts(_model(spark, location).tables(ORDER_MODEL_TABLES))


def return_analysis(spark: SparkSession, location: str) -> DataFrame:
    """Row counts of the fourteen tables of the order model and return analysis."""
    return _row_counts(_model(spark, location).tables(RETURN_ANALYSIS_TABLES))
