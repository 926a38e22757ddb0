"""Reports on customers as people: merged accounts, scores and returning customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.money import exact_net, exact_sum, to_double
from shopflow.operators.graph import connected_components
from shopflow.operators.lineage import durable
from shopflow.operators.measures import running_sum
from shopflow.operators.skew import key_salts, salted_join
from shopflow.plans.model import OrderModel


def email_key(email: str = "email") -> Column:
    """An email as it counts for comparison: no surrounding spaces, lower case; NULL if blank."""
    key = F.lower(F.trim(F.col(email)))
    return F.when(key != F.lit(""), key)


def account_persons(accounts: DataFrame) -> DataFrame:
    """customer_id and person_id (the person's smallest account) of accounts that share an email.

    ``accounts`` has customer_id and email. All accounts of one email are linked to its
    smallest account, so an email of very many accounts gives only as many links.
    """
    emails = accounts.select(email_key().alias("email"), "customer_id").dropna().distinct()
    first = emails.groupBy("email").agg(F.min("customer_id").alias("first"))
    linked = salted_join(emails, first, "email", "inner", key_salts(emails, "email"))
    return connected_components(
        linked.select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
    ).select(F.col("node").alias("customer_id"), F.col("component").alias("person_id"))


def unified_customer_accounts(spark: SparkSession, location: str) -> DataFrame:
    """One row per person: accounts that share an email, directly or by a chain, are one person.

    Orders and spend come from the cleaned orders, so a repeated customer row doesn't
    multiply them. Accounts without an email are persons of their own.
    """
    m = OrderModel.from_location(spark, location)
    signups = m.customers_clean.where(F.col("customer_id").isNotNull())
    orders = m.orders_clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        exact_sum(exact_net("total_amount", "discount_pct")).alias("_net"),
    )
    accounts = (
        signups.groupBy("customer_id")
        .agg(F.min("signup_date").alias("signup_date"))
        .join(orders, "customer_id", "full")
        .join(account_persons(signups), "customer_id", "left")
    )
    return accounts.groupBy(F.coalesce("person_id", "customer_id").alias("person_id")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.min("signup_date").alias("first_signup_date"),
        F.coalesce(F.sum("order_rows"), F.lit(0)).alias("order_rows"),
        to_double(exact_sum("_net")).alias("net_spend"),
    )


def fifth(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add a score from 1 to 5: in which fifth of all non-NULL values a row's ``value`` lies.

    The score is 1 + the whole part of 5 * s / n, where s of the n rows with a value
    have a smaller one; a NULL has no score. Distinct values are counted first, so
    a running sum over them gives s.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    summed = running_sum(counts, value, "_rows", "_up_to")
    total = summed.agg(F.max("_up_to")).first()[0] or 1
    smaller = F.col("_up_to") - F.col("_rows")
    score = F.floor(5 * smaller / F.lit(total)) + 1
    return df.join(summed.select(value, score.cast("int").alias(out)), value, "left")


def customer_rfm_scores(spark: SparkSession, location: str) -> DataFrame:
    """Every customer's recency, frequency and spend, each with a score from 1 to 5."""
    clean = OrderModel.from_location(spark, location).orders_clean
    summary = durable(
        clean.groupBy("customer_id").agg(
            F.max("order_date").alias("last_order_date"),
            F.countDistinct("order_id").alias("distinct_orders"),
            exact_sum(exact_net("total_amount", "discount_pct")).alias("_spend"),
        ),
        "customer-summary",
    )
    scored = fifth(summary, "last_order_date", "recency_score")
    scored = fifth(scored, "distinct_orders", "frequency_score")
    scored = fifth(scored, "_spend", "monetary_score")
    return scored.select(
        "customer_id",
        "last_order_date",
        "distinct_orders",
        to_double("_spend").alias("net_spend"),
        "recency_score",
        "frequency_score",
        "monetary_score",
    )


# -- returning customers -----------------------------------------------------------
#: Binary logarithm of the entries of one month's sketch: its greatest size, and an error
#: of about 1 % of the customers of two months together.
SKETCH_SIZE = 14


def monthly_customer_sketches(orders: DataFrame) -> DataFrame:
    """One theta sketch of the ordering customers per calendar month: month, customers.

    A sketch has at most 2**SKETCH_SIZE entries however many customers there are. Months
    of new orders are sketched on their own; sketches of one month unite to that of all.
    """
    dated = orders.where(F.col("order_date").isNotNull())
    return dated.groupBy(F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.theta_sketch_agg("customer_id", SKETCH_SIZE).alias("customers")
    )


def united_sketches(sketches: DataFrame) -> DataFrame:
    """One sketch per month from stored sketches of parts of its orders."""
    return sketches.groupBy("month").agg(
        F.theta_union_agg("customers", SKETCH_SIZE).alias("customers")
    )


def month_pairs(sketches: DataFrame) -> DataFrame:
    """For every two months: customers who ordered in both, and in the first but not the later."""
    first = sketches.select(F.col("month").alias("first_month"), F.col("customers").alias("_first"))
    later = sketches.select(F.col("month").alias("later_month"), F.col("customers").alias("_later"))
    pairs = first.join(later, F.col("first_month") < F.col("later_month"))
    return pairs.select(
        "first_month",
        "later_month",
        F.theta_sketch_estimate(F.theta_intersection("_first", "_later")).alias("returning_customers"),
        F.theta_sketch_estimate(F.theta_difference("_first", "_later")).alias("lost_customers"),
    )


def returning_customers_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Estimate, from stored monthly summaries, how many customers came back or stayed away."""
    orders = OrderModel.from_location(spark, location).orders_clean
    return month_pairs(durable(monthly_customer_sketches(orders), "customer-sketches"))
