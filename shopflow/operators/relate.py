"""Joins of the order model: look-up enrichment, orphans and existence marks.

All joins are single-key equi-joins in which a NULL key never matches. No side
is forced into a broadcast: every table grows with the data, so the planner
(and adaptive execution, from the real shuffle sizes) picks broadcast or
sort-merge. Keys known to be hot (a marketplace account placing a large share
of all orders) and NULL keys in orphan checks are salted, so no single task
receives all of their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.money import exact, exact_net, exceeds, to_double
from shopflow.operators.skew import SALT, every_salt, salted_join, salts_of, spread

ORDER_COLUMNS = [
    "order_id",
    "order_date",
    "status",
    "total_amount",
    "discount_pct",
    "is_negative_amount",
]
CUSTOMER_COLUMNS = ["signup_date", "country", "customer_tier", "email"]


def enrich_orders(
    orders: DataFrame,
    customers: DataFrame,
    hot_customers: dict | None = None,
    others: tuple[str, ...] = (),
) -> DataFrame:
    """Every cleaned order with its customer's attributes and net amount.

    A left join on ``customer_id``: an order of an unknown customer appears
    once with NULL attributes; a customer id with k cleaned rows yields k rows
    per order. ``net_amount`` is computed exactly and given as a double.
    Orders of ``hot_customers`` are salted so that no single task joins all of
    one customer's orders (see :mod:`shopflow.operators.skew`). Columns named in
    ``others`` are passed on.
    """
    joined = salted_join(
        orders,
        customers.select("customer_id", *CUSTOMER_COLUMNS),
        "customer_id",
        "left",
        hot_customers,
    )
    return joined.select(
        "customer_id",
        *ORDER_COLUMNS,
        *CUSTOMER_COLUMNS,
        to_double(exact_net("total_amount", "discount_pct")).alias("net_amount"),
        *others,
    )


def unmatched(
    rows: DataFrame, parents: DataFrame, key: str, hot: dict | None = None
) -> DataFrame:
    """Rows of ``rows`` whose ``key`` equals no ``key`` of ``parents``.

    One left-anti join on (key, salt). Rows with a NULL key can never match;
    they get salts of their own (disjoint from every parent's), so a large
    share of NULL keys spreads over many partitions instead of piling into
    one. Rows of ``hot`` keys are salted too, their parents repeated once per
    salt (see :func:`shopflow.operators.skew.key_salts`). The key comes first in the result, then the other columns of
    ``rows``.
    """
    others = [c for c in rows.columns if c != key]
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts = salts_of(key, hot)
    salt = F.when(F.col(key).isNull(), -1 - spread(rows, F.lit(n))).otherwise(spread(rows, salts))
    left = rows.withColumns({"_key": F.coalesce(F.col(key), F.lit("")), SALT: salt})
    parent_keys = parents.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), every_salt(salts).alias(SALT)
    )
    anti = left.join(parent_keys, ["_key", SALT], "left_anti")
    return anti.select(key, *others)


def attach(rows: DataFrame, parents: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key``: key first, then ``rows``'s columns, then ``parents``'s.

    With ``how`` "left", rows without a parent stay, with NULLs.
    """
    return rows.join(parents, key, how)


RETURN_ENRICHED_COLUMNS = [
    "order_id",
    "return_id",
    "return_date",
    "reason",
    "refund_amount",
    "customer_id",
    "customer_tier",
    "net_amount",
    "refund_exceeds_order",
]


def enrich_returns(returns: DataFrame, orders_enriched: DataFrame) -> DataFrame:
    """Returns joined to their enriched orders, with the over-refund flag.

    ``refund_exceeds_order`` compares one refund with the order's net amount,
    exactly; it is NULL when either side is NULL. The exact net amount is kept
    as the extra money column ``_net_exact`` for exact follow-up arithmetic.
    """
    parents = orders_enriched.select(
        "order_id",
        "customer_id",
        "customer_tier",
        "net_amount",
        "total_amount",
        "discount_pct",
    )
    joined = returns.join(parents, "order_id", "inner")
    joined = joined.withColumn("_net_exact", exact_net("total_amount", "discount_pct"))
    return joined.select(
        "order_id",
        "return_id",
        "return_date",
        "reason",
        "refund_amount",
        "customer_id",
        "customer_tier",
        "net_amount",
        exceeds(exact("refund_amount"), "_net_exact").alias("refund_exceeds_order"),
        "_net_exact",
    )


def mark_existing(
    rows: DataFrame, marks: DataFrame, key: str, flag: str = "returned"
) -> DataFrame:
    """Add ``flag``: does ``key`` occur in ``marks``? Never NULL, never fans out.

    The marks are reduced to distinct keys before the join, so an order
    returned several times is still one row. Rows with a NULL key never match
    and are spread over the partitions by their other columns.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.when(F.col(key).isNull(), spread(rows, F.lit(n))).otherwise(F.lit(-1))
    keys = (
        marks.where(F.col(key).isNotNull())
        .select(key)
        .distinct()
        .withColumns({"_mark": F.lit(True), SALT: F.lit(-1)})
    )
    marked = rows.withColumn(SALT, salt).join(keys, [key, SALT], "left")
    return marked.withColumn(flag, F.coalesce(F.col("_mark"), F.lit(False))).drop("_mark", SALT)
