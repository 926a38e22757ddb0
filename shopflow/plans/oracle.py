"""DuckDB SQL stating what each report returns, as an independent check.

The SQL reads the stored tables as views named like the tables (customers,
customer_orders, order_items, order_returns, order_status_events, order_arrivals). Every
statement starts from the same chain of common table expressions, which
restates the typing, cleaning and join rules in plain SQL; each report is then
a final SELECT over that chain. Money is computed in decimals and turned into
doubles through its decimal text, which yields the correctly rounded double,
as Spark's cast of wide decimals does.
"""

from __future__ import annotations

from collections.abc import Callable

# Finite decimal text and whole-number text (full-match patterns).
_DECIMAL = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_WHOLE = r"([+-]?[0-9]+)([.][0-9]*)?"


def _blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '')"


def _amount(c: str) -> str:
    t = f"trim({c})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_DECIMAL}') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def _count(c: str) -> str:
    t = f"trim({c})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_WHOLE}') "
        f"THEN TRY_CAST(regexp_extract({t}, '^{_WHOLE}$', 1) AS INTEGER) END)"
    )


def _fails(c: str, value: str) -> str:
    return f"(NOT {_blank(c)} AND {value} IS NULL)"


def _date(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END)"
    )


def date_sql(c: str) -> str:
    """SQL for the export date rule applied to text column ``c``."""
    return _date(c)


def _exact(c: str) -> str:
    return f"CAST({c} AS DECIMAL(20,6))"


def _net(total: str, pct: str) -> str:
    return f"({_exact(total)} * (100 - CAST({pct} AS DECIMAL(12,6))) * 0.01)"


def _dbl(c: str) -> str:
    return f"CAST(CAST({c} AS VARCHAR) AS DOUBLE)"


def net_spend_sql() -> str:
    """SQL for the exact net amount of a group of order rows."""
    return _dbl(f"sum({_net('total_amount', 'discount_pct')})")


def _month(c: str) -> str:
    return f"strftime({c}, '%Y-%m')"


_ORDERS_FAIL = (
    f"({_fails('total_amount', _amount('total_amount'))} "
    f"OR {_fails('discount_pct', _amount('discount_pct'))})"
)
_ITEMS_FAIL = (
    f"({_fails('quantity', _count('quantity'))} "
    f"OR {_fails('unit_price', _amount('unit_price'))})"
)
_RETURNS_FAIL = f"{_fails('refund_amount', _amount('refund_amount'))}"

# The typing, cleaning and join rules as one chain of CTEs.
BASE_CTES = f"""
WITH
raw_orders AS (
  SELECT order_id, customer_id, order_date, status, total_amount, discount_pct
  FROM customer_orders),
raw_items AS (
  SELECT item_id, order_id, product_id, quantity, unit_price, category FROM order_items),
raw_returns AS (
  SELECT return_id, order_id, return_date, reason, refund_amount FROM order_returns),
raw_customers AS (
  SELECT customer_id, signup_date, country, customer_tier, email FROM customers),
orders_typed AS (
  SELECT order_id, customer_id, order_date, status,
         {_amount('total_amount')} AS total_amount,
         {_amount('discount_pct')} AS discount_pct
  FROM raw_orders WHERE NOT {_ORDERS_FAIL}),
orders_rejected AS (SELECT * FROM raw_orders WHERE {_ORDERS_FAIL}),
items_typed AS (
  SELECT item_id, order_id, product_id, {_count('quantity')} AS quantity,
         {_amount('unit_price')} AS unit_price, category
  FROM raw_items WHERE NOT {_ITEMS_FAIL}),
items_rejected AS (SELECT * FROM raw_items WHERE {_ITEMS_FAIL}),
returns_typed AS (
  SELECT return_id, order_id, return_date, reason,
         {_amount('refund_amount')} AS refund_amount
  FROM raw_returns WHERE NOT {_RETURNS_FAIL}),
returns_rejected AS (SELECT * FROM raw_returns WHERE {_RETURNS_FAIL}),
customers_dedup AS (SELECT DISTINCT * FROM raw_customers),
customers_clean AS (
  SELECT customer_id, {_date('signup_date')} AS signup_date, country,
         lower(customer_tier) AS customer_tier, email
  FROM customers_dedup),
orders_dedup AS (SELECT DISTINCT * FROM orders_typed),
orders_missing AS (
  SELECT * FROM orders_dedup WHERE order_id IS NULL OR customer_id IS NULL),
orders_clean AS (
  SELECT order_id, customer_id, {_date('order_date')} AS order_date, status,
         total_amount, discount_pct, total_amount < 0 AS is_negative_amount
  FROM orders_dedup WHERE order_id IS NOT NULL AND customer_id IS NOT NULL),
items_clean AS (SELECT DISTINCT * FROM items_typed),
returns_clean AS (
  SELECT return_id, order_id, {_date('return_date')} AS return_date, reason,
         refund_amount
  FROM (SELECT DISTINCT * FROM returns_typed)),
enriched AS (
  SELECT o.customer_id, o.order_id, o.order_date, o.status, o.total_amount,
         o.discount_pct, o.is_negative_amount, c.signup_date, c.country,
         c.customer_tier, c.email,
         {_net('o.total_amount', 'o.discount_pct')} AS net_exact
  FROM orders_clean o LEFT JOIN customers_clean c ON o.customer_id = c.customer_id),
orders_enriched AS (
  SELECT customer_id, order_id, order_date, status, total_amount, discount_pct,
         is_negative_amount, signup_date, country, customer_tier, email,
         {_dbl('net_exact')} AS net_amount
  FROM enriched),
orphan_items AS (
  SELECT i.order_id, i.item_id, i.product_id, i.quantity, i.unit_price, i.category
  FROM items_clean i
  WHERE NOT EXISTS (SELECT 1 FROM orders_clean o WHERE o.order_id = i.order_id)),
lines AS (
  SELECT i.order_id, i.item_id, i.product_id, i.quantity, i.unit_price, i.category,
         e.customer_id, e.order_date, e.status, e.total_amount, e.discount_pct,
         e.is_negative_amount, e.signup_date, e.country, e.customer_tier, e.email,
         e.net_exact,
         CAST(i.quantity AS DECIMAL(12,0)) * {_exact('i.unit_price')} AS revenue_exact
  FROM items_clean i JOIN enriched e ON i.order_id = e.order_id),
returns_joined AS (
  SELECT r.order_id, r.return_id, r.return_date, r.reason, r.refund_amount,
         e.customer_id, e.customer_tier, {_dbl('e.net_exact')} AS net_amount,
         {_exact('r.refund_amount')} > e.net_exact AS refund_exceeds_order,
         e.net_exact
  FROM returns_clean r JOIN enriched e ON r.order_id = e.order_id),
returned_ids AS (
  SELECT DISTINCT order_id FROM returns_clean WHERE order_id IS NOT NULL),
spend AS (
  SELECT country, customer_id, sum(net_exact) AS spend
  FROM enriched GROUP BY country, customer_id),
monthly_revenue AS (
  SELECT {_month('order_date')} AS order_month, category,
         sum(revenue_exact) AS revenue
  FROM lines GROUP BY 1, 2),
refunds AS (
  SELECT customer_id, sum({_exact('refund_amount')}) AS refund
  FROM returns_joined GROUP BY customer_id)
"""


def _q(body: str) -> str:
    return BASE_CTES + body


def _marked(rows: str, key: str = "order_id") -> str:
    return (
        f"(SELECT t.*, t.{key} IN (SELECT order_id FROM returned_ids) AS returned "
        f"FROM {rows} t)"
    )


RAW_ORDERS_SCAN_SQL = _q("SELECT * FROM raw_orders")
ORDERS_TYPED_SQL = _q("SELECT * FROM orders_typed")
ORDER_ITEMS_TYPED_SQL = _q("SELECT * FROM items_typed")
RETURNS_TYPED_SQL = _q("SELECT * FROM returns_typed")
ORDERS_REJECTED_SQL = _q("SELECT * FROM orders_rejected")
ORDER_ITEMS_REJECTED_SQL = _q("SELECT * FROM items_rejected")
RETURNS_REJECTED_SQL = _q("SELECT * FROM returns_rejected")

QUANTITY_PARSING_SQL = _q(
    f"""SELECT quantity AS raw_quantity, {_count('quantity')} AS quantity,
       {_fails('quantity', _count('quantity'))} AS rejected, count(*) AS raw_rows
FROM raw_items GROUP BY quantity"""
)

AMOUNT_PARSING_SQL = _q(
    " UNION ALL ".join(
        f"""SELECT '{c}' AS column_name, {c} AS raw_text, {_amount(c)} AS value,
       {_fails(c, _amount(c))} AS rejected, count(*) AS raw_rows
FROM {t} GROUP BY {c}"""
        for t, c in (
            ("raw_orders", "total_amount"),
            ("raw_orders", "discount_pct"),
            ("raw_items", "unit_price"),
            ("raw_returns", "refund_amount"),
        )
    )
)

_DATE_COLUMNS = (
    ("customers", "raw_customers", "signup_date"),
    ("customer_orders", "raw_orders", "order_date"),
    ("order_returns", "raw_returns", "return_date"),
)

DATE_NORMALIZATION_SQL = _q(
    " UNION ALL ".join(
        f"""SELECT '{c}' AS column_name, {c} AS raw_text, {_date(c)} AS parsed,
       count(*) AS raw_rows FROM {t} GROUP BY {c}"""
        for _, t, c in _DATE_COLUMNS
    )
)


def _iso(c: str) -> str:
    return (
        f"(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL)"
    )


def _day_first(c: str) -> str:
    return (
        f"(regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"AND try_strptime({c}, '%d/%m/%Y') IS NOT NULL)"
    )


DATE_FORMAT_MIX_SQL = _q(
    " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, '{c}' AS column_name,
       count(*) FILTER (WHERE {_iso(c)}) AS iso_rows,
       count(*) FILTER (WHERE {_day_first(c)}) AS day_first_rows,
       count(*) FILTER (WHERE {_blank(c)}) AS missing_rows,
       count(*) FILTER (WHERE NOT {_blank(c)} AND NOT {_iso(c)}
                          AND NOT {_day_first(c)}) AS unparsed_rows
FROM {t}"""
        for name, t, c in _DATE_COLUMNS
    )
)

SOURCE_INGEST_SQL = _q(
    """SELECT 'customers' AS source, (SELECT count(*) FROM raw_customers) AS raw_rows,
       (SELECT count(*) FROM raw_customers) AS clean_rows, CAST(0 AS BIGINT) AS rejected_rows
UNION ALL SELECT 'customer_orders', (SELECT count(*) FROM raw_orders),
       (SELECT count(*) FROM orders_typed), (SELECT count(*) FROM orders_rejected)
UNION ALL SELECT 'order_items', (SELECT count(*) FROM raw_items),
       (SELECT count(*) FROM items_typed), (SELECT count(*) FROM items_rejected)
UNION ALL SELECT 'order_returns', (SELECT count(*) FROM raw_returns),
       (SELECT count(*) FROM returns_typed), (SELECT count(*) FROM returns_rejected)"""
)

_DEDUP = (
    ("customers", "raw_customers"),
    ("customer_orders", "orders_typed"),
    ("order_items", "items_typed"),
    ("order_returns", "returns_typed"),
)

DUPLICATE_ROWS_REMOVED_SQL = _q(
    " UNION ALL ".join(
        f"""SELECT '{s}' AS source, (SELECT count(*) FROM {t}) AS rows_before,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_after,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))
         AS removed"""
        for s, t in _DEDUP
    )
)

DATA_QUALITY_SUMMARY_SQL = _q(
    """SELECT 'customers' AS source,
  (SELECT count(*) FROM raw_customers) AS raw_rows,
  CAST(0 AS BIGINT) AS rejected_rows,
  (SELECT count(*) FROM raw_customers) - (SELECT count(*) FROM customers_dedup)
    AS duplicate_rows,
  (SELECT count(*) FROM customers_clean WHERE customer_id IS NULL) AS missing_key_rows,
  (SELECT count(*) FROM customers_clean WHERE signup_date IS NULL) AS null_date_rows,
  CAST(NULL AS BIGINT) AS orphan_rows
UNION ALL SELECT 'customer_orders',
  (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM orders_rejected),
  (SELECT count(*) FROM orders_typed) - (SELECT count(*) FROM orders_dedup),
  (SELECT count(*) FROM orders_missing),
  (SELECT count(*) FROM orders_clean WHERE order_date IS NULL),
  (SELECT count(*) FROM orders_clean o WHERE NOT EXISTS
     (SELECT 1 FROM customers_clean c WHERE c.customer_id = o.customer_id))
UNION ALL SELECT 'order_items',
  (SELECT count(*) FROM raw_items), (SELECT count(*) FROM items_rejected),
  (SELECT count(*) FROM items_typed) - (SELECT count(*) FROM items_clean),
  (SELECT count(*) FROM items_clean WHERE order_id IS NULL),
  CAST(NULL AS BIGINT),
  (SELECT count(*) FROM orphan_items)
UNION ALL SELECT 'order_returns',
  (SELECT count(*) FROM raw_returns), (SELECT count(*) FROM returns_rejected),
  (SELECT count(*) FROM returns_typed) - (SELECT count(*) FROM returns_clean),
  (SELECT count(*) FROM returns_clean WHERE order_id IS NULL),
  (SELECT count(*) FROM returns_clean WHERE return_date IS NULL),
  (SELECT count(*) FROM returns_clean r WHERE NOT EXISTS
     (SELECT 1 FROM orders_clean o WHERE o.order_id = r.order_id))"""
)

CUSTOMERS_CLEAN_SQL = _q("SELECT * FROM customers_clean")
ORDERS_CLEAN_SQL = _q("SELECT * FROM orders_clean")
ORDER_ITEMS_CLEAN_SQL = _q("SELECT * FROM items_clean")
RETURNS_CLEAN_SQL = _q("SELECT * FROM returns_clean")

ORDERS_MISSING_KEYS_SQL = _q(
    """SELECT order_id, customer_id, order_date, status, total_amount, discount_pct,
  CASE WHEN order_id IS NULL AND customer_id IS NULL THEN 'both'
       WHEN order_id IS NULL THEN 'order_id' ELSE 'customer_id' END AS missing
FROM orders_missing"""
)

NEGATIVE_AMOUNT_ORDERS_SQL = _q(
    """SELECT order_id, customer_id, order_date, status, total_amount, discount_pct
FROM orders_clean WHERE is_negative_amount"""
)

TIER_NORMALIZATION_SQL = _q(
    """SELECT customer_tier AS raw_tier, lower(customer_tier) AS customer_tier,
  count(DISTINCT customer_id) AS customers
FROM customers_dedup GROUP BY customer_tier"""
)

DUPLICATE_CUSTOMER_IDS_SQL = _q(
    """SELECT c.customer_id, c.clean_rows, c.tiers,
  CAST(coalesce(o.n, 0) AS BIGINT) AS order_rows,
  CAST(coalesce(o.n, 0) * (c.clean_rows - 1) AS BIGINT) AS extra_enriched_rows
FROM (SELECT customer_id, count(*) AS clean_rows,
             count(DISTINCT customer_tier) AS tiers
      FROM customers_clean WHERE customer_id IS NOT NULL
      GROUP BY customer_id HAVING count(*) >= 2) c
LEFT JOIN (SELECT customer_id, count(*) AS n FROM orders_clean GROUP BY customer_id) o
  ON o.customer_id = c.customer_id"""
)

DUPLICATE_ACCOUNT_GROUPS_SQL = _q(
    """SELECT email_key, count(*) AS accounts, list_sort(list(customer_id)) AS customer_ids
FROM (SELECT DISTINCT lower(trim(email)) AS email_key, customer_id
      FROM customers_clean
      WHERE email IS NOT NULL AND lower(trim(email)) <> '' AND customer_id IS NOT NULL)
GROUP BY email_key HAVING count(*) >= 2"""
)

ORDERS_ENRICHED_SQL = _q("SELECT * FROM orders_enriched")
ORPHAN_ITEMS_SQL = _q("SELECT * FROM orphan_items")
ITEMS_WITH_ORDERS_SQL = _q(
    f"""SELECT order_id, item_id, product_id, quantity, unit_price, category,
  customer_id, order_date, status, total_amount, discount_pct, is_negative_amount,
  signup_date, country, customer_tier, email, {_dbl('net_exact')} AS net_amount
FROM lines"""
)
RETURNS_ENRICHED_SQL = _q(
    """SELECT order_id, return_id, return_date, reason, refund_amount, customer_id,
  customer_tier, net_amount, refund_exceeds_order FROM returns_joined"""
)

RETURNED_ORDER_MARKS_SQL = _q(
    """SELECT e.order_id, r.order_id IS NOT NULL AS returned,
  CAST(coalesce(r.n, 0) AS BIGINT) AS returns
FROM (SELECT DISTINCT order_id FROM enriched) e
LEFT JOIN (SELECT order_id, count(DISTINCT return_id) AS n FROM returns_clean
           WHERE order_id IS NOT NULL GROUP BY order_id) r ON r.order_id = e.order_id"""
)

OVER_REFUND_RETURNS_SQL = _q(
    f"""SELECT order_id, return_id, customer_id, refund_amount, net_amount,
  {_dbl(_exact('refund_amount') + ' - net_exact')} AS excess
FROM returns_joined WHERE refund_exceeds_order"""
)

ORPHAN_RETURNS_SQL = _q(
    """SELECT * FROM returns_clean r
WHERE NOT EXISTS (SELECT 1 FROM orders_clean o WHERE o.order_id = r.order_id)"""
)

UNKNOWN_CUSTOMER_ORDERS_SQL = _q(
    """SELECT * FROM orders_clean o
WHERE NOT EXISTS (SELECT 1 FROM customers_clean c WHERE c.customer_id = o.customer_id)"""
)

ORDER_CATEGORY_PAIRS_SQL = _q(
    "SELECT order_id, category, count(*) AS lines FROM lines GROUP BY order_id, category"
)

ORPHAN_ITEM_CAUSES_SQL = _q(
    """SELECT cause, count(*) AS lines, count(DISTINCT order_id) AS orders FROM (
  SELECT order_id, CASE
    WHEN order_id IS NULL THEN 'null_order_id'
    WHEN order_id IN (SELECT order_id FROM orders_rejected WHERE order_id IS NOT NULL)
      THEN 'rejected_order'
    WHEN order_id IN (SELECT order_id FROM orders_missing WHERE order_id IS NOT NULL)
      THEN 'missing_key_order'
    ELSE 'unknown_order' END AS cause
  FROM orphan_items) GROUP BY cause"""
)

CUSTOMER_LIFETIME_SPEND_SQL = _q(
    f"SELECT country, customer_id, {_dbl('spend')} AS lifetime_net_spend FROM spend"
)

CUSTOMER_COUNTRY_RANK_SQL = _q(
    f"""SELECT country, customer_id, {_dbl('spend')} AS lifetime_net_spend,
  CAST(rank() OVER (PARTITION BY country ORDER BY spend DESC NULLS LAST) AS INTEGER)
    AS spend_rank
FROM spend"""
)

ROLLING_7D_ORDERS_SQL = _q(
    """SELECT *, count(*) OVER (PARTITION BY customer_id ORDER BY order_date
  RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS rolling_7d_order_count
FROM orders_enriched"""
)

MONTHLY_CATEGORY_REVENUE_SQL = _q(
    f"SELECT order_month, category, {_dbl('revenue')} AS category_revenue "
    "FROM monthly_revenue"
)


def _share(value: str, group: str) -> str:
    total = f"sum({value}) OVER (PARTITION BY {group})"
    return f"CASE WHEN {total} <> 0 THEN {_dbl(value)} / {_dbl(total)} END"


CATEGORY_REVENUE_SHARE_SQL = _q(
    f"""SELECT order_month, category, {_dbl('revenue')} AS category_revenue,
  {_share('revenue', 'order_month')} AS monthly_revenue_share
FROM monthly_revenue"""
)

RETURN_RATE_BY_CATEGORY_SQL = _q(
    f"""SELECT category, count(*) AS total_orders,
  count(*) FILTER (WHERE returned) AS returned_orders,
  CAST(count(*) FILTER (WHERE returned) AS DOUBLE) / count(*) AS return_rate
FROM {_marked('(SELECT DISTINCT order_id, category FROM lines)')} GROUP BY category"""
)

RETURN_RATE_BY_TIER_SQL = _q(
    f"""SELECT customer_tier, count(*) AS total_orders,
  count(*) FILTER (WHERE returned) AS returned_orders,
  CAST(count(*) FILTER (WHERE returned) AS DOUBLE) / count(*) AS return_rate
FROM {_marked('enriched')} GROUP BY customer_tier"""
)

RETURN_RATE_BY_MONTH_SQL = _q(
    f"""SELECT {_month('order_date')} AS order_month, count(*) AS total_orders,
  count(*) FILTER (WHERE returned) AS returned_orders,
  CAST(count(*) FILTER (WHERE returned) AS DOUBLE) / count(*) AS return_rate
FROM {_marked('enriched')} GROUP BY 1"""
)

CUSTOMER_REFUND_TOTALS_SQL = _q(
    f"SELECT customer_id, {_dbl('refund')} AS total_refund_amount FROM refunds"
)

TOP_REFUND_CUSTOMERS_SQL = _q(
    f"""SELECT customer_id, {_dbl('refund')} AS total_refund_amount FROM refunds
ORDER BY refund DESC NULLS LAST, customer_id ASC NULLS FIRST LIMIT 10"""
)

_MODEL_COUNTS = (
    ("customers_clean", "customers_clean"),
    ("orders_clean", "orders_clean"),
    ("order_items_clean", "items_clean"),
    ("returns_clean", "returns_clean"),
    ("orders_enriched", "enriched"),
    ("orphan_items", "orphan_items"),
    ("items_with_orders", "lines"),
    ("customer_country_rank", "spend"),
    ("rolling_7d_orders", "enriched"),
    ("category_revenue_share", "monthly_revenue"),
)
_RETURN_COUNTS = (
    ("returns_enriched", "returns_joined"),
    ("return_rate_by_category", "(SELECT DISTINCT category FROM lines)"),
    ("return_rate_by_tier", "(SELECT DISTINCT customer_tier FROM enriched)"),
    ("top_refund_customers", "(SELECT * FROM refunds LIMIT 10)"),
)


def _counts(pairs) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {rel}) AS rows"
        for name, rel in pairs
    )


ORDER_MODEL_SQL = _q(_counts(_MODEL_COUNTS))
RETURN_ANALYSIS_SQL = _q(_counts(_MODEL_COUNTS + _RETURN_COUNTS))

MONTHLY_NET_REVENUE_BY_COUNTRY_SQL = _q(
    f"""SELECT country, {_month('order_date')} AS order_month, count(*) AS order_rows,
  {_dbl('sum(net_exact)')} AS net_revenue FROM enriched GROUP BY 1, 2"""
)

RETURN_REASON_SUMMARY_SQL = _q(
    f"""SELECT lower(trim(reason)) AS reason_key, count(*) AS returns,
  {_dbl(f"sum({_exact('refund_amount')})")} AS total_refund,
  count(*) FILTER (WHERE refund_exceeds_order) AS over_refunds
FROM returns_joined GROUP BY 1"""
)

_DATED_PAIRS = """(SELECT r.return_id, r.order_id, r.return_date, r.reason, o.order_date
  FROM returns_clean r JOIN orders_clean o ON r.order_id = o.order_id
  WHERE r.return_date IS NOT NULL AND o.order_date IS NOT NULL)"""

DAYS_TO_RETURN_SQL = _q(
    f"""SELECT lower(trim(reason)) AS reason_key, count(*) AS pairs,
  CAST(min(return_date - order_date) AS INTEGER) AS min_days,
  CAST(max(return_date - order_date) AS INTEGER) AS max_days,
  avg(CAST(return_date - order_date AS DOUBLE)) AS avg_days,
  count(*) FILTER (WHERE return_date < order_date) AS early_returns
FROM {_DATED_PAIRS} GROUP BY 1"""
)

RETURNS_BEFORE_ORDER_SQL = _q(
    f"""SELECT return_id, order_id, return_date, order_date,
  CAST(order_date - return_date AS INTEGER) AS days_early
FROM {_DATED_PAIRS} WHERE return_date < order_date"""
)

CUSTOMER_ORDER_SUMMARY_SQL = _q(
    f"""SELECT customer_id, count(*) AS order_rows, count(DISTINCT order_id) AS distinct_orders,
  min(order_date) AS first_order_date, max(order_date) AS last_order_date,
  {net_spend_sql()} AS net_spend
FROM orders_clean GROUP BY customer_id"""
)

PEAK_WEEKLY_ORDERS_SQL = _q(
    """SELECT customer_id, max(n) AS peak_7d_orders,
  min(order_date) FILTER (WHERE n = peak) AS first_peak_date
FROM (SELECT customer_id, order_date, n, max(n) OVER (PARTITION BY customer_id) AS peak
      FROM (SELECT customer_id, order_date, count(*) OVER (PARTITION BY customer_id
              ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS n
            FROM enriched) WHERE order_date IS NOT NULL)
GROUP BY customer_id"""
)

SIGNUP_COHORT_ACTIVITY_SQL = _q(
    f"""SELECT {_month('s.signup_day')} AS cohort_month,
  CAST((year(o.order_date) * 12 + month(o.order_date))
       - (year(s.signup_day) * 12 + month(s.signup_day)) AS INTEGER) AS months_since_signup,
  count(DISTINCT o.customer_id) AS active_customers, count(DISTINCT o.order_id) AS orders
FROM orders_clean o JOIN (SELECT customer_id, min(signup_date) AS signup_day
  FROM customers_clean WHERE signup_date IS NOT NULL GROUP BY customer_id) s
  ON o.customer_id = s.customer_id
WHERE o.order_date IS NOT NULL GROUP BY 1, 2"""
)

OVER_REFUNDED_CUSTOMERS_SQL = _q(
    f"""SELECT r.customer_id, {_dbl('r.refund')} AS total_refund_amount,
  {_dbl('s.spend')} AS lifetime_net_spend, {_dbl('r.refund - s.spend')} AS excess
FROM refunds r JOIN (SELECT customer_id, sum(net_exact) AS spend FROM enriched
                     GROUP BY customer_id) s ON r.customer_id = s.customer_id
WHERE r.refund > s.spend"""
)

TOP_PRODUCTS_BY_REVENUE_SQL = _q(
    f"""SELECT product_id, {_dbl('sum(revenue_exact)')} AS revenue,
  CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_id) AS orders
FROM lines GROUP BY product_id
ORDER BY sum(revenue_exact) DESC NULLS LAST, product_id ASC NULLS FIRST LIMIT 10"""
)

TIER_SPEND_SUMMARY_SQL = _q(
    f"""SELECT customer_tier, count(DISTINCT customer_id) AS customers, count(*) AS order_rows,
  {_dbl('sum(net_exact)')} AS net_spend,
  CASE WHEN count(net_exact) > 0
       THEN {_dbl('sum(net_exact)')} / CAST(count(net_exact) AS DOUBLE) END AS avg_net
FROM enriched GROUP BY customer_tier"""
)

CATEGORY_REVENUE_BY_COUNTRY_SQL = _q(
    f"""SELECT country, category, {_dbl('revenue')} AS category_revenue,
  {_share('revenue', 'country')} AS country_share
FROM (SELECT country, category, sum(revenue_exact) AS revenue FROM lines GROUP BY 1, 2)"""
)

REVENUE_ROLLUP_SQL = _q(
    f"""SELECT CASE grouping(country, order_year) WHEN 0 THEN 'country_year'
              WHEN 1 THEN 'country' ELSE 'total' END AS level,
  country, CAST(order_year AS INTEGER) AS order_year, count(*) AS order_rows,
  {_dbl('sum(net_exact)')} AS net_revenue
FROM (SELECT *, year(order_date) AS order_year FROM enriched)
GROUP BY ROLLUP (country, order_year)"""
)

_EVENTS = """(SELECT DISTINCT ON (event_id) * FROM order_status_events)"""

LATE_EVENT_COUNTS_SQL = f"""SELECT CAST(to_timestamp(floor(epoch(event_time) / 86400) * 86400)
    AT TIME ZONE 'UTC' AS DATE) AS event_day,
  count(*) AS events,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 86400000000)
    AS late_events,
  count(*) FILTER (WHERE received_at < event_time) AS early_events
FROM {_EVENTS} GROUP BY 1"""

ORDER_STATUS_FUNNEL_SQL = """SELECT status, count(DISTINCT order_id) AS orders,
  count(DISTINCT event_id) AS events FROM order_status_events GROUP BY status"""

ORDER_ETL_JOB_SQL = _q(
    """SELECT 'orders_enriched' AS dataset, (SELECT count(*) FROM enriched) AS rows
UNION ALL SELECT 'orphan_items', (SELECT count(*) FROM orphan_items)
UNION ALL SELECT 'customer_country_rank', (SELECT count(*) FROM spend)
UNION ALL SELECT 'rolling_7d_orders', (SELECT count(*) FROM enriched)
UNION ALL SELECT 'category_revenue_share', (SELECT count(*) FROM monthly_revenue)
UNION ALL SELECT 'return_rate_by_category',
  (SELECT count(*) FROM (SELECT DISTINCT category FROM lines))
UNION ALL SELECT 'return_rate_by_tier',
  (SELECT count(*) FROM (SELECT DISTINCT customer_tier FROM enriched))
UNION ALL SELECT 'top_refund_customers', (SELECT count(*) FROM (SELECT * FROM refunds LIMIT 10))
UNION ALL SELECT 'orders_rejected', (SELECT count(*) FROM orders_rejected)
UNION ALL SELECT 'order_items_rejected', (SELECT count(*) FROM items_rejected)
UNION ALL SELECT 'returns_rejected', (SELECT count(*) FROM returns_rejected)
UNION ALL SELECT 'returns_enriched', (SELECT count(*) FROM returns_joined)"""
)



def _plain(c: str) -> str:
    t = f"regexp_replace(trim({c}), '^[$]', '')"
    return (
        f"(CASE WHEN regexp_matches({t}, ',[^,]*[.][^,]*$') "
        f"OR regexp_full_match({t}, '[^,]*(,[0-9]{{3}}([^0-9,][^,]*)?)+') "
        f"THEN replace({t}, ',', '') ELSE {t} END)"
    )


def _repaired(table: str, fails: str, numbers: dict[str, Callable[[str], str]]) -> str:
    """The table with plain number texts in failing rows that read with them."""
    still = " OR ".join(_fails(_plain(c), read(_plain(c))) for c, read in numbers.items())
    texts = ", ".join(f"CASE WHEN {fails} AND NOT ({still}) THEN {_plain(c)} ELSE {c} END AS {c}" for c in numbers)
    return f"(SELECT * REPLACE ({texts}) FROM {table})"


_REPLAYED_SQL = ORDER_ETL_JOB_SQL
for _table, _failing, _numbers in (
    ("customer_orders", _ORDERS_FAIL, {"total_amount": _amount, "discount_pct": _amount}),
    ("order_items", _ITEMS_FAIL, {"quantity": _count, "unit_price": _amount}),
    ("order_returns", _RETURNS_FAIL, {"refund_amount": _amount}),
):
    _REPLAYED_SQL = _REPLAYED_SQL.replace(f"FROM {_table})", f"FROM {_repaired(_table, _failing, _numbers)})", 1)

QUARANTINE_REPLAY_SQL = f"""SELECT dataset, b.rows AS rows_before, a.rows AS rows_after
FROM ({ORDER_ETL_JOB_SQL}) b JOIN ({_REPLAYED_SQL}) a USING (dataset)"""

_NAMING_CUSTOMERS = {
    "orders_enriched": "enriched",
    "rolling_7d_orders": "enriched",
    "customer_country_rank": "spend",
    "top_refund_customers": f"({TOP_REFUND_CUSTOMERS_SQL})",
    "orders_rejected": "orders_rejected",
    "returns_enriched": "returns_joined",
}
_ERASED_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, count(*) AS erased_rows FROM {rows} WHERE customer_id IN (SELECT customer_id FROM inactive)"
    for name, rows in _NAMING_CUSTOMERS.items()
)
INACTIVE_CUSTOMER_ERASURE_SQL = f"""{BASE_CTES}, inactive AS (
  SELECT customer_id FROM orders_clean GROUP BY customer_id HAVING max(order_date) < DATE '2024-06-30' - 365)
SELECT dataset, j.rows, coalesce(erased_rows, 0) AS erased_rows
FROM ({ORDER_ETL_JOB_SQL}) j LEFT JOIN ({_ERASED_ROWS}) USING (dataset)"""

ENRICHED_PARTITION_COUNTS_SQL = _q(
    """SELECT CAST(year(order_date) AS INTEGER) AS order_year,
  CAST(month(order_date) AS INTEGER) AS order_month, count(*) AS rows
FROM enriched GROUP BY 1, 2"""
)

ENRICHED_ORDERS_PARQUET_SQL = _q(
    """SELECT *, CAST(year(order_date) AS INTEGER) AS order_year,
  CAST(month(order_date) AS INTEGER) AS order_month FROM orders_enriched"""
)

SUMMARY_CSV_REPORTS_SQL = _q(
    """SELECT 'customer_country_rank' AS report, (SELECT count(*) FROM spend) AS rows,
  'country,customer_id,lifetime_net_spend,spend_rank' AS header
UNION ALL SELECT 'rolling_7d_orders', (SELECT count(*) FROM enriched),
  'customer_id,order_id,order_date,status,total_amount,discount_pct,is_negative_amount,'
  || 'signup_date,country,customer_tier,email,net_amount,rolling_7d_order_count'
UNION ALL SELECT 'category_revenue_share', (SELECT count(*) FROM monthly_revenue),
  'order_month,category,category_revenue,monthly_revenue_share'
UNION ALL SELECT 'return_rate_by_category',
  (SELECT count(*) FROM (SELECT DISTINCT category FROM lines)),
  'category,total_orders,returned_orders,return_rate'
UNION ALL SELECT 'return_rate_by_tier',
  (SELECT count(*) FROM (SELECT DISTINCT customer_tier FROM enriched)),
  'customer_tier,total_orders,returned_orders,return_rate'
UNION ALL SELECT 'top_refund_customers',
  (SELECT count(*) FROM (SELECT * FROM refunds LIMIT 10)),
  'customer_id,total_refund_amount'"""
)

ORPHAN_ITEMS_CSV_SQL = ORPHAN_ITEMS_SQL
RETURNS_ENRICHED_PUBLISH_SQL = RETURNS_ENRICHED_SQL

REJECTED_ROWS_PUBLISH_SQL = _q(
    """SELECT 'customer_orders' AS source, count(*) AS rows,
  count(*) FILTER (WHERE regexp_matches(order_id, '^ | $'))
  + count(*) FILTER (WHERE regexp_matches(customer_id, '^ | $'))
  + count(*) FILTER (WHERE regexp_matches(order_date, '^ | $'))
  + count(*) FILTER (WHERE regexp_matches(status, '^ | $'))
  + count(*) FILTER (WHERE regexp_matches(total_amount, '^ | $'))
  + count(*) FILTER (WHERE regexp_matches(discount_pct, '^ | $')) AS padded_values
FROM orders_rejected
UNION ALL SELECT 'order_items', count(*),
  count(*) FILTER (WHERE regexp_matches(item_id, '^ | $'))
  + count(*) FILTER (WHERE regexp_matches(order_id, '^ | $'))
  + count(*) FILTER (WHERE regexp_matches(product_id, '^ | $'))
  + count(*) FILTER (WHERE regexp_matches(quantity, '^ | $'))
  + count(*) FILTER (WHERE regexp_matches(unit_price, '^ | $'))
  + count(*) FILTER (WHERE regexp_matches(category, '^ | $'))
FROM items_rejected
UNION ALL SELECT 'order_returns', count(*),
  count(*) FILTER (WHERE regexp_matches(return_id, '^ | $'))
  + count(*) FILTER (WHERE regexp_matches(order_id, '^ | $'))
  + count(*) FILTER (WHERE regexp_matches(return_date, '^ | $'))
  + count(*) FILTER (WHERE regexp_matches(reason, '^ | $'))
  + count(*) FILTER (WHERE regexp_matches(refund_amount, '^ | $'))
FROM returns_rejected"""
)

STATUS_TRANSITIONS_SQL = f"""SELECT from_status, to_status, count(*) AS transitions,
  count(DISTINCT order_id) AS orders
FROM (SELECT order_id, status AS to_status,
        lag(status) OVER (PARTITION BY order_id ORDER BY event_time, event_id) AS from_status
      FROM {_EVENTS})
WHERE from_status IS NOT NULL GROUP BY 1, 2"""

FEED_ORDER_COVERAGE_SQL = _q(
    f"""SELECT 'orders_without_events' AS side, count(*) AS orders, CAST(0 AS BIGINT) AS events
FROM (SELECT DISTINCT order_id FROM orders_clean) o
WHERE NOT EXISTS (SELECT 1 FROM order_status_events e WHERE e.order_id = o.order_id)
UNION ALL
SELECT 'events_for_unknown_orders', count(DISTINCT order_id), count(*)
FROM {_EVENTS} e
WHERE NOT EXISTS (SELECT 1 FROM orders_clean o WHERE o.order_id = e.order_id)"""
)

RETURN_LAG_BY_CHANNEL_SQL = _q(
    f"""SELECT d.channel, count(*) AS returns,
  CAST(min(r.return_date - CAST(timezone('UTC', d.delivered_at) AS DATE)) AS INTEGER) AS min_days,
  CAST(max(r.return_date - CAST(timezone('UTC', d.delivered_at) AS DATE)) AS INTEGER) AS max_days,
  avg(CAST(r.return_date - CAST(timezone('UTC', d.delivered_at) AS DATE) AS DOUBLE)) AS avg_days,
  count(*) FILTER (WHERE r.return_date < CAST(timezone('UTC', d.delivered_at) AS DATE))
    AS before_delivery
FROM returns_clean r
JOIN (SELECT order_id, min(event_time) AS delivered_at,
             arg_min(channel, (event_time, event_id)) AS channel
      FROM {_EVENTS} WHERE status = 'delivered' GROUP BY order_id) d
  ON r.order_id = d.order_id
WHERE r.return_date IS NOT NULL
GROUP BY d.channel"""
)

APPROX_TOP_PRODUCTS_SQL = _q(
    """SELECT product_id, count(*) AS lines,
  CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM items_clean) AS share
FROM items_clean WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM items_clean)"""
)

CUSTOMER_TIER_HISTORY_SQL = BASE_CTES + f"""
SELECT customer_id, count(*) AS clean_rows,
  list_sort(coalesce(list(DISTINCT customer_tier) FILTER (WHERE customer_tier IS NOT NULL), []))
    AS tier_spellings,
  min({date_sql("signup_date")}) AS first_signup_date
FROM (SELECT DISTINCT * FROM raw_customers) WHERE customer_id IS NOT NULL GROUP BY 1"""

LATE_BACKFILL_ORDERS_SQL = BASE_CTES + """
, arrived AS (SELECT order_id, min(received_at) AS received_at FROM order_arrivals
  WHERE order_id IS NOT NULL GROUP BY 1),
dated AS (SELECT o.order_id, o.customer_id, o.order_date, a.received_at
  FROM orders_clean o JOIN arrived a USING (order_id) WHERE o.order_date IS NOT NULL),
seen AS (SELECT received_at, max(max(CASE WHEN order_date <= CAST(received_at AS DATE)
    THEN order_date END)) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING
    AND 1 PRECEDING) AS latest_date_seen FROM dated GROUP BY 1)
SELECT order_id, customer_id, order_date, received_at, latest_date_seen,
  CAST(latest_date_seen - order_date AS INTEGER) AS days_behind
FROM dated JOIN seen USING (received_at) WHERE order_date < latest_date_seen"""

UNIFIED_CUSTOMER_ACCOUNTS_SQL = _q(
    f"""SELECT person_id, count(*) AS accounts, min(signup) AS first_signup_date,
  CAST(sum(n) AS BIGINT) AS order_rows, {_dbl('sum(net)')} AS net_spend
FROM (SELECT a.customer_id, least(a.customer_id, min(r.b)) AS person_id
      FROM accounts a LEFT JOIN reach r ON r.a = a.customer_id GROUP BY a.customer_id)
JOIN (SELECT customer_id, count(o.order_id) AS n, sum({_net('o.total_amount', 'o.discount_pct')}) AS net
      FROM accounts LEFT JOIN orders_clean o USING (customer_id) GROUP BY customer_id) USING (customer_id)
LEFT JOIN (SELECT customer_id, min(signup_date) AS signup FROM customers_clean GROUP BY 1) USING (customer_id)
GROUP BY person_id"""
).replace("WITH", "WITH RECURSIVE", 1).replace(
    "\norphan_items AS",
    """
accounts AS (SELECT customer_id FROM customers_clean WHERE customer_id IS NOT NULL
             UNION SELECT customer_id FROM orders_clean),
emails AS (SELECT DISTINCT customer_id, lower(trim(email)) AS key FROM customers_clean
           WHERE customer_id IS NOT NULL AND trim(email) <> ''),
reach(a, b) AS (SELECT x.customer_id, y.customer_id FROM emails x JOIN emails y USING (key)
  UNION SELECT r.a, y.customer_id FROM reach r JOIN emails x ON x.customer_id = r.b
                                  JOIN emails y USING (key)),
orphan_items AS""",
    1,
)

CUSTOMER_RFM_SCORES_SQL = _q(
    f"""SELECT customer_id, last_order_date, distinct_orders, {_dbl('spend')} AS net_spend,
  {', '.join(
      f"CASE WHEN {c} IS NOT NULL THEN CAST(1 + 5 * (rank() OVER (ORDER BY {c} NULLS LAST) - 1) // count({c}) OVER () AS INTEGER) END AS {name}"
      for c, name in [('last_order_date', 'recency_score'), ('distinct_orders', 'frequency_score'), ('spend', 'monetary_score')]
  )}
FROM (SELECT customer_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS distinct_orders,
        sum({_net('total_amount', 'discount_pct')}) AS spend
      FROM orders_clean GROUP BY customer_id)"""
)

PRODUCTS_BOUGHT_TOGETHER_SQL = _q(
    """, baskets AS (SELECT DISTINCT order_id, product_id FROM items_clean
  WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM orders_clean)),
held AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS n
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT p.product_id,
  CAST(row_number() OVER (PARTITION BY p.product_id ORDER BY p.n DESC, companion_id) AS INTEGER) AS position,
  companion_id, p.n AS orders_together, p.n / h.n AS confidence,
  p.n / h.n / (c.n / (SELECT count(DISTINCT order_id) FROM baskets)) AS lift
FROM pairs p JOIN held h USING (product_id) JOIN held c ON c.product_id = companion_id
QUALIFY position <= 5"""
)

ORDER_TOTAL_CHECK_SQL = _q(
    f"""SELECT order_id, customer_id, total_amount, coalesce(n, 0) AS lines, {_dbl('total')} AS lines_total,
  {_dbl(f"{_exact('total_amount')} - total")} AS difference,
  CASE WHEN n IS NULL THEN 'no_lines' WHEN total_amount IS NULL OR missing THEN 'unknown'
       WHEN {_exact('total_amount')} = total THEN 'equal' ELSE 'different' END AS outcome
FROM orders_clean LEFT JOIN (
  SELECT order_id, count(*) AS n, sum(CAST(quantity AS DECIMAL(12,0)) * {_exact('unit_price')}) AS total,
    bool_or(quantity IS NULL OR unit_price IS NULL) AS missing
  FROM items_clean WHERE order_id IS NOT NULL GROUP BY 1) USING (order_id)"""
)

REFUNDS_BY_PRODUCT_SQL = _q(
    f"""SELECT product_id, {_dbl('sum(revenue)')} AS line_revenue,
  sum(CAST(revenue AS DOUBLE) * coalesce(refund, 0) / total) AS refunds,
  sum(CAST(revenue AS DOUBLE) * coalesce(refund, 0) / total) / {_dbl('sum(revenue)')} AS refund_rate
FROM (SELECT *, CAST(sum(revenue) OVER (PARTITION BY order_id) AS DOUBLE) AS total
      FROM (SELECT order_id, product_id, CAST(quantity AS DECIMAL(12,0)) * {_exact('unit_price')} AS revenue
            FROM items_clean WHERE order_id IN (SELECT order_id FROM orders_clean))
      WHERE revenue > 0)
LEFT JOIN (SELECT order_id, CAST(sum({_exact('refund_amount')}) AS DOUBLE) AS refund
           FROM returns_clean GROUP BY 1) USING (order_id)
GROUP BY product_id"""
)

ORDER_STATUS_AT_RETURN_SQL = _q(
    """SELECT return_id, order_id, return_date, refund_amount, e.status AS status_at_return,
  e.event_time AS status_since, e.event_id
FROM (SELECT *, row_number() OVER () AS n FROM returns_clean) r
LEFT JOIN (SELECT r.n, arg_max(e, (event_time, event_id)) AS e
  FROM (SELECT *, row_number() OVER () AS n FROM returns_clean) r JOIN order_status_events e
    ON e.order_id = r.order_id AND e.event_time < CAST(r.return_date + 1 AS TIMESTAMP)
  GROUP BY r.n) USING (n)"""
).replace("\nreturns_clean AS (", "\nreturns_clean AS MATERIALIZED (", 1)

OPEN_ORDERS_BY_DAY_SQL = """WITH opened AS (
  SELECT order_id, min(event_time) AS o FROM order_status_events WHERE status = 'placed' GROUP BY 1),
spans AS (SELECT o.order_id, o, min(event_time) AS c FROM opened o LEFT JOIN order_status_events e
  ON e.order_id = o.order_id AND status IN ('delivered', 'cancelled') AND event_time >= o GROUP BY 1, 2),
moves AS (SELECT CAST(o AS TIMESTAMP) AS t, 1 AS d FROM spans
  UNION ALL SELECT CAST(c AS TIMESTAMP), -1 FROM spans WHERE c IS NOT NULL),
days AS (SELECT unnest(generate_series(min(date_trunc('day', t)), max(date_trunc('day', t)), INTERVAL 1 DAY)) AS day FROM moves),
levels AS (SELECT t, sum(sum(d)) OVER (ORDER BY t) AS n, sum(d) AS d FROM (
  SELECT * FROM moves UNION ALL SELECT day, 0 FROM days) GROUP BY t)
SELECT CAST(days.day AS DATE) AS day,
  (SELECT count(*) FROM moves WHERE d = 1 AND date_trunc('day', t) = days.day) AS opened,
  (SELECT count(*) FROM moves WHERE d = -1 AND date_trunc('day', t) = days.day) AS closed,
  CAST(max(n) AS BIGINT) AS peak_open, CAST(arg_max(n, t) AS BIGINT) AS open_at_end
FROM days JOIN levels ON date_trunc('day', t) = days.day GROUP BY days.day"""

LIFE_CYCLE_DEVIATIONS_SQL = f"""SELECT order_id, position, previous_status, status, event_time, event_id
FROM (SELECT *, row_number() OVER o AS position, lag(status) OVER o AS previous_status
      FROM {_EVENTS} WINDOW o AS (PARTITION BY order_id ORDER BY event_time, event_id))
WHERE coalesce(previous_status, '') || '>' || status NOT IN ('>placed', 'placed>paid', 'placed>cancelled',
  'paid>packed', 'paid>cancelled', 'packed>shipped', 'packed>cancelled', 'shipped>delivery_attempted',
  'shipped>delivered', 'delivery_attempted>delivery_attempted', 'delivery_attempted>delivered',
  'delivered>return_requested', 'return_requested>refunded', 'cancelled>refunded')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY position) = 1"""

ORACLE_SQL: dict[str, str] = {
    "raw_orders_scan": RAW_ORDERS_SCAN_SQL,
    "customer_tier_history": CUSTOMER_TIER_HISTORY_SQL,
    "late_backfill_orders": LATE_BACKFILL_ORDERS_SQL,
    "orders_typed": ORDERS_TYPED_SQL,
    "order_items_typed": ORDER_ITEMS_TYPED_SQL,
    "returns_typed": RETURNS_TYPED_SQL,
    "orders_rejected": ORDERS_REJECTED_SQL,
    "order_items_rejected": ORDER_ITEMS_REJECTED_SQL,
    "returns_rejected": RETURNS_REJECTED_SQL,
    "quantity_parsing": QUANTITY_PARSING_SQL,
    "amount_parsing": AMOUNT_PARSING_SQL,
    "date_normalization": DATE_NORMALIZATION_SQL,
    "date_format_mix": DATE_FORMAT_MIX_SQL,
    "source_ingest": SOURCE_INGEST_SQL,
    "duplicate_rows_removed": DUPLICATE_ROWS_REMOVED_SQL,
    "data_quality_summary": DATA_QUALITY_SUMMARY_SQL,
    "customers_clean": CUSTOMERS_CLEAN_SQL,
    "orders_clean": ORDERS_CLEAN_SQL,
    "order_items_clean": ORDER_ITEMS_CLEAN_SQL,
    "returns_clean": RETURNS_CLEAN_SQL,
    "orders_missing_keys": ORDERS_MISSING_KEYS_SQL,
    "negative_amount_orders": NEGATIVE_AMOUNT_ORDERS_SQL,
    "tier_normalization": TIER_NORMALIZATION_SQL,
    "duplicate_customer_ids": DUPLICATE_CUSTOMER_IDS_SQL,
    "duplicate_account_groups": DUPLICATE_ACCOUNT_GROUPS_SQL,
    "orders_enriched": ORDERS_ENRICHED_SQL,
    "orphan_items": ORPHAN_ITEMS_SQL,
    "items_with_orders": ITEMS_WITH_ORDERS_SQL,
    "returns_enriched": RETURNS_ENRICHED_SQL,
    "returned_order_marks": RETURNED_ORDER_MARKS_SQL,
    "over_refund_returns": OVER_REFUND_RETURNS_SQL,
    "orphan_returns": ORPHAN_RETURNS_SQL,
    "unknown_customer_orders": UNKNOWN_CUSTOMER_ORDERS_SQL,
    "order_category_pairs": ORDER_CATEGORY_PAIRS_SQL,
    "orphan_item_causes": ORPHAN_ITEM_CAUSES_SQL,
    "customer_lifetime_spend": CUSTOMER_LIFETIME_SPEND_SQL,
    "customer_country_rank": CUSTOMER_COUNTRY_RANK_SQL,
    "rolling_7d_orders": ROLLING_7D_ORDERS_SQL,
    "monthly_category_revenue": MONTHLY_CATEGORY_REVENUE_SQL,
    "category_revenue_share": CATEGORY_REVENUE_SHARE_SQL,
    "return_rate_by_category": RETURN_RATE_BY_CATEGORY_SQL,
    "return_rate_by_tier": RETURN_RATE_BY_TIER_SQL,
    "customer_refund_totals": CUSTOMER_REFUND_TOTALS_SQL,
    "top_refund_customers": TOP_REFUND_CUSTOMERS_SQL,
    "order_model": ORDER_MODEL_SQL,
    "return_analysis": RETURN_ANALYSIS_SQL,
    "monthly_net_revenue_by_country": MONTHLY_NET_REVENUE_BY_COUNTRY_SQL,
    "return_rate_by_month": RETURN_RATE_BY_MONTH_SQL,
    "return_reason_summary": RETURN_REASON_SUMMARY_SQL,
    "days_to_return": DAYS_TO_RETURN_SQL,
    "returns_before_order": RETURNS_BEFORE_ORDER_SQL,
    "customer_order_summary": CUSTOMER_ORDER_SUMMARY_SQL,
    "peak_weekly_orders": PEAK_WEEKLY_ORDERS_SQL,
    "signup_cohort_activity": SIGNUP_COHORT_ACTIVITY_SQL,
    "over_refunded_customers": OVER_REFUNDED_CUSTOMERS_SQL,
    "top_products_by_revenue": TOP_PRODUCTS_BY_REVENUE_SQL,
    "tier_spend_summary": TIER_SPEND_SUMMARY_SQL,
    "category_revenue_by_country": CATEGORY_REVENUE_BY_COUNTRY_SQL,
    "revenue_rollup": REVENUE_ROLLUP_SQL,
    "late_event_counts": LATE_EVENT_COUNTS_SQL,
    "order_status_funnel": ORDER_STATUS_FUNNEL_SQL,
    "approx_top_products": APPROX_TOP_PRODUCTS_SQL,
    "status_transitions": STATUS_TRANSITIONS_SQL,
    "feed_order_coverage": FEED_ORDER_COVERAGE_SQL,
    "return_lag_by_channel": RETURN_LAG_BY_CHANNEL_SQL,
    "order_etl_job": ORDER_ETL_JOB_SQL,
    "inactive_customer_erasure": INACTIVE_CUSTOMER_ERASURE_SQL,
    "quarantine_replay": QUARANTINE_REPLAY_SQL,
    "enriched_orders_parquet": ENRICHED_ORDERS_PARQUET_SQL,
    "enriched_partition_counts": ENRICHED_PARTITION_COUNTS_SQL,
    "summary_csv_reports": SUMMARY_CSV_REPORTS_SQL,
    "orphan_items_csv": ORPHAN_ITEMS_CSV_SQL,
    "rejected_rows_publish": REJECTED_ROWS_PUBLISH_SQL,
    "returns_enriched_publish": RETURNS_ENRICHED_PUBLISH_SQL,
    "unified_customer_accounts": UNIFIED_CUSTOMER_ACCOUNTS_SQL,
    "customer_rfm_scores": CUSTOMER_RFM_SCORES_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "order_total_check": ORDER_TOTAL_CHECK_SQL,
    "refunds_by_product": REFUNDS_BY_PRODUCT_SQL,
    "order_status_at_return": ORDER_STATUS_AT_RETURN_SQL,
    "open_orders_by_day": OPEN_ORDERS_BY_DAY_SQL,
    "life_cycle_deviations": LIFE_CYCLE_DEVIATIONS_SQL,
}
