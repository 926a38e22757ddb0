"""Exact money arithmetic.

Amounts are typed as doubles, but sums and products of doubles depend on the
order of evaluation, which differs between runs and partitionings. Money is
therefore lifted into decimals, computed and summed exactly, and turned back
into a double only at the end. An amount that no such decimal holds exactly
(very large, or with very many decimal places) is computed as a double beside
them and never left out. A money value is a struct with both parts, of which one
row has one and a sum may have both. Its first field is the value as a double, so
money values sort by size.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Decimal types for lifted amounts and percents. The exports hold at most four
# decimal places; six leave room without losing exactness. Decimals wider than 18
# digits convert to the correctly rounded double.
AMOUNT_DECIMAL = "decimal(20,6)"
PERCENT_DECIMAL = "decimal(12,6)"
QUANTITY_DECIMAL = "decimal(12,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lifted(c: Column, kind: str) -> Column:
    """The decimal of a double, NULL where it would not be exact."""
    lifted = c.try_cast(kind)
    return F.when(lifted.cast("decimal(38,6)").cast("double") == c.cast("double"), lifted)


def _money(exact_part: Column, double_part: Column) -> Column:
    """A money value from its two parts, NULL if both are."""
    size = F.when(double_part.isNull(), exact_part.cast("double")).otherwise(
        double_part + F.coalesce(exact_part.cast("double"), F.lit(0.0))
    )
    value = F.struct(size.alias("size"), exact_part.alias("exact"), double_part.alias("rest"))
    return F.when(size.isNotNull(), value)


def exact(c: Column | str) -> Column:
    """A double amount as a money value."""
    c = _col(c)
    lifted = _lifted(c, AMOUNT_DECIMAL)
    return _money(lifted, F.when(lifted.isNull(), c.cast("double")))


def exact_net(total: Column | str, discount_pct: Column | str) -> Column:
    """``total * (1 - discount_pct / 100)`` as a money value, NULL if either is."""
    total, pct = _col(total), _col(discount_pct)
    net = _lifted(total, AMOUNT_DECIMAL) * (F.lit(100) - _lifted(pct, PERCENT_DECIMAL)) * F.lit(Decimal("0.01"))
    return _money(net, F.when(net.isNull(), total * (F.lit(1.0) - pct / F.lit(100.0))))


def exact_line_revenue(quantity: Column | str, unit_price: Column | str) -> Column:
    """``quantity * unit_price`` as a money value, NULL if either is."""
    quantity, price = _col(quantity), _col(unit_price)
    revenue = quantity.cast(QUANTITY_DECIMAL) * _lifted(price, AMOUNT_DECIMAL)
    return _money(revenue, F.when(revenue.isNull(), quantity.cast("double") * price))


def exact_sum(c: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum of money values, in a group or over a window; NULLs skipped, NULL if all are."""
    parts = [F.sum(_col(c)[part]) for part in ("exact", "rest")]
    return _money(*(p.over(window) if window is not None else p for p in parts))


def exact_difference(a: Column | str, b: Column | str) -> Column:
    """``a - b`` of two money values as a double, NULL if either is."""
    a, b = _col(a), _col(b)
    in_doubles = a["rest"].isNotNull() | b["rest"].isNotNull()
    return F.when(in_doubles, a["size"] - b["size"]).otherwise((a["exact"] - b["exact"]).cast("double"))


def exceeds(a: Column | str, b: Column | str) -> Column:
    """Whether money value ``a`` is larger than ``b``, NULL if either is."""
    return exact_difference(a, b) > F.lit(0.0)


def to_double(c: Column | str) -> Column:
    """A money value as a double, correctly rounded where it is exact."""
    return _col(c)["size"]
