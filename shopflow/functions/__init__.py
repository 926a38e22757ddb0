"""Column-level building blocks: lenient parsing and exact money."""

from shopflow.functions.money import (
    exact,
    exact_line_revenue,
    exact_net,
    exact_sum,
    to_double,
)
from shopflow.functions.parsing import (
    amount_value,
    count_value,
    date_shape,
    day_first_date,
    export_date,
    is_blank,
    iso_date,
    parse_failed,
)

__all__ = [
    "amount_value",
    "count_value",
    "date_shape",
    "day_first_date",
    "exact",
    "exact_line_revenue",
    "exact_net",
    "exact_sum",
    "export_date",
    "is_blank",
    "iso_date",
    "parse_failed",
    "to_double",
]
