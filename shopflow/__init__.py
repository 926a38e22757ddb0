"""Order analytics on Spark: typed, de-duplicated tables and reports from raw
shop exports (customers, orders, order lines, returns and a status feed)."""

__version__ = "0.1.0"
