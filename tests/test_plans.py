"""Physical plans stay in the JVM, prune and push down, and never pile a
whole table into one task."""

from __future__ import annotations

from conftest import data_dir

from shopflow.plans import order_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_or_cartesian_products(spark):
    loc = data_dir("sf0.001")
    for name in (
        "orders_enriched",
        "rolling_7d_orders",
        "category_revenue_share",
        "return_rate_by_category",
        "top_refund_customers",
        "revenue_rollup",
    ):
        plan = _plan(getattr(order_reports, name)(spark, loc))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
            assert bad not in plan, (name, bad)
        assert "SinglePartition" not in plan, name


def test_top_n_is_a_bounded_merge(spark):
    plan = _plan(order_reports.top_refund_customers(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def _read_schemas(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "order_returns" in line]


def test_return_marks_prune_the_returns_scan(spark):
    df = order_reports.return_rate_by_tier(spark, data_dir("sf0.001"))
    scans = _read_schemas(df)
    assert scans, "no scan of the returns export"
    for line in scans:
        assert "ReadSchema: struct<order_id:string,refund_amount:string>" in line


def test_hot_customers_are_salted_in_the_customer_join(spark):
    from shopflow.plans.model import OrderModel

    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        model = OrderModel.from_location(spark, data_dir("sf0.1"))
        assert model.hot_customers, "the stored orders have heavy accounts"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    plan = _plan(model.orders_enriched)
    join_lines = [line for line in plan.splitlines() if "Join" in line and "customer_id" in line]
    assert join_lines and all("_salt" in line for line in join_lines)


def test_salted_rows_stay_few_with_many_partitions(spark):
    from shopflow.operators.skew import every_salt, key_salts, salts_of
    from shopflow.plans.model import OrderModel

    orders = OrderModel.from_location(spark, data_dir("sf0.1")).orders_clean
    hot = key_salts(orders, "customer_id", 8000)
    assert 0 < sum(hot.values()) <= 2 * 8000
    days = orders.select("customer_id", "order_date").distinct()
    repeated = days.select("*", every_salt(salts_of("customer_id", hot)))
    assert repeated.count() - days.count() < orders.count() / 10


def test_rolling_window_runs_over_daily_counts(spark):
    plan = _plan(order_reports.rolling_7d_orders(spark, data_dir("sf0.01")))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert len(windows) == 1 and "sum(_rows" in windows[0]


def test_category_return_rate_reads_no_customers(spark):
    plan = _plan(order_reports.return_rate_by_category(spark, data_dir("sf0.001")))
    assert "customers.parquet" not in plan


def test_missing_keys_are_spread_in_existence_marks(spark):
    from shopflow.operators.relate import mark_existing

    rows = spark.createDataFrame([(None, i) for i in range(500)] + [("a", 1)], "k string, v int")
    marks = spark.createDataFrame([("a",), (None,)], "k string")
    marked = mark_existing(rows, marks, "k")
    assert {(r.k, r.returned) for r in marked.collect()} == {(None, False), ("a", True)}
    assert "_salt" in [line for line in _plan(marked).splitlines() if "Join" in line][0]
