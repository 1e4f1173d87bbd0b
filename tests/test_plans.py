"""Plan checks: the shapes that keep the jobs workable on very large tables."""

import pytest

from salesmart import jobs
from salesmart.plans import star_queries

# Jobs that only read: their plans can be inspected without running them.
READ_ONLY = [
    "quarterly_sales_by_region_category", "monthly_sales_by_market", "profit_by_subcategory",
    "top_customers", "top_products_per_category", "customer_rfm", "cohort_retention",
    "running_daily_sales", "yoy_growth_by_region", "discount_band_profit", "shipping_cost_by_mode",
    "order_summary", "weekend_sales", "segment_mix_by_country", "loss_making_products",
    "pareto_products", "median_order_value", "basket_size_histogram", "daily_sales_calendar",
    "customer_first_orders", "category_share_by_year", "sales_by_customer_segment",
    "dim_date_covering", "dim_customer", "dim_product", "dim_location", "dim_order", "fact_sales",
    "merge_customers", "merge_products", "merge_orders", "merge_locations", "row_counts",
    "distinct_rows", "preview_lines", "coerce_numeric", "assign_batches", "sampled_lines",
    "duplicate_lines", "redelivered_files", "conflicting_attributes", "orphan_fact_keys",
    "calendar_coverage", "column_null_counts", "unparsed_dates", "segment_drift", "late_files",
    "batch_arrival_stats", "arrival_lag", "approx_distinct_customers", "approx_sales_quantiles",
    "approx_top_products", "normalize_columns", "landing_validation", "append_new_batches",
    "star_sales_by_region_category", "star_integrity", "stored_attribute_drift",
]


def _plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_cartesian_products(spark, sf0001, name, capsys):
    plan = _plan(getattr(jobs, name)(spark, sf0001), capsys)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_flagship_reads_four_columns_and_aggregates_partially(spark, sf0001, capsys):
    plan = _plan(jobs.quarterly_sales_by_region_category(spark, sf0001), capsys)
    assert "ReadSchema: struct<order_date:string,sales:double,category:string,region:string>" in plan
    assert "partial_count(1)" in plan and "partial_sum(sales" in plan


def test_duplicate_search_shuffles_hashes_first(spark, sf0001, capsys):
    plan = _plan(jobs.duplicate_lines(spark, sf0001), capsys)
    assert "Exchange hashpartitioning(_h1" in plan


def exchanges(frame) -> int:
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange hashpartitioning" in line for line in plan.splitlines())


def test_the_cube_moves_customers_only_twice(spark, sf001):
    """Once per finest group and once to bring a customer's rows together; then only subtotals move."""
    assert exchanges(jobs.sales_cube(spark, sf001)) == 3


@pytest.fixture
def large_tables(spark):
    """Plans as for tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_rows_that_occur_once_are_never_moved(spark, sf001, large_tables):
    plan = jobs.duplicate_lines(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_wide_table_joins_long_attributes_late():
    """Lines are moved for every large dimension, so texts join after the short codes."""
    order = list(star_queries.WIDE_ATTRIBUTES)
    assert order.index("dim_order") < order.index("dim_customer") < order.index("dim_product")
