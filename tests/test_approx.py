import math

from pyspark.sql import functions as F

from salesmart.functions import order_date
from salesmart.plans import approx
from salesmart.sources.tables import read_table


def test_distinct_customers_within_five_percent(spark, sf001):
    lines = read_table(spark, sf001, "order_lines")
    d = order_date("order_date")
    exact = {
        (r.year, r.month): r.n
        for r in lines.groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    for r in approx.approx_distinct_customers(lines).collect():
        want = exact[(r.year, r.month)]
        assert abs(r.customers_estimate - want) <= 0.05 * want


def test_quantiles_within_rank_error(spark, sf001):
    lines = read_table(spark, sf001, "order_lines")
    kept = lines.where(F.col("category").isNotNull() & F.col("sales").isNotNull() & ~F.isnan("sales"))
    values = {}
    for r in kept.select("category", "sales").collect():
        values.setdefault(r.category, []).append(r.sales)
    for r in approx.approx_sales_quantiles(lines).collect():
        xs = sorted(values[r.category])
        n = len(xs)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_pos = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == got]
            assert positions and min(abs(p - exact_pos) for p in positions) <= 0.01 * n


def test_top_products_counts_are_exact(spark, sf001):
    lines = read_table(spark, sf001, "order_lines")
    exact = {r.product_id: r["count"] for r in lines.where("product_id is not null").groupBy("product_id").count().collect()}
    got = approx.approx_top_products(lines, 20).collect()
    assert [r.rank for r in got] == list(range(1, 21))
    assert all(exact[r.product_id] == r.line_count_estimate for r in got)
    kth = sorted(exact.values(), reverse=True)[19]
    assert all(r.line_count_estimate >= kth for r in got)
