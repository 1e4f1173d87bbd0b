"""Jobs stay exact when one order, customer and product hold a third of all rows.

The table is generated with Spark; a third of its rows share one made-up
walk-in customer, one order and one product.
"""

import pytest
from pyspark.sql import functions as F

from salesmart.plans import quality, reports, star
from salesmart.schema import ORDER_LINE_COLUMNS, ORDER_LINE_SCHEMA
from tests.rows import BASE


@pytest.fixture(scope="module")
def skewed(spark):
    n = 30000
    hot = F.col("id") % 3 == 0
    cols = {
        "order_id": F.when(hot, F.lit("HOT-ORDER")).otherwise(F.format_string("O-%06d", F.col("id") % 7000)),
        "order_date": F.date_format(F.date_add(F.lit("2012-01-01").cast("date"), (F.col("id") % 900).cast("int")), "yyyy-MM-dd"),
        "customer_id": F.when(hot, F.lit("WALK-IN")).otherwise(F.format_string("C-%05d", F.col("id") % 997)),
        "customer_name": F.when(hot, F.lit("Walk In")).otherwise(F.format_string("Name %d", F.col("id") % 997)),
        "product_id": F.when(hot, F.lit("P-HOT")).otherwise(F.format_string("P-%04d", F.col("id") % 311)),
        "sales": (F.col("id") % 101).cast("double"),
        "quantity": (F.col("id") % 5 + 1).cast("int"),
        "market": F.when(hot, F.lit("EMEA")).otherwise(F.element_at(F.array(*[F.lit(m) for m in ["APAC", "NAM", "LATAM"]]), (F.col("id") % 3 + 1).cast("int"))),
        "batch_id": (F.col("id") / 200).cast("bigint"),
    }
    select = []
    for field in ORDER_LINE_SCHEMA.fields:
        expr = cols.get(field.name, F.lit(BASE[field.name]))
        select.append(expr.cast(field.dataType).alias(field.name))
    return spark.range(n).repartition(8).select(*select).cache()


def test_hot_keys_keep_exact_counts(spark, skewed):
    total = skewed.count()
    summary = {r.order_id: r.line_count for r in reports.order_summary(skewed).collect()}
    assert summary["HOT-ORDER"] == total // 3
    assert sum(summary.values()) == total
    customers = star.dim_customer(skewed, "2025-01-01")
    assert customers.where("customer_id = 'WALK-IN'").count() == 1
    top = reports.top_customers(skewed, 3).collect()
    assert top[0].customer_id == "WALK-IN" and top[0].line_count == total // 3


def test_hot_order_median_and_pairs(spark, skewed):
    med = {r.market: r for r in reports.median_order_value(skewed).collect()}
    assert med["EMEA"].order_count == 1
    pairs = reports.product_pair_counts(skewed, 3).collect()
    assert all(r.product_a < r.product_b for r in pairs)
    # The hot order holds one product, so it adds no pair; other orders do.
    assert pairs


def test_duplicates_under_skew(spark, skewed):
    doubled = skewed.unionByName(skewed.where("order_id = 'HOT-ORDER'").limit(500))
    got = quality.duplicate_lines(doubled)
    want = doubled.groupBy(*ORDER_LINE_COLUMNS).count().where("count > 1")
    assert got.count() == want.count() == 500
    assert got.agg(F.sum("occurrences")).first()[0] == 1000
