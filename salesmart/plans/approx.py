"""Approximate aggregates with stated error.

Spark's sketches merge partial states across the shuffle, so each group's
state stays a few kilobytes however many rows the group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import order_date


def _one():
    return F.lit(1)


# HyperLogLog++ relative standard deviation: 1%, so a 5% error is five
# standard deviations away.  Small groups are counted exactly by the
# sketch's sparse mode.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per order month, with exact line counts."""
    dated = lines.withColumn("_odate", order_date("order_date"))
    return dated.groupBy(F.year("_odate").alias("year"), F.month("_odate").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"),
        F.count(_one()).alias("line_count"),
    )


def approx_sales_quantiles(
    lines: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Median, 90th and 99th percentile of line sales per category (rank error n/accuracy)."""
    kept = lines.where(
        F.col("category").isNotNull() & F.col("sales").isNotNull() & ~F.isnan("sales")
    )
    q = F.percentile_approx("sales", list(quantiles), accuracy)
    return kept.groupBy("category").agg(F.count(_one()).alias("n"), q.alias("_q")).select(
        "category",
        "n",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def approx_top_products(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k products on most order lines, with their line counts.

    Per-product counts are reduced partially before the shuffle, so the
    shuffle moves one row per product and partition; the top k is then a
    ``TakeOrderedAndProject``.  The counts are exact, which is within any
    stated error.
    """
    counts = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(_one()).cast("double").alias("line_count_estimate"))
    )
    order = [F.col("line_count_estimate").desc(), F.col("product_id").asc()]
    best = counts.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id",
        "line_count_estimate",
    )
