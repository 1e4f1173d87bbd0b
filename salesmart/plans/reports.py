"""Sales reports over the order lines.

Each report takes the order lines (landing rows or bronze: the columns
used here are the same) and returns a DataFrame.  Every report is a few
grouped aggregates: Spark reduces each group partially before the shuffle,
so a customer or market that holds a third of all rows costs no more than
any other.  Order dates are read with :func:`order_date`, so a line whose
date text names no real day falls in the NULL-date group (or is left out
where a report says so).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import is_weekend, order_date
from salesmart.operators.numbering import number_rows, running_sum


def _one():
    return F.lit(1)


def _sum0(c: str, alias: str, cast: str = "double"):
    """Sum skipping NULL, 0 when every value is NULL."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(cast).alias(alias)


def _ratio(num: str, den: str):
    """num / den, NULL when either is NULL or den is 0."""
    return F.when(F.col(den) != 0, F.col(num) / F.col(den))


def with_order_date(lines: DataFrame, name: str = "odate") -> DataFrame:
    """Add the parsed order date as a column of its own.

    Later expressions read the column, so the text is parsed once per row
    however many date parts a report takes from it.
    """
    return lines.withColumn(name, order_date("order_date"))


def quarterly_sales_by_region_category(lines: DataFrame) -> DataFrame:
    """Lines and sales per order year, quarter, region and category (the flagship report)."""
    return (
        with_order_date(lines)
        .groupBy(F.year("odate").alias("year"), F.quarter("odate").alias("quarter"), "region", "category")
        .agg(F.count(_one()).alias("line_count"), F.sum("sales").alias("sales_total"))
    )


def monthly_sales_by_market(lines: DataFrame) -> DataFrame:
    """Lines, sales and profit per order month and market."""
    return (
        with_order_date(lines)
        .groupBy(F.year("odate").alias("year"), F.month("odate").alias("month"), "market")
        .agg(
            F.count(_one()).alias("line_count"),
            F.sum("sales").alias("sales_total"),
            F.sum("profit").alias("profit_total"),
        )
    )


def profit_by_subcategory(lines: DataFrame) -> DataFrame:
    """Sales, profit and margin per category and sub-category."""
    return (
        lines.groupBy("category", "sub_category")
        .agg(
            F.count(_one()).alias("line_count"),
            F.sum("sales").alias("sales_total"),
            F.sum("profit").alias("profit_total"),
        )
        .withColumn("margin", _ratio("profit_total", "sales_total"))
    )


def top_customers(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest sales, with their order and line counts.

    The ranking is a top-k (``TakeOrderedAndProject``): each partition keeps
    its own best k, so no task sees more than k rows per partition.
    """
    per_customer = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            _sum0("sales", "sales_total"),
            F.count_distinct("order_id").alias("order_count"),
            F.count(_one()).alias("line_count"),
        )
    )
    best = per_customer.orderBy(
        F.col("sales_total").desc(), F.col("customer_id").asc()
    ).limit(k)
    rank = F.row_number().over(
        Window.orderBy(F.col("sales_total").desc(), F.col("customer_id").asc())
    )
    return best.select(
        rank.cast("int").alias("rank"), "customer_id", "sales_total", "order_count", "line_count"
    )


def top_products_per_category(lines: DataFrame, k: int = 3) -> DataFrame:
    """For each category, the k products with the most units sold."""
    per_product = (
        lines.where(F.col("category").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("category", "product_id")
        .agg(_sum0("quantity", "quantity_total", "bigint"), _sum0("sales", "sales_total"))
    )
    w = Window.partitionBy("category").orderBy(
        F.col("quantity_total").desc(), F.col("product_id").asc()
    )
    return (
        per_product.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("category", "rank", "product_id", "quantity_total", "sales_total")
    )


def customer_rfm(lines: DataFrame, as_of: dt.date | str = "2015-01-01") -> DataFrame:
    """Recency, frequency and monetary value of each customer's purchases."""
    as_of_col = F.lit(as_of).cast("date")
    return (
        with_order_date(lines)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("odate").alias("last_order_date"),
            F.count_distinct("order_id").alias("frequency"),
            _sum0("sales", "monetary"),
        )
        .select(
            "customer_id",
            "last_order_date",
            F.datediff(as_of_col, "last_order_date").cast("int").alias("recency_days"),
            "frequency",
            "monetary",
        )
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers per first-order month, and how many of them buy in each later month."""
    months = (
        with_order_date(lines)
        .select("customer_id", (F.year("odate") * 12 + F.month("odate") - 1).alias("m"))
        .where(F.col("customer_id").isNotNull() & F.col("m").isNotNull())
        .distinct()
    )
    # One row per customer and active month: a customer spans at most the
    # months of the calendar, so the per-customer window stays small.
    first = months.withColumn("cohort", F.min("m").over(Window.partitionBy("customer_id")))
    active = (
        first.groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since"))
        .agg(F.count(_one()).alias("active_customers"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort")
    )
    label = F.format_string(
        "%04d-%02d",
        F.floor(F.col("cohort") / 12).cast("int"),
        (F.pmod(F.col("cohort"), F.lit(12)) + 1).cast("int"),
    )
    return active.select(
        label.alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        size.alias("cohort_size"),
        "active_customers",
    )


def running_daily_sales(lines: DataFrame) -> DataFrame:
    """Sales per order day with the running total since January 1 of its year."""
    daily = (
        with_order_date(lines)
        .where(F.col("odate").isNotNull())
        .groupBy(F.col("odate").alias("order_date"))
        .agg(F.count(_one()).alias("line_count"), _sum0("sales", "day_sales"))
    )
    ytd = Window.partitionBy(F.year("order_date")).orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("ytd_sales", F.sum("day_sales").over(ytd))


def yoy_growth_by_region(lines: DataFrame) -> DataFrame:
    """Each region's yearly sales against the year before."""
    yearly = (
        with_order_date(lines)
        .where(F.col("odate").isNotNull())
        .groupBy("region", F.year("odate").alias("year"))
        .agg(_sum0("sales", "sales_total"))
    )
    prev = F.lag(F.struct("year", "sales_total")).over(
        Window.partitionBy("region").orderBy("year")
    )
    return (
        yearly.withColumn("_prev", prev)
        .withColumn(
            "prev_sales",
            F.when(F.col("_prev.year") == F.col("year") - 1, F.col("_prev.sales_total")),
        )
        .select(
            "region",
            "year",
            "sales_total",
            "prev_sales",
            F.when(
                F.col("prev_sales") != 0,
                (F.col("sales_total") - F.col("prev_sales")) / F.col("prev_sales"),
            ).alias("growth"),
        )
    )


def discount_band(c: str = "discount"):
    """'none' at 0, 'low' up to 0.2, 'mid' up to 0.4, 'high' above (NaN too), 'unknown' for NULL."""
    d = F.col(c)
    return (
        F.when(d.isNull(), "unknown")
        .when(F.isnan(d) | (d > 0.4), "high")
        .when(d > 0.2, "mid")
        .when(d > 0, "low")
        .otherwise("none")
    )


def discount_band_profit(lines: DataFrame) -> DataFrame:
    """Sales, profit and loss-making lines per discount band."""
    return (
        lines.groupBy(discount_band().alias("band"))
        .agg(
            F.count(_one()).alias("line_count"),
            F.sum("sales").alias("sales_total"),
            F.sum("profit").alias("profit_total"),
            F.count(F.when(F.col("profit") < 0, _one())).alias("loss_lines"),
        )
    )


def shipping_cost_by_mode(lines: DataFrame) -> DataFrame:
    """Shipping cost against sales per ship mode and order priority."""
    return (
        lines.groupBy("ship_mode", "order_priority")
        .agg(
            F.count(_one()).alias("line_count"),
            F.sum("shipping_cost").alias("shipping_total"),
            F.sum("sales").alias("sales_total"),
        )
        .withColumn("shipping_share", _ratio("shipping_total", "sales_total"))
    )


def order_summary(lines: DataFrame) -> DataFrame:
    """One row per order: customer, date, size and value."""
    return (
        with_order_date(lines)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("odate").alias("order_date"),
            F.count(_one()).alias("line_count"),
            F.count_distinct("product_id").alias("product_count"),
            _sum0("quantity", "quantity_total", "bigint"),
            _sum0("sales", "sales_total"),
            _sum0("profit", "profit_total"),
        )
    )


def weekend_sales(lines: DataFrame) -> DataFrame:
    """Weekend against weekday sales per order year."""
    return (
        with_order_date(lines)
        .where(F.col("odate").isNotNull())
        .groupBy(F.year("odate").alias("year"), is_weekend("odate").alias("is_weekend"))
        .agg(F.count(_one()).alias("line_count"), _sum0("sales", "sales_total"))
    )


def segment_mix_by_country(lines: DataFrame) -> DataFrame:
    """Per country, how customers and sales split across segments."""
    mix = lines.groupBy("country", "segment").agg(
        F.count_distinct("customer_id").alias("customer_count"), _sum0("sales", "sales_total")
    )
    country_total = F.sum("sales_total").over(Window.partitionBy("country"))
    return mix.withColumn(
        "sales_share", F.when(country_total != 0, F.col("sales_total") / country_total)
    )


def loss_making_products(lines: DataFrame) -> DataFrame:
    """Products whose total profit is negative."""
    return (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(_one()).alias("line_count"),
            _sum0("sales", "sales_total"),
            F.sum("profit").alias("profit_total"),
        )
        .where(F.col("profit_total") < 0)
    )


def category_share_by_year(lines: DataFrame) -> DataFrame:
    """Each category's share of its order year's sales."""
    per = (
        with_order_date(lines)
        .where(F.col("odate").isNotNull())
        .groupBy(F.year("odate").alias("year"), "category")
        .agg(_sum0("sales", "sales_total"))
    )
    year_total = F.sum("sales_total").over(Window.partitionBy("year"))
    return per.withColumn(
        "year_share", F.when(year_total != 0, F.col("sales_total") / year_total)
    )


def basket_size_histogram(lines: DataFrame) -> DataFrame:
    """How many orders have one line, two lines and so on."""
    return (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(_one()).alias("basket_size"))
        .groupBy("basket_size")
        .agg(F.count(_one()).alias("order_count"))
    )


def calendar_days(spark, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included (column ``date``)."""
    if str(start) > str(end):
        raise ValueError(f"calendar start {start} is after its end {end}")
    return spark.range(1).select(
        F.explode(
            F.sequence(
                F.lit(str(start)).cast("date"),
                F.lit(str(end)).cast("date"),
                F.expr("INTERVAL 1 DAY"),
            )
        ).alias("date")
    )


def daily_sales_calendar(
    lines: DataFrame, start: dt.date | str = "2011-01-01", end: dt.date | str = "2014-12-31"
) -> DataFrame:
    """Lines and sales for every day of a range, days without orders as zero."""
    days = calendar_days(lines.sparkSession, start, end)
    lo, hi = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    daily = (
        with_order_date(lines)
        .where(F.col("odate").between(lo, hi))
        .groupBy(F.col("odate").alias("date"))
        .agg(F.count(_one()).alias("n"), F.sum("sales").alias("s"))
    )
    return days.join(daily, "date", "left").select(
        "date",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("s", F.lit(0.0)).alias("sales_total"),
    )


def customer_first_orders(lines: DataFrame) -> DataFrame:
    """Each customer's first order, and the days until its next later order date."""
    per_day = (
        with_order_date(lines)
        .where(F.col("customer_id").isNotNull() & F.col("odate").isNotNull())
        .groupBy("customer_id", "odate")
        .agg(F.min("order_id").alias("first_id"))
    )
    # One row per customer and order day, so a customer's window is bounded
    # by the days of the calendar, not by its line count.
    w = Window.partitionBy("customer_id").orderBy("odate")
    return (
        per_day.withColumn("_rn", F.row_number().over(w))
        .withColumn("_next", F.lead("odate").over(w))
        .where(F.col("_rn") == 1)
        .select(
            "customer_id",
            F.col("odate").alias("first_order_date"),
            F.col("first_id").alias("first_order_id"),
            F.datediff("_next", "odate").cast("int").alias("days_to_second_order"),
        )
    )


def pareto_products(lines: DataFrame, share: float = 0.8) -> DataFrame:
    """The best-selling products that together reach ``share`` of all sales.

    Products are ranked and summed cumulatively with range partitions (see
    :func:`running_sum`), never in a single task; the grand total comes from
    the same per-partition totals.  A product is kept while the share before
    it is still below ``share``, which keeps exactly the ranks up to the
    first one that reaches it: products come in falling order of sales, so
    once reached the cumulative share stays at or above ``share`` (for
    ``share`` up to 1).
    """
    per = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(_sum0("sales", "sales_total"))
    )
    ranked = running_sum(
        per,
        [F.col("sales_total").desc(), F.col("product_id").asc()],
        "sales_total",
        "_cum",
        total="_total",
    )
    before = F.try_divide(F.col("_cum") - F.col("sales_total"), F.col("_total"))
    return ranked.where((F.col("_total") == 0) | (before < share)).select(
        F.col("row_number").cast("int").alias("rank"),
        "product_id",
        "sales_total",
        F.when(F.col("_total") != 0, F.col("_cum") / F.col("_total")).alias("cumulative_share"),
    )


def median_order_value(lines: DataFrame) -> DataFrame:
    """The exact median order value per market.

    Orders are numbered globally in (market, value) order with range
    partitions; each market's middle positions then follow from its count
    and first position.  No market's orders are ever gathered in one task,
    unlike an exact ``percentile`` aggregate, which buffers a whole group.
    """
    orders = (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("sales").alias("value"), F.min("market").alias("market"))
        .where(F.col("value").isNotNull())
    )
    numbered = number_rows(
        orders, [F.col("market").asc_nulls_last(), F.col("value").asc()], "_pos"
    )
    bounds = numbered.groupBy("market").agg(
        F.count(_one()).alias("order_count"), F.min("_pos").alias("_first")
    )
    mids = bounds.select(
        "market",
        "order_count",
        F.explode(
            F.array_distinct(
                F.array(
                    F.col("_first") + F.floor((F.col("order_count") - 1) / 2),
                    F.col("_first") + F.floor(F.col("order_count") / 2),
                )
            )
        ).alias("_pos"),
    )
    # Positions are unique across the table, so the middle rows are found by
    # position alone; there are at most two per market.
    return (
        mids.join(numbered.select("_pos", "value"), "_pos")
        .groupBy("market", "order_count")
        .agg(F.avg("value").alias("median_order_value"))
    )


def product_pair_counts(lines: DataFrame, min_orders: int = 3, block_products: int = 256) -> DataFrame:
    """Pairs of products bought in the same order at least ``min_orders`` times.

    A pair can reach ``min_orders`` only if each product does, so products in
    fewer orders are dropped first (the a-priori rule).  Every order's products are
    dealt into blocks of about ``block_products``, and each pair of blocks meets in a
    join key of its own, so an order with thousands of products is spread over many
    tasks; an order of usual size is a single block.  Counts are summed before they
    are shuffled.
    """
    baskets = (
        lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )
    frequent = (
        baskets.groupBy("product_id")
        .agg(F.count(_one()).alias("_n"))
        .where(F.col("_n") >= min_orders)
        .select("product_id")
    )
    kept = baskets.join(frequent, "product_id", "left_semi")
    blocks = kept.groupBy("order_id").agg(
        (F.floor((F.count(_one()) - 1) / block_products) + 1).cast("int").alias("_blocks")
    )
    dealt = kept.join(blocks, "order_id").withColumn(
        "_own", F.pmod(F.xxhash64("product_id"), F.col("_blocks")).cast("int")
    )
    every = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    a = dealt.select("order_id", F.col("product_id").alias("product_a"),
                     F.col("_own").alias("_i"), every.alias("_j"))
    b = dealt.select("order_id", F.col("product_id").alias("product_b"),
                     every.alias("_i"), F.col("_own").alias("_j"))
    found = (
        a.join(b, ["order_id", "_i", "_j"])
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(_one()).alias("order_count"))
    )
    return found.where(F.col("order_count") >= min_orders).select(
        "product_a", "product_b", F.col("order_count").cast("bigint").alias("order_count")
    )
