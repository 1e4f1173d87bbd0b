"""What changes over time: each customer's attributes, and sales by month with a forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import order_date
from salesmart.functions.ordering import min_tuple, unpack

STATE = ["customer_name", "segment"]


def customer_history(lines: DataFrame) -> DataFrame:
    """Every customer's name and segment with the days they held, one row per version.

    A day's state is its lines' lowest (name, segment), NULL last; a version lasts until
    the state of a later order date differs, and the last one is open.  Lines without
    customer or readable date are left out.  Lines are reduced to one row per customer and day
    first, so even an account with a third of all lines is ordered by its days only.
    """
    days = (
        lines.withColumn("valid_from", order_date("order_date"))
        .where(F.col("valid_from").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id", "valid_from")
        .agg(min_tuple(STATE, "_state"))
    )
    by_day = Window.partitionBy("customer_id").orderBy("valid_from")
    # The first day has nothing before it, which differs from any state.
    same = F.coalesce(F.lag("_state").over(by_day) == F.col("_state"), F.lit(False))
    versions = days.withColumn("_same", same).where(~F.col("_same"))
    next_from = F.lead("valid_from").over(by_day)
    return versions.select(
        "customer_id", *unpack("_state", STATE), "valid_from",
        F.date_sub(next_from, 1).alias("valid_to"), next_from.isNull().alias("is_current"),
    )


def sales_forecast(lines: DataFrame, first_year: int = 2011, last_year: int = 2014) -> DataFrame:
    """Monthly sales of the year after ``last_year`` per market and sub-category.

    The model has one level per calendar month and one slope per series, fitted by least
    squares to the totals of all months of the years given (months without lines are 0).
    As every calendar month occurs once a year, the best slope is a weighted sum of sales
    with weights that depend on the year alone, and a month's level follows from its
    mean.  Thirteen sums per series thus hold the whole fit, and Spark adds them up in one
    aggregate.
    """
    if last_year <= first_year:
        raise ValueError("a trend needs two years or more")
    years = last_year - first_year + 1
    middle = (first_year + last_year) / 2
    # Months between a year and the middle of the period, and their squares over all months.
    spread = 12 * sum((12 * (y - middle)) ** 2 for y in range(first_year, last_year + 1))
    sales = F.coalesce(F.col("sales"), F.lit(0.0))
    away = 12 * (F.year("_day") - F.lit(middle))
    fitted = (
        lines.withColumn("_day", order_date("order_date"))
        .where(F.year("_day").between(first_year, last_year))
        .groupBy("market", "sub_category")
        .agg(
            (F.sum(sales * away) / spread).alias("_slope"),
            F.array(*[
                F.sum(F.when(F.month("_day") == m, sales).otherwise(0.0)) / years for m in range(1, 13)
            ]).alias("_means"),
        )
    )
    ahead = 12 * (last_year + 1 - middle)
    return fitted.select(
        "market", "sub_category", "_slope", F.posexplode("_means").alias("_month", "_mean")
    ).select(
        "market", "sub_category",
        F.make_date(F.lit(last_year + 1), F.col("_month") + 1, F.lit(1)).alias("month"),
        (F.col("_mean") + ahead * F.col("_slope")).alias("forecast_sales"),
    )
