"""All subtotals of sales over the time, place and product hierarchies in one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import order_date

HIERARCHIES = {
    "time_depth": ("year", "quarter"),
    "place_depth": ("market", "country"),
    "product_depth": ("category", "sub_category"),
}

#: Lines whose subtotals one task holds at a time; more lines than this per task add tasks.
LINES_PER_TASK = 100_000


def sales_cube(lines: DataFrame) -> DataFrame:
    """Lines, sales and distinct customers for all 27 combinations of hierarchy depths.

    At depth 0 a hierarchy has no column, at 1 its first, at 2 both; a NULL there is a
    subtotal, told from a NULL value by the depth.  Lines are first reduced to one row
    per customer and finest group.  The hierarchies are then rolled up one after another,
    and the rows are reduced again each time, so a line is never copied 27 times.  As a
    customer has one row in each group, counting rows counts customers, exactly.  All rows
    of a customer are dealt to one task first, so only finished subtotals move after that.
    """
    tasks = max(
        int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")),
        lines.count() // LINES_PER_TASK + 1,
    )
    day = order_date("order_date")
    columns = [c for pair in HIERARCHIES.values() for c in pair]
    rows = (
        lines.withColumn("_day", day)
        .withColumn("year", F.year("_day"))
        .withColumn("quarter", F.quarter("_day"))
        .groupBy(*columns, "customer_id")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("sales").alias("sales"))
        .repartition(tasks, "customer_id")
    )
    totals = [F.sum("line_count").alias("line_count"), F.sum("sales").alias("sales")]
    depths: list[str] = []
    for depth, (first, second) in HIERARCHIES.items():
        others = [c for c in rows.columns if c not in (first, second)]
        rows = rows.select(*others, F.inline(_levels(rows, depth, first, second)))
        depths.append(depth)
        rows = rows.groupBy(*depths, *columns, "customer_id").agg(*totals)
    return rows.groupBy(*depths, *columns).agg(
        F.sum("line_count").alias("line_count"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"),
        F.count("customer_id").alias("customer_count"),
    )


def _levels(rows: DataFrame, depth: str, first: str, second: str) -> Column:
    """A row's places at depths 0, 1 and 2 of one hierarchy."""
    empty = {c: F.lit(None).cast(rows.schema[c].dataType) for c in (first, second)}
    return F.array(*[
        F.struct(
            F.lit(n).alias(depth),
            (F.col(first) if n > 0 else empty[first]).alias(first),
            (F.col(second) if n > 1 else empty[second]).alias(second),
        )
        for n in range(3)
    ])
