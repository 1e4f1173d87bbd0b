"""The gold star schema: a calendar, four dimensions and the sales fact.

A dimension is described by data (its key, its attributes, the columns it
derives), so one builder and one merge serve all four.  Keys are unique in
every result: among a load's lines the lowest attribute tuple wins (NULL
after any value), and in a merge the stored row wins, so stored members and
their ``created_date`` survive every later load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions import (
    category_code,
    date_key,
    landed_at,
    order_date,
    surrogate_key,
)
from salesmart.functions.ordering import min_tuple, unpack
from salesmart.operators.rows import null_safe_anti_join

DEFAULT_CALENDAR = ("2011-01-01", "2015-12-31")


# -- calendar ---------------------------------------------------------------


def calendar_columns(d: Column) -> list[Column]:
    """The ten calendar columns of one date."""
    return [
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).alias("day_of_week"),
        F.weekofyear(d).alias("week_of_year"),
        F.quarter(d).alias("quarter"),
        F.coalesce(F.dayofweek(d).isin(1, 7), F.lit(False)).alias("is_weekend"),
    ]


def dim_date(
    spark: SparkSession,
    start: dt.date | str = DEFAULT_CALENDAR[0],
    end: dt.date | str = DEFAULT_CALENDAR[1],
) -> DataFrame:
    """The calendar from ``start`` to ``end``, both included.

    2011-01-01 is ISO week 52 beside calendar year 2011; day 1 is Sunday.
    """
    if str(start) > str(end):
        raise ValueError(f"calendar start {start} is after its end {end}")
    days = spark.range(1).select(
        F.explode(
            F.sequence(
                F.lit(str(start)).cast("date"),
                F.lit(str(end)).cast("date"),
                F.expr("INTERVAL 1 DAY"),
            )
        ).alias("d")
    )
    return days.select(*calendar_columns(F.col("d")))


def dim_date_covering(lines: DataFrame) -> DataFrame:
    """The calendar over the whole years that the lines' order dates cover.

    The bounds come from one aggregate; the days are then generated from
    that single row, so their number depends on the years covered, not on
    the line count.
    """
    d = order_date("order_date")
    bounds = lines.agg(F.min(d).alias("lo"), F.max(d).alias("hi")).where(
        F.col("lo").isNotNull()
    )
    days = bounds.select(
        F.explode(
            F.sequence(
                F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
                F.make_date(F.year("hi"), F.lit(12), F.lit(31)),
                F.expr("INTERVAL 1 DAY"),
            )
        ).alias("d")
    )
    return days.select(*calendar_columns(F.col("d")))


# -- dimensions --------------------------------------------------------------


@dataclass(frozen=True)
class Dimension:
    """How one dimension is built from order lines and merged with its stored table.

    ``attributes`` are taken from the lines as the lowest tuple per key;
    ``derived`` adds columns computed from them; ``stored_order`` ranks a
    key's stored rows when the stored table repeats a key.
    """

    name: str
    keys: Sequence[str]
    attributes: Sequence[str]
    derived: Callable[[dt.date | str | None], list[Column]] = field(
        default=lambda as_of: []
    )
    stored_order: Sequence[str] = ()
    # Attributes reduced by "lowest non-NULL value" each, rather than as a tuple.
    per_column_min: bool = False
    # A derived key that must tell new members from all others.
    surrogate: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.keys) + list(self.stored_order)


def _as_of(as_of: dt.date | str | None) -> Column:
    return F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")


CUSTOMER = Dimension(
    name="dim_customer",
    keys=["customer_id"],
    attributes=["customer_name", "segment"],
    derived=lambda as_of: [
        F.lit("Retail").alias("customer_type"),
        _as_of(as_of).alias("created_date"),
    ],
    stored_order=["customer_name", "segment", "customer_type", "created_date"],
)

PRODUCT = Dimension(
    name="dim_product",
    keys=["product_id"],
    attributes=["product_name", "category", "sub_category"],
    derived=lambda as_of: [category_code("category").alias("product_category_code")],
    stored_order=["product_name", "category", "sub_category", "product_category_code"],
)

ORDER = Dimension(
    name="dim_order",
    keys=["order_id"],
    attributes=["order_priority", "ship_mode"],
    derived=lambda as_of: [F.lit("Standard").alias("order_type")],
    stored_order=["order_priority", "ship_mode", "order_type"],
)

LOCATION = Dimension(
    name="dim_location",
    keys=["city", "state", "country"],
    attributes=["region"],
    derived=lambda as_of: [surrogate_key("city", "state", "country").alias("location_key")],
    stored_order=["region", "location_key"],
    per_column_min=True,
    surrogate="location_key",
)

DIMENSIONS = {d.name: d for d in (CUSTOMER, PRODUCT, ORDER, LOCATION)}


def build_dimension(
    lines: DataFrame, dim: Dimension, as_of: dt.date | str | None = None
) -> DataFrame:
    """One row per key of this load's lines (NULL keys form one row).

    ``groupBy`` treats NULL keys as equal, and ``min`` over the NULL-last
    tuple is reduced partially before the shuffle, so a key with a third of
    all rows is settled mostly on the map side.
    """
    if dim.per_column_min:
        aggs = [F.min(a).alias(a) for a in dim.attributes]
        picked = lines.groupBy(*dim.keys).agg(*aggs)
    else:
        picked = (
            lines.groupBy(*dim.keys)
            .agg(min_tuple(dim.attributes, "_best"))
            .select(*dim.keys, *unpack("_best", dim.attributes))
        )
    return picked.select(*dim.keys, *dim.attributes, *dim.derived(as_of)).select(
        *dim.columns
    )


def dim_customer(lines: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    return build_dimension(lines, CUSTOMER, as_of)


def dim_product(lines: DataFrame) -> DataFrame:
    return build_dimension(lines, PRODUCT)


def dim_order(lines: DataFrame) -> DataFrame:
    return build_dimension(lines, ORDER)


def dim_location(lines: DataFrame) -> DataFrame:
    return build_dimension(lines, LOCATION)


def settle_stored(stored: DataFrame, dim: Dimension) -> DataFrame:
    """One stored row per key: the lowest by ``dim.stored_order``, NULL last."""
    return (
        stored.groupBy(*dim.keys)
        .agg(min_tuple(dim.stored_order, "_best"))
        .select(*dim.keys, *unpack("_best", dim.stored_order))
    )


def merge_dimension(
    stored: DataFrame | None,
    lines: DataFrame,
    dim: Dimension,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Merge this load's members into a stored dimension.

    One row per key of either side; a stored key keeps its stored row, a new
    key gets the row :func:`build_dimension` makes; nothing is deleted.
    Keys compare exactly, NULL equal to NULL.  Merging the same lines again
    changes nothing.  A new location whose hashed key is in use stops the job.  ``stored=None`` means a first load.
    """
    if stored is None:
        return build_dimension(lines, dim, as_of)
    kept = settle_stored(stored.select(*dim.columns), dim)
    return kept.unionByName(new_members(kept, lines, dim, as_of))


def new_members(
    stored: DataFrame, lines: DataFrame, dim: Dimension, as_of: dt.date | str | None = None
) -> DataFrame:
    """The members that these lines have and ``stored`` lacks."""
    incoming = build_dimension(lines, dim, as_of)
    added = null_safe_anti_join(incoming, stored.select(*dim.keys), dim.keys)
    return _with_free_keys(added, stored, dim.surrogate) if dim.surrogate else added


def _with_free_keys(added: DataFrame, kept: DataFrame, key: str) -> DataFrame:
    """``added``, which fails to be read if a key of it is stored or occurs twice."""
    taken = kept.select(F.col(key).alias("_taken")).distinct()
    again = F.count(F.lit(1)).over(Window.partitionBy(key)) > 1
    clash = F.raise_error(F.concat(F.lit(f"two members share the {key} "), F.col(key).cast("string")))
    checked = added.join(taken, added[key] == taken["_taken"], "left").withColumn("_again", again)
    free = F.when(F.col("_taken").isNotNull() | F.col("_again"), clash.cast("long")).otherwise(F.col(key))
    return checked.withColumn(key, free).select(*added.columns)


def merge_customers(stored, lines, as_of=None) -> DataFrame:
    return merge_dimension(stored, lines, CUSTOMER, as_of)


def merge_products(stored, lines) -> DataFrame:
    return merge_dimension(stored, lines, PRODUCT)


def merge_orders(stored, lines) -> DataFrame:
    return merge_dimension(stored, lines, ORDER)


def merge_locations(stored, lines) -> DataFrame:
    return merge_dimension(stored, lines, LOCATION)


# -- fact ----------------------------------------------------------------------


def arrival_time(lines: DataFrame) -> Column:
    """When a line landed: its arrival time, or the feed's send time where the
    line carries no arrival time at all."""
    if dict(lines.dtypes).get("arrival_time") == "string":
        return landed_at("arrival_time", "event_time")
    return F.col("arrival_time").cast("timestamp")


def fact_sales(lines: DataFrame) -> DataFrame:
    """Every order line as a fact row: natural keys, date key, measures, lineage.

    A plain projection: no row is filtered or merged, so the fact keeps
    repeated lines, NULL keys and unreadable dates, and Spark runs it as one
    map-only stage.
    """
    if dict(lines.dtypes).get("order_date") == "date":
        d = F.col("order_date")
    else:
        d = order_date("order_date")
    return lines.select(
        "order_id",
        "customer_id",
        "product_id",
        "city",
        "state",
        "country",
        date_key(d).alias("date_key"),
        F.col("sales").cast("double").alias("sales_amount"),
        F.col("quantity").cast("int").alias("quantity"),
        F.col("profit").cast("double").alias("profit_amount"),
        F.col("discount").cast("double").alias("discount_rate"),
        F.col("shipping_cost").cast("double").alias("shipping_cost"),
        F.col("batch_id").cast("bigint").alias("batch_id"),
        arrival_time(lines).alias("arrival_time"),
    )


def sales_by_customer_segment(lines: DataFrame, known_customers: DataFrame) -> DataFrame:
    """Sales by the segment the merged customer dimension gives each line's customer.

    Lines are reduced to one row per customer before the join, so the join
    moves one row per customer, and the walk-in account is no hotter than
    any other.
    """
    per_customer = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("sales").alias("_sales"),
        min_tuple(["customer_name", "segment"], "_own"),
    )
    return _segment_rollup(per_customer, known_customers)


def _segment_rollup(per_customer: DataFrame, known_customers: DataFrame) -> DataFrame:
    stored = settle_stored(known_customers.select(*CUSTOMER.columns), CUSTOMER).select(
        F.col("customer_id").alias("_sid"),
        F.col("segment").alias("_stored_segment"),
        F.lit(True).alias("_matched"),
    )
    joined = per_customer.join(
        stored, per_customer["customer_id"].eqNullSafe(stored["_sid"]), "left"
    )
    segment = F.when(F.col("_matched"), F.col("_stored_segment")).otherwise(
        F.col("_own.segment")
    )
    return joined.groupBy(segment.alias("segment")).agg(
        F.sum("_lines").alias("line_count"), F.sum("_sales").alias("sales_total")
    )
