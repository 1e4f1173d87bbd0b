"""Queries over the built star: reports through the star join, and its integrity.

The fact is first reduced to one row per distinct combination of its
dimension keys, so each join moves one row per combination instead of one
per line; the dimensions then join on their keys (NULL equal to NULL for
the location's parts).  Each dimension holds one row per key, so the joins
neither lose nor repeat fact rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans import star


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"_d_{k}"]) for k in keys])


def _dim(df: DataFrame, keys: list[str], attrs: list[str]) -> DataFrame:
    return df.select(*[F.col(k).alias(f"_d_{k}") for k in keys], *attrs)


def star_sales_by_region_category(
    fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame, dim_location: DataFrame
) -> DataFrame:
    """Lines and sales per order year, quarter, region and category, taking
    region and category from the location and product dimensions."""
    reduced = fact.groupBy("date_key", "product_id", "city", "state", "country").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("sales_amount").alias("_sales")
    )
    dates = _dim(dim_date, ["date_key"], ["year", "quarter"])
    products = _dim(dim_product, ["product_id"], ["category"])
    places = _dim(dim_location, ["city", "state", "country"], ["region"])
    joined = (
        reduced.join(dates, reduced["date_key"] == dates["_d_date_key"], "left")
        .join(products, _null_safe(reduced, products, ["product_id"]), "left")
        .join(places, _null_safe(reduced, places, ["city", "state", "country"]), "left")
    )
    return joined.groupBy("year", "quarter", "region", "category").agg(
        F.sum("_lines").alias("line_count"), F.sum("_sales").alias("sales_total")
    )


# Fact key columns of each dimension, and the dimension's own key columns.
STAR_KEYS = {
    "dim_customer": ["customer_id"],
    "dim_product": ["product_id"],
    "dim_order": ["order_id"],
    "dim_location": ["city", "state", "country"],
    "dim_date": ["date_key"],
}


def star_integrity(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: fact rows, fact rows whose key has no member, distinct
    such keys, and dimension keys held by more than one row.

    A sound star has no unresolved rows (a NULL date key counts as
    unresolved) and no repeated dimension keys.
    """
    parts = []
    for name, keys in STAR_KEYS.items():
        per_key = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        dim = dims[name]
        members = dim.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
        renamed = members.select(*[F.col(k).alias(f"_d_{k}") for k in keys], "_copies")
        if name == "dim_date":
            cond = per_key["date_key"] == renamed["_d_date_key"]
        else:
            cond = _null_safe(per_key, renamed, keys)
        resolved = per_key.join(renamed, cond, "left")
        fact_side = resolved.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("fact_rows"),
            F.coalesce(F.sum(F.when(F.col("_copies").isNull(), F.col("_n"))), F.lit(0))
            .cast("bigint")
            .alias("unresolved_rows"),
            F.count(F.when(F.col("_copies").isNull(), F.lit(1))).alias("unresolved_keys"),
        )
        repeated = members.agg(
            F.count(F.when(F.col("_copies") > 1, F.lit(1))).alias("repeated_keys")
        )
        # Two one-row aggregates, combined by summing their union.
        cols = ["fact_rows", "unresolved_rows", "unresolved_keys", "repeated_keys"]
        both = fact_side.withColumn("repeated_keys", F.lit(0).cast("bigint")).unionByName(
            repeated.select(*[F.lit(0).cast("bigint").alias(c) for c in cols[:3]], "repeated_keys")
        )
        parts.append(
            both.agg(*[F.sum(c).cast("bigint").alias(c) for c in cols]).select(
                F.lit(name).alias("dimension"), *cols
            )
        )
    return reduce(DataFrame.unionByName, parts)


def stored_attribute_drift(
    lines: DataFrame, stored: dict[str, DataFrame], dims=None
) -> DataFrame:
    """Keys whose stored dimension row disagrees with what this load's lines give.

    The merge keeps the stored row, so these are the keys where the
    warehouse goes on showing older attributes.  Per dimension: the key's
    parts, the stored and the load's attribute values (as text, in
    attribute order) and the key's line count.  Lines are reduced to one
    row per key before any join.
    """
    dims = dims or star.DIMENSIONS
    parts = []
    for name, dim in dims.items():
        keys, attrs = list(dim.keys), list(dim.attributes)
        incoming = star.build_dimension(lines, dim).select(*keys, *attrs)
        kept = star.settle_stored(stored[name].select(*dim.columns), dim).select(
            *[F.col(k).alias(f"_d_{k}") for k in keys], *[F.col(a).alias(f"_s_{a}") for a in attrs]
        )
        counts = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("line_count"))
        counts = counts.select(*[F.col(k).alias(f"_c_{k}") for k in keys], "line_count")
        same = reduce(lambda a, b: a & b, [F.col(a).eqNullSafe(F.col(f"_s_{a}")) for a in attrs])
        joined = incoming.join(kept, _null_safe(incoming, kept, keys)).where(~same)
        joined = joined.join(
            counts,
            reduce(lambda a, b: a & b, [joined[k].eqNullSafe(counts[f"_c_{k}"]) for k in keys]),
        )
        parts.append(
            joined.select(
                F.lit(name).alias("dimension"),
                F.array(*[F.col(k).cast("string") for k in keys]).alias("key_parts"),
                F.array(*[F.col(f"_s_{a}").cast("string") for a in attrs]).alias("stored_values"),
                F.array(*[F.col(a).cast("string") for a in attrs]).alias("load_values"),
                "line_count",
            )
        )
    return reduce(DataFrame.unionByName, parts)


#: What the wide table takes from each dimension.  Joined in this order: those with many
#: members and short attributes first, so that lines are still narrow when they move.
WIDE_ATTRIBUTES = {
    "dim_order": ["order_priority", "ship_mode"],
    "dim_customer": ["customer_name", "segment"],
    "dim_product": ["product_name", "category", "sub_category"],
    "dim_location": ["region"],
    "dim_date": ["year", "quarter", "month", "is_weekend"],
}
WIDE_COLUMNS = [
    "order_id", "order_priority", "ship_mode", "customer_id", "customer_name", "segment",
    "product_id", "product_name", "category", "sub_category", "city", "state", "country", "region",
    "date_key", "year", "quarter", "month", "is_weekend", "sales_amount", "quantity",
    "profit_amount", "discount_rate", "shipping_cost",
]


def sales_wide_table(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every fact row with the attributes of its five dimension members, for reporting tools.

    A dimension has one row per key, NULL included, so no line is lost or repeated.  A line
    outside the calendar has no date attributes.  Spark broadcasts dimensions it
    measures as small and splits the tasks of hot keys of the others.
    """
    wide = fact
    for name, attributes in WIDE_ATTRIBUTES.items():
        keys = STAR_KEYS[name]
        members = _dim(dims[name], keys, attributes)
        wide = wide.join(members, _null_safe(wide, members, keys), "left")
    return wide.select(*WIDE_COLUMNS)
