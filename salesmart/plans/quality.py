"""Data-quality checks over the landing rows and the stored dimensions.

They answer the questions a load raises before the star is built: which
lines repeat, which files were sent twice, which dimension keys carry
conflicting attributes, which keys have no stored member, which dates do
not parse, and how complete each column is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import order_date
from salesmart.functions.keys import row_hashes
from salesmart.operators.rows import null_safe_anti_join
from salesmart.plans.star import DEFAULT_CALENDAR


def _one():
    return F.lit(1)


# Key and attribute columns of each dimension, as the order lines carry them.
DIMENSION_ATTRIBUTES = {
    "customer": (["customer_id"], ["customer_name", "segment"]),
    "product": (["product_id"], ["product_name", "category", "sub_category"]),
    "order": (["order_id"], ["order_priority", "ship_mode"]),
    "location": (["city", "state", "country"], ["region"]),
}


#: Rows of the bitmap that tells which lines may occur more than once, 64 bits each.
BITMAP_ROWS = 1 << 19


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Rows that occur more than once, identical in every column, with their count.

    Grouping whole rows would shuffle the full table, although most rows
    occur once.  First a 96-bit hash of each row (a 64-bit and a 32-bit
    hash) is counted, which shuffles twelve bytes per row.  Hashes that occur
    more than once are marked in a bitmap of fixed size, small enough for every task.
    Only rows with a marked bit are then grouped by every column (NULL equal to NULL), so
    a shared bit can add a candidate but never a wrong result.
    """
    cols = lines.columns
    h1, h2 = row_hashes(*cols)
    place = F.pmod("_h1", F.lit(BITMAP_ROWS))
    bit = F.expr("shiftleft(1L, cast(pmod(_h2, 64) as int))")
    hashed = lines.withColumn("_h1", h1).withColumn("_h2", h2)
    marked = (
        hashed.groupBy("_h1", "_h2")
        .agg(F.count(_one()).alias("_n"))
        .where(F.col("_n") > 1)
        .groupBy(place.alias("_place"))
        .agg(F.bit_or(bit).alias("_bits"))
    )
    return (
        hashed.withColumn("_bit", bit)
        .join(F.broadcast(marked), place == F.col("_place"))
        .where(F.col("_bits").bitwiseAND(F.col("_bit")) != 0)
        .groupBy(*cols)
        .agg(F.count(_one()).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def conflicting_attributes(lines: DataFrame) -> DataFrame:
    """Dimension keys whose lines disagree on the key's attributes.

    Two grouped counts per dimension: first per (key, attributes), then per
    key, so no key's lines are ever gathered in one place.
    """
    parts = []
    for name, (keys, attrs) in DIMENSION_ATTRIBUTES.items():
        variants = lines.groupBy(*keys, *attrs).agg(F.count(_one()).alias("_n"))
        per_key = variants.groupBy(*keys).agg(
            F.count(_one()).alias("variant_count"), F.sum("_n").alias("line_count")
        )
        parts.append(
            per_key.where(F.col("variant_count") >= 2).select(
                F.lit(name).alias("dimension"),
                F.array(*[F.col(k).cast("string") for k in keys]).alias("key_parts"),
                "variant_count",
                F.col("line_count").cast("bigint").alias("line_count"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def orphan_fact_keys(
    lines: DataFrame,
    known_customers: DataFrame,
    known_products: DataFrame,
    known_orders: DataFrame,
    known_locations: DataFrame,
    calendar: tuple[str, str] = DEFAULT_CALENDAR,
) -> DataFrame:
    """Lines whose customer, product, order, location or date has no stored member.

    Lines are first counted per key, so each anti-join moves one row per
    key rather than one per line.
    """
    stored = {
        "customer": known_customers,
        "product": known_products,
        "order": known_orders,
        "location": known_locations,
    }
    parts = []
    for name, (keys, _) in DIMENSION_ATTRIBUTES.items():
        per_key = lines.groupBy(*keys).agg(F.count(_one()).alias("_n"))
        members = stored[name].select(*keys).distinct()
        missing = null_safe_anti_join(per_key, members, keys)
        parts.append(
            missing.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("missing_rows"),
                F.count(_one()).alias("missing_keys"),
            ).select(F.lit(name).alias("dimension"), "missing_rows", "missing_keys")
        )
    lo, hi = (F.lit(x).cast("date") for x in calendar)
    per_text = lines.groupBy("order_date").agg(F.count(_one()).alias("_n"))
    d = order_date("order_date")
    parts.append(
        per_text.where(d.isNull() | ~d.between(lo, hi))
        .agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("missing_rows"),
            F.count(_one()).alias("missing_keys"),
        )
        .select(F.lit("date").alias("dimension"), "missing_rows", "missing_keys")
    )
    return reduce(DataFrame.unionByName, parts)


def calendar_coverage(lines: DataFrame, calendar_years: tuple[int, int] = (2011, 2015)) -> DataFrame:
    """Lines per order year, and whether the default calendar covers that year."""
    year = F.year(order_date("order_date"))
    return (
        lines.groupBy(year.alias("year"))
        .agg(F.count(_one()).alias("line_count"))
        .withColumn(
            "in_calendar",
            F.when(F.col("year").isNotNull(), F.col("year").between(*calendar_years)),
        )
    )


def column_null_counts(lines: DataFrame) -> DataFrame:
    """NULLs per column, in one scan: one conditional count per column, then unpivot."""
    cols = lines.columns
    counts = lines.agg(
        F.count(_one()).alias("_rows"),
        *[F.count(F.when(F.col(c).isNull(), _one())).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(c).alias("column_name"),
                    F.col(f"_n{i}").alias("null_count"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )
    return counts.select(stacked.alias("s"), "_rows").select(
        "s.position", "s.column_name", "s.null_count", F.col("_rows").alias("row_count")
    )


def unparsed_dates(lines: DataFrame) -> DataFrame:
    """The order-date texts that name no real day, with their line counts."""
    return (
        lines.groupBy("order_date")
        .agg(F.count(_one()).alias("row_count"))
        .where(order_date("order_date").isNull())
    )


def segment_drift(lines: DataFrame, known_customers: DataFrame) -> DataFrame:
    """Customers whose lines show a segment their stored rows do not have.

    Lines are counted per (customer, segment) before the join; the stored
    side is one row per customer with its (few) stored segments.
    """
    seen = (
        lines.where(F.col("customer_id").isNotNull() & F.col("segment").isNotNull())
        .groupBy("customer_id", "segment")
        .agg(F.count(_one()).alias("line_count"))
    )
    stored = known_customers.where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id"
    ).agg(F.array_sort(F.collect_set("segment")).alias("stored_segments"))
    return (
        seen.join(stored, "customer_id")
        .where(~F.array_contains("stored_segments", F.col("segment")))
        .select("customer_id", "segment", "stored_segments", "line_count")
    )


# Content of a landing row: everything but where and when the row landed.
def content_columns(lines: DataFrame) -> list[str]:
    return [c for c in lines.columns if c not in ("file_name", "arrival_time")]


def redelivered_files(lines: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Files that repeat the distinct-row content of a file written earlier.

    Each file's content is fingerprinted by its number of distinct rows and
    two order-independent sums of 64-bit and 32-bit row hashes (a set
    hash, NULL positions included), so files are matched by a grouped
    aggregate instead of by comparing every pair of files.  Copies of one file then share a
    fingerprint, and the earliest by (written_at, file_name) is the original.
    """
    content = content_columns(lines)
    h1, h2 = row_hashes(*content)
    rows = lines.select("file_name", h1.alias("_h1"), h2.alias("_h2")).distinct()
    fingerprints = rows.groupBy("file_name").agg(
        F.count(_one()).alias("_distinct"),
        F.sum(F.col("_h1").cast("decimal(38,0)")).alias("_s1"),
        F.sum(F.col("_h2").cast("decimal(38,0)")).alias("_s2"),
    )
    row_count = lines.groupBy("file_name").agg(F.count(_one()).alias("row_count"))
    files = fingerprints.join(row_count, "file_name").join(
        landing_files.select("file_name", "written_at"), "file_name"
    )
    fp = ["_distinct", "_s1", "_s2"]
    first = files.groupBy(*fp).agg(
        F.min(F.struct("written_at", "file_name")).alias("_orig"),
        F.count(_one()).alias("_copies"),
    )
    return (
        files.join(first.where(F.col("_copies") > 1), fp)
        .where(F.col("file_name") != F.col("_orig.file_name"))
        .select(
            "file_name",
            F.col("_orig.file_name").alias("original_file"),
            F.col("written_at").cast("timestamp").alias("written_at"),
            F.col("_orig.written_at").cast("timestamp").alias("original_written_at"),
            "row_count",
        )
    )
