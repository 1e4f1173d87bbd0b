"""Global row numbers without funnelling every row through one task.

A window with ``orderBy`` and no ``partitionBy`` sorts the whole table in a
single task.  Instead the rows are range-partitioned on the sort keys, sorted
within each partition and written once, each with its partition and its
position there.  Sizes and positions are both read from that one stored
layout, so the numbers do not depend on how Spark plans or repeats a shuffle.
A table with one row per partition turns positions into global offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import stored

_LOW_BITS = 33
_LOW_MASK = (1 << _LOW_BITS) - 1
_TAGS = ("__nr_part", "__nr_pos")
#: Rows sorted by one task; more rows than this per partition add partitions.
ROWS_PER_PARTITION = 4_000_000


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str = "row_number",
    num_partitions: int | None = None,
    within: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, 3 ... in ``order_by`` order across the whole table.

    With ``within``, numbers start again at 1 for every set of values of those
    columns (NULL equals NULL), which ``order_by`` must then begin with; a group
    may span any number of partitions.  ``total`` names a further column for the
    number of rows in the table, or in the row's group.  Rows tied on every sort key get
    consecutive numbers in no set order, so ``order_by`` should break every tie
    that matters to the caller.
    """
    laid_out = _laid_out(df, order_by, num_partitions)
    sizes = laid_out.groupBy("__nr_part", *within).agg(
        F.count(F.lit(1)).alias("__nr_size"), F.min("__nr_pos").alias("__nr_first")
    )
    offsets = sizes.select(
        F.col("__nr_part").alias("__nr_at"),
        *[F.col(c).alias(f"__nr_{n}") for n, c in enumerate(within)],
        (_before("__nr_size", within) - F.col("__nr_first")).alias("__nr_offset"),
        F.sum("__nr_size").over(Window.partitionBy(*within)).alias("__nr_total"),
    )
    same = F.col("__nr_part") == F.col("__nr_at")
    for n, c in enumerate(within):
        same = same & F.col(c).eqNullSafe(F.col(f"__nr_{n}"))
    return laid_out.join(offsets if within else F.broadcast(offsets), same).select(
        *df.columns,
        (F.col("__nr_offset") + F.col("__nr_pos") + 1).alias(name),
        *([F.col("__nr_total").alias(total)] if total else []),
    )


def _laid_out(df: DataFrame, order_by: Sequence[Column], num_partitions: int | None) -> DataFrame:
    """``df`` stored in sort order, every row tagged with its partition and position."""
    parts = num_partitions or max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")),
        df.count() // ROWS_PER_PARTITION + 1,
    )
    placed = F.monotonically_increasing_id()
    tagged = (
        df.repartitionByRange(parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("__nr_mid", placed)
        .select(
            *df.columns,
            F.shiftright("__nr_mid", _LOW_BITS).alias("__nr_part"),
            F.col("__nr_mid").bitwiseAND(F.lit(_LOW_MASK)).alias("__nr_pos"),
        )
    )
    return stored(tagged, "ranges")


def _before(value: str, within: Sequence[str] = ()) -> Column:
    """The sum of ``value`` over the earlier partitions (of the same group)."""
    earlier = Window.partitionBy(*within).orderBy("__nr_part")
    return F.coalesce(
        F.sum(value).over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def running_sum(
    df: DataFrame,
    order_by: Sequence[Column],
    value: str,
    name: str,
    num_partitions: int | None = None,
    total: str | None = None,
) -> DataFrame:
    """Add ``name``, the sum of ``value`` over all rows up to and including this one.

    Same layout as :func:`number_rows`: each range partition sums its own rows,
    and the per-partition totals (one row per partition) give the carry-in.
    Also adds ``row_number``, and with ``total`` the sum over the whole table,
    taken from the same per-partition totals.
    """
    laid_out = _laid_out(df, order_by, num_partitions)
    totals = laid_out.groupBy("__nr_part").agg(
        F.count(F.lit(1)).alias("__nr_size"), F.sum(value).alias("__nr_total")
    )
    extra = [F.sum("__nr_total").over(Window.partitionBy()).alias(total)] if total else []
    carry = totals.select(
        "__nr_part",
        _before("__nr_size").alias("__nr_offset"),
        _before("__nr_total").alias("__nr_carry"),
        *extra,
    )
    within = Window.partitionBy("__nr_part").orderBy("__nr_pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        laid_out.join(F.broadcast(carry), "__nr_part")
        .withColumn("row_number", F.col("__nr_offset") + F.col("__nr_pos") + F.lit(1))
        .withColumn(name, F.col("__nr_carry") + F.sum(value).over(within))
        .drop(*_TAGS, "__nr_offset", "__nr_carry")
    )
