"""Row-level operators shared by the jobs: counts, distinct rows, previews,
NULL-safe anti-joins, numeric filling, batches, samples and load stamps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from salesmart.functions import order_date
from salesmart.functions.ordering import min_tuple, sort_keys, unpack
from salesmart.operators.numbering import number_rows


def null_safe_anti_join(left: DataFrame, right_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key tuple is absent from ``right_keys``, NULL equal to NULL.

    The NULL-safe equality is still an equi-join, so Spark hashes or sorts
    on the keys (or broadcasts ``right_keys`` when it measures it small).
    """
    renamed = right_keys.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    cond = reduce(
        lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    )
    return left.join(renamed, cond, "left_anti")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, repeated rows counted each time."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def distinct_rows(
    df: DataFrame, columns: Sequence[str] = ("customer_id", "customer_name", "segment")
) -> DataFrame:
    """Distinct combinations of ``columns``; values compare exactly, NULL equal to NULL."""
    return df.select(*columns).distinct()


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (every column, NULL last, by default).

    Planned as a top-n: each partition keeps its own first ``n`` rows.
    """
    cols = list(order_by) if order_by is not None else df.columns
    return df.orderBy(*sort_keys(cols)).limit(n)


def coerce_numeric(
    df: DataFrame,
    columns: Sequence[str] = ("sales", "quantity", "profit", "discount", "shipping_cost"),
    fill: float = 0,
) -> DataFrame:
    """Fill NULL (and NaN, in floating columns) measures with ``fill``.

    Absent columns are skipped; every other value, negatives included,
    passes unchanged.  Applying it twice equals applying it once.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        if name in columns:
            c = F.col(name)
            if isinstance(types[name], (DoubleType, FloatType)):
                c = F.when(c.isNull() | F.isnan(c), F.lit(float(fill))).otherwise(c)
            else:
                c = F.coalesce(c, F.lit(fill).cast(types[name]))
            out.append(c.cast(types[name]).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def assign_batches(df: DataFrame, size: int = 200, name: str = "batch_no") -> DataFrame:
    """Number rows into consecutive batches of ``size`` in a defined order.

    Rows are ranked by order date, then by every column in table order, NULL
    last, and batch = ceil(rank / size).  Ranks are global but computed with
    range partitions (see :func:`number_rows`), never in one task.
    """
    if size < 1:
        raise ValueError("batch size must be at least 1")
    # The parsed date is a column of its own, so the sort compares values
    # instead of parsing the text again on every comparison.
    keyed = df.withColumn("__order_day", order_date("order_date"))
    order = [F.col("__order_day").asc_nulls_last(), *sort_keys(df.columns)]
    numbered = number_rows(keyed, order, "_rank")
    return numbered.select(
        *df.columns,
        (F.floor((F.col("_rank") - 1) / F.lit(size)) + 1).cast("bigint").alias(name),
    )


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (Bernoulli sample).

    The same input, partitioning and seed give the same rows.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def stamp_load_time(df: DataFrame, at: dt.datetime | str | None = None) -> DataFrame:
    """Add ``load_time``: ``at`` (default: the query's start) truncated to the second."""
    moment = F.current_timestamp() if at is None else F.lit(str(at)).cast("timestamp")
    return df.withColumn("load_time", F.date_trunc("second", moment))


class MissingColumns(ValueError):
    """Required columns are absent from an input."""


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return ``df`` unchanged if it has every required column; otherwise raise,
    naming all missing ones, before anything is computed or written.
    Extra columns are allowed."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumns(f"missing required columns: {', '.join(missing)}")
    return df


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One whole row per key: the lowest by ``order_by`` (NULL last), then by
    the remaining columns, so the pick never depends on partitioning.

    NULL keys form one group.  A ``min`` over a struct is reduced partially
    before the shuffle, so a key with a third of all rows is settled on the
    map side rather than in one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ranked = list(order_by) + rest
    return (
        df.groupBy(*keys)
        .agg(min_tuple(ranked, "_pick"))
        .select(*keys, *unpack("_pick", ranked))
        .select(*df.columns)
    )
