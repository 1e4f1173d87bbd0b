"""Picking the lowest tuple of a group, with NULL after any value.

Spark orders NULL first inside a struct, so each field is preceded by its
NULL flag (false sorts before true).  ``min`` over that struct is a regular
aggregate: Spark computes it partially on each side of the shuffle, so a key
with many rows never meets in one place before it is reduced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nulls_last_struct(cols: Sequence[str]) -> Column:
    fields = []
    for i, name in enumerate(cols):
        fields.append(F.col(name).isNull().alias(f"n{i}"))
        fields.append(F.col(name).alias(name))
    return F.struct(*fields)


def min_tuple(cols: Sequence[str], alias: str) -> Column:
    """Aggregate: the lowest ``cols`` tuple, compared column by column, NULL last."""
    return F.min(nulls_last_struct(cols)).alias(alias)


def unpack(alias: str, cols: Sequence[str]) -> list[Column]:
    """Columns of a tuple picked by :func:`min_tuple`."""
    return [F.col(f"{alias}.{name}").alias(name) for name in cols]


def sort_keys(cols: Sequence[str], descending: Sequence[str] = ()) -> list[Column]:
    """Sort expressions for ``cols``, NULL last, ``descending`` ones high to low."""
    out = []
    for name in cols:
        c = F.col(name)
        out.append(c.desc_nulls_last() if name in descending else c.asc_nulls_last())
    return out
