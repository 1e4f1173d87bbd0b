"""Text columns: header names and category codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: What is trimmed from header names: ASCII white space, no-break space, byte-order mark.
NAME_SPACE = " \t\n\x0b\x0c\r\u00a0\ufeff"


def normalize_name(name: str) -> str:
    """Map one header name to its column name: trimmed, lower-cased, '.' as '_'.

    Surrounding white space is :data:`NAME_SPACE`, which includes the byte-order
    mark that some programs write at the start of a file.
    """
    return name.strip(NAME_SPACE).lower().replace(".", "_")


def normalize_name_col(c: Column) -> Column:
    """Column form of :func:`normalize_name`, for header texts held in a table.

    Trims the same characters.
    """
    trimmed = F.trim(c, F.lit(NAME_SPACE))
    return F.replace(F.lower(trimmed), F.lit("."), F.lit("_"))


def category_code(c: Column | str) -> Column:
    """Replace every space of a category with '_', without trimming or case change."""
    c = F.col(c) if isinstance(c, str) else c
    return F.replace(c, F.lit(" "), F.lit("_"))
