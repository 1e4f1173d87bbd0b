"""Column functions: built-in Spark expressions only, so they stay in codegen."""

from salesmart.functions.dates import (
    DATE_TEXT_PATTERN,
    date_key,
    is_weekend,
    landed_at,
    order_date,
    parse_timestamp,
    parse_timestamp_ntz,
    seconds_between,
)
from salesmart.functions.ordering import min_tuple, nulls_last_struct, sort_keys, unpack
from salesmart.functions.text import category_code, normalize_name, normalize_name_col

__all__ = [
    "DATE_TEXT_PATTERN",
    "category_code",
    "date_key",
    "is_weekend",
    "landed_at",
    "min_tuple",
    "normalize_name",
    "normalize_name_col",
    "nulls_last_struct",
    "order_date",
    "parse_timestamp",
    "parse_timestamp_ntz",
    "seconds_between",
    "sort_keys",
    "unpack",
]
