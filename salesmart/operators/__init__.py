"""Row operators: counting, numbering, deduping, sampling and graph grouping."""

from salesmart.operators.numbering import number_rows, running_sum
from salesmart.operators.rows import (
    assign_batches,
    coerce_numeric,
    dedupe_by_key,
    distinct_rows,
    null_safe_anti_join,
    preview,
    require_columns,
    row_counts,
    sample_rows,
    stamp_load_time,
)

__all__ = [
    "assign_batches",
    "coerce_numeric",
    "dedupe_by_key",
    "distinct_rows",
    "null_safe_anti_join",
    "number_rows",
    "preview",
    "require_columns",
    "row_counts",
    "running_sum",
    "sample_rows",
    "stamp_load_time",
]
