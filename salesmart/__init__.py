"""salesmart: a Spark-native ETL for retail order lines.

Landing CSV files become a typed bronze Parquet table; bronze becomes a star
schema (a calendar, customer, product, location and order dimensions, and a
sales fact); the star is published to a warehouse through any Spark data
source.  Around that pipeline sit data-quality checks, feed-arrival
reports, incremental and streaming ingest, and sales reports over the
order lines.

Every step is a function of DataFrames built from Spark's own expressions,
so Catalyst prunes columns, pushes filters into the Parquet scan and plans
partial aggregation on its own.
"""

from salesmart.session import work_root, new_work_dir

__all__ = ["work_root", "new_work_dir"]
