"""The raw tables of a load, stored as one Parquet file or folder per table.

``order_lines`` holds the landing rows bound by header name, plus the landing
file each row came from; ``landing_files`` lists the landing folder;
``seen_files`` and ``loaded_batches`` are the ledgers of earlier ingest and
publish runs; the ``known_*`` tables are dimensions stored by earlier loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "order_lines",
    "landing_files",
    "seen_files",
    "loaded_batches",
    "known_customers",
    "known_products",
    "known_orders",
    "known_locations",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table; Catalyst prunes its columns at the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")
