"""Streaming aggregates over landing files as they arrive.

- Daily sales keep their running totals in Spark's state store (one small
  row per order date) and publish the complete table after each trigger.
- Hourly counts store each micro-batch's partial counts per (hour, file);
  the report rolls them up, so a file that lands days late still counts in
  its sending hour and a distinct-file count stays exact.
- Event-time windows use a one-hour watermark: rows later than that are
  dropped; open windows are kept up to date as rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from salesmart.functions import order_date, parse_timestamp
from salesmart.sources.lake import read_if_exists, write_lake_table
from salesmart.streaming.source import EpochTable, landing_stream, run_available


def _one():
    return F.lit(1)


def streaming_daily_sales(
    spark: SparkSession, landing_path: str, checkpoint: str, output_path: str
) -> DataFrame:
    """Update running lines and sales per order date with what has landed; return the totals.

    The aggregation state (one row per order date) lives in the checkpoint,
    so a restart resumes the totals without counting any file twice.  Each
    trigger writes the complete, small result table as a new lake version.
    """
    stream = landing_stream(spark, landing_path).select(
        order_date("order_date").alias("order_date"), "sales"
    )
    totals = stream.groupBy("order_date").agg(
        F.count(_one()).alias("line_count"), F.sum("sales").alias("_sales")
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        write_lake_table(
            batch.select(
                "order_date",
                "line_count",
                F.coalesce("_sales", F.lit(0.0)).alias("sales_total"),
            ),
            output_path,
        )

    run_available(totals, checkpoint, publish, output_mode="complete")
    return daily_sales_result(spark, output_path)


DAILY_SCHEMA = StructType(
    [
        StructField("order_date", DateType()),
        StructField("line_count", LongType()),
        StructField("sales_total", DoubleType()),
    ]
)


def daily_sales_result(spark: SparkSession, output_path: str) -> DataFrame:
    found = read_if_exists(spark, output_path)
    return found if found is not None else spark.createDataFrame([], DAILY_SCHEMA)


HOURLY_PARTIALS = StructType(
    [
        StructField("event_hour", TimestampType()),
        StructField("file_name", StringType()),
        StructField("rows", LongType()),
    ]
)


def streaming_hourly_counts(
    spark: SparkSession, landing_path: str, checkpoint: str, partials_path: str
) -> DataFrame:
    """Count files and rows per sending hour as files land; return the current counts."""
    stream = landing_stream(spark, landing_path).select(
        F.date_trunc("hour", parse_timestamp("event_time")).alias("event_hour"), "file_name"
    )
    table = EpochTable(partials_path)

    def store(batch: DataFrame, epoch: int) -> None:
        table.write(
            batch.groupBy("event_hour", "file_name").agg(F.count(_one()).alias("rows")), epoch
        )

    run_available(stream, checkpoint, store)
    return hourly_counts_result(spark, partials_path)


def hourly_counts_result(spark: SparkSession, partials_path: str) -> DataFrame:
    partials = EpochTable(partials_path).read(spark, HOURLY_PARTIALS)
    return (
        partials.where(F.col("event_hour").isNotNull())
        .groupBy("event_hour")
        .agg(
            F.count_distinct("file_name").alias("file_count"),
            F.sum("rows").cast("bigint").alias("row_count"),
        )
    )


WINDOW_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("row_count", LongType()),
    ]
)


def event_time_window_counts(
    spark: SparkSession,
    landing_path: str,
    checkpoint: str,
    output_path: str,
    window: str = "10 minutes",
    watermark: str = "1 hour",
) -> DataFrame:
    """Rows per event-time window; rows later than the watermark are dropped.

    The aggregation runs in update mode: each trigger stores the windows it
    changed, with their running counts, and the state forgets windows the
    watermark has passed, so a row arriving more than ``watermark`` behind
    the latest event time is dropped.  Returns every window counted so far,
    including windows still open.
    """
    stream = (
        landing_stream(spark, landing_path)
        .select(parse_timestamp("event_time").alias("event_ts"))
        .where(F.col("event_ts").isNotNull())
        .withWatermark("event_ts", watermark)
        .groupBy(F.window("event_ts", window).alias("w"))
        .agg(F.count(_one()).alias("row_count"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "row_count",
        )
    )
    table = EpochTable(output_path)
    run_available(stream, checkpoint, table.write, output_mode="update")
    return window_counts_result(spark, output_path)


def window_counts_result(spark: SparkSession, output_path: str) -> DataFrame:
    """The latest count of every window: counts only grow, so the largest."""
    return (
        EpochTable(output_path)
        .read(spark, WINDOW_SCHEMA)
        .groupBy("window_start", "window_end")
        .agg(F.max("row_count").alias("row_count"))
    )
