"""Feed-arrival reports: when files were sent, when they landed, how late.

A file's send time is the lowest ``event_time`` of its rows; its landing
time is ``written_at`` in the landing-folder listing.  Times are wall-clock
times without zone, so lags are taken on ``timestamp_ntz`` values and no
daylight-saving shift of the session's zone can enter them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import parse_timestamp_ntz, seconds_between


def _one():
    return F.lit(1)


def file_send_times(lines: DataFrame) -> DataFrame:
    """One row per file that has rows: its send time (``event_time``)."""
    return lines.groupBy("file_name").agg(
        F.min(parse_timestamp_ntz("event_time")).alias("event_time")
    )


def file_lags(lines: DataFrame, landing_files: DataFrame) -> DataFrame:
    sent = file_send_times(lines).where(F.col("event_time").isNotNull())
    landed = landing_files.select(
        "file_name", F.col("written_at").cast("timestamp_ntz").alias("written_at")
    )
    return sent.join(landed, "file_name").withColumn(
        "lag_seconds", seconds_between(F.col("event_time"), F.col("written_at"))
    )


def late_files(lines: DataFrame, landing_files: DataFrame, limit: int = 3600) -> DataFrame:
    """Files that landed more than ``limit`` seconds after they were sent."""
    return file_lags(lines, landing_files).where(F.col("lag_seconds") > limit).select(
        "file_name",
        F.col("event_time").cast("timestamp").alias("event_time"),
        F.col("written_at").cast("timestamp").alias("written_at"),
        "lag_seconds",
    )


def arrival_lag(lines: DataFrame, landing_files: DataFrame, limit: int = 3600) -> DataFrame:
    """Per sending day: files sent, files late and the worst lag."""
    return (
        file_lags(lines, landing_files)
        .groupBy(F.to_date("event_time").alias("event_date"))
        .agg(
            F.count(_one()).alias("file_count"),
            F.count(F.when(F.col("lag_seconds") > limit, _one())).alias("late_file_count"),
            F.max("lag_seconds").alias("max_lag_seconds"),
        )
    )


def batch_arrival_stats(lines: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Per feed batch: files and rows that carried it, first send time, last landing."""
    per_file = (
        lines.where(F.col("batch_id").isNotNull())
        .groupBy("batch_id", "file_name")
        .agg(
            F.count(_one()).alias("_rows"),
            F.min(parse_timestamp_ntz("event_time")).alias("_sent"),
        )
    )
    landed = landing_files.select(
        "file_name", F.col("written_at").cast("timestamp_ntz").alias("_landed")
    )
    return (
        per_file.join(landed, "file_name", "left")
        .groupBy("batch_id")
        .agg(
            F.count(_one()).alias("file_count"),
            F.sum("_rows").alias("row_count"),
            F.min("_sent").cast("timestamp").alias("first_event_time"),
            F.max("_landed").cast("timestamp").alias("last_written_at"),
        )
        .withColumn("resent", F.col("file_count") > 1)
    )
