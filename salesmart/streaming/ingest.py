"""Incremental ingest: add to bronze only the rows of files not yet committed.

Files committed by an earlier ingest (the ``seen_files`` ledger) are left
out by a stream-static anti-join; files this job has taken are recorded in
its checkpoint and, for readers, in a committed-files table beside bronze.  Over any sequence of runs and restarts, the rows added
equal one full ingest of the files not in the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from salesmart.plans.bronze import to_bronze
from salesmart.schema import BRONZE_SCHEMA
from salesmart.streaming.source import EpochTable, landing_stream, run_available


def incremental_ingest(
    spark: SparkSession,
    landing_path: str,
    seen_files: DataFrame,
    bronze_path: str,
    checkpoint: str,
) -> DataFrame:
    """Run once over what has landed; return the bronze rows this run added."""
    committed = seen_files.select("file_name").distinct()
    stream = to_bronze(
        landing_stream(spark, landing_path).join(committed, "file_name", "left_anti")
    )
    table = EpochTable(bronze_path)
    ledger = EpochTable(committed_path(bronze_path))

    def commit(batch: DataFrame, epoch: int) -> None:
        # Written twice (rows, then their files): read the new files once.
        batch.persist()
        table.write(batch, epoch)
        # The files this batch added, in the shape of the seen-files ledger.
        ledger.write(
            batch.select("file_name")
            .distinct()
            .select(
                "file_name",
                F.date_trunc("second", F.current_timestamp()).alias("committed_at"),
                F.lit(epoch).cast("bigint").alias("run_id"),
            ),
            epoch,
        )
        batch.unpersist()

    epochs = run_available(stream, checkpoint, commit)
    if not epochs:
        return spark.createDataFrame([], BRONZE_SCHEMA)
    full = spark.read.option("basePath", table.path).parquet(table.path)
    return full.where(F.col("epoch").isin(epochs)).select(*BRONZE_SCHEMA.fieldNames())


COMMITTED_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("committed_at", TimestampType()),
        StructField("run_id", LongType()),
    ]
)


def committed_path(bronze_path: str) -> str:
    return f"{bronze_path.rstrip('/')}_committed_files"


def committed_files(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Files incremental ingest has committed: file, commit time, micro-batch."""
    return EpochTable(committed_path(bronze_path)).read(spark, COMMITTED_SCHEMA)


def incremental_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Everything incremental ingest has added so far."""
    return EpochTable(bronze_path).read(spark, BRONZE_SCHEMA)
