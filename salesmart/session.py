"""Where jobs keep the tables they write.

Jobs that write (bronze, gold, the warehouse, streaming checkpoints) need a
folder every executor can reach.  On a cluster that is the shared folder the
cluster names in ``spark.checkpoint.dir``; jobs read it from the session.
Only a local-mode session with no such setting gets a private scratch
folder, which is then also registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set, a local-mode session gets a fresh scratch folder; any
    other session fails, since a machine-local folder is not shared.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="salesmart-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Return a new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/salesmart/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a session setting another value for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the work root and return it read back.

    Cuts the lineage for good: a later reader starts from files every executor
    can reach, so an executor lost meanwhile costs nothing computed before.
    """
    path = new_work_dir(df.sparkSession, name)
    # Shuffle files go as soon as the query ends.  Otherwise they stay until Spark's driver
    # happens to collect garbage, and a job of many steps holds those of all steps at once.
    with setting(df.sparkSession, SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Session settings the jobs are designed for at scale.  All are runtime SQL
# settings: adaptive execution re-plans from measured shuffle sizes,
# coalesces small partitions, splits skewed join partitions and broadcasts a
# join side only after measuring it.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def configure_for_scale(spark: SparkSession, input_bytes: int | None = None) -> None:
    """Apply :data:`SCALE_CONF`, leaving settings the session already has.

    With ``input_bytes`` (the size of the largest input), shuffle partitions
    are set so that each holds about 256 MB before adaptive coalescing; the
    global numbering in :mod:`salesmart.operators.numbering` uses that many
    range partitions.
    """
    explicit = dict(spark.sparkContext.getConf().getAll())
    for key, value in SCALE_CONF.items():
        if key not in explicit:
            spark.conf.set(key, value)
    if input_bytes:
        parts = max(int(input_bytes // (256 << 20)) + 1, spark.sparkContext.defaultParallelism)
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
