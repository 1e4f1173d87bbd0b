"""Parquet lake tables that survive failed writes.

A table is a folder of versions ``v=1``, ``v=2`` ...; each write goes to a
new version and readers take the highest version that Spark committed
(the one holding ``_SUCCESS``).  So a write that fails midway leaves the
previous version readable, and a job may replace a table it is reading
from, which a plain ``mode("overwrite")`` on the same path cannot do.
Listing uses the Hadoop file system of the path, so the same code works on
HDFS, object stores and local disks.  One writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION_PREFIX = "v="


class TableNotFound(LookupError):
    """The table has no committed version yet (a first run)."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_PREFIX):
            suffix = name[len(_VERSION_PREFIX):]
            if suffix.isdigit():
                done = fs.exists(status.getPath().suffix("/_SUCCESS"))
                out.append((int(suffix), bool(done)))
    return sorted(out)


def current_version(spark: SparkSession, path: str) -> int | None:
    committed = [v for v, done in _versions(spark, path) if done]
    return committed[-1] if committed else None


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{_VERSION_PREFIX}{version}"


def read_lake_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed version; raise :class:`TableNotFound` if none."""
    version = current_version(spark, path)
    if version is None:
        raise TableNotFound(path)
    return spark.read.parquet(version_path(path, version))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table, or None on a first run.  Any other read error is raised."""
    try:
        return read_lake_table(spark, path)
    except TableNotFound:
        return None


def write_lake_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, files: int | None = None
) -> str:
    """Write ``df`` as the table's next version and return that version's path.

    The version becomes current only when Spark commits it, so readers see
    the old table or the new one, never a half-written one.
    """
    spark = df.sparkSession
    versions = _versions(spark, path)
    target = version_path(path, (versions[-1][0] if versions else 0) + 1)
    out = df.coalesce(files) if files else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def write_once(df: DataFrame, path: str) -> bool:
    """Write a small table as a single file, only if it has no committed version.

    Returns True when it wrote.  A folder without a committed version (an
    earlier failed write, or an empty folder) does not count as present.
    """
    if current_version(df.sparkSession, path) is not None:
        return False
    write_lake_table(df, path, files=1)
    return True


def write_if_nonempty(df: DataFrame, path: str) -> bool:
    """Write ``df`` as a new version unless it has no rows; the old table then stays."""
    if df.isEmpty():
        return False
    write_lake_table(df, path)
    return True


def schema_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """A table's columns in order: position, name, Spark type name, nullability."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(schema.fields)
    ]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean"
    )


def schema_readback(spark: SparkSession, path: str) -> DataFrame:
    """Read a written lake table back and report its schema, as stored."""
    return schema_rows(spark, read_lake_table(spark, path).schema)


def lake_row_count(spark: SparkSession, path: str) -> int:
    return read_lake_table(spark, path).agg(F.count(F.lit(1))).first()[0]
