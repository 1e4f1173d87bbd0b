"""Tables in one folder that advance together, one commit at a time.

A commit adds rows to any number of tables.  The rows are written first, each attempt to
folders of its own; the commit then counts from the moment that one small record of it
appears.  A run that stops before that leaves folders that no reader looks at, so
readers see all of a commit or nothing of it, and nothing already written is ever changed
or removed.  One writer at a time is assumed.

A commit may also replace rows by key (say, all rows of a batch): for every key it
holds, rows of earlier commits no longer count.  Rows are replaced as they are read, so
a repair costs what it repairs, not the whole table.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import Row

from salesmart.sources.lake import path_exists

_RECORD = "name string, commit_no long, table_name string, folder string, replaced_key string"


class CommittedTables:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _records(self) -> list[Row]:
        """One row per commit and table.  Their number follows the runs, not the data."""
        folder = f"{self.path}/commits"
        if not path_exists(self.spark, folder):
            return []
        return self.spark.read.schema(_RECORD).parquet(folder).collect()

    def has(self, name: str) -> bool:
        """Whether the commit called ``name`` has been made."""
        return any(r["name"] == name for r in self._records())

    def commit(
        self, name: str, tables: Mapping[str, DataFrame], replace: Mapping[str, str] | None = None
    ) -> bool:
        """Add ``tables`` in one commit; False if ``name`` was committed before.

        ``replace`` maps a table to its key column: earlier rows with a key that occurs
        in the added rows are replaced by them.  NULL keys replace nothing.
        """
        records = self._records()
        if any(r["name"] == name for r in records):
            return False
        number = max((r["commit_no"] for r in records), default=0) + 1
        attempt = uuid.uuid4().hex
        folders = {t: f"{self.path}/{t}/commit_no={number}/attempt=a{attempt}" for t in tables}
        with ThreadPoolExecutor(max_workers=max(len(tables), 1)) as pool:
            writes = [pool.submit(df.write.parquet, folders[t]) for t, df in tables.items()]
            for write in writes:
                write.result()
        self._record([(name, number, t, folders[t], (replace or {}).get(t)) for t in tables])
        return True

    def _record(self, rows: list[tuple]) -> None:
        # One file, which appears whole or not at all.
        made = self.spark.createDataFrame(rows, _RECORD).coalesce(1)
        made.write.mode("append").parquet(f"{self.path}/commits")

    def read(self, table: str) -> DataFrame | None:
        """The rows of all commits that still count; None before the first."""
        records = [r for r in self._records() if r["table_name"] == table]
        if not records:
            return None
        reader = self.spark.read.option("basePath", f"{self.path}/{table}")
        rows = reader.parquet(*[r["folder"] for r in records]).drop("attempt")
        replacing = [r for r in records if r["replaced_key"]]
        for key in sorted({r["replaced_key"] for r in replacing}):
            numbers = [r["commit_no"] for r in replacing if r["replaced_key"] == key]
            latest = (
                rows.where(F.col("commit_no").isin(numbers))
                .groupBy(F.col(key).alias("_key"))
                .agg(F.max("commit_no").alias("_since"))
            )
            outdated = (F.col(key) == F.col("_key")) & (F.col("commit_no") < F.col("_since"))
            rows = rows.join(latest, outdated, "left_anti")
        return rows.drop("commit_no")
