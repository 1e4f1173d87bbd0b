"""Bring a stored star up to date from the landing files that are new to it.

Each micro-batch adds the dimension members that only its files have, appends its rows to
the fact and records its files, all in one commit.  Stored rows are never changed.  Spark
runs an unfinished micro-batch again with the same files; if its commit was made, the
second run adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans import star
from salesmart.plans.bronze import to_bronze
from salesmart.sources.commits import CommittedTables
from salesmart.streaming.source import landing_stream, run_available

FACT = "fact_sales"
FILES = "committed_files"
STAR_TABLES = [*star.DIMENSIONS, FACT]


def start_star(
    store: CommittedTables,
    lines: DataFrame,
    stored: dict[str, DataFrame],
    files: DataFrame,
    as_of: dt.date | str | None = None,
) -> bool:
    """Make the first commit: ``lines`` merged into the ``stored`` dimensions, and their fact.

    ``files`` (file_name) names the landing files that the star then holds.
    """
    tables = {
        name: star.merge_dimension(stored.get(name), lines, dim, as_of)
        for name, dim in star.DIMENSIONS.items()
    }
    tables |= {FACT: star.fact_sales(lines), FILES: files.select("file_name").distinct()}
    return store.commit("start", tables)


def incremental_star_load(
    store: CommittedTables,
    landing_path: str,
    checkpoint: str,
    as_of: dt.date | str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Add every landed file that the star does not hold yet.

    Returns table_name, rows_before, rows_added and rows_after of the four dimensions
    and the fact.  A run without new files adds nothing, also with a new checkpoint.
    """
    spark = store.spark
    before = _sizes(store)
    landed = landing_stream(spark, landing_path, max_files_per_trigger)
    held = store.read(FILES)
    if held is not None:
        landed = landed.join(held, "file_name", "left_anti")

    def advance(batch: DataFrame, epoch: int) -> None:
        name = f"{_stream_id(spark, checkpoint)}-{epoch}"
        if store.has(name):
            return
        # Read by five writes: take the files' rows once.
        batch.persist()
        store.commit(name, _additions(store, batch, as_of))
        batch.unpersist()

    run_available(to_bronze(landed), checkpoint, advance)
    rows = [(t, before[t], n - before[t], n) for t, n in _sizes(store).items()]
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_added bigint, rows_after bigint"
    )


def _additions(
    store: CommittedTables, lines: DataFrame, as_of: dt.date | str | None
) -> dict[str, DataFrame]:
    added = {}
    for name, dim in star.DIMENSIONS.items():
        stored = store.read(name)
        if stored is None:
            added[name] = star.build_dimension(lines, dim, as_of)
        else:
            added[name] = star.new_members(stored, lines, dim, as_of)
    return added | {FACT: star.fact_sales(lines), FILES: lines.select("file_name").distinct()}


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The identity that a checkpoint keeps over restarts; a new checkpoint has a new one."""
    return spark.read.schema("id string").json(f"{checkpoint.rstrip('/')}/metadata").first()["id"]


def _sizes(store: CommittedTables) -> dict[str, int]:
    tables = {name: store.read(name) for name in STAR_TABLES}
    return {name: 0 if rows is None else rows.count() for name, rows in tables.items()}
