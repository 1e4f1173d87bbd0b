"""Repair a warehouse fact that retries filled twice or never filled.

The ledger of loaded batches tells how often each batch went in, the source how many rows
it has.  Wrong batches are written again from the source and take the place of whatever
stood for them, together with their ledger records, in one commit: a repair that stops
midway has changed nothing, and right batches are neither read nor written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import stored
from salesmart.sources.commits import CommittedTables
from salesmart.sources.warehouse import LEDGER_SCHEMA, LEDGER_TABLE

FACT_TABLE = "FACT_SALES"


def repair_fact(warehouse: CommittedTables, fact: DataFrame) -> DataFrame:
    """Make the warehouse hold every batch of ``fact`` once; return what was done per batch.

    Columns: batch_id, load_count (ledger records before), source_rows, action ('append',
    'remove_copies', 'none', or 'no_source' for a recorded batch without source rows) and
    row_change.  Rows without a batch id are left alone.  Of several ledger records the
    earliest stays.
    """
    ledger = warehouse.read(LEDGER_TABLE)
    if ledger is None:
        ledger = warehouse.spark.createDataFrame([], LEDGER_SCHEMA)
    ours = F.col("table_name") == FACT_TABLE
    loads = ledger.where(ours & F.col("batch_id").isNotNull()).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("load_count"), F.min("loaded_at").alias("_loaded_at")
    )
    source = fact.where(F.col("batch_id").isNotNull()).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("source_rows")
    )
    compared = loads.join(source, "batch_id", "full").fillna(0, ["load_count", "source_rows"])
    action = (
        F.when(F.col("source_rows") == 0, "no_source")
        .when(F.col("load_count") == 0, "append")
        .when(F.col("load_count") > 1, "remove_copies")
        .otherwise("none")
    )
    # Stored: the report stays as it was when the ledger below has changed.
    found = stored(compared.withColumn("action", action), "repair")
    wrong = found.where("load_count != 1")
    if not wrong.isEmpty():
        batches = wrong.select("batch_id")
        records = wrong.select(
            "batch_id", F.lit(FACT_TABLE).alias("table_name"),
            F.coalesce("_loaded_at", F.current_timestamp()).alias("loaded_at"),
        ).unionByName(ledger.where(~ours).join(batches, "batch_id", "left_semi"))
        refilled = wrong.where("source_rows > 0").select("batch_id")
        warehouse.commit(
            f"repair-{uuid.uuid4().hex}",
            {FACT_TABLE: fact.join(refilled, "batch_id", "left_semi").select(*fact.columns),
             LEDGER_TABLE: records.select(*LEDGER_SCHEMA.fieldNames())},
            replace={FACT_TABLE: "batch_id", LEDGER_TABLE: "batch_id"},
        )
    return found.select(
        "batch_id", "load_count", "source_rows", "action",
        (F.col("source_rows") * (1 - F.col("load_count"))).alias("row_change"),
    )
