"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, tables_dir) and works on all documents the stage before
it kept; ``run`` writes each result as Parquet and reads it again for the next stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontamination, line_dedup, near_dedup, packing, queries
from salesmart.session import stored


def _with_length(documents: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text."""
    if "n_chars" not in documents.columns:
        return documents
    return documents.withColumn("n_chars", F.length("text").cast("long"))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return queries.keep_good_documents(spark, docs, tables_dir)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of equal or similar lines; documents stay, perhaps shorter."""
    return _with_length(line_dedup.drop_repeated_lines(docs).drop("removed"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the documents."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _with_length(decontamination.remove_leaks(docs, benchmark))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packing.pack(packing.tokenize(docs, queries.tokenizer_path()))


STAGES = [
    ("keep_good", keep_good),
    ("drop_repeated_lines", drop_repeated_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("remove_leaks", remove_leaks),
    ("pack", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
