"""Find places of text parts (lines, sentences) and cut chosen ones out again."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from salesmart.llm.words import map_texts


def later_places(places: DataFrame, group: str, key: str = "doc", part: str = "part") -> DataFrame:
    """The places of every group but its first, by ``key``, then ``part``.

    One shuffle deals the places by group and sorts them.  Their rank then needs only the
    place before, so a group of any size passes its task row by row and is never held.
    """
    in_order = Window.partitionBy(group).orderBy(key, part)
    return places.withColumn("_rank", F.rank().over(in_order)).where("_rank > 1").drop(group, "_rank")


def cut_parts(
    documents: DataFrame,
    gone: DataFrame,
    cut: Callable[[str, list[int]], str],
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``documents`` without the parts listed in ``gone`` (doc, parts), plus ``removed``.

    ``removed`` is the number of characters cut from ``text``.  All rows stay, with
    their other columns as they are; a column called ``removed`` is replaced.
    """
    source = documents.drop("removed")
    listed = gone.select(F.col("doc").alias("_gone_doc"), F.col("parts").alias("_gone_parts"))
    joined = source.join(listed, source[key] == listed["_gone_doc"], "left").drop("_gone_doc")
    at, last = source.columns.index(text), len(source.columns)
    fields = [*source.schema.fields, StructField("removed", LongType())]

    def change(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, removed = batch.column(at).to_pylist(), [0] * len(batch)
        for n, parts in enumerate(batch.column(last).to_pylist()):
            if parts and texts[n]:
                before = len(texts[n])
                texts[n] = cut(texts[n], parts)
                removed[n] = before - len(texts[n])
        columns = [*batch.columns[:last], pa.array(removed, pa.int64())]
        columns[at] = pa.array(texts, batch.column(at).type)
        return pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:last], "removed"])

    return map_texts(joined, text, StructType(fields), change)


def by_document(places: DataFrame) -> DataFrame:
    """(doc, parts): the distinct parts listed for each document."""
    return places.groupBy("doc").agg(F.collect_set("part").alias("parts"))
