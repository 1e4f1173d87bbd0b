"""Pack tokenised documents into training sequences by bulk-synchronous best fit.

Documents longer than a sequence are cut into full pieces, which are sequences
of their own, and a rest.  Everything else is placed in rounds:

1. the pieces not placed yet and the gaps of all open sequences are
   range-sorted together, largest first, gaps before pieces of equal size;
2. each range is swept once: a piece takes the smallest gap seen so far that no
   earlier piece took, which is the best fit among what is left.  Pieces and gaps
   left over are ranked, and pieces of later ranges take gaps of earlier ones by rank;
3. gaps shrink by what they took, and the next round begins.

A sequence is opened only when the tokens left exceed the space left, or when no
gap can hold a piece.  Gaps much larger than any piece left take several pieces
per round, so small pieces need few rounds.  The driver sees one row per range and
per piece length, never the pieces themselves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.tokens import WordIds
from salesmart.llm.words import map_texts
from salesmart.session import stored

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PIECE_KINDS = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
_SWEPT = "kind string, id long, size long, sequence long, part int, first long, slots long"


def tokenize(
    documents: DataFrame,
    tokenizer: str,
    capacity: int = 4096,
    end_id: int = 1,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cut every document's token ids into pieces of at most ``capacity``.

    ``tokenizer`` is the path of a tokenizer file the driver can read.  Every
    document gets ``end_id`` after its last token, so NULL and empty texts are one
    piece of length 1.  Returns (doc_id, piece, start, length, ids_crc32), where
    ``start`` counts the document's ids before the piece and ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit numbers.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = documents.sparkSession.sparkContext.broadcast(file.read())
    end = int(end_id).to_bytes(4, "little")

    words: list[WordIds] = []

    def pieces(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not words:
            words.append(WordIds(spec.value))
        rows = []
        for doc, ids in zip(batch.column(0).to_pylist(), words[0].encode(batch.column(1))):
            total = len(ids) + 1
            for n, start in enumerate(range(0, total, capacity)):
                stop = min(start + capacity, total)
                crc = zlib.crc32(ids[start:stop])
                if stop == total:
                    crc = zlib.crc32(end, crc)
                rows.append((doc, n, start, stop - start, crc))
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), _PIECE_KINDS)],
            ["doc_id", "piece", "start", "length", "ids_crc32"],
        )

    texts = documents.select(F.col(key).cast("long"), F.col(text).cast("string").alias("text"))
    return map_texts(texts, "text", _PIECES, pieces)


def pack(pieces: DataFrame, capacity: int = 4096, rows_per_range: int = 50_000) -> DataFrame:
    """Give every piece a sequence and an offset in it.

    ``pieces`` needs a column ``length`` from 1 to ``capacity``; all its columns
    are returned with ``sequence_id`` and ``offset``.  Sequences have no holes:
    their pieces follow one another from offset 0.  Repeated rows are pieces of their own;
    pieces of equal length are interchangeable.  An empty table gives an empty result.
    """
    numbered = stored(pieces.withColumn("_id", F.monotonically_increasing_id()), "pieces")
    left = numbered.where(F.col("length") < capacity).select(
        F.col("_id").alias("id"), F.col("length").alias("size")
    )
    # Full pieces fill a sequence each; their numbers lie below zero.
    placed = [
        numbered.where(F.col("length") >= capacity).select(
            F.col("_id").alias("id"), (-1 - F.col("_id")).alias("sequence")
        )
    ]
    gaps = left.select(F.col("id").alias("sequence"), "size").limit(0)
    opened = 0
    while sizes := {r["size"]: r["n"] for r in left.groupBy("size").agg(
            F.count(F.lit(1)).alias("n")).collect()}:
        spaces = gaps.agg(F.max("size"), F.sum("size"), F.count(F.lit(1))).first()
        new = _sequences_to_open(sizes, spaces[0] or 0, spaces[1] or 0, capacity)
        fresh = left.sparkSession.range(opened, opened + new).select(
            F.col("id").alias("sequence"), F.lit(capacity).cast("long").alias("size")
        )
        opened += new
        gaps = gaps.unionByName(fresh)
        ranges = 1 + (sum(sizes.values()) + spaces[2] + new) // rows_per_range
        round_ = stored(_match(left, gaps, max(sizes), ranges), "packing-round")
        left = round_.where("sequence IS NULL").select("id", "size")
        taken = round_.where("sequence IS NOT NULL")
        placed.append(taken.select("id", "sequence"))
        used = taken.groupBy("sequence").agg(F.sum("size").alias("used"))
        gaps = stored(
            gaps.join(used, "sequence", "left")
            .select("sequence", (F.col("size") - F.coalesce("used", F.lit(0))).alias("size"))
            .where("size > 0"),
            "packing-gaps",
        )
    where = placed[0]
    for more in placed[1:]:
        where = where.unionByName(more)
    before = Window.partitionBy("_sequence").orderBy("_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    joined = numbered.join(
        where.select(F.col("id").alias("_id"), F.col("sequence").alias("_sequence")), "_id"
    )
    return joined.select(
        *[numbered[c] for c in pieces.columns],
        F.col("_sequence").alias("sequence_id"),
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
    )


def _sequences_to_open(sizes: dict[int, int], largest: int, space: int, capacity: int) -> int:
    """How many new sequences the next round needs at least."""
    short = sum(size * n for size, n in sizes.items()) - space
    stuck = {size: n for size, n in sizes.items() if size > largest}
    return max(
        -(-short // capacity),
        -(-sum(size * n for size, n in stuck.items()) // capacity),
        sum(n for size, n in stuck.items() if 2 * size > capacity),
    )


def _match(left: DataFrame, gaps: DataFrame, largest: int, ranges: int) -> DataFrame:
    """One round: (id, size, sequence) for every piece, ``sequence`` NULL if it found no gap."""
    # All but the last slot of a gap are as large as the largest piece left.
    slots = F.greatest(F.floor(F.col("size") / largest), F.lit(1))
    offers = gaps.select("sequence", "size", slots.alias("slots"))
    gap = F.lit(0).alias("kind")
    events = (
        offers.where("slots > 1")
        .select(gap, F.col("sequence").alias("id"), F.lit(largest).cast("long").alias("size"),
                (F.col("slots") - 1).alias("slots"))
        .unionByName(offers.select(
            gap, F.col("sequence").alias("id"),
            (F.col("size") - largest * (F.col("slots") - 1)).alias("size"),
            F.lit(1).cast("long").alias("slots")))
        .unionByName(left.select(
            F.lit(1).alias("kind"), "id", "size", F.lit(1).cast("long").alias("slots")))
    )
    order = [F.desc("size"), F.asc("kind"), F.asc("id"), F.asc("slots")]
    swept = stored(
        events.repartitionByRange(ranges, *order)
        .sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id())
        .mapInPandas(_sweep, _SWEPT),
        "packing-sweep",
    )
    met = swept.where("kind = 'met'").select("id", "size", "sequence")
    waiting = swept.where("kind = 'piece'")
    rest = (
        swept.where("kind != 'met'")
        .groupBy("part")
        .agg(F.sum(F.when(F.col("kind") == "piece", 1).otherwise(0)).alias("pieces"),
             F.sum(F.when(F.col("kind") == "gap", F.col("slots")).otherwise(0)).alias("slots"))
        .collect()
    )
    plan = _later_ranges(sorted((r["part"], r["pieces"], r["slots"]) for r in rest))
    if not plan:
        return met.unionByName(waiting.select("id", "size", "sequence"))
    plan_rows = left.sparkSession.createDataFrame(
        plan, "part int, from_rank long, to_rank long, gap_part int, gap_rank long"
    )
    # One row per run of ranks between two ranges: at most twice the number of ranges.
    runs = F.broadcast(plan_rows)
    in_run = (F.col("first") >= F.col("from_rank")) & (F.col("first") < F.col("to_rank"))
    wanted = (
        waiting.join(runs, "part", "left")
        .where(in_run | F.col("from_rank").isNull())
        .select("id", "gap_part", (F.col("gap_rank") - F.col("first") + F.col("from_rank"))
                .alias("rank"))
    )
    low = F.greatest(F.col("first"), F.col("gap_rank") - F.col("to_rank") + F.col("from_rank") + 1)
    high = F.least(F.col("first") + F.col("slots") - 1, F.col("gap_rank"))
    free = (
        swept.where("kind = 'gap'")
        .select(F.col("part").alias("gap_part"), F.col("id").alias("found"), "first", "slots")
        .join(runs.drop("part"), "gap_part")
        .where(low <= high)
        .select("gap_part", "found", F.explode(F.sequence(low, high)).alias("rank"))
    )
    matched = wanted.join(free, ["gap_part", "rank"]).select(F.col("id").alias("_id"), "found")
    late = waiting.join(matched, F.col("id") == F.col("_id"), "left").select(
        "id", "size", F.col("found").alias("sequence")
    )
    return met.unionByName(late)


def _sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Match the pieces of one range with the gaps before them; rank what is left."""
    stack: list[list[int]] = []
    rank = part = 0
    for frame in frames:
        part = int(frame["part"].iloc[0]) if len(frame) else part
        rows: list[tuple] = []
        for kind, key, size, slots in zip(
            frame["kind"].tolist(), frame["id"].tolist(),
            frame["size"].tolist(), frame["slots"].tolist(),
        ):
            if kind == 0:
                stack.append([key, slots, size])
            elif stack:
                top = stack[-1]
                rows.append(("met", key, size, top[0], part, 0, 1))
                top[1] -= 1
                if not top[1]:
                    stack.pop()
            else:
                rows.append(("piece", key, size, None, part, rank, 1))
                rank += 1
        yield _frame(rows)
    rows, first = [], 0
    for key, slots, size in stack:
        rows.append(("gap", key, size, None, part, first, slots))
        first += slots
    yield _frame(rows)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = ["kind", "id", "size", "sequence", "part", "first", "slots"]
    return pd.DataFrame(rows, columns=names).astype({"sequence": "Int64"})


def _later_ranges(rest: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Which left-over pieces take which left-over gaps of earlier ranges, as runs of ranks.

    Rows are (part, from_rank, to_rank, gap_part, gap_rank): piece ranks from
    ``from_rank`` up to ``to_rank`` take gap ranks from ``gap_rank`` down.
    """
    runs, stack = [], []
    for part, pieces, slots in rest:
        done = 0
        while done < pieces and stack:
            gap_part, free = stack[-1]
            n = min(free, pieces - done)
            runs.append((part, done, done + n, gap_part, free - 1))
            done += n
            if n == free:
                stack.pop()
            else:
                stack[-1] = (gap_part, free - n)
        if slots:
            stack.append((part, slots))
    return runs
