"""Exact top-k inner-product search with a ball tree per shard.

Vectors are spread over shards of bounded size and queries over blocks.  Each pair
of shard and block is one task-sized group: it builds the shard's ball tree and
visits leaves in order of the highest inner product they could hold for any query.
A leaf is scored only for the queries whose bound reaches their current k-th score.

Every block first searches one shard.  The k-th scores found there travel with the
queries to all other shards, so most leaves there are ruled out before any scoring.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import stored

_FOUND = "query_id long, vec_id long, score long"
_EXACT = 2.0**52


def search(
    vectors: DataFrame,
    is_query,
    k: int = 20,
    key: str = "vec_id",
    vector: str = "vector",
    shard_rows: int = 8192,
    block_rows: int = 1024,
) -> DataFrame:
    """The ``k`` best rows for every query, by inner product.

    ``vectors`` holds whole numbers in the array column ``vector``; ``is_query``
    is a condition on its rows that picks the queries.  A query's candidates are all
    rows with another key.  Returns (query_id, rank, vec_id, score), ranks from 1,
    ties to the smaller key; fewer than ``k`` rows where there are fewer candidates.
    NULL vectors, and vectors with NULL or non-finite components, take no part;
    shorter vectors count as ending in zeros.
    """
    rows = vectors.select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    ).where(F.col("id").isNotNull() & F.col("vector").isNotNull())
    rows = rows.where(~F.coalesce(F.exists("vector", lambda x: x.isNull()), F.lit(False)))
    rows = rows.where(~F.exists("vector", lambda x: F.isnan(x) | (F.abs(x) == float("inf"))))
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = 1 + total // shard_rows, 1 + asked // block_rows
    spread = F.xxhash64("id")
    held = rows.select(
        "id", "vector", F.pmod(spread, F.lit(shards)).cast("int").alias("shard"),
        F.lit(None).cast("double").alias("least"), F.lit(False).alias("asks"),
    )
    asking = rows.where("asks").select(
        "id", "vector", F.pmod(F.shiftright(spread, 20), F.lit(blocks)).cast("int").alias("block"),
    )
    home = F.pmod(F.col("block"), F.lit(shards)).cast("int")

    everywhere = F.sequence(F.lit(0), F.lit(shards - 1))

    def meet(queries: DataFrame, at_home: bool) -> DataFrame:
        """Search each query's home shard, or all others."""
        places = F.array(home) if at_home else F.array_remove(everywhere, home)
        visits = queries.select("id", "vector", F.explode(places).alias("shard"), "least",
                                F.lit(True).alias("asks"), "block")
        offered = held.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        offered = offered.where((F.col("shard") == home) == F.lit(at_home))
        return (
            offered.unionByName(visits)
            .groupBy("shard", "block")
            .applyInPandas(lambda group: _search_shard(group, k), _FOUND)
        )

    found = meet(asking.withColumn("least", F.lit(None).cast("double")), True)
    if shards > 1:
        found = stored(found, "top-k")
        # The k-th score so far; queries with fewer results have no bound yet.
        bounds = found.groupBy("query_id").agg(
            F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("least")
        )
        informed = asking.join(bounds, asking.id == bounds.query_id, "left")
        found = found.unionByName(meet(informed, False))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("vec_id"))
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for n, v in enumerate(vectors):
        out[n, : len(v)] = v
    return out


def _search_shard(group: pd.DataFrame, k: int) -> pd.DataFrame:
    """Up to ``k`` results per query of one group, best first."""
    asks = group["asks"].to_numpy(bool)
    held = group[~asks].sort_values("id", kind="stable")
    queries = group[asks]
    if held.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    width = int(group["vector"].map(len).max())
    points, wanted = _matrix(held["vector"], width), _matrix(queries["vector"], width)
    ids, own = held["id"].to_numpy(), queries["id"].to_numpy()
    count = len(ids)
    largest = np.abs(points).max(initial=0) * np.abs(wanted).max(initial=0) * max(width, 1)
    if (largest + 1) * (count + 1) >= _EXACT:
        # Beyond what doubles hold exactly: whole numbers of any size, without a tree.
        return _search_plainly(points, wanted, ids, own, k)
    leaves = _ball_tree(points)
    centres = np.array([points[leaf].mean(axis=0) for leaf in leaves])
    radii = np.array([
        np.sqrt(((points[leaf] - c) ** 2).sum(axis=1).max()) for leaf, c in zip(leaves, centres)
    ])
    norms = np.sqrt((wanted**2).sum(axis=1))
    bounds = wanted @ centres.T + norms[:, None] * radii + 1e-6 * (1 + largest)
    # One number orders by score, then by smaller id: score * count - position.
    top = np.full((len(own), k), -np.inf)
    least = queries["least"].to_numpy(float)
    floor = np.where(np.isnan(least), -np.inf, least)
    for leaf in np.argsort(-bounds.max(axis=0), kind="stable"):
        reach = np.maximum(floor, np.floor(top[:, 0] / count))
        active = np.flatnonzero(bounds[:, leaf] >= reach)
        if not len(active):
            continue
        members = leaves[leaf]
        scores = np.rint(wanted[active] @ points[members].T)
        ranked = scores * count - members
        ranked[(ids[members] == own[active, None]) | (scores < floor[active, None])] = -np.inf
        merged = np.concatenate([top[active], ranked], axis=1)
        merged.partition(merged.shape[1] - k, axis=1)
        merged = merged[:, -k:]
        merged.sort(axis=1)
        top[active] = merged
    query, place = np.nonzero(np.isfinite(top))
    value = top[query, place]
    scores = np.ceil(value / count)
    return pd.DataFrame({
        "query_id": own[query],
        "vec_id": ids[(scores * count - value).astype(np.int64)],
        "score": scores.astype(np.int64),
    })


def _ball_tree(points: np.ndarray, leaf_rows: int = 128) -> list[np.ndarray]:
    """Leaves of a ball tree: each ball is halved along its two far ends."""
    leaves, balls = [], [np.arange(len(points))]
    while balls:
        ball = balls.pop()
        if len(ball) <= leaf_rows:
            leaves.append(ball)
            continue
        inside = points[ball]
        one = inside[((inside - inside.mean(axis=0)) ** 2).sum(axis=1).argmax()]
        other = inside[((inside - one) ** 2).sum(axis=1).argmax()]
        order = np.argsort(inside @ (other - one), kind="stable")
        half = len(ball) // 2
        balls += [ball[order[:half]], ball[order[half:]]]
    return leaves


def _search_plainly(points, wanted, ids, own, k: int) -> pd.DataFrame:
    exact = [[int(x) for x in row] for row in points]
    rows = []
    for query, vector in zip(own, wanted):
        whole = [int(x) for x in vector]
        scored = sorted(
            (-sum(a * b for a, b in zip(whole, point)), i) for i, point in zip(ids, exact)
            if i != query
        )
        rows += [(query, i, max(-(2**63), min(2**63 - 1, -s))) for s, i in scored[:k]]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype("int64")
