"""Connected components by alternating star contractions, as joins and aggregates.

Every round re-hangs each node's neighbours on the lowest node among them:
first the higher neighbours (large star), then the lower ones (small star).
A chain of links shortens by a constant factor each round, so rounds grow
with the logarithm of the longest chain.  The loop ends when a round changes
no edge, at which point every component is one star around its lowest node.

Each round's edges are written to the session's shared work folder, which
keeps plans short and lets the job survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import stored


def edge_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node that has a link with the lowest node it can reach.

    ``edges`` has one row per link between the nodes in columns ``a`` and
    ``b``, in either direction; repeats, loops and NULLs are allowed and
    ignored.  Returns (node, component) for the nodes of the remaining links.
    """
    links = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
    links = stored(_downward(links), "components")
    state = _fingerprint(links)
    while state[0]:
        links = stored(_small_star(_large_star(links)), "components")
        before, state = state, _fingerprint(links)
        if before == state:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def connected_components(
    membership: DataFrame, item: str = "item", group: str = "group"
) -> DataFrame:
    """Label each item with the lowest item of its component.

    ``membership`` has one row per (item, group); duplicates are allowed.
    Items sharing a group are linked.  Every member is linked to its group's
    lowest member only, so a group with a third of all items costs one row per
    member, not a square of them.  Returns (item, component).
    """
    members = membership.select(F.col(item).alias("i"), F.col(group).alias("g")).distinct()
    lowest = members.groupBy("g").agg(F.min("i").alias("low"))
    found = edge_components(members.join(lowest, "g").select("i", "low"), "i", "low")
    return (
        members.select("i")
        .distinct()
        .join(found, F.col("i") == F.col("node"), "left")
        .select(F.col("i").alias(item), F.coalesce("component", "i").alias("component"))
    )


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its higher node ``a`` to its lower node ``b``."""
    up = F.col("a") > F.col("b")
    return links.select(
        F.when(up, F.col("a")).otherwise(F.col("b")).alias("a"),
        F.when(up, F.col("b")).otherwise(F.col("a")).alias("b"),
    ).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Link every higher neighbour of a node to the lowest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(
        "a", F.when(F.col("low") < F.col("a"), F.col("low")).otherwise(F.col("a")).alias("low")
    )
    return (
        both.join(lowest, "a")
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its lower neighbours to the lowest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("a != b").unionByName(lowest.withColumnRenamed("low", "b")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Edge count and an order-free sum of edge hashes, to tell a settled graph."""
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), total).first())
