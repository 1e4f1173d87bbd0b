"""Customer ids that probably belong to one person.

Two ids are linked when lines of each carry the same name (ignoring case
and surrounding white space) at the same city, state and country; groups
are the ids connected by chains of such links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.components import connected_components


def name_key(c: str = "customer_name"):
    """A name as compared for identity: surrounding white space removed, lower case."""
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def customer_identity_groups(lines: DataFrame) -> DataFrame:
    """One row per customer id in a group of two or more: its group and size.

    ``group_id`` is the group's lowest customer id.  Each (name, location)
    becomes one node of a membership graph instead of linking its ids in
    pairs, so a crowded name costs one row per id.
    """
    # The node is the (name key, city, state, country) struct itself: it
    # groups and joins exactly, NULL parts included, without hashing.
    place = F.struct(name_key().alias("n"), "city", "state", "country")
    membership = (
        lines.where(F.col("customer_id").isNotNull() & F.col("customer_name").isNotNull())
        .select(F.col("customer_id").alias("item"), place.alias("group"))
        .distinct()
    )
    # Only a node with two or more ids links anything; ids in no such node
    # are alone in their group and never reported, so they stay out of the
    # propagation.
    shared = (
        membership.groupBy("group")
        .agg(F.count(F.lit(1)).alias("_ids"))
        .where(F.col("_ids") >= 2)
        .select("group")
    )
    components = connected_components(membership.join(shared, "group", "left_semi"))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        components.join(sizes.where(F.col("group_size") >= 2), "component")
        .select(
            F.col("item").alias("customer_id"),
            F.col("component").alias("group_id"),
            "group_size",
        )
    )
