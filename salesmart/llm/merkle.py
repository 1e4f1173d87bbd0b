"""A manifest that proves any single row of a dataset: hash trees kept as append logs.

Every row is a leaf.  In each tree (say, one per language) every ``ARITY`` consecutive
nodes are hashed to their parent until one is left, and the trees' roots form one more
tree, whose root stands for the whole dataset.  A row's proof lists its siblings on the
way up: whoever holds the row and its proof can recompute the root and needs no more.

Builders work on aligned runs of ``RUN`` nodes, each a whole subtree, and append its
nodes in the order in which they are completed, children before parents.  In such a log
every node's place follows from the sizes of the subtrees before it (:func:`position`),
so siblings are read by address, without an index.  The runs' last nodes are the leaves
of the next builders, so a tree of any size takes few steps and no task holds more than
one run.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from salesmart.operators.numbering import number_rows
from salesmart.session import stored

ARITY = 8
#: Levels that one builder adds above its leaves, and the leaves it takes at most.
LEVELS = 4
RUN = ARITY**LEVELS

PROOF = "array<struct<before:string,after:string>>"
_SIBLINGS = pa.struct([("before", pa.string()), ("after", pa.string())])


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row: every field with its length in UTF-8 bytes, NULL as ``-``.

    The lengths keep rows apart whose fields merely join to the same text.
    """
    parts = []
    for field in fields:
        value = field.cast("string")
        sized = F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        parts.append(F.coalesce(sized, F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(
        proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256)
    )


def proof_digest(proof: Column) -> Column:
    """The digest of a proof's siblings, level by level, left to right."""
    levels = F.transform(proof, lambda s: F.concat(s["before"], s["after"]))
    return F.sha2(F.array_join(levels, ""), 256)


def prove(rows: DataFrame, key: str, leaf: str, tree: str) -> DataFrame:
    """Every row of ``rows`` with ``subroot``, ``root`` and ``proof``.

    There is one tree per value of ``tree`` (NULL has its own), with leaves in the order of
    ``key`` (NULL first; equal keys by ``leaf``); trees are ordered by their value's
    bytes, NULL first.  ``leaf`` holds 64 hex digits.  A tree of one row is that leaf.
    All columns of ``rows`` travel along, so pass only small ones; existing columns
    called ``subroot``, ``root`` or ``proof`` are replaced.  No rows give no rows.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    # Stored first: ranges are drawn from one pass and filled in another.
    leaves = stored(rows.select(
        F.struct(*kept).alias("row"), name.alias("tree"),
        F.col(key).alias("key"), F.col(leaf).alias("node"),
    ), "manifest-leaves")
    order = [F.col("tree"), F.col("key").asc_nulls_first(), F.col("node")]
    numbered = number_rows(leaves, order, "number", within=["tree"], total="size").drop("key")
    runs = _build(numbered)

    subroots = runs.where("run = 0").select(
        F.struct("tree", F.col("root").alias("subroot")).alias("row"),
        F.lit("").alias("tree"), F.col("root").alias("node"),
    )
    forest = number_rows(subroots, [F.col("row")], "number", total="size")
    tops = _siblings(forest, _build(forest)).select(
        F.col("row.tree").alias("tree"), F.col("row.subroot").alias("subroot"),
        "root", F.col("proof").alias("_top"),
    )
    above = runs.drop("root").join(tops, "tree").withColumn("above", F.concat("above", "_top"))
    return _siblings(numbered, above.drop("_top")).select(
        *[F.col("row")[c].alias(c) for c in kept], "subroot", "root", "proof"
    )


def _run() -> Column:
    return F.floor((F.col("number") - 1) / RUN).cast("long").alias("run")


def _build(nodes: DataFrame) -> DataFrame:
    """The logs over numbered ``nodes`` (tree, number, size, node), one row per run.

    ``root`` is the root of the run's tree and ``above`` its siblings beyond the run.
    """
    logs = stored(
        nodes.select("tree", _run(), "number", "size", "node")
        .groupBy("tree", "run")
        .applyInArrow(_append_run, "tree string, run long, size long, log array<string>"),
        "manifest-log",
    )
    last = F.element_at("log", -1)
    higher = logs.where(F.col("size") > RUN).select(
        F.struct("run").alias("row"), "tree", (F.col("run") + 1).alias("number"),
        F.ceil(F.col("size") / RUN).cast("long").alias("size"), last.alias("node"),
    )
    none = F.array().cast(PROOF)
    if higher.isEmpty():
        return logs.withColumn("root", last).withColumn("above", none)
    proved = _siblings(higher, _build(higher)).select(
        "tree", F.col("row.run").alias("run"), "root", F.col("proof").alias("above")
    )
    return logs.join(proved, ["tree", "run"], "left").select(
        *logs.columns, F.coalesce("root", last).alias("root"), F.coalesce("above", none).alias("above")
    )


def _siblings(nodes: DataFrame, runs: DataFrame) -> DataFrame:
    """Numbered ``nodes`` with their ``proof`` and the columns that ``runs`` gives their run."""
    given = [c for c in runs.columns if c not in ("tree", "run", "size", "log", "above")]
    schema = StructType([
        *[f for f in nodes.schema.fields if f.name in ("row", "tree")],
        *[StructField(c, runs.schema[c].dataType) for c in given],
        *StructType.fromDDL(f"proof {PROOF}").fields,
    ])

    def look_up(members: pa.Table, run: pa.Table) -> pa.Table:
        members = members.sort_by("number")
        log, size = run["log"][0].as_py(), len(members)
        above = [(s["before"], s["after"]) for s in run["above"][0].as_py()]
        proofs = [path + above for path in paths(log, size, height(run["size"][0].as_py()))]
        flat = [pair for proof in proofs for pair in proof]
        siblings = pa.StructArray.from_arrays(
            [pa.array([p[side] for p in flat], pa.string()) for side in (0, 1)],
            fields=list(_SIBLINGS),
        )
        width = len(proofs[0])
        starts = pa.array(range(0, size * width + 1, width) if width else [0] * (size + 1), pa.int32())
        columns = {c: members[c] for c in ("row", "tree")}
        columns |= {c: pa.repeat(run[c][0], size) for c in given}
        return pa.table(columns | {"proof": pa.ListArray.from_arrays(starts, siblings)})

    left = nodes.withColumn("run", _run()).groupBy("tree", "run")
    return left.cogroup(runs.groupBy("tree", "run")).applyInArrow(look_up, schema)


def height(size: int) -> int:
    """The levels that a builder adds in a tree of ``size`` leaves."""
    return next((h for h in range(LEVELS) if ARITY**h >= size), LEVELS)


def append_nodes(leaves: list[str], levels: int) -> list[str]:
    """All nodes of the subtree over ``leaves``, each right after its last child."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def append(level: int, node: str) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < levels and len(waiting[level]) == ARITY:
            close(level)

    def close(level: int) -> None:
        parent = hashlib.sha256("".join(waiting[level]).encode()).hexdigest()
        waiting[level].clear()
        append(level + 1, parent)

    for leaf in leaves:
        append(0, leaf)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def position(level: int, index: int, size: int, levels: int) -> int:
    """Where the log over ``size`` leaves holds node ``index`` of ``level``, from 0.

    A node is written once its last leaf is there, say the e-th.  Before it stand the
    leaves up to e, every node of its own level and below that ends by then, and the
    higher nodes that ended earlier.
    """
    end = min((index + 1) * ARITY**level, size)
    lower = sum(-(-end // ARITY**m) for m in range(1, level + 1))
    higher = sum((end - 1) // ARITY**m for m in range(level + 1, levels + 1))
    return end + lower + higher - 1


def paths(log: list[str], size: int, levels: int) -> list[list[tuple[str, str]]]:
    """Per leaf, the siblings before and after it on every level of the run."""
    beside = []
    for level in range(levels):
        width = -(-size // ARITY**level)
        row = [log[position(level, n, size, levels)] for n in range(width)]
        pairs = []
        for n in range(width):
            first = n - n % ARITY
            pairs.append(("".join(row[first:n]), "".join(row[n + 1 : first + ARITY])))
        beside.append(pairs)
    return [[beside[m][n // ARITY**m] for m in range(levels)] for n in range(size)]


def _append_run(members: pa.Table) -> pa.Table:
    members = members.sort_by("number")
    size = members["size"][0].as_py()
    log = append_nodes(members["node"].to_pylist(), height(size))
    return pa.table({
        "tree": members["tree"][:1], "run": members["run"][:1], "size": members["size"][:1],
        "log": pa.array([log], pa.list_(pa.string())),
    })
