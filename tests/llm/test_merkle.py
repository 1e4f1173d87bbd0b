"""The dataset manifest against plain trees, on rows made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from salesmart.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


def test_logs_hold_every_node_where_its_address_says():
    for size in [1, 2, 7, 8, 9, 63, 64, 65, 130, 512, 513, 700]:
        leaves = [sha(str(n)) for n in range(size)]
        levels = merkle.height(size)
        log = merkle.append_nodes(leaves, levels)
        assert log[-1] == plain_tree(leaves)
        row = leaves
        for level in range(levels + 1):
            assert [log[merkle.position(level, n, size, levels)] for n in range(len(row))] == row
            row = [sha("".join(row[i : i + 8])) for i in range(0, len(row), 8)]


def test_every_row_proves_the_root(spark):
    """Trees of one row, of NULL, and of more rows than one builder takes; repeated keys."""
    sizes = {None: 3, "": 1, "b": 9, "a": merkle.RUN + 70}
    data = [(n % max(1, size - 2) or None, lang, "x" * n, "old", n)
            for lang, size in sizes.items() for n in range(size)]
    rows = spark.createDataFrame(data, "id long, lang string, text string, root string, run long")
    rows = rows.select("*", merkle.leaf_digest(F.col("id"), F.col("text")).alias("leaf"))
    proved = merkle.prove(rows.repartition(5), "id", "leaf", "lang")
    assert proved.columns == ["id", "lang", "text", "run", "leaf", "subroot", "root", "proof"]
    got = proved.withColumn("folded", merkle.folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert len(got) == len(data)
    trees = {}
    for lang in sizes:
        mine = sorted((r for r in got if r.lang == lang), key=lambda r: (r.id is not None, r.id or 0, r.leaf))
        trees[lang] = plain_tree([r.leaf for r in mine])
        assert {r.subroot for r in mine} == {trees[lang]}
    root = plain_tree([trees[lang] for lang in (None, "", "a", "b")])
    assert {r.root for r in got} == {r.folded for r in got} == {root}


def test_leaves_tell_null_empty_and_shifted_fields_apart(spark):
    made = [(None, "ab"), ("", "ab"), ("a", "b"), ("ab", ""), ("ab", None), ("é", "b")]
    df = spark.createDataFrame(made, "a string, b string")
    leaves = [r[0] for r in df.select(merkle.leaf_digest(F.col("a"), F.col("b"))).collect()]
    assert leaves == [sha(t) for t in ("-2:ab", "0:2:ab", "1:a1:b", "2:ab0:", "2:ab-", "2:é1:b")]


def test_empty_table_has_no_proofs(spark):
    empty = spark.createDataFrame([], "id long, lang string, leaf string")
    assert merkle.prove(empty, "id", "leaf", "lang").collect() == []
