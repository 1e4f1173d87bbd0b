import math
import random

from pyspark.sql import functions as F

from salesmart.operators import assign_batches, number_rows, running_sum, sample_rows
from salesmart.operators.components import connected_components
from salesmart.plans.identity import customer_identity_groups
from tests.rows import line, lines


def test_global_numbers_match_a_plain_sort(spark):
    rnd = random.Random(7)
    data = [(rnd.choice([None, "a", "b", "c"]), rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(data, "k string, v int, id int")
    order = [F.col("k").asc_nulls_last(), F.col("v").desc(), F.col("id").asc()]
    got = [r.id for r in number_rows(df, order, "n", num_partitions=7).orderBy("n").collect()]
    want = [t[2] for t in sorted(data, key=lambda t: (t[0] is None, t[0] or "", -t[1], t[2]))]
    assert got == want
    nums = sorted(r.n for r in number_rows(df, order, "n", num_partitions=7).collect())
    assert nums == list(range(1, 3001))


def test_numbers_within_groups_do_not_depend_on_shuffle_reuse(spark):
    rnd = random.Random(11)
    data = [(rnd.choice([None, "", "a", "a", "a", "b"]), rnd.randint(0, 9), i) for i in range(4000)]
    df = spark.createDataFrame(data, "k string, v int, id int").repartition(9)
    order = [F.col("k").asc_nulls_first(), F.col("v"), F.col("id")]
    want, seen = {}, {}
    for k, v, i in sorted(data, key=lambda t: (t[0] is not None, t[0] or "", t[1], t[2])):
        want[i] = seen[k] = seen.get(k, 0) + 1
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        grouped = number_rows(df, order, "n", num_partitions=6, within=["k"])
        assert {r.id: r.n for r in grouped.collect()} == want
        # Ties in the sort keys: any order, but every number once.
        tied = number_rows(df.drop("id"), [F.col("v")], "n", num_partitions=6)
        assert sorted(r.n for r in tied.collect()) == list(range(1, 4001))
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_running_sum_matches_python(spark):
    data = [(i, float(i % 13)) for i in range(1000)]
    df = spark.createDataFrame(data, "id int, x double")
    got = {r.id: r.c for r in running_sum(df, [F.col("id")], "x", "c", num_partitions=5).collect()}
    acc = 0.0
    for i, x in data:
        acc += x
        assert math.isclose(got[i], acc)


def test_401_rows_make_batches_of_200_200_and_1(spark):
    df = lines(spark, *[line(order_id=f"O-{i:04d}") for i in range(401)])
    sizes = sorted(r["count"] for r in assign_batches(df, 200).groupBy("batch_no").count().collect())
    assert sizes == [1, 200, 200]


def test_sample_is_reproducible_and_a_subset(spark):
    df = spark.range(20000).repartition(4)
    a = sorted(r.id for r in sample_rows(df, 0.01, seed=3).collect())
    b = sorted(r.id for r in sample_rows(df, 0.01, seed=3).collect())
    assert a == b and len(set(a)) == len(a)
    n = 20000
    assert abs(len(a) - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99)


def _union_find(pairs):
    parent = {}
    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    membership = [(f"i{rnd.randint(0, 300):03d}", f"g{rnd.randint(0, 200):03d}") for _ in range(500)]
    df = spark.createDataFrame(membership, "item string, group string")
    got = {r.item: r.component for r in connected_components(df).collect()}
    by_group = {}
    for i, g in membership:
        by_group.setdefault(g, []).append(i)
    pairs = [(i, i) for i, _ in membership]
    for items in by_group.values():
        pairs += [(items[0], x) for x in items[1:]]
    want = _union_find(pairs)
    assert got == want


def test_identity_ignores_case_and_outer_spaces(spark):
    # Made-up customers: one person under three ids and case variants.
    df = lines(
        spark,
        line(customer_id="A-1", customer_name="Ann Bell"),
        line(customer_id="A-2", customer_name=" ann bell "),
        line(customer_id="A-3", customer_name="ANN BELL", city="Lyon"),
        line(customer_id="A-4", customer_name="Ann Bell", city="Paris"),
        line(customer_id="A-5", customer_name=None),
    )
    got = {r.customer_id: (r.group_id, r.group_size) for r in customer_identity_groups(df).collect()}
    assert got == {"A-1": ("A-1", 3), "A-2": ("A-1", 3), "A-3": ("A-1", 3)}


def _brute_pairs(baskets, m):
    orders = {}
    for o, p in baskets:
        if o is not None and p is not None:
            orders.setdefault(o, set()).add(p)
    counts = {}
    for items in orders.values():
        items = sorted(items)
        for i, a in enumerate(items):
            for b in items[i + 1:]:
                counts[(a, b)] = counts.get((a, b), 0) + 1
    return {k: v for k, v in counts.items() if v >= m}


def test_product_pairs_exact_with_heavy_orders(spark):
    from salesmart.plans.reports import product_pair_counts

    rnd = random.Random(5)
    baskets = [(f"o{rnd.randint(0, 60)}", f"p{rnd.randint(0, 12)}") for _ in range(400)]
    # Two very large orders holding every product, and repeated lines.
    baskets += [("big1", f"p{i}") for i in range(13)] + [("big2", f"p{i}") for i in range(13)]
    baskets += [(None, "p1"), ("o1", None)] + baskets[:20]
    df = lines(spark, *[line(order_id=o, product_id=p) for o, p in baskets])
    want = _brute_pairs(baskets, 3)
    for threshold in (64, 8, 3):
        got = {(r.product_a, r.product_b): r.order_count
               for r in product_pair_counts(df, 3, block_products=threshold).collect()}
        assert got == want, threshold
    many = baskets + [(f"big{i}", f"p{j}") for i in range(3, 6) for j in range(13)]
    df2 = lines(spark, *[line(order_id=o, product_id=p) for o, p in many])
    got = {(r.product_a, r.product_b): r.order_count
           for r in product_pair_counts(df2, 3, block_products=8).collect()}
    assert got == _brute_pairs(many, 3)


def test_require_columns_names_every_missing_one(spark):
    import pytest
    from salesmart.operators import require_columns
    from salesmart.operators.rows import MissingColumns

    df = spark.createDataFrame([(1, 2, 3)], "sales int, extra int, quantity int")
    assert require_columns(df, ["sales", "quantity"]) is df
    with pytest.raises(MissingColumns, match="profit, market"):
        require_columns(df, ["sales", "profit", "market"])


def test_dedupe_by_key_picks_lowest_with_nulls_last(spark):
    from salesmart.operators import dedupe_by_key

    df = spark.createDataFrame(
        [("k", None, 1), ("k", "b", 2), ("k", "a", 3), (None, "z", 4), (None, "y", 5)],
        "key string, name string, n int",
    )
    got = {tuple(r) for r in dedupe_by_key(df, ["key"], ["name"]).collect()}
    assert got == {("k", "a", 3), (None, "y", 5)}


def test_a_long_chain_settles_and_keeps_components_apart(spark):
    from salesmart.operators.components import connected_components

    rows = [(n + k, n) for n in range(1000) for k in (0, 1)] + [(5000, 7000), (5001, 7000)]
    df = spark.createDataFrame(rows + [(9000, 9000)], "item long, group long")
    got = {r.item: r.component for r in connected_components(df).collect()}
    assert all(got[n] == 0 for n in range(1001))
    assert (got[5000], got[5001], got[9000]) == (5000, 5000, 9000)
