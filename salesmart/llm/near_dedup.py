"""Group near-duplicate documents: banded MinHash with sequential Bayesian verification.

1. Every text becomes its set of word shingles and a MinHash signature.  Documents with
   equal sets form one class, and only one of each class goes on.
2. Signatures are cut into bands; documents that agree in a band share a bucket.  Every
   member is first paired with its buckets' pivots, so a bucket with a third of all
   documents costs one pair per member.
3. A pair's signatures are compared batch by batch.  After each batch the posterior
   probability that the pair reaches the wanted similarity decides whether it goes on;
   survivors are verified on their full shingle sets.
4. Buckets that still hold several components are searched again, each member against
   those of other components, best signatures first, until no untested pair is left.
   Pairs within one component need no test, so a group of copies is never paired in full.

With ``BANDS`` bands of ``ROWS`` values a pair at similarity 0.8 misses every bucket with
probability 2e-6.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import LOWER, map_texts, split_words
from salesmart.operators.components import edge_components
from salesmart.session import stored

BANDS, ROWS, BATCH = 25, 4, 20
HASHES = BANDS * ROWS
_FACTORS = np.random.default_rng(7).integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SKETCH = "doc long, n_shingles long, set_id binary, signature binary"


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    bounds, words = split_words(texts, LOWER)
    hashed = np.array(
        [xxhash.xxh3_64_intdigest(w) for w in words.dictionary.cast(pa.large_binary()).to_pylist()],
        np.uint64,
    )
    flat = hashed[words.indices.to_numpy()]
    joined = np.zeros(max(len(flat) - width + 1, 0), np.uint64)
    for n in range(width):
        joined = _mixed(joined * _STEP + flat[n : n + len(joined)])
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= width:
            yield np.unique(joined[a : b - width + 1])
        elif b > a:
            whole = np.uint64(b - a)
            for value in flat[a:b]:
                whole = _mixed(np.array([whole]) * _STEP + value)[0]
            yield np.array([whole])
        else:
            yield np.zeros(0, np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(31))


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the shingles, as 32-bit numbers."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for n in range(0, len(shingles), 4096):
        values = np.multiply.outer(_FACTORS, shingles[n : n + 4096])
        np.minimum(least, values.min(axis=1), out=least)
    return (least >> np.uint64(16)).astype(np.uint32)


def least_matches(similarity: float, miss: float) -> list[int]:
    """After each batch, the matches a pair needs to go on.

    With fewer, the posterior probability of reaching ``similarity`` (uniform prior)
    is below ``miss``.
    """
    at = (np.arange(20_000) + 0.5) / 20_000
    bounds = []
    for seen in range(BATCH, HASHES + 1, BATCH):
        for matches in range(seen + 1):
            logs = matches * np.log(at) + (seen - matches) * np.log1p(-at)
            density = np.exp(logs - logs.max())
            if density[at >= similarity].sum() >= miss * density.sum():
                break
        bounds.append(matches)
    return bounds


def surviving(
    one: np.ndarray, two: np.ndarray, i: np.ndarray, j: np.ndarray, bounds: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs (row i of ``one``, row j of ``two``) stay after every batch, and their matches."""
    alive = np.arange(len(i))
    matches = np.zeros(len(i), np.int64)
    for batch, bound in enumerate(bounds):
        part = slice(batch * BATCH, (batch + 1) * BATCH)
        matches += (one[i[alive], part] == two[j[alive], part]).sum(axis=1)
        stay = matches >= bound
        alive, matches = alive[stay], matches[stay]
    return alive, matches


def _signatures(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint32).reshape(-1, HASHES)


def group_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    miss: float = 1e-4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: (key, n_shingles, component_id, kept).

    Words are runs without ASCII white space, A-Z lower-cased.  Two documents are linked
    when their sets of ``width``-word shingles share at least ``percent`` percent of their
    union.  ``component_id`` is the smallest key reachable over links, and ``kept`` marks
    that document.  NULL and empty texts have no shingles and are linked with nothing.
    Keys should be unique; rows that share one count as one document.
    """

    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, sets, signatures = [], [], []
        for shingles in shingle_sets(batch.column(1), width):
            sizes.append(len(shingles))
            full = len(shingles) > 0
            sets.append(xxhash.xxh3_128_digest(shingles.tobytes()) if full else None)
            signatures.append(minhash(shingles).tobytes() if full else None)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
             pa.array(signatures, pa.binary())],
            ["doc", "n_shingles", "set_id", "signature"],
        )

    texts = documents.select(
        F.col(key).cast("long").alias("doc"), F.col(text).cast("string").alias("text")
    )
    sketches = stored(map_texts(texts, "text", _SKETCH, sketch), "sketches")
    classes = stored(
        sketches.where("set_id IS NOT NULL AND doc IS NOT NULL")
        .groupBy("set_id")
        .agg(F.min("doc").alias("doc"), F.first("signature").alias("signature")),
        "shingle-classes",
    )
    members = stored(_bucket_members(classes), "buckets")
    links = _links(texts, classes, members, width, percent, miss)
    components = edge_components(links)
    named = classes.select("set_id", F.col("doc").alias("lowest")).join(
        components, F.col("lowest") == F.col("node"), "left"
    ).select("set_id", F.coalesce("component", "lowest").alias("component"))
    component = F.coalesce("component", "doc")
    return sketches.join(named, "set_id", "left").select(
        F.col("doc").alias(key), "n_shingles", component.alias("component_id"),
        (F.col("doc") == component).alias("kept"),
    )


def _bucket_members(classes: DataFrame) -> DataFrame:
    """(bucket, doc, pivot) for every bucket with two members or more."""
    size = ROWS * 4
    bands = F.array(*[
        F.xxhash64(F.lit(n), F.substring("signature", n * size + 1, size)) for n in range(BANDS)
    ])
    bucketed = classes.select("doc", F.explode(bands).alias("bucket"))
    order = F.struct(F.xxhash64("doc").alias("order"), "doc")
    pivots = (
        bucketed.groupBy("bucket")
        .agg(F.min(order).alias("low"), F.max(order).alias("high"))
        .where("low != high")
        .select("bucket", F.col("low.doc").alias("pivot"))
    )
    return bucketed.join(pivots, "bucket")


def _links(texts, classes, members, width: int, percent: int, miss: float) -> DataFrame:
    """(a, b) links that connect all documents which links of any kind connect."""
    bounds = least_matches(percent / 100, miss)
    involved = members.select("doc").distinct()

    def read_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [s.tobytes() for s in shingle_sets(batch.column(1), width)]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sets, pa.binary())], ["doc", "shingles"]
        )

    # Only pairs that survive their signatures need full sets.
    signed = classes.select("doc", "signature")
    pairs = members.where("doc != pivot").select(F.col("doc").alias("a"), F.col("pivot").alias("b"))
    tried = stored(_compare(pairs.distinct(), signed, bounds), "star-pairs")
    sets = stored(
        map_texts(texts.join(involved, "doc", "left_semi"), "text",
                  "doc long, shingles binary", read_sets).dropDuplicates(["doc"]),
        "shingle-sets",
    )
    best = tried.groupBy("a").agg(F.max_by("b", F.struct("matches", "b")).alias("b"))
    tested = stored(_verify(best, sets, percent), "verified")
    most = 4
    while True:
        components = edge_components(tested.where("linked"))
        open_buckets = _open_buckets(members, components)
        more = _search_buckets(open_buckets, signed, tested, bounds, most)
        found = stored(_verify(more, sets, percent), "verified")
        if found.isEmpty():
            return tested.where("linked").select("a", "b")
        tested = stored(tested.unionByName(found), "tested")
        most *= 4


def _compare(pairs: DataFrame, signed: DataFrame, bounds: list[int]) -> DataFrame:
    """The pairs whose signatures survive every batch, with their matches."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                one, two = _signatures(frame["one"]), _signatures(frame["two"])
                every = np.arange(len(frame))
                alive, matches = surviving(one, two, every, every, bounds)
                yield frame[["a", "b"]].iloc[alive].assign(matches=matches)

    one = signed.select(F.col("doc").alias("a"), F.col("signature").alias("one"))
    two = signed.select(F.col("doc").alias("b"), F.col("signature").alias("two"))
    return pairs.join(one, "a").join(two, "b").mapInPandas(compare, "a long, b long, matches long")


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b, linked): whether the full sets of each pair are similar enough."""

    @F.pandas_udf("boolean")
    def linked(one: pd.Series, two: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(one, two):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            total = len(a) + len(b)
            shared = total - len(np.unique(np.concatenate([a, b])))
            out.append(100 * shared >= percent * (total - shared))
        return pd.Series(out, dtype=bool)

    one = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("one"))
    two = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("two"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", linked("one", "two").alias("linked"))


def _open_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members of buckets that hold several components: (bucket, doc, component, largest).

    ``largest`` marks the members of the component with most members in the bucket.
    """
    named = members.join(components, F.col("doc") == F.col("node"), "left").select(
        "bucket", "doc", F.coalesce("component", "doc").alias("component")
    )
    counts = named.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    top = (
        counts.groupBy("bucket")
        .agg(F.max_by("component", F.struct("n", "component")).alias("top"),
             F.count(F.lit(1)).alias("parts"), F.sum("n").alias("size"))
        .where("parts > 1")
    )
    return named.join(top, "bucket").select(
        "bucket", "doc", "component", (F.col("component") == F.col("top")).alias("largest"), "size"
    )


def _search_buckets(
    open_buckets: DataFrame, signed: DataFrame, tested: DataFrame, bounds: list[int], most: int,
    block_rows: int = 1024,
) -> DataFrame:
    """Up to ``most`` untested pairs per document with members of other components.

    Members outside a bucket's largest component are compared with all its members.
    Small buckets share a group; large ones are cut into blocks, and each pair of blocks
    goes to a group of its own.
    """
    blocks = (1 + F.floor(F.col("size") / block_rows)).cast("int")
    rows = open_buckets.join(signed, "doc").withColumn("blocks", blocks).withColumn(
        "own", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    )
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    before = tested.where("NOT linked").select("a", "b").union(
        tested.where("NOT linked").select("b", "a"))
    done = before.groupBy("a").agg(F.count(F.lit(1)).alias("done"))
    asking = (
        rows.where("NOT largest")
        .join(done, F.col("doc") == F.col("a"), "left")
        .select("bucket", "doc", "component", "signature", F.col("own").alias("i"),
                every.alias("j"), (F.coalesce("done", F.lit(0)) + most).alias("quota"))
    )
    offered = rows.select("bucket", "doc", "component", "signature", every.alias("i"),
                          F.col("own").alias("j"), F.lit(0).cast("long").alias("quota"))

    cells = 1 + asking.count() // block_rows

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("bucket", kind="stable")
        asks, offers = group[group["quota"] > 0], group[group["quota"] == 0]
        if asks.empty or offers.empty:
            return pd.DataFrame({"a": [], "b": [], "matches": []}, dtype="int64")
        one, two = _signatures(asks["signature"]), _signatures(offers["signature"])
        buckets = offers["bucket"].to_numpy()
        first = np.searchsorted(buckets, asks["bucket"].to_numpy(), "left")
        sizes = np.searchsorted(buckets, asks["bucket"].to_numpy(), "right") - first
        asked, held = asks["component"].to_numpy(), offers["component"].to_numpy()
        out = []
        # Askers in steps of bounded numbers of pairs.
        steps = np.unique(np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum(), 200_000)))
        for begin, end in zip(steps, [*steps[1:], len(asks)]):
            count = sizes[begin:end]
            i = np.repeat(np.arange(begin, end), count)
            j = np.arange(count.sum()) + np.repeat(first[begin:end] - np.cumsum(count) + count, count)
            other = asked[i] != held[j]
            i, j = i[other], j[other]
            alive, matches = surviving(one, two, i, j, bounds)
            out.append(pd.DataFrame({
                "a": asks["doc"].to_numpy()[i[alive]], "b": offers["doc"].to_numpy()[j[alive]],
                "matches": matches, "quota": asks["quota"].to_numpy()[i[alive]],
            }))
        pairs = pd.concat(out).drop_duplicates(["a", "b"])
        pairs = pairs.sort_values(["a", "matches", "b"], ascending=[True, False, True])
        return pairs[pairs.groupby("a").cumcount() < pairs["quota"]][["a", "b", "matches"]]

    found = (
        asking.unionByName(offered)
        .groupBy(F.pmod("bucket", F.lit(cells)).alias("cell"), "i", "j")
        .applyInPandas(search, "a long, b long, matches long")
        .distinct()
        .join(before, ["a", "b"], "left_anti")
    )
    best = found.groupBy("a").agg(
        F.slice(F.sort_array(F.collect_set(F.struct("matches", "b")), False), 1, most).alias("best")
    )
    pair = best.select("a", F.explode("best.b").alias("b"))
    return pair.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    miss: float = 1e-4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``documents`` with only the lowest key of each group of near duplicates."""
    groups = group_near_duplicates(documents, width, percent, miss, key, text)
    gone = stored(groups.where("NOT kept").select(F.col(key).alias("_gone")), "near-duplicates")
    return documents.join(gone, documents[key] == gone["_gone"], "left_anti")
