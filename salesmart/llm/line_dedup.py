"""Remove lines that repeat an earlier line exactly or almost.

Lines are compared without case and punctuation; those too short for a search by words
only go if they are repeated exactly.  Equal lines are found by hash.  The rest are found
by their rarest word pairs: an edit changes at most two neighbouring pairs, so of two
similar lines each has only a known number of pairs that the other lacks.  Sorted from rare to common, one pair more than that is sure to hold a
shared one (prefix filtering), and no similar line is missed.

Where a few lines share such a pair, each is a candidate for each.  More are first compared
with one of them, another for every pair, then with those of other groups only, so a group
of copies is never compared in full.  Each connected group keeps one line: its first in the
corpus.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.parts import by_document, cut_parts, later_places
from salesmart.llm.words import LOWER, map_texts, split_words
from salesmart.operators.components import edge_components
from salesmart.session import stored

SLOTS = 1 << 16
SKETCH_BITS = 256
#: So many lines with a common word pair are listed as pairs at once.
FEW = 4
#: Lines with about so many words share a bucket, whose keys are matched in one go.
BUCKET_WORDS = 1 << 20
_SKETCH = [f"bits_{n}" for n in range(SKETCH_BITS // 64)]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NORMAL = bytearray(LOWER)
for _b in range(128):
    if not (chr(_b).isalnum() or _b in b"\n"):
        _NORMAL[_b] = 32
_PLACES = "line long, doc long, part int, words int, " + ", ".join(f"{c} long" for c in _SKETCH)


def _lines(text: str) -> list[bytes]:
    """Every line of ``text`` as compared."""
    return text.encode("utf-8", "replace").translate(bytes(_NORMAL)).split(b"\n")


def _hashes(words: pa.Array) -> np.ndarray:
    hashed = [xxhash.xxh3_64_intdigest(w) for w in words.cast(pa.large_binary()).to_pylist()]
    return np.array(hashed, np.uint64)


def most_edits(words, similarity: float):
    """The word edits that a line of so many words may have within ``similarity``."""
    return np.floor((1 - similarity) * words + 1e-9).astype(np.int64)


def sketch(bounds: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Four numbers per line: for each of 256 word classes, whether its count is odd.

    An edit changes two of these bits at most.
    """
    out = np.zeros((len(bounds) - 1, SKETCH_BITS), np.uint8)
    # In steps, so the table of counts stays small.
    step = 4096
    for n in range(0, len(out), step):
        cuts = bounds[n : n + step + 1]
        owner = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        classes = (hashes[cuts[0] : cuts[-1]] % np.uint64(SKETCH_BITS)).astype(np.int64)
        counts = np.bincount(owner * SKETCH_BITS + classes, minlength=(len(cuts) - 1) * SKETCH_BITS)
        out[n : n + step] = counts.reshape(-1, SKETCH_BITS) & 1
    return np.packbits(out, axis=1).view(np.int64)


def rare_pairs(
    bounds: np.ndarray, hashes: np.ndarray, common: np.ndarray, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """(line number, key) of each line's rarest word pairs, as many as similar lines need.

    ``common`` says how common the words of each slot are.  It only has to be the same for
    all lines; the better it is, the fewer lines share a key.  Below a similarity of
    0.75 all pairs of a line may change, so there single words are taken.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    # In steps, so that a line's number, a rank and a hash fit in one number to sort by.
    step = 1 << 16
    for n in range(0, len(bounds) - 1, step):
        cuts = bounds[n : n + step + 1]
        owner, keys = _rarest(np.diff(cuts), hashes[cuts[0] : cuts[-1]], common, similarity)
        found.append((owner + n, keys))
    return tuple(np.concatenate(column) for column in zip(*found))


def _rarest(
    sizes: np.ndarray, hashes: np.ndarray, common: np.ndarray, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    owner = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    rank = common[(hashes % np.uint64(SLOTS)).astype(np.int64)].astype(np.uint64)
    needed = most_edits(sizes, similarity) + 1
    keys = hashes
    if similarity >= 0.75:
        needed = 2 * needed
        sizes = np.maximum(sizes - 1, 0)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        keys = hashes[inside] * _STEP + hashes[inside + 1]
        rank, owner = rank[inside] + rank[inside + 1], owner[inside]
    # 16 bits of line number, 9 of rank, 39 of hash; equal keys of different pairs only cost a test.
    keys = np.sort(owner << np.uint64(48) | rank << np.uint64(39) | keys >> np.uint64(25))
    # Every time that a pair stands in the line counts, but lines that share its second
    # time share its first too, so one key is enough.
    taken = np.arange(len(keys)) < np.repeat(np.cumsum(sizes) - sizes + needed, sizes)
    taken[1:] &= keys[1:] != keys[:-1]
    keys = keys[taken]
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1)


def _short_lines(batch: pa.RecordBatch, least_words: int) -> tuple[list, list, list]:
    """Document, number and text of every other line that is not blank.

    A line break stands before the text, so that it never equals a longer line's words.
    """
    docs, parts, lines = [], [], []
    for doc, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        if doc is not None and content:
            for n, (line, words) in enumerate(zip(content.split("\n"), _lines(content))):
                if len(words.split()) < least_words and line.strip():
                    docs.append(doc)
                    parts.append(n)
                    lines.append(b"\n" + " ".join(line.split()).encode("utf-8", "replace"))
    return docs, parts, lines


def _read_lines(batch: pa.RecordBatch, least_words: int) -> tuple[list, list, pa.Array]:
    """Document, number and words of every line with at least ``least_words`` words."""
    docs, parts, lines = [], [], []
    for doc, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        if doc is not None and content:
            for n, line in enumerate(_lines(content)):
                words = line.split()
                if len(words) >= least_words:
                    docs.append(doc)
                    parts.append(n)
                    lines.append(b" ".join(words))
    return docs, parts, pa.array(lines, pa.binary()).cast(pa.large_string())


def _word_hashes(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each line's words begin and end, and the hash of every word."""
    bounds, words = split_words(lines, LOWER)
    return bounds, _hashes(words.dictionary)[words.indices.to_numpy()]


def line_places(texts: DataFrame, least_words: int) -> DataFrame:
    """(line, doc, part) of every line that is not blank, and its sketch.

    ``words`` is 0 for lines with fewer than ``least_words`` words.
    """

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        docs, parts, lines = _read_lines(batch, least_words)
        bounds, hashes = _word_hashes(lines)
        more_docs, more_parts, short = _short_lines(batch, least_words)
        bits = np.pad(sketch(bounds, hashes), ((0, len(short)), (0, 0)))
        sizes = np.pad(np.diff(bounds), (0, len(short))).astype(np.int32)
        ids = np.concatenate([_hashes(lines), _hashes(pa.array(short, pa.binary()))])
        return pa.RecordBatch.from_arrays(
            [pa.array(ids.view(np.int64)), pa.array(docs + more_docs, pa.int64()),
             pa.array(parts + more_parts, pa.int32()), pa.array(sizes),
             *[pa.array(column) for column in bits.T.copy()]],
            ["line", "doc", "part", "words", *_SKETCH],
        )

    return map_texts(texts, "text", _PLACES, find)


def _common_words(texts: DataFrame) -> np.ndarray:
    """How common the words of each slot are in all documents, on a scale of 0 to 255."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, words = split_words(batch.column(1), bytes(_NORMAL))
        uses = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
        slot = (_hashes(words.dictionary) % np.uint64(SLOTS)).astype(np.int64)
        counts = np.bincount(slot, uses, SLOTS).astype(np.int64)
        slots = np.flatnonzero(counts)
        return pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], ["slot", "n"])

    counted = map_texts(texts, "text", "slot long, n long", count).groupBy("slot").agg(F.sum("n"))
    common = np.zeros(SLOTS, np.uint8)
    for slot, n in counted.collect():
        common[slot] = min(255, int(8 * np.log2(1 + n)))
    return common


def _packed(keys: np.ndarray, lines: np.ndarray, buckets: int) -> pa.RecordBatch:
    """The keys and their lines as one row of bytes per bucket, which takes half the room."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    keys, lines = keys[order], lines[order]
    used, starts = np.unique(bucket[order], return_index=True)
    ends = [*starts[1:], len(keys)]
    return pa.RecordBatch.from_arrays(
        [pa.array(used), *[pa.array([v[i:j].tobytes() for i, j in zip(starts, ends)], pa.binary())
                           for v in (keys, lines)]],
        ["bucket", "keys", "lines"],
    )


def _sharing(keys: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, ...]:
    """(key, a, b, whether the key is left out) for keys of several lines; see :func:`lines_by_pair`."""
    order = np.argsort(keys)
    keys, lines = keys[order], lines[order]
    same = keys[1:] == keys[:-1]
    several = np.append(same, False) | np.insert(same, 0, False)
    keys, lines = keys[several], lines[several]
    # The first line of each key is its pivot, so their order differs from key to key.
    mixed = (lines ^ keys) * _STEP
    order = np.lexsort((mixed ^ (mixed >> np.uint64(32)), keys))
    keys, lines = keys[order], lines[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (lines[1:] != lines[:-1])
    keys, lines = keys[new], lines[new]
    _, starts, of, sizes = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    many = sizes[of] > FEW
    found = [(keys[many], lines[many], lines[starts[of[many]]], np.zeros(many.sum(), bool))]
    for apart in range(1, FEW):
        pair = np.flatnonzero((keys[apart:] == keys[:-apart]) & ~many[apart:])
        found.append((keys[pair], lines[pair + apart], lines[pair], np.ones(len(pair), bool)))
    return tuple(np.concatenate(column) for column in zip(*found))


def lines_by_pair(texts: DataFrame, least_words: int, similarity: float, words: int) -> DataFrame:
    """(key, a, b) for rare word pairs that stand in several lines.

    Up to ``FEW`` lines with a common pair give all pairs of them, without a key.  More give
    one row per line ``a``, with one of them as pivot ``b``.  The pivot differs from key to
    key: in a large group of near copies, a line too far from one pivot is likely to be
    linked by another.  ``words`` is about how many words all different lines have.
    """
    common = _common_words(texts)
    buckets = 1 + words // BUCKET_WORDS

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines = _read_lines(batch, least_words)[2].unique()
        owner, keys = rare_pairs(*_word_hashes(lines), common, similarity)
        return _packed(keys, _hashes(lines)[owner], buckets)

    def match(rows: pa.Table) -> pa.Table:
        keys, lines = (
            np.frombuffer(b"".join(rows[c].to_pylist()), np.uint64) for c in ("keys", "lines")
        )
        key, a, b, alone = _sharing(keys, lines)
        return pa.table(
            [pa.array(key.view(np.int64), mask=alone), pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
            ["key", "a", "b"],
        )

    packed = map_texts(texts, "text", "bucket long, keys binary, lines binary", find)
    return packed.groupBy("bucket").applyInArrow(match, "key long, a long, b long")


def _changed_bits():
    """In how many bits the sketches of lines ``a`` and ``b`` differ."""
    return sum(F.bit_count(F.col(f"a_{c}").bitwiseXOR(F.col(f"b_{c}"))) for c in _SKETCH)


def _maybe_similar(similarity: float):
    """Whether the lengths and sketches of lines ``a`` and ``b`` allow them to be similar."""
    most = F.floor((1 - similarity) * F.greatest("a_words", "b_words") + 1e-9)
    return (F.abs(F.col("a_words") - F.col("b_words")) <= most) & (_changed_bits() <= 2 * most)


def _named(lines: DataFrame, name: str) -> DataFrame:
    """The sketches of ``lines`` with ``name`` before each column."""
    rest = [F.col(c).alias(f"{name}_{c}") for c in ("words", *_SKETCH)]
    return lines.select(F.col("line").alias(name), *rest)


def _possible_pairs(members: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """(a, b, changed): the listed pairs that lengths and sketches allow to be similar."""
    pairs = members.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    joined = pairs.distinct().join(_named(lines, "a"), "a").join(_named(lines, "b"), "b")
    return joined.where(_maybe_similar(similarity)).select("a", "b", _changed_bits().alias("changed"))


def _closest_pairs(possible: DataFrame) -> DataFrame:
    """(a, b): up to three of each line's possible pairs.

    These are the one with the closest sketch and two random ones: enough to connect
    most of a large group, whose lines may each have dozens of similar pivots.
    """
    by_chance = F.struct(F.xxhash64("a", "b").alias("order"), "b")
    both = possible.unionByName(
        possible.select(F.col("b").alias("a"), F.col("a").alias("b"), "changed"))
    chosen = both.groupBy("a").agg(
        F.min(F.struct("changed", "b"))["b"].alias("closest"),
        F.min(by_chance)["b"].alias("one"), F.max(by_chance)["b"].alias("other"),
    )
    pair = chosen.select("a", F.explode(F.array("closest", "one", "other")).alias("b"))
    return pair.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _pairs_across(
    members: DataFrame, possible: DataFrame, lines: DataFrame, groups: DataFrame, similarity: float
) -> DataFrame:
    """(a, b): all pairs of lines that share a key but are in different groups."""
    same = Window.partitionBy("key")
    shared = (
        members.where("key IS NOT NULL").select("key", F.col("a").alias("line"))
        .join(groups, F.col("line") == F.col("node"), "left")
        .select("key", "line", F.coalesce("component", "line").alias("group"))
        .select("*", F.min("group").over(same).alias("least"), F.max("group").over(same).alias("most"))
        .where("least != most")
    )
    one = shared.select("key", F.col("line").alias("a"), F.col("group").alias("a_group"))
    two = shared.select("key", F.col("line").alias("b"), F.col("group").alias("b_group"))
    many = (
        one.join(_named(lines, "a"), "a")
        .join(two.join(_named(lines, "b"), "b"), "key")
        .where((F.col("a") > F.col("b")) & (F.col("a_group") != F.col("b_group")))
        .where(_maybe_similar(similarity))
        .select("a", "b")
    )
    a_group = groups.select(F.col("node").alias("a"), F.col("component").alias("a_group"))
    b_group = groups.select(F.col("node").alias("b"), F.col("component").alias("b_group"))
    few = (
        possible.join(a_group, "a", "left").join(b_group, "b", "left")
        .where(F.coalesce("a_group", "a") != F.coalesce("b_group", "b"))
        .select("a", "b")
    )
    return many.union(few).distinct()


def shared_words(a: str, b: str) -> float:
    """The share of the longer line's words that both have: never below their edit similarity."""
    one, two = Counter(a.split()), Counter(b.split())
    longest = max(one.total(), two.total())
    return 1 - (longest - (one & two).total()) / max(longest, 1)


def edit_similarity(a: str, b: str) -> float:
    """One less the word edits between two lines, as a share of the longer one's words."""
    one, two = a.split(), b.split()
    while one and two and one[-1] == two[-1]:
        one.pop()
        two.pop()
    same = 0
    while same < min(len(one), len(two)) and one[same] == two[same]:
        same += 1
    one, two = one[same:], two[same:]
    longest = max(len(a.split()), len(b.split()), 1)
    if not one or not two:
        return 1 - (len(one) + len(two)) / longest
    # The edit table column by column (Myers): bit n says whether its row n is one more
    # (``up``) or one less (``down``) than the row before.
    places: dict[str, int] = {}
    for n, word in enumerate(one):
        places[word] = places.get(word, 0) | 1 << n
    every, last, edits = (1 << len(one)) - 1, 1 << len(one) - 1, len(one)
    up, down = every, 0
    for word in two:
        equal = places.get(word, 0)
        across = ((equal & up) + up ^ up) | equal
        more, less = down | every & ~(across | up), up & across
        edits += bool(more & last) - bool(less & last)
        more, less = more << 1 | 1, less << 1
        equal |= down
        up, down = every & (less | ~(equal | more)), every & more & equal
    return 1 - edits / longest


def drop_repeated_lines(
    documents: DataFrame,
    least_words: int = 5,
    similarity: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``documents`` with one line of each group of equal or similar lines, plus ``removed``.

    Lines with fewer than ``least_words`` words, also long ones in scripts without spaces,
    go only if an earlier line is the same but for white space.  ``removed`` is the number of
    characters cut.  Every row stays, with an empty text where all its lines stand
    elsewhere; NULL texts are left alone.  Keys should be unique: rows that share one
    count as one document.
    """
    texts = documents.select(
        F.col(key).cast("long").alias("doc"), F.col(text).cast("string").alias("text")
    )
    places = stored(line_places(texts, least_words), "lines")
    sketches = [F.first(c).alias(c) for c in ("words", *_SKETCH)]
    lines = stored(
        places.where("words > 0").groupBy("line").agg(*sketches), "line-sketches"
    )
    words = lines.agg(F.sum("words")).first()[0] or 0
    members = stored(lines_by_pair(texts, least_words, similarity, words), "line-keys")
    possible = stored(_possible_pairs(members, lines, similarity), "possible-pairs")
    tried = stored(_closest_pairs(possible), "line-pairs")
    links = stored(_verified(documents, places, tried, similarity, key, text), "line-links")
    across = _pairs_across(members, possible, lines, edge_components(links), similarity)
    pairs = stored(across.join(tried, ["a", "b"], "left_anti"), "line-pairs")
    more = _verified(documents, places, pairs, similarity, key, text)
    groups = edge_components(links.unionByName(more))
    grouped = places.join(groups, F.col("line") == F.col("node"), "left").select(
        F.coalesce("component", "line").alias("group"), "doc", "part"
    )
    gone = stored(by_document(later_places(grouped, "group")), "later-lines")
    return cut_parts(documents, gone, _cut_lines, key, text)


def _verified(documents, places, pairs, similarity: float, key: str, text: str) -> DataFrame:
    """The pairs of lines that are similar, from the lines' texts at their first places."""
    wanted = pairs.select(F.col("a").alias("line")).union(pairs.select("b")).distinct()
    first = stored(
        places.join(wanted, "line", "left_semi")
        .groupBy("line")
        .agg(F.min(F.struct("doc", "part")).alias("at"))
        .select("line", "at.*"),
        "line-firsts",
    )
    needed = first.groupBy("doc").agg(F.collect_list(F.struct("part", "line")).alias("wanted"))
    texts = documents.select(F.col(key).cast("long").alias("_key"), F.col(text).alias("_text"))

    def read(batches):
        for batch in batches:
            lines, found = [], []
            for content, asked in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = _lines(content or "")
                for ask in asked:
                    if ask["part"] < len(own):
                        lines.append(ask["line"])
                        found.append(b" ".join(own[ask["part"]].split()).decode())
            yield pa.RecordBatch.from_arrays(
                [pa.array(lines, pa.int64()), pa.array(found, pa.string())], ["line", "words"]
            )

    read_back = stored(
        texts.join(needed, F.col("_key") == F.col("doc")).select("_text", "wanted")
        .mapInArrow(read, "line long, words string"),
        "line-texts",
    ).dropDuplicates(["line"])

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(
            [shared_words(x, y) >= similarity and edit_similarity(x, y) >= similarity
             for x, y in zip(a, b)], dtype=bool,
        )

    one = read_back.select(F.col("line").alias("a"), F.col("words").alias("a_words"))
    two = read_back.select(F.col("line").alias("b"), F.col("words").alias("b_words"))
    return pairs.join(one, "a").join(two, "b").where(similar("a_words", "b_words")).select("a", "b")


def _cut_lines(text: str, parts: list[int]) -> str:
    gone = set(parts)
    return "\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone)
