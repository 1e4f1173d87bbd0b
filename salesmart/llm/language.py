"""Tell a text's language by how few pieces it takes to copy it from texts of that language.

For every language, a suffix automaton of labelled text knows each string that occurs
there.  A new text is parsed greedily: read on while some learned text holds what was
read so far, else begin a new phrase.  Long phrases mean a shared language, so the
language with the fewest phrases wins.  Their number is normalised by the bits it takes
to name a place in the learned text, as the languages' samples differ in size.

The automata come from a bounded sample, ``DOCUMENTS`` stretches of ``SHARE`` characters per
language; predictions read every text whole.  Texts are compared in lower case, with
everything but letters as one space, byte by byte, which keeps the alphabet small in any
script.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from salesmart.llm.words import slices

#: Labelled documents learned from per language, and characters learned from each, at most.
DOCUMENTS = 400
SHARE = 200
UNKNOWN = "und"
#: Texts are parsed side by side in stretches of this many bytes.
STRETCH = 512
_BATCH_BYTES = 4 << 20
_ARRAYS = ("codes", "only", "only_next", "row", "rows")


@dataclass
class Language:
    """An automaton as arrays.  State 0 is the start; -1 means that no learned text goes on.

    ``codes`` gives every byte its column, 0 for bytes never learned.  A state with one
    way on keeps it in ``only`` and ``only_next``; the others have a line of ``rows``.
    """

    name: str
    codes: np.ndarray
    only: np.ndarray
    only_next: np.ndarray
    row: np.ndarray
    rows: np.ndarray
    learned: int


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang") -> list[Language]:
    """One automaton for every non-NULL ``lang`` with letters in its texts.

    Each language's texts with the lowest hashes are used, equal ones once, and of a long
    text one stretch at a place drawn from its hash.  So neither copies nor a single long
    text decide, and what is shuffled and sent to the driver is bounded per language.
    """
    rank = F.xxhash64(text)
    begin = F.pmod(rank, F.greatest(F.length(text) - SHARE, F.lit(0)) + 1).cast("int") + 1
    stretches = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).cast("string").alias("lang"), rank.alias("rank"),
        F.substring(F.col(text), begin, F.lit(SHARE)).alias("text"),
    )
    # First the lowest of every part of a language, then of all: no task sorts a whole language.
    chosen = stretches.distinct().withColumn("part", F.pmod("rank", F.lit(64)))
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy("rank", "text")
        chosen = chosen.withColumn("n", F.row_number().over(order)).where(F.col("n") <= DOCUMENTS)
    built = chosen.groupBy("lang").applyInArrow(
        _build, f"lang string, learned long, {', '.join(f'{a} binary' for a in _ARRAYS)}"
    )
    return sorted(
        (
            Language(r["lang"], *[np.frombuffer(r[a], np.int32) for a in _ARRAYS], r["learned"])
            for r in built.collect()
        ),
        key=lambda language: language.name,
    )


def predict(documents: DataFrame, languages: list[Language], text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, replacing columns of these names.

    ``score`` is the share of the winner if each bit saved doubles a language's chance.
    NULL, texts without a letter, and all texts if nothing was learned are ``UNKNOWN``
    with score 0; ties go to the name that sorts first.
    """
    kept = documents.drop("lang_pred", "score")
    at = kept.columns.index(text)
    schema = StructType([
        *kept.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())
    ])
    shared = documents.sparkSession.sparkContext.broadcast(languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([UNKNOWN, *[language.name for language in shared.value]])
        for batch in batches:
            for part in slices(batch, at, _BATCH_BYTES):
                best, score = _judge(part.column(at), shared.value)
                columns = [*part.columns, names.take(pa.array(best)), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return kept.mapInArrow(run, schema)


def _letters(texts: pa.Array) -> pa.Array:
    """Lower-case texts with one space for whatever is not a letter or a mark on one."""
    lower = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    return pc.utf8_trim(pc.replace_substring_regex(lower, r"[^\pL\pM]+", " "), " ")


def _judge(texts: pa.Array, languages: list[Language]) -> tuple[np.ndarray, np.ndarray]:
    """Per text, 1 plus the number of the best language (0: unknown), and its score."""
    letters = pa.concat_arrays([_letters(texts)])
    _, offsets, data = letters.buffers()
    bounds = np.frombuffer(offsets, np.int64)[letters.offset : letters.offset + len(letters) + 1]
    sizes = np.diff(bounds)
    if not languages or not sizes.any():
        return np.zeros(len(texts), np.int64), np.zeros(len(texts))
    parts = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(sizes)), parts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = bounds[owner] + nth * STRETCH
    length = np.minimum(bounds[owner + 1] - begin, STRETCH)
    longest_first = np.argsort(-length, kind="stable")
    owner, begin, length = owner[longest_first], begin[longest_first], length[longest_first]
    source = np.frombuffer(data, np.uint8)
    bits = np.empty((len(languages), len(sizes)))
    for n, language in enumerate(languages):
        phrases = np.bincount(owner, _phrases(source, begin, length, language), len(sizes))
        bits[n] = phrases * np.log2(language.learned + 1)
    best = bits.argmin(axis=0)
    score = 1 / np.exp2(np.maximum(bits.min(axis=0) - bits, -1000)).sum(axis=0)
    return np.where(sizes > 0, best + 1, 0), np.where(sizes > 0, score, 0.0)


def _phrases(source: np.ndarray, begin: np.ndarray, length: np.ndarray, language: Language) -> np.ndarray:
    """How many phrases each stretch takes; stretches come longest first."""
    columns = int(language.codes.max()) + 1
    from_start = np.maximum(language.rows[:columns], 0)
    state = np.zeros(len(begin), np.int32)
    phrases = np.ones(len(begin), np.int64)
    active = np.searchsorted(-length, -np.arange(length[0]), "left")
    for step, count in enumerate(active.tolist()):
        code = language.codes[source[begin[:count] + step]]
        here = state[:count]
        many = language.rows[language.row[here] * columns + code]
        after = np.where(language.only[here] == code, language.only_next[here], many)
        ended = after < 0
        phrases[:count] += ended
        state[:count] = np.where(ended, from_start[code], after)
    return phrases


def _build(chosen: pa.Table) -> pa.Table:
    """The automaton over one language's texts, which a zero byte keeps apart."""
    texts = _letters(pa.concat_arrays(chosen.sort_by("n")["text"].chunks))
    learned = b"\0".join(t.encode() for t in texts.to_pylist() if t)
    ways = _suffix_automaton(learned)
    codes = np.zeros(256, np.int32)
    alphabet = sorted(set(learned))
    codes[alphabet] = np.arange(1, len(alphabet) + 1)
    only, only_next, row = (np.full(len(ways), fill, np.int32) for fill in (-1, -1, 0))
    # The start comes first, then a line without any way on for the states with one.
    rows = np.full((2 + sum(len(w) > 1 for w in ways[1:]), len(alphabet) + 1), -1, np.int32)
    row[1:], line = 1, 2
    for state, on in enumerate(ways):
        if state and len(on) < 2:
            for letter, after in on.items():
                only[state], only_next[state] = codes[letter], after
            continue
        if state:
            row[state], line = line, line + 1
        rows[row[state], codes[list(on)]] = list(on.values())
    arrays = {a: pa.array([v.tobytes()], pa.binary()) for a, v in zip(_ARRAYS, (codes, only, only_next, row, rows))}
    kept = len(alphabet) > 0
    table = pa.table({"lang": chosen["lang"][:1], "learned": pa.array([len(learned)], pa.int64()), **arrays})
    return table if kept else table[:0]


def _suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Per state, the state that follows on each byte; every string in ``text`` has a way."""
    ways: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for byte in text:
        new, state = len(ways), last
        ways.append({})
        link.append(0)
        length.append(length[last] + 1)
        while state >= 0 and byte not in ways[state]:
            ways[state][byte] = new
            state = link[state]
        if state >= 0:
            target = ways[state][byte]
            if length[target] > length[state] + 1:
                copy = len(ways)
                ways.append(dict(ways[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                link[target] = copy
                while state >= 0 and ways[state].get(byte) == target:
                    ways[state][byte] = copy
                    state = link[state]
                target = copy
            link[new] = target
        last = new
    return ways
