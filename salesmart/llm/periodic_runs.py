"""Find stretches of words that repeat with a fixed period, and collapse them to one period.

A run is a longest possible stretch in which words ``period`` apart are equal, at least
two periods and ``LEAST_WORDS`` long.  Generated menus, stuck templates and looping model
output look like this.

Periods are proposed by string synchronising sets.  At the scale of ``t`` words, a place
is selected if the least fingerprint of the ``t``-word windows from it up to ``t`` words
further on is that of the first or the last window.  So the ``2 t`` words after a place
alone decide, and of any two equal stretches the same places are selected, about two in
``t``.  A run with a period of 3 t to 6 t words thus holds two selected places with equal
words after them, one period apart.  Scales double; the shortest periods, whose runs
select nearly every place, are found by comparing words directly.

Every text is searched whole.  All texts of a batch are searched at once, and the work
for each grows with its length times the square of the logarithm of that length.
Windows are compared by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from salesmart.llm.words import slices, split_words

LEAST_WORDS = 12
#: Periods up to this are compared directly; beyond, the scale of four words and up serves.
SHORT_PERIODS = 10
_SMALLEST_SCALE = 2  # as a power of two
_AS_IS = bytes(range(256))
_BATCH_BYTES = 4 << 20
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def collapse_runs(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``runs`` and ``collapsed`` in place of nothing but same-named columns.

    ``runs`` lists (start, length, period) in words, by start, then period.
    ``collapsed`` is the text's words, joined by one space, without those that repeat
    a word one period earlier in some run.  Words end at ASCII white space.  NULL and
    blank texts have no runs and collapse to an empty text.
    """
    kept = documents.drop("runs", "collapsed")
    at = kept.columns.index(text)
    runs = StructType.fromDDL("runs array<struct<start:long,length:long,period:long>>")
    schema = StructType([*kept.schema.fields, *runs.fields, StructField("collapsed", StringType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at, _BATCH_BYTES):
                columns = [*part.columns, *_search_texts(part.column(at))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return kept.mapInArrow(search, schema)


def _search_texts(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of every text, and the texts without their repeats."""
    bounds, words = split_words(texts, _AS_IS)
    start, end, period = find_runs(words.indices.to_numpy(), bounds)
    owner = np.searchsorted(bounds, start, "right") - 1
    per_text = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    listed = pa.StructArray.from_arrays(
        [pa.array(v.astype(np.int64)) for v in (start - bounds[owner], end - start, period)],
        fields=list(_RUN),
    )
    covered = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(covered, start + period, 1)
    np.add.at(covered, end, -1)
    kept = np.cumsum(covered)[:-1] == 0
    upto = np.concatenate([[0], np.cumsum(kept)])[bounds]
    left = words.filter(pa.array(kept)).dictionary_decode()
    listed_words = pa.LargeListArray.from_arrays(pa.array(upto, pa.int64()), left)
    joined = pc.binary_join(listed_words, pa.scalar(" ", left.type))
    return pa.ListArray.from_arrays(pa.array(per_text), listed), joined.cast(pa.string())


def find_runs(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all runs, by start, then period.

    ``codes`` are the word numbers of all texts, one after another; text ``n`` goes from
    ``bounds[n]`` to ``bounds[n + 1]``.
    """
    flat = _Flat(codes, bounds)
    found = [flat.short_runs(period) for period in range(1, SHORT_PERIODS + 1)]
    scale = _SMALLEST_SCALE
    while 2 * (3 * 2**scale - 1) <= flat.longest:
        found.append(flat.runs_at(scale))
        scale += 1
    begin, end, period = (np.concatenate(part) for part in zip(*found))
    real = end - begin >= np.maximum(LEAST_WORDS, 2 * period)
    begin, end, period = begin[real], end[real], period[real]
    # A multiple of a run's period spans the same words: the least one is the period.
    order = np.lexsort((period, end, begin))
    begin, end, period = begin[order], end[order], period[order]
    first = np.ones(len(begin), bool)
    first[1:] = (begin[1:] != begin[:-1]) | (end[1:] != end[:-1])
    begin, end, period = begin[first], end[first], period[first]
    shift = flat.shift[np.searchsorted(flat.begins, begin, "right") - 1]
    begin, end = begin + shift, end + shift
    order = np.lexsort((period, begin))
    return begin[order], end[order], period[order]


class _Flat:
    """All texts in one row, shortest first, each followed by a mark found nowhere else.

    ``prints[k]`` holds the fingerprints of all windows of ``2**k`` words, from the first
    text that is long enough for one (at ``origin[k]``) to the end.
    """

    def __init__(self, codes: np.ndarray, bounds: np.ndarray):
        lengths = np.diff(bounds)
        order = np.argsort(lengths, kind="stable")
        self.lengths = lengths[order]
        self.longest = int(self.lengths[-1]) if len(order) else 0
        self.begins = np.concatenate([[0], np.cumsum(self.lengths + 1)])[:-1]
        self.shift = bounds[:-1][order] - self.begins
        size = len(codes) + len(order)
        row = np.empty(size, np.uint64)
        marks = self.begins + self.lengths
        word = np.ones(size, bool)
        word[marks] = False
        source = np.arange(size) + np.repeat(self.shift, self.lengths + 1)
        row[word] = codes[source[word]]
        row[marks] = np.arange(len(order), dtype=np.uint64) + np.uint64(1 << 40)
        self.prints, self.origin = [_mixed(row)], [0]
        while 2 ** len(self.prints) <= self.longest:
            half = 2 ** (len(self.prints) - 1)
            origin = self.first_of(2 * half)
            below = self.prints[-1][origin - self.origin[-1] :]
            self.prints.append(_mixed(below[:-half] * np.uint64(0x9E3779B97F4A7C15) + below[half:]))
            self.origin.append(origin)

    def first_of(self, length: int) -> int:
        """Where the texts of at least ``length`` words begin."""
        return int(self.begins[np.searchsorted(self.lengths, length)])

    def short_runs(self, period: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of one short period, from windows of four words that equal the next."""
        none = np.empty(0, np.int64)
        if len(self.prints) < 3:
            return none, none, none
        windows = self.prints[2]
        same = np.flatnonzero(windows[:-period] == windows[period:])
        gap = np.flatnonzero(np.diff(same) != 1)
        begin = same[np.concatenate([[0], gap + 1])] if len(same) else none
        end = same[np.concatenate([gap, [-1]])] + 4 + period if len(same) else none
        return begin + self.origin[2], end + self.origin[2], np.full(len(begin), period)

    def runs_at(self, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs with periods of 3 t - 1 to 6 t - 2 words for t = ``2**scale``."""
        t = 2**scale
        places = self._selected(scale)
        context = self.prints[scale + 1]
        places = places[places - self.origin[scale + 1] < len(context)]
        one, other = _pairs(places, context[places - self.origin[scale + 1]], t)
        period = other - one
        # Equal places closer than their contexts are long lie in the same run.
        order = np.lexsort((one, period))
        one, period = one[order], period[order]
        new = np.ones(len(one), bool)
        new[1:] = (period[1:] != period[:-1]) | (np.diff(one) > 2 * t)
        one, period = one[new], period[new]
        before, after = self._reach(one, one + period)
        return one - before, one + after + period, period

    def _selected(self, scale: int) -> np.ndarray:
        t = 2**scale
        begin = self.first_of(2 * (3 * t - 1))
        windows = self.prints[scale][begin - self.origin[scale] :]
        least = windows
        for step in range(scale):
            least = np.minimum(least[: -(2**step)], least[2**step :])
        least = np.minimum(least[:-1], windows[t:])
        return np.flatnonzero((least == windows[:-t]) | (least == windows[t:])) + begin

    def _reach(self, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words before and from two places on are equal."""
        before, after = np.zeros_like(one), np.zeros_like(one)
        for level in range(len(self.prints) - 1, -1, -1):
            prints, origin, size = self.prints[level], self.origin[level], 2**level
            a, b = one + after - origin, other + after - origin
            inside = np.flatnonzero((a >= 0) & (b < len(prints)))
            after[inside[prints[a[inside]] == prints[b[inside]]]] += size
            a, b = one - before - size - origin, other - before - size - origin
            inside = np.flatnonzero((a >= 0) & (b < len(prints)))
            before[inside[prints[a[inside]] == prints[b[inside]]]] += size
        return before, after


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _pairs(places: np.ndarray, context: np.ndarray, t: int) -> tuple[np.ndarray, np.ndarray]:
    """Places with equal contexts, 3 t - 1 to 6 t - 2 apart, that may show a new run.

    Where a context repeats every few words, two of its places show the same period as
    the two just before them.  Only pairs with a place that begins such a row, or stands
    outside one, are formed, so their number stays in proportion to the places.
    """
    nearest, farthest = 3 * t - 1, 6 * t - 2
    order = np.argsort(context, kind="stable")
    places, context = places[order], context[order]
    gap = np.diff(places)
    close = (context[1:] == context[:-1]) & (gap <= farthest)
    member = np.concatenate([[False], close]) | np.concatenate([close, [False]])
    places, context = places[member], context[member]
    if not len(places):
        return places, places
    new = np.concatenate([[True], context[1:] != context[:-1]])
    group = np.cumsum(new) - 1
    gap = np.where(new, 2 * farthest, np.diff(places, prepend=0))
    least = np.minimum.reduceat(gap, np.flatnonzero(new))[group]
    leading = np.flatnonzero((gap != least) | (gap > t))
    key = group * (int(places.max()) + 2 * farthest + 1) + places
    ahead = _ranges(key, key[leading] + nearest, key[leading] + farthest)
    behind = _ranges(key, key[leading] - farthest, key[leading] - nearest)
    one = np.concatenate([leading[ahead[0]], behind[1]])
    other = np.concatenate([ahead[1], leading[behind[0]]])
    return places[one], places[other]


def _ranges(key: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(n, place) for every place of the sorted ``key`` from ``low[n]`` to ``high[n]``."""
    begin, end = np.searchsorted(key, low), np.searchsorted(key, high, "right")
    counts = end - begin
    which = np.repeat(np.arange(len(low)), counts)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts - begin, counts)
