"""Find and remove passages of benchmark items in training documents.

The items' words go into one generalised suffix automaton, which knows every run
of words that occurs in any item.  Each document streams through it word by word,
and the automaton tracks the longest run ending at the current word that some item
holds.  A run counts once it is ``window`` words long, or covers a shorter item
whole.

Documents are read once and never shuffled.  Words outside the items' vocabulary end
any run, so only stretches of known words reach the automaton.  Items are taken in
shards of at most ``shard_words`` words, one automaton at a time, so memory stays
bounded however many items there are.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.llm.words import LETTERS_DIGITS, map_texts, split_words
from salesmart.session import stored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class ItemAutomaton:
    """A suffix automaton of word ids over several items."""

    def __init__(self, items: list[tuple[int, list[str]]], window: int):
        self.window = window
        self.vocabulary: dict[str, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.shortest = window
        holders: dict[int, set[int]] = defaultdict(set)
        whole: list[tuple[int, list[int]]] = []
        for item, words in items:
            if not words:
                continue
            codes = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
            self.shortest = min(self.shortest, len(codes))
            last = 0
            for code in codes:
                last = self._extend(last, code)
                holders[last].add(item)
            if len(codes) < window:
                whole.append((item, codes))
        self._name_holders(holders)
        # Items shorter than a window, by the state and length that read them whole.
        self.whole: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for item, codes in whole:
            state = 0
            for code in codes:
                state = self.next[state][code]
            self.whole[state][len(codes)].add(item)
        self.whole = {state: dict(found) for state, found in self.whole.items()}

    def _extend(self, last: int, code: int) -> int:
        """Append ``code`` to the item that ends in state ``last``."""
        known = self.next[last].get(code)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, known, code)
        new = self._add(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and code not in self.next[state]:
            self.next[state][code] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][code]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, target, code)
        return new

    def _split(self, state: int, target: int, code: int) -> int:
        """Part ``target``'s runs that are one word longer than ``state``'s from its longer ones."""
        copy = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(code) == target:
            self.next[state][code] = copy
            state = self.link[state]
        return copy

    def _add(self, length: int, following: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.next.append(following)
        self.link.append(link)
        return len(self.length) - 1

    def _name_holders(self, holders: dict[int, set[int]]) -> None:
        """Tell every state that reads a whole window which items hold it."""
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            up = self.link[state]
            if self.length[up] >= self.window and state in holders:
                holders[up] |= holders[state]
        self.holders = {
            state: found for state, found in holders.items() if self.length[state] >= self.window
        }

    def scan(self, codes: list[int], runs: list[tuple[int, int]], found: set[int], at: int) -> None:
        """Add the runs of ``codes`` (which begin at word ``at``) that count, and their items."""
        state = size = 0
        for n, code in enumerate(codes, at + 1):
            while state and code not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if code in self.next[state]:
                state, size = self.next[state][code], size + 1
            if size >= self.window:
                runs.append((n - size, n))
                above = state
                while self.length[self.link[above]] >= self.window:
                    above = self.link[above]
                found |= self.holders[above]
            if self.whole:
                above = state
                while above > 0:
                    for length, items in self.whole.get(above, {}).items():
                        if length <= size:
                            runs.append((n - length, n))
                            found |= items
                    above = self.link[above]


def _automata(
    benchmark: DataFrame, key: str, text: str, window: int, shard_words: int
) -> Iterator[ItemAutomaton]:
    items: list[tuple[int, list[str]]] = []
    size = 0
    for item, content in benchmark.select(key, text).toLocalIterator():
        lowered = (content or "").encode("utf-8", "replace").translate(LETTERS_DIGITS).decode()
        words = [w for w in lowered.split(" ") if w]
        if items and size + len(words) > shard_words:
            yield ItemAutomaton(items, window)
            items, size = [], 0
        items.append((item, words))
        size += len(words)
    yield ItemAutomaton(items, window)


def _scan_texts(
    texts: pa.Array, automaton: ItemAutomaton
) -> Iterator[tuple[int, list[tuple[int, int]], set[int]]]:
    """Per text: its number of words, the runs found in it, and their items."""
    bounds, words = split_words(texts, LETTERS_DIGITS)
    vocabulary = pa.array(list(automaton.vocabulary), pa.large_string())
    codes = pc.fill_null(pc.index_in(words.dictionary, vocabulary), -1).to_numpy(
        zero_copy_only=False
    )[words.indices.to_numpy()]
    # Stretches of known words, cut where a text ends.
    known = np.concatenate([[False], codes >= 0, [False]])
    change = np.flatnonzero(known[1:] != known[:-1])
    cuts = np.unique(np.concatenate([change, bounds]))
    begins, ends = cuts[:-1], cuts[1:]
    long = (ends - begins >= automaton.shortest) & known[begins + 1]
    stretches = defaultdict(list)
    owner = np.searchsorted(bounds, begins[long], "right") - 1
    for text, a, b in zip(owner.tolist(), begins[long].tolist(), ends[long].tolist()):
        stretches[text].append((a, b))
    for n, (first, last) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        runs: list[tuple[int, int]] = []
        found: set[int] = set()
        for a, b in stretches.get(n, ()):
            automaton.scan(codes[a:b].tolist(), runs, found, a - first)
        yield last - first, _merged(runs), found


def _merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(runs):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_words: int = 500_000,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Per document: (key, n_words, runs, item_ids).

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    ``runs`` holds the word ranges [begin, end) that lie inside occurrences of any
    item window, merged and in order; ``item_ids`` the items those windows belong to.
    NULL and empty texts have no words; repeated rows are searched each; without
    items nothing is found.
    """
    run = "array<struct<begin:long,end:long>>"
    schema = f"_key long, _text string, n_words long, runs {run}, item_ids array<long>"
    found = documents.select(
        F.col(key).cast("long").alias("_key"), F.col(text).cast("string").alias("_text"),
        F.lit(0).cast("long").alias("n_words"), F.array().cast(run).alias("runs"),
        F.array().cast("array<long>").alias("item_ids"),
    )
    spark = documents.sparkSession
    automata = _automata(benchmark, item_key, item_text, window, shard_words)
    for shard, automaton in enumerate(automata):
        sent = spark.sparkContext.broadcast(automaton)

        def scan(batch: pa.RecordBatch, sent=sent) -> pa.RecordBatch:
            names = batch.schema.names
            counts, runs, items = [], [], []
            before = zip(batch.column(3).to_pylist(), batch.column(4).to_pylist())
            scanned = _scan_texts(batch.column(1), sent.value)
            for (n, new, held), (old, ids) in zip(scanned, before):
                merged = _merged([*new, *((r["begin"], r["end"]) for r in old)])
                counts.append(n)
                runs.append([{"begin": a, "end": b} for a, b in merged])
                items.append(sorted(held.union(ids)))
            made = [pa.array(c, batch.schema.field(i).type) for i, c in
                    ((2, counts), (3, runs), (4, items))]
            return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *made], names)

        if shard:
            found = stored(found, "leaks")
        found = map_texts(found, "_text", schema, scan)
    return found.select(F.col("_key").alias(key), "n_words", "runs", "item_ids")


def remove_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_words: int = 500_000,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``documents`` with every found run cut out of ``text``; nothing else changes.

    A run is cut from its first to its last word.  All rows stay, also those
    whose text is empty afterwards.  Every shard of items is searched in the whole text,
    and the runs of all are cut at once.
    """
    run = "array<struct<begin:long,end:long>>"
    at, last = documents.columns.index(text), len(documents.columns)
    found = documents.withColumn("_leaked_runs", F.array().cast(run))
    schema = found.schema
    for shard, automaton in enumerate(
        _automata(benchmark, item_key, item_text, window, shard_words)
    ):
        sent = documents.sparkSession.sparkContext.broadcast(automaton)

        def scan(batch: pa.RecordBatch, sent=sent) -> pa.RecordBatch:
            runs = batch.column(last).to_pylist()
            for n, (_, new, _) in enumerate(_scan_texts(batch.column(at), sent.value)):
                if new:
                    merged = _merged([*new, *((r["begin"], r["end"]) for r in runs[n])])
                    runs[n] = [{"begin": a, "end": b} for a, b in merged]
            kind = batch.schema.field(last)
            return batch.set_column(last, kind, pa.array(runs, kind.type))

        if shard:
            found = stored(found, "leaks")
        found = map_texts(found, text, schema, scan)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, kept = batch.column(at), batch.select(batch.schema.names[:last])
        changed = {
            n: _cut(texts[n].as_py(), [(r["begin"], r["end"]) for r in runs])
            for n, runs in enumerate(batch.column(last).to_pylist()) if runs
        }
        if not changed:
            return kept
        new = [changed.get(n, t) for n, t in enumerate(texts.to_pylist())]
        return kept.set_column(at, kept.schema.field(at), pa.array(new, texts.type))

    return map_texts(found, text, StructType(documents.schema.fields), cut)


def _cut(text: str, runs: list[tuple[int, int]]) -> str:
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for begin, end in runs:
        kept.append(text[at:places[begin][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])
