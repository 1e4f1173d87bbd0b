"""Remove passages that already stand elsewhere, found as runs of sentences.

From every sentence on, and up to every sentence, the shortest run of at least ``span``
sentences and ``least_words`` words is hashed, and equal runs are brought together across
all documents.  A run's first place (lowest document, then lowest position) stays; every
sentence covered by a later place of a repeated run goes.

In scripts written without spaces (Chinese, Japanese, Thai and their neighbours) every
character counts as a word.  Sentences end at ``.``, ``!``, ``?``, their wide forms or a line break.  Long ones are also cut after the
word with the lowest hash of every ``WITHIN`` neighbouring words (winnowing).  The words
themselves thus choose the cuts, which fall alike wherever a passage begins, and no more
than ``WITHIN`` words apart.  Case and white space make no difference.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.parts import by_document, cut_parts, later_places
from salesmart.llm.words import map_texts


#: Among so many words in a row, at least one ends a sentence.
WITHIN = 12
_ENDS = ".!?。！？"
#: Thai to Burmese, Khmer, and East Asian punctuation, kana and characters.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3001-\u30ff\u3400-\u9fff\uf900-\ufaff\uff01-\uff0f\uff1f"
_ANY_UNSPACED = re.compile(f"[{_UNSPACED}]")
_MIXED_WORDS = re.compile(rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+")


def _words(line: str) -> list[str]:
    if line.isascii() or not _ANY_UNSPACED.search(line):
        return line.split()
    return _MIXED_WORDS.findall(line)


def _cuts(words: list[str]) -> list[int]:
    """Where to cut a sentence: after the last lowest hash of every ``WITHIN`` words."""
    if len(words) < WITHIN:
        return []
    hashes = [xxhash.xxh3_64_intdigest(word.lower()) for word in words]
    cuts, lowest = [], -1
    for end in range(WITHIN, len(words) + 1):
        before = lowest
        if lowest < end - WITHIN:
            part = hashes[end - WITHIN : end]
            lowest = end - 1 - part[::-1].index(min(part))
        elif hashes[end - 1] <= hashes[lowest]:
            lowest = end - 1
        if lowest != before:
            cuts.append(lowest + 1)
    return cuts


def split_sentences(text: str) -> Iterator[list[str]]:
    """The words of each sentence, in order."""
    for line in text.splitlines():
        words = _words(line)
        ends = [n for n, word in enumerate(words, 1) if word[-1] in _ENDS]
        begin = 0
        for end in [*ends, len(words)]:
            sentence, at = words[begin:end], 0
            for cut in [*_cuts(sentence), len(sentence)]:
                if cut > at:
                    yield sentence[at:cut]
                    at = cut
            begin = end


def _runs(text: str, span: int, least_words: int) -> Iterator[tuple[int, int, int]]:
    """(hash, first sentence, number of sentences) of each run.

    The shortest runs from neighbouring sentences may end several sentences apart.  The
    earlier one is then also taken up to each sentence between, so that a
    repeated passage is covered to its last sentence.
    """
    sentences = list(split_sentences(text.lower()))
    hashes = [xxhash.xxh3_64_digest(" ".join(words)) for words in sentences]
    sizes = [len(words) for words in sentences]

    def run(begin: int, end: int) -> tuple[int, int, int]:
        return xxhash.xxh3_64_intdigest(b"".join(hashes[begin:end])) - 2**63, begin, end - begin

    end = size = 0
    for n in range(len(sentences)):
        before = end
        while end < len(sentences) and (end - n < span or size < least_words):
            size += sizes[end]
            end += 1
        enough = end - n >= span and size >= least_words
        if n:
            for between in range(before + 1, end if enough else end + 1):
                yield run(n - 1, between)
        if not enough:
            return
        yield run(n, end)
        size -= sizes[n]


def drop_repeated_passages(
    documents: DataFrame,
    span: int = 3,
    least_words: int = 20,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``documents`` without the later places of repeated passages, plus ``removed``.

    ``removed`` is the number of characters cut from ``text``.  Every row stays, with
    an empty text where all of it stands elsewhere; NULL texts and texts shorter than a run
    are left alone.  Keys should be unique: rows that share one count as one document.
    """

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [
            (run, doc, n, length)
            for doc, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            if content and doc is not None
            for run, n, length in _runs(content, span, least_words)
        ]
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        columns = zip(*rows) if rows else [[]] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["run", "doc", "part", "length"]
        )

    texts = documents.select(F.col(key).cast("long"), F.col(text).cast("string").alias("text"))
    places = map_texts(texts, "text", "run long, doc long, part int, length int", find)
    covered = F.explode(F.sequence("part", F.col("part") + F.col("length") - 1))
    gone = by_document(later_places(places, "run").select("doc", covered.alias("part")))
    return cut_parts(documents, gone, _cut_sentences, key, text)


def _cut_sentences(text: str, parts: list[int]) -> str:
    gone, kept, begin, at = set(parts), [], 0, 0
    for n, words in enumerate(split_sentences(text)):
        for word in words:
            at = text.index(word, at) + len(word)
        if n not in gone:
            kept.append(text[begin:at])
        begin = at
    return "".join(kept).strip()
