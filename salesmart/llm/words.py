"""Columnar helpers that work on whole Arrow batches of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: The same, with all ASCII bytes but letters and digits made white space.
LETTERS_DIGITS = bytes(
    c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in LOWER
)


def split_words(texts: pa.Array, table: bytes) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split texts at ASCII white space after mapping their UTF-8 bytes by ``table``.

    Returns where each text's words begin and end in the flat list of words (one
    entry more than there are texts), and that list, dictionary-encoded.  NULL
    has no words.
    """
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    mapped = pa.py_buffer(bytes(data).translate(table) if data else b"")
    texts = pa.Array.from_buffers(
        pa.large_string(), len(texts), [None, offsets, mapped], offset=texts.offset
    )
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    real = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    upto = np.concatenate([[0], np.cumsum(real)])
    bounds = upto[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
    return bounds, words.filter(pa.array(real)).dictionary_encode()


def slices(batch: pa.RecordBatch, column: int, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text each."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    sizes = np.cumsum(lengths.to_numpy(zero_copy_only=False))
    begin = 0
    while begin < len(batch):
        before = int(sizes[begin - 1]) if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, before + most, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


def map_texts(
    df: DataFrame,
    text: str,
    schema: StructType | str,
    change: Callable[[pa.RecordBatch], pa.RecordBatch],
) -> DataFrame:
    """Apply ``change`` to Arrow batches of ``df``, each with a bounded amount of text."""
    at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                yield change(part)

    return df.mapInArrow(run, schema)
