"""Token ids of whole texts, as little-endian unsigned 32-bit bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Letters below this code point are single characters in every Unicode form.
_LATIN_END = "ɐ"


class WordIds(dict):
    """What each word (UTF-8 bytes without white space) becomes in token ids.

    For BPE tokenizers that mark word ends and whose normaliser and splitter
    never look across white space: there a text's ids are the ids of its words
    in order, and most words of a corpus come back.  At most ``limit`` words are
    remembered; when more turn up, the memory starts afresh, so it stays bounded
    on any corpus.
    """

    def __init__(self, spec: str, limit: int = 1_500_000):
        super().__init__()
        tokenizer = Tokenizer.from_str(spec)
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._letters = _Letters(tokenizer)
        self._limit = limit

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, without special tokens around them; NULL is empty.

        Every distinct word is looked up once.
        """
        words = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
        coded = words.flatten().cast(pa.large_binary()).dictionary_encode()
        found = [self[w] if w else b"" for w in coded.dictionary.to_pylist()]
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids = np.frombuffer(b"".join(found), "<u4")
        starts = np.cumsum(lengths) - lengths
        which = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths[which])])
        shift = np.repeat(starts[which] - ends[:-1], lengths[which])
        tokens = ids[shift + np.arange(len(shift))]
        counts = pc.list_value_length(words).to_numpy()
        cuts = ends[np.concatenate([[0], np.cumsum(counts)])]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield tokens[a:b]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        low = text.lower()
        core = low.rstrip(".,!?;:")
        if core.isalpha() and max(core) < _LATIN_END:
            # Letters form one piece of their own, and so does the punctuation after them.
            if len(core) < len(text) or low != text:
                ids = self[core.encode()]
                if len(core) < len(low):
                    ids += _packed(self._model.tokenize(low[len(core):]))
            else:
                ids = _packed(self._model.tokenize(core.translate(self._letters)))
        else:
            encoding = self._tokenizer.encode_batch([text], add_special_tokens=False)[0]
            ids = np.array(encoding.ids, "<u4").tobytes()
        if len(word) <= 64:
            if len(self) >= self._limit:
                self.clear()
            self[word] = ids
        return ids


class _Letters(dict):
    """The characters by which the model knows each letter, for ``str.translate``."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        normal = self._tokenizer.normalizer.normalize_str(chr(code))
        pieces = self._tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        self[code] = "".join(piece for piece, _ in pieces)
        return self[code]


def _packed(tokens: list) -> bytes:
    return b"".join([t.id.to_bytes(4, "little") for t in tokens])
