"""Vectorized word and character tokenization that avoids a Python object per token."""

import sys

import numpy as np
import pyarrow as pa

from playshelf.llm.ragged import RaggedArray, hash_bytes, mix64


class TokenizedWords:
    """Texts tokenized on ASCII whitespace (space and U+0009 to U+000D). Nulls have no words.

    `starts` and `ends` are byte offsets into `texts.values`; `hashes` has one row per text.
    """

    def __init__(self, texts: pa.Array):
        self.texts = RaggedArray.of_bytes(texts)
        data, offsets = self.texts
        self.in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_word[offsets] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        hashes = hash_bytes(data, self.starts, self.ends - self.starts)
        self.hashes = RaggedArray(hashes, np.searchsorted(self.starts, offsets))

    def windows(self, size: int) -> tuple[RaggedArray, np.ndarray]:
        """Return the hash of the `size`-word n-gram at each word and a mask of complete n-grams."""
        hashes, offsets = self.hashes
        words_remaining = np.repeat(offsets[1:], self.hashes.lengths) - np.arange(
            len(hashes)
        )
        window_hashes = np.zeros_like(hashes)
        for shift, factor in enumerate(mix64(np.arange(size)) | np.uint64(1)):
            terms = hashes[shift:] * factor
            terms[words_remaining[: len(terms)] <= shift] = 0
            window_hashes[: len(terms)] += terms
        return RaggedArray(mix64(window_hashes), offsets), words_remaining >= size


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def all_characters() -> str:
    """Return every Unicode code point in order, with surrogates replaced by U+FFFD."""
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    codes[0xD800:0xE000] = 0xFFFD
    return codes.tobytes().decode("utf-32-le")
