"""Pre-tokenize texts into the pieces that byte-pair encoding (BPE) encodes independently."""

import functools
import itertools

import numpy as np
import pyarrow as pa
import regex

from playshelf.llm.ragged import RaggedArray, byte_ngrams, lengths_to_offsets
from playshelf.llm.words import all_characters, code_points

# Pre-tokenization regex used with the public 50k BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)


def split(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> tuple[pa.Array, np.ndarray]:
    """Return all matches as a flat binary array, plus each text's start offset and a final end."""
    strings = texts.fill_null("").to_pylist()
    if pattern != SPLIT_PATTERN:
        matches = [regex.findall(pattern, text) for text in strings]
        pieces = pa.array(itertools.chain.from_iterable(matches), pa.large_string())
        return pieces.cast(pa.large_binary()), lengths_to_offsets(
            list(map(len, matches))
        )
    data, offsets = RaggedArray.of_bytes(texts)
    is_start = np.append(data & 0xC0 != 0x80, True)
    is_start[is_start] = _find_piece_starts(
        code_points("".join(strings)), list(map(len, strings))
    )
    piece_offsets = np.flatnonzero(is_start)
    return RaggedArray(data, piece_offsets).to_binary(), np.searchsorted(
        piece_offsets, offsets
    )


def _find_piece_starts(codes: np.ndarray, text_lengths: list[int]) -> np.ndarray:
    """Return a mask of `SPLIT_PATTERN` match boundaries, ten times as fast as running the regex.

    A piece is a run of characters of the same class. The last whitespace character before a run is
    split from any preceding whitespace, and is attached to the run if it is a space. Contractions
    are separate pieces.
    """
    classes = _build_char_class_table().take(codes)
    is_whitespace = classes == _WHITE
    is_text_boundary = np.zeros(len(codes) + 1, bool)
    text_offsets = lengths_to_offsets(text_lengths)
    is_text_boundary[text_offsets] = True
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= (classes[1:] != classes[:-1]) & (codes[:-1] != ord(" "))
    is_start[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]

    quote_idx = np.flatnonzero(is_start[:-1] & (codes == ord("'")))
    if len(quote_idx):
        remaining = (
            text_offsets[np.searchsorted(text_offsets, quote_idx, side="right")]
            - quote_idx
        )
        lookahead = byte_ngrams(codes.clip(max=0xFF).astype(np.uint8))[quote_idx]
        for contraction in _CONTRACTIONS:
            size = len(contraction)
            is_match = (remaining >= size) & (
                lookahead % 256**size == int.from_bytes(contraction, "little")
            )
            is_start[quote_idx[is_match] + 1], is_start[quote_idx[is_match] + size] = (
                False,
                True,
            )
    return is_start


@functools.cache
def _build_char_class_table() -> np.ndarray:
    characters = all_characters()
    classes = np.full(len(characters), _OTHER, np.uint8)
    for run in regex.finditer(r"(\p{L}+)|(\p{N}+)|(\s+)", characters):
        classes[run.start() : run.end()] = (_LETTER, _NUMBER, _WHITE)[run.lastindex - 1]
    return classes
