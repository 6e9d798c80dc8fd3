"""Text statistics used by quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playshelf.llm.ragged import RaggedArray, factorize, hash_bytes, mix64, row_sums
from playshelf.llm.tasks import with_arrow_columns, sanitize_utf8
from playshelf.llm.words import TokenizedWords

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_marks",
)


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add `COUNT_COLUMNS`, computed over the full `text`. All are 0 for null or blank text.

    - n_words, n_distinct_words: tokens delimited by ASCII whitespace.
    - word_chars: code points in words; n_symbols: those in `SYMBOLS`; n_capitals: A to Z;
      n_marks: non-letter ASCII characters in words.
    - n_lines: non-blank lines; n_dup_lines: those that duplicate an earlier line.
    - n_repeat_words: words covered by a trigram that occurs more than once in the text.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return with_arrow_columns(docs, count_texts, schema, sanitize_utf8("text"))


def count_texts(texts: pa.Array) -> list[np.ndarray]:
    words = TokenizedWords(texts)
    data = words.texts.values
    line_hashes = _hash_lines(words)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    is_lower = (data >= ord("a")) & (data <= ord("z"))
    non_letters = words.texts.where(
        words.in_word & (data < 0x80) & ~is_upper & ~is_lower
    )
    n_whitespace = words.texts.lengths - row_sums(
        words.ends - words.starts, words.hashes.offsets
    )
    return [
        words.hashes.lengths,
        pc.utf8_length(texts).fill_null(0).to_numpy() - n_whitespace,
        non_letters.where(np.isin(non_letters.values, list(SYMBOLS))).lengths,
        line_hashes.lengths - line_hashes.distinct().lengths,
        words.hashes.where(_repeated_window_mask(words)).lengths,
        line_hashes.lengths,
        words.hashes.distinct().lengths,
        words.texts.where(is_upper).lengths,
        non_letters.lengths,
    ]


def _hash_lines(words: TokenizedWords) -> RaggedArray:
    """Return the hashes of each text's non-blank lines."""
    data, offsets = words.texts
    line_bounds = np.union1d(offsets, np.flatnonzero(data == ord("\n")) + 1)
    has_word = np.diff(np.searchsorted(words.starts, line_bounds)) > 0
    starts = line_bounds[:-1][has_word]
    ends = line_bounds[1:][has_word]
    lengths = ends - starts - (data[ends - 1] == ord("\n"))
    return RaggedArray(
        hash_bytes(data, starts, lengths), np.searchsorted(starts, offsets)
    )


def _repeated_window_mask(words: TokenizedWords) -> np.ndarray:
    windows, is_complete = words.windows(REPEAT_WINDOW)
    text_salts = mix64(np.arange(len(windows.lengths))).repeat(windows.lengths)
    _, window_ids = factorize(windows.values + text_salts)
    repeat_starts = np.flatnonzero(
        is_complete & (np.bincount(window_ids)[window_ids] > 1)
    )
    mask = np.zeros(len(is_complete), bool)
    mask[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
