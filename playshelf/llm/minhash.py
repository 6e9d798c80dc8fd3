"""Shingle sets, b-bit MinHash signatures and exact Jaccard verification within candidate blocks."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playshelf.llm.ragged import RaggedArray, factorize, mix64, row_sums
from playshelf.llm.words import TokenizedWords

# Each MinHash value is truncated to a 16-bit symbol. A chunk packs eight symbols into two longs.
SYMBOL_BITS = 16
CHUNK_SYMBOLS = 8


def required_chunk_count(similarity: float, miss_rate: float) -> int:
    """Return the number of chunks needed for a false negative rate of at most `miss_rate`.

    A pair with the given similarity is missed if every chunk differs in more than one symbol.
    """
    p_exact = similarity**CHUNK_SYMBOLS
    p_one_mismatch = (
        CHUNK_SYMBOLS * (1 - similarity) * similarity ** (CHUNK_SYMBOLS - 1)
    )
    return math.ceil(
        math.log(miss_rate) / math.log(max(1 - p_exact - p_one_mismatch, miss_rate))
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text.

    A non-blank text with fewer than `shingle_words` words produces a single shingle.
    """
    windows, is_shingle = TokenizedWords(pc.ascii_lower(texts)).windows(shingle_words)
    is_shingle[windows.offsets[:-1][windows.lengths > 0]] = True
    return windows.where(is_shingle).distinct()


def set_digests(sets: RaggedArray) -> list[np.ndarray]:
    """Return an order-independent digest of each set as two longs."""
    return [
        row_sums(hashes, sets.offsets).view(np.int64)
        for hashes in (sets.values, mix64(sets.values))
    ]


def compute_signatures(sets: RaggedArray, chunks: int) -> RaggedArray:
    """Compute the MinHash signature of each set, packed into 2 * `chunks` longs."""
    non_empty = sets.lengths > 0
    starts = sets.offsets[:-1][non_empty]
    values = sets.values.astype(np.uint32)
    factors = mix64(np.arange(chunks * CHUNK_SYMBOLS)).astype(np.uint32) | np.uint32(1)
    permuted = np.empty_like(values)
    min_hashes = [
        np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
        for factor in factors
    ]
    symbols = np.zeros((len(non_empty), len(factors)), np.uint16)
    symbols[non_empty] = np.column_stack(min_hashes)
    return RaggedArray.of_lengths(
        symbols.view(np.int64).ravel(), np.full(len(non_empty), 2 * chunks)
    )


def find_candidate_pairs(signatures: RaggedArray) -> np.ndarray:
    """Return a boolean matrix of the pairs with a chunk that differs in at most one symbol."""
    n_rows = len(signatures.lengths)
    by_chunk = (
        signatures.values.view(np.uint16)
        .reshape(n_rows, -1, CHUNK_SYMBOLS)
        .transpose(1, 2, 0)
    )
    is_candidate = np.zeros((n_rows, n_rows), bool)
    for chunk in np.ascontiguousarray(by_chunk):
        is_candidate |= (chunk[:, :, None] != chunk[:, None, :]).sum(
            axis=0, dtype=np.uint8
        ) <= 1
    return is_candidate


def merge_groups(
    groups: np.ndarray, sets: RaggedArray, candidates: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Merge the groups of candidate pairs whose exact Jaccard similarity is at least `threshold`.

    Merged groups take the smallest label. Pairs already in the same group are skipped, so n
    near-duplicates need about n comparisons.
    """
    groups, sizes = groups.copy(), sets.lengths
    candidates = np.triu(candidates & (groups[:, None] != groups))
    intersections = _IntersectionCounter(sets)
    for row in np.flatnonzero(candidates.any(axis=1)):
        other_rows = np.flatnonzero(candidates[row] & (groups != groups[row]))
        if len(other_rows):
            intersection_sizes = intersections.between(row, other_rows)
            union_sizes = sizes[row] + sizes[other_rows] - intersection_sizes
            is_match = (
                intersection_sizes * threshold.denominator
                >= union_sizes * threshold.numerator
            )
            labels = groups[np.append(other_rows[is_match], row)]
            groups[np.isin(groups, labels)] = labels.min()
    return groups


class _IntersectionCounter:
    """Compute exact set intersection sizes.

    Frequent shingles are counted with a single matrix product, and rare ones with a boolean mask.
    """

    def __init__(self, sets: RaggedArray):
        n_rows = len(sets.lengths)
        distinct, shingle_ids = factorize(sets.values)
        doc_freq = np.bincount(shingle_ids)[shingle_ids]
        is_common = doc_freq > max(1, n_rows // 8)
        common_ids, column_idx = factorize(shingle_ids[is_common])
        exact_dtype = np.float32 if len(common_ids) < 2**24 else np.float64
        matrix = np.zeros((n_rows, len(common_ids)), exact_dtype)
        matrix[sets.owners[is_common], column_idx] = 1
        self._common = matrix @ matrix.T
        self._rare = RaggedArray(shingle_ids, sets.offsets).where(
            (doc_freq > 1) & ~is_common
        )
        self._marked = np.zeros(len(distinct), bool)

    def between(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        intersection_sizes = self._common[row, other_rows].astype(np.int64)
        if len(row_shingles := self._rare.row(row)):
            other_shingles = self._rare.take(other_rows)
            self._marked[row_shingles] = True
            intersection_sizes += row_sums(
                self._marked[other_shingles.values], other_shingles.offsets
            )
            self._marked[row_shingles] = False
        return intersection_sizes
