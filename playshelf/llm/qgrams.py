"""Approximate passage matching within a maximum edit distance, using q-gram lemma filtering.

If a passage of m characters occurs with at most k edits, then at least m + 1 - (k + 1) q of its
q-grams occur there unchanged, on diagonals (text position minus passage position) at most k apart.
Hits are therefore counted in overlapping diagonal bands, and only bands that reach this threshold
are aligned. The filter has no false negatives (Jokinen and Ukkonen 1991; Rasmussen, Stoye and Myers
2006). The lemma also holds for any window of a passage, so a single q-gram index covers windows at
all offsets.
"""

import functools
import itertools
import re
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playshelf.llm.ragged import byte_ngrams, lengths_to_offsets, concat_ranges
from playshelf.llm.words import all_characters, code_points

# A text range that exceeds either limit is split into overlapping halves for searching.
MAX_STRETCH_CHARS = 256 * 1024
MAX_STRETCH_HITS = 2 * 1024**2

ALIGNMENTS_AT_ONCE = 4096

# Shorter q-grams produce more hits to count. With longer ones, any two shared words would be
# enough for a band to reach the hit threshold.
MAX_QGRAM_SIZE = 7

# Within a band, the lemma is reapplied per window with a q-gram size that gives a stricter filter.
WINDOW_QGRAM_SIZE = 4

_SPACE = 0x20
_SEPARATOR_CODE = sys.maxunicode + 1

# Each alignment cell stores edits * _EDIT_COST + the starting diagonal of its path.
_EDIT_COST = 1 << 20
_INFINITE_COST = 1 << 60


class NormalizedTexts:
    """Lowercased texts with collapsed whitespace, concatenated into one array of code points.

    Each text is followed by `wall` separator characters that never match.
    """

    def __init__(self, texts: list[str], wall: int = 0):
        self._lengths = np.array([len(text) for text in texts], np.int64)
        self._starts = lengths_to_offsets(self._lengths + wall)[:-1]
        codes = _build_normalization_table().take(
            code_points((" " * wall).join([*texts, ""]))
        )
        codes[
            concat_ranges(self._starts + self._lengths, np.full(len(texts), wall))
        ] = _SEPARATOR_CODE
        is_space = codes == _SPACE
        self._dropped = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
        self.codes = np.delete(codes, self._dropped) if len(self._dropped) else codes

    def locate(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Map ranges of `codes` to text indices and character ranges in the original texts."""
        gaps = self._dropped - np.arange(len(self._dropped))
        positions = np.stack([starts, (starts + ends - 1) // 2, ends - 1])
        first, middle, last = positions + np.searchsorted(gaps, positions, side="right")
        # Either end of an alignment may extend into a separator, but its midpoint cannot.
        rows = np.searchsorted(self._starts, middle, side="right") - 1
        bounds = (np.stack([first, last + 1]) - self._starts[rows]).clip(
            0, self._lengths[rows]
        )
        return rows, *bounds

    def is_inside_word(self, bounds: np.ndarray) -> np.ndarray:
        """Return whether each range boundary in `codes` has a letter or digit on both sides."""
        adjacent = self.codes.take([bounds - 1, bounds], mode="wrap")
        chars = (
            np.where(adjacent == _SEPARATOR_CODE, _SPACE, adjacent)
            .astype(np.uint32)
            .view("U1")
        )
        return np.strings.isalnum(chars).all(axis=0)


class PassageIndex:
    """A q-gram index of normalized passages, matched in full or by sliding window.

    A window is any substring whose length is in `windows`, or the whole passage if it is shorter.
    A match may have an edit distance of up to `error_rate` times the window length.
    """

    def __init__(
        self, passages: list[str], error_rate: float, windows: Sequence[int] = ()
    ):
        self._lengths = np.array([len(passage) for passage in passages])
        # One row per window width, one column per passage.
        self._widths = np.minimum.outer(
            sorted(windows) or [self._lengths.max()], self._lengths
        )
        self._budgets = (self._widths * error_rate + 1e-9).astype(np.int64)
        self._longest, self._most_edits = int(self._lengths.max()), int(
            self._budgets.max()
        )
        self._widest = int(self._widths.max())
        # The largest q for which the lemma still guarantees a hit for every matching window.
        self._q = int(min(MAX_QGRAM_SIZE, (self._widths // (self._budgets + 1)).min()))
        self._needed = (self._widths + 1 - (self._budgets + 1) * self._q).min(axis=0)
        # Diagonals are binned into lanes wider than the edit limit. A band is two adjacent lanes.
        self._lane_bits = self._most_edits.bit_length()
        self._aligned_diagonals = (2 << self._lane_bits) + 2 * self._most_edits

        self._codes = code_points("".join(passages))
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        n_qgrams = self._lengths - self._q + 1
        self._slot_bits = min(22, int(16 * n_qgrams.sum()).bit_length())
        slots = self._slots(self._codes)[concat_ranges(self._starts, n_qgrams)]
        slot_order = np.argsort(slots)
        self._passages = np.repeat(np.arange(len(passages), dtype=np.int32), n_qgrams)[
            slot_order
        ]
        self._places = concat_ranges(0, n_qgrams)[slot_order].astype(np.int32)
        slot_sizes = np.bincount(slots, minlength=1 << self._slot_bits)
        self._occupied = slot_sizes > 0
        self._slot_starts = lengths_to_offsets(slot_sizes).astype(np.int32)

    def search(self, texts: list[str], whole_words: bool = False) -> np.ndarray:
        """Return a (text index, passage index, start, end, edits) row for each matching pair.

        Each row has the earliest start, latest end and minimum edit distance of the matched
        windows. With `whole_words`, matches that start or end inside a word are excluded.
        """
        # Separators this wide prevent a band from containing matches of one window in two texts.
        normalized = NormalizedTexts(texts, wall=self._aligned_diagonals)
        matches = [np.empty((4, 0), np.int64)]
        bands = self._bands(normalized.codes, 0, len(normalized.codes))
        while batch := list(itertools.islice(bands, ALIGNMENTS_AT_ONCE)):
            matches.append(self._confirm(normalized, *np.array(batch).T))
        matches = np.concatenate(matches, axis=1)
        if whole_words:
            matches = matches[:, ~normalized.is_inside_word(matches[1:3]).any(axis=0)]
        passages, starts, ends, edits = matches
        rows, starts, ends = normalized.locate(starts, ends)
        order = np.lexsort([passages, rows])
        matches = np.column_stack([rows, passages, starts, -ends, edits])[order]
        group_starts = np.flatnonzero(
            np.diff(matches[:, :2], axis=0, prepend=-1).any(axis=1)
        )
        return np.abs(np.minimum.reduceat(matches, group_starts))

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Return the hash slot of the q-gram at each position. Collisions only add false hits."""
        slots = byte_ngrams(codes.astype(np.uint8), self._q) * np.uint64(
            0x9E3779B97F4A7C15
        )
        slots >>= np.uint64(64 - self._slot_bits)
        return slots.view(np.int64)

    def _bands(
        self, codes: np.ndarray, start: int, end: int
    ) -> Iterator[tuple[int, int]]:
        """Yield (passage, lowest diagonal) for each band with enough hits in `codes[start:end]`."""
        overlap = self._widest + self._most_edits
        can_split = end - start > 4 * overlap
        if not can_split or end - start <= MAX_STRETCH_CHARS:
            slots = self._slots(codes[start:end])
            positions = np.flatnonzero(self._occupied.take(slots))
            slots = slots[positions]
            slot_starts = self._slot_starts.take(slots)
            counts = self._slot_starts.take(slots + 1) - slot_starts
            if not can_split or counts.sum() <= MAX_STRETCH_HITS:
                passages, lanes = self._count(
                    np.repeat(positions, counts), concat_ranges(slot_starts, counts)
                )
                diagonals = (lanes << self._lane_bits) - self._longest + start
                yield from zip(passages.tolist(), diagonals.tolist())
                return
        middle = (start + end) // 2
        yield from self._bands(codes, start, middle + overlap)
        yield from self._bands(codes, middle, end)

    def _count(
        self, positions: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage and first lane of each band that reaches the hit threshold.

        After sorting, the band starting at hit i has n hits if hit i + n - 1 is within one lane.
        """
        lanes = (
            positions + self._longest - self._places.take(entries)
        ) >> self._lane_bits
        hits = self._passages.take(entries).astype(np.int64) << 32 | lanes
        hits.sort()
        lookahead = hits[self._needed.min() - 1 :]
        first = np.flatnonzero(lookahead - hits[: len(lookahead)] <= 1)
        last = first + self._needed[hits[first] >> 32] - 1
        is_candidate = (last < len(hits)) & (
            hits.take(last, mode="clip") - hits[first] <= 1
        )
        return np.divmod(np.unique(hits[first[is_candidate]]), 1 << 32)

    def _confirm(
        self, texts: NormalizedTexts, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Verify candidate bands and return each matched window's passage, start, end and edits.

        If a band's first and last windows match in the same text, at least one of them exactly,
        the windows between them cannot affect the result and are skipped.
        """
        bands, width_indices, offsets = self._windows(texts.codes, passages, diagonals)
        windows = np.stack([passages[bands], width_indices, offsets, diagonals[bands]])
        alignments = np.full((4, len(bands)), _INFINITE_COST)
        max_edits = self._budgets[width_indices, passages[bands]]

        def align_windows(indices: np.ndarray) -> None:
            for i in range(0, len(indices), ALIGNMENTS_AT_ONCE):
                batch = indices[i : i + ALIGNMENTS_AT_ONCE]
                alignments[:, batch] = self._align(texts.codes, *windows[:, batch])

        _, group_starts, group_sizes = np.unique(
            width_indices << 32 | bands, return_index=True, return_counts=True
        )
        outermost = np.stack([group_starts, group_starts + group_sizes - 1])
        align_windows(np.unique(outermost))
        edits = alignments[3, outermost]
        unresolved = (edits > max_edits[outermost]).any(axis=0) | edits.all(axis=0)
        rows, _, _ = texts.locate(*alignments[1:3, outermost])
        unresolved |= rows[0] != rows[1]
        align_windows(
            concat_ranges(
                group_starts[unresolved] + 1, (group_sizes[unresolved] - 2).clip(0)
            )
        )
        return alignments[:, alignments[3] <= max_edits]

    def _windows(
        self, codes: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return the band, width index and offset of each window with enough hits in its band."""
        band_width = 2 << self._lane_bits
        q = min(WINDOW_QGRAM_SIZE, self._q)
        lengths = self._lengths[passages]
        padded_lengths = lengths + band_width
        band_starts = lengths_to_offsets(padded_lengths)[:-1]
        # Comparing only the low byte of each character can add false hits but never loses any.
        text = codes.take(concat_ranges(diagonals, padded_lengths), mode="clip").astype(
            np.uint8
        )
        pattern = self._codes.take(
            concat_ranges(self._starts[passages], padded_lengths), mode="clip"
        )
        pattern = pattern[: len(pattern) - band_width].astype(np.uint8)
        is_hit = np.zeros(len(pattern) - q + 1, bool)
        for shift in range(band_width):
            char_matches = pattern == text[shift : shift + len(pattern)]
            shifted_matches = (char_matches[i : i + len(is_hit)] for i in range(q))
            is_hit |= functools.reduce(np.logical_and, shifted_matches)
        prefix_sums = lengths_to_offsets(is_hit)
        windows = []
        for width_index, widths in enumerate(self._widths[:, passages]):
            min_hits = widths + 1 - (self._budgets[width_index, passages] + 1) * q
            bands = np.flatnonzero(
                prefix_sums[band_starts + lengths - q + 1] - prefix_sums[band_starts]
                >= min_hits
            )
            counts = (lengths - widths + 1)[bands]
            bands = np.repeat(bands, counts)
            offsets = concat_ranges(0, counts)
            starts = band_starts[bands] + offsets
            mask = (
                prefix_sums[starts + widths[bands] - q + 1] - prefix_sums[starts]
                >= min_hits[bands]
            )
            windows.append(
                np.stack([bands[mask], np.full(mask.sum(), width_index), offsets[mask]])
            )
        return np.concatenate(windows, axis=1)

    def _align(
        self,
        codes: np.ndarray,
        passages: np.ndarray,
        width_indices: np.ndarray,
        offsets: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Run vectorized banded alignment of the windows, widening each band by the edit limit."""
        lengths = self._widths[width_indices, passages]
        max_edits = self._budgets[width_indices, passages]
        text_starts = diagonals + offsets - self._most_edits
        band = np.arange(self._aligned_diagonals)
        char_offsets = np.arange(self._widest + len(band))
        positions = text_starts[:, None] + char_offsets
        text = np.where(
            positions < 0, _SEPARATOR_CODE, codes.take(positions, mode="clip")
        )
        pattern = self._codes.take(
            (self._starts[passages] + offsets)[:, None] + char_offsets, mode="clip"
        )
        cells = np.tile(band, (len(passages), 1))
        gap_costs = _EDIT_COST * band
        last_cells = np.full_like(cells, _INFINITE_COST)
        last_positions = set((lengths - 1).tolist())
        active = np.arange(len(passages))
        for pos in range(lengths.max()):
            is_mismatch = (
                text[active, pos : pos + len(band)] != pattern[active, pos, None]
            )
            next_cells = cells + _EDIT_COST * is_mismatch
            np.minimum(
                next_cells[:, :-1], cells[:, 1:] + _EDIT_COST, out=next_cells[:, :-1]
            )
            cells = np.minimum.accumulate(next_cells - gap_costs, axis=1) + gap_costs
            if pos in last_positions or pos % 8 == 7:
                is_finished = lengths[active] == pos + 1
                last_cells[active[is_finished]] = cells[is_finished]
                still_active = ~is_finished & (
                    cells.min(axis=1) // _EDIT_COST <= max_edits[active]
                )
                active = active[still_active]
                cells = cells[still_active]
                if not len(active):
                    break
        edits, start_diagonals = np.divmod(last_cells.min(axis=1), _EDIT_COST)
        ends = text_starts + lengths + last_cells.argmin(axis=1)
        return np.stack([passages, text_starts + start_diagonals, ends, edits])


def fold(text: str) -> str:
    """Normalize text for matching: lowercase it, collapse whitespace and trim."""
    return NormalizedTexts([text]).codes.tobytes().decode("utf-32-le").strip(" ")


@functools.cache
def _build_normalization_table() -> np.ndarray:
    """Map each code point to a single lowercase code point, or to a space if it is whitespace."""
    return code_points(
        re.sub(r"\s", " ", pc.utf8_lower(pa.scalar(all_characters())).as_py())
    )
