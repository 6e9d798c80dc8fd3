"""Deduplicate passages using a sliding window of sentences.

Each span of consecutive sentences is hashed. A single shuffle groups identical spans across the
corpus, and every occurrence except the first is removed from its document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playshelf.llm.joins import select_keyed_texts, document_join_condition
from playshelf.llm.ragged import RaggedArray, hash_rows, concat_ranges
from playshelf.llm.tasks import (
    with_arrow_columns,
    map_batches,
    iter_slices,
    sanitize_utf8,
)
from playshelf.llm.words import TokenizedWords
from playshelf.operators.lookups import broadcast_if_small
from playshelf.sources.scratch import materialize

# Number of spans a task buffers and checks for local duplicates before emitting them.
SPANS_PER_BATCH = 500_000

_SENTENCE_TERMINATORS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")
_SPAN_COLUMNS = ["high", "low", "doc_id", "variant", "start", "end"]
_SPAN_SCHEMA = (
    "high long, low long, doc_id long, variant long, start int, end int, repeat int"
)


@dataclass(frozen=True)
class SpanConfig:
    """Minimum span lengths for deduplication, used to rule out coincidental matches.

    A span needs `sentences` sentences and `min_words` words, so "Yes. No. Yes." is not removed. A
    span with `enough_words` words qualifies regardless of its sentence count. For each sentence,
    the shortest qualifying spans that start and end there are hashed; together they fully cover
    any longer duplicate span.
    """

    sentences: int = 3
    min_words: int = 15
    enough_words: int = 20

    def __post_init__(self):
        if not (self.sentences > 0 and 0 < self.min_words <= self.enough_words):
            raise ValueError("needs sentences > 0 and 0 < min_words <= enough_words")


def remove_repeated_spans(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove duplicate spans from `text`; add n_removed_chars and removed (original offsets).

    A sentence ends at a line break or at a word ending in . ! or ?, optionally followed by a
    closing quote or bracket. Spans match if their words match. The occurrence with the smallest
    doc_id (nulls last), then the lowest offset, is kept. Duplicate rows count as one document and
    get identical results; different texts with the same id are ordered by hash. Null and blank
    texts are unchanged, and a text may become empty. Other columns are preserved unless an output
    column has the same name.
    """
    spans = map_batches(
        select_keyed_texts(docs),
        lambda batches: _iter_span_batches(batches, config),
        _SPAN_SCHEMA,
    )
    # Duplicates found within a task need no global comparison, so `repeat` salts hot keys.
    span_window = Window.partitionBy("high", "low", "repeat").orderBy(
        F.asc_nulls_last("doc_id"), "variant", "start"
    )
    cuts = (
        spans.withColumn("place", F.rank().over(span_window))
        .where("repeat > 0 OR place > 1")
        .groupBy("doc_id", "variant")
        .agg(F.expr("collect_set(shiftleft(bigint(start), 32) + end) AS cuts"))
    )
    cuts = with_arrow_columns(cuts, _merge_intervals, "cuts array<int>", F.col("cuts"))
    cuts = broadcast_if_small(materialize(cuts, "cuts"))
    docs = docs.drop("removed")
    joined = docs.join(cuts, document_join_condition(docs, cuts), "left")
    schema = (
        "text string, n_removed_chars long, removed array<struct<start:int,end:int>>"
    )
    docs_with_cuts = joined.select(docs["*"], cuts["cuts"].alias("removed"))
    return with_arrow_columns(
        docs_with_cuts,
        _remove_ranges_from_batch,
        schema,
        sanitize_utf8("text"),
        F.col("removed"),
    )


def _iter_span_batches(
    batches: Iterator[pa.RecordBatch], config: SpanConfig
) -> Iterator[list]:
    pending = []
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            pending.append(_hash_spans(batch[row_slice], config))
            if sum(map(len, pending)) >= SPANS_PER_BATCH:
                yield _assign_repeat_ids(pa.concat_batches(pending))
                pending = []
    if pending:
        yield _assign_repeat_ids(pa.concat_batches(pending))


def _hash_spans(docs: pa.RecordBatch, config: SpanConfig) -> pa.RecordBatch:
    """Return the 128-bit hash and byte range of each span."""
    words = TokenizedWords(docs["text"])
    sentences = RaggedArray(words.hashes.values, _find_sentence_boundaries(words))
    bounds = sentences.offsets
    doc_sentences = RaggedArray(
        np.arange(len(bounds) - 1), np.searchsorted(bounds, words.hashes.offsets)
    )
    doc_indices = doc_sentences.owners

    min_ends = _find_min_span_ends(bounds, config)
    max_starts = (
        len(min_ends) - _find_min_span_ends(bounds[-1] - bounds[::-1], config)[::-1]
    )
    forward_mask = min_ends <= doc_sentences.offsets[doc_indices + 1]
    backward_mask = (max_starts >= doc_sentences.offsets[doc_indices]) & (
        min_ends[max_starts.clip(0)] != doc_sentences.values + 1
    )
    starts = np.concatenate(
        [doc_sentences.values[forward_mask], max_starts[backward_mask]]
    )
    ends = np.concatenate(
        [min_ends[forward_mask], doc_sentences.values[backward_mask] + 1]
    )

    span_sentences = RaggedArray.of_lengths(
        concat_ranges(starts, ends - starts), ends - starts
    )
    hashes = [
        hash_rows(
            RaggedArray(
                hash_rows(sentences, seed)[span_sentences.values],
                span_sentences.offsets,
            ),
            seed,
        )
        for seed in (1, 2)
    ]
    row_indices = doc_indices[starts]
    text_offsets = words.texts.offsets[row_indices]
    columns = [
        *(hash_half.view(np.int64) for hash_half in hashes),
        docs["doc_id"].take(row_indices),
        docs["variant"].take(row_indices),
        (words.starts[bounds[starts]] - text_offsets).astype(np.int32),
        (words.ends[bounds[ends] - 1] - text_offsets).astype(np.int32),
    ]
    return pa.record_batch(columns, names=_SPAN_COLUMNS)


def _find_sentence_boundaries(words: TokenizedWords) -> np.ndarray:
    """Return the word offset of each sentence, followed by the total word count."""
    data = words.texts.values
    last_byte = data[words.ends - 1]
    prev_byte = data[np.maximum(words.ends - 2, words.starts)]
    ends_sentence = np.isin(
        np.where(np.isin(last_byte, _CLOSING_PUNCTUATION), prev_byte, last_byte),
        _SENTENCE_TERMINATORS,
    )
    is_boundary = np.concatenate([[True], ends_sentence])
    is_boundary[np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))] = True
    is_boundary[words.hashes.offsets] = True
    return np.flatnonzero(is_boundary)


def _find_min_span_ends(bounds: np.ndarray, config: SpanConfig) -> np.ndarray:
    """Return the exclusive end of the shortest span from each sentence; out of range if none."""
    by_sentences = np.arange(len(bounds) - 1) + config.sentences
    by_both_minimums = np.maximum(
        by_sentences, np.searchsorted(bounds, bounds[:-1] + config.min_words)
    )
    return np.minimum(
        by_both_minimums, np.searchsorted(bounds, bounds[:-1] + config.enough_words)
    )


def _assign_repeat_ids(spans: pa.RecordBatch) -> list:
    """Assign 0 to each span's first occurrence in the batch and a unique id to each duplicate."""
    spans = spans.sort_by([(name, "ascending") for name in _SPAN_COLUMNS])

    def differs_from_previous(*columns: pa.Array) -> np.ndarray:
        changed = np.arange(len(spans)) == 0
        for values in map(np.asarray, columns):
            changed[1:] |= values[1:] != values[:-1]
        return changed

    doc_ids = spans["doc_id"]
    is_first = differs_from_previous(spans["high"], spans["low"])
    location_key = (
        doc_ids.is_null(),
        doc_ids.fill_null(0),
        spans["variant"],
        spans["start"],
    )
    is_distinct = is_first | differs_from_previous(*location_key)
    repeat_ids = np.where(is_first, 0, np.arange(len(spans)))
    return [*spans.filter(is_distinct).columns, repeat_ids[is_distinct]]


def _merge_intervals(cuts: pa.Array) -> list[pa.Array]:
    """Merge each row's intervals (packed into longs) and return the sorted endpoints."""
    packed = RaggedArray.of_lists(cuts).distinct()
    row_bits = packed.owners << 32
    starts = row_bits | packed.values >> 32
    max_ends = np.maximum.accumulate(row_bits | packed.values % 2**32)
    is_new_interval = starts > np.concatenate([[-1], max_ends[:-1]])
    endpoints = (
        np.column_stack(
            [starts[is_new_interval], max_ends[np.roll(is_new_interval, -1)]]
        ).ravel()
        % 2**32
    )
    return [
        RaggedArray(endpoints, 2 * packed.where(is_new_interval).offsets).to_lists()
    ]


def _remove_ranges_from_batch(texts: pa.Array, cuts: pa.Array) -> list:
    has_cuts = cuts.is_valid()
    new_texts, removed_ranges = [], [()] * len(texts)
    for row in np.flatnonzero(has_cuts):
        new_text, removed_ranges[row] = _remove_byte_ranges(
            texts[row].as_py().encode(), cuts[row].as_py()
        )
        new_texts.append(new_text)
    cleaned_texts = pc.replace_with_mask(
        texts, has_cuts, pa.array(new_texts, texts.type)
    )
    n_removed_chars = pc.subtract(pc.utf8_length(texts), pc.utf8_length(cleaned_texts))
    return [cleaned_texts, n_removed_chars.fill_null(0), removed_ranges]


def _remove_byte_ranges(
    text: bytes, endpoints: list[int]
) -> tuple[str, list[tuple[int, int]]]:
    """Return the text with the byte ranges removed, and those ranges as character offsets.

    Whitespace is kept from whichever side of a removed range has more line breaks.
    """
    parts = [
        text[start:end] for start, end in zip([0, *endpoints], [*endpoints, len(text)])
    ]
    char_offsets = np.cumsum([len(part.decode()) for part in parts]).tolist()
    output_parts, trailing = [], b""
    for index, part in enumerate(parts[::2]):
        if stripped := part.strip():
            leading = part[: len(part) - len(part.lstrip())]
            if output_parts or index == 0:
                output_parts.append(
                    max(
                        leading,
                        trailing,
                        key=lambda whitespace: whitespace.count(b"\n"),
                    )
                )
            output_parts.append(stripped)
            trailing = part[len(leading) + len(stripped) :]
    suffix = trailing if parts[-1].strip() else b""
    return (b"".join(output_parts) + suffix).decode(), list(
        zip(char_offsets[:-1:2], char_offsets[1::2])
    )
