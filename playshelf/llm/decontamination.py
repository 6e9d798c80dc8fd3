"""Detect benchmark contamination in documents using exact and fuzzy matching.

The benchmark is indexed in blocks of bounded size, and the corpus is scanned once per block. The
search shuffles only the matches, never the document texts.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.llm.joins import select_keyed_texts, document_join_condition
from playshelf.llm.qgrams import PassageIndex, fold
from playshelf.llm.tasks import (
    with_arrow_columns,
    map_batches,
    iter_slices,
    sanitize_utf8,
)
from playshelf.operators.lookups import broadcast_if_few_rows, broadcast_if_small
from playshelf.operators.spread import skew_join
from playshelf.sources.scratch import materialize

# An index over this many passage characters uses about 45 MB per executor core.
BLOCK_CHARS = 2 * 1024**2

# Longer items are split into overlapping passages so that every window fits entirely within one.
INDEXED_CHARS = 512

# A slice's bands are aligned in one batch, which costs the same for a few bands as for dozens.
SLICE_BYTES = 2 * 1024**2

_OCCURRENCE_SCHEMA = (
    "doc_id long, variant long, passage string, start int, end int, edits int"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for a benchmark match, applied after normalizing case and whitespace.

    Every sliding window of `excerpt_chars` or `passage_chars` characters in an item is searched,
    or the whole item if it is shorter. A window of m characters matches if its edit distance
    (insertions, deletions and substitutions) to a substring of the text is at most `error_rate` *
    m. The defaults find every verbatim excerpt of 63 characters, and the longer window tolerates
    clustered edits.

    Items shorter than `min_chars` must match exactly and at word boundaries. Those that also have
    fewer than `min_words` words, such as "yes", would cause false positives, so they are skipped
    and counted in a warning. Set either threshold to 1 to search for all items.
    """

    error_rate: float = 0.1
    passage_chars: int = 128
    min_chars: int = 32
    excerpt_chars: int = 70
    min_words: int = 3

    def __post_init__(self):
        if not (
            0 <= self.error_rate < 0.5 and 1 <= self.min_chars <= self.passage_chars
        ):
            raise ValueError(
                "needs 0 <= error_rate < 0.5 and 1 <= min_chars <= passage_chars"
            )
        if self.excerpt_chars < 1:
            raise ValueError("needs excerpt_chars >= 1")

    @property
    def windows(self) -> tuple[int, int]:
        return self.excerpt_chars, self.passage_chars

    def passages(self, item: str | None) -> list[str]:
        text = fold(item or "")
        if not text or (
            len(text) < self.min_chars and len(text.split()) < self.min_words
        ):
            return []
        overlap = max(self.windows) - 1
        starts = range(0, max(1, len(text) - overlap), INDEXED_CHARS)
        return [text[start : start + INDEXED_CHARS + overlap] for start in starts]


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching document (doc_id, text) and benchmark item (item_id, text).

    The output has doc_id, variant, item_id, start and end (the character span from the first
    matching window to the last) and edits (the minimum over all windows). Null and empty texts
    never match. Duplicate rows count once. Rows with a shared or null id are distinguished by
    `variant`. Other columns are ignored.
    """
    items = with_arrow_columns(
        benchmark.select("item_id", "text"),
        lambda items: [[config.passages(item) for item in items.to_pylist()]],
        "passages array<string>",
        sanitize_utf8("text"),
    ).select("item_id", F.explode_outer("passages").alias("passage"))
    items = materialize(items.distinct(), "benchmark-passages")
    length = F.length("passage")
    is_short = length < config.min_chars
    texts = select_keyed_texts(docs)
    match_dfs = []
    for short, count, chars in (
        items.groupBy(is_short).agg(F.count("*"), F.sum(length)).collect()
    ):
        if short is None:
            message = "%d benchmark items are empty or too short to be searched"
            logging.getLogger(__name__).warning(message, count)
            continue
        n_blocks = math.ceil(chars / BLOCK_CHARS)
        block_col = F.pmod(F.xxhash64("passage"), F.lit(n_blocks))
        for block in range(n_blocks):
            block_passages = items.where((is_short == short) & (block_col == block))
            match_dfs.append(_search_block(texts, block_passages, config, short))
    match_dfs = match_dfs or [docs.sparkSession.createDataFrame([], _OCCURRENCE_SCHEMA)]
    passages = items.where("passage IS NOT NULL")
    return (
        skew_join(
            reduce(DataFrame.union, match_dfs),
            passages,
            ["passage"],
            ["doc_id", "variant"],
        )
        .groupBy("doc_id", "variant", "item_id")
        .agg(
            *map(
                F.expr,
                ["min(start) AS start", "max(end) AS end", "min(edits) AS edits"],
            )
        )
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return doc_id, contaminated, n_items and quotations per row; see `find_benchmark_matches`."""
    # Wrapping the join key in a struct makes the id comparison null-safe.
    matches = find_benchmark_matches(docs, benchmark, config).groupBy(
        F.struct("doc_id", "variant").alias("document")
    )
    match_list = F.sort_array(
        F.collect_list(F.struct("item_id", "start", "end", "edits"))
    )
    matches = materialize(matches.agg(match_list.alias("found")), "quotations")
    doc_keys = select_keyed_texts(docs).select(
        F.struct("doc_id", "variant").alias("document")
    )
    quotations = F.coalesce("found", F.array())
    return doc_keys.join(broadcast_if_small(matches), "document", "left").select(
        "document.doc_id",
        F.col("found").isNotNull().alias("contaminated"),
        F.size(quotations).cast("long").alias("n_items"),
        quotations.alias("quotations"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that match a benchmark item, keeping all columns; see `find_benchmark_matches`."""
    matches = (
        find_benchmark_matches(docs, benchmark, config)
        .select("doc_id", "variant")
        .distinct()
    )
    matches = broadcast_if_few_rows(materialize(matches, "contaminated"))
    return docs.join(matches, document_join_condition(docs, matches), "anti")


def _build_passage_index(
    passages: list[str], config: MatchConfig, short: bool
) -> PassageIndex:
    """Build a passage index. Short items get their own so they do not weaken the others' filter."""
    if short:
        return PassageIndex(passages, 0)
    return PassageIndex(passages, config.error_rate, config.windows)


def _search_block(
    texts: DataFrame, passages: DataFrame, config: MatchConfig, short: bool
) -> DataFrame:
    """Materialize the matches for one block of passages, then unpersist its broadcast index."""
    spark = texts.sparkSession
    patterns = [row.passage for row in passages.select("passage").distinct().collect()]
    index_bc = spark.sparkContext.broadcast(
        (pa.array(patterns), _build_passage_index(patterns, config, short))
    )

    def search_batches(batches: Iterator[pa.RecordBatch]):
        passage_texts, index = index_bc.value
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch["text"], SLICE_BYTES)
        ):
            doc_texts = chunk["text"].fill_null("").to_pylist()
            rows, passage_ids, *match_fields = index.search(
                doc_texts, whole_words=short
            ).T
            yield chunk["doc_id"].take(rows), chunk["variant"].take(
                rows
            ), passage_texts.take(passage_ids), *match_fields

    matches = materialize(
        map_batches(texts, search_batches, _OCCURRENCE_SCHEMA), "occurrences"
    )
    index_bc.unpersist()
    return matches
