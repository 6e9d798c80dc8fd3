"""Extract the main text of web pages using a wrapper inferred for each host.

Inference is a tree reduction, so no task sees all pages of a host. Each task first pre-aggregates
its pages by shape; a host's shapes are then aligned within buckets, and finally across buckets.
Only wrappers are shuffled, and they are merged in a fixed order, so the result is independent of
partitioning. If a host's shapes do not fit into one serialized wrapper, its slot statistics are
aggregated over all its pages.
"""

import functools
import itertools
import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.llm import wrappers
from playshelf.llm.articles import extract_article_text
from playshelf.llm.tasks import with_arrow_columns, map_rows, sanitize_utf8
from playshelf.llm.urls import url_host
from playshelf.operators.spread import skew_join
from playshelf.sources.scratch import materialize

PARTS_PER_HOST = 256

# After this much HTML, a task flushes its buffered shapes except the COMMON_SHAPES most frequent.
MAX_BUFFERED_CHARS = 8 * 1024**2
COMMON_SHAPES = 64

# Size limit for a serialized wrapper. An omitted shape is aligned with the wrapper at extraction
# time, and `_aggregate_slot_stats` supplies the host's slot statistics in that case.
MAX_WRAPPER_CHARS = 32 * 1024

_MERGE_BATCH_SIZE = 16
_PAGE_OVERHEAD_CHARS = 256
_PARTIAL_WRAPPER_SCHEMA = (
    "host string, shape long, n_rows long, wrapper string, is_whole boolean"
)
_SLOT_TEXT_SCHEMA = (
    "host string, key long, text long, pages long, chars long, least_pages double"
)

# Shifts unsigned text hashes into the range of Spark's signed longs.
_HASH_OFFSET = 2**63


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a wrapper for each host in `pages` (url, html).

    Returns host, n_rows, wrapper (JSON), slots (JSON) and pattern. `slots` is null if the wrapper
    covers all the host's pages; otherwise it holds slot statistics over all of them. Null html is
    treated as an empty page. Pages without a host share no template and are excluded.
    """
    host_pages_df = pages.select(
        url_host(sanitize_utf8("url")).alias("host"),
        sanitize_utf8("html").alias("html"),
    )
    partials_df = map_rows(
        host_pages_df.where("host != ''"),
        _preaggregate_by_shape,
        _PARTIAL_WRAPPER_SCHEMA,
    )
    shapes_df = materialize(
        _reduce_partials(partials_df, "shape", _merge_partials_by_shape), "shapes"
    )
    buckets_df = _reduce_partials(shapes_df, f"shape % {PARTS_PER_HOST}", _align_shapes)
    hosts_df = materialize(
        _reduce_partials(buckets_df, "shape % 1", _align_shapes), "aligned-shapes"
    )
    slot_stats_df = _aggregate_slot_stats(
        shapes_df, hosts_df.where("NOT is_whole").select("host", "n_rows")
    )
    hosts_df = hosts_df.drop("shape", "is_whole").join(slot_stats_df, "host", "left")

    def compute_patterns(stored: pa.Array):
        return [
            [
                wrappers.pattern(wrappers.from_json(wrapper_json))
                for wrapper_json in stored.to_pylist()
            ]
        ]

    return with_arrow_columns(
        hosts_df, compute_patterns, "pattern string", F.col("wrapper")
    )


def extract_main_text(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Return page_id, url, text and n_chars for each row of `pages` (page_id, url, html).

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts and comments. Its blocks are trimmed, whitespace-normalized and joined by blank lines.
    Pass `host_wrappers` from an earlier `infer_wrappers` call to skip the first of two passes.
    Null html yields empty text. A page whose host is unknown or missing falls back to its own
    wrapper. Duplicate rows get identical results. Other columns are ignored.
    """
    wrappers_df = infer_wrappers(pages) if host_wrappers is None else host_wrappers
    wrappers_df = materialize(
        wrappers_df.select("host", "n_rows", "wrapper", "slots"), "wrappers"
    )
    host_pages_df = pages.select(
        "page_id", "url", "html", url_host(sanitize_utf8("url")).alias("host")
    )
    # Salt missing hosts to avoid skew. Real hosts contain no slash, so these keys match no wrapper.
    salted_key = F.concat(F.lit("/"), F.hash("page_id", "url"))
    host_pages_df = host_pages_df.withColumn(
        "host", F.coalesce(F.nullif("host", F.lit("")), salted_key)
    )

    def extract_batch(*columns: pa.Array):
        load_wrapper = functools.cache(wrappers.from_json)
        load_slots = functools.cache(_slots_from_json)
        texts = []
        for html, wrapper_json, slots_json, host_page_count in zip(
            *(column.to_pylist() for column in columns)
        ):
            page_wrapper, blocks = wrappers.page_wrapper(html or "")
            filled_wrapper = (
                wrappers.fill_slots(load_wrapper(wrapper_json), page_wrapper)
                if wrapper_json
                else page_wrapper
            )
            slot_stats = (
                wrappers.lookup_slot_stats(page_wrapper, blocks, load_slots(slots_json))
                if slots_json
                else None
            )
            texts.append(
                extract_article_text(
                    filled_wrapper, blocks, host_page_count or 1, slot_stats
                )
            )
        return texts, list(map(len, texts))

    host_pages_df = skew_join(
        host_pages_df, wrappers_df, ["host"], ["page_id", "url"], "left"
    )
    input_cols = (
        sanitize_utf8("html"),
        F.col("wrapper"),
        F.col("slots"),
        F.col("n_rows"),
    )
    extracted_df = with_arrow_columns(
        host_pages_df, extract_batch, "text string, n_chars long", *input_cols
    )
    return extracted_df.select("page_id", "url", "text", "n_chars")


def _preaggregate_by_shape(pages: Iterator[tuple]) -> Iterator[tuple]:
    wrappers_by_shape = defaultdict(list)
    page_counts = Counter()
    buffered_chars = 0

    def flush(retain_top_n: int) -> Iterator[tuple]:
        for key, _ in page_counts.most_common()[retain_top_n:]:
            merged_wrapper = wrappers.merge_wrappers(*wrappers_by_shape.pop(key))
            yield *key, page_counts.pop(key), wrappers.to_json(merged_wrapper), True

    for host, html in pages:
        page_wrapper, _ = wrappers.page_wrapper(html or "")
        key = host, wrappers.text_hash(wrappers.pattern(page_wrapper)) >> 1
        page_counts[key] += 1
        wrappers_by_shape[key].append(page_wrapper)
        if len(wrappers_by_shape[key]) == _MERGE_BATCH_SIZE:
            wrappers_by_shape[key] = [wrappers.merge_wrappers(*wrappers_by_shape[key])]
        buffered_chars += len(html or "") + _PAGE_OVERHEAD_CHARS
        if buffered_chars >= MAX_BUFFERED_CHARS:
            yield from flush(retain_top_n=COMMON_SHAPES)
            buffered_chars = 0
    yield from flush(retain_top_n=0)


def _reduce_partials(
    partials_df: DataFrame, partition_expr: str, reducer: Callable
) -> DataFrame:
    """Apply `reducer` to sorted rows of (host, part, shape, n_rows, wrapper, is_whole)."""
    sorted_df = (
        partials_df.selectExpr(
            "host",
            f"{partition_expr} AS part",
            "shape",
            "n_rows",
            "wrapper",
            "is_whole",
        )
        .repartition("host", "part")
        .sortWithinPartitions("host", "part", "shape")
    )
    return map_rows(sorted_df, reducer, _PARTIAL_WRAPPER_SCHEMA)


def _merge_partials_by_shape(partials: Iterator[tuple]) -> Iterator[tuple]:
    for key, group in itertools.groupby(partials, itemgetter(0, 1)):
        merged_wrapper, page_count = None, 0
        for *_, n_rows, wrapper_json, _ in group:
            page_count += n_rows
            merged_wrapper = wrappers.merge_wrappers(
                *filter(None, [merged_wrapper, wrappers.from_json(wrapper_json)])
            )
        yield *key, page_count, wrappers.to_json(merged_wrapper), True


def _align_shapes(partials: Iterator[tuple]) -> Iterator[tuple]:
    """Yield one merged wrapper per (host, part), flagging whether it covers all pages in the group."""
    for key, group in itertools.groupby(partials, itemgetter(0, 1)):
        merged_wrapper = None
        page_count = 0
        is_complete = True
        for *_, n_rows, wrapper_json, partial_is_complete in group:
            page_count += n_rows
            partial_wrapper = wrappers.from_json(wrapper_json)
            candidate = (
                wrappers.merge_wrappers(merged_wrapper, partial_wrapper)
                if merged_wrapper
                else partial_wrapper
            )
            if within_limit := len(wrappers.to_json(candidate)) <= MAX_WRAPPER_CHARS:
                merged_wrapper = candidate
            is_complete = is_complete and partial_is_complete and within_limit
        yield *key, page_count, wrappers.to_json(
            merged_wrapper or wrappers.EMPTY
        ), is_complete


def _aggregate_slot_stats(shapes: DataFrame, hosts_df: DataFrame) -> DataFrame:
    """Aggregate slot statistics over all pages of each host in `hosts_df` (host, n_rows), as JSON.

    Only slots present on at least half the pages can hold template text, so the result stays near
    the size of a page. Title slots need only two pages, which is enough to distinguish the site
    name from the page titles.
    """
    host_shapes_df = skew_join(
        shapes.select("host", "shape", "wrapper"), hosts_df, ["host"], ["shape"]
    )
    constant_texts_expr = (
        "transform(filter(texts, each -> each.pages = pages), each -> each.text)"
    )
    return (
        map_rows(
            host_shapes_df.select("host", "n_rows", "wrapper"),
            _iter_slot_texts,
            _SLOT_TEXT_SCHEMA,
        )
        .groupBy("host", "key", "text", "least_pages")
        .agg(F.sum("pages").alias("pages"), F.sum("chars").alias("chars"))
        .where("pages >= least_pages")
        .groupBy("host", "key")
        .agg(
            F.collect_list(F.struct("text", "pages")).alias("texts"),
            F.max("pages").alias("pages"),
            F.max("chars").alias("chars"),
        )
        .withColumn("texts", F.sort_array(F.array_compact(F.expr(constant_texts_expr))))
        .groupBy("host")
        .agg(
            F.expr(
                "to_json(sort_array(collect_list(struct(key, pages, chars, texts)))) AS slots"
            )
        )
    )


def _iter_slot_texts(shapes: Iterator[tuple]) -> Iterator[tuple]:
    """For each slot of a shape, yield a totals row (null text) and one row per constant text hash."""
    for host, host_page_count, wrapper_json in shapes:
        for key, slot in wrappers.index_slots_by_key(
            wrappers.from_json(wrapper_json)
        ).items():
            min_pages = 2.0 if key.is_title else host_page_count / 2
            yield host, key.path, None, slot.pages, slot.chars, min_pages
            for text_hash in slot.constants:
                yield host, key.path, text_hash - _HASH_OFFSET, slot.pages, 0, min_pages


def _slots_from_json(stored: str) -> dict[int, wrappers.Slot]:
    return {
        slot["key"]: wrappers.Slot(
            slot["pages"],
            slot["chars"],
            frozenset(signed_hash + _HASH_OFFSET for signed_hash in slot["texts"]),
        )
        for slot in json.loads(stored)
    }
