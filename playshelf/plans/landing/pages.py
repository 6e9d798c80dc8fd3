"""Validate and deduplicate API page responses.

A response is valid if it has status 200 and its body is a valid JSON array. The first valid
response for each crawl and offset is kept, unless the crawl had already ended with an empty page.
Deduplication runs on a narrow projection to avoid shuffling response bodies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.functions.json_text import (
    STRICT_OPTIONS,
    parse_object_elements,
    element_texts,
    is_object,
    parse_json_strict,
)
from playshelf.operators.hot_keys import find_hot_keys
from playshelf.operators.lookups import broadcast_if_few_rows
from playshelf.operators.small_inputs import repartition_if_small
from playshelf.operators.split_windows import WindowAggregate, SplitWindow
from playshelf.sources.scratch import MaterializedPartitions, materialize

RECORDS_PER_PAGE = 500
HTTP_OK = 200

# Deduplication key for responses to the same request.
OFFSET_KEY = ["crawl_id", "page_offset"]

# Very long crawls are distributed across tasks in buckets of this many pages.
_PAGES_PER_BUCKET = 10_000


def is_http_ok() -> Column:
    return F.col("http_status") == HTTP_OK


def get_page_sizes(pages: DataFrame) -> DataFrame:
    """Return each response's keys, resource and `element_count` (null for invalid responses)."""
    element_count = F.array_size(element_ids()).alias("element_count")
    sizes = pages.select("page_id", *OFFSET_KEY, "resource", element_count)
    return materialize(sizes, "page-sizes")


def describe_pages(pages: DataFrame) -> DataFrame:
    """Like `get_page_sizes`, but compute all columns for landing and its reports in one pass.

    Valid responses also get records, min_id, max_id and their `rejected` elements; invalid ones get
    a `fault`. Valid responses are partitioned by resource and invalid ones have their own
    partition, so filters can skip unrelated bodies.
    """
    is_invalid = F.col("ids").isNull()
    rejected = F.array_compact(
        F.transform(element_texts(F.col("body")), _rejected_element)
    )
    parsed = repartition_if_small(pages).withColumn("ids", element_ids())
    page_details = parsed.select(
        "page_id",
        *OFFSET_KEY,
        "resource",
        "load_id",
        F.expr("array_size(ids) AS element_count"),
        F.expr("bigint(array_size(array_compact(ids))) AS records"),
        F.expr("array_min(ids) AS min_id"),
        F.expr("array_max(ids) AS max_id"),
        F.when(F.exists("ids", F.isnull), rejected).alias("rejected"),
        F.when(is_invalid, _failure_reason()).alias("fault"),
        "http_status",
        "body",
    )
    return MaterializedPartitions(
        page_details, "pages", "if(fault IS NULL, md5(resource), 'faulty')"
    ).read_all()


def get_first_valid_responses(sizes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the first valid response's page_id and element_count per offset, plus `extra_aggs`.

    `end_offset` is the smallest offset in the crawl whose first valid response is empty.
    """
    valid_page_id = "if(element_count IS NOT NULL, page_id, NULL)"
    offsets = sizes.groupBy(*OFFSET_KEY).agg(
        F.expr(f"min({valid_page_id}) AS page_id"),
        F.expr(f"min_by(element_count, {valid_page_id}) AS element_count"),
        *extra_aggs,
    )
    bucket_expr = f"page_offset div {RECORDS_PER_PAGE * _PAGES_PER_BUCKET}"
    crawl_window = SplitWindow(
        "crawl_id", find_hot_keys(sizes, "crawl_id"), bucket_expr
    )
    empty_offset = F.when(F.col("element_count") == 0, F.col("page_offset"))
    return crawl_window.aggregate(
        offsets, end_offset=WindowAggregate("all", "min", empty_offset)
    )


def passed_over(sizes: DataFrame) -> DataFrame:
    """Return page_id, resource and `passed_over_for` for skipped valid responses (usually few)."""
    first_responses = get_first_valid_responses(sizes).selectExpr(
        "page_id", "coalesce(page_offset > end_offset, false) AS after_end"
    )
    reason = """CASE WHEN after_end IS NULL THEN 'repeated_offset'
                     WHEN after_end THEN 'after_empty_page' END AS passed_over_for"""
    valid = sizes.where("element_count IS NOT NULL")
    reasons = valid.join(first_responses, "page_id", "left").selectExpr(
        "page_id", "resource", reason
    )
    return materialize(reasons.where("passed_over_for IS NOT NULL"), "passed-over")


def drop_skipped_pages(pages: DataFrame) -> DataFrame:
    """Drop the pages listed by `passed_over`. Invalid responses remain but yield no records."""
    skipped = passed_over(get_page_sizes(pages))
    return repartition_if_small(pages).join(
        broadcast_if_few_rows(skipped), "page_id", "left_anti"
    )


def set_aside(page_details: DataFrame, skipped: DataFrame | None = None) -> DataFrame:
    """Build quarantine rows, with reasons, for invalid or skipped responses and rejected elements.

    Only elements have a position. A skipped response yields a single row with no content.
    """
    page_columns = ["resource", "load_id", "page_id", *OFFSET_KEY]
    invalid = page_details.where("fault IS NOT NULL").selectExpr(
        *page_columns, "int(NULL) AS position", "fault AS reason", "body AS content"
    )
    rejects_expr = "rejected"
    if skipped is not None:
        page_details = page_details.join(skipped.drop("resource"), "page_id", "left")
        skipped_struct = "struct(int(NULL) AS position, passed_over_for AS reason, string(NULL) AS content)"
        rejects_expr = f"if(passed_over_for IS NULL, rejected, array({skipped_struct}))"
    return invalid.union(
        page_details.selectExpr(*page_columns, f"inline({rejects_expr})")
    )


def element_ids() -> Column:
    """Extract the integer id of each element in a valid response, or null for a non-record."""
    # Pages of objects whose ids are integers or absent are parsed once; others need a second parse.
    body = F.col("body")
    fast_path = parse_json_strict(body, "array<struct<id: bigint>>")["id"]
    fallback = parse_object_elements(
        element_texts(body),
        lambda text: F.from_json(text, "id bigint", STRICT_OPTIONS).id,
    )
    return F.when(is_http_ok(), F.coalesce(fast_path, fallback))


def _failure_reason() -> Column:
    return (
        F.when(F.col("http_status").isNull(), "no_reply")
        .when(is_http_ok(), "not_a_json_array")
        .otherwise(F.format_string("http_%d", "http_status"))
    )


def _rejected_element(text: Column, index: Column) -> Column:
    reason = F.when(is_object(text), "no_integer_id").otherwise("not_an_object")
    content = F.coalesce(text, F.lit("null"))
    return F.when(
        F.get("ids", index).isNull(),
        F.struct(
            (index + 1).alias("position"),
            reason.alias("reason"),
            content.alias("content"),
        ),
    )
