"""Audit raw API pages for schema drift and pagination completeness."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playshelf.functions.json_text import (
    last_of_each,
    infer_field_types,
    variant_json_type,
)
from playshelf.operators.small_inputs import repartition_if_small
from playshelf.plans.landing.pages import (
    RECORDS_PER_PAGE,
    get_first_valid_responses,
    get_page_sizes,
    is_http_ok,
)
from playshelf.sources.inputs import read_table
from playshelf.sources.scratch import materialize


def page_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each resource's fields and their JSON types, to detect new fields and type conflicts."""
    return inventory_fields(read_table(spark, data_dir, "api_pages"))


def inventory_fields(pages: DataFrame) -> DataFrame:
    """Count the objects in all valid pages by resource, top-level field and JSON type.

    A duplicate key within an object counts once, using its last value.
    """
    # Keep only the outer type, since nested types may differ for every record.
    outer_type = F.substring_index(F.schema_of_variant("value"), "<", 1).alias(
        "outer_type"
    )
    field_counts = materialize(
        _explode_fields(pages)
        .groupBy("resource", "field", outer_type)
        .agg(
            F.expr("count(*) AS occurrences"),
            F.expr("count_if(opens_object) AS objects"),
        ),
        "fields",
    )
    object_counts = field_counts.groupBy("resource").agg(
        F.sum("objects").alias("objects")
    )
    type_count = F.count_if(F.col("kind") != "null").over(
        Window.partitionBy("resource", "field")
    )
    return (
        field_counts.where("field IS NOT NULL")
        .groupBy(
            "resource", "field", variant_json_type(F.col("outer_type")).alias("kind")
        )
        .agg(F.sum("occurrences").alias("occurrences"))
        .join(object_counts, "resource")
        .withColumn("mixed", type_count > 1)
    )


def _explode_fields(pages: DataFrame) -> DataFrame:
    """Return one row per field of each object. An empty object yields one row with a null field."""
    return (
        repartition_if_small(pages.where(is_http_ok()))
        .select("resource", F.explode(infer_field_types(F.col("body"))).alias("object"))
        .where("object IS NOT NULL")
        .withColumn("object", last_of_each(F.col("object")))
        .select(
            "resource", F.posexplode_outer("object").alias("place", "field", "value")
        )
        .selectExpr(
            "resource", "field", "value", "coalesce(place, 0) = 0 AS opens_object"
        )
    )


def page_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that each crawl fetched every page up to the empty page that ends pagination."""
    return audit_crawls(read_table(spark, data_dir, "api_pages"))


def audit_crawls(pages: DataFrame, page_size: int = RECORDS_PER_PAGE) -> DataFrame:
    """Summarize each crawl's responses, end offset, missing pages and pages past the end.

    Missing pages are counted as expected minus found, which avoids generating a list of offsets.
    """
    offsets = get_first_valid_responses(
        get_page_sizes(pages),
        F.expr("count(*) AS replies"),
        F.expr("count_if(element_count IS NULL) AS bad_replies"),
    )
    is_expected_offset = (
        f"page_offset % {page_size} = 0 "
        "AND page_offset BETWEEN 0 AND coalesce(end_offset, page_offset)"
    )
    crawls = offsets.groupBy("crawl_id", "end_offset").agg(
        F.expr("sum(replies) AS replies"),
        F.expr("sum(bad_replies) AS bad_replies"),
        F.expr("coalesce(end_offset, max(page_offset)) AS last_offset"),
        F.expr(f"count_if(page_id IS NOT NULL AND {is_expected_offset}) AS found"),
        F.expr(
            "count_if(page_id IS NOT NULL AND page_offset > end_offset) AS pages_after_end"
        ),
    )
    return crawls.selectExpr(
        "crawl_id",
        "replies",
        "bad_replies",
        "end_offset",
        f"if(last_offset < 0, 0, last_offset div {page_size} + 1) - found AS missing_pages",
        "pages_after_end",
        "end_offset IS NOT NULL AND missing_pages = 0 AS complete",
    )
