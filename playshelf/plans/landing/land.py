"""Land raw API pages as one Parquet table per resource, partitioned by load."""

from collections import defaultdict
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.concurrency import run_concurrently
from playshelf.operators.lookups import broadcast_if_few_rows
from playshelf.plans.landing.pages import (
    drop_skipped_pages,
    describe_pages,
    passed_over,
    set_aside,
)
from playshelf.plans.landing.records import EXTRA_FIELDS, landed_schema, parse_records
from playshelf.sources.constants import constant_rows
from playshelf.sources.files import read_page_files
from playshelf.sources.inputs import landing_table, read_table
from playshelf.sources.partitioned import PartitionedTable, Partitioning
from playshelf.sources.scratch import output_folder

_LOAD_KEY = ["resource", "load_id"]


def land_api_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land all resources, and report received and rejected counts per resource and load."""
    return land_pages(
        read_table(spark, data_dir, "api_pages"), output_folder(spark, output_dir)
    )


def land_page_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land API responses saved as `<load id>/<resource>/<offset>.json` files."""
    return land_pages(
        read_page_files(spark, data_dir), output_folder(spark, output_dir)
    )


def land_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the games pages, and return the typed rows with nested values as JSON strings."""
    pages = read_table(spark, data_dir, "api_pages")
    return land_resource(pages, "games", output_folder(spark, output_dir)).drop(
        EXTRA_FIELDS
    )


def land_popularity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the popularity pages, and return the typed rows."""
    pages = read_table(spark, data_dir, "api_pages")
    root = output_folder(spark, output_dir)
    return land_resource(pages, "popularity_primitives", root).drop(EXTRA_FIELDS)


def land_resource(pages: DataFrame, resource: str, root: str) -> DataFrame:
    """Land one resource, and return its rows for the input loads. Other loads are unchanged."""
    spark = pages.sparkSession
    matches_resource = F.col("resource") == resource
    accepted_pages, load_ids = run_concurrently(
        spark,
        [
            lambda: drop_skipped_pages(_expand_to_full_crawls(pages, matches_resource)),
            lambda: _loads_by_resource(pages.where(matches_resource))[resource],
        ],
    )
    return _replace_loads(accepted_pages, resource, load_ids, root)


def land_pages(pages: DataFrame, root: str) -> DataFrame:
    """Land every resource, quarantine rejected data, and write and return the load summary.

    Each table overwrites the partitions of the input loads, so reruns are idempotent.
    """
    spark = pages.sparkSession
    annotated_pages = describe_pages(pages)
    skipped, loads = run_concurrently(
        spark,
        [
            partial(passed_over, annotated_pages),
            partial(_loads_by_resource, annotated_pages),
        ],
    )
    log_partitions = [
        f"{load_id}+{resource}" for resource in loads for load_id in loads[resource]
    ]
    skipped_lookup = broadcast_if_few_rows(skipped)
    classified_pages = annotated_pages.join(
        skipped.drop("resource"), "page_id", "left"
    ).withColumn("fault", F.coalesce("fault", "passed_over_for"))

    def write_resource(resource: str) -> DataFrame:
        resource_skipped = skipped_lookup.where(F.col("resource") == resource)
        accepted_pages = annotated_pages.join(
            resource_skipped, "page_id", "left_anti"
        ).where("fault IS NULL")
        landed = _replace_loads(accepted_pages, resource, loads[resource], root)
        return landed.select(F.lit(resource).alias("resource"), "load_id", "id")

    def write_rejected() -> None:
        rejected = set_aside(annotated_pages, skipped)
        landing_log(spark, root, "set_aside").replace_partitions(
            rejected, log_partitions
        )

    *landed_dfs, _ = run_concurrently(
        spark,
        [*(partial(write_resource, resource) for resource in loads), write_rejected],
    )
    summary = _summarize_loads(classified_pages, landed_dfs)
    log = landing_log(spark, root, "load_summary")
    log.replace_partitions(summary)
    return log.read(log_partitions, summary.schema)


def land_new_loads(pages: DataFrame, root: str) -> None:
    """Land the loads whose response counts are not yet in the summary, which is written last."""
    log = landing_log(pages.sparkSession, root, "load_summary")
    if log.partitions():
        response_counts = pages.groupBy(*_LOAD_KEY).agg(F.count("*").alias("replies"))
        pending = response_counts.join(log.read(), response_counts.columns, "left_anti")
        load_ids = {row.load_id for row in pending.collect()}
        if not load_ids:
            return
        pages = _expand_to_full_crawls(pages, F.col("load_id").isin(load_ids))
    land_pages(pages, root)


def landing_log(spark: SparkSession, root: str, name: str) -> PartitionedTable:
    """Return the 'set_aside' or 'load_summary' table, partitioned by load and resource."""
    partitioning = Partitioning("arrival", "concat(load_id, '+', resource)")
    return PartitionedTable(spark, f"{root}/reports/{name}", partitioning)


def _replace_loads(
    accepted_pages: DataFrame, resource: str, load_ids: list[str], root: str
) -> DataFrame:
    """Overwrite the partitions for `load_ids`, even those now empty, and read them back."""
    table = landing_table(accepted_pages.sparkSession, root, resource)
    table.replace_partitions(parse_records(accepted_pages, resource), load_ids)
    return table.read(load_ids, landed_schema(resource))


def _expand_to_full_crawls(pages: DataFrame, predicate: Column) -> DataFrame:
    """Filter pages by `predicate`, or return all pages if the filter would split a crawl.

    The whole crawl is needed to determine which of its pages are accepted.
    """
    is_mixed = (F.bool_or(predicate) != F.bool_and(predicate)).alias("mixed")
    can_filter = pages.groupBy("crawl_id").agg(is_mixed).where("mixed").isEmpty()
    return pages.where(predicate) if can_filter else pages


def _loads_by_resource(pages: DataFrame) -> dict[str, list[str]]:
    """Collect load ids by resource. The result is small: a few resources, one load per night."""
    loads = defaultdict(list)
    for resource, load_id in pages.select(*_LOAD_KEY).distinct().collect():
        loads[resource].append(load_id)
    return loads


def _summarize_loads(
    classified_pages: DataFrame, landed_dfs: list[DataFrame]
) -> DataFrame:
    """Summarize each load, counting records in the output files to reflect what was written."""
    response_counts = classified_pages.groupBy(*_LOAD_KEY).agg(
        F.expr("count(*) AS replies"),
        F.expr("count_if(fault IS NULL) AS pages"),
        F.expr("sum(if(fault IS NULL, element_count - records, 0)) AS rejected"),
    )
    empty_df = constant_rows(
        classified_pages.sparkSession,
        [],
        resource="string",
        load_id="string",
        id="bigint",
    )
    record_counts = (
        reduce(DataFrame.union, landed_dfs, empty_df)
        .groupBy(*_LOAD_KEY)
        .agg(
            F.count("*").alias("records"), F.count_distinct("id").alias("distinct_ids")
        )
    )
    return (
        response_counts.join(record_counts, _LOAD_KEY, "left")
        .select(*_LOAD_KEY, "replies", "pages", "records", "distinct_ids", "rejected")
        .fillna(0)
    )
