"""Preview changes from the raw pages before the nightly run overwrites the warehouse."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.plans.history.loads import build_id_bitmaps, compute_volume_change
from playshelf.plans.landing.audits import inventory_fields
from playshelf.plans.landing.pages import drop_skipped_pages, element_ids
from playshelf.schemas import JSON_COLUMNS, RESOURCES
from playshelf.sources.constants import constant_rows
from playshelf.sources.inputs import read_table
from playshelf.sources.scratch import materialize

# Whether a JSON value's type is compatible with the declared column type.
_TYPE_MATCH_SQL = """
    kind = 'null' OR CASE declared_as WHEN 'bigint' THEN kind = 'integer'
                                      WHEN 'double' THEN kind IN ('integer', 'float')
                                      WHEN 'string' THEN kind = 'string'
                                      WHEN 'json' THEN true END"""


def incoming_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ids in the raw pages with the tables that they would replace."""
    stored_tables = {name: read_table(spark, data_dir, name) for name in RESOURCES}
    return compare_with_stored(read_table(spark, data_dir, "api_pages"), stored_tables)


def compare_with_stored(
    pages: DataFrame, stored_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Like `monitor_volume`, but compare each resource and load in `pages` with its stored table.

    A load with no records still gets a row, which reports all stored ids as dropped.
    """
    load_key = ["table_name", "load_id"]
    responses = drop_skipped_pages(pages).withColumnRenamed("resource", "table_name")
    records = responses.select(*load_key, F.explode(element_ids()).alias("id")).where(
        "id IS NOT NULL"
    )
    incoming_bitmaps = build_id_bitmaps(records, *load_key)
    id_dfs = [
        df.select(F.lit(name).alias("table_name"), "id")
        for name, df in stored_tables.items()
    ]
    stored_bitmaps = build_id_bitmaps(reduce(DataFrame.union, id_dfs), "table_name")
    stored_bitmaps = materialize(
        stored_bitmaps.selectExpr("table_name", "block", "ids AS held"), "held-ids"
    )
    stored_counts = stored_bitmaps.groupBy("table_name").agg(
        F.expr("sum(bit_count(held)) AS previous_ids")
    )
    return compute_volume_change(
        incoming_bitmaps.join(stored_bitmaps, ["table_name", "block"], "left")
        .groupBy(*load_key)
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(bit_count(ids)) AS distinct_ids"),
            F.expr("sum(bit_count(ids & held)) AS carried"),
        )
        .join(
            pages.selectExpr("resource AS table_name", "load_id").distinct(),
            load_key,
            "right",
        )
        .join(stored_counts, "table_name", "left")
        .fillna(0)
    )


def page_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the raw pages so that the declared schemas can be updated."""
    return detect_schema_drift(
        inventory_fields(read_table(spark, data_dir, "api_pages"))
    )


def detect_schema_drift(inventory: DataFrame) -> DataFrame:
    """Return drift findings from `inventory_fields` output, with the share of objects affected.

    A 'new_field' or a type mismatch ('wrong_kind') is landed in extra_fields. A declared field
    that was 'never_sent' leaves its column null. A resource with no fields is reported once, as
    'no_records'.
    """
    fields = [
        (
            resource,
            f.name,
            "json" if f.name in JSON_COLUMNS else f.dataType.simpleString(),
        )
        for resource, schema in RESOURCES.items()
        for f in schema
        if f.name != "load_id"
    ]
    declared = constant_rows(
        inventory.sparkSession,
        fields,
        resource="string",
        field="string",
        declared_as="string",
    )
    expected = declared.join(inventory, "resource", "left_semi")
    empty_resources = declared.join(inventory, "resource", "left_anti").selectExpr(
        "resource", "'no_records' AS finding", "0L AS occurrences"
    )
    findings = inventory.join(expected, ["resource", "field"], "full").selectExpr(
        "resource",
        "field",
        "declared_as",
        "kind",
        f"""CASE WHEN declared_as IS NULL THEN 'new_field'
                 WHEN kind IS NULL THEN 'never_sent'
                 WHEN NOT ({_TYPE_MATCH_SQL}) THEN 'wrong_kind' END AS finding""",
        "coalesce(occurrences, 0) AS occurrences",
        "occurrences / objects AS share",
    )
    findings = findings.where("finding IS NOT NULL")
    return findings.unionByName(empty_resources.distinct(), allowMissingColumns=True)
