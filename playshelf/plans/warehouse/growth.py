"""Schema evolution: load raw API pages into source tables, adding a column for each new field."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from playshelf.plans.landing.land import land_new_loads
from playshelf.plans.landing.new_fields import (
    FIELD_TYPES,
    get_new_columns,
    with_new_fields,
)
from playshelf.plans.landing.records import landed_schema
from playshelf.plans.warehouse.source_tables import replace_sources
from playshelf.schemas import RESOURCES
from playshelf.sources.constants import constant_rows
from playshelf.sources.folder import Folder
from playshelf.sources.inputs import landing_table, read_table
from playshelf.sources.scratch import output_folder

_VALUE_COLUMNS = {
    f"{data_type}_value": stored_type for data_type, stored_type in FIELD_TYPES.items()
}


def source_schema_growth(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest API pages, add a typed source column per new field and list those columns' values."""
    root = output_folder(spark, output_dir)
    land_new_loads(read_table(spark, data_dir, "api_pages"), root)
    return unpivot_new_columns(spark, load_landed_sources(spark, data_dir, root))


def load_landed_sources(
    spark: SparkSession, data_dir: str, root: str
) -> dict[str, DataFrame]:
    """Overwrite each source table with its latest non-empty load, including new fields.

    A resource with no landed records falls back to its table in `data_dir`, or else keeps its
    existing source table.
    """

    def read_latest_load(resource: str) -> DataFrame:
        landing = landing_table(spark, root, resource)
        if load_ids := landing.filled():
            return with_new_fields(
                landing.read([max(load_ids)], landed_schema(resource))
            )
        has_input_table = Folder(spark, data_dir).has(f"{resource}.parquet")
        return read_table(spark, data_dir if has_input_table else root, resource)

    sources, errors = replace_sources(spark, root, list(RESOURCES), read_latest_load)
    if errors:
        raise ExceptionGroup(
            f"source tables not replaced: {list(errors)}", list(errors.values())
        )
    return sources


def unpivot_new_columns(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Unpivot new columns into one row per non-null value. Reads only `id` and the new columns."""
    base_schema = {
        "table_name": "string",
        "id": "bigint",
        "field": "string",
        "data_type": "string",
    }
    dfs = [constant_rows(spark, [], **base_schema, **_VALUE_COLUMNS)]
    for name, table in sorted(tables.items()):
        if new_columns := get_new_columns(table):
            cells = F.explode(F.array(*map(_value_struct, new_columns))).alias("cell")
            non_null_df = table.select("id", cells).where("cell IS NOT NULL")
            dfs.append(
                non_null_df.select(F.lit(name).alias("table_name"), "id", "cell.*")
            )
    return reduce(DataFrame.union, dfs)


def _value_struct(column: StructField) -> Column:
    value = F.col(column.name)
    metadata = column.metadata
    metadata_columns = [
        F.lit(metadata[key]).alias(key) for key in ("field", "data_type")
    ]
    value_columns = [
        (
            value
            if name == f"{metadata['data_type']}_value"
            else F.lit(None).cast(stored_type)
        ).alias(name)
        for name, stored_type in _VALUE_COLUMNS.items()
    ]
    return F.when(value.isNotNull(), F.struct(*metadata_columns, *value_columns))
