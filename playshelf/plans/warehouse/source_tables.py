"""Overwrite each warehouse source table with its latest landed load."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.concurrency import run_concurrently
from playshelf.functions.json_text import cover_struct
from playshelf.plans.landing.inventory import get_latest_objects
from playshelf.schemas import HISTORIES, RESOURCES
from playshelf.sources.constants import constant_rows
from playshelf.sources.files import list_objects
from playshelf.sources.inputs import read_all_columns, read_table, source_table
from playshelf.sources.scratch import output_folder
from playshelf.sources.stored import StoredTable

log = logging.getLogger(__name__)


def source_games_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the games source table and return it with the cover struct flattened."""
    table = source_table(spark, output_folder(spark, output_dir), "games")
    games_df = table.replace(
        prepare_source_rows("games", read_all_columns(spark, data_dir, "games"))
    )
    cover_columns = [
        F.col("cover.id").alias("cover_id"),
        F.col("cover.image_id").alias("cover_image_id"),
        F.col("cover.url").alias("cover_thumb_url"),
    ]
    index = games_df.columns.index("cover")
    return games_df.select(
        *games_df.columns[:index], *cover_columns, *games_df.columns[index + 1 :]
    )


def source_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite each source table with the load that contains its latest landed object."""

    def read_load(name: str, load_id: str | None) -> DataFrame:
        df = read_all_columns(spark, data_dir, name)
        if name in HISTORIES:
            history_df = read_all_columns(spark, data_dir, HISTORIES[name])
            df = df.unionByName(history_df, allowMissingColumns=True)
        return df.where(F.col("load_id") == load_id)

    listing_df = read_table(spark, data_dir, "landed_files")
    return load_latest_sources(
        listing_df, read_load, output_folder(spark, output_dir)
    ).drop("error")


def source_load_from_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the source tables from `landing/<table>/<load id>.<file id>.parquet` files."""

    def read_load(name: str, load_id: str | None) -> DataFrame:
        if load_id is None:
            raise ValueError(f"the newest object of {name} belongs to no load")
        path_glob = f"{data_dir}/landing/{name}/{load_id}.*.parquet"
        return spark.read.option("mergeSchema", True).parquet(path_glob)

    return load_latest_sources(
        list_objects(spark, data_dir), read_load, output_folder(spark, output_dir)
    )


def load_latest_sources(
    listing_df: DataFrame, read_load: Callable[[str, str | None], DataFrame], root: str
) -> DataFrame:
    """Overwrite each source table with `read_load(table, load_id)` for its latest listed object.

    Reads the entire load, not just that object. Writes and returns a report with one row per table
    and a status of 'loaded', 'missing' (nothing landed) or 'failed'. Missing and failed tables are
    left unchanged.
    """
    spark = listing_df.sparkSession
    latest = {
        row.folder: row
        for row in get_latest_objects(listing_df, list(RESOURCES)).collect()
    }
    written_tables, errors = replace_sources(
        spark, root, list(latest), lambda name: read_load(name, latest[name].load_id)
    )
    statuses = [
        (name, "missing", None, None, None) for name in RESOURCES if name not in latest
    ]
    for name, object_path, load_id in latest.values():
        status, error = (
            ("failed", str(errors[name])) if name in errors else ("loaded", None)
        )
        statuses.append((name, status, object_path, load_id, error))
    schema = dict.fromkeys(
        ["table_name", "status", "object_path", "load_id", "error"], "string"
    )
    report_df = _with_counts(constant_rows(spark, statuses, **schema), written_tables)
    return StoredTable(spark, f"{root}/reports/source_load").replace(report_df)


def replace_sources(
    spark: SparkSession,
    root: str,
    names: Sequence[str],
    read_landed: Callable[[str], DataFrame],
) -> tuple[dict[str, DataFrame], dict[str, Exception]]:
    """Overwrite source tables concurrently. Return the written tables and any errors, by name."""
    written_tables, errors = {}, {}

    def overwrite_table(name: str) -> None:
        try:
            df = prepare_source_rows(name, read_landed(name))
            written_tables[name] = source_table(spark, root, name).replace(df)
        except Exception as error:
            log.error("source table %s was not replaced: %s", name, error)
            errors[name] = error

    run_concurrently(spark, [partial(overwrite_table, name) for name in names])
    return written_tables, errors


def prepare_source_rows(name: str, df: DataFrame) -> DataFrame:
    """Convert landed rows to the source table schema, parsing `cover` into a struct for games."""
    return (
        df.withColumn("cover", cover_struct(F.col("cover"))) if name == "games" else df
    )


def _with_counts(status_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    id_dfs = [
        df.select(F.lit(name).alias("table_name"), "id") for name, df in tables.items()
    ]
    empty_df = constant_rows(
        status_df.sparkSession, [], table_name="string", id="bigint"
    )
    counts_df = (
        reduce(DataFrame.union, id_dfs, empty_df)
        .groupBy("table_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
        )
    )
    return status_df.join(counts_df, "table_name", "left").withColumns(
        {
            name: F.when(F.col("status") == "loaded", F.coalesce(name, F.lit(0)))
            for name in ("row_count", "distinct_ids")
        }
    )
