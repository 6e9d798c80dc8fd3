"""Warehouse data dictionary: catalog registration, column descriptions and documentation audit."""

import uuid
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.concurrency import run_concurrently
from playshelf.plans.warehouse.models import (
    DASHBOARD_MODEL,
    MODELS,
    build_models,
    get_current_models,
    read_sources,
)
from playshelf.schemas import RESOURCES
from playshelf.sources.catalog import register_tables
from playshelf.sources.inputs import source_table
from playshelf.sources.scratch import output_folder

# Dashboard columns as spelled in the documentation for report authors, including its typo.
DOCUMENTED_COLUMNS = (
    "id",
    "name",
    "first_release_date",
    "created_at",
    "load_timestamp",
    "cover_url",
    "parent_game_id",
    "site_url",
    "game_type_id",
    "game_type_name",
    "game_status_id",
    "game_status_name",
    "genre_names",
    "paltform_names",
    "hypes",
    "rating",
    "rating_count",
    "total_rating",
    "total_rating_count",
    "aggregated_rating",
    "aggregated_rating_count",
    "store_most_wishlisted_upcoming_score",
    "store_global_top_sellers_score",
    "store_total_reviews_score",
    "store_negative_reviews_score",
    "store_positive_reviews_score",
    "store_24h_peak_players_score",
    "site_visits_score",
    "site_playing_score",
    "site_want_to_play_score",
    "site_played_score",
)


def documented_columns_audit(
    spark: SparkSession, data_dir: str, documented: Sequence[str] = DOCUMENTED_COLUMNS
) -> DataFrame:
    """Compare the dashboard's documented and actual columns, and report their completeness."""
    return audit_columns(
        get_current_models(spark, data_dir)[DASHBOARD_MODEL], documented
    )


def audit_columns(df: DataFrame, documented: Sequence[str]) -> DataFrame:
    """Return each column's state ('ok', 'undocumented', 'not_built'), non-null and null counts."""
    states = {
        name: "ok" if name in documented else "undocumented" for name in df.columns
    }
    states |= {name: "not_built" for name in documented if name not in states}
    return _count_column_completeness(
        df, column_name=list(states), state=list(states.values())
    )


def warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build the models, register them in the catalog and list their columns.

    Returns one row per model and column with its type, description, non-null count and null count.
    The database defaults to `playshelf`. A trial run without `output_dir` defaults to its own
    database, so production table names never point to scratch data.
    """
    database = database or default_database(output_dir)
    root = output_folder(spark, output_dir)
    build_models(read_sources(spark, data_dir), root)
    register_warehouse(spark, root, database)
    profiles = []
    for model in MODELS:
        df = spark.table(f"`{database}`.{model.name}")
        profile = _count_column_completeness(
            df,
            column_name=df.columns,
            data_type=[data_type for _, data_type in df.dtypes],
            description=[column.metadata["comment"] for column in df.schema],
        )
        profiles.append(profile.select(F.lit(model.name).alias("model"), "*"))
    return reduce(DataFrame.union, profiles)


def default_database(output_dir: str | None) -> str:
    """Return the production database name, or a unique name for a trial run in a scratch folder."""
    return "playshelf" if output_dir else f"playshelf_trial_{uuid.uuid4().hex}"


def register_warehouse(spark: SparkSession, root: str, database: str) -> None:
    """Register the existing source tables and models under `root` in a catalog database.

    Each model's catalog entry points to its published folder, which is refreshed first if stale.
    """
    built_models = [model for model in MODELS if model.table(spark, root).exists()]
    run_concurrently(
        spark, [partial(model.publish, spark, root) for model in built_models]
    )
    sources = {name: source_table(spark, root, name) for name in RESOURCES}
    tables = {name: table for name, table in sources.items() if table.exists()}
    tables |= {model.name: model.table(spark, root) for model in built_models}
    published_folders = {model.name: model.folder(root) for model in built_models}
    register_tables(spark, database, f"{root}/catalog", tables, published_folders)


def _count_column_completeness(df: DataFrame, **labels: list[str]) -> DataFrame:
    """Return each column's labels, non-null count and null count. Extra labels get null counts."""
    totals = df.agg(
        F.count("*").alias("row_count"),
        F.array(*map(F.count, df.columns)).alias("filled_rows"),
        *[F.lit(values).alias(name) for name, values in labels.items()],
    )
    per_column = totals.select(
        "row_count", F.inline(F.arrays_zip(*labels, "filled_rows"))
    )
    return per_column.selectExpr(
        *labels, "filled_rows", "row_count - filled_rows AS null_rows"
    )
