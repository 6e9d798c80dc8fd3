"""Dashboard serving extract and headline metrics for the app."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.text import format_update_time
from playshelf.plans.warehouse.dashboard import select_game_details
from playshelf.plans.warehouse.models import DASHBOARD_MODEL
from playshelf.plans.warehouse.source_tables import prepare_source_rows
from playshelf.sources.folder import Folder
from playshelf.sources.inputs import read_table
from playshelf.sources.scratch import output_folder
from playshelf.sources.stored import StoredTable

SERVED_COLUMNS = (
    "id",
    "name",
    "cover_url",
    "rating",
    "rating_count",
    "site_url",
    "first_release_date",
    "hypes",
    "load_timestamp",
)


def read_served_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving columns for every dashboard row.

    Reads the extract in `data_dir` if it is up to date, and falls back to the dashboard table.
    If neither is available, derives the columns from the games table, as none requires a join.
    """
    extract = extract_table(spark, data_dir)
    if is_up_to_date(extract, data_dir):
        return extract.read()
    dashboard_table = DASHBOARD_MODEL.table(spark, data_dir)
    if dashboard_table.exists():
        return dashboard_table.read().select(*SERVED_COLUMNS)
    games = prepare_source_rows("games", read_table(spark, data_dir, "games"))
    return select_game_details(games).distinct().select(*SERVED_COLUMNS)


def serving_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the serving extract with the nine dashboard columns the app uses."""
    source_version = dashboard_version(spark, data_dir)
    table = extract_table(spark, output_folder(spark, output_dir))
    return table.replace(read_served_games(spark, data_dir), source_version)


def dashboard_version(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """Return the table property that records a serving table's source dashboard version."""
    return {"dashboard": DASHBOARD_MODEL.table(spark, data_dir).version()}


def served_version(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """Return `dashboard_version` plus the version of any extract `read_served_games` reads."""
    extract = extract_table(spark, data_dir)
    version = extract.version() if is_up_to_date(extract, data_dir) else []
    return dashboard_version(spark, data_dir) | {"extract": version}


def is_up_to_date(table: StoredTable, data_dir: str) -> bool:
    """Return whether a serving table exists and no source in `data_dir` can be newer."""
    if not table.exists():
        return False
    if version := dashboard_version(table.spark, data_dir)["dashboard"]:
        return table.properties().get("dashboard") == version
    return not Folder(table.spark, data_dir).has("games.parquet")


def headline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last update time, game count and user rating count."""
    return compute_headline_metrics(read_served_games(spark, data_dir))


def compute_headline_metrics(served_games: DataFrame) -> DataFrame:
    """Aggregate the dashboard or its extract into a single row of headline metrics."""
    return served_games.agg(
        format_update_time(F.max("load_timestamp")).alias("last_updated"),
        F.count("id").alias("games_count"),
        F.coalesce(F.sum("rating_count"), F.lit(0)).alias("ratings_count"),
    )


def extract_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the serving extract table under `root`."""
    return StoredTable(spark, f"{root}/serving/extract")
