"""Every page of a view in every sort order, so that deep pages can be served without sorting."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.text import release_text
from playshelf.operators.ranking import with_position
from playshelf.plans.games import resolve_report_date
from playshelf.plans.serving.extract import read_served_games, served_version
from playshelf.plans.serving.paging import (
    CARD_DISPLAY_COLUMNS,
    DIRECTIONS,
    pages_table,
    sort_key,
    with_grid,
)
from playshelf.plans.serving.views import (
    POPULAR_SORTS,
    UPCOMING_SORTS,
    filter_popular_games,
    filter_upcoming_games,
)
from playshelf.sources.scratch import output_folder
from playshelf.sources.stored import StoredTable

_LAYOUT_COLUMNS = (
    "sort_by",
    "direction",
    "position",
    "page",
    "grid_row",
    "grid_column",
    "id",
)


def popular_pages_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages of the popular view, with one folder for each of its four orderings."""
    origin = served_version(spark, data_dir)
    root = output_folder(spark, output_dir)
    return export_popular(read_served_games(spark, data_dir), root, origin)


def upcoming_pages_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Write all pages of the upcoming view, with one folder for each of its four orderings."""
    origin = served_version(spark, data_dir)
    root = output_folder(spark, output_dir)
    return export_upcoming(
        read_served_games(spark, data_dir), root, origin, resolve_report_date(today)
    )


def export_popular(served: DataFrame, root: str, origin: dict) -> DataFrame:
    """Replace the popular view's pages. `origin` tells which versions `served` comes from."""
    pages = paginate_games(filter_popular_games(served), POPULAR_SORTS)
    table = pages_table(served.sparkSession, root, "popular")
    return _publish(table, pages, origin, "rating", "rating_count")


def export_upcoming(
    served: DataFrame, root: str, origin: dict, today: date
) -> DataFrame:
    """Replace the upcoming view's pages, which hold for one day only."""
    pages = paginate_games(filter_upcoming_games(served, today), UPCOMING_SORTS)
    shown = release_text(F.col("first_release_date")).alias("release_text")
    table = pages_table(served.sparkSession, root, "upcoming")
    dated = origin | {"today": today.isoformat()}
    return _publish(table, pages, dated, "first_release_date", shown, "hypes")


def paginate_games(games: DataFrame, sorts: Sequence[str]) -> DataFrame:
    """Place each row in both directions of every sort column. Ties go by id, then those columns.

    One distributed sort lays the orderings end to end; all have the same length.
    """
    orderings = [(column, direction) for column in sorts for direction in DIRECTIONS]
    listed = ", ".join(
        f"struct({number} AS ordering, '{column}' AS sort_by, '{direction}' AS direction)"
        for number, (column, direction) in enumerate(orderings)
    )
    keys = [
        sort_key(F.when(F.col("ordering") == number, F.col(column)), direction)
        for number, (column, direction) in enumerate(orderings)
    ]
    copies = games.selectExpr(
        f"inline(array({listed}))", "id", *sorts, *CARD_DISPLAY_COLUMNS
    )
    end_to_end = with_position(
        copies, ["ordering", *keys, "id", *sorts, *CARD_DISPLAY_COLUMNS]
    )
    length = end_to_end.selectExpr(f"count(*) div {len(orderings)}").scalar()
    placed = end_to_end.withColumn(
        "position", F.col("position") - F.col("ordering") * length
    )
    return with_grid(placed.drop("ordering"))


def _publish(
    table: StoredTable, pages: DataFrame, origin: dict, *shown: Column | str
) -> DataFrame:
    """Store whole cards, from which the views can serve, and return their places and figures."""
    ordering = F.concat_ws("_", "sort_by", "direction").alias("ordering")
    cards = pages.select(*_LAYOUT_COLUMNS, *shown, *CARD_DISPLAY_COLUMNS, ordering)
    stored = table.replace(cards.sortWithinPartitions("ordering", "position"), origin)
    return stored.drop(*CARD_DISPLAY_COLUMNS)
