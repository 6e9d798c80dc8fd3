"""The app's views of popular games and upcoming releases: searched, filtered, sorted and paged.

A view without filters is served from its exported pages, where the folder has current ones.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.text import rating_text, release_text, title_matches
from playshelf.plans.games import HIGHEST_RATING, LOWEST_RATING, resolve_report_date
from playshelf.plans.serving.extract import is_up_to_date, read_served_games
from playshelf.plans.serving.paging import (
    CARD_DISPLAY_COLUMNS,
    CARDS_PER_PAGE,
    DIRECTIONS,
    read_exported_page,
    get_page,
    page_count,
    pages_table,
)
from playshelf.sources.stored import StoredTable

POPULAR_SORTS = ("rating_count", "rating")
UPCOMING_SORTS = ("hypes", "first_release_date")

_CARD_COLUMNS = ("position", "grid_row", "grid_column", "id", *CARD_DISPLAY_COLUMNS)
_TOTAL_COLUMNS = ("total_games", "total_pages")


def popular_games_view(
    spark: SparkSession,
    data_dir: str,
    search: str = "",
    min_rating: float = LOWEST_RATING,
    max_rating: float = HIGHEST_RATING,
    min_count: int = 0,
    sort_by: str = "rating_count",
    direction: str = "desc",
    page: int = 1,
) -> DataFrame:
    """Serve a page of rated games; by default the first, with the most rated games first."""
    games = filter_popular_games(
        read_served_games(spark, data_dir), search, min_rating, max_rating, min_count
    )
    exported = pages_table(spark, data_dir, "popular")
    is_whole = (search, min_rating, max_rating, min_count) == (
        "",
        LOWEST_RATING,
        HIGHEST_RATING,
        0,
    )
    is_exported = is_whole and is_up_to_date(exported, data_dir)
    return get_popular_page(
        exported if is_exported else games, sort_by, direction, page
    )


def top_rated_page(
    spark: SparkSession, data_dir: str, search: str = "OF", page: int = 2
) -> DataFrame:
    """Serve a page of the best-rated matches of a search, without extreme or thin ratings."""
    return popular_games_view(
        spark,
        data_dir,
        search=search,
        min_rating=50,
        max_rating=95,
        min_count=5,
        sort_by="rating",
        page=page,
    )


def filter_popular_games(
    served: DataFrame,
    search: str = "",
    min_rating: float = LOWEST_RATING,
    max_rating: float = HIGHEST_RATING,
    min_count: int = 0,
) -> DataFrame:
    """The dashboard rows that pass the filters of the popular view. Bounds are inclusive."""
    return served.where(
        F.col("rating").between(min_rating, max_rating)
        & (F.col("rating_count") >= min_count)
        & title_matches(F.col("name"), search)
    )


def get_popular_page(
    games: DataFrame | StoredTable,
    sort_by: str = "rating_count",
    direction: str = "desc",
    page: int = 1,
) -> DataFrame:
    """One page of cards for the result of `popular_games`, or from its exported pages."""
    cards = get_view_page(games, POPULAR_SORTS, sort_by, direction, page)
    shown = rating_text(F.col("rating")).alias("rating_text")
    return cards.select(
        *_CARD_COLUMNS, "rating", shown, "rating_count", *_TOTAL_COLUMNS
    )


def upcoming_releases_view(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    search: str = "",
    min_hypes: int = 0,
    max_hypes: int | None = None,
    sort_by: str = "hypes",
    direction: str = "desc",
    page: int = 1,
) -> DataFrame:
    """Serve a page of games due after today; by default the first, with the most hyped first."""
    served = read_served_games(spark, data_dir)
    today = resolve_report_date(today)
    games = filter_upcoming_games(served, today, search, min_hypes, max_hypes)
    exported = pages_table(spark, data_dir, "upcoming")
    settings = search, min_hypes, max_hypes, today.isoformat()
    is_whole = settings == ("", 0, None, exported.properties().get("today"))
    if is_whole and is_up_to_date(exported, data_dir):
        games = exported
    return get_upcoming_page(
        games, get_max_hypes(served, today), sort_by, direction, page
    )


def filter_upcoming_games(
    served: DataFrame,
    today: date,
    search: str = "",
    min_hypes: int = 0,
    max_hypes: int | None = None,
) -> DataFrame:
    """The dashboard rows that pass the filters of the upcoming view. Bounds are inclusive."""
    games = served.where(
        (F.col("first_release_date") > today)
        & (F.col("hypes") >= min_hypes)
        & title_matches(F.col("name"), search)
    )
    return games if max_hypes is None else games.where(F.col("hypes") <= max_hypes)


def get_max_hypes(served: DataFrame, today: date) -> DataFrame:
    """The upper end of the hypes slider: the most hypes of any upcoming game, else null."""
    upcoming = served.where(F.col("first_release_date") > today)
    return upcoming.agg(F.max("hypes").alias("max_hypes"))


def get_upcoming_page(
    games: DataFrame | StoredTable,
    limit: DataFrame,
    sort_by: str = "hypes",
    direction: str = "desc",
    page: int = 1,
) -> DataFrame:
    """One page of cards for the result of `upcoming_games`, with that of `hypes_limit`."""
    cards = get_view_page(games, UPCOMING_SORTS, sort_by, direction, page)
    return cards.select(
        *_CARD_COLUMNS,
        "first_release_date",
        release_text(F.col("first_release_date")).alias("release_text"),
        "hypes",
        limit.scalar().alias("max_hypes"),
        *_TOTAL_COLUMNS,
    )


def view_page_counts(
    spark: SparkSession, data_dir: str, requested_page: int = 5
) -> DataFrame:
    """Count games and pages of the popular view for a grid of filters, and clamp a page request."""
    served = read_served_games(spark, data_dir)
    return count_pages(served, range(0, 101, 10), (0, 10, 100, 1000), requested_page)


def count_pages(
    served: DataFrame,
    min_ratings: Sequence[int],
    min_counts: Sequence[int],
    requested_page: int,
) -> DataFrame:
    """Per pair of settings: its games and pages, the page reached and the cards on it."""
    settings = ", ".join(
        f"struct({rating} AS min_rating, {count} AS min_count, "
        f"count_if(rating >= {rating} AND rating_count >= {count}) AS total_games)"
        for rating in min_ratings
        for count in min_counts
    )
    games = filter_popular_games(
        served, min_rating=min(min_ratings), min_count=min(min_counts)
    )
    cards_left = F.col("total_games") - (F.col("reached_page") - 1) * CARDS_PER_PAGE
    return (
        games.selectExpr(f"array({settings}) AS settings")
        .select(F.inline("settings"))
        .withColumn("total_pages", page_count(F.col("total_games")))
        .withColumn(
            "reached_page", F.least(F.lit(max(requested_page, 1)), "total_pages")
        )
        .withColumn("cards_shown", F.least(cards_left, F.lit(CARDS_PER_PAGE)))
    )


def get_view_page(
    games: DataFrame | StoredTable,
    sorts: Sequence[str],
    sort_by: str,
    direction: str,
    page: int,
    total: int | None = None,
) -> DataFrame:
    """One page of a view, from its games or from its exported pages.

    Ties are broken by everything that a card shows, so pages neither repeat nor lose cards.
    """
    if sort_by not in sorts:
        raise ValueError(f"sort_by must be one of {sorts}, not {sort_by!r}")
    if direction not in DIRECTIONS:
        raise ValueError(f"direction must be one of {DIRECTIONS}, not {direction!r}")
    if page < 1:
        raise ValueError("pages count from 1")
    if isinstance(games, StoredTable):
        return read_exported_page(games, sort_by, direction, page, total)
    ties = {
        name: "asc" for name in ("id", *sorts, *CARD_DISPLAY_COLUMNS) if name != sort_by
    }
    return get_page(games, {sort_by: direction} | ties, page, total)
