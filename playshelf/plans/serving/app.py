"""Publish the app's serving data and handle requests from that data alone.

The app's folder holds the extract and both views' pages. Requests never read a source table or a
model, so the app keeps serving while the warehouse is being rebuilt or is unavailable.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.concurrency import run_concurrently
from playshelf.functions.text import rating_text, release_text
from playshelf.plans.games import HIGHEST_RATING, LOWEST_RATING, resolve_report_date
from playshelf.plans.serving.exports import export_popular, export_upcoming
from playshelf.plans.serving.extract import extract_table, serving_extract
from playshelf.plans.serving.paging import (
    CARD_DISPLAY_COLUMNS,
    CARDS_PER_PAGE,
    DIRECTIONS,
    pages_table,
)
from playshelf.plans.serving.views import (
    POPULAR_SORTS,
    UPCOMING_SORTS,
    filter_popular_games,
    filter_upcoming_games,
    get_view_page,
)
from playshelf.sources.scratch import output_folder

VIEW_SORTS = {"popular": POPULAR_SORTS, "upcoming": UPCOMING_SORTS}


@dataclass(frozen=True)
class Filters:
    """A request's search text and inclusive range filters. Each view ignores the other's ranges."""

    search: str = ""
    min_rating: float = LOWEST_RATING
    max_rating: float = HIGHEST_RATING
    min_count: int = 0
    min_hypes: int = 0
    max_hypes: int | None = None

    def of_view(self, view: str) -> tuple:
        if view == "popular":
            return self.search, self.min_rating, self.max_rating, self.min_count
        return self.search, self.min_hypes, self.max_hypes


class Listing:
    """A view's filtered games for a given date, with the total counted once for all pages.

    Uses the exported pages if they were built from the current extract and match the date and
    filters. Otherwise falls back to the extract.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        view: str,
        today: date | None = None,
        filters: Filters = Filters(),
    ):
        if view not in VIEW_SORTS:
            raise ValueError(f"view must be one of {tuple(VIEW_SORTS)}, not {view!r}")
        self.view = view
        self.sorts = VIEW_SORTS[view]
        self.today = resolve_report_date(today)
        extract = extract_table(spark, root)
        pages = pages_table(spark, root, view)
        served = extract.read()
        view_filters = filters.of_view(view)
        export_properties = pages.properties()
        if (
            export_properties.get("extract") == extract.version()
            and (
                view == "popular"
                or export_properties["today"] == self.today.isoformat()
            )
            and view_filters == Filters().of_view(view)
        ):
            self._games, matching_games = pages, pages.read([f"{self.sorts[0]}_asc"])
        elif view == "popular":
            self._games = matching_games = filter_popular_games(served, *view_filters)
        else:
            self._games = matching_games = filter_upcoming_games(
                served, self.today, *view_filters
            )
        self.total_games = matching_games.count()

    @property
    def last_page(self) -> int:
        return max(self.total_games - 1, 0) // CARDS_PER_PAGE + 1

    def page(self, sort_by: str, direction: str, page: int) -> DataFrame:
        """Return a page of cards, with the same schema for both views; empty past the last page."""
        cards = get_view_page(
            self._games, self.sorts, sort_by, direction, page, self.total_games
        )
        null_string = F.lit(None).cast("string")
        null_bigint = F.lit(None).cast("bigint")
        if self.view == "popular":
            view_columns = (
                rating_text(F.col("rating")),
                F.col("rating_count"),
                null_string,
                null_bigint,
            )
        else:
            view_columns = (
                null_string,
                null_bigint,
                release_text(F.col("first_release_date")),
                F.col("hypes"),
            )
        named_columns = zip(
            view_columns, ("rating_text", "rating_count", "release_text", "hypes")
        )
        return cards.select(
            F.lit(self.today).alias("today"),
            F.lit(self.view).alias("view_name"),
            F.lit(sort_by).alias("sort_by"),
            F.lit(direction).alias("direction"),
            *("position", "page", "id", *CARD_DISPLAY_COLUMNS),
            *(column.alias(name) for column, name in named_columns),
            *("total_games", "total_pages"),
        )


def app_serving_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Publish the app data, then serve each view's first and last pages for today and tomorrow.

    Tomorrow's cards show what users see after midnight, before the next publish.
    """
    root = output_folder(spark, output_dir)
    today = resolve_report_date(today)
    publish_app(spark, data_dir, root, today)

    def get_first_and_last_pages(day: date, view: str) -> DataFrame:
        listing = Listing(spark, root, view, day)
        requests = product(listing.sorts, DIRECTIONS, {1, listing.last_page})
        return reduce(DataFrame.union, [listing.page(*request) for request in requests])

    day_view_pairs = product([today, today + timedelta(days=1)], VIEW_SORTS)
    responses = run_concurrently(
        spark, [partial(get_first_and_last_pages, *pair) for pair in day_view_pairs]
    )
    return reduce(DataFrame.union, responses)


def publish_app(spark: SparkSession, data_dir: str, root: str, today: date) -> None:
    """Replace the extract, then rebuild both views' pages from it.

    If the job stops between the two steps, the stale pages are ignored until the next publish.
    """
    served = serving_extract(spark, data_dir, root)
    extract = extract_table(spark, root)
    origin = extract.properties() | {"extract": extract.version()}
    run_concurrently(
        spark,
        [
            partial(export_popular, served, root, origin),
            partial(export_upcoming, served, root, origin, today),
        ],
    )


def app_page(
    spark: SparkSession,
    data_dir: str,
    view: str = "popular",
    today: date | None = None,
    search: str = "",
    min_rating: float = LOWEST_RATING,
    max_rating: float = HIGHEST_RATING,
    min_count: int = 0,
    min_hypes: int = 0,
    max_hypes: int | None = None,
    sort_by: str | None = None,
    direction: str = "desc",
    page: int = 1,
) -> DataFrame:
    """Serve one page of the 'popular' or 'upcoming' view from a published app folder."""
    filters = Filters(search, min_rating, max_rating, min_count, min_hypes, max_hypes)
    listing = Listing(spark, data_dir, view, today, filters)
    return listing.page(sort_by or listing.sorts[0], direction, page)
