"""Pagination and grid layout for game cards."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playshelf.operators.ranking import with_position
from playshelf.sources.partitioned import Partitioning
from playshelf.sources.stored import StoredTable

CARDS_PER_PAGE = 20
CARDS_PER_ROW = 4
DIRECTIONS = ("asc", "desc")

# Columns shown on every card in addition to the view-specific metrics.
CARD_DISPLAY_COLUMNS = ("name", "cover_url", "site_url")

# Use top-k within this many rows of either end; deeper pages would overload its single merge task.
DEEPEST_TOP_K = 1_000

_OPPOSITE_DIRECTION = {"asc": "desc", "desc": "asc"}


def get_page(
    df: DataFrame, order: Mapping[str, str], page: int, total: int | None = None
) -> DataFrame:
    """Return one page of rows with position, grid coordinates and totals.

    `page` is 1-based, and pages past the end are empty. `order` maps each sort column to its
    direction. Pass `total`, if known, to avoid counting the rows.
    """
    offset = (page - 1) * CARDS_PER_PAGE
    end = page * CARDS_PER_PAGE
    sort_keys = [sort_key(F.col(name), direction) for name, direction in order.items()]
    # The unpartitioned window is only applied to the rows of this page.
    position = F.row_number().over(Window.orderBy(*sort_keys)).cast("bigint") + offset
    if end <= DEEPEST_TOP_K:
        cards = df.orderBy(*sort_keys).offset(offset).limit(CARDS_PER_PAGE)
        return _with_totals(
            with_grid(cards.withColumn("position", position)), df, total
        )
    total = df.count() if total is None else total
    if total - offset <= DEEPEST_TOP_K:
        reverse_keys = [
            sort_key(F.col(name), _OPPOSITE_DIRECTION[direction])
            for name, direction in order.items()
        ]
        tail_df = df.orderBy(*reverse_keys).limit(max(total - offset, 0))
        cards = (
            tail_df.orderBy(*sort_keys)
            .limit(CARDS_PER_PAGE)
            .withColumn("position", position)
        )
    else:
        cards = with_position(df, sort_keys).where(
            F.col("position").between(offset + 1, end)
        )
    return _with_totals(with_grid(cards), df, total)


def pages_table(spark: SparkSession, root: str, view: str) -> StoredTable:
    """Return a view's exported pages table, partitioned by sort order (e.g. 'rating_desc')."""
    return StoredTable(spark, f"{root}/serving/{view}_pages", Partitioning("ordering"))


def read_exported_page(
    pages: StoredTable,
    sort_by: str,
    direction: str,
    page: int,
    total: int | None = None,
) -> DataFrame:
    """Read one page from a `pages_table`, in the same format as `get_page`.

    The files are sorted, so Parquet predicate pushdown skips nearly all of the data.
    """
    cards = pages.read([f"{sort_by}_{direction}"])
    return _with_totals(cards.where(F.col("page") == page), cards, total)


def with_grid(cards: DataFrame) -> DataFrame:
    """Add page (1-based), grid_row and grid_column (0-based), derived from `position`."""
    index_in_page = f"(position - 1) % {CARDS_PER_PAGE}"
    return cards.selectExpr(
        "*",
        f"(position - 1) div {CARDS_PER_PAGE} + 1 AS page",
        f"int({index_in_page} div {CARDS_PER_ROW}) AS grid_row",
        f"int({index_in_page} % {CARDS_PER_ROW}) AS grid_column",
    )


def page_count(games: Column) -> Column:
    """Return the number of pages for a game count. An empty result still has one page."""
    return F.greatest(F.ceil(games / CARDS_PER_PAGE), F.lit(1))


def sort_key(column: Column, direction: str) -> Column:
    """Return a sort expression for `column` in the given direction, 'asc' or 'desc'."""
    return column.asc() if direction == "asc" else column.desc()


def _with_totals(
    cards: DataFrame, all_cards: DataFrame, total: int | None
) -> DataFrame:
    game_count = (
        all_cards.agg(F.count("*")).scalar()
        if total is None
        else F.lit(total).cast("bigint")
    )
    cards_with_total = cards.withColumn("total_games", game_count)
    return cards_with_total.withColumn("total_pages", page_count(F.col("total_games")))
