"""Shared business rules for game versions, genres, platforms, ratings and upcoming releases."""

import os
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playshelf.functions.dates import SECONDS_PER_DAY, to_epoch_days
from playshelf.functions.json_text import id_array
from playshelf.operators.latest import get_latest_per_key
from playshelf.operators.lookups import broadcast_if_small, map_array_ids

# Overrides "today" with an ISO date for every job in the process, for runs on historical data.
TODAY_VARIABLE = "PLAYSHELF_TODAY"

LOWEST_RATING, HIGHEST_RATING = 0, 100

# The source service omits the status for released games.
RELEASED = 0


def resolve_report_date(today: date | None = None) -> date:
    """Return `today`, falling back to the environment override and then the current UTC date."""
    override = os.environ.get(TODAY_VARIABLE)
    return today or (
        date.fromisoformat(override) if override else datetime.now(UTC).date()
    )


def get_latest_games(games: DataFrame, *columns: str) -> DataFrame:
    """Return the id and given columns of each game's most recently updated version."""
    required = dict.fromkeys(["id", "updated_at", *columns])
    return get_latest_per_key(games.select(*required), ["id"], ["updated_at"]).select(
        "id", *columns
    )


def get_game_versions(history: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by id and updated_at, taking the given columns from the latest load."""
    versions = history.select("id", "updated_at", "load_id", *columns)
    return get_latest_per_key(versions, ["id", "updated_at"], ["load_id"]).drop(
        "load_id"
    )


def get_latest_load(history: DataFrame) -> DataFrame:
    """Return the rows with the maximum load_id."""
    return history.where(F.col("load_id") == history.agg(F.max("load_id")).scalar())


def number_loads(history: DataFrame) -> DataFrame:
    """Return each distinct load_id with a 1-based `load_number` in lexicographic order."""
    load_number = F.row_number().over(Window.orderBy("load_id"))
    return history.select("load_id").distinct().withColumn("load_number", load_number)


def explode_known_ids(
    games: DataFrame, column: str, lookup: DataFrame, alias: str
) -> DataFrame:
    """Explode a JSON array `column` into one row per distinct id found in `lookup`, as `alias`."""
    ids = F.explode_outer(F.array_distinct(id_array(F.col(column))))
    known_ids = broadcast_if_small(lookup.select(F.col("id").alias(alias)))
    return games.withColumn(alias, ids).drop(column).join(known_ids, alias, "left_semi")


def with_known_ids(games: DataFrame, column: str, lookup: DataFrame) -> DataFrame:
    """Parse a JSON array `column` into its sorted, distinct ids found in `lookup`; may be empty."""
    parsed = games.withColumn(column, F.array_distinct(id_array(F.col(column))))
    return map_array_ids(parsed, column, lookup.select("id", "id"))


def status_id() -> Column:
    return F.coalesce("game_status", F.lit(RELEASED)).alias("game_status_id")


def is_rated(column: str = "rating") -> Column:
    return F.col(column).between(LOWEST_RATING, HIGHEST_RATING)


def valid_rating(column: str = "rating") -> Column:
    """Return the rating if it is within the valid range, otherwise null."""
    return F.when(is_rated(column), F.col(column))


def is_upcoming(today: date) -> Column:
    """Return whether the raw first_release_date (epoch seconds) is on a UTC date after `today`."""
    return F.col("first_release_date") >= (to_epoch_days(today) + 1) * SECONDS_PER_DAY


def rating_band() -> Column:
    """Round a valid rating down to a multiple of ten; the maximum rating goes in the band below."""
    band = F.expr(f"least(int(floor(rating) div 10) * 10, {HIGHEST_RATING - 10})")
    return F.when(is_rated(), band)
