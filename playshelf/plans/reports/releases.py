"""Reports on release status and upcoming releases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.dates import utc_date
from playshelf.metrics import WANT_TO_PLAY, WISHLISTS
from playshelf.operators.ranking import with_position, with_rank
from playshelf.plans.games import (
    get_latest_games,
    explode_known_ids,
    is_upcoming,
    resolve_report_date,
    status_id,
)
from playshelf.plans.scores import with_scores
from playshelf.sources.constants import constant_rows
from playshelf.sources.inputs import read_tables
from playshelf.sources.scratch import materialize


def type_status_rollup(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Break the catalogue down by game type and release status, with subtotals."""
    tables = read_tables(spark, data_dir, "games", "game_types", "game_statuses")
    return roll_up_types(*tables, resolve_report_date(today))


def roll_up_types(
    games: DataFrame, types: DataFrame, statuses: DataFrame, today: date
) -> DataFrame:
    """Roll up totals at the 'type_status', 'type' and 'all' levels. Null types form a group."""
    columns = (
        "game_type",
        "game_status",
        "parent_game",
        "first_release_date",
        "rating_count",
    )
    measures = {
        "games": F.count("*"),
        "with_parent": F.count("parent_game"),
        "upcoming_games": F.count_if(is_upcoming(today)),
        "user_ratings": F.sum("rating_count"),
    }
    type_status_totals = (
        get_latest_games(games, *columns)
        .groupBy(F.col("game_type").alias("game_type_id"), status_id())
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    # A rollup of empty input has no grand total, so add a placeholder kept only at that level.
    placeholder_row = constant_rows(games.sparkSession, [(0,)], games="bigint")
    level = (
        "CASE grouping_id() WHEN 0 THEN 'type_status' WHEN 1 THEN 'type' ELSE 'all' END"
    )
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures]
    type_names = types.selectExpr("id AS game_type_id", "type AS game_type_name")
    status_names = statuses.selectExpr(
        "id AS game_status_id", "status AS game_status_name"
    )
    group_keys = ["game_type_id", "game_status_id"]
    return (
        type_status_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*group_keys)
        .agg(F.expr(level).alias("level"), *totals)
        .where("games > 0 OR level = 'all'")
        .join(type_names, "game_type_id", "left")
        .join(status_names, "game_status_id", "left")
        .select("level", *group_keys, "game_type_name", "game_status_name", *measures)
    )


def release_calendar(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Build the upcoming release calendar by platform and month, with the most hyped game."""
    return summarize_upcoming_months(
        *read_tables(spark, data_dir, "games", "platforms"), resolve_report_date(today)
    )


def summarize_upcoming_months(
    games: DataFrame, platforms: DataFrame, today: date
) -> DataFrame:
    """Return the upcoming game count, total hypes and most hyped game per platform and month."""
    latest_games = get_latest_games(
        games, "name", "hypes", "platforms", "first_release_date"
    )
    month = F.trunc(utc_date("first_release_date"), "month").alias("release_month")
    return (
        explode_known_ids(
            latest_games.where(is_upcoming(today)),
            "platforms",
            platforms,
            "platform_id",
        )
        .groupBy("platform_id", month)
        .agg(
            F.expr("count(*) AS games"),
            F.expr("coalesce(sum(hypes), 0) AS total_hypes"),
            # Bitwise NOT reverses the id order, so ties are broken by the smallest id.
            F.expr("max_by(struct(id, name, hypes), struct(hypes, ~id)) AS top"),
        )
        .selectExpr(
            "* EXCEPT (top)",
            "top.id AS top_game_id",
            "top.name AS top_game_name",
            "top.hypes AS top_hypes",
        )
    )


def most_anticipated_games(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Rank all upcoming games by combining hypes, want-to-play score and wishlist score."""
    tables = read_tables(spark, data_dir, "games", "popularity_primitives")
    return rank_anticipation(*tables, resolve_report_date(today))


def rank_anticipation(
    games: DataFrame, popularity: DataFrame, today: date
) -> DataFrame:
    """Rank upcoming games by the sum of their ranks on the three interest signals."""
    latest_games = get_latest_games(games, "name", "hypes", "first_release_date")
    scored_games = with_scores(
        latest_games.where(is_upcoming(today)), popularity, [WANT_TO_PLAY, WISHLISTS]
    )
    upcoming_games = materialize(
        scored_games.selectExpr(
            "id AS game_id",
            "name",
            "hypes",
            f"{WANT_TO_PLAY.column} AS want_to_play_score",
            f"{WISHLISTS.column} AS wishlist_score",
        ),
        "upcoming",
    )
    # Unpivot to rank all signals in one pass. Hypes stay in a separate column because casting
    # them to double could lose precision.
    signals = upcoming_games.selectExpr(
        "game_id",
        """stack(3, 'hypes', hypes, NULL,
                    'want_to_play', NULL, want_to_play_score,
                    'wishlists', NULL, wishlist_score) AS (sign, follows, score)""",
    )
    ranks = with_rank(signals, ["sign"], ["follows", "score"])
    rank_sums = ranks.groupBy("game_id").agg(F.sum("rank").alias("rank_sum"))
    ranked_games = with_position(
        upcoming_games.join(rank_sums, "game_id"), ["rank_sum", "game_id"]
    )
    return ranked_games.selectExpr(
        "game_id", "position", "* EXCEPT (game_id, position)"
    )
