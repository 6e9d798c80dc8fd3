"""Detect catalogue entries that are likely duplicates of the same game."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.dates import utc_date
from playshelf.functions.json_text import cover_struct
from playshelf.functions.text import normalize_title
from playshelf.operators.components import find_connected_components
from playshelf.operators.hot_keys import find_hot_keys
from playshelf.operators.split_windows import WindowAggregate, SplitWindow
from playshelf.operators.spread import skew_join
from playshelf.plans.games import get_latest_games
from playshelf.sources.inputs import read_table
from playshelf.sources.scratch import materialize

# Number of salt buckets used to count the rows of a skewed group.
_SALT_BUCKETS = 4096


def duplicate_entry_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group likely duplicate entries so that views can show each game once."""
    return group_duplicates(read_table(spark, data_dir, "games"))


def group_duplicates(games: DataFrame) -> DataFrame:
    """Group games that match transitively on title and release date, or on cover image.

    Returns game_id, group_id (the smallest id) and group_size for groups of two or more. A game is
    linked only to the smallest id with the same match key, avoiding a pairwise join in huge groups.
    """
    match_keys = _build_match_keys(games)
    shared_keys = materialize(
        match_keys.groupBy("mark")
        .agg(F.min("id").alias("hub"), F.count("*").alias("n_rows"))
        .where("n_rows > 1"),
        "shared-marks",
    )
    # A game has at most two match keys. If their smallest ids (hubs) differ, it connects the two.
    members = materialize(
        skew_join(match_keys, shared_keys, ["mark"], ["id"])
        .groupBy(F.col("id").alias("game_id"))
        .agg(F.min("hub").alias("hub"), F.max("hub").alias("other_hub")),
        "members",
    )
    components = find_connected_components(members.select("hub", "other_hub")).toDF(
        "hub", "root"
    )
    groups = skew_join(members, components, ["hub"], ["game_id"], "left").selectExpr(
        "game_id", "coalesce(root, hub) AS group_id"
    )
    salt = f"pmod(xxhash64(game_id), {_SALT_BUCKETS})"
    window = SplitWindow("group_id", find_hot_keys(groups, "group_id"), salt)
    return window.aggregate(groups, group_size=WindowAggregate("all", "sum", F.lit(1)))


def _build_match_keys(games: DataFrame) -> DataFrame:
    """Build up to two match keys per game: (title, release date) and (cover image id, null)."""
    release_date = utc_date("first_release_date")
    return (
        get_latest_games(games, "name", "first_release_date", "cover")
        .select(
            "id",
            F.when(release_date.isNotNull(), normalize_title(F.col("name"))).alias(
                "title"
            ),
            release_date.alias("day"),
            cover_struct(F.col("cover")).image_id.alias("image_id"),
        )
        .selectExpr("id", "stack(2, title, day, image_id, NULL) AS (mark, release_day)")
        .where("mark != ''")
        .selectExpr("id", "struct(mark, release_day) AS mark")
    )
