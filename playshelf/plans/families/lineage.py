"""Hierarchies of main games and their add-ons, chapters and editions."""

from pyspark.sql import DataFrame, SparkSession

from playshelf.metrics import VISITS
from playshelf.operators.hierarchy import aggregate_descendants, find_roots
from playshelf.operators.spread import skew_join
from playshelf.plans.games import get_latest_games
from playshelf.plans.scores import with_scores
from playshelf.sources.inputs import read_table, read_tables
from playshelf.sources.scratch import materialize


def game_family_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the parent links of every game to its main game, at any depth."""
    return trace_roots(read_table(spark, data_dir, "games"))


def trace_roots(games: DataFrame) -> DataFrame:
    """Return each game with its root, depth and outcome.

    The outcome is 'rooted', 'dangling' (the root references a missing parent) or 'loop' (no root).
    """
    latest_games = materialize(get_latest_games(games, "name", "parent_game"), "games")
    known_ids = latest_games.selectExpr("id AS parent")
    links = latest_games.selectExpr("id", "parent_game AS parent")
    paths = find_roots(skew_join(links, known_ids, ["parent"], ["id"], "left_semi"))
    root_lookup = latest_games.withColumnRenamed("id", "root")
    descendants = skew_join(paths, root_lookup, ["root"], ["id"], "left")
    roots = latest_games.join(paths, "id", "left_anti").selectExpr(
        "*", "id AS root", "0L AS depth"
    )
    return descendants.unionByName(roots).selectExpr(
        "id AS game_id",
        "root AS root_id",
        "name AS root_name",
        "int(depth) AS depth",
        """CASE WHEN root IS NULL THEN 'loop'
                WHEN parent_game IS NULL THEN 'rooted'
                ELSE 'dangling' END AS outcome""",
    )


def family_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up rating counts and site visit scores over each game and its descendants."""
    return aggregate_families(
        *read_tables(spark, data_dir, "games", "popularity_primitives")
    )


def aggregate_families(games: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return family size, depth, rating count and visits score for each game with descendants."""
    latest_games = get_latest_games(games, "parent_game", "rating_count")
    nodes = with_scores(latest_games, popularity, [VISITS]).selectExpr(
        "id",
        "parent_game AS parent",
        "coalesce(rating_count, 0) AS family_user_ratings",
        f"coalesce({VISITS.column}, 0) AS family_visits_score",
    )
    measures = ["family_user_ratings", "family_visits_score"]
    return aggregate_descendants(nodes, measures).selectExpr(
        "id AS game_id", "children", "descendants", "int(levels) AS levels", *measures
    )
