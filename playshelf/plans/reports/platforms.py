"""Platform reports for the game catalogue."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playshelf.functions.dates import utc_date
from playshelf.plans.games import get_latest_games, with_known_ids
from playshelf.sources.inputs import read_tables
from playshelf.sources.scratch import materialize


def platform_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report game count, exclusives, running total and share by platform and release year."""
    return count_releases_by_year(*read_tables(spark, data_dir, "games", "platforms"))


def count_releases_by_year(games: DataFrame, platforms: DataFrame) -> DataFrame:
    """Return one row per platform and year with releases, with its share of the year's games."""
    dated_games = (
        get_latest_games(games, "platforms", "first_release_date")
        .where("first_release_date IS NOT NULL")
        .select(
            "id",
            "platforms",
            F.year(utc_date("first_release_date")).alias("release_year"),
        )
    )
    # Counting each game only under its first platform gives the year's distinct game count,
    # which is the denominator of the share.
    yearly_counts = (
        with_known_ids(dated_games, "platforms", platforms)
        .select("*", F.posexplode("platforms").alias("place", "platform_id"))
        .groupBy("platform_id", "release_year")
        .agg(
            F.expr("count(*) AS games"),
            F.expr("count_if(size(platforms) = 1) AS exclusives"),
            F.expr("count_if(place = 0) AS listed_first"),
        )
    )
    running_total = F.sum("games").over(
        Window.partitionBy("platform_id").orderBy("release_year")
    )
    year_total = F.sum("listed_first").over(Window.partitionBy("release_year"))
    platform_names = platforms.selectExpr("id AS platform_id", "name AS platform_name")
    return yearly_counts.join(platform_names, "platform_id").select(
        "platform_id",
        "release_year",
        "platform_name",
        "games",
        "exclusives",
        running_total.alias("games_to_date"),
        (F.col("games") / year_total).alias("year_share"),
    )


def platform_bundles(
    spark: SparkSession, data_dir: str, one_in: int = 200
) -> DataFrame:
    """Find platform pairs and triples with a minimum support of 1 / `one_in`."""
    return find_frequent_platform_sets(
        *read_tables(spark, data_dir, "games", "platforms"), one_in
    )


def find_frequent_platform_sets(
    games: DataFrame, platforms: DataFrame, one_in: int
) -> DataFrame:
    """Return frequent itemsets of two or three platforms, with game count, support and lift.

    Games with the same platforms form one weighted basket. Itemsets grow one platform at a time,
    pruning candidates that cannot be frequent (the Apriori principle).
    """
    game_platforms = with_known_ids(
        get_latest_games(games, "platforms"), "platforms", platforms
    )
    baskets = materialize(game_platforms.groupBy("platforms").count(), "baskets")
    total_games = (
        baskets.where("size(platforms) > 0").agg(F.sum("count")).first()[0] or 0
    )

    def find_frequent_itemsets(candidates: DataFrame, *item_columns: str) -> DataFrame:
        itemset_counts = candidates.groupBy(*item_columns).agg(
            F.sum("count").alias("games")
        )
        return itemset_counts.where(F.col("games") * one_in >= total_games)

    single_candidates = baskets.withColumn("a", F.explode("platforms"))
    singles = materialize(
        find_frequent_itemsets(single_candidates, "a"), "frequent-platforms"
    )
    pair_candidates = _extend_itemsets(single_candidates, singles, [], "a", "b")
    pairs = materialize(
        find_frequent_itemsets(pair_candidates, "a", "b"), "frequent-pairs"
    )
    triples = find_frequent_itemsets(
        _extend_itemsets(pair_candidates, pairs, ["a"], "b", "c"), "a", "b", "c"
    )

    itemsets = triples.unionByName(pairs, allowMissingColumns=True)
    for item in "abc":
        supports = singles.selectExpr(
            f"a AS {item}", f"games / {total_games} AS support_{item}"
        )
        itemsets = itemsets.join(supports, item, "left")
    return itemsets.selectExpr(
        *[f"{item} AS platform_{item}" for item in "abc"],
        "games",
        f"games / {total_games} AS support",
        "support / (support_a * support_b * coalesce(support_c, 1)) AS lift",
    )


def _extend_itemsets(
    candidates: DataFrame,
    frequent_itemsets: DataFrame,
    prefix: list[str],
    last_item: str,
    new_item: str,
) -> DataFrame:
    """Extend each basket's frequent itemsets with the last item of later ones sharing the prefix.

    Each window, and so each collected list, is bounded by the number of known platforms.
    """
    following_rows = (
        Window.partitionBy(*prefix)
        .orderBy(last_item)
        .rowsBetween(1, Window.unboundedFollowing)
    )
    extensions = frequent_itemsets.select(
        *prefix,
        last_item,
        F.collect_list(last_item).over(following_rows).alias("options"),
    )
    return (
        candidates.join(extensions, [*prefix, last_item])
        .withColumn(new_item, F.explode(F.array_intersect("options", "platforms")))
        .drop("options")
    )
