"""Game genres and platforms, as name lists and as a bridge table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.json_text import id_array
from playshelf.operators.hot_keys import find_hot_keys, is_hot
from playshelf.operators.lookups import broadcast_if_small, map_array_ids
from playshelf.plans.games import get_latest_games
from playshelf.sources.inputs import read_tables
from playshelf.sources.scratch import output_folder
from playshelf.sources.stored import StoredTable

SEPARATOR = ", "


def game_name_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sorted lists of genre and platform names for each game."""
    games, genres, platforms = read_tables(
        spark, data_dir, "games", "genres", "platforms"
    )
    return build_name_lists(games, genres, platforms, find_hot_keys(games, "id"))


def build_name_lists(
    games: DataFrame, genres: DataFrame, platforms: DataFrame, hot_ids: Sequence[int]
) -> DataFrame:
    """Return the sorted genre and platform names, and their counts, across all rows of each id.

    Duplicates are preserved: a game ingested twice lists each name twice. They are tracked as
    counts until the final string is built, so each distinct array is collected only once per id
    (each distinct name, for hot ids).
    """

    def resolve_names(df: DataFrame) -> DataFrame:
        counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
        for column, lookup in (("genres", genres), ("platforms", platforms)):
            parsed = counts_df.withColumn(column, id_array(F.col(column)))
            counts_df = map_array_ids(parsed, column, lookup.select("id", "name"))
        return counts_df

    facets = games.select("id", "genres", "platforms")
    is_hot_id = is_hot("id", hot_ids)
    name_lists = _aggregate_names(
        resolve_names(facets.where(~is_hot_id).repartition("id"))
    )
    return (
        name_lists.union(
            _aggregate_names(_explode_names(resolve_names(facets.where(is_hot_id))))
        )
        if hot_ids
        else name_lists
    )


def _explode_names(df: DataFrame) -> DataFrame:
    """Explode name arrays into single-name rows, plus an empty row to retain ids with no names."""
    empty_array = "cast(array() AS array<string>)"
    explode_expr = f"""inline(concat(
        transform(genres, name -> struct(array(name) AS genres, {empty_array} AS platforms)),
        transform(platforms, name -> struct({empty_array} AS genres, array(name) AS platforms)),
        array(struct({empty_array} AS genres, {empty_array} AS platforms))))"""
    by_name = df.selectExpr("id", explode_expr, "copies").groupBy(
        "id", "genres", "platforms"
    )
    return by_name.agg(F.sum("copies").alias("copies"))


def _aggregate_names(df: DataFrame) -> DataFrame:
    aggregated = df.groupBy("id").agg(
        F.expr("collect_list(struct(genres, platforms, copies)) AS landings"),
        F.expr("sum(copies) AS copies"),
        F.expr("sum(size(genres) * copies) AS genre_count"),
        F.expr("sum(size(platforms) * copies) AS platform_count"),
    )
    return aggregated.select(
        "id",
        _joined_names("genre"),
        "genre_count",
        _joined_names("platform"),
        "platform_count",
    )


def _joined_names(facet: str) -> Column:
    """Concatenate the names in `landings` into a sorted string. Most games have a single record."""

    def to_name_counts(record: Column) -> Column:
        count = record["copies"].alias("copies")
        return F.transform(
            record[f"{facet}s"], lambda name: F.struct(name.alias("name"), count)
        )

    merged = F.transform(
        F.sort_array(F.flatten(F.transform("landings", to_name_counts))), _repeat_name
    )
    names = F.when(F.col("copies") == 1, F.col("landings")[0][f"{facet}s"]).otherwise(
        merged
    )
    joined_names = F.when(F.col(f"{facet}_count") > 0, F.array_join(names, SEPARATOR))
    return joined_names.alias(f"{facet}_names")


def _repeat_name(run: Column) -> Column:
    """Expand a run-length encoded (name, copies) struct into a delimited string."""
    suffix = F.concat(F.lit(SEPARATOR), run["name"])
    return F.concat(run["name"], F.repeat(suffix, (run["copies"] - 1).cast("int")))


def game_facet_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the bridge table linking games to genres and platforms, used by report filters."""
    links = build_facet_links(
        *read_tables(spark, data_dir, "games", "genres", "platforms")
    )
    path = f"{output_folder(spark, output_dir)}/models/game_facet_links"
    return StoredTable(spark, path).replace(links)


def build_facet_links(
    games: DataFrame, genres: DataFrame, platforms: DataFrame
) -> DataFrame:
    """Return one row per current game, facet and facet id, with the id's first array position."""
    columns = ["id AS facet_id", "name AS facet_name"]
    facet_lookup = genres.selectExpr("'genre' AS facet", *columns).union(
        platforms.selectExpr("'platform' AS facet", *columns)
    )
    return (
        get_latest_games(games, "genres", "platforms")
        .selectExpr(
            "id", "stack(2, 'genre', genres, 'platform', platforms) AS (facet, ids)"
        )
        .select(
            "id",
            "facet",
            F.posexplode(id_array(F.col("ids"))).alias("index", "facet_id"),
        )
        .groupBy("id", "facet", "facet_id")
        .agg((F.min("index") + 1).alias("position"))
        .join(broadcast_if_small(facet_lookup), ["facet", "facet_id"])
        .selectExpr("id AS game_id", "facet", "facet_id", "position", "facet_name")
    )
