"""Measure catalogue coverage for each popularity metric."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.sources.inputs import read_tables


def popularity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalogue coverage and data freshness for each source and metric."""
    table_names = (
        "popularity_primitives",
        "games",
        "external_game_sources",
        "popularity_types",
    )
    return measure_coverage(*read_tables(spark, data_dir, *table_names))


def measure_coverage(
    popularity: DataFrame, games: DataFrame, sources: DataFrame, types: DataFrame
) -> DataFrame:
    """Return coverage statistics for each observed source and type pair, including nulls."""
    catalogue = games.selectExpr("id AS game_id").distinct()
    game_stats = popularity.groupBy(
        F.col("external_popularity_source").alias("source"),
        "popularity_type",
        "game_id",
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
        F.expr("max(calculated_at) AS newest"),
    )
    return (
        game_stats.join(catalogue.withColumn("listed", F.lit(True)), "game_id", "left")
        .groupBy("source", "popularity_type")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("count_if(listed AND max_value IS NOT NULL) AS scored_games"),
            F.expr("min(min_value) AS min_value"),
            F.expr("max(max_value) AS max_value"),
            F.expr("max(newest) AS newest_calculated_at"),
        )
        .join(
            sources.selectExpr("id AS source", "name AS source_name"), "source", "left"
        )
        .join(
            types.selectExpr("id popularity_type", "name type_name"),
            "popularity_type",
            "left",
        )
        .select(
            "source",
            "popularity_type",
            "source_name",
            "type_name",
            "row_count",
            "scored_games",
            F.try_divide("scored_games", catalogue.agg(F.count("*")).scalar()).alias(
                "coverage"
            ),
            "min_value",
            "max_value",
            "newest_calculated_at",
        )
    )
