"""Validate landed games and quarantine the rows that fail a rule."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.json_text import cover_struct, id_array
from playshelf.functions.text import concat_matching_names
from playshelf.plans.games import is_rated
from playshelf.sources.inputs import read_table
from playshelf.sources.partitioned import Partitioning
from playshelf.sources.scratch import output_folder
from playshelf.sources.stored import StoredTable


def games_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split games into a clean and a quarantine table, and report the distinct failing rows.

    One pass writes both tables and publishes them together, so each row is in exactly one.
    """
    root = output_folder(spark, output_dir)
    _validated_table(spark, root).replace(
        with_failure_reasons(read_table(spark, data_dir, "games"))
    )
    quarantined = read_quarantined_games(spark, root)
    return quarantined.groupBy("id", "updated_at", "reasons").agg(
        F.count("*").alias("copies")
    )


def read_valid_games(spark: SparkSession, root: str) -> DataFrame:
    """Read the rows that passed the latest validation."""
    return _validated_table(spark, root).read(["clean"]).drop("reasons")


def read_quarantined_games(spark: SparkSession, root: str) -> DataFrame:
    """Read the full rows that failed the latest validation, with their failure reasons."""
    return _validated_table(spark, root).read(["quarantine"])


def with_failure_reasons(games: DataFrame) -> DataFrame:
    """Add `reasons`, the sorted names of the rules each row fails. Numeric columns may be null."""
    count_columns = (
        "hypes",
        "rating_count",
        "total_rating_count",
        "aggregated_rating_count",
    )
    failure_conditions = {
        "cover": F.col("cover").isNotNull() & cover_struct(F.col("cover")).isNull(),
        "genres": _is_invalid_id_array(F.col("genres")),
        "platforms": _is_invalid_id_array(F.col("platforms")),
        "load_id": ~F.col("load_id").rlike(r"\A[0-9]+\.[0-9]+\z"),
        "name": F.col("name").isNull() | (F.trim("name") == ""),
        "negative_count": F.least(*count_columns) < 0,
        "rating_range": ~(
            is_rated() & is_rated("total_rating") & is_rated("aggregated_rating")
        ),
    }
    return games.withColumn("reasons", concat_matching_names(failure_conditions))


def _is_invalid_id_array(json_text: Column) -> Column:
    all_integers = F.forall(id_array(json_text), lambda element: element.isNotNull())
    return json_text.isNotNull() & ~all_integers.eqNullSafe(True)


def _validated_table(spark: SparkSession, root: str) -> StoredTable:
    partitioning = Partitioning("table", "if(reasons = '', 'clean', 'quarantine')")
    return StoredTable(spark, f"{root}/validated/games", partitioning)
