"""Detect duplicate game ids introduced by paginated ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.text import concat_matching_names
from playshelf.operators.lookups import broadcast_if_few_rows
from playshelf.sources.inputs import read_table
from playshelf.sources.scratch import materialize


def repeated_game_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate game ids, distinguishing exact duplicates from conflicting versions."""
    return find_duplicate_ids(read_table(spark, data_dir, "games"))


def find_duplicate_ids(games: DataFrame) -> DataFrame:
    """Return the row count, distinct version count and differing columns for each duplicate id.

    Duplicates are detected on the id column first, so full rows are compared only for those ids.
    """
    duplicate_ids = materialize(
        games.groupBy("id").count().where("count > 1"), "repeated-ids"
    )
    # Wrap each value in a struct so that min and max do not ignore nulls.
    mismatch_conditions = {
        name: F.expr(f"min(struct({name})) != max(struct({name}))")
        for name in games.columns
        if name not in ("id", "updated_at")
    }
    # Group by a struct to avoid skew. Grouping by individual columns would keep the rows
    # partitioned by id, leaving a hot key in a single task.
    return (
        games.join(broadcast_if_few_rows(duplicate_ids), "id", "left_semi")
        .groupBy(F.struct(*games.columns).alias("version"))
        .count()
        .select("version.*", "count")
        .groupBy("id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("versions"),
            F.min("updated_at").alias("first_updated_at"),
            F.max("updated_at").alias("last_updated_at"),
            concat_matching_names(mismatch_conditions).alias("differing_columns"),
        )
    )
