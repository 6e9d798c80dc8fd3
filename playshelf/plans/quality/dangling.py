"""Find dangling foreign keys, which the dashboard would silently drop or leave unnamed."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.json_text import id_array
from playshelf.operators.lookups import broadcast_if_small
from playshelf.plans.games import status_id
from playshelf.schemas import JSON_COLUMNS, RESOURCES
from playshelf.sources.inputs import read_table
from playshelf.sources.scratch import materialize

# (source table, foreign key column, referenced table)
FOREIGN_KEYS = (
    ("games", "parent_game", "games"),
    ("games", "game_type", "game_types"),
    ("games", "game_status", "game_statuses"),
    ("games", "genres", "genres"),
    ("games", "platforms", "platforms"),
    ("popularity_primitives", "game_id", "games"),
    ("popularity_primitives", "popularity_type", "popularity_types"),
    ("popularity_primitives", "external_popularity_source", "external_game_sources"),
)


def broken_references_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report referenced ids that are missing from their target table, with reference counts."""
    return find_dangling_references(
        {name: read_table(spark, data_dir, name) for name in RESOURCES}
    )


def find_dangling_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count occurrences and distinct referencing records per foreign key column and missing id.

    The missing ids are found among the distinct values first. Records are counted only for those.
    """
    source_tables = dict.fromkeys(table for table, _, _ in FOREIGN_KEYS)
    references = reduce(
        DataFrame.union,
        [_explode_references(tables[table], table) for table in source_tables],
    )
    target_ids = reduce(
        DataFrame.union, [_get_target_ids(df, table) for table, df in tables.items()]
    )
    join_keys = ["link", "target_id"]
    missing_ids = (
        references.select(*join_keys)
        .distinct()
        .join(target_ids.distinct(), join_keys, "left_anti")
    )
    fk_names = F.lit([f"{table}.{column}" for table, column, _ in FOREIGN_KEYS])
    return (
        references.join(
            broadcast_if_small(materialize(missing_ids, "missing-ids")),
            join_keys,
            "left_semi",
        )
        .groupBy(
            fk_names[F.col("link")].alias("reference"),
            F.col("target_id").alias("missing_id"),
        )
        .agg(F.count("*").alias("occurrences"), F.count_distinct("id").alias("records"))
    )


def _explode_references(df: DataFrame, table: str) -> DataFrame:
    """Return one row per reference in `table`: id, link (index into FOREIGN_KEYS) and target_id."""
    fk_indices = {
        column: i
        for i, (source, column, _) in enumerate(FOREIGN_KEYS)
        if source == table
    }
    stack_args, reference_dfs = [], []
    for column, i in fk_indices.items():
        if column in JSON_COLUMNS:
            reference_dfs.append(
                df.select("id", F.lit(i), F.explode(id_array(F.col(column))))
            )
        else:
            stack_args += [
                F.lit(i),
                status_id() if column == "game_status" else F.col(column),
            ]
    reference_dfs.append(
        df.select("id", F.stack(F.lit(len(stack_args) // 2), *stack_args))
    )
    references = reduce(DataFrame.union, reference_dfs).toDF("id", "link", "target_id")
    return references.where("target_id IS NOT NULL")


def _get_target_ids(df: DataFrame, table: str) -> DataFrame:
    """Return the ids of `table`, once for each foreign key that references it."""
    fk_indices = [i for i, (_, _, target) in enumerate(FOREIGN_KEYS) if target == table]
    return df.select(
        F.explode(F.lit(fk_indices)).alias("link"), F.col("id").alias("target_id")
    )
