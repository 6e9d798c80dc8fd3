"""Upsert the latest load into stored tables, without letting stale rows overwrite newer ones.

A nightly load is a full snapshot with changes throughout, so the table is rewritten with one join
and swapped in atomically. It is partitioned by each row's last merge action, which lets downstream
jobs read only the changes.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.operators.latest import get_latest_per_key
from playshelf.plans.scores import SERIES_KEY, readings
from playshelf.sources.inputs import read_tables
from playshelf.sources.partitioned import Partitioning
from playshelf.sources.scratch import output_folder
from playshelf.sources.stored import StoredTable

ACTIONS = ("inserted", "updated", "unchanged", "stale", "absent")

# Order readings by timestamp (nulls lowest), breaking ties by value.
_READING_ORDER = ["calculated_at", "value"]


def games_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest load into the games table, and return one row per game with its action.

    If the table does not exist yet, it is initialized from the history.
    """
    history, games = read_tables(spark, data_dir, "games_history", "games")
    table = merged_table(spark, output_folder(spark, output_dir), "games")
    initialize_table(
        table, get_latest_per_key(history, ["id"], ["updated_at", "load_id"])
    )
    return upsert(table, games, ["id"], ["updated_at"])


def popularity_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest load into the latest-readings table, and return each row with its action.

    If the table does not exist yet, it is initialized from the history. The action for a series is
    'inserted', 'updated' or 'kept'.
    """
    history, latest_load = (
        readings(records).select(*SERIES_KEY, "value", "calculated_at")
        for records in read_tables(
            spark, data_dir, "popularity_history", "popularity_primitives"
        )
    )
    table = merged_table(spark, output_folder(spark, output_dir), "popularity")
    initialize_table(table, get_latest_per_key(history, SERIES_KEY, _READING_ORDER))
    merged = upsert(table, latest_load, SERIES_KEY, _READING_ORDER)
    return merged.replace(["absent", "unchanged", "stale"], "kept", subset="action")


def merged_table(spark: SparkSession, root: str, name: str) -> StoredTable:
    """Return a target table for `upsert`, partitioned by action (see ACTIONS)."""
    return StoredTable(spark, f"{root}/merged/{name}", Partitioning("action"))


def initialize_table(table: StoredTable, df: DataFrame) -> None:
    """Write the initial rows, one per key, unless the table exists."""
    if not table.exists():
        table.replace(df.withColumn("action", F.lit("inserted")))


def upsert(
    table: StoredTable,
    load: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Upsert each key's latest row from `load`, updating only if its `version_columns` are greater.

    New columns are added. Returns the new table with each key's action: 'inserted', 'updated',
    'unchanged', 'stale', or 'absent' from the load.
    """
    target = table.read()
    source = get_latest_per_key(load, keys, version_columns)
    source_version, target_version = (
        F.struct(*[df[name] for name in version_columns]) for df in (source, target)
    )
    action = (
        F.when(target[keys[0]].isNull(), "inserted")
        .when(source[keys[0]].isNull(), "absent")
        .when(source_version > target_version, "updated")
        .when(source_version == target_version, "unchanged")
        .otherwise("stale")
    )
    use_source = F.col("action").isin("inserted", "updated")
    source_columns, target_columns = (
        {name: df[name] for name in df.columns} for df in (source, target)
    )
    merged_columns = [
        F.when(use_source, source_columns.get(name))
        .otherwise(target_columns.get(name))
        .alias(name)
        for name in source_columns | target_columns
    ]
    joined = target.join(
        source, [target_columns[key] == source_columns[key] for key in keys], "full"
    )
    table.replace(joined.withColumn("action", action).select(*merged_columns, "action"))
    partitions = [
        table.read([name]).withColumn("action", F.lit(name)) for name in ACTIONS
    ]
    return reduce(DataFrame.union, partitions)
