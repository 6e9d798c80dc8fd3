"""Diff the games in consecutive loads and monitor load volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playshelf.functions.text import concat_matching_names
from playshelf.plans.games import get_latest_games, get_latest_load
from playshelf.sources.inputs import read_table, read_tables

# A load with less than this percentage of the previous load's id count is probably truncated.
MIN_PERCENT_OF_PREVIOUS = 80


def games_load_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the games added, removed and changed between the previous load and the latest."""
    history, games = read_tables(spark, data_dir, "games_history", "games")
    return diff_games(get_latest_load(history), games)


def diff_games(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per id that was added, removed, or changed in a column both loads share."""
    excluded_columns = ("id", "updated_at", "load_id")
    compared_columns = [
        name
        for name in new.columns
        if name in old.columns and name not in excluded_columns
    ]
    before = get_latest_games(old, "updated_at", *compared_columns).alias("old")
    after = get_latest_games(new, "updated_at", *compared_columns).alias("new")
    changed_columns = concat_matching_names(
        {name: F.expr(f"NOT old.{name} <=> new.{name}") for name in compared_columns}
    )
    return (
        before.join(after, "id", "full")
        .withColumn("differing", changed_columns)
        .selectExpr(
            "id",
            """CASE WHEN old.updated_at IS NULL THEN 'added'
                    WHEN new.updated_at IS NULL THEN 'removed'
                    ELSE 'changed' END AS change""",
            "if(change = 'changed', differing, NULL) AS changed_columns",
            "old.updated_at AS old_updated_at",
            "new.updated_at AS new_updated_at",
        )
        .where("changed_columns IS DISTINCT FROM ''")
    )


def load_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load with the previous one to detect truncated loads."""
    games, popularity = (
        read_table(spark, data_dir, name).select(
            F.lit(name).alias("table_name"), "load_id", "id"
        )
        for name in ("games_history", "popularity_history")
    )
    return monitor_volume(games.union(popularity))


def monitor_volume(records: DataFrame) -> DataFrame:
    """Count rows and distinct, new and dropped ids per table and load, and flag volume drops.

    Uses `build_id_bitmaps`, so partitions of both windows hold at most one row per load.
    """
    block_window = Window.partitionBy("table_name", "block").orderBy("load_id")
    bitmaps = (
        build_id_bitmaps(records, "table_name", "load_id")
        .withColumn("last_seen", F.lag("load_id").over(block_window))
        .withColumn("ids_last_seen", F.lag("ids").over(block_window))
    )
    load_stats = (
        bitmaps.groupBy("table_name", "load_id", "last_seen")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(bit_count(ids)) AS distinct_ids"),
            F.expr("sum(bit_count(ids & ids_last_seen)) AS seen_again"),
        )
        .groupBy("table_name", "load_id")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(distinct_ids) AS distinct_ids"),
            F.expr("max(last_seen) AS last_seen"),
            F.expr("max_by(seen_again, last_seen) AS seen_again"),
        )
    )
    # Recurring ids count as retained only if they were in the immediately preceding load.
    load_window = Window.partitionBy("table_name").orderBy("load_id")
    is_consecutive = F.col("last_seen") == F.lag("load_id").over(load_window)
    retained_ids = F.when(is_consecutive, F.col("seen_again")).otherwise(0)
    previous_ids = F.lag("distinct_ids", default=0).over(load_window)
    return compute_volume_change(
        load_stats.withColumns({"carried": retained_ids, "previous_ids": previous_ids})
    )


def build_id_bitmaps(records: DataFrame, *keys: str) -> DataFrame:
    """Pack each `block` of 64 consecutive ids into an `ids` bitmap before the shuffle."""
    return records.groupBy(*keys, F.expr("shiftright(id, 6) AS block")).agg(
        F.expr("count(*) AS row_count"),
        F.expr("bit_or(shiftleft(1L, int(id & 63))) AS ids"),
    )


def compute_volume_change(load_stats: DataFrame) -> DataFrame:
    """Derive volume changes from `distinct_ids`, `previous_ids` and retained ids (`carried`)."""
    return load_stats.selectExpr(
        "table_name",
        "load_id",
        "row_count",
        "distinct_ids",
        "distinct_ids - carried AS new_ids",
        "previous_ids - carried AS dropped_ids",
        f"distinct_ids * 100 < previous_ids * {MIN_PERCENT_OF_PREVIOUS} AS shrunk",
    )
