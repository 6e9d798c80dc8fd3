"""Distinct game counts, score quantiles and heavy hitters per load, from fixed-size sketches."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playshelf.plans.scores import SERIES_KEY, readings
from playshelf.sources.inputs import FILE_FINGERPRINT, get_file_fingerprints, read_table
from playshelf.sources.partitioned import BY_LOAD
from playshelf.sources.scratch import output_folder
from playshelf.sources.stored import StoredTable

# 2^15 HyperLogLog registers give a standard error of 0.6%.
HLL_PRECISION = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# With this many counters, the frequent-items sketch error is below 0.1% of the row count.
TRACKED_GAMES = 3_000

# A 0.75% threshold therefore reports every game with at least 1% of the rows, and none below 0.5%.
HEAVY_HITTER_SHARE = 0.0075

_HISTORY = "popularity_history"


def approx_scored_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct games each source scores, per load and cumulatively.

    Stores one sketch per source and load, with the fingerprints of its input files. A load's
    sketches are recomputed when its files change, and retained if all of them are deleted. No
    other input files are read.
    """
    path = f"{output_folder(spark, output_dir)}/sketches/scored_games"
    table = StoredTable(spark, path, BY_LOAD)
    history = read_table(spark, data_dir, _HISTORY)
    history = history.withColumn(
        "file", F.expr(FILE_FINGERPRINT if history.inputFiles() else "0L")
    )
    if not table.exists():
        table.replace(sketch_games(history))
    elif load_ids := _find_changed_loads(
        table.read(), history, get_file_fingerprints(spark, data_dir, _HISTORY)
    ):
        table.replace_partitions(
            sketch_games(history.where(F.col("load_id").isin(load_ids))), load_ids
        )
    return estimate_distinct_games(table.read())


def sketch_games(popularity: DataFrame) -> DataFrame:
    """Compute the row count, HLL sketch of game ids and set of `file` values per source and load.

    Rows with a null game id, source or value are excluded.
    """
    return (
        _drop_null_keys(popularity.where("value IS NOT NULL"))
        .groupBy("source", "load_id")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("game_id", HLL_PRECISION).alias("sketch"),
            F.collect_set("file").alias("files"),
        )
    )


def estimate_distinct_games(sketches: DataFrame) -> DataFrame:
    """Estimate per-load and cumulative distinct game counts from each source's sketches."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("source").orderBy("load_id")
    )
    return sketches.select(
        "source",
        "load_id",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("games_estimate"),
        F.hll_sketch_estimate(cumulative_sketch).alias("games_to_date_estimate"),
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of each metric per load, for slider ranges and drift checks."""
    return estimate_score_quantiles(read_table(spark, data_dir, _HISTORY))


def estimate_score_quantiles(popularity: DataFrame) -> DataFrame:
    """Compute the exact game count and max score, and approximate p50/p90/p99 per load and metric.

    Each game is counted once, using its highest value.
    """
    group_keys = ["load_id", "source", "popularity_type"]
    return (
        readings(popularity)
        .groupBy("load_id", *SERIES_KEY)
        .agg(F.max("value").alias("score"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("games"),
            F.percentile_approx("score", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "q"
            ),
            F.max("score").alias("max_score"),
        )
        .selectExpr(
            *group_keys,
            "games",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
            "max_score",
        )
    )


def approx_heavy_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games that account for roughly 1% or more of a source's rows in a load."""
    return find_heavy_hitters(read_table(spark, data_dir, _HISTORY))


def find_heavy_hitters(popularity: DataFrame) -> DataFrame:
    """Return heavy-hitter games per load and source. Shuffles only sketches, not game rows."""
    top_k = int(1 / HEAVY_HITTER_SHARE) * 2
    top_games = (
        _drop_null_keys(popularity)
        .groupBy("load_id", "source")
        .agg(
            F.expr("count(*) AS total_rows"),
            F.expr(f"approx_top_k(game_id, {top_k}, {TRACKED_GAMES}) AS top"),
        )
    )
    return top_games.selectExpr(
        "load_id", "source", "inline(top) AS (game_id, rows_estimate)", "total_rows"
    ).where(F.col("rows_estimate") >= F.col("total_rows") * HEAVY_HITTER_SHARE)


def _find_changed_loads(
    sketches: DataFrame, history: DataFrame, current_files: set[int]
) -> set[str]:
    """Return the ids of loads with rows in new files, or with some but not all files deleted."""
    files_by_load = defaultdict(set)
    for load_id, files in sketches.select("load_id", "files").collect():
        files_by_load[load_id].update(files)
    load_ids = {
        load_id
        for load_id, files in files_by_load.items()
        if files & current_files and files - current_files
    }
    if new_files := current_files.difference(*files_by_load.values()):
        fingerprints_sql = ", ".join(f"{fingerprint}L" for fingerprint in new_files)
        new_rows = history.where(f"file IN ({fingerprints_sql})")
        load_ids |= {
            load_id for (load_id,) in new_rows.select("load_id").distinct().collect()
        }
    return load_ids


def _drop_null_keys(popularity: DataFrame) -> DataFrame:
    renamed = popularity.withColumnRenamed("external_popularity_source", "source")
    return renamed.where("game_id IS NOT NULL AND source IS NOT NULL")
