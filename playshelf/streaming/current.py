"""Streaming upserts into tables with one row per game.

Both merges use only min and max aggregates, so they are order-independent and idempotent. Each
batch writes only the games it changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.metrics import ALL_METRICS, SITE, STORE
from playshelf.plans.warehouse.popularity import pivot_source_scores
from playshelf.sources.inputs import stream_table
from playshelf.sources.keyed import KeyedTable
from playshelf.sources.scratch import output_folder
from playshelf.streaming.batches import process_available_batches

_VERSION_COLUMNS = (
    "updated_at",
    "name",
    "first_release_date",
    "game_status",
    "hypes",
    "rating",
    "rating_count",
)


def stream_games_current(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each game's latest version and first and last load IDs from landed rows."""
    root = f"{output_folder(spark, output_dir)}/streams/games_current"
    games = KeyedTable(spark, f"{root}/games", ["id"])

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        load_id_exprs = [
            f"load_id AS {prefix}_load_id" for prefix in ("version", "first", "last")
        ]
        games.merge(
            batch.selectExpr("id", *_VERSION_COLUMNS, *load_id_exprs),
            _get_latest_versions,
        )

    stream = stream_table(spark, data_dir, "games_history", files_per_batch)
    return process_available_batches(stream, root, upsert_batch, games).drop(
        "version_load_id"
    )


def stream_popularity_peaks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each game's all-time maximum for each of the ten metrics from incoming readings."""
    root = f"{output_folder(spark, output_dir)}/streams/popularity_peaks"
    peaks = KeyedTable(spark, f"{root}/peaks", ["game_id"])

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        peaks.merge(
            pivot_source_scores(batch.where("game_id IS NOT NULL"), STORE, SITE),
            _get_max_scores,
        )

    stream = stream_table(spark, data_dir, "popularity_history", files_per_batch)
    return process_available_batches(stream, root, upsert_batch, peaks)


def _get_latest_versions(games: DataFrame) -> DataFrame:
    version = F.struct(*_VERSION_COLUMNS, "version_load_id")
    merged = games.groupBy("id").agg(
        F.max_by(version, F.struct("updated_at", "version_load_id")).alias("version"),
        F.min("first_load_id").alias("first_load_id"),
        F.max("last_load_id").alias("last_load_id"),
    )
    return merged.select("id", "version.*", "first_load_id", "last_load_id")


def _get_max_scores(scores: DataFrame) -> DataFrame:
    return scores.groupBy("game_id").agg(
        *[F.max(m.column).alias(m.column) for m in ALL_METRICS]
    )
