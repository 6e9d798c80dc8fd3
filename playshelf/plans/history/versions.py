"""Game version history: validity periods (SCD Type 2), release date changes and as-of joins.

Windows over hot game ids are split into hourly buckets to handle skew. Versions and readings are
first deduplicated to one per second, which bounds the size of each bucket.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.dates import utc_date
from playshelf.operators.bounded_tasks import estimate_num_partitions
from playshelf.operators.hot_keys import (
    estimate_rows_and_hot_keys,
    find_hot_keys,
    is_hot,
)
from playshelf.operators.latest import drop_sorted_repeats
from playshelf.operators.split_windows import WindowAggregate, SplitWindow, as_of_join
from playshelf.plans.games import get_game_versions, status_id
from playshelf.plans.scores import SERIES_KEY, get_dated_readings
from playshelf.sources.inputs import read_table, read_tables
from playshelf.sources.scratch import materialize, output_folder
from playshelf.sources.stored import StoredTable

_TRACKED_COLUMNS = ("name", "first_release_date", "game_status_id")

_METRIC_KEY = ("source", "popularity_type")

_SECONDS_PER_BUCKET = 3_600


def games_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each game's title, release date and status."""
    table = StoredTable(
        spark, f"{output_folder(spark, output_dir)}/history/game_periods"
    )
    return table.replace(
        build_validity_periods(read_table(spark, data_dir, "games_history"))
    )


def build_validity_periods(history: DataFrame) -> DataFrame:
    """Return one row per id and run of versions (by updated_at) with equal tracked values."""
    versions = get_game_versions(history.select("*", status_id()), *_TRACKED_COLUMNS)
    is_unchanged = " AND ".join(
        f"{name} <=> previous.{name}" for name in _TRACKED_COLUMNS
    )
    window = _build_version_window(history)
    period_starts = _with_previous_version(versions, window).where(
        f"previous IS NULL OR NOT ({is_unchanged})"
    )
    return window.aggregate(
        period_starts.drop("previous"),
        earlier=WindowAggregate("before", "sum", F.lit(1)),
        valid_to=WindowAggregate("after", "min", "updated_at"),
    ).selectExpr(
        "id",
        "int(coalesce(earlier, 0) + 1) AS period_number",
        "updated_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        *_TRACKED_COLUMNS,
    )


def release_date_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the games whose announced release date changed, how often and by how many days."""
    return find_release_date_changes(read_table(spark, data_dir, "games_history"))


def find_release_date_changes(history: DataFrame) -> DataFrame:
    """Return one row per game whose UTC release date changed between versions, ignoring nulls."""
    release_dates = (
        get_game_versions(history, "first_release_date")
        .where("first_release_date IS NOT NULL")
        .select("id", "updated_at", utc_date("first_release_date").alias("day"))
    )
    # The changed rows suffice: the first holds the original date and the last holds the final one.
    changes = (
        _with_previous_version(release_dates, _build_version_window(history))
        .where("day != previous.day")
        .groupBy("id")
        .agg(
            F.expr("count(*) AS moves"),
            F.expr("count_if(day > previous.day) AS delays"),
            F.expr("min_by(previous.day, updated_at) AS first_date"),
            F.expr("max_by(day, updated_at) AS last_date"),
            F.expr("max(updated_at) AS last_moved_at"),
        )
    )
    return changes.selectExpr(
        "* EXCEPT (last_moved_at)",
        "datediff(last_date, first_date) AS net_days",
        "last_moved_at",
    )


def scores_with_game_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each past reading with the game's point-in-time status, hypes and days to release."""
    return join_game_version_as_of(
        *read_tables(spark, data_dir, "popularity_history", "games_history")
    )


def join_game_version_as_of(popularity: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per series and timestamp with the game version valid then, or nulls if none.

    Duplicate readings are adjacent in the join's sorted output, so they are dropped there without
    an extra shuffle. Only readings for hot keys are deduplicated before the join.
    """
    readings = get_dated_readings(popularity).select(
        *SERIES_KEY, "calculated_at", "value"
    )
    states = get_game_versions(
        history, "game_status", "hypes", "first_release_date"
    ).select(
        F.col("id").alias("game_id"),
        F.col("updated_at").alias("version_updated_at"),
        status_id(),
        "hypes",
        utc_date("first_release_date").alias("release_day"),
    )
    num_readings, popularity_hot_keys = estimate_rows_and_hot_keys(
        popularity, "game_id"
    )
    hot_game_ids = sorted({*popularity_hot_keys, *find_hot_keys(history, "id")})
    is_hot_game = is_hot("game_id", hot_game_ids)
    # A non-hot game can still fill half a shuffle partition, so leave that headroom in each task.
    shuffle_partitions = int(
        popularity.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tasks = max(
        estimate_num_partitions(popularity.sparkSession, num_readings),
        2 * shuffle_partitions,
    )

    join_states = partial(
        as_of_join,
        key="game_id",
        event_time="calculated_at",
        state_time="version_updated_at",
        span=_SECONDS_PER_BUCKET,
        then_by=[*_METRIC_KEY, "value"],
    )
    with_duplicates = join_states(
        readings.where(~is_hot_game),
        states.where(~is_hot_game),
        hot_keys=[],
        tasks=num_tasks,
    )
    joined = drop_sorted_repeats(
        with_duplicates, ["game_id", "calculated_at", *_METRIC_KEY], "value"
    )
    if hot_game_ids:
        grouped = readings.where(is_hot_game).groupBy(*SERIES_KEY, "calculated_at")
        hot_readings = materialize(
            grouped.agg(F.max("value").alias("value")), "hot-moments"
        )
        joined = joined.union(
            join_states(hot_readings, states.where(is_hot_game), hot_keys=hot_game_ids)
        )
    days_to_release = F.datediff("release_day", utc_date("calculated_at"))
    return joined.withColumn("days_to_release", days_to_release).drop("release_day")


def _build_version_window(history: DataFrame) -> SplitWindow:
    hour_bucket = f"updated_at div {_SECONDS_PER_BUCKET}"
    return SplitWindow(
        "id", find_hot_keys(history, "id"), hour_bucket, order=["updated_at"]
    )


def _with_previous_version(versions: DataFrame, window: SplitWindow) -> DataFrame:
    """Add a `previous` struct with the game's preceding version; null for the first version."""
    value_columns = [
        name for name in versions.columns if name not in ("id", "updated_at")
    ]
    previous_version = WindowAggregate(
        "before", "max", F.struct("updated_at", *value_columns)
    )
    return window.aggregate(versions, previous=previous_version)
