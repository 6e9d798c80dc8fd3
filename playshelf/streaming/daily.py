"""Daily tables updated incrementally from a stream with duplicate and late readings.

Each batch is first compared with the stored state for its dates, and only new or changed rows are
processed. They update the result table, which is marked with the batch ID, and are then appended to
the state. A batch replayed after a restart therefore finds either the same changes or none.
"""

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playshelf.functions.dates import utc_date
from playshelf.metrics import VISITS
from playshelf.operators.bounded_tasks import (
    aggregate_in_bounded_tasks,
    estimate_num_partitions,
)
from playshelf.operators.lookups import has_broadcastable_keys
from playshelf.plans.games import get_latest_games, explode_known_ids
from playshelf.plans.scores import SERIES_KEY, daily_scores, get_dated_readings
from playshelf.sources.inputs import read_tables, stream_table
from playshelf.sources.scratch import materialize, output_folder
from playshelf.sources.stored import StoredTable
from playshelf.streaming.batches import (
    batch_marker,
    daily_result_table,
    daily_state_table,
    collect_score_dates,
    process_available_batches,
    is_in_dates,
    was_applied,
)

WINDOW_DAYS = 3

# Minimum ratio of a daily score to the previous day's score that triggers an alert.
SPIKE_FACTOR = 4

# A day's state partition is compacted into larger files once it exceeds this many appends.
MAX_APPENDS_PER_DAY = 32

_READING_COLUMNS = [*SERIES_KEY, "calculated_at", "value"]

# The date comes first, so each task writes to few folders when range partitioning by these keys.
_DAILY_SERIES_KEY = ["score_date", *SERIES_KEY]
_DAILY_READING_KEY = ["score_date", *_READING_COLUMNS]


def stream_popularity_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily totals per metric, deduplicating readings within and across batches."""
    root = f"{output_folder(spark, output_dir)}/streams/popularity_daily"
    state = daily_state_table(spark, f"{root}/readings")
    totals = daily_result_table(spark, f"{root}/totals")

    def update_totals(
        new_readings: DataFrame, days: list[date]
    ) -> tuple[DataFrame, list[date]]:
        daily_keys = [*SERIES_KEY, "score_date"]
        counted = state.read(days).select(*daily_keys)
        if has_broadcastable_keys(new_readings):
            counted = materialize(
                _filter_state_by_keys(counted, new_readings, daily_keys).distinct(),
                "counted",
            )
        increments = daily_totals(new_readings, counted)
        game_count = F.sum("games").alias("games")
        merged = _merge_totals(
            totals.read(days).union(increments), *daily_keys[1:], also=[game_count]
        )
        return merged.select(*increments.columns), days

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _apply_batch(
            _READINGS_STATE, state, totals, batch, batch_id, daily_totals, update_totals
        )

    stream = stream_table(spark, data_dir, "popularity_history", files_per_batch)
    return process_available_batches(stream, root, process_batch, totals)


def daily_totals(readings: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Compute the reading count, distinct game count, sum and maximum per metric and day.

    Games already in `counted` for the same metric and day still contribute readings, but are
    excluded from the game count.
    """
    rows = readings.select(*_DAILY_SERIES_KEY, "value", F.lit(True).alias("is_new"))
    if counted is not None:
        existing_keys = counted.select(*_DAILY_SERIES_KEY, F.lit(False).alias("is_new"))
        rows = rows.unionByName(existing_keys, allowMissingColumns=True)
    game_totals = aggregate_in_bounded_tasks(
        rows, _DAILY_SERIES_KEY, _aggregate_game_totals
    ).where("readings > 0")
    return game_totals.groupBy("source", "popularity_type", "score_date").agg(
        F.sum("readings").alias("readings"),
        F.count(F.when(F.col("is_new"), F.col("game_id"))).alias("games"),
        F.sum("value_sum").alias("value_sum"),
        F.max("max_value").alias("max_value"),
    )


def stream_genre_popularity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate site visits per genre over three-day sliding windows that start every midnight."""
    root = f"{output_folder(spark, output_dir)}/streams/genre_popularity"
    state = daily_state_table(spark, f"{root}/readings")
    windows = daily_result_table(spark, f"{root}/windows", "window_start")
    games, genres = read_tables(spark, data_dir, "games", "genres")
    memberships = explode_known_ids(
        get_latest_games(games, "genres"), "genres", genres, "genre_id"
    )
    game_genres = materialize(
        memberships.withColumnRenamed("id", "game_id"), "game-genres"
    )
    aggregate_windows = partial(genre_windows, game_genres=game_genres)

    def update_windows(
        new_readings: DataFrame, days: list[date]
    ) -> tuple[DataFrame, list[date]]:
        window_starts = _offset_dates(days, range(1 - WINDOW_DAYS, 1))
        combined = windows.read(window_starts).union(aggregate_windows(new_readings))
        return _merge_totals(combined, "genre_id", "window_start"), window_starts

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        visits = batch.where(VISITS.condition)
        _apply_batch(
            _READINGS_STATE,
            state,
            windows,
            visits,
            batch_id,
            aggregate_windows,
            update_windows,
        )

    stream = stream_table(spark, data_dir, "popularity_history", files_per_batch)
    return process_available_batches(stream, root, process_batch, windows)


def genre_windows(readings: DataFrame, game_genres: DataFrame) -> DataFrame:
    """Aggregate readings per genre and window, pre-aggregating by day before the window explode."""
    window_starts = F.expr(
        f"explode(sequence(date_sub(score_date, {WINDOW_DAYS - 1}), score_date))"
    )
    return (
        readings.groupBy("game_id", "score_date")
        .agg(
            F.count("*").alias("readings"),
            F.sum("value").alias("value_sum"),
            F.max("value").alias("max_value"),
        )
        .join(game_genres, "game_id")
        .transform(_merge_totals, "genre_id", "score_date")
        .withColumn("window_start", window_starts)
        .transform(_merge_totals, "genre_id", "window_start")
    )


def stream_score_spikes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain alerts for daily score spikes, retracting those invalidated by late readings."""
    root = f"{output_folder(spark, output_dir)}/streams/score_spikes"
    scores = daily_state_table(spark, f"{root}/scores")
    alerts = daily_result_table(spark, f"{root}/alerts")

    def update_alerts(
        changed_scores: DataFrame, days: list[date]
    ) -> tuple[DataFrame, list[date]]:
        days = _offset_dates(days, (0, 1))
        stored_scores = _filter_state_by_keys(
            scores.read(_offset_dates(days, (-1, 0))), changed_scores, SERIES_KEY
        )
        spikes = find_spikes(
            _max_daily_scores(stored_scores.unionByName(changed_scores))
        )
        spikes = spikes.where(is_in_dates("score_date", days))
        unaffected_alerts = _filter_state_by_keys(
            alerts.read(days), changed_scores, SERIES_KEY, "left_anti"
        )
        return unaffected_alerts.unionByName(spikes), days

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _apply_batch(
            _DAILY_SCORES_STATE,
            scores,
            alerts,
            batch,
            batch_id,
            find_spikes,
            update_alerts,
        )

    stream = stream_table(spark, data_dir, "popularity_history", files_per_batch)
    return process_available_batches(stream, root, process_batch, alerts)


def find_spikes(scores: DataFrame) -> DataFrame:
    """Return scores at least SPIKE_FACTOR times a positive score on the previous calendar day."""
    window = Window.partitionBy(*SERIES_KEY).orderBy("score_date")
    is_consecutive_day = F.datediff("score_date", F.lag("score_date").over(window)) == 1
    return scores.withColumn(
        "previous_score", F.when(is_consecutive_day, F.lag("score").over(window))
    ).where(f"previous_score > 0 AND score >= {SPIKE_FACTOR} * previous_score")


class _StateSpec(NamedTuple):
    """Functions that convert a batch to state rows, detect changes, and compact the state."""

    rows_of: Callable[[DataFrame], DataFrame]
    changes: Callable[[DataFrame, DataFrame], DataFrame]
    fold: Callable[[DataFrame], DataFrame]


def _apply_batch(
    spec: _StateSpec,
    state: StoredTable,
    result_table: StoredTable,
    batch: DataFrame,
    batch_id: int,
    compute_initial: Callable[[DataFrame], DataFrame],
    compute_updates: Callable[[DataFrame, list[date]], tuple[DataFrame, list[date]]],
) -> None:
    """Apply a batch to the state and result tables.

    `compute_initial` builds the initial result. For later batches, `compute_updates` returns the
    replacement rows and the date partitions to overwrite.
    """
    if not result_table.exists():
        result_table.replace(
            compute_initial(state.replace(spec.rows_of(batch))), batch_marker(batch_id)
        )
        return
    incoming = materialize(spec.rows_of(batch), "arrived")
    changes = materialize(
        spec.changes(incoming, state.read(collect_score_dates(incoming))), "changes"
    )
    if not (days := collect_score_dates(changes)):
        return
    if not was_applied(result_table, batch_id):
        result_table.replace_partitions(
            *compute_updates(changes, days), batch_marker(batch_id)
        )
    state.append(changes)
    if days_to_compact := [
        day for day in days if len(state.folders([day])) > MAX_APPENDS_PER_DAY
    ]:
        state.replace_partitions(spec.fold(state.read(days_to_compact)))


def _deduplicate_readings(batch: DataFrame) -> DataFrame:
    readings = get_dated_readings(batch).select(*_READING_COLUMNS, "score_date")
    return aggregate_in_bounded_tasks(
        readings, _DAILY_READING_KEY, lambda rows: rows.distinct()
    )


def _aggregate_batch_scores(batch: DataFrame) -> DataFrame:
    # `daily_scores` recomputes the date; range partition on that exact expression to avoid a shuffle.
    keys = [utc_date("calculated_at"), *SERIES_KEY]
    return aggregate_in_bounded_tasks(get_dated_readings(batch), keys, daily_scores)


def _aggregate_game_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("source", "popularity_type", "score_date", "game_id").agg(
        F.count_if("is_new").alias("readings"),
        F.every("is_new").alias("is_new"),
        F.sum("value").alias("value_sum"),
        F.max("value").alias("max_value"),
    )


def _filter_new_readings(arrived: DataFrame, seen: DataFrame) -> DataFrame:
    if has_broadcastable_keys(arrived):
        return arrived.join(
            _filter_state_by_keys(seen, arrived, _READING_COLUMNS),
            _READING_COLUMNS,
            "left_anti",
        )

    def filter_unseen(rows: DataFrame) -> DataFrame:
        merged = rows.groupBy(*arrived.columns).agg(F.every("is_new").alias("is_new"))
        return merged.where("is_new").drop("is_new")

    # Unlike a groupBy, a join on a double always reshuffles to the session's partition count.
    combined = arrived.withColumn("is_new", F.lit(True))
    combined = combined.unionByName(seen.withColumn("is_new", F.lit(False)))
    return aggregate_in_bounded_tasks(combined, _DAILY_READING_KEY, filter_unseen)


def _filter_increased_scores(arrived: DataFrame, scores: DataFrame) -> DataFrame:
    join_keys = [*SERIES_KEY, "score_date"]
    stored_max = _max_daily_scores(
        _filter_state_by_keys(scores, arrived, join_keys)
    ).withColumnRenamed("score", "held")
    return (
        arrived.join(stored_max, join_keys, "left")
        .where("held IS NULL OR score > held")
        .drop("held")
    )


def _max_daily_scores(scores: DataFrame) -> DataFrame:
    return scores.groupBy(*SERIES_KEY, "score_date").agg(F.max("score").alias("score"))


_READINGS_STATE = _StateSpec(
    _deduplicate_readings, _filter_new_readings, fold=lambda readings: readings
)
_DAILY_SCORES_STATE = _StateSpec(
    _aggregate_batch_scores, _filter_increased_scores, _max_daily_scores
)


def _filter_state_by_keys(
    state: DataFrame, rows: DataFrame, keys: list[str], how: str = "left_semi"
) -> DataFrame:
    """Return state rows whose keys appear in `rows`, or with "left_anti", those whose keys do not.

    `rows` should be materialized. If it is small, it is broadcast to avoid shuffling the state.
    """
    keys_df = rows.select(*keys)
    if has_broadcastable_keys(keys_df):
        return state.join(F.broadcast(keys_df), keys, how)
    # Spark reuses this partition count for the state and later joins and aggregations on `keys`.
    num_partitions = estimate_num_partitions(
        state.sparkSession, state.count() + keys_df.count()
    )
    return state.join(keys_df.repartition(num_partitions, *keys), keys, how)


def _merge_totals(
    totals: DataFrame, *keys: str, also: Iterable[Column] = ()
) -> DataFrame:
    return totals.groupBy(*keys).agg(
        F.sum("readings").alias("readings"),
        F.sum("value_sum").alias("value_sum"),
        F.max("max_value").alias("max_value"),
        *also,
    )


def _offset_dates(days: Iterable[date], offsets: Iterable[int]) -> list[date]:
    """Shift `days` by each offset and return the sorted distinct dates, skipping any out of range."""
    ordinals = {day.toordinal() + offset for offset in offsets for day in days}
    return [
        date.fromordinal(n) for n in sorted(ordinals) if 1 <= n <= date.max.toordinal()
    ]
