"""More readings take more tasks, not larger ones, and give the same results."""

import re
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playshelf.operators import bounded_tasks, hot_keys, lookups
from playshelf.operators.bounded_tasks import aggregate_in_bounded_tasks
from playshelf.plans import scores
from playshelf.plans.history import versions
from playshelf.plans.reports.trends import compute_trailing_means
from playshelf.plans.scores import get_dated_readings
from playshelf.streaming import daily
from playshelf.streaming.daily import (
    daily_totals,
    stream_genre_popularity,
    stream_popularity_daily,
    stream_score_spikes,
)
from tests.building import (
    SECONDS_PER_DAY,
    add_file,
    make_game,
    make_reading,
    table,
    write_tables,
)
from tests.comparing import assert_matches_sql, rows_of
from tests.odd_catalogue import make_edge_case_tables

ROWS_PER_TASK = 200

STATE_PATHS = {
    stream_popularity_daily: "popularity_daily/readings",
    stream_genre_popularity: "genre_popularity/readings",
    stream_score_spikes: "score_spikes/scores",
}


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(bounded_tasks, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(hot_keys, "MIN_HOT_ROWS", 0)


def make_two_day_readings(games: range) -> list[dict]:
    return [
        make_reading(id, 1.0 + 3 * day, calculated_at=day * SECONDS_PER_DAY)
        for id in games
        for day in (0, 1)
    ]


@pytest.mark.parametrize("job", STATE_PATHS)
def test_a_task_stores_a_bounded_share_of_a_batch_in_few_files(
    spark, data_dir, output_dir, job
):
    write_tables(data_dir, popularity_history=make_two_day_readings(range(2000)))
    assert_matches_sql(job(spark, data_dir, output_dir), job.__name__, data_dir)
    files = Path(output_dir, "streams", STATE_PATHS[job]).rglob("*.parquet")
    sizes = [pq.read_metadata(file).num_rows for file in files]
    assert sum(sizes) == 4000 and max(sizes) < 2 * ROWS_PER_TASK
    assert len(sizes) <= 4000 // ROWS_PER_TASK + 1


def test_games_are_counted_in_bounded_tasks(spark, capsys):
    readings = get_dated_readings(
        table(spark, "popularity_history", make_two_day_readings(range(2000)))
    )
    totals = daily_totals(readings)
    totals.explain()
    assert re.findall(r"Exchange .*game_id#.*, (\d+)\)", capsys.readouterr().out) == [
        "20"
    ]
    assert rows_of(totals, "readings", "games", "value_sum") == [
        (2000, 2000, 2000.0),
        (2000, 2000, 8000.0),
    ]


@pytest.mark.parametrize("job", STATE_PATHS)
def test_a_large_batch_meets_the_state_in_bounded_tasks(
    spark, data_dir, output_dir, monkeypatch, job
):
    materialize, sizes = daily.materialize, []

    def materialize_and_measure(rows, label):
        if label == "changes":
            sizes.extend(
                n for _, n in rows.groupBy(F.spark_partition_id()).count().collect()
            )
        return materialize(rows, label)

    monkeypatch.setattr(lookups, "MAX_BROADCAST_IDS", 0)
    monkeypatch.setattr(daily, "materialize", materialize_and_measure)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    write_tables(data_dir, popularity_history=make_two_day_readings(range(500)))
    add_file(
        data_dir,
        "popularity_history",
        [*make_two_day_readings(range(250, 2000)), make_reading(0, 2.0)],
    )
    result = job(session, data_dir, output_dir, files_per_batch=1)
    assert_matches_sql(result, job.__name__, data_dir)
    assert sum(sizes) == 3001 and max(sizes) < 2 * ROWS_PER_TASK


@pytest.mark.parametrize("job", STATE_PATHS)
def test_far_fewer_readings_are_broadcast_than_single_ids(
    spark, data_dir, output_dir, monkeypatch, job
):
    broadcast, sizes = F.broadcast, []

    def broadcast_and_measure(rows):
        if "popularity_type" in rows.columns:
            sizes.append(rows.count())
        return broadcast(rows)

    monkeypatch.setattr(lookups, "MAX_BROADCAST_IDS", 1000)
    monkeypatch.setattr(F, "broadcast", broadcast_and_measure)
    write_tables(data_dir, popularity_history=make_two_day_readings(range(100)))
    add_file(data_dir, "popularity_history", make_two_day_readings(range(50, 300)))
    add_file(data_dir, "popularity_history", make_two_day_readings(range(300, 310)))
    assert_matches_sql(
        job(spark, data_dir, output_dir, files_per_batch=1), job.__name__, data_dir
    )
    assert set(sizes) == {20}


@pytest.mark.parametrize("job", STATE_PATHS)
def test_large_batches_with_a_flood_of_copies(
    spark, data_dir, output_dir, monkeypatch, job
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_IDS", 0)
    tables = make_edge_case_tables(seed=7)
    rows = tables["popularity_history"]
    rows = [
        *rows,
        *[make_reading(1, 0.0), make_reading(1, -0.0)]
        * max(len(rows) // 4, ROWS_PER_TASK),
    ]
    Random(7).shuffle(rows)
    write_tables(data_dir, **tables | {"popularity_history": rows[0::2]})
    add_file(data_dir, "popularity_history", rows[1::2])
    assert_matches_sql(
        job(spark, data_dir, output_dir, files_per_batch=1), job.__name__, data_dir
    )


def test_the_rows_of_a_hot_group_are_aggregated_where_they_are(spark):
    def count_rows_and_tasks(rows):
        by_key = rows.withColumn("task", F.spark_partition_id()).groupBy("key")
        return by_key.agg(
            F.count("*").alias("rows"), F.count_distinct("task").alias("tasks")
        )

    rows = spark.range(0, 2000, numPartitions=5).selectExpr(
        "nullif(id % 2 * id, 0) AS key"
    )
    counts = aggregate_in_bounded_tasks(rows, ["key"], count_rows_and_tasks)
    expected = {key: (1, 1) for key in range(1, 2000, 2)} | {None: (1000, 5)}
    found = counts.collect()
    assert (
        len(found) == len(expected)
        and {key: (n, tasks) for key, n, tasks in found} == expected
    )


def test_readings_meet_their_game_state_in_bounded_tasks(spark, monkeypatch):
    join, sizes = versions.as_of_join, []

    def join_and_measure(*args, **options):
        joined = join(*args, **options)
        sizes.extend(joined.rdd.glom().map(len).collect())
        return joined

    monkeypatch.setattr(versions, "as_of_join", join_and_measure)
    flood = [make_reading(1, 9.0)] * 1000
    popularity = table(
        spark, "popularity_history", make_two_day_readings(range(2000)) + flood
    )
    found = versions.join_game_version_as_of(
        popularity, table(spark, "games_history", [make_game(1)])
    )
    assert sum(sizes) == found.count() == 4000 and max(sizes) < 2 * ROWS_PER_TASK
    flooded = found.where("game_id = 1")
    assert rows_of(flooded, "value", "version_updated_at") == [(4.0, 1), (9.0, None)]


def test_series_are_smoothed_in_bounded_tasks(spark, monkeypatch):
    drop, sizes = scores.drop_sorted_repeats, []

    def measure_and_drop(rows, *args):
        sizes.extend(rows.rdd.glom().map(len).collect())
        return drop(rows, *args)

    monkeypatch.setattr(scores, "drop_sorted_repeats", measure_and_drop)
    flood = [
        make_reading(1, 1000.0 * (second % 2), calculated_at=second)
        for second in range(3000)
    ]
    means = compute_trailing_means(
        table(spark, "popularity_history", make_two_day_readings(range(2000)) + flood),
        3,
    )
    assert sum(sizes) == means.count() == 4000 and max(sizes) < 2 * ROWS_PER_TASK
    flooded = means.where("game_id = 1")
    assert rows_of(flooded, "score", "trailing_mean") == [
        (4.0, 502.0),
        (1000.0, 1000.0),
    ]
