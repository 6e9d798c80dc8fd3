"""Streams end with the batch result, whatever the order of arrival and wherever they stop."""

from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from playshelf.sources.stored import StoredTable
from playshelf.streaming import arrivals, daily
from playshelf.streaming.arrivals import PageLander, stream_page_landing
from playshelf.streaming.batches import batch_marker, was_applied
from playshelf.streaming.bursts import stream_landing_bursts
from playshelf.streaming.current import stream_games_current, stream_popularity_peaks
from playshelf.streaming.daily import (
    stream_genre_popularity,
    stream_popularity_daily,
    stream_score_spikes,
)
from tests.building import (
    SECONDS_PER_DAY,
    add_file,
    make_game,
    make_listing_entry,
    page,
    make_reading,
    write_tables,
)
from tests.comparing import assert_matches_sql, rows_of
from tests.odd_catalogue import make_edge_case_tables
from tests.running import Stopped, run_checks_concurrently

STREAMED_TABLES = {
    stream_page_landing: "api_pages",
    stream_popularity_daily: "popularity_history",
    stream_genre_popularity: "popularity_history",
    stream_score_spikes: "popularity_history",
    stream_games_current: "games_history",
    stream_popularity_peaks: "popularity_history",
    stream_landing_bursts: "landed_files",
}


def list_parquet_files(output_dir: str) -> set[Path]:
    return set(Path(output_dir).rglob("*.parquet"))


@pytest.fixture(scope="module")
def interrupted(request, spark, tmp_path_factory):
    """Feed a job four files, one dated a year back, and stop it after each table it changes."""
    folder = tmp_path_factory.mktemp("streams")
    stops: dict[str, set[str]] = {}
    commit = StoredTable._commit

    def commit_and_stop(table, *arguments):
        commit(table, *arguments)
        stopped_at = stops.get(table.path.partition("/streams/")[0])
        if stopped_at is not None and table.path not in stopped_at:
            stopped_at.add(table.path)
            raise Stopped(table.path)

    def run(job):
        data_dir, output_dir = (
            str(folder / job.__name__ / name) for name in ("data", "output")
        )
        name = STREAMED_TABLES[job]
        tables = make_edge_case_tables(seed=7)
        rows = Random(7).sample(tables[name], len(tables[name]))
        job(spark, write_tables(data_dir, **tables | {name: rows[0::4]}), output_dir)
        for first in (1, 2, 3):
            add_file(data_dir, name, rows[first::4], days_old=365 if first == 3 else 0)
        stops[output_dir], result = set(), None
        while result is None:
            before = len(stops[output_dir])
            try:
                result = job(spark, data_dir, output_dir, files_per_batch=1)
            except StreamingQueryException:
                if len(stops[output_dir]) == before:
                    raise
        assert stops[output_dir]
        assert_matches_sql(result, job.__name__, data_dir)

        # A batch of nothing but copies writes no row. Only bursts count a repeated one again.
        before = list_parquet_files(output_dir)
        if job is not stream_landing_bursts:
            add_file(data_dir, name, rows[::3])
        job(spark, data_dir, output_dir)
        assert list_parquet_files(output_dir) == before
        return result, output_dir

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_commit", commit_and_stop)
        yield from run_checks_concurrently(request, run)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_an_interrupted_stream_ends_with_the_result_of_its_sql(interrupted, job):
    interrupted(job=job)


@pytest.mark.parametrize("job", [stream_page_landing])
def test_the_landed_records_are_those_of_the_kept_pages(spark, interrupted, job):
    kept, output_dir = interrupted(job=job)
    lander = PageLander(spark, f"{output_dir}/streams/page_landing")
    for resource in ("games", "popularity_primitives", "../Other Things"):
        expected = kept.where((kept.resource == resource) & (kept.records > 0))
        landed = lander.records(resource).read().groupBy("page_id").count()
        assert rows_of(landed) == rows_of(expected, "page_id", "records")
    set_aside = rows_of(lander.set_aside.read(), "page_id", "position")
    assert set_aside and len(set_aside) == len(set(set_aside))


def test_an_earlier_reply_that_comes_late_displaces_the_records(
    spark, data_dir, output_dir
):
    add_file(
        data_dir, "api_pages", [page(5, 0, [{"id": 50}]), page(6, 500, [{"id": 60}])]
    )
    add_file(
        data_dir,
        "api_pages",
        [page(1, 0, [], http_status=503), page(2, 0, [{"id": 20}])],
    )
    kept = stream_page_landing(spark, data_dir, output_dir, files_per_batch=1)
    lander = PageLander(spark, f"{output_dir}/streams/page_landing")
    assert rows_of(kept, "page_id") == [(2,), (6,)]
    assert rows_of(lander.records("games").read(), "id") == [(20,), (60,)]
    assert rows_of(lander.set_aside.read(), "page_id", "reason") == [(1, "http_503")]


def test_a_late_reading_withdraws_an_alert_and_leaves_other_days_alone(
    spark, data_dir, output_dir
):
    def arrive(values):
        rows = [
            make_reading(1, value, calculated_at=day * SECONDS_PER_DAY)
            for day, value in values.items()
        ]
        add_file(data_dir, "popularity_history", rows)
        return stream_score_spikes(spark, data_dir, output_dir)

    first = arrive({0: 1.0, 1: 4.0, 9: 1.0, 10: 5.0, 12: 99.0})
    assert rows_of(first, "score_date") == [(date(1970, 1, 2),), (date(1970, 1, 11),)]
    second = arrive({0: 2.0})
    assert rows_of(second, "score_date") == [(date(1970, 1, 11),)]
    assert set(second.inputFiles()) < set(first.inputFiles())


def test_many_small_batches_do_not_pile_up_folders(
    spark, data_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(daily, "MAX_APPENDS_PER_DAY", 2)
    for value in (1.0, 2.0, 4.0):
        add_file(
            data_dir,
            "popularity_history",
            [make_reading(1, 1.0), make_reading(1, value)],
        )
    totals = stream_popularity_daily(spark, data_dir, output_dir, files_per_batch=1)
    assert rows_of(totals, "readings", "games", "value_sum") == [(3, 1, 7.0)]
    assert (
        len(
            StoredTable(
                spark, f"{output_dir}/streams/popularity_daily/readings"
            ).folders()
        )
        == 1
    )


def test_a_few_changed_games_write_only_themselves(spark, data_dir, output_dir):
    add_file(data_dir, "games_history", [make_game(id * 1000) for id in range(1000)])
    stream_games_current(spark, data_dir, output_dir)
    before = list_parquet_files(output_dir)
    half_newer = [make_game(id * 5000, updated_at=id % 2 * 2) for id in range(200)]
    add_file(data_dir, "games_history", half_newer)
    assert (
        stream_games_current(spark, data_dir, output_dir)
        .where("updated_at = 2")
        .count()
        == 100
    )
    assert (
        spark.read.parquet(*map(str, list_parquet_files(output_dir) - before)).count()
        == 100
    )


def test_the_folders_of_old_page_batches_are_merged(
    spark, data_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(arrivals, "FOLDERS_PER_MERGE", 2)
    replies = [page(10 + n, 500 * n, [{"id": n}, None]) for n in range(4)]
    for reply in [*replies[:3], page(1, 500, [{"id": 11}]), replies[3]]:
        add_file(data_dir, "api_pages", [reply])
    stream_page_landing(spark, data_dir, output_dir, files_per_batch=1)
    lander = PageLander(spark, f"{output_dir}/streams/page_landing")
    assert rows_of(lander.records("games").read(), "id") == [(0,), (2,), (3,), (11,)]
    assert (
        lander.records("games").partitions()
        == lander.set_aside.partitions()
        == ["0", "4"]
    )
    assert lander.set_aside.read().count() == 4


def test_a_late_file_unites_two_bursts(spark, data_dir, output_dir):
    def arrive(*minutes):
        add_file(
            data_dir,
            "landed_files",
            [make_listing_entry(f"landing/games/{m}", m) for m in minutes],
        )
        return rows_of(stream_landing_bursts(spark, data_dir, output_dir), "files")

    assert arrive(0, 30, 45.01) == [(1,), (1,), (1,)]
    assert arrive(15) == [(1,), (3,)]


def test_a_table_that_is_ahead_of_its_stream_is_not_touched(spark, output_dir):
    table = StoredTable(spark, output_dir)
    table.replace(spark.range(1), batch_marker(3))
    assert was_applied(table, 3) and not was_applied(table, 4)
    with pytest.raises(RuntimeError, match="checkpoint"):
        was_applied(table, 0)
