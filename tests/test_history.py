"""Tests for the tables written by history jobs, including failure recovery and idempotency."""

from pathlib import Path

import pytest

from playshelf.plans.history import archives
from playshelf.plans.history.archives import (
    backfill_scores,
    popularity_history_compaction,
)
from playshelf.plans.history.fields import games_field_addition, profile_columns
from playshelf.plans.history.loads import monitor_volume
from playshelf.plans.history.refresh import dashboard_incremental_refresh
from playshelf.plans.history.upserts import (
    games_upsert,
    merged_table,
    popularity_upsert,
)
from playshelf.plans.history.versions import build_validity_periods
from playshelf.plans.warehouse.models import games_dashboard
from playshelf.sources.keyed import KeyedTable
from playshelf.sources.partitioned import BY_LOAD, PartitionedTable
from playshelf.sources.stored import StoredTable
from tests.building import (
    SECONDS_PER_DAY,
    add_file,
    create_df,
    make_game,
    make_reading,
    table,
    write_tables,
)
from tests.comparing import rows_of
from tests.running import Stopped, stopping_after_write


def test_upsert_recovers_from_failure_and_is_idempotent(spark, data_dir, output_dir):
    write_tables(
        data_dir,
        games_history=[make_game(id, updated_at=5, hypes=1) for id in (1, 2, 3, 4)],
    )
    games_upsert(spark, data_dir, output_dir)
    target_table = merged_table(spark, output_dir, "games")
    rows_before = rows_of(target_table.read())

    versions = {1: 6, 2: 5, 3: 4, 5: 1}
    add_file(
        data_dir,
        "games",
        [make_game(id, updated_at=t, summary="s") for id, t in versions.items()],
    )
    with pytest.raises(Stopped), stopping_after_write("merged/games"):
        games_upsert(spark, data_dir, output_dir)
    assert rows_of(target_table.read()) == rows_before

    merged = games_upsert(spark, data_dir, output_dir)
    assert rows_of(merged, "id", "action", "hypes", "summary") == [
        (1, "updated", None, "s"),
        (2, "unchanged", 1, None),
        (3, "stale", 1, None),
        (4, "absent", 1, None),
        (5, "inserted", None, "s"),
    ]
    assert rows_of(target_table.read(["inserted", "updated"]), "id") == [(1,), (5,)]
    games_upsert(spark, data_dir, output_dir)
    assert rows_of(target_table.read()) == rows_of(merged.drop("action"))


def test_late_or_undated_reading_does_not_overwrite_newer_reading(spark, data_dir):
    def make_reading_at(timestamp, game_id, value):
        return make_reading(game_id, value, calculated_at=timestamp)

    existing = [
        make_reading_at(5, 1, 1.0),
        make_reading_at(0, 2, 1.0),
        make_reading_at(None, 3, 9.0),
    ]
    incoming = [
        make_reading_at(4, 1, 9.0),
        make_reading_at(None, 2, 9.0),
        make_reading_at(0, 3, 2.0),
    ]
    write_tables(data_dir, popularity_history=existing, popularity_primitives=incoming)
    merged = rows_of(popularity_upsert(spark, data_dir), "game_id", "value", "action")
    assert merged == [(1, 1.0, "kept"), (2, 1.0, "kept"), (3, 2.0, "updated")]


def test_incremental_refresh_matches_rebuild_and_skips_unchanged_games(
    spark, data_dir, output_dir
):
    write_tables(
        data_dir,
        games_history=[make_game(id, load_id="100.1") for id in (1, 2, 3, 4)],
        games=[
            make_game(1),
            make_game(2),
            make_game(2, updated_at=2, hypes=1),
            make_game(3),
            make_game(5),
        ],
        popularity_primitives=[make_reading(3, 0.5)],
    )
    assert rows_of(dashboard_incremental_refresh(spark, data_dir, output_dir)) == [
        (1, "kept", 1, 1, False),
        (2, "replaced", 1, 2, False),
        (3, "replaced", 1, 1, True),
        (4, "deleted", 1, 0, None),
        (5, "inserted", 0, 1, None),
    ]
    rerun_result = dashboard_incremental_refresh(spark, data_dir, output_dir)
    assert rows_of(rerun_result, "action") == [("kept",)] * 4
    stored = KeyedTable(spark, f"{output_dir}/merged/games_dashboard", ["id"]).read()
    rebuilt = games_dashboard(spark, data_dir)
    assert rows_of(stored.drop("load_timestamp")) == rows_of(
        rebuilt.drop("load_timestamp")
    )
    assert rows_of(stored.where("year(load_timestamp) = 1970"), "id") == [(1,)]


def test_backfill_resumes_after_failure_and_rebuilds_selected_loads(spark, output_dir):
    def make_history(value):
        rows = [make_reading(1, value, load_id=load) for load in ("1.1", "2.1", "3.1")]
        return table(spark, "popularity_history", rows)

    def collect_scores(result):
        return [score for _, score in rows_of(result, "load_id", "site_visits_score")]

    target_table = PartitionedTable(spark, output_dir, BY_LOAD)
    backfill_scores(target_table, make_history(1.0).where("load_id = '1.1'"))
    with pytest.raises(Stopped), stopping_after_write(output_dir):
        backfill_scores(target_table, make_history(9.0), loads_per_step=1)
    assert (target_table.partitions(), target_table.finished()) == (
        ["1.1", "2.1"],
        ["1.1"],
    )
    assert collect_scores(backfill_scores(target_table, make_history(2.0))) == [
        1.0,
        2.0,
        2.0,
    ]
    assert collect_scores(
        backfill_scores(target_table, make_history(3.0), rebuild=["2.1"])
    ) == [1.0, 3.0, 2.0]


def test_archive_is_not_published_on_row_count_mismatch(
    spark, data_dir, output_dir, monkeypatch
):
    undated = make_reading(None, None, calculated_at=None)
    dated = make_reading(1, 1.0, calculated_at=SECONDS_PER_DAY)
    write_tables(data_dir, popularity_history=[undated, undated, dated])
    for _ in range(2):
        popularity_history_compaction(spark, data_dir, output_dir)

    original_compact = archives.compact_readings
    monkeypatch.setattr(
        archives, "compact_readings", lambda history: original_compact(history.dropna())
    )
    with pytest.raises(ValueError, match="accounts for 1 rows, the history has 3"):
        popularity_history_compaction(spark, data_dir, output_dir)
    archive = StoredTable(spark, f"{output_dir}/history/popularity_archive")
    assert archive.partitions() == ["", "1970-01-02"]
    assert rows_of(archive.read(), "game_id", "copies") == [(None, 2), (1, 1)]


def test_adding_load_does_not_rewrite_earlier_loads(spark, data_dir, output_dir):
    def list_earlier_files():
        return sorted(Path(output_dir).glob("history/game_loads/earlier/*/*.parquet"))

    write_tables(
        data_dir,
        games_history=[make_game(1, load_id="1.1")],
        games=[make_game(1, summary="")],
    )
    games_field_addition(spark, data_dir, output_dir)
    files_before = list_earlier_files()
    summary = games_field_addition(spark, data_dir, output_dir).where("added")
    assert rows_of(summary, "column_name", "row_count", "filled_rows") == [
        ("summary", 1, 0),
        ("summary", 1, 1),
    ]
    assert list_earlier_files() == files_before
    assert "summary" not in spark.read.parquet(*map(str, files_before)).columns


def test_only_new_and_changed_history_loads_are_written(spark, tmp_path, output_dir):
    def run_nightly_load(current_load_id: str, row_counts: dict[str, int]):
        history = [
            make_game(id, load_id=load)
            for load, count in row_counts.items()
            for id in range(count)
        ]
        games = [make_game(0, load_id=current_load_id, summary="New")]
        input_dir = write_tables(
            tmp_path / current_load_id, games_history=history, games=games
        )
        profile = games_field_addition(spark, input_dir, output_dir).where("added")
        return rows_of(profile, "load_id", "row_count", "filled_rows")

    run_nightly_load("2", {"0": 1, "1": 1})
    unchanged_files = [
        path
        for path in Path(output_dir).rglob("*.parquet")
        if "load=0" not in path.parts
    ]
    loads = run_nightly_load("4", {"0": 2, "1": 1, "2": 1, "3": 1})
    assert loads == [("0", 2, 0), ("1", 1, 0), ("2", 1, 1), ("3", 1, 0), ("4", 1, 1)]
    assert len(unchanged_files) == 2 and all(path.exists() for path in unchanged_files)


def test_profile_handles_hundreds_of_loads(spark):
    rows = [
        (f"{load:03}", value % 5)
        for load in range(200)
        for value in range(load % 8 + 1)
    ]
    profile = profile_columns(
        create_df(spark, rows, "load_id string, value bigint"), ["value"]
    )
    expected = [(f"{load:03}", min(load % 8 + 1, 5)) for load in range(200)]
    assert rows_of(profile, "load_id", "distinct_values") == expected


def test_profile_handles_nulls_duplicates_and_empty_values_across_types(spark):
    rows = [
        ("1", 2**53, 0.0, "", [], None),
        ("1", 2**53, 0.0, "", [], None),
        ("1", 2**53 + 1, -0.0, "null", [None], None),
        ("1", None, float("nan"), None, None, None),
        ("2", None, None, None, None, True),
    ]
    ddl = "load_id string, id bigint, rating double, name string, tags array<int>, free boolean"
    profile = profile_columns(
        create_df(spark, rows, ddl), ["id", "rating", "name", "tags"]
    )
    assert rows_of(profile) == [
        ("1", "free", 4, 0, 0, True),
        ("1", "id", 4, 3, 2, False),
        ("1", "name", 4, 3, 2, False),
        ("1", "rating", 4, 4, 2, False),
        ("1", "tags", 4, 3, 2, False),
        ("2", "free", 1, 1, 1, True),
        *[("2", name, 1, 0, 0, False) for name in ("id", "name", "rating", "tags")],
    ]
    assert rows_of(profile_columns(create_df(spark, [], ddl), ["id"])) == []


@pytest.mark.parametrize("unnamed", [None, "", "__HIVE_DEFAULT_PARTITION__"])
def test_profile_handles_special_partition_values(run, unnamed):
    # These malformed load IDs are synthetic.
    malformed_ids = [unnamed, " 1 ", "01.10", "a/b=c%41+é"]
    history = [make_game(1, load_id=load_id) for load_id in malformed_ids]
    games = [make_game(1, load_id="2.1"), make_game(1, load_id="manual-fix")]
    profile = run("games_field_addition", games_history=history, games=games)
    counts = {row.load_id: row[2:5] for row in profile if row.column_name == "id"}
    assert counts == {
        id: (1, 1, 0 if id is None else 1)
        for id in [*malformed_ids, "2.1", "manual-fix"]
    }


def test_id_missing_from_previous_load_counts_as_new(spark):
    loads = {"1": [1, 2, 3, 4, 1000], "2": [1, 2, 3, 4, 4], "3": [1, 2, 1000]}
    rows = [("games", load, id) for load, ids in loads.items() for id in ids]
    volume = monitor_volume(
        create_df(spark, rows, "table_name string, load_id string, id bigint")
    )
    assert rows_of(volume.drop("table_name")) == [
        ("1", 5, 5, 5, 0, False),
        ("2", 5, 4, 0, 1, False),
        ("3", 3, 3, 1, 2, True),
    ]


def test_reverted_title_starts_new_validity_period(spark):
    names = ["A", "A", None, None, "A"]
    versions = [
        make_game(1, updated_at=timestamp, name=name)
        for timestamp, name in enumerate(names)
    ]
    periods = build_validity_periods(table(spark, "games_history", versions))
    assert rows_of(periods, "period_number", "valid_from", "valid_to", "name") == [
        (1, 0, 2, "A"),
        (2, 2, 4, None),
        (3, 4, None, "A"),
    ]


@pytest.mark.parametrize("hot", [[], [1], [1, 2, 3]])
def test_as_of_join_handles_duplicate_and_incomplete_rows(run, monkeypatch, hot):
    monkeypatch.setattr(
        "playshelf.plans.history.versions.find_hot_keys", lambda rows, key: hot
    )
    history = [
        make_game(1, updated_at=10, hypes=1),
        make_game(2, updated_at=None, hypes=2),
        make_game(None, hypes=3),
    ]
    required_columns = [
        "game_id",
        "external_popularity_source",
        "popularity_type",
        "value",
    ]
    readings = [
        *[make_reading(1, value, calculated_at=10) for value in (-2.0, -1.0, -3.0)],
        make_reading(1, 4.0, calculated_at=10, popularity_type=-1),
        make_reading(1, 5.0, calculated_at=10, external_popularity_source=-1),
        make_reading(1, 6.0, calculated_at=-1),
        make_reading(1, 7.0, calculated_at=SECONDS_PER_DAY),
        make_reading(2, 8.0),
        make_reading(3, 9.0),
        *[
            make_reading(1, 99.0) | {name: None}
            for name in [*required_columns, "calculated_at"]
        ],
    ]
    result = run(
        "scores_with_game_state",
        games_history=2 * history,
        popularity_history=2 * readings,
    )
    assert sorted((row.value, row.version_updated_at, row.hypes) for row in result) == [
        (-1.0, 10, 1),
        (4.0, 10, 1),
        (5.0, 10, 1),
        (6.0, None, None),
        (7.0, 10, 1),
        (8.0, None, 2),
        (9.0, None, None),
    ]
