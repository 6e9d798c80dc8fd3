"""Tests for warehouse source tables, models, data quality checks, and catalog metadata."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from playshelf.metrics import PLAYED, WISHLISTS
from playshelf.operators import hot_keys
from playshelf.plans.warehouse.checks import check_results_table, model_checks
from playshelf.plans.warehouse.dictionary import warehouse_catalog
from playshelf.plans.warehouse.facets import build_name_lists
from playshelf.plans.warehouse.models import (
    DASHBOARD_MODEL,
    MODELS,
    define_dashboard,
    games_dashboard,
    read_sources,
    warehouse_build,
)
from playshelf.plans.warehouse.source_tables import (
    source_games_load,
    source_load,
    source_load_from_store,
)
from playshelf.schemas import GAMES
from playshelf.sources.inputs import source_table
from tests.building import (
    LOAD_ID,
    add_file,
    make_game,
    make_lookup_rows,
    make_listing_entry,
    make_reading,
    table,
    write_tables,
)
from tests.comparing import rows_of
from tests.running import Stopped, stopping_after_write

DUPLICATED_GAME = make_game(
    1, genres="[2,1,9]", cover='{"image_id":"a1"}', first_release_date=-1, game_type=5
)


@pytest.fixture
def catalogue(data_dir):
    return write_tables(
        data_dir,
        games=[
            DUPLICATED_GAME,
            DUPLICATED_GAME,
            make_game(2, name=None),
            make_game(2, updated_at=2, game_status=9),
        ],
        popularity_primitives=[
            *(
                make_reading(1, -2.0),
                make_reading(1, -1.0),
                make_reading(1, 0.5, WISHLISTS),
                make_reading(None, 1.0),
            ),
            make_reading(1, 9.0, PLAYED, external_popularity_source=WISHLISTS.source),
        ],
        genres=make_lookup_rows({1: "Racing", 2: "Arcade"}),
        game_statuses=make_lookup_rows({0: "Released"}, "status"),
        landed_files=[
            make_listing_entry(f"landing/{name}/{LOAD_ID}.a.parquet")
            for name in ("games", "genres")
        ],
    )


def test_dashboard_removes_exact_duplicates_and_keeps_distinct_versions(
    spark, catalogue
):
    rows = games_dashboard(spark, catalogue).orderBy("id", "name").collect()
    assert [(row.id, row.game_status_name) for row in rows[1:]] == [
        (2, "Released"),
        (2, None),
    ]
    assert {
        column: value for column, value in rows[0].asDict().items() if value is not None
    } == {
        "id": 1,
        "name": "Game 1",
        "first_release_date": date(1969, 12, 31),
        "load_timestamp": datetime(2025, 4, 14, 4),
        "cover_url": "https://images.example.test/cover_big/a1.jpg",
        "game_type_id": 5,
        "game_status_id": 0,
        "game_status_name": "Released",
        "genre_names": "Arcade, Arcade, Racing, Racing",
        "store_most_wishlisted_upcoming_score": 0.5,
        "site_visits_score": -1.0,
    }


def test_name_lists_include_every_duplicate_of_hot_key(spark):
    games_df = spark.range(500_000).selectExpr(
        "1L AS id", "'[1]' AS genres", "'[]' AS platforms"
    )
    lookup_df = table(spark, "genres", make_lookup_rows({1: "A"}))
    expected = (1, ", ".join("A" * 500_000), 500_000, None, 0)
    assert rows_of(build_name_lists(games_df, lookup_df, lookup_df, hot_ids=[1])) == [
        expected
    ]


def test_hot_key_versions_are_spread_across_partitions(spark, data_dir, monkeypatch):
    monkeypatch.setattr(hot_keys, "MIN_HOT_ROWS", 0)
    games = [
        make_game(1, hypes=count, genres=f"[1,{count}]") for count in range(2, 42)
    ] + [make_game(2)]
    tables = {
        "genres": make_lookup_rows({1: "A", 2: "B"}),
        "popularity_primitives": [make_reading(1, 0.5)],
    }
    dashboard_df = define_dashboard(
        read_sources(spark, write_tables(data_dir, games=games, **tables))
    )
    partition_id = spark_partition_id()
    rows = rows_of(
        dashboard_df, "id", "hypes", "genre_names", "site_visits_score", partition_id
    )
    expected = [(1, count, "A, " * 40 + "B", 0.5) for count in range(2, 42)]
    assert [row[:-1] for row in rows] == [*expected, (2, None, None, None)]
    assert len({partition_id for *_, partition_id in rows[:-1]}) > 1


def test_all_check_results_are_written_when_some_checks_fail(
    spark, catalogue, output_dir
):
    model_checks(spark, catalogue, output_dir)
    results_df = check_results_table(spark, output_dir).read()
    assert results_df.count() == 7
    assert rows_of(results_df.where("NOT passed").drop("passed")) == [
        ("games_dashboard", "id", "unique", 1),
        ("games_dashboard", "name", "not_null", 1),
        ("site_popularity_model", "game_id", "not_null", 1),
    ]


def test_failed_model_preserves_its_table_and_blocks_dashboard_build(
    spark, catalogue, output_dir
):
    def get_row_counts():
        return [model.table(spark, output_dir).read().count() for model in MODELS]

    warehouse_build(spark, catalogue, output_dir)
    assert get_row_counts() == [2, 1, 3]
    add_file(catalogue, "games", [make_game(3)])
    add_file(
        catalogue,
        "popularity_primitives",
        [make_reading(3, 1.0), make_reading(3, 1.0, WISHLISTS)],
    )
    with pytest.raises(Stopped), stopping_after_write("site_popularity_model"):
        warehouse_build(spark, catalogue, output_dir)
    assert get_row_counts() == [2, 2, 3]
    warehouse_build(spark, catalogue, output_dir)
    assert get_row_counts() == [3, 2, 4]


def test_models_are_registered_in_catalog_with_descriptions(
    spark, catalogue, output_dir
):
    entries_df = warehouse_catalog(spark, catalogue, output_dir, database="described")
    expected = []
    for model in MODELS:
        assert (
            spark.catalog.getTable(f"described.{model.name}").description
            == model.description
        )
        model_df = model.table(spark, output_dir).read()
        rows = model_df.collect()
        for column, data_type in model_df.dtypes:
            null_count = sum(row[column] is None for row in rows)
            counts = (len(rows) - null_count, null_count)
            expected.append(
                (model.name, column, data_type, model.columns[column], *counts)
            )
    assert rows_of(entries_df) == sorted(expected)
    assert spark.table(f"described.{DASHBOARD_MODEL.name}").count() == 3


def test_catalog_dry_run_does_not_replace_registered_tables(
    spark, catalogue, tmp_path, output_dir
):
    warehouse_catalog(spark, catalogue, output_dir)
    warehouse_catalog(spark, write_tables(tmp_path / "other"))
    assert spark.table("playshelf.games_dashboard").count() == 3


def test_games_source_load_adds_columns_and_parses_cover_struct(
    spark, catalogue, output_dir
):
    games_table = source_table(spark, output_dir, "games")
    games_table.replace(table(spark, "games_history", [make_game(9)]))
    source_games_load(spark, catalogue, output_dir)
    assert games_table.read().columns == GAMES.names
    assert (
        rows_of(games_table.read().where("id != 2"), "id", "cover")
        == [(1, (None, "a1", None))] * 2
    )


def test_failed_and_missing_tables_are_unchanged_while_others_load(
    spark, catalogue, output_dir
):
    for table_name in ("genres", "platforms"):
        source_table(spark, output_dir, table_name).replace(
            table(spark, table_name, make_lookup_rows({7: "Old"}))
        )
    with stopping_after_write("source/genres"):
        report_df = source_load(spark, catalogue, output_dir)
    outcomes = {
        row.table_name: (row.status, row.row_count) for row in report_df.collect()
    }
    assert len(outcomes) == 8
    assert outcomes["games"] == ("loaded", 4)
    assert (outcomes["genres"], outcomes["platforms"]) == (
        ("failed", None),
        ("missing", None),
    )
    for table_name in ("genres", "platforms"):
        assert rows_of(source_table(spark, output_dir, table_name).read(), "name") == [
            ("Old",)
        ]


def test_load_from_store_reads_all_files_of_latest_load(spark, data_dir, output_dir):
    landing_dir = Path(data_dir, "landing", "genres")
    landing_dir.mkdir(parents=True)
    files = {
        "1.5.a": {"id": [1]},
        "2.5.a": {"id": [2]},
        "2.5.b": {"id": [3], "slug": ["new"]},
    }
    for file_stem, columns in files.items():
        pq.write_table(pa.table(columns), landing_dir / f"{file_stem}.parquet")
    report_df = source_load_from_store(spark, data_dir, output_dir).where(
        "status != 'missing'"
    )
    assert rows_of(report_df, "table_name", "status", "load_id") == [
        ("genres", "loaded", "2.5")
    ]
    assert rows_of(source_table(spark, output_dir, "genres").read()) == [
        (2, None),
        (3, "new"),
    ]
