"""Test two consecutive nightly runs, with failures in the second, and their downstream jobs."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from playshelf.plans.history.loads import games_load_diff
from playshelf.plans.landing.land import landing_log
from playshelf.plans.quality.freshness import source_freshness
from playshelf.plans.reports.releases import type_status_rollup
from playshelf.plans.serving.extract import headline_stats
from playshelf.plans.warehouse.checks import check_results_table, model_check_failures
from playshelf.plans.warehouse.models import DASHBOARD_MODEL
from playshelf.plans.warehouse.nightly import nightly_run
from playshelf.schemas import RESOURCES
from playshelf.sources.inputs import landing_table, read_table
from playshelf.streaming.current import stream_games_current
from tests.building import add_file, make_game, make_lookup_rows, page, write_tables
from tests.comparing import rows_of
from tests.running import Stopped, stopping_after_write

FIRST_NIGHT_PAGES = [
    page(1, 0, [{"id": 1, "name": "One", "updated_at": 1}], load_id="100.1"),
    page(
        2,
        0,
        [{"id": 5, "name": "Racing"}],
        load_id="100.1",
        crawl_id=2,
        resource="genres",
    ),
]
SECOND_GAME = {"id": 2, "name": "Two", "updated_at": 2, "genres": [5], "min_age": 7}
SECOND_NIGHT_PAGES = [
    page(1, 0, [SECOND_GAME], load_id="86599.1"),
    page(2, 0, [], load_id="86599.1", crawl_id=2, resource="genres"),
]
INPUT_TABLES = {
    "games": [make_game(9)],
    "game_statuses": make_lookup_rows({0: "Released"}, "status"),
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Return the output directory after both nightly runs."""
    base_dir = tmp_path_factory.mktemp("nights")
    root = str(base_dir / "warehouse")
    nightly_run(
        spark,
        write_tables(base_dir / "first", api_pages=FIRST_NIGHT_PAGES, **INPUT_TABLES),
        root,
    )

    second_input_dir = str(base_dir / "second")
    add_file(second_input_dir, "api_pages", SECOND_NIGHT_PAGES)
    with pytest.raises(Stopped), stopping_after_write("landing/games"):
        nightly_run(spark, second_input_dir, root)
    with pytest.raises(ExceptionGroup, match="games"), stopping_after_write(
        "source/games"
    ):
        nightly_run(spark, second_input_dir, root)
    assert rows_of(DASHBOARD_MODEL.table(spark, root).read(), "id") == [(1,)]

    # Landing has already completed, so the final retry must not rewrite the landing table.
    with stopping_after_write("landing/games"):
        nightly_run(spark, second_input_dir, root, database="nightly")
    return root


def test_each_load_is_landed_once(spark, warehouse):
    landed_df = landing_table(spark, warehouse, "games").read()
    assert rows_of(landed_df, "id", "load_id") == [(1, "100.1"), (2, "86599.1")]


def test_resource_without_new_records_retains_existing_rows(spark, warehouse):
    dashboard_df = spark.table("nightly.games_dashboard")
    actual = rows_of(dashboard_df, "id", "genre_names", "game_status_name")
    assert actual == [(2, "Racing", "Released")]


def test_sources_and_check_results_are_published(spark, warehouse):
    assert all(spark.catalog.tableExists(f"nightly.{name}") for name in RESOURCES)
    assert (
        rows_of(check_results_table(spark, warehouse).read(), "passed") == [(True,)] * 7
    )


def test_new_field_is_added_to_source_table_schema(spark, warehouse):
    assert rows_of(spark.table("nightly.games"), "id", "min_age") == [(2, 7)]


def test_direct_parquet_read_returns_only_current_model_rows(spark, warehouse):
    model_dir = f"{warehouse}/models/games_dashboard"
    assert pq.read_table(model_dir)["id"].to_pylist() == [2]
    assert rows_of(spark.read.parquet(model_dir), "id") == [(2,)]


def test_views_are_served_from_the_published_dashboard(spark, warehouse):
    stats_df = headline_stats(spark, warehouse)
    assert rows_of(stats_df) == [("1970-01-02 00:03 UTC", 1, 0)]
    assert all("models/games_dashboard" in path for path in stats_df.inputFiles())


def test_checks_read_published_models(spark, warehouse):
    failures_df = model_check_failures(spark, warehouse)
    assert failures_df.isEmpty() and all(
        "/models/" in path for path in failures_df.inputFiles()
    )


def test_resource_without_recent_records_is_stale(spark, warehouse):
    freshness_df = source_freshness(
        spark, warehouse, today=date(1970, 1, 2), max_age_days=0
    )
    states = dict(rows_of(freshness_df, "table_name", "state"))
    assert (states["games"], states["genres"], states["platforms"]) == (
        "fresh",
        "stale",
        "unknown",
    )


def test_reports_and_streams_read_the_landed_loads(spark, warehouse):
    changes_df = games_load_diff(spark, warehouse)
    assert rows_of(changes_df, "id", "change") == [(1, "removed"), (2, "added")]
    rollup_df = type_status_rollup(spark, warehouse).where("level = 'type_status'")
    assert rows_of(rollup_df, "game_status_name", "games") == [("Released", 1)]
    assert rows_of(stream_games_current(spark, warehouse), "name") == [
        ("One",),
        ("Two",),
    ]


def test_retry_that_ends_crawl_early_retracts_landed_records(
    spark, data_dir, output_dir
):
    responses = [
        page(1, 0, None, http_status=500),
        page(2, 500, [{"id": 5}, {"id": 6}, None]),
    ]
    write_tables(data_dir, api_pages=responses, **INPUT_TABLES)
    assert rows_of(nightly_run(spark, data_dir, output_dir), "id") == [(5,), (6,)]

    add_file(data_dir, "api_pages", [page(3, 0, [])])
    assert rows_of(nightly_run(spark, data_dir, output_dir), "id") == [(9,)]
    assert rows_of(read_table(spark, output_dir, "games"), "id") == [(9,)]
    assert landing_table(spark, output_dir, "games").read().isEmpty()
    assert rows_of(
        landing_log(spark, output_dir, "load_summary").read(), "records"
    ) == [(0,)]
    rejected_pages = rows_of(
        landing_log(spark, output_dir, "set_aside").read(), "page_id", "reason"
    )
    assert rejected_pages == [(1, "http_500"), (2, "after_empty_page")]
