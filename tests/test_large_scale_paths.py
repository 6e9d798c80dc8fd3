"""Test that the code paths used only for large inputs produce the same results.

Size thresholds are minimized so that keys count as hot and no lookup is inlined or broadcast.
"""

import pytest

from playshelf.jobs import JOBS
from playshelf.operators import (
    floods,
    hierarchy,
    hot_keys,
    lookups,
    small_inputs,
    spread,
)
from playshelf.plans.serving import paging
from tests.building import write_tables
from tests.comparing import assert_matches_sql
from tests.odd_catalogue import make_edge_case_tables
from tests.running import run_checks_concurrently

JOBS_WITH_A_SIZE_CHECK = [
    "family_rollup",
    "game_family_roots",
    "popularity_movers",
    "popularity_trailing_average",
    "duplicate_entry_groups",
    "dashboard_incremental_refresh",
    "land_games",
    "page_sequence_audit",
    "games_dashboard",
    "games_version_history",
    "release_date_slips",
    "scores_with_game_state",
    "repeated_game_ids",
    "genre_platform_matrix",
    "platform_bundles",
    "related_games",
    "broken_references_report",
    "popularity_history_compaction",
    "popular_games_view",
    "store_relative_popularity",
]


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    catalogue = write_tables(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=8)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 20)

    def check_job(name):
        assert_matches_sql(JOBS[name](session, catalogue), name, catalogue)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(hot_keys, "MIN_HOT_ROWS", 0)
        patch.setattr(floods, "_ONE_IN", 2)
        patch.setattr(lookups, "MAX_INLINED_ROWS", 0)
        patch.setattr(lookups, "MAX_BROADCAST_IDS", 0)
        patch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
        patch.setattr(spread, "ROWS_PER_SALT", 1)
        patch.setattr(paging, "DEEPEST_TOP_K", 0)
        patch.setattr(hierarchy, "_LOOP_STRETCH", 1)
        yield from run_checks_concurrently(request, check_job)


def test_single_file_is_repartitioned_only_when_small(
    spark, sample_tables, monkeypatch
):
    monkeypatch.setattr(small_inputs, "LEAST_TASK_BYTES", 1)
    catalogue = str(sample_tables / "sf0.001")
    pages = spark.read.parquet(f"{catalogue}/api_pages.parquet")
    assert small_inputs.repartition_if_small(pages) is not pages
    assert_matches_sql(
        JOBS["land_api_pages"](spark, catalogue), "land_api_pages", catalogue
    )
    monkeypatch.setattr(small_inputs, "ROW_GROUP_BYTES", 1)
    assert small_inputs.repartition_if_small(pages) is pages
