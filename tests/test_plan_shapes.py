"""Test the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from playshelf.jobs import JOBS


@pytest.fixture
def plans(spark, sample_tables, monkeypatch, capsys):
    """Return a function that captures the physical plans of a job's writes and result as one string."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    session.conf.set("spark.sql.debug.maxToStringFields", 1_000)
    # The sample is small enough to auto-broadcast; only the library's size checks should trigger a broadcast.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    def explain_job(name):
        JOBS[name](session, str(sample_tables / "sf0.01")).explain()
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return explain_job


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"[-+:] Exchange (.*)", plan)


def test_popularity_model_prunes_scan_and_shuffles_once(plans):
    plan = plans("site_popularity_model")
    assert "EqualTo(external_popularity_source,121)" in plan
    assert "calculated_at" not in plan and "partial_max" in plan
    assert len(find_shuffles(plan)) == 1


def test_dashboard_shuffles_games_by_id_only_and_prunes_summary_column(plans):
    plan = plans("games_dashboard")
    game_shuffles = [
        keys for keys in find_shuffles(plan) if re.search(r"\b(game_)?id#", keys)
    ]
    label_shuffles = [
        keys
        for keys in find_shuffles(plan)
        if re.search("game_(type|status)_name#", keys)
    ]
    assert (len(game_shuffles), len(label_shuffles), len(find_shuffles(plan))) == (
        3,
        2,
        5,
    )
    assert not re.search("summary|Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize("name", ["model_checks", "hosted_report_extracts"])
def test_unused_name_list_aggregations_are_pruned(plans, name):
    assert "collect_list" not in plans(name)


def test_page_query_uses_filtered_top_k_without_joins(plans):
    plan = plans("top_rated_page")
    assert "TakeOrderedAndProject(limit=40, offset=20" in plan
    assert "GreaterThanOrEqual(rating,50.0)" in plan and "Join" not in plan


def test_leaderboards_apply_group_limit_before_shuffle(plans):
    plan = plans("store_leaderboards")
    assert re.search(r"WindowGroupLimit \[popularity_type#.*, 100, Partial", plan)


def test_landing_does_not_shuffle_response_bodies(plans):
    plans_with_bodies = [
        plan for plan in plans("land_games").split("== Physical") if "body#" in plan
    ]
    assert len(plans_with_bodies) == 2
    assert all(
        "EqualTo(resource,games)" in plan and not find_shuffles(plan)
        for plan in plans_with_bodies
    )


@pytest.mark.parametrize("name", ["land_api_pages", "stream_page_landing"])
def test_resource_pages_are_selected_without_shuffle(plans, name):
    explain_output = plans(name)
    write_plans = [
        plan
        for plan in explain_output.split("== Physical")
        if "EqualTo(resource,games)" in plan
    ]
    assert write_plans and all(
        "BroadcastHashJoin" in plan and not find_shuffles(plan) for plan in write_plans
    )


def test_upsert_shuffles_each_input_once(plans):
    assert len(find_shuffles(plans("games_upsert"))) == 3


def test_readings_are_compacted_without_sorting(plans):
    assert "SortAggregate" not in plans("popularity_history_compaction")


def test_global_ranking_avoids_single_partition(plans):
    plan = plans("store_relative_popularity")
    assert "SinglePartition" not in plan
    assert (
        sum("shufflepartitionidpassthrough" in keys for keys in find_shuffles(plan))
        == 1
    )


def test_landing_scans_input_response_bodies_once(plans):
    scans = re.findall(r"FileScan parquet \[[^\]]*body#.*", plans("land_api_pages"))
    assert sum("api_pages.parquet" in scan for scan in scans) == 1


def test_null_parents_are_filtered_before_parent_join(plans):
    first_pass = plans("family_rollup").split("== Physical")[2]
    (join_scan,) = re.findall(r"Join \[jump#.*?(FileScan[^\n]*)", first_pass, re.DOTALL)
    assert "IsNotNull(parent)" in join_scan


def test_profiling_scans_each_column_of_stored_loads_once(plans):
    plan = plans("games_field_addition")
    scans = re.findall(r"FileScan parquet \[([^\]]*)\].*game_loads/earlier", plan)
    columns = [
        name for name in re.findall(r"(\w+)#", ",".join(scans)) if name != "load_id"
    ]
    assert len(scans) == 2
    assert len(columns) == len(set(columns)) == 20


def test_game_state_as_of_join_uses_one_shuffle_and_one_sort(plans):
    plan = plans("scores_with_game_state")
    assert sum("game_id#" in keys for keys in find_shuffles(plan)) == 1
    assert plan.count("Sort [game_id#") == 1
    assert not re.search("HashAggregate|Broadcast", plan)


def test_trailing_average_uses_one_shuffle_and_one_sort(plans):
    plan = plans("popularity_trailing_average").split("== Physical")[-1]
    assert len(find_shuffles(plan)) == plan.count("Sort [") == 1
    assert "HashAggregate" not in plan
    (broadcast,) = re.findall(r"BroadcastExchange.*?FileScan", plan, re.DOTALL)
    assert "TakeOrderedAndProject(limit=10000," in broadcast
