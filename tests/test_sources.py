"""Tests for atomic table writes, keyed upserts, and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from playshelf.concurrency import run_concurrently
from playshelf.plans.warehouse.upkeep import stored_rows
from playshelf.sources import keyed
from playshelf.sources.folder import Folder
from playshelf.sources.inputs import folder_name, read_table
from playshelf.sources.keyed import KEYS_PER_BLOCK, KeyedTable
from playshelf.sources.partitioned import BY_LOAD, PartitionedTable, Partitioning
from playshelf.sources.scratch import materialize, scratch_scope, shared_folder
from playshelf.sources.stored import StoredTable
from tests.building import create_df
from tests.comparing import rows_of
from tests.running import Stopped, stopping_after_write


def test_table_can_be_overwritten_from_itself_with_new_column(spark, output_dir):
    table = StoredTable(spark, output_dir)
    assert not table.exists()
    original_df = table.replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 1 AS id", "'new' AS note"))
    assert rows_of(StoredTable(spark, output_dir).read()) == [(1, "new"), (2, "new")]
    assert rows_of(original_df) == [(0,), (1,)]


def test_properties_come_from_latest_commit(spark, output_dir):
    table = StoredTable(spark, output_dir)
    for version in range(12):
        table.replace(spark.range(1, numPartitions=1), {"number": version})
        assert table.properties() == {"number": version}


def test_failed_or_interrupted_write_preserves_previous_version(spark, output_dir):
    table = StoredTable(spark, output_dir)
    table.replace(spark.range(1), {"note": "old"})
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(3).selectExpr("1 div (id - 2) AS id"), {"note": "new"}
        )
    with pytest.raises(Stopped), stopping_after_write(output_dir):
        table.replace(spark.range(5), {"note": "new"})
    assert rows_of(table.read()) == [(0,)]
    assert table.properties() == {"note": "old"}
    assert table.unused_folders() and not set(table.unused_folders()) & set(
        table.folders()
    )


def test_conflicting_concurrent_commit_is_rejected(spark, output_dir):
    table = StoredTable(spark, output_dir)
    with pytest.raises(FileExistsError):
        table.replace(spark.range(5), check=lambda _: table.replace(spark.range(1)))
    assert rows_of(table.read()) == [(0,)]


def test_partitions_support_overwrite_delete_and_append(spark, output_dir):
    table = StoredTable(spark, output_dir, Partitioning("tens", "id div 10"))
    table.replace(create_df(spark, [(None,), (1,), (11,), (21,)], "id bigint"))
    table.replace_partitions(create_df(spark, [(2,)], "id bigint"), partitions=[1])
    table.append(create_df(spark, [("x", 22)], "note string, id bigint"))
    assert table.partitions() == ["", "0", "2"]
    assert rows_of(table.read()) == [(None, None), (2, None), (21, None), (22, "x")]
    assert rows_of(table.read([None, 0, 5]), "id") == [(None,), (2,)]
    with pytest.raises(TypeError, match="id is stored as bigint"):
        table.append(create_df(spark, [(1,)], "id int"))


def test_load_ids_round_trip_through_partition_paths(spark, output_dir):
    load_ids = sorted(["1.5", "1.50", "", "a/b=c %20*", "../up", "{x,y}"])
    table = PartitionedTable(spark, output_dir, BY_LOAD)
    table.replace_partitions(
        create_df(
            spark, [(load_id, 0) for load_id in load_ids], "load_id string, n int"
        )
    )
    table.mark_finished()
    table.replace_partitions(create_df(spark, [("1.5", 1)], "load_id string, n int"))
    assert table.partitions() == load_ids
    assert table.finished() == [load_id for load_id in load_ids if load_id != "1.5"]
    assert rows_of(table.read()) == [
        (load_id, int(load_id == "1.5")) for load_id in load_ids
    ]


def test_keyed_changes_are_appended_then_compacted_by_size(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(keyed, "ROWS_PER_BUCKET", 15)
    monkeypatch.setattr(keyed, "MAX_CHANGE_FOLDERS", 2)
    table = KeyedTable(spark, output_dir, ["id"])
    expected = dict.fromkeys(range(20), "old")

    def make_notes_df(notes_by_block: dict):
        rows = [
            (note, block * KEYS_PER_BLOCK) for block, note in notes_by_block.items()
        ]
        return create_df(spark, rows, "note string, id bigint").coalesce(1)

    def apply_and_verify(changes: dict) -> None:
        table.replace_keys(
            make_notes_df(changes), make_notes_df(changes | {19: "ignored"}).dropna()
        )
        expected.update(changes)
        assert rows_of(stored_rows(spark, output_dir)) == rows_of(
            make_notes_df(expected).dropna()
        )

    table.create(make_notes_df(expected))
    base_folders = set(table.table.folders())
    for changes in (
        {0: None, 1: "a"},
        {0: "back", 1: None, 50: "b"},
        {2: "c", 3: "c", 4: None},
    ):
        apply_and_verify(changes)
    assert base_folders < set(table.table.folders()) and len(table.table.folders()) == 2

    apply_and_verify({5: "d"})
    assert table.table.partitions() == ["0", "1"]
    matched_df = table.read_keys(make_notes_df({5: None}))
    assert rows_of(matched_df, "note") == [("d",)] and len(matched_df.inputFiles()) == 1


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    unscoped_paths = get_input_paths(materialize(spark.range(1), "outside"))
    with scratch_scope(spark):
        (scoped_paths,) = run_concurrently(
            spark, [lambda: get_input_paths(materialize(spark.range(1), "inside"))]
        )
        assert all(path.exists() for path in scoped_paths)
    assert all(
        path.is_relative_to(shared_folder(spark))
        for path in scoped_paths + unscoped_paths
    )
    assert scoped_paths and not any(path.exists() for path in scoped_paths)
    assert all(path.exists() for path in unscoped_paths)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert (
        shared_folder(SimpleNamespace(sparkContext=cluster_context, conf=conf))
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_remaining_concurrent_actions_complete_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_unicode_text_file_round_trips(spark, output_dir):
    folder = Folder(spark, output_dir)
    assert folder.names() == []
    folder.create_text("note", "Тихая")
    assert (folder.names(), folder.read_text("note")) == (["note"], "Тихая")


def test_folder_name_encodes_unsafe_resource_names():
    assert list(map(folder_name, ["games", "../a", "G"])) == [
        "games",
        "x-2e2e2f61",
        "x-47",
    ]


def test_missing_table_error_includes_table_name(spark, data_dir):
    with pytest.raises(FileNotFoundError, match="holds no table games"):
        read_table(spark, data_dir, "games")
