"""Test nightly publishing of models to stable paths and table names."""

from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from playshelf.metrics import WISHLISTS
from playshelf.plans.warehouse.models import DASHBOARD_MODEL, MODELS
from playshelf.plans.warehouse.publishing import warehouse_publish
from playshelf.sources.folder import Folder
from playshelf.sources.published import publish_copy
from playshelf.sources.stored import StoredTable
from tests.building import make_game, make_reading, write_tables
from tests.comparing import rows_of
from tests.running import Stopped, stopping_after_write

# Each test game populates five of the dashboard's 31 columns, in addition to its scores.
EXPECTED_METRICS = [
    ("newest", "games_dashboard", 1, 1, 31, 25, 0.25, datetime(2025, 4, 14, 4)),
    ("newest", "site_popularity_model", 0, 0, 5, 0, 0, None),
    ("newest", "store_popularity_model", 1, 1, 7, 5, 0.25, None),
    ("previous", "games_dashboard", 2, 2, 31, 51, 0.5, datetime(1970, 1, 1, 0, 1, 30)),
    ("previous", "site_popularity_model", 2, 1, 5, 7, 1.5, None),
    ("previous", "store_popularity_model", 0, 0, 7, 0, 0, None),
]


@pytest.fixture
def catalogue(data_dir):
    """Write inputs whose history tables have different latest loads; as a string, "90.1" sorts after "100.1"."""
    return write_tables(
        data_dir,
        games_history=[
            make_game(1, load_id="90.1"),
            make_game(2, load_id="90.1"),
            make_game(7, load_id="100.1"),
        ],
        popularity_history=[
            make_reading(1, 0.5),
            make_reading(None, 1.0),
            make_reading(2, 9.0, load_id="1.1"),
        ],
        games=[make_game(3)],
        popularity_primitives=[make_reading(3, 0.25, WISHLISTS)],
    )


@pytest.fixture
def outdated(spark, output_dir):
    """Return a table with IDs 5 and 6, and the path of its stale published copy with ID 0."""
    table = StoredTable(spark, f"{output_dir}/table")
    path = f"{output_dir}/plain"
    table.replace(spark.range(1))
    publish_copy(table, path)
    table.replace(spark.range(5, 7))
    return table, path


def read_ids(path: str) -> list[int]:
    return sorted(pq.read_table(path)["id"].to_pylist())


def test_failure_preserves_published_models_and_rerun_is_idempotent(
    spark, catalogue, output_dir
):
    model_dir = DASHBOARD_MODEL.folder(output_dir)
    assert rows_of(warehouse_publish(spark, catalogue, output_dir)) == EXPECTED_METRICS
    with pytest.raises(Stopped), stopping_after_write("games_dashboard"):
        warehouse_publish(spark, catalogue, output_dir)
    assert read_ids(model_dir) == [3]
    assert duckdb.sql(f"SELECT id FROM '{model_dir}/**/*.parquet'").fetchall() == [(3,)]
    for model in MODELS:
        catalog_df = spark.table(f"playshelf.{model.name}")
        assert rows_of(catalog_df) == rows_of(
            spark.read.parquet(model.folder(output_dir))
        )
        assert {
            column.name: column.metadata["comment"] for column in catalog_df.schema
        } == model.columns
        assert (
            spark.catalog.getTable(f"playshelf.{model.name}").description
            == model.description
        )
    assert rows_of(warehouse_publish(spark, catalogue, output_dir)) == EXPECTED_METRICS


def test_unknown_night_is_rejected_before_any_write(spark, catalogue, output_dir):
    with pytest.raises(ValueError):
        warehouse_publish(spark, catalogue, output_dir, nights=["previous", "next"])
    assert not Path(output_dir).exists()


def test_uncommitted_copy_is_not_visible(outdated):
    with pytest.raises(Stopped), stopping_after_write("table"):
        publish_copy(*outdated)
    assert read_ids(outdated[1]) == [0]


@pytest.mark.parametrize("failing, left", [({1}, [0]), ({2}, [0]), ({2, 3}, None)])
def test_rename_failure_never_mixes_versions(outdated, monkeypatch, failing, left):
    table, path = outdated
    original_move, targets = Folder.move_to, []

    def move_or_fail(folder: Folder, target: str) -> None:
        targets.append(target)
        if len(targets) in failing:
            raise Stopped(target)
        original_move(folder, target)

    monkeypatch.setattr(Folder, "move_to", move_or_fail)
    with pytest.raises(Stopped):
        publish_copy(table, path)
    assert (read_ids(path) if Path(path).exists() else None) == left
    publish_copy(table, path)
    assert read_ids(path) == [5, 6]


def test_replaced_copy_is_retained_and_current_copy_is_not_rewritten(outdated):
    table, path = outdated
    publish_copy(table, path)
    assert [read_ids(folder) for folder in table.unused_folders()] == [[0], [0]]
    with stopping_after_write("table"):
        publish_copy(table, path)
