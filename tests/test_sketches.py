"""Compare sketch estimates with exact results on the largest sample and on edge-case data."""

import os
from bisect import bisect_left, bisect_right
from pathlib import Path

import pytest

from playshelf.plain_sql import read_statement
from playshelf.plans.sketches.estimates import (
    approx_heavy_games,
    approx_score_quantiles,
    approx_scored_games,
)
from tests.building import add_file, make_reading, write_tables
from tests.comparing import rows_of, run_sql
from tests.odd_catalogue import make_edge_case_tables


@pytest.fixture(scope="module", params=["sample", "odd"])
def catalogue(request, sample_tables, tmp_path_factory):
    if request.param == "sample":
        return str(sample_tables / "sf0.1")
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=5))


def query_exact_rows(data_dir: str, query_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(data_dir, read_statement(query_name)).to_pylist()
    ]


def test_distinct_game_counts_are_estimated_within_five_percent(spark, catalogue):
    estimates = rows_of(approx_scored_games(spark, catalogue))
    for estimate, exact in zip(
        estimates, query_exact_rows(catalogue, "exact_scored_games"), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_incremental_run_needs_only_sketches_of_previous_loads(
    spark, tmp_path, output_dir
):
    for load_id, game_ids in {"1.1": [1, 2], "2.1": [2, 3, 4]}.items():
        history = [make_reading(id, 1.0, load_id=load_id) for id in game_ids]
        input_dir = write_tables(tmp_path / load_id, popularity_history=history)
        estimates_df = approx_scored_games(spark, input_dir, output_dir)
    assert rows_of(estimates_df.drop("source")) == [("1.1", 2, 2, 2), ("2.1", 3, 3, 4)]


def test_sketch_is_recomputed_when_load_files_change(spark, data_dir, output_dir):
    def compute_estimates():
        return rows_of(approx_scored_games(spark, data_dir, output_dir).drop("source"))

    add_file(
        data_dir,
        "popularity_history",
        [make_reading(id, 1.0, load_id="1") for id in range(10)],
    )
    assert compute_estimates() == [("1", 10, 10, 10)]
    late_readings = [make_reading(id, 1.0, load_id="1") for id in range(10, 100)]
    add_file(data_dir, "popularity_history", late_readings)
    assert compute_estimates() == [("1", 100, 100, 100)]

    first_file, second_file = sorted(Path(data_dir).glob("*/*.parquet"))
    first_file.unlink()
    assert compute_estimates() == [("1", 90, 90, 90)]

    # Corrupt the file but preserve its size and mtime to verify that it is not read again.
    original_stat = second_file.stat()
    second_file.write_bytes(bytes(original_stat.st_size))
    os.utime(second_file, (original_stat.st_mtime,) * 2)
    assert compute_estimates() == [("1", 90, 90, 90)]


def test_quantiles_are_observed_scores_within_rank_tolerance(spark, catalogue):
    groups = query_exact_rows(catalogue, "sorted_scores")
    estimates = rows_of(approx_score_quantiles(spark, catalogue))
    for (*key, game_count, p50, p90, p99, max_score), (*expected_key, scores) in zip(
        estimates, groups, strict=True
    ):
        assert (key, game_count, max_score) == (expected_key, len(scores), scores[-1])
        assert p50 <= p90 <= p99
        tolerance = 0.002 * game_count + 1
        for quantile, score in {0.5: p50, 0.9: p90, 0.99: p99}.items():
            min_rank = bisect_left(scores, score) + 1
            max_rank = bisect_right(scores, score)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * game_count
                <= max_rank + tolerance
            )


def test_reports_all_heavy_hitters_and_no_infrequent_games(spark, catalogue):
    exact_counts = query_exact_rows(catalogue, "rows_per_game")
    heavy_hitters = {
        row[:3]: row[3:] for row in rows_of(approx_heavy_games(spark, catalogue))
    }
    assert heavy_hitters and heavy_hitters.keys() <= {row[:3] for row in exact_counts}
    for *key, row_count, total in exact_counts:
        if tuple(key) in heavy_hitters:
            assert row_count >= 0.005 * total
            assert heavy_hitters[tuple(key)] == (
                pytest.approx(row_count, abs=0.005 * total),
                total,
            )
        else:
            assert row_count < 0.01 * total
