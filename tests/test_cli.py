"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from playshelf.cli import build_parser, main
from playshelf.jobs import JOBS
from tests.building import make_game, write_tables
from tests.comparing import rows_of


@pytest.fixture
def catalogue(spark, data_dir):
    return write_tables(
        data_dir, games=[make_game(1), make_game(2), make_game(3, name=None)]
    )


def test_options_are_parsed_to_job_parameter_types():
    argv = "upcoming_releases_view data --today 2030-01-02 --max-hypes 7".split()
    options = build_parser().parse_args(argv)
    assert (options.today, options.max_hypes, options.page) == (date(2030, 1, 2), 7, 1)


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert JOBS[name].__doc__.split()[0] in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_job_that_persists_tables_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        main(["nightly_run", "data"])
    assert "--output-dir" in capsys.readouterr().err


def test_result_is_shown_and_saved(spark, catalogue, output_dir, capsys):
    assert (
        main(
            ["title_search", catalogue, "--searches", "E 2", "x", "--save", output_dir]
        )
        == 0
    )
    assert "Game 2" in capsys.readouterr().out
    assert rows_of(spark.read.parquet(output_dir)) == [("E 2", 2, "Game 2")]


def test_stored_table_and_superseded_versions_can_be_inspected(
    spark, catalogue, output_dir
):
    for _ in range(2):
        main(["serving_extract", catalogue, "--output-dir", output_dir, "--show", "0"])
    extract_path = f"{output_dir}/serving/extract"
    assert rows_of(JOBS["stored_rows"](spark, extract_path), "id") == [(1,), (2,), (3,)]
    ((unused_dir, size),) = rows_of(JOBS["unused_folders"](spark, extract_path))
    assert Path(unused_dir).parent == Path(extract_path) and size > 0


def test_exit_code_reports_failed_checks(catalogue, output_dir):
    assert main(["model_checks", catalogue, "--output-dir", output_dir]) == 1
    assert main(["headline_stats", catalogue, "--fail-if", "games_count < 3"]) == 0
    assert main(["headline_stats", catalogue, "--fail-if", "games_count < 4"]) == 1
