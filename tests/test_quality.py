"""Test validation of landed games."""

from playshelf.plans.quality.validation import (
    read_valid_games,
    games_validation,
    read_quarantined_games,
    with_failure_reasons,
)
from playshelf.sources.inputs import read_table
from tests.building import make_game, table, write_tables
from tests.comparing import rows_of
from tests.odd_catalogue import make_edge_case_tables


def test_every_row_is_written_to_exactly_one_table(spark, data_dir, output_dir):
    write_tables(
        data_dir,
        games=[*make_edge_case_tables(seed=2)["games"], make_game(500), make_game(500)],
    )
    games_validation(spark, data_dir, output_dir)
    valid_df = read_valid_games(spark, output_dir)
    quarantined_df = read_quarantined_games(spark, output_dir)
    combined_df = valid_df.union(quarantined_df.drop("reasons"))
    assert rows_of(combined_df) == rows_of(read_table(spark, data_dir, "games"))
    assert valid_df.where("id = 500").count() == 2
    assert quarantined_df.where("reasons = ''").isEmpty()


def test_each_rule_reports_its_own_failure_reason(spark):
    cases = [
        (
            "",
            {"name": "\t", "cover": "{}", "genres": "[]", "hypes": 0, "rating": 100.0},
        ),
        ("cover", {"cover": "null"}),
        ("genres,platforms", {"genres": "[1,null]", "platforms": "[1.0]"}),
        ("load_id", {"load_id": "1.5\n"}),
        ("name", {"name": "  "}),
        ("negative_count", {"total_rating_count": -1}),
        ("rating_range", {"aggregated_rating": 100.5}),
    ]
    games_df = table(
        spark, "games", [make_game(id, **row) for id, (_, row) in enumerate(cases)]
    )
    actual = [
        reasons
        for _, reasons in rows_of(with_failure_reasons(games_df), "id", "reasons")
    ]
    assert actual == [reasons for reasons, _ in cases]
