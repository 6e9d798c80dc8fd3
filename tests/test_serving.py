"""Test paginated views and their parameters, page exports, and report charts."""

from collections import Counter, defaultdict
from datetime import UTC, date, datetime

import pytest

from playshelf.metrics import ALL_METRICS
from playshelf.plain_sql import read_statement
from playshelf.plans.games import TODAY_VARIABLE, resolve_report_date
from playshelf.plans.serving import paging
from playshelf.plans.serving.exports import popular_pages_export, upcoming_pages_export
from playshelf.plans.serving.extract import serving_extract
from playshelf.plans.serving.paging import read_exported_page, pages_table
from playshelf.plans.serving.report import BARS_PER_CHART, hosted_report_extracts
from playshelf.plans.serving.views import (
    popular_games_view,
    upcoming_releases_view,
    view_page_counts,
)
from playshelf.plans.warehouse.models import games_dashboard
from tests.building import SECONDS_PER_DAY, NOON, add_file, make_game, write_tables
from tests.comparing import assert_same_rows, rows_of, run_sql
from tests.odd_catalogue import make_edge_case_tables

GAMES = [
    make_game(
        id,
        rating=float(id % 7 * 10),
        rating_count=id % 3,
        hypes=id,
        first_release_date=id * SECONDS_PER_DAY,
    )
    for id in range(45)
]


@pytest.fixture(scope="module")
def catalogue(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("served"), games=[*GAMES, GAMES[0], make_game(99)]
    )


@pytest.fixture(scope="module")
def exported(spark, catalogue, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("exported"))
    popular_pages_export(spark, catalogue, root)
    return pages_table(spark, root, "popular")


@pytest.mark.parametrize("sort_by", ["rating", "rating_count"])
@pytest.mark.parametrize("direction", ["asc", "desc"])
def test_served_and_exported_pages_match(
    spark, catalogue, exported, sort_by, direction
):
    sorted_games = sorted(
        GAMES, key=lambda row: row[sort_by], reverse=direction == "desc"
    )
    expected = [
        (21 + n, n // 4, n % 4, row["id"]) for n, row in enumerate(sorted_games[20:40])
    ]
    served_df = popular_games_view(
        spark, catalogue, sort_by=sort_by, direction=direction, page=2
    )
    for page_df in (served_df, read_exported_page(exported, sort_by, direction, 2)):
        assert rows_of(page_df, "position", "grid_row", "grid_column", "id") == expected


def test_views_use_extract_and_exported_pages_until_stale(spark, data_dir):
    def source_table_names(df) -> set[str]:
        return {path.split("/write-")[0].rpartition("/")[2] for path in df.inputFiles()}

    def build_views():
        upcoming_df = upcoming_releases_view(spark, data_dir, today=date(1970, 1, 11))
        return popular_games_view(spark, data_dir, page=2), upcoming_df

    games_dashboard(spark, write_tables(data_dir, games=GAMES), data_dir)
    expected = list(map(rows_of, build_views()))
    serving_extract(spark, data_dir, data_dir)
    popular_pages_export(spark, data_dir, data_dir)
    upcoming_pages_export(spark, data_dir, data_dir, today=date(1970, 1, 11))
    assert list(map(rows_of, build_views())) == expected
    assert list(map(source_table_names, build_views())) == [
        {"popular_pages"},
        {"upcoming_pages"},
    ]
    assert source_table_names(popular_games_view(spark, data_dir, min_count=1)) == {
        "extract"
    }
    assert source_table_names(upcoming_releases_view(spark, data_dir)) == {"extract"}

    add_file(data_dir, "games", [make_game(100)])
    games_dashboard(spark, data_dir, data_dir)
    assert list(map(source_table_names, build_views())) == [{"games_dashboard"}] * 2


def test_report_date_defaults_to_today_unless_set_by_env_or_argument(monkeypatch):
    assert (resolve_report_date(), resolve_report_date(date.min)) == (
        NOON.date(),
        date.min,
    )
    monkeypatch.delenv(TODAY_VARIABLE)
    assert datetime.now(UTC).date() <= resolve_report_date() <= datetime.now(UTC).date()


def test_deep_pagination_with_full_sort_matches_top_k(spark, catalogue, monkeypatch):
    top_k_rows = rows_of(popular_games_view(spark, catalogue, page=3))
    monkeypatch.setattr(paging, "DEEPEST_TOP_K", 0)
    assert len(top_k_rows) == 5
    assert rows_of(popular_games_view(spark, catalogue, page=3)) == top_k_rows


def test_filter_bounds_are_inclusive(spark, catalogue):
    page_df = popular_games_view(
        spark, catalogue, "E 1", min_rating=30, max_rating=50, min_count=1
    )
    assert rows_of(page_df, "id", "total_games") == [(10, 4), (11, 4), (17, 4), (19, 4)]


def test_upcoming_view_starts_tomorrow_and_slider_max_ignores_filters(spark, catalogue):
    page_df = upcoming_releases_view(
        spark, catalogue, today=date(1970, 1, 11), max_hypes=12
    )
    assert rows_of(page_df, "position", "id", "release_text", "max_hypes") == [
        (1, 12, "Jan 13, 1970", 44),
        (2, 11, "Jan 12, 1970", 44),
    ]


def test_pages_without_games_are_empty(spark, catalogue):
    assert popular_games_view(spark, catalogue, page=4).isEmpty()
    assert upcoming_releases_view(spark, catalogue).isEmpty()


def test_requested_page_is_clamped_to_last_page(spark, catalogue):
    counts_df = view_page_counts(spark, catalogue).where(
        "min_count = 0 AND min_rating IN (0, 100)"
    )
    assert rows_of(counts_df) == [(0, 0, 45, 3, 3, 5), (100, 0, 0, 1, 1, 0)]


@pytest.mark.parametrize(
    "setting", [{"page": 0}, {"sort_by": "name"}, {"direction": "up"}]
)
def test_invalid_view_parameters_are_rejected(spark, catalogue, setting):
    with pytest.raises(ValueError):
        popular_games_view(spark, catalogue, **setting)


def test_report_deduplicates_games_to_latest_version(spark, data_dir):
    write_tables(
        data_dir,
        games=[
            make_game(1, rating_count=9),
            make_game(1, updated_at=2, rating_count=6),
        ],
    )
    report_df = hosted_report_extracts(spark, data_dir)
    filtered_df = report_df.where("chart IN ('most_rated', 'games_by_type')")
    assert rows_of(filtered_df, "chart", "value") == [
        ("games_by_type", 1),
        ("most_rated", 6),
    ]


def test_report_charts_match_brute_force(spark, data_dir):
    tables = make_edge_case_tables(seed=4)
    tables["games"] = {row["id"]: row for row in tables["games"]}.values()
    write_tables(data_dir, **tables)
    rankings = defaultdict(list)
    category_counts = Counter()
    for row in run_sql(data_dir, read_statement("games_dashboard")).to_pylist():
        for chart, value in measures(row).items():
            if value is not None:
                rankings[chart].append((-float(value), row["id"], row["name"]))
        category_counts.update(
            (chart, label, None) for chart, label in expected_categories(row).items()
        )
    for link in run_sql(data_dir, read_statement("game_facet_links")).to_pylist():
        category_counts[link["facet"], link["facet_name"], link["facet_id"]] += 1

    report_df = hosted_report_extracts(spark, data_dir)
    assert_same_rows(
        report_df.where("game_id IS NOT NULL").collect(),
        [
            (chart, position, name, id, -negated_value)
            for chart, games in rankings.items()
            for position, (negated_value, id, name) in enumerate(
                sorted(games)[:BARS_PER_CHART], 1
            )
        ],
    )
    assert_same_rows(
        report_df.where("game_id IS NULL").select("chart", "label", "value").collect(),
        [
            (f"games_by_{chart}", label, float(count))
            for (chart, label, _), count in category_counts.items()
        ],
    )


def valid_rating(row: dict) -> float | None:
    return (
        row["rating"]
        if row["rating"] is not None and 0 <= row["rating"] <= 100
        else None
    )


def measures(row: dict) -> dict:
    is_upcoming = (row["first_release_date"] or date.min) > NOON.date()
    return {
        "top_rated": valid_rating(row) if (row["rating_count"] or 0) >= 10 else None,
        "most_rated": row["rating_count"],
        "most_anticipated": row["hypes"] if is_upcoming else None,
        **{
            metric.column.removesuffix("_score"): row[metric.column]
            for metric in ALL_METRICS
        },
    }


def expected_categories(row: dict) -> dict:
    rating = valid_rating(row)
    release_date = row["first_release_date"]
    return {
        "release_year": release_date and f"{release_date.year:04d}",
        "rating_band": None if rating is None else str(min(int(rating) // 10 * 10, 90)),
        "type": row["game_type_name"],
        "status": row["game_status_name"],
    }
