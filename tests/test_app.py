"""Test publishing the app directory and serving requests exclusively from it."""

from datetime import UTC, date, datetime

import pytest

from playshelf.plans.games import TODAY_VARIABLE
from playshelf.plans.serving import paging
from playshelf.plans.serving.app import app_page, app_serving_run, publish_app
from playshelf.plans.warehouse.models import games_dashboard
from tests.building import SECONDS_PER_DAY, add_file, make_game, write_tables
from tests.comparing import rows_of
from tests.running import Stopped, stopping_after_write

# Game n is released n days after 1 January 1970, so 21 games are upcoming today and 20 tomorrow.
TODAY = date(1970, 1, 24)
TOMORROW = date(1970, 1, 25)
GAMES = [
    make_game(
        id,
        rating=id + 0.25,
        rating_count=id % 3,
        hypes=id,
        first_release_date=id * SECONDS_PER_DAY,
    )
    for id in range(45)
]


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Return the published app directory and the cards served from it."""
    base_dir = tmp_path_factory.mktemp("app")
    data_dir = write_tables(base_dir / "data", games=GAMES)
    app_dir = str(base_dir / "app")
    return app_dir, app_serving_run(spark, data_dir, app_dir, TODAY)


def source_table_names(cards) -> set[str]:
    return {path.split("/write-")[0].rpartition("/")[2] for path in cards.inputFiles()}


def test_serves_first_and_last_pages_and_drops_upcoming_games_on_release_day(published):
    _, cards = published
    rows = sorted(cards.collect(), key=lambda row: row.position)

    def select_cards(
        day: date, sort_by: str, direction: str, *columns: str
    ) -> list[tuple]:
        matching_rows = [
            r
            for r in rows
            if (r.today, r.sort_by, r.direction) == (day, sort_by, direction)
        ]
        return [tuple(row[name] for name in columns) for row in matching_rows]

    paging_cols = "position", "id", "total_games", "total_pages"
    assert select_cards(TODAY, "hypes", "asc", *paging_cols) == [
        (n, 23 + n, 21, 2) for n in range(1, 22)
    ]
    assert select_cards(TOMORROW, "hypes", "asc", *paging_cols) == [
        (n, 24 + n, 20, 1) for n in range(1, 21)
    ]
    expected_popular = [(n, 45 - n, 45, 3) for n in (*range(1, 21), *range(41, 46))]
    assert [
        select_cards(day, "rating", "desc", *paging_cols) for day in (TODAY, TOMORROW)
    ] == [expected_popular] * 2
    display_cols = "page", "rating_text", "rating_count", "release_text", "hypes"
    assert select_cards(TODAY, "rating", "desc", *display_cols)[0] == (
        1,
        "44.2",
        2,
        None,
        None,
    )
    assert select_cards(TODAY, "hypes", "desc", *display_cols)[-1] == (
        2,
        None,
        None,
        "Jan 25, 1970",
        24,
    )
    assert source_table_names(cards) == {"extract", "popular_pages", "upcoming_pages"}


@pytest.mark.parametrize(
    "asked, table, first_id, total",
    [
        ({"today": TOMORROW, "min_hypes": 9, "page": 3}, "popular_pages", 30, 45),
        ({"search": "E 1", "sort_by": "rating"}, "extract", 19, 11),
        ({"min_rating": 3.25, "max_rating": 5.25, "min_count": 1}, "extract", 5, 2),
        (
            {"view": "upcoming", "today": TODAY, "min_count": 1},
            "upcoming_pages",
            44,
            21,
        ),
        ({"view": "upcoming", "today": TODAY, "max_hypes": 30}, "extract", 30, 7),
        (
            {"view": "upcoming", "today": TOMORROW, "direction": "asc"},
            "extract",
            25,
            20,
        ),
    ],
)
def test_exported_pages_serve_only_matching_requests(
    spark, published, asked, table, first_id, total
):
    cards = app_page(spark, published[0], **asked)
    assert source_table_names(cards) == {table}
    assert rows_of(cards, "position", "id", "total_games")[0][1:] == (first_id, total)


def test_request_defaults_to_current_utc_date(spark, published, monkeypatch):
    monkeypatch.delenv(TODAY_VARIABLE)
    start_date = datetime.now(UTC).date()
    assert (
        start_date
        <= app_page(spark, published[0]).first().today
        <= datetime.now(UTC).date()
    )
    assert app_page(spark, published[0], "upcoming").isEmpty()


@pytest.mark.parametrize("page", [2, 3, 4])
def test_last_pages_avoid_full_sort(spark, published, monkeypatch, page):
    monkeypatch.setattr(paging, "DEEPEST_TOP_K", 25)
    monkeypatch.delattr(paging, "with_position")
    search_results = app_page(spark, published[0], search="game", page=page)
    assert rows_of(search_results) == rows_of(app_page(spark, published[0], page=page))


def test_requests_read_only_latest_published_data(spark, data_dir):
    write_tables(data_dir, games=GAMES[:2])
    with pytest.raises(FileNotFoundError):
        app_page(spark, data_dir)
    publish_app(spark, data_dir, data_dir, TODAY)
    add_file(data_dir, "games", GAMES[2:3])
    games_dashboard(spark, data_dir, data_dir)
    assert rows_of(app_page(spark, data_dir), "id") == [(0,), (1,)]

    with pytest.raises(Stopped), stopping_after_write("popular_pages"):
        publish_app(spark, data_dir, data_dir, TODAY)
    for table in ("extract", "popular_pages"):
        cards = app_page(spark, data_dir)
        assert (rows_of(cards, "id"), source_table_names(cards)) == (
            [(0,), (1,), (2,)],
            {table},
        )
        publish_app(spark, data_dir, data_dir, TODAY)
