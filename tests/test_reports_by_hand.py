"""Test reports against hand-calculated results for ties, nulls, boundary values and dates."""

from datetime import date
from math import e

import pytest

from playshelf.metrics import (
    NEGATIVE_REVIEWS,
    PEAK_PLAYERS,
    PLAYED,
    PLAYING,
    POSITIVE_REVIEWS,
    WANT_TO_PLAY,
    WISHLISTS,
)
from tests.building import (
    SECONDS_PER_DAY,
    NOON,
    make_game,
    make_lookup_rows,
    make_reading,
)
from tests.comparing import assert_same_rows

# Start of the day after the tests' fixed run date, in epoch seconds.
TOMORROW = int(NOON.timestamp()) + SECONDS_PER_DAY // 2


def test_genre_summary(run):
    games = [
        make_game(1, genres="[1,1,9]", rating=0.0, first_release_date=TOMORROW - 1),
        make_game(2, genres="[1]", rating=100.0, first_release_date=TOMORROW),
        make_game(3, genres="[1]", rating=10.0),
        make_game(4, genres="[3]", rating=99.0),
        make_game(4, genres="[1]", rating=30.0, updated_at=2),
        make_game(5, genres="[1,2]", rating=100.5),
        make_game(6, genres="[1", rating=50.0),
    ]
    scores = [
        make_reading(1, 0.5),
        make_reading(1, 0.25),
        make_reading(2, 2.0),
        make_reading(5, 9.0, PLAYED),
    ]
    genres = make_lookup_rows({1: "A", 2: None, 3: "Unused"})
    assert_same_rows(
        run("genre_summary", games=games, genres=genres, popularity_primitives=scores),
        [
            (1, "A", 5, 4, 35.0, 20.0, 1, 2.5),
            (2, None, 1, 0, None, None, 0, 0.0),
            (3, "Unused", 0, 0, None, None, 0, 0.0),
        ],
    )


def test_top_rated_per_genre(run):
    # These twelve games and the two rated 0 and 100 have a mean rating of 50.
    games = [
        make_game(id, genres="[1]", rating=50.0, rating_count=1)
        for id in range(12, 0, -1)
    ]
    games += [
        make_game(20, genres="[1,2]", rating=100.0, rating_count=30),
        make_game(21, rating=0.0, rating_count=1),
        make_game(22, genres="[1]", rating=100.0, rating_count=0),
        make_game(23, genres="[1]", rating=101.0, rating_count=99),
    ]
    top_game = (20, "Game 20", 100.0, 30, 87.5)
    tied_rows = [(1, id + 1, id, f"Game {id}", 50.0, 1, 50.0) for id in range(1, 10)]
    actual = run(
        "top_rated_per_genre", games=games, genres=make_lookup_rows({1: "A", 2: "B"})
    )
    assert_same_rows(actual, [(1, 1, *top_game), *tied_rows, (2, 1, *top_game)])


def test_genre_platform_matrix(run):
    games = [
        make_game(1, genres="[1,2]", platforms="[7,8,8]", rating=80.0, rating_count=5),
        make_game(2, genres="[1]", platforms="[7]", rating=0.0),
        make_game(3, genres="[1]", platforms="[99]", rating=10.0, rating_count=100),
        make_game(4, genres="[2]", platforms="[8]", rating=-1.0, rating_count=1),
    ]
    lookups = {
        "genres": make_lookup_rows({1: "A", 2: "B"}),
        "platforms": make_lookup_rows({7: "P", 8: "Q"}),
    }
    assert_same_rows(
        run("genre_platform_matrix", games=games, **lookups),
        [
            *[
                (1, 7, 2, 5, 40.0),
                (1, 8, 1, 5, 80.0),
                (2, 7, 1, 5, 80.0),
                (2, 8, 2, 6, 80.0),
            ],
            *[(1, None, 2, 5, 40.0), (2, None, 2, 6, 80.0)],
            *[(None, 7, 2, 5, 40.0), (None, 8, 2, 6, 80.0), (None, None, 3, 6, 40.0)],
        ],
    )


def test_platform_release_years(run):
    games = [
        make_game(1, platforms="[7,99]", first_release_date=-1),
        make_game(2, platforms="[7,8]", first_release_date=0),
        make_game(3, platforms="[7,7]", first_release_date=365 * SECONDS_PER_DAY - 1),
        make_game(4, platforms="[99]", first_release_date=0),
        make_game(5, platforms="[7]"),
    ]
    assert_same_rows(
        run(
            "platform_release_years",
            games=games,
            platforms=make_lookup_rows({7: "P", 8: "P"}),
        ),
        [
            (7, 1969, "P", 1, 1, 1, 1.0),
            (7, 1970, "P", 2, 1, 3, 1.0),
            (8, 1970, "P", 1, 0, 1, 0.5),
        ],
    )


def test_release_calendar(run):
    may_start = TOMORROW + 16 * SECONDS_PER_DAY
    releases = {
        1: (TOMORROW - 1, 99),
        2: (may_start - 1, 5),
        3: (TOMORROW, 5),
        4: (may_start, None),
        5: (may_start, -2),
    }
    games = [
        make_game(id, platforms="[7]", first_release_date=t, hypes=n)
        for id, (t, n) in releases.items()
    ]
    games.append(make_game(6, platforms="[8]", first_release_date=may_start))
    assert_same_rows(
        run(
            "release_calendar",
            games=games,
            platforms=make_lookup_rows({7: "P", 8: "Q"}),
        ),
        [
            (7, date(2025, 4, 1), 2, 10, 2, "Game 2", 5),
            (7, date(2025, 5, 1), 2, -2, 5, "Game 5", -2),
            (8, date(2025, 5, 1), 1, 0, 6, "Game 6", None),
        ],
    )


def test_most_anticipated_games(run):
    hypes = {1: 9, 2: 9, 3: -1, 4: None}
    games = [
        make_game(id, first_release_date=TOMORROW, hypes=count)
        for id, count in hypes.items()
    ]
    games.append(make_game(5, first_release_date=TOMORROW - 1, hypes=99))
    scores = [
        make_reading(*score, WANT_TO_PLAY) for score in [(3, 0.5), (3, 0.1), (5, 9.0)]
    ]
    scores.append(make_reading(4, 0.0, WISHLISTS))
    assert_same_rows(
        run("most_anticipated_games", games=games, popularity_primitives=scores),
        [
            (1, 1, "Game 1", 9, None, None, 1 + 2 + 2),
            (2, 2, "Game 2", 9, None, None, 1 + 2 + 2),
            (3, 3, "Game 3", -1, 0.5, None, 3 + 1 + 2),
            (4, 4, "Game 4", None, None, 0.0, 4 + 2 + 1),
        ],
    )


def test_review_sentiment_by_rating(run):
    cases = [
        *[
            (90.0, 0.0, 1.0),
            (95.0, 1.0, 3.0),
            (99.9, 1.0, 1.0),
            (100.0, 3.0, 0.0),
            (9.9, 1.0, 4.0),
        ],
        *[(50.0, 0.0, 0.0), (50.0, -1.0, 2.0), (50.0, 1.0, None), (101.0, 1.0, 1.0)],
    ]
    games = [make_game(id, rating=rating) for id, (rating, _, _) in enumerate(cases)]
    scores = [
        make_reading(id, case[1], POSITIVE_REVIEWS) for id, case in enumerate(cases)
    ]
    scores += [
        make_reading(id, case[2], NEGATIVE_REVIEWS) for id, case in enumerate(cases)
    ]
    actual = run(
        "review_sentiment_by_rating", games=games, popularity_primitives=scores
    )
    assert_same_rows(actual, [(90, 4, 0.4375, 0.375, 0.5), (0, 1, 0.2, 0.2, 0.2)])


def test_critic_user_gap(run):
    def make_rated_game(
        id: int, user_rating: float, critic_rating: float, **overrides
    ) -> dict:
        defaults = {
            "rating_count": 10,
            "aggregated_rating_count": 1,
            "first_release_date": 0,
        }
        return make_game(
            id,
            rating=user_rating,
            aggregated_rating=critic_rating,
            **defaults | overrides,
        )

    games = [make_rated_game(id, 60.0, 50.0) for id in range(6, 0, -1)]
    games += [
        make_rated_game(7, 100.0, 0.0),
        make_rated_game(8, 40.0, 50.0),
        make_rated_game(9, 10.0, 50.0),
        make_rated_game(10, 5.0, 5.0),
    ]
    games += [
        make_rated_game(11, 0.0, 101.0),
        make_rated_game(12, 0.0, 99.0, rating_count=9),
    ]
    games += [make_rated_game(13, 0.0, 99.0, aggregated_rating_count=0)]
    games += [make_rated_game(14, 0.0, 99.0, first_release_date=None)]
    assert_same_rows(
        run("critic_user_gap", games=games),
        [
            (1970, "users", 1, 7, "Game 7", 100.0, 0.0, 100.0),
            *[
                (1970, "users", id + 1, id, f"Game {id}", 60.0, 50.0, 10.0)
                for id in (1, 2, 3, 4)
            ],
            (1970, "critics", 1, 9, "Game 9", 10.0, 50.0, -40.0),
            (1970, "critics", 2, 8, "Game 8", 40.0, 50.0, -10.0),
        ],
    )


def test_store_leaderboards(run):
    values = [(99, 9.0), (3, 0.0), (2, 0.0), (2, -5.0), (1, -1.0), (4, -2.0), (5, None)]
    scores = [make_reading(*value, PEAK_PLAYERS) for value in values]
    scores.append(make_reading(4, 9.0, PEAK_PLAYERS, external_popularity_source=121))
    games = [make_game(id, name=None, rating=float(id)) for id in range(1, 6)]
    assert_same_rows(
        run(
            "store_leaderboards",
            {"count": 3},
            games=games,
            popularity_primitives=scores,
        ),
        [
            (5, 1, 2, None, 2.0, 0.0),
            (5, 2, 3, None, 3.0, 0.0),
            (5, 3, 1, None, 1.0, -1.0),
        ],
    )


def test_store_relative_popularity(run):
    values = [(1, 5.0), (1, 4.0), (2, 2.0), (3, 2.0), (4, 1.0), (5, 0.0), (None, 9.0)]
    scores = [make_reading(*value, PEAK_PLAYERS) for value in values] + [
        make_reading(4, 7.0, WISHLISTS)
    ]
    assert_same_rows(
        run("store_relative_popularity", popularity_primitives=scores),
        [
            (5, 1, 5.0, 1, 1.0, 0.5, 0.5),
            (5, 2, 2.0, 2, 0.75, 0.2, 0.9),
            (5, 3, 2.0, 2, 0.75, 0.2, 0.9),
            (5, 4, 1.0, 4, 0.25, 0.1, 1.0),
            (10, 4, 7.0, 1, 1.0, 1.0, 1.0),
        ],
    )


def test_metric_correlations(run):
    log_scores = {
        PLAYING: [1, 2, 3],
        WANT_TO_PLAY: [1, 3, 2],
        PLAYED: [2, 2, 2],
        PEAK_PLAYERS: [1, 2],
    }
    scores = [
        make_reading(id, e**n, metric)
        for metric in log_scores
        for id, n in enumerate(log_scores[metric])
    ]
    scores += [make_reading(2, 0.0, PEAK_PLAYERS), make_reading(0, 0.001, PLAYING)]
    actual = run("metric_correlations", popularity_primitives=scores)
    assert len(actual) == 45
    assert_same_rows(
        [row for row in actual if row.games],
        [
            (2, 3, 3, 0.5),
            (2, 4, 3, None),
            (3, 4, 3, None),
            *[(a, 5, 2, None) for a in (2, 3, 4)],
        ],
    )


def test_popularity_movers(run):
    previous_scores = {1: 9.0, 2: 5.0, 3: 5.0, 4: 1.0, 5: 0.0, 6: 7.0}
    current_scores = {1: 1.0, 2: 8.0, 3: 8.0, 4: 2.0, 5: -1.0, 7: 0.5}
    history = [make_reading(*score, load_id="2.1") for score in previous_scores.items()]
    assert_same_rows(
        run(
            "popularity_movers",
            popularity_history=[*history, make_reading(5, 99.0, load_id="1.1")],
            popularity_primitives=[
                make_reading(*score) for score in current_scores.items()
            ],
        ),
        [
            (1, "up", 1, 2, 5.0, 8.0, 3, 1, 2),
            (1, "up", 2, 3, 5.0, 8.0, 3, 1, 2),
            (1, "up", 3, 4, 1.0, 2.0, 5, 3, 2),
            (1, "down", 1, 1, 9.0, 1.0, 1, 4, -3),
        ],
    )


def test_popularity_trailing_average(run):
    values = [
        (-1, 3.0),
        (0, 1.0),
        (SECONDS_PER_DAY - 1, 6.0),
        (SECONDS_PER_DAY, 9.0),
        (3 * SECONDS_PER_DAY, 1.0),
        (None, 99.0),
    ]
    history = [
        make_reading(1, value, calculated_at=timestamp) for timestamp, value in values
    ]
    assert_same_rows(
        [
            row[3:]
            for row in run("popularity_trailing_average", popularity_history=history)
        ],
        [
            (date(1969, 12, 31), 3.0, 1, 3.0, None),
            (date(1970, 1, 1), 6.0, 2, 4.5, 3.0),
            (date(1970, 1, 2), 9.0, 3, 6.0, 6.0),
            (date(1970, 1, 4), 1.0, 2, 5.0, None),
        ],
    )


@pytest.mark.parametrize("days, last", [(1, (1, 9.0)), (3, (2, 6.5)), (4, (3, 4.0))])
def test_trailing_average_handles_duplicates_and_nulls(run, days, last):
    required_columns = [
        "game_id",
        "external_popularity_source",
        "popularity_type",
        "value",
    ]
    # The last two timestamps are outside the supported date range.
    values = [
        (0, -2.0),
        (1, -1.0),
        (SECONDS_PER_DAY, 4.0),
        (3 * SECONDS_PER_DAY, 9.0),
        (2**62, 7.0),
        (-(2**62), 8.0),
    ]
    history = [
        make_reading(1, value, calculated_at=timestamp) for timestamp, value in values
    ]
    history += [make_reading(1, 5.0, PLAYED, calculated_at=SECONDS_PER_DAY)]
    history += [
        make_reading(1, 99.0) | {name: None}
        for name in [*required_columns, "calculated_at"]
    ]
    actual = run(
        "popularity_trailing_average", {"days": days}, popularity_history=2 * history
    )
    assert_same_rows(
        [row[3:] for row in actual],
        [
            (None, 8.0, 1, 8.0, 8.0),
            (date(1970, 1, 1), -1.0, 1, -1.0, None),
            (date(1970, 1, 2), 4.0, *((1, 4.0) if days == 1 else (2, 1.5)), -1.0),
            (date(1970, 1, 4), 9.0, *last, None),
            (date(1970, 1, 2), 5.0, 1, 5.0, None),
        ],
    )
