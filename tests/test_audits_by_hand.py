"""Test landing, audit and history queries on small synthetic inputs with hand-computed results."""

from datetime import date

from playshelf.schemas import RESOURCES
from tests.building import (
    SECONDS_PER_DAY,
    LOAD_ID,
    make_game,
    make_lookup_rows,
    make_listing_entry,
    page,
    make_reading,
)
from tests.comparing import assert_same_rows


def test_land_popularity(run):
    body = """[{"id":1,"game_id":7,"value":3},{"id":1,"value":2.5e-1,"calculated_at":1.0},
               {"id":2,"game_id":"7","value":"1","popularity_type":null},{"value":9},null]"""
    responses = [(0, body), (0, '[{"id":8}]'), (500, "[]"), (1000, '[{"id":9}]')]
    pages = [
        page(n, *response, resource="popularity_primitives")
        for n, response in enumerate(responses)
    ]
    assert_same_rows(
        run("land_popularity", api_pages=[*pages, page(9, 0, [{"id": 5}], crawl_id=2)]),
        [
            (1, 7, None, None, 3.0, None, LOAD_ID),
            (1, None, None, None, 0.25, None, LOAD_ID),
            (2, None, None, None, None, None, LOAD_ID),
        ],
    )


def test_landing_load_inventory(run):
    files = [
        make_listing_entry("landing/games/10.1.c.parquet", 0, size=1),
        make_listing_entry("landing/games/10.1.a.parquet", 5, size=10),
        make_listing_entry("landing/games/10.1.b.parquet", 5, size=100),
        make_listing_entry("landing/games/9.1.a.parquet", 0, size=7),
        make_listing_entry("landing/Games/1.1.a.parquet", 0, size=0),
        make_listing_entry("landing/games/deep/1.1.a.parquet"),
        make_listing_entry("landing/games/1.1.a.parquet.tmp"),
        make_listing_entry("landing/games/11.a.parquet"),
    ]
    actual = run("landing_load_inventory", landed_files=files)
    assert_same_rows(
        [
            (*row[:4], (row.last_modified - row.first_modified).seconds, *row[6:])
            for row in actual
        ],
        [
            ("games", "10.1", 3, 111, 300, "landing/games/10.1.b.parquet", 11, 2),
            ("games", "9.1", 1, 7, 0, "landing/games/9.1.a.parquet", 0, 1),
            ("Games", "1.1", 1, 0, 0, "landing/Games/1.1.a.parquet", 0, 1),
        ],
    )


def test_page_schema_drift(run):
    records = [{"id": 1, "slug": "a"}, {"id": "2"}, {"id": None}, {"id": 4}]
    pages = [
        page(1, 0, records, resource="genres"),
        page(2, 0, [], resource="game_statuses"),
    ]
    empty_resource_rows = [
        (name, None, None, None, "no_records", 0, None)
        for name in {*RESOURCES} - {"genres"}
    ]
    assert_same_rows(
        run("page_schema_drift", api_pages=pages),
        [
            ("genres", "slug", None, "string", "new_field", 1, 0.25),
            ("genres", "id", "bigint", "string", "wrong_kind", 1, 0.25),
            ("genres", "name", "string", None, "never_sent", 0, None),
            *empty_resource_rows,
        ],
    )


def test_each_incoming_load_is_compared_with_target_table(run):
    ids_by_load = {"1.1": range(85), "2.1": [*range(69), 0, 500], "3.1": range(80)}
    pages = [
        page(index, 0, [{"id": id} for id in ids], crawl_id=index, load_id=load_id)
        for index, (load_id, ids) in enumerate(ids_by_load.items())
    ]
    pages.append(
        page(9, 0, [{"id": 1}], crawl_id=9, resource="genres", http_status=500)
    )
    target_tables = {
        "games": [make_game(id) for id in range(100)],
        "genres": make_lookup_rows({1: "A"}),
    }
    assert_same_rows(
        run("incoming_load_check", api_pages=pages, **target_tables),
        [
            ("games", "1.1", 85, 85, 0, 15, False),
            ("games", "2.1", 71, 70, 1, 31, True),
            ("games", "3.1", 80, 80, 0, 20, False),
            ("genres", LOAD_ID, 0, 0, 0, 1, True),
        ],
    )


def test_documented_columns_audit(run):
    games = [
        make_game(1, name=""),
        make_game(1, name=""),
        make_game(1, name=None, updated_at=2),
    ]
    actual = {row[0]: row[1:] for row in run("documented_columns_audit", games=games)}
    assert len(actual) == 32
    assert (actual["name"], actual["cover_url"]) == (("ok", 1, 1), ("ok", 2, 0))
    assert actual["platform_names"] == ("undocumented", 0, 2)
    assert actual["paltform_names"] == ("not_built", None, None)


def test_game_facet_links(run):
    games = [
        make_game(1, genres="[3]"),
        make_game(
            1, genres='[ null, 9, "1", 2, 1.0, 1, 2 ]', platforms="[1]", updated_at=2
        ),
        make_game(2, genres="[1,", platforms="1"),
    ]
    lookups = {
        "genres": make_lookup_rows({1: "A", 2: None, 3: "Old"}),
        "platforms": make_lookup_rows({1: "P"}),
    }
    assert_same_rows(
        run("game_facet_links", games=games, **lookups),
        [(1, "genre", 2, 4, None), (1, "genre", 1, 6, "A"), (1, "platform", 1, 1, "P")],
    )


def test_release_date_slips(run):
    release_times = [
        10 * SECONDS_PER_DAY,
        11 * SECONDS_PER_DAY - 1,
        None,
        15 * SECONDS_PER_DAY,
        8 * SECONDS_PER_DAY,
        8 * SECONDS_PER_DAY,
    ]
    history = [
        make_game(1, updated_at=ts, first_release_date=release_ts)
        for ts, release_ts in enumerate(release_times)
    ]
    history += [make_game(1, updated_at=3, first_release_date=0, load_id="1.1")]
    history += [make_game(2, updated_at=ts, first_release_date=ts) for ts in (1, 2)]
    actual = run("release_date_slips", games_history=history)
    assert_same_rows(actual, [(1, 2, 1, date(1970, 1, 11), date(1970, 1, 9), -2, 4)])


def test_scores_with_game_state(run):
    history = [
        make_game(1, updated_at=10, hypes=1, load_id="1.1"),
        make_game(
            1, updated_at=10, hypes=2, first_release_date=SECONDS_PER_DAY, load_id="2.1"
        ),
        make_game(1, updated_at=3 * SECONDS_PER_DAY, game_status=4),
    ]
    values = [
        (9, 1.0),
        (10, 1.0),
        (10, 2.0),
        (3 * SECONDS_PER_DAY - 1, 3.0),
        (3 * SECONDS_PER_DAY, 4.0),
        (None, 5.0),
    ]
    readings = [make_reading(1, value, calculated_at=ts) for ts, value in values]
    actual = run(
        "scores_with_game_state", games_history=history, popularity_history=readings
    )
    assert_same_rows(
        [row[3:] for row in actual],
        [
            (9, 1.0, None, None, None, None),
            (10, 2.0, 10, 0, 2, 1),
            (3 * SECONDS_PER_DAY - 1, 3.0, 10, 0, 2, -1),
            (3 * SECONDS_PER_DAY, 4.0, 3 * SECONDS_PER_DAY, 4, None, None),
        ],
    )


def test_repeated_game_ids(run):
    updated_game = make_game(3, updated_at=5, hypes=0, genres="[1 ]")
    games = [
        make_game(1),
        make_game(2),
        make_game(2),
        make_game(3, genres="[1]"),
        updated_game,
        updated_game,
    ]
    games += [make_game(4), make_game(4, updated_at=2)]
    assert_same_rows(
        run("repeated_game_ids", games=games),
        [(2, 2, 1, 1, 1, ""), (3, 3, 2, 1, 5, "genres,hypes"), (4, 2, 2, 1, 2, "")],
    )


def test_broken_references_report(run):
    duplicate_game = make_game(
        1, genres='[9,9,1,null,"8"]', parent_game=2, game_status=3
    )
    actual = run(
        "broken_references_report",
        games=[
            duplicate_game,
            duplicate_game,
            make_game(2, genres="[9]", platforms="[5", parent_game=7),
        ],
        popularity_primitives=[
            make_reading(6, None),
            make_reading(None, 1.0, id=2, popularity_type=None),
        ],
        genres=make_lookup_rows({1: None}),
        game_statuses=make_lookup_rows({3: "Beta"}, "status"),
    )
    assert_same_rows(
        actual,
        [
            ("games.genres", 9, 5, 2),
            ("games.parent_game", 7, 1, 1),
            ("games.game_status", 0, 1, 1),
            ("popularity_primitives.game_id", 6, 1, 1),
            ("popularity_primitives.popularity_type", 1, 1, 1),
            ("popularity_primitives.external_popularity_source", 121, 2, 2),
        ],
    )


def test_popularity_coverage(run):
    scores = [
        make_reading(1, 0.5),
        make_reading(1, 0.5),
        make_reading(2, None, calculated_at=9),
        make_reading(7, -1.0),
    ]
    scores.append(make_reading(2, None, popularity_type=None, calculated_at=None))
    actual = run(
        "popularity_coverage",
        games=[make_game(1), make_game(1), make_game(2), make_game(3), make_game(4)],
        popularity_primitives=scores,
        popularity_types=make_lookup_rows({1: "Visits"}),
        external_game_sources=make_lookup_rows({121: "Site"}),
    )
    assert_same_rows(
        actual,
        [
            (121, 1, "Site", "Visits", 4, 1, 0.25, -1.0, 0.5, 9),
            (121, None, "Site", None, 1, 0, 0.0, None, None, None),
        ],
    )


def test_duplicate_entry_groups(run):
    games = [
        make_game(5, name=" ÉLAN\t\nRun ", first_release_date=0),
        make_game(
            3,
            name="élan run",
            first_release_date=SECONDS_PER_DAY - 1,
            cover='{"image_id":"a"}',
        ),
        make_game(9, cover='{"id": 2, "image_id": "a"}'),
        make_game(10, name="élan run", first_release_date=SECONDS_PER_DAY),
        make_game(11, name="elan run", first_release_date=0),
        *(make_game(id, name="Undated", cover='{"image_id":""}') for id in (20, 21)),
        *(
            make_game(id, name=" ", first_release_date=0, cover='{"image_id":"a"')
            for id in (30, 31)
        ),
    ]
    assert_same_rows(
        run("duplicate_entry_groups", games=games), [(id, 3, 3) for id in (3, 5, 9)]
    )
