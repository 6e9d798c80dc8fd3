"""Generate a small catalogue consisting mostly of edge cases.

All data, including the malformed JSON, is synthetic. Values are drawn from small sets so that
ties, duplicates, cycles and collisions are common.
"""

import json
from random import Random

from playshelf.metrics import ALL_METRICS
from playshelf.schemas import JSON_COLUMNS
from tests.building import SECONDS_PER_DAY, make_lookup_rows, make_listing_entry, page

TODAY = 1_744_588_800
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799

# Two of these IDs are numerically equal, and "99.5" sorts last only lexicographically.
PAST_LOAD_IDS = [
    "1744344000.5",
    "1744344000.50",
    "1744430400.25",
    "1744516800.125",
    "99.5",
]
LATEST_LOAD_IDS = ["1744603200.75"] * 6 + ["manual-fix", "1744603261", "", "a/b=c %20*"]
NEXT_LOAD_IDS = ["1744689600.1", "1744689600.10"]

GAME_IDS = [-3, 0, *range(1, 40), 2**40, 2**63 - 1]
NAMES = [
    *(
        None,
        "",
        "  ",
        "\t",
        "Red Dragon",
        " red \t dragon\n",
        "RED DRAGON",
        "The Tale of Zane",
    ),
    *(
        "Élan II: Rod of Ash",
        "élan",
        "ТИХАЯ гавань",
        "ΟΔΟΣ",
        "οδος",
        'Say "{of}" 7: \\',
    ),
    *("r\nd of", "r\rd of", "\U0001f3ae of", "ｇ of"),
]
RELEASE_TIMESTAMPS = [
    *(
        None,
        0,
        -1,
        FIRST_SECOND,
        LAST_SECOND,
        946_684_799,
        946_684_800,
        TODAY + SECONDS_PER_DAY - 1,
    ),
    *(
        TODAY + SECONDS_PER_DAY,
        TODAY + SECONDS_PER_DAY + 5,
        TODAY + 20 * SECONDS_PER_DAY,
        TODAY + 400 * SECONDS_PER_DAY,
    ),
]
COVERS = [
    *(
        None,
        None,
        None,
        None,
        "",
        "null",
        "{}",
        "7",
        "[]",
        '{"id":1,"im',
        '{"id":1} trailing',
    ),
    *(
        '{"id":1,"image_id":"a1","url":"//x/a1.jpg"}',
        '{ "image_id" : "b\\"2", "id" : "none" }',
    ),
    *(
        '{"id":1.5,"image_id":"","more":[1]}',
        '{"Image_Id":"c3"}',
        '[{"image_id":"d4"}]',
    ),
    *(
        "{'image_id':'e5'}",
        '{"image_id":null,"url":"u"}',
        '{"image_id":"\\u0061\\u0031"}',
    ),
]
ID_ARRAYS = [
    *(
        "[1]",
        "[1]",
        "[1,2]",
        "[2, 1]",
        "[1,2,3]",
        "[3,3,1]",
        " [ 2 ,\n4 ] ",
        "[1,2,3,4,5]",
    ),
    *(
        None,
        "",
        "[]",
        "[99]",
        "[null,2]",
        '["1",2.0,3,true,[1],{"id":1}]',
        "[1,2",
        "[1] 2",
    ),
    *("1", '{"id":1}', "[01]", "[-7,1]", "null"),
]
RATINGS = [None, -1.0, 0.0, 0.15, 50.0, 70.0, 84.25, 84.35, 95.0, 99.95, 100.0, 100.5]
COUNTS = [None, -1, 0, 1, 5, 10, 10, 1000, 2**33]
VALUES = [None, -0.5, 0.0, 1e-9, 0.001, 0.001, 0.004, 0.016, 0.25, 1.0]
TIMESTAMPS = [
    *(None, -1, FIRST_SECOND + 5 * SECONDS_PER_DAY, LAST_SECOND),
    *(
        TODAY - days * SECONDS_PER_DAY + second
        for days in (1, 2, 3, 5)
        for second in (0, 600, SECONDS_PER_DAY - 1)
    ),
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "games": _games(rng, LATEST_LOAD_IDS),
        "games_history": [
            row for load_id in PAST_LOAD_IDS for row in _games(rng, [load_id])
        ],
        "popularity_primitives": _random_readings(rng, LATEST_LOAD_IDS, 600),
        "popularity_history": _random_readings(rng, PAST_LOAD_IDS, 1500),
        "game_types": make_lookup_rows({0: "Main", 1: None, 2: "Main"}, "type"),
        "game_statuses": make_lookup_rows({0: "Released", 2: "Alpha"}, "status"),
        "genres": make_lookup_rows(
            {1: "Puzzle", 2: "Hack, slash", 3: None, 4: "Ähnlich", 8: "", -7: "a"}
        ),
        "platforms": make_lookup_rows(
            {1: "PC", 2: "PC", 3: "\U0001f3ae", 4: "ｇ", 5: ""}
        ),
        "popularity_types": make_lookup_rows({1: "Visits", 5: None}),
        "external_game_sources": make_lookup_rows({1: "Store", 121: "Site"}),
        "api_pages": _random_pages(rng),
        "landed_files": _random_listing(rng),
    }


def _games(rng: Random, load_ids: list[str]) -> list[dict]:
    """Generate one load of games. Most fields of a game are stable across loads and versions."""
    rows = []
    for id in GAME_IDS:
        for updated_at in rng.sample(TIMESTAMPS[1:], rng.choice([0, 1, 1, 1, 1, 2, 3])):
            changes = rng.sample(
                sorted(_random_game_fields(rng).items()), rng.choice([0, 0, 6])
            )
            version = {
                "id": id,
                "updated_at": updated_at,
                "load_id": rng.choice(load_ids),
            }
            rows += [
                _random_game_fields(Random(id)) | dict(changes) | version
            ] * rng.choice([1, 1, 3])
    return rng.sample(rows, len(rows))


def _random_game_fields(rng: Random) -> dict:
    choices = {
        "name": NAMES,
        "first_release_date": RELEASE_TIMESTAMPS,
        "created_at": [None, 5],
        "cover": COVERS,
        "parent_game": [None] * 15 + [777, 777] + GAME_IDS,
        "url": [None, "https://www.example.test/a", "https://www.example.test/b"],
        "game_type": [None, 0, 1, 2, 9],
        "game_status": [None, 0, 2, 9],
        "genres": ID_ARRAYS[:8] * 2 + ID_ARRAYS,
        "platforms": ID_ARRAYS[:8] * 2 + ID_ARRAYS,
        "hypes": COUNTS,
        "summary": [None, "", "Slide the tiles.", "Swing a sword.\nAgain."],
    }
    for rating_col in ("rating", "total_rating", "aggregated_rating"):
        choices |= {rating_col: RATINGS, f"{rating_col}_count": COUNTS}
    return {name: rng.choice(values) for name, values in choices.items()}


def _random_readings(rng: Random, load_ids: list[str], count: int) -> list[dict]:
    rows = []
    for metric in rng.choices(ALL_METRICS, k=count):
        row = {
            "id": rng.randrange(20),
            "game_id": rng.choice([None, 777, *[17] * 15, *GAME_IDS]),
            "popularity_type": rng.choice(
                [metric.popularity_type] * 12 + [None, 1, 99]
            ),
            "external_popularity_source": rng.choice(
                [metric.source] * 12 + [None, 1, 99]
            ),
            "value": rng.choice(VALUES),
            "calculated_at": rng.choice(TIMESTAMPS),
        }
        rows += [
            row | {"load_id": rng.choice(load_ids)}
            for _ in range(rng.choice([1, 1, 3]))
        ]
    return rng.sample(rows, len(rows))


def _random_pages(rng: Random) -> list[dict]:
    records = {
        "games": [_to_api_record(rng, row) for row in _games(rng, NEXT_LOAD_IDS)],
        "popularity_primitives": [
            _to_api_record(rng, r) for r in _random_readings(rng, NEXT_LOAD_IDS, 200)
        ],
        "genres": [
            {"id": 1, "name": "Logic"},
            {"id": 2, "name": 5},
            {"id": 3, "name": "Sport"},
        ],
        "game_types": [{"id": 0, "type": "Main"}, {"id": 0, "type": "Base"}, {"id": 1}],
        "../Other Things": [{"id": 1, "colour": "red"}],
    }
    invalid_records = [
        None,
        7,
        "text",
        '{"id":1}',
        [{"id": 1}],
        {},
        {"id": "1"},
        {"id": 1.0},
        {"ID": 1},
    ]
    pages = []
    for page_id in rng.sample(range(1000), 160):
        crawl_id = rng.randrange(20)
        resource = list(records)[crawl_id % 5 if rng.random() < 0.9 else 0]
        elements = rng.choices(records[resource], k=rng.choice([0, 1, 2, 2, 6, 6, 9]))
        elements += rng.sample(
            invalid_records, rng.choice([0, 0, 2]) if elements else 0
        )
        payload = json.dumps(
            elements, indent=rng.choice([None, 1]), ensure_ascii=page_id % 2 == 0
        )
        body = rng.choice(
            [payload] * 20
            + [None, "", payload[:-1], payload + "]", "{}", "null", " [ ]"]
        )
        offset = rng.choice([0, 0, 500, 500, 1000, 1500, 2500, 750])
        pages.append(
            page(page_id, offset, body, crawl_id=crawl_id, resource=resource)
            | {"http_status": rng.choice([200] * 10 + [None, 500])}
            | {"load_id": rng.choice(NEXT_LOAD_IDS)}
        )
    return pages


def _to_api_record(rng: Random, row: dict) -> dict:
    """Convert a landed row to its API representation, occasionally injecting schema drift."""
    record = {
        name: value
        for name, value in row.items()
        if value is not None and name != "load_id"
    }
    for name in record.keys() & JSON_COLUMNS:
        try:
            record[name] = json.loads(record[name])
        except ValueError:
            continue
    drift_overrides = [
        *({"hypes": "many", "value": "0.5"}, {"rating": 70, "value": 3}, {"name": 12}),
        *({"rating": "NaN", "value": "Infinity"}, {"created_at": 1.0, "game_id": True}),
        *(
            {"url": None, "Name": "x"},
            {"age band": {"min": 12}, "load_id": "1.2"},
            {"hypes": [1]},
        ),
    ]
    return record | rng.choice([{}] * 12 + drift_overrides)


def _random_listing(rng: Random) -> list[dict]:
    folders = [
        "games",
        "games",
        "popularity_primitives",
        "genres",
        "Games",
        "games_old",
        "",
    ]
    paths = {
        rng.choice(["landing"] * 9 + ["old/landing"])
        + f"/{rng.choice(folders)}/{rng.choice([''] * 9 + ['deep/'])}"
        + f"{rng.choice(PAST_LOAD_IDS + LATEST_LOAD_IDS)}.{rng.choice(['', 'a', 'b.c', 'd'])}"
        + rng.choice([".parquet"] * 9 + [".tmp", ".parquet\n"])
        for _ in range(150)
    }
    minutes = [
        quarter * 15 + delay for quarter in range(30) for delay in (0, 0, 0, 1e-7, 7)
    ]
    entries = [
        make_listing_entry(path, rng.choice(minutes), rng.randrange(3))
        for path in sorted(paths)
    ]
    return [*entries, make_listing_entry("landing/platforms/_temporary")]
