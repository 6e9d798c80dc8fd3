"""Tests for landing raw API pages. All responses, including malformed ones, are synthetic."""

import json
from pathlib import Path

from playshelf.plans.landing.audits import audit_crawls, inventory_fields
from playshelf.plans.landing.land import (
    land_new_loads,
    land_page_files,
    land_pages,
    land_resource,
    landing_log,
)
from playshelf.plans.landing.new_fields import with_new_fields
from playshelf.sources.inputs import landing_table
from tests.building import LOAD_ID, page, table
from tests.comparing import rows_of

CRAWL_PAGES = [
    page(1, 0, [{"id": 90}], http_status=500),
    page(2, 0, '[{"id":91},{"id"'),
    page(3, 0, [{"id": 1}, None, {"id": "2"}, {"id": 1}]),
    page(4, 0, [{"id": 92}]),
    page(5, 500, None, http_status=None),
    page(6, 1000, [{"id": 3}]),
    page(7, 1000, []),
    page(8, 1500, " [\n] "),
    page(9, 2000, [{"id": 93}]),
]


def test_every_response_is_landed_or_quarantined_with_reason(spark, output_dir):
    summary = land_pages(table(spark, "api_pages", CRAWL_PAGES), output_dir)
    assert rows_of(summary) == [("games", LOAD_ID, 9, 3, 3, 2, 2)]
    assert rows_of(spark.read.parquet(f"{output_dir}/landing/games"), "id") == [
        (1,),
        (1,),
        (3,),
    ]
    quarantined = landing_log(spark, output_dir, "set_aside").read()
    assert rows_of(quarantined, "page_id", "position", "reason", "content") == [
        (1, None, "http_500", '[{"id": 90}]'),
        (2, None, "not_a_json_array", '[{"id":91},{"id"'),
        (3, 2, "not_an_object", "null"),
        (3, 3, "no_integer_id", '{"id":"2"}'),
        (4, None, "repeated_offset", None),
        (5, None, "no_reply", None),
        (7, None, "repeated_offset", None),
        (9, None, "after_empty_page", None),
    ]


def test_landing_is_idempotent_and_preserves_other_loads(spark, output_dir):
    first_load = table(spark, "api_pages", [page(1, 0, [{"id": 1}], load_id="1.1")])
    second_load = table(spark, "api_pages", [page(1, 0, [{"id": 2}], load_id="1.10")])
    for pages in (first_load, second_load, second_load):
        land_pages(pages, output_dir)
    landed = landing_table(spark, output_dir, "games").read()
    assert rows_of(landed, "id", "load_id") == [(1, "1.1"), (2, "1.10")]
    summaries = landing_log(spark, output_dir, "load_summary").read()
    assert rows_of(summaries, "load_id", "records") == [("1.1", 1), ("1.10", 1)]


def test_incremental_landing_writes_only_new_loads(spark, output_dir):
    def list_files():
        return set(Path(output_dir).glob("landing/games/*/*.parquet"))

    pages = [page(n, 0, [{"id": n}], crawl_id=n, load_id=f"{n}.1") for n in (1, 2)]
    land_new_loads(table(spark, "api_pages", pages[:1]), output_dir)
    files_before = list_files()
    land_new_loads(table(spark, "api_pages", pages), output_dir)
    assert files_before < list_files()
    assert rows_of(landing_table(spark, output_dir, "games").read(), "id") == [
        (1,),
        (2,),
    ]


def test_unknown_and_mistyped_fields_are_preserved_as_json(spark, output_dir):
    valid_fields = {
        "id": 1,
        "summary": 'a "b"\né',
        "rating": 70,
        "cover": {"id": 2},
        "genres": "none",
    }
    extra_fields = {
        "name": 12,
        "hypes": "many",
        "age": {"min": [12]},
        "load_id": "forged",
    }
    pages = table(
        spark, "api_pages", [page(1, 0, [valid_fields | extra_fields, {"id": 2}])]
    )
    drifted, conforming = (
        land_resource(pages, "games", output_dir).orderBy("id").collect()
    )
    assert (drifted.summary, drifted.rating, drifted.load_id) == (
        'a "b"\né',
        70.0,
        LOAD_ID,
    )
    assert (drifted.cover, drifted.genres, drifted.name, drifted.hypes) == (
        '{"id":2}',
        '"none"',
        None,
        None,
    )
    assert {
        name: json.loads(text) for name, text in drifted.extra_fields.items()
    } == extra_fields
    assert conforming.extra_fields is None


def test_response_files_are_landed_like_api_pages_table(spark, data_dir, output_dir):
    resource_dir = Path(data_dir, LOAD_ID, "genres")
    resource_dir.mkdir(parents=True)
    files = {
        "0.json": '[{"id":1,"name":"É"}]',
        "500.json": "[]",
        "1000.json": '[{"id":2}]',
    }
    for name, body in (files | {"notes.txt": "no page"}).items():
        (resource_dir / name).write_text(body, encoding="utf-8")
    summary = land_page_files(spark, data_dir, output_dir)
    assert rows_of(summary) == [("genres", LOAD_ID, 3, 2, 1, 1, 0)]
    assert rows_of(landing_table(spark, output_dir, "genres").read()) == [
        (1, "É", LOAD_ID, None)
    ]


def test_audit_detects_offset_gaps_and_missing_final_pages(spark):
    extra_pages = [
        page(10, 0, [], crawl_id=2),
        page(11, 10**12, [{"id": 1}], crawl_id=3),
    ]
    assert rows_of(
        audit_crawls(table(spark, "api_pages", CRAWL_PAGES + extra_pages))
    ) == [
        (1, 9, 3, 1500, 1, 1, False),
        (2, 1, 0, 0, 0, 0, True),
        (3, 1, 0, None, 2 * 10**9, 0, False),
    ]


def test_inventory_distinguishes_integers_from_floats(spark):
    body = '[{"a":1,"A":null},{"\\u0061":1.0,"A":[{"b":1}]},{"a":1e2},{},7]'
    fields = inventory_fields(table(spark, "api_pages", [page(1, 0, body)]))
    assert rows_of(fields.drop("resource")) == [
        ("A", "array", 1, 4, False),
        ("A", "null", 1, 4, False),
        ("a", "float", 2, 4, True),
        ("a", "integer", 1, 4, True),
    ]


def test_inventory_infers_numeric_types_from_literals_and_counts_duplicate_keys_once(
    spark,
):
    members = [
        '"a":' + "9" * 40,
        f'"b":{10**19}.0',
        '"c":1,"c":"1"',
        '"d":{"x":1,"x":2}',
    ]
    body = "[{" + ",".join([*members, '"e\\":" : "\\":","f":1e300']) + "}]"
    fields = inventory_fields(table(spark, "api_pages", [page(1, 0, body)]))
    types = dict(a="integer", b="float", c="string", d="object") | {
        'e":': "string",
        "f": "float",
    }
    assert rows_of(fields.drop("resource")) == [
        (*entry, 1, 1, False) for entry in types.items()
    ]


def test_land_resource_returns_only_input_loads(spark, output_dir):
    def land_records(load_id: str, records: list):
        pages = table(spark, "api_pages", [page(1, 0, records, load_id=load_id)])
        return rows_of(land_resource(pages, "games", output_dir), "id")

    assert (land_records("1.1", [{"id": 1}]), land_records("2.1", [{"id": 2}])) == (
        [(1,)],
        [(2,)],
    )
    assert land_records("2.1", []) == []
    assert rows_of(spark.read.parquet(f"{output_dir}/landing/games"), "id") == [(1,)]


def test_new_fields_become_columns_with_inferred_common_type(spark, output_dir):
    records = [
        {
            "id": 1,
            "age": 12,
            "share": 1,
            "free": True,
            "slug": 'a "b"',
            "tags": [1],
            "Odd Name": 0,
        },
        {"id": 2, "age": None, "share": 0.5, "tags": "none", "name": 5},
    ]
    pages = table(spark, "api_pages", [page(1, 0, records, resource="genres")])
    evolved = with_new_fields(land_resource(pages, "genres", output_dir))
    types = dict(
        age="bigint", free="boolean", share="double", slug="string", tags="string"
    )
    types = {"field_odd_name_196cbf209b48": "bigint"} | types
    assert evolved.dtypes[4:] == list(types.items())
    expected = [
        (1, 0, 12, True, 1.0, 'a "b"', "[1]"),
        (2, None, None, None, 0.5, None, '"none"'),
    ]
    assert rows_of(evolved, "id", *types) == expected
