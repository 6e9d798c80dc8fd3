"""Test the strict JSON functions against Python's parser. Malformed inputs are synthetic."""

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from playshelf.functions.json_text import cover_struct, element_texts, id_array
from playshelf.plans.landing.records import parse_records
from tests.building import create_df, page, table
from tests.odd_catalogue import COVERS, ID_ARRAYS

EDGE_CASE_JSON = [
    *(
        '[{"id":3}]],"x":[[2]',
        '[1]],"text_ended":true}',
        '{}],"x":[1',
        '[1,{"a":1,"a":2},"2"]',
    ),
    '{"id":{"a":1,"a":2},"image_id":"\\":","url" : "x"}',
    '{"id":"1","image_id":"a","image_id":2}',
    *(
        "[1,]",
        "[NaN]",
        "[1e2,-0,1.0]",
        "[1]\n",
        "[1],[2]",
        "[9223372036854775807]",
        "[1]//",
    ),
    *(
        "[9223372036854775808,1]",
        '["{\\"id\\":1}",{"id":1}]',
        '["\\u007b"]',
        '["a\tb"]',
    ),
    *(
        '{"id":99999999999999999999,"image_id":"a","url":"b"}',
        '{"image_id":12,"url":[]}',
    ),
    '[{"id":1,"name":"a \\" b","cover":{"id":2}},null,{"id":3,"genres":[1,2]}]',
]
RESPONSE_BODIES = [
    '[{"id":1,"name":"","hypes":[1,{"id":7}],"rating":1e1,"genres":"[1]"},{"id":2,"genres":[1.0]}]',
    '[{"hypes":"3","id":3,"name":true,"rating":"1"},5,{"name":{"id":9},"id":4,"genres":{}}]',
    '[{"id":5,"hypes":99999999999999999999,"rating":70},{"id":6,"name":12,"rating":""}]',
]


def generate_mutations(originals: list[str]) -> set[str | None]:
    """Return the originals plus variants with one random deletion, insertion or replacement."""
    rng = Random(3)
    texts = {None, "", *originals}
    for text in rng.choices(originals, k=3000):
        position = rng.randrange(len(text) + 1)
        inserted = rng.choice(["", *'[]{},:" 01-.'])
        texts.add(
            text[:position] + inserted + text[position + rng.choice([0, 1, 2, 99]) :]
        )
    return texts


@pytest.fixture(scope="module")
def evaluate(spark):
    """Provide a helper that returns (text, Python value, Spark result) for each fuzzed input."""
    texts = generate_mutations(
        [text for text in COVERS + ID_ARRAYS + EDGE_CASE_JSON if text]
    )
    df = create_df(spark, [(text,) for text in texts], "text string")

    def evaluate_parser(parser):
        results = df.select("text", parser(F.col("text"))).collect()
        return [(text, try_parse_json(text), result) for text, result in results]

    return evaluate_parser


def try_parse_json(text):
    try:
        return json.loads(text or "", parse_constant=int)
    except ValueError:
        return None


def integer(value):
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def number(value):
    return float(value) if type(value) in (int, float) else None


def string(value):
    return value if isinstance(value, str) else None


def test_id_array_preserves_integer_positions_in_valid_arrays(evaluate):
    for text, value, ids in evaluate(id_array):
        assert ids == (
            list(map(integer, value)) if isinstance(value, list) else None
        ), text


def test_cover_struct_keeps_correctly_typed_fields_of_valid_objects(evaluate):
    for text, value, cover in evaluate(cover_struct):
        if isinstance(value, dict):
            id, image_id, url = map(value.get, ["id", "image_id", "url"])
            assert cover == (integer(id), string(image_id), string(url)), text
        else:
            assert cover is None, text


def test_only_object_elements_start_with_brace(evaluate):
    for text, value, elements in evaluate(element_texts):
        if isinstance(value, list):
            actual = [
                json.loads(e) if (e or "").startswith("{") else None for e in elements
            ]
            assert actual == [e if isinstance(e, dict) else None for e in value], text
        else:
            assert elements is None, text


def test_parse_records_extracts_correctly_typed_fields_from_objects_with_id(spark):
    bodies = dict(enumerate(generate_mutations(RESPONSE_BODIES + EDGE_CASE_JSON)))
    pages = table(
        spark, "api_pages", [page(id, 0, body) for id, body in bodies.items()]
    )
    actual = {id: [] for id in bodies}
    for row in parse_records(pages, "games", "page_id").collect():
        actual[row.page_id].append(
            (row.id, row.name, row.hypes, row.rating, try_parse_json(row.genres))
        )
    for id, body in bodies.items():
        elements = (
            try_parse_json(body) if isinstance(try_parse_json(body), list) else []
        )
        records = [
            e
            for e in elements
            if isinstance(e, dict) and integer(e.get("id")) is not None
        ]
        converters = {"id": integer, "name": string, "hypes": integer, "rating": number}
        expected = [
            (*[converters[f](r.get(f)) for f in converters], r.get("genres"))
            for r in records
        ]
        assert repr(actual[id]) == repr(expected), body


def test_duplicate_json_keys_do_not_drop_fields(spark):
    body = '[{"id":1,"name":{"a":1,"a":2},"new":1,"new":"[x]","hypes":3},{"id":2}]'
    records = parse_records(
        table(spark, "api_pages", [page(1, 0, body)]), "games"
    ).collect()
    assert [(row.id, row.name, row.hypes) for row in records] == [
        (1, None, 3),
        (2, None, None),
    ]
    assert records[0].extra_fields == {"name": '{"a":1,"a":2}', "new": '"[x]"'}
