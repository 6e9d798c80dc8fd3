"""Tests for schema evolution: propagating undeclared fields from raw pages to source tables."""

import json

import pyarrow.parquet as pq

from playshelf.plans.landing.new_fields import column_names, get_new_columns
from playshelf.plans.warehouse.dictionary import register_warehouse
from playshelf.plans.warehouse.growth import source_schema_growth
from playshelf.sources.inputs import source_table
from tests.building import add_file, make_lookup_rows, page, write_tables
from tests.comparing import rows_of

# Field name -> (raw JSON values, inferred type, stored values).
TYPE_INFERENCE_CASES = {
    "flag": (["true", "false", "null"], "boolean", [True, False]),
    "count": (
        ["9223372036854775807", "-9223372036854775808"],
        "bigint",
        [2**63 - 1, -(2**63)],
    ),
    "too_long": (["1", "9223372036854775808"], "double", [1.0, 2.0**63]),
    "fraction": (["1", "2.0"], "double", [1.0, 2.0]),
    "exponent": (["1e2"], "double", [100.0]),
    "quoted": (['"12"', '"null"', '""'], "string", ["12", "null", ""]),
    "escaped": (
        ['"a\\"\\u00e9\\n"', '" [1] "', '"{}"'],
        "string",
        ['a"é\n', " [1] ", "{}"],
    ),
    "mixed": (["12", '"12"', "true"], "json", ["12", '"12"', "true"]),
    "nested": (['{ "a": [1, null] }', "[]"], "json", ['{"a":[1,null]}', "[]"]),
    "never_filled": (["null", "null"], None, []),
}


def filled(result) -> list[tuple]:
    """Return sorted (field, id, type, value) tuples; assert the other four value columns are null."""
    rows = result.collect()
    assert all(row[4:].count(None) == 4 for row in rows)
    return sorted(
        (row.field, row.id, row.data_type, row[f"{row.data_type}_value"])
        for row in rows
    )


def test_infers_first_type_compatible_with_all_values(spark, data_dir):
    def make_body(id: int) -> str:
        members = [
            f'"{name}": {raw[id]}'
            for name, (raw, *_) in TYPE_INFERENCE_CASES.items()
            if id < len(raw)
        ]
        return f'[{{"id": {id}, {", ".join(members)}}}]'

    write_tables(
        data_dir, api_pages=[page(id, id * 500, make_body(id)) for id in (2, 0, 1)]
    )
    assert filled(source_schema_growth(spark, data_dir)) == sorted(
        (name, id, data_type, value)
        for name, (_, data_type, stored) in TYPE_INFERENCE_CASES.items()
        for id, value in enumerate(stored)
    )


def test_arbitrary_field_names_become_columns_without_affecting_known_columns(
    spark, data_dir, output_dir
):
    names = [
        "Name",
        "ID",
        "age",
        "Age",
        "AGE",
        "minAge",
        "a.b",
        "a b",
        "a`b",
        "",
        "größe",
    ]
    names += ["extra_fields", "_metadata", "cell", "field", "load", "select", "${x}"]
    record = {"id": 1, "name": "Kept", "hypes": "many", "load_id": "own"}
    body = json.dumps([record | {name: index for index, name in enumerate(names)}] * 2)
    write_tables(data_dir, api_pages=[page(1, 0, body.replace('"age"', '"\\u0061ge"'))])
    expected = [(name, 1, "bigint", index) for index, name in enumerate(names)] * 2
    assert filled(source_schema_growth(spark, data_dir, output_dir)) == sorted(expected)

    register_warehouse(spark, output_dir, "grown")
    actual = rows_of(spark.table("grown.games"), "id", "name", "hypes", "age", "minAge")
    assert actual == [(1, "Kept", None, 2, 5)] * 2


def test_generated_column_names_do_not_depend_on_other_fields():
    standalone_name = column_names(["age rating"], ["id"])["age rating"]
    names_by_field = column_names(["age-rating", "age rating"], ["id"])
    assert standalone_name.startswith("field_age_rating_")
    assert (
        names_by_field["age rating"] == standalone_name != names_by_field["age-rating"]
    )


def test_hundreds_of_sparse_fields_all_become_columns(spark, data_dir, output_dir):
    records = [{"id": id, f"f{id}": id} for id in range(300)]
    write_tables(data_dir, api_pages=[page(1, 0, records, resource="genres")])
    expected = sorted((f"f{id}", id, "bigint", id) for id in range(300))
    assert filled(source_schema_growth(spark, data_dir, output_dir)) == expected
    (table_dir,) = source_table(spark, output_dir, "genres").folders()
    assert {name for name, *_ in expected} <= set(pq.read_table(table_dir).column_names)


def test_each_run_rebuilds_new_columns_from_latest_load(spark, data_dir, output_dir):
    def run_schema_evolution() -> tuple[list, list]:
        values = filled(source_schema_growth(spark, data_dir, output_dir))
        games = source_table(spark, output_dir, "games").read()
        return values, [column.simpleString() for column in get_new_columns(games)]

    first_page = page(1, 0, [{"id": 1, "old": 1, "age": 7}], load_id="1.1")
    write_tables(
        data_dir, api_pages=[first_page], genres=make_lookup_rows({4: "Given"})
    )
    expected = [("age", 1, "bigint", 7), ("old", 1, "bigint", 1)]
    assert (
        run_schema_evolution()
        == run_schema_evolution()
        == (expected, ["age:bigint", "old:bigint"])
    )

    second_page = page(2, 0, [{"id": 2, "age": "7+"}], load_id="2.1", crawl_id=2)
    add_file(
        data_dir, "api_pages", [second_page, page(3, 0, [], load_id="3.1", crawl_id=3)]
    )
    assert run_schema_evolution() == ([("age", 2, "string", "7+")], ["age:string"])
    assert rows_of(source_table(spark, output_dir, "genres").read(), "name") == [
        ("Given",)
    ]
