"""Compare Spark results with DuckDB results computed from the same files."""

import json
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from playshelf.plain_sql import read_statement
from playshelf.schemas import JSON_COLUMNS, TABLES


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run SQL in DuckDB, with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(
    result: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that `result` has the columns, types and rows of the named query, in any row order."""
    actual = result.toArrow()
    expected = run_sql(data_dir, read_statement(query_name))
    assert _column_types(actual) == _column_types(expected)
    # Landing jobs do not guarantee whitespace or key order in the JSON they write.
    json_columns = JSON_COLUMNS if query_name == "land_games" else ("json_value",)
    assert_same_rows(
        _normalize_rows(actual, json_columns), _normalize_rows(expected, json_columns)
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected = result.select(*columns) if columns else result
    rows = map(tuple, selected.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def get_type_name(data_type: pa.DataType) -> str:
        if pa.types.is_timestamp(data_type):
            return "timestamp" if data_type.tz else "timestamp_ntz"
        return str(data_type)

    return [(field.name, get_type_name(field.type)) for field in table.schema]


def _normalize_rows(table: pa.Table, json_columns) -> list[tuple]:
    def normalize_value(name: str, value):
        if name in json_columns and value is not None:
            return json.dumps(json.loads(value), sort_keys=True)
        if isinstance(value, datetime) and value.tzinfo:
            return round(value.timestamp() * 1_000_000)
        return value

    return [
        tuple(normalize_value(*cell) for cell in row.items())
        for row in table.to_pylist()
    ]


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_values,
        [value is None for value in row],
        [v for v in row if isinstance(v, float)],
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return left == right
