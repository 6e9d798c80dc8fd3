"""Build small input tables from dicts. Omitted columns default to null."""

import json
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playshelf.metrics import VISITS, Metric
from playshelf.schemas import TABLES

LOAD_ID = "1744603200.5"
SECONDS_PER_DAY = 86_400
NOON = datetime(2025, 4, 14, 12, tzinfo=UTC)


def make_game(id: int, **overrides) -> dict:
    return {
        "id": id,
        "name": f"Game {id}",
        "updated_at": 1,
        "load_id": LOAD_ID,
    } | overrides


def make_reading(
    game_id: int | None, value: float | None, metric: Metric = VISITS, **overrides
) -> dict:
    return {
        "id": 1,
        "game_id": game_id,
        "popularity_type": metric.popularity_type,
        "external_popularity_source": metric.source,
        "value": value,
        "calculated_at": 0,
        "load_id": LOAD_ID,
    } | overrides


def make_lookup_rows(
    names: Mapping[int, str | None], column: str = "name"
) -> list[dict]:
    return [{"id": id, column: name, "load_id": LOAD_ID} for id, name in names.items()]


def page(page_id: int, offset: int, body: list | str | None, **overrides) -> dict:
    """Build an API response row. A list body is serialized as JSON; a string is used as is."""
    return {
        "page_id": page_id,
        "crawl_id": 1,
        "resource": "games",
        "page_offset": offset,
        "fetched_at": NOON,
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, list) else body,
        "load_id": LOAD_ID,
    } | overrides


def make_listing_entry(path: str, minute: float = 0, size: int = 1) -> dict:
    modified_at = NOON + timedelta(minutes=minute)
    return {"object_path": path, "modified_at": modified_at, "size_bytes": size}


def write_tables(data_dir: str | Path, **tables: Iterable[dict]) -> str:
    """Write all input tables, leaving unspecified ones empty."""
    for name, rows in (dict.fromkeys(TABLES, ()) | tables).items():
        add_file(data_dir, name, rows)
    return str(data_dir)


def add_file(
    data_dir: str | Path, name: str, rows: Iterable[dict], days_old: int = 0
) -> None:
    """Add a file to a table. Streams read files with the same `days_old` in insertion order."""
    folder = Path(data_dir) / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.iterdir()))
    path = folder / f"part-{file_index}.parquet"
    pq.write_table(_to_arrow_table(rows, TABLES[name]), path)
    os.utime(path, (NOON.timestamp() + file_index - days_old * SECONDS_PER_DAY,) * 2)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(_to_arrow_table(rows, TABLES[name]), TABLES[name])


def create_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as 'id bigint, name string'."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(_to_arrow_table(records, schema), schema)


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
