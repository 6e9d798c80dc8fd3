"""Schemas of the landed catalogue tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


GAMES = _build_schema(
    id=BIGINT,
    name=STRING,
    first_release_date=BIGINT,
    created_at=BIGINT,
    updated_at=BIGINT,
    cover=STRING,
    parent_game=BIGINT,
    url=STRING,
    game_type=BIGINT,
    game_status=BIGINT,
    genres=STRING,
    platforms=STRING,
    hypes=BIGINT,
    rating=DOUBLE,
    rating_count=BIGINT,
    total_rating=DOUBLE,
    total_rating_count=BIGINT,
    aggregated_rating=DOUBLE,
    aggregated_rating_count=BIGINT,
    summary=STRING,
    load_id=STRING,
)

POPULARITY = _build_schema(
    id=BIGINT,
    game_id=BIGINT,
    popularity_type=BIGINT,
    external_popularity_source=BIGINT,
    value=DOUBLE,
    calculated_at=BIGINT,
    load_id=STRING,
)

NAMED_LOOKUP = _build_schema(id=BIGINT, name=STRING, load_id=STRING)

# Resources ingested from the API every night.
RESOURCES = {
    "games": GAMES,
    "popularity_primitives": POPULARITY,
    "popularity_types": NAMED_LOOKUP,
    "external_game_sources": NAMED_LOOKUP,
    "game_statuses": _build_schema(id=BIGINT, status=STRING, load_id=STRING),
    "game_types": _build_schema(id=BIGINT, type=STRING, load_id=STRING),
    "genres": NAMED_LOOKUP,
    "platforms": NAMED_LOOKUP,
}

# Maps a resource to the history table that holds its earlier loads.
HISTORIES = {"games": "games_history", "popularity_primitives": "popularity_history"}

# Fallback schema for resources not listed above.
UNKNOWN_RESOURCE = _build_schema(id=BIGINT, load_id=STRING)

# String columns that hold JSON-encoded nested values.
JSON_COLUMNS = ("cover", "genres", "platforms")

TABLES = {
    **RESOURCES,
    "games_history": StructType([field for field in GAMES if field.name != "summary"]),
    "popularity_history": POPULARITY,
    "api_pages": _build_schema(
        page_id=BIGINT,
        crawl_id=BIGINT,
        resource=STRING,
        page_offset=BIGINT,
        fetched_at=TimestampType(),
        http_status=IntegerType(),
        body=STRING,
        load_id=STRING,
    ),
    "landed_files": _build_schema(
        object_path=STRING, modified_at=TimestampType(), size_bytes=BIGINT
    ),
}
