"""Parse the JSON elements of API pages into typed rows."""

import functools
import threading
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructField, StructType

from playshelf.functions.json_text import (
    STRICT_OPTIONS,
    element_texts,
    parse_raw_fields,
)
from playshelf.plans.landing.pages import is_http_ok
from playshelf.schemas import JSON_COLUMNS, RESOURCES, STRING, UNKNOWN_RESOURCE

EXTRA_FIELDS = "extra_fields"

_parser_lock = threading.Lock()


def landed_schema(resource: str) -> StructType:
    """Return the output schema of `parse_records`."""
    declared = RESOURCES.get(resource, UNKNOWN_RESOURCE)
    return StructType([*declared, StructField(EXTRA_FIELDS, MapType(STRING, STRING))])


def parse_records(pages: DataFrame, resource: str, *page_columns: str) -> DataFrame:
    """Return one row per object with an integer id in the valid pages of `resource`.

    A declared field that is missing or has the wrong type is null. Undeclared fields and values of
    the wrong type are preserved as JSON text in the `extra_fields` map. Only records that may
    contain such fields are parsed field by field.
    """
    fields = [
        f for f in RESOURCES.get(resource, UNKNOWN_RESOURCE) if f.name != "load_id"
    ]
    field_names = [field.name for field in fields]
    passthrough_columns = ["load_id", *page_columns]
    with _parser_lock:
        texts, members = _untyped_parsers()
    return (
        pages.where((F.col("resource") == resource) & is_http_ok())
        .withColumn("texts", texts)
        .select(*passthrough_columns, F.inline_outer(_parse_objects(fields)))
        .where("typed.id IS NOT NULL")
        .withColumn("members", F.when(_may_have_extra_fields(fields), members))
        .select(*passthrough_columns, "members", *map(_landed_value, fields))
        .select(
            *field_names,
            *passthrough_columns,
            _collect_extra_fields(field_names).alias(EXTRA_FIELDS),
        )
    )


@functools.cache
def _untyped_parsers() -> tuple[Column, Column]:
    """Build the parsers shared by all resources, cached to save hundreds of JVM calls."""
    return element_texts(F.col("body")), parse_raw_fields(F.col("text"))


def _parse_objects(fields: Sequence[StructField]) -> Column:
    """Zip each element's parsed declared fields (`typed`) with its raw JSON (`text`)."""
    schema_ddl = StructType(list(fields)).simpleString()
    options = ", ".join(
        f"'{name}', '{value}'" for name, value in STRICT_OPTIONS.items()
    )
    fast_path = f"""if(forall(texts, item -> item IS NULL OR startswith(item, '{{')),
                     from_json(body, 'array<{schema_ddl}>', map({options})), NULL)"""
    fallback = f"""transform(texts, item ->
        if(startswith(item, '{{'), from_json(item, '{schema_ddl}', map({options})), NULL))"""
    parsed = F.expr(f"coalesce({fast_path}, {fallback})")
    return F.arrays_zip(parsed.alias("typed"), F.col("texts").alias("text"))


def _may_have_extra_fields(fields: Sequence[StructField]) -> Column:
    """Check whether a record's compact JSON may have fields that its typed columns lose or coerce.

    Keys are counted by the quote before their colon. String columns accept any JSON type, so a
    coerced value is detected by its text directly following the colon. String values in JSON
    columns are also flagged, because parsing strips their quotes.
    """

    def count_keys_sql(text: str) -> str:
        return f"""coalesce(octet_length({text}) - octet_length(replace({text}, '":', ':')), 0)"""

    parsed_counts = [f"int(typed.{field.name} IS NOT NULL)" for field in fields]
    coercion_checks = []
    for name in (field.name for field in fields if field.dataType == STRING):
        if name in JSON_COLUMNS:
            parsed_counts.append(count_keys_sql(f"typed.{name}"))
        first_char = "'\"'" if name in JSON_COLUMNS else f"left(typed.{name}, 1)"
        coercion_checks.append(f"""contains(text, '"{name}":' || {first_char})""")
    return F.expr(
        " OR ".join(
            [
                f"{count_keys_sql('text')} > {' + '.join(parsed_counts)}",
                *coercion_checks,
            ]
        )
    )


def _landed_value(field: StructField) -> Column:
    # String columns accept any JSON type: null out coerced values, and restore quotes in JSON text.
    value = f"typed.{field.name}"
    raw_value = f"members['{field.name}']"
    if field.name in JSON_COLUMNS:
        value = f"if(startswith({raw_value}, '\"'), {raw_value}, {value})"
    elif field.dataType == STRING:
        value = f"if(members IS NULL OR startswith({raw_value}, '\"'), {value}, NULL)"
    return F.expr(value).alias(field.name)


def _collect_extra_fields(field_names: Sequence[str]) -> Column:
    """Return a map of the fields that populate no column in `field_names`, or null if none."""
    populated_count = " + ".join(f"int({name} IS NOT NULL)" for name in field_names)
    populated_cases = " ".join(
        f"WHEN '{name}' THEN {name} IS NOT NULL" for name in field_names
    )
    extra_fields = f"map_filter(members, (key, member) -> NOT CASE key {populated_cases} ELSE false END)"
    return F.expr(f"if(size(members) > {populated_count}, {extra_fields}, NULL)")
