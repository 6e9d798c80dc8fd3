"""Typed columns for the fields that the service sends although no schema declares them."""

import hashlib
import re
from collections import Counter
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from playshelf.functions.json_text import as_integer, as_string, infer_json_type
from playshelf.plans.landing.records import EXTRA_FIELDS

# The types of new fields in the order of preference, each with the type of its column.
FIELD_TYPES = {
    "boolean": "boolean",
    "bigint": "bigint",
    "double": "double",
    "string": "string",
    "json": "string",
}

# The kinds of values that fit each type. JSON text fits them all.
_COMPATIBLE_KINDS = {
    "boolean": {"boolean"},
    "bigint": {"bigint"},
    "double": {"bigint", "integer", "float"},
    "string": {"string"},
}

_IDENTIFIER_PATTERN = re.compile("[A-Za-z][A-Za-z0-9_]{0,127}")


def with_new_fields(landed: DataFrame) -> DataFrame:
    """Add a column for every undeclared field that has a value in some record.

    The column's metadata holds the `field` as it was sent and its `data_type`.
    """
    types = infer_new_field_types(landed)
    names = column_names(types, landed.columns)
    columns = [
        _cast_field(field, data_type).alias(
            names[field], metadata={"field": field, "data_type": data_type}
        )
        for field, data_type in sorted(types.items())
    ]
    return landed.select("*", *columns)


def infer_new_field_types(landed: DataFrame) -> dict[str, str]:
    """For each undeclared field, the first of `FIELD_TYPES` that fits all its non-null values.

    All records are looked at, but only one row per field leaves the executors.
    """
    value = F.col("value")
    declared = landed.drop(EXTRA_FIELDS).columns
    kind = F.when(as_integer(value).isNotNull(), "bigint").otherwise(
        infer_json_type(value)
    )
    fields = (
        landed.select(F.explode(EXTRA_FIELDS))
        .where(~F.col("key").isin(declared) & (value != "null"))
        .groupBy("key")
        .agg(F.collect_set(kind))
    )
    return {
        field: _first_compatible_type(set(kinds)) for field, kinds in fields.collect()
    }


def column_names(fields: Collection[str], taken: Collection[str]) -> dict[str, str]:
    """A column name for each field, which even a tool that ignores case can tell from all others.

    A plain name stays as it is. Of names that differ only in case, the one in lower case does.
    Any other is made plain and followed by a digest of the name as it was sent.
    """
    spellings = Counter(name.lower() for name in (*fields, *taken))

    def name_of(field: str) -> str:
        is_free = spellings[field.lower()] == 1 or (
            field.islower() and field not in taken
        )
        if is_free and _IDENTIFIER_PATTERN.fullmatch(field):
            return field
        words = re.findall("[a-z0-9]+", field[:64].lower())
        return "_".join(
            ["field", *words, hashlib.sha256(field.encode()).hexdigest()[:12]]
        )

    return {field: name_of(field) for field in fields}


def get_new_columns(table: DataFrame) -> list[StructField]:
    """The columns that `with_new_fields` has added, also after the table was stored."""
    return [column for column in table.schema if "field" in column.metadata]


def _first_compatible_type(kinds: set[str]) -> str:
    return next(
        (name for name, fitting in _COMPATIBLE_KINDS.items() if kinds <= fitting),
        "json",
    )


def _cast_field(field: str, data_type: str) -> Column:
    text = F.nullif(F.col(EXTRA_FIELDS)[field], F.lit("null"))
    return (
        as_string(text) if data_type == "string" else text.cast(FIELD_TYPES[data_type])
    )
