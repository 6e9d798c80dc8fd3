"""Strict JSON parsing.

Spark's JSON parsers are lenient: they ignore trailing content, accept single quotes, coerce 12 to
"12" and discard an entire array if one element has the wrong type. These helpers return null for
invalid JSON, and a type mismatch nulls only the affected value. Types are inferred from a value's
literal syntax, and results do not depend on the session configuration.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "parse_error",
}

# Matches the content between the quotes of a string in valid JSON.
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'

# Matches any string literal, capturing its content only if it is an object key.
_STRING = rf'"(?:({_STRING_CONTENT})(?="\s*+:)|{_STRING_CONTENT})"'

# A sample literal for each JSON type.
_SAMPLE_JSON_BY_TYPE = {
    "integer": "0",
    "float": "0.5",
    "string": '""',
    "boolean": "true",
    "array": "[]",
    "object": "{}",
    "null": "null",
}

# Fast path: nearly all ingested values match one of these patterns and can skip the JSON parser.
_ID = r"(?:0|[1-9][0-9]{0,17})"
_UNESCAPED = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_ID_ARRAY = rf"\A\[{_ID}(?:, ?{_ID})*+\]\z"
_PLAIN_COVER = rf'\A\{{"id":{_ID},"image_id":{_UNESCAPED},"url":{_UNESCAPED}\}}\z'


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse `text` as `data_type`; null unless it is exactly one valid JSON value of that type."""
    # The parser reaches the sentinel field only if the value is followed by whitespace alone, or if
    # the input closes the wrapper array itself. The array length check rejects the latter case.
    wrapped = F.concat(F.lit('{"text_value":['), text, F.lit('],"text_ended":true}'))
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    schema = f"text_value array<{data_type}>, text_ended boolean, parse_error string"
    return _evaluate_once(
        F.from_json(wrapped, schema, STRICT_OPTIONS),
        lambda parsed: F.when(
            parsed.text_ended
            & parsed.parse_error.isNull()
            & (F.size(parsed.text_value) == 1)
            & is_single_value,
            parsed.text_value[0],
        ),
    )


def element_texts(text: Column) -> Column:
    """Return a JSON array's elements as compact strings, or null if `text` is not a valid array.

    An element starts with a brace if and only if it is an object. JSON null becomes SQL null.
    """
    # Spark unquotes string elements. If that could make a string look like an object, parse a
    # second time to identify the strings and restore their quotes.
    is_ambiguous = text.contains('"{') | text.contains('"\\u007')
    elements = parse_json_strict(text, "array<string>")
    requoted = F.zip_with(
        elements, _parse_with_empty_strings(text, "array<string>"), _requote
    )
    return F.coalesce(F.when(is_ambiguous, requoted), elements)


def is_object(element_text: Column) -> Column:
    """Return whether an element from `element_texts` is a JSON object."""
    return element_text.startswith("{")


def parse_object_elements(
    elements: Column, parse: Callable[[Column], Column]
) -> Column:
    """Apply `parse` to each object from `element_texts`; other elements become null.

    This is the slow fallback for arrays that cannot be read in a single typed parse.
    """
    return F.transform(elements, lambda item: F.when(is_object(item), parse(item)))


def parse_raw_fields(object_text: Column) -> Column:
    """Parse a valid object into a map of raw JSON values, keeping the last value for each key."""
    bare = F.from_json(object_text, "map<string, string>")
    blanked = _parse_with_empty_strings(object_text, "map<string, string>")
    return F.map_zip_with(
        _evaluate_once(bare, last_of_each),
        _evaluate_once(blanked, last_of_each),
        lambda _, value, blanked_value: F.coalesce(
            _requote(value, blanked_value), F.lit("null")
        ),
    )


def infer_field_types(text: Column) -> Column:
    """For each object in a JSON array, map its field names to variants of the matching type.

    Use `variant_json_type` to get the type names. Duplicate keys may be retained in the map.
    """

    def infer_from_text(object_text: Column) -> Column:
        samples = F.create_map(
            *(F.lit(part) for pair in _SAMPLE_JSON_BY_TYPE.items() for part in pair)
        )
        members = _parse_with_empty_strings(object_text, "map<string, string>")
        return F.transform_values(
            members, lambda _, value: F.parse_json(samples[infer_json_type(value)])
        )

    # Variant parsing loses the literal form of very long numbers and may reject duplicate keys.
    fast_path = F.when(
        ~text.rlike(r"\d{19}"), parse_json_strict(text, "array<map<string, variant>>")
    )
    return F.coalesce(
        fast_path, parse_object_elements(element_texts(text), infer_from_text)
    )


def variant_json_type(variant_schema: Column) -> Column:
    """Map the `schema_of_variant` of an `infer_field_types` value to its `infer_json_type` name."""
    outer_type = F.lower(F.regexp_extract(variant_schema, "[A-Z]+", 0))
    return (
        F.when(outer_type == "bigint", "integer")
        .when(outer_type.isin("decimal", "double"), "float")
        .when(outer_type.isin(*_SAMPLE_JSON_BY_TYPE), outer_type)
        .otherwise("null")
    )


def last_of_each(members: Column) -> Column:
    """Deduplicate the keys of a parsed object, keeping the last value for each."""
    keys = F.map_keys(members)

    def get_last_entry(key: Column) -> Column:
        reverse_index = F.array_position(F.reverse(keys), key).cast("int")
        return F.element_at(F.map_entries(members), -reverse_index)

    deduplicated = F.map_from_entries(
        F.transform(F.array_distinct(keys), get_last_entry)
    )
    return F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), deduplicated
    ).otherwise(members)


def infer_json_type(text: Column) -> Column:
    """Infer a value's JSON type from its text. Integers have no fraction or exponent."""
    first_char = F.substring(text, 1, 1)
    return (
        F.when(text.isNull() | (first_char == "n"), "null")
        .when(first_char.isin("", '"'), "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(F.btrim(text, F.lit("-0123456789")) == "", "integer")
        .otherwise("float")
    )


def as_integer(text: Column) -> Column:
    """Parse a JSON integer as bigint; null for other types or on overflow."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def as_string(text: Column) -> Column:
    """Unquote and unescape a JSON string; null for other types."""
    return F.when(text.startswith('"'), F.get_json_object(text, "$"))


def id_array(text: Column) -> Column:
    """Parse a JSON array as bigints, replacing non-integer elements with null.

    Returns null if `text` is not a valid JSON array.
    """
    fast_path = F.split(F.btrim(text, F.lit("[]")), ",").cast("array<bigint>")
    is_valid = text.isNotNull() & parse_json_strict(text, "array<string>").isNotNull()
    parsed = F.transform(_parse_with_empty_strings(text, "array<string>"), as_integer)
    return F.when(text.rlike(_PLAIN_ID_ARRAY), fast_path).when(is_valid, parsed)


def cover_struct(text: Column) -> Column:
    """Parse cover JSON into a struct of id, image_id and url; null if it is not a valid object."""
    fast_path = F.struct(
        F.substring_index(F.substring_index(text, ",", 1), ":", -1)
        .cast("bigint")
        .alias("id"),
        _extract_nth_quoted(text, 3).alias("image_id"),
        _extract_nth_quoted(text, 5).alias("url"),
    )
    schema = "struct<id: string, image_id: string, url: string>"
    parsed = F.zip_with(
        F.array(parse_json_strict(text, schema)),
        F.array(_parse_with_empty_strings(text, schema)),
        lambda bare, blanked: F.when(
            bare.isNotNull(),
            F.struct(
                as_integer(blanked["id"]).alias("id"),
                F.when(blanked["image_id"] == "", bare["image_id"]).alias("image_id"),
                F.when(blanked["url"] == "", bare["url"]).alias("url"),
            ),
        ),
    )
    return F.when(text.rlike(_PLAIN_COVER), fast_path).when(text.isNotNull(), parsed[0])


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _parse_with_empty_strings(text: Column, data_type: str) -> Column:
    """Parse valid JSON with every string value emptied, to distinguish "12" from 12."""
    return F.from_json(F.regexp_replace(text, _STRING, '"$1"'), data_type)


def _requote(bare: Column, blanked: Column) -> Column:
    """Re-encode `bare` as JSON if it was a string, i.e. empty after `_parse_with_empty_strings`."""
    return F.when(
        blanked == "", F.btrim(F.to_json(F.array(bare)), F.lit("[]"))
    ).otherwise(bare)


def _extract_nth_quoted(text: Column, n: int) -> Column:
    return F.substring_index(F.substring_index(text, '"', 2 * n), '"', -1)
