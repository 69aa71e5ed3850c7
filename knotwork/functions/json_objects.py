"""Strict parsing of JSON Lines (one object per line) using only built-in Spark expressions."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    struct,
    transform,
    when,
    xxhash64,
)

_JSON_WHITESPACE = " \t\r\n"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a string literal, capturing its contents only if it is a key.
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING_PATTERN = (
    rf'"(?:({_STRING_BODY_PATTERN})"(?=\s*:)|{_STRING_BODY_PATTERN}")'
)

# Captures everything up to the next number outside a string (group 1) and the number itself (group 2).
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"\d-]++|"{_STRING_BODY_PATTERN}")*+)([\d-][\d.eE+-]*+)'
)


def strip_whitespace(line: Column) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return btrim(line, lit(_JSON_WHITESPACE))


def is_json_object(line: Column) -> Column:
    """Check whether the line is exactly one valid JSON object, allowing surrounding whitespace.

    Spark's parser ignores anything after the first value, so `{"a": 1} junk` would pass. To catch this, the line is
    wrapped in an array with its own hash appended as a sentinel. The sentinel parses as the second element only if
    the line is a single complete value, and a line cannot spoof its own hash.
    """
    sentinel = xxhash64(line).cast("string")
    values = from_json(
        concat(lit("["), line, lit(","), sentinel, lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return strip_whitespace(line).startswith("{") & get(values, 1).eqNullSafe(sentinel)


def extract_fields(json_object: Column, field_names: Sequence[str]) -> Column:
    """Extract top-level fields into a struct. The last duplicate key wins, and non-strings are returned as JSON text.

    Spark's parser converts decimals to doubles, turning `1.10` into `1.1` and making long ids collide. To preserve
    them, numbers are quoted before parsing and wrapped in a unique marker that is stripped afterwards.
    """
    marker = f"<{uuid4().hex}>"
    escaped = regexp_replace(
        json_object, _NEXT_NUMBER_PATTERN, f'$1"{marker}$2{marker}"'
    )
    parsed = from_json(
        escaped,
        ", ".join(f"{name} string" for name in field_names),
        _STRICT_JSON_OPTIONS,
    )

    def strip_markers(record: Column) -> Column:
        return struct(
            *(
                regexp_replace(record[name], f'"?{marker}"?', "").alias(name)
                for name in field_names
            )
        )

    return transform(array(parsed), strip_markers)[0]


def extract_object_shape(json_object: Column) -> Column:
    """Replace every string value with an empty string. This reduces billions of records to a few distinct shapes."""
    return regexp_replace(json_object, _KEY_OR_STRING_PATTERN, '"$1"')


def infer_field_types(shape: Column) -> Column:
    """Return ordered (field, kind) pairs for an `extract_object_shape` result; kind is 'string', 'null' or 'other'."""

    def classify_field(entry: Column) -> Column:
        kind = (
            when(entry["value"].isNull(), "null")
            .when(entry["value"] == "", "string")
            .otherwise("other")
        )
        return struct(entry["key"].alias("field"), kind.alias("kind"))

    return transform(
        map_entries(from_json(shape, "map<string,string>")), classify_field
    )
