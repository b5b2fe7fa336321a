"""Strict, typed JSON parsing using Spark's VARIANT type.

Spark's JSON reader coerces types: a number in a string field becomes a string, and one bad field can invalidate the
whole object. A variant preserves the JSON type of every value, so each field can be cast or nulled independently.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    transform,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType, StructType

from showlake.functions.binding import let

# Schemas for reading a JSON object: a map to capture all fields, or an empty struct to only check it is an object.
VARIANT_MAP_SCHEMA = "map<string,variant>"
EMPTY_STRUCT_SCHEMA = "struct<>"

# Variants are built recursively, and the parser limits nesting to 1,000 levels. Skipped values need no such limit.
MAX_DEPTH = 900
_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. By default Spark rejects the whole document.

    The setting is read whenever a plan is optimized, so it must stay enabled for the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_array(text: Column) -> Column:
    """Parse ``text`` into an array of variants, returning null unless it is exactly one well-formed JSON array.

    Arrays and objects at nesting depth ``MAX_DEPTH`` may be parsed as empty.
    """
    is_valid_array = text.rlike(r"\A\s*\[") & is_valid_json(text)
    return coalesce(
        _parse_elements(text),
        when(is_valid_array, let(_truncate_deep_nesting(text), _parse_elements)),
    )


def is_valid_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value, of any size and depth.

    Only a single JSON value is valid both as a field value and as the contents of an array.
    """
    digest = xxhash64(text)

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = concat(
            lit('[{"value":' + prefix),
            text,
            lit(suffix + '},{"end":'),
            digest,
            lit("}]"),
        )
        parsed = from_json(
            wrapped,
            "array<struct<end:bigint>>",
            {**_STRICT_JSON_OPTIONS, "maxNestingDepth": _UNLIMITED},
        )
        return get(parsed, 1)["end"].eqNullSafe(digest)

    return parses_when_wrapped("", "") & parses_when_wrapped("[", "]")


def truncate_long_numbers(text: Column) -> Column:
    """Truncate integer parts longer than 18 digits to their first digit, so each JSON number keeps its type.

    VARIANT parses very long integers as decimals or doubles, and some very long fractions as zero-scale decimals.
    """
    return regexp_replace(
        text, rf"({_JSON_STRING_PATTERN})|(?<![\d.])([1-9])\d{{18,}}+", "$1$2"
    )


def _parse_elements(text: Column) -> Column:
    """Parse a JSON array wrapped as ``[text, [digest]]`` to detect trailing content, which Spark's parser ignores."""
    digest = xxhash64(text)
    pair = from_json(
        concat(lit("["), text, lit(",["), digest, lit("]]")),
        "array<array<variant>>",
        _STRICT_JSON_OPTIONS,
    )
    return let(
        pair,
        lambda pair: when(get(get(pair, 1), 0).try_cast("bigint") == digest, pair[0]),
    )


def _truncate_deep_nesting(text: Column) -> Column:
    """Remove the contents of arrays and objects at nesting depth ``MAX_DEPTH`` from well-formed JSON."""

    def make_state(depth: Column, index: Column, boundaries: Column) -> Column:
        return struct(
            depth.alias("depth"), index.alias("place"), boundaries.alias("cuts")
        )

    def update_state(acc: Column, token: Column) -> Column:
        depth = acc["depth"]
        index = acc["place"]
        boundaries = acc["cuts"]
        opens = token.isin("[", "{").cast("int")
        closes = token.isin("]", "}").cast("int")
        crosses_limit = (opens + closes == 1) & (depth + opens == MAX_DEPTH)
        new_boundaries = when(
            crosses_limit, array_append(boundaries, index + opens)
        ).otherwise(boundaries)
        return make_state(depth + opens - closes, index + 1, new_boundaries)

    def drop_deep_tokens(tokens: Column, boundaries: Column) -> Column:
        return F.filter(
            tokens,
            lambda _, i: size(F.filter(boundaries, lambda boundary: boundary <= i)) % 2
            == 0,
        )

    def truncate(tokens: Column) -> Column:
        boundaries = aggregate(
            tokens, make_state(lit(0), lit(0), array().cast("array<int>")), update_state
        )["cuts"]
        return array_join(
            let(boundaries, lambda boundaries: drop_deep_tokens(tokens, boundaries)), ""
        )

    return let(
        regexp_extract_all(
            text, lit(rf'(?:{_JSON_STRING_PATTERN}|[^"\[\]{{}}]++)++|[\[\]{{}}]'), 0
        ),
        truncate,
    )


def to_variant_schema(data_type: DataType) -> str:
    """Return a DDL schema with the field names and nesting of ``data_type``, using variant for every leaf type."""
    if isinstance(data_type, StructType):
        return (
            "struct<"
            + ",".join(
                f"`{field.name}`:{to_variant_schema(field.dataType)}"
                for field in data_type
            )
            + ">"
        )
    return (
        f"array<{to_variant_schema(data_type.elementType)}>"
        if isinstance(data_type, ArrayType)
        else "variant"
    )


def cast_to_variant_schema(value: Column, schema: str) -> Column:
    """Cast a variant to ``schema``, with null where an expected object or array is absent. Names are case-sensitive."""
    return try_variant_get(value, "$", schema)


def json_type(value: Column) -> Column:
    """Return the type name (null, bigint, double, string, boolean, array or struct), or SQL null for a missing value.

    After ``truncate_long_numbers``, a number is a bigint if and only if it has no fractional part or exponent.
    """
    type_name = schema_of_variant(value)
    return (
        when(type_name == "VOID", "null")
        .when(type_name.startswith("OBJECT"), "struct")
        .when(type_name.startswith("ARRAY"), "array")
        .when(type_name.startswith("DECIMAL"), "double")
        .otherwise(lower(type_name))
    )


def cast_value(value: Column, data_type: DataType) -> Column:
    """Cast a ``to_variant_schema`` value to ``data_type``, nulling JSON type mismatches. Integers are valid doubles."""
    if isinstance(data_type, StructType):
        return when(value.isNotNull(), struct(*cast_fields(value, data_type)))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: cast_value(element, data_type.elementType)
        )
    if isinstance(data_type, StringType):
        # Only JSON strings can be cast to binary, and trying the cast is much cheaper than inspecting the type.
        return try_variant_get(value, "$", "binary").cast("string")
    actual = schema_of_variant(value)
    expected = data_type.simpleString()
    matches = (
        actual.rlike("^(BIGINT|DECIMAL|DOUBLE)")
        if isinstance(data_type, DoubleType)
        else actual == expected.upper()
    )
    return when(matches, try_variant_get(value, "$", expected))


def cast_fields(record: Column, schema: StructType) -> list[Column]:
    """Return one typed column per field of a record read with ``to_variant_schema(schema)``."""
    return [
        cast_value(record[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
