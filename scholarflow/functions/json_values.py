"""Column expressions for raw JSON with an unknown schema, represented as Spark variants."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    schema_of_variant,
    substr,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from scholarflow.functions.arrays import evaluate_once

MEMBERS_TYPE = "map<string, variant>"

# Spark's JSON parsers stop after the first value and ignore trailing content. Each line is therefore
# parsed as the first element of an array, and is valid only if this marker is the second element.
# Markers are randomly generated so that they cannot collide with input data.
END_OF_LINE_MARKER = f"end-{secrets.token_hex(8)}"

_NUMBER_TAG = f"number-{secrets.token_hex(8)}:"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_NEXT_NUMBER = rf'(?:{_STRING}|[^"\d-]++)*+'

# Variants store integers that exceed 64 bits as decimals with 19 or more digits.
_INTEGER_TYPES = r"^(BIGINT|DECIMAL\((19|[23]\d),0\))"


def parse_object_members(line: Column) -> Column:
    """Parse a line into a map of variants, or return null if it is not exactly one JSON object."""
    parsed_array = try_parse_json(
        concat(lit("["), line, lit(f',"{END_OF_LINE_MARKER}"]'))
    )
    return evaluate_once(
        parsed_array,
        lambda values: when(
            try_variant_get(values, "$[1]", "string") == END_OF_LINE_MARKER,
            try_variant_get(values, "$[0]", MEMBERS_TYPE),
        ),
    )


def get_member(members: Column, path: str) -> Column:
    """Return the variant at a dotted path of object keys, or null if the path does not exist."""
    root_key, _, subpath = path.partition(".")
    value = try_element_at(members, lit(root_key))
    return try_variant_get(value, f"$.{subpath}", "variant") if subpath else value


def scalar_type(value: Column) -> Column:
    """Return ``string``, ``boolean``, ``long`` or ``double`` for a scalar, and null for nulls, objects and arrays."""
    return evaluate_once(
        schema_of_variant(value),
        lambda type_name: when(type_name == "STRING", "string")
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name.rlike(_INTEGER_TYPES), "long")
        .when(type_name.rlike("^(DOUBLE|DECIMAL)"), "double"),
    )


def string_or_digits(value: Column) -> Column:
    """Cast a JSON string or integer to a string. Return null for any other type."""
    return when(scalar_type(value).isin("string", "long"), value.try_cast("string"))


def is_empty(value: Column) -> Column:
    """Return whether a variant is null, ``""``, ``[]`` or ``{}``."""
    return coalesce(to_json(value), lit("null")).isin("null", '""', "[]", "{}")


def cast_fractions_to_double(json: Column) -> Column:
    """Append an exponent to decimal literals so that a variant stores ``2.0`` as a double, distinct from 2."""
    return regexp_replace(
        json, rf'\G((?:{_STRING}|[^".]++|\.\d++[eE])*+\.\d++)', "$1e0"
    )


def protect_numbers(json: Column) -> Column:
    """Encode the numbers in a JSON string as tagged strings so that parsing preserves their original format.

    A variant would otherwise store ``2.0`` as 2 and ``1e3`` as 1000.0. Invalid JSON stays invalid.
    """
    return regexp_replace(
        json, rf"\G({_UP_TO_NEXT_NUMBER})({_NUMBER})(?!\s*:)", f'$1"{_NUMBER_TAG}$2"'
    )


def restore_numbers(json: Column) -> Column:
    """Undo :func:`protect_numbers`."""
    return regexp_replace(json, f'"{_NUMBER_TAG}({_NUMBER})"', "$1")


def number_text(value: Column) -> Column:
    """Return a number as a string, in its original format if it was protected. Return null for other values."""
    text = value.try_cast("string")
    return when(
        text.startswith(_NUMBER_TAG), substr(text, lit(len(_NUMBER_TAG) + 1))
    ).when(scalar_type(value).isin("long", "double"), text)
