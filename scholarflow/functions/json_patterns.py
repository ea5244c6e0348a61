"""Regular expressions for JSON with a known schema. Unlike a parser, they preserve the raw text of mismatched values.

They check structure but do not validate syntax: a matching string may still be rejected by a parser.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from scholarflow.functions.arrays import evaluate_once

NULL = "null"
# Java's regex engine has a fast path for greedy character class repetition, but not for possessive repetition.
JSON_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
SCALAR = rf'(?>{JSON_STRING}|[^\s,"\[\]{{}}]++)'

# JSON scalars accepted by each declared column type. Longer integers may lose precision as doubles.
_PATTERN_BY_TYPE = {
    "string": rf"{JSON_STRING}|-?\d++|true|false",
    "boolean": "true|false",
    "int": r"-?\d{1,9}+(?!\d)",
    "bigint": r"-?\d{1,15}+(?!\d)",
    "double": r"-?\d{1,15}+(?!\d)(?:\.\d++)?+(?:[eE][+-]?\d++)?+",
}
# Separators inside brackets are skipped without validation. A partially matched value fails at the closing bracket.
_TO_NEXT_ITEM = r"[, \t\r\n]*"
_TO_VALUE = r"[: \t\r\n]*"


def _nested_value_pattern(depth: int) -> str:
    inner_pattern = f"|{_nested_value_pattern(depth - 1)}" if depth > 1 else ""
    return rf'[\[{{](?:{JSON_STRING}|[^"\[\]{{}}]++{inner_pattern})*+[\]}}]'


# Any value nested up to eight levels. Deeper values never match, so they are kept or inspected like any unknown value.
ANY_VALUE = f"(?>{SCALAR}|{_nested_value_pattern(8)})"


def any_of(*patterns: str) -> str:
    return f"(?>{'|'.join(patterns)})" if patterns else "(?!)"


def name(member: str) -> str:
    return re.escape(json.dumps(member, ensure_ascii=False))


def array_pattern(element_pattern: str) -> str:
    """Build a pattern for a JSON array whose elements match ``element_pattern`` or are null."""
    return rf"\[\s*(?:{any_of(element_pattern, NULL)}{_TO_NEXT_ITEM})*+\]"


def object_pattern(members: Mapping[str, str]) -> str:
    """Build a pattern for a JSON object with any subset of ``members``, which maps key patterns to value patterns."""
    return rf"\{{\s*(?:{_member_pattern(members)}{_TO_NEXT_ITEM})*+\}}"


def pattern_for_type(data_type: DataType) -> str:
    """Build a pattern for the non-null JSON values that can be parsed losslessly as ``data_type``."""
    if isinstance(data_type, ArrayType):
        return array_pattern(pattern_for_type(data_type.elementType))
    if isinstance(data_type, MapType):
        return object_pattern(
            {JSON_STRING: f"{pattern_for_type(data_type.valueType)}|{NULL}"}
        )
    if isinstance(data_type, StructType):
        return object_pattern(
            {
                name(field.name): f"{pattern_for_type(field.dataType)}|{NULL}"
                for field in data_type
            }
        )
    return _PATTERN_BY_TYPE.get(data_type.simpleString(), any_of())


def matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A\s*+{any_of(pattern)}\s*+\z")


def drop_members(text: Column, members: Mapping[str, str]) -> Column:
    """Drop matching top-level members from a JSON object, keeping the others verbatim. Return null if none remain."""
    drop_pattern = rf"(?:\s*+{_member_pattern(members)}\s*+(?:,|(?=\}})))*+"
    keep_pattern = rf"(?:\s*+({JSON_STRING}\s*+:\s*+{ANY_VALUE})\s*+(?:(,)|(?=\}})))?+"
    remaining = regexp_replace(
        text, rf"(?:\A\s*+\{{|\G(?!\A)){drop_pattern}{keep_pattern}\s*+", "$1$2"
    )
    return nullif(
        concat(lit("{"), regexp_replace(remaining, r",?\}\s*+\z", "}")), lit("{}")
    )


def with_emptied_object(text: Column, member: str) -> Column:
    """Remove the text between the first ``"member": {`` and the next ``}``, using plain byte searches.

    If that brace does not close the object, the result has unbalanced quotes or braces and matches no schema pattern.
    """
    key = json.dumps(member, ensure_ascii=False)

    def skip_bytes(value: Column, n_bytes: Column) -> Column:
        return substr(value.cast("binary"), n_bytes + 1).cast("string")

    def rebuild_from_prefix(prefix: Column) -> Column:
        def strip_object_body(after_key: Column) -> Column:
            suffix = skip_bytes(
                after_key, octet_length(substring_index(after_key, "}", 1))
            )
            is_object = after_key.startswith(":{") | after_key.startswith(": {")
            return when(is_object, concat(prefix, lit(f"{key}:{{"), suffix)).otherwise(
                text
            )

        return evaluate_once(
            skip_bytes(text, octet_length(prefix) + len(key.encode())),
            strip_object_body,
        )

    return evaluate_once(substring_index(text, key, 1), rebuild_from_prefix)


def _member_pattern(members: Mapping[str, str]) -> str:
    return any_of(
        *(f"{key}{_TO_VALUE}{any_of(value)}" for key, value in members.items())
    )
