"""Strict casts from strings to the declared types.

Spark's built-in casts are too lenient for ingestion: they trim whitespace and accept ``yes`` or a bare year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

_INTEGER = r"[+-]?[0-9]+"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The required string format for each declared type.
TYPE_PATTERNS = {
    "smallint": _INTEGER,
    "int": _INTEGER,
    "bigint": _INTEGER,
    "boolean": r"true|false",
    "date": _DATE,
    "timestamp_ntz": _DATE + r"(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?",
}


def strict_cast(value: Column, type_name: str) -> Column:
    """Cast a value to ``type_name``, returning null if it is malformed, out of range or an invalid date."""
    text = value.cast("string")
    return when(
        text.rlike(rf"\A(?:{TYPE_PATTERNS[type_name]})\z"), text.try_cast(type_name)
    )
