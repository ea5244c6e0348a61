"""Parse JSON lines against a declared schema so that one malformed value does not invalidate its record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    map_filter,
    struct,
    to_json,
    to_variant_object,
    transform_values,
    trim,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from scholarflow.functions import json_values
from scholarflow.functions.arrays import evaluate_once

# Metadata key for a field's name in the source JSON, when that differs from its column name.
JSON_NAME_KEY = "json_name"

# Column that flags lines the fast path could not parse.
IRREGULAR = "irregular"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "failure",
}


def is_blank(line: Column) -> Column:
    return trim(line) == ""


def parse_records(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the ``line`` column into a ``record`` struct column. ``schema`` must have a string ``id`` field.

    The record is null unless the line is exactly one JSON object. Its ``id`` is null unless the source value
    is a string or a number, and a top-level ``[]`` or ``{}`` is treated as missing. String fields store non-string
    values as JSON text. In other fields, a type mismatch yields null without affecting the remaining values.

    Nearly all lines take the fast path, a single ``from_json`` pass. Lines that fail or parse ambiguously fall back to
    variant parsing, which is slower but preserves the JSON type of every value. These are flagged as ``irregular``.
    """
    line = col("line")

    def apply_fallback(regular_record: Column) -> Column:
        return struct(
            coalesce(regular_record, _parse_irregular_record(line, schema)).alias(
                "record"
            ),
            regular_record.isNull().alias(IRREGULAR),
        )

    # Generator output columns are evaluated once, no matter how many filters reference them.
    return lines_df.select(
        "*",
        inline(
            array(evaluate_once(_parse_regular_record(line, schema), apply_fallback))
        ),
    )


def parse_valid_records(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse like :func:`parse_records`, but return only the record fields as columns and drop unparseable lines."""
    record = coalesce(
        _parse_regular_record(col("line"), schema),
        _parse_irregular_record(col("line"), schema),
    )
    return lines_df.select(
        inline(
            evaluate_once(
                record, lambda parsed: when(parsed.isNotNull(), array(parsed))
            )
        )
    )


def find_malformed_members(line: Column, schema: StructType) -> Column:
    """Return ``(field, value)``, with the value as JSON, for each top-level member that does not fit its column type."""

    def validate_members(members: Column) -> Column:
        def validate_field(field: StructField) -> Column:
            member = json_values.get_member(members, field.name)
            envelope_schema = (
                StructType().add("value", field.dataType).add("failure", StringType())
            )
            parsed = from_json(
                concat(lit('{"value":'), to_json(member), lit("}")),
                envelope_schema,
                _STRICT_JSON_OPTIONS,
            )
            is_malformed = evaluate_once(
                parsed, lambda result: result["failure"].isNotNull()
            ) & ~json_values.is_empty(member)
            return when(
                is_malformed,
                struct(lit(field.name).alias("field"), to_json(member).alias("value")),
            )

        return array_compact(
            array(
                *[
                    validate_field(field)
                    for field in schema
                    if not isinstance(field.dataType, StringType)
                ]
            )
        )

    return evaluate_once(json_values.parse_object_members(line), validate_members)


def get_member_if_type(name: str, *json_types: str) -> Column:
    """Return a string field of the parsed ``record``, or null if its source type is not in ``json_types``."""
    value = col("record")[name]
    source_type = json_values.scalar_type(
        json_values.get_member(json_values.parse_object_members(col("line")), name)
    )
    may_be_non_string = value.rlike(r"^([\[{]|(true|false|-?\d+(\.\d+(E-?\d+)?)?)$)")
    return when(
        when(may_be_non_string, source_type).otherwise("string").isin(*json_types),
        value,
    ).alias(name)


def _parse_regular_record(line: Column, schema: StructType) -> Column:
    envelope_schema = (
        StructType().add("values", ArrayType(schema)).add("failure", StringType())
    )
    envelope_json = concat(
        lit('{"values":['),
        line,
        lit(f',{{"id":"{json_values.END_OF_LINE_MARKER}"}}]}}'),
    )
    string_fields = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]

    def extract_if_regular(parsed: Column) -> Column:
        record = get(parsed["values"], 0)
        marker = get(parsed["values"], 1)
        is_complete = parsed["failure"].isNull() & (
            marker["id"] == json_values.END_OF_LINE_MARKER
        )
        has_ambiguous_id = record["id"].rlike(r"^([\[{]|true$|false$)")
        has_empty_container = arrays_overlap(
            array(*[record[name] for name in string_fields]), lit(["[]", "{}"])
        )
        return when(
            is_complete & ~coalesce(has_ambiguous_id | has_empty_container, lit(False)),
            record,
        )

    return evaluate_once(
        from_json(
            envelope_json, _to_source_schema(envelope_schema), _STRICT_JSON_OPTIONS
        ).cast(envelope_schema),
        extract_if_regular,
    )


def _parse_irregular_record(line: Column, schema: StructType) -> Column:
    def should_keep_member(name: Column, value: Column) -> Column:
        is_valid_id = json_values.scalar_type(value).isin("string", "long", "double")
        return when(name == "id", is_valid_id).otherwise(
            ~to_json(value).isin("[]", "{}")
        )

    members = json_values.parse_object_members(
        json_values.cast_fractions_to_double(line)
    )
    record = (
        to_variant_object(map_filter(members, should_keep_member))
        .try_cast(_to_source_schema(schema))
        .cast(schema)
    )
    map_fields = [field for field in schema if isinstance(field.dataType, MapType)]

    def with_ordered_maps(parsed: Column) -> Column:
        for field in map_fields:
            parsed = parsed.withField(field.name, _parse_ordered_map(line, field))
        return parsed

    return evaluate_once(record, with_ordered_maps) if map_fields else record


def _to_source_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_source_schema(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    return StructType(
        [
            StructField(
                field.metadata.get(JSON_NAME_KEY, field.name),
                _to_source_schema(field.dataType),
            )
            for field in data_type
        ]
    )


def _parse_ordered_map(line: Column, field: StructField) -> Column:
    """Parse a map field, preserving the source key order.

    Variants sort their keys, but an inverted index relies on key order to break ties between words.
    """
    lenient_schema = StructType().add(field.name, MapType(StringType(), VariantType()))
    entries = from_json(line, lenient_schema)[field.name]
    return transform_values(
        entries, lambda _, value: value.try_cast(field.dataType.valueType)
    )
