"""Process records as JSON documents, preserving fields that are not in any schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    inline,
    lit,
    map_filter,
    map_keys,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from scholarflow.entities import Entity
from scholarflow.functions import json_values
from scholarflow.functions.arrays import names_where
from scholarflow.functions.identifiers import null_if_empty, shorten
from scholarflow.functions.typed import strict_cast
from scholarflow.operators.columns import column, with_column_once


def to_documents(records: DataFrame) -> DataFrame:
    """Serialize each record to ``(id, members, document)``: its sorted top-level keys and its JSON, omitting nulls."""
    non_null_names = names_where(
        {name: column(name).isNotNull() for name in sorted(records.columns)}
    )
    return records.select(
        "id",
        array_join(non_null_names, ",").alias("members"),
        to_json(struct("*"), {"ignoreNullFields": "true"}).alias("document"),
    )


def parse_json_objects(lines: DataFrame, text: Column | None = None) -> DataFrame:
    """Parse ``line``, or ``text``, into the map column ``object``, dropping rows that are not a single JSON object."""
    members = json_values.parse_object_members(col("line") if text is None else text)
    return with_column_once(lines, "object", members).filter(col("object").isNotNull())


def prune_documents(lines: DataFrame, drop: Sequence[str]) -> DataFrame:
    """Remove the top-level members listed in ``drop``, then the empty ones, from raw JSON objects of any schema.

    Column ``line`` is replaced by ``n_dropped``, ``n_pruned``, the sorted remaining ``members`` and the
    ``document``. Nested values are preserved exactly, including number formatting.
    """
    objects = (
        parse_json_objects(lines, json_values.protect_numbers(col("line")))
        .withColumn(
            "wanted", map_filter("object", lambda name, _: ~name.isin(list(drop)))
        )
        .withColumn(
            "filled",
            map_filter("wanted", lambda _, value: ~json_values.is_empty(value)),
        )
    )
    return objects.select(
        *_columns_except_line(lines),
        (size("object") - size("wanted")).alias("n_dropped"),
        (size("wanted") - size("filled")).alias("n_pruned"),
        array_join(sort_array(map_keys("filled")), ",").alias("members"),
        json_values.restore_numbers(to_json("filled")).alias("document"),
    )


def project_declared(
    lines: DataFrame, entity: Entity, columns: Mapping[str, str]
) -> DataFrame:
    """Project raw JSON objects onto a fixed schema of ``columns``, keeping the original JSON in ``source``.

    ``columns`` maps each column name to a path through nested objects. Values are shortened and cast using
    the entity's rules; invalid values become null but remain available in ``source``.
    """

    def extract_field(path: str) -> Column:
        raw = json_values.get_member(col("object"), path)
        type_name = entity.types.get(path)
        value = (
            raw.try_cast("string")
            if type_name == "boolean"
            else json_values.string_or_digits(raw)
        )
        if type_name:
            return strict_cast(value, type_name)
        value = shorten(value) if path in entity.shorten else value
        return value if "." in path else null_if_empty(value)

    return parse_json_objects(lines).select(
        *_columns_except_line(lines),
        *[extract_field(path).alias(name) for name, path in columns.items()],
        col("line").alias("source"),
    )


def coerce_ids(
    lines: DataFrame, objects: Sequence[str] = (), lists: Sequence[str] = ()
) -> DataFrame:
    """Extract ids from raw JSON records and normalize both URL and numeric ids to short strings.

    Reads the ``id`` of the record itself, of each member named in ``objects`` and of every element of
    the members named in ``lists``. Column ``line`` is replaced by ``field``, ``position`` (the zero-based
    list index), ``value`` and ``was_number``. Ids that are neither strings nor numbers are dropped.
    """
    line, members = col("line"), col("object")
    has_numeric_id = line.rlike(r'"id"\s*:\s*[-0-9]')
    records = parse_json_objects(
        lines, when(has_numeric_id, json_values.protect_numbers(line)).otherwise(line)
    )

    scalar_paths = ["id", *[f"{name}.id" for name in objects]]
    ids = {path: array(json_values.get_member(members, path)) for path in scalar_paths}
    for name in lists:
        ids[f"{name}.id"] = json_values.get_member(members, name).try_cast(
            "array<struct<id variant>>"
        )["id"]
    fields = [
        struct(lit(path).alias("field"), values.alias("ids"))
        for path, values in ids.items()
    ]

    passthrough_cols = _columns_except_line(lines)
    raw = col("raw")
    numeric_id = json_values.number_text(raw)
    string_id = when(json_values.scalar_type(raw) == "string", shorten(raw))
    return (
        records.select(*passthrough_cols, inline(array(*fields)))
        .select(*passthrough_cols, "field", posexplode("ids").alias("position", "raw"))
        .withColumns(
            {
                "value": coalesce(numeric_id, string_id),
                "was_number": numeric_id.isNotNull(),
            }
        )
        .filter(col("value").isNotNull())
        .drop("raw")
    )


def _columns_except_line(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name != "line"]
