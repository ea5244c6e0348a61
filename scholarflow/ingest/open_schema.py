"""Schema evolution: add undeclared fields as typed columns when they first appear.

When the type of such a column widens, its stored values are reparsed from their source JSON. That JSON is rebuilt from
the value if the column stored it losslessly, and is otherwise read from the record's ``_residual``. The resulting
values therefore do not depend on file order or batching.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    inline,
    json_object_keys,
    left,
    length,
    lit,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import MapType, StructType

from scholarflow.entities import Entity
from scholarflow.ingest.shapes import WIDE_LONG, OpenSchema
from scholarflow.operators.columns import column, create_empty_df
from scholarflow.operators.fields import (
    MAX_FIELDS,
    TooManyFieldsError,
    count_field_shapes,
)
from scholarflow.operators.nested import (
    get_leaf_paths,
    get_type_at_path,
    are_types_compatible,
    extract_path_values,
)
from scholarflow.operators.parsing import JSON_NAME_KEY, parse_records
from scholarflow.scratch import job_steps
from scholarflow.search.indexing import folded_column
from scholarflow.sinks.datasets import Dataset

RESIDUAL = "_residual"

# Number of lines sampled to infer a provisional schema. The remaining lines are then checked against it.
SEED_LINES = 500

_FIELDS = "steps array<string>, json_type string, first_seen timestamp"


def get_known_schema(entity: Entity, known: Dataset) -> OpenSchema:
    """Return the entity's schema, extended with the fields stored in ``known``."""
    return (
        _build_open_schema(entity, known.read(), MAX_FIELDS)
        if known.exists()
        else OpenSchema(entity)
    )


def infer_schema(
    lines: DataFrame,
    entity: Entity,
    known: Dataset,
    limit: int = MAX_FIELDS,
    n_lines: int | None = None,
) -> OpenSchema:
    """Add the fields found in ``(entity, line)`` rows to ``known``, and return the merged schema.

    Fields are ordered by when they were first seen, so existing columns keep their position. Inference runs on a
    sample first, and then only on the lines that may contain a new field or type.

    Raises:
        TooManyFieldsError: If there are more than ``limit`` fields. In that case ``known`` is not updated.
    """
    opaque_fields = [
        *(field.name for field in entity.schema if isinstance(field.dataType, MapType)),
        *entity.drop,
    ]
    first_seen = lit(datetime.now(UTC)).alias("first_seen")
    n_bits = col("n_bits")
    json_type = (
        when(n_bits > 63, "string")
        .when(n_bits > 53, WIDE_LONG)
        .otherwise(col("json_type"))
        .alias("json_type")
    )

    with job_steps(known.spark, "fields") as steps:

        def merge_fields(fields: DataFrame, new_lines: DataFrame) -> DataFrame:
            combined = fields.union(
                count_field_shapes(new_lines, opaque_fields).select(
                    "steps", json_type, first_seen
                )
            )
            return steps.store(
                combined.groupBy(*known.key).agg(
                    F.min("first_seen").alias("first_seen")
                )
            )

        seen = merge_fields(
            known.read() if known.exists() else create_empty_df(known.spark, _FIELDS),
            lines.limit(SEED_LINES),
        )
        schema = _build_open_schema(entity, seen, limit)
        if n_lines is None or n_lines > SEED_LINES:
            seen = merge_fields(
                seen, lines.filter(schema.may_widen(schema.residual(col("line"))))
            )
            schema = _build_open_schema(entity, seen, limit)
        known.replace(seen)
    return schema


def widened_columns(records: DataFrame, schema: StructType) -> list[str]:
    """Return the columns whose type differs in ``schema``. New fields are excluded because they need no rewrite."""
    common_fields = [field for field in records.schema if field.name in schema.names]
    return [
        field.name
        for field in common_fields
        if not are_types_compatible(field.dataType, schema[field.name].dataType)
    ]


def widen_records(
    records: DataFrame,
    columns: Sequence[str],
    schema: OpenSchema,
    to_stored: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Rewrite ``columns`` of stored records as if their source lines had been parsed with the wider ``schema``.

    This is a single projection. ``to_stored`` cleans raw records and passes other columns through.
    """
    if not columns:
        return records
    if RESIDUAL not in records.columns:
        records = records.withColumn(RESIDUAL, lit(None).cast("string"))
    packed = records.select(struct("*").alias("_stored"), col(RESIDUAL).alias("line"))
    reparsed = to_stored(
        parse_records(packed, schema.struct).select("record.*", "_stored")
    )
    stored = col("_stored")

    def is_in_residual(name: str) -> Column:
        json_key = (
            schema.struct[name].metadata.get(JSON_NAME_KEY, name)
            if name in schema.struct.names
            else name
        )
        return coalesce(
            array_contains(json_object_keys(stored[RESIDUAL]), json_key), lit(False)
        )

    # These values were lossless under their old types. Any that are lossy under the new types are added to the residual.
    lossless_json = to_json(
        struct(
            *[when(~is_in_residual(name), stored[name]).alias(name) for name in columns]
        )
    )
    retyped = from_json(
        lossless_json, StructType([reparsed.schema[name] for name in columns])
    )
    values = {
        name: when(is_in_residual(name), column(name)).otherwise(retyped[name])
        for name in columns
    }
    values[RESIDUAL] = _merge_json_objects(
        stored[RESIDUAL], schema.residual(lossless_json)
    )
    return reparsed.select(
        *[values.get(name, stored[name]).alias(name) for name in records.columns]
    )


def undeclared_values(
    records: DataFrame, entity: Entity, ignore: Sequence[str] = ()
) -> DataFrame:
    """Return ``(id, field, data_type, value)`` for every value of a field that the entity's schema does not declare."""
    excluded_columns = (*ignore, *map(folded_column, entity.folded_keywords))
    fields = [
        struct(
            lit(".".join(path)).alias("field"),
            lit(get_type_at_path(records.schema, path).simpleString()).alias(
                "data_type"
            ),
            extract_path_values(records.schema, path)
            .cast("array<string>")
            .alias("values"),
        )
        for path in get_leaf_paths(records.schema)
        if path[0] not in excluded_columns
        and get_type_at_path(entity.schema, path) is None
    ]
    fields_array = array(*fields).cast(
        "array<struct<field string, data_type string, values array<string>>>"
    )
    return (
        records.select("id", inline(fields_array))
        .withColumn("value", explode("values"))
        .drop("values")
    )


def _build_open_schema(entity: Entity, fields: DataFrame, limit: int) -> OpenSchema:
    path_types = fields.groupBy("steps").agg(
        collect_set("json_type").alias("types"), F.min("first_seen").alias("since")
    )
    rows = path_types.orderBy("since", "steps").select("steps", "types").take(limit + 1)
    if len(rows) > limit:
        raise TooManyFieldsError(entity.name, limit)
    return OpenSchema(entity, rows)


def _merge_json_objects(base: Column, other: Column) -> Column:
    merged = concat(left(base, length(base) - 1), lit(","), substr(other, lit(2)))
    return coalesce(merged, base, other)
