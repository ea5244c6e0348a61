"""Discover the fields and types present in raw JSON records."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    exists,
    explode,
    lit,
    make_valid_utf8,
    map_entries,
    schema_of_variant,
    struct,
    transform,
    when,
)

from scholarflow.functions import json_values
from scholarflow.functions.arrays import evaluate_once
from scholarflow.scratch import materialize
from scholarflow.tasks import Columns, rows_to_columns, map_batches

# An entity with more fields than this has an object with dynamic keys, which should be a map.
MAX_FIELDS = 100_000

_RECORDS_PER_TRAVERSAL = 100
_JSON_TYPES = {
    dict: "object",
    str: "string",
    bool: "boolean",
    int: "long",
    float: "double",
}
_SHAPE_COUNTS_SCHEMA = (
    "entity string, steps array<string>, json_type string, n_bits int, n_records bigint"
)

# A variant schema merges array element types and does not distinguish very large integers from fractions.
_AMBIGUOUS_TYPE_PATTERN = (
    r"(?s)ARRAY<.*(BIGINT|DECIMAL)|VARIANT|DOUBLE|DECIMAL\((19|[23]\d),0\)"
)
_SCHEMA_TOKEN_PATTERN = re.compile(
    r"(?:(`(?:[^`]|``)*`|\w+): )?([A-Z]+)(?:\(\d+,\d+\))?|>"
)
_VARIANT_TO_PYTHON_TYPE = {
    "OBJECT": dict,
    "ARRAY": list,
    "STRING": str,
    "BOOLEAN": bool,
    "BIGINT": int,
    "DECIMAL": float,
}


class TooManyFieldsError(ValueError):
    """Raised when an entity exceeds the maximum number of schema fields."""

    def __init__(self, entity: str, limit: int):
        super().__init__(
            f"{entity} has more than {limit:,} fields; declare objects keyed by data as maps"
        )


def count_field_shapes(lines_df: DataFrame, opaque: Sequence[str] = ()) -> DataFrame:
    """Count records by field path and type for the ``(entity, line)`` rows that are JSON objects.

    Returns partial counts, ``(entity, steps, json_type, n_bits, n_records)``. ``steps`` is the path to a value, with a
    null for each array level, and ``n_bits`` is the bit length of the largest integer at that path. A record counts
    once per dotted path and type. Top-level members named in ``opaque`` are reported but not traversed.

    Spark has no expression that recurses to arbitrary depth, so each line is traversed in Python, and excessive
    nesting raises an error. Use this only for lines that cheaper methods cannot resolve.
    """
    weighted_df = lines_df.select(
        "entity", col("line").cast("binary").alias("source"), lit(1).alias("count")
    )
    return map_batches(
        weighted_df, partial(_count_batches, _parse, set(opaque)), _SHAPE_COUNTS_SCHEMA
    )


def _count_all_shapes(lines_df: DataFrame, opaque: Sequence[str]) -> DataFrame:
    """Compute the counts of :func:`count_field_shapes` from the distinct schemas inferred for top-level members.

    Inference runs in the JVM. A line is traversed in Python only if its inferred schemas are ambiguous.
    """

    def infer_shape(member: Column) -> Column:
        name, value = member["key"], member["value"]
        element_schemas = array_sort(
            array_distinct(
                transform(value.try_cast("array<variant>"), schema_of_variant)
            )
        )
        is_opaque = (
            name.isin(list(opaque)) & value.try_cast("struct<_ boolean>").isNotNull()
        )
        schema = coalesce(
            concat(lit("["), array_join(element_schemas, ", ")),
            schema_of_variant(value),
        )
        return struct(
            name.alias("name"),
            when(is_opaque, "OBJECT<>").otherwise(schema).alias("schema"),
        )

    def fall_back_to_raw_line(shapes: Column) -> Column:
        is_ambiguous = exists(
            shapes,
            lambda shape: shape["name"].contains(".")
            | shape["schema"].rlike(_AMBIGUOUS_TYPE_PATTERN),
        )
        raw_line = struct(
            lit(None).cast("string").alias("name"),
            make_valid_utf8("line").alias("schema"),
        )
        return when(~is_ambiguous, shapes).otherwise(array(raw_line))

    members = map_entries(json_values.parse_object_members(col("line")))
    sources_df = lines_df.select(
        "entity",
        explode(
            evaluate_once(transform(members, infer_shape), fall_back_to_raw_line)
        ).alias("source"),
    )
    source_counts_df = sources_df.groupBy("entity", "source").count()
    return map_batches(
        source_counts_df,
        partial(_count_batches, _build_example_record, set(opaque)),
        _SHAPE_COUNTS_SCHEMA,
    )


def discover_fields(
    lines_df: DataFrame,
    declared_fields: Mapping[str, Sequence[str]] | None = None,
    opaque: Sequence[str] = (),
    limit: int = MAX_FIELDS,
) -> DataFrame:
    """Count records by ``entity``, undeclared field and JSON type.

    Returns ``(entity, field, json_type, n_records, conflict)``, where ``conflict`` flags fields with
    multiple types. Array elements are reported under the array's path. ``declared_fields`` maps each
    entity to the top-level members to exclude, along with their nested fields.

    Raises:
        TooManyFieldsError: If an entity has more than ``limit`` fields.
    """
    shapes_df = _count_all_shapes(lines_df, opaque)
    for entity, names in (declared_fields or {}).items():
        shapes_df = shapes_df.filter(
            (col("entity") != entity) | ~col("steps")[0].isin(list(names))
        )
    field = array_join("steps", ".").alias("field")
    counts_df = materialize(
        shapes_df.groupBy("entity", field, "json_type").agg(
            F.sum("n_records").alias("n_records")
        )
    )

    field_counts_df = counts_df.groupBy("entity").agg(
        count_distinct("field").alias("n_fields")
    )
    if oversized := field_counts_df.filter(col("n_fields") > limit).first():
        raise TooManyFieldsError(oversized["entity"], limit)
    return counts_df.withColumn(
        "conflict", count("*").over(Window.partitionBy("entity", "field")) > 1
    )


def _build_example_record(source: dict) -> dict:
    """Build a single-member record from a variant schema, or parse the raw line if ``source`` has no name.

    A leading ``[`` marks a list of array element schemas.
    """
    if source["name"] is None:
        return _parse(source["schema"].encode())
    values: list = []
    stack: list[list | dict] = [values]
    for name, type_name in _SCHEMA_TOKEN_PATTERN.findall(source["schema"] or "VOID"):
        if not type_name:
            stack.pop()
            continue
        value = None if type_name == "VOID" else _VARIANT_TO_PYTHON_TYPE[type_name]()
        if name:
            stack[-1][
                name[1:-1].replace("``", "`") if name.startswith("`") else name
            ] = value
        else:
            stack[-1].append(value)
        if type_name in ("OBJECT", "ARRAY"):
            stack.append(value)
    return {
        source["name"]: (
            values if (source["schema"] or "").startswith("[") else values[0]
        )
    }


def _count_batches(
    read: Callable[..., dict], opaque: set[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for entity in batch["entity"].unique().to_pylist():
            entity_batch = batch.filter(pc.field("entity") == entity)
            chunks = batched(
                zip(
                    map(read, entity_batch["source"].to_pylist()),
                    entity_batch["count"].to_pylist(),
                ),
                _RECORDS_PER_TRAVERSAL,
            )
            if rows := [
                {"entity": entity, **row}
                for chunk in chunks
                for row in _count_shapes(*zip(*chunk), opaque)
            ]:
                yield rows_to_columns(rows)


def _count_shapes(
    records: Sequence[dict], counts: Sequence[int], opaque: set[str]
) -> Iterator[dict]:
    seen_by_field = defaultdict(set)
    for steps, value_type, pairs in _traverse_records(records, opaque):
        seen_indices = seen_by_field[
            ".".join(step for step in steps if step is not None), value_type
        ]
        new_indices = {index for index, _ in pairs} - seen_indices
        seen_indices |= new_indices
        yield {
            "steps": [
                step and step.encode(errors="replace").decode() for step in steps
            ],
            "json_type": _JSON_TYPES[value_type],
            "n_bits": (
                max(max(value, ~value) for _, value in pairs).bit_length()
                if value_type is int
                else 0
            ),
            "n_records": sum(counts[index] for index in new_indices),
        }


def _parse(line: bytes) -> dict:
    try:
        # NaN and Infinity are invalid JSON, and int() rejects them. Forty digits are enough to detect integer overflow.
        record = json.loads(
            line.decode(errors="replace"),
            parse_constant=int,
            parse_int=lambda text: int(text[:40]),
        )
    except ValueError:
        return {}
    return record if type(record) is dict else {}


def _traverse_records(
    records: Sequence[dict], opaque: set[str]
) -> Iterator[tuple[tuple, type, list]]:
    """Yield each path and type in the records, with its ``(record index, value)`` pairs."""
    stack = [((), list(enumerate(records)))]
    while stack:
        steps, indexed_values = stack.pop()
        by_type, children = defaultdict(list), defaultdict(list)
        for pair in indexed_values:
            by_type[type(pair[1])].append(pair)
        for index, items in by_type.get(list, ()):
            children[None] += [(index, item) for item in items]
        for index, members in (
            () if steps and steps[0] in opaque else by_type.get(dict, ())
        ):
            for name, member in members.items():
                children[name].append((index, member))
        stack += [((*steps, step), pairs) for step, pairs in children.items()]
        yield from (
            (steps, value_type, pairs)
            for value_type, pairs in by_type.items()
            if steps and value_type in _JSON_TYPES
        )
