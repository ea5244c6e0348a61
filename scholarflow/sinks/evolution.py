"""Schema evolution: change a field's type without rewriting the files written with the old type.

A type change rewrites every row in which the field is non-null. The field is therefore null in all remaining live
rows of older files, so those files can be read as if the column were missing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exists, lit
from pyspark.sql.types import ArrayType, DataType, StructType

from scholarflow.operators.columns import column
from scholarflow.operators.nested import FieldPath, are_types_compatible

# No stored field name has this suffix, and Parquet returns nulls for columns that are missing from a file.
_MISSING_FIELD_NAME = "__retyped_5f1c9e07"


def find_retyped_paths(
    old_type: DataType, new_type: DataType, prefix: FieldPath = ()
) -> tuple[FieldPath, ...]:
    """Return the paths of the innermost shared fields whose types are incompatible."""
    if isinstance(old_type, ArrayType) and isinstance(new_type, ArrayType):
        return find_retyped_paths(old_type.elementType, new_type.elementType, prefix)
    if isinstance(old_type, StructType) and isinstance(new_type, StructType):
        new_types = {field.name: field.dataType for field in new_type}
        shared_fields = (
            (f.dataType, new_types[f.name], (*prefix, f.name))
            for f in old_type
            if f.name in new_types
        )
        return tuple(
            path for field in shared_fields for path in find_retyped_paths(*field)
        )
    return () if are_types_compatible(old_type, new_type) else (prefix,)


def any_field_not_null(schema: StructType, paths: Sequence[FieldPath]) -> Column:
    """Build a predicate for any of these fields being non-null, even inside arrays. An empty array is non-null."""

    def has_value(value: Column, data_type: DataType, path: FieldPath) -> Column:
        if not path:
            return value.isNotNull()
        if isinstance(data_type, ArrayType):
            return exists(
                value, lambda element: has_value(element, data_type.elementType, path)
            )
        return has_value(value[path[0]], data_type[path[0]].dataType, path[1:])

    conditions = (
        has_value(column(path[0]), schema[path[0]].dataType, path[1:]) for path in paths
    )
    return reduce(or_, conditions, lit(False))


def read_parquet(
    spark: SparkSession,
    files: Sequence[str],
    schema: StructType,
    masked_paths: Sequence[FieldPath],
) -> DataFrame:
    """Read Parquet files with ``schema``, returning nulls for ``masked_paths`` regardless of their stored types."""
    if not masked_paths:
        return spark.read.schema(schema).parquet(*files)
    df = spark.read.schema(_mask_fields(schema, masked_paths)).parquet(*files)
    column_mapping = zip(df.columns, schema.toNullable())
    return df.select(
        *[
            column(name).cast(field.dataType).alias(field.name)
            for name, field in column_mapping
        ]
    )


def _mask_fields[T: DataType](data_type: T, paths: Sequence[FieldPath]) -> T:
    if isinstance(data_type, ArrayType):
        return ArrayType(_mask_fields(data_type.elementType, paths))
    if not isinstance(data_type, StructType):
        return data_type
    masked = StructType()
    for field in data_type:
        if () in (subpaths := [path[1:] for path in paths if path[0] == field.name]):
            masked.add(field.name + _MISSING_FIELD_NAME, field.dataType)
        else:
            masked.add(field.name, _mask_fields(field.dataType, subpaths))
    return masked
