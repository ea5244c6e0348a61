"""Edit nested records by path in a single projection, without an explode or a shuffle.

Paths are dotted field names and traverse arrays. Paths missing from the schema are ignored and all
other fields are preserved, so the operators work with any nested schema.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    flatten,
    lit,
    size,
    struct,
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

from scholarflow.entities import TOP_LEVEL
from scholarflow.functions import json_values
from scholarflow.functions.identifiers import shorten
from scholarflow.operators.columns import column

ColumnTransform = Callable[[Column], Column]
FieldPath = tuple[str, ...]


def reshape(
    df: DataFrame,
    *,
    rewrite: Mapping[str, ColumnTransform] | None = None,
    drop: Iterable[str] = (),
    prune: Iterable[str] = (),
    add: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply multiple edits in one projection, rebuilding each struct only once.

    Args:
        rewrite: The transform to apply at each path. Arrays are transformed element-wise.
        drop: Fields to remove. A struct with no remaining fields is also removed.
        prune: Structs whose empty fields are set to null, after any edits to those fields.
            Empty values are ``""``, empty arrays and maps, and structs whose fields are all null.
            Zero, false and whitespace are preserved, and array elements are never removed.
        add: Columns to compute from the original record. Other edits do not apply to them.
    """
    editor = _NestedEditor(rewrite or {}, drop, prune)
    columns = editor.members(column, df.schema, ()) | dict(add or {})
    return df.select(*[value.alias(name) for name, value in columns.items()])


def drop_fields(df: DataFrame, paths: Iterable[str]) -> DataFrame:
    """Remove the fields at ``paths``."""
    return reshape(df, drop=paths)


def prune_empty(df: DataFrame, paths: Iterable[str] = (TOP_LEVEL,)) -> DataFrame:
    """Set the empty fields of the structs at ``paths`` to null, without recursing."""
    return reshape(df, prune=paths)


def transform_nested(df: DataFrame, path: str, transform: ColumnTransform) -> DataFrame:
    """Apply a transform to every value at ``path``, preserving the order and length of enclosing arrays."""
    return reshape(df, rewrite={path: transform})


def shorten_urls(df: DataFrame, paths: Iterable[str]) -> DataFrame:
    """Shorten the identifiers at ``paths`` to the text after their last slash."""
    return reshape(df, rewrite=dict.fromkeys(paths, shorten))


def steps_of(path: str | FieldPath) -> FieldPath:
    """Split a path into field names. Pass a tuple if a name contains a dot."""
    if isinstance(path, tuple):
        return path
    return () if path == TOP_LEVEL else tuple(path.split("."))


def unwrap_array_type(data_type: DataType) -> DataType:
    """Return the innermost element type of an array, or any other type unchanged."""
    return (
        unwrap_array_type(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else data_type
    )


def get_type_at_path(schema: StructType, path: str | FieldPath) -> DataType | None:
    """Return the type at ``path`` with arrays unwrapped, or None if the path is not in the schema."""
    data_type: DataType = schema
    for name in steps_of(path):
        if not isinstance(data_type, StructType) or name not in data_type.names:
            return None
        data_type = unwrap_array_type(data_type[name].dataType)
    return data_type


def get_leaf_paths(data_type: DataType, prefix: FieldPath = ()) -> list[FieldPath]:
    """Return the paths of all fields that are neither structs nor arrays of structs."""
    element_type = unwrap_array_type(data_type)
    if not isinstance(element_type, StructType):
        return [prefix]
    return [
        leaf
        for field in element_type
        for leaf in get_leaf_paths(field.dataType, (*prefix, field.name))
    ]


def prune_schema[T: DataType](data_type: T, paths: Iterable[str | FieldPath]) -> T:
    """Return the type without the fields at ``paths``, to avoid reading fields that would be dropped."""
    paths = list(map(steps_of, paths))
    if isinstance(data_type, ArrayType):
        return ArrayType(prune_schema(data_type.elementType, paths))
    if not isinstance(data_type, StructType):
        return data_type
    pruned_schema = StructType()
    for field in data_type:
        if () not in (
            subpaths := [path[1:] for path in paths if path[0] == field.name]
        ):
            pruned_schema.add(
                field.name,
                prune_schema(field.dataType, subpaths),
                metadata=field.metadata,
            )
    return pruned_schema


def are_types_compatible(left: DataType, right: DataType) -> bool:
    """Return whether two types match on all the fields they share."""
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        return are_types_compatible(left.elementType, right.elementType)
    if isinstance(left, StructType) and isinstance(right, StructType):
        return all(
            are_types_compatible(field.dataType, right[field.name].dataType)
            for field in left
            if field.name in right.names
        )
    return left.simpleString() == right.simpleString()


def merge_types[T: DataType](left: T, right: DataType) -> T:
    """Recursively append to ``left`` the fields found only in ``right``. The types must be compatible."""
    if isinstance(left, ArrayType):
        return ArrayType(merge_types(left.elementType, right.elementType))
    if not isinstance(left, StructType):
        return left
    left_fields, right_fields = (
        {field.name: field.dataType for field in struct_type}
        for struct_type in (left, right)
    )
    shared_fields = {
        name: merge_types(left_fields[name], right_fields[name])
        for name in left_fields.keys() & right_fields.keys()
    }
    return StructType(
        [
            StructField(*item)
            for item in (left_fields | right_fields | shared_fields).items()
        ]
    )


def is_multi_valued(schema: StructType, path: str | FieldPath) -> bool:
    """Return whether a path traverses or ends in an array."""
    steps = steps_of(path)
    return any(
        isinstance(get_type_at_path(schema, steps[:depth])[name].dataType, ArrayType)
        for depth, name in enumerate(steps)
    )


def extract_path_values(
    schema: StructType, path: str | FieldPath, record: Column | None = None
) -> Column:
    """Return all non-null values at ``path`` as a flat array, such as every institution id of a work.

    The path is relative to the struct column ``record`` if given, otherwise to the top-level columns.
    """
    value, data_type, in_array = record, schema, False
    for name in steps_of(path):
        value = column(name) if value is None else value[name]
        data_type = data_type[name].dataType
        while isinstance(data_type, ArrayType):
            value = flatten(array_compact(value)) if in_array else value
            data_type, in_array = data_type.elementType, True
    return coalesce(array_compact(value if in_array else array(value)), array())


class _NestedEditor:
    def __init__(
        self,
        rewrite: Mapping[str, ColumnTransform],
        drop: Iterable[str],
        prune: Iterable[str],
    ):
        self.rewrite = {
            steps_of(path): transform for path, transform in rewrite.items()
        }
        self.drop = set(map(steps_of, drop))
        self.prune = set(map(steps_of, prune))
        edited_paths = {*self.rewrite, *self.drop, *self.prune}
        self.opened = self.prune | {
            path[:depth] for path in edited_paths for depth in range(len(path))
        }

    def members(
        self,
        get_field: Callable[[str], Column],
        struct_type: StructType,
        path: FieldPath,
    ) -> dict[str, Column]:
        should_prune = path in self.prune
        return {
            field.name: self._value(
                get_field(field.name), field.dataType, (*path, field.name), should_prune
            )
            for field in struct_type
            if self._survives(field.dataType, (*path, field.name))
        }

    def _survives(self, data_type: DataType, path: FieldPath) -> bool:
        if path in self.drop:
            return False
        element_type = unwrap_array_type(data_type)
        if path in self.opened and isinstance(element_type, StructType):
            return any(
                self._survives(field.dataType, (*path, field.name))
                for field in element_type
            )
        return True

    def _value(
        self, value: Column, data_type: DataType, path: FieldPath, should_prune: bool
    ) -> Column:
        if isinstance(data_type, ArrayType):
            edited = value
            if path in self.opened or path in self.rewrite:
                edited = F.transform(
                    value,
                    lambda element: self._value(
                        element, data_type.elementType, path, False
                    ),
                )
            return when(size(value) > 0, edited) if should_prune else edited

        if isinstance(data_type, StructType) and (should_prune or path in self.opened):
            members = self.members(value.getField, data_type, path)
            columns_to_check = members.values() if should_prune else [value]
            is_present = reduce(
                or_, [col.isNotNull() for col in columns_to_check], lit(False)
            )
            value = when(
                is_present,
                struct(*[member.alias(name) for name, member in members.items()]),
            )
        if path in self.rewrite:
            value = self.rewrite[path](value)
        return _null_if_empty(value, data_type) if should_prune else value


def _null_if_empty(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        # Avoid nullif: Spark would add a projection, making an extra copy of every record.
        return when(value != "", value)
    if isinstance(data_type, MapType):
        return when(size(value) > 0, value)
    if isinstance(data_type, VariantType):
        return when(~json_values.is_empty(value), value)
    return value
