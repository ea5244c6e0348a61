"""Open schemas: an entity's declared fields, extended with the JSON types observed at undeclared paths.

A new field's type is inferred from its values. Decimals mixed with integers that a double represents exactly become
``double``; other mixed scalars and integers wider than 64 bits become ``string``; and a mix of scalars, arrays and
objects becomes ``variant``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from scholarflow.entities import Entity
from scholarflow.functions import json_patterns as patterns
from scholarflow.functions.json_patterns import (
    ANY_VALUE,
    NULL,
    SCALAR,
    JSON_STRING,
    any_of,
)
from scholarflow.functions.json_values import parse_object_members
from scholarflow.operators.nested import FieldPath, steps_of
from scholarflow.operators.parsing import JSON_NAME_KEY

# An integer that fits in a bigint but would lose precision as a double.
WIDE_LONG = "wide_long"

_SCALAR_TYPES = {
    "string": StringType(),
    "boolean": BooleanType(),
    "long": LongType(),
    WIDE_LONG: LongType(),
    "double": DoubleType(),
}
# Regexes for literals that unambiguously have each JSON type. Integers close to a type's limit match none of them.
_VALUE_PATTERNS = {
    "string": JSON_STRING,
    "boolean": "true|false",
    "long": r"-?(?:[1-8]\d{15}|\d{1,15}+)(?![\d.eE])",
    WIDE_LONG: r"-?(?:[1-8]\d{18}|\d{17,18}+)(?![\d.eE])",
    "double": r"-?\d++[.eE][\d.eE+-]++",
}
# A double round-trips unchanged if it is in plain notation, with at most 15 digits and no redundant zeros.
_PLAIN_FRACTION = r"-?(?![\d.]{17})(?:(?:0|[1-9]\d{0,6})\.0|(?:[1-9]\d{0,6}\.|0\.(?!000))\d*[1-9])(?![\d.eE])"
_LOSSLESS_VALUE_PATTERNS = _VALUE_PATTERNS | {"double": _PLAIN_FRACTION}
_UNTYPED_PATTERN = any_of(NULL, patterns.array_pattern(NULL))


@dataclass
class _SchemaNode:
    """The JSON types and child fields observed at one path. The child keyed by None describes array elements."""

    json_types: set[str] = field(default_factory=set)
    children: dict[str | None, _SchemaNode] = field(
        default_factory=lambda: defaultdict(_SchemaNode)
    )


class OpenSchema:
    """A schema built from ``(path, JSON types)`` pairs in column order. Declared fields keep their types.

    An underscore is appended to a name that collides case-insensitively with an earlier one, and to a top-level name
    that starts with an underscore, since metadata columns use that prefix.
    """

    def __init__(
        self,
        entity: Entity,
        shapes: Iterable[tuple[Sequence[str | None], Iterable[str]]] = (),
    ):
        self.entity = entity
        self._dropped = set(map(steps_of, entity.drop))
        self._root = _SchemaNode()
        self._maps = [
            item.name for item in entity.schema if isinstance(item.dataType, MapType)
        ]
        for path, json_types in shapes:
            # Maps are located by name alone, so don't skip a map if another field could be mistaken for it.
            other_keys = [
                key
                for depth, key in enumerate(path)
                if key and (depth or key not in entity.schema.names)
            ]
            self._maps = [
                name
                for name in self._maps
                if not any(key.endswith(name) for key in other_keys)
            ]
            node = self._root
            for key in path:
                node = node.children[key]
            node.json_types.update(json_types)
        self.struct: StructType = _disambiguate_field_names(
            _infer_type(self._root, entity.schema), top_level=True
        )

    def residual(self, line: Column) -> Column:
        """Return the raw text of the line's members that cannot round-trip through their columns, as one JSON object.

        The result is null for most lines: a string, integer, boolean or plain decimal in a column of the same type
        serializes back to JSON losslessly, at any depth. The residual keeps members with any other undeclared content,
        such as a number in a string column or an unknown field, and declared members with the wrong structure.
        """
        return patterns.drop_members(line, self._exact_top_level)

    def regular_residual(self, line: Column) -> Column:
        """Return :meth:`residual` for a line whose declared maps match their schema, as they do in any regular line.

        Maps, such as the words of an abstract, are slow to match and contain no fields, so a pre-check skips them.
        """
        stripped_line = reduce(patterns.with_emptied_object, self._maps, line)
        return when(
            ~patterns.matches(
                stripped_line, patterns.object_pattern(self._exact_top_level)
            ),
            self.residual(line),
        )

    def may_widen(self, residual: Column) -> Column:
        """Return whether the line with this residual may contain a new field, or a new type for a known field."""
        has_unseen = ~patterns.matches(
            residual, self._seen(self._root, self.entity.schema, ())
        )
        return when(has_unseen, parse_object_members(residual).isNotNull()).otherwise(
            False
        )

    @cached_property
    def _exact_top_level(self) -> dict[str, str]:
        return self._exact_members(self._root, self.struct, self.entity.schema, ())

    def _exact(
        self,
        node: _SchemaNode,
        data_type: DataType,
        declared: DataType | None,
        path: FieldPath,
    ) -> str:
        if path in self._dropped:
            return ANY_VALUE
        if isinstance(data_type, ArrayType):
            declared_element = declared and declared.elementType
            return patterns.array_pattern(
                self._exact(
                    node.children[None], data_type.elementType, declared_element, path
                )
            )
        if isinstance(data_type, StructType):
            return patterns.object_pattern(
                self._exact_members(node, data_type, declared, path)
            )
        if declared is not None:
            return patterns.pattern_for_type(declared)
        matching_types = [
            json_type
            for json_type in sorted(node.json_types)
            if _SCALAR_TYPES.get(json_type) == data_type
        ]
        return any_of(
            *(_LOSSLESS_VALUE_PATTERNS[json_type] for json_type in matching_types)
        )

    def _exact_members(
        self,
        node: _SchemaNode,
        struct: StructType,
        declared: StructType | None,
        path: FieldPath,
    ) -> dict[str, str]:
        declared_types = _member_types(declared)
        member_patterns = {
            patterns.name(item.name): self._exact(
                node.children[item.name],
                item.dataType,
                declared_types.get(item.name),
                (*path, item.name),
            )
            for item in struct
            if JSON_NAME_KEY not in item.metadata
        }
        # A struct cannot distinguish a null member from a missing one. That matters only if it may widen to a variant.
        return (
            member_patterns
            if declared is None
            else member_patterns | {JSON_STRING: NULL}
        )

    def _seen(
        self, node: _SchemaNode, declared: DataType | None, path: FieldPath
    ) -> str:
        if path in self._dropped or isinstance(declared, MapType):
            return ANY_VALUE
        alternatives = (
            [_VALUE_PATTERNS[t] for t in sorted(node.json_types - {"object"})]
            if declared is None
            else [SCALAR]
        )
        if None in node.children:
            declared_element = (
                declared.elementType if isinstance(declared, ArrayType) else None
            )
            alternatives.append(
                patterns.array_pattern(
                    self._seen(node.children[None], declared_element, path)
                )
            )
        if isinstance(declared, StructType) or "object" in node.json_types:
            declared_types = _member_types(declared)
            member_patterns = {
                patterns.name(name): self._seen(
                    child, declared_types.get(name), (*path, name)
                )
                for name, child in node.children.items()
                if name is not None
            }
            alternatives.append(
                patterns.object_pattern(
                    member_patterns | {JSON_STRING: _UNTYPED_PATTERN}
                )
            )
        return any_of(*alternatives)


def _member_types(data_type: DataType | None) -> dict[str, DataType]:
    return (
        {item.name: item.dataType for item in data_type}
        if isinstance(data_type, StructType)
        else {}
    )


def _infer_type(node: _SchemaNode, declared: DataType | None) -> DataType:
    json_types = node.json_types | ({"list"} if None in node.children else set())
    if isinstance(declared, ArrayType) or (declared is None and json_types == {"list"}):
        return ArrayType(
            _infer_type(node.children[None], declared and declared.elementType)
        )
    if isinstance(declared, StructType) or (
        declared is None and json_types == {"object"} and node.children
    ):
        declared_types = _member_types(declared)
        names = dict.fromkeys(
            [*declared_types, *[name for name in node.children if name is not None]]
        )
        return StructType(
            [
                StructField(
                    name, _infer_type(node.children[name], declared_types.get(name))
                )
                for name in names
            ]
        )
    if declared is not None:
        return declared
    if not json_types <= _SCALAR_TYPES.keys():
        return VariantType()
    if json_types == {"long", "double"}:
        return DoubleType()
    if json_types == {"long", WIDE_LONG}:
        return LongType()
    return _SCALAR_TYPES[json_types.pop()] if len(json_types) == 1 else StringType()


def _disambiguate_field_names(data_type: DataType, top_level: bool = False) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_disambiguate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    renamed, used_names = StructType(), set()
    for item in data_type:
        name = f"{item.name}_" if top_level and item.name.startswith("_") else item.name
        while not name or name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        metadata = {} if name == item.name else {JSON_NAME_KEY: item.name}
        renamed.add(name, _disambiguate_field_names(item.dataType), metadata=metadata)
    return renamed
