"""Determine which record fields a store prepares for exact-match lookups.

These are the entity's declared keywords, plus any string or integer field not in its declared schema. A new source
field is therefore as fast to search as a declared one, starting with the first record that contains it.
"""

from __future__ import annotations

from pyspark.sql.types import IntegralType, StringType, StructType

from scholarflow.entities import Entity
from scholarflow.operators.nested import (
    FieldPath,
    is_multi_valued,
    get_leaf_paths,
    get_type_at_path,
)
from scholarflow.search.indexing import folded_column


def get_array_keyword_paths(entity: Entity, schema: StructType) -> tuple[str, ...]:
    """Return the keyword paths that traverse arrays, where Parquet statistics cannot speed up lookups."""
    return tuple(
        path
        for path in _get_keyword_paths(entity, schema)
        if is_multi_valued(schema, path)
    )


def single_keywords(entity: Entity, schema: StructType) -> tuple[str, ...]:
    """Return the stored paths of all single-valued keywords, including folded key columns."""
    scalar_paths = [
        path
        for path in _get_keyword_paths(entity, schema)
        if not is_multi_valued(schema, path)
    ]
    return (*scalar_paths, *map(folded_column, entity.folded_keywords))


def _get_keyword_paths(entity: Entity, schema: StructType) -> list[str]:
    def is_undeclared_keyword(path: FieldPath) -> bool:
        if (
            path[0].startswith("_")
            or path[0] in entity.texts
            or any("." in name for name in path)
        ):
            return False
        return get_type_at_path(entity.schema, path) is None and isinstance(
            get_type_at_path(schema, path), StringType | IntegralType
        )

    declared_paths = [
        path
        for path in (*entity.keywords, *entity.capped_keywords)
        if get_type_at_path(schema, path) is not None
    ]
    return [
        *declared_paths,
        *(
            ".".join(path)
            for path in get_leaf_paths(schema)
            if is_undeclared_keyword(path)
        ),
    ]
