"""Cast fields to their declared types and report type mismatches."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists
from pyspark.sql.types import StructType

from scholarflow.functions.arrays import names_where
from scholarflow.functions.typed import strict_cast
from scholarflow.operators.nested import (
    is_multi_valued,
    reshape,
    steps_of,
    get_type_at_path,
    extract_path_values,
)


def conform_types(records: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the declared paths and add a ``misfits`` column with the sorted paths that a failed cast set to null."""
    return apply_types(
        records.withColumn("misfits", find_type_mismatches(records.schema, types)),
        types,
    )


def apply_types(records: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the values at each path to the declared type. Values that cannot be cast become null."""
    casts = _get_pending_casts(records.schema, types)
    return reshape(
        records,
        rewrite={path: partial(strict_cast, type_name=casts[path]) for path in casts},
    )


def find_type_mismatches(
    schema: StructType, types: Mapping[str, str], record: Column | None = None
) -> Column:
    """Return the sorted paths at which a row, or its struct column ``record``, has a value that cannot be cast.

    Null is valid for every type, as is a top-level empty string, which cleaning removes.
    """

    def has_mismatch(path: str, type_name: str) -> Column:
        def is_mismatch(value: Column) -> Column:
            has_value = value.isNotNull() if "." in path else value.cast("string") != ""
            return has_value & strict_cast(value, type_name).isNull()

        if is_multi_valued(schema, path):
            return exists(extract_path_values(schema, path, record), is_mismatch)
        return is_mismatch(
            col(path) if record is None else reduce(getitem, steps_of(path), record)
        )

    casts = _get_pending_casts(schema, types)
    return names_where(
        {path: has_mismatch(path, casts[path]) for path in sorted(casts)}
    )


def get_compatible_types(
    schema: StructType, types: Mapping[str, str]
) -> dict[str, str]:
    """Return the declared types that do not conflict with ``schema``."""
    conflicts = _get_pending_casts(schema, types)
    return {
        path: type_name for path, type_name in types.items() if path not in conflicts
    }


def _get_pending_casts(schema: StructType, types: Mapping[str, str]) -> dict[str, str]:
    actual_types = {path: get_type_at_path(schema, path) for path in types}
    return {
        path: types[path]
        for path, data_type in actual_types.items()
        if data_type is not None and data_type.simpleString() != types[path]
    }
