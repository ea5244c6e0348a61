"""Array expressions that operate within a row, avoiding an explode and a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    array_size,
    coalesce,
    flatten,
    get,
    lit,
    nullif,
    sort_array,
    struct,
    transform,
    when,
)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    Spark re-evaluates an expression wherever a lambda or a branch references it. The value is bound as the initial
    accumulator of an ``aggregate`` over an empty array, because ``transform`` would deep-copy the result.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: func(acc))


def length(values: Column | str) -> Column:
    """Return the number of elements, or 0 for a null array."""
    return coalesce(array_size(values), lit(0))


def flatten_non_null(arrays: Column) -> Column:
    """Flatten an array of arrays, dropping nulls. Plain ``flatten`` returns null if any inner array is null."""
    return array_compact(flatten(array_compact(arrays)))


def comma_join(values: Column | str) -> Column:
    """Join the non-null, non-empty elements with commas. Return null if there are none."""
    return nullif(array_join(array_remove(values, ""), ","), lit(""))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the order given."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return array_compact(array(*names).cast("array<string>"))


def value_counts(values: Column) -> Column:
    """Return a ``(value, n)`` struct per distinct element, sorted by value. The array must not contain nulls."""

    def run_length_encode(sorted_values: Column) -> Column:
        boundaries = transform(
            sorted_values,
            lambda x, i: when(~x.eqNullSafe(get(sorted_values, i + 1)), i),
        )
        return evaluate_once(
            array_compact(boundaries),
            lambda run_ends: transform(
                run_ends,
                lambda end, run_index: struct(
                    get(sorted_values, end).alias("value"),
                    (end - coalesce(get(run_ends, run_index - 1), lit(-1)))
                    .cast("bigint")
                    .alias("n"),
                ),
            ),
        )

    return evaluate_once(sort_array(values), run_length_encode)
