"""Join strategies for skewed keys and for inputs of very different sizes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from scholarflow.session import changed_settings

# Number of narrow rows one task can sort or aggregate with little memory and no spill.
ROWS_PER_TASK = 1_000_000
# Target number of rows per side in each tile of a many-to-many join.
TILE_ROWS = 256
# Maximum number of values to push down to a scan as a filter; larger sets use a join.
VALUES_PER_FILTER = 1000


def join_skewed(
    left_df: DataFrame, right_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can always split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later step
    reuses the join's partitioning. Neither holds next to a ``groupBy`` or another join on the same key.
    Adding the key's hash to the join keys gives this join its own partitioning. Spark can still
    broadcast a side that is small enough. The join keys must have the same types on both sides.
    """
    keys = _normalize_join_keys(on)
    key_hash = xxhash64(*keys)
    left_df = left_df.withColumn("_key_hash", key_hash)
    right_df = right_df.withColumn("_key_hash", key_hash)
    return left_df.join(right_df, ["_key_hash", *keys], how).drop("_key_hash")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large or wide ``df`` to a ``lookup_df`` with no hot keys. A variant of :func:`join_skewed`.

    Uses a shuffle hash join with ``lookup_df`` as the build side, so ``df`` is neither sorted nor spilled. One bit of
    the key's hash is enough to give the join its own partitioning, and adds almost nothing to a compressed shuffle.
    """
    keys = _normalize_join_keys(on)
    df, lookup_df = (
        side_df.withColumn("_key_bit", xxhash64(*keys) < 0)
        for side_df in (df, lookup_df)
    )
    return df.join(lookup_df.hint("shuffle_hash"), ["_key_bit", *keys], how).drop(
        "_key_bit"
    )


def join_in_tiles(
    left_df: DataFrame,
    right_df: DataFrame,
    on: str | Sequence[str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run a many-to-many inner join, salting both sides to distribute the output across tasks.

    The matches of a hot key are split into a grid of tiles with about ``tile_rows`` rows per side, and
    each tile gets its own join key. Both inputs are read twice, first to compute the grid sizes.
    """
    keys = _normalize_join_keys(on)
    tagged_keys_df = left_df.select(*keys, lit(1).alias("_left")).unionByName(
        right_df.select(*keys, lit(0).alias("_left"))
    )
    grid_sizes_df = (
        tagged_keys_df.groupBy(*keys)
        .agg(
            ceil(F.sum("_left") / tile_rows).alias("_n_rows"),
            ceil(F.sum(1 - col("_left")) / tile_rows).alias("_n_columns"),
        )
        .filter(col("_n_rows") * col("_n_columns") > 1)
    )
    tile_keys = [*keys, "_rows", "_columns"]
    # A fixed partition count stops Spark from coalescing tiles, which are small before the join, into a few tasks.
    num_partitions = get_shuffle_partitions(left_df)

    def assign_tiles(
        side_df: DataFrame, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        n_salts, n_replicas = (
            coalesce(f"_n{axis}", lit(1)) for axis in (salt_axis, replica_axis)
        )
        return (
            join_skewed(side_df, grid_sizes_df, keys, "left")
            .select(
                *side_df.columns,
                pmod(xxhash64(*side_df.columns), n_salts).alias(salt_axis),
                explode(sequence(lit(0), n_replicas - 1)).alias(replica_axis),
            )
            .repartition(num_partitions, *tile_keys)
        )

    tiled_left_df = assign_tiles(left_df, "_rows", "_columns")
    tiled_right_df = assign_tiles(right_df, "_columns", "_rows")
    return tiled_left_df.join(tiled_right_df.hint("merge"), tile_keys).drop(
        "_rows", "_columns"
    )


def collect_values_if_small(values_df: DataFrame) -> list | None:
    """Collect a single-column DataFrame's sorted, distinct, non-null values, or None if it is too large for a filter."""
    values = [
        value
        for (value,) in values_df.toDF("_wanted").dropna().take(VALUES_PER_FILTER + 1)
    ]
    return sorted(set(values)) if len(values) <= VALUES_PER_FILTER else None


def make_value_filter(
    path: str, values_df: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that keeps rows whose value at ``path`` is in the single-column ``values_df``.

    A small set of values is pushed down as a filter, so Parquet can skip row groups and pages. A large set uses an
    equivalent semi join. ``values_df`` should be cheap to compute twice.
    """
    if (values := collect_values_if_small(values_df)) is not None:
        return lambda df: df.filter(col(path).isin(values))
    return lambda df: df.join(
        values_df.toDF("_wanted"), col(path) == col("_wanted"), "left_semi"
    )


def filter_by_values(df: DataFrame, path: str, values_df: DataFrame) -> DataFrame:
    return df.transform(make_value_filter(path, values_df))


def exclude_keys(df: DataFrame, keys: DataFrame, on: Sequence[Column]) -> DataFrame:
    """Return the rows whose ``on`` expressions match no row in ``keys``.

    Uses an outer join because an anti join prevents Spark from pruning unused nested fields.
    """
    key_names = [f"_key_{index}" for index in range(len(on))]
    joined_df = df.join(
        keys.toDF(*key_names),
        [value == col(name) for value, name in zip(on, key_names)],
        "left",
    )
    return joined_df.filter(col(key_names[0]).isNull()).drop(*key_names)


def anti_join_batch(
    batch_df: DataFrame,
    table_df: DataFrame,
    key: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Anti join a batch, unique on ``key``, against a much larger table on ``key`` and an optional ``condition``.

    A plain anti join would shuffle the table for every batch. This only scans it, provided the
    batch's keys are small enough to broadcast.
    """
    join_conditions = [table_df[name] == batch_df[name] for name in key] + (
        [] if condition is None else [condition]
    )
    return batch_df.join(
        table_df.join(batch_df, join_conditions, "left_semi").select(*key).distinct(),
        list(key),
        "left_anti",
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, parts)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_tasks(n_rows: int) -> int:
    """Estimate the number of tasks needed to sort or aggregate ``n_rows`` rows."""
    return -(-n_rows // ROWS_PER_TASK)


def scale_shuffle_partitions(
    df: DataFrame, n_rows: int
) -> AbstractContextManager[None]:
    """Return a context manager that ensures enough shuffle partitions for ``n_rows`` rows derived from ``df``."""
    num_partitions = max(get_shuffle_partitions(df), estimate_num_tasks(n_rows))
    return changed_settings(
        df.sparkSession, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
