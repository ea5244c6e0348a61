"""Ranking operators that avoid shuffling an entire group or table to a single task."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from scholarflow.scratch import materialize

SortOrder = Sequence[Column | str]

# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    For ``k`` up to 1,000, Spark applies the limit to each input partition before the shuffle, so a
    skewed group shuffles at most ``k`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order_by`` order."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Add a 1-based global row number in ``order_by`` order.

    Rows are range-partitioned and numbered within each partition; only partition counts are collected.
    Range boundaries are sampled, so the sorted data is materialized first to keep them stable.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_serial", monotonically_increasing_id())
    )
    partition_id = shiftright("_serial", _ROW_BITS).cast("int")
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(index, 0) for index in range(max(counts, default=0))), initial=1
    )
    offset = get(
        from_json(lit(json.dumps(list(offsets))), "array<bigint>"), partition_id
    )
    return sorted_df.withColumn(
        output_col, offset + col("_serial").bitwiseAND(2**_ROW_BITS - 1)
    ).drop("_serial")


def with_prefix_sum(
    df: DataFrame,
    order_by: SortOrder,
    value_col: Column | str,
    output_col: str = "offset",
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_col`` in ``order_by`` order, which must have no ties.

    Rows are range-partitioned and summed within each partition; only partition totals are collected.
    """
    range_df = materialize_fn(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals = dict(range_df.groupBy("_range").agg(F.sum(value_col)).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    offset = get(
        from_json(lit(json.dumps(list(offsets))), "array<bigint>"), col("_range")
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return range_df.withColumn(
        output_col, offset + coalesce(F.sum(value_col).over(window), lit(0))
    ).drop("_range")
