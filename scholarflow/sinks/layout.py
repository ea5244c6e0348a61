"""Parquet file layout, optimized for data skipping in Spark scans.

* Each file, a *bucket*, covers one key range. A change affects only the buckets whose range contains its key.
* Within a bucket, rows are clustered by the columns used in range queries, in small row groups and pages.
* Bloom filters prune row groups for point lookups on values that sorting cannot colocate.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    collect_set,
    floor,
    from_json,
    get,
    lit,
    log,
    make_valid_utf8,
    sort_array,
    substring_index,
    when,
)
from pyspark.sql.types import NumericType, StructType

from scholarflow.operators.joins import estimate_num_tasks
from scholarflow.sinks.manifests import Part

_PAGES_PER_GROUP = 10
# Minimum bucket size when adding partitions to make use of idle cores.
MIN_BUCKET_BYTES = 512 << 10


@dataclass(frozen=True)
class Layout:
    """The physical layout of a dataset's files. Affects read and compaction performance, never results.

    Attributes:
        in_ranges: Range-partition full overwrites. Inserts are never shuffled, and compactions always are.
        buckets: Record each file's key range. Otherwise all files of a write form a single bucket.
        cluster_by: Numeric columns to sort each file by, instead of the key. All but the last are counts, binned
            by order of magnitude. This forms a grid in which a range filter on any column overlaps few cells.
        bloom_filters: Takes a table's schema and returns the paths of the scalar fields used in point lookups.
        rows_per_group: Rows per row group, the unit that a scan reads or skips. Defaults to Parquet's own size.
        bucket_bytes: The target size of a sorted bucket.
    """

    in_ranges: bool = False
    buckets: bool = False
    cluster_by: tuple[str, ...] = ()
    bloom_filters: Callable[[StructType], Sequence[str]] | None = None
    rows_per_group: int | None = None
    bucket_bytes: int = 256 << 20

    def sorted_into_buckets(
        self, df: DataFrame, key: Sequence[str], n_bytes: int, n_rows: int
    ) -> DataFrame:
        """Range-partition ``df`` by key, choosing the partition count from its estimated size and row count.

        Sorting narrow rows takes many times their on-disk size, so the row count also limits partition size.
        """
        parallelism = min(
            df.sparkSession.sparkContext.defaultParallelism, n_bytes // MIN_BUCKET_BYTES
        )
        n_partitions = max(
            -(-n_bytes // self.bucket_bytes), estimate_num_tasks(n_rows), parallelism, 1
        )
        return df.repartitionByRange(n_partitions, *key)

    def order_within_files(
        self, df: DataFrame, key: Sequence[str]
    ) -> list[Column | str]:
        numeric_columns = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        cluster_columns = [name for name in self.cluster_by if name in numeric_columns]
        return [
            *(floor(log(4.0, name)) for name in cluster_columns[:-1]),
            *reversed(cluster_columns),
            *key,
        ]

    def parquet_options(self, schema: StructType) -> dict[str, object]:
        paths = self.bloom_filters(schema) if self.bloom_filters else ()
        options: dict[str, object] = {
            f"parquet.bloom.filter.enabled#{path}": True for path in paths
        }
        if self.rows_per_group:
            options |= {
                f"parquet.bloom.filter.expected.ndv#{path}": self.rows_per_group
                for path in paths
            }
            options["parquet.block.row.count.limit"] = self.rows_per_group
            options["parquet.page.row.count.limit"] = max(
                self.rows_per_group // _PAGES_PER_GROUP, 1
            )
        return options


def range_key_expr(key: Sequence[str]) -> Column:
    """Return the bucket range key: the first key column, as a string that sorts the same in Python and Spark."""
    return make_valid_utf8(col(key[0]).cast("string"))


def source_file_path(scan_df: DataFrame) -> Column:
    """Return the path of each row's source file, relative to its dataset."""
    return substring_index(scan_df.metadataColumn("_metadata")["file_path"], "/", -2)


def build_bucket_parts(
    folder_part: Part, scan_df: DataFrame, key: Sequence[str]
) -> list[Part]:
    """Build one part per non-empty file in a folder, with the file's key range."""
    return build_file_parts(folder_part, scan_df, range_key_expr(key))


def build_file_parts(folder_part: Part, scan_df: DataFrame, text: Column) -> list[Part]:
    """Build one part per non-empty file in a folder, with the file's min and max of ``text``."""
    # Spark uses sort-based aggregation for a string min or max, unless one of the aggregates is a collection.
    file_size = collect_set(scan_df.metadataColumn("_metadata")["file_size"])[0]
    file_stats = (
        scan_df.groupBy(source_file_path(scan_df))
        .agg(file_size, F.min(text), F.max(text))
        .collect()
    )
    return [
        replace(folder_part, path=path, n_bytes=n, keys=(low, high))
        for path, n, low, high in sorted(file_stats)
    ]


def mark_affected_buckets(
    buckets: Sequence[Part], changes_df: DataFrame, key: Sequence[str]
) -> list[Part]:
    """Mark each bucket with the earliest ``_write`` that changed a key in its range, without reading any bucket.

    The range boundaries split the key space into cells, and only the indices of cells with changes are collected.
    """
    # Appending a NUL character gives the next string in sort order, which makes the upper bound exclusive.
    key_ranges = [
        (low, f"{high}\0") for low, high in (bucket.keys for bucket in buckets)
    ]
    bounds = sorted({bound for key_range in key_ranges for bound in key_range})
    cells_df = changes_df.groupBy(
        _bisect_right(range_key_expr(key), bounds).alias("cell")
    ).agg(F.min("_write").alias("write"))
    cells_by_write = sorted(
        cells_df.groupBy("write").agg(sort_array(collect_list("cell"))).collect()
    )

    def find_first_write(key_range: tuple[str, str]) -> int | None:
        lower, upper = (bisect_right(bounds, bound) - 1 for bound in key_range)
        return next(
            (
                write
                for write, cells in cells_by_write
                if bisect_right(cells, lower) < bisect_right(cells, upper)
            ),
            None,
        )

    return [
        replace(bucket, touched=find_first_write(key_range))
        for bucket, key_range in zip(buckets, key_ranges)
    ]


def _bisect_right(value: Column, sorted_bounds: Sequence[str]) -> Column:
    """Count the entries of ``sorted_bounds`` that are less than or equal to ``value``, using binary search."""
    bounds_array = from_json(lit(json.dumps(sorted_bounds)), "array<string>")
    strides = lit([1 << bit for bit in range(len(sorted_bounds).bit_length(), -1, -1)])

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)
