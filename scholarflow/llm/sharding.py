"""Partition documents into shards of nearly equal byte size, each covering one bounding box in metadata space.

The shards are the leaves of a k-d tree. Each node is split along its widest dimension at the byte-weighted median, or
at the corresponding quantile if it has an odd number of leaves. All nodes of a level are split together with one
distributed sort and prefix sum over a narrow table, so the medians are exact and no text is shuffled.

Identical texts are assigned as a group. A group is split only if it straddles a split point and keeping it together
would exceed the balance tolerance.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    ceil,
    col,
    count,
    crc32,
    explode,
    floor,
    from_json,
    get,
    least,
    lit,
    octet_length,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, NumericType

from scholarflow.llm import corpus
from scholarflow.operators.joins import join_skewed
from scholarflow.operators.ranking import with_prefix_sum
from scholarflow.scratch import IntermediateTables, job_steps

_TEXT_KEY = ("text_hash", "size")
_CHILD_NODE_SCHEMA = "struct<n_copies long, shard int, n_leaves int>"
_ASSIGNMENT_COLUMNS = ("doc_id", "size", "text_crc32", "shard")
# Documents in a split group are range-joined to their shards in blocks of this size to avoid hot join keys.
_COPIES_PER_BLOCK = 1 << 10


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    n_shards: int | None = None,
    target_bytes: int | None = None,
    row_overhead: int = 8,
    tolerance: float = 0.02,
) -> DataFrame:
    """Return ``(doc_id, size, text_crc32, shard, slot)`` for every document.

    Pass exactly one of ``n_shards`` and ``target_bytes``. ``size`` is the text's UTF-8 byte length plus
    ``row_overhead``, and ``slot`` is the document's zero-based position within its shard, ordered by ID. Numeric
    dimensions are min-max scaled over the corpus before their widths are compared; other types are hashed first.

    Identical texts share one point and, however many there are, one shard, provided that shifting a split point for
    them cannot make a shard deviate from the mean size by more than the fraction ``tolerance``. Otherwise they are
    split by ID. Set ``tolerance`` to ``math.inf`` to never split them.

    Null, NaN and infinite coordinates are treated as 0, and null text as empty. If dimensions are equally wide, the
    first is split, and ties along it are broken by text hash. A text larger than a shard is kept intact, which leaves
    some shards empty, as does having too few documents. Empty input returns no rows. See :mod:`scholarflow.llm.corpus`
    for the handling of null IDs, duplicate rows and extra columns.
    """
    if (
        (n_shards is None) == (target_bytes is None)
        or (n_shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "give at least one dimension, and a positive n_shards or target_bytes but not both"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    dimension_cols = [
        col(dimension) if isinstance(dimension, str) else dimension
        for dimension in dimensions
    ]
    data_types = [field.dataType for field in docs.select(*dimension_cols).schema]
    coordinates = [
        _to_coordinate(value, data_type).alias(axis)
        for value, data_type, axis in zip(dimension_cols, data_types, axes)
    ]
    doc_stats = corpus.texts(docs, *coordinates).select(
        "doc_id",
        (octet_length("text").cast("long") + row_overhead).alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
        *axes,
    )
    with job_steps(docs.sparkSession, "sharding") as steps:
        doc_stats = steps.store(doc_stats)
        total_bytes, *extents = doc_stats.agg(
            F.sum("size"), *(struct(F.min(axis), F.max(axis)) for axis in axes)
        ).first()
        total_bytes = total_bytes or 1
        n_shards = n_shards or -(-total_bytes // target_bytes)

        scaled_axes = [
            ((F.min(axis) - low) / (high - low) if low != high else lit(0.0)).alias(
                axis
            )
            for axis, (low, high) in zip(axes, extents)
        ]
        groups = doc_stats.groupBy(*_TEXT_KEY).agg(
            count("*").alias("n_copies"), *scaled_axes
        )
        groups = groups.withColumns(
            {"whole": lit(True), "shard": lit(0), "n_leaves": lit(n_shards)}
        )
        for _ in range((n_shards - 1).bit_length()):
            groups = _split_nodes(
                steps.store(groups), axes, total_bytes / n_shards, tolerance, steps
            )
        return steps.result(
            _assign_slots(
                steps.store(
                    _assign_docs_to_shards(doc_stats, steps.store(groups), steps)
                ),
                n_shards,
                steps,
            )
        )


def write_shards(docs: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write ``(slot, document)`` rows as Parquet, partitioned by ``shard`` and sorted by ``slot``.

    All input columns, including nulls and full texts, are nested in the ``document`` struct to avoid name collisions.
    Unassigned documents are dropped, duplicates are written once, and empty input creates no partition directories.
    """
    nested_docs = corpus.deduplicate_by_key(docs).select(
        "doc_id", struct("*").alias("document")
    )
    assigned_docs = nested_docs.join(assignment, "doc_id").select(
        "shard", "slot", "document"
    )
    assigned_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _to_coordinate(value: Column, data_type: DataType) -> Column:
    coordinate = (
        value if isinstance(data_type, NumericType) else xxhash64(value.cast("string"))
    ).cast("double")
    return when(
        value.isNotNull() & (F.abs(coordinate) < float("inf")), coordinate
    ).otherwise(0.0)


def _split_nodes(
    groups: DataFrame,
    axes: Sequence[str],
    shard_bytes: float,
    tolerance: float,
    steps: IntermediateTables,
) -> DataFrame:
    """Split every node, identified by its first ``shard`` and its ``n_leaves``, into two children.

    Split points are computed on a global prefix sum, so rounding errors do not accumulate across levels. A shard is
    bounded by two split points, so each may shift by half the tolerance.
    """
    widths = array(*(F.max(axis) - F.min(axis) for axis in axes))
    nodes = groups.groupBy("shard").agg(
        (array_position(widths, array_max(widths)) - 1).alias("widest")
    )
    widest_axes = dict(nodes.collect())
    axis = _lookup_by_shard(
        [widest_axes.get(shard, 0) for shard in range(max(widest_axes, default=0) + 1)]
    )
    projected = groups.withColumn("along", get(array(*axes), axis.cast("int")))
    n_copies = col("n_copies")
    n_bytes = col("n_copies") * col("size")
    with_offsets = with_prefix_sum(
        projected, ["shard", "along", *_TEXT_KEY], n_bytes, "before", steps.store
    )
    steps.release(groups)

    left_leaves = shiftright("n_leaves", 1)
    left_capacity = (col("shard") + left_leaves) * shard_bytes - col("before")
    left_copies = (
        when(left_leaves == 0, 0)
        .when(
            least(left_capacity, n_bytes - left_capacity) > tolerance * shard_bytes / 2,
            ceil(left_capacity / col("size") - 0.5),
        )
        .when(n_bytes / 2 < left_capacity, n_copies)
        .otherwise(0)
    )
    children = array(
        struct(left_copies, col("shard"), left_leaves).cast(_CHILD_NODE_SCHEMA),
        struct(
            n_copies - left_copies,
            col("shard") + left_leaves,
            col("n_leaves") - left_leaves,
        ).cast(_CHILD_NODE_SCHEMA),
    )
    is_unsplit = (col("whole") & left_copies.isin(0, n_copies)).alias("whole")
    child_groups = with_offsets.select(
        *_TEXT_KEY, *axes, is_unsplit, explode(children).alias("half")
    ).filter(col("half.n_copies") > 0)
    return child_groups.select(*_TEXT_KEY, *axes, "whole", "half.*")


def _assign_docs_to_shards(
    doc_stats: DataFrame, groups: DataFrame, steps: IntermediateTables
) -> DataFrame:
    """Assign each document a shard. For split groups, documents and shard ranges are numbered in the same order."""
    assigned = join_skewed(doc_stats, groups.filter("whole"), _TEXT_KEY).select(
        *_ASSIGNMENT_COLUMNS
    )
    split_groups = groups.filter(~col("whole"))
    if split_groups.isEmpty():
        return assigned
    duplicates = join_skewed(
        doc_stats, split_groups.select(*_TEXT_KEY).distinct(), _TEXT_KEY
    )
    duplicates = with_prefix_sum(
        duplicates, [*_TEXT_KEY, "doc_id"], lit(1), "number", steps.store
    )
    split_groups = with_prefix_sum(
        split_groups, [*_TEXT_KEY, "shard"], "n_copies", "first", steps.store
    )
    split_groups = split_groups.select(
        "shard", "first", (col("first") + col("n_copies") - 1).alias("last")
    )

    def get_block_id(col_name: str) -> Column:
        return floor(col(col_name) / _COPIES_PER_BLOCK)

    blocks = split_groups.withColumn(
        "block", explode(sequence(get_block_id("first"), get_block_id("last")))
    )
    joined = duplicates.withColumn("block", get_block_id("number")).join(
        blocks, "block"
    )
    return assigned.union(
        joined.filter(col("number").between(col("first"), col("last"))).select(
            *_ASSIGNMENT_COLUMNS
        )
    )


def _assign_slots(
    assigned: DataFrame, n_shards: int, steps: IntermediateTables
) -> DataFrame:
    counts = dict(assigned.groupBy("shard").count().collect())
    shard_offsets = list(
        accumulate((counts.get(shard, 0) for shard in range(n_shards)), initial=0)
    )
    numbered = with_prefix_sum(
        assigned, ["shard", "doc_id"], lit(1), "slot", steps.store
    )
    return numbered.withColumn("slot", col("slot") - _lookup_by_shard(shard_offsets))


def _lookup_by_shard(values: list[int]) -> Column:
    return get(from_json(lit(str(values)), "array<long>"), col("shard"))
