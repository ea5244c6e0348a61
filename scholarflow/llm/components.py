"""Connected components of a document graph, computed by partition-local graph contraction.

Each iteration randomly partitions the edges, about ``LINKS_PER_TASK`` per task. Each task finds the components of its
own edges, and every document is merged into its candidate root with the lowest priority value. This repeats on the
remaining edges, so neither a component nor the edges of a high-degree node ever have to fit in a single task.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from scholarflow.llm.batches import splitmix64
from scholarflow.operators.joins import join_skewed
from scholarflow.scratch import IntermediateTables
from scholarflow.tasks import ship_package

LINKS_PER_TASK = 1_000_000


def find_components(
    edges: DataFrame, scratch: IntermediateTables, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``(doc_id, component_id)`` for every endpoint of the ``(a, b)`` edges, using each component's minimum id."""
    ship_package(edges.sparkSession)
    roots = None
    for seed in count():
        n_tasks = max(1, -(-edges.count() // links_per_task))
        candidates = _propose_merges(edges, n_tasks, seed)
        id_map = scratch.store(
            candidates.groupBy("doc_id").agg(min_by("place", "priority").alias("place"))
        )
        roots = (
            id_map
            if roots is None
            else scratch.store(_remap_ids(roots, "place", id_map))
        )
        if n_tasks == 1:
            break
        contracted = _remap_ids(_remap_ids(edges, "a", id_map), "b", id_map).filter(
            col("a") != col("b")
        )
        edges = scratch.store(
            contracted.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
    component_ids = roots.groupBy("place").agg(F.min("doc_id").alias("component_id"))
    return scratch.store(join_skewed(roots, component_ids, "place").drop("place"))


def _remap_ids(df: DataFrame, column: str, id_map: DataFrame) -> DataFrame:
    joined = join_skewed(df, id_map.toDF(column, "onward"), column, "left")
    return joined.withColumn(column, coalesce("onward", column)).drop("onward")


def _propose_merges(edges: DataFrame, n_tasks: int, seed: int) -> DataFrame:
    def contract_partition(local_edges: pa.Table) -> pa.Table:
        return _find_local_roots(seed, local_edges)

    partitioned = edges.groupBy(pmod(xxhash64("a", "b", lit(seed)), lit(n_tasks)))
    return partitioned.applyInArrow(
        contract_partition, "doc_id long, place long, priority long"
    )


def _find_local_roots(seed: int, edges: pa.Table) -> pa.Table:
    """Map each document to its local root: the member of its component with the lowest random priority value."""
    doc_ids, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    priorities = splitmix64(splitmix64(doc_ids) + np.uint64(seed)).view(np.int64)
    order = np.argsort(priorities)
    a, b = np.argsort(order)[endpoints].reshape(2, -1)
    root = np.arange(len(doc_ids))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while ((compressed := root[root]) != root).any():
            root = compressed
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    return pa.table(
        {
            "doc_id": doc_ids[order],
            "place": doc_ids[order][root],
            "priority": priorities[order][root],
        }
    )
