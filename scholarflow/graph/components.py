"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from scholarflow.operators.joins import join_skewed
from scholarflow.scratch import job_steps


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component_id, component_size)`` for every node of the undirected ``(a, b)`` edges.

    A component is identified by its smallest node id. To include an isolated node, give it a self-loop.

    Each iteration merges every node into a nearby node chosen by a newly seeded hash function. The graph
    shrinks by a constant factor regardless of its diameter, and no neighbourhood or component is ever collected
    into a single partition.
    """
    not_self_loop = col("a") != col("b")
    with job_steps(edges.sparkSession, "components") as steps:
        stored_edges = steps.store(_canonicalize_edges(edges))
        nodes = steps.store(
            stored_edges.select(explode(array("a", "b")).alias("id")).distinct()
        )
        mappings: list[DataFrame] = []
        while not (edges := stored_edges.filter(not_self_loop)).isEmpty():
            mapping = steps.store(_contraction_mapping(edges, seed=len(mappings)))
            for endpoint in ("a", "b"):
                edges = (
                    join_skewed(edges, mapping.toDF(endpoint, "into"), endpoint)
                    .withColumn(endpoint, col("into"))
                    .drop("into")
                )
            previous_edges, stored_edges = stored_edges, steps.store(
                _canonicalize_edges(edges.filter(not_self_loop))
            )
            steps.release(previous_edges)
            mappings.append(mapping)

        # Compose the mappings in reverse order, starting with the smallest, to resolve each node to its root.
        mapping_chain = [*reversed(mappings), nodes.withColumn("into", col("id"))]
        roots = steps.result(
            reduce(lambda acc, mapping: _compose_mappings(mapping, acc), mapping_chain)
        )
    components = roots.groupBy("into").agg(
        F.min("id").alias("component_id"), count("*").alias("component_size")
    )
    return join_skewed(roots, components, "into").drop("into")


def _contraction_mapping(edges: DataFrame, seed: int) -> DataFrame:
    """Return the ``(id, into)`` mapping for one contraction round.

    Every node selects its neighbour with the lowest hash, then merges into that neighbour or that neighbour's own
    selection, whichever has the lower hash. The second hop lets a hub absorb all its leaves in one round.
    """

    def node_hash(col_name: str) -> Column:
        return xxhash64(lit(seed), col_name)

    symmetric_edges = (
        edges.select("a", "b").union(edges.select("b", "a")).toDF("id", "pick")
    )
    min_neighbours = symmetric_edges.groupBy("id").agg(
        min_by("pick", node_hash("pick")).alias("pick")
    )
    target = when(node_hash("onward") < node_hash("pick"), col("onward")).otherwise(
        col("pick")
    )
    return join_skewed(
        min_neighbours, min_neighbours.toDF("pick", "onward"), "pick"
    ).select("id", target.alias("into"))


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    joined = join_skewed(first, second.toDF("into", "onward"), "into", "left")
    return joined.select("id", coalesce("onward", "into").alias("into"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
