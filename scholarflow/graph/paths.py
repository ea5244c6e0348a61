"""Graph traversals: chain resolution, breadth-first search and all-pairs shortest paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from scholarflow.operators.joins import join_in_tiles, join_skewed, union_all
from scholarflow.scratch import job_steps, materialize

# BFS levels are stored as separate tables, and compacted into one when there are more than this many.
LEVELS_PER_TABLE = 16
# A frontier of up to this many nodes is expanded by filtering the sorted edges; a larger one uses a join.
NODES_PER_LOOKUP = 1000


def follow_chains(successors: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Resolve each chain of ``(id, successor)`` edges to its final id. Ids must be unique within ``scope``.

    Returns ``(*scope, id, final_id, hops, cyclic)``; ``final_id`` and ``hops`` are null if the chain enters a
    cycle. Pointer jumping doubles the distance covered in every iteration, so a chain of n edges takes
    about log2(n) iterations. Once an iteration resolves no chains, only cyclic ones remain.
    """
    initial_state = {"hops": lit(1).cast("bigint"), "ended": lit(False)}
    pending = materialize(
        successors.select(*scope, "id", col("successor").alias("at")).withColumns(
            initial_state
        )
    )
    resolved: list[DataFrame] = []
    while True:
        pointers = union_all([pending, *resolved]).select(
            *scope, col("id").alias("at"), struct("at", "hops", "ended").alias("onward")
        )
        advanced = join_skewed(pending, pointers, [*scope, "at"], "left").select(
            *scope,
            "id",
            coalesce("onward.at", "at").alias("at"),
            (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
            coalesce("onward.ended", lit(True)).alias("ended"),
        )
        advanced = materialize(advanced)
        resolved.append(advanced.filter("ended"))
        pending = advanced.filter(~col("ended"))
        if resolved[-1].isEmpty():
            break
    is_resolved = col("ended")
    return union_all([pending, *resolved]).select(
        *scope,
        "id",
        when(is_resolved, col("at")).alias("final_id"),
        when(is_resolved, col("hops")).cast("int").alias("hops"),
        (~is_resolved).alias("cyclic"),
    )


def breadth_first_search(start: DataFrame, edges: DataFrame) -> DataFrame:
    """Find every node reachable from the ids in ``start`` over ``(source, target)`` edges, at any depth.

    Returns ``(id, distance, via)``, where ``via`` is the node's smallest predecessor in the previous level.
    Each iteration writes the new frontier rather than all visited nodes. The edges are range-partitioned by
    source, so the many small frontiers at the start and end of a search read only the row groups they need.
    """
    with job_steps(edges.sparkSession, "search") as steps:
        unsorted_edges = steps.store(edges.select("source", "target"))
        edges = steps.store(unsorted_edges.orderBy("source", "target"))
        steps.release(unsorted_edges)
        frontier = steps.store(
            start.select(
                "id", lit(0).alias("distance"), lit(None).cast("string").alias("via")
            )
        )
        levels, distance = [frontier], 0
        while frontier_head := frontier.select("id").take(NODES_PER_LOOKUP + 1):
            distance += 1
            if len(frontier_head) <= NODES_PER_LOOKUP:
                out_edges = edges.filter(
                    col("source").isin([node.id for node in frontier_head])
                )
            else:
                out_edges = join_skewed(
                    edges,
                    frontier.select(col("id").alias("source")),
                    "source",
                    "left_semi",
                )
            neighbours = out_edges.groupBy(col("target").alias("id")).agg(
                F.min("source").alias("via")
            )
            unvisited = neighbours.join(
                union_all(levels).select("id", "distance"), "id", "left"
            ).filter(isnull("distance"))
            if len(levels) > LEVELS_PER_TABLE:
                superseded, levels = levels, [steps.store(union_all(levels))]
            else:
                superseded = []
            frontier = steps.store(
                unvisited.select("id", lit(distance).alias("distance"), "via")
            )
            levels.append(frontier)
            steps.release(*superseded)
        return steps.result(union_all(levels))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``(source, target, hops)`` for every pair of distinct nodes connected by ``(source, target)`` edges.

    Intended for hierarchies, where each node reaches few others. Every iteration joins the longest known
    paths with all known paths, which doubles the path length covered.
    """
    not_self_loop = col("source") != col("target")
    with job_steps(edges.sparkSession, "paths") as steps:
        paths = steps.store(
            edges.filter(not_self_loop)
            .select("source", "target", lit(1).alias("hops"))
            .distinct()
        )
        max_hops = 1
        while not (longest := paths.filter(col("hops") == max_hops)).isEmpty():
            prefixes = longest.select("source", col("target").alias("middle"))
            extended = join_in_tiles(
                prefixes, paths.withColumnRenamed("source", "middle"), "middle"
            )
            candidates = extended.filter(not_self_loop).select(
                "source", "target", (col("hops") + max_hops).alias("hops")
            )
            shortest = (
                paths.unionByName(candidates)
                .groupBy("source", "target")
                .agg(F.min("hops").alias("hops"))
            )
            superseded, paths, max_hops = paths, steps.store(shortest), 2 * max_hops
            steps.release(superseded)
        return steps.result(paths)
