"""PageRank as a power series over path lengths.

An iteration gives every node the same base score plus the contributions of its incoming edges. By linearity, the
final score is a weighted sum of terms: term k is the score that reaches each node over paths of exactly k edges when
all nodes start with 1. Computing the terms instead of the scores gives the same result and has two advantages.
No global aggregate is needed between hops, so several hops run as one job with one shuffle each; and in a
citation network, where paths mostly lead back in time, the terms quickly become sparse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, get, lit, size

from scholarflow.operators.joins import union_all
from scholarflow.scratch import materialize

HOPS_PER_STEP = 5


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Return ``(id, score, in_degree)`` for every node after a fixed number of iterations. Scores sum to 1.

    ``edges`` are distinct ``(source, target)`` pairs of nodes. Each node's outgoing edges must fit in one
    row, as a reference list does. In-degree is unbounded, since contributions are summed before the shuffle.
    The score of dangling nodes (those without outgoing edges) is redistributed evenly.
    """
    edges = materialize(edges.select("source", "target"))
    initial_term = materialize(
        nodes.select("id", lit(1.0).alias("amount"), lit(0).alias("hops"))
    )
    terms = union_all(
        [initial_term, *_propagate_scores(initial_term, edges, damping, iterations)]
    )

    totals_by_hop = dict(terms.groupBy("hops").agg(F.sum("amount")).collect())
    base_scores: list[float] = []
    for _ in range(iterations + 1):
        propagated = sum(
            base * totals_by_hop.get(hops, 0.0)
            for hops, base in enumerate(reversed(base_scores), start=1)
        )
        base_scores.append((1 - propagated) / totals_by_hop.get(0, 1.0))

    weighted_terms = terms.select(
        "id", (col("amount") * get(lit(base_scores[::-1]), col("hops"))).alias("part")
    )
    return (
        weighted_terms.unionByName(
            edges.withColumnRenamed("target", "id"), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(F.sum("part").alias("score"), count("source").alias("in_degree"))
    )


def _propagate_scores(
    term: DataFrame, edges: DataFrame, damping: float, max_hops: int
) -> list[DataFrame]:
    """Return materialized ``(id, amount, hops)`` tables. The hops in each step reuse a single shuffle of the edges."""
    adjacency = materialize(
        edges.groupBy(col("source").alias("id")).agg(
            collect_list("target").alias("targets")
        )
    )
    contribution = damping * col("amount") / size("targets")
    materialized, pending = [], []
    for hops in range(1, max_hops + 1):
        source_nodes = adjacency.join(term, "id")
        contributions = source_nodes.select(
            explode("targets").alias("id"), contribution.alias("share")
        )
        # Otherwise the next join would push this filter into its own copy of the plan, and Spark would run both.
        term = (
            contributions.filter(col("id").isNotNull())
            .groupBy("id")
            .agg(F.sum("share").alias("amount"))
        )
        pending.append(term.withColumn("hops", lit(hops)))
        if len(pending) == HOPS_PER_STEP or hops == max_hops:
            materialized.append(materialize(union_all(pending)))
            term = materialized[-1].filter(col("hops") == hops)
            pending = []
    return materialized
