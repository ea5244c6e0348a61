"""Resolve merged ids to their final ids and count the citations recovered by applying these redirects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
)

from scholarflow.analytics.citations import get_reference_pairs
from scholarflow.entities import WORKS
from scholarflow.functions.identifiers import short_id
from scholarflow.graph.paths import follow_chains
from scholarflow.operators.joins import join_skewed
from scholarflow.operators.merges import filter_valid_merges
from scholarflow.operators.ranking import first_per_key


def resolve_merge_chains(merged_ids: DataFrame) -> DataFrame:
    """Build the redirect table ``(entity, id, final_id, hops, cyclic)`` for every id that has a successor.

    If an id was merged more than once, the latest ``merge_date`` is used, with ties broken by the lowest successor id.
    """
    merges = filter_valid_merges(merged_ids).withColumn(
        "successor", short_id("merge_into_id")
    )
    non_self_merges = merges.filter(col("successor") != col("id"))
    successors = first_per_key(
        non_self_merges, ["entity", "id"], [desc_nulls_last("merge_date"), "successor"]
    )
    return follow_chains(successors, scope=["entity"])


def redirect_citations(works: DataFrame, redirects: DataFrame) -> DataFrame:
    """Count each unmerged work's citing works before (``n_direct``) and after (``n_resolved``) applying redirects."""
    work_redirects = redirects.filter((col("entity") == WORKS.name) & ~col("cyclic"))
    redirect_lookup = work_redirects.select(col("id").alias("cited_id"), "final_id")
    resolved_references = join_skewed(
        get_reference_pairs(works), redirect_lookup, "cited_id", "left"
    )
    citation_counts = (
        resolved_references.groupBy(
            coalesce("final_id", "cited_id").alias("id"), "citing_id"
        )
        .agg(bool_or(col("final_id").isNull()).alias("direct"))
        .filter(col("id") != col("citing_id"))
        .groupBy("id")
        .agg(count_if("direct").alias("n_direct"), count("*").alias("n_resolved"))
    )
    works_with_counts = works.select("id").join(citation_counts, "id", "left").fillna(0)
    return works_with_counts.withColumn(
        "n_recovered", col("n_resolved") - col("n_direct")
    )
