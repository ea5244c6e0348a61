"""Citation network analysis. ``works`` are unmerged works, raw or cleaned, unique on a short ``id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    sqrt,
    when,
)

from scholarflow.entities import WORKS
from scholarflow.functions import links
from scholarflow.functions.identifiers import shorten_id_list
from scholarflow.graph.pagerank import pagerank
from scholarflow.graph.paths import breadth_first_search
from scholarflow.operators import overlaps
from scholarflow.operators.columns import with_column_once
from scholarflow.operators.joins import join_skewed, join_lookup
from scholarflow.operators.merges import get_entity_merged_ids
from scholarflow.scratch import materialize


def get_reference_pairs(works: DataFrame) -> DataFrame:
    """Return distinct ``(citing_id, cited_id)`` pairs, excluding self-references. The cited work need not exist."""
    return works.select(
        col("id").alias("citing_id"), explode(links.cited_ids()).alias("cited_id")
    )


def get_citation_pairs(works: DataFrame) -> DataFrame:
    """Return distinct ``(citing_id, cited_id)`` pairs with both ids in ``works``, excluding self-references."""
    work_ids = works.select(col("id").alias("cited_id"))
    return join_skewed(
        get_reference_pairs(works), work_ids, "cited_id", "left_semi"
    ).select("citing_id", "cited_id")


def citation_edges(works: DataFrame, merged_ids: DataFrame) -> DataFrame:
    """Return one row per reference list entry, with its ``position`` and ``target`` status.

    The status is ``blank``, ``merged``, ``found`` (present in ``works``) or ``missing``.
    """
    references = works.select(
        "id", posexplode(shorten_id_list("referenced_works")).alias("index", "cited_id")
    )
    targets = works.select("id", lit("found")).union(
        get_entity_merged_ids(merged_ids, WORKS).select("id", lit("merged"))
    )
    status = when(col("cited_id") != "", coalesce("target", lit("missing"))).otherwise(
        "blank"
    )
    return join_skewed(
        references, targets.toDF("cited_id", "target"), "cited_id", "left"
    ).select(
        col("id").alias("citing_id"),
        (col("index") + 1).alias("position"),
        "cited_id",
        status.alias("target"),
    )


def retracted_citations(works: DataFrame) -> DataFrame:
    """Return non-retracted works that cite retracted works, with their total and retracted reference counts."""
    is_retracted = col("is_retracted").eqNullSafe(True)
    citing_works = with_column_once(
        works.filter(~is_retracted), "cited", links.cited_ids()
    )
    n_references = size("cited").cast("bigint").alias("n_references")
    references = citing_works.select(
        "id", n_references, explode("cited").alias("cited_id")
    )
    return (
        join_skewed(
            references,
            works.filter(is_retracted).select(col("id").alias("cited_id")),
            "cited_id",
        )
        .groupBy("id", "n_references")
        .agg(
            count("*").alias("n_retracted"),
            array_join(sort_array(collect_list("cited_id")), ",").alias(
                "retracted_ids"
            ),
        )
    )


def disruption(works: DataFrame) -> DataFrame:
    """Compute the disruption index of each work that has both citations and references.

    The index ranges from -1, if every citing work also cites one of the work's references, to 1, if none does.
    """
    id_mapping = _assign_numeric_ids(works)
    encoded_works = join_lookup(
        _cited_numeric_ids(works, id_mapping), id_mapping, "id"
    ).withColumn("id", col("number"))
    reference_sets = overlaps.build_set_table(encoded_works, col("members"))
    memberships = overlaps.explode_memberships(reference_sets)
    edges = memberships.toDF("citing_id", "cited_id")
    shared_references = overlaps.find_shared_members(
        edges, memberships, "citing_id", "cited_id", sizes=reference_sets
    )
    building_counts = shared_references.groupBy(col("cited_id").alias("id")).agg(
        count_distinct("citing_id").alias("n_building")
    )
    citation_counts = edges.groupBy(col("cited_id").alias("id")).count()
    counts = (
        citation_counts.join(reference_sets.select("id"), "id")
        .join(building_counts, "id", "left")
        .fillna({"n_building": 0})
    )
    n_displacing = col("count") - col("n_building")
    return join_lookup(
        counts.withColumnRenamed("id", "number"), id_mapping, "number"
    ).select(
        "id",
        "n_building",
        n_displacing.alias("n_displacing"),
        ((n_displacing - col("n_building")) / col("count")).alias("disruption"),
    )


def cocitations(works: DataFrame, large: int = overlaps.LARGE_SET) -> DataFrame:
    """Return pairs of works co-cited at least twice, with the cosine similarity of their citers as ``strength``."""
    id_mapping = _assign_numeric_ids(works)
    capped_sets = overlaps.cap_duplicate_sets(_cited_numeric_ids(works, id_mapping))
    reference_sets = materialize(
        capped_sets.withColumn("id", monotonically_increasing_id())
    )
    citation_counts = (
        overlaps.explode_memberships(reference_sets, "weight")
        .groupBy(col("member").alias("number"))
        .agg(F.sum("weight"))
    )
    cited_works = materialize(join_lookup(citation_counts, id_mapping, "number"))
    pairs = overlaps.find_recurring_pairs(reference_sets, large)
    for side in ("a", "b"):
        pairs = join_lookup(
            pairs, cited_works.toDF(side, f"n_{side}", f"id_{side}"), side
        )
    return pairs.select(
        least("id_a", "id_b").alias("work_a"),
        greatest("id_a", "id_b").alias("work_b"),
        col("weight").alias("n_together"),
        (col("weight") / sqrt(col("n_a").cast("double") * col("n_b"))).alias(
            "strength"
        ),
    )


def related_works(
    works: DataFrame, min_references: int = 5, threshold: float = 0.5
) -> DataFrame:
    """Return all pairs of works whose reference lists have a Jaccard similarity of at least ``threshold``."""
    reference_sets = overlaps.build_set_table(
        works.filter(size("referenced_works") >= min_references), links.referenced_ids()
    )
    similar_pairs = overlaps.find_similar_sets(
        reference_sets.filter(col("size") >= min_references), threshold
    )
    return similar_pairs.withColumnsRenamed({"a": "work_a", "b": "work_b"})


def influence(
    works: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Return each work's PageRank ``score`` in the citation network, along with its ``n_citations``."""
    scores = pagerank(
        works, get_citation_pairs(works).toDF("source", "target"), damping, iterations
    )
    return scores.withColumnRenamed("in_degree", "n_citations")


def generations(works: DataFrame, landmark_id: str) -> DataFrame:
    """Return works that cite ``landmark_id`` directly or transitively, with their ``generation`` and ``via_id``."""
    reachable = breadth_first_search(
        works.filter(col("id") == landmark_id),
        get_reference_pairs(works).toDF("target", "source"),
    )
    return reachable.toDF("id", "generation", "via_id")


def _assign_numeric_ids(works: DataFrame) -> DataFrame:
    """Return ``(id, number)``. The numeric surrogate key saves bytes in jobs that shuffle each citation many times."""
    return materialize(
        works.select("id")
        .distinct()
        .withColumn("number", monotonically_increasing_id())
    )


def _cited_numeric_ids(works: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Return ``(id, members)``, where ``members`` holds the numeric ids of the cited works.

    Each collected array is bounded by the length of the work's original reference list.
    """
    citations = join_lookup(
        get_reference_pairs(works),
        id_mapping.withColumnRenamed("id", "cited_id"),
        "cited_id",
    )
    return citations.groupBy(col("citing_id").alias("id")).agg(
        collect_list("number").alias("members")
    )
