"""Analytics on the concept hierarchy and concept-tagged works. Both tables are unique on a short ``id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_zip,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    min_by,
    struct,
    transform,
)

from scholarflow.functions import links
from scholarflow.functions.identifiers import distinct_ids, shorten
from scholarflow.graph.paths import shortest_paths
from scholarflow.operators.joins import join_skewed
from scholarflow.operators.ranking import top_per_group


def explode_concept_tags(works: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one ``(id, *extra_cols, concept_id, score)`` row per concept tag of each work."""
    tags = arrays_zip(
        transform("concepts.id", shorten).alias("concept_id"),
        col("concepts.score").alias("score"),
    )
    return works.select("id", *extra_cols, inline(tags))


def top_tag_value(value: Column | str) -> Column:
    """Aggregate to the ``value`` of the top-scoring tag. Null scores rank last; the lowest concept id breaks ties."""
    return min_by(value, struct(col("score").isNull(), -col("score"), "concept_id"))


def work_fields(works: DataFrame, concepts: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``(id, *extra_cols, field_id)`` for works with a field of study, i.e. their top-scoring level 0 tag."""
    root_concepts = concepts.filter(col("level") == 0).select(
        col("id").alias("concept_id")
    )
    tags = join_skewed(
        explode_concept_tags(works, *extra_cols),
        root_concepts,
        "concept_id",
        "left_semi",
    )
    return tags.groupBy("id", *extra_cols).agg(
        top_tag_value("concept_id").alias("field_id")
    )


def concept_closure(concepts: DataFrame) -> DataFrame:
    """Compute the transitive closure of ancestors. ``hops > 1`` means the concept does not list that ancestor."""
    levels = concepts.select(col("id").alias("target"), "level")
    edges = concepts.select(
        col("id").alias("source"), explode(distinct_ids("ancestors.id")).alias("target")
    )
    paths = shortest_paths(join_skewed(edges, levels, "target", "left_semi"))
    return join_skewed(paths, levels, "target").select(
        col("source").alias("concept_id"),
        col("target").alias("ancestor_id"),
        "hops",
        col("level").alias("ancestor_level"),
    )


def concept_trends(works: DataFrame, concepts: DataFrame) -> DataFrame:
    """Count works per concept and year, rolled up to listed ancestors, with ``share`` and year-over-year ``growth``."""
    dated_works = works.filter(col("publication_year").isNotNull())
    self_and_ancestors = array_union(array("id"), distinct_ids("ancestors.id"))
    tags = dated_works.select(
        "id", "publication_year", explode(links.concept_ids()).alias("tag")
    )
    counts = (
        join_skewed(
            tags,
            concepts.select(
                col("id").alias("tag"), self_and_ancestors.alias("lineage")
            ),
            "tag",
        )
        .withColumn("concept_id", explode("lineage"))
        .groupBy("concept_id", "publication_year", "id")
        .agg(bool_or(col("concept_id") == col("tag")).alias("direct"))
        .groupBy("concept_id", "publication_year")
        .agg(count("*").alias("n_works"), count_if("direct").alias("n_direct"))
        .join(concepts.select(col("id").alias("concept_id")), "concept_id")
    )
    prev_year = (
        Window.partitionBy("concept_id")
        .orderBy(col("publication_year").cast("int"))
        .rangeBetween(-1, -1)
    )
    return join_skewed(
        counts, dated_works.groupBy("publication_year").count(), "publication_year"
    ).select(
        "concept_id",
        "publication_year",
        "n_works",
        "n_direct",
        (col("n_works") / col("count")).alias("share"),
        (col("n_works") / F.sum("n_works").over(prev_year)).alias("growth"),
    )


def top_works_per_concept(
    works: DataFrame, concepts: DataFrame, top: int = 10
) -> DataFrame:
    """Return the ``top`` most cited works for each concept, excluding retracted works."""
    eligible_works = works.filter(
        ~col("is_retracted").eqNullSafe(True) & col("cited_by_count").isNotNull()
    )
    concept_works = eligible_works.select(
        explode(links.concept_ids()).alias("concept_id"),
        col("id").alias("work_id"),
        "cited_by_count",
    )
    top_works = top_per_group(
        concept_works, ["concept_id"], [desc("cited_by_count"), "work_id"], top
    )
    names = concepts.select(
        col("id").alias("concept_id"), col("display_name").alias("concept_name")
    )
    return top_works.join(names, "concept_id").select(
        "concept_id", "rank", "concept_name", "work_id", "cited_by_count"
    )
