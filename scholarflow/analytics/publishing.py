"""Reports that enrich works with attributes of related entities. All tables are unique on a short ``id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, count_if, get, try_divide

from scholarflow.analytics.collaboration import work_countries
from scholarflow.analytics.subjects import top_tag_value, explode_concept_tags
from scholarflow.functions import links
from scholarflow.functions.identifiers import null_if_empty, short_id
from scholarflow.functions.text import normalized_key
from scholarflow.operators.joins import join_skewed


def enrich_works(
    works: DataFrame,
    authors: DataFrame,
    institutions: DataFrame,
    venues: DataFrame,
    concepts: DataFrame,
) -> DataFrame:
    """Denormalize each work for search, with its venue, publisher, first author, main concept and countries."""
    venue_names = venues.select(
        col("id").alias("venue_id"),
        col("display_name").alias("venue_name"),
        "publisher",
    )
    author_names = authors.select("id", "display_name").toDF(
        "author_id", "first_author_name"
    )
    concept_names = concepts.select(col("id").alias("concept_id"), "display_name")
    main_concepts = (
        join_skewed(explode_concept_tags(works), concept_names, "concept_id")
        .groupBy("id")
        .agg(top_tag_value("display_name").alias("main_concept_name"))
    )
    first_author_id = short_id(get("authorships.author.id", 0))
    work_keys = works.select(
        "id", links.venue_id().alias("venue_id"), first_author_id.alias("author_id")
    )
    enriched = join_skewed(
        join_skewed(work_keys, venue_names, "venue_id", "left"),
        author_names,
        "author_id",
        "left",
    )
    return (
        enriched.join(main_concepts, "id", "left")
        .join(work_countries(works, institutions), "id", "left")
        .select(
            "id",
            "venue_name",
            "publisher",
            "first_author_name",
            "main_concept_name",
            array_join("countries", ",").alias("countries"),
        )
    )


def publisher_open_access(works: DataFrame, venues: DataFrame) -> DataFrame:
    """Compute the open-access share per publisher and year, normalizing names to group spelling variants."""
    is_open = col("open_access.is_oa")
    aggregations = {
        "n_works": count("*"),
        "n_known": count(is_open),
        "n_open": count_if(is_open),
    }
    venue_counts = works.groupBy(links.venue_id().alias("id"), "publication_year").agg(
        *[agg_expr.alias(name) for name, agg_expr in aggregations.items()]
    )
    publishers = venues.select(
        "id", normalized_key(null_if_empty("publisher")).alias("publisher_key")
    )
    return (
        venue_counts.join(publishers, "id", "left")
        .groupBy("publisher_key", "publication_year")
        .agg(*[F.sum(name).alias(name) for name in aggregations])
        .withColumn("open_share", try_divide("n_open", "n_known"))
    )
