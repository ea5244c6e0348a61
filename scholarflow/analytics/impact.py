"""Citation indicators for authors, venues and works. ``works`` are unmerged and unique on a short ``id``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    sequence,
    try_divide,
)

from scholarflow.analytics.subjects import work_fields
from scholarflow.functions import links
from scholarflow.operators import overlaps
from scholarflow.operators.joins import join_skewed
from scholarflow.scratch import materialize


def author_impact(works: DataFrame) -> DataFrame:
    """Compute each author's work, citation and self-citation counts and h-index from the citation links."""
    author_sets = overlaps.build_set_table(
        works, links.author_ids(), links.cited_ids().alias("cited")
    )
    edges = author_sets.select(
        col("id").alias("citing_id"), explode("cited").alias("cited_id")
    )
    citation_counts = edges.groupBy(col("cited_id").alias("id")).agg(
        count("*").alias("citations")
    )
    shared_authors = overlaps.find_shared_members(
        edges,
        overlaps.explode_memberships(author_sets),
        "citing_id",
        "cited_id",
        sizes=author_sets,
    )
    self_citation_counts = shared_authors.groupBy("member").count()

    # Pre-aggregate so the window processes one row per author and distinct citation count, not one per work.
    histogram = (
        overlaps.explode_memberships(
            author_sets.join(citation_counts, "id", "left").fillna({"citations": 0}),
            "citations",
        )
        .groupBy("member", "citations")
        .agg(count("*").alias("works"))
    )
    cumulative_works = F.sum("works").over(
        Window.partitionBy("member").orderBy(desc("citations"))
    )
    totals = (
        histogram.withColumn("h", least("citations", cumulative_works))
        .groupBy("member")
        .agg(
            F.sum("works").alias("n_works"),
            F.sum(col("works") * col("citations")).alias("n_citations"),
            F.max("h").cast("int").alias("h_index"),
        )
    )
    return totals.join(self_citation_counts, "member", "left").select(
        col("member").alias("author_id"),
        "n_works",
        "n_citations",
        coalesce("count", lit(0)).alias("n_self_citations"),
        "h_index",
    )


def venue_impact(
    works: DataFrame, last_year: int | None = None, window_years: int = 2
) -> DataFrame:
    """Compute each venue's yearly impact factor: that year's citations per work from the preceding ``window_years``.

    Results end at ``last_year``, which defaults to the current year.
    """
    last_year = date.today().year if last_year is None else last_year
    dated_works = works.filter(col("publication_year").isNotNull())
    publication_year = col("publication_year").cast("int")
    venue_works = dated_works.select(
        "id", links.venue_id().alias("venue_id"), publication_year.alias("published")
    ).dropna()
    citations = dated_works.select(
        explode(links.cited_ids()).alias("id"),
        links.venue_id().alias("citing_venue"),
        publication_year.alias("year"),
    )

    citation_age = col("year") - col("published")
    citation_counts = (
        join_skewed(citations, venue_works, "id")
        .filter(citation_age.between(1, window_years))
        .groupBy("venue_id", "year")
        .agg(
            count("*").alias("n_citations"),
            count_if(col("citing_venue") == col("venue_id")).alias("n_self_citations"),
        )
    )
    citable_counts = (
        venue_works.withColumn(
            "year",
            explode(sequence(col("published") + 1, col("published") + window_years)),
        )
        .filter(col("year") <= last_year)
        .groupBy("venue_id", "year")
        .agg(count("*").alias("n_items"))
    )
    counts = citable_counts.join(citation_counts, ["venue_id", "year"], "left").fillna(
        0
    )
    return counts.withColumn("impact", col("n_citations") / col("n_items"))


def field_normalized_citations(works: DataFrame, concepts: DataFrame) -> DataFrame:
    """Normalize each work's citation count against its cohort, the works of the same field and year.

    Cohorts are pre-aggregated into citation count histograms, so no task has to hold or sort a full cohort.
    """
    eligible_works = works.dropna(subset=["publication_year", "cited_by_count"])
    works_with_field = materialize(
        work_fields(eligible_works, concepts, "publication_year", "cited_by_count")
    )
    cohort_window = Window.partitionBy("field_id", "publication_year")
    cohort_size = F.sum("count").over(cohort_window)
    cohort_mean = (
        F.sum(col("count") * col("cited_by_count")).over(cohort_window) / cohort_size
    )
    cumulative_count = F.sum("count").over(cohort_window.orderBy("cited_by_count"))

    join_keys = ["field_id", "publication_year", "cited_by_count"]
    cohort_stats = (
        works_with_field.groupBy(*join_keys)
        .count()
        .select(
            *join_keys,
            cohort_size.alias("cohort_size"),
            try_divide("cited_by_count", cohort_mean).alias("relative_citations"),
            ((cumulative_count - col("count") / 2) / cohort_size).alias("percentile"),
        )
    )
    return join_skewed(works_with_field, cohort_stats, join_keys).select(
        "id",
        "field_id",
        "publication_year",
        "cohort_size",
        "relative_citations",
        "percentile",
    )
