"""Recommend venues to authors based on venue popularity in their main subject."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    struct,
)

from scholarflow.functions import links
from scholarflow.operators.joins import join_skewed
from scholarflow.operators.ranking import top_per_group, with_global_row_number
from scholarflow.scratch import materialize

# Sentinel subject for the overall ranking. Concept ids never contain a slash, so it cannot collide with one.
_ANY_SUBJECT = "/"


def recommend_venues(works: DataFrame, top: int = 5) -> DataFrame:
    """Return ``(author_id, rank, venue_id)`` for the top venues that each author has not yet published in.

    An author's main subject is their most frequent concept, with ties going to the concept with more works overall.
    Venues are ranked by work count in that subject, falling back to overall work count. An author who has published
    in k venues needs only the first ``top + k`` entries of either ranking, so the result is exact without a cross
    join of authors and venues.
    """
    link_cols = {
        "venue_id": links.venue_id(),
        "authors": links.author_ids(),
        "subjects": links.concept_ids(),
    }
    publications = materialize(works.withColumns(link_cols).select(*link_cols)).filter(
        col("venue_id").isNotNull()
    )
    rankings = _rank_venues(publications)
    authorships = publications.select(
        explode("authors").alias("author_id"), "venue_id", "subjects"
    )
    author_venues = authorships.select("author_id", "venue_id").distinct()

    subject_counts = (
        authorships.withColumn("subject", explode("subjects"))
        .groupBy("author_id", "subject")
        .count()
    )
    subject_totals = rankings.groupBy("subject").agg(F.sum("n_works").alias("breadth"))
    main_subjects = (
        join_skewed(subject_counts, subject_totals, "subject")
        .groupBy("author_id")
        .agg(F.max(struct("count", "breadth", "subject"))["subject"].alias("main"))
    )

    rank_lookups = (
        author_venues.groupBy("author_id")
        .count()
        .join(main_subjects, "author_id", "left")
        .withColumn("subject", explode(array_compact(array("main", lit(_ANY_SUBJECT)))))
        .select(
            "author_id",
            "subject",
            explode(sequence(lit(1), col("count") + top)).alias("place"),
        )
    )
    candidates = (
        join_skewed(rank_lookups, rankings, ["subject", "place"])
        .groupBy("author_id", "venue_id")
        .agg(F.min(struct(col("subject") == _ANY_SUBJECT, "place")).alias("standing"))
        .join(author_venues, ["author_id", "venue_id"], "left_anti")
    )
    return top_per_group(candidates, ["author_id"], ["standing"], top).select(
        "author_id", "rank", "venue_id"
    )


def _rank_venues(publications: DataFrame) -> DataFrame:
    """Return ``(subject, place, venue_id, n_works)``, using one distributed sort instead of a window per subject."""
    exploded = publications.withColumn(
        "subject", explode(array_append("subjects", _ANY_SUBJECT))
    )
    counts = exploded.groupBy("subject", "venue_id").agg(count("*").alias("n_works"))
    numbered = with_global_row_number(counts, ["subject", desc("n_works"), "venue_id"])
    starts = numbered.groupBy("subject").agg(F.min("position").alias("start"))
    rank = col("position") - col("start") + 1
    return join_skewed(numbered, starts, "subject").select(
        "subject", rank.alias("place"), "venue_id", "n_works"
    )
