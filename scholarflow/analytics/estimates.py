"""Summary statistics that avoid shuffling every author, citation count or token occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode_outer,
)

from scholarflow.functions import links
from scholarflow.functions.text import tokens
from scholarflow.scratch import materialize
from scholarflow.search.indexing import extract_text

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def distinct_authors_per_concept(works: DataFrame, precision: int = 13) -> DataFrame:
    """Return exact ``n_works`` and estimated ``approx_authors`` per concept, for each year and for ``all`` years.

    Yearly HyperLogLog sketches with ``2 ** precision`` buckets are merged for the total, so the works are
    scanned once. The default precision has a standard error of about 1.2%.
    """
    yearly = materialize(
        works.filter(col("publication_year").isNotNull())
        .select(
            "publication_year",
            links.author_ids().alias("authors"),
            links.concept_ids().alias("concepts"),
        )
        .select(
            "publication_year", "authors", explode_outer("concepts").alias("concept_id")
        )
        .select(
            "concept_id",
            "publication_year",
            posexplode_outer("authors").alias("place", "author_id"),
        )
        .dropna()
        .groupBy("concept_id", col("publication_year").cast("string").alias("period"))
        .agg(
            count_if(col("place") == 0).alias("n_works"),
            hll_sketch_agg("author_id", precision).alias("sketch"),
        )
    )
    overall = yearly.groupBy("concept_id", lit("all").alias("period")).agg(
        F.sum("n_works").alias("n_works"), hll_union_agg("sketch").alias("sketch")
    )
    return (
        yearly.unionByName(overall)
        .withColumn("approx_authors", hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def citation_quantiles(works: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate citation count ``QUANTILES`` per year and type, with a relative rank error of at most 1/``accuracy``."""
    percentiles = percentile_approx(
        "cited_by_count", list(QUANTILES.values()), accuracy
    )
    return (
        works.filter(col("cited_by_count").isNotNull())
        .groupBy("publication_year", "type")
        .agg(
            count("*").alias("n_works"),
            *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def frequent_tokens(works: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return ``(token, occurrences, total_tokens)`` for tokens making up at least ``min_share`` of all abstract tokens.

    The counts are exact. Map-side aggregation means only each task's vocabulary is shuffled, which is
    cheaper than the second pass over the texts that a heavy-hitter sketch would need for its counts.
    """
    occurrences = works.select(
        explode(tokens(extract_text(works, ["abstract"]))).alias("token")
    )
    counts = materialize(
        occurrences.groupBy("token").agg(count("*").alias("occurrences"))
    )
    total_tokens = counts.agg(F.sum("occurrences")).first()[0] or 0
    frequent = counts.filter(col("occurrences") / max(total_tokens, 1) >= min_share)
    return frequent.withColumn("total_tokens", lit(total_tokens).cast("bigint"))
