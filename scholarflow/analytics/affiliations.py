"""Authorship and affiliation reports for authors and institutions. ``works`` must have a short ``id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    flatten,
    get,
    inline,
    lag,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    substring_index,
    transform,
    zip_with,
)

from scholarflow.functions.arrays import evaluate_once
from scholarflow.functions.identifiers import distinct_ids, short_id
from scholarflow.operators.joins import join_skewed
from scholarflow.scratch import materialize


def flatten_authorships(works: DataFrame) -> DataFrame:
    """Return one row per work, author and institution, with 1-based author and institution positions.

    An authorship without institutions produces a single row with ``institution_pos`` 0.
    """
    authorships = arrays_zip(
        *[col(f"authorships.{name}").alias(name) for name in ("author", "institutions")]
    )
    authors = works.select(
        "id",
        size("authorships.author").alias("n_authors"),
        posexplode(authorships).alias("author_index", "authorship"),
    )
    return authors.select(
        "*", posexplode_outer("authorship.institutions").alias("index", "institution")
    ).select(
        col("id").alias("work_id"),
        (col("author_index") + 1).alias("author_pos"),
        coalesce(col("index") + 1, lit(0)).alias("institution_pos"),
        short_id("authorship.author.id").alias("author_id"),
        short_id("authorship.author.orcid").alias("orcid"),
        short_id("institution.id").alias("institution_id"),
        short_id("institution.ror").alias("ror"),
        "n_authors",
    )


def institution_output(works: DataFrame) -> DataFrame:
    """Count works per institution and year using whole, fractional (``credit``) and first-author counting.

    A work's credit of 1 is split equally among its affiliated authorships, and each share equally among
    that authorship's institutions.
    """
    affiliations = transform(
        "authorships.institutions",
        lambda institutions: distinct_ids(institutions["id"]),
    )
    return (
        works.filter(col("publication_year").isNotNull())
        .select(
            "publication_year",
            inline(evaluate_once(affiliations, _institution_contributions)),
        )
        .groupBy("institution_id", "publication_year")
        .agg(
            count_if("whole").alias("n_works"),
            F.sum("credit").alias("credit"),
            count_if("first").alias("n_first_author"),
        )
    )


def _institution_contributions(affiliations: Column) -> Column:
    """Build a work's contributions: one whole-count entry per distinct institution and one entry per credit share."""

    def build_entry(
        institution_id: Column, is_whole: bool, credit: Column, is_first: Column
    ) -> Column:
        fields = {
            "institution_id": institution_id,
            "whole": lit(is_whole),
            "credit": credit,
            "first": is_first,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    def build_fractional_entries(n_affiliated: Column) -> Column:
        def split_credit(ids: Column) -> Column:
            return transform(
                ids,
                lambda x: build_entry(
                    x, False, 1 / n_affiliated / size(ids), lit(False)
                ),
            )

        return flatten(transform(affiliations, split_credit))

    whole_entries = transform(
        array_distinct(flatten(affiliations)),
        lambda x: build_entry(
            x, True, lit(0.0), array_contains(get(affiliations, 0), x)
        ),
    )
    return concat(
        whole_entries,
        evaluate_once(
            size(F.filter(affiliations, lambda ids: size(ids) > 0)),
            build_fractional_entries,
        ),
    )


def affiliation_history(works: DataFrame, max_gap_years: int = 3) -> DataFrame:
    """Sessionize each author's publication years at an institution into affiliation periods.

    A gap of more than ``max_gap_years`` starts a new period.
    """

    def build_pair_keys(author_id: Column, institutions: Column) -> Column:
        # Short ids never contain a slash, and strings are much faster to deduplicate than structs.
        return transform(
            distinct_ids(institutions["id"]),
            lambda x: concat(short_id(author_id), lit("/"), x),
        )

    pair_keys = array_distinct(
        flatten(
            zip_with(
                "authorships.author.id", "authorships.institutions", build_pair_keys
            )
        )
    )
    pair_years = works.select(
        explode(pair_keys).alias("pair"), col("publication_year").alias("year")
    )
    yearly_counts = pair_years.dropna().groupBy("pair", "year").count()

    # Pre-aggregating limits each window partition to one row per year, however many works the author has.
    year_window = Window.partitionBy("pair").orderBy("year")
    starts_new_period = (
        col("year").cast("int") - lag("year").over(year_window) > max_gap_years
    )
    periods = materialize(
        yearly_counts.withColumn("after_gap", starts_new_period)
        .withColumn("spell", count_if("after_gap").over(year_window))
        .groupBy("pair", "spell")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.sum("count").alias("n_works"),
        )
        .select(
            substring_index("pair", "/", 1).alias("author_id"),
            substring_index("pair", "/", -1).alias("institution_id"),
            "first_year",
            "last_year",
            "n_works",
        )
    )
    last_seen = periods.groupBy("author_id").agg(F.max("last_year").alias("last_seen"))
    return (
        join_skewed(periods, last_seen, "author_id")
        .withColumn("is_latest", col("last_year") == col("last_seen"))
        .drop("last_seen")
    )
