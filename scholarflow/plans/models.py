"""Machine learning jobs. These have no reference SQL; the tests measure accuracy on held-out data instead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scholarflow.analytics.subjects import work_fields
from scholarflow.entities import AUTHORS, CONCEPTS, INSTITUTIONS, WORKS
from scholarflow.learning import affiliations, authors, citations, subjects, venues
from scholarflow.sources.tables import RawTables


def classify_work_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a field of study for every work, including untagged ones, from its title and abstract."""
    tables = RawTables(spark, data_dir)
    return subjects.classify_fields(
        tables.unmerged_in_place(WORKS), tables.all(CONCEPTS)
    )


def predict_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual citation counts for each work, to identify over- and underperformers."""
    return citations.predict_citations(RawTables(spark, data_dir).unmerged(WORKS))


def cluster_work_topics(
    spark: SparkSession, data_dir: str, n_topics: int = 12
) -> DataFrame:
    """Cluster works into topics using only their abstracts, and join the tagged fields to validate the tags."""
    tables = RawTables(spark, data_dir)
    works = tables.unmerged_in_place(WORKS)
    return subjects.cluster_topics(works, n_topics).join(
        work_fields(works, tables.all(CONCEPTS)), "id", "left"
    )


def recommend_venues(
    spark: SparkSession, data_dir: str, before_year: int = 2020, top: int = 5
) -> DataFrame:
    """Recommend new venues to each author, training on all works published before ``before_year``."""
    works = RawTables(spark, data_dir).unmerged(WORKS)
    return venues.recommend_venues(
        works.filter(col("publication_year") < before_year), top
    )


def disambiguate_authors(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Propose merges of likely duplicate author records, using a model trained on past merges."""
    tables = RawTables(spark, data_dir)
    return authors.propose_merges(
        tables.all(AUTHORS), tables.unmerged(WORKS), tables["merged_ids"], threshold
    )


def link_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each raw affiliation string to an institution, including for authorships that list none."""
    tables = RawTables(spark, data_dir)
    return affiliations.link_affiliations(
        tables.unmerged(WORKS), tables.all(INSTITUTIONS)
    )
