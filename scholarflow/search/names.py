"""Name search: look up an entity's records by name, or match all concept names against all work titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    col,
    desc_nulls_last,
    explode,
    lit,
    size,
    sort_array,
    struct,
)

from scholarflow.entities import Entity
from scholarflow.functions import links
from scholarflow.functions.text import tokens
from scholarflow.operators.joins import join_skewed
from scholarflow.operators.ranking import with_global_row_number
from scholarflow.scratch import materialize
from scholarflow.search.filters import filter_term


def lookup_by_name(
    records: DataFrame, entity: Entity, field: str, name: str
) -> DataFrame:
    """Return records whose folded ``field`` equals ``name``, ignoring case and accents, ranked by citation count."""
    matches = filter_term(records, entity, field, [name]).select(
        lit(entity.name).alias("entity"),
        "id",
        col(field).alias("value"),
        "cited_by_count",
    )
    return with_global_row_number(
        matches, [desc_nulls_last("cited_by_count"), "id"], "rank"
    )


def match_concept_names(concepts: DataFrame, works: DataFrame) -> DataFrame:
    """Return concept-work pairs where the title contains every token of the concept name.

    ``tagged`` indicates whether the work is already tagged with the concept. Each distinct name is joined only on
    its token that is least frequent in titles, so common tokens add no candidates. The candidate titles are then
    checked for the remaining tokens.
    """
    titles = materialize(
        works.select(
            col("id").alias("work_id"),
            _words().alias("title"),
            links.concept_ids().alias("tags"),
        )
    )
    names = concepts.select(
        col("id").alias("concept_id"), sort_array(_words()).alias("name")
    )
    title_tokens = titles.select("work_id", explode("title").alias("word"))

    name_tokens = names.select("name").distinct().withColumn("word", explode("name"))
    rarest_tokens = materialize(
        join_skewed(name_tokens, title_tokens.groupBy("word").count(), "word", "left")
        .groupBy("name")
        .agg(F.min(struct("count", "word"))["word"].alias("word"))
    )
    candidates = join_skewed(
        join_skewed(title_tokens, rarest_tokens, "word"), titles, "work_id"
    )
    matches = candidates.filter(size(array_except("name", "title")) == 0).select(
        "name", "work_id", "tags"
    )
    return join_skewed(matches, names, "name").select(
        "concept_id",
        "work_id",
        size("name").alias("n_tokens"),
        array_contains("tags", col("concept_id")).alias("tagged"),
    )


def _words() -> Column:
    return array_distinct(tokens("display_name"))
