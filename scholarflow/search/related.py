"""Find stored works related to a set of seed works, using lookups instead of a full scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, explode, lit

from scholarflow.concurrency import run_concurrently
from scholarflow.operators.joins import join_skewed, union_all
from scholarflow.operators.nested import extract_path_values
from scholarflow.scratch import materialize
from scholarflow.search.stored import DISPLAY_COLUMNS, Search


@dataclass(frozen=True)
class Relation:
    """A join between a seed's ``seed_path`` values and a hit's ``hit_path`` values. ``same`` lists extra join keys."""

    name: str
    seed_path: str
    hit_path: str
    same: tuple[str, ...] = ()


WORK_RELATIONS = (
    Relation("self", "id", "id"),
    Relation("same_doi", "doi", "doi"),
    Relation(
        "same_venue_year", "host_venue.id", "host_venue.id", same=("publication_year",)
    ),
    Relation("same_author", "authorships.author.id", "authorships.author.id"),
    Relation("reference", "referenced_works", "id"),
    Relation("citer", "id", "referenced_works"),
)


def find_related_records(
    search: Search,
    seeds: DataFrame,
    relations: Sequence[Relation] = WORK_RELATIONS,
    columns: Sequence[str] = DISPLAY_COLUMNS,
) -> DataFrame:
    """Return ``(seed_id, relation, id, *columns)`` for each hit related to a cleaned record in ``seeds``.

    Hits are deduplicated per seed and relation, and self-matches are included. Null and empty values never match,
    and links to records missing from the store are dropped.
    """
    seeds = materialize(seeds)
    link_dfs = run_concurrently(
        seeds.sparkSession,
        *[
            partial(_find_relation_links, search, seeds, relation)
            for relation in relations
        ],
    )
    links = materialize(union_all(link_dfs).distinct())
    display_rows = search.term_in("id", links.select("id").distinct()).hits.select(
        "id", *columns
    )
    return join_skewed(links, display_rows, "id").select(
        "seed_id", "relation", *display_rows.columns
    )


def _find_relation_links(
    search: Search, seeds: DataFrame, relation: Relation
) -> DataFrame:
    values = explode(
        array_distinct(extract_path_values(seeds.schema, relation.seed_path))
    )
    seed_keys = seeds.select(
        col("id").alias("seed_id"), values.alias("value"), *relation.same
    )
    if relation.same:
        for name in relation.same:
            search = search.term_in(name, seed_keys.select(name))
        hits = search.term_in(relation.hit_path, seed_keys.select("value")).hits
        matches = hits.select(
            explode(extract_path_values(hits.schema, relation.hit_path)).alias("value"),
            "id",
            *relation.same,
        )
        matches = matches.filter(col("value") != "")
    else:
        matches = search.matches(relation.hit_path, seed_keys.select("value"))
    links = join_skewed(matches, seed_keys, ["value", *relation.same])
    return links.select("seed_id", lit(relation.name).alias("relation"), "id")
