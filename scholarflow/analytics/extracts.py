"""Extract a self-contained subset of the catalogue for one subject."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from scholarflow.concurrency import run_concurrently
from scholarflow.entities import (
    AUTHORS,
    CONCEPTS,
    ENTITIES,
    INSTITUTIONS,
    VENUES,
    WORKS,
    Entity,
)
from scholarflow.functions import links
from scholarflow.functions.identifiers import distinct_ids, short_id, valid_short_ids
from scholarflow.graph.paths import breadth_first_search
from scholarflow.operators.cleaning import clean
from scholarflow.scratch import materialize
from scholarflow.sinks.store import Store

CORE, CITED, LINKED = "core", "cited", "linked"


def select_subject(catalogue: Mapping[str, DataFrame], concept_id: str) -> DataFrame:
    """Return ``(entity, id, role, n_core_works)`` for every id in a subject extract, including ids with no record.

    Core works are tagged with the concept, and cited works are referenced by a core work. Linked ids are the authors,
    institutions, venues and concepts of both, those authors' last known institutions, and all ancestors of those
    concepts. ``n_core_works`` counts the core works that reference an id directly. ``catalogue`` must have short ids.
    """
    works = catalogue[WORKS.name]
    is_core = array_contains(links.concept_ids(), concept_id)
    core_link_counts = materialize(
        _linked_entity_ids(works.filter(is_core))
        .groupBy("entity", "id")
        .agg(count("*").alias("n_core_works"))
    )
    cited_works = works.filter(~is_core).join(
        _select_entity_ids(core_link_counts, WORKS), "id", "left_semi"
    )
    non_work_ids = _linked_entity_ids(cited_works).filter(col("entity") != WORKS.name)
    direct_ids = materialize(
        non_work_ids.union(core_link_counts.select("entity", "id")).distinct()
    )

    authors = catalogue[AUTHORS.name].join(
        _select_entity_ids(direct_ids, AUTHORS), "id", "left_semi"
    )
    author_institutions = authors.select(
        lit(INSTITUTIONS.name), short_id("last_known_institution.id")
    )
    ancestor_edges = catalogue[CONCEPTS.name].select(
        col("id").alias("source"), explode(distinct_ids("ancestors.id")).alias("target")
    )
    ancestors = breadth_first_search(
        _select_entity_ids(direct_ids, CONCEPTS), ancestor_edges
    ).select(lit(CONCEPTS.name), "id")
    core_ids = works.filter(is_core).select(
        lit(WORKS.name).alias("entity"), "id", lit(CORE).alias("role")
    )

    required_ids = (
        direct_ids.union(author_institutions)
        .union(ancestors)
        .filter(col("id").isNotNull())
    )
    all_ids = required_ids.unionByName(
        core_link_counts, allowMissingColumns=True
    ).unionByName(core_ids, allowMissingColumns=True)
    role = coalesce(
        F.max("role"), when(col("entity") == WORKS.name, CITED).otherwise(LINKED)
    )
    n_core_works = coalesce(F.max("n_core_works"), lit(0))
    return materialize(
        all_ids.groupBy("entity", "id").agg(
            role.alias("role"), n_core_works.alias("n_core_works")
        )
    )


def write_extract(
    store: Store,
    catalogue: Mapping[str, DataFrame],
    selection: DataFrame,
    entities: Sequence[Entity] = ENTITIES,
) -> None:
    """Clean the selected raw records and write them in full, adding ``_role`` and ``_n_core_works``.

    Links to records outside the extract are preserved.
    """

    def write_entity(entity: Entity) -> None:
        selected_ids = (
            selection.filter(col("entity") == entity.name)
            .drop("entity")
            .toDF("id", "_role", "_n_core_works")
        )
        store.records(entity).replace(
            clean(catalogue[entity.name].join(selected_ids, "id"), entity)
        )

    run_concurrently(
        store.spark, *[partial(write_entity, entity) for entity in entities]
    )


def _select_entity_ids(df: DataFrame, entity: Entity) -> DataFrame:
    return df.filter(col("entity") == entity.name).select("id")


def _linked_entity_ids(works: DataFrame) -> DataFrame:
    """Return one ``(entity, id)`` row per link from a work to a record."""
    venue_ids = array_distinct(
        array_compact(
            array_append(valid_short_ids("alternate_host_venues.id"), links.venue_id())
        )
    )
    ids_by_entity = {
        WORKS.name: links.referenced_ids(),
        AUTHORS.name: links.author_ids(),
        INSTITUTIONS.name: links.institution_ids(),
        VENUES.name: venue_ids,
        CONCEPTS.name: links.concept_ids(),
    }
    entries = [
        struct(lit(name).alias("entity"), ids.alias("ids"))
        for name, ids in ids_by_entity.items()
    ]
    return works.select(inline(array(*entries))).select(
        "entity", explode("ids").alias("id")
    )
