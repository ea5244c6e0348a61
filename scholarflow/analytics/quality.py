"""Data quality checks for the catalogue. Records may be raw or cleaned, and are unique on a short ``id``.

A *catalogue* argument maps entity names to their records.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
)

from scholarflow.entities import ENTITY_BY_NAME, Entity
from scholarflow.functions.abstracts import rebuild_abstract, word_positions
from scholarflow.functions.arrays import comma_join, names_where
from scholarflow.functions.identifiers import (
    DOI_RESOLVER,
    distinct_ids,
    normalize_doi,
    valid_short_ids,
    shorten,
    shorten_doi,
)
from scholarflow.operators.joins import join_skewed, union_all
from scholarflow.operators.merges import merged_id_set, get_entity_merged_ids
from scholarflow.operators.nested import extract_path_values


class Link(NamedTuple):
    """A foreign key: the field at ``path`` in the ``holder`` entity references ids of the ``target`` entity."""

    holder: str
    path: str
    target: str


LINKS = {
    "work_reference": Link("works", "referenced_works", "works"),
    "work_venue": Link("works", "host_venue.id", "venues"),
    "work_author": Link("works", "authorships.author.id", "authors"),
    "work_institution": Link("works", "authorships.institutions.id", "institutions"),
    "work_concept": Link("works", "concepts.id", "concepts"),
    "author_institution": Link("authors", "last_known_institution.id", "institutions"),
    "concept_ancestor": Link("concepts", "ancestors.id", "concepts"),
}

# Column paths of each entity's external identifiers, by scheme.
EXTERNAL_IDS = {
    "works": {"doi": "doi", "pmid": "ids.pmid"},
    "authors": {"orcid": "orcid"},
    "institutions": {
        "ror": "ror",
        "wikidata": "wikidata",
        "wikipedia": "ids.wikipedia",
    },
    "concepts": {"wikidata": "wikidata", "wikipedia": "ids.wikipedia"},
}


def check_abstracts(works: DataFrame) -> DataFrame:
    """Rebuild each raw work's abstract and count its words, duplicate positions and missing positions."""
    inverted_index = col("abstract_inverted_index")
    positions = col("positions")
    n_words = size(positions).cast("bigint")
    n_distinct = size(array_distinct(positions))
    span = array_max(positions).cast("bigint") - array_min(positions) + 1
    return (
        works.filter(size(inverted_index) > 0)
        .withColumn("positions", word_positions(inverted_index))
        .select(
            "id",
            rebuild_abstract(inverted_index).alias("abstract"),
            n_words.alias("n_words"),
            (n_words - n_distinct).alias("n_shared"),
            coalesce(span - n_distinct, lit(0)).alias("n_missing"),
        )
    )


def count_dangling_links(
    catalogue: Mapping[str, DataFrame], merged_ids: DataFrame
) -> DataFrame:
    """Check referential integrity of unmerged records by counting found, merged and missing targets per link type."""

    def extract_links(entity_name: str) -> DataFrame:
        records = catalogue[entity_name]
        ids_by_link = {
            name: extract_path_values(records.schema, link.path)
            for name, link in LINKS.items()
            if link.holder == entity_name
        }
        return _explode_labelled_ids(
            records,
            {name: valid_short_ids(values) for name, values in ids_by_link.items()},
            "link",
        )

    source_entities = sorted({link.holder for link in LINKS.values()})
    target_by_link = create_map(
        *[lit(item) for name, link in LINKS.items() for item in (name, link.target)]
    )
    link_counts = (
        union_all(map(extract_links, source_entities)).groupBy("link", "id").count()
    )
    link_counts = link_counts.withColumn("entity", target_by_link[col("link")])
    existing_ids = _union_entities(catalogue, "id").withColumn("state", lit("found"))
    targets = existing_ids.unionByName(
        merged_id_set(merged_ids).withColumn("state", lit("merged"))
    )

    state = coalesce("state", lit("missing"))
    state_counts = [
        F.sum(when(state == name, col("count"))).alias(f"n_{name}")
        for name in ("found", "merged", "missing")
    ]
    totals = (
        link_counts.join(targets, ["entity", "id"], "left")
        .groupBy("link")
        .agg(*state_counts, count_if(state == "missing").alias("n_missing_ids"))
    )
    link_types = merged_ids.sparkSession.range(1).select(
        explode(lit(list(LINKS))).alias("link")
    )
    return link_types.join(totals, "link", "left").fillna(0)


def reconcile_counts(catalogue: Mapping[str, DataFrame]) -> DataFrame:
    """Recompute each non-work record's work and citation counts, and compare against its stated ``works_count``."""
    works = catalogue["works"]
    paths = {
        link.target: link.path
        for link in LINKS.values()
        if link.holder == "works" and link.target != "works"
    }
    ids_by_entity = {
        target: distinct_ids(extract_path_values(works.schema, path))
        for target, path in paths.items()
    }
    actual_counts = (
        _explode_labelled_ids(works, ids_by_entity, "entity", "cited_by_count")
        .groupBy("entity", "id")
        .agg(count("*").alias("works"), F.sum("cited_by_count").alias("citations"))
    )
    stated_counts = _union_entities(
        {name: catalogue[name] for name in paths}, "id", "works_count"
    )
    comparison = stated_counts.join(actual_counts, ["entity", "id"], "left").fillna(
        0, ["works", "citations"]
    )
    return comparison.select(
        "entity",
        "id",
        col("works_count").alias("stated_works"),
        col("works").alias("counted_works"),
        (col("works_count") - col("works")).alias("works_gap"),
        col("citations").alias("counted_citations"),
    )


def duplicate_dois(works: DataFrame) -> DataFrame:
    """Return works that share a DOI, ignoring prefix and case, with each group's most cited work as ``keep_id``."""
    works_with_doi = works.select(
        "id", normalize_doi("doi").alias("doi_key"), "cited_by_count"
    ).filter(col("doi").contains("10."))
    sort_key = struct(
        col("cited_by_count").isNull(), -col("cited_by_count").cast("bigint"), "id"
    )
    groups = works_with_doi.groupBy("doi_key").agg(
        count("*").alias("group_size"), F.min(sort_key)["id"].alias("keep_id")
    )
    duplicate_groups = groups.filter(col("group_size") > 1)
    return join_skewed(works_with_doi, duplicate_groups, "doi_key").select(
        "id", "doi_key", "group_size", "keep_id"
    )


def external_id_crosswalk(
    catalogue: Mapping[str, DataFrame], doi_resolver: str = DOI_RESOLVER
) -> DataFrame:
    """Build a lookup table from external identifiers to records. ``n_records`` above 1 marks an ambiguous id."""

    def unpivot_external_ids(entity: Entity) -> DataFrame:
        id_columns = [
            (
                shorten_doi(path, doi_resolver)
                if path in entity.dois
                else shorten(path)
            ).alias(scheme)
            for scheme, path in EXTERNAL_IDS[entity.name].items()
        ]
        wide_df = catalogue[entity.name].select(
            lit(entity.name).alias("entity"), "id", *id_columns
        )
        return wide_df.unpivot(["entity", "id"], None, "scheme", "value")

    join_keys = ["entity", "scheme", "value"]
    external_ids = union_all(
        unpivot_external_ids(ENTITY_BY_NAME[name]) for name in EXTERNAL_IDS
    ).filter(col("value") != "")
    ambiguous_ids = external_ids.groupBy(*join_keys).count().filter(col("count") > 1)
    n_records = coalesce("count", lit(1)).alias("n_records")
    return join_skewed(external_ids, ambiguous_ids, join_keys, "left").select(
        *external_ids.columns, n_records
    )


def snapshot_diff(
    previous: DataFrame,
    current: DataFrame,
    merged_ids: DataFrame,
    entity: Entity,
    fields: Mapping[str, Column],
) -> DataFrame:
    """Return the records that were ``added``, ``changed``, ``merged`` or ``deleted`` between two snapshots.

    ``fields`` maps names to the expressions to compare. Returns ``(id, change, changed_fields, old, new)``, where
    ``old`` and ``new`` are structs of those fields, or null if the record is absent from that snapshot.
    """
    fields_struct = struct(*[value.alias(name) for name, value in fields.items()])
    old, new = col("old"), col("new")
    merged = get_entity_merged_ids(merged_ids, entity).withColumn(
        "is_merged", lit(True)
    )
    before = previous.select(
        shorten("id").alias("id"), fields_struct.alias("old")
    ).join(merged, "id", "left")
    after = current.select(shorten("id").alias("id"), fields_struct.alias("new"))

    changed_fields = comma_join(
        names_where({name: ~old[name].eqNullSafe(new[name]) for name in fields})
    )
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNotNull(), "changed")
        .when(col("is_merged"), "merged")
        .otherwise("deleted")
    )
    return (
        before.join(after, "id", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            "id",
            change_type.alias("change"),
            when(change_type == "changed", changed_fields).alias("changed_fields"),
            old,
            new,
        )
    )


def _explode_labelled_ids(
    records: DataFrame,
    ids_by_label: Mapping[str, Column],
    label_col: str,
    *extra_columns: str,
) -> DataFrame:
    """Explode all labelled id arrays into ``(*extra_columns, label_col, id)`` rows in a single scan."""
    entries = [
        struct(lit(name).alias(label_col), ids.alias("ids"))
        for name, ids in ids_by_label.items()
    ]
    return records.select(*extra_columns, inline(array(*entries))).select(
        *extra_columns, label_col, explode("ids").alias("id")
    )


def _union_entities(catalogue: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    return union_all(
        records.select(lit(name).alias("entity"), *columns)
        for name, records in catalogue.items()
    )
