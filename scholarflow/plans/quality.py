"""Jobs that check the catalogue's consistency and link its entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scholarflow.analytics import publishing, quality
from scholarflow.entities import AUTHORS, ENTITIES, ENTITY_BY_NAME, WORKS
from scholarflow.functions.identifiers import null_if_empty, short_id
from scholarflow.plans import SAMPLE_DOI_RESOLVER, sql
from scholarflow.scratch import new_scratch_path
from scholarflow.sinks.datasets import overwrite_dataset
from scholarflow.sources.tables import RawTables


def _load_unmerged_catalogue(tables: RawTables) -> dict[str, DataFrame]:
    return {entity.name: tables.unmerged(entity) for entity in ENTITIES}


def external_id_crosswalk(
    spark: SparkSession, data_dir: str, doi_resolver: str = SAMPLE_DOI_RESOLVER
) -> DataFrame:
    """Build a lookup table from external ids (DOI, PMID, ORCID, ROR, Wikidata, Wikipedia) to catalogue ids."""
    tables = RawTables(spark, data_dir)
    catalogue = {
        name: tables.all(ENTITY_BY_NAME[name]) for name in quality.EXTERNAL_IDS
    }
    return quality.external_id_crosswalk(catalogue, doi_resolver)


_OUTSIDE_IDS_SQL = sql.union(
    f"SELECT '{entity}' AS entity, {sql.short('id')} AS id, '{scheme}' AS scheme, {value} AS value FROM {entity}"
    for entity, scheme, value in (
        ("works", "doi", "replace(doi, 'https://doi.example/', '')"),
        ("works", "pmid", sql.short("ids.pmid")),
        ("authors", "orcid", sql.short("orcid")),
        ("institutions", "ror", sql.short("ror")),
        ("institutions", "wikidata", sql.short("wikidata")),
        ("institutions", "wikipedia", sql.short("ids.wikipedia")),
        ("concepts", "wikidata", sql.short("wikidata")),
        ("concepts", "wikipedia", sql.short("ids.wikipedia")),
    )
)
EXTERNAL_ID_CROSSWALK_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY entity, scheme, value) AS n_records
FROM ({_OUTSIDE_IDS_SQL}) WHERE value <> ''
"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authors that were added, changed, merged or deleted since the previous snapshot."""
    tables = RawTables(spark, data_dir)
    compare_columns = {
        "cited_by_count": col("cited_by_count"),
        "display_name": null_if_empty("display_name"),
        "institution_id": short_id("last_known_institution.id"),
        "orcid": short_id("orcid"),
        "works_count": col("works_count"),
    }
    previous = tables["authors_previous"]
    current = tables["authors"]
    changes = quality.snapshot_diff(
        previous, current, tables["merged_ids"], AUTHORS, compare_columns
    )
    count_columns = [
        col(f"{side}.cited_by_count").alias(f"{side}_cited_by_count")
        for side in ("old", "new")
    ]
    return changes.select("id", "change", "changed_fields", *count_columns)


_COMPARED_SQL = f"""{sql.short("id")} AS id, cited_by_count, nullif(display_name, '') AS display_name,
    {sql.valid_id("last_known_institution.id")} AS institution_id, {sql.valid_id("orcid")} AS orcid, works_count"""
_DIFFERING_SQL = ", ".join(
    f"CASE WHEN was.{name} IS DISTINCT FROM now.{name} THEN '{name}' END"
    for name in (
        "cited_by_count",
        "display_name",
        "institution_id",
        "orcid",
        "works_count",
    )
)
SNAPSHOT_DIFF_SQL = f"""
WITH was AS (SELECT {_COMPARED_SQL}, {sql.is_merged("id", "'authors'")} AS merged FROM authors_previous),
now AS (SELECT {_COMPARED_SQL} FROM authors)
SELECT id,
    CASE WHEN was.id IS NULL THEN 'added' WHEN now.id IS NOT NULL THEN 'changed'
        WHEN merged THEN 'merged' ELSE 'deleted' END AS change,
    CASE WHEN change = 'changed' THEN concat_ws(',', {_DIFFERING_SQL}) END AS changed_fields,
    was.cited_by_count AS old_cited_by_count, now.cited_by_count AS new_cited_by_count
FROM was FULL JOIN now USING (id) WHERE changed_fields IS DISTINCT FROM ''
"""


def dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity by counting foreign keys that reference loaded, merged and missing records."""
    tables = RawTables(spark, data_dir)
    return quality.count_dangling_links(
        _load_unmerged_catalogue(tables), tables["merged_ids"]
    )


DANGLING_LINKS_SQL = sql.union(
    f"""SELECT '{link}' AS link, count(*) FILTER (state = 'found') AS n_found,
        count(*) FILTER (state = 'merged') AS n_merged, count(*) FILTER (state = 'missing') AS n_missing,
        count(DISTINCT target) FILTER (state = 'missing') AS n_missing_ids
    FROM (
        SELECT target, CASE WHEN {sql.is_merged("target", repr(target_entity))} THEN 'merged'
            WHEN target IN (SELECT {sql.short("id")} FROM {target_entity}) THEN 'found' ELSE 'missing' END AS state
        FROM (SELECT unnest({target_ids}) AS target FROM {sql.unmerged(source_entity)}))"""
    for link, source_entity, target_ids, target_entity in (
        ("work_reference", "works", sql.id_list("referenced_works"), "works"),
        ("work_venue", "works", sql.id_list("[host_venue.id]"), "venues"),
        ("work_author", "works", sql.id_list("authorships", ".author.id"), "authors"),
        (
            "work_institution",
            "works",
            sql.id_list(sql.INSTITUTION_LINKS, ".id"),
            "institutions",
        ),
        ("work_concept", "works", sql.id_list("concepts", ".id"), "concepts"),
        (
            "author_institution",
            "authors",
            sql.id_list("[last_known_institution.id]"),
            "institutions",
        ),
        ("concept_ancestor", "concepts", sql.id_list("ancestors", ".id"), "concepts"),
    )
)


def duplicate_dois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmerged works that share a DOI, with the id of the record to keep for each DOI."""
    return quality.duplicate_dois(RawTables(spark, data_dir).unmerged(WORKS))


DUPLICATE_DOIS_SQL = f"""{sql.WORKS_CTE}
SELECT id, rtrim(lower(doi[instr(doi, '10.'):]), ' ') AS doi_key,
    count(*) OVER (PARTITION BY doi_key) AS group_size,
    first(id) OVER (PARTITION BY doi_key ORDER BY cited_by_count DESC NULLS LAST, id) AS keep_id
FROM work WHERE contains(doi, '10.') QUALIFY group_size > 1
"""


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute work and citation counts for each author, institution, venue and concept from the works table."""
    return quality.reconcile_counts(
        _load_unmerged_catalogue(RawTables(spark, data_dir))
    )


_STATED_SQL = sql.union(
    f"SELECT '{name}' AS entity, id, works_count FROM {sql.unmerged(name)}"
    for name in sql.ENTITY_NAMES[1:]
)
RECONCILE_COUNTS_SQL = f"""{sql.WORKS_CTE},
named AS (
    SELECT id AS work_id, 'authors' AS entity, author AS id FROM wrote
    UNION SELECT id, 'institutions', institution FROM hosted
    UNION SELECT id, 'venues', {sql.short("host_venue.id")} FROM work
    UNION SELECT id, 'concepts', concept FROM tag)
SELECT entity, stated.id, works_count AS stated_works, count(work_id) AS counted_works,
    works_count - count(work_id) AS works_gap, coalesce(sum(cited_by_count), 0)::bigint AS counted_citations
FROM ({_STATED_SQL}) stated LEFT JOIN named USING (entity, id) LEFT JOIN work ON work.id = work_id
GROUP BY entity, stated.id, works_count
"""


def enrich_works(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the denormalized works table, with venue, first author, main concept and countries joined in."""
    enriched = publishing.enrich_works(
        **_load_unmerged_catalogue(RawTables(spark, data_dir))
    )
    return overwrite_dataset(
        enriched, f"{out or new_scratch_path(spark, 'tables')}/enriched_works", ["id"]
    )


ENRICH_WORKS_SQL = f"""{sql.WORKS_CTE},
main AS (
    SELECT tag.id, first(display_name ORDER BY score DESC NULLS LAST, tag.concept) AS main_concept_name
    FROM tag JOIN concept ON concept.id = tag.concept GROUP BY tag.id),
located AS (
    SELECT hosted.id, string_agg(DISTINCT country_code, ',' ORDER BY country_code) AS countries
    FROM hosted JOIN {sql.unmerged("institutions")} i ON i.id = institution
    WHERE country_code <> '' GROUP BY hosted.id)
SELECT work.id, venue.display_name AS venue_name, publisher, author.display_name AS first_author_name,
    main_concept_name, countries
FROM work LEFT JOIN main USING (id) LEFT JOIN located USING (id)
LEFT JOIN {sql.unmerged("venues")} venue ON venue.id = {sql.short("host_venue.id")}
LEFT JOIN {sql.unmerged("authors")} author ON author.id = {sql.short("authorships[1].author.id")}
"""
