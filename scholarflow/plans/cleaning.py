"""Cleaning jobs: the full pipeline for each entity, and its individual transformations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, to_json

from scholarflow.analytics import affiliations, quality
from scholarflow.entities import (
    AUTHORS,
    CONCEPTS,
    ENTITIES,
    INSTITUTIONS,
    VENUES,
    WORKS,
    Entity,
)
from scholarflow.functions import identifiers
from scholarflow.operators import merges, nested
from scholarflow.operators.cleaning import clean
from scholarflow.operators.documents import to_documents
from scholarflow.operators.joins import union_all
from scholarflow.plans import SAMPLE_DOI_RESOLVER, sql
from scholarflow.plans.sql import short, valid_id
from scholarflow.sources.tables import RawTables


def _build_cleaned_documents(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    return to_documents(clean(RawTables(spark, data_dir)[entity.name], entity))


def _documents_sql(records: str) -> str:
    return f"""
SELECT id, array_to_string(list_sort(json_keys(document)), ',') AS members, document::varchar AS document
FROM (SELECT id, json_strip_nulls(to_json(record)) AS document FROM ({records}) record)
"""


def _struct_sql(source: str, **fields: str) -> str:
    """Build SQL for a struct of ``fields`` that is null when ``source`` is null."""
    entries = ", ".join(f"'{name}': {value}" for name, value in fields.items())
    return f"CASE WHEN {source} IS NOT NULL THEN {{{entries}}} END"


def _pruned_sql(**fields: str) -> str:
    """Build SQL for a struct of ``fields`` that is null when all of them are null."""
    return _struct_sql(
        f"coalesce({', '.join(f'{value}::varchar' for value in fields.values())})",
        **fields,
    )


def _list_sql(items: str, lambda_var: str, value: str) -> str:
    return f"CASE WHEN len({items}) > 0 THEN list_transform({items}, lambda {lambda_var}: {value}) END"


def clean_works(
    spark: SparkSession, data_dir: str, doi_resolver: str = SAMPLE_DOI_RESOLVER
) -> DataFrame:
    """Clean works into sparse JSON documents with short IDs, no redundant fields and plain-text abstracts."""
    return _build_cleaned_documents(spark, data_dir, WORKS.for_source(doi_resolver))


_ALTERNATE_VENUE_SQL = _struct_sql(
    "v",
    id=valid_id("v.id"),
    url="nullif(v.url, '')",
    license="nullif(v.license, '')",
    version="nullif(v.version, '')",
)
_AUTHORSHIP_SQL = _struct_sql(
    "a",
    author=_pruned_sql(id=valid_id("a.author.id"), orcid=valid_id("a.author.orcid")),
    institutions=_list_sql(
        "a.institutions",
        "i",
        _struct_sql("i", id=valid_id("i.id"), ror=valid_id("i.ror")),
    ),
)
CLEAN_WORKS_SQL = _documents_sql(f"""
SELECT {short("id")} AS id, nullif(replace(doi, 'https://doi.example/', ''), '') AS doi,
    {valid_id("orcid")} AS orcid, nullif(display_name, '') AS display_name, nullif(type, '') AS type,
    publication_year, nullif(publication_date, '') AS publication_date, cited_by_count, is_retracted,
    {_pruned_sql(pmid=short("ids.pmid"), mag="ids.mag")} AS ids,
    {_pruned_sql(id=valid_id("host_venue.id"), pmid=valid_id("host_venue.pmid"))} AS host_venue,
    {_list_sql("alternate_host_venues", "v", _ALTERNATE_VENUE_SQL)} AS alternate_host_venues,
    {_list_sql("authorships", "a", _AUTHORSHIP_SQL)} AS authorships,
    {_list_sql("concepts", "c", _struct_sql("c", id=valid_id("c.id"), score="c.score"))} AS concepts,
    {_list_sql("referenced_works", "r", short("r"))} AS referenced_works,
    {_pruned_sql(volume="nullif(biblio.volume, '')", issue="nullif(biblio.issue, '')")} AS biblio,
    {_pruned_sql(is_oa="open_access.is_oa", oa_url="nullif(open_access.oa_url, '')")} AS open_access,
    nullif(updated_date, '') AS updated_date, {sql.abstract()} AS abstract
FROM works
""")


def clean_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean authors into sparse JSON documents for storage."""
    return _build_cleaned_documents(spark, data_dir, AUTHORS)


_LAST_INSTITUTION_SQL = _pruned_sql(
    id=short("last_known_institution.id"),
    ror=short("last_known_institution.ror"),
    country_code="last_known_institution.country_code",
    catalog="last_known_institution.catalog",
)
AUTHOR_RECORDS_SQL = f"""
SELECT {short("id")} AS id, {valid_id("orcid")} AS orcid, nullif(display_name, '') AS display_name,
    works_count, cited_by_count,
    {_pruned_sql(catalog=short("ids.catalog"), orcid=short("ids.orcid"), mag="ids.mag")} AS ids,
    {_LAST_INSTITUTION_SQL} AS last_known_institution, nullif(updated_date, '') AS updated_date
FROM authors
"""
CLEAN_AUTHORS_SQL = _documents_sql(AUTHOR_RECORDS_SQL)


def clean_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean institutions into sparse JSON documents. A ``geo`` struct emptied by cleaning is kept as ``{}``."""
    return _build_cleaned_documents(spark, data_dir, INSTITUTIONS)


_WIKI_IDS_SQL = {
    "wikidata": short("ids.wikidata"),
    "wikipedia": short("ids.wikipedia"),
    "mag": "ids.mag",
}
INSTITUTION_RECORDS_SQL = f"""
SELECT {short("id")} AS id, {valid_id("ror")} AS ror, {valid_id("wikidata")} AS wikidata,
    nullif(display_name, '') AS display_name, nullif(country_code, '') AS country_code,
    nullif(type, '') AS type, works_count, cited_by_count,
    {_pruned_sql(catalog=short("ids.catalog"), ror=short("ids.ror"), **_WIKI_IDS_SQL)} AS ids,
    CASE WHEN geo.city IS NOT NULL OR geo.latitude IS NOT NULL
        THEN {{'city': nullif(geo.city, ''), 'latitude': geo.latitude}} END AS geo,
    nullif(updated_date, '') AS updated_date
FROM institutions
"""
CLEAN_INSTITUTIONS_SQL = _documents_sql(INSTITUTION_RECORDS_SQL)


def clean_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean venues into sparse JSON documents, preserving their wiki URLs and creation date."""
    return _build_cleaned_documents(spark, data_dir, VENUES)


_VENUE_IDS_SQL = _pruned_sql(
    catalog=short("ids.catalog"),
    wikidata="ids.wikidata",
    wikipedia="ids.wikipedia",
    mag="ids.mag",
)
VENUE_RECORDS_SQL = f"""
SELECT {short("id")} AS id, nullif(display_name, '') AS display_name, nullif(publisher, '') AS publisher,
    nullif(country_code, '') AS country_code, nullif(type, '') AS type, works_count, cited_by_count,
    {_VENUE_IDS_SQL} AS ids,
    nullif(created_date, '') AS created_date, nullif(updated_date, '') AS updated_date
FROM venues
"""
CLEAN_VENUES_SQL = _documents_sql(VENUE_RECORDS_SQL)


def clean_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean concepts into sparse JSON documents with short ancestor IDs."""
    return _build_cleaned_documents(spark, data_dir, CONCEPTS)


_ANCESTOR_SQL = _struct_sql(
    "a", id=short("a.id"), wikidata=short("a.wikidata"), level="a.level"
)
CONCEPT_RECORDS_SQL = f"""
SELECT {short("id")} AS id, {valid_id("wikidata")} AS wikidata, nullif(display_name, '') AS display_name,
    nullif(description, '') AS description, level, works_count, cited_by_count,
    {_pruned_sql(catalog=short("ids.catalog"), **_WIKI_IDS_SQL)} AS ids,
    {_list_sql("ancestors", "a", _ANCESTOR_SQL)} AS ancestors,
    {_list_sql("counts_by_year", "y", "y")} AS counts_by_year,
    CASE WHEN cardinality(international) > 0 THEN international END AS international,
    nullif(updated_date, '') AS updated_date
FROM concepts
"""
CLEAN_CONCEPTS_SQL = _documents_sql(CONCEPT_RECORDS_SQL)


def drop_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop redundant top-level and nested fields from works, leaving all other fields unchanged."""
    works = RawTables(spark, data_dir)["works"]
    return to_documents(nested.drop_fields(works, WORKS.drop))


# Null position lists are map values and must be preserved, so the inverted index is inserted after stripping nulls.
_WITHOUT_REDUNDANCY_SQL = _documents_sql(f"""
SELECT * EXCLUDE (title, ngrams_url, cited_by_api_url, created_date, related_works)
REPLACE (
    CASE WHEN abstract_inverted_index IS NOT NULL THEN 0 END AS abstract_inverted_index,
    {_struct_sql("ids", pmid="ids.pmid", mag="ids.mag")} AS ids,
    {_struct_sql("host_venue", id="host_venue.id", pmid="host_venue.pmid")} AS host_venue,
    list_transform(authorships, lambda a:
        {_struct_sql("a", author="a.author", institutions="a.institutions")}) AS authorships,
    list_transform(concepts, lambda c: {_struct_sql("c", id="c.id", score="c.score")}) AS concepts)
FROM works
""")
DROP_FIELDS_SQL = f"""
SELECT id, members, replace(document, '"abstract_inverted_index":0',
    concat('"abstract_inverted_index":', to_json(abstract_inverted_index)::varchar)) AS document
FROM ({_WITHOUT_REDUNDANCY_SQL}) JOIN works USING (id)
"""


def transform_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's authorships as JSON, with the IDs in the nested institution arrays shortened."""

    def shorten_institution_ids(institution: Column) -> Column:
        for field in ("id", "ror"):
            institution = institution.withField(
                field, identifiers.short_id(institution[field])
            )
        return institution

    df = nested.transform_nested(
        RawTables(spark, data_dir).all(WORKS),
        "authorships.institutions",
        shorten_institution_ids,
    )
    return df.select("id", to_json("authorships").alias("authorships"))


TRANSFORM_NESTED_SQL = f"""
SELECT {short("id")} AS id, json_strip_nulls(to_json(list_transform(authorships, lambda a:
    CASE WHEN a IS NOT NULL THEN {{
        'author': a.author,
        'institutions': list_transform(a.institutions, lambda i:
            {_struct_sql("i", id=valid_id("i.id"), ror=valid_id("i.ror"))}),
        'raw_affiliation_string': a.raw_affiliation_string}} END)))::varchar AS authorships
FROM works
"""


def shorten_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shorten each institution identifier to the text after its last slash, without pruning empty values."""
    shortened_df = nested.shorten_urls(
        RawTables(spark, data_dir)["institutions"], INSTITUTIONS.shorten
    )
    return shortened_df.select(
        *[col(path).alias(path.replace(".", "_")) for path in INSTITUTIONS.shorten]
    )


SHORTEN_URLS_SQL = f"""
SELECT {short("id")} AS id, {short("ror")} AS ror, {short("wikidata")} AS wikidata,
    {short("ids.catalog")} AS ids_catalog, {short("ids.ror")} AS ids_ror,
    {short("ids.wikidata")} AS ids_wikidata, {short("ids.wikipedia")} AS ids_wikipedia
FROM institutions
"""


def shorten_doi(
    spark: SparkSession, data_dir: str, doi_resolver: str = SAMPLE_DOI_RESOLVER
) -> DataFrame:
    """Strip the resolver prefix from ``doi`` and ``ids.doi``, and flag whether ``doi`` is then a bare DOI."""
    doi = identifiers.shorten_doi("doi", doi_resolver)
    return (
        RawTables(spark, data_dir)
        .all(WORKS)
        .select(
            "id",
            doi.alias("doi"),
            identifiers.shorten_doi("ids.doi", doi_resolver).alias("ids_doi"),
            doi.startswith("10.").alias("is_bare"),
        )
    )


SHORTEN_DOI_SQL = f"""
SELECT *, starts_with(doi, '10.') AS is_bare FROM (
    SELECT {short("id")} AS id, replace(doi, 'https://doi.example/', '') AS doi,
        replace(ids.doi, 'https://doi.example/', '') AS ids_doi
    FROM works)
"""


def shorten_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's reference count and a JSON array of short reference IDs in their original order."""
    cited_ids = identifiers.shorten_id_list("referenced_works")
    works = RawTables(spark, data_dir).all(WORKS)
    return works.select(
        "id",
        size(cited_ids).alias("n_references"),
        to_json(cited_ids).alias("referenced_works"),
    )


SHORTEN_ID_LIST_SQL = f"""
SELECT {short("id")} AS id, coalesce(len(referenced_works), 0)::int AS n_references,
    to_json(coalesce(list_transform(referenced_works, lambda r: {short("r")}), []))::varchar AS referenced_works
FROM works
"""


def rebuild_abstract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct abstracts from their inverted indexes, counting missing and duplicate positions."""
    return quality.check_abstracts(RawTables(spark, data_dir).all(WORKS))


REBUILD_ABSTRACT_SQL = f"""
SELECT id, abstract, len(spots) AS n_words, len(spots) - list_unique(spots)::bigint AS n_shared,
    coalesce(list_max(spots)::bigint - list_min(spots) + 1 - list_unique(spots)::bigint, 0) AS n_missing
FROM (
    SELECT {short("id")} AS id, {sql.abstract()} AS abstract,
        list_filter(flatten(map_values(abstract_inverted_index)), lambda p: p IS NOT NULL) AS spots
    FROM works WHERE cardinality(abstract_inverted_index) > 0)
"""


def flatten_authorships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten authorships into a work-author-institution bridge table that records byline positions."""
    return affiliations.flatten_authorships(RawTables(spark, data_dir).all(WORKS))


FLATTEN_AUTHORSHIPS_SQL = f"""
WITH byline AS (
    SELECT id, len(authorships) AS n, generate_subscripts(authorships, 1) AS place, unnest(authorships) AS a
    FROM works),
seat AS (
    SELECT *, unnest(CASE WHEN len(a.institutions) > 0 THEN generate_series(1, len(a.institutions))
        ELSE [0] END) AS spot
    FROM byline)
SELECT {short("id")} AS work_id, place::int AS author_pos, spot::int AS institution_pos,
    {valid_id("a.author.id")} AS author_id, {valid_id("a.author.orcid")} AS orcid,
    {valid_id("a.institutions[spot].id")} AS institution_id, {valid_id("a.institutions[spot].ror")} AS ror,
    n::int AS n_authors
FROM seat
"""


def merged_id_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct merged IDs of each entity across all of its merge lists."""
    return merges.merged_id_set(RawTables(spark, data_dir)["merged_ids"])


MERGED_ID_SET_SQL = f"""
SELECT DISTINCT entity, {short("id")} AS id FROM merged_ids
WHERE entity IN ('works', 'authors', 'institutions', 'venues') AND {short("id")} <> ''
"""


def exclude_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out merged records of all entities, once with shortened IDs as join keys and once with raw IDs."""
    tables = RawTables(spark, data_dir)
    return union_all(
        merges.exclude_merged(
            tables[entity.name], tables["merged_ids"], entity, normalize_keys=normalize
        ).select(
            lit(mode).alias("mode"),
            lit(entity.name).alias("entity"),
            "id",
            "display_name",
        )
        for mode, normalize in (("shortened", True), ("literal", False))
        for entity in ENTITIES
    )


EXCLUDE_MERGED_SQL = f"""
WITH record AS ({sql.union(f"SELECT '{name}' AS entity, id, display_name FROM {name}" for name in sql.ENTITY_NAMES)})
SELECT 'shortened' AS mode, * FROM record WHERE NOT {sql.is_merged("id", "entity")}
UNION ALL
SELECT 'literal', * FROM record WHERE entity = 'concepts'
    OR NOT EXISTS (SELECT 1 FROM merged_ids gone WHERE gone.entity = record.entity AND gone.id = record.id)
"""
