"""Jobs that build lookup keys and text indexes, and search the catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    col,
    desc_nulls_last,
    lit,
)

from scholarflow.entities import AUTHORS, CONCEPTS, INSTITUTIONS, VENUES, WORKS
from scholarflow.functions import links
from scholarflow.operators.cleaning import clean
from scholarflow.operators.joins import union_all
from scholarflow.plans import SAMPLE_DOI_RESOLVER, sql
from scholarflow.scratch import new_scratch_path
from scholarflow.search import filters, indexing, names, results
from scholarflow.sinks.datasets import Dataset
from scholarflow.sources.tables import RawTables

NAMED_ENTITIES = (AUTHORS, INSTITUTIONS, VENUES, CONCEPTS)

_WORK_TOKENS_SQL = sql.tokens(f"concat_ws(' ', display_name, {sql.abstract()})")


def _fields_sql(*fields: tuple[str, str, str]) -> str:
    return sql.union(
        f"SELECT '{entity}' AS entity, {sql.short('id')} AS id, '{field}' AS field, {value} AS value FROM {entity}"
        for entity, field, value in fields
    )


def normalize_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build case- and accent-insensitive lookup keys for all names and publishers."""
    tables = RawTables(spark, data_dir)
    return union_all(
        indexing.normalize_keywords(tables[entity.name], entity)
        for entity in NAMED_ENTITIES
    )


_NAMES_SQL = _fields_sql(
    ("authors", "display_name", "display_name"),
    ("institutions", "display_name", "display_name"),
    ("venues", "display_name", "display_name"),
    ("venues", "publisher", "publisher"),
    ("concepts", "display_name", "display_name"),
)
NORMALIZE_KEYWORD_SQL = f"SELECT *, {sql.folded_key('value')} AS keyword FROM ({_NAMES_SQL}) WHERE value <> ''"


def cap_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build exact-match keys for identifier fields. Values over the length limit are stored but not searchable."""
    tables = RawTables(spark, data_dir)
    return union_all(
        indexing.cap_keywords(tables[entity.name], entity) for entity in NAMED_ENTITIES
    )


_IDENTIFIERS_SQL = _fields_sql(
    ("authors", "ids.catalog", sql.short("ids.catalog")),
    ("authors", "last_known_institution.catalog", "last_known_institution.catalog"),
    ("institutions", "ids.catalog", sql.short("ids.catalog")),
    ("institutions", "ids.wikidata", sql.short("ids.wikidata")),
    ("institutions", "ids.wikipedia", sql.short("ids.wikipedia")),
    ("venues", "ids.catalog", sql.short("ids.catalog")),
    ("venues", "ids.wikidata", "ids.wikidata"),
    ("venues", "ids.wikipedia", "ids.wikipedia"),
    ("concepts", "id", sql.short("id")),
    ("concepts", "wikidata", sql.short("wikidata")),
    ("concepts", "ids.wikipedia", sql.short("ids.wikipedia")),
)
CAP_KEYWORD_SQL = f"""
SELECT *, CASE WHEN length(value) <= 128 THEN value END AS keyword FROM ({_IDENTIFIERS_SQL}) WHERE value <> ''
"""


def flatten_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested array paths of works and concepts into multi-valued fields."""
    tables = RawTables(spark, data_dir)
    return union_all(
        indexing.flatten_paths(tables[entity.name], entity)
        for entity in (WORKS, CONCEPTS)
    )


_LISTED_IDS_SQL = _fields_sql(
    (
        "works",
        "authorships.author.id",
        f"unnest({sql.id_list('authorships', '.author.id')})",
    ),
    (
        "works",
        "authorships.institutions.id",
        f"unnest({sql.id_list(sql.INSTITUTION_LINKS, '.id')})",
    ),
    ("works", "concepts.id", f"unnest({sql.id_list('concepts', '.id')})"),
    ("works", "referenced_works", f"unnest({sql.id_list('referenced_works')})"),
    ("concepts", "ancestors.id", f"unnest({sql.id_list('ancestors', '.id')})"),
)
FLATTEN_PATHS_SQL = f"""
SELECT *, count(*) AS n FROM ({_LISTED_IDS_SQL}) WHERE entity = 'works' OR length(value) <= 128 GROUP BY ALL
"""


def tokenize_text(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the text index: token frequencies of work titles, abstracts and concept descriptions."""
    tables = RawTables(spark, data_dir)
    token_rows = union_all(
        indexing.tokenize_texts(tables[entity.name], entity)
        for entity in (WORKS, CONCEPTS)
    )
    return indexing.write_token_index(
        token_rows, f"{out or new_scratch_path(spark, 'index')}/tokens"
    )


_TOKENS_SQL = _fields_sql(
    ("works", "display_name", f"unnest({sql.tokens('display_name')})"),
    ("works", "abstract", f"unnest({sql.tokens(sql.abstract())})"),
    ("concepts", "description", f"unnest({sql.tokens('description')})"),
)
TOKENIZE_TEXT_SQL = f"SELECT entity, id, field, value AS token, count(*) AS tf FROM ({_TOKENS_SQL}) GROUP BY ALL"


def filter_term(
    spark: SparkSession,
    data_dir: str,
    types: Sequence[str] = ("journal-article", "proceedings-article"),
    institutions: Sequence[str] = ("I1", "I2"),
) -> DataFrame:
    """Return unretracted works of the given types with an author at one of the given institutions."""
    hits = RawTables(spark, data_dir).unmerged(WORKS)
    for path, terms in {
        "type": types,
        "is_retracted": [False],
        "authorships.institutions.id": institutions,
    }.items():
        hits = filters.filter_term(hits, WORKS, path, terms)
    matched_institutions = array_intersect(
        lit(list(institutions)), links.institution_ids()
    )
    return hits.select(
        "id",
        "type",
        "publication_year",
        array_join(matched_institutions, ",").alias("matched"),
    )


FILTER_TERM_SQL = f"""{sql.WORKS_CTE}
SELECT id, type, publication_year, string_agg(institution, ',' ORDER BY institution) AS matched
FROM work JOIN hosted USING (id)
WHERE type IN ('journal-article', 'proceedings-article') AND NOT is_retracted AND institution IN ('I1', 'I2')
GROUP BY ALL
"""


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well-cited works from the 2010s, prolific authors, and concepts with an ancestor of level 2 or 3."""
    tables = RawTables(spark, data_dir)
    works_2010s = filters.filter_range(
        tables.unmerged(WORKS), "publication_year", at_least=2010, below=2020
    )
    hits_by_entity = {
        WORKS.name: filters.filter_range(works_2010s, "cited_by_count", above=10),
        AUTHORS.name: filters.filter_range(
            tables.unmerged(AUTHORS), "works_count", at_least=20
        ),
        CONCEPTS.name: filters.filter_range(
            tables.unmerged(CONCEPTS), "ancestors.level", at_least=2, at_most=3
        ),
    }
    return union_all(
        hits.select(lit(name).alias("entity"), "id", "display_name", "cited_by_count")
        for name, hits in hits_by_entity.items()
    )


FILTER_RANGE_SQL = sql.union(
    f"SELECT '{entity}' AS entity, id, display_name, cited_by_count FROM {sql.unmerged(entity)} WHERE {predicate}"
    for entity, predicate in (
        (
            "works",
            "publication_year >= 2010 AND publication_year < 2020 AND cited_by_count > 10",
        ),
        ("authors", "works_count >= 20"),
        (
            "concepts",
            "len(list_filter(ancestors, lambda a: a.level BETWEEN 2 AND 3)) > 0",
        ),
    )
)


def match_text(
    spark: SparkSession, data_dir: str, query: str = "Velora, TANMIR oskél velora"
) -> DataFrame:
    """Return works and concepts whose text matches any query token, flagging those that match all of them."""
    tables = RawTables(spark, data_dir)
    return union_all(
        tables.without_merged(
            filters.match_text(tables.all(entity), entity, query), entity
        ).select(lit(entity.name).alias("entity"), "id", "n_matched", "all_matched")
        for entity in (WORKS, CONCEPTS)
    )


MATCH_TEXT_SQL = f"""{sql.WORKS_CTE},
word AS (
    SELECT 'works' AS entity, id, unnest({_WORK_TOKENS_SQL}) AS token FROM work
    UNION SELECT 'concepts', id, unnest({sql.tokens("description")}) FROM concept)
SELECT entity, id, count(*)::int AS n_matched, count(*) = 3 AS all_matched
FROM word WHERE token IN ('velora', 'tanmir', 'oskél') GROUP BY entity, id
"""


def search_token_index(
    spark: SparkSession,
    data_dir: str,
    query: str = "velora tanmir",
    out: str | None = None,
) -> DataFrame:
    """Search the text index for records with all query tokens, building the index only if ``out`` has none."""
    out = out or new_scratch_path(spark, "index")
    index_dataset = Dataset(spark, f"{out}/tokens", indexing.TOKEN_KEY)
    index = (
        index_dataset.read()
        if index_dataset.exists()
        else tokenize_text(spark, data_dir, out)
    )
    return filters.match_indexed_text(index, query, require_all=True).select(
        "entity", "id"
    )


SEARCH_TOKEN_INDEX_SQL = f"""
SELECT entity, id FROM ({_TOKENS_SQL}) WHERE value IN ('velora', 'tanmir') GROUP BY ALL HAVING count(DISTINCT value) = 2
"""


def page_results(
    spark: SparkSession, data_dir: str, offset: int | None = None, size: int = 1_000
) -> DataFrame:
    """Return a page of works, most cited first. Defaults to the middle page, the worst case for pagination."""
    works = (
        RawTables(spark, data_dir)
        .unmerged(WORKS)
        .select("id", "display_name", "cited_by_count", "publication_year")
    )
    sort_order = [
        desc_nulls_last("cited_by_count"),
        desc_nulls_last("publication_year"),
    ]
    offset = works.count() // 2 if offset is None else offset
    return results.page_results(works, sort_order, offset, size).select(
        "position", *works.columns
    )


PAGE_RESULTS_SQL = f"""{sql.WORKS_CTE}
SELECT row_number() OVER (ORDER BY cited_by_count DESC NULLS LAST, publication_year DESC NULLS LAST, id)
    AS position, id, display_name, cited_by_count, publication_year
FROM work QUALIFY position - count(*) OVER () // 2 BETWEEN 1 AND 1000
"""


def citing_works(
    spark: SparkSession,
    data_dir: str,
    work_id: str = "W2",
    doi_resolver: str = SAMPLE_DOI_RESOLVER,
) -> DataFrame:
    """Return the unmerged works that cite ``work_id``, with their DOIs and abstracts."""
    citing = filters.filter_term(
        RawTables(spark, data_dir).unmerged(WORKS), WORKS, "referenced_works", [work_id]
    )
    projected = citing.select("id", "doi", "publication_year", WORKS.inverted_index)
    return clean(projected, WORKS.for_source(doi_resolver))


CITING_WORKS_SQL = f"""{sql.WORKS_CTE}
SELECT id, nullif(replace(doi, 'https://doi.example/', ''), '') AS doi, publication_year,
    {sql.abstract()} AS abstract
FROM work WHERE id IN (SELECT id FROM listed WHERE target = 'W2')
"""


def lookup_by_name(
    spark: SparkSession,
    data_dir: str,
    author: str = "YSOË tarnovek",
    publisher: str = "eldravø PRESS",
) -> DataFrame:
    """Look up authors by name and venues by publisher, ignoring case and accents, ranked by citation count."""
    tables = RawTables(spark, data_dir)
    authors = names.lookup_by_name(
        tables.unmerged(AUTHORS), AUTHORS, "display_name", author
    )
    return authors.unionByName(
        names.lookup_by_name(tables.unmerged(VENUES), VENUES, "publisher", publisher)
    )


LOOKUP_BY_NAME_SQL = sql.union(
    f"""SELECT '{entity}' AS entity, id, {field} AS value, cited_by_count,
        row_number() OVER (ORDER BY cited_by_count DESC NULLS LAST, id) AS rank
    FROM {sql.unmerged(entity)} WHERE {sql.folded_key(field)} = '{key}'"""
    for entity, field, key in (
        ("authors", "display_name", "ysoe tarnovek"),
        ("venues", "publisher", "eldravo press"),
    )
)


def search_facets(
    spark: SparkSession, data_dir: str, query: str = "velora tanmir", since: int = 2010
) -> DataFrame:
    """Search recent, unretracted works and count the hits by type, year, venue, institution and concept."""
    tables = RawTables(spark, data_dir)
    works = tables.all(WORKS).filter(~col("is_retracted").eqNullSafe(True))
    recent_works = filters.filter_range(works, "publication_year", at_least=since)
    hits = recent_works.filter(
        filters.count_matched_words(recent_works, WORKS, query) > 0
    )
    facets = {
        "type": array("type"),
        "year": array("publication_year"),
        "venue": array(links.venue_id()),
        "institution": links.institution_ids(),
        "concept": links.concept_ids(),
    }
    return results.count_facets(
        tables.without_merged(hits, WORKS), facets
    ).withColumnRenamed("n_hits", "n_works")


SEARCH_FACETS_SQL = f"""{sql.WORKS_CTE},
hit AS (
    SELECT * FROM work WHERE publication_year >= 2010 AND is_retracted IS NOT TRUE
        AND list_has_any({_WORK_TOKENS_SQL}, ['velora', 'tanmir'])),
valued AS (
    SELECT id, 'type' AS facet, type AS value FROM hit
    UNION SELECT id, 'year', publication_year::varchar FROM hit
    UNION SELECT id, 'venue', {sql.short("host_venue.id")} FROM hit
    UNION SELECT id, 'institution', institution FROM hit JOIN hosted USING (id)
    UNION SELECT id, 'concept', concept FROM hit JOIN tag USING (id))
SELECT facet, value, count(*) AS n_works, count(*) / (SELECT count(*) FROM hit) AS share
FROM valued WHERE value <> '' GROUP BY facet, value
"""


def ranked_search(
    spark: SparkSession,
    data_dir: str,
    query: str = "velora tanmir oskél",
    top: int = 100,
) -> DataFrame:
    """Return the works most relevant to a text query, ranked by BM25 over titles and abstracts."""
    tables = RawTables(spark, data_dir)
    return results.rank_by_relevance(
        tables.all(WORKS), WORKS, query, top, merged_ids=tables["merged_ids"]
    )


RANKED_SEARCH_SQL = f"""{sql.WORKS_CTE},
word AS (SELECT id, unnest({_WORK_TOKENS_SQL}) AS token FROM work),
text AS (SELECT id, count(*) AS length, count(*) OVER () AS n, avg(count(*)) OVER () AS mean FROM word GROUP BY id),
term AS (
    SELECT id, count(*) AS tf, count(*) OVER (PARTITION BY token) AS df
    FROM word WHERE token IN ('velora', 'tanmir', 'oskél') GROUP BY id, token),
scored AS (
    SELECT id, sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length / mean)))
        AS score
    FROM term JOIN text USING (id) GROUP BY id)
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, id)::int AS rank, id, score
FROM scored QUALIFY rank <= 100
"""


def match_concept_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match all concept names against all work titles in one batch, to find works missing the concept tag."""
    tables = RawTables(spark, data_dir)
    return names.match_concept_names(tables.all(CONCEPTS), tables.unmerged(WORKS))


MATCH_CONCEPT_NAMES_SQL = f"""{sql.WORKS_CTE},
named AS (SELECT DISTINCT id AS concept_id, unnest({sql.tokens("display_name")}) AS token FROM concept),
sized AS (SELECT *, count(*) OVER (PARTITION BY concept_id)::int AS n_tokens FROM named),
titled AS (SELECT DISTINCT id AS work_id, unnest({sql.tokens("display_name")}) AS token FROM work)
SELECT concept_id, work_id, n_tokens, EXISTS (FROM tag WHERE id = work_id AND concept = concept_id) AS tagged
FROM sized JOIN titled USING (token) GROUP BY concept_id, work_id, n_tokens HAVING count(*) = n_tokens
"""
