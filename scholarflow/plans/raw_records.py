"""Jobs over ``snapshot_lines``, the unparsed lines of a snapshot as ``(path, line_no, line)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scholarflow.entities import AUTHORS, ENTITIES, INSTITUTIONS, WORKS, Entity
from scholarflow.functions.arrays import comma_join
from scholarflow.ingest.screening import parse_typed_values
from scholarflow.operators import documents, fields
from scholarflow.plans import sql
from scholarflow.sources.snapshot import filter_data_files
from scholarflow.sources.tables import RawTables

# Maps each column of the fixed authors schema to its source JSON path.
AUTHOR_COLUMNS = {
    "id": "id",
    "display_name": "display_name",
    "works_count": "works_count",
    "cited_by_count": "cited_by_count",
    "ids_mag": "ids.mag",
    "ids_catalog": "ids.catalog",
    "institution_id": "last_known_institution.id",
    "institution_country_code": "last_known_institution.country_code",
    "institution_catalog": "last_known_institution.catalog",
}


def _read_snapshot_lines(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> DataFrame:
    return filter_data_files(RawTables(spark, data_dir)["snapshot_lines"], entities)


def _typed_sql(path: str, type_name: str) -> str:
    return sql.strict_cast(f"(doc ->> '$.{path}')", type_name)


def _text_sql(path: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{path}') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN doc ->> '$.{path}' END"


def coerce_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce the work and venue ids in raw works from URLs or numbers to short id strings."""
    lines = _read_snapshot_lines(spark, data_dir, WORKS).drop("entity")
    return documents.coerce_ids(
        lines, objects=["host_venue"], lists=["alternate_host_venues"]
    )


COERCE_IDS_SQL = f"""{sql.LINES_CTE},
work AS (SELECT *, doc -> '$.alternate_host_venues[*]' AS others FROM parsed WHERE entity = 'works'),
found AS (
    SELECT path, line_no, 'id' AS field, 0 AS position, doc -> '$.id' AS raw FROM work
    UNION ALL SELECT path, line_no, 'host_venue.id', 0, doc -> '$.host_venue.id' FROM work
    UNION ALL SELECT path, line_no, 'alternate_host_venues.id', generate_subscripts(others, 1) - 1,
        unnest(others) -> '$.id' FROM work)
SELECT path, line_no, field, position::int AS position, {sql.short("raw ->> '$'")} AS value,
    json_type(raw) <> 'VARCHAR' AS was_number
FROM found WHERE json_type(raw) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
"""


def prune_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop redundant and empty top-level fields from raw authors, keeping all others even if undeclared."""
    return documents.prune_documents(
        _read_snapshot_lines(spark, data_dir, AUTHORS).drop("entity"), AUTHORS.drop
    )


PRUNE_EMPTY_SQL = f"""{sql.LINES_CTE},
member AS (
    SELECT parsed.path, line_no, item.key AS name, item.value,
        CASE WHEN name IN ('x_concepts', 'works_api_url', 'created_date') THEN 'dropped'
            WHEN item.value::varchar IN ('null', '""', '[]', '{{}}') THEN 'pruned'
            WHEN name IS NOT NULL THEN 'kept' END AS fate
    FROM parsed LEFT JOIN json_each(doc) item ON true WHERE entity = 'authors' AND doc IS NOT NULL)
SELECT path, line_no, count(*) FILTER (fate = 'dropped')::int AS n_dropped,
    count(*) FILTER (fate = 'pruned')::int AS n_pruned,
    coalesce(string_agg(name, ',' ORDER BY name) FILTER (fate = 'kept'), '') AS members,
    json_normalize(concat('{{', string_agg(to_json(name) || ':' || value) FILTER (fate = 'kept'), '}}'))::varchar
        AS document
FROM member GROUP BY path, line_no
"""


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw record's declared fields to their types and list the fields with type mismatches."""
    return parse_typed_values(_read_snapshot_lines(spark, data_dir, *ENTITIES)).select(
        "path",
        "line_no",
        "entity",
        "cited_by_count",
        "mag",
        "works_count",
        "publication_year",
        "publication_date",
        "is_retracted",
        "level",
        "updated_date",
        comma_join("misfits").alias("misfits"),
    )


CONFORM_TYPES_SQL = f"""{sql.LINES_CTE}
SELECT path, line_no, entity, {_typed_sql("cited_by_count", "int")} AS cited_by_count,
    {_typed_sql("ids.mag", "bigint")} AS mag,
    CASE WHEN entity <> 'works' THEN {_typed_sql("works_count", "int")} END AS works_count,
    CASE WHEN entity = 'works' THEN {_typed_sql("publication_year", "smallint")} END AS publication_year,
    CASE WHEN entity = 'works' THEN {_typed_sql("publication_date", "date")} END AS publication_date,
    CASE WHEN entity = 'works' THEN {_typed_sql("is_retracted", "boolean")} END AS is_retracted,
    CASE WHEN entity = 'concepts' THEN {_typed_sql("level", "smallint")} END AS level,
    CASE WHEN entity = 'concepts' THEN {_typed_sql("updated_date", "timestamp")} END AS updated_date,
    misfits
FROM screened WHERE doc IS NOT NULL
"""


def project_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project raw authors onto their fixed schema: one column per declared field, plus the source record."""
    return documents.project_declared(
        _read_snapshot_lines(spark, data_dir, AUTHORS).drop("entity"),
        AUTHORS,
        AUTHOR_COLUMNS,
    )


PROJECT_DECLARED_SQL = f"""{sql.LINES_CTE}
SELECT path, line_no, {sql.valid_id(_text_sql("id"))} AS id,
    nullif({_text_sql("display_name")}, '') AS display_name,
    {_typed_sql("works_count", "int")} AS works_count, {_typed_sql("cited_by_count", "int")} AS cited_by_count,
    {_typed_sql("ids.mag", "bigint")} AS ids_mag, {sql.short(_text_sql("ids.catalog"))} AS ids_catalog,
    {sql.short(_text_sql("last_known_institution.id"))} AS institution_id,
    {_text_sql("last_known_institution.country_code")} AS institution_country_code,
    {_text_sql("last_known_institution.catalog")} AS institution_catalog, line AS source
FROM parsed WHERE entity = 'authors' AND doc IS NOT NULL
"""


def discover_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile undeclared fields of works and institutions by JSON type to detect schema drift and type conflicts."""
    lines = _read_snapshot_lines(spark, data_dir, WORKS, INSTITUTIONS)
    return fields.discover_fields(
        lines,
        {INSTITUTIONS.name: INSTITUTIONS.declared_members},
        [WORKS.inverted_index],
    )


DISCOVER_FIELDS_SQL = f"""{sql.LINES_CTE.replace("WITH", "WITH RECURSIVE", 1)},
node AS (
    SELECT entity, parsed.path, line_no, item.key AS field, item.value, item.type
    FROM parsed, json_each(doc) item
    WHERE entity = 'works' OR (entity = 'institutions' AND item.key NOT IN
        ('id', 'display_name', 'country_code', 'type', 'works_count', 'cited_by_count', 'ids'))
    UNION ALL
    SELECT entity, node.path, line_no, if(node.type = 'ARRAY', field, field || '.' || item.key), item.value, item.type
    FROM node, json_each(node.value) item
    WHERE node.type = 'ARRAY' OR (node.type = 'OBJECT' AND field <> 'abstract_inverted_index'))
SELECT entity, field,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type LIKE '%BIGINT' THEN 'long' ELSE lower(type) END AS json_type,
    count(DISTINCT (path, line_no)) AS n_records, count(*) OVER (PARTITION BY entity, field) > 1 AS conflict
FROM node WHERE type NOT IN ('ARRAY', 'NULL') GROUP BY entity, field, json_type
"""
