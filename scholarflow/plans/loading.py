"""Jobs that plan loads and write, update, audit and export versioned datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from scholarflow.analytics import extracts
from scholarflow.entities import AUTHORS, ENTITIES, WORKS
from scholarflow.functions.arrays import length
from scholarflow.ingest import history, screening
from scholarflow.ingest.updates import apply_updates, load_table
from scholarflow.operators.cleaning import clean
from scholarflow.operators.joins import union_all
from scholarflow.operators.merges import flag_merged, merged_id_set
from scholarflow.plans import SAMPLE_DOI_RESOLVER, sql
from scholarflow.plans.cleaning import AUTHOR_RECORDS_SQL
from scholarflow.scratch import materialize, new_scratch_path
from scholarflow.sinks import exports
from scholarflow.sinks.ledger import plan_load
from scholarflow.sinks.store import Store
from scholarflow.sources.snapshot import filter_data_files
from scholarflow.sources.tables import RawTables

VERSION = "2022_10_31"
PREVIOUS_VERSION = "2022_10_12"


def _classify_lines(tables: RawTables) -> DataFrame:
    validated_df = screening.validate_lines(filter_data_files(tables["snapshot_lines"]))
    line_if_invalid = when(col("fault").isNotNull(), col("line"))
    projected_df = validated_df.select(
        "entity", "path", "line_no", "id", "fault", line_if_invalid.alias("line")
    )
    return flag_merged(projected_df, merged_id_set(tables["merged_ids"]))


def skip_loaded_files(
    spark: SparkSession, data_dir: str, version: str = VERSION
) -> DataFrame:
    """Classify snapshot files as new, changed, finished or deleted using only the file listing and load ledger."""
    tables = RawTables(spark, data_dir)
    return plan_load(tables["snapshot_files"], tables["load_ledger"], version)


SKIP_LOADED_FILES_SQL = f"""
WITH listed AS (SELECT * FROM snapshot_files WHERE {sql.IS_DATA_FILE}),
marked AS (
    SELECT * FROM load_ledger
    WHERE {sql.IS_DATA_FILE} AND version = '2022_10_31' AND entity = split_part(path, '/', 1)),
judged AS (
    SELECT *, CASE
        WHEN EXISTS (FROM marked m WHERE m.path = f.path AND m.size = f.size AND m.modified = f.modified)
            THEN 'finished'
        WHEN path IN (SELECT path FROM marked) THEN 'changed' ELSE 'new' END AS status
    FROM listed f
    UNION SELECT path, NULL, NULL, 'deleted' FROM marked WHERE path NOT IN (SELECT path FROM listed))
SELECT path, split_part(path, '/', 1) AS entity, status, size, modified, status IN ('new', 'changed') AS to_load
FROM judged
"""


def quarantine_rejects(
    spark: SparkSession, data_dir: str, out: str | None = None, version: str = VERSION
) -> DataFrame:
    """Quarantine rejected lines with their source file, raw text and rejection reason for repair and replay."""
    tables = RawTables(spark, data_dir)
    store = Store(spark, out or new_scratch_path(spark, "store"), version)
    store.rejects.replace(screening.find_rejects(_classify_lines(tables)))
    return store.rejects.read()


QUARANTINE_REJECTS_SQL = f"""{sql.LINES_CTE}
SELECT path, line_no, entity, outcome AS reason, line AS record
FROM judged WHERE outcome NOT IN ('merged', 'loaded')
"""


def audit_load(
    spark: SparkSession, data_dir: str, out: str | None = None, version: str = VERSION
) -> DataFrame:
    """Count each file's records by outcome, write the rejects, and mark files without rejects as finished."""
    tables = RawTables(spark, data_dir)
    store = Store(spark, out or new_scratch_path(spark, "store"), version)
    files = filter_data_files(tables["snapshot_files"])
    screening.write_rejects_and_audit(
        store, files, materialize(_classify_lines(tables))
    )
    return store.audit.read().drop("size", "modified")


AUDIT_LOAD_SQL = f"""{sql.LINES_CTE}
SELECT path, split_part(path, '/', 1) AS entity, count(outcome) AS n_records,
    count(*) FILTER (outcome = 'malformed') AS n_malformed, count(*) FILTER (outcome = 'no_id') AS n_no_id,
    count(*) FILTER (outcome = 'merged') AS n_merged, count(*) FILTER (outcome = 'bad_type') AS n_bad_type,
    count(*) FILTER (outcome = 'loaded') AS n_loaded, n_malformed + n_no_id + n_bad_type = 0 AS finished
FROM snapshot_files LEFT JOIN judged USING (path) WHERE {sql.IS_DATA_FILE} GROUP BY path
"""


def write_versioned(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    version: str = VERSION,
    previous_version: str = PREVIOUS_VERSION,
) -> DataFrame:
    """Load two author snapshots into separate versioned datasets and read both back."""
    tables = RawTables(spark, data_dir)
    out = out or new_scratch_path(spark, "store")
    previous_store = Store(spark, out, previous_version)
    current_store = Store(spark, out, version)
    load_table(previous_store, AUTHORS, tables["authors_previous"])
    load_table(current_store, AUTHORS, tables["authors"], tables["merged_ids"])
    return union_all(
        dataset.read().select(
            lit(dataset.name).alias("dataset"),
            "id",
            "orcid",
            "display_name",
            "works_count",
            "cited_by_count",
        )
        for dataset in (previous_store.records(AUTHORS), current_store.records(AUTHORS))
    )


WRITE_VERSIONED_SQL = sql.union(
    f"""SELECT '{dataset}' AS dataset, {sql.short("id")} AS id, {sql.valid_id("orcid")} AS orcid,
        nullif(display_name, '') AS display_name, works_count, cited_by_count
    FROM {records} WHERE {sql.IS_MAG_VALID}"""
    for dataset, records in (
        ("authors_2022_10_12", "authors_previous"),
        ("authors_2022_10_31", sql.unmerged("authors")),
    )
)


def upsert_by_id(
    spark: SparkSession, data_dir: str, out: str | None = None, version: str = VERSION
) -> DataFrame:
    """Write the cleaned works, upsert the updates, and label each record as kept, replaced or inserted."""
    tables = RawTables(spark, data_dir)
    store = Store(spark, out or new_scratch_path(spark, "store"), version)
    works = store.records(WORKS)
    works.replace(clean(tables["works"], WORKS))
    existing_ids = works.read().select("id", lit(True).alias("was_stored"))
    apply_updates(store, WORKS, tables["work_updates"])

    action = (
        when(col("update_id").isNull(), "kept")
        .when(col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    return (
        works.read()
        .join(existing_ids, "id", "left")
        .select(
            "id",
            action.alias("action"),
            "update_id",
            "display_name",
            "type",
            "updated_date",
            "cited_by_count",
            "is_retracted",
            length("referenced_works").alias("n_references"),
        )
    )


UPSERT_BY_ID_SQL = f"""
WITH stored AS (SELECT * REPLACE ({sql.short("id")} AS id) FROM works),
version AS (
    SELECT * FROM stored UNION ALL BY NAME SELECT * REPLACE ({sql.short("id")} AS id) FROM work_updates)
SELECT id,
    CASE WHEN update_id IS NULL THEN 'kept' WHEN id IN (SELECT id FROM stored) THEN 'replaced'
        ELSE 'inserted' END AS action,
    update_id, nullif(display_name, '') AS display_name, nullif(type, '') AS type,
    nullif(updated_date, '') AS updated_date, cited_by_count, is_retracted,
    coalesce(len(referenced_works), 0)::int AS n_references
FROM version WHERE id <> ''
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY update_id IS NULL, coalesce(updated_date, '') DESC, update_id DESC) = 1
"""


def export_documents(
    spark: SparkSession, data_dir: str, out: str | None = None, version: str = VERSION
) -> DataFrame:
    """Export the cleaned, unmerged authors as files for bulk indexing, and read the export back."""
    authors = clean(RawTables(spark, data_dir).unmerged(AUTHORS), AUTHORS)
    path = exports.export_documents(
        authors, out or new_scratch_path(spark, "export"), f"{AUTHORS.name}_{version}"
    )
    return exports.read_export(spark, path)


EXPORT_DOCUMENTS_SQL = f"""
WITH tagged AS (
    SELECT *, 'authors_2022_10_31' AS _index, id AS _id FROM ({AUTHOR_RECORDS_SQL})
    WHERE NOT {sql.is_merged("id", "'authors'")})
SELECT _index AS index_name, _id AS doc_id, array_to_string(list_sort(json_keys(document)), ',') AS members,
    document::varchar AS document
FROM (SELECT *, json_strip_nulls(to_json(tagged)) AS document FROM tagged)
"""


def work_revision_history(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    version: str = VERSION,
    doi_resolver: str = SAMPLE_DOI_RESOLVER,
) -> DataFrame:
    """Write the SCD Type 2 history of works and return each revision with its validity interval."""
    tables = RawTables(spark, data_dir)
    store = Store(spark, out or new_scratch_path(spark, "store"), version)
    works_entity = WORKS.for_source(doi_resolver)
    revisions = history.get_or_create_history(store, works_entity, tables["works"])
    history.add_revisions(revisions, works_entity, tables["work_updates"])
    return revisions.read().select(
        "id",
        "revision",
        "update_id",
        "valid_from",
        "valid_to",
        "display_name",
        "cited_by_count",
        "is_retracted",
    )


WORK_REVISION_HISTORY_SQL = f"""
WITH delivered AS (
    SELECT DISTINCT {sql.valid_id("id")} AS id, update_id, received_at AS valid_from, display_name, cited_by_count,
        is_retracted, (coalesce(updated_date, ''), update_id) AS merit
    FROM work_updates),
version AS (
    SELECT * FROM delivered WHERE id IS NOT NULL QUALIFY merit = max(merit) OVER (PARTITION BY id ORDER BY valid_from)
    UNION ALL BY NAME SELECT {sql.short("id")} AS id, display_name, cited_by_count, is_retracted FROM works)
SELECT id, (row_number() OVER by_time)::int AS revision, update_id, valid_from,
    lead(valid_from) OVER by_time AS valid_to, nullif(display_name, '') AS display_name, cited_by_count, is_retracted
FROM version WINDOW by_time AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
"""


def extract_subcatalogue(
    spark: SparkSession,
    data_dir: str,
    concept_id: str = "C1",
    out: str | None = None,
    version: str = VERSION,
    doi_resolver: str = SAMPLE_DOI_RESOLVER,
) -> DataFrame:
    """Write a concept's works, the works they cite and all linked records, and return each record's role."""
    tables = RawTables(spark, data_dir)
    store = Store(spark, out or new_scratch_path(spark, "store"), version)
    catalogue = {entity.name: tables.unmerged(entity) for entity in ENTITIES}
    entities = [entity.for_source(doi_resolver) for entity in ENTITIES]
    extracts.write_extract(
        store, catalogue, extracts.select_subject(catalogue, concept_id), entities
    )
    cols = [
        "id",
        col("_role").alias("role"),
        "display_name",
        col("_n_core_works").alias("n_core_works"),
    ]
    return union_all(
        store.records(item).read().select(lit(item.name).alias("entity"), *cols)
        for item in entities
    )


_LINKS_SQL = sql.union(
    f"SELECT id AS work_id, '{entity}' AS entity, unnest({ids}) AS target FROM work"
    for entity, ids in (
        ("works", sql.id_list("referenced_works")),
        ("authors", sql.id_list("authorships", ".author.id")),
        ("institutions", sql.id_list(sql.INSTITUTION_LINKS, ".id")),
        ("venues", sql.id_list("[host_venue]", ".id")),
        ("venues", sql.id_list("alternate_host_venues", ".id")),
        ("concepts", sql.id_list("concepts", ".id")),
    )
)
_RECORDS_SQL = sql.union(
    f"SELECT '{name}' AS entity, id, display_name FROM {sql.unmerged(name)}"
    for name in sql.ENTITY_NAMES
)
EXTRACT_SUBCATALOGUE_SQL = f"""{sql.WORKS_CTE.replace("WITH", "WITH RECURSIVE", 1)},
link AS (SELECT DISTINCT * FROM ({_LINKS_SQL})),
core AS (SELECT DISTINCT id FROM tag WHERE concept = 'C1'),
named AS (SELECT entity, target AS id, count(*) AS n FROM link WHERE work_id IN (FROM core) GROUP BY ALL),
direct AS (SELECT DISTINCT entity, target AS id FROM link WHERE work_id IN (FROM core)
    OR entity <> 'works' AND work_id IN (SELECT id FROM named WHERE entity = 'works')),
above(id) AS (
    SELECT id FROM direct WHERE entity = 'concepts'
    UNION SELECT unnest({sql.id_list("ancestors", ".id")}) FROM concept JOIN above USING (id)),
needed AS (SELECT DISTINCT * FROM (
    FROM direct UNION ALL SELECT 'works', id FROM core UNION ALL SELECT 'concepts', id FROM above
    UNION ALL SELECT 'institutions', {sql.short("last_known_institution.id")} FROM {sql.unmerged("authors")}
        WHERE id IN (SELECT id FROM direct WHERE entity = 'authors')))
SELECT entity, id,
    CASE WHEN entity <> 'works' THEN 'linked' WHEN id IN (FROM core) THEN 'core' ELSE 'cited' END AS role,
    nullif(display_name, '') AS display_name, coalesce(n, 0) AS n_core_works
FROM needed JOIN ({_RECORDS_SQL}) USING (entity, id) LEFT JOIN named USING (entity, id)
"""
