"""Jobs that apply a sequence of writes to a store, then search, paginate, export or maintain it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, from_json, lit

from scholarflow.entities import WORKS
from scholarflow.ingest.updates import apply_updates, purge_records
from scholarflow.operators.cleaning import clean
from scholarflow.operators.joins import union_all
from scholarflow.plans import SAMPLE_DOI_RESOLVER, sql
from scholarflow.plans.loading import VERSION
from scholarflow.scratch import new_scratch_path
from scholarflow.search.cursors import Cursor, SortKey
from scholarflow.search.filters import filter_range
from scholarflow.search.related import find_related_records
from scholarflow.search.stored import Search
from scholarflow.sinks import exports
from scholarflow.sinks.store import Store
from scholarflow.sources.tables import RawTables

_DELIVERY_CUTS = ("2022-11-11", "2022-11-21")
_UNMERGED_SQL = f"NOT {sql.is_merged('id', repr(WORKS.name))}"


def _stored_sql(batch_expr: str = "1", last_batch: int = 1) -> str:
    """Build SQL for the works as of ``last_batch``. ``batch_expr`` computes each update's 1-based batch number."""
    return f"""(
    SELECT * FROM (
        SELECT * REPLACE ({sql.short("id")} AS id, nullif(display_name, '') AS display_name)
        FROM (SELECT *, 0 AS batch FROM works UNION ALL BY NAME SELECT *, {batch_expr} AS batch FROM work_updates))
    WHERE id <> '' AND batch <= {last_batch}
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY batch DESC, coalesce(updated_date, '') DESC, update_id DESC) = 1)"""


def search_after_writes(
    spark: SparkSession,
    data_dir: str,
    query: str = "velora tanmir oskél",
    out: str | None = None,
    doi_resolver: str = SAMPLE_DOI_RESOLVER,
) -> DataFrame:
    """Load, update and purge a searchable store, and return all ranked hits for the query after each stage."""
    tables = RawTables(spark, data_dir)
    entity = WORKS.for_source(doi_resolver)
    store = Store(
        spark, out or new_scratch_path(spark, "store"), VERSION, searchable=True
    )
    writes_by_stage = {
        "loaded": lambda: store.records(entity).replace(clean(tables["works"], entity)),
        "updated": lambda: apply_updates(store, entity, tables["work_updates"]),
        "purged": lambda: purge_records(store, entity, tables["merged_ids"]),
    }
    stage_dfs = []
    for stage, write in writes_by_stage.items():
        write()
        hits_df = Search.of(store, entity).ranked(query, columns=["display_name"])
        stage_dfs.append(hits_df.select(lit(stage).alias("stage"), "*"))
    return union_all(stage_dfs)


SEARCH_AFTER_WRITES_SQL = f"""
WITH stored AS (
    SELECT 'loaded' AS stage, * FROM {_stored_sql(last_batch=0)}
    UNION ALL SELECT 'updated', * FROM {_stored_sql()}
    UNION ALL SELECT 'purged', * FROM {_stored_sql()} WHERE {_UNMERGED_SQL}),
word AS (
    SELECT stage, id, unnest({sql.tokens(f"concat_ws(' ', display_name, {sql.abstract()})")}) AS token FROM stored),
text AS (
    SELECT stage, id, count(*) AS length, count(*) OVER all_texts AS n, avg(count(*)) OVER all_texts AS mean
    FROM word GROUP BY stage, id WINDOW all_texts AS (PARTITION BY stage)),
term AS (
    SELECT stage, id, count(*) AS tf, count(*) OVER (PARTITION BY stage, token) AS df
    FROM word WHERE token IN ('velora', 'tanmir', 'oskél') GROUP BY stage, id, token),
scored AS (
    SELECT stage, id,
        sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length / mean))) AS score
    FROM term JOIN text USING (stage, id) GROUP BY stage, id)
SELECT stage, id, row_number() OVER (PARTITION BY stage ORDER BY round(score, 6) DESC, id) AS position, score,
    display_name
FROM scored JOIN stored USING (stage, id)
"""


def search_after_compaction(
    spark: SparkSession,
    data_dir: str,
    query: str = "velora tanmir oskél",
    out: str | None = None,
    doi_resolver: str = SAMPLE_DOI_RESOLVER,
) -> DataFrame:
    """Load, update and purge a searchable store, compact its index into one sorted run, and rank all query hits.

    After compaction, the search opens only the files covering its tokens and scans no stale rows. This job is the
    store's only reader, so older runs are deleted without a grace period.
    """
    tables = RawTables(spark, data_dir)
    entity = WORKS.for_source(doi_resolver)
    store = Store(
        spark, out or new_scratch_path(spark, "store"), VERSION, searchable=True
    )
    store.records(entity).replace(clean(tables["works"], entity))
    apply_updates(store, entity, tables["work_updates"])
    purge_records(store, entity, tables["merged_ids"])
    store.maintain(keep=1, grace=timedelta(0), entities=[entity], sort=True)
    return Search.of(store, entity).ranked(query, columns=["display_name"])


SEARCH_AFTER_COMPACTION_SQL = (
    f"SELECT * EXCLUDE (stage) FROM ({SEARCH_AFTER_WRITES_SQL}) WHERE stage = 'purged'"
)


def lookup_work_links(
    spark: SparkSession,
    data_dir: str,
    years: tuple[int, int] = (2015, 2020),
    min_citations: int = 20,
    n_seeds: int = 10,
    out: str | None = None,
    doi_resolver: str = SAMPLE_DOI_RESOLVER,
) -> DataFrame:
    """Store the unmerged works, select the most cited in a year range as seeds, and return all related works.

    ``years`` is start-inclusive and end-exclusive. The load is skipped if ``out`` already contains the works dataset.
    """
    store = Store(
        spark, out or new_scratch_path(spark, "store"), VERSION, searchable=True
    )
    if not store.records(WORKS).exists():
        unmerged_df = RawTables(spark, data_dir).unmerged_in_place(WORKS)
        store.records(WORKS).replace(clean(unmerged_df, WORKS.for_source(doi_resolver)))
    search = Search.of(store, WORKS)
    period_search = search.range("publication_year", at_least=years[0], below=years[1])
    top_cited_df = period_search.range(
        "cited_by_count", at_least=min_citations
    ).page_after(None, n_seeds)
    seeds_df = search.term_in("id", top_cited_df.select("id")).hits
    return find_related_records(
        search,
        seeds_df,
        columns=["doi", "display_name", "publication_year", "cited_by_count"],
    )


LOOKUP_WORK_LINKS_SQL = f"""{sql.WORKS_CTE},
stored AS (
    SELECT id, nullif(replace(doi, '{SAMPLE_DOI_RESOLVER}', ''), '') AS doi, nullif(display_name, '') AS display_name,
        publication_year, cited_by_count, {sql.valid_id("host_venue.id")} AS venue
    FROM work),
seed AS (
    SELECT * FROM stored WHERE publication_year BETWEEN 2015 AND 2019 AND cited_by_count >= 20
    ORDER BY cited_by_count DESC, id LIMIT 10),
link AS (
    SELECT id AS seed_id, 'self' AS relation, id FROM seed
    UNION SELECT seed.id, 'same_doi', hit.id FROM seed JOIN stored hit USING (doi)
    UNION SELECT seed.id, 'same_venue_year', hit.id FROM seed JOIN stored hit USING (venue, publication_year)
    UNION SELECT seed.id, 'same_author', hit.id
        FROM seed JOIN wrote own ON own.id = seed.id JOIN wrote hit ON hit.author = own.author
    UNION SELECT id, 'reference', target FROM seed JOIN listed USING (id)
    UNION SELECT seed.id, 'citer', listed.id FROM seed JOIN listed ON target = seed.id)
SELECT seed_id, relation, id, doi, display_name, publication_year, cited_by_count FROM link JOIN stored USING (id)
"""


def compact_store(
    spark: SparkSession,
    data_dir: str,
    keep: int = 3,
    cuts: Sequence[str] = _DELIVERY_CUTS,
    out: str | None = None,
    doi_resolver: str = SAMPLE_DOI_RESOLVER,
) -> DataFrame:
    """Load the works, apply updates in batches, purge, run store maintenance, and read every retained snapshot.

    Batches are split at midnight on each date in ``cuts``. As the store's only reader, this job needs no grace period.
    """
    tables = RawTables(spark, data_dir)
    entity = WORKS.for_source(doi_resolver)
    store = Store(spark, out or new_scratch_path(spark, "store"), VERSION)
    dataset = store.records(entity)
    dataset.replace(clean(tables["works"], entity))
    for start, end in pairwise([None, *cuts, None]):
        apply_updates(
            store,
            entity,
            filter_range(
                tables["work_updates"], "received_at", at_least=start, below=end
            ),
        )
    purge_records(store, entity, tables["merged_ids"])
    store.maintain(keep, grace=timedelta(0), entities=[entity])

    columns = ["id", "update_id", "display_name", "cited_by_count"]
    null_update_id = {"update_id": lit(None).cast("bigint")}
    snapshots = {state: dataset.read(state) for state in dataset.kept_states()}
    return union_all(
        df.withColumns({} if "update_id" in df.columns else null_update_id).select(
            lit(state).alias("state"), *columns
        )
        for state, df in snapshots.items()
    )


_PERIOD_SQL = " + ".join(
    ["1", *(f"(received_at >= '{cutoff}')::int" for cutoff in _DELIVERY_CUTS)]
)
COMPACT_STORE_SQL = sql.union(
    f"""SELECT {state} AS state, id, update_id, display_name, cited_by_count
    FROM {_stored_sql(_PERIOD_SQL, last_batch)} WHERE {predicate}"""
    for state, last_batch, predicate in (
        (3, 2, "true"),
        (4, 3, "true"),
        (5, 3, _UNMERGED_SQL),
    )
)


def undo_late_writes(
    spark: SparkSession,
    data_dir: str,
    cut: str = _DELIVERY_CUTS[0],
    out: str | None = None,
    doi_resolver: str = SAMPLE_DOI_RESOLVER,
) -> DataFrame:
    """Update and purge the stored works, then roll back the purge and all updates received on or after date ``cut``.

    Returns the works after the rollback, each with a ``restored`` flag. Only restored works are rewritten.
    """
    tables = RawTables(spark, data_dir)
    entity = WORKS.for_source(doi_resolver)
    store = Store(spark, out or new_scratch_path(spark, "store"), VERSION)
    dataset = store.records(entity)
    dataset.replace(clean(tables["works"], entity))
    apply_updates(
        store, entity, filter_range(tables["work_updates"], "received_at", below=cut)
    )
    restore_point = dataset.last_write()
    apply_updates(
        store, entity, filter_range(tables["work_updates"], "received_at", at_least=cut)
    )
    purge_records(store, entity, tables["merged_ids"])

    dataset.restore(restore_point)
    rewritten_df = dataset.changes(since=dataset.last_write() - 1).select(
        "id", "_write"
    )
    is_restored = col("_write").isNotNull().alias("restored")
    return (
        dataset.read()
        .join(rewritten_df, "id", "left")
        .select("id", "update_id", "display_name", is_restored)
    )


UNDO_LATE_WRITES_SQL = f"""
SELECT id, update_id, display_name, NOT ({_UNMERGED_SQL}) OR id IN (
    SELECT {sql.short("late.id")} FROM work_updates late WHERE late.id IS NOT NULL AND {_PERIOD_SQL} > 1) AS restored
FROM {_stored_sql(_PERIOD_SQL)}
"""


def search_stored_works(
    spark: SparkSession,
    data_dir: str,
    phrase: str = "velora tanmir",
    prefix: str = "osk",
    out: str | None = None,
    doi_resolver: str = SAMPLE_DOI_RESOLVER,
) -> DataFrame:
    """Load and update a searchable store, then run the searches that benefit from its sort order and index.

    Returns all hits for a phrase query, a prefix query, and range queries on year, citation count and both.
    """
    tables = RawTables(spark, data_dir)
    entity = WORKS.for_source(doi_resolver)
    store = Store(
        spark, out or new_scratch_path(spark, "store"), VERSION, searchable=True
    )
    store.records(entity).replace(clean(tables["works"], entity))
    apply_updates(store, entity, tables["work_updates"])

    base_search = Search.of(store, entity)
    nineties_search = base_search.range("publication_year", at_least=1990, below=2000)
    searches = {
        "phrase": base_search.phrase(phrase),
        "prefix": base_search.prefix(prefix),
        "years": nineties_search,
        "citations": base_search.range("cited_by_count", above=100),
        "years_and_citations": nineties_search.range(
            "cited_by_count", at_least=5, at_most=100
        ),
    }
    columns = ["id", "display_name", "publication_year", "cited_by_count"]
    return union_all(
        search.hits.select(lit(name).alias("search"), *columns)
        for name, search in searches.items()
    )


_STORED_SEARCHES_SQL = {
    "phrase": "contains(words, ' velora tanmir ')",
    "prefix": "contains(words, ' osk')",
    "years": "publication_year BETWEEN 1990 AND 1999",
    "citations": "cited_by_count > 100",
    "years_and_citations": "publication_year BETWEEN 1990 AND 1999 AND cited_by_count BETWEEN 5 AND 100",
}
SEARCH_STORED_WORKS_SQL = f"""
WITH stored AS (
    SELECT *, concat(' ', array_to_string({sql.tokens("display_name")}, ' '), ' | ',
        array_to_string({sql.tokens(sql.abstract())}, ' '), ' ') AS words
    FROM {_stored_sql()})
""" + sql.union(
    f"SELECT '{name}' AS search, id, display_name, publication_year, cited_by_count FROM stored WHERE {predicate}"
    for name, predicate in _STORED_SEARCHES_SQL.items()
)


def export_work_changes(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    doi_resolver: str = SAMPLE_DOI_RESOLVER,
) -> DataFrame:
    """Update and purge the stored works, export only the changes needed to sync a search server, and read them back."""
    tables = RawTables(spark, data_dir)
    entity = WORKS.for_source(doi_resolver)
    store = Store(spark, out or new_scratch_path(spark, "store"), VERSION)
    dataset = store.records(entity)
    dataset.replace(clean(tables["works"], entity))
    initial_write = dataset.last_write()
    apply_updates(store, entity, tables["work_updates"])
    purge_records(store, entity, tables["merged_ids"])

    folder = exports.export_changes(
        dataset, f"{store.folder}/exports", since=initial_write
    )
    fields = from_json(
        "document", "_op_type string, update_id bigint, display_name string"
    )
    return exports.read_export(spark, folder).select(
        col("doc_id").alias("id"),
        coalesce(fields["_op_type"], lit("index")).alias("action"),
        fields["update_id"].alias("update_id"),
        fields["display_name"].alias("display_name"),
    )


EXPORT_WORK_CHANGES_SQL = f"""
SELECT id, 'index' AS action, update_id, display_name FROM {_stored_sql()} WHERE batch = 1 AND {_UNMERGED_SQL}
UNION ALL SELECT id, 'delete', NULL, NULL FROM {_stored_sql()} WHERE NOT ({_UNMERGED_SQL})
"""


def page_after_cursor(
    spark: SparkSession,
    data_dir: str,
    size: int = 1_000,
    out: str | None = None,
    doi_resolver: str = SAMPLE_DOI_RESOLVER,
) -> DataFrame:
    """Fetch two pages of works sorted by citation count and year, applying updates between the fetches.

    The second page starts immediately after the last hit of the first, even if the updates reorder other works.
    """
    tables = RawTables(spark, data_dir)
    entity = WORKS.for_source(doi_resolver)
    store = Store(spark, out or new_scratch_path(spark, "store"), VERSION)
    columns = ["cited_by_count", "publication_year"]
    order = [SortKey(name, descending=True) for name in columns]
    store.records(entity).replace(clean(tables["works"], entity))
    first_page_df = Search.of(store, entity).page_after(None, size, columns, order)
    last_hit = first_page_df.orderBy(desc("position")).first()
    apply_updates(store, entity, tables["work_updates"])
    second_page_df = Search.of(store, entity).page_after(
        last_hit and Cursor.after(last_hit), size, columns, order
    )
    return first_page_df.union(second_page_df).select("position", "id", *columns)


_PLACE_SQL = """(cited_by_count IS NULL, -coalesce(cited_by_count, 0)::bigint,
    publication_year IS NULL, -coalesce(publication_year, 0)::bigint, id)"""
PAGE_AFTER_CURSOR_SQL = f"""
WITH first AS (SELECT *, {_PLACE_SQL} AS place FROM {_stored_sql(last_batch=0)} ORDER BY place LIMIT 1000),
second AS (
    SELECT *, {_PLACE_SQL} AS place FROM {_stored_sql()}
    WHERE coalesce(place > (SELECT max(place) FROM first), true) ORDER BY place LIMIT 1000)
SELECT row_number() OVER (ORDER BY place) AS position, id, cited_by_count, publication_year
FROM (FROM first UNION ALL FROM second)
"""
