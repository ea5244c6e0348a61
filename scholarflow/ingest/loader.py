"""Load a snapshot folder into versioned datasets: read, validate, clean, deduplicate, write and audit.

Loads are resumable: an interrupted load can be rerun with the same arguments. Files are marked finished only
after their records are written, and the writes are idempotent.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from scholarflow.concurrency import run_concurrently
from scholarflow.entities import ENTITIES, Entity
from scholarflow.ingest import reconciling
from scholarflow.ingest.lines import Cleaner, LoadContext, LoadResult
from scholarflow.ingest.screening import write_rejects_and_audit
from scholarflow.operators.cleaning import clean
from scholarflow.operators.joins import union_all
from scholarflow.operators.merges import merged_id_set
from scholarflow.scratch import materialize, temporary_folder
from scholarflow.sinks.ledger import plan_load
from scholarflow.sinks.store import Store
from scholarflow.sources.merge_lists import scan_merge_lists
from scholarflow.sources.snapshot import list_data_files

# Commit progress after this many compressed bytes per core, which is a few minutes of work.
COMMIT_BYTES_PER_CORE = 128 << 20
FILES_PER_COMMIT = 20_000

FILE_COLUMNS = ("entity", "path", "size", "modified")


def load_snapshot(
    spark: SparkSession,
    root: str,
    out: str,
    version: str,
    entities: Sequence[Entity] = ENTITIES,
    **options: Any,
) -> DataFrame:
    """Run :func:`load_into` on the store for ``version`` in the folder ``out``."""
    return load_into(Store(spark, out, version), root, entities, **options)


def load_searchable(
    store: Store, root: str, entities: Sequence[Entity] = ENTITIES, **options: Any
) -> DataFrame:
    """Run :func:`load_into` and index all records in the store. Later writes keep the index up to date."""
    processed_files = load_into(
        replace(store, searchable=True), root, entities, **options
    )
    for entity in entities:
        store.records(entity).build_index()
    return processed_files


def load_into(
    store: Store,
    root: str,
    entities: Sequence[Entity] = ENTITIES,
    *,
    listing: DataFrame | None = None,
    merged_ids: DataFrame | None = None,
    open_schema: bool = True,
    cleaner: Cleaner = clean,
    bytes_per_commit: int | None = None,
    remove_missing: bool = False,
) -> DataFrame:
    """Incrementally load the files under ``root`` that the ledger has not marked finished for the store's version.

    Each entity is written to the dataset ``<entity>_<version>``. Records are deduplicated by id, keeping the greatest
    path and then the last line, even if the load spans several runs. Records that were removed from a changed file or
    have since been merged are deleted, and any duplicate that a removed record had superseded is restored.

    A file that has 0 bytes or cannot be decompressed is reported in ``unreadable_<version>`` and audited as unfinished.
    It is skipped without affecting other files and retried on the next run. Records previously loaded from it are kept.

    Args:
        listing: The source's ``(path, size, modified)`` manifest. Defaults to listing the folder.
        merged_ids: ``(entity, id)`` rows to exclude. Defaults to the snapshot's own merge lists.
        open_schema: Keep undeclared fields as typed columns.
        cleaner: Overrides the entity's cleaning rules. It must pass unknown columns through.
        bytes_per_commit: Compressed bytes per batch, which bounds the work lost to an interruption. The default
            scales with the cluster size.
        remove_missing: Also delete the records of files that are no longer listed, so that the store matches a
            full reload. Disabled by default, since a wrong ``root`` would then empty the datasets.

    Returns:
        ``(entity, path, size, modified)`` of the files that this run read or attempted to read.
    """
    spark = store.spark
    existing_entities = [
        entity for entity in entities if store.sources(entity).exists()
    ]

    def plan_files() -> DataFrame:
        files = list_data_files(spark, root, entities) if listing is None else listing
        return materialize(
            plan_load(
                files,
                reconciling.get_effective_ledger(store, entities),
                store.version,
                entities,
            )
        )

    def get_merged_ids() -> DataFrame:
        listed = (
            scan_merge_lists(spark, root, entities)
            if merged_ids is None
            else merged_ids
        )
        return materialize(merged_id_set(reconciling.union_purged_ids(store, listed)))

    plan, merged = run_concurrently(spark, plan_files, get_merged_ids)
    load = LoadContext(store, root, merged, open_schema, cleaner)
    listed, pending = (
        plan.filter(condition).select(*FILE_COLUMNS)
        for condition in ("status != 'deleted'", "to_load")
    )
    if remove_missing:
        reconciling.drop_unlisted_files(store, existing_entities, listed)
    load_files(load, entities, pending, bytes_per_commit)
    if not existing_entities:
        return pending
    return pending.union(
        reconcile(load, existing_entities, listed, bytes_per_commit)
    ).distinct()


def load_files(
    load: LoadContext,
    entities: Sequence[Entity],
    files: DataFrame,
    bytes_per_commit: int | None = None,
) -> None:
    """Load ``(entity, path, size, modified)`` files in path order, committing progress after each batch."""
    for rows, batch in iter_file_batches(files, bytes_per_commit):
        _commit_batch(load, entities, rows, batch)


def reconcile(
    load: LoadContext,
    entities: Sequence[Entity],
    listed: DataFrame,
    bytes_per_commit: int | None = None,
) -> DataFrame:
    """Delete stale records and restore missing ones so the store matches a full reload. Return the reloaded files."""
    tasks = [
        partial(reconciling.drop_stale, load.store, entity, load.merged)
        for entity in entities
    ]
    to_reload = listed.join(
        union_all(run_concurrently(load.store.spark, *tasks)), "path", "left_semi"
    ).select(*FILE_COLUMNS)
    load_files(load, entities, to_reload, bytes_per_commit)
    return to_reload


def iter_file_batches(
    files: DataFrame, max_bytes: int | None = None
) -> Iterator[tuple[list[Row], DataFrame]]:
    """Lazily yield batches of files in path order, each as ``(path, entity, size)`` rows and as a DataFrame.

    Empty input yields one empty batch, so that loading it creates empty datasets.
    """
    max_bytes = (
        max_bytes
        or COMMIT_BYTES_PER_CORE * files.sparkSession.sparkContext.defaultParallelism
    )
    remaining = files
    while True:
        page = (
            remaining.select("path", "entity", "size")
            .orderBy("path")
            .take(FILES_PER_COMMIT)
        )
        rows = page[
            : max(
                1,
                sum(
                    total <= max_bytes
                    for total in accumulate(file.size for file in page)
                ),
            )
        ]
        yield rows, files.filter(
            col("path").between(rows[0].path, rows[-1].path) if rows else lit(False)
        )
        if len(rows) == len(page) < FILES_PER_COMMIT:
            return
        remaining = files.filter(col("path") > rows[-1].path)


def _commit_batch(
    load: LoadContext, entities: Sequence[Entity], rows: Sequence[Row], files: DataFrame
) -> None:
    """Load a batch of files for all entities concurrently, then write its rejects and audit rows."""
    store = load.store
    sizes = {
        entity.name: {
            file.path: file.size for file in rows if file.entity == entity.name
        }
        for entity in entities
    }
    if to_write := [
        entity
        for entity in entities
        if sizes[entity.name] or not store.records(entity).exists()
    ]:
        with temporary_folder(store.spark, "load") as temp_dir:
            tasks = [
                partial(
                    load.write_files,
                    entity,
                    sizes[entity.name],
                    f"{temp_dir}/{entity.name}",
                )
                for entity in to_write
            ]
            results: list[LoadResult] = run_concurrently(store.spark, *tasks)
            unreadable = {
                path: reason
                for result in results
                for path, reason in result.unreadable.items()
            }
            write_rejects_and_audit(
                store, files, union_all(result.judged for result in results), unreadable
            )
