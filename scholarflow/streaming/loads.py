"""Incrementally update an entity's dataset and search index from snapshot files, revisions and merge notices."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when
from pyspark.sql.types import StructType

from scholarflow import filesystem
from scholarflow.entities import Entity
from scholarflow.ingest.lines import LoadContext
from scholarflow.ingest.loader import (
    FILE_COLUMNS,
    iter_file_batches,
    load_files,
    reconcile,
)
from scholarflow.ingest.reconciling import union_purged_ids
from scholarflow.ingest.updates import apply_updates, purge_records
from scholarflow.operators.merges import merged_id_set
from scholarflow.scratch import materialize
from scholarflow.sinks.store import Store
from scholarflow.sources import snapshot
from scholarflow.streaming.runner import read_parquet_stream, run_available_batches
from scholarflow.tasks import arrow_reaches

_ARRIVALS = "entity string, path string, size bigint, modified timestamp_ntz, met_before boolean"


def ingest_new_files(
    store: Store,
    entity: Entity,
    root: str,
    merged_ids: DataFrame,
    *,
    open_schema: bool = True,
    bytes_per_batch: int | None = None,
) -> None:
    """Load the entity's files under ``root`` that are new or whose size or modification time has changed.

    Spark's file source tracks files by path only and ignores hidden and zero-byte files. Instead, the executors list
    the mirror, and new or changed files are appended to an arrivals feed that serves as the streaming source.

    The records, audit and ledger match those of a single batch load, regardless of the order in which files arrive or
    change. A file that has zero bytes or cannot be decompressed is reported in ``unreadable_<version>`` and retried on
    every run. It does not block other files or cause them to be read twice.

    Detecting records removed from changed files requires comparing all ids. A second stream over the same feed
    reconciles them once per run, after all batches, and catches up on the next run if this one is interrupted.
    """
    spark = store.spark
    dataset = store.records(entity)
    excluded_ids_df = materialize(merged_id_set(union_purged_ids(store, merged_ids)))
    context = LoadContext(
        store,
        root,
        excluded_ids_df,
        open_schema,
        guarded=arrow_reaches(filesystem.qualify_path(spark, root)),
    )
    files_df = materialize(
        snapshot.filter_data_files(
            snapshot.list_data_files(spark, root, [entity]), [entity]
        )
    )
    feed_path = f"{dataset.folder}/_arrivals"

    def load_batch(arrivals_df: DataFrame) -> None:
        load_files(
            context, [entity], arrivals_df.select(*FILE_COLUMNS), bytes_per_batch
        )

    def reconcile_changed_files(arrivals_df: DataFrame) -> None:
        if not arrivals_df.filter("met_before").isEmpty():
            reconcile(context, [entity], files_df, bytes_per_batch)

    def process_feed(
        job: str,
        apply_batch: Callable[[DataFrame], None],
        files_per_batch: int | None = None,
    ) -> None:
        if filesystem.exists(spark, pattern := filesystem.escape_glob(feed_path)):
            stream_df = read_parquet_stream(
                spark, pattern, StructType.fromDDL(_ARRIVALS), files_per_batch
            )
            run_available_batches(stream_df, dataset, job, apply_batch)

    # Load the backlog from any interrupted run first, so those files are not enqueued again.
    process_feed("arrivals", load_batch, files_per_batch=1)
    pending_df = materialize(_find_pending_files(store, files_df))
    if not (pending_df.isEmpty() and dataset.exists()):
        for _, batch_df in iter_file_batches(pending_df, bytes_per_batch):
            batch_df.coalesce(1).write.mode("append").parquet(feed_path)
        process_feed("arrivals", load_batch, files_per_batch=1)
    process_feed("changed_files", reconcile_changed_files)


def upsert_revisions(
    store: Store,
    entity: Entity,
    updates_df: DataFrame,
    merged_ids: DataFrame,
    *,
    beat_snapshot: bool = False,
) -> None:
    """Upsert a stream of updates, excluding merged records. Stale or duplicate updates have no effect.

    With ``beat_snapshot``, an update replaces a snapshot record even if the update is older.
    """
    upsert = partial(
        apply_updates,
        store,
        entity,
        merged_ids=merged_ids,
        keep_newer=True,
        beat_snapshot=beat_snapshot,
    )
    run_available_batches(updates_df, store.records(entity), "revisions", upsert)


def delete_merged_records(store: Store, entity: Entity, notices_df: DataFrame) -> None:
    """Delete the stored records identified by a stream of ``(entity, id)`` merge notices."""
    run_available_batches(
        notices_df,
        store.records(entity),
        "merge_notices",
        partial(purge_records, store, entity),
    )


def _find_pending_files(store: Store, files_df: DataFrame) -> DataFrame:
    """Return the files that are new, have changed since they were audited, or were previously unreadable."""
    if not store.audit.exists():
        return files_df.select(*FILE_COLUMNS, lit(False).alias("met_before"))
    audit_df = store.audit.read().select(
        "path", struct("size", "modified").alias("audited")
    )
    if store.unreadable.exists():
        audit_df = audit_df.join(store.unreadable.read(), "path", "left")
        audit_df = audit_df.select(
            "path", when(isnull("reason"), col("audited")).alias("audited")
        )
    joined_df = files_df.join(
        audit_df.withColumn("met_before", lit(True)), "path", "left"
    )
    pending_df = joined_df.filter(
        ~col("audited").eqNullSafe(struct("size", "modified"))
    )
    return pending_df.select(
        *FILE_COLUMNS, col("met_before").isNotNull().alias("met_before")
    )
