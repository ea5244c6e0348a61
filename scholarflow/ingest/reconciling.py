"""Keep a store consistent with a full reload when its source files are modified, deleted or restored.

``Store.sources`` tracks the ids that each file contained when it was last read. That is enough to determine
each record's expected source file, so only files containing a previously superseded duplicate need to be reloaded.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, isnull, lit, struct, when

from scholarflow.concurrency import run_concurrently
from scholarflow.entities import Entity
from scholarflow.ingest.open_schema import RESIDUAL
from scholarflow.operators.joins import join_skewed, union_all
from scholarflow.operators.merges import flag_merged
from scholarflow.operators.parsing import find_malformed_members
from scholarflow.scratch import materialize
from scholarflow.sinks.datasets import Dataset
from scholarflow.sinks.store import Store


def get_effective_ledger(store: Store, entities: Sequence[Entity]) -> DataFrame:
    """Return the ledger with a null ``size`` in stale entries, so that their files are treated as changed.

    An entry is stale if its file has since been removed or read with a different size or modification time, or if the
    source files of its entity's records are not tracked.
    """
    ledger = store.ledger.read()
    untracked = [
        entity.name
        for entity in entities
        if store.records(entity).exists() and not store.sources(entity).exists()
    ]
    is_current = ~col("entity").isin(untracked)
    if store.audit.exists():
        latest = store.audit.read().select(
            "path", struct("size", "modified").alias("latest")
        )
        ledger = ledger.join(latest, "path", "left")
        is_current &= isnull("latest") | (col("latest") == struct("size", "modified"))
    return ledger.withColumn("size", when(is_current, col("size"))).drop("latest")


def union_purged_ids(store: Store, merged_ids: DataFrame) -> DataFrame:
    """Union a merge list's ``(entity, id)`` rows with the ids purged from the store by separate merge notices."""
    merged_keys = merged_ids.select("entity", "id")
    return (
        merged_keys.unionByName(store.purged.read())
        if store.purged.exists()
        else merged_keys
    )


def drop_unlisted_files(
    store: Store, entities: Sequence[Entity], listed: DataFrame
) -> None:
    """Delete the metadata of files whose ``path`` is not listed. Their audit rows remain, with null counts and size."""

    def find_unlisted(dataset: Dataset) -> DataFrame:
        return join_skewed(dataset.read(), listed.select("path"), "path", "left_anti")

    def delete_unlisted(dataset: Dataset) -> None:
        if (
            dataset.exists()
            and not (unlisted := find_unlisted(dataset).select(*dataset.key)).isEmpty()
        ):
            dataset.delete(unlisted)

    if (
        store.audit.exists()
        and not (
            unlisted := find_unlisted(store.audit).filter(col("size").isNotNull())
        ).isEmpty()
    ):
        store.audit.upsert(
            unlisted.select("path", "entity", lit(False).alias("finished"))
        )
    metadata_datasets = [store.rejects, store.unreadable, *map(store.sources, entities)]
    run_concurrently(
        store.spark,
        *[partial(delete_unlisted, dataset) for dataset in metadata_datasets],
    )


def drop_stale(store: Store, entity: Entity, merged: DataFrame) -> DataFrame:
    """Delete the records that a full reload would not store, and return the source ``path`` of each missing record.

    Records written by an update have no source file, and are deleted only if their id has been merged.
    """
    dataset = store.records(entity)
    records = dataset.read()
    source_path = (
        col("_path") if "_path" in records.columns else lit(None).cast("string")
    )
    stored = records.select(
        "id", source_path.alias("stored_path"), lit(True).alias("is_stored")
    )
    expected = (
        store.sources(entity).read().groupBy("id").agg(F.max("path").alias("path"))
    )
    compared = flag_merged(
        expected.join(stored, "id", "full").withColumn("entity", lit(entity.name)),
        merged,
    )

    is_stored = col("is_stored").isNotNull()
    is_merged = col("is_merged")
    from_wrong_file = col("stored_path").isNotNull() & ~col("stored_path").eqNullSafe(
        col("path")
    )
    is_stale = (is_stored & is_merged) | from_wrong_file
    is_missing = col("path").isNotNull() & ~is_merged & (is_stale | ~is_stored)
    differences = compared.select(
        "id", "path", is_stale.alias("stale"), is_missing.alias("missing")
    )
    differences = materialize(differences.filter("stale OR missing"))
    if not differences.filter("stale").isEmpty():
        dataset.delete(differences.filter("stale"))
    return differences.filter("missing").select("path")


def get_file_statuses(store: Store, entities: Sequence[Entity]) -> DataFrame:
    """Return ``(path, status, n_stored)`` for every processed file, where ``n_stored`` counts its stored records.

    The status is ``unreadable``, ``rejects`` if any line was rejected, or ``finished`` otherwise.
    """
    existing_files = store.audit.read().filter(col("size").isNotNull())
    statuses = existing_files.select(
        "path", when(col("finished"), "finished").otherwise("rejects").alias("status")
    )
    if store.unreadable.exists():
        unreadable = store.unreadable.read().select(
            "path", lit("unreadable").alias("status")
        )
        statuses = statuses.join(unreadable, "path", "left_anti").union(unreadable)
    source_paths = union_all(
        store.records(entity).read().select(col("_path").alias("path"))
        for entity in entities
    )
    counts = source_paths.groupBy("path").agg(count("*").alias("n_stored"))
    return statuses.join(counts, "path", "left").fillna(0, ["n_stored"])


def find_shape_mismatches(store: Store, entity: Entity) -> DataFrame:
    """Return ``(id, path, field, value)`` for fields of loaded records whose structure did not match the schema.

    These fields are stored as null; ``value`` is the field's source JSON.
    """
    records = store.records(entity).read().filter(col(RESIDUAL).isNotNull())
    return records.select(
        "id",
        col("_path").alias("path"),
        inline(find_malformed_members(col(RESIDUAL), entity.schema)),
    )
