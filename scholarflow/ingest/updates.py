"""Write records that are already in DataFrames: full snapshots and incremental updates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, size, struct, to_json, when

from scholarflow.concurrency import run_concurrently
from scholarflow.entities import Entity
from scholarflow.functions.identifiers import short_id
from scholarflow.ingest.screening import BAD_TYPE, NO_ID
from scholarflow.operators.cleaning import clean
from scholarflow.operators.conform import (
    apply_types,
    find_type_mismatches,
    get_compatible_types,
)
from scholarflow.operators.joins import anti_join_batch
from scholarflow.operators.merges import exclude_merged, filter_valid_merges
from scholarflow.operators.ranking import first_per_key
from scholarflow.search.indexing import folded_column, with_folded_keys
from scholarflow.sinks.store import Store


def load_table(
    store: Store,
    entity: Entity,
    records: DataFrame,
    merged_ids: DataFrame | None = None,
) -> None:
    """Clean raw records, which must be unique by id, and overwrite the entity's dataset for this version.

    Records with a value that does not match its declared type are written to ``store.rejected_records`` instead.
    """
    if merged_ids is not None:
        records = exclude_merged(records, merged_ids, entity)
    is_valid = size(find_type_mismatches(records.schema, entity.types)) == 0
    cleaned = with_folded_keys(
        apply_types(clean(records.filter(is_valid), entity), entity.types), entity
    )
    rejects = _as_rejects(
        records.filter(~is_valid), short_id("id").alias("id"), lit(BAD_TYPE)
    )
    run_concurrently(
        store.spark,
        lambda: store.records(entity).replace(cleaned),
        lambda: store.rejected_records(entity).replace(rejects),
    )


def apply_updates(
    store: Store,
    entity: Entity,
    updates: DataFrame,
    *,
    merged_ids: DataFrame | None = None,
    keep_newer: bool = False,
    beat_snapshot: bool = False,
) -> None:
    """Clean a batch of raw updates, each with an ``update_id``, and upsert them as full records.

    Updates are deduplicated by id, keeping the greatest ``updated_date`` and then the greatest ``update_id``.
    The latest update replaces the stored record. With ``keep_newer``, it does so only if it is newer by the same
    ordering, so batch order does not matter. If ``beat_snapshot`` is also set, records that came from a snapshot
    are always replaced. Applying a batch is idempotent.

    Updates are cast to those declared types that the stored records already use. An update with a type mismatch
    or without a valid id is written to ``store.rejected_updates``.
    """
    dataset = store.records(entity)
    stored_schema = dataset.read().schema if dataset.exists() else None
    types = get_compatible_types(stored_schema, entity.types) if stored_schema else {}
    reason = when(short_id("id").isNull(), NO_ID).when(
        size(find_type_mismatches(updates.schema, types)) > 0, BAD_TYPE
    )
    rejects = _as_rejects(updates.filter(reason.isNotNull()), col("update_id"), reason)
    cleaned = apply_types(clean(updates.filter(reason.isNull()), entity), types)
    if stored_schema is None or {*map(folded_column, entity.folded_keywords)} <= {
        *stored_schema.names
    }:
        cleaned = with_folded_keys(cleaned, entity)
    latest = first_per_key(cleaned, ["id"], [revision_key(cleaned).desc()])
    if merged_ids is not None:
        latest = anti_join_batch(
            latest,
            filter_valid_merges(merged_ids).filter(col("entity") == entity.name),
            ["id"],
        )
    run_concurrently(
        store.spark,
        lambda: dataset.upsert(
            latest,
            unless=partial(_should_keep_stored, beat_snapshot) if keep_newer else None,
        ),
        lambda: store.rejected_updates(entity).upsert(
            rejects.dropDuplicates(["update_id"])
        ),
    )


def purge_records(store: Store, entity: Entity, notices: DataFrame) -> None:
    """Delete the stored records listed in ``(entity, id)`` merge notices, and exclude them from later loads."""
    purged_ids = (
        filter_valid_merges(notices)
        .filter(col("entity") == entity.name)
        .select("entity", "id")
        .distinct()
    )
    store.purged.upsert(purged_ids)
    # A merge list contains every id ever merged. Only stored ids should trigger bucket rewrites and count as changes.
    state = store.records(entity).state()
    store.records(entity).delete(state.lookup(purged_ids), based_on=state.number)


def _as_rejects(records: DataFrame, key: Column, reason: Column) -> DataFrame:
    return records.select(
        key, reason.alias("reason"), to_json(struct("*")).alias("record")
    )


def revision_key(records: DataFrame) -> Column:
    """Return the sort key for a record's versions. Snapshot records have a null ``update_id``, which sorts first."""
    update_id = records["update_id"] if "update_id" in records.columns else lit(None)
    updated_date = coalesce(records["updated_date"].cast("string"), lit(""))
    return struct(
        updated_date.alias("changed"), update_id.cast("bigint").alias("update_id")
    )


def _should_keep_stored(
    beat_snapshot: bool, stored: DataFrame, incoming: DataFrame
) -> Column:
    is_not_older = revision_key(stored) >= revision_key(incoming)
    return (
        is_not_older & revision_key(stored)["update_id"].isNotNull()
        if beat_snapshot
        else is_not_older
    )
