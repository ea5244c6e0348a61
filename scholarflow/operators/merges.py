"""Find, flag and exclude records that were merged into others upstream, listed as ``(entity, id)`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from scholarflow.entities import MERGEABLE_ENTITIES, Entity
from scholarflow.functions.identifiers import shorten
from scholarflow.operators.joins import join_skewed, exclude_keys
from scholarflow.scratch import materialize


def merged_id_set(merged_ids: DataFrame) -> DataFrame:
    """Return the distinct ``(entity, id)`` pairs of merged records, with short ids.

    Rows without a valid id and rows for entities that have no merge list are ignored.
    """
    return filter_valid_merges(merged_ids).select("entity", "id").distinct()


def filter_valid_merges(merged_ids: DataFrame) -> DataFrame:
    """Return the rows that identify a merged record, with ``id`` shortened. Duplicates are kept."""
    mergeable_df = merged_ids.filter(col("entity").isin(*MERGEABLE_ENTITIES))
    return mergeable_df.withColumn("id", shorten("id")).filter(col("id") != "")


def get_entity_merged_ids(merged_ids: DataFrame, entity: Entity) -> DataFrame:
    """Return the distinct short ids of an entity's merged records."""
    return merged_id_set(merged_ids.filter(col("entity") == entity.name)).select("id")


def exclude_merged(
    records_df: DataFrame,
    merged_ids: DataFrame,
    entity: Entity,
    *,
    normalize_keys: bool = True,
) -> DataFrame:
    """Drop records whose ``id`` is in the merge list. Intended for records that are unique on ``id``.

    Merge lists mostly contain short ids while records contain URLs, so both are shortened for the join
    unless ``normalize_keys`` is false. Merge lists grow with the catalogue, so no broadcast is forced.
    """
    if not entity.has_merge_list:
        return records_df
    join_key = shorten("id") if normalize_keys else col("id")
    return exclude_keys(
        records_df,
        merged_ids.filter(col("entity") == entity.name).select(join_key).distinct(),
        [join_key],
    )


def find_merged_ids(
    records_df: DataFrame, merged_ids: DataFrame, entity: Entity
) -> DataFrame:
    """Materialize the distinct short ids of the merged records in ``records_df``, reading only the id column.

    A merge list contains every id ever retired, but few of them remain in a snapshot. This subset can therefore be
    broadcast even when the full list is far too large, so excluding it does not shuffle the records.
    """
    ids_df = records_df.select(shorten("id").alias("id"))
    return materialize(
        get_entity_merged_ids(merged_ids, entity).join(ids_df, "id", "left_semi")
    )


def flag_merged(df: DataFrame, merged_df: DataFrame) -> DataFrame:
    """Add ``is_merged`` to ``(entity, id)`` rows, given a :func:`merged_id_set`. The rows may contain duplicates."""
    flags_df = merged_df.withColumn("is_merged", lit(True))
    return join_skewed(df, flags_df, ["entity", "id"], "left").fillna(
        {"is_merged": False}
    )
