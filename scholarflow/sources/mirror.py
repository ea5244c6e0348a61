"""Validate a downloaded snapshot against the source's file listing before loading it. No files are modified."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, substring_index, when

from scholarflow.entities import ENTITIES, Entity
from scholarflow.scratch import materialize
from scholarflow.sources.gzip_files import inspect_files
from scholarflow.sources.merge_lists import MERGE_FOLDER, get_merge_folders
from scholarflow.sources.snapshot import GZIP_PATH, list_gzip_files

MISSING = "missing"
UNLISTED = "unlisted"
ZERO_BYTES = "zero_bytes"
DAMAGED = "damaged"
INTACT = "intact"


def verify_mirror(
    root: str, listing_df: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return ``(path, entity, kind, status, n_lines, entity_ready, damage)`` for every data file and merge list.

    The report covers both the files under ``root`` and the paths in ``listing_df``. ``status`` is the first match among
    ``missing``, ``unlisted``, ``zero_bytes``, ``damaged`` and ``intact``. The executors fully decompress each file and
    verify its checksum. ``n_lines`` counts non-blank lines and is null if they cannot be read. An entity is ready if
    all its files are intact.
    """
    spark = listing_df.sparkSession
    folders = [
        *(f"{entity.name}/*" for entity in entities),
        *get_merge_folders(entities),
    ]
    actual_df = materialize(list_gzip_files(spark, root, folders))
    expected_df = listing_df.select("path", lit(True).alias("listed")).distinct()
    status = (
        when(isnull("size"), MISSING)
        .when(isnull("listed"), UNLISTED)
        .when(col("size") == 0, ZERO_BYTES)
        .when(col("damage").isNotNull(), DAMAGED)
        .otherwise(INTACT)
    )
    n_lines = when(col("size") == 0, 0).otherwise(col("n_lines")).alias("n_lines")
    files_df = _classify_files(
        actual_df.join(inspect_files(root, actual_df), "path").join(
            expected_df, "path", "full"
        ),
        entities,
    )
    report_df = materialize(
        files_df.select(
            "path", "entity", "kind", status.alias("status"), n_lines, "damage"
        )
    )

    not_ready = [
        name
        for (name,) in report_df.filter(col("status") != INTACT)
        .select("entity")
        .distinct()
        .collect()
    ]
    return report_df.select(
        *report_df.columns[:-1],
        (~col("entity").isin(not_ready)).alias("entity_ready"),
        "damage",
    )


def get_files_to_fetch(report_df: DataFrame) -> DataFrame:
    """Return ``(path, reason, detail)`` for the listed files that must be downloaded again."""
    failed_df = report_df.filter(col("status").isin(MISSING, ZERO_BYTES, DAMAGED))
    return failed_df.select(
        "path", col("status").alias("reason"), col("damage").alias("detail")
    )


def _classify_files(files_df: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Filter to the entities' data files and merge lists, and add ``entity`` and ``kind`` columns."""
    prefix = substring_index("path", "/", 1)
    folder = substring_index("path", "/", 2)
    is_data = prefix.isin([entity.name for entity in entities])
    is_merge_list = folder.isin(get_merge_folders(entities))
    entity = when(prefix == MERGE_FOLDER, substring_index(folder, "/", -1)).otherwise(
        prefix
    )
    matched_df = files_df.filter(
        col("path").rlike(GZIP_PATH) & (is_data | is_merge_list)
    )
    return matched_df.withColumns(
        {"entity": entity, "kind": when(is_data, "data").otherwise("merge")}
    )
