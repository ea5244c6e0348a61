"""Track the snapshot files that were loaded with no rejected records, so that a load can resume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, substring_index, when

from scholarflow import filesystem
from scholarflow.entities import ENTITIES, Entity
from scholarflow.operators.columns import create_empty_df
from scholarflow.operators.joins import join_skewed
from scholarflow.sources.snapshot import filter_data_files

LEDGER_COLUMNS = ("entity", "version", "path", "size", "modified")
LEDGER_SCHEMA = (
    "entity string, version string, path string, size bigint, modified timestamp_ntz"
)


class Ledger:
    """An append-only Parquet table of loaded files. Each entry is valid on its own, so a partial append is safe."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self) -> DataFrame:
        pattern = filesystem.escape_glob(self.folder)
        if not filesystem.exists(self.spark, pattern):
            return create_empty_df(self.spark, LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(pattern)

    def mark_finished(self, files_df: DataFrame) -> None:
        """Record files whose records have been committed. Files already in the ledger are skipped."""
        files_df.select(*LEDGER_COLUMNS).subtract(self.read()).write.mode(
            "append"
        ).parquet(self.folder)


def plan_load(
    listing_df: DataFrame,
    ledger_df: DataFrame,
    version: str,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Compare a ``(path, size, modified)`` listing with the ledger, without opening any file.

    Returns ``(path, entity, status, size, modified, to_load)`` for every data file on either side. A file
    is ``finished`` if the ledger has it for this version with the same size and modification time, ``changed``
    if either differs, ``new`` if it has no ledger entry and ``deleted`` if it is no longer listed.
    """
    files_df = filter_data_files(listing_df, entities).select(
        "path", "size", "modified"
    )
    is_current_load = (col("version") == version) & (
        col("entity") == substring_index("path", "/", 1)
    )
    entries_df = filter_data_files(ledger_df.filter(is_current_load), entities).select(
        *files_df.columns
    )
    ledger_status_df = (
        join_skewed(
            entries_df,
            files_df.withColumn("matches", lit(True)),
            files_df.columns,
            "left",
        )
        .groupBy("path")
        .agg((count("matches") > 0).alias("unchanged"))
    )
    status = (
        when(col("listed").isNull(), "deleted")
        .when(col("unchanged").isNull(), "new")
        .when(col("unchanged"), "finished")
        .otherwise("changed")
    )
    return (
        files_df.withColumn("listed", lit(True))
        .join(ledger_status_df, "path", "full")
        .select(
            "path",
            substring_index("path", "/", 1).alias("entity"),
            status.alias("status"),
            "size",
            "modified",
            status.isin("new", "changed").alias("to_load"),
        )
    )
