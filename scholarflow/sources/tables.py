"""Read a catalogue stored as Parquet: a folder with one ``<name>.parquet`` per raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scholarflow.entities import Entity
from scholarflow.functions.identifiers import shorten
from scholarflow.operators.joins import exclude_keys
from scholarflow.operators.merges import exclude_merged, find_merged_ids


class RawTables:
    """Reader for the raw tables in a folder. Entity tables are unique on the short form of ``id``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return the named table without transformations."""
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(
                f"{self.folder}/{name}.parquet"
            )
        return self._opened[name]

    def all(self, entity: Entity) -> DataFrame:
        """Return all of an entity's records, including merged ones, with ``id`` shortened."""
        return self[entity.name].withColumn("id", shorten("id"))

    def unmerged(self, entity: Entity) -> DataFrame:
        """Return the records that were not merged into another, with ``id`` shortened."""
        return self.without_merged(self.all(entity), entity)

    def unmerged_in_place(self, entity: Entity) -> DataFrame:
        """Like ``unmerged``, but scan the ids first to avoid shuffling wide columns such as abstracts."""
        records_df = self.all(entity)
        return exclude_keys(
            records_df,
            find_merged_ids(records_df, self["merged_ids"], entity),
            [records_df["id"]],
        )

    def without_merged(self, records_df: DataFrame, entity: Entity) -> DataFrame:
        """Exclude merged records. Use later in a job, once a search or projection has reduced the data size."""
        return (
            exclude_merged(records_df, self["merged_ids"], entity)
            if entity.has_merge_list
            else records_df
        )
