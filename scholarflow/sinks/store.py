"""Output folder layout. Each snapshot version has its own datasets, so versions can coexist."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import SparkSession

from scholarflow.concurrency import run_concurrently
from scholarflow.entities import ENTITIES, Entity
from scholarflow.search.keywords import single_keywords
from scholarflow.search.live_index import LiveIndex
from scholarflow.sinks.datasets import Dataset
from scholarflow.sinks.layout import Layout
from scholarflow.sinks.ledger import Ledger
from scholarflow.sinks.retention import GRACE, CleanupResult


@dataclass(frozen=True)
class Store:
    """The datasets of one ``version``, such as ``2022_10_31``, in the output ``folder``.

    Attributes:
        searchable: Whether to build a search index when records are written. An existing index is always updated.
        rows_per_group: Records per row group, the unit that a lookup reads or skips.
        bucket_bytes: Target size of a bucket file, the unit that compaction rewrites or skips.
    """

    spark: SparkSession
    folder: str
    version: str
    searchable: bool = False
    rows_per_group: int = 10_000
    bucket_bytes: int = Layout.bucket_bytes

    def dataset(self, name: str, *key: str, layout: Layout = Layout()) -> Dataset:
        """Return the dataset ``<name>_<version>``."""
        return Dataset(self.spark, self._folder_of(name), key, layout)

    def records(self, entity: Entity) -> Dataset:
        """Return the dataset of an entity's cleaned records, keyed by short id, with its search index."""
        layout = Layout(
            in_ranges=True,
            buckets=True,
            cluster_by=entity.ranges,
            bloom_filters=partial(single_keywords, entity),
            rows_per_group=self.rows_per_group,
            bucket_bytes=self.bucket_bytes,
        )
        return Dataset(
            self.spark,
            self._folder_of(entity.name),
            ["id"],
            layout,
            LiveIndex(entity),
            self.searchable,
        )

    def fields(self, entity: Entity) -> Dataset:
        """Return the dataset of fields and JSON types observed by open-schema loads."""
        return self.dataset(f"{entity.name}_fields", "steps", "json_type")

    def sources(self, entity: Entity) -> Dataset:
        """Return the lineage dataset: the ``id`` on each valid line of each loaded file, whether stored or not."""
        return self.dataset(
            f"{entity.name}_sources", "path", "serial", layout=Layout(buckets=True)
        )

    def rejected_records(self, entity: Entity) -> Dataset:
        """Return the dataset of raw table rows that could not be loaded."""
        return self.dataset(f"{entity.name}_rejected_records", "id")

    def rejected_updates(self, entity: Entity) -> Dataset:
        """Return the dataset of updates that could not be applied."""
        return self.dataset(f"{entity.name}_rejected_updates", "update_id")

    @property
    def rejects(self) -> Dataset:
        """Snapshot lines rejected during a load, with the reason."""
        return self.dataset("rejects", "path", "line_no")

    @property
    def audit(self) -> Dataset:
        """Record outcomes for each snapshot file, as of its most recent load."""
        return self.dataset("audit", "path")

    @property
    def unreadable(self) -> Dataset:
        """Snapshot files whose last decompression attempt failed, with the reason. Created on the first failure."""
        return self.dataset("unreadable", "path")

    @property
    def purged(self) -> Dataset:
        """The ids purged by merge notices, which are also excluded from later loads."""
        return self.dataset("purged", "entity", "id")

    @property
    def ledger(self) -> Ledger:
        return Ledger(self.spark, f"{self.folder}/ledger")

    def maintain(
        self,
        keep: int,
        grace: timedelta = GRACE,
        entities: Sequence[Entity] = ENTITIES,
        sort: bool = False,
    ) -> CleanupResult:
        """Run ``Dataset.maintain`` on the given entities' records and all of their load metadata datasets."""
        factories = (
            self.records,
            self.sources,
            self.fields,
            self.rejected_records,
            self.rejected_updates,
        )
        shared_datasets = [self.rejects, self.audit, self.unreadable, self.purged]
        datasets = shared_datasets + [
            factory(entity) for entity in entities for factory in factories
        ]
        jobs = [
            partial(dataset.maintain, keep, grace, sort)
            for dataset in datasets
            if dataset.exists()
        ]
        return sum(run_concurrently(self.spark, *jobs), CleanupResult())

    def _folder_of(self, name: str) -> str:
        return f"{self.folder}/{name}_{self.version}"
