"""DataFrame access to a single dataset state, and staging for the next commit."""

from __future__ import annotations

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from scholarflow import filesystem
from scholarflow.operators.columns import create_empty_df
from scholarflow.operators.joins import collect_values_if_small, union_all, exclude_keys
from scholarflow.operators.ranking import first_per_key
from scholarflow.sinks import evolution, retention
from scholarflow.sinks.layout import Layout, mark_affected_buckets, build_bucket_parts
from scholarflow.sinks.manifests import (
    BASE,
    BUCKETS,
    CHANGES,
    EXCHANGES,
    INSERTS,
    UPSERTS,
    CommitLog,
    Manifest,
    Part,
)

# Maximum number of small writes a table can accumulate before they are compacted.
MAX_SMALL_WRITES = 16

_CHANGE_MARKS = [
    StructField("_deleted", BooleanType()),
    StructField("_write", IntegerType()),
]


@dataclass(frozen=True)
class DatasetState:
    """An immutable view of a dataset as of write ``number``, isolated from later writes."""

    spark: SparkSession
    folder: str
    key: tuple[str, ...]
    manifest: Manifest
    number: int

    @cached_property
    def schema(self) -> StructType:
        return _parse_schema(self.manifest.schema_of(self.number))

    @property
    def is_indexed(self) -> bool:
        return (
            self.manifest.indexed_since is not None
            and self.manifest.indexed_since <= self.number
        )

    def parts(self, *kinds: str) -> list[Part]:
        """Return the parts active in this state, optionally filtered by kind."""
        active_parts = (
            part for part in self.manifest.parts if part.belongs_to(self.number)
        )
        return [part for part in active_parts if not kinds or part.kind in kinds]

    def new_parts(self, *kinds: str) -> list[Part]:
        """Return the parts of the given kinds added by this state's write, even if since compacted."""
        return [
            part
            for part in self.manifest.parts
            if part.since == self.number and part.kind in kinds
        ]

    def total(self, name: str) -> int:
        return sum(part.counts.get(name, 0) for part in self.parts())

    def scan(
        self, parts: Sequence[Part], schema: StructType | None = None
    ) -> DataFrame:
        """Read ``parts``, using this state's schema by default. Fields whose type has since changed are null."""
        schema = schema or self.schema
        if not parts:
            return create_empty_df(self.spark, schema)
        write_schemas = [self.manifest.schema_of(part.since) for part in parts]
        retyped = {
            text: evolution.find_retyped_paths(_parse_schema(text), schema)
            for text in set(write_schemas)
        }
        groups = defaultdict(list)
        for part, schema_json in zip(parts, write_schemas):
            groups[retyped[schema_json]].append(self._location(part))
        return union_all(
            evolution.read_parquet(self.spark, files, schema, fields)
            for fields, files in groups.items()
        )

    def scan_index(self, parts: Sequence[Part], schema: str) -> DataFrame:
        """Read the given parts of a single index table."""
        if not parts:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(self._location, parts))

    def scan_changes(self, parts: Sequence[Part]) -> DataFrame:
        """Read change parts, including the ``_deleted`` flag and ``_write`` sequence number."""
        return self.scan(parts, StructType([*self.schema, *_CHANGE_MARKS]))

    def rows(self, keys: Iterable | None = None) -> DataFrame:
        """Return all rows, or those whose first key column is in ``keys``, pruning buckets by key range."""
        if keys is None:
            return self.with_changes(self.parts(*BUCKETS))
        keys = sorted(keys)
        buckets = [bucket for bucket in self.parts(*BUCKETS) if bucket.may_hold(keys)]
        return self.with_changes(buckets).filter(col(self.key[0]).isin(keys))

    def near(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the rows matching the key columns in ``keys``, pre-filtered if the key set is small."""
        return self.rows(collect_values_if_small(keys.select(self.key[0])))

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return only the rows matching ``keys``."""
        return self.near(keys).join(keys, list(self.key), "left_semi")

    def with_changes(self, buckets: Sequence[Part]) -> DataFrame:
        """Read ``buckets`` with all pending changes applied (merge-on-read). Only affected buckets are joined."""
        if not (changes := self.parts(*CHANGES)):
            return self.scan(buckets)
        changes_df = self.scan_changes(changes)
        affected_df = self.scan(
            [bucket for bucket in buckets if bucket.is_touched_in(self.number)]
        )
        unaffected_df = self.scan(
            [bucket for bucket in buckets if not bucket.is_touched_in(self.number)]
        )
        retained_df = exclude_keys(
            affected_df, changes_df.select(*self.key), [col(name) for name in self.key]
        )
        if len(changes) > 1:
            changes_df = get_latest_change_per_key(changes_df, self.key)
        return union_all([unaffected_df, retained_df, _get_upserted_rows(changes_df)])

    def added(self) -> DataFrame | None:
        """Return the rows stored by this state's write, or None if it stored none."""
        if changes := self.new_parts(UPSERTS, EXCHANGES):
            return _get_upserted_rows(self.scan_changes(changes))
        return (
            self.scan(buckets) if (buckets := self.new_parts(BASE, INSERTS)) else None
        )

    def displaced(self) -> DataFrame | None:
        """Return the keys upserted or deleted by this state's write, or None for other write types."""
        return (
            self.scan_changes(changes).select(*self.key)
            if (changes := self.new_parts(*CHANGES))
            else None
        )

    def _location(self, part: Part) -> str:
        return filesystem.escape_glob(f"{self.folder}/{part.path}")


def get_latest_change_per_key(changes_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest change for each key. Within a write, an upsert takes precedence over a delete."""
    return first_per_key(changes_df, key, [desc("_write"), "_deleted"])


def find_small_write_parts(parts: Sequence[Part], layout: Layout) -> list[Part]:
    """Return the parts of writes smaller than a bucket, if there are more than ``MAX_SMALL_WRITES`` such writes."""
    folder_sizes: Counter[str] = Counter()
    for part in parts:
        folder_sizes[part.folder] += part.n_bytes
    small_folders = {
        folder
        for folder, n_bytes in folder_sizes.items()
        if n_bytes < layout.bucket_bytes
    }
    return (
        [part for part in parts if part.folder in small_folders]
        if len(small_folders) > MAX_SMALL_WRITES
        else []
    )


class PendingCommit:
    """A staged commit. ``state`` reflects the staged changes, which other readers cannot see until committed."""

    def __init__(self, state: DatasetState, layout: Layout):
        self.layout = layout
        self.state = state
        self.amend(commit=state.manifest.commit + 1)

    def amend(self, **fields: object) -> None:
        self.state = replace(
            self.state, manifest=replace(self.state.manifest, **fields)
        )

    def put(self, parts: Iterable[Part]) -> None:
        """Add parts to the manifest, replacing any with the same path."""
        self.amend(
            parts=tuple(
                {
                    part.path: part for part in (*self.state.manifest.parts, *parts)
                }.values()
            )
        )

    def supersede(self, parts: Sequence[Part]) -> None:
        """Mark parts as superseded from this state onward. They remain visible to earlier states."""
        if parts:
            self.put(replace(part, until=self.state.number) for part in parts)
            self.amend(rewritten=self.state.number)

    def write(self, df: DataFrame, kind: str, options: Mapping[str, object]) -> Part:
        """Write ``df`` as is to a new Parquet folder. Thread-safe."""
        state = self.state
        name = f"{state.manifest.commit:08d}-{kind}-{uuid.uuid4().hex[:12]}"
        folder = f"{state.folder}/{name}"
        retention.register_owned_folder(state.spark, folder)
        df.write.options(**options).parquet(folder)
        return Part(
            kind,
            name,
            filesystem.size_in_bytes(state.spark, folder),
            since=state.number,
        )

    def add_rows(self, df: DataFrame, kind: str) -> list[Part]:
        """Write buckets or changes in the dataset's layout, without a shuffle, and add them to the manifest."""
        layout, key = self.layout, self.state.key
        sorted_df = df.sortWithinPartitions(*layout.order_within_files(df, key))
        parts = [self.write(sorted_df, kind, layout.parquet_options(df.schema))]
        if layout.buckets and kind in BUCKETS:
            parts = build_bucket_parts(parts[0], self.state.scan(parts), key)
        self.put(parts)
        return parts

    def touch(self, buckets: Sequence[Part], changes: Sequence[Part]) -> None:
        """Mark each bucket with the earliest write in ``changes`` that may affect it."""
        first_write = min((part.since for part in changes), default=None)
        self.put(replace(bucket, touched=first_write) for bucket in buckets)
        if changes and (range_buckets := [bucket for bucket in buckets if bucket.keys]):
            self.put(
                mark_affected_buckets(
                    range_buckets, self.state.scan_changes(changes), self.state.key
                )
            )

    def commit(self) -> None:
        CommitLog(self.state.spark, self.state.folder).append(self.state.manifest)


def _parse_schema(schema: str) -> StructType:
    return StructType.fromJson(json.loads(schema))


def _get_upserted_rows(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter(~col("_deleted")).drop("_deleted", "_write")
