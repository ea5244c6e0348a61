"""Keyed Parquet tables with support for overwrites, upserts, deletes and time travel.

Data files are immutable. A write adds new folders and takes effect once its manifest is committed to the log::

    works_2022_10_31/_log/00000003/manifest.json
    works_2022_10_31/00000001-base-5e0c.../       full snapshot, one key range per file
    works_2022_10_31/00000002-upserts-91af.../    inserted or updated rows
    works_2022_10_31/00000003-deletes-07b2.../    tombstones for deleted keys

Write cost scales with the batch size, not the table size. Writes are atomic, and if two run concurrently, one raises
``ConcurrentWrite``. Index updates are part of the same commit as the rows they cover.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack, suppress
from dataclasses import replace
from datetime import timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit
from pyspark.sql.types import StructType

from scholarflow import filesystem
from scholarflow.operators.joins import join_skewed, union_all, anti_join_batch
from scholarflow.operators.nested import are_types_compatible, merge_types
from scholarflow.scratch import temporary_folder, materialize_parquet
from scholarflow.sinks import compaction, retention
from scholarflow.sinks.evolution import any_field_not_null, find_retyped_paths
from scholarflow.sinks.layout import Layout
from scholarflow.sinks.manifests import (
    BASE,
    BUCKETS,
    CHANGES,
    DELETES,
    EXCHANGES,
    INSERTS,
    UPSERTS,
    ConcurrentWrite,
    ExpiredStateError,
    CommitLog,
)
from scholarflow.sinks.retention import GRACE, CleanupResult
from scholarflow.sinks.states import (
    PendingCommit,
    DatasetState,
    get_latest_change_per_key,
)

# Once a type change affects this fraction of rows, a full rewrite is cheaper than upserting and compacting them.
FULL_REWRITE_RETYPED_RATIO = 0.5


class Index(Protocol):
    """Index tables derived from a dataset's rows and committed atomically with them."""

    def follow(
        self,
        pending: PendingCommit,
        added_df: DataFrame | None,
        stale_keys_df: DataFrame | None,
    ) -> None:
        """Invalidate the index entries for ``stale_keys_df`` and index the rows in ``added_df``."""

    def tidy(self, pending: PendingCommit, sort: bool) -> None:
        """Compact any index data that has become expensive to read. With ``sort``, also merge each table."""


class Dataset:
    """A versioned table in ``folder`` with primary key ``key``. Key columns must not be null.

    Once built, the ``index`` is updated on every write. With ``always_indexed``, the next write builds it if missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = ("id",),
        layout: Layout = Layout(),
        index: Index | None = None,
        always_indexed: bool = False,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.key = list(key)
        self.layout = layout
        self._index = index
        self._always_indexed = always_indexed

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]

    def exists(self) -> bool:
        return self.last_write() > 0

    def last_write(self) -> int:
        """Return the current version, which is the number of writes so far, including no-op writes."""
        return self._latest().number

    def kept_states(self) -> range:
        manifest = self._latest().manifest
        return range(manifest.oldest, manifest.newest + 1)

    def state(self, version: int | None = None) -> DatasetState:
        """Return a snapshot of the rows and index at ``version``, defaulting to the latest.

        Raises:
            ExpiredStateError: If the version is no longer retained.
        """
        latest = self._latest()
        if not latest.number:
            raise FileNotFoundError(f"no finished write in {self.folder}")
        if version is None:
            return latest
        if not 1 <= version <= latest.number:
            raise LookupError(
                f"{self.name} has no state {version}; its last write is {latest.number}"
            )
        if version < latest.manifest.oldest:
            raise ExpiredStateError(
                f"state {version} of {self.name} has expired; the oldest is {latest.manifest.oldest}"
            )
        return replace(latest, number=version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the rows at ``version``, defaulting to the latest. Later writes do not affect the returned DataFrame."""
        return self.state(version).rows()

    def changes(self, since: int, until: int | None = None) -> DataFrame:
        """Return the change feed from version ``since`` to ``until``, with the latest change for each key written.

        Each row has its version in ``_write`` and either the new values or, if ``_deleted``, only the key. Version 0 is
        the empty table. The read is incremental unless the table was overwritten between the two versions.
        """

        def add_change_metadata(
            df: DataFrame, version: int, deleted: bool = False
        ) -> DataFrame:
            return df.withColumns({"_deleted": lit(deleted), "_write": lit(version)})

        end_state = self.state(until)
        if not since:
            return add_change_metadata(end_state.rows(), end_state.number)
        if (start_state := self.state(since)).number > end_state.number:
            raise ValueError(f"state {since} comes after state {end_state.number}")
        if any(
            since < version <= end_state.number
            for version in end_state.manifest.replaced
        ):
            deleted_keys_df = (
                start_state.rows()
                .select(*self.key)
                .join(end_state.rows(), self.key, "left_anti")
            )
            tombstones_df = add_change_metadata(
                deleted_keys_df, end_state.number, deleted=True
            )
            return add_change_metadata(end_state.rows(), end_state.number).unionByName(
                tombstones_df, allowMissingColumns=True
            )
        new_parts = [
            part
            for part in end_state.manifest.parts
            if since < part.since <= end_state.number
        ]
        change_dfs = [
            end_state.scan_changes([part for part in new_parts if part.kind in CHANGES])
        ]
        for version in sorted(
            {part.since for part in new_parts if part.kind == INSERTS}
        ):
            change_dfs.append(
                add_change_metadata(
                    end_state.scan(
                        replace(end_state, number=version).new_parts(INSERTS)
                    ),
                    version,
                )
            )
        return get_latest_change_per_key(union_all(change_dfs), self.key)

    def replace(self, df: DataFrame, *, based_on: int | None = None) -> None:
        """Overwrite the dataset with ``df``, which must be unique on the key.

        ``based_on`` is the version that ``df`` was derived from. The write fails if it is no longer the latest.
        """
        prev_state = self._latest(based_on)
        with ExitStack() as stack:
            if self.layout.in_ranges:
                # Materialize first: range partitioning samples the input, which would otherwise be computed twice.
                temp_folder = stack.enter_context(
                    temporary_folder(self.spark, "unsorted")
                )
                df = materialize_parquet(df, f"{temp_folder}/rows")
                n_bytes = filesystem.size_in_bytes(self.spark, temp_folder)
                df = self.layout.sorted_into_buckets(df, self.key, n_bytes, df.count())
            self._write(prev_state, df, BASE)

    def insert(self, df: DataFrame, *, based_on: int | None = None) -> None:
        """Append rows whose keys are new as of version ``based_on``, avoiding a merge. Create the dataset if needed."""
        prev_state = self._latest(based_on)
        if prev_state.parts(DELETES, EXCHANGES):
            # Write as an upsert so that a reinserted key takes precedence over its tombstone.
            self._write(prev_state, df.withColumn("_deleted", lit(False)), UPSERTS)
        else:
            self._write(prev_state, df, INSERTS if prev_state.number else BASE)

    def upsert(
        self,
        df: DataFrame,
        *,
        unless: Callable[[DataFrame, DataFrame], Column] | None = None,
        replacing: DataFrame | None = None,
        based_on: int | None = None,
    ) -> None:
        """Upsert ``df``, which must be unique on the key, replacing entire rows. Create the dataset if needed.

        Args:
            unless: Takes the existing and incoming DataFrames and returns the condition for keeping an existing row.
            replacing: Existing rows that match a row of this DataFrame on all its columns are deleted in the same
                commit, unless their keys are also in ``df``.
            based_on: Expected latest version, for optimistic concurrency control.
        """
        prev_state = self._latest(based_on)
        if not prev_state.number:
            self.replace(df, based_on=0)
            return
        self._schema_after(prev_state, df)
        if unless:
            existing_df = prev_state.near(df)
            df = anti_join_batch(df, existing_df, self.key, unless(existing_df, df))
        changes_df = df.withColumn("_deleted", lit(False))
        if replacing is not None:
            stale_df = join_skewed(
                prev_state.rows(), replacing, replacing.columns, "left_semi"
            )
            changes_df = changes_df.unionByName(
                self._deletions(stale_df), allowMissingColumns=True
            )
        self._write(prev_state, changes_df, UPSERTS if replacing is None else EXCHANGES)

    def delete(self, keys_df: DataFrame, *, based_on: int | None = None) -> None:
        """Delete the rows with the given keys. Unknown and duplicate keys are ignored."""
        self._write(
            self._latest(based_on or self.state().number),
            self._deletions(keys_df).distinct(),
            DELETES,
        )

    def retype(
        self,
        convert: Callable[[DataFrame], DataFrame],
        *,
        also: Column | None = None,
        based_on: int | None = None,
    ) -> None:
        """Change field types at any nesting depth in one commit. Only rows with a value in those fields need rewriting.

        Args:
            convert: Casts a DataFrame to the new types. Must preserve nulls.
            also: Predicate matching any additional rows that ``convert`` changes.
            based_on: Expected latest version, for optimistic concurrency control.
        """
        prev_state = self._latest(based_on or self.state().number)
        existing_df = prev_state.rows()
        converted_df = convert(existing_df)
        has_value = any_field_not_null(
            prev_state.schema,
            find_retyped_paths(prev_state.schema, converted_df.schema),
        )
        needs_rewrite = has_value if also is None else has_value | also
        n_rows, n_affected = existing_df.agg(
            count("*"), count_if(needs_rewrite)
        ).first()
        if n_affected >= FULL_REWRITE_RETYPED_RATIO * n_rows:
            self.replace(converted_df, based_on=prev_state.number)
        else:
            changes_df = convert(existing_df.filter(needs_rewrite)).withColumn(
                "_deleted", lit(False)
            )
            self._write(prev_state, changes_df, UPSERTS, converted_df.schema)

    def restore(self, version: int) -> None:
        """Roll back to a retained version. The rollback is a new write, so it can itself be undone.

        Only keys written after that version are rewritten and reindexed, unless the table has since been overwritten
        or a field's type has changed.
        """
        latest, target = self.state(), self.state(version)
        if any(
            v > version for v in latest.manifest.replaced
        ) or not are_types_compatible(target.schema, latest.schema):
            self.replace(target.rows(), based_on=latest.number)
            return
        changed_keys_df = self.changes(version, latest.number).select(*self.key)
        restored_df = target.lookup(changed_keys_df).withColumn("_deleted", lit(False))
        self._write(
            latest,
            restored_df.unionByName(
                self._deletions(changed_keys_df), allowMissingColumns=True
            ),
            EXCHANGES,
        )

    def build_index(self) -> None:
        """Index the current rows if they are not indexed yet. Does not create a new version."""
        if self._index and not (state := self.state()).is_indexed:
            pending = PendingCommit(state, self.layout)
            self._start_index(pending)
            pending.commit()

    def compact(self, through: int | None = None, sort: bool = False) -> None:
        """Merge changes up to version ``through`` (default: latest) into their buckets. No version's content changes.

        Inserts are written without a shuffle, so their buckets have overlapping key ranges. With ``sort``, these are
        reclustered into disjoint ranges, so that a single-key lookup or update touches only one bucket. The index is
        then merged as well, without reading any dataset rows.
        """
        self._tidy(self.state(through), fold=True, sort=sort and self.layout.in_ranges)

    def expire(self, keep: int, grace: timedelta = GRACE) -> CleanupResult:
        """Expire all but the latest ``keep`` versions and vacuum files that no retained version references.

        A file is retained for ``grace`` after a reader could last have opened it, so removal may need a later call.
        Only files written by this run are deleted; the others are returned for their owner to remove.
        """
        latest = self.state()
        if (oldest := self._oldest_to_keep(latest, keep)) > latest.manifest.oldest:
            PendingCommit(
                replace(latest, manifest=latest.manifest.without_states_before(oldest)),
                self.layout,
            ).commit()
        return retention.vacuum(self.spark, self.folder, grace)

    def maintain(
        self, keep: int, grace: timedelta = GRACE, sort: bool = False
    ) -> CleanupResult:
        """Compact up to the oldest retained version, so retained versions share buckets, then expire older ones."""
        self.compact(self._oldest_to_keep(self.state(), keep), sort)
        return self.expire(keep, grace)

    def _latest(self, expected_version: int | None = None) -> DatasetState:
        manifest = CommitLog(self.spark, self.folder).latest()
        if expected_version not in (None, manifest.newest):
            raise ConcurrentWrite(
                f"{self.name} went from state {expected_version} to {manifest.newest} meanwhile"
            )
        return DatasetState(
            self.spark, self.folder, tuple(self.key), manifest, manifest.newest
        )

    def _write(
        self,
        prev_state: DatasetState,
        df: DataFrame,
        kind: str,
        schema: StructType | None = None,
    ) -> None:
        version = prev_state.number + 1
        schemas = prev_state.manifest.schemas
        schema = schema or (
            df.schema
            if kind == BASE
            else self._schema_after(prev_state, df.drop("_deleted"))
        )
        if not schemas or schema.json() != schemas[-1][1]:
            schemas = (*schemas, (version, schema.json()))
        pending = PendingCommit(replace(prev_state, number=version), self.layout)
        pending.amend(newest=version, schemas=schemas)

        if kind == BASE:
            pending.supersede(prev_state.parts())
            pending.amend(replaced=(*prev_state.manifest.replaced, version))
        if kind in CHANGES:
            changes = pending.add_rows(df.withColumn("_write", lit(version)), kind)
            pending.touch(
                [
                    bucket
                    for bucket in prev_state.parts(*BUCKETS)
                    if bucket.touched is None
                ],
                changes,
            )
        else:
            pending.add_rows(df, kind)
        self._update_index(pending, prev_state)
        pending.commit()

        # The write is already committed. On a conflict, leave compaction to the other writer.
        with suppress(ConcurrentWrite):
            self._tidy(pending.state, fold=compaction.should_compact(pending.state))

    def _update_index(self, pending: PendingCommit, prev_state: DatasetState) -> None:
        if self._index and prev_state.is_indexed:
            self._index.follow(
                pending, pending.state.added(), pending.state.displaced()
            )
        elif self._index and self._always_indexed:
            self._start_index(pending)
        elif prev_state.is_indexed:
            # This writer cannot update the index, so drop it to prevent stale search results.
            pending.supersede(
                [
                    part
                    for part in pending.state.parts()
                    if part.kind not in (*BUCKETS, *CHANGES)
                ]
            )
            pending.amend(indexed_since=None)

    def _start_index(self, pending: PendingCommit) -> None:
        self._index.follow(pending, pending.state.rows(), None)
        pending.amend(indexed_since=pending.state.number)

    def _tidy(self, state: DatasetState, fold: bool, sort: bool = False) -> None:
        if state.number < state.manifest.rewritten:
            return
        pending = PendingCommit(state, self.layout)
        if fold:
            compaction.compact_changes(
                pending,
                along=compaction.find_overlapping_buckets(state) if sort else (),
            )
        compaction.compact_small_files(pending)
        if sort:
            compaction.recluster_overlapping_buckets(pending)
        if self._index and state.is_indexed:
            self._index.tidy(pending, sort)
        if pending.state.manifest.parts != state.manifest.parts:
            pending.commit()

    def _schema_after(self, prev_state: DatasetState, df: DataFrame) -> StructType:
        """Return the merged schema. Allow new fields, but reject type changes that would make the dataset unreadable."""
        for field in df.schema:
            if field.name in prev_state.schema.names and not are_types_compatible(
                field.dataType, prev_state.schema[field.name].dataType
            ):
                raise TypeError(
                    f"column {field.name} has another type in {self.folder}"
                )
        return merge_types(prev_state.schema, df.schema)

    def _deletions(self, keys_df: DataFrame) -> DataFrame:
        return keys_df.select(*self.key, lit(True).alias("_deleted"))

    @staticmethod
    def _oldest_to_keep(latest: DatasetState, keep: int) -> int:
        if keep < 1:
            raise ValueError("at least the current state has to be kept")
        return max(latest.number - keep + 1, latest.manifest.oldest)


def overwrite_dataset(
    df: DataFrame, folder: str, key: Sequence[str], in_ranges: bool = False
) -> DataFrame:
    """Overwrite the dataset in ``folder`` with ``df`` and return the rows read back from storage."""
    dataset = Dataset(df.sparkSession, folder, key, Layout(in_ranges=in_ranges))
    dataset.replace(df)
    return dataset.read()
