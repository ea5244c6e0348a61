"""Dataset manifests and the commit log that stores them.

A commit is one small JSON file, ``_log/<number>/manifest.json``, that lists the Parquet files of all retained
states. Files not listed in a manifest are ignored, so an interrupted write has no effect.
"""

from __future__ import annotations

import json
import time
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import SparkSession

from scholarflow import filesystem

# Buckets hold the base data: rows from a full overwrite, rows with new keys, or rows rewritten by compaction.
BASE, INSERTS, COMPACTED = BUCKETS = ("base", "inserts", "compacted")
# Changes hold upserted rows, deleted keys, or both.
UPSERTS, DELETES, EXCHANGES = CHANGES = ("upserts", "deletes", "exchanges")

_ENTRY_NAME = "{:08d}"
_FILE_NAME = "manifest.json"


class ConcurrentWrite(RuntimeError):
    """Another writer committed first. This write had no effect and is safe to retry."""


class ExpiredStateError(LookupError):
    """The requested state is no longer retained."""


@dataclass(frozen=True)
class Part:
    """A Parquet file or folder that belongs to the states from ``since`` (inclusive) to ``until`` (exclusive).

    Attributes:
        kind: One of ``BUCKETS`` or ``CHANGES``, or a table of the dataset's index.
        path: Relative to the dataset's folder.
        keys: The min and max of a bucket's first key column or an index file's key, if known.
        touched: The earliest uncompacted write that changed a key in that range.
        counts: The part's contribution to a state's totals.
    """

    kind: str
    path: str
    n_bytes: int
    since: int
    until: int | None = None
    keys: tuple[str, str] | None = None
    touched: int | None = None
    counts: Mapping[str, int] = field(default_factory=dict)

    @property
    def folder(self) -> str:
        return self.path.partition("/")[0]

    def belongs_to(self, state_number: int) -> bool:
        return self.since <= state_number and (
            self.until is None or state_number < self.until
        )

    def may_hold(self, sorted_keys: Sequence) -> bool:
        """Return whether the part's first key column may contain any of ``sorted_keys``."""
        if not self.keys or (sorted_keys and not isinstance(sorted_keys[0], str)):
            return True
        return bisect_left(sorted_keys, self.keys[0]) < bisect_right(
            sorted_keys, self.keys[1]
        )

    def is_touched_in(self, state_number: int) -> bool:
        return self.touched is not None and self.touched <= state_number


@dataclass(frozen=True)
class Manifest:
    """Dataset metadata as of a commit. State n is the content after the n-th write; maintenance commits add no state.

    Attributes:
        oldest, newest: The inclusive range of readable states.
        replaced: The writes that were full overwrites.
        rewritten: The latest state whose files were rewritten. Earlier states can no longer be compacted.
        indexed_since: The first indexed state, if the latest state is indexed.
        schemas: ``(first state, schema as JSON)`` in ascending order.
    """

    commit: int = 0
    committed_at: float = 0.0
    oldest: int = 1
    newest: int = 0
    replaced: tuple[int, ...] = ()
    rewritten: int = 0
    indexed_since: int | None = None
    schemas: tuple[tuple[int, str], ...] = ()
    parts: tuple[Part, ...] = ()

    def schema_of(self, state_number: int) -> str:
        return self.schemas[self._schema_index(state_number)][1]

    def without_states_before(self, oldest: int) -> Manifest:
        """Return a copy without the states before ``oldest``, keeping schemas that retained parts were written with."""
        retained_parts = tuple(
            part for part in self.parts if part.until is None or part.until > oldest
        )
        first_schema_index = self._schema_index(
            min([oldest, *(part.since for part in retained_parts)])
        )
        return replace(
            self,
            oldest=oldest,
            schemas=self.schemas[first_schema_index:],
            parts=retained_parts,
        )

    def _schema_index(self, state_number: int) -> int:
        return max(
            bisect_right(self.schemas, state_number, key=lambda entry: entry[0]) - 1, 0
        )


class CommitLog:
    """The commits of the dataset in ``folder``, numbered from 1 without gaps."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = f"{folder}/_log"

    def latest(self) -> Manifest:
        """Return the latest manifest, or an empty one if there are no commits."""
        last_commit = filesystem.find_last_sequence_number(
            self._spark, self._folder, _ENTRY_NAME.format
        )
        return self._read(last_commit) if last_commit else Manifest()

    def current_within(self, period: timedelta) -> Iterator[Manifest]:
        """Yield the manifests that a reader may have opened in the last ``period``, latest first."""
        manifest = self.latest()
        cutoff = time.time() - period.total_seconds()
        yield manifest
        while manifest.commit > 1 and manifest.committed_at > cutoff:
            yield (manifest := self._read(manifest.commit - 1))

    def append(self, manifest: Manifest) -> None:
        """Atomically write the manifest to the log under its commit number.

        Raises:
            ConcurrentWrite: If another writer has already used that commit number.
        """
        fields = {
            **vars(manifest),
            "committed_at": time.time(),
            "parts": list(map(vars, manifest.parts)),
        }
        if not filesystem.try_create_directory(
            self._spark,
            self._entry(manifest.commit),
            _FILE_NAME,
            json.dumps(fields).encode(),
        ):
            raise ConcurrentWrite(
                f"another writer made commit {manifest.commit} in {self._folder}"
            )

    def _read(self, commit: int) -> Manifest:
        fields = json.loads(
            filesystem.read_bytes(self._spark, f"{self._entry(commit)}/{_FILE_NAME}")
        )
        parts = tuple(
            Part(**{**part, "keys": part["keys"] and tuple(part["keys"])})
            for part in fields["parts"]
        )
        tuple_fields = {
            "replaced": tuple(fields["replaced"]),
            "schemas": tuple(map(tuple, fields["schemas"])),
            "parts": parts,
        }
        return Manifest(**fields | tuple_fields)

    def _entry(self, commit: int) -> str:
        return f"{self._folder}/{_ENTRY_NAME.format(commit)}"
