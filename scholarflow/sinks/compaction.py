"""Merge pending changes into the affected buckets without rewriting the others."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql.types import StructType

from scholarflow.sinks.layout import source_file_path
from scholarflow.sinks.manifests import BUCKETS, CHANGES, COMPACTED, Part
from scholarflow.sinks.states import PendingCommit, DatasetState, find_small_write_parts

# Estimated cost of opening a change folder, expressed in bytes read.
FOLDER_BYTES = 4 << 20
MIN_BYTES_TO_COMPACT = 64 << 20


def should_compact(state: DatasetState) -> bool:
    """Return whether pending changes exceed both ``MIN_BYTES_TO_COMPACT`` and half the size of the touched buckets.

    This limits write amplification: each row is rewritten only a few times.
    """
    pending_bytes = sum(part.n_bytes + FOLDER_BYTES for part in state.parts(*CHANGES))
    touched_bytes = sum(
        part.n_bytes
        for part in state.parts(*BUCKETS)
        if part.is_touched_in(state.number)
    )
    return pending_bytes > max(touched_bytes / 2, MIN_BYTES_TO_COMPACT)


def compact_changes(draft: PendingCommit, along: Sequence[Part] = ()) -> None:
    """Rewrite buckets containing keys changed as of the pending commit's state, plus any extra buckets in ``along``."""
    state = draft.state
    if not (changes := state.parts(*CHANGES)):
        return
    extra_paths = {bucket.path for bucket in along}
    candidates = [
        part
        for part in state.parts(*BUCKETS)
        if part.is_touched_in(state.number) and part.path not in extra_paths
    ]
    unaffected_buckets = _find_unaffected_buckets(
        state, [bucket for bucket in candidates if bucket.keys], changes
    )
    unaffected_paths = {bucket.path for bucket in unaffected_buckets}
    affected_buckets = [
        bucket for bucket in candidates if bucket.path not in unaffected_paths
    ]
    _rewrite_buckets(draft, [*along, *affected_buckets], changes)
    draft.touch(unaffected_buckets, _get_later_change_parts(state))


def compact_small_files(draft: PendingCommit) -> None:
    """Merge the small buckets created by frequent inserts into fewer, larger ones."""
    state = draft.state
    untouched_buckets = [
        bucket
        for bucket in state.parts(*BUCKETS)
        if not bucket.is_touched_in(state.number)
    ]
    if small_buckets := find_small_write_parts(untouched_buckets, draft.layout):
        _rewrite_buckets(draft, small_buckets, [])


def find_overlapping_buckets(state: DatasetState) -> list[Part]:
    """Return all buckets from the first to the last with an overlapping key range, in key order."""
    sorted_buckets = sorted(
        (bucket for bucket in state.parts(*BUCKETS) if bucket.keys),
        key=lambda bucket: bucket.keys,
    )
    running_max_keys = accumulate((bucket.keys[1] for bucket in sorted_buckets), max)
    overlap_indices = [
        i
        for i, (max_key, next_bucket) in enumerate(
            zip(running_max_keys, sorted_buckets[1:])
        )
        if next_bucket.keys[0] < max_key
    ]
    return (
        sorted_buckets[overlap_indices[0] : overlap_indices[-1] + 2]
        if overlap_indices
        else []
    )


def recluster_overlapping_buckets(draft: PendingCommit) -> None:
    """Rewrite overlapping buckets into disjoint key ranges. The state must have no pending changes."""
    if buckets := find_overlapping_buckets(draft.state):
        _rewrite_buckets(draft, buckets, [])


def _rewrite_buckets(
    draft: PendingCommit, buckets: Sequence[Part], changes: Sequence[Part]
) -> None:
    state = draft.state
    input_parts = [*buckets, *changes]
    rows = state.with_changes(buckets) if changes else state.scan(buckets)
    n_bytes = sum(part.n_bytes for part in input_parts)
    n_rows = state.scan(input_parts).count()
    bucketed_rows = draft.layout.sorted_into_buckets(rows, state.key, n_bytes, n_rows)
    draft.touch(
        draft.add_rows(bucketed_rows, COMPACTED), _get_later_change_parts(state)
    )
    draft.supersede(input_parts)


def _find_unaffected_buckets(
    state: DatasetState, buckets: Sequence[Part], changes: Sequence[Part]
) -> list[Part]:
    """Return the buckets that contain no changed key, reading only the key columns.

    A key can fall within a bucket's range without being present in the bucket.
    """
    if not buckets:
        return []
    key_schema = StructType([state.schema[name] for name in state.key])
    stored_keys = state.scan(buckets, key_schema)
    changed_keys = state.scan(changes, key_schema)
    matched_keys = stored_keys.select(
        *state.key, source_file_path(stored_keys).alias("_file")
    ).join(changed_keys, list(state.key), "left_semi")
    affected_paths = {
        path for (path,) in matched_keys.select("_file").distinct().collect()
    }
    return [bucket for bucket in buckets if bucket.path not in affected_paths]


def _get_later_change_parts(state: DatasetState) -> list[Part]:
    return [
        part
        for part in state.manifest.parts
        if part.kind in CHANGES and part.since > state.number
    ]
