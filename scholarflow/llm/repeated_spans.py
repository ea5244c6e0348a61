"""Remove long duplicate substrings from a corpus using a sparse suffix sort with hash-based comparisons.

A *window* is any ``min_bytes`` consecutive bytes of a document.

1. Each window selects a minimizer, its *anchor*, by content alone, so identical windows select the same offset.
   Consecutive windows that share an anchor form a *segment*. Segments whose anchor is unique in the corpus are skipped.
2. The remaining candidate segments are extracted and deduplicated by content.
3. The suffixes that start at equal anchors are sorted, as are the reversed prefixes that end there
   (:mod:`scholarflow.llm.suffix_sort`). A window is repeated iff another window shares its interval in both orders.
4. Skewed anchors are split into progressively narrower *bands* of anchor offsets, down to single windows, and regrouped
   by the longer context that the windows of a band share. This bounds the size of the groups that a task sorts.

Only the unique windows are joined back to the documents, since each belongs to exactly one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from scholarflow.llm import corpus
from scholarflow.llm.batches import (
    to_binary_array,
    limit_batch_size,
    flatten_bytes,
    adjacent_duplicate_mask,
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    run_start_mask,
    align_batches_by_key,
)
from scholarflow.llm.suffix_sort import sort_suffixes
from scholarflow.operators.joins import join_skewed, union_all
from scholarflow.scratch import IntermediateTables, job_steps
from scholarflow.tasks import Columns, map_batches

SEGMENTS_PER_GROUP = 2048

_POSITION_BITS = 20
_WINDOWS_PER_PASS = 1 << 15
_MIN_PERIODS = 16
_RUNS_SCHEMA = "doc_id long, start int, n_windows int"
_ANCHORED_RUNS_SCHEMA = f"{_RUNS_SCHEMA}, anchor int, key long, known boolean"


@dataclass(frozen=True)
class _WindowParams:
    """The window size in bytes and the parameters derived from it."""

    window: int

    @property
    def anchor(self) -> int:
        """The anchor size in bytes: the largest power of two up to a third of the window, and at least 1."""
        return 1 << max(self.window // 3, 1).bit_length() - 1

    @property
    def n_leads(self) -> int:
        """The number of possible anchor offsets (leads) within a window."""
        return self.window - self.anchor + 1


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, max_group_size: int = SEGMENTS_PER_GROUP
) -> DataFrame:
    """Remove repeated spans of UTF-8 bytes and return ``(doc_id, n_bytes, spans, kept)`` for each document.

    A byte is removed if it lies in a ``min_bytes``-byte substring that also occurs elsewhere, in the same or another
    document. All occurrences are removed, including overlapping ones. ``spans`` lists the maximal removed ranges as
    ``(start, end)``, and ``kept`` concatenates the remaining bytes, which may split a character. ``max_group_size``
    only controls when a group is split and does not affect the result.

    Null, empty and short texts are unchanged, long texts are searched in full, and empty input returns no rows.
    See :mod:`scholarflow.llm.corpus` for the handling of null ids, duplicate rows and extra columns.
    """
    if not 1 <= min_bytes <= 4096:
        raise ValueError("min_bytes must be from 1 to 4096")
    shape = _WindowParams(min_bytes)
    docs = corpus.texts(docs)
    with job_steps(docs.sparkSession, "repeated-spans") as steps:
        anchored = map_batches(
            docs.sortWithinPartitions("doc_id"),
            partial(_compute_anchor_segments, shape),
            _ANCHORED_RUNS_SCHEMA,
        )
        is_repeated = col("known") | (count("*").over(Window.partitionBy("key")) > 1)
        repeated_by_doc = (
            anchored.withColumn("recurs", is_repeated)
            .filter("recurs")
            .groupBy("doc_id")
        )
        candidates = steps.store(
            repeated_by_doc.agg(
                collect_list(struct("start", "n_windows", "anchor")).alias("suspects")
            )
        )

        segments = steps.store(
            _extract_candidate_segments(docs.join(candidates, "doc_id"), shape)
        )
        unique_runs = _find_unique_windows(
            segments, shape, max_group_size, steps
        ).groupBy("doc_id")
        unique_runs = unique_runs.agg(
            collect_list(struct("start", "n_windows")).alias("cleared")
        )
        doc_runs = steps.result(candidates.join(unique_runs, "doc_id", "left"))
    schema = "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
    return map_batches(
        docs.join(doc_runs, "doc_id", "left"),
        partial(_remove_repeated_windows, shape),
        schema,
    )


def _compute_anchor_segments(
    shape: _WindowParams, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield all segments. An anchor repeated within a batch is flagged ``known``; all but its first key are salted."""
    for batch in limit_batch_size(batches):
        data, offsets = flatten_bytes(batch["text"])
        if len(data) < shape.window:
            continue
        chunk_starts = range(0, len(data) - shape.window + 1, _WINDOWS_PER_PASS)
        start, anchor, key = map(
            np.concatenate,
            zip(*(_compute_minimizers(data, begin, shape) for begin in chunk_starts)),
        )
        doc_idx = np.searchsorted(offsets, anchor, "right") - 1
        stop = np.minimum(
            np.append(start[1:], len(data)), offsets[doc_idx + 1] - shape.window + 1
        )
        start = np.maximum(start, offsets[doc_idx])
        start, stop, anchor, key, doc_idx = (
            column[start < stop] for column in (start, stop, anchor, key, doc_idx)
        )

        order = np.argsort(key, kind="stable")
        is_repeated = np.empty(len(key), bool)
        needs_salt = np.empty(len(key), bool)
        is_repeated[order], needs_salt[order] = adjacent_duplicate_mask(
            key[order]
        ), ~run_start_mask(key[order])
        keep_mask = np.ones(len(key), bool)
        is_collapsed = np.zeros(len(key), bool)
        for head, tail in _find_periodic_runs(data, start, stop, key, shape):
            keep_mask[head + 3 : tail + 1], is_collapsed[head + 2], stop[head + 2] = (
                False,
                True,
                stop[tail],
            )

        doc_ids = batch["doc_id"].to_numpy()[doc_idx]
        yield {
            "doc_id": doc_ids[keep_mask],
            "start": (start - offsets[doc_idx])[keep_mask],
            "n_windows": (stop - start)[keep_mask],
            "anchor": pa.array(
                (anchor - start)[keep_mask], mask=is_collapsed[keep_mask]
            ),
            "key": np.where(
                needs_salt,
                splitmix64(splitmix64(doc_ids) + start.astype(np.uint64)),
                key,
            ).view(np.int64)[keep_mask],
            "known": is_repeated[keep_mask],
        }


def _compute_minimizers(
    data: np.ndarray, begin: int, shape: _WindowParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment starts, anchor positions and anchor hashes for the chunk of windows starting at ``begin``."""
    hashes = splitmix64(np.arange(256))[
        data[begin : begin + _WINDOWS_PER_PASS + shape.window - 1]
    ]
    for level, factor in enumerate(
        splitmix64(np.arange(shape.anchor.bit_length() - 1) + 256) | np.uint64(1)
    ):
        shifted = hashes[1 << level :]
        hashes = hashes[: len(shifted)] * factor
        hashes += shifted
    minima = hashes >> np.uint64(_POSITION_BITS) << np.uint64(
        _POSITION_BITS
    ) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, shape.n_leads - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    start = np.flatnonzero(run_start_mask(minima))
    anchor = (minima[start] & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)
    return begin + start, begin + anchor, hashes[anchor]


def _find_periodic_runs(
    data: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    key: np.ndarray,
    shape: _WindowParams,
) -> Iterator[tuple[int, int]]:
    """Yield the first and last index of each long run of identical adjacent segments, e.g. from ``----`` filler.

    All windows in such a run are repeated, and its first two segments can represent it in comparisons with others.
    """
    matches_next = (
        (key[1:] == key[:-1])
        & (start[1:] == stop[:-1])
        & (np.diff(start) == np.diff(stop))
    )
    runs = np.flatnonzero(np.diff(matches_next, prepend=False, append=False)).reshape(
        -1, 2
    )
    for head, tail in runs[runs[:, 1] - runs[:, 0] >= _MIN_PERIODS].tolist():
        run_bytes = data[start[head] : stop[tail] + shape.window - 1]
        period = stop[head] - start[head]
        if np.array_equal(run_bytes[period:], run_bytes[:-period]):
            yield head, tail


def _extract_candidate_segments(docs: DataFrame, shape: _WindowParams) -> DataFrame:
    """Return ``(doc_id, start, anchor, bytes, copies)`` for the candidate segments that still need to be checked."""

    def extract_segments(data: Column) -> Column:
        def build_segment(candidate: Column) -> Column:
            content = substring(
                data, candidate.start + 1, candidate.n_windows + shape.window - 1
            )
            return struct(
                candidate.start.alias("start"),
                candidate.anchor.alias("anchor"),
                content.alias("bytes"),
            )

        return transform(
            sort_array(
                F.filter("suspects", lambda candidate: candidate.anchor.isNotNull())
            ),
            build_segment,
        )

    # Binding the bytes to a lambda argument prevents Spark from copying the full text for every segment.
    segments = flatten(transform(array(col("text").cast("binary")), extract_segments))
    return docs.select("doc_id", inline(segments), lit(1).alias("copies"))


def _find_unique_windows(
    segments: DataFrame,
    shape: _WindowParams,
    max_group_size: int,
    steps: IntermediateTables,
) -> DataFrame:
    """Return ``(doc_id, start, n_windows)`` for each run of windows that occur only once in the segments."""
    results = []
    band_width = shape.n_leads
    previous = segments
    while True:
        # doc_id and start are only meaningful for segments with a single copy.
        aggs = (
            F.min("doc_id").alias("doc_id"),
            F.min("start").alias("start"),
            F.sum("copies").alias("copies"),
        )
        distinct = steps.store(
            segments.groupBy("anchor", "bytes")
            .agg(*aggs)
            .withColumn("group", _band_group_key(shape, band_width))
        )
        steps.release(previous)
        group_stats = distinct.groupBy("group").agg(
            count("*").alias("size"), F.min("copies").alias("fewest")
        )
        is_oversized = ((col("size") > max_group_size) & lit(band_width > 1)).alias(
            "crowded"
        )
        pending_groups = steps.store(
            group_stats.filter(col("fewest") == 1).select("group", is_oversized)
        )

        sortable = join_skewed(
            distinct, pending_groups.filter(~col("crowded")), "group", "left_semi"
        )
        grouped = sortable.repartition("group").sortWithinPartitions("group")
        results.append(
            steps.store(
                map_batches(grouped, partial(_suffix_sort_groups, shape), _RUNS_SCHEMA)
            )
        )
        if pending_groups.filter("crowded").isEmpty():
            steps.release(distinct)
            return union_all(results)
        band_width = -(-band_width // 6)
        previous = distinct
        segments = _split_into_bands(
            join_skewed(
                distinct, pending_groups.filter("crowded"), "group", "left_semi"
            ),
            shape,
            band_width,
        )


def _band_group_key(shape: _WindowParams, band_width: int) -> Column:
    """Hash the bytes shared by all windows whose anchor offset is in the same band as this segment's."""
    band_min = col("anchor") - col("anchor") % band_width
    band_max = least(band_min + band_width - 1, lit(shape.n_leads - 1))
    return xxhash64(
        band_min,
        substring(
            "bytes", col("anchor") - band_min + 1, shape.window - (band_max - band_min)
        ),
    )


def _split_into_bands(
    segments: DataFrame, shape: _WindowParams, band_width: int
) -> DataFrame:
    """Split segments so that the anchor offsets of each fall within a single band of ``band_width`` offsets."""
    max_offset = col("anchor")
    min_offset = col("anchor") - (length("bytes") - shape.window)
    banded = segments.withColumn(
        "least",
        explode(
            sequence(min_offset - min_offset % band_width, max_offset, lit(band_width))
        ),
    )
    band_max = least(col("least") + band_width - 1, max_offset)
    band_min = greatest("least", min_offset)
    content = substring(
        "bytes", max_offset - band_max + 1, shape.window + band_max - band_min
    )
    start = col("start") + max_offset - band_max
    return banded.select(
        "doc_id",
        start.alias("start"),
        band_max.alias("anchor"),
        content.alias("bytes"),
        "copies",
    )


def _suffix_sort_groups(
    shape: _WindowParams, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in align_batches_by_key(batches, "group"):
        data, offsets = flatten_bytes(batch["bytes"])
        anchor = batch["anchor"].to_numpy()
        groups = batch["group"].to_numpy()
        sizes = np.diff(offsets)
        windows = sliding_window_view(
            np.pad(data.astype(np.int16) + 1, shape.window), shape.window
        )
        col_idx = np.arange(shape.window)
        suffixes = windows[offsets[:-1] + anchor + shape.window] * (
            col_idx < (sizes - anchor)[:, None]
        )
        reversed_prefixes = (
            windows[offsets[:-1] + anchor, ::-1] * (col_idx < anchor[:, None])
        )[:, : shape.n_leads]
        forward_order, forward_lcp = sort_suffixes(suffixes, groups)
        backward_order, backward_lcp = sort_suffixes(reversed_prefixes, groups)
        forward_rank = np.argsort(forward_order)
        backward_rank = np.argsort(backward_order)

        is_unique = np.zeros((len(batch), shape.n_leads + 2), bool)
        is_single_copy = batch["copies"].to_numpy() == 1
        min_offset = anchor - (sizes - shape.window)
        for anchor_offset in range(shape.n_leads):
            rows = np.flatnonzero(
                (min_offset <= anchor_offset) & (anchor_offset <= anchor)
            )
            forward_intervals = np.cumsum(forward_lcp < shape.window - anchor_offset)[
                forward_rank[rows]
            ]
            intervals = (
                forward_intervals << 32
                | np.cumsum(backward_lcp < anchor_offset)[backward_rank[rows]]
            )
            order = np.argsort(intervals, kind="stable")
            rows = rows[order[~adjacent_duplicate_mask(intervals[order])]]
            is_unique[rows, 1 + anchor[rows] - anchor_offset] = is_single_copy[rows]

        rows, edges = np.nonzero(np.diff(is_unique, axis=1))
        yield {
            "doc_id": batch["doc_id"].take(rows[::2]),
            "start": batch["start"].to_numpy()[rows[::2]] + edges[::2],
            "n_windows": edges[1::2] - edges[::2],
        }


def _remove_repeated_windows(
    shape: _WindowParams, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Remove the bytes of every candidate window (``suspects``) that was not found to be unique (``cleared``)."""
    for batch in limit_batch_size(batches):
        data, offsets = flatten_bytes(batch["text"])
        # Unique runs lie within candidate runs, so a window is repeated if an odd number of run edges precede it.
        all_edges = np.concatenate(
            [_edges(batch[column], offsets) for column in ("suspects", "cleared")]
        )
        edges, counts = np.unique(all_edges, return_counts=True)
        begin, stop = edges[counts % 2 == 1].reshape(-1, 2).T
        doc_idx = np.searchsorted(offsets + np.arange(len(offsets)), begin, "right") - 1
        end = stop + shape.window - 1
        is_span_start = np.ones(len(begin), bool)
        is_span_start[1:] = begin[1:] > end[:-1]
        begin = (begin - doc_idx)[is_span_start]
        end = (end - doc_idx)[np.roll(is_span_start, -1)]
        doc_idx = doc_idx[is_span_start]

        run_lengths = np.diff(
            np.column_stack([begin, end]).ravel(), prepend=0, append=len(data)
        )
        kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
        span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays(
            [begin - offsets[doc_idx], end - offsets[doc_idx]], ["start", "end"]
        )
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": to_list_array(spans, span_offsets),
            "kept": to_binary_array(
                kept_bytes, offsets - lengths_to_offsets(end - begin)[span_offsets]
            ),
        }


def _edges(runs: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return the start and stop positions of window runs in a batch, with a one-position gap between documents."""
    doc_idx = np.repeat(
        np.arange(len(runs)), runs.value_lengths().fill_null(0).to_numpy()
    )
    flat_runs = runs.flatten()
    starts = offsets[doc_idx] + doc_idx + flat_runs.field("start").to_numpy()
    return np.concatenate([starts, starts + flat_runs.field("n_windows").to_numpy()])
