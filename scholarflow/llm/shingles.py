"""Compute each document's word shingle set, keeping only the shingles that also occur in another document.

The shingle hash space is range-partitioned into fragments. Each block of documents deduplicates its shingles and
sends one packed array to each fragment, so even a passage that appears in a third of the corpus costs a fragment only
one entry per block. Each fragment returns the entries whose hash occurs in multiple blocks.

An entry packs a 52-bit hash into the high bits and the document's 12-bit index within its block into the low bits.
For two documents of 1,000 words each, the probability of a hash collision is about one in a billion.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scholarflow.llm import corpus
from scholarflow.llm.batches import (
    to_binary_array,
    limit_batch_size,
    iter_groups,
    flatten_bytes,
    adjacent_duplicate_mask,
    to_list_array,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    split_words,
    rolling_hashes,
)
from scholarflow.operators.joins import get_shuffle_partitions
from scholarflow.tasks import Columns, map_batches

HASH_BITS = 52
TEXT_BYTES_PER_FRAGMENT = 12 << 20

_OWNER_BITS = np.uint64(64 - HASH_BITS)
_DOCS_PER_BLOCK = 1 << 64 - HASH_BITS
_MESSAGES = "block long, fragment int, entries binary, doc_ids binary, sizes binary"


def find_shared_shingles(docs: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Return ``(doc_id, n_shingles, shared)`` for every ``(doc_id, text)`` row.

    ``shared`` lists the hashes that also occur in another document, in ascending order. It is null if they make up
    less than ``min_percent`` of the shingle set, since the document then cannot reach that similarity with any other.
    """
    # Each task processes one fragment at a time, so its memory usage does not depend on partition size.
    n_tasks = get_shuffle_partitions(docs)
    n_fragments = n_tasks * (
        1 + corpus.total_text_bytes(docs) // (n_tasks * TEXT_BYTES_PER_FRAGMENT)
    )
    # Sort so that block boundaries are deterministic across task retries.
    messages = map_batches(
        docs.sortWithinPartitions("doc_id"),
        partial(_emit_block_messages, width, n_fragments),
        _MESSAGES,
    )
    by_fragment = messages.repartitionById(
        n_tasks, col("fragment") % n_tasks
    ).sortWithinPartitions("fragment")
    filtered_messages = map_batches(by_fragment, _filter_cross_block_entries, _MESSAGES)
    by_block = filtered_messages.repartition("block").sortWithinPartitions("block")
    return map_batches(
        by_block,
        partial(_collect_doc_results, min_percent),
        "doc_id long, n_shingles long, shared array<long>",
    )


def _entries(texts: pa.Array, width: int) -> np.ndarray:
    """Return a block's sorted, distinct entries. A text with fewer than ``width`` words is a single shingle."""
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )

    n_words = np.diff(offsets)
    starts = lengths_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(starts[-1], np.uint64)
    padded[ranges(starts[:-1], n_words)] = word_hashes[encoded.indices.to_numpy()]
    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    hashes = rolling_hashes(padded, width)[ranges(starts[:-1], n_windows)]
    entries = np.sort(
        hashes << _OWNER_BITS
        | np.repeat(np.arange(len(texts), dtype=np.uint64), n_windows)
    )
    return entries[run_start_mask(entries)]


def _extract_doc_indices(entries: np.ndarray) -> np.ndarray:
    return (entries & np.uint64(_DOCS_PER_BLOCK - 1)).astype(np.uint16)


def _emit_block_messages(
    width: int, n_fragments: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """For each block, emit one message per fragment and a summary with the entries shared within the block."""
    hashes_per_fragment = np.uint64(-(-(1 << HASH_BITS) // n_fragments))
    for batch in limit_batch_size(batches, max_rows=_DOCS_PER_BLOCK):
        doc_ids = batch["doc_id"].to_numpy()
        entries = _entries(batch["text"], width)
        hashes = entries >> _OWNER_BITS
        distinct_entries = entries[run_start_mask(hashes)]
        fragments = (distinct_entries >> _OWNER_BITS) // hashes_per_fragment
        starts = np.flatnonzero(run_start_mask(fragments))
        yield {
            "block": np.full(len(starts), doc_ids[0]),
            "fragment": fragments[starts],
            "entries": to_binary_array(
                distinct_entries, np.append(starts, len(distinct_entries))
            ),
        }
        yield {
            "block": doc_ids[:1],
            "fragment": [xxhash.xxh3_64_intdigest(doc_ids[:1].tobytes()) % n_fragments],
            "entries": [entries[adjacent_duplicate_mask(hashes)].tobytes()],
            "doc_ids": [doc_ids.tobytes()],
            "sizes": [
                np.bincount(_extract_doc_indices(entries), minlength=len(batch))
                .astype(np.int64)
                .tobytes()
            ],
        }


def _filter_cross_block_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Keep each fragment's entries whose hash occurs in multiple blocks. Summary rows pass through unchanged."""
    for fragment in iter_groups(batches, "fragment"):
        is_summary = fragment["doc_ids"].is_valid()
        yield dict(zip(fragment.schema.names, fragment.filter(is_summary).columns))

        entry_rows = fragment.filter(pc.invert(is_summary))
        data, offsets = flatten_bytes(entry_rows["entries"])
        entries = data.view(np.uint64)
        hashes = entries >> _OWNER_BITS
        sorted_hashes = np.sort(hashes)
        duplicate_hashes = np.append(
            sorted_hashes[~run_start_mask(sorted_hashes)], np.uint64(1 << HASH_BITS)
        )
        is_shared = (
            duplicate_hashes[np.searchsorted(duplicate_hashes, hashes)] == hashes
        )
        offsets = lengths_to_offsets(is_shared)[offsets // entries.itemsize]
        non_empty = np.diff(offsets) > 0
        yield {
            "block": entry_rows["block"].filter(non_empty),
            "entries": to_binary_array(entries[is_shared], offsets).filter(non_empty),
        }


def _collect_doc_results(
    min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Combine each block's summary and cross-block entries into one row per document."""
    for block in iter_groups(batches, "block"):
        doc_ids, sizes = (
            np.frombuffer(block[name].drop_null()[0].as_py(), np.int64)
            for name in ("doc_ids", "sizes")
        )
        entries = np.sort(flatten_bytes(block["entries"])[0].view(np.uint64))
        entries = entries[run_start_mask(entries)]
        n_shared = np.bincount(_extract_doc_indices(entries), minlength=len(doc_ids))
        is_candidate = (n_shared > 0) & (100 * n_shared >= min_percent * sizes)
        entries = entries[is_candidate[_extract_doc_indices(entries)]]
        hashes = (
            entries[np.argsort(_extract_doc_indices(entries), kind="stable")]
            >> _OWNER_BITS
        ).astype(np.int64)
        shared_hashes = to_list_array(
            hashes, lengths_to_offsets(n_shared * is_candidate)
        )
        yield {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "shared": pc.if_else(is_candidate, shared_hashes, None),
        }
