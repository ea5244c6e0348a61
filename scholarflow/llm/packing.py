"""Pack documents into training sequences so that similar documents share a context window.

Each document's token counts are hashed into a vector and projected to a few dimensions. A Hilbert curve through
that space provides a locality-preserving sort key. The documents are concatenated in key order
and split every ``length`` tokens, so only the last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)

from scholarflow.llm import corpus
from scholarflow.llm.batches import (
    TOKENIZE_BATCH_BYTES,
    to_binary_array,
    limit_batch_size,
    splitmix64,
    lengths_to_offsets,
    ranges,
)
from scholarflow.llm.tokenizing import load_encoder
from scholarflow.operators.ranking import with_prefix_sum
from scholarflow.scratch import materialize
from scholarflow.tasks import Columns, map_batches

HASH_BUCKETS = 512
DIMENSIONS = 4
BITS_PER_DIMENSION = 15

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, curve_key long, ids binary"


def pack_by_hilbert_curve(
    docs: DataFrame, vocabulary_path: str, length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill sequences of ``length`` tokens.

    Returns ``(doc_id, start, length, doc_tokens, sequence_id, offset, curve_key, ids)`` per piece. ``start`` is its
    token offset in the document, ``offset`` is that in the sequence, and ``ids`` holds little-endian 32-bit integers.

    ``end_id`` is appended to every document, so null or empty text yields one token. Long texts span as many sequences
    as needed. Ties on ``curve_key`` are broken by ``doc_id``. Empty input returns no rows. See
    :mod:`scholarflow.llm.corpus` for the handling of null ids, duplicate rows and extra columns.
    """
    if length < 1:
        raise ValueError("length must be positive")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in limit_batch_size(batches, max_bytes=TOKENIZE_BATCH_BYTES):
            ids, offsets = load_encoder(vocabulary_path).encode(batch["text"], end_id)
            yield {
                "doc_id": batch["doc_id"],
                "curve_key": hilbert_keys(
                    project_to_grid(ids, offsets), BITS_PER_DIMENSION
                ),
                "doc_tokens": np.diff(offsets),
                "ids": to_binary_array(
                    ids.astype("<u2") if ids.max() < 1 << 16 else ids, offsets
                ),
            }

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _split_into_pieces(batch, length)
            for batch in limit_batch_size(batches, "ids")
        )

    schema = "doc_id long, curve_key long, doc_tokens long, ids binary"
    tokens = materialize(map_batches(corpus.texts(docs), tokenize, schema))
    positions = with_prefix_sum(
        tokens.drop("ids"), ["curve_key", "doc_id"], "doc_tokens", "position"
    )
    return map_batches(
        tokens.join(positions.select("doc_id", "position"), "doc_id"),
        split_documents,
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate and pad the pieces of each sequence, returning ``(sequence_id, doc_ids, offsets, n_tokens, ids)``.

    ``pieces`` must come from :func:`pack_by_hilbert_curve`, so it has no nulls, ties or duplicates and each sequence
    has at most ``length`` pieces, long texts being already split. Empty input gives no rows; extra columns are ignored.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return sequences.select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        "n_tokens",
        rpad(ids, 4 * length, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
    )


def project_to_grid(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the grid coordinates of each document, with one row per dimension.

    The square roots of the hashed token frequencies form a unit vector, which is projected onto random sign vectors.
    The sums use integer arithmetic, so a document's coordinates do not depend on batching.
    """
    doc_lengths = np.diff(offsets)
    token_buckets = (
        splitmix64(np.arange(int(ids.max()) + 1)) % np.uint64(HASH_BUCKETS)
    ).astype(np.int16)
    flat_idx = np.repeat(np.arange(len(doc_lengths)) * HASH_BUCKETS, doc_lengths)
    flat_idx += token_buckets[ids]
    counts = np.bincount(flat_idx, minlength=len(doc_lengths) * HASH_BUCKETS).reshape(
        len(doc_lengths), HASH_BUCKETS
    )
    signs = (splitmix64(np.arange(HASH_BUCKETS * DIMENSIONS)) >> np.uint64(63)).astype(
        np.int64
    ) * 2 - 1
    scale = 1 << 20
    unit_vectors = (np.sqrt(counts / doc_lengths[:, None]) * scale).astype(np.int64)
    projected = (unit_vectors @ signs.reshape(HASH_BUCKETS, DIMENSIONS)).T / scale
    normalized = (1 + projected / np.sqrt(1 + projected * projected)) / 2
    return (normalized * (1 << BITS_PER_DIMENSION)).astype(np.int64)


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each column of ``coords`` (Skilling, 2004)."""
    axes = coords.astype(np.int64)
    levels = [1 << bit for bit in range(bits - 1, 0, -1)]
    for level in levels:
        for axis in axes:
            reflect = (axis & level) != 0
            exchange = np.where(reflect, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(reflect, level - 1, exchange)
            axis ^= exchange
    gray = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            gray = gray << 1 | (axis >> bit) & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray


def _split_into_pieces(batch: pa.RecordBatch, length: int) -> Columns:
    doc_lengths = batch["doc_tokens"].to_numpy()
    positions = batch["position"].to_numpy()
    encoded_docs = zip(batch["ids"].to_pylist(), doc_lengths.tolist())
    ids = np.concatenate(
        [np.frombuffer(raw, f"<u{len(raw) // size}") for raw, size in encoded_docs],
        dtype="<u4",
    )
    n_pieces = (positions + doc_lengths - 1) // length - positions // length + 1
    doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
    sequence_ids = ranges(positions // length, n_pieces)
    begin = np.maximum(sequence_ids * length, positions[doc_idx])
    end = np.minimum((sequence_ids + 1) * length, (positions + doc_lengths)[doc_idx])
    return {
        "doc_id": batch["doc_id"].take(doc_idx),
        "start": begin - positions[doc_idx],
        "length": end - begin,
        "doc_tokens": doc_lengths[doc_idx],
        "sequence_id": sequence_ids,
        "offset": begin - sequence_ids * length,
        "curve_key": batch["curve_key"].take(doc_idx),
        "ids": to_binary_array(ids, lengths_to_offsets(end - begin)),
    }
