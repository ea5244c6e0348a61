"""Store token IDs in compact binary files that support random access by document.

Each file's token IDs are split into fixed-size blocks. Each block is transposed into four byte planes, which are
compressed separately with zstandard: the high-order planes are nearly constant and compress to almost nothing.

File layout (little-endian)::

    planes      for each block, four checksummed zstandard frames, least significant byte first
    chunks      int64: the file offset of each frame, then the end offset of the last frame
    documents   int64: each doc_id, ascending; then each document's token offset in the file, and the token count
    trailer     uint64: token IDs per block, block count, document count; then 8 magic bytes

A ``manifest`` Parquet table in the same directory lists the files with their document ID and token offset ranges. It
is written last, so a directory without a manifest is incomplete.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scholarflow import filesystem
from scholarflow.llm import corpus
from scholarflow.llm.batches import (
    TOKENIZE_BATCH_BYTES,
    to_binary_array,
    limit_batch_size,
    lengths_to_offsets,
)
from scholarflow.llm.tokenizing import load_encoder
from scholarflow.operators.joins import get_shuffle_partitions
from scholarflow.operators.ranking import with_prefix_sum
from scholarflow.scratch import job_steps, materialize_parquet
from scholarflow.tasks import Columns, rows_to_columns, map_batches, new_file, open_file

MAGIC = b"IDPLANE1"

_NUM_BYTE_PLANES = 4
_TRAILER = struct.Struct("<QQQ8s")
_IDS_PER_READ = 1 << 21

type Encoded = tuple[np.ndarray, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    vocabulary: str,
    end_id: int,
    block_ids: int = 1 << 16,
    file_ids: int = 1 << 27,
) -> DataFrame:
    """Tokenize the documents, write their token IDs to a new directory in ``doc_id`` order, and return the manifest.

    Every document ends with ``end_id``, so null or empty text produces one token. A document can span blocks but never
    files; a file is closed shortly after it reaches ``file_ids`` tokens. Empty input produces an empty manifest. See
    :mod:`scholarflow.llm.corpus` for the handling of null IDs, duplicate rows and extra columns.
    """
    spark = docs.sparkSession
    output_dir = filesystem.qualify_path(spark, output_dir)
    if filesystem.exists(spark, f"{filesystem.escape_glob(output_dir)}/*"):
        raise FileExistsError(f"{output_dir} is not empty")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoded_batches = (
            (
                batch["doc_id"].to_numpy().copy(),
                *load_encoder(vocabulary).encode(batch["text"], end_id),
            )
            for batch in limit_batch_size(batches, max_bytes=TOKENIZE_BATCH_BYTES)
        )
        for first_batch in encoded_batches:
            file_name = f"from-{first_batch[0][0]:020d}.ids"
            with new_file(f"{output_dir}/{file_name}") as stream:
                file_stats = _write_file(
                    stream, chain([first_batch], encoded_batches), block_ids, file_ids
                )
            yield rows_to_columns([{"file": file_name, **file_stats}])

    sorted_docs = (
        corpus.texts(docs)
        .repartitionByRange(get_shuffle_partitions(docs), "doc_id")
        .sortWithinPartitions("doc_id")
    )
    with job_steps(spark, "token-files") as steps:
        files = steps.store(
            map_batches(
                sorted_docs,
                write_partition,
                "file string, first_id long, last_id long, n_tokens long",
            )
        )
        return materialize_parquet(
            with_prefix_sum(files, ["first_id"], "n_tokens", "start", steps.store),
            f"{output_dir}/manifest",
        )


def read_token_files(
    spark: SparkSession,
    input_dir: str,
    first_id: int = -(2**63),
    last_id: int = 2**63 - 1,
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for documents from ``first_id`` to ``last_id`` inclusive (default: all).

    ``start`` is the document's global token offset, and ``ids`` holds little-endian 32-bit integers. Only the blocks
    containing the requested documents are read. A corrupt file raises an error.
    """
    input_dir = filesystem.qualify_path(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{input_dir}/{entry['file']}") as stream:
                yield from TokenFile(stream).documents(
                    first_id, last_id, entry["start"]
                )

    manifest = spark.read.parquet(f"{filesystem.escape_glob(input_dir)}/manifest")
    pruned_manifest = manifest.filter(
        (col("last_id") >= first_id) & (col("first_id") <= last_id)
    )
    files = pruned_manifest.repartitionByRange(
        get_shuffle_partitions(manifest), "first_id"
    )
    return map_batches(
        files, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for a single token file, backed by its chunk index."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        trailer_offset = stream.seek(-_TRAILER.size, 2)
        self._block_ids, n_blocks, n_docs, magic = _TRAILER.unpack(
            stream.read(_TRAILER.size)
        )
        if magic != MAGIC:
            raise ValueError("not a complete token file")
        index_lengths = (_NUM_BYTE_PLANES * n_blocks + 1, n_docs, n_docs + 1)
        stream.seek(trailer_offset - 8 * sum(index_lengths))
        self._frames, self.doc_ids, self.positions = (
            np.frombuffer(stream.read(8 * n), "<i8") for n in index_lengths
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs at positions ``[start, stop)`` of this file."""
        first_block = start // self._block_ids
        last_block = (stop - 1) // self._block_ids
        frame_offsets = self._frames[
            _NUM_BYTE_PLANES * first_block : _NUM_BYTE_PLANES * (last_block + 1) + 1
        ]
        self._stream.seek(int(frame_offsets[0]))
        decompress = zstandard.ZstdDecompressor().decompress
        blocks = [
            np.stack(
                [
                    np.frombuffer(decompress(self._stream.read(size)), np.uint8)
                    for size in sizes
                ],
                axis=1,
            )
            for sizes in np.diff(frame_offsets).reshape(-1, _NUM_BYTE_PLANES).tolist()
        ]
        base_offset = first_block * self._block_ids
        return (
            np.concatenate(blocks)
            .view("<u4")
            .ravel()[start - base_offset : stop - base_offset]
        )

    def documents(
        self, first_id: int, last_id: int, file_start: int
    ) -> Iterator[Columns]:
        """Yield the documents in an inclusive ``doc_id`` range, in batches of a few million tokens."""
        row = np.searchsorted(self.doc_ids, first_id)
        end_row = np.searchsorted(self.doc_ids, last_id, "right")
        while row < end_row:
            batch_end = min(
                np.searchsorted(self.positions, self.positions[row] + _IDS_PER_READ),
                end_row,
            )
            offsets = self.positions[row : batch_end + 1]
            yield {
                "doc_id": self.doc_ids[row:batch_end],
                "start": file_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(
                    self.ids(int(offsets[0]), int(offsets[-1])), offsets - offsets[0]
                ),
            }
            row = batch_end


def _write_file(
    stream: BinaryIO, encoded_batches: Iterator[Encoded], block_ids: int, file_ids: int
) -> dict:
    """Write ``(doc_ids, token_ids, offsets)`` batches until the iterator is exhausted or the file is full."""
    compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
    frame_sizes, doc_ids, doc_sizes = [], [], []

    def write_block(block: np.ndarray) -> None:
        frame_sizes.extend(
            stream.write(compress(plane.tobytes()))
            for plane in block.view(np.uint8).reshape(-1, _NUM_BYTE_PLANES).T
        )

    buffer, n_tokens = np.empty(0, "<u4"), 0
    for batch_doc_ids, token_ids, offsets in encoded_batches:
        doc_ids.append(batch_doc_ids)
        doc_sizes.append(np.diff(offsets))
        buffer = np.concatenate([buffer, token_ids])
        while len(buffer) >= block_ids:
            write_block(buffer[:block_ids])
            buffer = buffer[block_ids:]
        if (n_tokens := n_tokens + len(token_ids)) >= file_ids:
            break
    if len(buffer):
        write_block(buffer)

    all_doc_ids = np.concatenate(doc_ids)
    for index in (
        lengths_to_offsets(np.array(frame_sizes)),
        all_doc_ids,
        lengths_to_offsets(np.concatenate(doc_sizes)),
    ):
        stream.write(index.astype("<i8").tobytes())
    stream.write(
        _TRAILER.pack(
            block_ids, len(frame_sizes) // _NUM_BYTE_PLANES, len(all_doc_ids), MAGIC
        )
    )
    return {
        "first_id": int(all_doc_ids[0]),
        "last_id": int(all_doc_ids[-1]),
        "n_tokens": n_tokens,
    }
