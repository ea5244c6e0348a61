"""Exact deduplication using a minimal perfect hash index over previously seen digests.

The index is a table with one row per bucket of digests. Each bucket's hash function uses about three bits per digest
and maps its ``n`` digests one-to-one onto ``n`` slots, which store the full digest and the id of the retained document.
Unknown digests also map to arbitrary slots, so a lookup is a hit only if the stored digest matches, and a duplicate
is dropped only if its bytes equal those of the document that the slot references.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    translate,
    xxhash64,
)

from scholarflow.llm import corpus
from scholarflow.llm.batches import (
    limit_batch_size,
    flatten_bytes,
    splitmix64,
    lengths_to_offsets,
)
from scholarflow.operators.joins import join_skewed, get_shuffle_partitions
from scholarflow.scratch import IntermediateTables, job_steps
from scholarflow.tasks import Columns, map_batches

DIGESTS_PER_BUCKET = 1 << 14

_INDEX_SCHEMA = "bucket long, n_buckets long, level_sizes array<long>, bits binary, digests binary, winners binary"

type Digest = Callable[[bytes], bytes]


def sha256(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash function built from a cascade of bit arrays (BBHash, Limasset et al., 2017).

    At each level, a key with no collision sets the bit at its position, and colliding keys move to the next level. A
    key's slot is the rank of its bit, i.e. the number of set bits before it. Keys are rows of four 64-bit words.
    """

    level_sizes: list[int]
    bits: np.ndarray

    @classmethod
    def over(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for a non-empty array of distinct keys."""
        levels: list[np.ndarray] = []
        while len(keys):
            size = max(len(keys), 8)
            positions = cls._places(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls([len(level) for level in levels], np.concatenate(levels))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Keys outside the original key set get an arbitrary slot."""
        rank = lengths_to_offsets(self.bits)
        slots = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        for level, (start, size) in enumerate(
            zip(lengths_to_offsets(np.array(self.level_sizes)), self.level_sizes)
        ):
            positions = start + self._places(keys[pending], level, size)
            resolved = self.bits[positions]
            slots[pending[resolved]] = rank[positions[resolved]]
            pending = pending[~resolved]
        return slots

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        state = np.full(len(keys), level, np.uint64)
        for word in keys.T:
            state = splitmix64(state) ^ word
        return (splitmix64(state) % np.uint64(size)).astype(np.int64)


@dataclass(frozen=True)
class DedupHistory:
    """Previously seen documents and their index from :func:`build_index`."""

    docs: DataFrame
    index: DataFrame


def build_index(docs: DataFrame, digest: Digest = sha256) -> DataFrame:
    """Build an index of the distinct texts in ``docs``. Save it as Parquet to deduplicate later batches against it.

    Null and empty texts share one slot, long texts are hashed in full, and the highest ``doc_id`` is retained among
    duplicates. Empty input gives an empty index. Null ids, duplicate rows and extra columns are handled as described in
    :mod:`scholarflow.llm.corpus`.
    """
    with job_steps(docs.sparkSession, "digest-index") as scratch:
        return scratch.result(
            _index(
                scratch.store(_keep_ids_by_digest(_digests(corpus.texts(docs), digest)))
            )
        )


def find_exact_duplicates(
    docs: DataFrame, history: DedupHistory | None = None, digest: Digest = sha256
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, digest)`` for every document.

    Texts are duplicates if their bytes are equal after ASCII lowercasing. For a text found in ``history``, ``keep_id``
    is the historical document's id; otherwise it is the highest ``doc_id`` among the duplicates. Without a history,
    the documents are indexed first and checked against themselves. ``group_size`` counts the equal texts in ``docs``.
    An id present in both tables must refer to the same document. ``digest`` must return 32 bytes; the groups are
    correct even if it produces collisions.

    Null and empty texts are all considered equal, long texts are compared in full, and empty input returns no rows.
    Null ids, duplicate rows and extra columns are handled as described in :mod:`scholarflow.llm.corpus`.
    """
    docs = corpus.texts(docs)
    with job_steps(docs.sparkSession, "exact-dedup") as scratch:
        digests = scratch.store(_digests(docs, digest))
        unique_digests = scratch.store(_keep_ids_by_digest(digests))
        keep_ids = _lookup_keep_ids(
            unique_digests,
            history.index if history else scratch.store(_index(unique_digests)),
        )
        candidates = scratch.store(join_skewed(digests, keep_ids, "digest"))

        collisions = _find_hash_collisions(
            candidates, docs, history and corpus.texts(history.docs), scratch
        )
        keep_id = coalesce("own_winner", "keep_id").alias("keep_id")
        resolved = candidates.join(collisions, "doc_id", "left").select(
            "doc_id", keep_id, "digest"
        )
        group_sizes = resolved.groupBy("keep_id").agg(count("*").alias("group_size"))
        is_kept = (col("doc_id") == col("keep_id")).alias("kept")
        return scratch.result(
            join_skewed(resolved, group_sizes, "keep_id").select(
                "doc_id", "keep_id", "group_size", is_kept, "digest"
            )
        )


def _digests(docs: DataFrame, digest: Digest) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in limit_batch_size(batches):
            lowercased = pc.ascii_lower(batch["text"]).cast(pa.large_binary())
            yield {
                "doc_id": batch["doc_id"],
                "digest": list(map(digest, lowercased.to_numpy(zero_copy_only=False))),
            }

    return map_batches(docs, hash_batches, "doc_id long, digest binary")


def _keep_ids_by_digest(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))


def _assign_buckets(unique_digests: DataFrame, n_buckets: int) -> DataFrame:
    return unique_digests.withColumn("bucket", pmod(xxhash64("digest"), lit(n_buckets)))


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    return flatten_bytes(digests.combine_chunks())[0].view("<u8").reshape(-1, 4)


def _index(unique_digests: DataFrame) -> DataFrame:
    n_buckets = max(
        4 * get_shuffle_partitions(unique_digests),
        -(-unique_digests.count() // DIGESTS_PER_BUCKET),
    )

    def build_bucket(bucket_rows: pa.Table) -> pa.Table:
        keys = _keys(bucket_rows["digest"])
        perfect_hash = PerfectHash.over(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        bucket = {
            "bucket": bucket_rows["bucket"][0].as_py(),
            "n_buckets": n_buckets,
            "level_sizes": perfect_hash.level_sizes,
            "bits": np.packbits(perfect_hash.bits).tobytes(),
            "digests": keys[slot_order].tobytes(),
            "winners": bucket_rows["keep_id"]
            .to_numpy()
            .astype("<i8")[slot_order]
            .tobytes(),
        }
        return pa.Table.from_pylist([bucket])

    return (
        _assign_buckets(unique_digests, n_buckets)
        .groupBy("bucket")
        .applyInArrow(build_bucket, _INDEX_SCHEMA)
    )


def _lookup_keep_ids(unique_digests: DataFrame, index: DataFrame) -> DataFrame:
    """Replace ``keep_id`` with the indexed id for digests found in the index, leaving the others unchanged."""

    def probe_bucket(queries: pa.Table, index_rows: pa.Table) -> pa.Table:
        if not len(queries) or not len(index_rows):
            return queries.select(["digest", "keep_id"])
        (bucket,) = index_rows.to_pylist()
        bits = np.unpackbits(np.frombuffer(bucket["bits"], np.uint8)).view(bool)
        keys = _keys(queries["digest"])
        slots = PerfectHash(bucket["level_sizes"], bits).slots(keys)
        is_hit = (
            np.frombuffer(bucket["digests"], "<u8").reshape(-1, 4)[slots] == keys
        ).all(axis=1)
        keep_id = np.where(
            is_hit,
            np.frombuffer(bucket["winners"], "<i8")[slots],
            queries["keep_id"].to_numpy(),
        )
        return pa.table({"digest": queries["digest"], "keep_id": keep_id})

    (n_buckets,) = index.select("n_buckets").first() or (None,)
    if n_buckets is None:
        return unique_digests
    bucketed = _assign_buckets(unique_digests, n_buckets).groupBy("bucket")
    return bucketed.cogroup(index.groupBy("bucket")).applyInArrow(
        probe_bucket, "digest binary, keep_id long"
    )


def _find_hash_collisions(
    candidates: DataFrame,
    docs: DataFrame,
    history_docs: DataFrame | None,
    scratch: IntermediateTables,
) -> DataFrame:
    """Return ``(doc_id, own_winner)`` for candidates whose text differs from their ``keep_id``'s, regrouped by text."""
    duplicates = candidates.filter(col("doc_id") != col("keep_id")).select(
        "doc_id", "keep_id"
    )
    ids_to_verify = duplicates.select(
        explode(array("doc_id", "keep_id")).alias("doc_id")
    ).distinct()
    all_docs = (
        docs
        if history_docs is None
        else docs.union(history_docs.join(docs.select("doc_id"), "doc_id", "left_anti"))
    )
    lowercased = translate(
        "text", string.ascii_uppercase, string.ascii_lowercase
    ).alias("text")
    texts = scratch.store(
        all_docs.join(scratch.store(ids_to_verify), "doc_id", "left_semi").select(
            "doc_id", lowercased
        )
    )

    text_pairs = join_skewed(
        duplicates.join(texts, "doc_id"),
        texts.toDF("keep_id", "winner_text"),
        "keep_id",
    )
    collisions = scratch.store(
        text_pairs.filter(col("text") != col("winner_text")).select("doc_id", "text")
    )
    keep_ids_by_text = collisions.groupBy("text").agg(
        F.max("doc_id").alias("own_winner")
    )
    return scratch.store(join_skewed(collisions, keep_ids_by_text, "text").drop("text"))
