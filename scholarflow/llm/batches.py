"""Vectorised building blocks for the work on one Arrow batch inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Splitting a text into words and tokens takes about thirty times its size in working arrays.
TOKENIZE_BATCH_BYTES = 1 << 20

_MAX_CACHED_WORD_LENGTH = 32


def limit_batch_size(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = 4 << 20,
    max_rows: int = 4096,
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of limited size. A value larger than ``max_bytes`` stays whole, alone in its slice."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < len(batch):
            fitting = (
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
                - 1
                - start
            )
            n_rows = min(max(fitting, 1), max_rows)
            yield batch.slice(start, n_rows)
            start += n_rows
    # The worker outlives its task, and Arrow would keep the freed memory from the rest of the executor.
    pa.default_memory_pool().release_unused()


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``key``, so that no key spans two. The caller bounds the size of a group."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_start = int(np.searchsorted(keys, keys[-1]))
        if last_start or (held and held[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch.slice(0, last_start)])
            held = []
        held.append(batch.slice(last_start))
    if held:
        yield pa.concat_batches(held)


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """The same, with one batch for each key."""
    for batch in align_batches_by_key(batches, key):
        starts = np.flatnonzero(run_start_mask(batch[key].to_numpy()))
        yield from map(batch.slice, starts, np.diff(starts, append=len(batch)))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries end to end, and the offsets between them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The raw bytes of ``values[offsets[i]:offsets[i + 1]]`` for each ``i``, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """``values[offsets[i]:offsets[i + 1]]`` for each ``i``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def adjacent_duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Which values equal one of their neighbours."""
    starts = run_start_mask(values)
    return ~(starts & np.roll(starts, -1))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the constants of the SplitMix64 generator."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive hashes, which depends on their order."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for place, factor in enumerate(splitmix64(np.arange(width)) | np.uint64(1)):
        combined += hashes[place : place + n_windows] * factor
    return splitmix64(combined)


def split_words(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs between ASCII white space in all strings, and the offset of each string's first run."""
    parts = pc.ascii_split_whitespace(values)
    words = parts.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(filled),
        lengths_to_offsets(filled)[
            lengths_to_offsets(parts.value_lengths().to_numpy())
        ],
    )


class WordCache:
    """Turns words into short runs of numbers, and remembers the answers, since most words of a corpus recur.

    ``analyse`` maps an array of words to one with the raw bytes of each word's numbers. Words and answers are kept
    as two Arrow arrays in the order of their hashes. That takes a fraction of the memory of a dictionary, and a lookup
    costs the size of its batch rather than of the cache, so batches can be small.
    """

    def __init__(
        self,
        analyse: Callable[[pa.Array], pa.Array],
        dtype: np.dtype,
        capacity: int = 400_000,
    ):
        self._analyse = analyse
        self._dtype = np.dtype(dtype)
        self._capacity = capacity
        self._forget()

    def expand(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words end to end, and the offset of each word's first number."""
        encoded = words.cast(pa.large_binary()).dictionary_encode()
        hashes = _hash_word_bytes(encoded.dictionary)
        by_hash = np.argsort(hashes)
        slots = np.searchsorted(self._hashes[:-1], hashes[by_hash])
        is_known = np.zeros(len(hashes), bool)
        if len(self._hashes):
            is_known = pc.equal(
                self._words.take(slots), encoded.dictionary.take(by_hash)
            ).to_numpy(False)

        new = np.sort(by_hash[~is_known])
        new_words = encoded.dictionary.take(new)
        new_answers = self._analyse(new_words)
        answers = pa.concat_arrays([new_answers, self._answers.take(slots[is_known])])
        answer_of = np.empty(len(hashes), np.int32)
        answer_of[np.concatenate([new, by_hash[is_known]])] = np.arange(len(hashes))
        places = answer_of[encoded.indices.to_numpy()]

        # Frequent words are met early, so a full cache stays as it is until the texts change in kind.
        if len(self._hashes) < self._capacity:
            self._remember(hashes[new], new_words, new_answers)
        elif 2 * np.count_nonzero(places < len(new)) > max(
            len(places), self._capacity // 4
        ):
            self._forget()
        data, offsets = flatten_bytes(answers.take(places))
        return data.view(self._dtype), offsets // self._dtype.itemsize

    def _remember(self, hashes: np.ndarray, words: pa.Array, answers: pa.Array) -> None:
        room = self._capacity - len(self._hashes)
        if len(
            short := np.flatnonzero(
                pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
            )[:room]
        ):
            hashes = np.concatenate([self._hashes, hashes[short]])
            order = np.argsort(hashes, kind="stable")
            self._hashes = hashes[order]
            self._words = pa.concat_arrays([self._words, words.take(short)]).take(order)
            self._answers = pa.concat_arrays([self._answers, answers.take(short)]).take(
                order
            )

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.uint64)
        self._words = self._answers = pa.array([], pa.large_binary())


def _hash_word_bytes(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    places = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        splitmix64(np.arange(_MAX_CACHED_WORD_LENGTH)).take(places, mode="clip") * data,
        out=sums[1:],
    )
    return np.diff(sums[offsets])
