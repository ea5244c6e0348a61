"""Batch tokenization of texts, using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from scholarflow.llm.batches import (
    WordCache,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
)

_WORDS_PER_CALL = 64


def get_vocabulary_path(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a vocabulary file, by default under ``TOKENIZER_DIR``. It must also exist on the executors."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Batch encoder that produces the same ids as tokenizing each full text without adding special tokens.

    A marker such as ``<|endoftext|>`` in a text is encoded as its special token, matching the library's default.

    A plain byte-level tokenizer never merges across the start of a whitespace run or the end of a run of letters, so
    texts are split at those boundaries and the ids of frequent words are cached. Other tokenizers encode full texts.
    """

    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                map(
                    _is_split_safe_marker, tokenizer.get_added_tokens_decoder().values()
                )
            )
            and all(symbol in vocabulary for symbol in ByteLevel.alphabet())
        )
        self._words = WordCache(self._encode_words, np.dtype("<u4"))

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``eos_id`` after each text, and each text's start offset."""
        if self._by_word:
            data, text_offsets = flatten_bytes(texts)
            is_word_start = _find_word_starts(data)
            is_word_start[text_offsets] = True
            word_offsets = np.flatnonzero(is_word_start)
            ids, offsets = self._words.expand(to_binary_array(data, word_offsets))
            offsets = offsets[np.searchsorted(word_offsets, text_offsets)]
        else:
            rows = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            ids = np.array([token for row in rows for token in row], "<u4")
            offsets = lengths_to_offsets(np.array(list(map(len, rows))))
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, starting a new batch wherever concatenation could merge adjacent words."""
        data, word_ends = flatten_bytes(words)
        buffer = data.tobytes()
        is_batch_boundary = ~_find_word_starts(data)[word_ends]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        ids: list[int] = []
        for start, stop in pairwise(word_ends[is_batch_boundary].tolist()):
            ids += self._tokenizer.encode_batch_fast(
                [buffer[start:stop].decode()], add_special_tokens=False
            )[0].ids
        flat_ids = np.array(ids, "<u4")
        # Each token has a known byte length, so cumulative lengths map word boundaries to token offsets.
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[flat_ids]), word_ends
        )
        return to_binary_array(flat_ids, offsets)


@lru_cache(maxsize=1)
def load_encoder(path: str) -> Encoder:
    """Return the per-process encoder, so that its word cache is reused across tasks."""
    return Encoder(path)


def _is_split_safe_marker(marker: AddedToken) -> bool:
    """Return whether a marker contains no word boundary and matches exactly its own bytes in any context."""
    is_plain = marker.content.isascii() and not (
        marker.lstrip or marker.rstrip or marker.single_word
    )
    return (
        is_plain
        and not _find_word_starts(
            np.frombuffer(marker.content.encode(), np.uint8)
        ).any()
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets, including both ends, of where a token is guaranteed to start.

    A token starts at a space or line feed after a visible character, and at a digit or common punctuation mark after
    an ASCII letter.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    before, after = data[:-1] | 0x20, data[1:]
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = is_visible[:-1] & ((after == ord(" ")) | (after == ord("\n")))
    starts[1:-1] |= (
        (before >= ord("a"))
        & (before <= ord("z"))
        & (after >= ord("!"))
        & (after <= ord("@"))
    )
    return starts
