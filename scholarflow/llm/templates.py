"""Normalize texts into templates by replacing numbers, names and units with typed placeholders.

A token is a 64-bit hash of a case-folded word or number, with its kind in the two lowest bits. Whitespace and
punctuation are ignored, except for math operators between numbers, units or single letters, which are treated as
words. Any capitalized word is treated as a name unless it is a common sentence starter.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from enum import IntEnum
from functools import cache
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import regex
import xxhash

from scholarflow.llm.batches import WordCache, splitmix64, split_words


class TokenKind(IntEnum):
    WORD = 0
    NAME = 1
    NUMBER = 2
    UNIT = 3


KIND_MASK = 3

# Spelled-out numbers.
NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion""".split()
)

# Units of length, mass, volume, time, speed and currency. Spelled-out units also match with a plural "s".
UNIT_SYMBOLS = frozenset(
    "mm cm km ft mg kg lb lbs oz ml mph kph feet inches % $ € £ ¥ °".split()
)
UNIT_WORDS = frozenset(
    """millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot yard mile
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee yen degree percent""".split()
)
# Letters treated as units only when they directly follow a number.
UNIT_LETTERS = frozenset("m g l s h".split())

# Words that are capitalized because they start a sentence, not because they are names.
SENTENCE_STARTERS = frozenset(
    """a after all an and are as at before but by calculate can compute did do does each every find for from
    given how i if in is it its let of on since so suppose that the their then there these they this to we
    what when where which while who why with you""".split()
)

# Pronouns vary with the name they refer to, so they are all normalized to the same token.
PRONOUNS = frozenset("he she him her his hers himself herself".split())

# Arithmetic and comparison operators. Each string lists the common variants of one operator.
MATH_OPERATORS = ("+", "-−", "*×·", "/÷", "^", "=", "≠", "<", ">", "≤", "≥")

# Operators get the smallest token values so that a single comparison finds them all.
_OPERATOR_TOKENS = {
    symbol: operator_id << 2
    for operator_id, variants in enumerate(MATH_OPERATORS, 1)
    for symbol in variants
}

# Scripts written without spaces produce one token per character.
_TOKEN_PATTERN = regex.compile(
    r"(?V1)\d+(?:[.,]\d+)*|[%$€£¥°\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
    r"|[[\p{L}\p{M}]--[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]]+"
    f"|[{regex.escape(''.join(MATH_OPERATORS))}]"
)
_HASH_BASE = 0x9E3779B97F4A7C15


class SpanHasher:
    """Hash any token span in constant time using polynomial prefix sums.

    With ``as_template``, names, numbers and units are replaced by a placeholder for their kind. Otherwise the kind
    bits are cleared, which makes the hash case-insensitive.
    """

    def __init__(self, tokens: np.ndarray, as_template: bool):
        kinds = tokens & np.uint64(KIND_MASK)
        values = np.where(kinds, kinds, tokens) if as_template else tokens ^ kinds
        self._view = np.uint64(as_template)
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(values * _compute_powers(_HASH_BASE, len(tokens)), out=self._sums[1:])
        # Normalize each span to start at the first power, reserving the constant term for the ``as_template`` flag.
        self._shifts = _compute_powers(
            pow(_HASH_BASE, -1, 1 << 64), len(tokens) + 1
        ) * np.uint64(_HASH_BASE)

    def __len__(self) -> int:
        return len(self._sums) - 1

    def at(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        return self._between(starts, starts + widths)

    def everywhere(self, width: int) -> np.ndarray:
        return self._between(slice(None, -width), slice(width, None))

    def _between(
        self, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        return splitmix64(
            (self._sums[stops] - self._sums[starts]) * self._shifts[starts] + self._view
        )


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts and the offset of each text's first token."""
    words, word_offsets = split_words(texts)
    tokens, offsets = _words().expand(words)
    offsets = offsets[word_offsets]
    punctuation_indices = _find_punctuation_operators(tokens, offsets)
    tokens = np.delete(tokens, punctuation_indices)
    offsets = offsets - np.searchsorted(punctuation_indices, offsets)
    after_number = np.setdiff1d(
        np.flatnonzero(tokens & KIND_MASK == TokenKind.NUMBER) + 1, offsets
    )
    tokens[after_number[_is_in_words(tokens[after_number], UNIT_LETTERS)]] |= np.uint64(
        TokenKind.UNIT
    )
    return tokens, offsets


def _find_punctuation_operators(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the indices of operators used as punctuation: runs that are not between two operands of the same text."""
    operator_indices = np.flatnonzero(tokens <= max(_OPERATOR_TOKENS.values()))
    is_run_start = np.diff(operator_indices, prepend=-2) > 1
    run_ids = np.cumsum(is_run_start) - 1
    text_indices = np.searchsorted(offsets, operator_indices, "right") - 1
    before = operator_indices[is_run_start][run_ids] - 1
    after = operator_indices[np.roll(is_run_start, -1)][run_ids] + 1
    in_formula = (before >= offsets[text_indices]) & (after < offsets[text_indices + 1])
    for neighbor_indices in (before, after):
        neighbors = tokens.take(neighbor_indices, mode="clip")
        in_formula &= (neighbors & KIND_MASK >= TokenKind.NUMBER) | _is_in_words(
            neighbors, ascii_lowercase
        )
    return operator_indices[~in_formula]


def _is_in_words(tokens: np.ndarray, words: Iterable[str]) -> np.ndarray:
    return np.isin(
        tokens & ~np.uint64(KIND_MASK),
        np.array([_hash_token(word, TokenKind.WORD) for word in words], np.uint64),
    )


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


@cache
def _words() -> WordCache:
    def tokenize_words(words: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_analyse, words.to_numpy(zero_copy_only=False))), pa.large_binary()
        )

    return WordCache(tokenize_words, np.dtype("<u8"))


def _analyse(word: bytes) -> bytes:
    return b"".join(
        map(
            _classify_token,
            _TOKEN_PATTERN.findall(
                unicodedata.normalize("NFKC", word.decode(errors="replace"))
            ),
        )
    )


def _classify_token(text: str) -> bytes:
    if text in _OPERATOR_TOKENS:
        return _OPERATOR_TOKENS[text].to_bytes(8, "little")
    normalized, kind = text.casefold(), TokenKind.WORD
    if normalized in PRONOUNS:
        normalized = "he"
    elif text[0].isdigit() or normalized in NUMBER_WORDS:
        kind = TokenKind.NUMBER
    elif normalized in UNIT_SYMBOLS or normalized.removesuffix("s") in UNIT_WORDS:
        normalized = normalized.removesuffix("s")
        kind = TokenKind.UNIT
    elif text[0].isupper() and normalized not in SENTENCE_STARTERS:
        kind = TokenKind.NAME
    return _hash_token(normalized, kind).to_bytes(8, "little")


def _hash_token(normalized: str, kind: TokenKind) -> int:
    return xxhash.xxh3_64_intdigest(normalized.encode()) & ~KIND_MASK | kind
