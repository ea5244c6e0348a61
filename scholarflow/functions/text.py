"""Tokenization for text search and normalized keys for name lookups."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    translate,
    when,
)

# Measured in code points. Longer values are stored but get no lookup key.
MAX_KEYWORD_LENGTH = 128

TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# ASCII transliterations of the Latin letters that Unicode does not decompose into a base letter and accents.
LETTER_TRANSLITERATIONS = {
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "ø": "o",
    "ł": "l",
    "đ": "d",
    "ð": "d",
    "þ": "th",
}

# The Unicode blocks that contain precomposed Latin letters.
LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))


def tokens(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving accents. Return null for null input."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


@cache
def _build_base_letter_map() -> dict[str, str]:
    base_letters = {}
    for letter in (chr(code_point) for block in LATIN_BLOCKS for code_point in block):
        base, *accents = unicodedata.normalize("NFD", letter)
        if (
            accents
            and letter.islower()
            and (base.isascii() or base in LETTER_TRANSLITERATIONS)
        ):
            base_letters[letter] = base
    return base_letters


def fold(text: Column | str) -> Column:
    """Lowercase text and fold Latin letters to ASCII, preserving other scripts, combining marks and whitespace."""
    base_letters = _build_base_letter_map()
    # The dotted capital I is the only letter whose lowercase form is no longer precomposed.
    lowercased = lower(replace(text, lit("İ"), lit("I")))
    folded = translate(
        lowercased, "".join(base_letters), "".join(base_letters.values())
    )
    for letter, replacement in LETTER_TRANSLITERATIONS.items():
        folded = replace(folded, lit(letter), lit(replacement))
    return folded


def exact_key(value: Column) -> Column:
    """Return the value as a lookup key, or null if it exceeds ``MAX_KEYWORD_LENGTH``. It is never truncated."""
    return when(length(value) <= MAX_KEYWORD_LENGTH, value)


def normalized_key(value: Column) -> Column:
    """Return a case- and accent-insensitive lookup key, or null if the original value is too long."""
    return fold(exact_key(value))
