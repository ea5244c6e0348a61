"""Column expressions for abstracts, which arrive as inverted indexes mapping each word to its positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    map_keys,
    map_values,
    repeat,
    shiftleft,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from scholarflow.functions.arrays import evaluate_once, flatten_non_null, length

_ENTRY_BITS = 32


def rebuild_abstract(inverted_index: Column) -> Column:
    """Join the words in position order with single spaces. Return null for a null or empty index.

    Gaps in the positions are ignored, and words that share a position keep their map entry order.
    """
    # Pack the position and map entry index into one long, so that the sort runs on a primitive array.
    # A null position yields a null word, which array_join skips.
    sort_keys = transform(
        map_values(inverted_index),
        lambda positions, i: transform(
            coalesce(positions, array()),
            lambda pos: shiftleft(pos.cast("bigint"), _ENTRY_BITS).bitwiseOR(i),
        ),
    )
    words = evaluate_once(
        map_keys(inverted_index),
        lambda vocabulary: transform(
            sort_array(flatten(sort_keys)),
            lambda sort_key: get(
                vocabulary, sort_key.bitwiseAND(2**_ENTRY_BITS - 1).cast("int")
            ),
        ),
    )
    return when(size(inverted_index) > 0, array_join(words, " "))


def abstract_words(inverted_index: Column) -> Column:
    """Return the abstract as an unordered bag-of-words string, which preserves term frequencies and avoids the sort."""
    repeated_words = zip_with(
        map_keys(inverted_index),
        map_values(inverted_index),
        lambda word, positions: repeat(
            concat(word, lit(" ")), length(array_compact(positions))
        ),
    )
    return array_join(repeated_words, "")


def word_positions(inverted_index: Column) -> Column:
    """Return all non-null positions in an inverted index, including duplicates."""
    return flatten_non_null(map_values(inverted_index))
