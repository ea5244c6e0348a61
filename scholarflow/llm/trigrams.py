"""Build a trigram index over texts, and derive the Boolean trigram query that every match of a regex satisfies.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three bytes of the
lowercased text, so one index supports both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    explode,
    flatten,
    greatest,
    length,
    lit,
    lower,
    sequence,
    substring,
    transform,
)

# A subpattern that can match more distinct strings than this is treated as unknown text.
_MAX_EXACT_STRINGS = 16
_CHUNK_BYTES = 1024


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    terms: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def holds(self, trigrams: Column) -> Column:
        """Return whether a text with the given array of ``trigrams`` satisfies the query."""
        predicates = (
            array_contains(trigrams, t) if isinstance(t, str) else t.holds(trigrams)
            for t in self.terms
        )
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            predicates,
            lit(self.needs_all),
        )


MATCH_ALL = TrigramQuery(True, ())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Return the query a text must satisfy to match ``pattern``, or ``MATCH_ALL`` if no trigram is required.

    Only syntax that Java and Python interpret identically is analyzed; any other pattern returns ``MATCH_ALL``.
    """
    if re.search(r"&&|\\v|\(\?[a-z]*[ux]", pattern) or _has_nested_char_classes(
        pattern
    ):
        return MATCH_ALL
    try:
        return _analyze_sequence(syntax.parse(pattern))[1]
    except syntax.error:
        return MATCH_ALL


def build_postings(docs: DataFrame, trigrams: Iterable[str] | None = None) -> DataFrame:
    """Build the inverted index ``(trigram, doc_id)`` from ``(doc_id, text)`` rows, optionally for ``trigrams`` only."""

    def split_into_chunks(data: Column) -> Column:
        starts = sequence(lit(1), greatest(length(data), lit(1)), lit(_CHUNK_BYTES))
        return transform(starts, lambda start: substring(data, start, _CHUNK_BYTES + 2))

    # Binding the bytes to a lambda argument keeps Spark from copying the whole text for every chunk.
    chunk_array = flatten(
        transform(array(lower("text").cast("binary")), split_into_chunks)
    )
    chunks = docs.select("doc_id", explode(chunk_array).alias("chunk")).filter(
        length("chunk") >= 3
    )
    positions = chunks.select(
        "*", explode(sequence(lit(1), length("chunk") - 2)).alias("place")
    )
    postings = positions.select(
        substring("chunk", col("place"), 3).cast("string").alias("trigram"), "doc_id"
    )
    return (
        postings
        if trigrams is None
        else postings.filter(col("trigram").isin(sorted(trigrams)))
    ).distinct()


def _has_nested_char_classes(pattern: str) -> bool:
    in_class = escaped = False
    for char in pattern:
        if not escaped and char == "[" and in_class:
            return True
        if not escaped and char in "[]":
            in_class = char == "["
        escaped = char == "\\" and not escaped
    return False


def _combine_queries(needs_all: bool, queries: Iterable[TrigramQuery]) -> TrigramQuery:
    queries = list(dict.fromkeys(queries))
    if not needs_all and MATCH_ALL in queries:
        return MATCH_ALL
    queries = [query for query in queries if query != MATCH_ALL]
    return queries[0] if len(queries) == 1 else TrigramQuery(needs_all, tuple(queries))


def _build_any_of_query(strings: set[str]) -> TrigramQuery:
    queries = (
        TrigramQuery(True, tuple(text[i : i + 3] for i in range(len(text) - 2)))
        for text in sorted(strings)
    )
    return _combine_queries(False, queries)


def _analyze_sequence(items: Sequence[tuple]) -> tuple[set[str] | None, TrigramQuery]:
    """Return the exact strings a sequence of pattern items matches (None if unknown or too many) and its query."""
    required, current_strings, is_exact = [], {""}, True
    for item in items:
        exact_strings, query = _analyze_item(*item)
        if (
            exact_strings is not None
            and len(current_strings) * len(exact_strings) <= _MAX_EXACT_STRINGS
        ):
            current_strings = {
                prefix + suffix
                for prefix in current_strings
                for suffix in exact_strings
            }
        else:
            required += [_build_any_of_query(current_strings), query]
            current_strings, is_exact = exact_strings or {""}, False
    return current_strings if is_exact else None, _combine_queries(
        True, [*required, _build_any_of_query(current_strings)]
    )


def _analyze_item(opcode: object, value) -> tuple[set[str] | None, TrigramQuery]:
    if opcode is syntax.LITERAL and value < 128:
        return {chr(value).lower()}, MATCH_ALL
    if opcode is syntax.IN and all(
        kind is syntax.LITERAL and member < 128 for kind, member in value
    ):
        return {chr(member).lower() for _, member in value}, MATCH_ALL
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}, MATCH_ALL
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if opcode is syntax.BRANCH:
        exact_strings, queries = zip(*map(_analyze_sequence, value[1]))
        return (
            None if None in exact_strings else set().union(*exact_strings)
        ), _combine_queries(False, queries)
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        exact_strings, query = _analyze_sequence(body)
        optional_strings = (
            exact_strings | {""}
            if exact_strings and (min_repeats, max_repeats) == (0, 1)
            else None
        )
        return optional_strings, query if min_repeats else MATCH_ALL
    return None, MATCH_ALL
