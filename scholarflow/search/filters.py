"""Term, range and full-text filters for records. Filters are plain predicates and can be chained."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    count_distinct,
    exists,
    lit,
    lower,
    size,
    when,
)

from scholarflow.entities import Entity
from scholarflow.functions.arrays import evaluate_once
from scholarflow.functions.text import MAX_KEYWORD_LENGTH, fold, tokens
from scholarflow.operators.columns import with_column_once
from scholarflow.operators.nested import is_multi_valued, extract_path_values
from scholarflow.search.indexing import (
    folded_column,
    to_lookup_key,
    extract_lookup_keys,
    extract_text,
)


def filter_term(
    records: DataFrame,
    entity: Entity,
    path: str,
    terms: Sequence[Any],
    *,
    cleaned: bool = False,
) -> DataFrame:
    """Return records whose keyword or boolean field equals one of ``terms``.

    Fields inside arrays match on any element. For case- and accent-folded fields, the terms are folded too. Empty
    terms and capped keywords over the length limit never match. Raw and cleaned records produce the same hits.
    The predicate is pushed down to the scan for plain fields and stored keys, and also for identifiers if the
    records are known to be ``cleaned``.
    """
    oversized_terms = [
        term
        for term in terms
        if path in entity.capped_keywords and len(str(term)) > MAX_KEYWORD_LENGTH
    ]
    term_keys = [
        lit(term) for term in terms if term != "" and term not in oversized_terms
    ]
    term_keys = (
        list(map(fold, term_keys)) if path in entity.folded_keywords else term_keys
    )
    if folded_column(path) in records.columns:
        return records.filter(col(folded_column(path)).isin(term_keys))
    if is_multi_valued(records.schema, path):
        return records.filter(
            exists(
                extract_lookup_keys(records, entity, path),
                lambda key: key.isin(term_keys),
            )
        )
    is_lookup_key = cleaned and path not in entity.folded_keywords
    return records.filter(
        (col(path) if is_lookup_key else to_lookup_key(col(path), entity, path)).isin(
            term_keys
        )
    )


def filter_range(
    records: DataFrame,
    path: str,
    *,
    at_least: Any = None,
    above: Any = None,
    at_most: Any = None,
    below: Any = None,
) -> DataFrame:
    """Return records with a value at ``path`` within the given bounds. In arrays, one element must satisfy them all."""
    bounds = (
        (operator.ge, at_least),
        (operator.gt, above),
        (operator.le, at_most),
        (operator.lt, below),
    )

    def is_in_range(value: Column) -> Column:
        predicates = [
            compare(value, bound) for compare, bound in bounds if bound is not None
        ]
        return reduce(operator.and_, predicates, value.isNotNull())

    if is_multi_valued(records.schema, path):
        return records.filter(
            exists(extract_path_values(records.schema, path), is_in_range)
        )
    return records.filter(is_in_range(col(path)))


def tokenize_query(query: str) -> Column:
    """Return the query's distinct tokens, using the same tokenizer as the text fields."""
    return array_distinct(tokens(lit(query)))


def collect_query_tokens(spark: SparkSession, query: str) -> list[str]:
    """Collect the result of :func:`tokenize_query` to the driver as a list."""
    return spark.range(1).select(tokenize_query(query)).first()[0]


def count_matched_words(records: DataFrame, entity: Entity, query: str) -> Column:
    """Count the distinct query tokens that occur in each record's text fields."""
    query_tokens = tokenize_query(query)

    def count_matches(text: Column) -> Column:
        # A substring check rules out most texts and is much cheaper than tokenizing them.
        may_match = exists(query_tokens, lambda token: text.contains(token))
        return when(
            may_match, size(array_intersect(tokens(text), query_tokens))
        ).otherwise(0)

    return evaluate_once(lower(extract_text(records, entity.texts)), count_matches)


def match_text(
    records: DataFrame, entity: Entity, query: str, *, require_all: bool = False
) -> DataFrame:
    """Return records whose text fields contain any query token, adding ``n_matched`` and ``all_matched``."""
    match_counts_df = with_column_once(
        records, "n_matched", count_matched_words(records, entity, query)
    )
    return _filter_matches(match_counts_df, tokenize_query(query), require_all)


def match_indexed_text(
    index_df: DataFrame,
    query: str,
    *,
    require_all: bool = False,
    by: Sequence[str] = ("entity", "id"),
) -> DataFrame:
    """Search like :func:`match_text` using only a token index, and return ``(*by, n_matched, all_matched)``."""
    match_counts_df = (
        index_df.filter(
            col("token").isin(collect_query_tokens(index_df.sparkSession, query))
        )
        .groupBy(*by)
        .agg(count_distinct("token").cast("int").alias("n_matched"))
    )
    return _filter_matches(match_counts_df, tokenize_query(query), require_all)


def _filter_matches(
    df: DataFrame, query_tokens: Column, require_all: bool
) -> DataFrame:
    hits_df = df.filter(col("n_matched") > 0).withColumn(
        "all_matched", col("n_matched") == size(query_tokens)
    )
    return hits_df.filter("all_matched") if require_all else hits_df
