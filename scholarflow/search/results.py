"""Relevance ranking, deep pagination and facet counts for search results."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from scholarflow.entities import Entity
from scholarflow.functions.text import tokens
from scholarflow.operators.merges import exclude_merged
from scholarflow.operators.ranking import SortOrder, with_global_row_number
from scholarflow.scratch import materialize
from scholarflow.search.filters import collect_query_tokens
from scholarflow.search.indexing import extract_text

# Maximum allowed offset + size for a page.
MAX_RESULT_WINDOW = 300_000_000
# Pages that end at or before this position use a top-N query instead of a full sort.
SHALLOW_WINDOW = 10_000


def page_results(
    hits: DataFrame, order: SortOrder, offset: int, size: int
) -> DataFrame:
    """Return hits ``offset + 1`` through ``offset + size`` with their ``position``, breaking ties by ``id``.

    Deep pages use a range-partitioned sort of all hits, because ``orderBy().offset().limit()`` would move every
    skipped row into a single task. Select only the columns needed for the page before calling this.
    """
    if offset < 0 or size < 0:
        raise ValueError("offset and size must not be negative")
    if offset + size > MAX_RESULT_WINDOW:
        raise ValueError(f"offset + size must not exceed {MAX_RESULT_WINDOW:,}")
    order = [*order, "id"]
    if offset + size <= SHALLOW_WINDOW:
        position = row_number().over(Window.orderBy(*order)).cast("bigint")
        ranked_hits = (
            hits.orderBy(*order).limit(offset + size).withColumn("position", position)
        )
    else:
        ranked_hits = with_global_row_number(hits, order)
    return ranked_hits.filter(col("position").between(offset + 1, offset + size))


def count_facets(hits: DataFrame, facets: Mapping[str, Column]) -> DataFrame:
    """Compute ``(facet, value, n_hits, share)`` in a single pass. Each facet must be an array of distinct values."""
    # Count every hit under an extra facet with a null name to get the total without a second scan.
    facets_with_total = {**facets, None: array(lit("all"))}
    entries = [
        struct(
            lit(name).cast("string").alias("facet"),
            values.cast("array<string>").alias("values"),
        )
        for name, values in facets_with_total.items()
    ]
    counts = materialize(
        hits.select(inline(array(*entries)))
        .select("facet", explode("values").alias("value"))
        .filter(col("value") != "")
        .groupBy("facet", "value")
        .agg(count("*").alias("n_hits"))
    )
    total = counts.filter(col("facet").isNull()).select("n_hits").scalar()
    return counts.filter(col("facet").isNotNull()).withColumn(
        "share", col("n_hits") / total
    )


def rank_by_relevance(
    records: DataFrame,
    entity: Entity,
    query: str,
    top: int = 100,
    *,
    merged_ids: DataFrame | None = None,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return ``(rank, id, score)`` for the ``top`` records matching a query, ranked by Okapi BM25.

    A single pass reduces each document to its length and query term frequencies. Merged records are excluded
    from that small table before the corpus statistics are computed from it. Scores equal to six decimal places
    are ordered by id.
    """
    query_tokens = collect_query_tokens(records.sparkSession, query)
    tf_columns = {f"tf_{index}": token for index, token in enumerate(query_tokens)}
    term_frequencies = records.select(
        "id", tokens(extract_text(records, entity.texts)).alias("tokens")
    ).select(
        "id",
        F.size("tokens").alias("length"),
        *[
            (F.size("tokens") - F.size(array_remove("tokens", token))).alias(tf)
            for tf, token in tf_columns.items()
        ],
    )
    term_frequencies = (
        term_frequencies
        if merged_ids is None
        else exclude_merged(term_frequencies, merged_ids, entity)
    )
    return _rank_by_bm25(materialize(term_frequencies), list(tf_columns), top, k1, b)


def score_postings(
    token_rows: DataFrame,
    query: str,
    n_docs: int,
    n_tokens: int,
    *,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Compute BM25 ``(id, score)`` for all hits from ``(token, id, tf, length)`` postings and corpus statistics.

    Only postings for the query tokens are read.
    """
    tf_columns = {
        f"tf_{index}": token
        for index, token in enumerate(
            collect_query_tokens(token_rows.sparkSession, query)
        )
    }
    tf_sums = [
        F.sum(when(col("token") == token, col("tf")).otherwise(0)).alias(tf)
        for tf, token in tf_columns.items()
    ]
    postings = token_rows.filter(col("token").isin(list(tf_columns.values())))
    term_frequencies = materialize(
        postings.groupBy("id").agg(F.max("length").alias("length"), *tf_sums)
    )
    doc_frequencies = term_frequencies.agg(
        count("*"), *[count_if(col(tf) > 0) for tf in tf_columns]
    ).first()[1:]
    return term_frequencies.select(
        "id",
        _bm25_score(
            dict(zip(tf_columns, doc_frequencies)), n_docs, n_tokens, k1, b
        ).alias("score"),
    )


def rounded_score() -> Column:
    """Round the score for comparison, so that floating-point summation order does not affect ties."""
    return F.round("score", 6)


def score_sort_order() -> Column:
    return rounded_score().desc()


def _rank_by_bm25(
    term_frequencies: DataFrame,
    tf_columns: Sequence[str],
    top: int,
    k1: float,
    b: float,
) -> DataFrame:
    """Rank ``(id, length, *tf_columns)`` rows by BM25. The rows must cover the entire corpus."""
    n_tokens, n_docs, *doc_frequencies = term_frequencies.agg(
        F.sum("length"), *[count_if(col(name) > 0) for name in ("length", *tf_columns)]
    ).first()
    score = _bm25_score(dict(zip(tf_columns, doc_frequencies)), n_docs, n_tokens, k1, b)
    order = [score_sort_order(), "id"]
    top_hits = (
        term_frequencies.select("id", score.alias("score"))
        .filter(col("score") > 0)
        .orderBy(*order)
        .limit(top)
    )
    return top_hits.select(
        row_number().over(Window.orderBy(*order)).alias("rank"), "id", "score"
    )


def _bm25_score(
    doc_frequencies: Mapping[str, int], n_docs: int, n_tokens: int, k1: float, b: float
) -> Column:
    """Build the BM25 expression. ``doc_frequencies`` maps each term frequency column to its document frequency."""
    saturation = k1 * (
        1 - b + b * col("length") / (n_tokens / n_docs if n_docs else 1.0)
    )
    score = lit(0.0)
    for tf, doc_frequency in doc_frequencies.items():
        idf = math.log(1 + (n_docs - doc_frequency + 0.5) / (doc_frequency + 0.5))
        score += when(
            col(tf) > 0, idf * col(tf) * (k1 + 1) / (col(tf) + saturation)
        ).otherwise(0.0)
    return score
