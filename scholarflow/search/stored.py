"""Search a loaded store by id, term, range, name and text while reading as little data as possible.

Predicates on scalar fields are pushed down to the Parquet scan, where statistics and Bloom filters skip row groups.
Tokens and array values are first looked up in the index. The matching records are then fetched by id, reading only
the buckets whose key range covers one of those ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    ceil,
    col,
    concat,
    concat_ws,
    count_distinct,
    explode,
    length,
    lit,
)
from pyspark.sql.types import StructType

from scholarflow.entities import Entity
from scholarflow.functions.text import MAX_KEYWORD_LENGTH, fold, tokens
from scholarflow.operators.columns import with_column_once
from scholarflow.operators.joins import (
    collect_values_if_small,
    make_value_filter,
    filter_by_values,
)
from scholarflow.operators.nested import is_multi_valued
from scholarflow.operators.ranking import with_global_row_number
from scholarflow.scratch import materialize
from scholarflow.search import filters, results
from scholarflow.search.cursors import Cursor, SortKey, page_after
from scholarflow.search.index_files import IndexFilter
from scholarflow.search.indexing import folded_column, extract_lookup_keys
from scholarflow.search.keywords import get_array_keyword_paths
from scholarflow.search.live_index import IndexedState
from scholarflow.sinks.store import Store

DISPLAY_COLUMNS = ("display_name", "cited_by_count")
MOST_CITED_ORDER = (SortKey("cited_by_count", descending=True),)


@dataclass(frozen=True)
class Search:
    """An immutable query over one entity's stored records. Each filter returns a new, narrower search.

    A search reads a consistent snapshot of the records and index, unaffected by later writes. ``hits`` holds the full
    records. Null and empty values never match. Without an index, results are the same but require scanning the records.
    """

    index: IndexedState
    conditions: tuple[Callable[[DataFrame], DataFrame], ...] = ()
    candidates: frozenset[str] | None = None

    @classmethod
    def of(cls, store: Store, entity: Entity, state: int | None = None) -> Search:
        """Create a search over all records in the latest state, or as of an earlier write."""
        return cls(IndexedState(store.records(entity).state(state), entity))

    @property
    def entity(self) -> Entity:
        return self.index.entity

    @cached_property
    def hits(self) -> DataFrame:
        return reduce(
            DataFrame.transform, self.conditions, self.index.state.rows(self.candidates)
        )

    def ids(self, *ids: str) -> Search:
        return self._among(
            str(record_id) for record_id in ids if record_id not in (None, "")
        )

    def name(self, name: str) -> Search:
        return self.term("display_name", name)

    def term(self, path: str, *terms: Any) -> Search:
        """Match records where the field or any array element equals a term. Names and publishers ignore case and accents."""
        if path == "id":
            return self.ids(*terms)
        if self._is_listed(path):
            values = [str(term) for term in terms if term is not None]
            return self._fetch(
                self.index.keywords(path, IndexFilter.equal_to("value", values))
            )
        return self._with(
            partial(
                filters.filter_term,
                entity=self.entity,
                path=path,
                terms=terms,
                cleaned=True,
            )
        )

    def term_in(self, path: str, terms: DataFrame) -> Search:
        """Like :meth:`term`, but take the terms from a single-column DataFrame of any size."""
        if path == "id":
            return self._fetch(self._keys(path, terms).toDF("id"))
        if self._is_plain(path):
            return self._with(
                make_value_filter(self._stored_path(path), self._keys(path, terms))
            )
        return self._fetch(self._entries(path, terms))

    def matches(self, path: str, terms: DataFrame) -> DataFrame:
        """Return one ``(value, id)`` row per :meth:`term_in` hit and distinct matching key."""
        if self._is_plain(path):
            return self.term_in(path, terms).hits.select(
                col(self._stored_path(path)).alias("value"), "id"
            )
        return self._only_hits(self._entries(path, terms)).select("value", "id")

    def range(self, path: str, **bounds: Any) -> Search:
        """Match records whose field satisfies the given ``at_least``, ``above``, ``at_most`` or ``below`` bounds."""
        return self._with(partial(filters.filter_range, path=path, **bounds))

    def text(self, query: str, *, require_all: bool = False) -> Search:
        """Match records whose text fields contain any query token, or all of them if ``require_all`` is set.

        If all tokens are required and the rare ones leave few candidates, those records are checked directly for the
        common tokens. This avoids reading the postings for a token like "the", which occurs in nearly every record.
        """
        query_tokens = filters.collect_query_tokens(self.index.state.spark, query)
        if (
            require_all
            and (candidate_ids := self._few_with_rare_words(query_tokens)) is not None
        ):
            missing_tokens = array_except(
                lit(query_tokens), tokens(concat_ws(" ", *self._texts))
            )
            return self._among(candidate_ids)._checked(F.size(missing_tokens) == 0)
        postings = self._tokens(IndexFilter.equal_to("token", query_tokens))
        return self._fetch(
            filters.match_indexed_text(
                postings, query, require_all=require_all, by=["id"]
            )
        )

    def phrase(self, query: str) -> Search:
        """Match records that contain the phrase in a single text field. Only records with all its tokens are checked."""

        def join_and_pad_tokens(text: Column) -> Column:
            return concat(lit(" "), array_join(tokens(text), " "), lit(" "))

        contains_phrase = reduce(
            or_,
            (
                join_and_pad_tokens(text).contains(join_and_pad_tokens(lit(query)))
                for text in self._texts
            ),
            lit(False),
        )
        return self.text(query, require_all=True)._checked(contains_phrase)

    def prefix(self, query: str) -> Search:
        """Match records with a token that starts with any query token. Tokens sharing a prefix are adjacent in the index."""
        prefixes = filters.collect_query_tokens(self.index.state.spark, query)
        return self._fetch(self._tokens(IndexFilter.starting_with("token", prefixes)))

    def facets(self, *paths: str) -> DataFrame:
        """Count hits per value of the given fields, returning ``(facet, value, n_hits, share)``."""
        keys = {
            path: array_distinct(extract_lookup_keys(self.hits, self.entity, path))
            for path in paths
        }
        return results.count_facets(self.hits, keys)

    def ranked(
        self,
        query: str,
        top: int | None = None,
        columns: Sequence[str] = DISPLAY_COLUMNS,
    ) -> DataFrame:
        """Rank hits containing any query token by BM25, returning ``(id, position, score, *columns)``.

        Results are limited to ``top`` if given. Scores use corpus statistics from all of the entity's records.
        Scores equal to six decimal places are ordered by id.
        """
        if top is not None:
            return self.ranked_after(query, None, top, columns).drop("sort_values")
        return self._shown(
            with_global_row_number(
                self._scores(query), [results.score_sort_order(), "id"]
            ),
            columns,
        )

    def ranked_after(
        self,
        query: str,
        cursor: Cursor | None,
        size: int = 100,
        columns: Sequence[str] = DISPLAY_COLUMNS,
    ) -> DataFrame:
        """Return the page of ranked hits following ``Cursor.after(hit)``. Writes change scores, so page within one state."""
        scores = self._scores(query).withColumn("rounded", results.rounded_score())
        ranked_hits = materialize(
            page_after(scores, [SortKey("rounded", descending=True)], size, cursor)
        )
        return self._shown(ranked_hits, columns, "sort_values")

    def page(
        self,
        page_number: int,
        size: int = 100,
        columns: Sequence[str] = DISPLAY_COLUMNS,
        order: Sequence[SortKey] = MOST_CITED_ORDER,
    ) -> DataFrame:
        """Return one page of hits with their ``position``. Page numbers start at 1, and ties are broken by id."""
        page_hits = results.page_results(
            self._needed(columns, order),
            _to_sort_columns(order),
            (page_number - 1) * size,
            size,
        )
        return page_hits.select("id", *columns, "position")

    def page_after(
        self,
        cursor: Cursor | None,
        size: int = 100,
        columns: Sequence[str] = DISPLAY_COLUMNS,
        order: Sequence[SortKey] = MOST_CITED_ORDER,
    ) -> DataFrame:
        """Return the page following ``Cursor.after(hit)``, or the first page without a cursor. Cost is independent of depth."""
        page_hits = page_after(self._needed(columns, order), order, size, cursor)
        return page_hits.select("id", *columns, "position", "sort_values")

    def pages(
        self,
        size: int = 100,
        columns: Sequence[str] = DISPLAY_COLUMNS,
        order: Sequence[SortKey] = MOST_CITED_ORDER,
    ) -> DataFrame:
        """Return all hits with their ``position`` and ``page`` number."""
        ranked_hits = with_global_row_number(
            self._needed(columns, order), [*_to_sort_columns(order), "id"]
        )
        return ranked_hits.select(
            "id", "position", ceil(col("position") / size).alias("page"), *columns
        )

    @property
    def _schema(self) -> StructType:
        return self.index.state.schema

    @property
    def _texts(self) -> list[Column]:
        return [
            col(name).cast("string")
            for name in self.entity.texts
            if name in self._schema.names
        ]

    def _checked(self, predicate: Column) -> Search:
        # A plain filter would be pushed down below the index lookup and tokenize every stored text.
        return self._with(
            lambda rows: with_column_once(rows, "_passes", predicate)
            .filter("_passes")
            .drop("_passes")
        )

    def _few_with_rare_words(self, query_tokens: Sequence[str]) -> list[str] | None:
        """Return ids of records with all rare tokens, or None unless few match and the query mixes rare and common tokens."""
        if (
            not 0
            < len(rare_tokens := self.index.rare_words(query_tokens))
            < len(query_tokens)
        ):
            return None
        postings = self._tokens(IndexFilter.equal_to("token", rare_tokens))
        match_counts = postings.groupBy("id").agg(count_distinct("token").alias("n"))
        return collect_values_if_small(
            match_counts.filter(col("n") == len(rare_tokens)).select("id")
        )

    def _with(self, condition: Callable[[DataFrame], DataFrame]) -> Search:
        return replace(self, conditions=(*self.conditions, condition))

    def _among(self, ids: Iterable[str]) -> Search:
        return replace(
            self,
            candidates=(
                frozenset(ids)
                if self.candidates is None
                else self.candidates & set(ids)
            ),
        )

    def _fetch(self, matches: DataFrame) -> Search:
        ids = matches.select(col("id").cast("string").alias("_found"))
        if (candidate_ids := collect_values_if_small(ids)) is not None:
            return self._among(candidate_ids)
        return self._with(
            lambda rows: rows.join(ids, col("id") == col("_found"), "left_semi")
        )

    def _only_hits(self, rows: DataFrame) -> DataFrame:
        return (
            rows.join(self.hits, "id", "left_semi")
            if self.conditions or self.candidates is not None
            else rows
        )

    def _scores(self, query: str) -> DataFrame:
        return self._only_hits(
            results.score_postings(self._postings(query), query, *self.index.totals())
        )

    def _shown(
        self, ranked_hits: DataFrame, columns: Sequence[str], *extra_columns: str
    ) -> DataFrame:
        display_rows = (
            Search(self.index)._fetch(ranked_hits).hits.select("id", *columns)
        )
        return ranked_hits.join(display_rows, "id").select(
            "id", "position", "score", *display_rows.columns[1:], *extra_columns
        )

    def _is_listed(self, path: str) -> bool:
        return path in get_array_keyword_paths(self.entity, self._schema)

    def _postings(self, query: str) -> DataFrame:
        return self._tokens(
            IndexFilter.equal_to(
                "token", filters.collect_query_tokens(self.index.state.spark, query)
            )
        )

    def _tokens(self, index_filter: IndexFilter) -> DataFrame:
        if not self.entity.texts:
            raise ValueError(f"{self.entity.name} have no text fields")
        return self.index.tokens(index_filter)

    def _stored_path(self, path: str) -> str:
        return folded_column(path) if path in self.entity.folded_keywords else path

    def _is_plain(self, path: str) -> bool:
        """Return whether the field's lookup key is stored in a scalar column."""
        if path in self.entity.folded_keywords:
            return folded_column(path) in self._schema.names
        return not is_multi_valued(self._schema, path)

    def _keys(self, path: str, terms: DataFrame) -> DataFrame:
        term = col("term")
        valid_terms = terms.toDF("term").filter(term.cast("string") != "")
        if path in self.entity.capped_keywords:
            valid_terms = valid_terms.filter(length(term) <= MAX_KEYWORD_LENGTH)
        return (
            valid_terms.select(fold(term))
            if path in self.entity.folded_keywords
            else valid_terms
        )

    def _entries(self, path: str, terms: DataFrame) -> DataFrame:
        query_keys = self._keys(path, terms).toDF("term")
        if self._is_listed(path):
            return self.index.keywords(
                path,
                IndexFilter.among(
                    "value", query_keys.select(col("term").cast("string"))
                ),
            )
        record_keys = array_distinct(extract_lookup_keys(self.hits, self.entity, path))
        return filter_by_values(
            self.hits.select(explode(record_keys).alias("value"), "id"),
            "value",
            query_keys,
        )

    def _needed(self, columns: Sequence[str], order: Sequence[SortKey]) -> DataFrame:
        paths = ["id", *columns, *(key.path for key in order)]
        return self.hits.select(
            *dict.fromkeys(path.partition(".")[0] for path in paths)
        )


def _to_sort_columns(order: Sequence[SortKey]) -> list[Column]:
    return [key.order for key in order]
