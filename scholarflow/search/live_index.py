"""The search index for stored records, updated in the same commit as each write to those records.

    tokens     (token, id, field, tf, length)   range-partitioned by token; ``length`` is the record's total token count
    keywords   (field, value, id)               range-partitioned by field and value, for paths that traverse arrays
    lengths    (id, length)                     one row per indexed record
    retired    (id, length)                     one tombstone per indexed record that was replaced or deleted

Every row stores its write number in ``_write`` and stays live until a later write tombstones its id. Writes are thus
append-only: each tokenizes its own records and reads no existing tokens or keywords. The corpus statistics needed for
relevance scoring are stored in the manifest. Tombstoned rows are purged once they make up a large share of the index.
Until then, a search with few hits looks up only the tombstones for those ids.

Each write stores its tokens and its keywords as separate sorted *runs* of files, and a search opens only the files
whose range covers its tokens or values. Sorting the dataset merges all runs into one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    struct,
)

from scholarflow.concurrency import run_concurrently
from scholarflow.entities import Entity
from scholarflow.functions.arrays import value_counts
from scholarflow.functions.text import tokens
from scholarflow.operators.joins import (
    VALUES_PER_FILTER,
    collect_values_if_small,
    get_shuffle_partitions,
    estimate_num_tasks,
    filter_by_values,
)
from scholarflow.scratch import temporary_folder, materialize_parquet
from scholarflow.search.index_files import (
    IndexFilter,
    has_single_value_file,
    split_into_ranges,
)
from scholarflow.search.indexing import extract_lookup_keys
from scholarflow.search.keywords import get_array_keyword_paths
from scholarflow.sinks.manifests import Part
from scholarflow.sinks.states import PendingCommit, DatasetState, find_small_write_parts

# Rewrite the index when the ratio of tombstones to live records exceeds this threshold.
MAX_RETIRED_RATIO = 0.5

TOKENS = "tokens"
KEYWORDS = "keywords"
LENGTHS = "lengths"
RETIRED = "retired"

_SCHEMAS = {
    TOKENS: "token string, id string, field string, tf bigint, length bigint, _write int",
    KEYWORDS: "field string, value string, id string, _write int",
    LENGTHS: "id string, length bigint, _write int",
    RETIRED: "id string, length bigint, _write int",
}
_RANGE_COLUMNS = {TOKENS: ("token",), KEYWORDS: ("field", "value")}


@dataclass(frozen=True)
class IndexedState:
    """The index tables for one dataset state. If no index is stored, they are computed from the records."""

    state: DatasetState
    entity: Entity

    def tokens(self, index_filter: IndexFilter | None = None) -> DataFrame:
        if self.state.is_indexed:
            return _read_live_rows(self.state, TOKENS, index_filter).drop("_write")
        return _apply_index_filter(
            _build_token_rows(_count_words(self.state.rows(), self.entity)),
            index_filter,
        )

    def keywords(
        self, path: str, index_filter: IndexFilter = IndexFilter()
    ) -> DataFrame:
        """Return distinct ``(value, id)`` rows, optionally filtered, for a path from ``get_array_keyword_paths``."""
        path_filter = index_filter.within("field", path)
        if self.state.is_indexed:
            return _read_live_rows(self.state, KEYWORDS, path_filter).select(
                "value", "id"
            )
        return path_filter.keep(
            _build_keyword_rows(self.state.rows(), self.entity)
        ).select("value", "id")

    def rare_words(self, words: Sequence[str]) -> list[str]:
        """Return ``words``, excluding those frequent enough to fill an entire index file."""
        parts = self.state.parts(TOKENS)
        return [word for word in words if not has_single_value_file(word, parts)]

    def totals(self) -> tuple[int, int]:
        """Return the number of records with at least one token and the total token count."""
        if self.state.is_indexed:
            return self.state.total("texts"), self.state.total("tokens")
        counts = _compute_corpus_stats(_count_words(self.state.rows(), self.entity))
        return counts["texts"], counts["tokens"]


@dataclass(frozen=True)
class LiveIndex:
    """Index writer used by ``Dataset`` to maintain an entity's search index."""

    entity: Entity

    def follow(
        self,
        draft: PendingCommit,
        added_records: DataFrame | None,
        superseded_ids: DataFrame | None,
    ) -> None:
        # Without text fields or keyword arrays, searches read the records directly and need no index.
        if not (
            self.entity.texts
            or get_array_keyword_paths(self.entity, draft.state.schema)
        ):
            return
        tasks = (
            []
            if superseded_ids is None
            else [partial(self._retire, draft, superseded_ids)]
        )
        if added_records is not None:
            tasks += [
                partial(self._add_texts, draft, added_records),
                partial(self._add_keywords, draft, added_records),
            ]
        draft.put(chain.from_iterable(run_concurrently(draft.state.spark, *tasks)))

    def tidy(self, draft: PendingCommit, sort: bool) -> None:
        state = draft.state
        if _count_retired(state) > MAX_RETIRED_RATIO * state.total("records") or (
            sort and not _is_single_sorted_run(state)
        ):
            parts_to_replace = {
                kind: state.parts(kind) for kind in (TOKENS, KEYWORDS, LENGTHS)
            }
            tasks = [
                partial(_write, draft, _read_live_rows(state, kind), kind)
                for kind in parts_to_replace
            ]
            parts_to_replace[RETIRED] = state.parts(RETIRED)
        else:
            parts_to_replace = {
                kind: small_parts
                for kind in _SCHEMAS
                if (
                    small_parts := find_small_write_parts(
                        state.parts(kind), draft.layout
                    )
                )
            }
            tasks = [
                partial(_write, draft, _scan_index_parts(state, kind, parts), kind)
                for kind, parts in parts_to_replace.items()
            ]
        if tasks:
            draft.put(chain.from_iterable(run_concurrently(state.spark, *tasks)))
            draft.supersede(list(chain.from_iterable(parts_to_replace.values())))

    def _add_texts(self, draft: PendingCommit, records: DataFrame) -> list[Part]:
        with temporary_folder(draft.state.spark, "words") as folder:
            # Materialize first: tokenization is expensive, and a range sort would evaluate it twice.
            token_counts = materialize_parquet(
                _count_words(records, self.entity), f"{folder}/rows"
            )
            tables = {
                TOKENS: _build_token_rows(token_counts),
                LENGTHS: token_counts.select("id", "length"),
            }
            tasks = [
                partial(_write, draft, _with_write_number(rows, draft), kind)
                for kind, rows in tables.items()
            ]
            return list(
                chain.from_iterable(run_concurrently(draft.state.spark, *tasks))
            )

    def _add_keywords(self, draft: PendingCommit, records: DataFrame) -> list[Part]:
        return _write(
            draft,
            _with_write_number(_build_keyword_rows(records, self.entity), draft),
            KEYWORDS,
        )

    def _retire(self, draft: PendingCommit, ids: DataFrame) -> list[Part]:
        return _write(
            draft,
            _with_write_number(
                filter_by_values(_read_live_rows(draft.state, LENGTHS), "id", ids),
                draft,
            ),
            RETIRED,
        )


def compute_token_stats(token_rows: DataFrame, revised_ids: DataFrame) -> DataFrame:
    """Aggregate tokens to ``(field, token, n_records, n_revised, n_occurrences)``. ``revised_ids`` must be distinct."""
    flagged = token_rows.join(
        revised_ids.select("id", lit(True).alias("revised")), "id", "left"
    )
    return flagged.groupBy("field", "token").agg(
        F.count("*").alias("n_records"),
        F.count("revised").alias("n_revised"),
        F.sum("tf").alias("n_occurrences"),
    )


def _scan_index_parts(
    state: DatasetState, kind: str, parts: Sequence[Part]
) -> DataFrame:
    return state.scan_index(parts, _SCHEMAS[kind])


def _apply_index_filter(rows: DataFrame, index_filter: IndexFilter | None) -> DataFrame:
    return index_filter.keep(rows) if index_filter else rows


def _count_retired(state: DatasetState) -> int:
    return -sum(part.counts["records"] for part in state.parts(RETIRED))


def _is_single_sorted_run(state: DatasetState) -> bool:
    runs = [{part.folder for part in state.parts(kind)} for kind in _RANGE_COLUMNS]
    return max(map(len, runs)) <= 1 and not state.parts(RETIRED)


def _read_live_rows(
    state: DatasetState, kind: str, index_filter: IndexFilter | None = None
) -> DataFrame:
    rows = _apply_index_filter(
        _scan_index_parts(
            state, kind, (index_filter or IndexFilter()).files(state.parts(kind))
        ),
        index_filter,
    )
    if not (parts := state.parts(RETIRED)):
        return rows
    tombstones = _scan_index_parts(state, RETIRED, parts).select(
        col("id").alias("_retired"), col("_write").alias("_retired_by")
    )
    if (
        index_filter
        and _count_retired(state) > VALUES_PER_FILTER
        and (hit_ids := collect_values_if_small(rows.select("id"))) is not None
    ):
        tombstones = tombstones.filter(col("_retired").isin(hit_ids))
    is_superseded = (col("id") == col("_retired")) & (
        col("_write") < col("_retired_by")
    )
    return rows.join(tombstones, is_superseded, "left_anti")


def _with_write_number(rows: DataFrame, draft: PendingCommit) -> DataFrame:
    return rows.withColumn("_write", lit(draft.state.number))


def _write(draft: PendingCommit, rows: DataFrame, kind: str) -> list[Part]:
    """Write a sorted index table. Lengths add to the corpus totals and tombstones subtract; both are omitted if empty."""
    layout = draft.layout
    if range_columns := _RANGE_COLUMNS.get(kind):
        options = (
            {"parquet.page.row.count.limit": layout.rows_per_group}
            if layout.rows_per_group
            else {}
        )
        run = draft.write(_sort_index_rows(rows, *range_columns, "id"), kind, options)
        written_rows = _scan_index_parts(draft.state, kind, [run])
        return (
            split_into_ranges(run, written_rows, range_columns)
            if len(written_rows.inputFiles()) > 1
            else [run]
        )
    # Parquet statistics check only the min and max of a long id list, whereas Bloom filters test each id.
    options = replace(layout, bloom_filters=lambda _: ["id"]).parquet_options(
        rows.schema
    )
    part = draft.write(rows.sortWithinPartitions("id"), kind, options)
    sign = -1 if kind == RETIRED else 1
    counts = {
        name: sign * count
        for name, count in _compute_corpus_stats(
            _scan_index_parts(draft.state, kind, [part])
        ).items()
    }
    return [replace(part, counts=counts)] if counts["records"] else []


def _sort_index_rows(rows: DataFrame, *sort_columns: str) -> DataFrame:
    """Sort index rows, using more partitions than the session default if needed, since each record yields many rows."""
    if (n_tasks := estimate_num_tasks(rows.count())) <= get_shuffle_partitions(rows):
        return rows.orderBy(*sort_columns)
    return rows.repartitionByRange(n_tasks, *sort_columns).sortWithinPartitions(
        *sort_columns
    )


def _compute_corpus_stats(lengths: DataFrame) -> dict[str, int]:
    n_records, n_texts, n_tokens = lengths.agg(
        F.count("*"), count_if(col("length") > 0), F.sum("length")
    ).first()
    return {"records": n_records, "texts": n_texts, "tokens": n_tokens or 0}


def _count_words(records: DataFrame, entity: Entity) -> DataFrame:
    """Return ``(id, texts, length)``, where ``texts`` lists each ``field`` with its term frequencies in ``words``."""

    def count_field_tokens(name: str) -> Column:
        return struct(
            lit(name), value_counts(tokens(coalesce(col(name).cast("string"), lit(""))))
        )

    texts = array(
        *[count_field_tokens(name) for name in entity.texts if name in records.columns]
    )
    typed_texts = texts.cast(
        "array<struct<field string, words array<struct<token string, tf bigint>>>>"
    )
    length = aggregate(
        flatten("texts.words"),
        lit(0).cast("bigint"),
        lambda total, word: total + word["tf"],
    )
    return records.select("id", explode(array(typed_texts)).alias("texts")).withColumn(
        "length", length
    )


def _build_token_rows(token_counts: DataFrame) -> DataFrame:
    by_field = token_counts.select("id", "length", inline("texts"))
    return by_field.select("id", "length", "field", inline("words")).select(
        "token", "id", "field", "tf", "length"
    )


def _build_keyword_rows(records: DataFrame, entity: Entity) -> DataFrame:
    keys_by_path = {
        path: extract_lookup_keys(records, entity, path)
        for path in get_array_keyword_paths(entity, records.schema)
    }
    fields = [
        struct(lit(path), array_distinct(keys.cast("array<string>")))
        for path, keys in keys_by_path.items()
    ]
    typed_fields = array(*fields).cast(
        "array<struct<field string, values array<string>>>"
    )
    return records.select("id", inline(typed_fields)).select(
        "field", explode("values").alias("value"), "id"
    )
