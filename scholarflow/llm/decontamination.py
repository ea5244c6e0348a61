"""Find documents that contain benchmark items, even when numbers, names or units have been substituted.

Documents and items are normalized to templates (:mod:`scholarflow.llm.templates`), and their spans are joined on hash
keys (:mod:`scholarflow.llm.benchmark_index`). An alignment is either a full template match or a set of matching
template windows with the same offset between document and item. It is accepted if its slots are consistent: each item
value maps to a single document value, and distinct names stay distinct. Literal spans are also joined, which detects
copies that differ in letter case. Tokens covered by a literal match always count, regardless of the surrounding slots.

A fixed-size Bloom filter discards nearly all corpus spans before the shuffle. It has no false negatives; a larger
benchmark only lets more spans through to the join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
)

from scholarflow.llm import corpus, templates
from scholarflow.llm.batches import (
    TOKENIZE_BATCH_BYTES,
    limit_batch_size,
    to_list_array,
    splitmix64,
)
from scholarflow.llm.benchmark_index import PATTERN_COLUMNS, BenchmarkIndex, build_index
from scholarflow.llm.templates import KIND_MASK, TokenKind, SpanHasher
from scholarflow.operators.joins import join_skewed, union_all
from scholarflow.tasks import Columns, map_batches

# The Bloom filter has 2 ** 20 64-bit words (8 MiB), regardless of benchmark size.
BLOOM_WORD_BITS = 20

_PROBE_SHIFTS = (0, 6, 12, 18)
_TOKENS_PER_BATCH = 1 << 19
_SPANS_SCHEMA = "doc_id long, doc_position long, key long, doc_tokens array<long>"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    An item of any length matches if it occurs in full. It also matches if windows of ``window`` tokens cover
    ``min_tokens`` of its non-boilerplate tokens (or all of them, if it has fewer), and at least half of ``min_tokens``
    (or of a shorter item's length) match unchanged. Windows shared by ``boilerplate_items`` distinct items are treated
    as boilerplate and attributed to none of them. ``min_consistency`` is the minimum fraction of an alignment's
    distinct substitutions that must be conflict-free. Items with fewer than ``short_item`` tokens could match by
    chance and are flagged as short.
    """

    window: int = 8
    min_tokens: int = 13
    boilerplate_items: int = 3
    min_consistency: float = 0.9
    short_item: int = 5


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``(doc_id, contaminated, item_ids, short_item_ids, n_items, matched_tokens, changed_slots)`` per document.

    ``benchmark`` has columns ``(item_id, text)``. ``item_ids`` lists the items found in a document, and
    ``short_item_ids`` the short ones among them. Duplicate items are reported under their minimum id, but all count
    towards ``n_items``. A template match with new values is reported under the minimum id of its template family; see
    ``item_equivalence_classes`` for the members. ``matched_tokens`` counts the reported items' tokens that the document
    covers, and ``changed_slots`` counts how many of those have a different value in the document.

    A document with null or empty text is clean, and an item with null or empty text matches nothing. Long texts are
    searched in full. An empty benchmark marks every document as clean, and an empty corpus returns no rows. In both
    tables, null ids, duplicate rows and extra columns are handled as described in :mod:`scholarflow.llm.corpus`.
    """
    docs = corpus.texts(docs)
    span_matches = find_span_matches(
        docs,
        build_index(benchmark, config.window, config.boilerplate_items),
        config.window,
    )
    item_matches = _best_match_per_item(
        _filter_contained_patterns(_consistent_alignments(span_matches, config), config)
    )
    short_id = when(col("n_tokens") < config.short_item, col("item_id"))
    doc_stats = item_matches.groupBy("doc_id").agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        sort_array(collect_list(short_id)).alias("short_item_ids"),
        F.sum("n_equal").alias("n_items"),
        F.sum("matched_tokens").alias("matched_tokens"),
        F.sum(col("matched_tokens") - col("unchanged_tokens")).alias("changed_slots"),
    )
    return (
        docs.select("doc_id")
        .join(doc_stats, "doc_id", "left")
        .select(
            "doc_id",
            col("item_ids").isNotNull().alias("contaminated"),
            *(
                coalesce(name, array()).alias(name)
                for name in ("item_ids", "short_item_ids")
            ),
            *(
                coalesce(name, lit(0)).alias(name)
                for name in ("n_items", "matched_tokens", "changed_slots")
            ),
        )
    )


def find_span_matches(
    texts: DataFrame, index: BenchmarkIndex, window: int
) -> DataFrame:
    """Join the spans of ``corpus.texts`` output with the index spans. ``doc_tokens`` is set only for template spans."""
    lengths = sorted(
        length for (length,) in index.spans.select("n_tokens").distinct().collect()
    )
    # Also insert the bitwise complement of each item prefix key, to distinguish prefixes from other windows.
    keys = union_all(
        [
            index.spans.select("key"),
            index.openings,
            index.openings.selectExpr("~key AS key"),
        ]
    )
    bloom_filter = texts.sparkSession.sparkContext.broadcast(_build_bloom_filter(keys))

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in limit_batch_size(batches, max_bytes=TOKENIZE_BATCH_BYTES):
            tokens, offsets = templates.tokenize(batch["text"])
            literal_hasher = SpanHasher(tokens, as_template=False)
            for hasher in (literal_hasher, SpanHasher(tokens, as_template=True)):
                for width, starts in _candidate_spans(
                    hasher, lengths, window, bloom_filter.value
                ):
                    doc_indices = np.searchsorted(offsets, starts, "right") - 1
                    selected = np.flatnonzero(
                        starts + width <= offsets[doc_indices + 1]
                    )
                    if hasher is literal_hasher or width != window:
                        # Position matters only for template windows, so deduplicate all other spans per document.
                        dedup_keys = literal_hasher.at(
                            starts[selected], width
                        ) + splitmix64(doc_indices[selected])
                        selected = selected[
                            np.sort(np.unique(dedup_keys, return_index=True)[1])
                        ]
                    for chunk in np.array_split(
                        selected, 1 + len(selected) * width // _TOKENS_PER_BATCH
                    ):
                        yield {
                            "doc_id": batch["doc_id"].take(doc_indices[chunk]),
                            "doc_position": starts[chunk] - offsets[doc_indices[chunk]],
                            "key": hasher.at(starts[chunk], width).view(np.int64),
                            "doc_tokens": (
                                None
                                if hasher is literal_hasher
                                else _slice_token_windows(tokens, starts[chunk], width)
                            ),
                        }

    return join_skewed(
        map_batches(texts, extract_spans, _SPANS_SCHEMA), index.spans, "key"
    )


def _candidate_spans(
    hasher: SpanHasher, lengths: Sequence[int], window: int, bloom_filter: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(width, starts)`` for spans that pass the filter. Spans over ``window`` are probed only at prefix hits."""
    prefix_starts = np.empty(0, np.int64)
    for width in sorted({*lengths, *(min(length, window) for length in lengths)}):
        if width <= window:
            starts = _probe_bloom_filter(hasher.everywhere(width), bloom_filter)
            prefix_starts = starts[
                _probe_bloom_filter(~hasher.at(starts, width), bloom_filter)
            ]
        else:
            prefix_starts = prefix_starts[prefix_starts + width <= len(hasher)]
            starts = prefix_starts[
                _probe_bloom_filter(hasher.at(prefix_starts, width), bloom_filter)
            ]
        if len(starts):
            yield width, starts


def _slice_token_windows(
    tokens: np.ndarray, starts: np.ndarray, width: int
) -> pa.Array:
    return to_list_array(
        tokens[starts[:, None] + np.arange(width)].view(np.int64).ravel(),
        np.arange(len(starts) + 1) * width,
    )


def _build_bloom_filter(keys: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter: a key's high bits select a word, and its low bits select four bits in that word."""
    mask = lit(0).cast("long")
    for shift in _PROBE_SHIFTS:
        bit_index = shiftright("key", shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    by_word = keys.groupBy(
        shiftrightunsigned("key", 64 - BLOOM_WORD_BITS).alias("word")
    )
    word_indices, values = by_word.agg(bit_or(mask).alias("bits")).toArrow().columns
    words = np.zeros(1 << BLOOM_WORD_BITS, np.uint64)
    words[word_indices.to_numpy()] = values.to_numpy().view(np.uint64)
    return words


def _probe_bloom_filter(keys: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    words = bloom_filter[(keys >> 64 - BLOOM_WORD_BITS).view(np.int64)]
    indices = np.flatnonzero(words)
    for shift in _PROBE_SHIFTS:
        indices = indices[words[indices] >> (keys[indices] >> shift & 63) & 1 == 1]
    return indices


def _consistent_alignments(span_matches: DataFrame, config: MatchConfig) -> DataFrame:
    """Return ``(doc_id, *PATTERN_COLUMNS, whole, position, own, unchanged)`` per token of a consistent alignment."""
    offset = when(col("is_template"), col("doc_position") - col("position")).alias(
        "distance"
    )
    cells = span_matches.select(
        "doc_id",
        *PATTERN_COLUMNS,
        "whole",
        offset,
        "doc_tokens",
        posexplode("cells").alias("at", "cell"),
    )
    token = col("cell.token")
    kind = col("cell.token").bitwiseAND(KIND_MASK)
    doc_value = coalesce(get("doc_tokens", col("at")), token).bitwiseOR(KIND_MASK)
    covered = struct(
        "cell.position",
        "cell.own",
        (doc_value == token.bitwiseOR(KIND_MASK)).alias("unchanged"),
    )
    substitution = struct(
        "cell.role",
        doc_value.alias("value"),
        (kind == TokenKind.NAME.value).alias("is_name"),
    )
    alignments = cells.groupBy("doc_id", *PATTERN_COLUMNS, "whole", "distance").agg(
        collect_set(covered).alias("covered"),
        collect_set(
            when(col("is_template") & (kind != TokenKind.WORD.value), substitution)
        ).alias("substitutions"),
    )
    substitutions = col("substitutions")
    name_substitutions = F.filter(substitutions, lambda sub: sub["is_name"])
    n_conflicts = _count_duplicates(substitutions["role"]) + _count_duplicates(
        name_substitutions["value"]
    )
    is_consistent = size(substitutions) - n_conflicts >= config.min_consistency * size(
        substitutions
    )
    return alignments.filter(is_consistent).select(
        "doc_id", *PATTERN_COLUMNS, "whole", inline("covered")
    )


def _filter_contained_patterns(
    covered_tokens: DataFrame, config: MatchConfig
) -> DataFrame:
    def count_positions(condition: Column) -> Column:
        return size(collect_set(when(condition, col("position"))))

    coverage = covered_tokens.groupBy("doc_id", *PATTERN_COLUMNS).agg(
        bool_or("whole").alias("whole"),
        count_positions(lit(True)).alias("matched_tokens"),
        count_positions(col("own")).alias("own_tokens"),
        count_positions(col("unchanged")).alias("unchanged_tokens"),
    )
    has_min_coverage = col("own_tokens") >= greatest(
        least("n_own", lit(config.min_tokens)), lit(1)
    )
    has_min_unchanged = 2 * col("unchanged_tokens") >= least(
        "n_tokens", lit(config.min_tokens)
    )
    return coverage.filter(col("whole") | (has_min_coverage & has_min_unchanged))


def _best_match_per_item(matches: DataFrame) -> DataFrame:
    """Keep the best match per document and item. A template must cover more than every literal match in its family."""
    n_matched = col("matched_tokens")
    is_template = col("is_template")
    max_literal = F.max(when(is_template, 0).otherwise(n_matched)).over(
        Window.partitionBy("doc_id", "family")
    )
    candidates = matches.withColumn("literally", max_literal).filter(
        ~is_template | (n_matched > col("literally"))
    )
    best = F.max(
        struct("matched_tokens", "unchanged_tokens", "n_equal", "n_tokens")
    ).alias("best")
    return (
        candidates.groupBy("doc_id", "family", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.*")
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))
