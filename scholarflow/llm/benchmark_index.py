"""Index benchmark spans for detecting contamination in a corpus.

Items are deduplicated into *patterns*. Items that differ only in case, whitespace or punctuation share a literal
pattern. Items with the same template form a *family*, which has one template pattern. Each pattern is indexed both in
full and as sliding windows.

A window shared by many patterns, such as an instruction before every question, is boilerplate: it does not identify
an item and is not indexed. A window that repeats within a pattern is indexed once. Each key therefore has only a few
rows, and joining a corpus with the index scales linearly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from scholarflow.llm import corpus, templates
from scholarflow.llm.batches import (
    limit_batch_size,
    to_list_array,
    lengths_to_offsets,
    ranges,
)
from scholarflow.llm.templates import KIND_MASK, SpanHasher
from scholarflow.operators.joins import join_skewed
from scholarflow.operators.ranking import first_per_key
from scholarflow.scratch import job_steps
from scholarflow.tasks import Columns, map_batches

# Pattern-level columns, denormalised onto each of the pattern's spans.
PATTERN_COLUMNS = (
    "pattern",
    "family",
    "is_template",
    "item_id",
    "n_equal",
    "n_tokens",
    "n_own",
)

_ITEMS_SCHEMA = """item_id long, tokens array<long>, literal long, literal_windows array<long>, template long,
    template_windows array<long>"""


class BenchmarkIndex(NamedTuple):
    """The two materialised tables of a benchmark index.

    ``spans`` has ``(key, whole, position, cells, *PATTERN_COLUMNS)``. A cell is ``(position, token, role, own)``: slots
    have the same ``role`` if they are equal in every item of the family, and ``own`` is true unless the token is in a
    boilerplate window. ``openings`` has the ``key`` of the first window of every pattern longer than one window.
    """

    spans: DataFrame
    openings: DataFrame


def build_index(
    benchmark: DataFrame, window: int, boilerplate_threshold: int
) -> BenchmarkIndex:
    """Index all ``(item_id, text)`` rows with at least one token. Each pattern takes its minimum ``item_id``."""
    with job_steps(benchmark.sparkSession, "benchmark") as steps:
        by_literal = _hash_items(benchmark, window).groupBy("literal")
        items = by_literal.agg(
            min_by(struct("*"), "item_id").alias("first"), count("*").alias("n_equal")
        )
        cells = steps.store(
            _explode_cells(steps.store(items.select("first.*", "n_equal")))
        )
        cells = steps.store(_flag_boilerplate(cells, window, boilerplate_threshold))

        cell = struct("position", "token", "role", "own")
        forward_frame = (
            Window.partitionBy("pattern").orderBy("position").rowsBetween(0, window - 1)
        )
        windows = cells.withColumn(
            "cells", collect_list(cell).over(forward_frame)
        ).filter("key IS NOT NULL AND NOT shared")
        windows = first_per_key(windows, ["pattern", "key"], ["position"]).withColumn(
            "whole", lit(False)
        )
        full_spans = cells.groupBy(*PATTERN_COLUMNS).agg(
            sort_array(collect_list(cell)).alias("cells")
        )
        full_spans = full_spans.withColumns(
            {"key": col("pattern"), "whole": lit(True), "position": lit(0)}
        )
        spans = full_spans.unionByName(windows.select(*full_spans.columns))
        return BenchmarkIndex(
            steps.result(spans),
            steps.result(cells.filter("position = 0").select("key").dropna()),
        )


def item_equivalence_classes(benchmark: DataFrame) -> DataFrame:
    """Return ``(item_id, class_id, family_id)``, using the minimum item id per literal pattern and per template."""
    items = _hash_items(benchmark, window=1).select("item_id", "literal", "template")
    class_aggs = F.min("item_id").alias("class_id"), min_by(
        "template", "item_id"
    ).alias("template")
    classes = items.groupBy("literal").agg(*class_aggs)
    families = classes.groupBy("template").agg(F.min("class_id").alias("family_id"))
    class_families = join_skewed(classes, families, "template")
    return join_skewed(items.drop("template"), class_families, "literal").select(
        "item_id", "class_id", "family_id"
    )


def _hash_items(benchmark: DataFrame, window: int) -> DataFrame:
    """Tokenize each item and compute literal and template hashes of its full text and of each window.

    Only items longer than ``window`` tokens get window hashes.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in limit_batch_size(batches):
            tokens, offsets = templates.tokenize(batch["text"])
            lengths = np.diff(offsets)
            n_windows = np.where(lengths > window, lengths - window + 1, 0)
            columns = {
                "item_id": batch["doc_id"],
                "tokens": to_list_array(tokens.view(np.int64), offsets),
            }
            for pattern_type in ("literal", "template"):
                hasher = SpanHasher(tokens, as_template=pattern_type == "template")
                window_hashes = hasher.at(ranges(offsets[:-1], n_windows), window)
                columns[pattern_type] = hasher.at(offsets[:-1], lengths).view(np.int64)
                columns[f"{pattern_type}_windows"] = to_list_array(
                    window_hashes.view(np.int64), lengths_to_offsets(n_windows)
                )
            yield columns

    texts = corpus.texts(benchmark.select(col("item_id").alias("doc_id"), "text"))
    return map_batches(texts, hash_batches, _ITEMS_SCHEMA).filter(size("tokens") > 0)


def _explode_cells(items: DataFrame) -> DataFrame:
    """Return one row per pattern and position, with the ``key`` and ``literal_key`` of the window starting there."""

    def explode_patterns(df: DataFrame, pattern_type: str) -> DataFrame:
        fields = {
            "token": "tokens",
            "key": f"{pattern_type}_windows",
            "literal_key": "literal_windows",
        }
        zipped = arrays_zip(
            *(col(source).alias(name) for name, source in fields.items())
        )
        patterns = df.select(
            col(pattern_type).alias("pattern"),
            col("template").alias("family"),
            lit(pattern_type == "template").alias("is_template"),
            "item_id",
            "n_equal",
            size("tokens").alias("n_tokens"),
            zipped.alias("zipped"),
        )
        exploded = patterns.select("*", posexplode("zipped").alias("position", "at"))
        return exploded.select("*", "at.*").drop("zipped", "at")

    literal_cells = explode_patterns(items, "literal")
    role = bit_xor(xxhash64("pattern", col("token").bitwiseOR(KIND_MASK))).alias("role")
    roles = literal_cells.groupBy("family", "position").agg(
        role, F.min("item_id").alias("item_id")
    )
    # Skip templates with no slots (redundant with the literal pattern) or only slots (they match any list of values).
    n_slots = size(F.filter("tokens", lambda token: token.bitwiseAND(KIND_MASK) != 0))
    templated_items = items.filter(n_slots.between(1, size("tokens") - 1))
    template_cells = explode_patterns(templated_items, "template").join(
        roles, ["family", "position", "item_id"]
    )
    return literal_cells.unionByName(template_cells, allowMissingColumns=True)


def _flag_boilerplate(
    cells: DataFrame, window: int, boilerplate_threshold: int
) -> DataFrame:
    """Add ``shared`` (window is boilerplate), ``own`` (token is outside boilerplate) and the per-pattern ``n_own``."""
    pattern_counts = (
        cells.select("key", "pattern").dropna().distinct().groupBy("key").count()
    )
    boilerplate_keys = pattern_counts.filter(
        col("count") >= boilerplate_threshold
    ).select("key", lit(True))
    for key, flag in (("key", "shared"), ("literal_key", "literally_shared")):
        cells = join_skewed(
            cells, boilerplate_keys.toDF(key, flag), key, "left"
        ).fillna(False, flag)
    by_pattern = Window.partitionBy("pattern")
    trailing_frame = by_pattern.orderBy("position").rowsBetween(1 - window, 0)
    cells = cells.withColumn("shared", col("shared") | col("literally_shared"))
    cells = cells.withColumn("own", ~bool_or("shared").over(trailing_frame))
    return cells.withColumn("n_own", count_if("own").over(by_pattern))
