"""Measure how document filters interact: what each removes in every order, and which documents only it rejects.

The texts are scanned once, and each filter is materialized as a table of the ids that fail it. The documents that pass
a prefix of an order depend only on its set of filters, so counts are computed per set rather than per order. Each row
encodes its set as a bitmask, so one left-anti or left-semi join with the id tables handles all sets at once. These joins
use the document id as the join key, and parts are pre-aggregated before the shuffle, so a large part causes no skew.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import permutations
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    from_json,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    unhex,
    when,
)

from scholarflow.concurrency import run_concurrently
from scholarflow.llm import corpus
from scholarflow.operators.joins import join_skewed, get_shuffle_partitions, union_all
from scholarflow.scratch import materialize

type Moves = Mapping[tuple[int, int], list[str]]


@dataclass(frozen=True)
class DuplicateFilter:
    """Reject documents that share a ``value`` with a lower-id document, even one that another filter removes."""

    value: Column


@dataclass(frozen=True)
class FilterFailures:
    """``documents`` holds ``(doc_id, part)``; ``failing`` maps each filter name to the ``doc_id`` rows that fail it."""

    documents: DataFrame
    failing: Mapping[str, DataFrame]


def fewer_words_than(n_words: int) -> Column:
    return size(_words()) < n_words


def distinct_word_percent_below(percent: int) -> Column:
    return 100 * size(array_distinct(_words())).cast("long") < percent * size(
        _words()
    ).cast("long")


def uppercase_percent_above(percent: int) -> Column:
    """Check whether the letters A to Z make up more than ``percent`` of the text's code points."""
    n_uppercase = regexp_count("text", lit(f"[{ascii_uppercase}]")).cast("long")
    return 100 * n_uppercase > percent * length("text").cast("long")


def contains_any(characters: str) -> Column:
    return col("text").rlike(
        "[" + "".join(f"\\x{{{ord(character):x}}}" for character in characters) + "]"
    )


def find_failures(
    docs: DataFrame, filters: Mapping[str, Column | DuplicateFilter], part: Column | str
) -> FilterFailures:
    """Evaluate all filters on the full texts in one pass, and materialize the ids that fail each.

    A filter is either a predicate on ``text`` that is true for failing documents, or a ``DuplicateFilter``. A null
    predicate result passes, as does a null ``DuplicateFilter`` value. A null text or ``part`` is treated as an empty
    string. Empty input yields empty tables. Null ids, duplicate rows and extra columns are handled as described in
    :mod:`scholarflow.llm.corpus`.
    """
    part = coalesce(
        (col(part) if isinstance(part, str) else part).cast("string"), lit("")
    )
    signals = [
        _null_to_false(rule).alias(f"signal_{index}")
        for index, rule in enumerate(filters.values())
    ]
    signals_df = materialize(
        corpus.texts(docs, part.alias("part")).select("doc_id", "part", *signals)
    )

    def find_failing_ids(index: int, rule: Column | DuplicateFilter) -> DataFrame:
        rule_df = signals_df.select("doc_id", col(f"signal_{index}").alias("signal"))
        return materialize(
            (
                _find_later_duplicates(rule_df)
                if isinstance(rule, DuplicateFilter)
                else rule_df.filter("signal")
            ).select("doc_id")
        )

    failing_dfs = run_concurrently(
        docs.sparkSession,
        *(partial(find_failing_ids, *pair) for pair in enumerate(filters.values())),
    )
    return FilterFailures(
        signals_df.select("doc_id", "part"), dict(zip(filters, failing_dfs))
    )


def audit_filters(
    failures: FilterFailures,
    labelled: Mapping[str, DataFrame] | None = None,
    orders: Iterable[Sequence[str]] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per part, order and step, including zero counts. ``orders`` defaults to all filter permutations.

    Each row has ``part``, ``filter_order`` (names joined by ``separator``), ``step`` (1-based), ``filter`` and these
    document counts for the part:

    * ``kept``: remaining after the step;
    * ``removed``: removed by the step;
    * ``redundant``: failing the step's filter, but already removed by an earlier step;
    * ``unique_fails``: failing the step's filter and no other;
    * ``<name>_lost``: removed by the step, with a ``doc_id`` in ``labelled[name]``.

    ``shapley`` is the filter's ``removed`` summed over all orders; divide by the number of orders for its Shapley value.
    Duplicate, null and unknown ids in the failing and labelled tables are ignored. A part without documents produces
    no rows. The cost doubles with each additional filter that the orders permute.
    """
    filter_bits = {name: 1 << index for index, name in enumerate(failures.failing)}
    transitions = _build_transitions(
        filter_bits, permutations(filter_bits) if orders is None else orders, separator
    )
    labelled = {
        f"{name}_lost": ids.select("doc_id") for name, ids in (labelled or {}).items()
    }
    failed_ids = union_all(
        ids.select(
            col("doc_id").alias("failed_id"), lit(filter_bits[name]).alias("failed_bit")
        )
        for name, ids in failures.failing.items()
    )

    def join_failures(df: DataFrame, mask_col: str, how: str) -> DataFrame:
        """Keep rows whose document fails any filter in their bitmask (left_semi), or none of them (left_anti)."""
        in_mask = col(mask_col).bitwiseAND(col("failed_bit")) != 0
        return df.join(failed_ids, (col("doc_id") == col("failed_id")) & in_mask, how)

    def count_measure(df: DataFrame, name: str) -> DataFrame:
        return (
            df.groupBy("part", "prefix", "bit")
            .agg(count("*").alias("n"))
            .withColumn("measure", lit(name))
        )

    # Rows are exploded only after this shuffle, which all joins reuse. Spark must not coalesce its small partitions.
    documents = failures.documents.select("doc_id", "part").repartition(
        get_shuffle_partitions(failed_ids), "doc_id"
    )
    doc_failures = join_failures(
        documents.withColumn("bit", explode(lit(list(filter_bits.values())))),
        "bit",
        "left_semi",
    )
    prefixes_by_filter = [
        [prefix for prefix, next_bit in transitions if next_bit == bit]
        for bit in filter_bits.values()
    ]

    def explode_prefixes(df: DataFrame) -> DataFrame:
        """Emit each failure once for every set of filters that can precede the failed filter."""
        prefixes = get(
            _typed_literal(prefixes_by_filter, "array<array<int>>"),
            bit_count(col("bit") - 1),
        )
        return df.withColumn("prefix", explode(prefixes))

    applied_masks = sorted({prefix | bit for prefix, bit in transitions})
    docs_by_mask = documents.withColumns(
        {"prefix": explode(lit(applied_masks)), "bit": lit(0)}
    )
    with_others_mask = doc_failures.withColumns(
        {"prefix": lit(0), "others": sum(filter_bits.values()) - col("bit")}
    )
    measure_dfs = {
        "kept": join_failures(docs_by_mask, "prefix", "left_anti"),
        "removed": join_failures(explode_prefixes(doc_failures), "prefix", "left_anti"),
        "redundant": join_failures(
            explode_prefixes(doc_failures), "prefix", "left_semi"
        ),
        "unique_fails": join_failures(with_others_mask, "others", "left_anti"),
    }
    for name, ids in labelled.items():
        measure_dfs[name] = join_failures(
            explode_prefixes(doc_failures.join(ids, "doc_id", "left_semi")),
            "prefix",
            "left_anti",
        )
    counts = materialize(
        union_all(count_measure(df, name) for name, df in measure_dfs.items())
    )
    return _expand_counts_by_order(
        failures.documents.select("part").distinct(),
        counts,
        transitions,
        filter_bits,
        list(labelled),
    )


def _words() -> Column:
    """Tokenize ``text`` on ASCII whitespace. Spark evaluates this once for all filters that use it."""
    return regexp_extract_all("text", lit(r"[^\x20\x09-\x0D]+"), 0)


def _null_to_false(rule: Column | DuplicateFilter) -> Column:
    if isinstance(rule, DuplicateFilter):
        return unhex(sha2(rule.value.cast("string"), 256))
    return coalesce(rule, lit(False))


def _find_later_duplicates(digests: DataFrame) -> DataFrame:
    groups = digests.groupBy("signal").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    return join_skewed(digests, groups.filter(col("n") > 1), "signal").filter(
        col("doc_id") > col("first")
    )


def _build_transitions(
    filter_bits: Mapping[str, int], orders: Iterable[Sequence[str]], separator: str
) -> Moves:
    """Map each ``(prefix bitmask, next filter bit)`` transition to the orders that contain it."""
    transitions = defaultdict(list)
    for order in dict.fromkeys(map(tuple, orders)):
        if len(filter_bits.keys() & order) != len(order):
            raise ValueError(
                f"the order {order} repeats a filter or names an unknown one"
            )
        for step, name in enumerate(order):
            transitions[
                sum(filter_bits[earlier] for earlier in order[:step]), filter_bits[name]
            ].append(separator.join(order))
    if not transitions or len(filter_bits) > 31:
        raise ValueError("give between 1 and 31 filters, and at least one order")
    return transitions


def _expand_counts_by_order(
    parts: DataFrame,
    counts: DataFrame,
    transitions: Moves,
    filter_bits: Mapping[str, int],
    lost_cols: list[str],
) -> DataFrame:
    """Expand the counts of each transition into one row per order that contains it."""
    names_by_bit = {bit: name for name, bit in filter_bits.items()}
    records = [
        dict(prefix=prefix, bit=bit, filter=names_by_bit[bit], orders=orders)
        for (prefix, bit), orders in transitions.items()
    ]
    transitions_array = _typed_literal(
        records,
        "array<struct<prefix int, bit int, filter string, orders array<string>>>",
    )
    grid = parts.select("part", inline(transitions_array)).withColumn(
        "after", col("prefix") + col("bit")
    )

    def pivot_measures(measures: Sequence[str], *keys: Column | str) -> DataFrame:
        totals = [
            F.sum(when(col("measure") == name, col("n"))).alias(name)
            for name in measures
        ]
        return (
            counts.filter(col("measure").isin(*measures))
            .groupBy("part", *keys)
            .agg(*totals)
        )

    count_cols = ["kept", "removed", "redundant", "unique_fails", *lost_cols]
    filled = (
        grid.join(
            pivot_measures(["removed", "redundant", *lost_cols], "prefix", "bit"),
            ["part", "prefix", "bit"],
            "left",
        )
        .join(
            pivot_measures(["kept"], col("prefix").alias("after")),
            ["part", "after"],
            "left",
        )
        .join(pivot_measures(["unique_fails"], "bit"), ["part", "bit"], "left")
        .fillna(0, count_cols)
    )
    shapley = F.sum(col("removed") * size("orders")).over(
        Window.partitionBy("part", "bit")
    )
    step = bit_count("after").alias("step")
    return filled.withColumn("shapley", shapley).select(
        "part",
        explode("orders").alias("filter_order"),
        step,
        *count_cols,
        "shapley",
        "filter",
    )


def _typed_literal(value: list, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)
