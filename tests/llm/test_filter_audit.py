from __future__ import annotations

import random
import re
from itertools import permutations

import pytest
from pyspark.sql.functions import col, lit

from scholarflow.llm import filter_audit, queries
from scholarflow.llm.filter_audit import (
    FilterFailures,
    DuplicateFilter,
    audit_filters,
    find_failures,
)
from tests.comparing import assert_matches_sql
from tests.llm.corpora import collect_by_id, documents, with_edge_case_texts


def ids(spark, values):
    return spark.createDataFrame(
        [(value,) for value in values], "doc_id long"
    ).coalesce(1)


def reference_audit(parts, failing_ids, good_ids, orders):
    """Compute the expected audit rows by applying each filter order to Python sets of document IDs."""
    rows = []
    for part in set(parts.values()):
        part_ids = {doc_id for doc_id, doc_part in parts.items() if doc_part == part}
        for order in orders:
            remaining = part_ids
            for step, name in enumerate(order, 1):
                failed = failing_ids[name] & part_ids
                unique_failures = failed.difference(
                    *(other for key, other in failing_ids.items() if key != name)
                )
                counts = map(
                    len,
                    (
                        remaining - failed,
                        remaining & failed,
                        failed - remaining,
                        unique_failures,
                        remaining & failed & good_ids,
                    ),
                )
                rows.append([part, ">".join(order), step, *counts, name])
                remaining = remaining - failed
    total_removed = {
        (row[0], row[-1]): sum(r[4] for r in rows if (r[0], r[-1]) == (row[0], row[-1]))
        for row in rows
    }
    return sorted((*row[:-1], total_removed[row[0], row[-1]], row[-1]) for row in rows)


@pytest.mark.parametrize("orders", [None, [("all", "half"), ("few", "none", "half")]])
def test_audit_counts_match_reference(spark, set_conf, orders):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    parts = {
        doc_id: rng.choice(["hot", "hot", "hot", "", "rare"]) for doc_id in range(200)
    } | {200: "single"}
    rates = {"half": 0.5, "few": 0.1, "none": 0, "all": 1, "good": 0.4}
    failing_ids = {
        name: {doc_id for doc_id in parts if rng.random() < rate}
        for name, rate in rates.items()
    }
    good_ids = failing_ids.pop("good")

    def create_dirty_ids_df(doc_ids):
        return ids(spark, [*doc_ids, *doc_ids, None, 999])

    docs = spark.createDataFrame(list(parts.items()), "doc_id long, part string")
    failures = FilterFailures(
        docs,
        {name: create_dirty_ids_df(doc_ids) for name, doc_ids in failing_ids.items()},
    )
    audit_df = audit_filters(
        failures, {"good": create_dirty_ids_df(good_ids)}, orders, separator=">"
    )
    expected = reference_audit(
        parts, failing_ids, good_ids, orders or list(permutations(failing_ids))
    )
    assert sorted(map(tuple, audit_df.collect())) == expected


def test_filters_handle_edge_case_texts(spark):
    texts = with_edge_case_texts(
        [
            "a a b b",
            "a a a b\x0bb",
            "A" + "é" * 49,
            "A" + "😀" * 48,
            "É\xa0É",
            "a]b",
            "^",
        ]
    )
    texts[2**62] += " \\"
    filters = {
        "short": filter_audit.fewer_words_than(4),
        "dull": filter_audit.distinct_word_percent_below(50),
        "loud": filter_audit.uppercase_percent_above(2),
        "marked": filter_audit.contains_any("^]\\"),
        "copy": DuplicateFilter(col("text")),
        "unknown": lit(None).cast("boolean"),
        "unknown copy": DuplicateFilter(lit(None)),
    }
    tokenized = {
        doc_id: (text or "", re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        for doc_id, text in texts.items()
    }
    expected = {
        "short": {n for n, (_, words) in tokenized.items() if len(words) < 4},
        "dull": {
            n for n, (_, words) in tokenized.items() if 2 * len(set(words)) < len(words)
        },
        "loud": {
            n
            for n, (text, _) in tokenized.items()
            if 50 * len(re.findall("[A-Z]", text)) > len(text)
        },
        "marked": {5, 6, 2**62},
        "copy": {
            n
            for n in tokenized
            if any(
                other < n and tokenized[other] == tokenized[n] for other in tokenized
            )
        },
        "unknown": set(),
        "unknown copy": set(),
    }
    failures = find_failures(
        documents(spark, texts).withColumn("part", lit(7)), filters, "source"
    )
    actual = {
        name: sorted(row.doc_id for row in failed_df.collect())
        for name, failed_df in failures.failing.items()
    }
    assert actual == {name: sorted(doc_ids) for name, doc_ids in expected.items()}
    assert collect_by_id(failures.documents, "part") == dict.fromkeys(texts, "")


def test_handles_empty_input_and_rejects_invalid_orders(spark):
    failures = find_failures(
        documents(spark, {}), {"A": filter_audit.fewer_words_than(1)}, "source"
    )
    assert audit_filters(failures).count() == 0
    for orders in ([], ["AA"], ["B"]):
        with pytest.raises(ValueError):
            audit_filters(failures, orders=orders)


def test_filter_interactions_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.filter_interactions(spark, sample_dir),
        queries.FILTER_INTERACTIONS_SQL,
        sample_dir,
    )
