from __future__ import annotations

from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import lit

from scholarflow.llm.filter_audit import FilterFailures, audit_filters
from scholarflow.llm.filter_orders import apply_filter_order, find_cheapest_orders

PARTS = dict.fromkeys(range(20), "web") | {20: "", 21: ""}
# A and B reject nearly the same documents, so C is the better second filter although it rejects the fewest.
FAILING_IDS_BY_FILTER = {
    "A": set(range(10)),
    "B": set(range(9)),
    "C": {9, *range(10, 16)},
}


@pytest.fixture(scope="module")
def failures(spark):
    def create_dirty_ids_df(doc_ids):
        return spark.createDataFrame(
            [(doc_id, 0) for doc_id in (*doc_ids, *doc_ids, None, 999)],
            "doc_id long, step int",
        )

    docs = spark.createDataFrame(
        list(PARTS.items()), "doc_id long, part string"
    ).withColumn("fails", lit(7))
    return FilterFailures(
        docs,
        {
            name: create_dirty_ids_df(doc_ids).coalesce(1)
            for name, doc_ids in FAILING_IDS_BY_FILTER.items()
        },
    )


@pytest.fixture(scope="module")
def audit(failures):
    return audit_filters(failures)


def reference_cost(part, order, costs):
    remaining = {doc_id for doc_id, doc_part in PARTS.items() if doc_part == part}
    total = 0
    for name in order:
        total += costs.get(name, 1) * len(remaining)
        remaining -= FAILING_IDS_BY_FILTER[name]
    return total


@pytest.mark.parametrize(("costs", "best"), [({}, "ACB"), ({"A": 50, "C": 2}, "BCA")])
def test_cheapest_order_matches_brute_force(audit, costs, best):
    expected = {}
    for part in ("web", ""):
        ranked_orders = sorted(
            (reference_cost(part, order, costs), "".join(order))
            for order in permutations(FAILING_IDS_BY_FILTER)
        )
        expected[part] = (
            ranked_orders[0][1],
            ranked_orders[0][0],
            ranked_orders[-1][0],
        )
    dirty_audit_df = (
        audit.union(audit)
        .union(audit.withColumn("kept", lit(None)))
        .withColumn("cost", lit(-1))
    )
    assert {
        row.part: tuple(row)[1:]
        for row in find_cheapest_orders(dirty_audit_df, costs).collect()
    } == expected
    assert (expected["web"][0], expected[""][0]) == (best, "ABC")


def test_document_outcomes_reconcile_with_audit(failures, audit):
    outcomes = apply_filter_order(failures, "CBA").collect()
    assert sorted((row.doc_id, row.part) for row in outcomes) == list(PARTS.items())
    for row in outcomes:
        failed_filters = [
            name for name in "CBA" if row.doc_id in FAILING_IDS_BY_FILTER[name]
        ]
        first_failure = (
            ("CBA".index(failed_filters[0]) + 1, failed_filters[0])
            if failed_filters
            else (None, None)
        )
        assert tuple(row)[2:] == (
            not failed_filters,
            *first_failure,
            failed_filters[1:],
        )
    removed_counts = {
        (row.part, row.step): row.removed
        for row in audit.filter("filter_order = 'CBA'").collect()
    }
    assert Counter((row.part, row.step) for row in outcomes if not row.kept) == Counter(
        removed_counts
    )


def test_handles_empty_input_and_rejects_invalid_orders(failures, audit):
    assert find_cheapest_orders(audit.limit(0), {}).isEmpty()
    assert apply_filter_order(
        FilterFailures(failures.documents.limit(0), failures.failing), "A"
    ).isEmpty()
    for order in ("", "AA", "AZ"):
        with pytest.raises(ValueError):
            apply_filter_order(failures, order)
