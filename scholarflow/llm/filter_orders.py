"""Choose the cheapest filter order from an audit, and report which filter removes each document in a given order.

Both functions use the tables materialized by :mod:`scholarflow.llm.filter_audit`, so the texts are not scanned again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    get,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from scholarflow.llm.filter_audit import FilterFailures
from scholarflow.operators.joins import union_all


def find_cheapest_orders(audit: DataFrame, costs: Mapping[str, int]) -> DataFrame:
    """Return ``(part, filter_order, cost, worst_cost)`` with the cheapest audited order for each part.

    A filter costs ``costs[name]`` (default 1) per input document. Integer costs keep ties exact, and ties are broken by
    the smallest ``filter_order``. Unlike sorting filters by their individual removal rates, this stays correct when
    filters reject the same documents. Duplicate rows count once, rows with a null in a required column are dropped,
    and an empty audit yields no rows. Extra columns are ignored.
    """
    steps = (
        audit.select("part", "filter_order", "step", "filter", "kept", "removed")
        .dropna()
        .distinct()
    )
    unit_cost = coalesce(
        *(when(col("filter") == name, cost) for name, cost in costs.items()), lit(1)
    )
    totals = steps.groupBy("part", "filter_order").agg(
        F.sum(unit_cost * (col("kept") + col("removed"))).alias("cost")
    )
    best = F.min(struct("cost", "filter_order")).alias("best")
    worst = F.max("cost").alias("worst_cost")
    return (
        totals.groupBy("part")
        .agg(best, worst)
        .select("part", "best.filter_order", "best.cost", "worst_cost")
    )


def apply_filter_order(failures: FilterFailures, order: Sequence[str]) -> DataFrame:
    """Return ``(doc_id, part, kept, step, filter, also_fails)`` for every document when the filters run in ``order``.

    ``filter`` is the filter that removes the document and ``step`` its 1-based position; both are null for kept
    documents. ``also_fails`` lists the later filters that the document also fails. Duplicate, null and unknown ids in
    the failing tables are ignored, as are extra columns. An empty documents table yields no rows.

    Raises:
        ValueError: If the order is empty, repeats a filter or names an unknown one.
    """
    if not order or len(failures.failing.keys() & set(order)) != len(order):
        raise ValueError(
            f"the order {order} is empty, repeats a filter or names an unknown one"
        )
    failed_steps = union_all(
        failures.failing[name].select(
            "doc_id", lit(step).alias("step"), lit(name).alias("filter")
        )
        for step, name in enumerate(order, 1)
    )
    failures_by_doc = failed_steps.groupBy("doc_id").agg(
        sort_array(collect_set(struct("step", "filter"))).alias("fails")
    )
    first_failure = get("fails", 0)
    later_filters = F.slice("fails.filter", 2, len(order))
    return (
        failures.documents.select("doc_id", "part")
        .join(failures_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            "part",
            isnull("fails").alias("kept"),
            first_failure["step"].alias("step"),
            first_failure["filter"].alias("filter"),
            coalesce(later_filters, array()).alias("also_fails"),
        )
    )
