"""Compare sketch-based approximate aggregations with exact results."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from scholarflow.analytics import estimates
from scholarflow.plans import indicators, sql
from tests.comparing import connect_duckdb


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else f"{data_root}/sf0.1"


def test_approx_distinct_authors_are_within_tolerance(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql(f"""{sql.WORKS_CTE}
        SELECT concept, coalesce(publication_year::varchar, 'all'), count(DISTINCT id), count(DISTINCT author)
        FROM wrote JOIN tag USING (id) WHERE publication_year IS NOT NULL GROUP BY concept, ROLLUP (publication_year)
    """)
    expected = sorted(exact_counts.fetchall())
    actual = sorted(
        map(tuple, indicators.approx_distinct_authors(spark, data_dir).collect())
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    errors = [
        (abs(actual_row[3] - expected_row[3]), expected_row[3])
        for actual_row, expected_row in zip(actual, expected)
    ]
    assert all(error <= max(0.15 * exact_count, 3) for error, exact_count in errors)
    assert sum(
        error <= max(0.05 * exact_count, 2) for error, exact_count in errors
    ) >= 0.95 * len(errors)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(f"""{sql.WORKS_CTE}
        SELECT publication_year, type, list(cited_by_count) FROM work WHERE cited_by_count IS NOT NULL GROUP BY ALL
    """)
    citation_counts = {
        (year, work_type): values for year, work_type, values in groups.fetchall()
    }
    actual = indicators.approx_citation_quantiles(spark, data_dir).collect()
    assert len(actual) == len(citation_counts)
    for row in actual:
        values = citation_counts[row.publication_year, row.type]
        assert row.n_works == len(values) and row.p50 <= row.p90 <= row.p99
        for name, probability in estimates.QUANTILES.items():
            assert row[name] in values
            assert (
                sum(value < row[name] for value in values)
                <= (probability + 0.001) * len(values) + 1
            )
            assert (
                sum(value <= row[name] for value in values)
                >= (probability - 0.001) * len(values) - 1
            )


def test_approx_quantiles_stay_accurate_after_sketch_compression(spark):
    works_df = spark.range(500_000).select(
        (col("id") * 7919 % 500_000).alias("cited_by_count"),
        lit(2020).alias("publication_year"),
        lit("book").alias("type"),
    )
    quantiles = estimates.citation_quantiles(works_df).first()
    assert [quantiles.p50, quantiles.p90, quantiles.p99] == pytest.approx(
        [250_000, 450_000, 495_000], abs=500
    )
