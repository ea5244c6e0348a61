from __future__ import annotations

import inspect
from functools import partial

from scholarflow.concurrency import run_concurrently
from scholarflow.entities import ENTITIES, ENTITY_BY_NAME
from scholarflow.operators.cleaning import clean
from scholarflow.reports import REPORTS, run_report
from scholarflow.scratch import materialize
from scholarflow.sources.tables import RawTables
from tests.comparing import assert_same_rows


def test_required_report_parameters_are_entity_names():
    for report in REPORTS.values():
        parameters = inspect.signature(report).parameters.values()
        assert {
            param.name for param in parameters if param.default is param.empty
        } <= ENTITY_BY_NAME.keys()


def test_reports_match_for_raw_and_cleaned_records(spark, odd_dir):
    """Compare reports that together read all of a work's foreign keys, its abstract and its DOI."""
    report_names = (
        "affiliation_history",
        "author_impact",
        "concept_trends",
        "duplicate_dois",
        "flatten_authorships",
        "frequent_tokens",
        "institution_output",
        "publisher_open_access",
    )
    raw_dfs = {
        entity.name: RawTables(spark, odd_dir).unmerged(entity) for entity in ENTITIES
    }
    cleaned_dfs = {
        entity.name: materialize(clean(raw_dfs[entity.name], entity))
        for entity in ENTITIES
    }

    def assert_report_matches(name):
        expected = run_report(name, lambda entity: raw_dfs[entity.name]).collect()
        assert expected
        assert_same_rows(
            run_report(name, lambda entity: cleaned_dfs[entity.name]).collect(),
            expected,
        )

    run_concurrently(
        spark, *[partial(assert_report_matches, name) for name in report_names]
    )
