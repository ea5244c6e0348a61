"""Registry of reports that depend only on entity records and can be run by name against a loaded store."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from scholarflow.analytics import (
    affiliations,
    citations,
    collaboration,
    estimates,
    impact,
    publishing,
    quality,
    subjects,
)
from scholarflow.entities import ENTITY_BY_NAME, Entity
from scholarflow.learning.citations import predict_citations
from scholarflow.learning.subjects import classify_fields, cluster_topics
from scholarflow.learning.venues import recommend_venues
from scholarflow.search.names import match_concept_names

REPORTS = {
    report.__name__: report
    for report in (
        affiliations.affiliation_history,
        affiliations.flatten_authorships,
        affiliations.institution_output,
        citations.cocitations,
        citations.disruption,
        citations.influence,
        citations.related_works,
        citations.retracted_citations,
        collaboration.coauthor_communities,
        collaboration.coauthor_components,
        collaboration.country_collaboration,
        collaboration.top_coauthors,
        estimates.citation_quantiles,
        estimates.distinct_authors_per_concept,
        estimates.frequent_tokens,
        impact.author_impact,
        impact.field_normalized_citations,
        impact.venue_impact,
        publishing.enrich_works,
        publishing.publisher_open_access,
        quality.duplicate_dois,
        subjects.concept_closure,
        subjects.concept_trends,
        subjects.top_works_per_concept,
        classify_fields,
        cluster_topics,
        match_concept_names,
        predict_citations,
        recommend_venues,
    )
}


def run_report(name: str, load_records: Callable[[Entity], DataFrame]) -> DataFrame:
    """Run a report with its default settings, loading records for each parameter named after an entity."""
    report = REPORTS[name]
    entity_names = [
        param
        for param in inspect.signature(report).parameters
        if param in ENTITY_BY_NAME
    ]
    return report(
        **{
            entity_name: load_records(ENTITY_BY_NAME[entity_name])
            for entity_name in entity_names
        }
    )
