from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import struct, to_json

from scholarflow.entities import (
    AUTHORS,
    CONCEPTS,
    ENTITIES,
    INSTITUTIONS,
    VENUES,
    WORKS,
)
from scholarflow.operators import nested
from scholarflow.operators.cleaning import clean
from scholarflow.operators.conform import conform_types
from scholarflow.operators.merges import exclude_merged
from scholarflow.sources.tables import RawTables
from tests.building import get_physical_plan, records, collect_sorted_rows, create_df

# Synthetic raw records, each paired with its manually derived expected output.
GOLDEN_CASES = [
    (
        WORKS,
        """{"id": "https://cat.example/W1", "doi": "https://doi.org/10.1/a/b", "title": "T", "display_name": "T",
        "type": "", "publication_year": 2020, "cited_by_count": 0, "is_retracted": false,
        "ids": {"catalog": "https://cat.example/W1", "doi": "https://doi.org/10.1/a/b", "pmid": "p/77"},
        "host_venue": {"id": "https://cat.example/V1", "issn": ["1-2"], "url": "https://v.example/x"},
        "alternate_host_venues": [{"id": 42, "url": "https://v.example/y", "license": ""}],
        "authorships": [
            {"author": {"id": "c/A1", "orcid": null}, "raw_affiliation_string": "Dept",
             "institutions": [{"id": "c/I1", "ror": "r/0ab"}, {"id": null}]},
            {"author": {"id": "c/A2"}, "institutions": []}, null, {"author": {"id": "c/"}}],
        "concepts": [{"id": "c/C1", "wikidata": "w/Q1"}], "referenced_works": ["c/W3", "c/W2", "c/W2"],
        "related_works": ["c/W9"], "biblio": {"volume": null, "issue": ""}, "open_access": {"is_oa": false},
        "abstract_inverted_index": {"to": [0, 4], "be": [1, 5], "or": [2], "not": [3]}, "created_date": "2020"}""",
        """{"id": "W1", "doi": "10.1/a/b", "display_name": "T", "publication_year": 2020, "cited_by_count": 0,
        "is_retracted": false, "ids": {"pmid": "77"}, "host_venue": {"id": "V1"},
        "alternate_host_venues": [{"id": "42", "url": "https://v.example/y"}],
        "authorships": [
            {"author": {"id": "A1"}, "institutions": [{"id": "I1", "ror": "0ab"}, {}]},
            {"author": {"id": "A2"}}, null, {}],
        "concepts": [{"id": "C1"}], "referenced_works": ["W3", "W2", "W2"], "open_access": {"is_oa": false},
        "abstract": "to be or not to be"}""",
    ),
    (
        AUTHORS,
        """{"id": "c/A1", "orcid": "o/0-1", "display_name": " ", "works_count": 0, "cited_by_count": null,
        "ids": {"catalog": "c/A1", "orcid": "o/0-1", "mag": "12"}, "x_concepts": [{"id": "C1"}], "works_api_url": "u",
        "last_known_institution": {"id": "c/I1", "ror": "r/0ab", "country_code": "", "catalog": "c/I1"}}""",
        """{"id": "A1", "orcid": "0-1", "display_name": " ", "works_count": 0,
        "ids": {"catalog": "A1", "orcid": "0-1", "mag": 12},
        "last_known_institution": {"id": "I1", "ror": "0ab", "country_code": "", "catalog": "c/I1"}}""",
    ),
    (
        INSTITUTIONS,
        """{"id": "c/I1", "ror": "r/0ab/", "ids": {"ror": "r/0ab", "wikipedia": "wiki/AC/DC"},
        "geo": {"city": "", "latitude": null}, "associated_institutions": [{"id": "I2"}], "image_url": "u"}""",
        """{"id": "I1", "ids": {"ror": "0ab", "wikipedia": "DC"}, "geo": {}}""",
    ),
    (
        VENUES,
        """{"id": "c/V1", "publisher": "", "ids": {"catalog": "c/V1", "wikidata": "w/Q5"},
        "x_concepts": [{"id": "C1"}], "works_api_url": "u", "created_date": "2020-01-01"}""",
        """{"id": "V1", "ids": {"catalog": "V1", "wikidata": "w/Q5"}, "created_date": "2020-01-01"}""",
    ),
    (
        CONCEPTS,
        """{"id": "c/C2", "wikidata": "w/Q2", "level": 1, "ids": {"wikipedia": "wiki/Wave%20optics"},
        "ancestors": [{"id": "c/C1", "wikidata": "w/Q1/", "level": 0}], "counts_by_year": [],
        "international": {"display_name": {"fr": "optique"}}, "related_concepts": [{"id": "C3"}]}""",
        """{"id": "C2", "wikidata": "Q2", "level": 1, "ids": {"wikipedia": "Wave%20optics"},
        "ancestors": [{"id": "C1", "wikidata": "", "level": 0}],
        "international": {"display_name": {"fr": "optique"}}}""",
    ),
]

ORDER_SCHEMA = "id int, `a.b` string, box struct<tag string>, items array<struct<parts array<struct<url string, n int>>>>"
SAMPLE_ORDER = {
    "id": 0,
    "a.b": "",
    "box": {"tag": ""},
    "items": [{"parts": [{"url": "x/1", "n": 1}, None]}, None, {}],
}


def collect_as_dicts(df):
    return [json.loads(row[0]) for row in df.select(to_json(struct("*"))).collect()]


@pytest.mark.parametrize(
    ("entity", "raw", "stored"),
    GOLDEN_CASES,
    ids=[case[0].name for case in GOLDEN_CASES],
)
def test_clean_applies_entity_rules(spark, entity, raw, stored):
    assert collect_as_dicts(
        clean(records(spark, entity, [json.loads(raw)]), entity)
    ) == [json.loads(stored)]


def test_clean_preserves_unknown_columns_and_falls_back_to_existing_abstract(spark):
    schema = "id string, extra string, abstract string, abstract_inverted_index map<string, array<int>>"
    raw_df = create_df(
        spark, schema, [("c/W1", "x/y", "old", {}), ("c/W2", "", "old", {"new": [0]})]
    )
    assert collect_sorted_rows(clean(raw_df, WORKS)) == [
        ("W1", "x/y", "old"),
        ("W2", None, "new"),
    ]


def test_clean_applies_source_specific_rules(spark):
    entity = WORKS.for_source(doi_resolver="https://r.example/", own_id_field="own")
    raw_df = records(
        spark,
        entity,
        [
            {
                "id": "c/W1",
                "doi": "https://r.example/10.1/a",
                "ids": {"own": "c/W1", "mag": 1},
            }
        ],
    )
    assert collect_as_dicts(clean(raw_df, entity)) == [
        {"id": "W1", "doi": "10.1/a", "ids": {"mag": 1}}
    ]


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_clean_plan_has_no_shuffle_or_python_udfs(spark, sample_dir, entity):
    plan = get_physical_plan(clean(RawTables(spark, sample_dir)[entity.name], entity))
    assert "Exchange" not in plan and "Python" not in plan


def test_drop_fields_removes_emptied_structs_and_ignores_missing_paths(spark):
    result_df = nested.drop_fields(
        create_df(spark, ORDER_SCHEMA, [SAMPLE_ORDER]),
        ["box.tag", "items.parts.n", "absent.path", "id.x"],
    )
    assert collect_as_dicts(result_df) == [
        {"id": 0, "a.b": "", "items": [{"parts": [{"url": "x/1"}, None]}, None, {}]}
    ]


def test_prune_empty_is_not_recursive(spark):
    orders_df = create_df(spark, ORDER_SCHEMA, [SAMPLE_ORDER]).drop("items")
    assert collect_as_dicts(nested.prune_empty(orders_df)) == [
        {"id": 0, "box": {"tag": ""}}
    ]
    assert collect_as_dicts(nested.prune_empty(orders_df, ["box"])) == [
        {"id": 0, "a.b": "", "box": {}}
    ]
    assert collect_as_dicts(nested.prune_empty(orders_df, ["box", ""])) == [{"id": 0}]


def test_nested_transforms_preserve_array_order_and_length(spark):
    shortened_df = nested.shorten_urls(
        create_df(spark, ORDER_SCHEMA, [SAMPLE_ORDER]), ["items.parts.url"]
    )
    transformed_df = nested.transform_nested(
        shortened_df, "items.parts.n", lambda n: n + 1
    )
    assert collect_as_dicts(transformed_df)[0]["items"] == [
        {"parts": [{"url": "1", "n": 2}, None]},
        None,
        {},
    ]
    assert transformed_df.select(
        nested.extract_path_values(transformed_df.schema, "items.parts.url")
    ).first()[0] == ["1"]


def test_conform_types_reports_paths_that_fail_to_cast(spark):
    rows = [
        ("12", "", [{"level": "1"}, None]),
        ("40000", "2020-13-01", [{"level": "2"}, {"level": ""}]),
    ]
    raw_df = create_df(
        spark,
        "level string, updated_date string, ancestors array<struct<level string>>",
        rows,
    )
    assert collect_as_dicts(conform_types(raw_df, CONCEPTS.types)) == [
        {"level": 12, "ancestors": [{"level": 1}, None], "misfits": []},
        {
            "ancestors": [{"level": 2}, {}],
            "misfits": ["ancestors.level", "level", "updated_date"],
        },
    ]


def test_exclude_merged_normalizes_join_keys_by_default(spark):
    raw_df = create_df(spark, "id string", [("c/X1",), ("c/X2",), ("c/X3",)])
    merged_rows = [
        ("works", "X1"),
        ("works", "c/X2"),
        ("works", "x3"),
        ("works", None),
        ("concepts", "X3"),
    ]
    merged_ids_df = create_df(spark, "entity string, id string", merged_rows * 2)
    assert collect_sorted_rows(exclude_merged(raw_df, merged_ids_df, WORKS)) == [
        ("c/X3",)
    ]
    assert collect_sorted_rows(
        exclude_merged(raw_df, merged_ids_df, WORKS, normalize_keys=False)
    ) == [("c/X1",), ("c/X3",)]
    assert exclude_merged(raw_df, merged_ids_df, CONCEPTS).count() == 3
