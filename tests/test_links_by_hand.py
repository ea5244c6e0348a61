"""Tests for link resolution and record comparison jobs, with expected results computed by hand.

The synthetic catalogue contains many ties and nulls. W7 is merged into W2, and W8 into W7.
W10 and W11 form a merge cycle. W1 and W4 are retracted.
"""

from __future__ import annotations

import pytest

from scholarflow.entities import (
    AUTHORS,
    CONCEPTS,
    ENTITIES,
    INSTITUTIONS,
    VENUES,
    WORKS,
)
from scholarflow.plans import indicators, networks, quality, search
from tests.building import records, collect_sorted_rows, create_df
from tests.comparing import assert_same_rows
from tests.test_jobs_by_hand import make_work

LONGEST, TOO_LONG = "é" * 128, "x" * 129
CATALOGUE = {
    WORKS.name: [
        make_work(
            "W1",
            2020,
            "c/V1",
            [("A1", ["I1", "I2"]), ("c/A1", ["I1"])],
            None,
            {"C2": 0.9, "C1": 0.9},
            "Wave optics, WAVE",
            cited_by_count=10,
            is_retracted=True,
            doi="https://doi.example/10.1/a",
            ids={"pmid": "p/7"},
        ),
        make_work(
            "W2",
            2020,
            "V1",
            [("A2", ["I1", "I2", "I3"]), (None, [])],
            ["c/W1", "W1", "W2", "W7", "W9", None, "c/"],
            {"C2": None, "c/C1": 0.1, "C1": 0.2},
            "optics of the wave",
            cited_by_count=4,
            doi="10.1/a",
        ),
        make_work(
            "W3",
            2020,
            None,
            [("A1", ["I1"])],
            ["W8", "W4", "W1"],
            {"C1": None, "C3": 1.0, "C9": 1.0},
            None,
            cited_by_count=4,
            is_retracted=False,
            doi="HTTPS://DOI.EXAMPLE/10.1/a",
        ),
        make_work(
            "W4",
            None,
            "V2",
            [("A3", ["I1", "I2"])],
            ["W1", "W6"],
            {"C1": 1.0},
            "Óptics wave",
            cited_by_count=7,
            is_retracted=True,
            doi="",
        ),
        make_work(
            "W5", 2021, None, [], ["W10", "W7"], {"C2": 0.5}, "wave", cited_by_count=0
        ),
        make_work("W6", 2020, None, [("A2", ["I2", "I4"])], [], {"C1": 1.0}, ""),
        make_work(
            "W7",
            2020,
            "V1",
            [("A1", ["I1", "I2"])],
            ["W2"],
            {"C1": 1.0},
            "wave optics",
            cited_by_count=99,
            is_retracted=True,
        ),
    ],
    AUTHORS.name: [
        {
            "id": "c/A1",
            "display_name": "Ana",
            "orcid": "o/1",
            "works_count": 1,
            "last_known_institution": {"id": "c/I1", "catalog": "c/I1"},
        },
        {"id": "c/A2", "display_name": "", "orcid": "o/"},
        {"id": "c/A3", "display_name": "Cy", "cited_by_count": 1},
        {"id": "c/A4"},
    ],
    INSTITUTIONS.name: [
        {
            "id": "c/I1",
            "country_code": "XB",
            "works_count": 5,
            "ror": "r/1",
            "wikidata": "w/Q1",
            "ids": {"catalog": "c/I1", "wikipedia": "w/AC/DC?x"},
        },
        {"id": "c/I2", "country_code": "XA", "ror": "r/1", "ids": {"wikidata": "w/"}},
        {"id": "c/I3", "country_code": ""},
        {"id": "c/I4", "ids": {"catalog": TOO_LONG}},
    ],
    VENUES.name: [
        {
            "id": "c/V1",
            "works_count": 9,
            "ids": {"catalog": f"c/{LONGEST}", "wikidata": "w/Q2"},
        },
        {"id": "c/V2"},
    ],
    CONCEPTS.name: [
        {
            "id": "c/C1",
            "level": 0,
            "display_name": "Wave Optics",
            "wikidata": "w/Q1",
            "works_count": 2,
        },
        {
            "id": "c/C2",
            "level": 0,
            "display_name": "wave wave",
            "ancestors": [{"id": "C1"}, None, {"id": "c/C1"}, {"id": TOO_LONG}],
        },
        {"id": "c/C3", "level": 1, "display_name": "?!"},
        {"id": "c/C4"},
    ],
}
PREVIOUS_AUTHORS = [
    {
        "id": "A1",
        "display_name": "Ana",
        "orcid": "1",
        "works_count": 1,
        "last_known_institution": {"id": "I1"},
    },
    {"id": "c/A2", "works_count": 2, "cited_by_count": 3},
    {"id": "c/A3", "display_name": "cy", "cited_by_count": 1},
    {"id": "c/A5", "cited_by_count": 2},
    {"id": "c/A6"},
]
MERGE_ROWS = [
    ("works", "c/W7", "W2", "2022-01-01"),
    ("works", "W7", "W1", None),
    ("works", "W8", "W9", "2022-01-01"),
    ("works", "W8", "W7", "2022-01-01"),
    ("works", "W10", "W11"),
    ("works", "W11", "W10"),
    ("works", None, "W1"),
    *[
        ("authors", "A3"),
        ("authors", "c/A5"),
        ("venues", "V2"),
        ("venues", "A6"),
        ("institutions", "I2"),
    ],
    ("concepts", "C1"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("links")
    table_dfs = {
        entity.name: records(spark, entity, CATALOGUE[entity.name])
        for entity in ENTITIES
    }
    table_dfs["authors_previous"] = records(spark, AUTHORS, PREVIOUS_AUTHORS)
    table_dfs["merged_ids"] = create_df(
        spark,
        "entity string, id string, merge_into_id string, merge_date date",
        MERGE_ROWS,
    )
    for name, df in table_dfs.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_snapshot_diff(spark, tables):
    assert collect_sorted_rows(quality.snapshot_diff(spark, tables)) == [
        ("A2", "changed", "cited_by_count,works_count", 3, None),
        ("A3", "changed", "display_name", 1, 1),
        ("A4", "added", None, None, None),
        ("A5", "merged", None, 2, None),
        ("A6", "deleted", None, None, None),
    ]


def test_reconcile_counts(spark, tables):
    assert collect_sorted_rows(quality.reconcile_counts(spark, tables)) == [
        ("authors", "A1", 1, 2, -1, 14),
        ("authors", "A2", None, 2, None, 4),
        ("authors", "A4", None, 0, None, 0),
        ("concepts", "C1", 2, 5, -3, 25),
        ("concepts", "C2", None, 3, None, 14),
        ("concepts", "C3", None, 1, None, 4),
        ("concepts", "C4", None, 0, None, 0),
        ("institutions", "I1", 5, 4, 1, 25),
        ("institutions", "I3", None, 1, None, 4),
        ("institutions", "I4", None, 1, None, 0),
        ("venues", "V1", 9, 2, 7, 14),
    ]


def test_external_id_crosswalk(spark, tables):
    assert collect_sorted_rows(quality.external_id_crosswalk(spark, tables)) == [
        ("authors", "A1", "orcid", "1", 1),
        ("concepts", "C1", "wikidata", "Q1", 1),
        ("institutions", "I1", "ror", "1", 2),
        ("institutions", "I1", "wikidata", "Q1", 1),
        ("institutions", "I1", "wikipedia", "DC?x", 1),
        ("institutions", "I2", "ror", "1", 2),
        ("works", "W1", "doi", "10.1/a", 2),
        ("works", "W1", "pmid", "7", 1),
        ("works", "W2", "doi", "10.1/a", 2),
        ("works", "W3", "doi", "HTTPS://DOI.EXAMPLE/10.1/a", 1),
    ]


def test_country_collaboration(spark, tables):
    """XA and XB collaborate on W1 and W2, and each has one other work in 2020. W4 has a null publication year."""
    assert_same_rows(
        indicators.country_collaboration(spark, tables).collect(),
        [(2020, "XA", "XB", 2, 2 / 3)],
    )


def test_top_works_per_concept(spark, tables):
    assert collect_sorted_rows(indicators.top_works_per_concept(spark, tables)) == [
        ("C1", 1, "Wave Optics", "W2", 4),
        ("C1", 2, "Wave Optics", "W3", 4),
        ("C2", 1, "wave wave", "W2", 4),
        ("C2", 2, "wave wave", "W5", 0),
        ("C3", 1, "?!", "W3", 4),
    ]


def test_field_normalized_citations(spark, tables):
    expected = [
        ("W1", "C1", 2020, 3, 10 / 6, 2.5 / 3),
        ("W2", "C1", 2020, 3, 4 / 6, 1 / 3),
        ("W3", "C1", 2020, 3, 4 / 6, 1 / 3),
        ("W5", "C2", 2021, 1, None, 0.5),
    ]
    assert_same_rows(
        indicators.field_normalized_citations(spark, tables).collect(), expected
    )


def test_retracted_citations(spark, tables):
    assert collect_sorted_rows(networks.retracted_citations(spark, tables)) == [
        ("W2", 3, 1, "W1"),
        ("W3", 3, 2, "W1,W4"),
    ]


def test_redirect_citations(spark, tables):
    assert collect_sorted_rows(networks.redirect_citations(spark, tables)) == [
        ("W1", 3, 3, 0),
        ("W2", 0, 2, 2),
        ("W3", 0, 0, 0),
        ("W4", 1, 1, 0),
        ("W5", 0, 0, 0),
        ("W6", 1, 1, 0),
    ]


def test_citation_edges(spark, tables):
    found = "found"
    merged = "merged"
    missing = "missing"
    blank = "blank"
    references_by_work = {
        "W2": [("W1", found)] * 2
        + [("W2", found), ("W7", merged), ("W9", missing), (None, blank), ("", blank)],
        "W3": [("W8", merged), ("W4", found), ("W1", found)],
        "W4": [("W1", found), ("W6", found)],
        "W5": [("W10", merged), ("W7", merged)],
    }
    expected = [
        (citing_id, position, *ref)
        for citing_id, refs in references_by_work.items()
        for position, ref in enumerate(refs, 1)
    ]
    assert collect_sorted_rows(networks.citation_edges(spark, tables)) == expected


def test_match_concept_names(spark, tables):
    assert collect_sorted_rows(search.match_concept_names(spark, tables)) == [
        ("C1", "W1", 2, True),
        ("C1", "W2", 2, True),
        ("C2", "W1", 1, True),
        ("C2", "W2", 1, True),
        ("C2", "W4", 1, False),
        ("C2", "W5", 1, True),
    ]


def test_flatten_paths(spark, tables):
    expected_counts = {
        ("concepts", "C2", "ancestors.id"): {"C1": 2},
        ("works", "W2", "authorships.author.id"): {"A2": 1},
        ("works", "W2", "authorships.institutions.id"): {"I1": 1, "I2": 1, "I3": 1},
        ("works", "W2", "concepts.id"): {"C1": 2, "C2": 1},
        ("works", "W2", "referenced_works"): {"W1": 2, "W2": 1, "W7": 1, "W9": 1},
        ("works", "W7", "authorships.author.id"): {"A1": 1},
        ("works", "W7", "authorships.institutions.id"): {"I1": 1, "I2": 1},
        ("works", "W7", "concepts.id"): {"C1": 1},
        ("works", "W7", "referenced_works"): {"W2": 1},
    }
    flattened_df = search.flatten_paths(spark, tables).filter(
        "entity = 'concepts' OR id IN ('W2', 'W7')"
    )
    assert collect_sorted_rows(flattened_df) == [
        (*key, *value_count)
        for key, counts in expected_counts.items()
        for value_count in counts.items()
    ]


def test_cap_keyword(spark, tables):
    rows_within_limit = [
        ("authors", "A1", "last_known_institution.catalog", "c/I1"),
        *(("concepts", f"C{n}", "id", f"C{n}") for n in (1, 2, 3, 4)),
        ("concepts", "C1", "wikidata", "Q1"),
        ("institutions", "I1", "ids.catalog", "I1"),
        ("institutions", "I1", "ids.wikipedia", "DC?x"),
        ("venues", "V1", "ids.catalog", LONGEST),
        ("venues", "V1", "ids.wikidata", "w/Q2"),
    ]
    expected = [(*row, row[-1]) for row in rows_within_limit] + [
        ("institutions", "I4", "ids.catalog", TOO_LONG, None)
    ]
    assert_same_rows(search.cap_keyword(spark, tables).collect(), expected)
