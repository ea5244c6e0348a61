"""Tests for built-in jobs on a small synthetic catalogue, with expected results computed by hand rather than by SQL.

The citation edges between unmerged works are W2→W1, W3→W1, W3→W2, W4→W2 and W5→W1.
"""

from __future__ import annotations

import json
import math
from datetime import datetime

import pytest

from scholarflow.entities import (
    AUTHORS,
    CONCEPTS,
    ENTITIES,
    INSTITUTIONS,
    VENUES,
    WORKS,
)
from scholarflow.ingest import history
from scholarflow.plans import (
    cleaning,
    indicators,
    loading,
    networks,
    quality,
    raw_records,
    search,
)
from tests.building import records, collect_sorted_rows, create_df
from tests.comparing import assert_same_rows


def make_work(
    work_id, year, venue_id, authorships, cites, tags, title, **extra_fields
) -> dict:
    return {
        "id": f"c/{work_id}",
        "publication_year": year,
        "host_venue": {"id": venue_id},
        "authorships": [
            {
                "author": {"id": author_id},
                "institutions": [{"id": inst_id} for inst_id in inst_ids],
            }
            for author_id, inst_ids in authorships
        ],
        "referenced_works": cites,
        "concepts": [
            {"id": concept_id, "score": score} for concept_id, score in tags.items()
        ],
        "display_name": title,
        **extra_fields,
    }


INVERTED_INDEX = {"Velora": [1, 0], "unused": None}
CATALOGUE = {
    WORKS.name: [
        make_work(
            "W1",
            2019,
            "c/V1",
            [("A1", ["I1", "I2"])],
            None,
            {"C2": 0.5, "C3": 0.5},
            "velora",
            type="book",
        ),
        make_work(
            "W2",
            2020,
            "V1",
            [("A1", ["I1"]), ("A2", []), ("c/A1", [])],
            ["W1", "c/W1", "W2"],
            {"C9": 0.9, "C3": None},
            "tanmir",
            type="book",
        ),
        make_work(
            "W3",
            2021,
            "V2",
            [(None, []), ("A2", ["I3"])],
            ["W1", "W2", "W6", "W9", None],
            {},
            "on optics",
            abstract_inverted_index=INVERTED_INDEX,
            type="",
        ),
        make_work(
            "W4",
            2021,
            None,
            [("A3", ["I9"])],
            ["W2"],
            {"c/C1": None},
            "Tanmir!",
            is_retracted=True,
        ),
        make_work("W5", None, "V1", [], ["W1"], {}, None),
        make_work("W6", 2021, "V1", [("A1", ["I1"])], ["W1"], {"C1": 1.0}, "velora"),
    ],
    AUTHORS.name: [
        {"id": "c/A1", "display_name": "Ana", "last_known_institution": {"id": "I2"}},
        {"id": "c/A2", "display_name": "Bo"},
        {"id": "c/A3", "display_name": "Cy", "last_known_institution": {"id": "I3"}},
    ],
    INSTITUTIONS.name: [
        {"id": f"c/I{n}", "country_code": code}
        for n, code in enumerate(["XB", "XA", ""], start=1)
    ],
    VENUES.name: [
        {"id": "c/V1", "display_name": "Acta", "publisher": "Press"},
        {"id": "c/V2", "display_name": "Old"},
    ],
    CONCEPTS.name: [
        {
            "id": "c/C1",
            "display_name": "one",
            "ancestors": [{"id": "C4"}, {"id": "C8"}],
        },
        {"id": "c/C2", "display_name": "two"},
        {"id": "c/C3", "display_name": "three"},
        {"id": "c/C4", "display_name": "", "ancestors": [{"id": "C5"}]},
        {"id": "c/C5", "display_name": "five", "ancestors": [{"id": "C4"}]},
    ],
}
MERGE_ROWS = [
    ("works", "W6"),
    ("authors", "c/A3"),
    ("venues", "V2"),
    ("concepts", "C1"),
    ("works", None),
]
AUTHOR_LINES = [
    '{"id": 12, "display_name": "", "works_count": "+3", "cited_by_count": 2.5, "ids": {"catalog": "c/", "mag": 7}}',
    '{"id": "c/A1", "display_name": true, "last_known_institution": {"id": "c/I1", "catalog": "c/I1"}, "more": 1}',
    "[]",
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("by-hand")
    table_dfs = {
        entity.name: records(spark, entity, CATALOGUE[entity.name])
        for entity in ENTITIES
    }
    table_dfs["merged_ids"] = create_df(spark, "entity string, id string", MERGE_ROWS)
    numbered_lines = [
        ("authors/d/a.gz", line_no, line)
        for line_no, line in enumerate(AUTHOR_LINES, start=1)
    ]
    table_dfs["snapshot_lines"] = create_df(
        spark, "path string, line_no bigint, line string", numbered_lines
    )
    for name, df in table_dfs.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_author_impact(spark, tables):
    assert collect_sorted_rows(indicators.author_impact(spark, tables)) == [
        ("A1", 2, 5, 1, 2),
        ("A2", 2, 2, 1, 1),
        ("A3", 1, 0, 0, 0),
    ]


def test_venue_impact(spark, tables):
    assert collect_sorted_rows(indicators.venue_impact(spark, tables)) == [
        ("V1", 2020, 1, 1, 1, 1.0),
        ("V1", 2021, 2, 3, 0, 1.5),
        ("V1", 2022, 1, 0, 0, 0.0),
        ("V2", 2022, 1, 0, 0, 0.0),
    ]


def test_citation_disruption(spark, tables):
    assert collect_sorted_rows(networks.citation_disruption(spark, tables)) == [
        ("W2", 1, 1, 0.0)
    ]


def test_ranked_search(spark, tables):
    """Check BM25 scores for four works with 1, 1, 4 and 1 tokens. Each query term is in two, so its IDF is ln 2."""
    tf1_weight = 2.2 / (1 + 1.2 * (0.25 + 0.75 / 1.75))
    tf2_weight = 4.4 / (2 + 1.2 * (0.25 + 3 / 1.75))
    expected = [
        (1, "W1", tf1_weight),
        (2, "W2", tf1_weight),
        (3, "W4", tf1_weight),
        (4, "W3", tf2_weight),
    ]
    assert_same_rows(
        search.ranked_search(spark, tables).collect(),
        [(*row[:2], math.log(2) * row[2]) for row in expected],
    )


def test_search_facets(spark, tables):
    facet_counts = {
        "type": {"book": 2},
        "year": {"2019": 1, "2020": 1, "2021": 1},
        "venue": {"V1": 2, "V2": 1},
        "institution": {"I1": 2, "I2": 1, "I3": 1},
        "concept": {"C2": 1, "C3": 2, "C9": 1},
    }
    expected = [
        (facet, value, n, n / 3)
        for facet, counts in facet_counts.items()
        for value, n in counts.items()
    ]
    assert_same_rows(search.search_facets(spark, tables).collect(), expected)


def test_enrich_works(spark, tables):
    assert collect_sorted_rows(quality.enrich_works(spark, tables)) == [
        ("W1", "Acta", "Press", "Ana", "two", "XA,XB"),
        ("W2", "Acta", "Press", "Ana", "three", "XB"),
        ("W3", None, None, None, None, None),
        ("W4", None, None, None, "one", None),
        ("W5", "Acta", "Press", None, None, None),
    ]


def test_dangling_links(spark, tables):
    assert collect_sorted_rows(quality.dangling_links(spark, tables)) == [
        ("author_institution", 1, 0, 0, 0),
        ("concept_ancestor", 3, 0, 1, 1),
        ("work_author", 5, 1, 0, 0),
        ("work_concept", 4, 0, 1, 1),
        ("work_institution", 4, 0, 1, 1),
        ("work_reference", 7, 1, 1, 1),
        ("work_venue", 3, 1, 0, 0),
    ]


def test_project_declared(spark, tables):
    assert collect_sorted_rows(
        raw_records.project_declared(spark, tables).drop("path")
    ) == [
        (1, "12", None, 3, None, 7, "", None, None, None, AUTHOR_LINES[0]),
        (2, "A1", None, None, None, None, None, "I1", None, "c/I1", AUTHOR_LINES[1]),
    ]


def test_drop_fields_preserves_inverted_index(spark, tables):
    documents = dict(
        collect_sorted_rows(cleaning.drop_fields(spark, tables), "id", "document")
    )
    assert json.loads(documents["c/W3"])["abstract_inverted_index"] == INVERTED_INDEX
    assert json.loads(documents["c/W5"]) == {
        "id": "c/W5",
        "host_venue": {"id": "V1"},
        "authorships": [],
        "concepts": [],
        "referenced_works": ["W1"],
    }


def test_extract_subcatalogue(spark, tables):
    assert collect_sorted_rows(loading.extract_subcatalogue(spark, tables)) == [
        ("authors", "A1", "linked", "Ana", 0),
        ("authors", "A2", "linked", "Bo", 0),
        ("concepts", "C1", "linked", "one", 1),
        ("concepts", "C3", "linked", "three", 0),
        ("concepts", "C4", "linked", None, 0),
        ("concepts", "C5", "linked", "five", 0),
        ("institutions", "I1", "linked", None, 0),
        ("institutions", "I2", "linked", None, 0),
        ("venues", "V1", "linked", "Acta", 0),
        ("works", "W2", "cited", "tanmir", 1),
        ("works", "W4", "core", "Tanmir!", 0),
    ]


def test_revision_history_is_independent_of_batch_order(spark, store):
    def make_timestamp(hour: int, minute: int = 0) -> datetime:
        return datetime(2022, 11, 1, hour, minute)

    def apply_batch(*rows):
        updates = [
            (
                update_id,
                received_at.isoformat(),
                work_id,
                updated_date,
                f"update {update_id}",
            )
            for update_id, received_at, work_id, updated_date in rows
        ]
        schema = "update_id bigint, received_at timestamp_ntz, id string, updated_date string, display_name string"
        history.add_revisions(revisions, WORKS, create_df(spark, schema, updates))

    snapshot_df = create_df(
        spark,
        "id string, updated_date string, display_name string",
        [("c/W1", "9", "old"), ("W3", "", "")],
    )
    revisions = history.get_or_create_history(store, WORKS, snapshot_df)
    later_updates = [
        (4, make_timestamp(11), "W1", "2"),
        (5, make_timestamp(12), "W1", "3"),
        (6, make_timestamp(12), "W1", "3"),
        (7, make_timestamp(9), "W2", None),
    ]
    apply_batch(*later_updates, *later_updates, (8, make_timestamp(9), "c/", "1"))
    apply_batch(
        (1, make_timestamp(9), "c/W1", None),
        (2, make_timestamp(9, 30), "W1", "3"),
        (3, make_timestamp(9, 40), "W1", "1"),
        later_updates[0],
    )
    assert collect_sorted_rows(
        revisions.read(), "id", "revision", "update_id", "valid_from", "valid_to"
    ) == [
        ("W1", 1, None, None, make_timestamp(9)),
        ("W1", 2, 1, make_timestamp(9), make_timestamp(9, 30)),
        ("W1", 3, 2, make_timestamp(9, 30), make_timestamp(12)),
        ("W1", 4, 6, make_timestamp(12), None),
        ("W2", 1, 7, make_timestamp(9), None),
        ("W3", 1, None, None, None),
    ]
    assert collect_sorted_rows(
        history.as_of(revisions.read(), make_timestamp(8)), "id", "display_name"
    ) == [("W1", "old"), ("W3", None)]
    assert collect_sorted_rows(
        history.as_of(revisions.read(), make_timestamp(9, 30)), "update_id"
    ) == [(2,), (7,), (None,)]
