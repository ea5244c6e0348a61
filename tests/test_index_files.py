"""Tests for index file pruning: which files a search reads, and that pruning never changes results."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, concat, lit, unhex

from scholarflow.entities import WORKS
from scholarflow.operators import joins
from scholarflow.search.index_files import KEY_LENGTH, IndexFilter
from scholarflow.search.live_index import KEYWORDS, RETIRED, TOKENS
from scholarflow.search.stored import Search
from scholarflow.sinks.manifests import Part
from tests.building import (
    get_physical_plan,
    collect_sorted_rows,
    count_rows_read,
    create_df,
)

WORKS_SCHEMA = "id string, display_name string, referenced_works array<string>, funders array<string>"
MAX_LENGTH_KEY = "m" * KEY_LENGTH
EDGE_CASE_VALUES = [
    "W1\0x",
    "\0",
    "é",
    "￿",
    "😀",
    f"{MAX_LENGTH_KEY}a",
    f"{MAX_LENGTH_KEY}b",
]


def make_work_rows(numbers) -> list[tuple]:
    return [
        (f"W{n}", f"the a{n:03d} w{n:03d} z{n % 7}", [f"W{n + 1}"], [f"f{n}"])
        for n in numbers
    ]


@pytest.fixture
def spread(spark, store, set_conf):
    """Return a searchable store with two writes, each producing one index file per shuffle partition."""
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    store = replace(store, searchable=True)
    edge_case_rows = [
        ("X1", f"{MAX_LENGTH_KEY}a {MAX_LENGTH_KEY}b ｚ 𠀀", EDGE_CASE_VALUES, None),
        ("X2", None, None, [None, ""]),
    ]
    store.records(WORKS).replace(
        create_df(
            spark, WORKS_SCHEMA, [*make_work_rows(range(0, 200, 2)), *edge_case_rows]
        )
    )
    store.records(WORKS).insert(
        create_df(spark, WORKS_SCHEMA, make_work_rows(range(1, 200, 2)))
    )
    return store


values = st.builds(
    str.__add__,
    st.sampled_from(["", MAX_LENGTH_KEY[:-2]]),
    st.text("\0ab😀", max_size=4),
)


@given(st.lists(values, min_size=1), st.lists(values, max_size=3))
def test_pruning_never_skips_a_matching_file(stored_values, query_values):
    keys = [f"{value}\0"[:KEY_LENGTH] for value in stored_values]
    files = [Part(TOKENS, "run/file", 1, since=1, keys=(min(keys), max(keys)))]
    assert IndexFilter().files(files) == files
    for value in stored_values:
        assert (
            IndexFilter.equal_to("token", [*query_values, value]).files(files) == files
        )
        for length in (0, 1, len(value) - 1, len(value)):
            assert (
                IndexFilter.starting_with(
                    "token", [*query_values, value[:length]]
                ).files(files)
                == files
            )


def test_search_prunes_files_by_token_and_keyword(spark, spread, monkeypatch):
    index = Search.of(spread, WORKS).index
    assert min(len(index.state.parts(kind)) for kind in (TOKENS, KEYWORDS)) >= 14
    tokens = collect_sorted_rows(index.tokens(), "token", "id")
    references = collect_sorted_rows(index.keywords("referenced_works"))
    assert (len(tokens), len(references)) == (804, 200 + len(EDGE_CASE_VALUES))

    for token in ("a000", "w101", f"{MAX_LENGTH_KEY}a", "ｚ", "𠀀", "absent", "the"):
        matches_df = index.tokens(IndexFilter.equal_to("token", [token]))
        assert collect_sorted_rows(matches_df, "token", "id") == [
            row for row in tokens if row[0] == token
        ]
        assert len(matches_df.inputFiles()) <= (8 if token == "the" else 3)
    matches_df = index.tokens(IndexFilter.starting_with("token", ["a"]))
    assert matches_df.count() == 200 and len(matches_df.inputFiles()) <= 6

    for value in ("W1", "W77", *EDGE_CASE_VALUES):
        matches_df = index.keywords(
            "referenced_works", IndexFilter.equal_to("value", [value])
        )
        assert (
            collect_sorted_rows(matches_df)
            == [row for row in references if row[0] == value]
            != []
        )
        assert len(matches_df.inputFiles()) <= 3
    monkeypatch.setattr(joins, "VALUES_PER_FILTER", 0)
    matches_df = index.keywords(
        "funders",
        IndexFilter.among(
            "value", create_df(spark, "value string", [("f3",), ("W3",)])
        ),
    )
    assert (
        collect_sorted_rows(matches_df) == [("f3", "W3")]
        and len(matches_df.inputFiles()) <= 10
    )


def test_common_terms_are_checked_only_against_rare_term_hits(
    spark, store, set_conf, monkeypatch
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        ("X1", "The wave", None),
        ("X2", "wave", "THE"),
        ("X3", "wave theory", None),
        ("X4", None, "wave, the"),
    ]
    common_term_rows = [(f"W{n}", "the") for n in range(4000)]
    works = replace(store, searchable=True, rows_per_group=100).records(WORKS)
    works.replace(
        create_df(
            spark,
            "id string, display_name string, abstract string",
            rows + common_term_rows,
        )
    )
    search = Search.of(store, WORKS)
    assert search.index.rare_words(["the", "theory", "absent"]) == ["theory", "absent"]
    assert 0 < count_rows_read(spark, lambda: search.phrase("the wave")) < 400

    for values_per_filter in (1000, 0):
        monkeypatch.setattr(joins, "VALUES_PER_FILTER", values_per_filter)
        assert collect_sorted_rows(search.text("wave the", require_all=True).hits) == [
            rows[0],
            rows[1],
            rows[3],
        ]
        assert collect_sorted_rows(search.phrase("the wave").hits) == rows[:1]
        assert search.text("the absent", require_all=True).hits.isEmpty()
    assert search.text("the", require_all=True).hits.count() == 4003


def test_invalid_utf8_value_does_not_cause_missed_matches(spark, spread):
    # 0xF8 is a synthetic invalid UTF-8 byte. It sorts after every character, but the replacement character does not.
    funders = array(lit("😀"), unhex(lit("F8")).cast("string"), concat(lit("f"), "id"))
    spread.records(WORKS).insert(
        spark.range(9).select(
            concat(lit("Y"), "id").alias("id"), funders.alias("funders")
        )
    )
    assert Search.of(spread, WORKS).term("funders", "😀").hits.count() == 9


def test_sort_compaction_merges_runs_and_preserves_retained_states(spark, spread):
    def read_index_contents() -> list:
        indexes = [Search.of(spread, WORKS, state).index for state in (3, 4)]
        return [
            (
                collect_sorted_rows(index.tokens()),
                collect_sorted_rows(index.keywords("funders")),
                index.totals(),
            )
            for index in indexes
        ]

    works = spread.records(WORKS)
    works.upsert(create_df(spark, WORKS_SCHEMA, [("W4", "fresh w005", [], ["f5"])]))
    works.delete(create_df(spark, "id string", [("W5",)]))
    contents_before = read_index_contents()
    works.compact(sort=True)
    works.expire(keep=2, grace=timedelta(0))
    assert read_index_contents() == contents_before and not works.state().parts(RETIRED)

    matches_df = Search.of(spread, WORKS).index.tokens(
        IndexFilter.equal_to("token", ["w005"])
    )
    assert (collect_sorted_rows(matches_df, "id"), len(matches_df.inputFiles())) == (
        [("W4",)],
        1,
    )
    assert "Join" not in get_physical_plan(matches_df)
    compacted_manifest = works.state().manifest
    works.compact(sort=True)
    assert works.state().manifest == compacted_manifest


def test_sort_compaction_of_earlier_state_preserves_entries_deleted_later(
    spark, spread
):
    works = spread.records(WORKS)
    works.upsert(create_df(spark, WORKS_SCHEMA, [("W4", "fresh w005")]))
    works.delete(create_df(spark, "id string", [("W4",), ("W6",)]))
    works.maintain(keep=2, grace=timedelta(0), sort=True)
    hits_per_state = [
        collect_sorted_rows(
            Search.of(spread, WORKS, state).text("w004 w005 w006").hits, "id"
        )
        for state in (3, 4)
    ]
    assert hits_per_state == [[("W4",), ("W5",), ("W6",)], [("W5",)]]
    assert Search.of(spread, WORKS).index.totals() == (199, 4 * 199)
