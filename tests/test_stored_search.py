"""Tests for store-backed search: consistency after writes, and rows scanned by queries and updates."""

from __future__ import annotations

from dataclasses import replace
from itertools import chain

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    concat_ws,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from scholarflow.entities import INSTITUTIONS, WORKS
from scholarflow.ingest.updates import apply_updates, purge_records
from scholarflow.operators import joins
from scholarflow.search import live_index
from scholarflow.search.cursors import Cursor, SortKey, page_after, iter_pages
from scholarflow.search.indexing import flatten_paths, tokenize_texts
from scholarflow.search.related import find_related_records
from scholarflow.search.results import page_results, rank_by_relevance
from scholarflow.search.stored import Search
from scholarflow.sinks import states
from scholarflow.sinks.store import Store
from tests.building import (
    get_physical_plan,
    records,
    collect_sorted_rows,
    count_rows_read,
    create_df,
    make_work,
)
from tests.comparing import assert_same_rows

N_WORKS = 40_000
WORKS_SCHEMA = """id string, display_name string, referenced_works array<string>, update_id bigint, updated_date string,
    cited_by_count int"""
INITIAL_WORKS = [
    ("W1", "old words", ["W2"]),
    ("W2", "words, words", None),
    ("W3", None, ["W2", "W2", ""]),
    ("W4", "a b c"),
]


def generate_works_df(spark):
    """Generate synthetic works whose columns have uncorrelated sort orders.

    Citation counts are skewed to resemble real data. ``grant`` and ``funders`` are not declared in any schema.
    """

    def hash_bucket(salt: int, n_buckets: int):
        return pmod(xxhash64("id", lit(salt)), lit(n_buckets))

    def add_prefix(prefix: str, column):
        return concat(lit(prefix), column)

    return spark.range(N_WORKS).select(
        add_prefix("W", "id").alias("id"),
        add_prefix("10.1/", xxhash64("id")).alias("doi"),
        concat_ws(
            " ",
            lit("the"),
            add_prefix("w", hash_bucket(1, 5000)),
            add_prefix("w", hash_bucket(2, 5000)),
        ).alias("display_name"),
        struct(add_prefix("V", hash_bucket(3, 10_000)).alias("id")).alias("host_venue"),
        array(
            add_prefix("W", hash_bucket(4, 10_000)),
            add_prefix("W", hash_bucket(5, 10_000)),
        ).alias("referenced_works"),
        (1985 + hash_bucket(6, 38)).cast("smallint").alias("publication_year"),
        (10_000 / (hash_bucket(7, 5000) + 1)).cast("int").alias("cited_by_count"),
        lit(None).cast("string").alias("updated_date"),
        add_prefix("g", hash_bucket(8, 10**9)).alias("grant"),
        array(add_prefix("f", hash_bucket(9, 10_000))).alias("funders"),
    )


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("large"))
    store = Store(
        spark,
        store_dir,
        "v1",
        searchable=True,
        rows_per_group=200,
        bucket_bytes=1 << 20,
    )
    store.records(WORKS).replace(generate_works_df(spark))
    return store


@pytest.fixture
def small(spark, store):
    """Return a store that has a search index but is opened without ``searchable=True``."""
    replace(store, searchable=True).records(WORKS).replace(
        create_df(spark, WORKS_SCHEMA, INITIAL_WORKS)
    )
    return store


def assert_index_matches_rebuild(search):
    index = search.index
    works_df = search.hits.withColumn("abstract", lit(""))
    assert index.state.is_indexed
    columns = ["id", "field", "token", "tf"]
    assert collect_sorted_rows(index.tokens(), *columns) == collect_sorted_rows(
        tokenize_texts(works_df, WORKS), *columns
    )
    expected_keywords_df = flatten_paths(
        works_df, replace(WORKS, keywords=("referenced_works",))
    )
    assert collect_sorted_rows(
        index.keywords("referenced_works")
    ) == collect_sorted_rows(expected_keywords_df, "value", "id")
    ranked_df = search.ranked("words fresh").select("position", "id", "score")
    assert_same_rows(
        ranked_df.collect(), rank_by_relevance(works_df, WORKS, "words fresh").collect()
    )


def test_search_reflects_updates_and_purges_with_snapshot_isolation(spark, small):
    initial_search = Search.of(small, WORKS)
    for _ in range(2):
        apply_updates(
            small,
            WORKS,
            create_df(spark, WORKS_SCHEMA, [("c/W1", "Fresh title", ["c/W4"], 1)]),
        )
    search = Search.of(small, WORKS)
    assert (
        collect_sorted_rows(search.text("old").hits, "id"),
        collect_sorted_rows(search.text("fresh").hits, "id"),
    ) == ([], [("W1",)])
    assert collect_sorted_rows(
        search.term("referenced_works", "W2", "").hits, "id"
    ) == [("W3",)]
    assert_index_matches_rebuild(search)

    purge_records(
        small,
        WORKS,
        create_df(
            spark, "entity string, id string", [("works", "W2"), ("works", "W9")]
        ),
    )
    assert_index_matches_rebuild(Search.of(small, WORKS))
    for pinned_search in (initial_search, Search.of(small, WORKS, state=1)):
        assert collect_sorted_rows(
            pinned_search.ranked("old words", top=5), "position", "id"
        ) == [(1, "W1"), (2, "W2")]
    assert collect_sorted_rows(
        initial_search.ids("W2").ranked("old words"), "position", "id"
    ) == [(1, "W2")]


def test_search_reflects_restored_state(spark, small):
    apply_updates(
        small,
        WORKS,
        create_df(
            spark,
            WORKS_SCHEMA,
            [("W1", "fresh", ["W4"], 1), ("W9", "fresh words", [], 2)],
        ),
    )
    purge_records(
        small, WORKS, create_df(spark, "entity string, id string", [("works", "W2")])
    )
    small.records(WORKS).restore(1)
    search = Search.of(small, WORKS)
    assert collect_sorted_rows(search.text("fresh words").hits, "id") == [
        ("W1",),
        ("W2",),
    ]
    assert_index_matches_rebuild(search)


@pytest.mark.parametrize(
    ("indexed", "values_per_filter"), [(True, 1000), (True, 0), (False, 1000)]
)
def test_phrases_prefixes_and_facets(
    spark, store, monkeypatch, indexed, values_per_filter
):
    monkeypatch.setattr(joins, "VALUES_PER_FILTER", values_per_filter)
    rows = [
        ("W1", "On WAVE-optics!", None, "book", ["W2", "W2"]),
        ("W2", "optics wave", "Microwave optics", "", ["W2", "W3"]),
        ("W3", "a wave", "optics", None, None),
        ("W4", None, "wave wave optics, Öptical", "book", []),
    ]
    schema = "id string, display_name string, abstract string, type string, referenced_works array<string>"
    replace(store, searchable=indexed).records(WORKS).replace(
        create_df(spark, schema, rows)
    )
    search = Search.of(store, WORKS)

    def format_hit_ids(result: Search) -> str:
        return " ".join(hit_id for (hit_id,) in collect_sorted_rows(result.hits, "id"))

    assert [
        format_hit_ids(search.phrase(query))
        for query in ("Wave optics", "wave wave", "?")
    ] == ["W1 W4", "W4", ""]
    assert [
        format_hit_ids(search.prefix(query)) for query in ("MICRO öp", "ave", "")
    ] == ["W2 W4", "", ""]
    assert (
        format_hit_ids(
            search.ids("W1", "W2", None).term("id", "W2", "W4").prefix("opt")
        )
        == "W2"
    )
    assert collect_sorted_rows(
        search.text("wave").facets("type", "referenced_works")
    ) == [
        ("referenced_works", "W2", 2, 0.5),
        ("referenced_works", "W3", 1, 0.25),
        ("type", "book", 2, 0.5),
    ]


def test_fields_added_by_schema_evolution_are_indexed(spark, store):
    dataset = replace(store, searchable=True).records(INSTITUTIONS)
    dataset.replace(create_df(spark, "id string", [("I1",), ("I2",)]))
    assert not dataset.state().parts(live_index.KEYWORDS)
    schema = "id string, aliases array<string>, grants array<struct<year bigint, share double>>"
    dataset.upsert(
        create_df(
            spark,
            schema,
            [("I2", ["AU"], [{"year": 2020, "share": 0.5}]), ("I3", ["AU", "ZU"])],
        )
    )
    dataset.upsert(create_df(spark, schema, [("I3", ["ZU"])]))

    search = Search.of(store, INSTITUTIONS)
    assert collect_sorted_rows(search.index.keywords("aliases")) == [
        ("AU", "I2"),
        ("ZU", "I3"),
    ]
    for path, value in (
        ("aliases", "AU"),
        ("grants.year", 2020),
        ("grants.share", 0.5),
    ):
        assert collect_sorted_rows(search.term(path, value).hits, "id") == [("I2",)]
    assert collect_sorted_rows(
        search.term_in("grants.year", spark.range(2019, 2021)).hits, "id"
    ) == [("I2",)]


def test_interrupted_write_keeps_records_and_index_consistent(
    spark, small, stop_before_commit
):
    with stop_before_commit():
        small.records(WORKS).upsert(create_df(spark, WORKS_SCHEMA, [("W1", "fresh")]))
    assert collect_sorted_rows(
        Search.of(small, WORKS).text("old fresh").hits, "display_name"
    ) == [("old words",)]


def test_index_compaction_preserves_retained_states(spark, small, monkeypatch):
    monkeypatch.setattr(states, "MAX_SMALL_WRITES", 1)
    dataset = small.records(WORKS)
    for title in ("fresh", "fresh words"):
        dataset.upsert(create_df(spark, WORKS_SCHEMA, [("W1", title, ["W3"])]))
    assert (
        len(dataset.state().parts(live_index.TOKENS))
        == len(dataset.state().parts(live_index.RETIRED))
        == 1
    )
    dataset.delete(create_df(spark, "id string", [("W2",)]))
    assert not dataset.state().parts(live_index.RETIRED)
    dataset.insert(create_df(spark, WORKS_SCHEMA, [("W2", "fresh again")]))
    dataset.maintain(keep=3)
    for state in dataset.kept_states():
        assert_index_matches_rebuild(Search.of(small, WORKS, state))


def test_search_falls_back_to_scan_when_index_is_stale(spark, small):
    small.dataset("works", "id").upsert(
        create_df(spark, WORKS_SCHEMA, [("W1", "fresh", ["W4"])])
    )
    search = Search.of(small, WORKS)
    assert not search.index.state.is_indexed
    assert collect_sorted_rows(
        search.term("referenced_works", "W4").ranked("old fresh"), "display_name"
    ) == [("fresh",)]
    small.records(WORKS).build_index()
    assert_index_matches_rebuild(Search.of(small, WORKS))


@pytest.mark.parametrize(
    "path", ["id", "doi", "host_venue.id", "referenced_works", "grant", "funders"]
)
def test_term_lookup_scans_small_fraction_of_rows(spark, large, path):
    is_array = path in ("referenced_works", "funders")
    value = (
        generate_works_df(spark)
        .filter("id = 'W777'")
        .select(col(path)[0] if is_array else path)
        .first()[0]
    )
    expected_df = generate_works_df(spark).filter(
        array_contains(path, value) if is_array else col(path) == value
    )

    def get_hits():
        return Search.of(large, WORKS, state=1).term(path, value).hits

    assert collect_sorted_rows(get_hits()) == collect_sorted_rows(expected_df) != []
    assert 0 < count_rows_read(spark, lambda: get_hits().collect()) < 0.08 * N_WORKS
    assert is_array or f"EqualTo({path},{value})" in get_physical_plan(get_hits())


@pytest.mark.parametrize(
    ("ranges", "share"),
    [
        ({"publication_year": (2015, 2019), "cited_by_count": (20, 10**6)}, 0.05),
        ({"publication_year": (2015, 2019)}, 0.2),
        ({"cited_by_count": (20, 10**6)}, 0.2),
    ],
)
def test_range_filters_on_year_and_citations_skip_most_rows(
    spark, large, ranges, share
):
    search = Search.of(large, WORKS, state=1)
    expected_df = generate_works_df(spark)
    for path, (low, high) in ranges.items():
        search = search.range(path, at_least=low, at_most=high)
        expected_df = expected_df.filter(col(path).between(low, high))
    assert collect_sorted_rows(search.hits, "id") == collect_sorted_rows(
        expected_df, "id"
    )
    assert (
        0 < count_rows_read(spark, search.hits.select("id").collect) < share * N_WORKS
    )


def test_prefix_query_scans_only_matching_index_range(spark, large):
    search = Search.of(large, WORKS, state=1)
    expected_df = generate_works_df(spark).filter(col("display_name").contains(" w499"))
    assert collect_sorted_rows(search.prefix("W499").hits, "id") == collect_sorted_rows(
        expected_df, "id"
    )
    assert (
        0
        < count_rows_read(spark, lambda: search.prefix("W499").candidates)
        < 0.05 * N_WORKS
    )


def test_ranked_search_supports_cursor_pagination(large):
    search = Search.of(large, WORKS, state=1).range("publication_year", at_least=1995)
    paged_hits = []
    cursor = None
    while (
        page := search.ranked_after("w7 w8", cursor, size=9)
        .orderBy("position")
        .collect()
    ):
        paged_hits += [tuple(hit)[:-1] for hit in page]
        cursor = Cursor.parse(str(Cursor.after(page[-1])))
    assert len(paged_hits) > 18 and paged_hits == list(
        map(tuple, search.ranked("w7 w8").orderBy("position").collect())
    )


def test_update_and_ranked_search_avoid_full_scans(spark, large):
    updates_df = create_df(
        spark,
        WORKS_SCHEMA,
        [
            (f"W{number}", "the fresh w7", ["W1"], number)
            for number in (5, 20_005, 10**6)
        ],
    )
    state_before = large.records(WORKS).state()
    assert (
        count_rows_read(
            spark, lambda: apply_updates(large, WORKS, updates_df, keep_newer=True)
        )
        < 0.03 * N_WORKS
    )
    state_after = large.records(WORKS).state()
    (appended_part,) = [
        part
        for part in state_after.parts(live_index.TOKENS)
        if part not in state_before.parts()
    ]
    assert spark.read.parquet(f"{state_after.folder}/{appended_part.path}").count() == 9
    assert Search.of(large, WORKS).index.totals() == (N_WORKS + 1, 3 * (N_WORKS + 1))
    assert (
        count_rows_read(
            spark, lambda: Search.of(large, WORKS).ranked("fresh w7", top=5).collect()
        )
        < 0.05 * N_WORKS
    )


def test_searches_scan_few_rows_after_updating_a_third_of_records(spark, store):
    store = replace(store, searchable=True, rows_per_group=50, bucket_bytes=1 << 20)
    is_updated = pmod(xxhash64("id"), lit(3)) == 0
    title = when(is_updated, F.replace("display_name", lit("w7"), lit("v7"))).otherwise(
        col("display_name")
    )
    current_df = generate_works_df(spark).withColumn("display_name", title)
    store.records(WORKS).replace(generate_works_df(spark))
    store.records(WORKS).upsert(current_df.filter(is_updated))
    search = Search.of(store, WORKS)
    assert search.index.state.parts(live_index.RETIRED)

    queries_by_condition = {
        r"display_name RLIKE ' [vw]7( |$)'": lambda: search.text("w7 v7"),
        "array_contains(referenced_works, 'W7')": lambda: search.term(
            "referenced_works", "W7"
        ),
    }
    for condition, run_query in queries_by_condition.items():
        assert (
            collect_sorted_rows(run_query().hits)
            == collect_sorted_rows(current_df.filter(condition))
            != []
        )
        assert 0 < count_rows_read(spark, run_query) < 0.08 * N_WORKS
    assert (
        count_rows_read(spark, lambda: search.ranked("w7 v7", top=5).collect())
        < 0.08 * N_WORKS
    )


@pytest.mark.parametrize("values_per_filter", [0, 1000])
def test_related_works_match_for_filter_and_join_strategies(
    spark, store, monkeypatch, values_per_filter
):
    monkeypatch.setattr(joins, "VALUES_PER_FILTER", values_per_filter)
    rows = [
        make_work(
            "W1",
            ["A1", "A1", None],
            ["W2", "W2", "W9", ""],
            doi="d",
            host_venue={"id": "V1"},
            publication_year="1",
        ),
        make_work(
            "W2", ["A1"], ["W1"], doi="D", host_venue={"id": "V1"}, publication_year="2"
        ),
        make_work("W3", [""], ["W3"], doi="d", host_venue={"id": "V1"}),
        make_work("W4", [""], doi=""),
    ]
    store = replace(store, searchable=True)
    store.records(WORKS).replace(records(spark, WORKS, rows))
    search = Search.of(store, WORKS)
    related_rows = collect_sorted_rows(
        find_related_records(search, search.ids("W1", "W3", "W4").hits),
        "seed_id",
        "relation",
        "id",
    )
    assert [" ".join(row) for row in related_rows] == [
        *(
            "W1 citer W2",
            "W1 reference W2",
            "W1 same_author W1",
            "W1 same_author W2",
            "W1 same_doi W1",
        ),
        *("W1 same_doi W3", "W1 same_venue_year W1", "W1 self W1"),
        *(
            "W3 citer W3",
            "W3 reference W3",
            "W3 same_doi W1",
            "W3 same_doi W3",
            "W3 self W3",
            "W4 self W4",
        ),
    ]


@pytest.mark.parametrize(
    "order",
    [
        [],
        [SortKey("count", descending=True), SortKey("name")],
        [
            SortKey("name", descending=True, nulls_first=True),
            SortKey("score", nulls_first=True),
        ],
    ],
)
def test_cursor_pagination_matches_offset_pagination_with_ties_and_nulls(spark, order):
    names = [None, "", "é", "z"]
    scores = [None, 0.1, "NaN", 1e-300, -0.0]
    rows = [(f"W{n}", n % 3 or None, names[n % 4], scores[n % 5]) for n in range(75)]
    hits_df = create_df(spark, "id string, count int, name string, score double", rows)
    offset_hits = (
        page_results(hits_df, [key.order for key in order], 0, 75)
        .orderBy("position")
        .collect()
    )
    cursor_hits = chain.from_iterable(iter_pages(hits_df, order, size=7))
    assert [(hit.position, hit.id) for hit in cursor_hits] == [
        (hit.position, hit.id) for hit in offset_hits
    ]


def test_next_page_uses_filter_pushdown_and_top_k_without_shuffle(large):
    search = Search.of(large, WORKS, state=1)
    cursor = Cursor.parse(
        str(
            Cursor.after(
                max(search.page_after(None, 50).collect(), key=lambda hit: hit.position)
            )
        )
    )
    second_page_df = search.page_after(cursor, 50)
    assert collect_sorted_rows(
        second_page_df.drop("sort_values")
    ) == collect_sorted_rows(search.page(2, 50))
    plan = get_physical_plan(second_page_df)
    assert (
        "TakeOrderedAndProject" in plan
        and "LessThan(cited_by_count" in plan
        and "Exchange" not in plan
    )
    with pytest.raises(ValueError, match="another order"):
        page_after(search.hits, [], 50, cursor)
