from __future__ import annotations

from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, desc_nulls_last, lit, nullif

from scholarflow.entities import AUTHORS, CONCEPTS, ENTITIES, VENUES, WORKS
from scholarflow.ingest.loader import load_searchable, load_snapshot
from scholarflow.operators.cleaning import clean
from scholarflow.operators.joins import union_all
from scholarflow.plans import SAMPLE_DOI_RESOLVER, search
from scholarflow.search import filters, indexing, results
from scholarflow.search.stored import Search
from scholarflow.sinks import layout
from scholarflow.sources.tables import RawTables
from tests.building import (
    get_physical_plan,
    records,
    collect_sorted_rows,
    create_df,
    write_files,
)


def test_folded_field_normalizes_query_term_and_ignores_overlong_values(spark):
    names = ["Zoë MÜLLER", "zoe muller ", "ß" * 100, "ss" * 100, None]
    authors_df = create_df(spark, "id int, display_name string", enumerate(names))
    hits_df = filters.filter_term(
        authors_df, AUTHORS, "display_name", ["ZOE müller", "ß" * 100]
    )
    assert collect_sorted_rows(hits_df, "id") == [(0,), (2,)]


def test_range_filter_requires_same_array_element_to_satisfy_all_bounds(spark):
    levels_by_id = {
        "both outside": [1, 4],
        "inside": [None, 3],
        "on the open bound": [2],
        "none": [],
    }
    rows = [
        {"id": concept_id, "ancestors": [{"level": level} for level in levels]}
        for concept_id, levels in levels_by_id.items()
    ]
    hits_df = filters.filter_range(
        records(spark, CONCEPTS, rows), "ancestors.level", above=2, at_most=3
    )
    assert collect_sorted_rows(hits_df, "id") == [("inside",)]


def test_simple_filters_are_pushed_down_and_columns_are_pruned(spark, sample_dir):
    works_df = filters.filter_term(
        RawTables(spark, sample_dir)["works"], WORKS, "type", ["book"]
    )
    works_df = filters.filter_term(works_df, WORKS, "authorships.author.id", ["A1"])
    plan = get_physical_plan(works_df.select("id"))
    assert "EqualTo(type,book)" in plan
    assert (
        "ReadSchema: struct<id:string,type:string,authorships:array<struct<author:struct<id:string>>>>"
        in plan
    )


@pytest.mark.parametrize("require_all", [False, True])
def test_raw_works_cleaned_works_and_index_return_same_hits(
    spark, sample_dir, tmp_path, require_all
):
    works_df = RawTables(spark, sample_dir).all(WORKS)
    query = "Tanmir, velora!"
    index_df = indexing.write_token_index(
        indexing.tokenize_texts(works_df, WORKS), str(tmp_path / "tokens")
    )
    hits = collect_sorted_rows(
        filters.match_indexed_text(index_df, query, require_all=require_all),
        "id",
        "n_matched",
    )
    assert hits
    for source_df in (works_df, clean(works_df, WORKS)):
        assert (
            collect_sorted_rows(
                filters.match_text(source_df, WORKS, query, require_all=require_all),
                "id",
                "n_matched",
            )
            == hits
        )


def test_query_without_tokens_returns_no_hits(spark):
    works_df = records(
        spark,
        WORKS,
        [{"id": "W1", "display_name": "?!"}, {"id": "W2", "display_name": "a"}],
    )
    assert filters.match_text(works_df, WORKS, "?!", require_all=True).isEmpty()
    assert results.rank_by_relevance(works_df, WORKS, "?!").isEmpty()


def test_adjacent_pages_neither_overlap_nor_leave_gaps(spark, set_conf, monkeypatch):
    monkeypatch.setattr(results, "SHALLOW_WINDOW", 400)
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    hits_df = spark.range(1000).withColumn("score", nullif(col("id") % 3, lit(1)))
    pages = [
        results.page_results(hits_df, [desc_nulls_last("score")], offset, 400)
        for offset in (0, 400, 800)
    ]
    paginated_rows = sorted(
        row for page in pages for row in collect_sorted_rows(page, "position", "id")
    )
    assert paginated_rows == list(
        enumerate([*range(2, 1000, 3), *range(0, 1000, 3), *range(1, 1000, 3)], start=1)
    )


def test_page_beyond_max_result_window_raises(spark):
    assert results.page_results(
        spark.range(3), [], results.MAX_RESULT_WINDOW - 10, 10
    ).isEmpty()
    with pytest.raises(ValueError, match="300,000,000"):
        results.page_results(spark.range(3), [], results.MAX_RESULT_WINDOW - 10, 11)


@pytest.mark.parametrize(
    "entity",
    [entity.for_source(SAMPLE_DOI_RESOLVER) for entity in ENTITIES],
    ids=lambda entity: entity.name,
)
def test_every_keyword_field_matches_same_raw_and_cleaned_records(
    spark, sample_dir, entity
):
    raw_df = RawTables(spark, sample_dir)[entity.name].withColumn("number", col("id"))
    cleaned_df = clean(raw_df, entity).cache()
    paths = (*entity.keywords, *entity.capped_keywords, *entity.folded_keywords)
    terms = cleaned_df.select(
        *[
            F.max(array_max(indexing.extract_lookup_keys(cleaned_df, entity, path)))
            for path in paths
        ]
    ).first()

    def collect_hits(source_df):
        hits_per_field = (
            filters.filter_term(source_df, entity, path, [term, ""])
            for path, term in zip(paths, terms)
        )
        return collect_sorted_rows(
            union_all(
                hits_df.select(lit(path).alias("path"), "number")
                for path, hits_df in zip(paths, hits_per_field)
            )
        )

    raw_hits = collect_hits(raw_df)
    assert raw_hits == collect_hits(cleaned_df) and {
        path for path, _ in raw_hits
    } == set(paths)


def test_token_index_is_written_once_and_range_partitioned(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "MIN_BUCKET_BYTES", 1)
    for query in ("velora", "tanmir"):
        assert not search.search_token_index(
            spark, sample_dir, query, str(tmp_path)
        ).isEmpty()
    (folder,) = (tmp_path / "tokens").glob("0*")
    file_ranges_df = (
        spark.read.parquet(str(folder))
        .groupBy("_metadata.file_name")
        .agg(F.min("token"), F.max("token"))
    )
    ranges = sorted(file_ranges_df.collect())
    assert len(ranges) > 1 and all(
        previous[2] <= current[1] for previous, current in pairwise(ranges)
    )


def test_store_search_uses_precomputed_keys_and_tokens(store, tmp_path):
    titles_and_citations = {
        "W1": ("Wave optics", 5),
        "W2": ("Optics", None),
        "W3": ("optics of a wave", 5),
        "W4": ("Waves", 9),
    }
    works = [
        {"id": work_id, "display_name": title, "cited_by_count": count}
        for work_id, (title, count) in titles_and_citations.items()
    ]
    venues = [{"id": "V1", "publisher": "Éclair"}, {"id": "V2", "publisher": "eclair "}]
    root = write_files(
        tmp_path / "in", {"works/d/a.gz": works, "venues/d/a.gz": venues}
    )
    load_searchable(store, root, [WORKS, VENUES])

    publisher_hits_df = Search.of(store, VENUES).term("publisher", "ECLAIR").hits
    assert collect_sorted_rows(publisher_hits_df, "id") == [("V1",)]
    assert "EqualTo(_publisher_key,eclair)" in get_physical_plan(publisher_hits_df)
    optics_search = Search.of(store, WORKS).text("OPTICS, wave")
    assert collect_sorted_rows(
        optics_search.pages(size=2), "id", "position", "page"
    ) == [("W1", 1, 1), ("W2", 3, 2), ("W3", 2, 1)]
    assert collect_sorted_rows(
        optics_search.text("wave optics", require_all=True).page(2, size=1), "id"
    ) == [("W3",)]
    assert "regexp_extract_all" not in get_physical_plan(optics_search.hits)

    load_searchable(store, root, [WORKS])
    assert store.records(WORKS).state().manifest.commit == 1
    write_files(
        tmp_path / "in", {"works/d/b.gz": [{"id": "W1", "display_name": "Acoustics"}]}
    )
    load_snapshot(store.spark, root, store.folder, store.version, [WORKS])
    assert store.records(WORKS).state().is_indexed
    assert collect_sorted_rows(
        Search.of(store, WORKS).text("optics").range("cited_by_count", above=1).hits,
        "id",
    ) == [("W3",)]
