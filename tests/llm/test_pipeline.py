from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpora import documents, reference_token_ids, generate_text

BENCHMARK_ITEM = generate_text(500, 30)
CLEAN_TEXTS = {n: generate_text(n, 120) for n in range(20)} | {
    20: generate_text(20, 30_000)
}
TEXTS = CLEAN_TEXTS | {
    30: None,
    31: "1234 ...",
    -1: CLEAN_TEXTS[1].replace("ka", "KA"),
    32: CLEAN_TEXTS[2] + " postscript",
    33: f"{generate_text(33, 50)} {BENCHMARK_ITEM}",
}
DROPPED_IDS_BY_STAGE = [{30, 31}, {-1}, {32}, {33}]


@pytest.fixture
def tables(spark, tmp_path) -> str:
    documents(spark, TEXTS, dict.fromkeys(range(15), "aa")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tables):
    docs, expected_ids = spark.read.parquet(f"{tables}/documents.parquet"), set(TEXTS)
    rows_by_id = {row.doc_id: row for row in docs.collect()}
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, DROPPED_IDS_BY_STAGE):
        stage(spark, docs, tables).write.parquet(f"{tables}/{name}")
        docs, expected_ids = (
            spark.read.parquet(f"{tables}/{name}"),
            expected_ids - dropped_ids,
        )
        assert docs.orderBy("doc_id").collect() == [
            rows_by_id[doc_id] for doc_id in sorted(expected_ids)
        ]


def test_pipeline_packs_only_clean_documents(spark, tables):
    token_counts = dict(
        corpus_pipeline.run(spark, tables).groupBy("doc_id").sum("length").collect()
    )
    assert token_counts == {
        doc_id: len(reference_token_ids(text)) + 1
        for doc_id, text in CLEAN_TEXTS.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tables, name, stage):
    expected_ids = {"language_id": [3], "exact_dedup": [2, 3]}.get(name, [1, 2, 3])
    result_df = stage(spark, documents(spark, {1: None, 2: "", 3: "no label"}), tables)
    assert sorted(row.doc_id for row in result_df.collect()) == expected_ids
    assert stage(spark, documents(spark, {}), tables).count() == 0
