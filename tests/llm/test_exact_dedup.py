from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from scholarflow.llm import corpus, queries
from scholarflow.llm.exact_dedup import (
    DedupHistory,
    PerfectHash,
    build_index,
    find_exact_duplicates,
    sha256,
)
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    with_edge_case_texts,
)

TEXTS = with_edge_case_texts(
    [
        "Émile",
        "émile",
        "éMILE",
        "a b",
        "a  b",
        *[generate_text(n % 7, 20) for n in range(60)],
    ]
)


@pytest.mark.parametrize("n_keys", [1, 2, 9, 20_000])
def test_hash_function_is_minimal_and_perfect(n_keys):
    keys = np.random.default_rng(n_keys).integers(0, 2**63, (n_keys, 4), np.uint64)
    perfect_hash = PerfectHash.over(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert len(perfect_hash.bits) <= 3 * n_keys + 64
    assert perfect_hash.slots(keys + np.uint64(1)).max() < n_keys


@pytest.mark.parametrize(
    "digest",
    [sha256, lambda text: bytes([len(text) % 2]) * 32],
    ids=["strong", "colliding"],
)
def test_duplicate_groups_match_brute_force(spark, digest):
    groups = defaultdict(list)
    for doc_id, text in TEXTS.items():
        groups[(text or "").encode().lower()].append(doc_id)
    expected = {
        member_id: (max(ids), len(ids), member_id == max(ids))
        for ids in groups.values()
        for member_id in ids
    }
    assert (
        collect_by_id(
            find_exact_duplicates(documents(spark, TEXTS), digest=digest),
            "keep_id",
            "group_size",
            "kept",
        )
        == expected
    )


def test_deduplicates_new_batch_against_persisted_index(spark, tmp_path):
    existing_df = documents(
        spark,
        {
            1: "old",
            2: "OLD",
            3: "other",
            **{n: generate_text(n, 3) for n in range(100, 300)},
        },
    )
    build_index(existing_df).write.parquet(str(tmp_path / "index"))
    history = DedupHistory(existing_df, spark.read.parquet(str(tmp_path / "index")))
    result_df = find_exact_duplicates(
        documents(spark, {10: "Old", 11: "new", 12: "NEW", 13: "alone"}), history
    )
    assert collect_by_id(result_df, "keep_id", "kept") == {
        10: (2, False),
        11: (12, False),
        12: (12, True),
        13: (13, True),
    }


def test_empty_tables(spark):
    empty_df = documents(spark, {})
    assert find_exact_duplicates(empty_df).count() == 0
    assert collect_by_id(
        find_exact_duplicates(
            documents(spark, {1: "a"}), DedupHistory(empty_df, build_index(empty_df))
        ),
        "kept",
    ) == {1: True}


def test_duplicate_ids_resolve_to_max_text(spark):
    docs_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c")],
        "doc_id int, text string",
    )
    assert collect_by_id(corpus.texts(docs_df), "text") == {1: "b", 2: ""}


def test_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, sample_dir), queries.EXACT_DEDUP_SQL, sample_dir
    )
