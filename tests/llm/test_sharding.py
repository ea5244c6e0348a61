from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length, lit

from scholarflow.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    with_edge_case_texts,
)


def reference_kd_tree_leaves(
    points: list[tuple], n_leaves: int, axis_ranges: list[float]
) -> list[set[int]]:
    """Recursively build a k-d tree over equally weighted ``(id, x, y)`` points and return the IDs in each leaf."""
    if n_leaves == 1:
        return [{point[0] for point in points}]
    widths = [
        (max(p[axis] for p in points) - min(p[axis] for p in points))
        / axis_ranges[axis - 1]
        for axis in (1, 2)
    ]
    sorted_points = sorted(
        points, key=lambda point: point[1 + widths.index(max(widths))]
    )
    split = len(points) * (n_leaves // 2) // n_leaves
    return reference_kd_tree_leaves(
        sorted_points[:split], n_leaves // 2, axis_ranges
    ) + reference_kd_tree_leaves(
        sorted_points[split:], n_leaves - n_leaves // 2, axis_ranges
    )


def test_shards_match_kd_tree_leaves(spark):
    points = [(n, float(n * n % 1021), float(n * 389 % 1024)) for n in range(299)] + [
        (299, 1024.0, 1024.0)
    ]
    docs = spark.createDataFrame(
        [(*point, f"{point[0]:04d}") for point in points],
        "doc_id long, x double, y double, text string",
    )
    actual = collect_by_id(assign_shards(docs, ["x", "y"], target_bytes=600), "shard")
    assert [
        {n for n in actual if actual[n] == shard} for shard in range(6)
    ] == reference_kd_tree_leaves(points, 6, [1024, 1024])


def test_balances_shards_under_skew_and_colocates_small_duplicate_groups(spark):
    texts = {
        n: (
            generate_text(0, 20)
            if n % 3 == 0
            else generate_text(n // 3 + 1, 5 + n // 3 % 30)
        )
        for n in range(6000)
    }
    actual = collect_by_id(
        assign_shards(documents(spark, texts), ["source", length("text")], 5),
        "shard",
        "size",
    )
    shard_sizes = [
        sum(size for shard, size in actual.values() if shard == shard_id)
        for shard_id in range(5)
    ]
    assert max(shard_sizes) < 1.06 * min(shard_sizes)
    assert all(actual[n][0] == actual[n + 1][0] for n in range(1, 6000, 3))


@pytest.mark.parametrize(
    ("tolerance", "expected"),
    [(0.02, [100, 100]), (0.1, [104, 96]), (math.inf, [104, 96])],
)
def test_splits_duplicates_only_at_shard_boundary_when_tolerance_is_exceeded(
    spark, tolerance, expected
):
    rows = [
        (n, n, "away" if n < 60 else "mids" if 74 <= n < 104 else f"{n:04d}")
        for n in range(200)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, x long, text string")
    actual = collect_by_id(assign_shards(docs, ["x"], 2, tolerance=tolerance), "shard")
    assert [actual[n] for n in range(200)] == [0] * expected[0] + [1] * expected[1]


def test_balances_shards_when_all_texts_are_identical(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "'same' AS text")
    assert Counter(
        collect_by_id(assign_shards(docs, ["text"], 5), "shard").values()
    ) == dict.fromkeys(range(5), 1000)


def test_splits_on_first_dimension_when_widths_tie(spark):
    docs = spark.range(4).selectExpr(
        "id AS doc_id",
        "0.1D + id % 2 * 0.7 AS x",
        "id DIV 2 AS y",
        "string(id) AS text",
    )
    assert collect_by_id(assign_shards(docs, ["x", "y"], 2), "shard") == {
        0: 0,
        1: 1,
        2: 0,
        3: 1,
    }
    assert collect_by_id(assign_shards(docs, ["y", "x"], 2), "shard") == {
        0: 0,
        1: 0,
        2: 1,
        3: 1,
    }


def test_edge_case_rows_get_sizes_and_slots_and_are_written_in_order(spark, tmp_path):
    texts = with_edge_case_texts([generate_text(n, 50 * n) for n in range(40)])
    docs = documents(spark, texts)
    assignment_df = assign_shards(
        docs, ["lang", "size", "n_chars", lit(float("nan"))], 4
    )
    actual = collect_by_id(assignment_df, "size", "text_crc32", "shard", "slot")
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    assert {n: row[:2] for n, row in actual.items()} == {
        n: (len(b) + 8, zlib.crc32(b)) for n, b in encoded.items()
    }
    slots_by_shard = defaultdict(list)
    for doc_id in sorted(actual):
        slots_by_shard[actual[doc_id][2]].append(actual[doc_id][3])
    assert slots_by_shard.keys() <= {0, 1, 2, 3} and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )

    write_shards(docs, assignment_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "document.doc_id", "shard", "slot", "document.text"
    )
    assert collect_by_id(written_df, "shard", "slot", "text") == {
        n: (*row[2:], texts[n]) for n, row in actual.items()
    }


def test_handles_empty_input_and_requires_shard_count_or_target_size(spark):
    assert assign_shards(documents(spark, {}), ["lang"], 2).count() == 0
    with pytest.raises(ValueError):
        assign_shards(documents(spark, {}), ["lang"])
