from __future__ import annotations

import itertools
import random

import pytest

from scholarflow.llm import jaccard_join, shingles
from scholarflow.llm.components import find_components
from scholarflow.llm.jaccard_join import jaccard_components
from scholarflow.scratch import job_steps
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    with_edge_case_texts,
)


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts, width, percent) -> dict[int, tuple[int, int]]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return {
        node: (len(shingle_sets[node]), component_id)
        for node, component_id in reference_connected_components(
            shingle_sets, edges
        ).items()
    }


def generate_near_duplicates(seed: int, n_texts: int, n_words: int) -> list[str]:
    """Generate texts by applying up to three small edits to earlier ones, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [generate_text(seed, n_words).split()]
    while len(texts) < n_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            i = rng.randrange(len(words))
            words[i : i + rng.randint(0, 1)] = rng.choice(
                [[], ["the"], ["THE"], [f"w{len(texts)}"]]
            )
        texts.append(words)
    return [rng.choice([" ", "\n", " \x0c"]).join(words) for words in texts]


@pytest.mark.parametrize(
    ("width", "percent", "open_pairs"), [(4, 85, 64), (5, 80, 0), (1, 95, 64)]
)
def test_components_match_brute_force(
    spark, monkeypatch, set_conf, width, percent, open_pairs
):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    monkeypatch.setattr(shingles, "TEXT_BYTES_PER_FRAGMENT", 50_000)
    monkeypatch.setattr(jaccard_join, "OPEN_PAIRS_PER_MEMBER", open_pairs)
    boilerplate = [
        f"{generate_text(0, 60)} {generate_text(n, n)}" for n in range(1, 25)
    ]
    short_texts = [
        "a b c",
        "A B C",
        "a b",
        "a b c d",
        "É b c",
        "é b c",
        "go " * 50,
        "go " * 9,
    ]
    texts = with_edge_case_texts(
        [
            *generate_near_duplicates(1, 150, 70),
            *generate_near_duplicates(2, 60, 120),
            *boilerplate,
            *short_texts,
        ]
    )
    actual = collect_by_id(
        jaccard_components(documents(spark, texts), width, percent),
        "n_shingles",
        "component_id",
    )
    assert actual == brute_force_clusters(texts, width, percent)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(20)]
    other_words = [f"v{n}" for n in range(20)]
    texts = {
        1: " ".join(words),
        2: " ".join(words[:17]),
        3: " ".join(other_words),
        4: " ".join(other_words[:16]),
    }
    assert collect_by_id(
        jaccard_components(documents(spark, texts), 1, 85), "component_id"
    ) == {1: 1, 2: 1, 3: 3, 4: 4}


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = jaccard_join._verified
    monkeypatch.setattr(
        jaccard_join,
        "_verified",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_verify(pairs, *args),
    )
    texts = {n: f"{generate_text(0, 80)} own{n}" for n in range(3000)}
    assert set(
        collect_by_id(
            jaccard_components(documents(spark, texts)), "component_id"
        ).values()
    ) == {0}
    assert sum(pair_counts) < 2 * len(texts)


def test_handles_empty_input_and_empty_texts(spark):
    assert jaccard_components(documents(spark, {})).count() == 0
    assert collect_by_id(
        jaccard_components(documents(spark, {1: None, 2: ""})),
        "n_shingles",
        "component_id",
    ) == {1: (0, 1), 2: (0, 2)}


def test_finds_components_when_edges_span_many_tasks(spark):
    rng = random.Random(3)
    path_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(1000, 1001 + n) for n in range(200)]
    edges = [
        *path_edges,
        *star_edges,
        *((rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)),
    ]
    with job_steps(spark, "test") as steps:
        actual = collect_by_id(
            find_components(spark.createDataFrame(edges, "a long, b long"), steps, 100),
            "component_id",
        )
    assert actual == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
