"""Compare graph and overlap algorithms with brute-force results on graphs that exercise special-case code paths."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from scholarflow.analytics import citations, collaboration
from scholarflow.entities import WORKS
from scholarflow.graph import paths
from scholarflow.graph.components import connected_components
from scholarflow.graph.pagerank import pagerank
from scholarflow.operators import overlaps
from tests.building import records, collect_sorted_rows, create_df, make_work
from tests.comparing import assert_same_rows

# At this threshold, the lists below include both small and large sets.
LARGE_THRESHOLD = 4


@pytest.fixture(scope="module")
def lists() -> dict[str, list[str]]:
    """Map 60 works to ID lists, covering small and large lists, skewed ID frequencies and exact duplicates."""
    rng = random.Random(7)
    ids = [f"W{i}" for i in range(60)]
    weights = [1 / (rank + 3) for rank in range(60)]
    id_lists = [
        sorted(set(rng.choices(ids, weights, k=rng.choice([0, 1, 2, 3, 3, 8, 25]))))
        for _ in range(45)
    ]
    return dict(
        zip(
            ids,
            id_lists
            + [members + rng.choice([[], ["W59"]]) for members in id_lists[:15]],
        )
    )


@pytest.fixture(scope="module")
def works(spark, lists):
    rows = [
        make_work(key, members, members, publication_year=int(key[1:]) or None)
        for key, members in lists.items()
    ]
    return records(spark, WORKS, rows)


def test_top_coauthors(works, lists):
    coauthor_years = defaultdict(lambda: defaultdict(list))
    for key, members in lists.items():
        for author, coauthor in permutations(set(members), 2):
            coauthor_years[author][coauthor].append(int(key[1:]))
    expected = [
        (author, rank, coauthor, len(years[coauthor]), max(years[coauthor]) or None)
        for author, years in coauthor_years.items()
        for rank, coauthor in enumerate(
            sorted(years, key=lambda name: (-len(years[name]), name))[:3], start=1
        )
    ]
    assert_same_rows(
        collaboration.top_coauthors(works, top=3, large=LARGE_THRESHOLD).collect(),
        expected,
    )


@pytest.mark.parametrize("iterations", [1, 2])
def test_communities(works, lists, iterations):
    weights = defaultdict(Counter)
    for members in lists.values():
        for author in set(members):
            weights[author].update(set(members))
            weights[author][author] = 1
    labels = {author: author for author in weights}

    def get_max_weight_label(neighbors):
        totals = Counter()
        for neighbor, weight in neighbors.items():
            totals[labels[neighbor]] += weight
        return min(totals, key=lambda label: (-totals[label], label))

    for _ in range(iterations):
        labels = {
            author: get_max_weight_label(neighbors)
            for author, neighbors in weights.items()
        }
    communities_df = collaboration.coauthor_communities(
        works, iterations, large=LARGE_THRESHOLD
    )
    assert (
        dict(collect_sorted_rows(communities_df, "author_id", "community_id")) == labels
    )


def test_disruption_with_small_and_large_reference_lists(works, lists, monkeypatch):
    monkeypatch.setattr(overlaps, "WHOLE_SET", LARGE_THRESHOLD)
    cited = {key: set(members) - {key} for key, members in lists.items()}
    overlap_flags = {
        key: [
            bool(refs & citing_refs)
            for citing_refs in cited.values()
            if key in citing_refs
        ]
        for key, refs in cited.items()
    }
    counts = [
        (key, sum(flags), len(flags) - sum(flags))
        for key, flags in overlap_flags.items()
        if flags and cited[key]
    ]
    assert_same_rows(
        citations.disruption(works).collect(),
        [(key, b, d, (d - b) / (d + b)) for key, b, d in counts],
    )


def test_cocitations(works, lists):
    cited = [sorted(set(members) - {key}) for key, members in lists.items()]
    citation_counts = Counter(member for members in cited for member in members)
    pair_counts = Counter(
        pair for members in cited for pair in combinations(members, 2)
    )
    expected = [
        (a, b, n, n / math.sqrt(citation_counts[a] * citation_counts[b]))
        for (a, b), n in pair_counts.items()
        if n > 1
    ]
    assert_same_rows(
        citations.cocitations(works, large=LARGE_THRESHOLD).collect(), expected
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_related_works(works, lists, threshold):
    reference_sets = sorted(
        (key, set(members)) for key, members in lists.items() if len(set(members)) >= 2
    )
    pairs = [
        (a, b, len(refs_a & refs_b), len(refs_a & refs_b) / len(refs_a | refs_b))
        for (a, refs_a), (b, refs_b) in combinations(reference_sets, 2)
    ]
    related_df = citations.related_works(works, min_references=2, threshold=threshold)
    assert_same_rows(
        related_df.collect(), [pair for pair in pairs if pair[3] >= threshold]
    )


def test_pagerank_matches_power_iteration(spark, lists):
    targets = {key: set(members) - {key} for key, members in lists.items()}
    scores = dict.fromkeys(targets, 1 / len(targets))
    for _ in range(7):
        dangling_mass = sum(scores[key] for key in targets if not targets[key])
        contributions = {
            node: sum(
                scores[key] / len(out) for key, out in targets.items() if node in out
            )
            for node in targets
        }
        scores = {
            node: (0.2 + 0.8 * dangling_mass) / len(targets) + 0.8 * contributions[node]
            for node in targets
        }
    edges_df = create_df(
        spark,
        "source string, target string",
        [(key, node) for key in targets for node in targets[key]],
    )
    ranks_df = pagerank(
        create_df(spark, "id string", [(key,) for key in targets]),
        edges_df,
        damping=0.8,
        iterations=7,
    )
    assert dict(collect_sorted_rows(ranks_df, "id", "score")) == pytest.approx(
        scores, rel=1e-12
    )


def test_connected_components_of_long_path_star_and_isolated_node(spark):
    edges = (
        [(f"p{n:03}", f"p{n + 1:03}") for n in range(99)]
        + [("s9", f"s{n}") for n in range(9)]
        + [("x", "x")]
    )
    components_df = connected_components(create_df(spark, "a string, b string", edges))
    node_counts = Counter(
        collect_sorted_rows(components_df, "component_id", "component_size")
    )
    assert node_counts == {("p000", 100): 100, ("s0", 10): 10, ("x", 1): 1}


def test_follow_chains_resolves_long_chains_and_detects_cycles(spark):
    edges = [(str(n), str(n + 1)) for n in range(70)] + [
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        ("tail", "a"),
    ]
    expected = [(str(n), "70", 70 - n, False) for n in range(70)]
    expected += [(node, None, None, True) for node in ("a", "b", "c", "tail")]
    assert_same_rows(
        paths.follow_chains(
            create_df(spark, "id string, successor string", edges)
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("nodes_per_lookup", [0, 1, 2])
def test_breadth_first_search_terminates_on_cyclic_graph(
    spark, monkeypatch, nodes_per_lookup
):
    monkeypatch.setattr(paths, "LEVELS_PER_TABLE", 2)
    monkeypatch.setattr(paths, "NODES_PER_LOOKUP", nodes_per_lookup)
    edges_df = create_df(
        spark,
        "source string, target string",
        [*zip("abcde", "bcdea"), ("a", "z"), ("z", "c"), ("y", "a")],
    )
    visited_df = paths.breadth_first_search(
        create_df(spark, "id string", [("a",)]), edges_df
    )
    assert collect_sorted_rows(visited_df) == [
        ("a", 0, None),
        ("b", 1, "a"),
        ("c", 2, "b"),
        ("d", 3, "c"),
        ("e", 4, "d"),
        ("z", 1, "a"),
    ]


def test_shortest_paths_on_cyclic_graph(spark):
    edges_df = create_df(
        spark, "source int, target int", [(n, (n + 1) % 11) for n in range(11)] * 2
    )
    expected = [(a, b, (b - a) % 11) for a, b in permutations(range(11), 2)]
    assert_same_rows(paths.shortest_paths(edges_df).collect(), expected)
