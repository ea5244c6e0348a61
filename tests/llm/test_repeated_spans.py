from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from scholarflow.llm.repeated_spans import remove_repeated_spans
from scholarflow.llm.suffix_sort import sort_suffixes
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    with_edge_case_texts,
)


def brute_force_repeated_spans(texts, width) -> dict:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        data[i : i + width]
        for data in encoded.values()
        for i in range(len(data) - width + 1)
    )
    results = {}
    for doc_id, data in encoded.items():
        removal_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if window_counts[data[i : i + width]] > 1:
                removal_mask[i : i + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id] = (
            len(data),
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        )
    return results


@pytest.mark.parametrize(
    "bases", [None, [0, 1, 1_000_003]], ids=["random", "colliding-first"]
)
def test_suffix_order_and_lcp_match_reference(bases):
    rng = np.random.default_rng(1)
    symbols = rng.integers(1, 3, (700, 11)).astype(np.int16)
    groups = np.sort(np.append(rng.integers(0, 60, 300), [61] * 400))
    order, lcp = sort_suffixes(symbols, groups, bases)
    assert order.tolist() == sorted(
        range(700), key=lambda row: (groups[row], symbols[row].tolist())
    )
    expected_lcp = np.cumprod(symbols[order][1:] == symbols[order][:-1], axis=1).sum(
        axis=1
    )
    assert lcp.tolist() == [-1, *np.where(np.diff(groups), -1, expected_lcp)]


def test_unresolved_hash_collision_raises():
    with pytest.raises(ArithmeticError):
        sort_suffixes(np.array([[1, 2, 1], [1, 1, 2]], np.int16), np.zeros(2), [0])


@pytest.mark.parametrize("group_limit", [2048, 3])
def test_span_removal_matches_brute_force(spark, group_limit):
    rng = random.Random(5)
    passage = generate_text(0, 90)
    overlapping_texts = [
        generate_text(n, n)
        + passage[rng.randrange(300) : rng.randrange(300, 700)]
        + generate_text(-n - 1, 30 - n % 30)
        for n in range(1, 70)
    ]
    at_threshold = generate_text(100, 99, "abcdefgh")[:200]
    below_threshold = generate_text(101, 99, "abcdefgh")[:199]
    boundary_cases = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        at_threshold[:100],
        at_threshold[100:],
    ]
    intra_doc_repeats = [
        f"{generate_text(102, 50)} | {generate_text(102, 50)}",
        "-" * 200,
        "=" * 201,
        "ab" * 100 + "a",
        f"x{'é.' * 9000}y",
        "é." * 67,
    ]
    texts = with_edge_case_texts(
        [
            *overlapping_texts,
            *boundary_cases,
            *intra_doc_repeats,
            *[generate_text(103, 60)] * 40,
            "+" * 100_000,
        ]
    )
    actual = collect_by_id(
        remove_repeated_spans(documents(spark, texts), 200, group_limit),
        "n_bytes",
        "spans",
        "kept",
    )
    assert actual == brute_force_repeated_spans(texts, 200)


@pytest.mark.parametrize("width", [1, 13])
def test_span_removal_matches_brute_force_on_binary_alphabet(spark, width):
    rng = random.Random(width)
    texts = {
        n: "".join(rng.choices("ab", k=rng.randrange(120))) + "cdefg"[n : n + 1]
        for n in range(80)
    }
    actual = collect_by_id(
        remove_repeated_spans(documents(spark, texts), width, 50),
        "n_bytes",
        "spans",
        "kept",
    )
    assert actual == brute_force_repeated_spans(texts, width)


def test_handles_empty_input(spark):
    assert remove_repeated_spans(documents(spark, {})).count() == 0
