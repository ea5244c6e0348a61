from __future__ import annotations

import random
import re

import pytest

from scholarflow.llm import corpus, queries
from scholarflow.llm.benchmark_index import build_index, item_equivalence_classes
from scholarflow.llm.decontamination import (
    MatchConfig,
    find_contamination,
    find_span_matches,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    with_edge_case_texts,
)
from tests.llm.plain_matching import ReferenceMatcher

# The benchmark items are synthetic.
QUESTION_TEMPLATE = "{0} walks {1} {2} and {3} walks {4} {2} every morning. How much farther does {5} walk than {6} in {7} days?"
BENCHMARK_ITEMS = {
    1: QUESTION_TEMPLATE.format("Tom", 12, "miles", "Ann", 7, "Tom", "Ann", 3),
    2: "name the largest moon of that planet",
    3: "too short",
    4: None,
    5: generate_text(99, 40),
    6: generate_text(99, 40),
    7: "10 20 30 40 50 60 70 80 90 100 110 120 130 140",
}


def create_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_detects_copies_and_reparameterised_questions(spark):
    words = BENCHMARK_ITEMS[5].split()
    cases = [
        (BENCHMARK_ITEMS[1], [1]),
        (BENCHMARK_ITEMS[1].upper().replace(" ", " |\n"), [1]),
        (
            QUESTION_TEMPLATE.format(
                "Zoë", "4.5", "km", "Omar", "two", "Zoë", "Omar", "1,000"
            ),
            [1],
        ),
        (QUESTION_TEMPLATE.format("Zoë", 4, "km", "Omar", 2, "Lena", "Ravi", 9), []),
        (QUESTION_TEMPLATE.format("Zoë", 4, "km", "Zoë", 2, "Zoë", "Zoë", 9), []),
        ("Name the largest moon of that planet!", [2]),
        ("name the largest moon of that", []),
        ("too short", [3]),
        (" ".join(words[10:23]), [5]),
        (" ".join(words[10:22]), []),
        (" ".join([*words[:9], "inserted", *words[9:18]]), [5]),
        (BENCHMARK_ITEMS[7], [7]),
        (" ".join(map(str, range(30))), []),
    ]
    texts = with_edge_case_texts(
        [
            f"{generate_text(n, 20)} {text} {generate_text(-n - 2, 20)}"
            for n, (text, _) in enumerate(cases)
        ]
    )
    texts[2**62] += " " + BENCHMARK_ITEMS[2]
    texts |= {100: "name the largest", 101: "moon of that planet"}
    expected = (
        dict.fromkeys(texts, [])
        | {n: item_ids for n, (_, item_ids) in enumerate(cases)}
        | {2**62: [2]}
    )

    result_df = find_contamination(
        documents(spark, texts), create_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    actual = collect_by_id(
        result_df,
        "item_ids",
        "contaminated",
        "matched_tokens",
        "changed_slots",
        "n_items",
        "short_item_ids",
    )
    assert {doc_id: row[:2] for doc_id, row in actual.items()} == {
        n: (ids, bool(ids)) for n, ids in expected.items()
    }
    assert [actual[n][2:4] for n in (0, 1, 2, 3)] == [(22, 0), (22, 0), (22, 9), (0, 0)]
    assert [actual[n][4:] for n in (0, 3, 7, 8, 10)] == [
        (1, []),
        (0, []),
        (1, [3]),
        (2, []),
        (2, []),
    ]


def test_groups_duplicate_items_by_class_and_shared_templates_by_family(spark):
    items = {
        1: "Add 1 and 2.",
        2: "ADD 1 AND 2",
        3: "Add 3 and 4.",
        4: "something else",
        5: None,
    }
    actual = collect_by_id(
        item_equivalence_classes(create_benchmark_df(spark, items)),
        "class_id",
        "family_id",
    )
    assert actual == {1: (1, 1), 2: (1, 1), 3: (3, 1), 4: (4, 4)}


def test_matches_short_questions_and_arithmetic(spark):
    items = {
        1: "Who wrote Paradise Lost?",
        2: "What is 17 + 25 - 4 * 3?",
        3: "Solve x + y = 7 for a well-known case",
    }
    cases = {
        "Who wrote Paradise Lost?": ([1], [1], 0),
        "Who read Paradise Lost?": ([], [], 0),
        "What is 19 + 31 - 6 * 2?": ([2], [], 4),
        "- **What is** 17+25−4×3 ->": ([2], [], 0),
        "What is 17 / 25 + 4 - 3?": ([], [], 0),
        "Solve x+y=9 for a well known case": ([3], [], 1),
        "Solve x - y = 7 for a well-known case": ([], [], 0),
    }
    result_df = find_contamination(
        documents(spark, dict(enumerate(cases))), create_benchmark_df(spark, items)
    )
    assert collect_by_id(
        result_df, "item_ids", "short_item_ids", "changed_slots"
    ) == dict(enumerate(cases.values()))


@pytest.mark.parametrize(
    "question", ["{words}", "what is {number} times {number} plus 7"]
)
def test_boilerplate_instruction_is_not_flagged_and_produces_no_join_rows(
    spark, question
):
    instruction = "read the following question carefully and then answer it with a single word or a number"
    items = {
        n: f"{instruction} {question.format(words=generate_text(n, 10), number=n + 100)}"
        for n in range(300)
    }
    clean = {
        n: f"{generate_text(n + 500, 20)} {instruction} now {generate_text(n + 999, 20)}"
        for n in range(300)
    }
    contaminated = {
        1000: f"so {items[17]} and more",
        1001: items[40].removeprefix(instruction[:-9]),
    }
    actual = collect_by_id(
        find_contamination(
            documents(spark, clean | contaminated), create_benchmark_df(spark, items)
        ),
        "item_ids",
    )
    assert actual == dict.fromkeys(clean, []) | {1000: [17], 1001: [40]}
    assert (
        find_span_matches(
            corpus.texts(documents(spark, clean)),
            build_index(create_benchmark_df(spark, items), 8, 3),
            8,
        ).count()
        == 0
    )


def test_join_size_stays_linear_for_repetitive_texts(spark):
    items_df = create_benchmark_df(spark, {1: "0 " * 100, 2: "1 + " * 50})
    docs_df = documents(spark, {1: "0 " * 3000, 2: "2 + " * 1500})
    assert collect_by_id(
        find_contamination(docs_df, items_df), "item_ids", "matched_tokens"
    ) == {1: ([1], 100), 2: ([2], 99)}
    n_hits = collect_by_id(
        find_span_matches(corpus.texts(docs_df), build_index(items_df, 8, 3), 8)
        .groupBy("doc_id")
        .count(),
        "count",
    )
    assert n_hits[1] == 2 and n_hits[2] <= 3000


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(window=3, min_tokens=7), MatchConfig(4, 6, 2, min_consistency=0.6)],
)
def test_matches_reference_on_random_texts(spark, matching):
    rng = random.Random(5)
    vocabulary = [generate_text(0, 12).split(), "Ann Bob Cyd".split(), list("1234")]

    def sample_tokens(n_tokens: int) -> list[str]:
        return [
            rng.choice(rng.choice([vocabulary[0], *vocabulary]))
            for _ in range(n_tokens)
        ]

    def perturb(tokens: list[str]) -> list[str]:
        substitutions = {
            old: new
            for group in vocabulary[1:]
            for old, new in zip(group, rng.sample(group, len(group)))
        }
        return [
            (
                substitutions.get(token, token)
                if rng.random() < 0.9
                else sample_tokens(1)[0]
            )
            for token in tokens
        ]

    prefix, items = sample_tokens(5), [
        sample_tokens(rng.randint(2, 16)) for _ in range(30)
    ]
    items += [
        *(prefix + sample_tokens(rng.randrange(6)) for _ in range(8)),
        *map(perturb, items[:15]),
        items[0],
        sample_tokens(2) * 6,
    ]
    passages = [
        rng.choice([list, perturb])(item)[rng.choice([0, 0, 2]) :] for item in items * 4
    ]
    texts = {
        n: " ".join(sample_tokens(6) + passage + sample_tokens(6))
        for n, passage in enumerate(passages)
    }
    items = dict(enumerate(map(" ".join, items)))

    result_df = find_contamination(
        documents(spark, texts), create_benchmark_df(spark, items), matching
    )
    expected = dict(
        zip(texts, map(ReferenceMatcher(items, matching).find, texts.values()))
    )
    assert (
        collect_by_id(result_df, "item_ids", "matched_tokens", "changed_slots")
        == expected
    )
    assert any(not ids for ids, _, _ in expected.values()) and any(
        n_changed for _, _, n_changed in expected.values()
    )


def test_verbatim_span_matches_despite_adjacent_slot_conflict(spark):
    one_name_changed = QUESTION_TEMPLATE.format(
        "Tom", 12, "miles", "Ann", 7, "Tom", "Anna", 3
    )
    short_overlap = QUESTION_TEMPLATE.format(
        "Tom", 12, "miles", "Lena", 7, "Tom", "Anna", 3
    )
    texts = {
        1: one_name_changed,
        2: one_name_changed.partition(" Anna")[0],
        3: short_overlap,
    }
    result_df = find_contamination(
        documents(spark, texts), create_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    actual = collect_by_id(result_df, "item_ids", "matched_tokens", "changed_slots")
    assert actual == {1: ([1], 18, 0), 2: ([1], 18, 0), 3: ([], 0, 0)}


def test_sample_results_are_bounded_by_13_gram_and_8_gram_overlap(spark, sample_dir):
    def extract_ngrams(text: str, length: int) -> set[tuple[str, ...]]:
        words = re.findall(r"[^\W\d_]+|\d+", text.lower())
        return {
            tuple(words[pos : pos + length]) for pos in range(len(words) - length + 1)
        }

    def find_overlapping_docs(length: int) -> set[int]:
        benchmark_ngrams = set().union(
            *(extract_ngrams(item.text, length) for item in items)
        )
        return {
            doc.doc_id
            for doc in docs
            if extract_ngrams(doc.text, length) & benchmark_ngrams
        }

    docs, items = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet").collect()
        for name in ("documents", "benchmark")
    )
    flagged_ids = {
        row.doc_id
        for row in queries.decontamination(spark, sample_dir)
        .filter("contaminated")
        .collect()
    }
    assert set() < find_overlapping_docs(13) <= flagged_ids <= find_overlapping_docs(8)


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, {}), create_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert collect_by_id(
        find_contamination(
            documents(spark, {1: BENCHMARK_ITEMS[1]}), create_benchmark_df(spark, {})
        ),
        "contaminated",
    ) == {1: False}
