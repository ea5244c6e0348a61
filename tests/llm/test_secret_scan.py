from __future__ import annotations

import hashlib
import random
import re

import pytest

from scholarflow.llm import corpus, queries
from scholarflow.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from scholarflow.llm.trigrams import MATCH_ALL, build_postings, build_trigram_query
from tests.llm.corpora import collect_by_id, documents, with_edge_case_texts

# These are all fake test credentials.
FRAGMENTS = [
    *[
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "secret",
        "passwd",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "İ",
        "ſecret=",
    ],
    *[
        "abc",
        "abcdef",
        "0123456789ab",
        "AKIA",
        "EXAMPLE0",
        "token=short",
        "-----BEGIN RSA PRIVATE KEY-----",
    ],
    *[
        f" ghp_{'x' * 36}",
        " xoxb-0000000000",
        "db://user:not-a-password@host",
        f" sk_live_{'0' * 16}",
    ],
]


def brute_force_secret_scan(text: str | None) -> list[tuple[str, int, int, int]]:
    matches = [
        (match.start(), rule_index, rule.kind, match.end(), match.start(rule.group))
        for rule_index, rule in enumerate(BASE_RULES + FORMAT_RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        (kind, start, end, value_start)
        for start, _, kind, end, value_start in sorted(matches)
    ]


def test_spans_match_brute_force(spark):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(400)
    ]
    chunk_boundary_texts = [
        f"{'é' * 500}{'.' * n}AKIA{'A' * 16} token=abcdefg" for n in range(30)
    ]
    texts = with_edge_case_texts(
        [*random_texts, *chunk_boundary_texts, "token=abcdefg " * 5000, "f" * 100_000]
    )
    docs = documents(spark, texts)
    expected = {doc_id: brute_force_secret_scan(text) for doc_id, text in texts.items()}
    assert collect_by_id(find_secrets(docs), "spans") == expected
    assert (
        collect_by_id(
            find_secrets(docs, index=build_postings(corpus.texts(docs))), "spans"
        )
        == expected
    )


def test_empty_index_runs_only_rules_without_trigrams(spark):
    docs = documents(spark, {1: f"token={'a' * 24}"})
    assert collect_by_id(
        find_secrets(docs, index=build_postings(corpus.texts(docs)).limit(0)), "spans"
    ) == {1: [("hex", 6, 30, 6)]}


@pytest.mark.parametrize(
    ("pattern", "trigrams"),
    [
        ("AKIA[A-Z]+", "aki kia"),
        ("ab[cd]e", "abc bce abd bde"),
        ("(?:abc)+x*(def|ghi)", "abc def ghi"),
        ("ab_?c", "abc ab_ b_c"),
    ],
)
def test_extracts_required_trigrams(pattern, trigrams):
    assert build_trigram_query(pattern).trigrams() == set(trigrams.split())


@pytest.mark.parametrize(
    "pattern",
    [
        "[0-9a-f]{24,}",
        "abc|de",
        "(abc)*x",
        "a.c",
        r"\p{L}abc",
        "[a[b]cde]",
        "(?!abc)x",
        "(?iu)secret",
    ],
)
def test_query_falls_back_to_match_all_without_required_trigrams(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_report_is_correct_and_uses_no_python_udfs(spark, tmp_path):
    texts = {
        1: f"😀 token = '{'a1' * 12}' xoxb-0000000000",
        2: None,
        3: "token=token: abcdefgh",
    }
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.secret_scan(spark, str(tmp_path))
    base_spans = "assign:2:35,hex:11:35"
    no_secrets_row = (0, 0, 0, hashlib.sha256().hexdigest(), "")
    secrets_row = (
        1,
        0,
        1,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        f"{base_spans},slack_token:37:52",
    )
    assert collect_by_id(report_df, *report_df.columns[1:]) == {
        1: secrets_row,
        2: no_secrets_row,
        3: no_secrets_row,
    }
    assert not re.search(
        "Python|Arrow|Pandas", report_df._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_empty_input(spark):
    assert find_secrets(documents(spark, {})).count() == 0
