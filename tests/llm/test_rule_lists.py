"""Tests for URL rule parsing and matching. All hosts and rule lists are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit

from scholarflow.llm import queries
from scholarflow.llm.rule_lists import ALLOW, BLOCK, match_longest_rules, parse_rules
from tests.building import get_physical_plan, collect_sorted_rows, create_df

RULES = "verdict string, host string, path string"
URLS = "page_id long, host string, path string"


def reference_rule_match(host, path, rules):
    matches = [
        (
            len(rule_host + rule_path),
            verdict == BLOCK,
            len(rule_host),
            rule_host + rule_path,
            verdict,
        )
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return max(matches)[3:] if matches else None


def test_longest_rule_matches_reference(spark):
    rng = random.Random(3)

    def generate_host_and_path(max_labels, max_path_length):
        labels = rng.choices(["a", "b", "ab", "é", "c"], k=rng.randint(1, max_labels))
        return ".".join(labels), "".join(
            rng.choices("/a😀", k=rng.randint(1, max_path_length))
        )

    rules = [
        (rng.choice([ALLOW, BLOCK]), *generate_host_and_path(3, 4)) for _ in range(150)
    ]
    urls = [
        *(generate_host_and_path(4, 6) for _ in range(600)),
        ("", ""),
        ("a." * 100_000 + "b", "/a" * 100_000),
    ]
    urls_df = create_df(
        spark, URLS, [(page_id, *url) for page_id, url in enumerate(urls)]
    )
    rules_df = create_df(spark, RULES, rules * 2).withColumns(
        dict.fromkeys(["page_id", "rule_host", "length"], lit("x"))
    )
    expected = {
        (page_id, *match)
        for page_id, url in enumerate(urls)
        if (match := reference_rule_match(*url, rules))
    }
    assert 100 < len(expected) < len(urls)
    assert collect_sorted_rows(
        match_longest_rules(urls_df, rules_df), "page_id", "fitting.*"
    ) == sorted(expected, key=repr)


def test_handles_edge_case_rules_and_empty_input(spark):
    urls_df = create_df(
        spark, URLS, [(1, "www.a.test", ""), (2, "", ""), (3, "b.test", "/")]
    )
    rules = [
        (ALLOW, "a.test", ""),
        (BLOCK, "A.Test", None),
        (BLOCK, "", ""),
        (BLOCK, None, "/"),
        (None, "b.test", "/"),
    ]
    assert collect_sorted_rows(
        match_longest_rules(urls_df, create_df(spark, RULES, rules)),
        "page_id",
        "fitting.*",
    ) == [(1, "a.test", BLOCK)]
    assert match_longest_rules(urls_df, create_df(spark, RULES, [])).isEmpty()
    assert match_longest_rules(
        urls_df.limit(0), create_df(spark, RULES, rules)
    ).isEmpty()
    with pytest.raises(ValueError, match="maybe"):
        match_longest_rules(
            urls_df, create_df(spark, RULES, [*rules, ("maybe", "a.test", "")])
        )


def test_skewed_host_avoids_cartesian_product(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    host = lit("hot.test").alias("host")
    path = format_string("/%d/", "id").alias("path")
    urls_df = spark.range(200_000).select(col("id").alias("page_id"), host, path)
    matches_df = match_longest_rules(
        urls_df,
        spark.range(0, 200_000, 2).select(lit(BLOCK).alias("verdict"), host, path),
    )
    assert tuple(matches_df.agg(count("*"), F.sum(col("page_id") % 2)).first()) == (
        100_000,
        0,
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(matches_df)
    )


def test_parse_rules_keeps_only_valid_entries(spark):
    valid_lines = [
        "a.test",
        " https://b.test/es/ # why",
        "0.0.0.0\tc.test",
        "*.d.test",
        "10.0.0.1/x",
    ]
    ignored_lines = [None, "", "# e.test", "f.test/watch?v=1", "not a host"]
    lines_df = create_df(
        spark, "value string", [(line,) for line in valid_lines + ignored_lines]
    )
    assert collect_sorted_rows(parse_rules(lines_df, BLOCK), "host", "path") == [
        ("10.0.0.1", "/x"),
        ("a.test", ""),
        ("b.test", "/es/"),
        ("c.test", ""),
        ("d.test", ""),
    ]


def test_job_returns_same_verdicts_for_inline_and_dataframe_rules(spark, sample_dir):
    rules_df = create_df(
        spark,
        RULES,
        [(rule.verdict, rule.host, rule.path) for rule in queries.URL_RULES],
    )
    expected_df, actual_df = (
        queries.host_reputation(spark, sample_dir, rules)
        for rules in (queries.URL_RULES, rules_df)
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(
        actual_df, "page_id", "rule", "verdict"
    ) == collect_sorted_rows(expected_df, "page_id", "rule", "verdict")
