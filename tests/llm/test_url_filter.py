"""Tests for URL filtering and host reputation. All hosts and labels are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from scholarflow.llm import queries
from scholarflow.llm.host_reputation import (
    ShrinkageConfig,
    beta_quantile,
    fit_reputation,
    add_host_hierarchy,
)
from scholarflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    BlockThreshold,
    classify_urls,
    join_page_labels,
)
from tests.llm.corpora import collect_by_id

CONFLICTING_COLUMNS = "host path rule verdict domain bad site alpha fitting".split()


def pages(spark, urls):
    rows = list(enumerate(urls))
    rows += [*rows[:2], (None, "https://no-id.test/")] if rows else []
    return spark.createDataFrame(rows, "page_id long, url string").withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def create_outcomes_df(spark, counts):
    rows = [
        (host, index < n_bad)
        for host, (n, n_bad) in counts.items()
        for index in range(n)
    ]
    return spark.createDataFrame(rows, "host string, bad boolean").coalesce(2)


def reference_posteriors(counts, config=ShrinkageConfig()):
    """Compute each host's posterior ``(alpha, beta)`` and the prior strengths without Spark. Assumes three-label hostnames."""
    levels = [
        {
            tuple(reversed(host.split("."))): node_counts
            for host, node_counts in counts.items()
        }
    ]
    strengths = []
    for _ in range(3):
        counts_by_parent = defaultdict(list)
        for path, node_counts in levels[-1].items():
            counts_by_parent[path[:-1]].append(node_counts)
        excess_variance = scale = 0
        for siblings in counts_by_parent.values():
            total = sum(n for n, _ in siblings)
            rate = sum(n_bad for _, n_bad in siblings) / total
            excess_variance += sum(
                n * (n_bad / n - rate) ** 2 for n, n_bad in siblings
            ) - rate * (1 - rate) * (len(siblings) - 1)
            scale += (
                rate
                * (1 - rate)
                * (total - sum(n * n for n, _ in siblings) / total - len(siblings) + 1)
            )
        k = (
            min(max(scale / excess_variance - 1, config.weakest), config.strongest)
            if excess_variance > 0
            else config.strongest
        )
        strengths.append(k)
        effective_counts = {
            path: [
                np.array(node_counts) * (k + 1) / (k + node_counts[0])
                for node_counts in children
            ]
            for path, children in counts_by_parent.items()
        }
        levels.append(
            {
                path: tuple(sum(child_counts))
                for path, child_counts in effective_counts.items()
            }
        )
    n, n_bad = levels.pop()[()]
    posteriors = {(): (1 + n_bad, 1 + n - n_bad)}
    for level, k in zip(reversed(levels), reversed(strengths)):
        for path, (n, n_bad) in level.items():
            alpha, beta = posteriors[path[:-1]]
            prior_mean = (alpha - n_bad * (k + 1) / (k + n)) / (
                alpha + beta - n * (k + 1) / (k + n)
            )
            posteriors[path] = (
                k * prior_mean + n_bad,
                k * (1 - prior_mean) + n - n_bad,
            )
    return {
        host: posteriors[tuple(reversed(host.split(".")))] for host in counts
    }, strengths


def test_fit_matches_reference_posteriors_and_recovers_prior_strengths(spark):
    rng, counts, true_rates = random.Random(1), {}, {}
    for suffix, suffix_rate in (("aa", 0.1), ("bb", 0.3), ("cc", 0.6)):
        for domain in range(25):
            domain_rate = rng.betavariate(8 * suffix_rate, 8 * (1 - suffix_rate))
            for host in (f"h{index}.d{domain}.{suffix}" for index in range(8)):
                true_rates[host], n = rng.betavariate(
                    20 * domain_rate, 20 * (1 - domain_rate)
                ), rng.randint(1, 30)
                counts[host] = (
                    n,
                    sum(rng.random() < true_rates[host] for _ in range(n)),
                )

    labelled_df = create_outcomes_df(spark, counts)
    reputation = fit_reputation(labelled_df)
    actual = collect_by_id(
        reputation.of_hosts(labelled_df.select("host").distinct()), "alpha", "beta"
    )
    expected, strengths = reference_posteriors(counts)
    assert np.allclose(
        [actual[host] for host in counts], [expected[host] for host in counts]
    )
    assert [
        reputation.strengths[level] for level in ("site", "domain", "suffix")
    ] == pytest.approx(strengths)
    assert (
        14 < reputation.strengths["site"] < 28
        and 5 < reputation.strengths["domain"] < 13
    )

    posterior_mse = np.mean(
        [
            (alpha / (alpha + beta) - true_rates[host]) ** 2
            for host, (alpha, beta) in actual.items()
        ]
    )
    assert posterior_mse < 0.5 * np.mean(
        [(n_bad / n - true_rates[host]) ** 2 for host, (n, n_bad) in counts.items()]
    )


@pytest.mark.parametrize("probability", [0.05, 0.5, 0.95])
def test_beta_quantiles_match_closed_forms_and_samples(spark, probability):
    shapes = [
        (1.0, 1.0),
        (0.3, 1.0),
        (1.0, 40.0),
        (0.5, 0.5),
        (2.0, 0.2),
        (30.0, 70.0),
        (4e6, 9e6),
        (1e-9, 5.0),
    ]
    shapes_df = spark.createDataFrame(shapes, "alpha double, beta double")
    rows = shapes_df.select(
        "*", beta_quantile(col("alpha"), col("beta"), probability)
    ).collect()
    for alpha, beta, actual in rows:
        sample = np.random.default_rng(0).beta(alpha, beta, 2_000_000)
        expected = (
            probability ** (1 / alpha)
            if beta == 1
            else np.quantile(sample, probability)
        )
        assert actual == pytest.approx(expected, abs=0.01 * sample.std() + 1e-12)


def test_hosts_are_classified_by_own_labels_or_hierarchical_prior(spark):
    counts = {f"h{n}.good{d}.test": (20, n % 2) for n in range(4) for d in range(6)}
    counts |= {f"h{n}.spam.test": (20, 19 + n % 2) for n in range(8)}
    counts |= {"unlucky.good0.test": (1, 1), "hacked.good1.test": (3000, 2900)}
    expected = {
        "h0.good0.test": ALLOW,
        "unlucky.good0.test": ALLOW,
        "hacked.good1.test": BLOCK,
        "user@hacked.good1.test.:8080": BLOCK,
        "new.good1.test": ALLOW,
        "h0.spam.test": BLOCK,
        "new.unknown.test": ALLOW,
        "new.unknown.example": ALLOW,
    }
    reputation = fit_reputation(
        create_outcomes_df(spark, counts), ShrinkageConfig(weakest=10)
    )
    pages_df = pages(
        spark, [f"https://{host.upper()}/a" for host in [*expected, "new.spam.test"]]
    )
    classified_df = classify_urls(pages_df, reputation)
    assert dict(
        collect_by_id(classified_df, "host", "verdict").values()
    ) == expected | {"new.spam.test": BLOCK}
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        classified_df._jdf.queryExecution().optimizedPlan().toString(),
    )

    strict_verdicts = dict(
        collect_by_id(
            classify_urls(pages_df, reputation, threshold=BlockThreshold(0.2, 0.95)),
            "host",
            "verdict",
        ).values()
    )
    assert (
        strict_verdicts["h0.good0.test"],
        strict_verdicts["new.unknown.example"],
    ) == (ALLOW, BLOCK)


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    rules = [
        *queries.URL_RULES,
        Rule(ALLOW, "a.test", "/bc"),
        Rule(BLOCK, "test", "/bcde"),
    ]
    long_path = "/es/" + "x" * 1_000_000
    cases = {
        None: ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "http://Example.ORG": ("example.org", "", None, ALLOW),
        "http://org/?x://com/de/": ("org", "/", "org/", ALLOW),
        "x://ÄB.example.org/es/1#a?b": (
            "Äb.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://example.org/en/17\n": (
            "example.org",
            "/en/17\n",
            "example.org/en/1",
            BLOCK,
        ),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, ALLOW),
        "://a.com?/de/": ("a.com", "", None, ALLOW),
        "http://a.test/bcdef": ("a.test", "/bcdef", "test/bcde", BLOCK),
        f"http://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            BLOCK,
        ),
    }
    pages_df = pages(spark, cases)
    labels = [
        (0, True),
        (3, False),
        (3, True),
        (3, True),
        (4, None),
        (None, True),
        (99, True),
    ]
    labelled_df = join_page_labels(
        pages_df, spark.createDataFrame(labels, "page_id long, bad boolean")
    )
    classified_df = classify_urls(pages_df, fit_reputation(labelled_df), rules)
    actual = collect_by_id(
        classified_df, "host", "path", "rule", "verdict", "n_labelled", "n_bad"
    )
    assert {page_id: row[:4] for page_id, row in actual.items()} == dict(
        enumerate(cases.values())
    )
    assert [actual[page_id][4:] for page_id in (0, 3, 4)] == [(0, 0), (1, 1), (0, 0)]


def test_registered_domains_follow_public_suffix_rules(spark):
    cases = {
        "a.b.co.uk": ("b.co.uk", "co.uk"),
        "co.uk": ("co.uk", "co.uk"),
        "a.b.uk": ("b.uk", "uk"),
        "a.b.c.wild": ("b.c.wild", "c.wild"),
        "a.city.wild": ("city.wild", "wild"),
        "me:pw@x.y.z.:443": ("y.z", "z"),
        "10.0.0.1:80": ("10.0.0.1", ""),
        "[::1]:80": ("[::1]", ""),
        "localhost": ("localhost", "localhost"),
    }
    hosts_df = spark.createDataFrame([(host,) for host in cases], "host string")
    assert (
        collect_by_id(
            add_host_hierarchy(hosts_df, ["co.uk", "*.wild", "!city.wild"]),
            "domain",
            "suffix",
        )
        == cases
    )


def test_empty_tables_and_invalid_config(spark):
    reputation = fit_reputation(create_outcomes_df(spark, {}))
    assert classify_urls(pages(spark, []), reputation).count() == 0
    assert collect_by_id(
        classify_urls(pages(spark, ["http://a.test/"]), reputation),
        "verdict",
        "bad_rate",
    ) == {0: (ALLOW, 0.5)}
    with pytest.raises(ValueError):
        Rule("maybe", "test")
    with pytest.raises(ValueError):
        BlockThreshold(quantile=1)


def test_host_reputation_job_matches_reference_on_sample_data(spark, sample_dir):
    def parse_and_match_rule(url):
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
        host_rules = [
            rule
            for rule in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
        ]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        return (
            host.lower(),
            path,
            max(matching_rules, key=lambda rule: len(str(rule)), default=None),
        )

    actual = collect_by_id(
        queries.host_reputation(spark, sample_dir),
        "host",
        "path",
        "rule",
        "verdict",
        "bad_rate_bound",
    )
    urls = collect_by_id(spark.read.parquet(f"{sample_dir}/pages.parquet"), "url")
    assert actual.keys() == urls.keys()
    for page_id, url in urls.items():
        host, path, rule = parse_and_match_rule(url)
        verdict = rule.verdict if rule else BLOCK if actual[page_id][4] > 0.5 else ALLOW
        assert actual[page_id][:4] == (host, path, rule and str(rule), verdict)
