"""Allow or block pages by URL, using explicit rules where one matches and falling back to host reputation.

Only ids and URLs are read, never page content. Hosts are aggregated before the shuffle, and each is scored once
regardless of its page count. No Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from scholarflow.llm import corpus
from scholarflow.llm.host_reputation import (
    ReputationModel,
    beta_quantile,
    posterior_mean,
)
from scholarflow.llm.rule_lists import ALLOW, BLOCK, match_longest_rules
from scholarflow.operators.joins import join_skewed
from scholarflow.scratch import materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a lowercase host and all its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"{self.verdict} is neither {ALLOW} nor {BLOCK}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class BlockThreshold:
    """A host is blocked if the ``quantile`` of its posterior bad-page rate exceeds ``max_bad_rate``.

    The default blocks a host once it is 95% certain that most of its pages are bad. A quantile of 0.95 would instead
    block every host that has not been shown to be good.
    """

    max_bad_rate: float = 0.5
    quantile: float = 0.05

    def __post_init__(self) -> None:
        if not 0 < self.quantile < 1:
            raise ValueError("the quantile has to lie between 0 and 1")


def split_urls(pages: DataFrame) -> DataFrame:
    """Parse each page's URL and return ``(page_id, host, path)``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with ASCII letters lowercased. The path runs
    from there to ``?``, ``#`` or the end. Both are empty for a null URL or one without ``://``.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    urls = corpus.deduplicate_by_key(
        pages.select(col("page_id").cast("long"), url.alias("url")), "page_id", "url"
    )
    host = translate(
        regexp_extract("url", _HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )
    return urls.select(
        "page_id",
        host.alias("host"),
        regexp_extract("url", _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )


def join_page_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Join pages to their ``(page_id, bad)`` labels and return ``(host, bad)`` for each labeled page.

    A page with multiple labels counts once, and is bad if any label is. Null labels and unknown pages are ignored.
    """
    valid_labels = labels.select(
        col("page_id").cast("long"), col("bad").cast("boolean")
    ).dropna()
    page_labels = valid_labels.groupBy("page_id").agg(F.max("bad").alias("bad"))
    return split_urls(pages).join(page_labels, "page_id").select("host", "bad")


def classify_urls(
    pages: DataFrame,
    reputation: ReputationModel,
    rules: Sequence[Rule] | DataFrame = (),
    threshold: BlockThreshold = BlockThreshold(),
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, domain, n_labelled, n_bad, bad_rate, bad_rate_bound)`` per page.

    The longest matching rule wins; ties prefer block over allow, and then the longer host. If no rule matches, ``rule``
    is null and ``bad_rate_bound`` determines the verdict. A bound equal to the threshold is allowed. A sequence of
    rules is evaluated inline. Pass a large rule set as a DataFrame, which :mod:`scholarflow.llm.rule_lists` joins.

    A null, empty or malformed URL has an empty host, which never has labels and is scored by its prior. Long URLs
    are not truncated, and empty input returns no rows. Null ids, duplicate rows and extra columns are handled as in
    :mod:`scholarflow.llm.corpus`, with the URL in place of the text.
    """
    urls = split_urls(pages)
    host_scores = reputation.of_hosts(urls.select("host").distinct()).select(
        "host",
        "domain",
        "n_labelled",
        "n_bad",
        posterior_mean().alias("bad_rate"),
        beta_quantile(col("alpha"), col("beta"), threshold.quantile).alias(
            "bad_rate_bound"
        ),
    )
    scored_urls = join_skewed(urls, materialize(host_scores), "host", "left")
    if isinstance(rules, DataFrame):
        with_rules = scored_urls.join(
            match_longest_rules(urls, rules), "page_id", "left"
        )
    else:
        with_rules = scored_urls.withColumn("fitting", _match_longest_rule(rules))
    reputation_verdict = when(
        col("bad_rate_bound") > threshold.max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    verdict = coalesce("fitting.verdict", reputation_verdict).alias("verdict")
    return with_rules.select(
        "page_id", "host", "path", "fitting.rule", verdict, *host_scores.columns[1:]
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        rule_struct = struct(
            lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(rule.fits(col("host"), col("path")), rule_struct)

    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(str(rule)), rule.verdict == BLOCK, len(rule.host)),
        reverse=True,
    )
    return coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("struct<rule string, verdict string>"),
    )
