"""Match URLs against blocklists and allowlists of any size using equi-joins. No Python runs on the executors.

Each page generates join keys only for its host and parent domains, and only for the path prefixes whose length equals
that of a rule on that host. The work per page is therefore bounded by its URL, however many rules its host has.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    least,
    left,
    length,
    lit,
    max_by,
    regexp_count,
    regexp_extract,
    sequence,
    struct,
    transform,
    translate,
    when,
)

from scholarflow.operators.joins import join_skewed
from scholarflow.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# An optional hosts-file IP address, an optional scheme or wildcard, then the host and path.
_RULE_ENTRY_PATTERN = r"\A\s*(?:(?:0\.0\.0\.0|127\.0\.0\.1)\s+)?(?:[A-Za-z]+://)?(?:\*?\.)?([^\s/?#]*)([^\s?#]*)\s*(?:#|\z)"


def parse_rules(lines: DataFrame, verdict: str) -> DataFrame:
    """Parse a single-column DataFrame, as returned by ``spark.read.text``, into ``(verdict, host, path)`` rules.

    An entry is a host with an optional path, such as ``example.org/es/``. An entry without a path matches every path.
    A scheme, a leading ``*.`` and a hosts-file IP address are stripped, and ``#`` starts a comment. Null and empty
    lines are skipped. So are unsupported lines, such as a URL with a query string, since the resulting rule would
    match more pages than intended.
    """
    host, path = (
        regexp_extract("line", _RULE_ENTRY_PATTERN, group) for group in (1, 2)
    )
    rules = lines.toDF("line").select(
        lit(verdict).alias("verdict"), host.alias("host"), path.alias("path")
    )
    return rules.filter(col("host") != "")


def match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching rule for each ``(page_id, host, path)`` row that matches any rule.

    The output schema is ``(page_id, fitting struct<rule, verdict>)``. Only ``(verdict, host, path)`` is read from
    ``rules``. Rule hosts are ASCII-lowercased, and a null path is treated as empty. Rules without a verdict or host
    are ignored, and duplicates are removed. Ties on rule length prefer block over allow, then the longer host. The
    result is empty if either input is empty.

    Raises:
        ValueError: If a verdict is neither ``allow`` nor ``block``.
    """
    rules = _deduplicate_rules(rules)
    max_labels, invalid_verdict = rules.agg(
        F.max(_n_labels("rule_host")), F.max("unknown")
    ).first()
    if invalid_verdict is not None:
        raise ValueError(f"{invalid_verdict} is neither {ALLOW} nor {BLOCK}")

    def get_host_suffix(n_labels: Column) -> Column:
        return call_function("substring_index", col("host"), lit("."), -n_labels)

    host_suffixes = transform(
        sequence(lit(1), least(_n_labels("host"), lit(max_labels or 1))),
        get_host_suffix,
    )
    path_lengths = rules.select(
        "rule_host", length("rule_path").alias("length")
    ).distinct()
    candidates = join_skewed(
        urls.select("page_id", "path", explode(host_suffixes).alias("rule_host")),
        path_lengths,
        "rule_host",
    )
    prefixes = candidates.filter(col("length") <= length("path")).select(
        "page_id", "rule_host", left("path", "length").alias("rule_path")
    )
    rule = concat("rule_host", "rule_path")
    precedence = struct(length(rule), col("verdict") == BLOCK, length("rule_host"))
    best_match = max_by(struct(rule.alias("rule"), "verdict"), precedence)
    return (
        join_skewed(prefixes, rules, ["rule_host", "rule_path"])
        .groupBy("page_id")
        .agg(best_match.alias("fitting"))
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Normalize and deduplicate the rules, materializing them so Spark knows if they are small enough to broadcast."""
    host = translate(col("host").cast("string"), ascii_uppercase, ascii_lowercase)
    path = coalesce(col("path").cast("string"), lit(""))
    verdict = col("verdict")
    valid_rules = rules.filter((host != "") & verdict.isNotNull())
    return materialize(
        valid_rules.groupBy(host.alias("rule_host"), path.alias("rule_path")).agg(
            when(bool_or(verdict == BLOCK), BLOCK).otherwise(ALLOW).alias("verdict"),
            F.max(when(~verdict.isin(ALLOW, BLOCK), verdict)).alias("unknown"),
        )
    )


def _n_labels(host_col: str) -> Column:
    return regexp_count(host_col, lit(r"\.")) + 1
