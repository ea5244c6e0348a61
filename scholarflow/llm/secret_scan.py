"""Scan text for credentials with regular expressions, using a trigram index to prefilter documents for each pattern.

The scan uses only the DataFrame API; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from scholarflow.llm import corpus
from scholarflow.llm.trigrams import (
    MATCH_ALL,
    TrigramQuery,
    build_postings,
    build_trigram_query,
)


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret.

    Matches are leftmost and non-overlapping. Capture group ``group`` holds the secret value and must end where the
    match ends. Matches whose value is shorter than ``min_length`` are dropped. The pattern must not match the empty
    string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Password and token assignments, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credentials with a published format.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule(
        "web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    Rule("url_password", r"://[^\s/:@]{1,100}:([^\s/@]{3,100})(?=@)", 1),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``(doc_id, spans)`` for every document, with one ``(kind, start, end, value_start)`` span per match.

    Offsets are zero-based code point positions, ``end`` is exclusive, and ``value_start`` skips a label such as
    ``token=``. Spans are sorted by start offset, then by rule order.

    Each rule runs only on documents whose postings satisfy its trigram query, or on all documents if it has no
    required trigram. ``index`` is a materialized result of :func:`scholarflow.llm.trigrams.build_postings`; if it is
    omitted, postings for the rules' trigrams are built first.

    Null or empty text has no spans, long text is scanned in full, and empty input returns no rows. See
    :mod:`scholarflow.llm.corpus` for the handling of null IDs, duplicate rows and extra columns.
    """
    if not rules:
        raise ValueError("give at least one rule")
    docs = corpus.texts(docs)
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    match_exprs = [
        when(
            lit(query == MATCH_ALL) | get("may_match", rule_index),
            _extract_matches(rule, rule_index),
        )
        for rule_index, (rule, query) in enumerate(zip(rules, queries))
    ]
    candidates = docs.join(_find_candidate_docs(docs, queries, index), "doc_id", "left")
    matches = candidates.select(
        "doc_id", inline(flatten(array_compact(array(*match_exprs))))
    )

    running_window = (
        Window.partitionBy("doc_id", "rule")
        .orderBy("ordinal")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    valid_matches = (
        matches.repartition("doc_id")
        .withColumn("end", F.sum("advance").over(running_window))
        .filter("long_enough")
    )
    start_cols = {
        "start": col("end") - col("length"),
        "value_start": col("end") - col("value_length"),
    }
    span = struct("start", "rule", "end", "value_start")
    spans_by_doc = (
        valid_matches.withColumns(start_cols)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )

    kinds = lit([rule.kind for rule in rules])
    offset_fields = ("start", "end", "value_start")
    spans = transform(
        "spans",
        lambda s: struct(
            kinds[s.rule].alias("kind"),
            *(s[name].alias(name) for name in offset_fields),
        ),
    )
    all_docs = docs.select("doc_id").join(spans_by_doc, "doc_id", "left")
    return all_docs.select("doc_id", coalesce(spans, array()).alias("spans"))


def _find_candidate_docs(
    docs: DataFrame, queries: Sequence[TrigramQuery], index: DataFrame | None
) -> DataFrame:
    """Return ``(doc_id, may_match)``, one flag per query, for documents satisfying any query except ``MATCH_ALL``."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = (
        build_postings(docs, query_trigrams)
        if index is None
        else index.filter(col("trigram").isin(query_trigrams))
    )
    doc_trigrams = postings.groupBy("doc_id").agg(
        collect_set("trigram").alias("present")
    )
    flags = [
        lit(False) if query == MATCH_ALL else query.holds(col("present"))
        for query in queries
    ]
    return doc_trigrams.select("doc_id", array(*flags).alias("may_match")).filter(
        array_contains("may_match", True)
    )


def _extract_matches(rule: Rule, rule_index: int) -> Column:
    """Extract a rule's matches from ``text``, each with its end offset relative to the end of the previous match."""
    pattern = lit(rule.pattern)

    def build_match_struct(part: Column, ordinal: Column) -> Column:
        return struct(
            lit(rule_index).alias("rule"),
            ordinal.alias("ordinal"),
            (length(part["gap"]) + length(part["whole"])).alias("advance"),
            length(part["whole"]).alias("length"),
            length(part["secret"]).alias("value_length"),
            (length(part["secret"]) >= rule.min_length).alias("long_enough"),
        )

    def build_match_array(full_matches: Column) -> Column:
        secrets = (
            regexp_extract_all("text", pattern, rule.group)
            if rule.group
            else full_matches
        )
        gaps = F.slice(split("text", pattern), 1, size(full_matches))
        parts = arrays_zip(
            gaps.alias("gap"), full_matches.alias("whole"), secrets.alias("secret")
        )
        return when(size(full_matches) > 0, transform(parts, build_match_struct))

    return transform(array(regexp_extract_all("text", pattern, 0)), build_match_array)[
        0
    ]
