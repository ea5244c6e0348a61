"""Predefined jobs that run each corpus operator on a directory of Parquet tables and return a report.

Each job takes ``(spark, data_dir)``. If an operator outputs texts, ids or files, the report contains their checksums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    greatest,
    lit,
    log1p,
    lower,
    octet_length,
    sha2,
    size,
    transform,
)

from scholarflow.llm import filter_audit, warc
from scholarflow.llm.conversation_repair import repair_conversations
from scholarflow.llm.decontamination import find_contamination
from scholarflow.llm.exact_dedup import find_exact_duplicates
from scholarflow.llm.host_reputation import fit_reputation
from scholarflow.llm.jaccard_join import jaccard_components
from scholarflow.llm.language_id import fit_language_model, predict_language
from scholarflow.llm.packing import pack_by_hilbert_curve
from scholarflow.llm.repeated_spans import remove_repeated_spans
from scholarflow.llm.secret_scan import BASE_RULES, find_secrets
from scholarflow.llm.sharding import assign_shards
from scholarflow.llm.token_files import read_token_files, write_token_files
from scholarflow.llm.tokenizing import get_vocabulary_path
from scholarflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    join_page_labels,
)
from scholarflow.scratch import create_app_scratch_folder
from scholarflow.sources.tables import RawTables

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the id retained from its duplicate group, the group size and the text digest."""
    duplicates = find_exact_duplicates(RawTables(spark, data_dir)["documents"])
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


EXACT_DEDUP_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM folded WINDOW equal AS (PARTITION BY text)
"""


def curve_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    pieces = pack_by_hilbert_curve(
        RawTables(spark, data_dir)["documents"],
        get_vocabulary_path(),
        length=1024,
        end_id=0,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def token_planes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and summarize each document."""
    out = out or create_app_scratch_folder(spark, "tokens")
    write_token_files(
        RawTables(spark, data_dir)["documents"], out, get_vocabulary_path(), end_id=2
    )
    return read_token_files(spark, out).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 85% or higher Jaccard similarity on four-word shingles."""
    return jaccard_components(
        RawTables(spark, data_dir)["documents"], width=4, min_percent=85
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once and summarize the result for each document."""
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )
    return remove_repeated_spans(
        RawTables(spark, data_dir)["documents"], min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(RawTables(spark, data_dir)["documents"]).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read them back and summarize each page."""
    out = out or create_app_scratch_folder(spark, "archives")
    warc.write_archives(RawTables(spark, data_dir)["pages"], out, min_revisit_bytes=0)
    page_id = warc.page_id("record_id").alias("page_id")
    refers_to = warc.page_id("refers_to").alias("refers_to")
    return warc.read_archives(spark, out).select(
        page_id, "payload_bytes", "payload_digest", "record_type", refers_to
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are ``held_out`` from training."""
    docs = RawTables(spark, data_dir)["documents"]
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    predictions = predict_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, either verbatim or with substituted values."""
    tables = RawTables(spark, data_dir)
    return find_contamination(tables["documents"], tables["benchmark"])


def tree_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, partitioned by language, source and length."""
    dimensions = ["lang", "source", log1p(octet_length("text"))]
    shards = assign_shards(
        RawTables(spark, data_dir)["documents"], dimensions, n_shards=24
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return shards.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def host_reputation(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] | DataFrame = URL_RULES
) -> DataFrame:
    """Classify each page by the longest matching rule, falling back to its host's rate of bad pages."""
    tables = RawTables(spark, data_dir)
    # Pages take the labels of the document with the same id. Either label can mark a page bad if the other is null.
    is_bad = greatest(col("quality") == 0, col("toxic") == 1)
    labels = tables["labels"].select(
        col("doc_id").alias("page_id"), is_bad.alias("bad")
    )
    return classify_urls(
        tables["pages"],
        fit_reputation(join_page_labels(tables["pages"], labels)),
        rules,
    )


def conversation_repair(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report each conversation's errors and minimum-cost repair. Write the repaired turns to ``out`` if given."""
    repair = repair_conversations(RawTables(spark, data_dir)["conversations"])
    if out:
        repair.turns().write.parquet(f"{out}/conversations.parquet")
    return repair.report()


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kept, removed and lost labelled documents per source for all 120 orderings of five filters."""
    tables = RawTables(spark, data_dir)
    filters = {
        "A": filter_audit.fewer_words_than(200),
        "B": filter_audit.distinct_word_percent_below(percent=50),
        "C": filter_audit.uppercase_percent_above(percent=2),
        "D": filter_audit.contains_any("#$%&*|"),
        "E": filter_audit.DuplicateFilter(col("text")),
    }
    labelled = {
        "good": tables["labels"].filter("quality = 1"),
        "toxic": tables["labels"].filter("toxic = 1"),
    }
    return filter_audit.audit_filters(
        filter_audit.find_failures(tables["documents"], filters, "source"), labelled
    )


FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders(filter_order) AS (
    SELECT '' UNION ALL SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
),
steps AS (
    SELECT filter_order, step::INTEGER AS step, filter_order[step] AS letter,
           string_split(filter_order, '')[:step - 1] AS earlier
    FROM (SELECT filter_order, unnest(range(1, 6)) AS step FROM orders WHERE length(filter_order) = 5)
),
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part,
           list_distinct([
               CASE WHEN len(words) < 200 THEN 'A' END,
               CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
               CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body) THEN 'C' END,
               CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
               CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
           ]) AS fails,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
),
fates AS (
    SELECT judged.*, unnest((SELECT list(steps) FROM steps), max_depth := 2) FROM judged
),
counted AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (NOT gone AND NOT failing) AS kept,
           count(*) FILTER (NOT gone AND failing) AS removed,
           count(*) FILTER (gone AND failing) AS redundant,
           count(*) FILTER (fails = [letter]) AS unique_fails,
           count(*) FILTER (NOT gone AND failing AND good) AS good_lost,
           count(*) FILTER (NOT gone AND failing AND toxic) AS toxic_lost
    FROM (SELECT *, list_has_any(fails, earlier) AS gone, list_contains(fails, letter) AS failing FROM fates)
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley, letter AS filter
FROM counted
"""
