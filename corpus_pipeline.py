"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``. All but the last are filters that return the retained documents with all
columns unchanged. Every stage drops rows without a ``doc_id``, deduplicates rows by id, treats null text as empty,
processes long texts without truncation, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from scholarflow.llm import corpus
from scholarflow.llm.decontamination import find_contamination
from scholarflow.llm.exact_dedup import find_exact_duplicates
from scholarflow.llm.jaccard_join import jaccard_components
from scholarflow.llm.language_id import fit_language_model, predict_language
from scholarflow.llm.packing import pack_by_hilbert_curve
from scholarflow.llm.tokenizing import get_vocabulary_path
from scholarflow.scratch import job_steps
from scholarflow.sources.tables import RawTables

# Set below 0.5 so that documents split evenly between two languages are retained.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose best language score is below ``MIN_LANGUAGE_SCORE``.

    The model is trained on the input's ``lang`` labels. If there are none, only documents without letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return corpus.deduplicate_by_key(docs).filter(col("text").rlike(r"\p{L}"))
    return corpus.exclude_documents(
        docs, predict_language(docs, model).filter(col("score") < MIN_LANGUAGE_SCORE)
    )


def drop_exact_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the highest id."""
    return corpus.exclude_documents(
        docs, find_exact_duplicates(docs).filter(~col("kept"))
    )


def drop_near_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each connected component.

    Documents are linked at 80% Jaccard similarity on five-word shingles. Documents without words are always retained.
    """
    components = jaccard_components(docs, width=5, min_percent=80)
    return corpus.exclude_documents(
        docs, components.filter(col("doc_id") != col("component_id"))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. An empty benchmark drops nothing."""
    contamination = find_contamination(docs, RawTables(spark, sf_dir)["benchmark"])
    return corpus.exclude_documents(docs, contamination.filter("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the segments with their token ids and a checksum.

    Ordering ties are broken by ``doc_id``.
    """
    segments = pack_by_hilbert_curve(docs, get_vocabulary_path(), length=1024, end_id=0)
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_repeats),
    ("jaccard_join", drop_near_repeats),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written as Parquet and read by the next."""
    docs = RawTables(spark, sf_dir)["documents"]
    *filter_stages, (_, final_stage) = STAGES
    with job_steps(spark, "corpus") as steps:
        for _, stage in filter_stages:
            previous_docs, docs = docs, steps.store(stage(spark, docs, sf_dir))
            steps.release(previous_docs)
        return steps.result(final_stage(spark, docs, sf_dir))
