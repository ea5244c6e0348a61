"""Input normalization rules shared by all corpus operators.

* Rows with a null id cannot be referenced and are dropped.
* Rows are deduplicated by id, keeping the one whose text sorts last, so duplicate rows count once.
* Null text is treated as an empty string.
* Operators read only the columns they require, so extra columns can have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
)

from scholarflow.scratch import materialize


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one complete row per non-null ``key``. Full rows are shuffled only if there are duplicate keys."""
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return df
    packed = df.select(key, content_col, struct("*").alias("row"))
    return (
        packed.groupBy(key)
        .agg(max_by("row", struct(content_col, to_json("row"))).alias("row"))
        .select("row.*")
    )


def texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return ``(doc_id, text, *extra_cols)`` with one row per document and non-null ``doc_id`` and ``text``."""
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), text.alias("text"), *extra_cols)
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose ``doc_id`` is not in ``excluded``, with all columns unchanged.

    The excluded ids are materialized first so that Spark knows their size. If they are small enough to broadcast, the
    anti join shuffles no text regardless of corpus size; otherwise both sides are shuffled by id.
    """
    docs = deduplicate_by_key(docs).alias("docs")
    excluded = materialize(excluded.select("doc_id")).alias("dropped")
    return docs.join(excluded, col("docs.doc_id") == col("dropped.doc_id"), "left_anti")


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0
