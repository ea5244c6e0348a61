from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from scholarflow.llm import corpus

N_DOCS = 20_000


@pytest.mark.parametrize(
    ("n_dropped", "shuffles"), [(0, False), (10, False), (15_000, True)]
)
def test_exclude_documents_shuffles_only_above_broadcast_threshold(
    spark, set_conf, capsys, n_dropped, shuffles
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    docs_df = spark.range(N_DOCS).select(
        col("id").alias("doc_id"), lit("some text").alias("text")
    )
    filtered_df = corpus.exclude_documents(
        docs_df, docs_df.filter(col("doc_id") < n_dropped)
    )
    filtered_df.explain()
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == shuffles
    assert tuple(filtered_df.agg(F.min("doc_id"), count("*")).first()) == (
        n_dropped,
        N_DOCS - n_dropped,
    )


def test_exclude_documents_deduplicates_by_id_and_preserves_columns(spark):
    rows = [
        (1, "a", "x"),
        (1, "a", "x"),
        (2, None, "y"),
        (3, "c", None),
        (3, "d", None),
        (None, "e", "z"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, dropped string")
    dropped_df = spark.createDataFrame([(3,), (3,), (None,), (9,)], "doc_id long")
    assert sorted(
        map(tuple, corpus.exclude_documents(docs_df, dropped_df).collect())
    ) == [(1, "a", "x"), (2, None, "y")]
